"""Helpers for arrays of name-value cells, used for CDC row images and JSON object fields.

A cell is a `STRUCT<col_name, col_value>`. For duplicate names, the last cell takes precedence.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartpulse.functions import ColumnOrName

CELLS_SCHEMA = "ARRAY<STRUCT<col_name: STRING, col_value: STRING>>"


def get_cell_value(cells: ColumnOrName, name: str) -> Column:
    """Return the value of the last cell with the given name, or null if there is none."""
    matching_cells = F.filter(cells, lambda cell: cell["col_name"] == name)
    return F.try_element_at(matching_cells, F.lit(-1))["col_value"]


def deduplicate_cells(column: str) -> Column:
    """Keep the last cell for each name, sorted by name. Null input yields an empty array."""
    names = F.col(column)["col_name"]

    def is_last_occurrence(cell: Column, index: Column) -> Column:
        return (
            F.array_position(F.reverse(names), cell["col_name"])
            == F.size(names) - index
        )

    has_unique_names = F.size(F.array_distinct(names)) == F.size(names)
    deduplicated = F.when(
        has_unique_names, F.filter(column, lambda cell: cell["col_name"].isNotNull())
    ).otherwise(F.filter(column, is_last_occurrence))
    return F.coalesce(F.sort_array(deduplicated), F.array().cast(CELLS_SCHEMA))
