"""Strict parsing and format-preserving updates of JSON objects."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartpulse.functions import ColumnOrName
from cartpulse.functions.cells import CELLS_SCHEMA
from cartpulse.schemas import string_columns_ddl

STRING_TAG = "s"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'


def _parse_strict_object(text: ColumnOrName, data_type: str) -> Column:
    """Parse a string containing exactly one JSON object, returning null for any other input.

    `from_json` ignores trailing content after the first value. To detect it, the input is wrapped
    in an envelope ending with its checksum, which is only read back after a complete value.
    """
    checksum = F.hash(text)
    wrapped = F.concat(
        F.lit('{"values":['), text, F.lit('],"end":'), checksum, F.lit("}")
    )
    schema = f"values ARRAY<{data_type}>, end INT, damage STRING"
    parsed = F.from_json(
        wrapped, schema, {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "damage"}
    )

    def extract_single_value(envelope: Column) -> Column:
        is_valid = envelope["damage"].isNull() & (envelope["end"] == checksum)
        return F.when(
            is_valid & (F.size(envelope["values"]) == 1), envelope["values"][0]
        )

    return F.transform(F.array(parsed), extract_single_value)[0]


def parse_object_fields(text: ColumnOrName, names: Iterable[str]) -> Column:
    """Parse the named top-level fields into a struct of strings; null if not a JSON object."""
    return _parse_strict_object(text, f"STRUCT<{string_columns_ddl(names)}>")


def parse_object_cells(text: ColumnOrName) -> Column:
    """Parse all top-level fields into cells, preserving order; null if not a JSON object."""
    return F.map_entries(_parse_strict_object(text, "MAP<STRING, STRING>")).cast(
        CELLS_SCHEMA
    )


def parse_tagged_cells(text: ColumnOrName) -> Column:
    """Parse like `parse_object_cells`, prefixing all keys and strings with `STRING_TAG`.

    The tag distinguishes `"7"` from `7`. Read the cells with `strip_tag` and `get_json_type`.
    """
    return parse_object_cells(
        F.regexp_replace(text, _JSON_STRING_PATTERN, f'"{STRING_TAG}$1"')
    )


def strip_tag(text: ColumnOrName) -> Column:
    """Remove the `STRING_TAG` prefix from a tagged cell's name or string value."""
    return F.substr(text, F.lit(len(STRING_TAG) + 1))


def get_json_type(value: ColumnOrName) -> Column:
    """Return the JSON type of a tagged cell's value."""
    first_char = F.substring(value, 1, 1)
    return (
        F.when(first_char.isNull(), "null")
        .when(first_char == STRING_TAG, "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def _split_members(body: Column) -> Column:
    """Split a valid object's single-line body (no outer braces) into `"name":value` strings."""

    def make_state(depth: Column, text: Column) -> Column:
        return F.struct(depth.alias("depth"), text.alias("text"))

    def consume_token(acc: Column, token: Column) -> Column:
        depth_delta = (
            F.when(token.isin("{", "["), 1).when(token.isin("}", "]"), -1).otherwise(0)
        )
        is_separator = (acc["depth"] == 0) & (token == ",")
        text = F.concat(acc["text"], F.when(is_separator, "\n").otherwise(token))
        return make_state(acc["depth"] + depth_delta, text)

    tokens = F.regexp_extract_all(
        body, F.lit(_JSON_STRING_PATTERN + r'|[^"{}\[\],]+|.'), 0
    )
    return F.split(
        F.aggregate(tokens, make_state(F.lit(0), F.lit("")), consume_token)["text"],
        "\n",
    )


def set_number_field(
    text: ColumnOrName, names: Column, name: str, number: Column
) -> Column:
    """Set the top-level field `name` to `number` in a valid JSON object, returned on one line.

    `names` lists the object's field names. Existing `name` fields are removed, and duplicate keys
    keep only their last occurrence. All other fields are preserved verbatim.
    """
    # In valid JSON, an unescaped line break can only be whitespace between tokens.
    body = F.regexp_replace(text, r"\A\s*\{|[\r\n]|\}\s*\z", "")

    def should_keep(_: Column, index: Column) -> Column:
        is_last = (
            F.array_position(F.reverse(names), names[index]) == F.size(names) - index
        )
        return is_last & (names[index] != name)

    has_conflict = F.size(F.array_union(names, F.array(F.lit(name)))) <= F.size(names)
    all_fields = F.when(F.size(names) > 0, F.array(body))
    retained_fields = F.when(
        has_conflict, F.filter(_split_members(body), should_keep)
    ).otherwise(all_fields)
    fields = F.concat(
        F.concat_ws(",", retained_fields, F.lit(f'"{name}":')), number.cast("string")
    )
    return F.when(names.isNotNull(), F.concat(F.lit("{"), fields, F.lit("}")))
