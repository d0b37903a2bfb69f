"""Numeric parsing and arithmetic helpers for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartpulse.functions import ColumnOrName, as_column

MONEY_TYPE = "DECIMAL(16,2)"
MONEY_TOTAL_TYPE = "DECIMAL(26,2)"

_DECIMAL_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"


def money(text: ColumnOrName) -> Column:
    """Parse a decimal amount, rounded half up to cents; null if it is malformed or overflows."""
    text = as_column(text)
    # Rescaling a number like 1e-999999999 would stall the task, and it rounds to zero anyway.
    is_negligible = F.abs(text.try_cast("double")) < 0.001
    return F.when(
        text.rlike(_DECIMAL_PATTERN),
        F.when(is_negligible, "0").otherwise(text).try_cast(MONEY_TYPE),
    )


def integer(text: ColumnOrName, data_type: str = "int") -> Column:
    """Parse an integer from ASCII digits; null if it is malformed or overflows `data_type`."""
    text = as_column(text)
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def money_sum(amount: ColumnOrName) -> Column:
    """Aggregate function: return the exact sum of non-null amounts, or 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TOTAL_TYPE)


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return a percentage rounded half up to one decimal place, or 0 if the denominator is 0."""
    per_mille = F.try_divide(as_column(numerator) * 1000.0, denominator)
    return F.coalesce(F.floor(per_mille + 0.5) / 10.0, F.lit(0.0))


def bucket_index(value: ColumnOrName, width: Column | int) -> Column:
    """Return the zero-based index of the fixed-width bucket containing the value."""
    return F.floor(as_column(value) / width)
