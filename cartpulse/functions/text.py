"""String helpers for missing values, phone number masking and search tokenization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartpulse.functions import ColumnOrName, as_column

UNKNOWN = "unknown"
PHONE_MASK = "*******"

HAN_CHARACTER_PATTERN = r"\p{IsHan}"
NON_HAN_WORD_PATTERN = r"[\p{L}\p{N}&&[^\p{IsHan}]]+"


def non_empty(column: ColumnOrName, *other_columns: ColumnOrName) -> Column:
    """Check that all columns are non-null and non-empty. Use `is_missing` for the negation."""
    is_non_empty = as_column(column) != ""
    return is_non_empty & non_empty(*other_columns) if other_columns else is_non_empty


def is_missing(text: ColumnOrName) -> Column:
    """Check whether the string is null or empty."""
    return F.coalesce(text, F.lit("")) == ""


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace empty strings with null so that count and set aggregations ignore them."""
    return F.when(non_empty(text), as_column(text))


def fill_unknown(text: ColumnOrName) -> Column:
    """Replace null or empty strings with "unknown" for use as report labels."""
    return F.when(non_empty(text), as_column(text)).otherwise(UNKNOWN)


def count_distinct_non_empty(text: ColumnOrName) -> Column:
    """Aggregate function: return the exact count of distinct non-empty values."""
    return F.count_distinct(null_if_empty(text))


def mask_phone_prefix(phone: ColumnOrName) -> Column:
    """Mask the first seven characters: `*******9683`."""
    return F.concat(F.lit(PHONE_MASK), F.substr(phone, F.lit(len(PHONE_MASK) + 1)))


def mask_phone_suffix(phone: ColumnOrName) -> Column:
    """Mask all but the first four characters: `1381*******`.

    Combined with `mask_phone_prefix`, this reveals eight of a number's eleven digits, so expose
    only one of the two formats to each audience.
    """
    return F.concat(F.substring(phone, 1, 4), F.lit(PHONE_MASK))


def tokenize_for_search(text: ColumnOrName) -> Column:
    """Split text into lowercase tokens: single Han characters and alphanumeric sequences."""
    return F.regexp_extract_all(
        F.lower(text), F.lit(f"{HAN_CHARACTER_PATTERN}|{NON_HAN_WORD_PATTERN}"), 0
    )
