"""JVM-native column expressions that tolerate malformed input and ignore the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a `Column`, returning an existing `Column` unchanged."""
    return F.col(value) if isinstance(value, str) else value


def evaluate_once(expr: Column) -> Column:
    """Wrap an expression so it is evaluated once per row, regardless of downstream filters.

    Predicate pushdown inlines a plain expression into every pushed filter, which would re-parse a
    message for each field tested. A generator acts as a pushdown barrier.
    """
    return F.explode(F.array(expr))
