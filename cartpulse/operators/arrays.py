"""Per-row counts of array elements, computed without a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_counts(df: DataFrame, array_col: str, output_col: str) -> DataFrame:
    """Explode an array into one row per distinct value (`output_col`), with its `frequency`.

    `is_first` marks one row per array. Empty and null arrays produce no rows.
    """

    def index_if_run_start(value: Column, index: Column) -> Column:
        return F.when(~value.eqNullSafe(F.get(array_col, index - 1)), index)

    runs = df.withColumn(array_col, F.sort_array(array_col)).withColumn(
        "_starts", F.array_compact(F.transform(array_col, index_if_run_start))
    )
    # With a non-outer explode, Spark would compute the arrays again just to filter out empty ones.
    exploded = runs.select("*", F.posexplode_outer("_starts").alias("_run", "_start"))
    run_end = F.coalesce(F.get("_starts", F.col("_run") + 1), F.size(array_col))
    return exploded.filter(F.col("_start").isNotNull()).select(
        *df.drop(array_col).columns,
        F.get(array_col, "_start").alias(output_col),
        (run_end - F.col("_start")).alias("frequency"),
        (F.col("_run") == 0).alias("is_first"),
    )
