"""Quarantine for batch jobs: rejected records are stored in full for inspection."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartpulse.schemas import POSITION, POSITION_COLUMNS
from cartpulse.sources.warehouse import Table, Warehouse


def get_rejects_table(job: str) -> Table:
    """Return the table for a batch job's rejected records. Keys are stable across reruns."""
    schema = f"feed STRING, {POSITION_COLUMNS}, reason STRING, record STRING"
    return Table(
        f"quarantine/{job}", schema, keys=("feed", *POSITION), version=("reason",)
    )


def quarantine_records(
    warehouse: Warehouse, job: str, rejected: Mapping[str, DataFrame]
) -> None:
    """Upsert each feed's rejected records as JSON. Records must have a position and a `reason`."""
    serialized = [
        records.select(
            F.lit(feed).alias("feed"),
            *POSITION,
            "reason",
            F.to_json(F.struct(*records.drop("reason").columns)).alias("record"),
        )
        for feed, records in rejected.items()
    ]
    warehouse.open(get_rejects_table(job)).upsert(
        reduce(DataFrame.unionByName, serialized)
    )
