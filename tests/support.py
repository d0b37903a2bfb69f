"""Test data builders and assertion helpers. All IDs, names and phone numbers are synthetic."""

import datetime
import itertools
import json
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartpulse.definitions import build_definition_query
from cartpulse.schemas import TABLES

DAY = datetime.date(2024, 1, 15)
MIDNIGHT = datetime.datetime(2024, 1, 15, tzinfo=datetime.UTC)

# Offset from `DAY` to the start of the current UTC day, for tests that must also pass on live data.
TODAY_OFFSET_SECONDS = (datetime.datetime.now(datetime.UTC) - MIDNIGHT).days * 86_400

_position_counter = itertools.count(1)


def timestamp_at(seconds: float) -> datetime.datetime:
    """Return the UTC timestamp `seconds` after the start of `DAY`."""
    return MIDNIGHT + datetime.timedelta(seconds=seconds)


def epoch_ms_at(seconds: float) -> int:
    """Return `timestamp_at(seconds)` in epoch milliseconds."""
    return round(timestamp_at(seconds).timestamp() * 1000)


def db_timestamp_at(seconds: float) -> str:
    """Return `timestamp_at(seconds)` in the source database's timestamp format."""
    return f"{timestamp_at(seconds):%Y-%m-%d %H:%M:%S}"


def record(seconds: float, **fields) -> dict:
    """Build a record table row with a monotonically increasing sequence number."""
    return {
        "seq": next(_position_counter),
        "ts": epoch_ms_at(seconds),
        "arrived_at": timestamp_at(seconds),
        **fields,
    }


def make_coupon_claim(seconds: float, uid: str, mid: str = "m", **fields) -> dict:
    """Build a coupon claim event."""
    return record(seconds, mid=mid, uid=uid, evid="coupon", **fields)


def order(seconds: float, order_id: str, **fields) -> dict:
    """Build an order record whose `create_time` defaults to its event time."""
    return record(
        seconds, **{"id": order_id, "create_time": db_timestamp_at(seconds), **fields}
    )


def message(topic: str, seconds: float, **fields) -> dict:
    """Build a topic message with `fields` as its JSON payload."""
    payload = json.dumps(fields)
    return {
        "seq": next(_position_counter),
        "topic": topic,
        "sent_at": timestamp_at(seconds),
        "payload": payload,
    }


def change(
    seconds: float, table: str, op: str, before: dict | None = None, **after
) -> dict:
    """Build a CDC event for one row of the shop database."""

    def to_row_image(values: dict) -> list[dict]:
        return [
            {"col_name": name, "col_value": value} for name, value in values.items()
        ]

    images = [
        {"before_cols": to_row_image(before or {}), "after_cols": to_row_image(after)}
    ]
    entry = {"entry_type": "ROWDATA", "db_name": "shop", "table_name": table, "op": op}
    return record(seconds, row_data=images, **entry)


def _to_arrow_table(rows: list[dict], schema: str) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))


def create_df(spark, rows, schema: str) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema."""
    names = StructType.fromDDL(schema).names
    return spark.createDataFrame(
        _to_arrow_table([dict(zip(names, row)) for row in rows], schema)
    )


def _normalize_value(value):
    if isinstance(value, float):
        return float(f"{value:.9g}")
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime.datetime) and value.tzinfo:
        return value.astimezone(datetime.UTC).replace(tzinfo=None)
    return value


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = (_normalize_value(list(row.values())) for row in table.to_pylist())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_rows_equal(actual, expected) -> None:
    """Assert that two collections have the same rows, ignoring order but counting duplicates."""
    actual, expected = (
        Counter(map(_normalize_value, rows)) for rows in (actual, expected)
    )
    missing = list(expected - actual)
    unexpected = list(actual - expected)
    assert (
        not missing and not unexpected
    ), f"missing {missing[:3]}, surplus {unexpected[:3]}"


def _run_and_get_stages(spark, action) -> list:
    """Run an action and return the metrics for each of its stages."""
    sc = spark.sparkContext
    job_group = f"measured-{next(_position_counter)}"
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return _get_job_group_stages(sc, job_group)


def _get_job_group_stages(sc, job_group: str) -> list:
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    return list(map(sc._jsc.sc().statusStore().lastStageAttempt, stage_ids))


def measure_max_stage_tasks(df: DataFrame) -> int:
    """Collect a DataFrame and return the maximum task count across its stages."""
    return max(
        stage.numTasks() for stage in _run_and_get_stages(df.sparkSession, df.collect)
    )


def measure_shuffle_bytes(spark, action) -> int:
    """Run an action and return its total shuffle write bytes."""
    return sum(
        stage.shuffleWriteBytes() for stage in _run_and_get_stages(spark, action)
    )


def count_scanned_rows_by_stage(spark, query) -> list[int]:
    """Wait for a streaming query to finish and return the nonzero input row counts per stage."""
    query.awaitTermination()
    stages = _get_job_group_stages(spark.sparkContext, str(query.runId))
    return [row_count for stage in stages if (row_count := stage.inputRecords())]


def count_scanned_rows(spark, query) -> int:
    """Wait for a streaming query to finish and return the total rows scanned across batches."""
    return sum(count_scanned_rows_by_stage(spark, query))


def read_text_lines(folder: str | Path) -> list[str]:
    """Recursively read the lines of all Spark text part files under a directory."""
    texts = (
        path.read_text(encoding="utf-8") for path in Path(folder).rglob("part-*.txt")
    )
    return [line for text in texts for line in text.split("\n")[:-1]]


class Shop:
    """A directory of Parquet tables readable by both the Spark jobs and DuckDB."""

    def __init__(self, folder: Path):
        self.folder = folder
        self.path = str(folder)

    @classmethod
    def empty(cls, folder: Path) -> "Shop":
        """Create a dataset with an empty directory for each table."""
        for table in TABLES:
            (folder / f"{table}.parquet").mkdir(parents=True)
        return cls(folder)

    def location(self, table: str) -> Path:
        """Return the path to a table's Parquet file or directory."""
        return self.folder / f"{table}.parquet"

    def land(self, table: str, rows: list[dict] | pa.Table) -> None:
        """Append rows to a table as one Parquet file. Missing columns are null."""
        rows = (
            rows if isinstance(rows, pa.Table) else _to_arrow_table(rows, TABLES[table])
        )
        pq.write_table(
            rows, self.location(table) / f"{next(_position_counter)}.parquet"
        )

    def query(self, sql: str, *definitions: str) -> duckdb.DuckDBPyConnection:
        """Run SQL in DuckDB against the tables and the named SQL definitions."""
        connection = duckdb.connect()
        for table in TABLES:
            location = self.location(table)
            files = (
                list(location.glob("*.parquet")) if location.is_dir() else [location]
            )
            if files:
                connection.read_parquet(list(map(str, files))).create_view(table)
            else:
                connection.register(table, _to_arrow_table([], TABLES[table]))
        for name in definitions:
            connection.execute(f"CREATE TABLE {name} AS {build_definition_query(name)}")
        return connection.execute(sql)

    def assert_defined(self, df: DataFrame, name: str) -> None:
        """Assert that `df` has exactly the columns and rows of the named SQL definition."""
        expected = self.query(build_definition_query(name))
        assert df.columns == [column[0] for column in expected.description]
        assert_rows_equal(collect_rows(df), expected.fetchall())
