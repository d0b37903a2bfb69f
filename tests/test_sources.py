"""Tests for keyed tables, compaction, journals, topics and temporary storage."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cartpulse.functions.times import DAY_MS, MINUTE_MS
from cartpulse.schemas import MESSAGE_SCHEMA
from cartpulse.sources import compaction, files, scratch, topics
from cartpulse.sources.journal import Journal
from cartpulse.sources.replay import split_into_loads
from cartpulse.sources.warehouse import REVISION_COLUMNS, Table, Warehouse
from tests.support import (
    TODAY_OFFSET_SECONDS,
    create_df,
    timestamp_at,
    epoch_ms_at,
    collect_rows,
)

VERSIONED_TABLE = Table(
    "versioned", "id STRING, seq BIGINT, day INT", ("id",), ("seq",), ("day",)
)
REVISIONED_TABLE = Table(
    "revised", f"id STRING, amount INT, {REVISION_COLUMNS}", ("id",)
)


@pytest.fixture
def versioned(spark, output):
    """Return a table where key `moved` goes from day 1 to day 2, then gets a stale update."""
    table = Warehouse(spark, output).open(VERSIONED_TABLE)
    for batch in (
        [("moved", 2, 1), ("stays", 3, 1)],
        [("moved", 4, 2)],
        [("moved", 1, 3)],
    ):
        table.upsert(create_df(spark, batch, VERSIONED_TABLE.schema))
    return table


def test_table_is_empty_before_first_write(spark, output):
    table = Warehouse(spark, output).open(VERSIONED_TABLE)
    assert (
        collect_rows(table.read())
        == collect_rows(table.read([1]))
        == table.partitions()
        == []
    )


def test_row_is_visible_only_in_partition_of_latest_version(versioned):
    assert collect_rows(versioned.read()) == [("moved", 4, 2), ("stays", 3, 1)]
    ids_by_day = [collect_rows(versioned.read([day]), "id") for day in (1, 2, 3, 4)]
    assert ids_by_day == [[("stays",)], [("moved",)], [], []]


def test_partition_read_prunes_other_partitions(versioned):
    assert [
        Path(file).parent.name for file in versioned.versions([2]).inputFiles()
    ] == ["day=2"]
    assert {Path(file).parent.name for file in versioned.read([1]).inputFiles()} == {
        "day=1"
    }


def test_upsert_moves_row_back_to_previous_partition_and_is_idempotent(
    spark, versioned
):
    update_df = create_df(spark, [("moved", 5, 1)], VERSIONED_TABLE.schema)
    assert [versioned.upsert(update_df), versioned.upsert(update_df)] == [1, 0]
    assert collect_rows(versioned.read([1, 2])) == [("moved", 5, 1), ("stays", 3, 1)]


def count_returned_and_scanned_rows(df):
    """Return a filtered scan's result row count and the number of rows it read from files."""
    returned = len(df.collect())
    scan = df._jdf.queryExecution().executedPlan().collectLeaves()
    return returned, scan.head().metrics().apply("numOutputRows").value()


@pytest.mark.parametrize("write", ["upsert", "rebuild"])
def test_key_lookup_scans_at_most_one_page_per_key(spark, output, write):
    def make_df(count):
        return spark.range(count).selectExpr(
            "md5(string(id)) AS id", "id AS seq", "1 AS day"
        )

    table = Warehouse(spark, output).open(VERSIONED_TABLE)
    getattr(table, write)(make_df(100_000))
    returned, scanned = count_returned_and_scanned_rows(
        table.holding(make_df(5).select("id"))
    )
    assert returned == 5 and scanned <= 5 * files.PAGE_ROWS
    in_filter_threshold = int(
        spark.conf.get("spark.sql.parquet.pushdown.inFilterThreshold")
    )
    assert (
        table.holding(make_df(in_filter_threshold).select("id")).count()
        == in_filter_threshold
    )


@pytest.mark.parametrize("most_listed", [2, 100], ids=["joined", "listed"])
def test_key_lookup_matches_arbitrary_strings_exactly(
    spark, output, monkeypatch, most_listed
):
    def look_up(*ids, days=None):
        return collect_rows(
            table.holding(create_df(spark, zip(ids), "id STRING"), days), "id"
        )

    monkeypatch.setattr("cartpulse.operators.joins.MOST_LISTED_KEYS", most_listed)
    keys = ["", "a", "it's", "back\\", "${x}", "手机\U0001f4f1", "\0", "z" * 20_000]
    stored_rows = [(key, 1, 1) for key in [*keys, "A", "a ", "z" * 19_999, None]]
    table = Warehouse(spark, output).open(VERSIONED_TABLE)
    table.upsert(create_df(spark, stored_rows, VERSIONED_TABLE.schema))
    assert look_up(*keys, *keys, "absent", None) == sorted(zip(keys))
    assert look_up() == look_up(None) == look_up(*keys, days=[2]) == []


def test_sync_writes_only_changes_within_scope(spark, output):
    table = Warehouse(spark, output).open(REVISIONED_TABLE)

    def sync(rows, scope=None):
        return table.sync(create_df(spark, rows, "id STRING, amount INT"), scope=scope)

    assert sync([("a", 1), ("b", None), ("c", 3)]) == 3
    assert sync([("a", 1), ("b", None), ("c", 3)]) == 0
    assert sync([("a", 5)], lambda stored_df: stored_df.filter("id <> 'c'")) == 2
    assert collect_rows(table.read(), "id", "amount") == [("a", 5), ("c", 3)]
    assert sync([("a", 5), ("b", None), ("c", 3)]) == 1
    assert collect_rows(table.read(), "id", "amount") == [
        ("a", 5),
        ("b", None),
        ("c", 3),
    ]


def test_compaction_preserves_current_rows_and_allows_later_upserts(spark, versioned):
    rows_before = collect_rows(versioned.read())
    compaction.compact(versioned)
    assert collect_rows(versioned.versions()) == rows_before
    assert len(versioned.versions().inputFiles()) == 2
    versioned.upsert(create_df(spark, [("stays", 9, 2)], VERSIONED_TABLE.schema))
    assert collect_rows(versioned.read()) == [("moved", 4, 2), ("stays", 9, 2)]


def test_compaction_aborts_on_concurrent_write(spark, versioned, monkeypatch):
    original_fingerprint = compaction._fingerprint

    def upsert_then_fingerprint(df):
        versioned.upsert(create_df(spark, [("new", 8, 1)], VERSIONED_TABLE.schema))
        return original_fingerprint(df)

    monkeypatch.setattr(compaction, "_fingerprint", upsert_then_fingerprint)
    with pytest.raises(compaction.CompactionError):
        compaction.compact(versioned)
    assert versioned.path == versioned.home
    assert collect_rows(versioned.read(), "id") == [("moved",), ("new",), ("stays",)]


@pytest.mark.parametrize(
    "origin", [0, epoch_ms_at(TODAY_OFFSET_SECONDS)], ids=["long ago", "today"]
)
def test_journal_reads_only_requested_time_ranges(spark, output, origin):
    def make_df(*minutes):
        return create_df(
            spark, [(origin + minute * MINUTE_MS,) for minute in minutes], "ts BIGINT"
        )

    def append_and_read(*minutes):
        return journal.read(journal.append(make_df(*minutes)), 10 * MINUTE_MS)

    journal = Journal(spark, output, "ts BIGINT")
    journal.append(make_df(-1500, -6, -5, 19, 20, 900, 1500))
    nearby_df = append_and_read(9)
    assert (
        collect_rows(nearby_df) == collect_rows(make_df(-5, 9, 19))
        and len(nearby_df.inputFiles()) == 3
    )
    assert collect_rows(append_and_read()) == []
    sparse_df = make_df(*range(3000, 6000, 30))
    result_df = journal.read(journal.append(sparse_df))
    assert (
        collect_rows(result_df) == collect_rows(sparse_df)
        and len(result_df.inputFiles()) < 20
    )


def test_journal_compacts_only_small_files_from_current_run(spark, output, monkeypatch):
    def list_paths():
        return {
            file.removeprefix("file://")
            for file in journal.read([0], DAY_MS).inputFiles()
        }

    monkeypatch.setattr("cartpulse.sources.journal.MERGED_APPENDS", 3)
    previous_journal, journal = (
        Journal(spark, output, "id INT, ts BIGINT", "id") for _ in range(2)
    )
    previous_journal.append(create_df(spark, rows := [(0, 0)], journal.schema))
    previous_paths, file_counts = list_paths(), []
    for i in range(1, 5):
        batch = [(i, i), (-i, i), (i, -DAY_MS)]
        journal.append(create_df(spark, batch, journal.schema))
        journal.merge_recent()
        rows += batch
        file_counts.append(len(list_paths()))
    assert file_counts == [3, 5, 3, 5] and previous_paths < list_paths()
    assert collect_rows(journal.read([0], DAY_MS)) == sorted(rows)
    for path in list_paths():
        ids = pq.ParquetFile(path).read()["id"].to_pylist()
        assert ids == sorted(ids)


def test_journal_deduplicates_across_any_number_of_batches(spark, output):
    def deduplicate(batch_id, *rows):
        batch_df = create_df(spark, rows, "seq BIGINT, ts BIGINT")
        with journal.first_deliveries(batch_df, ["seq"], batch_id) as deduplicated_df:
            return collect_rows(deduplicated_df, "seq")

    journal = Journal(
        spark, output, "seq BIGINT, ts BIGINT, batch_id BIGINT", key="seq"
    )
    assert deduplicate(0, (1, 0), (1, 0)) == deduplicate(0, (1, 0)) == [(1,)]
    assert deduplicate(10**9, (1, 0), (2, 0), (3, 900 * DAY_MS)) == [(2,), (3,)]


def test_publish_batch_is_idempotent_after_partial_failure(spark, output, monkeypatch):
    def move_one_then_fail(session, paths, folder, levels):
        original_move_into(session, paths[:1], folder, levels)
        raise OSError("made-up failure")

    messages_df = create_df(
        spark,
        [(n, 0, timestamp_at(0), "{}", f"t{n}") for n in range(3)],
        MESSAGE_SCHEMA,
    )
    original_move_into = files.move_into
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "move_into", move_one_then_fail)
        topics.publish_batch(messages_df, output, "0")
    for _ in range(2):
        topics.publish_batch(messages_df, output, "0")
    assert collect_rows(topics.read_messages(spark, output)) == collect_rows(
        messages_df
    )


def test_split_into_loads_returns_each_row_once_in_order(spark):
    sequence_numbers = [2**60 + 3 * i for i in range(900)]
    loads = split_into_loads(create_df(spark, zip(sequence_numbers), "seq BIGINT"), 3)
    assert len(loads) == 3
    assert [
        seq for load_df in loads for (seq,) in collect_rows(load_df)
    ] == sequence_numbers


def test_messages_round_trip_through_kafka_records(spark):
    messages_df = create_df(
        spark, [(7, 2, timestamp_at(1.000001), '{"id":"é"}', "order")], MESSAGE_SCHEMA
    )
    broker_columns = {
        "offset": F.lit(99),
        "partition": F.lit(4),
        "timestamp": F.lit(timestamp_at(5)),
    }
    records_df = topics.to_kafka_records(messages_df).withColumns(broker_columns)
    assert collect_rows(topics.from_kafka_records(records_df)) == collect_rows(
        messages_df
    )
    headerless_df = records_df.withColumn("headers", F.slice("headers", 1, 0))
    assert collect_rows(
        topics.from_kafka_records(headerless_df), "seq", "row_index"
    ) == [(99, 4)]


def test_temporary_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    with scratch.temporary_tables():
        materialized_df = scratch.materialize(spark.range(3))
        file = Path(materialized_df.inputFiles()[0].removeprefix("file://"))
        assert (
            file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and file.exists()
        )
    assert not file.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(sparkContext=context, conf={}))
