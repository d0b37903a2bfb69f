"""Tests for the log collector, CDC router, archive and snapshots. Malformed inputs are synthetic."""

import json

from cartpulse.plans.ingest.archive import replay_archive
from cartpulse.plans.ingest.audits import log_field_drift
from cartpulse.plans.ingest.changes import route_changes
from cartpulse.plans.ingest.messages import topic_quarantine
from cartpulse.plans.ingest.rejects import get_rejects_table
from cartpulse.plans.ingest.snapshots import SNAPSHOTS, merge_changes
from cartpulse.sources.records import Records
from cartpulse.sources.topics import read_messages
from cartpulse.sources.warehouse import Warehouse
from cartpulse.streaming.ingest import change_router_stream, log_collector_stream
from tests.support import (
    DAY,
    change,
    db_timestamp_at,
    message,
    timestamp_at,
    epoch_ms_at,
    collect_rows,
    read_text_lines,
)

EDGE_CASE_BODIES = [
    "{}",
    ' {"type" : "startup",\r\n "mid": 7 }\n',
    '{"ts":"client","load":0.10,"ext":{"ts":7,"tags":["a",null]},"note":null}',
    '{"type":"event","mid":"old","type":"startup","mid":"new"}',
    '{"ts":1,"ext":{"k":1,"k":2}}',
    '{"ts":1}',
    '{"big":123456789012345678901234567890123456789012345,"t\\u0073":[1,{"a":"],"}],"far":1e400}',
    '{"type":"Startup","big":123456789012345678901234567890123456789012345,"text":"a\\nb} "}',
]


def requests(bodies, first_id=0, seconds=0.0015):
    return [
        {
            "request_id": first_id + index,
            "received_at": timestamp_at(seconds),
            "log_string": body,
        }
        for index, body in enumerate(bodies)
    ]


def test_archive_replay_matches_collector_output(spark, sample, output):
    logs_df = log_collector_stream(spark, sample.path, output)
    sample.assert_defined(logs_df.drop("message"), "collected_logs")
    bodies = dict(
        sample.query("SELECT request_id, log_string FROM log_requests").fetchall()
    )
    published = logs_df.collect()
    for log in published:
        assert json.loads(log.message) == {
            **json.loads(bodies[log.request_id]),
            "ts": log.ts,
        }
    quarantined_df = read_messages(spark, f"{output}/topics/logs", ["quarantine"])
    assert len(published) + quarantined_df.count() == len(bodies)

    archive_path = f"{output}/log_archive"
    recovery_path = f"{output}/recovered"
    assert sorted(read_text_lines(archive_path)) == sorted(
        log.message for log in published
    )
    single_day_df = replay_archive(spark, archive_path, recovery_path, DAY, DAY)
    assert collect_rows(single_day_df, "log_date", "topic") == [
        (DAY, "event"),
        (DAY, "startup"),
    ]
    sample.assert_defined(
        replay_archive(spark, archive_path, recovery_path), "logs_by_day_and_topic"
    )
    positions_df = read_messages(spark, recovery_path).select("seq", "row_index")
    assert positions_df.distinct().count() == len(published)


def test_collector_modifies_only_timestamp_and_resumes_after_restart(
    spark, shop, output
):
    shop.land("log_requests", requests(EDGE_CASE_BODIES))
    log_collector_stream(spark, shop.path, output)
    shop.land(
        "log_requests",
        requests([*EDGE_CASE_BODIES, None, "{} trailing"], len(EDGE_CASE_BODIES)),
    )
    logs_df = log_collector_stream(spark, shop.path, output)
    shop.assert_defined(logs_df.drop("message"), "collected_logs")
    payloads = [
        json.loads(text) for _, text in collect_rows(logs_df, "request_id", "message")
    ]
    assert (
        payloads
        == [{**json.loads(body), "ts": epoch_ms_at(0.001)} for body in EDGE_CASE_BODIES]
        * 2
    )
    assert len(read_text_lines(f"{output}/log_archive")) == 2 * len(EDGE_CASE_BODIES)
    shop.assert_defined(log_field_drift(spark, shop.path), "log_field_drift")


def test_router_publishes_row_values_as_json(spark, sample):
    routed_df = change_router_stream(spark, sample.path)
    sample.assert_defined(routed_df.drop("message"), "routed_changes")
    for row in routed_df.collect():
        assert json.loads(row.message) == dict(zip(row.col_names, row.col_values))


def test_router_drops_unrouted_changes_and_deduplicates_after_restart(
    spark, shop, output
):
    tables = ["order_info", "order_detail", "user_info", "cart"]
    operations = ["INSERT", "UPDATE"]
    entries = [change(0, table, op, id="1") for table in tables for op in operations]
    shop.land("change_entries", [*entries, change(0, "user_info", "INSERT")])
    change_router_stream(spark, shop.path, output)
    shop.land(
        "change_entries",
        [*entries, change(-9_000_000, "order_info", "INSERT", id="late")],
    )
    topics = [
        topic
        for (topic,) in collect_rows(
            change_router_stream(spark, shop.path, output), "topic"
        )
    ]
    assert topics == ["order", "order", "order_detail", "user", "user"]


def test_invalid_messages_are_quarantined_with_first_failure_reason(
    spark, shop, output
):
    messages_by_reason = {
        "unknown_topic": {**message("Order", 0), "payload": None},
        "not_json_object": {**message("user", 0), "payload": '{"id":"1"'},
        "missing_key": message("event", 0, mid="", ts="soon"),
        "bad_time": message("startup", 0, mid="m", ts=1.5),
        "bad_value": message(
            "order", 0, id="1", create_time=db_timestamp_at(0), total_amount="12,50"
        ),
    }
    other_messages = [
        message("", 0),
        message("a/b=c", 0),
        message("event", 0, mid="m", ts=" 5", extra=[]),
    ]
    shop.land("topic_messages", [*messages_by_reason.values(), *other_messages] * 2)
    quarantined_df = topic_quarantine(spark, shop.path, output)
    assert [reason for _, reason in collect_rows(quarantined_df, "seq", "reason")][
        :5
    ] == list(messages_by_reason)
    shop.assert_defined(quarantined_df, "topic_quarantine")
    assert collect_rows(spark.read.parquet(f"{output}/typed/event"), "mid", "ts") == [
        ("m", 5)
    ]
    assert collect_rows(
        spark.read.parquet(f"{output}/typed/order"), "total_amount"
    ) == [(None,)]


def test_stale_changes_do_not_overwrite_updates_or_restore_deleted_rows(
    spark, shop, output
):
    older_changes = [
        change(0, "user_info", "INSERT", id=user_id, level="1")
        for user_id in ("gone", "kept", "")
    ]
    newer_changes = [
        change(1, "user_info", "DELETE", {"id": "gone"}),
        change(1, "user_info", "UPDATE", id="kept", level="2"),
    ]
    shop.land("change_entries", older_changes + newer_changes)
    warehouse = Warehouse(spark, output)
    entries_df = Records(spark, shop.path).table("change_entries")
    for batch_filter in "op <> 'INSERT'", "op = 'INSERT'", "op = 'INSERT'":
        merge_changes(warehouse, entries_df.filter(batch_filter))
    assert collect_rows(warehouse.open(SNAPSHOTS).read(), "col_values") == [
        (("kept", "2"),)
    ]
    assert warehouse.open(get_rejects_table("snapshots")).read().count() == 1


def test_subscription_pattern_must_match_entire_qualified_table_name(spark, shop):
    def get_routed_topics(pattern):
        entries_df = Records(spark, shop.path).table("change_entries")
        return [
            topic
            for (topic,) in collect_rows(
                route_changes(entries_df, tables=pattern), "topic"
            )
        ]

    tables = "order_info", "order_detail", "user_info"
    shop.land(
        "change_entries", [change(0, table, "INSERT", id="1") for table in tables]
    )
    assert get_routed_topics(r"shop\.order_.*") == ["order", "order_detail"]
    assert get_routed_topics(r"shop\.order|order_info|shop\.user_info") == ["user"]
