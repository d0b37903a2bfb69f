"""Tests for streaming jobs with late data, restarts, batch failures and continuous execution."""

import datetime
import json
import time
from dataclasses import replace
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cartpulse.plans.abuse.alerts import ALERT_COLUMNS, ALERTS
from cartpulse.plans.activity.daily_actives import DAILY_ACTIVE_COLUMNS, DAILY_ACTIVES
from cartpulse.plans.dashboard import reports
from cartpulse.plans.orders.store import ORDER_COLUMNS, ORDERS
from cartpulse.plans.sales.detail import SALE_COLUMNS, SALES
from cartpulse.plans.sales.users import repair_sale_buyers
from cartpulse.sources.warehouse import KeyedTable, Warehouse
from cartpulse.streaming import (
    alerts,
    devices,
    end_to_end,
    monitoring,
    orders,
    payments,
    products,
    sales,
)
from cartpulse.streaming.consumer import get_progress_table
from cartpulse.streaming.deployment import Deployment
from cartpulse.streaming.job import Job
from tests.support import (
    DAY,
    TODAY_OFFSET_SECONDS,
    change,
    make_coupon_claim,
    db_timestamp_at,
    create_df,
    message,
    timestamp_at,
    measure_max_stage_tasks,
    epoch_ms_at,
    order,
    record,
    collect_rows,
    count_scanned_rows,
    count_scanned_rows_by_stage,
)

DAY_SECONDS = 86_400


def fail_after_writing(monkeypatch, table, run_job):
    """Run a job, injecting a failure after it writes to `table` but before the batch commits."""
    original_upsert = KeyedTable.upsert

    def upsert_then_fail(keyed_table, df):
        rows_written = original_upsert(keyed_table, df)
        if keyed_table.table == table:
            raise OSError("made-up failure")
        return rows_written

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", upsert_then_fail)
        run_job()


def test_topic_jobs_produce_same_tables_for_out_of_order_batches(
    spark, sample, shop, output
):
    messages = pq.read_table(sample.location("topic_messages"))
    for start in (1, 0):
        shop.land("topic_messages", messages.take(list(range(start, len(messages), 2))))
    progress_df = monitoring.stream_progress_metrics(
        spark, shop.path, output, batches=2
    )

    for table, columns, name in [
        (DAILY_ACTIVES, DAILY_ACTIVE_COLUMNS, "daily_active_stream"),
        (ALERTS, ALERT_COLUMNS, "coupon_alert_stream"),
        (ORDERS, ORDER_COLUMNS, "order_amount_stream"),
        (SALES, SALE_COLUMNS, "sale_detail_stream"),
    ]:
        shop.assert_defined(
            Warehouse(spark, output).open(table).read().select(*columns), name
        )

    metrics = {(row.job, row.batch_id): row for row in progress_df.collect()}
    for job in monitoring.JOB_TOPICS:
        assert metrics[job, 0].backlog_rows == metrics[job, 1].rows_read > 0
        assert metrics[job, 1].backlog_rows == 0
    assert (
        0
        < metrics["coupon_alerts", 1].rows_filtered
        < metrics["coupon_alerts", 1].rows_read
    )
    recorded_progress = collect_rows(progress_df)
    shop.land("topic_messages", messages)
    topics_path = str(shop.location("topic_messages"))
    assert (
        collect_rows(monitoring.job_progress(spark, topics_path, output))
        == recorded_progress
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (devices.new_device_stream, "startup_log"),
        (alerts.account_hopping_stream, "event_log"),
        (end_to_end.changes_to_dashboard, "change_entries"),
    ],
)
def test_restart_with_overlapping_input_has_no_data_loss_or_duplicates(
    spark, sample, shop, output, job, table
):
    rows = pq.read_table(sample.location(table))
    shop.land(table, rows.take(list(range(0, len(rows), 2))))
    job(spark, shop.path, output)
    shop.land(table, rows)
    result_df = job(spark, shop.path, output)
    shop.assert_defined(result_df, job.__name__)


@pytest.mark.parametrize("origin", [0, TODAY_OFFSET_SECONDS], ids=["long ago", "today"])
def test_account_hopping_aggregates_hourly_window_across_batches(
    spark, shop, output, origin
):
    def make_claims(uid, *minutes):
        return [
            make_coupon_claim(origin + 60 * minute, uid, f"m{minute}")
            for minute in minutes
        ]

    first_batch = make_claims("slow", 5) + make_claims("fast", 1, 2, 3)
    last_batch = make_claims("slow", 45) + make_claims("fast", 45)
    for batch in first_batch, make_claims("slow", 25), last_batch:
        shop.land("event_log", batch)
        alerts_df = alerts.account_hopping_stream(spark, shop.path, output)
    assert collect_rows(alerts_df, "uid", "claims") == [("fast", 4), ("slow", 3)]


def test_daily_actives_keep_earliest_launch(spark, shop, output):
    def make_launch(hours, uid):
        return message("startup", 0, mid="m", uid=uid, ts=epoch_ms_at(hours * 3600))

    for batch in (
        [make_launch(10, "a")],
        [make_launch(9.5, 7), make_launch(24, "c")],
        [make_launch(11, "d")],
    ):
        shop.land("topic_messages", [*batch, message("startup", 0, mid="no time")])
        actives_df = devices.daily_active_stream(spark, shop.path, output)
    assert collect_rows(actives_df, "uid", "log_hour") == [("7", "09"), ("c", "00")]
    progress_df = (
        Warehouse(spark, output).open(get_progress_table("daily_actives")).read()
    )
    counts = collect_rows(
        progress_df, "batch_id", "rows_read", "rows_rejected", "rows_stored"
    )
    assert counts == [(0, 2, 1, 1), (1, 3, 1, 2), (2, 2, 1, 0)]
    quarantined_df = spark.read.parquet(f"{output}/quarantine/daily_actives")
    assert collect_rows(quarantined_df, "reason") == [("bad_time",)] * 3


def test_late_claim_raises_alert_and_late_view_retracts_it(spark, shop, output):
    def count_alerts_after(*events):
        # The claims span midnight, so they fall into two journal partitions.
        payloads = [
            {"mid": "m", "ts": epoch_ms_at(seconds - 15), "evid": evid, "uid": seconds}
            for seconds, evid in events
        ]
        shop.land(
            "topic_messages", [message("event", 0, **payload) for payload in payloads]
        )
        alerts_df = alerts.coupon_alert_stream(spark, shop.path, output)
        shop.assert_defined(alerts_df, "coupon_alert_stream")
        return alerts_df.count()

    assert (
        count_alerts_after(
            (10, "coupon"), (30, "coupon"), (90 * DAY_SECONDS, "addCart")
        )
        == 0
    )
    # Claims at -5, 5 and 15 seconds share the windows ending at 20 to 295 seconds (five minutes).
    assert count_alerts_after((20, "coupon")) == 5
    assert count_alerts_after((100, "clickItem")) == 2


def test_alert_batch_has_no_redundant_scans(spark, shop, output):
    claims = [
        message("event", 0, mid="m", evid="coupon", uid=uid, ts=epoch_ms_at(0))
        for uid in "abc"
    ]
    shop.land("topic_messages", claims)
    deployment = Deployment.draining(
        spark, str(shop.location("topic_messages")), output
    )
    required_scans = {
        "input": 1,
        "parsed batch": 6,
        "suspects": 2,
        "evidence": 3,
        "progress": 1,
    }
    assert (
        0
        < len(
            count_scanned_rows_by_stage(spark, alerts.start_coupon_alerts(deployment))
        )
        <= sum(required_scans.values())
    )


def test_alerts_and_filtered_counts_with_missing_values_and_duplicates(
    spark, shop, output
):
    def make_event(uid, evid="coupon", mid="m", seconds=0):
        return message("event", 0, mid=mid, uid=uid, evid=evid, ts=epoch_ms_at(seconds))

    first_batch = [
        make_event("a"),
        make_event("b"),
        make_event(None),
        make_event(""),
        make_event("c", mid=None),
    ]
    second_batch = [
        make_event("c"),
        make_event("d", None),
        make_event("a", mid="other"),
        make_event("e", seconds=9000),
    ]
    for batch in (
        first_batch,
        [*second_batch, *second_batch, first_batch[0]],
        [make_event("f", "addCart"), make_event("g", mid="")],
    ):
        shop.land("topic_messages", batch)
        alerts_df = alerts.coupon_alert_stream(spark, shop.path, output)
        shop.assert_defined(alerts_df, "coupon_alert_stream")
    progress_df = (
        Warehouse(spark, output).open(get_progress_table("coupon_alerts")).read()
    )
    counts = collect_rows(
        progress_df, "batch_id", "rows_rejected", "rows_filtered", "rows_stored"
    )
    assert counts == [(0, 1, 4, 0), (1, 0, 4, 5), (2, 1, 0, 5)]


def test_orders_and_lines_join_across_batches_and_reflect_buyer_updates(
    spark, shop, output
):
    def make_line(seconds, line_id):
        return message(
            "order_detail", seconds, id=line_id, order_id="o", order_price="1.005"
        )

    shop.land(
        "topic_messages",
        [make_line(-3600, "early"), make_line(-3600.000001, "too early")],
    )
    assert sales.sale_detail_stream(spark, shop.path, output).isEmpty()
    shop.land(
        "topic_messages",
        [message("order", 0, id="o", user_id="u", create_time=db_timestamp_at(0))],
    )
    sales.sale_detail_stream(spark, shop.path, output)
    shop.land(
        "topic_messages",
        [make_line(3600, "late"), message("user", 0, id="u", gender="F")],
    )
    sales_df = sales.sale_detail_stream(spark, shop.path, output)
    assert collect_rows(sales_df, "order_detail_id", "user_gender") == [
        ("early", "F"),
        ("late", "F"),
    ]
    assert repair_sale_buyers(spark, output, DAY).isEmpty()

    shop.land("topic_messages", [message("user", 0, id="u", gender="M")])
    deployment = Deployment.draining(
        spark, str(shop.location("topic_messages")), output
    )
    sales.start_pairing(deployment).awaitTermination()
    table = deployment.warehouse.open(SALES)
    shop.assert_defined(table.read([DAY]).select(*SALE_COLUMNS), "sale_detail_stream")
    assert table.versions().count() == 5


def test_daily_totals_count_redated_order_and_late_arriving_new_device_once(
    spark, shop, output
):
    def read_totals(day_offset):
        day = DAY + datetime.timedelta(days=day_offset)
        report_df = reports.read_daily_totals(Warehouse(spark, output), day)
        assert all(f"={day}/" in file for file in report_df.inputFiles())
        return [value for _, value in collect_rows(report_df, "metric_id", "value")]

    for seconds in DAY_SECONDS, 0:
        order_message = message(
            "order", 0, id="o", create_time=db_timestamp_at(seconds), total_amount="5"
        )
        shop.land(
            "topic_messages",
            [order_message, message("startup", 0, mid="m", ts=epoch_ms_at(seconds))],
        )
        orders.order_amount_stream(spark, shop.path, output)
        devices.daily_active_stream(spark, shop.path, output)
    assert [read_totals(0), read_totals(1)] == [[1, 1, 5], [1, 0, 0]]


def test_corrected_order_is_retracted_from_previous_hour_despite_batch_failure(
    spark, shop, output, monkeypatch
):
    def run_job():
        return orders.hourly_amount_stream(spark, shop.path, output)

    original_order = order(0, "o", total_amount="5")
    shop.land("order_info", [original_order])
    run_job()
    shop.land(
        "order_info", [order(DAY_SECONDS + 3600, "o", total_amount="7"), original_order]
    )
    fail_after_writing(monkeypatch, orders.ORDER_LEDGER, run_job)
    assert collect_rows(run_job(), "create_hour", "orders", "amount") == [
        ("01", 1, Decimal(7))
    ]


def test_alerts_at_min_and_max_timestamps(spark, shop):
    claims = [
        message("event", 0, mid="m", evid="coupon", uid=uid, ts=ts)
        for uid in "abc"
        for ts in (0, 253_402_300_799_999)
    ]
    shop.land("topic_messages", claims)
    shop.assert_defined(
        alerts.coupon_alert_stream(spark, shop.path), "coupon_alert_stream"
    )


def test_late_event_merges_two_sessions_despite_batch_failure(
    spark, shop, output, monkeypatch
):
    def run_job():
        return devices.device_session_stream(spark, shop.path, output)

    earlier_claim = make_coupon_claim(-1800, "a")
    later_claim = make_coupon_claim(1800, "a")
    shop.land(
        "event_log",
        [
            earlier_claim,
            later_claim,
            make_coupon_claim(1801, "b"),
            make_coupon_claim(3601.001, "a"),
        ],
    )
    assert run_job().count() == 3
    shop.land("startup_log", [record(0, mid="m", uid="c")])
    shop.land("event_log", [earlier_claim, later_claim])
    fail_after_writing(monkeypatch, devices.SESSIONS, run_job)
    assert collect_rows(run_job(), "launches", "actions", "accounts") == [
        (0, 1, 1),
        (1, 3, 3),
    ]


def test_extending_sessions_scans_partial_sessions_and_accounts_once_per_step(
    spark, shop, output
):
    deployment = Deployment.draining(spark, shop.path, output)
    num_devices = 500
    for seconds, uid in enumerate("ab"):
        shop.land(
            "event_log",
            [make_coupon_claim(seconds, uid, f"m{i}") for i in range(num_devices)],
        )
        scanned = count_scanned_rows(spark, devices.start_sessions(deployment))
    # Rows scanned per device: the new event, previous delivery, stored session and stored account,
    # three reads of its time bucket, and two reads each of two partial sessions and two accounts.
    assert scanned // num_devices <= 4 + 3 + 2 * (2 + 2)


def test_sessions_with_missing_values_duplicates_and_changing_bounds(
    spark, shop, output
):
    incomplete_events = [
        make_coupon_claim(0, "a", None),
        make_coupon_claim(0, "a", ""),
        make_coupon_claim(0, None, "n"),
        make_coupon_claim(1, "", "n"),
    ]
    initial_events = [
        make_coupon_claim(-3000, "a"),
        make_coupon_claim(-10, "a"),
        record(-9, mid="m"),
        make_coupon_claim(-1, "a", "overnight"),
    ]
    # Near the epoch, a session's start timestamp can equal a time bucket index.
    first_claim, second_claim = (
        make_coupon_claim(0, uid, "epoch", ts=ts)
        for uid, ts in [("a", 3), ("b", 3 * 1_800_000)]
    )
    extending_events = [
        make_coupon_claim(-1500, "b"),
        make_coupon_claim(-3001, None),
        make_coupon_claim(1, "a", "overnight"),
    ]
    for batch in (
        [*incomplete_events, *initial_events, first_claim],
        [*incomplete_events, *extending_events, second_claim],
        [make_coupon_claim(-2, "b")],
    ):
        shop.land("event_log", batch * 2)
        shop.land("startup_log", batch[-2:])
        sessions_df = devices.device_session_stream(spark, shop.path, output, batches=1)
        shop.assert_defined(sessions_df, "device_session_stream")
    tombstones_df = (
        Warehouse(spark, output).open(devices.SESSIONS).versions().filter("deleted")
    )
    assert collect_rows(tombstones_df, "start_ts", "actions") == [
        (epoch_ms_at(seconds), None) for seconds in (-3000, -10, -1)
    ]


def test_views_are_counted_once_despite_redelivery_and_failure(
    spark, shop, output, monkeypatch
):
    def run_job():
        return products.hot_items_stream(spark, shop.path, output)

    views = [record(-60, evid="clickItem", itemid=f"item{i}") for i in range(12)]
    shop.land("event_log", views)
    run_job()
    shop.land("event_log", [views[3], record(0, evid="clickItem", itemid="item9")])
    fail_after_writing(monkeypatch, products.HOT_ITEMS, run_job)
    shop.assert_defined(run_job(), "hot_items_stream")


def test_ranking_parallelism_scales_with_pane_count_without_changing_results(
    spark, monkeypatch
):
    monkeypatch.setattr(products, "PANES_PER_TASK", 10, raising=False)
    num_tasks = 3 * spark.sparkContext.defaultParallelism
    view_counts = [
        (epoch_ms_at(seconds), f"item{n}", n + 1, 0)
        for n in range(5 * num_tasks)
        for seconds in (0, 300)
    ]
    panes_df = create_df(
        spark, view_counts, "ts BIGINT, itemid STRING, views BIGINT, batch_id BIGINT"
    )
    windows_df = create_df(spark, [(timestamp_at(600),)], "window_end TIMESTAMP")
    top_items_df = products.rank_hot_items(panes_df, windows_df, 1)
    assert measure_max_stage_tasks(top_items_df) == num_tasks
    assert collect_rows(top_items_df, "itemid", "views") == [
        (f"item{5 * num_tasks - 1}", 10 * num_tasks)
    ]


def test_deadlines_persist_across_restarts_until_log_time_passes_them(
    spark, shop, output, monkeypatch
):
    def run_job():
        return payments.unpaid_order_stream(spark, shop.path, output)

    def make_order_insert(order_id, deadline):
        fields = {
            "id": order_id,
            "order_status": "created",
            "expire_time": db_timestamp_at(deadline),
        }
        return change(0, "order_info", "INSERT", **fields)

    def get_overdue_ids_after(*entries, inject_failure=False):
        shop.land("change_entries", list(entries))
        if inject_failure:
            fail_after_writing(monkeypatch, payments.PAYMENT_CLOCK, run_job)
        overdue_df = run_job()
        shop.assert_defined(overdue_df, "unpaid_order_stream")
        return [order_id for (order_id,) in collect_rows(overdue_df, "order_id")]

    def make_heartbeat(seconds):
        return record(seconds, entry_type="HEARTBEAT")

    deadline_extension = make_order_insert("moved", 5 * DAY_SECONDS)
    assert (
        get_overdue_ids_after(
            make_order_insert("a", 900),
            make_order_insert("b", 2 * DAY_SECONDS),
            make_order_insert("moved", 950),
        )
        == []
    )
    assert get_overdue_ids_after(make_heartbeat(950), deadline_extension) == ["a"]
    assert get_overdue_ids_after() == ["a"]
    on_time_payment = change(900, "order_info", "UPDATE", id="a", order_status="paid")
    assert get_overdue_ids_after(
        on_time_payment, make_heartbeat(3 * DAY_SECONDS), inject_failure=True
    ) == ["b"]
    assert get_overdue_ids_after(make_heartbeat(6 * DAY_SECONDS)) == ["b", "moved"]


def test_record_stays_matched_once_any_version_matches(spark, shop, output):
    def get_unmatched():
        return collect_rows(
            sales.join_timeout_stream(spark, shop.path, output), "side", "id"
        )

    shop.land("order_detail", [record(-1, id="l", order_id="o"), record(0, id="stray")])
    assert get_unmatched() == [("line", "l"), ("line", "stray")]
    shop.land("order_info", [order(3599, "o")])
    assert get_unmatched() == [("line", "stray")]
    shop.land("order_detail", [record(9 * DAY_SECONDS, id="l", order_id="other")])
    assert get_unmatched() == [("line", "stray")]


def test_records_matched_on_arrival_are_never_written_to_unpaired_table(
    spark, shop, output
):
    shop.land("order_info", [order(0, "o")])
    shop.land("order_detail", [record(1, id="l", order_id="o"), record(2, id="stray")])
    sales.join_timeout_stream(spark, shop.path, output, batches=1)
    unmatched_df = Warehouse(spark, output).open(sales.UNPAIRED_RECORDS).versions()
    assert collect_rows(unmatched_df, "id", "deleted") == [("stray", False)]


def test_batch_scans_journal_once_for_join_matches(spark, shop, output):
    versions = [record(second, id="l", order_id="o") for second in range(2000)]
    shop.land("order_detail", versions)
    deployment = Deployment.draining(spark, shop.path, output)
    sales.start_join_timeouts(deployment).awaitTermination()
    shop.land("order_info", [order(0, "a"), order(0, "z")])
    scanned = count_scanned_rows(spark, sales.start_join_timeouts(deployment))
    assert len(versions) <= scanned < 1.5 * len(versions)


def test_job_reads_earlier_rows_after_journal_compaction(
    spark, shop, output, monkeypatch
):
    monkeypatch.setattr("cartpulse.sources.journal.MERGED_APPENDS", 2)
    for seconds, mid in enumerate("abc"):
        shop.land("event_log", [make_coupon_claim(seconds, "u", mid)])
    deployment = replace(
        Deployment.draining(spark, shop.path, output), files_per_batch=1
    )
    alerts.start_account_hopping(deployment).awaitTermination()
    alerts_df = deployment.warehouse.open(alerts.HOPPING_ALERTS).read()
    assert collect_rows(alerts_df, "mids", "claims") == [(("a", "b", "c"), 3)]
    assert len(list(Path(deployment.checkpoint).glob("*/journals/**/*.parquet"))) == 2


def test_stateful_query_batch_handlers_have_aqe_enabled_for_skewed_keys(
    spark, shop, output
):
    def handle_batch(batch_df, _):
        observed.append(
            (
                batch_df.count(),
                batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled"),
            )
        )

    shop.land("startup_log", [record(0, mid="m")])
    job = Job(Deployment.draining(spark, shop.path, output), "counts")
    observed = []
    job.start_batches(
        job.feed("startup_log").groupBy("mid").count(), handle_batch
    ).awaitTermination()
    assert observed == [(1, "true")]


def test_log_pipeline_processes_new_requests_in_continuous_mode(spark, shop, output):
    landing_path = str(shop.location("log_requests"))
    deployment = replace(
        Deployment.draining(spark, landing_path, output), continuous=True
    )
    queries = end_to_end.start_log_pipeline(deployment)
    try:
        body = json.dumps({"type": "startup", "mid": "m"})
        shop.land(
            "log_requests",
            [{"request_id": 1, "received_at": timestamp_at(0), "log_string": body}],
        )
        progress_table = deployment.warehouse.open(get_progress_table("daily_actives"))
        deadline = time.monotonic() + 120
        while progress_table.read().isEmpty() and time.monotonic() < deadline:
            time.sleep(1)
        assert all(query.isActive for query in queries)
    finally:
        for query in queries:
            query.stop()
    report_df = end_to_end.build_log_pipeline_report(deployment.warehouse)
    assert collect_rows(report_df, "log_date", "launches", "dau") == [(DAY, 1, 1)]


def test_buyer_and_order_arriving_together_are_joined_in_continuous_mode(
    spark, shop, output
):
    landing_path = str(shop.location("change_entries"))
    base_deployment = Deployment.draining(spark, landing_path, output)
    deployment = replace(base_deployment, continuous=True, batch_seconds=1)
    queries = end_to_end.start_order_pipeline(deployment)
    try:
        buyer_insert = change(0, "user_info", "INSERT", id="u", gender="F")
        order_insert = change(
            0,
            "order_info",
            "INSERT",
            id="o",
            user_id="u",
            create_time=db_timestamp_at(0),
        )
        line_insert = change(0, "order_detail", "INSERT", id="l", order_id="o")
        shop.land("change_entries", [buyer_insert, order_insert, line_insert])
        table = deployment.warehouse.open(SALES)
        deadline = time.monotonic() + 120
        while (
            table.read().filter("user_gender = 'F'").isEmpty()
            and time.monotonic() < deadline
        ):
            time.sleep(1)
        assert all(query.isActive for query in queries)
    finally:
        for query in queries:
            query.stop()
    assert collect_rows(table.read(), "order_detail_id", "user_gender") == [("l", "F")]
