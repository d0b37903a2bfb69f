"""Test physical plan properties that affect performance at scale but are not visible in results."""

import re

import pytest

from cartpulse.plans.abuse.alerts import coupon_alerts
from cartpulse.plans.activity.daily_actives import first_launches
from cartpulse.plans.ingest.messages import get_accepted_records, validate_messages
from cartpulse.plans.orders.hourly import hourly_totals
from cartpulse.plans.sales.detail import build_all_sales
from cartpulse.plans.search.index import build_title_postings
from cartpulse.sources.records import Records


def get_formatted_plan(df):
    execution = df._jdf.queryExecution()
    return df.sparkSession._jvm.PythonSQLUtils.explainString(execution, "formatted")


@pytest.fixture
def records(spark, sample):
    return Records(spark, sample.path)


def test_core_tables_avoid_python_udfs_cross_joins_and_single_partitions(records):
    for df in (
        first_launches(records.launches()),
        coupon_alerts(records.actions()),
        build_title_postings(build_all_sales(records)),
    ):
        assert not re.search(
            "Python|Cartesian|NestedLoop|SinglePartition", get_formatted_plan(df)
        )


def test_order_deduplication_prunes_unused_columns(records):
    [schema] = re.findall(
        "ReadSchema: struct<(.*)>", get_formatted_plan(hourly_totals(records.orders()))
    )
    assert re.findall(r"(\w+):", schema) == ["seq", "id", "total_amount", "create_time"]


def test_coupon_alerts_push_down_action_type_filter_to_every_scan(records):
    pushed_filters = re.findall(
        "PushedFilters: .*", get_formatted_plan(coupon_alerts(records.actions()))
    )
    assert len(pushed_filters) == 3 and all(
        "EqualTo(evid," in filters for filters in pushed_filters
    )


def test_messages_are_parsed_and_titles_tokenized_once(records):
    orders_df = get_accepted_records(
        validate_messages(records.table("topic_messages")), "order"
    )
    assert get_formatted_plan(orders_df).count("from_json(") == 1
    assert (
        get_formatted_plan(build_title_postings(build_all_sales(records))).count(
            "regexp_extract_all("
        )
        == 1
    )
