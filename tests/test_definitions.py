"""Tests that jobs with exact results match their SQL definitions on the sample dataset."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cartpulse.cli import find_jobs
from cartpulse.definitions import build_definition_query

JOBS_NAMED_AFTER_DEFINITION = """
    account_hopping_stream action_launch_attribution active_devices_cube active_devices_rolling
    alert_episodes alert_rule_sweep alerted_account_orders app_version_changes buyer_rfm_scores
    buyer_sku_daily_summary change_column_audit change_snapshot_merge changes_to_dashboard
    channel_revenue_attribution click_cart_order_funnel coupon_alert_stream coupon_conversion
    coupon_rings daily_active_backfill daily_active_stream device_activity_streaks
    device_retention_cohorts device_session_stream device_window_summary feed_lateness_profile
    hot_items_stream hourly_activity_chart hourly_amount_anomalies join_timeout_stream
    log_field_drift logs_to_dashboard new_device_stream new_devices_by_channel order_amount_stream
    order_buyer_as_of order_line_match_status order_split_roots order_status_transitions
    order_total_reconciliation page_flow pairing_tolerance_sweep peak_online_devices
    province_top_skus realtime_hours_report realtime_total_report revenue_by_outcome
    sale_detail_stream sale_search_report sale_term_index sales_by_province
    sales_demographics_rollup search_dictionary_candidates search_facets search_misses
    search_ranked_page shared_phone_accounts similar_coupon_devices sku_association_rules
    sku_repurchase_rates topic_quarantine unpaid_order_stream unseen_device_loads
    user_dimension_stream user_history_merge
""".split()

DEFINITION_BY_JOB = {
    **{name: name for name in JOBS_NAMED_AFTER_DEFINITION},
    "coupon_alert_backfill": "coupon_alerts",
    "hourly_amount_stream": "hourly_totals",
    "sale_detail_backfill": "sales",
}

CORE_JOBS = """
    changes_to_dashboard coupon_alert_stream daily_active_stream order_amount_stream
    realtime_total_report sale_detail_backfill sale_detail_stream sale_search_report
""".split()


@pytest.fixture(scope="module")
def comparisons(request, spark, sample):
    """Run the selected comparisons concurrently, since one small job leaves most cores idle."""

    def assert_matches_definition(name):
        job = jobs[name.replace("_", "-")]
        sample.assert_defined(job(spark, sample.path), DEFINITION_BY_JOB[name])

    jobs = find_jobs()
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    selected_jobs = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(assert_matches_definition, name) for name in selected_jobs
        }
        pool.shutdown(cancel_futures=True)


def test_unknown_definition_raises_lookup_error():
    with pytest.raises(LookupError):
        build_definition_query("no_such_result")
