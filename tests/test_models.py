"""Evaluate model scores on held-out data."""

from pathlib import Path

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from cartpulse.functions.times import midnight_ms
from cartpulse.plans import DEFAULT_CUTOFF
from cartpulse.plans.abuse import scores
from cartpulse.plans.activity.return_model import (
    device_return_model,
    score_device_returns,
)
from cartpulse.plans.orders.hourly import hourly_order_forecast
from cartpulse.plans.products.browsing import item_embeddings
from cartpulse.plans.products.recommendations import recommend
from cartpulse.plans.sales.buyer_value import RFM_METRICS, buyer_segments
from tests.support import make_coupon_claim, create_df, order, collect_rows


def roc_auc(scores_pdf, label_col):
    """Compute ROC AUC from a pandas DataFrame of scores and binary labels."""
    ranks = scores_pdf.score.rank()[scores_pdf[label_col] == 1]
    positives = len(ranks)
    negatives = len(scores_pdf) - len(ranks)
    return (ranks.sum() - positives * (positives + 1) / 2) / (positives * negatives)


def score_by_device(scores_df):
    return dict(collect_rows(scores_df, "mid", "score"))


def saved_model(output):
    [model_path] = Path(output).glob("models/*/*")
    return str(model_path)


def test_abuse_classifier_meets_auc_threshold_on_test_split(
    spark, large_sample, output
):
    scores_df = scores.abuse_device_classifier(spark, large_sample.path, output)
    assert roc_auc(scores_df.where("split = 'test'").toPandas(), "label") >= 0.85
    rescored_df = scores.score_device_abuse(
        spark, large_sample.path, saved_model(output)
    )
    assert score_by_device(rescored_df) == pytest.approx(score_by_device(scores_df))


def test_abuse_classifier_returns_neutral_score_without_labels(spark, shop):
    shop.land("event_log", [make_coupon_claim(0, "a")])
    assert collect_rows(scores.abuse_device_classifier(spark, shop.path)) == [
        ("m", "unlabelled", None, 0.5)
    ]


def test_unsupervised_anomaly_scores_detect_abusive_devices(spark, large_sample):
    scores_pdf = scores.device_anomaly_scores(spark, large_sample.path).toPandas()
    labels_pdf = large_sample.query(
        "SELECT mid, abusive FROM device_reviews WHERE abusive >= 0"
    ).df()
    assert roc_auc(scores_pdf.merge(labels_pdf), "abusive") >= 0.8


def test_return_model_predicts_next_week_returns(spark, large_sample):
    scores_pdf = device_return_model(spark, large_sample.path).toPandas()
    assert roc_auc(scores_pdf, "returned") >= 0.75


def test_rows_after_cutoff_do_not_leak_into_return_scores(spark, sample, shop, output):
    for table in ("startup_log", "event_log"):
        log = pq.read_table(sample.location(table))
        shop.land(table, log.filter(pc.field("ts") < midnight_ms(DEFAULT_CUTOFF)))
    pre_cutoff_scores_df = device_return_model(spark, shop.path, output)
    assert pre_cutoff_scores_df.where("returned").isEmpty()
    expected = pytest.approx(score_by_device(pre_cutoff_scores_df), abs=1e-6)
    assert score_by_device(device_return_model(spark, sample.path)) == expected
    rescored_df = score_device_returns(
        spark, sample.path, saved_model(output), DEFAULT_CUTOFF
    )
    assert score_by_device(rescored_df) == expected


def test_recommendation_lists_are_short_only_when_candidates_are_exhausted(spark):
    purchases = [("all", "a", 0), ("all", "b", 0), ("all", "c", 0), ("one", "b", 0)]
    recommendations_df = recommend(
        create_df(spark, purchases, "uid STRING, itemid STRING, first_ms BIGINT"), 10
    )
    assert collect_rows(recommendations_df, "user_id", "sku_id") == [
        ("one", "a"),
        ("one", "c"),
    ]


def test_recommends_missing_bundle_product_regardless_of_sku_names_and_tile_size(spark):
    purchases = [
        (f"b{n}", sku)
        for n in range(48)
        for sku in "abcdefgh"
        if sku != "abcdefgh"[n % 8]
    ]
    purchases += [
        (f"o{n}", f"x{n % 9}{variant}") for n in range(400) for variant in range(2)
    ]

    def get_recommendations(rename_sku, **kwargs):
        rows = [(uid, rename_sku(sku)) for uid, sku in purchases]
        return collect_rows(
            recommend(create_df(spark, rows, "uid STRING, itemid STRING"), 3, **kwargs)
        )

    baseline = get_recommendations(str)
    renamed = get_recommendations(lambda sku: sku[::-1].upper(), tile_size=8)
    top_sku_by_user = {uid: sku for uid, position, sku, _ in baseline if position == 1}
    assert [top_sku_by_user[f"b{n}"] for n in range(48)] == list("abcdefgh" * 6)
    assert [row[3] for row in renamed] == pytest.approx(
        [row[3] for row in baseline], abs=1e-4
    )


def test_forecast_uses_full_order_history(spark, shop):
    shop.land("order_info", [order(-100 * 86_400, order_id) for order_id in "ab"])
    forecast_df = hourly_order_forecast(spark, shop.path).where("forecast_orders > 0")
    assert (
        collect_rows(forecast_df, "create_hour", "forecast_orders") == [("00", 2)] * 7
    )


def test_five_segments_explain_most_rfm_variance(spark, sample):
    buyers_pdf = buyer_segments(spark, sample.path).toPandas()
    log_metrics = np.log1p(buyers_pdf[list(RFM_METRICS)].astype(float))
    z_scores = (log_metrics - log_metrics.mean()) / log_metrics.std()
    residuals = z_scores - z_scores.groupby(buyers_pdf.segment).transform("mean")
    assert set(buyers_pdf.segment) == set(range(5))
    assert (residuals**2).sum().sum() <= 0.4 * (z_scores**2).sum().sum()


def test_identical_buyers_share_segment_and_refunds_count_as_zero(spark, shop):
    shop.land(
        "order_info",
        [order(0, user_id, user_id=user_id, total_amount="-3") for user_id in "ab"],
    )
    assert collect_rows(buyer_segments(spark, shop.path)) == [
        ("a", 0, 1, 0, 0),
        ("b", 0, 1, 0, 0),
    ]


def test_item_embedding_neighbours_overlap_with_co_purchases(spark, large_sample):
    similar_pairs = collect_rows(
        item_embeddings(spark, large_sample.path), "itemid", "similar_itemid"
    )
    items = {itemid for itemid, _ in similar_pairs}
    assert len(set(similar_pairs)) == 10 * len(items)
    sql = "SELECT sku_id, other_sku_id FROM sku_association_rules WHERE lift > 3"
    co_purchased_pairs = set(
        large_sample.query(sql, "sku_association_rules").fetchall()
    )
    random_baseline = len(co_purchased_pairs) * 10 / len(items)
    assert len(co_purchased_pairs.intersection(similar_pairs)) > 5 * random_baseline
