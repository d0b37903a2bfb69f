"""Behavioural device scores for detecting abuse that the fixed alert rule misses."""

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartpulse.functions.numbers import bucket_index
from cartpulse.functions.text import null_if_empty
from cartpulse.functions.times import midnight_ms
from cartpulse.operators.joins import lookup_join
from cartpulse.operators.learning import train_classifier, with_score
from cartpulse.operators.versions import latest, deduplicate_by_seq
from cartpulse.schemas import CART, COUPON, VIEW
from cartpulse.sources.records import Records
from cartpulse.sources.scratch import materialize
from cartpulse.sources.warehouse import Warehouse

# By default, reviews on or after this date are held out as the test set.
DEFAULT_TEST_FROM = datetime.date(2024, 2, 12)

FEATURES = (
    "actions",
    "actions_per_launch",
    "claim_share",
    "view_share",
    "cart_share",
    "accounts",
    "claiming_accounts",
    "blind_accounts",
    "shared_accounts",
)

# Features are proportions or log-scaled, so this width yields at most a few hundred bins.
_BIN_WIDTH = 0.05


def build_device_features(actions: DataFrame, launches: DataFrame) -> DataFrame:
    """Build one row of `FEATURES` per device with at least one action. Counts are log-scaled.

    `blind_accounts` counts accounts that claim coupons on the device without viewing any item on
    it. `shared_accounts` counts claiming accounts that also claim on other devices.
    """
    evid = F.col("evid")
    by_account = deduplicate_by_seq(actions, "mid", "uid", "evid").groupBy(
        "mid", null_if_empty("uid").alias("uid")
    )
    account_stats = materialize(
        by_account.agg(
            F.count("*").alias("actions"),
            F.count_if(evid == COUPON).alias("claims"),
            F.count_if(evid == VIEW).alias("views"),
            F.count_if(evid == CART).alias("carts"),
        )
    )
    is_claimant = F.col("uid").isNotNull() & (F.col("claims") > 0)
    device_counts = (
        account_stats.filter(is_claimant)
        .groupBy("uid")
        .agg(F.count("*").alias("spread"))
    )
    device_stats = (
        lookup_join(account_stats, device_counts, ["uid"])
        .groupBy("mid")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("actions", "claims", "views", "carts")
            ],
            F.count("uid").alias("accounts"),
            F.count_if(is_claimant).alias("claiming_accounts"),
            F.count_if(is_claimant & (F.col("views") == 0)).alias("blind_accounts"),
            F.count_if(is_claimant & (F.col("spread") > 1)).alias("shared_accounts"),
        )
    )
    launch_counts = launches.groupBy("mid").agg(
        F.count_distinct("seq").alias("launches")
    )
    # Smooth the denominator with a pseudocount of 2 so a single claim does not give a 100% share.
    smoothed_total = F.col("actions") + 2
    count_cols = (
        "actions",
        "accounts",
        "claiming_accounts",
        "blind_accounts",
        "shared_accounts",
    )
    return (
        device_stats.join(launch_counts, "mid", "left")
        .fillna(0, "launches")
        .select(
            "mid",
            *[F.log1p(name).alias(name) for name in count_cols],
            F.log1p(F.col("actions") / (F.col("launches") + 1)).alias(
                "actions_per_launch"
            ),
            (F.col("claims") / smoothed_total).alias("claim_share"),
            (F.col("views") / smoothed_total).alias("view_share"),
            (F.col("carts") / smoothed_total).alias("cart_share"),
        )
    )


def build_labels(reviews: DataFrame, test_from: datetime.date) -> DataFrame:
    """Label each device from its latest conclusive review and assign a train/test `split`."""
    latest_reviews = latest(
        reviews.filter(F.col("abusive").isin(0, 1)),
        ["mid"],
        ["reviewed_at", "review_id"],
    )
    is_train = F.unix_millis("reviewed_at") < midnight_ms(test_from)
    split = F.when(is_train, "train").otherwise("test")
    return latest_reviews.select(
        "mid", split.alias("split"), F.col("abusive").alias("label")
    )


def abuse_device_classifier(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    test_from: datetime.date = DEFAULT_TEST_FROM,
) -> DataFrame:
    """Train a coupon abuse classifier on manual reviews, save it and score every device."""
    records = Records(spark, data_dir)
    features = build_device_features(records.actions(), records.launches())
    labeled = features.join(
        build_labels(records.table("device_reviews"), test_from), "mid", "left"
    )
    devices = materialize(labeled.fillna("unlabelled", "split"))
    model_path = Warehouse(spark, output).new_version("models/device_abuse")
    train_classifier(
        devices.filter(F.col("split") == "train"), FEATURES, "label", model_path
    )
    return with_score(devices, model_path).select("mid", "split", "label", "score")


def score_device_abuse(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    """Score devices with a saved coupon abuse model."""
    records = Records(spark, data_dir)
    features = build_device_features(records.actions(), records.launches())
    return with_score(features, model).select("mid", "score")


def compute_anomaly_scores(features: DataFrame) -> DataFrame:
    """Return each device's anomaly score with its top contributing feature and direction.

    The `score` sums each feature's `surprise`: the negative log of the smaller of its two
    empirical tail probabilities (based on Li et al., 2022). The probabilities come from
    histograms, which avoids sorting devices or comparing them pairwise.
    """
    feature_values = features.unpivot("mid", list(FEATURES), "feature", "value")
    binned = feature_values.withColumn("bin", bucket_index("value", _BIN_WIDTH))
    feature_window = Window.partitionBy("feature")
    left_tail = F.sum("count").over(feature_window.orderBy("bin"))
    right_tail = F.sum("count").over(feature_window.orderBy(F.desc("bin")))
    bin_scores = (
        binned.groupBy("feature", "bin")
        .count()
        .select(
            "feature",
            "bin",
            F.log(
                F.sum("count").over(feature_window) / F.least(left_tail, right_tail)
            ).alias("surprise"),
            F.when(right_tail <= left_tail, "high").otherwise("low").alias("direction"),
        )
    )
    top_contributor = F.max(F.struct("surprise", "feature", "direction"))
    return (
        lookup_join(binned, bin_scores, ["feature", "bin"])
        .groupBy("mid")
        .agg(
            F.sum("surprise").alias("score"),
            top_contributor["feature"].alias("main_feature"),
            top_contributor["direction"].alias("direction"),
        )
    )


def device_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unsupervised anomaly scores from device behaviour."""
    records = Records(spark, data_dir)
    return compute_anomaly_scores(
        materialize(build_device_features(records.actions(), records.launches()))
    )
