"""Predict which existing devices will launch the app in the next week."""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartpulse.functions.numbers import bucket_index
from cartpulse.functions.text import non_empty
from cartpulse.functions.times import DAY_MS, midnight_ms
from cartpulse.operators.learning import train_classifier, with_score
from cartpulse.plans import DEFAULT_CUTOFF
from cartpulse.plans.activity.sessions import action_touches, launch_touches
from cartpulse.sources.records import Records
from cartpulse.sources.scratch import materialize
from cartpulse.sources.warehouse import Warehouse

HORIZON_DAYS = 7

FEATURES = (
    "idle_days",
    "active_share",
    "recent_days",
    "recent_launches",
    "recent_actions",
    "signed_in",
)


def aggregate_daily_usage(launches: DataFrame, actions: DataFrame) -> DataFrame:
    """Count launches, actions and signed-in events per device and `day` (days since the epoch)."""
    events = (
        launch_touches(launches)
        .union(action_touches(actions))
        .drop("is_claim")
        .distinct()
    )
    return events.groupBy("mid", bucket_index("ts", DAY_MS).alias("day")).agg(
        F.count_if("is_launch").alias("launches"),
        F.count_if(~F.col("is_launch")).alias("actions"),
        F.count_if(non_empty("uid")).alias("signed_in"),
    )


def _to_epoch_day(day: datetime.date) -> int:
    return midnight_ms(day) // DAY_MS


def build_usage_features(usage: DataFrame, cutoff: datetime.date) -> DataFrame:
    """Build features for devices that launched before the cutoff, using only pre-cutoff data."""
    days_ago = _to_epoch_day(cutoff) - F.col("day")
    has_launch = F.col("launches") > 0

    def log1p_recent_sum(value: Column) -> Column:
        return F.log1p(F.sum(F.when(days_ago <= HORIZON_DAYS, value).otherwise(0)))

    tenure_days = F.max(F.when(has_launch, days_ago))
    features = (
        usage.filter(days_ago > 0)
        .groupBy("mid")
        .agg(
            F.log(F.min(F.when(has_launch, days_ago))).alias("idle_days"),
            # Smooth with three inactive days so a single launch yesterday does not give a 100% share.
            (F.count_if(has_launch) / (tenure_days + 3)).alias("active_share"),
            log1p_recent_sum(has_launch.cast("int")).alias("recent_days"),
            log1p_recent_sum(F.col("launches")).alias("recent_launches"),
            log1p_recent_sum(F.col("actions")).alias("recent_actions"),
            (F.sum("signed_in") > 0).cast("double").alias("signed_in"),
        )
    )
    return features.filter(F.col("idle_days").isNotNull())


def build_labeled_features(usage: DataFrame, cutoff: datetime.date) -> DataFrame:
    """Build features as of the cutoff, with a `returned` label for the week starting that day."""
    in_horizon = (F.col("day") - _to_epoch_day(cutoff)).between(0, HORIZON_DAYS - 1)
    returning_devices = (
        usage.filter(in_horizon & (F.col("launches") > 0)).select("mid").distinct()
    )
    labels = returning_devices.withColumn("returned", F.lit(True))
    return (
        build_usage_features(usage, cutoff)
        .join(labels, "mid", "left")
        .fillna(False, "returned")
    )


def device_return_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime.date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train and save a device return model, then score the week starting at the cutoff.

    Training labels come from the week before the cutoff, and features from the days before that
    week. Data on or after the cutoff is used only to populate `returned` for evaluation.
    """
    records = Records(spark, data_dir)
    usage = materialize(aggregate_daily_usage(records.launches(), records.actions()))
    training_data = build_labeled_features(
        usage, cutoff - datetime.timedelta(days=HORIZON_DAYS)
    )
    model_path = Warehouse(spark, output).new_version("models/device_return")
    train_classifier(training_data, FEATURES, "returned", model_path)
    return with_score(build_labeled_features(usage, cutoff), model_path).select(
        "mid", "returned", "score"
    )


def score_device_returns(
    spark: SparkSession, data_dir: str, model: str, cutoff: datetime.date
) -> DataFrame:
    """Score devices for the week starting at `cutoff` with a saved return model."""
    records = Records(spark, data_dir)
    features = build_usage_features(
        aggregate_daily_usage(records.launches(), records.actions()), cutoff
    )
    return with_score(features, model).select("mid", "score")
