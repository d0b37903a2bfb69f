"""Buyer scoring and segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartpulse.functions.numbers import MONEY_TOTAL_TYPE, bucket_index, money_sum
from cartpulse.functions.text import non_empty
from cartpulse.operators.joins import lookup_join
from cartpulse.operators.ordered import with_scans, sum_before
from cartpulse.sources.records import Records
from cartpulse.sources.scratch import cached, materialize, materialize_with_metric

RFM_METRICS = ("recency_days", "frequency", "monetary")

SCORE_LEVELS = 5

# Maps each score to its metric and sign: 1 if higher is better, -1 if lower is better.
SCORES = {
    "r_score": ("recency_days", -1),
    "f_score": ("frequency", 1),
    "m_score": ("monetary", 1),
}

# A bucket of this width holds at most 100,000 distinct values at cent precision.
_BUCKET_WIDTH = 1000

_CLUSTERING_SEEDS = (1, 2)


def compute_rfm_metrics(orders: DataFrame) -> DataFrame:
    """Compute each buyer's RFM metrics, with recency in days before the latest order overall."""
    totals = orders.groupBy("user_id").agg(
        F.max(F.unix_date("create_date")).alias("last_day"),
        F.count("*").alias("frequency"),
        money_sum("total_amount").alias("monetary"),
    )
    totals, last_day = materialize_with_metric(totals, F.max("last_day"))
    recency = F.lit(last_day).cast("int") - F.col("last_day")
    buyers = totals.filter(non_empty("user_id")).withColumn("recency_days", recency)
    return buyers.select("user_id", *RFM_METRICS)


def compute_rfm_scores(buyers: DataFrame) -> DataFrame:
    """Score each metric from 1 to 5 by the exact fraction of buyers who rank strictly lower.

    Ranks come from cumulative counts over distinct values, which avoids sorting buyers and gives
    ties the same score.
    """
    signed_metrics = {
        score: (F.col(metric) * sign).cast(MONEY_TOTAL_TYPE)
        for score, (metric, sign) in SCORES.items()
    }
    unpivoted = buyers.withColumns(signed_metrics).unpivot(
        [], list(SCORES), "score", "merit"
    )
    value_counts = unpivoted.groupBy("score", "merit").count()
    bucket = bucket_index("merit", _BUCKET_WIDTH)
    ranked = materialize(
        with_scans(
            value_counts, ["score"], ["merit"], bucket, worse=sum_before("count")
        )
    )
    level = (
        1 + bucket_index(F.col("worse") * SCORE_LEVELS, max(buyers.count(), 1))
    ).cast("int")

    scored = buyers
    for score, signed_metric in signed_metrics.items():
        levels = ranked.filter(F.col("score") == score).select(
            "merit", level.alias(score)
        )
        scored = lookup_join(
            scored.withColumn("merit", signed_metric), levels, ["merit"]
        )
    return scored.select(*buyers.columns, *SCORES)


def buyer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every buyer from 1 to 5 on recency, frequency and monetary value."""
    return compute_rfm_scores(compute_rfm_metrics(Records(spark, data_dir).orders()))


def cluster_buyers(buyers: DataFrame, segments: int) -> DataFrame:
    """Assign each buyer a `segment` using k-means on log-transformed, standardized RFM metrics.

    Negative spend (a net refund) is clipped to zero. Two models are trained with different seeds,
    and the one with the lower training cost is used.
    """
    buyers = buyers.withColumn(
        "monetary", F.greatest("monetary", F.lit(0).cast(MONEY_TOTAL_TYPE))
    )
    if buyers.select(*RFM_METRICS).distinct().count() < 2:
        return buyers.withColumn("segment", F.lit(0))
    log_metrics = buyers.withColumn(
        "logs", array_to_vector(F.array(*map(F.log1p, RFM_METRICS)))
    )
    scaler = StandardScaler(inputCol="logs", outputCol="features", withMean=True).fit(
        log_metrics
    )
    scaled = scaler.transform(log_metrics)
    with cached(scaled.select("features")) as features:
        models = [
            KMeans(k=segments, predictionCol="segment", tol=0.01, seed=seed).fit(
                features
            )
            for seed in _CLUSTERING_SEEDS
        ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(scaled).select(*buyers.columns, "segment")


def buyer_segments(spark: SparkSession, data_dir: str, segments: int = 5) -> DataFrame:
    """Cluster buyers by recency, frequency and monetary value."""
    return cluster_buyers(
        compute_rfm_metrics(Records(spark, data_dir).orders()), segments
    )
