"""Product recommendations using collaborative filtering.

The purchase matrix is factorized with implicit ALS (Hu, Koren and Volinsky, 2008). A score is the
dot product of the user and item factors plus a popularity prior. The tile of best sellers is scored
first. Other tiles are scored only if their upper bound could reach the user's top k.
"""

import datetime

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartpulse.functions.numbers import bucket_index
from cartpulse.functions.times import midnight_ms
from cartpulse.operators.joins import lookup_join, matching
from cartpulse.operators.ordered import with_global_row_number, top_k
from cartpulse.plans import DEFAULT_CUTOFF
from cartpulse.plans.products.conversion import extract_purchases
from cartpulse.sources.files import conform_to_schema, write_new_table
from cartpulse.sources.records import Records
from cartpulse.sources.scratch import materialize, materialize_with_metric
from cartpulse.sources.warehouse import Warehouse

TILE_SIZE = 2048

# Score boost for a product purchased by every buyer. The prior helps buyers with few purchases.
POPULARITY_WEIGHT = 2.0

_RECOMMENDATION_SCHEMA = "user_id STRING, position INT, sku_id STRING, score DOUBLE"


def _l2_norm(vector: str) -> Column:
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x))


def _top_products_per_tile(
    user_tiles: DataFrame,
    item_factors: DataFrame,
    purchases: DataFrame,
    count: int,
    tile_size: int,
) -> DataFrame:
    """Return the top `count` unpurchased products for each (`user`, `tile`) in `user_tiles`."""

    def score_tile(pdf: pd.DataFrame) -> pd.DataFrame:
        user_rows = pdf[pdf["item"].isna()]
        item_rows = pdf[pdf["user"].isna()].sort_values("item")
        users = pd.Index(user_rows["user"])
        items = pd.Index(item_rows["item"])
        user_matrix, item_matrix = (
            np.stack(rows["features"]).astype(float) for rows in (user_rows, item_rows)
        )
        scores = (user_matrix @ item_matrix.T + item_rows["prior"].to_numpy()).round(12)
        purchased = pdf[pdf["features"].isna()]
        scores[
            users.get_indexer(purchased["user"]), items.get_indexer(purchased["item"])
        ] = -np.inf
        top_indices = np.argsort(-scores, kind="stable")[:, :count]
        user_idx = np.arange(len(users)).repeat(top_indices.shape[1])
        item_idx = top_indices.ravel()
        result = {
            "user": users[user_idx],
            "item": items[item_idx],
            "score": scores[user_idx, item_idx],
        }
        return pd.DataFrame(result)[result["score"] > -np.inf]

    user_bucket = bucket_index("user", tile_size)
    candidates = lookup_join(
        user_tiles.select(user_bucket.alias("crowd"), "tile").distinct(),
        item_factors,
        ["tile"],
    )
    user_data = user_tiles.unionByName(
        matching(purchases, user_tiles.select("user", "tile")), True
    )
    combined = user_data.withColumn("crowd", user_bucket).unionByName(
        candidates.drop("itemid"), True
    )
    return combined.groupBy("crowd", "tile").applyInPandas(
        score_tile, "user INT, item INT, score DOUBLE"
    )


def recommend(
    purchases: DataFrame, count: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return each buyer's top `count` unpurchased products from distinct (`uid`, `itemid`) rows."""
    purchases = materialize(purchases.select("uid", "itemid"))
    buyers, buyer_count = materialize_with_metric(
        with_global_row_number(purchases.select("uid").distinct(), "uid").toDF(
            "uid", "user"
        ),
        F.count("*"),
    )
    if not buyer_count:
        return conform_to_schema(buyers, _RECOMMENDATION_SCHEMA)
    prior = (POPULARITY_WEIGHT * F.count("*") / buyer_count).alias("prior")
    catalogue = with_global_row_number(
        purchases.groupBy("itemid").agg(prior), F.desc("prior"), "itemid"
    )
    tile = bucket_index("item", tile_size)
    catalogue = catalogue.withColumnRenamed("position", "item").withColumn("tile", tile)
    indexed = lookup_join(
        lookup_join(purchases, buyers, ["uid"]), catalogue, ["itemid"]
    )
    purchases = materialize(indexed.select("user", "item", "tile"))

    als = ALS(rank=16, maxIter=8, regParam=2.0, implicitPrefs=True, alpha=10.0, seed=1)
    num_blocks = purchases.sparkSession.sparkContext.defaultParallelism
    model = als.setNumBlocks(num_blocks).fit(purchases.withColumn("rating", F.lit(1.0)))
    user_factors = materialize(model.userFactors.toDF("user", "features"))
    item_factors = materialize(
        model.itemFactors.toDF("item", "features").join(catalogue, "item")
    )

    def get_top_products(user_tiles: DataFrame) -> DataFrame:
        return _top_products_per_tile(
            user_tiles, item_factors, purchases, count, tile_size
        )

    initial_scores = materialize(
        get_top_products(user_factors.withColumn("tile", F.lit(0)))
    )
    threshold = F.when(F.count("*") == count, F.min("score")).alias("bar")
    remaining_tiles = item_factors.where("tile > 0").groupBy("tile")
    bounds = remaining_tiles.agg(
        F.max(_l2_norm("features")).alias("reach"), F.max("prior").alias("prior")
    )
    user_thresholds = user_factors.join(
        initial_scores.groupBy("user").agg(threshold), "user", "left"
    ).withColumns(
        {
            "length": _l2_norm("features"),
            "tiles": bounds.agg(F.collect_list(F.struct("*"))).scalar(),
        }
    )

    def can_reach_top_k(tile: Column) -> Column:
        upper_bound = (
            F.col("length") * tile["reach"] * (1 + 1e-6) + tile["prior"] + 1e-12
        )
        return F.col("bar").isNull() | (upper_bound >= F.col("bar"))

    candidate_tiles = F.explode(F.filter("tiles", can_reach_top_k)["tile"]).alias(
        "tile"
    )
    scored = initial_scores.union(
        get_top_products(
            materialize(user_thresholds.select("user", "features", candidate_tiles))
        )
    )
    ranked = top_k(scored, ["user"], [F.desc("score"), "item"], count)
    with_ids = lookup_join(lookup_join(ranked, buyers, ["user"]), catalogue, ["item"])
    return conform_to_schema(
        with_ids.withColumnsRenamed({"uid": "user_id", "itemid": "sku_id"}),
        _RECOMMENDATION_SCHEMA,
    )


def sku_recommendations(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime.date = DEFAULT_CUTOFF,
    count: int = 10,
) -> DataFrame:
    """Train on purchases before the cutoff and store product recommendations for each buyer."""
    purchases = extract_purchases(Records(spark, data_dir).ordered_lines())
    training_purchases = purchases.where(F.col("created_ms") < midnight_ms(cutoff))
    user_items = training_purchases.select("uid", "itemid").distinct()
    return write_new_table(
        recommend(user_items, count),
        Warehouse(spark, output).new_version("recommendations"),
    )
