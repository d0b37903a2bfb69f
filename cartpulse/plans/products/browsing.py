"""Product PageRank and embeddings derived from view sequences."""

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartpulse.functions.text import non_empty
from cartpulse.operators.graphs import symmetrize_edges, page_rank
from cartpulse.operators.joins import lookup_join
from cartpulse.operators.neighbours import nearest_neighbours, l2_normalize
from cartpulse.operators.ordered import (
    pair_with_next_rows,
    with_global_row_number,
    with_previous,
)
from cartpulse.operators.versions import deduplicate_by_seq
from cartpulse.plans.activity.sessions import SESSION_GAP_MS, session_bucket
from cartpulse.schemas import VIEW
from cartpulse.sources.files import write_new_table
from cartpulse.sources.records import Records
from cartpulse.sources.scratch import materialize
from cartpulse.sources.warehouse import Warehouse

VECTOR_SIZE = 32

# Number of views before and after each view that form its context.
CONTEXT_WINDOW_SIZE = 3


def get_item_views(actions: DataFrame) -> DataFrame:
    """Return deduplicated view events that have both a device ID and a product ID."""
    views = actions.filter((F.col("evid") == VIEW) & non_empty("mid", "itemid"))
    return deduplicate_by_seq(views, "mid", "ts", "itemid")


def count_item_transitions(views: DataFrame) -> DataFrame:
    """Count in-session transitions between different products as (`src`, `dst`, `weight`) edges."""
    transitions = with_previous(views, "mid", "itemid").filter(
        (F.col("itemid") != F.col("previous.itemid"))
        & (F.col("ts") - F.col("previous.ts") <= SESSION_GAP_MS)
    )
    edge_columns = F.col("previous.itemid").alias("src"), F.col("itemid").alias("dst")
    return transitions.groupBy(*edge_columns).agg(F.count("*").alias("weight"))


def compute_item_pagerank(
    views: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each viewed product's weighted in-degree and PageRank in the transition graph."""
    edges = materialize(count_item_transitions(views))
    nodes = views.select(F.col("itemid").alias("node")).distinct()
    in_weights = edges.groupBy(F.col("dst").alias("node")).agg(
        F.sum("weight").alias("in_weight")
    )
    ranked = page_rank(nodes, edges, iterations, damping).join(
        in_weights, "node", "left"
    )
    return ranked.select(F.col("node").alias("itemid"), "in_weight", "score").fillna(
        0, "in_weight"
    )


def item_browse_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by PageRank over product-to-product view transitions."""
    return compute_item_pagerank(get_item_views(Records(spark, data_dir).actions()))


def item_vectors(views: DataFrame) -> DataFrame:
    """Learn a unit `vector` per viewed product, so that products with similar contexts are close.

    The co-occurrence matrix is factorized with implicit ALS (Hu, Koren and Volinsky, 2008). Unlike
    Spark's Word2Vec, this keeps the vectors distributed across the cluster.
    """
    products = views.select("itemid").distinct()
    item_index = with_global_row_number(products, "itemid")
    if item_index.isEmpty():
        return products.withColumn("vector", F.array().cast("ARRAY<FLOAT>"))

    bucketed_views = views.withColumn("cell", session_bucket("ts"))
    context_pairs = symmetrize_edges(
        pair_with_next_rows(
            bucketed_views,
            ["mid", "cell"],
            ["ts", "seq"],
            "itemid",
            CONTEXT_WINDOW_SIZE,
        )
    )
    # Add self-pairs so that products with no co-occurrences still get a vector.
    counts = (
        context_pairs.union(item_index.select("itemid", "itemid"))
        .groupBy("src", "dst")
        .count()
    )
    indexed = lookup_join(counts, item_index.toDF("src", "user"), ["src"])
    indexed = lookup_join(indexed, item_index.toDF("dst", "item"), ["dst"])

    num_blocks = views.sparkSession.sparkContext.defaultParallelism
    als = ALS(
        rank=VECTOR_SIZE,
        maxIter=6,
        regParam=0.05,
        implicitPrefs=True,
        alpha=8.0,
        seed=1,
    )
    ratings = materialize(
        indexed.select("user", "item", F.log1p("count").alias("rating"))
    )
    # Use fewer item (context) blocks, since each iteration shuffles nearly every vector to all of
    # them. Only the user (product) blocks affect the vectors' random initialization.
    als.setNumUserBlocks(num_blocks).setNumItemBlocks(max(2, num_blocks // 3))
    factors = als.fit(ratings).userFactors
    vectors = factors.select(
        F.col("id").alias("position"), l2_normalize("features").alias("vector")
    )
    return item_index.join(vectors, "position").select("itemid", "vector")


def item_embeddings(
    spark: SparkSession, data_dir: str, output: str | None = None, neighbours: int = 10
) -> DataFrame:
    """Train and store product embeddings, and return each product's nearest neighbours."""
    views = get_item_views(Records(spark, data_dir).actions())
    vectors = write_new_table(
        item_vectors(views), Warehouse(spark, output).new_version("item_vectors")
    )
    nearest = nearest_neighbours(vectors.toDF("node", "vector"), neighbours)
    return nearest.select(
        F.col("src").alias("itemid"),
        "position",
        F.col("dst").alias("similar_itemid"),
        "similarity",
    )
