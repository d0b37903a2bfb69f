"""Binary classifiers over numeric feature columns."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartpulse.sources.scratch import materialize


def train_classifier(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str, path: str
) -> None:
    """Fit a regularized logistic regression and save it. Partitioning does not affect the model.

    One low-weight, all-zero example per class is added as a prior, so a model can be fitted before
    both classes have been observed. With no training examples, it scores every row 0.5.
    """
    observed = examples.select(
        *feature_cols,
        F.col(label_col).cast("double").alias("target"),
        F.lit(1.0).alias("weight")
    )
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        *[F.lit(0.0) for _ in feature_cols], F.col("id").cast("double"), F.lit(0.01)
    )
    stages = [
        VectorAssembler(inputCols=list(feature_cols), outputCol="features"),
        LogisticRegression(
            labelCol="target", weightCol="weight", regParam=0.02, tol=1e-4
        ),
    ]
    Pipeline(stages=stages).fit(materialize(observed.union(prior))).save(path)


def with_score(df: DataFrame, path: str) -> DataFrame:
    """Add `score`, the positive-class probability predicted by the model saved at `path`."""
    score = vector_to_array(F.col("probability"))[1]
    return (
        PipelineModel.load(path).transform(df).select(*df.columns, score.alias("score"))
    )
