"""Churn classifier: Spark ML gradient-boosted trees on behaviour features.

Missing features (no gaps, a single invoice time) are given out-of-range
values so the trees can split on "missing"; every feature is otherwise used
as is.  The area under the ROC curve on held-out customers is computed with
the same tie-aware rank statistic as the approach comparison.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clvspark.operators.features import FEATURE_COLUMNS

MISSING = -1.0e6
#: Columns beside the features that scoring passes on.
KEPT = ("label", "p_alive", "first_purchase", "last_purchase")


@dataclass
class TrainedModel:
    model: PipelineModel
    features: list[str]
    path: str | None = None  # where it was loaded from


def _prepared(features: DataFrame) -> DataFrame:
    return features.select(
        "customer_id",
        *[F.coalesce(F.col(c).cast("double"), F.lit(MISSING)).alias(c) for c in FEATURE_COLUMNS],
        *[c for c in KEPT if c in features.columns],
    )


def train(labelled: DataFrame, seed: int = 7, max_iter: int = 20, max_depth: int = 5, features: Sequence[str] = FEATURE_COLUMNS) -> TrainedModel:
    data = _prepared(labelled).withColumn("label", F.col("label").cast("double"))
    assembler = VectorAssembler(inputCols=[*features], outputCol="features", handleInvalid="keep")
    gbt = GBTClassifier(labelCol="label", featuresCol="features", maxIter=max_iter, maxDepth=max_depth,
                        seed=seed, stepSize=0.1, subsamplingRate=1.0)
    model = Pipeline(stages=[assembler, gbt]).fit(data)
    return TrainedModel(model, [*features])


def with_scores(trained: TrainedModel, features: DataFrame) -> DataFrame:
    """The features as the trees see them, with the raw score (weighted sum of
    the trees) and the risk, 1 / (1 + exp(-2 * score))."""
    out = trained.model.transform(_prepared(features))
    return out.withColumns({"score": vector_to_array("rawPrediction")[1], "risk": vector_to_array("probability")[1]})


def score(trained: TrainedModel, features: DataFrame) -> DataFrame:
    out = with_scores(trained, features)
    return out.select("customer_id", "risk", *[c for c in KEPT if c in out.columns])


def save(trained: TrainedModel, path: str) -> str:
    trained.model.write().save(path)
    return path


def load(path: str) -> TrainedModel:
    """A classifier that ``save`` wrote."""
    model = PipelineModel.load(path)
    return TrainedModel(model, model.stages[0].getInputCols(), path)


def importances(trained: TrainedModel, spark) -> DataFrame:
    imp = trained.model.stages[-1].featureImportances.toArray()
    total = float(imp.sum()) or 1.0
    rows = [(name, float(v) / total) for name, v in zip(trained.features, imp)]
    df = spark.createDataFrame(rows, "feature string, importance double")
    return df
