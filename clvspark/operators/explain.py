"""Why a customer scores as it does: Shapley values of boosted trees.

A feature's contribution is what knowing it changes in the score, averaged over
all orders in which the features can become known.  While a feature is unknown, a
tree follows both sides of its splits, weighted by the training customers that
went either way.

That makes each leaf a game of its own: it pays its value if all known features
lie within its path's bounds, times the share of training customers for each
unknown one.  A path asks about few features, so a leaf's Shapley values for every
pattern of features within their bounds are one small table, worked out once; a
customer's contributions are the sum of one table row per leaf.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from clvspark.operators.classify import TrainedModel, with_scores


@dataclass
class Leaf:
    value: float
    #: feature -> (low, high, share): the leaf asks for low < value <= high, which
    #: this share of the training customers met at the splits on its path.
    asks: dict[int, tuple[float, float, float]]

    def mean(self) -> float:
        return self.value * math.prod(share for *_, share in self.asks.values())

    def contributions(self) -> np.ndarray:
        """For every pattern of features within their bounds (bit k for the k-th
        of ``asks``), the Shapley value of each."""
        n, shares = len(self.asks), [share for *_, share in self.asks.values()]
        patterns = np.arange(2**n)
        within = (patterns[:, None] >> np.arange(n)) & 1
        pays = np.stack([self.value * np.prod(np.where((known >> np.arange(n)) & 1, within, shares), axis=1) for known in patterns])
        result = np.zeros((2**n, n))
        for k in range(n):
            for known in patterns[(patterns >> k) & 1 == 0].tolist():
                size = known.bit_count()
                weight = math.factorial(size) * math.factorial(n - size - 1) / math.factorial(n)
                result[:, k] += weight * (pays[known | 1 << k] - pays[known])
        return result


def leaves(nodes: list[Row], weight: float) -> list[Leaf]:
    """The leaves of one tree from its saved nodes."""
    by_id = {n["id"]: n for n in nodes}
    found, open_ = [], [(by_id[0], {})]
    while open_:
        node, asks = open_.pop()
        if node["leftChild"] < 0:
            found.append(Leaf(weight * node["prediction"], asks))
            continue
        feature, (threshold, *_) = node["split"]["featureIndex"], node["split"]["leftCategoriesOrThreshold"]
        low, high, share = asks.get(feature, (-math.inf, math.inf, 1.0))
        for child, bounds in ((by_id[node["leftChild"]], (low, min(high, threshold))), (by_id[node["rightChild"]], (max(low, threshold), high))):
            open_.append((child, asks | {feature: (*bounds, share * child["rawCount"] / node["rawCount"])}))
    return found


def model_leaves(spark: SparkSession, trained: TrainedModel) -> list[Leaf]:
    """All leaves of a saved classifier, a few hundred."""
    nodes = spark.read.parquet(f"{trained.path}/stages/1_*/data").select("treeID", "nodeData.*").collect()
    weights = trained.model.stages[-1].treeWeights
    return [leaf for tree, weight in enumerate(weights) for leaf in leaves([n for n in nodes if n["treeID"] == tree], weight)]


def _summed(found: list[Leaf], features: list[str]) -> Callable:
    tables = [([*leaf.asks], np.array([*leaf.asks.values()]), leaf.contributions()) for leaf in found if leaf.asks]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values, total = batch[features].to_numpy(float), np.zeros((len(batch), len(features)))
            for asked, bounds, table in tables:
                asked_values = values[:, asked]
                within = (asked_values > bounds[:, 0]) & (asked_values <= bounds[:, 1])
                total[:, asked] += table[within @ (1 << np.arange(len(asked)))]
            yield batch[["customer_id", "score", "risk"]].assign(contributions=list(total))

    return run


def reasons(trained: TrainedModel, customers: DataFrame) -> DataFrame:
    """One row per customer and feature: contribution, base (the mean score of
    the training customers), score and risk.  base and a customer's contributions
    add up to its score; the risk rises with the score."""
    found = model_leaves(customers.sparkSession, trained)
    scored = with_scores(trained, customers).select("customer_id", *trained.features, "score", "risk")
    summed = scored.mapInPandas(_summed(found, trained.features), "customer_id long, score double, risk double, contributions array<double>")
    named = F.explode(F.arrays_zip(F.array(*map(F.lit, trained.features)).alias("feature"), F.col("contributions").alias("contribution")))
    return summed.select("customer_id", "score", "risk", named.alias("reason")).select(
        "customer_id", "reason.feature", "reason.contribution", F.lit(sum(leaf.mean() for leaf in found)).alias("base"), "score", "risk")
