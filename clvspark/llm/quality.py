"""Text quality by ordinal regression on graded ratings.

Ratings are grades 0, 1, ... K.  One weight vector over hashed features of the
text gives a latent score s; rising thresholds t_k turn it into the cumulative
probabilities P(grade >= k) = 1 / (1 + exp(t_k - s)).  From these follow the
expected grade, for ranking, and tail probabilities, for selection.

Features are the words that occur, hashed, and the shares of words by shape
(length, capitals, digits, symbols) and of words that repeat the one before.
The model is fitted on the driver to a bounded sample of rated documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clvspark.llm.samples import sampled_texts
from clvspark.llm.shingles import column_bytes, list_column, words

BUCKETS = 1 << 18
SHAPES = 64
#: Rated documents that the model is fitted to at most.
SAMPLE = 10_000
#: Sampled documents in which a word must occur to get a weight.
SUPPORT = 4
#: Least gradient of the mean log-likelihood that gives a feature a weight.
SPARSITY = 3e-4
#: Weight of the shares against that of a word's presence.
SHARE_SCALE = 8.0


def _classes() -> np.ndarray:
    """1 capital, 2 digit, 4 symbol for each byte."""
    kinds = np.zeros(256, np.uint8)
    kinds[65:91] = 1
    kinds[48:58] = 2
    kinds[[i for i in range(33, 127) if not chr(i).isalnum() and chr(i) not in ".,;:?!'\"()-"]] = 4
    return kinds


_CLASSES = _classes()


def features(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Indices and values of each row's features; none for rows without words."""
    data, offsets = column_bytes(column)
    hashes, row, start, end = words(data, offsets)
    if not len(hashes):
        yield from ((np.zeros(0, np.int32), np.zeros(0, np.float32)) for _ in range(len(column)))
        return
    edges = np.stack([start, end], 1).ravel()
    kinds = np.bitwise_or.reduceat(np.append(_CLASSES[data], np.uint8(0)), edges)[::2]
    again = np.zeros(len(hashes), np.uint8)
    again[1:] = (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])
    size = np.minimum(np.log2(end - start).astype(np.uint8), 3)
    shape = kinds + 8 * again + 16 * size
    buckets = (hashes % np.uint64(BUCKETS)).astype(np.int32)
    bounds = np.searchsorted(row, np.arange(len(column) + 1))
    for a, b in zip(bounds[:-1], bounds[1:]):
        own = np.unique(buckets[a:b])
        shares = np.bincount(shape[a:b], minlength=SHAPES) / max(1, b - a)
        used = np.flatnonzero(shares)
        yield (np.concatenate([own, (BUCKETS + used).astype(np.int32)]),
               np.concatenate([np.ones(len(own), np.float32), (SHARE_SCALE * shares[used]).astype(np.float32)]))


@dataclass
class OrdinalModel:
    """Cumulative-link model: shared weights and one threshold per grade above 0."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """P(grade >= k) for k = 1..K, a column each."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -40, 40)))

    def score(self, column: pa.Array) -> np.ndarray:
        return np.array([self.weights[i] @ v for i, v in features(column)], np.float64)


def fit(rows: list[tuple[np.ndarray, np.ndarray]], grades: np.ndarray, steps: int = 300, rate: float = 0.1,
        penalty: float = 1e-4, sparsity: float = SPARSITY) -> OrdinalModel:
    """Maximum likelihood with a quadratic penalty, by Adam over all rows.  A
    weight leaves 0 only if its gradient exceeds ``sparsity``."""
    top = max(1, int(grades.max(initial=1)))
    index = np.concatenate([i for i, _ in rows]) if rows else np.zeros(0, np.int32)
    value = np.concatenate([v for _, v in rows]).astype(np.float64) if rows else np.zeros(0)
    owner = np.repeat(np.arange(len(rows)), [len(i) for i, _ in rows])
    used = np.flatnonzero((np.bincount(index, minlength=BUCKETS + SHAPES) >= SUPPORT) | (np.arange(BUCKETS + SHAPES) >= BUCKETS))
    place = np.full(BUCKETS + SHAPES, -1, np.int64)
    place[used] = np.arange(len(used))
    known = place[index] >= 0
    index, value, owner = place[index][known], value[known], owner[known]

    # parameters: weights, first threshold, logarithms of the steps to the others
    x = np.concatenate([np.zeros(len(used)), [0.0], np.zeros(top - 1)])
    m, v = np.zeros_like(x), np.zeros_like(x)
    n, cols = max(1, len(rows)), np.arange(1, top + 1)
    for step in range(1, steps + 1):
        t = x[len(used)] + np.concatenate([[0.0], np.cumsum(np.exp(x[len(used) + 1 :]))])
        s = np.bincount(owner, value * x[index], len(rows))
        tail = 1 / (1 + np.exp(np.clip(t - s[:, None], -30, 30)))
        upper = np.hstack([np.ones((len(rows), 1)), tail, np.zeros((len(rows), 1))])
        g = grades.astype(int)
        p = np.maximum(upper[np.arange(len(rows)), g] - upper[np.arange(len(rows)), g + 1], 1e-9)
        slope = tail * (1 - tail)
        # derivative of the log-likelihood by each tail's score
        by_tail = slope * ((cols == g[:, None]).astype(float) - (cols == g[:, None] + 1)) / p[:, None]
        by_score = by_tail.sum(axis=1)
        by_t = -by_tail.sum(axis=0)
        grad = np.concatenate([np.bincount(index, value * by_score[owner], len(used)), [by_t.sum()],
                               [by_t[k:].sum() * np.exp(x[len(used) + k]) for k in range(1, top)]]) / n
        grad[: len(used)] -= penalty * x[: len(used)]
        m, v = 0.9 * m + 0.1 * grad, 0.99 * v + 0.01 * grad**2
        pace = rate / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        x += pace * m / (1 - 0.9**step)
        x[: len(used)] = np.sign(x[: len(used)]) * np.maximum(np.abs(x[: len(used)]) - sparsity * pace[: len(used)], 0)
    weights = np.zeros(BUCKETS + SHAPES)
    weights[used] = x[: len(used)]
    return OrdinalModel(weights, x[len(used)] + np.concatenate([[0.0], np.cumsum(np.exp(x[len(used) + 1 :]))]))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        index, value = zip(*features(batch.column(0))) if len(batch) else ((), ())
        yield pa.record_batch([batch.column(1), list_column(list(index), pa.int32()), list_column(list(value), pa.float32())],
                              ["grade", "index", "value"])


def train(docs: DataFrame, ratings: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> OrdinalModel:
    """Fit the model to ``docs`` and ``ratings`` (id column, grade), of which
    the SAMPLE documents with the smallest id hashes are used."""
    rated = sampled_texts(docs, SAMPLE, ratings.filter("grade IS NOT NULL"), id_column, text_column)
    rows = rated.select("text", F.col("grade").cast("int")).mapInArrow(_features, "grade int, index array<int>, value array<float>").toArrow()
    lists = lambda name: [x.values.to_numpy() for x in rows.column(name)]
    return fit(list(zip(lists("index"), lists("value"))), rows.column("grade").to_numpy())


def _rate(model: OrdinalModel) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 256):
                part = batch.slice(i, 256)
                tails = model.tails(model.score(part.column(part.schema.names.index("_text"))))
                rest = [(n, c) for n, c in zip(part.schema.names, part.columns) if n != "_text"]
                yield pa.record_batch([*(c for _, c in rest), pa.array(tails.sum(axis=1)), list_column(list(tails), pa.float64())],
                                      [*(n for n, _ in rest), "_expected_grade", "_tails"])

    return run


def rate(docs: DataFrame, model: OrdinalModel, text_column: str = "text") -> DataFrame:
    """``docs`` with _expected_grade and _tails, where _tails[k - 1] is the
    probability of grade k or more.  Null and empty texts have no features
    and get what the thresholds alone give."""
    from pyspark.sql import types as T

    schema = T.StructType([*docs.schema.fields, T.StructField("_expected_grade", T.DoubleType()),
                           T.StructField("_tails", T.ArrayType(T.DoubleType()))])
    return docs.withColumn("_text", F.col(text_column)).mapInArrow(_rate(model), schema)
