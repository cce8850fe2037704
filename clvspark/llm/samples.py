"""Bounded samples of rows for training a model on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sampled_texts(docs: DataFrame, most: int, labels: DataFrame | None = None, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """Texts, and the labels' columns, of at most ``most`` documents: those
    with the smallest hashes of their ids, among the labelled ones if labels
    are given.  Only ids are sorted.  Rows without id or text are left out."""
    ids = (docs if labels is None else labels).select(F.col(id_column).cast("long").alias("_id"),
                                                      *(c for c in (labels.columns if labels is not None else []) if c != id_column))
    chosen = ids.filter("_id IS NOT NULL").dropDuplicates(["_id"]).orderBy(F.xxhash64("_id"), "_id").limit(most)
    texts = docs.select(F.col(id_column).cast("long").alias("_id"), F.col(text_column).alias("_text")).filter("_text IS NOT NULL")
    return texts.join(F.broadcast(chosen), "_id").withColumnsRenamed({"_id": "doc_id", "_text": "text"})
