"""Exact duplicates by Grace hash deduplication.

Records are partitioned by a hash of their text; Spark's shuffle files are the
spill files.  Each bucket is read into an open-addressing table that compares
complete texts.  A bucket that outgrows its table keeps absorbing copies of the
texts it holds and writes every other record to the next level's spill table,
which is partitioned again by a new hash, until nothing is left over.

Before the first shuffle each task folds the copies it meets itself, so a text
with any number of copies reaches its bucket once or a few times per task.

Texts are equal when identical, null counting as empty.  Of equal texts the row
with the largest id stays; null ids lose against all others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clvspark.llm.tables import small_side, text_or_empty, write_table

#: Bytes of distinct text that a table holds.
TABLE_BYTES = 64 << 20
RECORD = "digest string, text binary, copies long, top_id long, top_rows long"


class TextTable:
    """Open-addressing table of whole texts with linear probing; each entry
    counts its rows, and keeps the largest id and the number of rows with it."""

    def __init__(self, limit: int):
        self.limit = limit
        self.clear()

    def clear(self) -> None:
        self.slots = np.full(1024, -1, np.int64)
        self.digests: list[str] = []
        self.texts: list[bytes] = []
        self.facts: list[list] = []
        self.bytes = 0

    def _slot(self, digest: str, text: bytes | None) -> int:
        """The slot of ``text``, or the free one where it belongs."""
        mask = len(self.slots) - 1
        at = int(digest[:15], 16) & mask
        while (entry := self.slots[at]) >= 0 and (text is None or self.texts[entry] != text):
            at = (at + 1) & mask
        return at

    def add(self, digest: str, text: bytes, copies: int, top_id: int | None, top_rows: int) -> bool:
        """Count a record; False if it is new and the table is full."""
        at = self._slot(digest, text)
        if (entry := self.slots[at]) < 0:
            if self.texts and self.bytes + len(text) > self.limit:
                return False
            self.slots[at] = len(self.texts)
            self.digests.append(digest)
            self.texts.append(text)
            self.facts.append([copies, top_id, top_rows])
            self.bytes += len(text) + 200
            if 2 * len(self.texts) > len(self.slots):
                self.slots = np.full(2 * len(self.slots), -1, np.int64)
                for i, d in enumerate(self.digests):
                    self.slots[self._slot(d, None)] = i
            return True
        fact = self.facts[entry]
        fact[0] += copies
        if top_id == fact[1]:
            fact[2] += top_rows
        elif fact[1] is None or top_id is not None and top_id > fact[1]:
            fact[1:] = top_id, top_rows
        return True

    def records(self, with_text: bool) -> Iterator[pa.RecordBatch]:
        for i in range(0, len(self.texts), 1000):
            j = min(i + 1000, len(self.texts))
            texts = self.texts[i:j] if with_text else [None] * (j - i)
            yield _batch(self.digests[i:j], texts, self.facts[i:j])


def _batch(digests: list, texts: list, facts: list) -> pa.RecordBatch:
    copies, tops, rows = zip(*facts)
    return pa.record_batch([pa.array(digests, pa.string()), pa.array(texts, pa.binary()), pa.array(copies, pa.int64()),
                            pa.array(tops, pa.int64()), pa.array(rows, pa.int64())],
                           ["digest", "text", "copies", "top_id", "top_rows"])


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, text) to records, copies within the task folded as far as a table holds them."""
    table = TextTable(TABLE_BYTES // 2)
    for batch in batches:
        for top, text in zip(batch.column(0), batch.column(1)):
            text = text.as_py()
            record = hashlib.sha256(text).hexdigest(), text, 1, top.as_py(), 1
            if not table.add(*record):
                yield from table.records(with_text=True)
                table.clear()
                table.add(*record)
    yield from table.records(with_text=True)


def _resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One bucket: its groups without text, and what the table had no room for."""
    table = TextTable(TABLE_BYTES)
    for batch in batches:
        over = []
        for digest, text, *fact in zip(*(c for c in batch.columns)):
            record = digest.as_py(), text.as_py(), *(x.as_py() for x in fact)
            if not table.add(*record):
                over.append(record)
        if over:
            yield _batch([r[0] for r in over], [r[1] for r in over], [r[2:] for r in over])
    yield from table.records(with_text=False)


def text_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per distinct text: digest (hex SHA-256), copies, top_id (largest
    id), top_rows (rows with that id)."""
    records = docs.select(F.col(id_column).cast("long"), text_or_empty(text_column).cast("binary")).mapInArrow(_fold, RECORD)
    found, level = None, 0
    while True:
        buckets = records.repartition(F.xxhash64("digest", F.lit(level)))
        done = write_table(buckets.mapInArrow(_resolve, RECORD), f"bucket-level-{level}")
        groups = done.filter("text IS NULL").drop("text")
        found = groups if found is None else found.unionByName(groups)
        records, level = done.filter("text IS NOT NULL"), level + 1
        if records.isEmpty():
            return found


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept,
    text_sha256.  Rows that repeat the kept id and text are all marked kept."""
    groups = text_groups(docs, id_column, text_column).filter("copies > 1")
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.sha2(text_or_empty(text_column).cast("binary"), 256).alias("digest"))
    keep = F.when(F.col("copies").isNull(), F.col("doc_id")).otherwise(F.col("top_id"))
    return rows.join(small_side(groups, 200_000), "digest", "left").select(
        "doc_id", keep.alias("keep_id"), F.coalesce("copies", F.lit(1).cast("long")).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"), F.col("digest").alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns kept."""
    groups = text_groups(docs, id_column, text_column).filter("copies > 1").drop("copies")
    rows = docs.select(F.struct("*").alias("row"), F.col(id_column).cast("long").alias("id"),
                       F.sha2(text_or_empty(text_column).cast("binary"), 256).alias("digest"))
    marked = rows.join(small_side(groups, 200_000), "digest", "left")
    kept = marked.filter(F.col("top_rows").isNull() | F.col("id").eqNullSafe(F.col("top_id")))
    tied = F.coalesce(F.col("top_rows"), F.lit(1)) > 1
    # rows that repeat both id and text: any one of them
    return kept.filter(~tied).unionByName(kept.filter(tied).dropDuplicates(["digest"])).select("row.*")
