"""Packing documents into training sequences: concatenate and cut.

The token streams of all documents are laid end to end and cut every
``length`` tokens, so only the last sequence is padded.  Nothing needs a global
order in one task: each task tokenises its documents and numbers their tokens
from 0, prefix sums over the tasks' totals turn that into global positions, and
every document is then cut where its own positions cross a multiple of
``length``.  A document across a boundary gives one record on each side.

Null texts are empty; every document ends with ``end_id``, so none is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clvspark.llm.tables import text_or_empty, write_table
from clvspark.llm.word_tokens import word_encoder

TOKENS = "doc_id long, part int, before long, doc_tokens long, ids binary"
PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def _tokenised(tokenizer_file: str, end_id: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = word_encoder(tokenizer_file), np.array([end_id], "<u4").tobytes()
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for i in range(0, len(batch), 500):
                rows = batch.slice(i, 500)
                ids = [x + end for x in encode(rows.column(1).to_pylist())]
                counts = np.array([len(x) // 4 for x in ids], np.int64)
                at = before + np.cumsum(counts) - counts
                before += int(counts.sum())
                yield pa.record_batch([rows.column(0), pa.array(np.full(len(ids), part, np.int32)), pa.array(at),
                                       pa.array(counts), pa.array(ids, pa.binary())],
                                      ["doc_id", "part", "before", "doc_tokens", "ids"])

    return run


def _cut(length: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 500):
                pieces = []
                for doc_id, begin, n, ids in zip(*(c.to_pylist() for c in batch.slice(i, 500).columns)):
                    edges = [begin, *range((begin // length + 1) * length, begin + n, length), begin + n]
                    pieces += [(doc_id, a - begin, b - a, n, a // length, a % length, ids[4 * (a - begin) : 4 * (b - begin)])
                               for a, b in zip(edges, edges[1:])]
                kinds = [pa.int64()] * 6 + [pa.binary()]
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*pieces), kinds)],
                                      ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    return run


def pack(docs: DataFrame, tokenizer_file: str, length: int = 2048, end_id: int = 1,
         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per piece of a document: doc_id, start (its document's tokens
    before it), length, doc_tokens, sequence_id, offset in the sequence, and
    ids, the tokens as little-endian unsigned 32-bit numbers."""
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), text_or_empty(text_column).alias("text"))
    tokens = write_table(texts.mapInArrow(_tokenised(tokenizer_file, end_id), TOKENS), "tokens")
    totals = tokens.groupBy("part").agg(F.sum("doc_tokens")).orderBy("part").collect()  # one row per task
    if not totals:
        return docs.sparkSession.createDataFrame([], PIECES)
    first = np.cumsum([0] + [n for _, n in totals]).tolist()
    bases = docs.sparkSession.createDataFrame([(p, b) for (p, _), b in zip(totals, first)], "part int, base long")
    placed = tokens.join(F.broadcast(bases), "part")
    return placed.select("doc_id", (F.col("base") + F.col("before")).alias("begin"), "doc_tokens", "ids").mapInArrow(_cut(length), PIECES)


def sequences(pieces: DataFrame) -> DataFrame:
    """(sequence_id, doc_ids, ids) of whole sequences, tokens in order."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    joined = pieces.groupBy("sequence_id").agg(parts.alias("p"))
    return joined.select("sequence_id", F.col("p.doc_id").alias("doc_ids"),
                         F.aggregate("p.ids", F.lit(b""), lambda all_, x: F.concat(all_, x)).alias("ids"))
