"""Shards of near equal bytes by Karmarkar-Karp differencing.

Documents with equal texts stay together.  A partial partition is a set of
``shards`` lanes with their byte totals; at first each group of texts is one,
with all its bytes in one lane.  The two with the largest spread are combined
again and again, the fullest lane of one with the emptiest of the other, until
one partition is left.

Tasks do this for bounded runs of groups; what remains of a run is one partial
partition, ``shards`` numbers, and the driver combines those by the same rule.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clvspark.llm.tables import text_or_empty, write_table

#: Groups that a task combines at once.
RUN = 50_000


def difference(sizes: list[list[int]]) -> np.ndarray:
    """Shard of every lane of every partial partition: for rows of k byte
    totals, an array of the same shape that maps each lane to 0..k-1."""
    k = len(sizes[0])
    # (-spread, number, [(total, lanes)] by falling total); lanes is a tree of
    # pairs whose leaves are (partition, lane)
    heap = []
    for i, row in enumerate(sizes):
        lanes = sorted(((total, (i, lane)) for lane, total in enumerate(row)), key=lambda x: -x[0])
        heap.append((lanes[-1][0] - lanes[0][0], i, [(total, ("leaf", *leaf)) for total, leaf in lanes]))
    heapq.heapify(heap)
    number = len(heap)
    while len(heap) > 1:
        a, b = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        lanes = [(x + y, ("pair", s, t)) for (x, s), (y, t) in zip(a, reversed(b))]
        lanes.sort(key=lambda x: -x[0])
        heapq.heappush(heap, (lanes[-1][0] - lanes[0][0], number, lanes))
        number += 1
    shard_of = np.zeros((len(sizes), k), np.int32)
    for shard, (_, tree) in enumerate(heap[0][2]):
        stack = [tree]
        while stack:
            kind, a, b = stack.pop()
            if kind == "leaf":
                shard_of[a, b] = shard
            else:
                stack += (a, b)
    return shard_of


def _in_runs(shards: int) -> Callable:
    """(digest, bytes) to (digest, bytes, run, lane)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for i in range(0, len(batch), RUN):
                part = batch.slice(i, RUN)
                lanes = difference([[size] + [0] * (shards - 1) for size in part.column(1).to_pylist()])[:, 0]
                yield pa.record_batch([*part.columns, pa.array(np.full(len(part), number)), pa.array(lanes)],
                                      ["digest", "bytes", "run", "lane"])
                number += 1

    return run


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Append the task's number and each row's place among the task's rows of its shard."""
    part, seen = TaskContext.get().partitionId(), {}
    for batch in batches:
        shards = batch.column("shard").to_numpy()
        places = np.empty(len(shards), np.int64)
        for s in np.unique(shards):
            own = shards == s
            n = int(own.sum())
            places[own] = np.arange(n) + seen.get(s, 0)
            seen[s] = seen.get(s, 0) + n
        yield pa.record_batch([*batch.columns, pa.array(np.full(len(shards), part, np.int32)), pa.array(places)],
                              [*batch.schema.names, "part", "place"])


def balanced_shards(docs: DataFrame, shards: int = 16, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, size (bytes of the text, and 1),
    text_crc32, shard, slot (0, 1, ... within the shard)."""
    text = text_or_empty(text_column)
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"))
    rows = write_table(rows, "sizes")
    groups = rows.groupBy("digest").agg(F.sum("size").alias("bytes"))
    groups = write_table(groups.mapInArrow(_in_runs(shards), "digest binary, bytes long, run long, lane int"), "lanes")

    spark = docs.sparkSession
    totals: dict[int, list[int]] = {}
    for run, lane, size in groups.groupBy("run", "lane").agg(F.sum("bytes")).collect():  # one row per lane of a run
        totals.setdefault(run, [0] * shards)[lane] = size
    runs = sorted(totals)
    shard_of = difference([totals[r] for r in runs]).tolist() if runs else []
    lanes = spark.createDataFrame([(r, lane, s) for r, row in zip(runs, shard_of) for lane, s in enumerate(row)],
                                  "run long, lane int, shard int")
    placed = rows.join(groups.select("digest", "run", "lane"), "digest").join(F.broadcast(lanes), ["run", "lane"]) \
        .select("doc_id", "size", "text_crc32", "shard")
    placed = write_table(placed.mapInArrow(_numbered, "doc_id long, size long, text_crc32 long, shard int, part int, place long"), "placed")

    before: dict[int, int] = {}
    first = []
    for part, shard, n in placed.groupBy("part", "shard").count().orderBy("part", "shard").collect():  # as many as tasks and shards
        first.append((part, shard, before.get(shard, 0)))
        before[shard] = before.get(shard, 0) + n
    first = spark.createDataFrame(first, "part int, shard int, first long")
    return placed.join(F.broadcast(first), ["part", "shard"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("place")).alias("slot"))
