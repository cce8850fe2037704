"""Near-duplicate documents by bottom-k sketches of one hash function.

Two texts are linked when the Jaccard similarity of their sets of 5-word
shingles is 0.75 or more; linked texts form components.

1. Every text gives its set size, a digest of the set and the RETAINED
   smallest shingle hashes.  Texts with equal sets become one node.
2. Inverted lists of the retained values give the pairs of nodes that share
   values, and how many.  Two sets at the threshold share each of the smallest
   values of their union with probability 0.75, so a pair without a common
   retained value has a chance below 0.25 ** RETAINED.
3. Pairs are dropped when their sizes exclude the threshold, and then when the
   sketch of their union estimates a similarity far below it (five standard
   errors; exact for sets that were retained whole).
4. The remaining pairs are confirmed on the full sets.

Lists longer than CROWD are not expanded into pairs.  A pair whose common
retained values all lie in such lists consists of two *crowded* nodes, at
least half of whose retained values do.  These are linked exactly, too:
first each with the central node of its lists, which joins a large group of
near copies with one confirmation per text; then nodes of different components that
share a rare shingle, or so many common ones that these alone can suffice.

Rows with null, empty or word-free text are components of their own.  Equal
rows stay separate rows.  Rows with a null id take part; a component's id is
its smallest non-null id.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clvspark.llm.components import components
from clvspark.llm.shingles import list_column, shingle_sets
from clvspark.llm.tables import small_side, write_table

RETAINED = 64
CROWD = 64
#: Retained values by which a crowded node that stayed alone is compared.
CROWDED_VALUES = 16
#: Texts whose shingle sets are held at once.
CHUNK_ROWS = 256


def _digest(values: np.ndarray) -> bytes | None:
    return hashlib.blake2b(values.tobytes(), digest_size=16).digest() if len(values) else None


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(0, len(batch), CHUNK_ROWS):
            part = batch.slice(i, CHUNK_ROWS)
            sets = list(shingle_sets(part.column(1)))
            yield pa.record_batch([
                part.column(0), part.column(2), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([_digest(s) for s in sets], pa.binary()),
                list_column([s[:RETAINED] for s in sets], pa.int64()),
            ], ["doc_id", "text_hash", "n_shingles", "digest", "sketch"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(0, len(batch), CHUNK_ROWS):
            sets = list(shingle_sets(batch.slice(i, CHUNK_ROWS).column(0)))
            yield pa.record_batch([pa.array([_digest(s) for s in sets], pa.binary()),
                                   list_column(sets, pa.int64())], ["digest", "shingles"])


def _similar(common: Column, n_a: Column, n_b: Column) -> Column:
    return 100 * common >= 75 * (n_a + n_b - common)


def _can_be_similar(n_a: Column, n_b: Column) -> Column:
    return 4 * F.least(n_a, n_b) >= 3 * F.greatest(n_a, n_b)


class _Texts:
    """Full shingle sets of chosen nodes, recomputed from their texts."""

    def __init__(self, docs: DataFrame, nodes: DataFrame):
        self.docs, self.nodes = docs, nodes

    def sets(self, wanted: DataFrame) -> DataFrame:
        """(node, n, shingles) of the nodes in ``wanted`` (one column, node)."""
        wanted = write_table(wanted.distinct().join(self.nodes.select("node", "digest", "first_id"), "node"), "wanted-sets")
        ids = small_side(wanted.select(F.col("first_id").alias("_id")).distinct())
        texts = self.docs.join(ids, F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi").select("text")
        found = texts.mapInArrow(_full_sets, "digest binary, shingles array<long>")
        found = found.join(small_side(wanted.select("node", "digest")), "digest")
        return write_table(found.dropDuplicates(["node"]).select("node", F.size("shingles").cast("long").alias("n"), "shingles"), "shingle-sets")


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) that are similar on their full sets."""
    a = sets.select(F.col("node").alias("a"), F.col("n").alias("n_a"), F.col("shingles").alias("s_a"))
    b = sets.select(F.col("node").alias("b"), F.col("n").alias("n_b"), F.col("shingles").alias("s_b"))
    common = F.size(F.array_intersect("s_a", "s_b"))
    return pairs.join(a, "a").join(b, "b").filter(_similar(common, F.col("n_a"), F.col("n_b"))).select("a", "b")


def _overlaps(listed: DataFrame) -> DataFrame:
    """Pairs within short lists whose shared values and sizes leave them a
    chance.  At the threshold the two sketches share 48 of 64 values of the
    union on average, with a deviation of 3.5; values in long lists, which
    these pairs may also share, count for them."""
    short = listed.filter(F.col("length") <= CROWD)
    a, b = short.alias("a"), short.alias("b")
    shared = a.join(b, (F.col("a.value") == F.col("b.value")) & (F.col("a.node") < F.col("b.node"))
                    & _can_be_similar(F.col("a.n"), F.col("b.n")))
    counted = shared.groupBy(F.col("a.node").alias("a"), F.col("b.node").alias("b")).agg(
        F.count(F.lit(1)).alias("shared"),
        F.first(F.least("a.crowded", "b.crowded")).alias("unseen"),
        F.first(F.least("a.n", "b.n", F.lit(RETAINED))).alias("k"))
    return counted.filter(F.col("shared") + F.col("unseen") >= 0.42 * F.col("k")).select("a", "b")


def _estimated(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The pairs whose union sketch doesn't put them far below the threshold."""
    side = lambda x: nodes.select(F.col("node").alias(x), F.col("n").alias(f"n_{x}"), F.col("sketch").alias(f"s_{x}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    both = both.withColumn("union", F.slice(F.array_sort(F.array_union("s_a", "s_b")), 1, RETAINED))
    k, hits = F.size("union"), F.size(F.array_intersect(F.array_intersect("union", "s_a"), F.col("s_b")))
    whole = F.greatest("n_a", "n_b") <= RETAINED
    slack = F.when(whole & (k < RETAINED), 0.0).otherwise(5 * F.sqrt(0.1875 * k))
    return both.filter(hits >= 0.75 * k - slack).select("a", "b")


def _crowded_links(listed: DataFrame, texts: _Texts, edges: DataFrame) -> DataFrame:
    """Links between nodes of which at least half the retained values lie in
    long lists; ``edges`` are the links known so far."""
    crowded = listed.filter((F.col("length") > CROWD) & (2 * F.col("crowded") >= F.least("n", F.lit(RETAINED))))
    lists = write_table(crowded.select("value", "node"), "crowded-lists")
    if lists.isEmpty():
        return edges
    sets = texts.sets(lists.select("node"))
    # h: how many of a node's shingles are common among crowded nodes
    values = sets.select("node", F.explode("shingles").alias("s"))
    spread = write_table(values.groupBy("s").agg(F.count(F.lit(1)).alias("spread")).filter("spread > 1"), "crowded-shingles")
    values = values.join(small_side(spread), "s")
    common = values.filter(F.col("spread") > CROWD).groupBy("node").agg(F.count(F.lit(1)).alias("h"))
    facts = write_table(sets.select("node", "n").join(common, "node", "left").fillna(0, ["h"]), "crowded-nodes")
    lists = write_table(lists.join(facts, "node"), "crowded-lists")

    center = lists.groupBy("value").agg(F.max_by("node", F.struct(F.col("h") / F.col("n"), F.col("h"), -F.col("node"))).alias("center"))
    stars = lists.join(center, "value").filter("node != center").select(F.col("node").alias("a"), F.col("center").alias("b")).distinct()
    edges = write_table(edges.unionByName(_confirmed(stars, sets)), "links")

    of = components(edges)
    label = lambda df, column, name: df.join(of.select(F.col("node").alias(column), F.col("component").alias(name)), column, "left") \
        .withColumn(name, F.coalesce(name, column))

    # nodes of different components that share a rare shingle
    rare = write_table(label(values.filter(F.col("spread") <= CROWD).join(facts, "node"), "node", "component"), "rare-shingles")
    a, b = rare.alias("a"), rare.alias("b")
    pairs = a.join(b, (F.col("a.s") == F.col("b.s")) & (F.col("a.node") < F.col("b.node")) & (F.col("a.component") != F.col("b.component"))
                   & _can_be_similar(F.col("a.n"), F.col("b.n")))
    pairs = pairs.groupBy(F.col("a.node").alias("a"), F.col("b.node").alias("b")).agg(
        F.count(F.lit(1)).alias("shared"), F.first(F.least("a.h", "b.h")).alias("h"), F.first("a.n").alias("n_a"), F.first("b.n").alias("n_b"))
    sharing = pairs.filter(_similar(F.col("shared") + F.col("h"), F.col("n_a"), F.col("n_b"))).select("a", "b")

    # all others have no more than their common shingles to share: what stayed
    # outside the component of a list's center is compared with those in the
    # list whose size lets that be enough
    step = F.lit(float(np.log(8 / 7)))
    size_class = lambda n: F.floor(F.log(n) / step).cast("int")
    lists = label(lists, "node", "component").join(label(center, "center", "central"), "value")
    lists = lists.withColumn("rank", F.row_number().over(Window.partitionBy("node").orderBy("value"))).filter(F.col("rank") <= CROWDED_VALUES)
    lists = write_table(lists.withColumn("size_class", size_class(F.col("n"))), "crowded-lists")
    most = F.col("h") * (7 / 3) - F.col("n")
    outside = lists.filter((F.col("component") != F.col("central")) & (most >= 0.75 * F.col("n")))
    outside = outside.withColumn("size_class", F.explode(F.sequence(size_class(0.75 * F.col("n")), size_class(most + 0.001))))
    a, b = outside.alias("a"), lists.alias("b")
    least = F.least("a.h", "b.h")
    rest = a.join(b, (F.col("a.value") == F.col("b.value")) & (F.col("a.size_class") == F.col("b.size_class"))
                  & (F.col("a.component") != F.col("b.component")) & _can_be_similar(F.col("a.n"), F.col("b.n"))
                  & _similar(least, F.col("a.n"), F.col("b.n")))
    rest = rest.select(F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b")).distinct()
    return write_table(edges.unionByName(_confirmed(rest.unionByName(sharing).distinct(), sets)), "links")


def _labelled(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Every row's doc_id, text_hash, n_shingles, component (a number; null
    without words) and component_id (smallest id there)."""
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    rows = docs.withColumn("text_hash", F.xxhash64("text")).mapInArrow(
        _signatures, "doc_id long, text_hash long, n_shingles long, digest binary, sketch array<long>")
    rows = write_table(rows, "signatures")
    nodes = rows.filter("digest IS NOT NULL").groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n"), F.first("sketch").alias("sketch"))
    nodes = write_table(nodes.withColumn("node", F.monotonically_increasing_id()), "nodes")

    postings = nodes.select("node", "n", F.explode("sketch").alias("value"))
    lengths = postings.groupBy("value").agg(F.count(F.lit(1)).alias("length")).filter("length > 1")
    listed = postings.join(lengths, "value").withColumn(
        "crowded", F.sum((F.col("length") > CROWD).cast("int")).over(Window.partitionBy("node")))
    listed = write_table(listed, "inverted-lists")

    texts = _Texts(docs, nodes)
    likely = write_table(_estimated(_overlaps(listed), nodes), "likely-pairs")
    sets = texts.sets(likely.select(F.col("a").alias("node")).unionByName(likely.select(F.col("b").alias("node"))))
    edges = write_table(_confirmed(likely, sets), "links")
    edges = _crowded_links(listed, texts, edges)

    members = nodes.select("node", "digest", "first_id").join(components(edges), "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    smallest = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    members = write_table(members.join(smallest, "component").select("digest", "component", "component_id"), "members")
    return rows.select("doc_id", "text_hash", "n_shingles", "digest").join(members, "digest", "left").drop("digest")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles, component_id (smallest
    id reachable over links), kept (the row has that id)."""
    component_id = F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return _labelled(docs, id_column, text_column).select(
        "doc_id", "n_shingles", component_id.alias("component_id"),
        F.coalesce(F.col("doc_id") == component_id, F.lit(False)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one text of each component, one with the smallest id
    there; ids that are null come last.  Rows without words stay.  Rows that
    repeat both id and text are one document, whose rows stay or go together; drop
    exact duplicates first to be left with one."""
    rows = write_table(_labelled(docs, id_column, text_column).filter("component IS NOT NULL"), "labelled")
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    first = rows.groupBy("component").agg(F.min(key).alias("first"), F.count(F.lit(1)).alias("rows")).filter("rows > 1")
    lost = rows.join(first, "component").filter(~key.eqNullSafe(F.col("first"))).select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct()
    lost = small_side(write_table(lost, "near-copies"))
    boxed = docs.select(F.struct("*").alias("row"), F.col(id_column).cast("long").alias("id"), F.xxhash64(text_column).alias("hash"))
    return boxed.join(lost, F.col("id").eqNullSafe(F.col("_id")) & (F.col("hash") == F.col("_hash")), "left_anti").select("row.*")
