"""Connected components of an edge table, all of it in Spark joins.

Each pass hangs every node's neighbours on the smallest node known near it
(first the larger neighbours, then the smaller ones), so that paths shrink
and every component ends as a star around its smallest node after a number
of passes that grows with the logarithm of its diameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())


def _hang(edges: DataFrame, smaller: bool) -> DataFrame:
    """edges hold u > v.  Link neighbours to the least node around u."""
    around = edges if smaller else edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = around.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    linked = around.join(least, "u")
    if smaller:
        moved = linked.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            least.select("u", F.col("m").alias("v")))
    else:
        moved = linked.filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.filter("u > v").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (two columns of longs,
    any order); component is the smallest node reachable.  Nulls and loops
    link nothing; a node that has only loops gets no row."""
    a, b = (F.col(c) for c in edges.columns[:2])
    edges = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).filter("u > v").distinct().checkpoint()
    before = None
    while (now := _state(edges)) != before:
        before = now
        edges = _hang(_hang(edges, smaller=False), smaller=True).checkpoint()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
