"""Mixing sources to target weights.

Every source gets its share of the words to draw, by weight, but never more than
``epochs`` times what it holds: sources that would get more are clamped there, and
what they leave over goes to the others by weight, until none is above.

A source then gives all its documents as many whole times as its target holds
its size.  What is left is drawn in a seeded order of its documents: each comes
once more until the target is met, the last one in part.  The order is cut into
buckets by its draw numbers; sums per bucket tell which one holds the end, and
only documents of that bucket are sorted.

Words are maximal stretches of characters other than space and U+0009 to U+000D.
Null and empty texts have none and are never taken.  A null source is a source of
its own.  Repeated rows count as documents each.  Sources without a weight, and
with a weight that is null or not positive, give nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clvspark.llm.tables import small_side, text_or_empty, write_table

WORDS = r"[^\x20\x09-\x0D]+"
#: Parts of a source's seeded order; a source with more documents has more in each.
BUCKETS = 1 << 16


def targets(sources: DataFrame, budget: float, epochs: float) -> DataFrame:
    """``sources`` (source_size, weight) with target, the words to draw from each.

    All unclamped sources get the same number of words per weight.  It rises as
    sources reach their limit, so every pass but the last clamps one at least."""
    limit, level = F.col("source_size") * float(epochs), 0.0
    weight = F.greatest(F.coalesce(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    while True:
        full = limit <= weight * level
        taken, left = sources.agg(F.coalesce(F.sum(F.when(full, limit)), F.lit(0.0)), F.coalesce(F.sum(F.when(~full, weight)), F.lit(0.0))).first()
        raised = (budget - taken) / left if left > 0 else level
        if raised <= level * (1 + 1e-12):
            return sources.withColumn("target", F.least(limit, weight * level))
        level = raised


def mix(docs: DataFrame, weights: DataFrame, share: float = 1.5, epochs: float = 2.0, seed: int = 0, id_column: str = "doc_id",
        text_column: str = "text", source_column: str = "source") -> DataFrame:
    """One row per row of ``docs``: doc_id, size in words, source, source_size,
    target (the words wanted from its source) and taken (the words the mix takes
    of it: whole repetitions, and for one document of a source a part).

    ``weights`` has one row per source (source, weight); ``share`` is the length
    of the mix against all documents."""
    text = text_or_empty(text_column)
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.regexp_count(text, F.lit(WORDS)).cast("long").alias("size"),
                       F.col(source_column).alias("source"), F.xxhash64(F.lit(seed), F.col(id_column).cast("long"), text).alias("draw"))
    rows = write_table(rows.withColumn("bucket", F.pmod(F.shiftright("draw", 32), F.lit(BUCKETS)).cast("int")), "sizes")
    buckets = write_table(rows.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size")), "bucket-sizes")

    sources = buckets.groupBy("source").agg(F.sum("bucket_size").alias("source_size"))
    weights = weights.select(F.col("source").alias("_source"), "weight")
    sources = write_table(sources.join(weights, sources.source.eqNullSafe(weights._source), "left").drop("_source"), "sources")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    wanted = write_table(targets(sources, share * total, epochs).drop("weight"), "targets") \
        .withColumn("whole", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))) \
        .withColumn("rest", F.round("target").cast("long") - F.col("whole") * F.col("source_size"))

    # the bucket in which the seeded order reaches the rest
    before = F.sum("bucket_size").over(Window.partitionBy("source").orderBy("bucket")) - F.col("bucket_size")
    buckets = buckets.withColumn("before", before).withColumnsRenamed({"source": "_source", "bucket": "_bucket"})
    last = buckets.join(small_side(wanted.select("source", "rest")), F.col("_source").eqNullSafe(F.col("source"))) \
        .filter("before < rest AND before + bucket_size >= rest").select("_source", "_bucket", "before")
    wanted = wanted.join(last, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source").withColumnRenamed("source", "_source")
    placed = rows.join(small_side(wanted), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")

    order = Window.partitionBy("source", "bucket").orderBy("draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    ends_here = F.col("bucket") == F.col("_bucket")
    within = placed.filter(ends_here).withColumn("ahead", F.col("before") + F.coalesce(F.sum("size").over(order), F.lit(0)))
    once_more = F.greatest(F.least("size", F.col("rest") - F.col("ahead")), F.lit(0))
    others = placed.filter(~F.coalesce(ends_here, F.lit(False)))
    drawn = within.withColumn("more", once_more).drop("ahead").unionByName(
        others.withColumn("more", F.when(F.col("bucket") < F.col("_bucket"), F.col("size")).otherwise(0)))
    return drawn.select("doc_id", "size", "source", "source_size", "target", (F.col("whole") * F.col("size") + F.col("more")).cast("long").alias("taken"))


def mixed_texts(docs: DataFrame, mixture: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The texts of a mixture: doc_id, repetition from 1, text.  A part of a
    document is its first words, joined by single spaces.  Ids must be unique."""
    taken = mixture.filter("taken > 0").select(F.col("doc_id").alias("_id"), "size", "taken")
    passes = F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))
    repeated = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).join(taken, F.col("doc_id") == F.col("_id")) \
        .select("doc_id", "text", "size", "taken", F.explode(passes).alias("repetition"))
    words = F.regexp_extract_all("text", F.lit(f"({WORDS})"), F.lit(1))
    part = F.array_join(F.slice(words, F.lit(1), (F.col("taken") % F.col("size")).cast("int")), " ")
    return repeated.select("doc_id", "repetition", F.when(F.col("repetition") * F.col("size") > F.col("taken"), part).otherwise(F.col("text")).alias("text"))
