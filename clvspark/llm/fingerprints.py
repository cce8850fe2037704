"""Document fingerprints: the smallest hashes of a text's word shingles.

A fingerprint holds the ``SIZE`` smallest distinct hashes of the runs of five
words in a text (of the whole text if it has fewer words; none without words).
Fingerprints of the parts of a text or of a collection merge into that of the
whole.  Two of them estimate resemblance and containment, one the number of
distinct shingles, with a standard error of about 1 / sqrt(SIZE); sets smaller
than SIZE are kept whole and give exact figures.

All of it is column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clvspark.llm.tables import small_side, text_or_empty, write_table

SIZE = 128
WORDS = 5


def bind(value: Column, body) -> Column:
    """body(value) with ``value`` worked out once, however often body names it."""
    return F.transform(F.array(value), body)[0]


def fingerprint(text: Column, size: int = SIZE) -> Column:
    """array<bigint>, rising; null counts as empty."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), "")

    def shingles(h: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(1), F.size(h) - (WORDS - 1)),
                           lambda i: F.xxhash64(*(F.element_at(h, i + j) for j in range(WORDS))))
        few = F.filter(F.array(F.xxhash64(h)), lambda _: F.size(h) > 0)
        return F.when(F.size(h) >= WORDS, runs).otherwise(few)

    hashes = bind(F.transform(words, lambda w: F.xxhash64(w)), shingles)
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, size)


def merged(a: Column, b: Column, size: int = SIZE) -> Column:
    """The fingerprint of what a and b stand for together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``size``."""
    share = (F.element_at(a, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / share)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated Jaccard similarity; 1 for two empty sets."""
    both = lambda union: F.when(F.size(union) == 0, 1.0).otherwise(
        F.size(F.array_intersect(F.array_intersect(union, a), b)) / F.size(union))
    return bind(merged(a, b, size), both)


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of a's shingles that b has, too; 1 for an empty a."""
    common = resemblance(a, b, size) * distinct_shingles(merged(a, b, size), size)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), common / distinct_shingles(a, size)))


def _next_ids(lengths: DataFrame) -> DataFrame:
    """(doc_id, next_id, half): the next smaller id, after the smallest the
    largest; nulls come last.  Rows are ranged over tasks; the last id of each
    takes the first one of the task after it."""
    ids = lengths.groupBy("doc_id").agg(F.max("n_chars").alias("n_chars"))
    order = F.desc_nulls_last("doc_id")
    ranged = write_table(ids.repartitionByRange(order).withColumn("part", F.spark_partition_id()), "ranged-ids")
    firsts = ranged.groupBy("part").agg(F.max("doc_id").alias("first_id"))  # one row per task
    in_turn = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    after = firsts.select("part", F.coalesce(
        F.lead(F.struct("first_id")).over(Window.orderBy("part")), F.first(F.struct("first_id")).over(in_turn)).alias("after"))
    inner = F.lead(F.struct(F.col("doc_id").alias("first_id"))).over(Window.partitionBy("part").orderBy(order))
    return ranged.withColumn("inner", inner).join(F.broadcast(after), "part").select(
        "doc_id", F.coalesce("inner", "after")["first_id"].alias("next_id"), F.floor(F.col("n_chars") / 2).cast("int").alias("half"))


def compare_with_next(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every text against the one of the next smaller id (the last against the
    first), and against itself with its second half replaced by the start of
    that one: doc_id, n_chars, edited, fingerprint, edited_fingerprint,
    near_edited, near_next.

    If an id repeats, all its rows get a result, and the greatest of its texts
    serves as the next text.  A null id counts as the smallest."""
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), text_or_empty(text_column).alias("text"))
    lengths = write_table(docs.select("doc_id", F.length("text").alias("n_chars")), "lengths")
    links = write_table(_next_ids(lengths), "next-ids").withColumnsRenamed({"doc_id": "_id", "next_id": "_next"})

    given = docs.join(small_side(links), F.col("doc_id").eqNullSafe(F.col("_next"))).select(
        "_id", F.expr("substring(text, 1, half)").alias("start"), fingerprint(F.col("text")).alias("next_fingerprint"))
    if lengths.count() > lengths.distinct().count() or lengths.select("doc_id").distinct().count() < lengths.count():
        given = given.groupBy("_id").agg(F.max(F.struct("start", "next_fingerprint")).alias("g")).select("_id", "g.*")
    n, half = F.length("text"), F.floor(F.length("text") / 2).cast("int")
    own = docs.select("doc_id", n.alias("n_chars"), half.alias("half"), fingerprint(F.col("text")).alias("fingerprint"),
                      F.substring(F.col("text"), F.lit(1), n - half).alias("head"))
    both = own.join(given, F.col("doc_id").eqNullSafe(F.col("_id"))).withColumn(
        "edited", F.concat("head", F.expr("substring(start, 1, half)")))
    both = both.select("doc_id", "n_chars", "edited", "fingerprint", "next_fingerprint", fingerprint(F.col("edited")).alias("edited_fingerprint"))
    return both.select("doc_id", F.col("n_chars").cast("long").alias("n_chars"), "edited", "fingerprint", "edited_fingerprint",
                       resemblance(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                       resemblance(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))
