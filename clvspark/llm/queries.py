"""The operators of this package over a folder's ``documents`` table.

Each function takes (spark, data_dir) and returns one row per document, or per
piece of one, with digests of the operator's output.  Vocabularies are read
from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clvspark.llm import (exact_dedup, fingerprints, licences, mixing, near_dedup, packing, personal_data, piece_tokens,
                          quality, secrets, sharding, token_alignment)
from clvspark.operators.ranking import ordered_index

#: Least probability of the best grade with which a document is selected.
SELECTED = 0.7


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def _joined(spans: Column) -> Column:
    """kind:start:end of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _counted(spans: DataFrame, kinds: list[str]) -> DataFrame:
    """Counts and a digest of the spans of the fixed kinds, and all spans."""
    base = F.filter("spans", lambda s: s["kind"].isin(kinds))
    count = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}")
    return spans.select("doc_id", *map(count, kinds), _sha256(_joined(base)).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return exact_dedup.exact_duplicates(_documents(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return near_dedup.near_duplicates(_documents(spark, data_dir))


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    coded = piece_tokens.encode_and_decode(_documents(spark, data_dir), vocabulary("piece_bpe_32k.model"))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        _sha256(F.array_join(F.col("ids").cast("array<string>"), ",")).alias("ids_sha256"),
                        _sha256(F.col("decoded")).alias("decoded_sha256"))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return _counted(secrets.find_secrets(_documents(spark, data_dir)), [kind for kind, *_ in secrets.PATTERNS])


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return licences.find_licences(_documents(spark, data_dir))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    pieces = packing.pack(_documents(spark, data_dir), vocabulary("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    compared = fingerprints.compare_with_next(_documents(spark, data_dir))
    as_text = lambda c: F.array_join(F.col(c).cast("array<string>"), ",").alias(c)
    return compared.select("doc_id", "n_chars", _sha256(F.col("edited")).alias("edited_sha256"), as_text("fingerprint"),
                           as_text("edited_fingerprint"), "near_edited", "near_next")


def personal_data_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return _counted(personal_data.find_personal_data(_documents(spark, data_dir)), [*personal_data.KINDS])


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    placed = sharding.balanced_shards(_documents(spark, data_dir))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    aligned = token_alignment.align_tokens(_documents(spark, data_dir), vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"))
    digest = F.when(F.col("n_groups") > 0, _sha256(F.col("groups"))).otherwise("")
    return token_alignment.with_link_counts(aligned.withColumn("groups_sha256", digest).drop("groups"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """A mix half as long again as all documents, from sources that weigh 3, 1,
    2, 3, 1, ... in the order of their names, none used more than twice."""
    docs = _documents(spark, data_dir)
    names = docs.select("source").distinct().withColumn("unnamed", F.col("source").isNull())
    weight = F.element_at(F.array(F.lit(3), F.lit(1), F.lit(2)), ((F.col("place") - 1) % 3 + 1).cast("int"))
    weights = ordered_index(names, ["unnamed", "source"], "place").select("source", weight.alias("weight"))
    return mixing.mix(docs, weights).drop("source")


def graded_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labels as grades: 0 junk, 1 sound but toxic, 2 sound and clean."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    grade = F.when(F.col("quality") == 0, 0).when((F.col("quality") == 1) & (F.col("toxic") == 1), 1).when(
        (F.col("quality") == 1) & (F.col("toxic") == 0), 2)
    return labels.select("doc_id", grade.alias("grade"))


def rated_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """row (the columns of docs), _expected_grade, _tails and _selected."""
    boxed = docs.select(F.struct("*").alias("row"))
    rated = quality.rate(boxed, quality.train(docs, graded_labels(spark, data_dir)), "row.text")
    return rated.withColumn("_selected", F.element_at("_tails", -1) >= SELECTED)


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    rated = rated_documents(spark, _documents(spark, data_dir).select("doc_id", "text"), data_dir)
    return rated.select("row.doc_id", F.col("_expected_grade").alias("expected_grade"), F.element_at("_tails", 1).alias("p_sound"),
                        F.element_at("_tails", -1).alias("p_best"), F.col("_selected").alias("selected"))
