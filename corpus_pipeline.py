"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and works on what the one before it
kept: documents of low quality go, then all but one of each group of equal and
of nearly equal texts; personal data is taken out of the texts; the rest is
packed.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clvspark.llm import exact_dedup, near_dedup, packing, personal_data, queries
from clvspark.llm.tables import write_table


def select_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return queries.rated_documents(spark, docs, data_dir).filter("_selected").select("row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return near_dedup.drop_near_duplicates(docs)


def remove_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return personal_data.sanitise(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return packing.pack(docs, queries.vocabulary("word_bpe_49k.json"))


STAGES = [
    ("quality", select_quality),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("personal data", remove_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the folder's documents, each result written and reread."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
