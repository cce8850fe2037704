"""Intermediate tables and size-checked broadcasts.

Intermediate results that several later steps read are written as Parquet
below the session's checkpoint folder, which every executor can read, and
read back: a lost executor then costs a re-read, never wrong row numbers or
a second pass over the texts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clvspark.session import ensure_checkpoint_dir

#: A side of a join is broadcast only when it was counted and has no more rows.
BROADCAST_ROWS = 500_000


def write_table(df: DataFrame, name: str, compression: str = "zstd") -> DataFrame:
    """Write ``df`` to a new folder of its own and return the written table."""
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", compression).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` (a written table of a few narrow columns), marked for broadcast
    if it has at most ``limit`` rows; beyond that Spark shuffles the join."""
    return F.broadcast(df) if df.count() <= limit else df


def text_or_empty(column: str) -> F.Column:
    return F.coalesce(F.col(column), F.lit(""))
