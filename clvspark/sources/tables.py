"""Writing job outputs as parquet tables and reading them back.

NULLs stay NULL and text is written byte for byte.  Writes overwrite the
target folder, so rerunning a job replaces its output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clvspark.session import output_path

OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"
#: Folders that a task writes to at once; for rows of any more, it falls back to sorting.
OPEN_FILES = 60


def write_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    max_records_per_file: int | None = None,
) -> str:
    writer = df.write.mode("overwrite")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    if not partition_by:
        writer.parquet(path)
        return path
    # A task keeps a file open per folder.  With one file at a time, Spark would first sort all of the task's rows.
    conf = df.sparkSession.conf
    before = conf.get(OPEN_FILES_CONF)
    conf.set(OPEN_FILES_CONF, OPEN_FILES)
    try:
        writer.partitionBy(*partition_by).parquet(path)
    finally:
        conf.set(OPEN_FILES_CONF, before)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder and read from there: later steps read it
    as often as they like, and a lost executor costs no second computation."""
    return df.sparkSession.read.schema(df.schema).parquet(write_table(df, output_path(df.sparkSession, name)))


def read_back(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
