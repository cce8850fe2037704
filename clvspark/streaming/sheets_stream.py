"""Stateful streaming aggregates over the sales sheets read as a file stream.

Late-keyed invoices (lines dated before lines already seen) must still be
counted, so no watermark drops state: the streaming aggregation keeps one
state row per fine-grained key (invoice and timestamp, or month and
invoice), never per customer, so a hot customer does not make a hot state
key.  Each micro-batch's updated keys go to an epoch-partitioned table;
rewriting an epoch replaces it, so a restart that replays an epoch does not
double count, and the checkpoint keeps the state and the source offsets.
The final answer reads, for every key, the row of its latest epoch.

First and last times need no running value: those of single batches merge by
minimum and maximum, whenever they are read.  There the table of epochs is the
state itself (``run_mergeable_aggregate``), and no key is looked up or kept twice.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clvspark.config import Periods
from clvspark.operators import clean as cl
from clvspark.operators import rfm as rf
from clvspark.sources.sheets import LINE_SCHEMA, SHEET_TABLES
from clvspark.sources.tables import write_table


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_sheets_stream(spark: SparkSession, data_dir: str, bytes_per_trigger: int = 2**30) -> DataFrame:
    """Both sheets as a file stream, rows in file order.  A micro-batch takes files
    by their size: every batch has a fixed cost, so a sheet of many small files
    must not become as many batches."""
    sheets = [
        spark.readStream.schema(LINE_SCHEMA)
        .option("maxBytesPerTrigger", bytes_per_trigger)
        # As a pattern the path may be a file as well as a folder of part files.
        .parquet(f"{data_dir}/{table}.parque[t]")
        for table in SHEET_TABLES.values()
    ]
    return functools.reduce(DataFrame.unionByName, sheets)


def _epoch_sink(path: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        (batch.withColumn("epoch", F.lit(epoch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("epoch").parquet(path))
    return write


def run_keyed_aggregate(updates: DataFrame, table_path: str, checkpoint: str, name: str) -> None:
    """Run a streaming aggregation to completion (available-now trigger).  Its
    state grows with the invoices, so it is kept on disk, not in the heap."""
    conf = updates.sparkSession.conf
    conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    # Keeping count of the state's rows, which nobody reads here, takes a lookup per update.
    conf.set("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "false")
    query = (
        updates.writeStream.outputMode("update")
        .foreachBatch(_epoch_sink(table_path))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .queryName(name)
        .start()
    )
    query.awaitTermination()


def run_mergeable_aggregate(stream: DataFrame, aggregate: Callable[[DataFrame], DataFrame], table_path: str, checkpoint: str, name: str) -> DataFrame:
    """Run ``stream`` to completion and return the ``aggregate`` rows of all its
    micro-batches; a key has a row for every batch that it came in.

    A batch has a folder of its own, named by its number.  The checkpoint says which
    files a batch is made of, so one that is run again after a stop replaces its rows."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        write_table(aggregate(batch), f"{table_path}-{epoch_id}")

    query = (
        stream.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .queryName(name)
        .start()
    )
    query.awaitTermination()
    return stream.sparkSession.read.parquet(f"{table_path}-*")


def latest_rows(spark: SparkSession, table_path: str, keys: list[str]) -> DataFrame:
    """Per key, the row written by the latest epoch."""
    df = spark.read.parquet(table_path)
    value_cols = [c for c in df.columns if c not in keys and c != "epoch"]
    # Column by column, as Spark can hash plain values but must sort for structs; a key has one row per epoch.
    return df.groupBy(*keys).agg(*(F.max_by(c, "epoch").alias(c) for c in value_cols))


def invoice_updates(stream: DataFrame, periods: Periods) -> DataFrame:
    """Clean calibration lines -> running (customer, invoice, timestamp) value."""
    lines = rf.calibration(rf.observation_window(cl.clean(stream), periods), periods)
    return (
        lines.filter(F.col("invoice").isNotNull())
        .groupBy("customer_id", "invoice", "invoice_date")
        .agg(F.sum("total_price").cast("decimal(28,2)").alias("invoice_value"), F.count(F.lit(1)).alias("lines"))
    )


def activity_lines(stream: DataFrame, periods: Periods) -> DataFrame:
    """Clean calibration lines -> who bought when, on which invoice.  The columns are
    chosen here, as a micro-batch reads all that its stream has."""
    return rf.calibration(rf.observation_window(cl.clean(stream), periods), periods).select("customer_id", "invoice", "invoice_date")


def month_updates(stream: DataFrame) -> DataFrame:
    """Clean dated lines -> running (month, invoice) revenue."""
    lines = cl.clean(stream).filter(F.col("invoice_date").isNotNull())
    return lines.groupBy(F.last_day(F.to_date("invoice_date")).alias("month"), "invoice").agg(
        F.sum("total_price").cast("decimal(28,2)").alias("revenue")
    )


def rfm_from_invoice_state(state: DataFrame, periods: Periods) -> DataFrame:
    return rf.rfm_from_rollup(state, periods.calibration_end, 7)


def monthly_from_state(spark: SparkSession, state: DataFrame) -> DataFrame:
    per = state.groupBy("month").agg(
        F.count("invoice").cast("bigint").alias("num_invoices"),
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
    )
    bounds = per.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    cal = bounds.select(F.explode(F.sequence(F.trunc("lo", "month"), F.trunc("hi", "month"), F.expr("INTERVAL 1 MONTH"))).alias("m"))
    cal = cal.select(F.last_day("m").alias("month"))
    return cal.join(per, "month", "left").select(
        "month",
        F.coalesce("num_invoices", F.lit(0)).cast("bigint").alias("num_invoices"),
        F.coalesce("revenue", F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)").alias("revenue"),
    )

