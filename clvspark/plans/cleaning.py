"""Jobs over the raw sheets: loading, cleaning, quarantine and quality reports."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clvspark.config import DEFAULT, JobConfig
from clvspark.operators import clean as cl
from clvspark.operators.netting import net_sales
from clvspark.operators.profile import sizes_by
from clvspark.operators.rfm import in_window
from clvspark.plans.inputs import Inputs
from clvspark.session import output_path
from clvspark.sources.exports import read_export
from clvspark.sources.sheets import LINE_COLUMNS, SHEET_TABLES, load_union as _load_union, read_sheet, table_path
from clvspark.sources.tables import read_back, stored, write_table

log = logging.getLogger(__name__)


def load_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both sheets under the declared schema, appended, with a ``sheet`` label."""
    return _load_union(spark, data_dir, with_sheet=True)


def import_exports(spark: SparkSession, exports: dict[str, str]) -> DataFrame:
    """Text exports with original headers as one table: ``exports`` maps a
    sheet's label to its file or folder.  All values are checked as the table is
    written; the first that doesn't fit its type stops the job."""
    sheets = [read_export(spark, path).withColumn("sheet", F.lit(label)) for label, path in exports.items()]
    return stored(reduce(DataFrame.unionByName, sheets), "imported")


def merge_overlapping_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both sheets appended, with the lines that stand in both counted once.
    How many were left out is written beside them as ``merge_report``."""
    sheets = [read_sheet(spark, table_path(data_dir, table)) for table in SHEET_TABLES.values()]
    merged = stored(cl.merge_overlapping(*sheets), "merged_lines")
    report = merged.agg(F.sum("lines_in").alias("lines_in"), F.sum("copies").alias("lines_out"), F.sum("left_out").alias("left_out"))
    path = write_table(report.fillna(0), output_path(spark, "merge_report"))
    log.info("merged sheets: %s; report in %s", read_back(spark, path).first(), path)
    return cl.repeated(merged, "copies").select(*LINE_COLUMNS)


def net_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase history without reversed sales, from the merged sheets.  The
    cancellations that match no sale are written beside it as ``unmatched``."""
    sheets = [read_sheet(spark, table_path(data_dir, table)) for table in SHEET_TABLES.values()]
    sales, unmatched = net_sales(cl.merge_overlapping(*sheets).select(*LINE_COLUMNS, "copies"))
    path = write_table(unmatched, output_path(spark, "unmatched_cancellations"))
    log.info("cancelled units that match no sale: %s; lines in %s", read_back(spark, path).agg(F.sum("unmatched")).first()[0], path)
    return sales


def cancellation_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line with ``is_cancellation`` (upper-case 'C' prefix)."""
    return cl.with_cancellation_flag(Inputs(spark, data_dir).raw)


def clean_transactions(spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT) -> DataFrame:
    """Clean lines with total_price, written as a table and read back; the
    rows that each rule removed are written beside them as ``cleaning_report``."""
    inp = Inputs(spark, data_dir, config)
    write_table(cl.cleaning_report(inp.raw), output_path(spark, "cleaning_report"))
    path = write_table(inp.clean, output_path(spark, "clean_transactions"))
    return read_back(spark, path)


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows removed by each cleaning rule, in order, with shares and totals."""
    return cl.cleaning_report(Inputs(spark, data_dir).raw)


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of removed lines with the first rule each fails, written as a table."""
    inp = Inputs(spark, data_dir)
    path = write_table(cl.rejected(inp.raw), output_path(spark, "rejected_lines"))
    return read_back(spark, path)


def quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.quality_counts(Inputs(spark, data_dir).raw)


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.missing_profile(Inputs(spark, data_dir).raw)


def headline_stats(spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT) -> DataFrame:
    """Rows, customers, invoices and date range of the clean data and of the
    observation window."""
    inp = Inputs(spark, data_dir, config)
    scopes = F.array_compact(F.array(F.lit("clean"), F.when(in_window(inp.periods), "window")))
    lines = inp.clean.select(F.explode(scopes).alias("scope"), "customer_id", "invoice", "invoice_date")
    return sizes_by(lines, "scope", ["clean", "window"])


def export_clean_by_month(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Clean lines written partitioned by ``year_month`` ('YYYY-MM') and read back.

    The write overwrites, so rerunning replaces the table.  Reading back with
    the declared types keeps ``year_month`` a string.
    """
    inp = Inputs(spark, data_dir)
    out = inp.clean.withColumn("year_month", F.date_format("invoice_date", "yyyy-MM"))
    target = path or output_path(spark, "clean_by_month")
    # No shuffle before the write: lines arrive roughly in date order, so each
    # task touches few month folders, and no month is funnelled into one task.
    write_table(out, target, partition_by=["year_month"], max_records_per_file=5_000_000)
    back = read_back(spark, target, schema=out.schema)
    return back.select(*LINE_COLUMNS, "total_price", "year_month")


# --- single cleaning steps, each over the raw lines ----------------------

def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both sheets under the declared schema and standard column names."""
    return _load_union(spark, data_dir, with_sheet=False)


def remove_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines without cancellations (invoice starting with upper-case 'C')."""
    return cl.remove_cancellations(Inputs(spark, data_dir).raw)


def remove_invalid_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines with quantity > 0."""
    return cl.remove_invalid_quantities(Inputs(spark, data_dir).raw)


def remove_invalid_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines with price > 0."""
    return cl.remove_invalid_prices(Inputs(spark, data_dir).raw)


def remove_missing_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines with a customer."""
    return cl.remove_missing_customers(Inputs(spark, data_dir).raw)


def add_total_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines with the exact line total quantity * price."""
    return cl.add_total_price(Inputs(spark, data_dir).raw)
