"""Behavioural features per customer for churn classification, as of any date.

Every feature is a per-customer aggregate; the pieces are keyed by
customer_id and joined, so Spark can keep one hash partitioning on
customer_id across the joins.  The lines are reduced to one row per (customer,
invoice, timestamp) before any shuffle and written; the RFM columns and most
features come from that small table.  Only the counts of products need a row per
line, and those rows carry no more than the three keys.
Gaps use one row per distinct invoice timestamp, never one per line.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clvspark.functions.numeric import MICROS_PER_DAY, elapsed_days, elapsed_micros, safe_div, ts
from clvspark.operators.rfm import fit_input, rfm_from_rollup
from clvspark.sources.tables import stored

FEATURE_COLUMNS = [
    "x", "t", "m", "n_products", "units_per_invoice", "products_per_invoice",
    "spend_trend", "gap_mean_days", "gap_cv", "tenure_weeks", "weeks_silent",
]

TREND_ORIGIN = dt.datetime(2010, 1, 1)


def customer_features(lines: DataFrame, end: dt.datetime) -> DataFrame:
    """Features of every customer with T > 0 from its clean ``lines``, which all
    come before ``end`` or on its day, with its first and last purchase."""
    lines = lines.filter(F.col("customer_id").isNotNull())
    invoices = stored(
        lines.groupBy("customer_id", "invoice", "invoice_date")
        .agg(F.sum("total_price").cast("decimal(28,2)").alias("invoice_value"), F.sum("quantity").alias("_units")),
        "invoices",
    )
    rollup = invoices.filter(F.col("invoice").isNotNull())
    units = invoices.groupBy("customer_id").agg(F.sum("_units").alias("_units"))
    # One shuffle, by customer and product, serves both counts: a product counts once
    # for its customer, and once for each of the customer's invoices that have it.
    # Keys pack so well that partitions merged by their size would outgrow a task's
    # memory, hence the fixed number.
    parts = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    products = (
        lines.select("customer_id", "stock_code", "invoice").repartition(parts, "customer_id", "stock_code")
        .groupBy("customer_id", "stock_code", "invoice").agg(F.lit(1).alias("_one"))
        .groupBy("customer_id", "stock_code").agg(F.count("invoice").alias("_on"))
        .filter(F.col("stock_code").isNotNull())
        .groupBy("customer_id").agg(F.count(F.lit(1)).alias("n_products"), F.sum("_on").alias("_on_invoices"))
    )
    fit = fit_input(rfm_from_rollup(rollup, end), "first_purchase", "last_purchase", "total_invoices")
    # A slope doesn't depend on where time begins: any fixed date will do.
    trend = (
        rollup.withColumn("_weeks", elapsed_micros(ts(TREND_ORIGIN), F.col("invoice_date")) / F.lit(7.0 * MICROS_PER_DAY))
        .groupBy("customer_id")
        .agg(F.regr_slope(F.col("invoice_value").cast("double"), F.col("_weeks")).alias("spend_trend"))
    )
    times = rollup.select("customer_id", "invoice_date").distinct()
    w = Window.partitionBy("customer_id").orderBy("invoice_date")
    gaps = (
        times.withColumn("_gap", elapsed_days(F.lag("invoice_date").over(w), F.col("invoice_date")))
        .filter(F.col("_gap").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("_n_gaps"),
            F.avg(F.col("_gap").cast("double")).alias("_gm"),
            F.stddev_samp(F.col("_gap").cast("double")).alias("_gs"),
        )
    )
    enough = (F.col("_n_gaps") >= 2) & (F.col("_gm") != 0)
    out = (
        fit.join(units, "customer_id", "left")
        .join(products, "customer_id", "left")
        .join(trend, "customer_id", "left")
        .join(gaps, "customer_id", "left")
    )
    return out.select(
        "customer_id", "x", "t", "m",
        F.coalesce("n_products", F.lit(0)).cast("bigint").alias("n_products"),
        safe_div(F.col("_units").cast("double"), F.col("total_invoices").cast("double")).alias("units_per_invoice"),
        (F.coalesce("_on_invoices", F.lit(0)) / F.col("total_invoices")).alias("products_per_invoice"),
        "spend_trend",
        F.when(enough, F.col("_gm")).alias("gap_mean_days"),
        F.when(enough, F.col("_gs") / F.col("_gm")).alias("gap_cv"),
        F.col("T").alias("tenure_weeks"),
        (F.col("T") - F.col("t")).alias("weeks_silent"),
        "first_purchase", "last_purchase",
    )
