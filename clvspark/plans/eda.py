"""Exploratory jobs over the clean lines and the calibration RFM table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clvspark.config import DEFAULT, JobConfig
from clvspark.operators import profile as pf
from clvspark.plans.inputs import Inputs
from clvspark.sources.tables import stored

RFM_DESCRIBED = ("frequency", "recency", "T", "monetary_value", "total_invoices")


def customer_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).customer_frequency


def one_time_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.buyer_shares(Inputs(spark, data_dir).customer_frequency, "num_invoices", 1, 1)


def monthly_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.monthly_series(Inputs(spark, data_dir).clean).select("month", "num_invoices")


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.monthly_series(Inputs(spark, data_dir).clean).select("month", "revenue")


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention and revenue of each month's new customers in every month since."""
    return pf.cohort_retention(Inputs(spark, data_dir).clean)


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.top_countries(Inputs(spark, data_dir).clean, 10)


def describe_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.describe(Inputs(spark, data_dir).customer_frequency, "num_invoices", 2)


def _repeat_ids(inp: Inputs) -> DataFrame:
    return pf.repeat_customer_ids(inp.customer_frequency)


def _gap_counts(inp: Inputs) -> DataFrame:
    return pf.line_gap_counts(inp.clean, _repeat_ids(inp))


def gaps_line_level(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return pf.gaps_line_level(inp.clean, _repeat_ids(inp))


def gaps_invoice_level(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return pf.gaps_invoice_level(inp.clean, _repeat_ids(inp))


def describe_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.describe(_gap_counts(Inputs(spark, data_dir)), "gap_days", 2, times="n")


def describe_rfm(spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT) -> DataFrame:
    rfm = Inputs(spark, data_dir, config).rfm
    return pf.describe_columns(rfm, list(RFM_DESCRIBED), 3, value_scale=2)


def describe_holdout(spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT) -> DataFrame:
    rfm = Inputs(spark, data_dir, config).rfm
    return pf.describe(rfm, "actual_purchases_holdout", 2, zero_share=True)


def describe_rfm_approx(spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT) -> DataFrame:
    return pf.approx_quantiles(Inputs(spark, data_dir, config).rfm, ["frequency", "recency", "T", "monetary_value"])


def repeat_customer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines of customers with two or more purchases.

    The customers are written first.  Few of them are then sent to all lines, which
    stay where they are; with many, Spark can split the lines of a large account over
    tasks, which it can't do if the other side of the join is still being counted."""
    inp = Inputs(spark, data_dir)
    return inp.clean.join(stored(_repeat_ids(inp), "repeat_customers"), "customer_id", "left_semi").select(*inp.clean.columns)


def _histogram(df: DataFrame, column: str, bins: int, cap: float | None = None) -> DataFrame:
    """Bounds and counts both read the one column, so it is worked out once."""
    return pf.histogram(df.sparkSession, stored(df.select(column), column), column, bins, cap)


def hist_invoices_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    return _histogram(Inputs(spark, data_dir).customer_frequency, "num_invoices", 40, cap=50)


def hist_invoices_uncapped(spark: SparkSession, data_dir: str) -> DataFrame:
    return _histogram(Inputs(spark, data_dir).customer_frequency, "num_invoices", 80)


def hist_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    gaps = stored(_gap_counts(Inputs(spark, data_dir)).groupBy("gap_days").agg(F.sum("n").alias("n")), "gap_days")
    return pf.histogram(spark, gaps, "gap_days", 60, cap=180, times="n")


def hist_rfm_frequency(spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT) -> DataFrame:
    return _histogram(Inputs(spark, data_dir, config).rfm, "frequency", 30, cap=30)


def hist_recency(spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT) -> DataFrame:
    return _histogram(Inputs(spark, data_dir, config).rfm, "recency", 40)


def hist_monetary(spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT) -> DataFrame:
    return _histogram(Inputs(spark, data_dir, config).rfm, "monetary_value", 40, cap=2000)


def _melt(df: DataFrame, section: str, id_col: str | None = None) -> DataFrame:
    """Long form (section, item, value) of a small aggregate frame."""
    values = [c for c in df.columns if c != id_col]
    casted = df.select(*([id_col] if id_col else []), *[F.col(c).cast("double").alias(c) for c in values])
    if id_col is None:
        long = casted.unpivot([], values, "item", "value")
    else:
        long = casted.unpivot([id_col], values, "metric", "value").select(
            F.concat_ws(":", F.col(id_col).cast("string"), "metric").alias("item"), "value")
    return long.select(F.lit(section).alias("section"), "item", "value")


def _hist_long(hist: DataFrame, section: str) -> DataFrame:
    return hist.select(
        F.lit(section).alias("section"),
        F.format_string("[%.4f, %.4f)", "lower", "upper").alias("item"),
        F.col("count").cast("double").alias("value"),
    )


def eda_report(spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT) -> DataFrame:
    """The whole exploratory run as one long table (section, item, value): quality counts, monthly series, customer
    frequency, country ranking, purchase gaps, RFM distributions and
    histograms.  The needed columns of the clean lines are written once, and
    every section but the counts of raw lines is a small aggregate over them."""
    from clvspark.operators import clean as cl

    inp = Inputs(spark, data_dir, config)
    clean = stored(inp.clean.select("customer_id", "invoice", "invoice_date", "country", "total_price"), "clean")
    freq = stored(pf.customer_frequency(clean), "invoices_per_customer")
    gaps = stored(pf.line_gap_counts(clean, pf.repeat_customer_ids(freq)).groupBy("gap_days").agg(F.sum("n").alias("n")), "gaps")
    rfm = stored(rf_rfm(inp, clean), "rfm")
    monthly = pf.monthly_series(clean).select(F.date_format("month", "yyyy-MM-dd").alias("month"),
                                             "num_invoices", "revenue")
    sections = [
        _melt(cl.quality_counts(inp.raw), "quality"),
        _melt(monthly, "monthly", "month"),
        _melt(pf.buyer_shares(freq, "num_invoices", 1, 1), "buyers", "buyer_type"),
        _melt(pf.describe(freq, "num_invoices", 2), "invoices_per_customer"),
        _melt(pf.top_countries(clean, 10).drop("rank"), "top_countries", "country"),
        _melt(pf.describe(gaps, "gap_days", 2, times="n"), "gap_days"),
        _melt(pf.describe_columns(rfm, list(RFM_DESCRIBED), 3, value_scale=2), "rfm", "column_name"),
        _hist_long(pf.histogram(spark, freq, "num_invoices", 40, cap=50), "hist_invoices"),
        _hist_long(pf.histogram(spark, gaps, "gap_days", 60, cap=180, times="n"), "hist_gaps"),
        _hist_long(pf.histogram(spark, rfm, "frequency", 30, cap=30), "hist_rfm_frequency"),
        _hist_long(pf.histogram(spark, rfm, "recency", 40), "hist_recency"),
        _hist_long(pf.histogram(spark, rfm, "monetary_value", 40, cap=2000), "hist_monetary"),
    ]
    return reduce(DataFrame.unionByName, sections)


def rf_rfm(inp: Inputs, clean: DataFrame) -> DataFrame:
    """Weekly calibration RFM built from an already loaded clean frame."""
    from clvspark.operators import rfm as rf

    return rf.calibration_rfm(rf.observation_window(clean, inp.periods), inp.periods)
