"""Jobs over the observation window: split, invoice roll-up and RFM tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clvspark.config import DEFAULT, JobConfig
from clvspark.operators import rfm as rf
from clvspark.operators.profile import buyer_shares, sizes_by
from clvspark.plans.inputs import Inputs
from clvspark.session import output_path
from clvspark.sources.tables import read_back, stored, write_table

log = logging.getLogger(__name__)


def split_summary(spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT) -> DataFrame:
    """Rows, customers, invoices and date range of calibration and holdout."""
    inp = Inputs(spark, data_dir, config)
    labelled = inp.window.withColumn("period", rf.period_label(inp.periods)).filter(F.col("period").isNotNull())
    return sizes_by(labelled, "period", ["calibration", "holdout"])


def observation_window(spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT) -> DataFrame:
    """Clean lines dated inside the observation window (both ends inclusive)."""
    return Inputs(spark, data_dir, config).window


def calibration_holdout_split(spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT) -> DataFrame:
    """Window lines labelled 'calibration' or 'holdout' (half-open split)."""
    inp = Inputs(spark, data_dir, config)
    return inp.window.withColumn("period", rf.period_label(inp.periods)).filter(F.col("period").isNotNull())


def holdout_actuals(spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT) -> DataFrame:
    """Distinct holdout invoices per customer who bought in the holdout."""
    return rf.holdout_actuals(Inputs(spark, data_dir, config).holdout_lines)


def invoice_rollup(spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT) -> DataFrame:
    inp = Inputs(spark, data_dir, config)
    return rf.invoice_rollup(inp.calibration_lines)


def calibration_rfm(spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT) -> DataFrame:
    """Weekly calibration RFM with holdout purchase counts.

    The window lines are cleaned and written once, partitioned by period and
    month: ``window_lines/period=calibration`` and
    ``window_lines/period=holdout`` are the calibration and holdout line
    tables.  The RFM-with-holdout table and a one-row report of the customers
    dropped for T <= 0 are then built from that written table, so the raw
    sheets are read and cleaned once and a lost executor recomputes from the
    table, not from the sheets.  Both come from one aggregation.  Returns the RFM table as read back.
    """
    inp = Inputs(spark, data_dir, config)
    labelled = inp.window.withColumns({
        "period": rf.period_label(inp.periods),
        "year_month": F.date_format("invoice_date", "yyyy-MM"),
    })
    window_path = write_table(labelled, output_path(spark, "window_lines"), partition_by=["period", "year_month"])
    window = read_back(spark, window_path, schema=labelled.schema).drop("period", "year_month")
    every = stored(rf.calibration_rfm_all(window, inp.periods), "rfm_all")
    rfm_path = write_table(every.filter(F.col("T") > 0), output_path(spark, "rfm_with_holdout"))
    report_path = write_table(every.agg(F.count_if(F.col("T") <= 0).alias("dropped_T")), output_path(spark, "rfm_report"))
    dropped = read_back(spark, report_path).collect()[0]["dropped_T"]
    log.info("calibration RFM: %s customers dropped for T <= 0", dropped)
    return read_back(spark, rfm_path)


def rfm_daily(spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT) -> DataFrame:
    inp = Inputs(spark, data_dir, config)
    return rf.calibration_rfm(inp.window, inp.periods, unit_days=1, with_holdout=False)


def rfm_quarterly(spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT) -> DataFrame:
    """Calibration RFM with recency and T in quarters of 13 weeks."""
    inp = Inputs(spark, data_dir, config)
    return rf.calibration_rfm(inp.window, inp.periods, unit_days=91, with_holdout=False)


def rfm_home_country(spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT) -> DataFrame:
    """Weekly calibration RFM on lines of the home market only (exact text)."""
    inp = Inputs(spark, data_dir, config)
    home = inp.window.filter(F.col("country") == F.lit(config.home_country))
    return rf.calibration_rfm(home, inp.periods)


def rfm_summary(spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT) -> DataFrame:
    """Customer count and means of the weekly RFM table, recency above T and
    customers dropped for T <= 0, in one aggregation."""
    inp = Inputs(spark, data_dir, config)
    every = rf.calibration_rfm_all(inp.window, inp.periods)
    kept = F.col("T") > 0

    def kept_avg(c: str):
        return F.avg(F.when(kept, F.col(c)))

    return every.agg(
        F.count_if(kept).cast("bigint").alias("customers"),
        kept_avg("frequency").alias("mean_frequency"),
        F.max(F.when(kept, F.col("frequency"))).cast("bigint").alias("max_frequency"),
        kept_avg("recency").alias("mean_recency"),
        kept_avg("T").alias("mean_T"),
        kept_avg("monetary_value").alias("mean_monetary"),
        F.count_if(kept & (F.col("recency") > F.col("T"))).cast("bigint").alias("recency_above_T"),
        F.count_if(~kept).cast("bigint").alias("dropped_T"),
    )


def repeat_customers(spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT) -> DataFrame:
    return Inputs(spark, data_dir, config).rfm.filter(F.col("frequency") >= 1)


def zero_frequency_share(spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT) -> DataFrame:
    return buyer_shares(Inputs(spark, data_dir, config).rfm, "frequency", 0, None)


def rfm_fit_input(spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT) -> DataFrame:
    return Inputs(spark, data_dir, config).fit_input


def rfm_incremental_upsert(spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT,
                           work_dir: str | None = None) -> DataFrame:
    """Weekly calibration RFM from a stored per-customer state into which the
    lines are merged day by day; rerunning with the same ``work_dir`` resumes
    after the last committed day."""
    from clvspark.streaming.upsert import CustomerStateStore, feed_by_day

    inp = Inputs(spark, data_dir, config)
    store = CustomerStateStore(spark, work_dir or output_path(spark, "rfm_upsert"))
    feed_by_day(store, inp.calibration_lines)
    return rfm_from_state(store.customers(), inp.periods)


def rfm_from_state(state: DataFrame, periods) -> DataFrame:
    """Weekly RFM (customers with T > 0) from the upserted per-customer state."""
    out = state.select(
        "customer_id",
        *rf._rfm_columns(F.col("first_purchase"), F.col("last_purchase"), F.col("total_invoices"),
                         F.col("value_sum"), F.col("rollup_rows"), periods.calibration_end, 7),
    ).filter(F.col("T") > 0)
    return out.select(*rf.RFM_COLUMNS)
