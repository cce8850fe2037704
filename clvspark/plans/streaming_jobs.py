"""Streaming jobs: RFM and monthly totals maintained from the sheets as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clvspark.config import DEFAULT, JobConfig
from clvspark.operators.rfm import invoice_months
from clvspark.plans.inputs import Inputs
from clvspark.plans.models import month_end_snapshots, segment_moves
from clvspark.session import output_path
from clvspark.streaming import sheets_stream as ss


def rfm_streaming(spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT,
                  work_dir: str | None = None) -> DataFrame:
    """Weekly calibration RFM from the sheets read as a stream.  Rerunning with
    the same ``work_dir`` resumes from its checkpoint."""
    inp = Inputs(spark, data_dir, config)
    base = work_dir or output_path(spark, "rfm_streaming")
    updates = ss.invoice_updates(ss.read_sheets_stream(spark, data_dir), inp.periods)
    ss.run_keyed_aggregate(updates, f"{base}/invoice_state", f"{base}/checkpoint", "rfm_streaming")
    state = ss.latest_rows(spark, f"{base}/invoice_state", ["customer_id", "invoice", "invoice_date"])
    return ss.rfm_from_invoice_state(state, inp.periods)


def segment_moves_streaming(spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT,
                            work_dir: str | None = None) -> DataFrame:
    """How many customers move between active, at risk and gone each month, from
    the sheets read as a stream.  An invoice keyed late corrects every month that
    it bears on, as months are worked out from the stream's current invoices."""
    inp = Inputs(spark, data_dir, config)
    base = work_dir or output_path(spark, "segment_moves_streaming")
    months = ss.run_mergeable_aggregate(
        ss.activity_lines(ss.read_sheets_stream(spark, data_dir), inp.periods), invoice_months,
        f"{base}/invoice_months", f"{base}/checkpoint", "segment_moves_streaming")
    snapshots = month_end_snapshots(months, inp.periods, inp.bgnbd)
    return segment_moves(snapshots, config.segmentation.gone_below, config.segmentation.at_risk_below)


def monthly_revenue_streaming(spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT,
                              work_dir: str | None = None) -> DataFrame:
    Inputs(spark, data_dir, config)
    base = work_dir or output_path(spark, "monthly_revenue_streaming")
    updates = ss.month_updates(ss.read_sheets_stream(spark, data_dir))
    ss.run_keyed_aggregate(updates, f"{base}/month_state", f"{base}/checkpoint", "monthly_revenue_streaming")
    state = ss.latest_rows(spark, f"{base}/month_state", ["month", "invoice"])
    return ss.monthly_from_state(spark, state)
