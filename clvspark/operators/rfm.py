"""Observation window, calibration/holdout split and per-customer RFM.

RFM follows the BG/NBD convention, in a time unit of ``unit_days`` days:

* invoice roll-up: one row per (customer_id, invoice, invoice_date), lines
  with a NULL invoice left out; an invoice keyed at two timestamps gives two
  roll-up rows (and so lowers the mean invoice value);
* frequency = distinct invoices - 1 (repeat purchases);
* recency = whole days from first to last purchase / unit;
* T = whole days from first purchase to the calibration end E / unit;
* monetary_value = mean invoice value over the roll-up rows;
* recency, T and monetary_value rounded to 2 decimals, halves to even;
* customers with T <= 0 are left out.

E is midnight of the last calibration day while calibration keeps that
whole day, so a purchase later on that day gives recency above T; model
inputs clamp it (``fit_input``).

All aggregations are partial + final hash aggregates: a hot customer is
reduced map-side before its rows are shuffled, so no single task receives
its lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clvspark.config import Periods
from clvspark.functions.numeric import elapsed_days, ratio_half_even, round_half_even, ts

RFM_COLUMNS = [
    "customer_id", "frequency", "recency", "T", "monetary_value",
    "first_purchase", "last_purchase", "total_invoices",
]


def in_window(periods: Periods) -> Column:
    """Dated from window_start to window_end, both inclusive."""
    return (F.col("invoice_date") >= ts(periods.window_start)) & (F.col("invoice_date") <= ts(periods.window_end))


def observation_window(df: DataFrame, periods: Periods) -> DataFrame:
    return df.filter(in_window(periods))


def period_label(periods: Periods) -> Column:
    """'calibration' before the holdout start, 'holdout' from then on, NULL
    for a NULL date."""
    h = ts(periods.holdout_start)
    return F.when(F.col("invoice_date") < h, "calibration").when(F.col("invoice_date") >= h, "holdout")


def calibration(df: DataFrame, periods: Periods) -> DataFrame:
    return df.filter(F.col("invoice_date") < ts(periods.holdout_start))


def holdout(df: DataFrame, periods: Periods) -> DataFrame:
    return df.filter(F.col("invoice_date") >= ts(periods.holdout_start))


def invoice_rollup(lines: DataFrame) -> DataFrame:
    """invoice_value and line count per (customer_id, invoice, invoice_date)."""
    return (
        lines.filter(F.col("invoice").isNotNull() & F.col("customer_id").isNotNull())
        .groupBy("customer_id", "invoice", "invoice_date")
        .agg(
            F.sum("total_price").cast("decimal(28,2)").alias("invoice_value"),
            F.count(F.lit(1)).alias("lines"),
        )
    )


def invoice_months(lines: DataFrame) -> DataFrame:
    """First and last time (``lo``, ``hi``) per customer, invoice and month, named by its last day."""
    return (
        lines.filter(F.col("invoice").isNotNull() & F.col("customer_id").isNotNull())
        .groupBy("customer_id", "invoice", F.last_day(F.to_date("invoice_date")).alias("month"))
        .agg(F.min("invoice_date").alias("lo"), F.max("invoice_date").alias("hi"))
    )


def _rfm_columns(
    first: Column, last: Column, n_invoices: Column, value_sum: Column, n_rollup: Column,
    end: dt.datetime, unit_days: int,
) -> list[Column]:
    u = float(unit_days)
    if unit_days == 1:
        recency = elapsed_days(first, last).cast("double")
        big_t = elapsed_days(first, ts(end)).cast("double")
    else:
        recency = ratio_half_even(elapsed_days(first, last), F.lit(unit_days), 2)
        big_t = _signed_ratio_half_even(elapsed_days(first, ts(end)), unit_days)
    return [
        (n_invoices - 1).cast("bigint").alias("frequency"),
        recency.alias("recency"),
        big_t.alias("T"),
        ratio_half_even(value_sum, n_rollup, 2, num_scale=2).alias("monetary_value"),
        first.alias("first_purchase"),
        last.alias("last_purchase"),
        n_invoices.cast("bigint").alias("total_invoices"),
    ]


def _signed_ratio_half_even(days: Column, unit_days: int) -> Column:
    # T can be negative before the T > 0 filter; round |days|/unit and restore the sign.
    mag = ratio_half_even(F.abs(days), F.lit(unit_days), 2)
    return F.when(days < 0, -mag).otherwise(mag)


def rfm_from_rollup(rollup: DataFrame, end: dt.datetime, unit_days: int = 7) -> DataFrame:
    """RFM from invoice roll-up rows, customers with T <= 0 left out."""
    per = rollup.groupBy("customer_id").agg(
        F.min("invoice_date").alias("_first"),
        F.max("invoice_date").alias("_last"),
        F.count_distinct("invoice").alias("_n_inv"),
        F.sum("invoice_value").alias("_value"),
        F.count(F.lit(1)).alias("_n_rollup"),
    )
    out = per.select(
        "customer_id",
        *_rfm_columns(F.col("_first"), F.col("_last"), F.col("_n_inv"), F.col("_value"),
                      F.col("_n_rollup"), end, unit_days),
    )
    return out.filter(F.col("T") > 0).select(*RFM_COLUMNS)


def repeat_spend(rollup: DataFrame, end: dt.datetime) -> DataFrame:
    """frequency and mean value of repeat purchases per customer with T > 0: the
    first invoice is left out with all its timestamps.  Of several invoices at the
    first purchase, the one with the smallest number is the first.

    A customer is reduced to invoices and then to sums, from which the first
    invoice is taken off; no list of a customer's invoices is built."""
    invoices = rollup.groupBy("customer_id", "invoice").agg(
        F.min("invoice_date").alias("day"), F.sum("invoice_value").alias("value"), F.count(F.lit(1)).alias("rows"))
    per = invoices.groupBy("customer_id").agg(
        F.min("day").alias("first_purchase"), F.count(F.lit(1)).alias("invoices"), F.sum("value").alias("value"), F.sum("rows").alias("rows"),
        F.min_by(F.struct("value", "rows"), F.struct("day", "invoice")).alias("first"))
    mean = ratio_half_even(F.col("value") - F.col("first.value"), F.col("rows") - F.col("first.rows"), 2, num_scale=2)
    return per.filter(elapsed_days(F.col("first_purchase"), ts(end)) > 0).select(
        "customer_id", (F.col("invoices") - 1).alias("frequency"), mean.alias("repeat_monetary_value"))


def customer_period_stats(window_lines: DataFrame, periods: Periods) -> DataFrame:
    """Per customer, calibration RFM ingredients and holdout invoice count
    from one scan of the window lines.

    Three partial+final aggregations: (customer, invoice, timestamp) ->
    (customer, invoice) -> customer.  Each level is keyed finely enough or
    pre-reduced map-side, so skewed customers do not pile into one task.
    """
    h = ts(periods.holdout_start)
    rolled = (
        window_lines.filter(F.col("invoice").isNotNull() & F.col("customer_id").isNotNull())
        .groupBy("customer_id", "invoice", "invoice_date")
        .agg(F.sum("total_price").alias("value"))
    )
    cal = F.col("invoice_date") < h
    per_invoice = rolled.groupBy("customer_id", "invoice").agg(
        F.count_if(cal).alias("cal_rows"),
        F.count_if(~cal).alias("hold_rows"),
        F.sum(F.when(cal, F.col("value"))).alias("cal_value"),
        F.min(F.when(cal, F.col("invoice_date"))).alias("cal_first"),
        F.max(F.when(cal, F.col("invoice_date"))).alias("cal_last"),
    )
    return per_invoice.groupBy("customer_id").agg(
        F.count_if(F.col("cal_rows") > 0).alias("cal_invoices"),
        F.count_if(F.col("hold_rows") > 0).alias("hold_invoices"),
        F.sum("cal_rows").alias("cal_rollup_rows"),
        F.sum("cal_value").alias("cal_value"),
        F.min("cal_first").alias("cal_first"),
        F.max("cal_last").alias("cal_last"),
    )


def calibration_rfm_all(window_lines: DataFrame, periods: Periods, unit_days: int = 7) -> DataFrame:
    """Calibration RFM with holdout counts for every calibration customer,
    before the T > 0 filter."""
    stats = customer_period_stats(window_lines, periods).filter(F.col("cal_invoices") > 0)
    return stats.select(
        "customer_id",
        *_rfm_columns(F.col("cal_first"), F.col("cal_last"), F.col("cal_invoices"),
                      F.col("cal_value"), F.col("cal_rollup_rows"), periods.calibration_end, unit_days),
        F.col("hold_invoices").cast("bigint").alias("actual_purchases_holdout"),
    )


def calibration_rfm(window_lines: DataFrame, periods: Periods, unit_days: int = 7,
                    with_holdout: bool = True) -> DataFrame:
    """Calibration RFM (T > 0) with distinct holdout invoices (0 if none)."""
    out = calibration_rfm_all(window_lines, periods, unit_days).filter(F.col("T") > 0)
    cols = RFM_COLUMNS + (["actual_purchases_holdout"] if with_holdout else [])
    return out.select(*cols)


def holdout_actuals(holdout_lines: DataFrame) -> DataFrame:
    return (
        holdout_lines.filter(F.col("invoice").isNotNull() & F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count_distinct("invoice").alias("actual_purchases_holdout"))
    )


def with_holdout(rfm: DataFrame, actuals: DataFrame) -> DataFrame:
    """Left join on customer, missing -> 0; holdout-only customers drop out."""
    return rfm.join(actuals, "customer_id", "left").withColumn(
        "actual_purchases_holdout", F.coalesce(F.col("actual_purchases_holdout"), F.lit(0)).cast("bigint")
    )


def fit_input(rfm: DataFrame, *carried: str) -> DataFrame:
    """Model-ready RFM: x, t = least(recency, T), T, m and a clamp flag, then
    the ``carried`` columns."""
    return rfm.select(
        "customer_id",
        F.col("frequency").alias("x"),
        F.least(F.col("recency"), F.col("T")).alias("t"),
        "T",
        F.col("monetary_value").alias("m"),
        (F.col("recency") > F.col("T")).alias("clamped"),
        *carried,
    )


__all__ = [
    "RFM_COLUMNS",
    "calibration",
    "calibration_rfm",
    "calibration_rfm_all",
    "customer_period_stats",
    "fit_input",
    "holdout",
    "holdout_actuals",
    "invoice_months",
    "invoice_rollup",
    "observation_window",
    "period_label",
    "rfm_from_rollup",
    "round_half_even",
    "with_holdout",
]
