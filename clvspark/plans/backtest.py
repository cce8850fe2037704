"""Would the purchase model have held in other seasons?"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clvspark.config import DEFAULT, JobConfig
from clvspark.functions.numeric import ts
from clvspark.operators import rfm as rf
from clvspark.operators import scoring as sc
from clvspark.plans.inputs import Inputs
from clvspark.plans.models import fit_bgnbd_each
from clvspark.sources.params import BgNbdParams
from clvspark.sources.tables import stored

CUTOFFS = tuple(dt.datetime(*day) for day in ((2010, 12, 1), (2011, 3, 1), (2011, 6, 1), (2011, 9, 1)))


def rolling_backtest(spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT, cutoffs: tuple[dt.datetime, ...] = CUTOFFS,
                     weeks: int = 13) -> DataFrame:
    """One row per cut-off: the model fitted to what came before it, the
    purchases it expects over the following ``weeks``, and those that came.

    The lines are reduced to invoices once; all fits then advance together."""
    inp = Inputs(spark, data_dir, config)
    invoices = stored(rf.invoice_rollup(inp.window).withColumnRenamed("invoice_value", "total_price"), "invoices")

    def customers(i: int) -> DataFrame:
        periods = replace(inp.periods, holdout_start=cutoffs[i])
        until = periods.calibration_end + dt.timedelta(weeks=weeks)
        rfm = rf.calibration_rfm(invoices.filter(F.col("invoice_date") < ts(until)), periods)
        return rf.fit_input(rfm, "actual_purchases_holdout").withColumn("fit", F.lit(i))

    parts = range(len(cutoffs))
    every = stored(reduce(DataFrame.unionByName, map(customers, parts))
                   .groupBy("fit", "x", "t", "T").agg(F.count(F.lit(1)).alias("n"), F.sum("actual_purchases_holdout").alias("actual")), "backtest")
    fits = fit_bgnbd_each(every.withColumnRenamed("n", "w"), len(cutoffs))

    def row(i: int) -> DataFrame:
        params = BgNbdParams(*fits[i].params)
        own = sc.with_expected(every.filter(F.col("fit") == i), params, weeks, "expected")
        return own.agg(
            ts(cutoffs[i]).alias("cutoff"), F.coalesce(F.sum("n"), F.lit(0)).alias("customers"),
            *(F.lit(getattr(params, name)).alias(name) for name in ("r", "alpha", "a", "b")), F.lit(fits[i].log_likelihood).alias("log_likelihood"),
            F.coalesce(F.sum(F.col("n") * F.col("expected")), F.lit(0.0)).alias("predicted"), F.coalesce(F.sum("actual"), F.lit(0)).alias("actual"))

    return reduce(DataFrame.unionByName, map(row, parts))
