"""Per-customer scores over model-ready RFM rows (x, t, T, m)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clvspark.functions import bgnbd
from clvspark.functions import gamma_gamma as gg
from clvspark.sources.params import BgNbdParams, GammaGammaParams


def _x() -> Column:
    return F.col("x").cast("double")


def with_p_alive(fit: DataFrame, p: BgNbdParams) -> DataFrame:
    return fit.withColumn("p_alive", bgnbd.p_alive(_x(), F.col("t"), F.col("T"), p))


def with_expected(fit: DataFrame, p: BgNbdParams, horizon_weeks: float, name: str) -> DataFrame:
    return fit.withColumn(name, bgnbd.expected_purchases(_x(), F.col("t"), F.col("T"), F.lit(float(horizon_weeks)), p))


def expected_by_horizon(fit: DataFrame, p: BgNbdParams, horizons: tuple[int, ...]) -> DataFrame:
    """One row per customer and horizon (weeks)."""
    rows = fit.select("customer_id", "x", "t", "T", F.explode(F.array(*[F.lit(h) for h in horizons])).alias("horizon_weeks"))
    return rows.select(
        "customer_id",
        F.col("horizon_weeks").cast("int"),
        bgnbd.expected_purchases(_x(), F.col("t"), F.col("T"), F.col("horizon_weeks").cast("double"), p).alias("expected"),
    )


def with_expected_spend(fit: DataFrame, g: GammaGammaParams) -> DataFrame:
    return fit.withColumn("expected_spend", gg.expected_spend(_x(), F.col("m"), g))


def with_clv(fit: DataFrame, p: BgNbdParams, g: GammaGammaParams, weeks: int) -> DataFrame:
    """Undiscounted CLV = expected purchases over ``weeks`` x expected spend."""
    out = with_expected(fit, p, weeks, f"expected_purchases_{weeks}")
    out = with_expected_spend(out, g)
    return out.withColumn("clv", F.col(f"expected_purchases_{weeks}") * F.col("expected_spend"))


def bgnbd_total_loglik(fit: DataFrame, p: BgNbdParams) -> DataFrame:
    ll = bgnbd.log_likelihood(_x(), F.col("t"), F.col("T"), p)
    return fit.agg(F.count(F.lit(1)).cast("bigint").alias("customers"), F.sum(ll).alias("log_likelihood"))


def gamma_gamma_rows(fit: DataFrame) -> DataFrame:
    return fit.filter((F.col("x") >= 1) & (F.col("m") > 0))


def gamma_gamma_total_loglik(fit: DataFrame, g: GammaGammaParams) -> DataFrame:
    rows = gamma_gamma_rows(fit)
    ll = gg.log_likelihood(_x(), F.col("m"), g)
    return rows.agg(F.count(F.lit(1)).cast("bigint").alias("customers"), F.sum(ll).alias("log_likelihood"))


def segment_of(p_alive: Column, gone_below: float, at_risk_below: float) -> Column:
    return (
        F.when(p_alive < gone_below, "gone")
        .when(p_alive < at_risk_below, "at_risk")
        .otherwise("active")
    )
