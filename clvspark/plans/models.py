"""Model jobs: BG/NBD and Gamma-Gamma likelihoods, fits and scores, CLV,
validation against the holdout, segments and snapshots."""

from __future__ import annotations

import datetime as dt
import logging
import math
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clvspark.config import DEFAULT, JobConfig, Periods
from clvspark.functions import bgnbd
from clvspark.functions import gamma_gamma as gg
from clvspark.functions.kernels import bgnbd_loglik_np, gamma_gamma_loglik_np
from clvspark.functions.numeric import elapsed_days, elapsed_micros, ratio_half_even, safe_div, ts
from clvspark.operators import scoring as sc
from clvspark.operators.fit import FitResult, maximize, maximize_each
from clvspark.operators.ranking import exact_quantiles, ordered_index
from clvspark.operators.rfm import fit_input, invoice_months, invoice_rollup, repeat_spend
from clvspark.plans.inputs import Inputs
from clvspark.session import output_path
from clvspark.sources.params import BgNbdParams, GammaGammaParams, load_bgnbd_params, load_gamma_gamma_params, save_params
from clvspark.sources.registry import ModelRegistry, data_version
from clvspark.sources.tables import stored, write_table

log = logging.getLogger(__name__)

BGNBD_BOUNDS = (0.001, 1000.0)
GAMMA_GAMMA_BOUNDS = (0.001, 10000.0)


# --- likelihoods and fits -------------------------------------------------

def bgnbd_log_likelihood(spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT) -> DataFrame:
    inp = Inputs(spark, data_dir, config)
    return sc.bgnbd_total_loglik(inp.fit_input, inp.bgnbd)


def gamma_gamma_log_likelihood(spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT) -> DataFrame:
    inp = Inputs(spark, data_dir, config)
    return sc.gamma_gamma_total_loglik(inp.fit_input, inp.gamma_gamma)


def fit_bgnbd(fit: DataFrame) -> FitResult:
    """Maximum-likelihood BG/NBD parameters from (x, t, T) rows."""
    return fit_bgnbd_each(fit.groupBy(F.lit(0).alias("fit"), "x", "t", "T").agg(F.count(F.lit(1)).alias("w")), 1)[0]


def fit_bgnbd_each(fits: DataFrame, n: int) -> list[FitResult]:
    """BG/NBD parameters of ``n`` sets of customers, told apart by ``fit`` (0, 1,
    ...), from rows of x, t and T that stand for ``w`` customers each."""
    data = stored(fits.select("fit", "x", "t", "T", "w"), "distinct_rfm")
    means = {i: (x, big_t) for i, x, big_t in data.groupBy("fit").agg(
        F.sum(F.col("w") * F.col("x")) / F.sum("w"), F.sum(F.col("w") * F.col("T")) / F.sum("w")).collect()}  # one row per fit

    def start(i: int) -> tuple[float, ...]:
        mx, m_t = means.get(i, (0.0, 1.0))
        # Start from a low dropout prior (a < b), where repeat-buying customer
        # bases sit; the fit then takes about five Newton steps.
        return 0.5, min(max(m_t / max(mx, 0.1), 0.01), 500.0) / 2, 0.5, 5.0

    def ll(pdf, theta):
        return bgnbd_loglik_np(pdf["x"].to_numpy(), pdf["t"].to_numpy(), pdf["T"].to_numpy(), *theta)

    return maximize_each(data, "fit", "w", ll, [start(i) for i in range(n)], BGNBD_BOUNDS)


def fitted_parameters(inp: Inputs, kind: str) -> ModelRegistry:
    """Where the parameters fitted to these tables are kept."""
    return ModelRegistry(inp.spark, kind, data_version(inp.spark, inp.sheet_paths, inp.config))


def bgnbd_fit(spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT) -> DataFrame:
    """Fitted r, alpha, a, b with the objective, mean dropout and a bound flag;
    the parameters are saved as a one-row table."""
    inp = Inputs(spark, data_dir, config)
    res = fit_bgnbd(inp.fit_input)
    r, alpha, a, b = res.params
    log.info("BG/NBD fit: %s iterations, gradient %.2e, converged=%s", res.iterations, res.gradient_norm, res.converged)
    row = spark.createDataFrame(
        [(r, alpha, a, b, res.log_likelihood, a / (a + b), res.at_bound)],
        "r double, alpha double, a double, b double, log_likelihood double, mean_dropout double, at_bound boolean",
    )
    log.info("saved to %s", fitted_parameters(inp, "bgnbd").publish(lambda path: save_params(spark, BgNbdParams(*res.params), path)))
    return row


def fit_gamma_gamma(fit: DataFrame):
    data = sc.gamma_gamma_rows(fit).groupBy("x", "m").agg(F.count(F.lit(1)).alias("w"))
    data = stored(data, "distinct_spend")
    mean_m = data.agg((F.sum(F.col("w") * F.col("m")) / F.sum("w")).alias("mm")).collect()[0]["mm"]
    # Start where the model's mean spend p*v/(q-1) equals the observed mean:
    # the optimiser then needs a handful of steps instead of dozens.
    v0 = min(max(2.0 * float(mean_m or 1.0), 0.01), 5000.0)

    def ll(pdf, theta):
        return gamma_gamma_loglik_np(pdf["x"].to_numpy(), pdf["m"].to_numpy(), *theta)

    return maximize(data, "w", ll, (1.0, 3.0, v0), GAMMA_GAMMA_BOUNDS)


def gamma_gamma_fit(spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT) -> DataFrame:
    inp = Inputs(spark, data_dir, config)
    res = fit_gamma_gamma(inp.fit_input)
    p, q, v = res.params
    row = spark.createDataFrame(
        [(p, q, v, res.log_likelihood, gg.mean_spend(GammaGammaParams(p, q, v)), res.at_bound)],
        "p double, q double, v double, log_likelihood double, mean_spend double, at_bound boolean",
    )
    log.info("saved to %s", fitted_parameters(inp, "gamma_gamma").publish(lambda path: save_params(spark, GammaGammaParams(*res.params), path)))
    return row


def saved_model_scores(spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT) -> DataFrame:
    """Customers scored with the parameters that earlier fits saved for these
    tables; only parameters that no fit has saved yet are fitted now."""
    inp = Inputs(spark, data_dir, config)
    purchases, spend = fitted_parameters(inp, "bgnbd"), fitted_parameters(inp, "gamma_gamma")
    if not purchases.newest():
        bgnbd_fit(spark, data_dir, config)
    if not spend.newest():
        gamma_gamma_fit(spark, data_dir, config)
    p, g = load_bgnbd_params(spark, purchases.newest()), load_gamma_gamma_params(spark, spend.newest())
    w = config.clv_weeks
    scored = sc.with_clv(sc.with_p_alive(inp.fit_input, p), p, g, w)
    parameters = [F.lit(value).alias(name) for name, value in (asdict(p) | asdict(g)).items()]
    return scored.select("customer_id", *parameters, "p_alive", F.col(f"expected_purchases_{w}").alias("expected_purchases_52"), "expected_spend", "clv")


# --- scores ---------------------------------------------------------------

def p_alive(spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT) -> DataFrame:
    inp = Inputs(spark, data_dir, config)
    return sc.with_p_alive(inp.fit_input, inp.bgnbd).select("customer_id", "p_alive")


def expected_purchases(spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT) -> DataFrame:
    inp = Inputs(spark, data_dir, config)
    return sc.expected_by_horizon(inp.fit_input, inp.bgnbd, config.horizons_weeks)


def expected_spend(spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT) -> DataFrame:
    inp = Inputs(spark, data_dir, config)
    return sc.with_expected_spend(inp.fit_input, inp.gamma_gamma).select("customer_id", "expected_spend")


def repeat_purchase_spend(spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT) -> DataFrame:
    """Mean value of repeat purchases, without each customer's first, and the
    spend that the saved model expects from it."""
    inp = Inputs(spark, data_dir, config)
    spend = repeat_spend(invoice_rollup(inp.calibration_lines), inp.periods.calibration_end)
    expected = gg.expected_spend(F.col("frequency").cast("double"), F.col("repeat_monetary_value"), inp.gamma_gamma)
    return spend.withColumn("expected_spend", expected)


def clv(spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT) -> DataFrame:
    inp = Inputs(spark, data_dir, config)
    w = config.clv_weeks
    out = sc.with_clv(inp.fit_input, inp.bgnbd, inp.gamma_gamma, w)
    return out.select("customer_id", F.col(f"expected_purchases_{w}").alias("expected_purchases_52"), "expected_spend", "clv")


def independence_check(spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT) -> DataFrame:
    rep = Inputs(spark, data_dir, config).rfm.filter(F.col("frequency") >= 1)
    return rep.agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.corr(F.col("frequency").cast("double"), F.col("monetary_value")).alias("correlation"),
    ).select("customers", F.when(F.isnan("correlation"), None).otherwise(F.col("correlation")).alias("correlation"))


def pseudo_label(spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT) -> DataFrame:
    pa = p_alive(spark, data_dir, config)
    return pa.withColumn("label", (F.col("p_alive") < F.lit(config.pseudo_label_threshold)).cast("int"))


def inactivity_label(spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT) -> DataFrame:
    inp = Inputs(spark, data_dir, config)
    days = elapsed_days(F.col("last_purchase"), ts(inp.periods.calibration_end))
    return inp.rfm.select(
        "customer_id",
        days.alias("days_silent"),
        (days > F.lit(config.inactivity_days)).alias("churned"),
    )


def frequency_recency_matrix(spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT,
                             max_x: int = 50) -> DataFrame:
    """p_alive and next-week expected purchases on an (x, t) grid at the
    largest calibration age Tmax (one scalar from the data)."""
    inp = Inputs(spark, data_dir, config)
    t_max = inp.fit_input.agg(F.max("T")).collect()[0][0]
    if t_max is None:
        return spark.createDataFrame([], "x int, t int, p_alive double, expected_1 double")
    grid = spark.range(0, max_x + 1).select(F.col("id").cast("int").alias("x")).select(
        "x", F.explode(F.sequence(F.lit(0), F.lit(int(math.floor(t_max))))).alias("t")
    )
    big_t = F.lit(float(t_max))
    xd, td = F.col("x").cast("double"), F.col("t").cast("double")
    return grid.select(
        "x", F.col("t").cast("int"),
        bgnbd.p_alive(xd, td, big_t, inp.bgnbd).alias("p_alive"),
        bgnbd.expected_purchases(xd, td, big_t, F.lit(1.0), inp.bgnbd).alias("expected_1"),
    )


def tracking_series(spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT, weeks: int = 100) -> DataFrame:
    """Weekly cumulative repeat purchases, actual vs expected.

    Actual: each invoice of an RFM customer counts from the week its first
    line falls in; each customer's first invoice is taken off from the week
    of its first purchase.  Expected: customers are grouped by the day of
    their first purchase, so E[X(s)] is evaluated once per distinct whole-day
    age s, at most one per day of the span, however many customers there are.
    """
    inp = Inputs(spark, data_dir, config)
    base = inp.periods.window_start
    week_us = 7 * 86_400_000_000
    customers = inp.rfm.select("customer_id", "first_purchase")
    inv = (
        inp.window.filter(F.col("invoice").isNotNull())
        .groupBy("customer_id", "invoice").agg(F.min("invoice_date").alias("d"))
        .join(customers.select("customer_id"), "customer_id", "left_semi")
    )

    def week_of(c):
        return (F.floor(elapsed_micros(ts(base), c) / F.lit(float(week_us))) + 1).cast("int")

    plus = inv.groupBy(week_of(F.col("d")).alias("week")).agg(F.count(F.lit(1)).alias("n"))
    minus = customers.groupBy(week_of(F.col("first_purchase")).alias("week")).agg((-F.count(F.lit(1))).alias("n"))
    w = Window.orderBy("week").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cal = spark.range(1, weeks + 1).select(F.col("id").cast("int").alias("week"))
    deltas = plus.unionByName(minus).filter(F.col("week") <= weeks).groupBy("week").agg(F.sum("n").alias("n"))
    # At most `weeks` rows here: a global window over them is cheap.
    actual = cal.join(F.broadcast(deltas), "week", "left").select(
        "week", F.sum(F.coalesce("n", F.lit(0))).over(w).cast("bigint").alias("actual_cum")
    )
    day_us = 86_400_000_000.0
    ceil_days = F.ceil(elapsed_micros(ts(base), F.col("first_purchase")) / F.lit(day_us)).cast("int")
    cohorts = customers.groupBy(ceil_days.alias("c")).agg(F.count(F.lit(1)).alias("n_c"))
    per = cohorts.select("c", "n_c", F.explode(F.sequence(F.lit(1), F.lit(weeks))).alias("week")).withColumn(
        "s_days", F.greatest(F.col("week") * 7 - F.col("c"), F.lit(0))
    )
    ages = per.select("s_days").distinct()
    e_of_age = ages.withColumn("e", bgnbd.expected_purchases_new(F.col("s_days") / F.lit(7.0), inp.bgnbd))
    expected = per.join(F.broadcast(e_of_age), "s_days").groupBy("week").agg(
        F.sum(F.col("n_c") * F.col("e")).alias("expected_cum")
    )
    return actual.join(expected, "week", "left").select(
        F.col("week").cast("int"),
        (ts(base) + F.make_dt_interval(days=F.col("week") * 7)).alias("week_end"),
        "actual_cum",
        F.coalesce("expected_cum", F.lit(0.0)).alias("expected_cum"),
    ).orderBy("week")


# --- validation -----------------------------------------------------------

def _predicted_vs_actual(inp: Inputs) -> DataFrame:
    fit = inp.rfm.select(
        "customer_id", F.col("frequency").alias("x"), F.least("recency", "T").alias("t"), "T",
        F.col("actual_purchases_holdout").alias("actual"),
    )
    h = inp.periods.holdout_days / 7.0
    return sc.with_expected(fit, inp.bgnbd, h, "predicted")


def holdout_validation(spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT) -> DataFrame:
    pv = _predicted_vs_actual(Inputs(spark, data_dir, config))
    err = F.col("predicted") - F.col("actual")
    return pv.agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.sum("actual").cast("bigint").alias("total_actual"),
        F.sum("predicted").alias("total_predicted"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        (F.count_if(F.col("actual") == 0) / F.count(F.lit(1))).alias("zero_actual_share"),
    )


def validation_by_frequency(spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT) -> DataFrame:
    pv = _predicted_vs_actual(Inputs(spark, data_dir, config))
    bucket = F.when(F.col("x") >= 7, F.lit("7+")).otherwise(F.col("x").cast("string"))
    return pv.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.avg(F.col("actual").cast("double")).alias("mean_actual"),
        F.avg("predicted").alias("mean_predicted"),
    ).orderBy("bucket")


def churn_label_errors(spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT) -> DataFrame:
    """Customers whom the inactivity rule and the p_alive label call churned
    though they bought in the holdout, and the other way round, by frequency."""
    inp = Inputs(spark, data_dir, config)
    rows = sc.with_p_alive(fit_input(inp.rfm, "last_purchase", "actual_purchases_holdout"), inp.bgnbd)
    silent = elapsed_days(F.col("last_purchase"), ts(inp.periods.calibration_end)) > config.inactivity_days
    calls = F.array(F.struct(F.lit("inactivity").alias("approach"), silent.alias("churned")),
                    F.struct(F.lit("p_alive").alias("approach"), (F.col("p_alive") < config.pseudo_label_threshold).alias("churned")))
    bucket = F.when(F.col("x") >= 7, "7+").otherwise(F.col("x").cast("string"))
    called = rows.select(bucket.alias("bucket"), (F.col("actual_purchases_holdout") > 0).alias("bought"), F.explode(calls).alias("call"))
    counts = called.groupBy("call.approach", "bucket").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("call.churned") & F.col("bought")).alias("false_alarms"),
        F.count_if(~F.col("call.churned") & ~F.col("bought")).alias("missed"), F.count_if("bought").alias("buyers"))
    return counts.select("approach", "bucket", "customers", "false_alarms", "missed", safe_div(F.col("false_alarms"), F.col("buyers")).alias("false_alarm_rate"),
                         safe_div(F.col("missed"), F.col("customers") - F.col("buyers")).alias("miss_rate"))


def validation_trimmed(spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT) -> DataFrame:
    inp = Inputs(spark, data_dir, config)
    pv = stored(_predicted_vs_actual(inp), "predicted_and_actual")
    cut = exact_quantiles(pv, "x", [0.99], tie_key="customer_id")[0.99]
    err = F.abs(F.col("predicted") - F.col("actual"))
    keep = F.col("x") <= F.lit(cut)

    def stats(cond):
        return [
            F.count_if(cond).cast("bigint"),
            F.sum(F.when(cond, F.col("actual"))).cast("bigint"),
            F.sum(F.when(cond, F.col("predicted"))),
            F.avg(F.when(cond, err)),
        ]

    a = stats(F.lit(True))
    t = stats(keep)
    g = pv.agg(*[c.alias(f"a{i}") for i, c in enumerate(a)], *[c.alias(f"t{i}") for i, c in enumerate(t)])
    names = ["customers", "total_actual", "total_predicted", "mae"]
    rows = F.array(
        F.struct(F.lit("all").alias("subset"), *[F.col(f"a{i}").alias(n) for i, n in enumerate(names)]),
        F.struct(F.lit("trimmed").alias("subset"), *[F.col(f"t{i}").alias(n) for i, n in enumerate(names)]),
    )
    return g.select(F.explode(rows).alias("r")).select(
        "r.subset", "r.customers", F.lit(float(cut) if cut is not None else None).cast("double").alias("cut"),
        "r.total_actual", "r.total_predicted", "r.mae",
    )


# --- segments and rankings ------------------------------------------------

def at_risk_top_decile(spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT) -> DataFrame:
    """The ceil(n/10) customers with the lowest p_alive (ties by customer_id),
    ranked by a distributed ordered index rather than one global sort task."""
    pa = p_alive(spark, data_dir, config)
    ranked = ordered_index(pa, ["p_alive", "customer_id"], "rank")
    n = ranked.count()
    k = math.ceil(n / 10)
    return ranked.filter(F.col("rank") <= k).select(F.col("rank").cast("bigint"), "customer_id", "p_alive")


def _scored(inp: Inputs) -> DataFrame:
    cfg = inp.config
    fit = sc.with_p_alive(fit_input(inp.rfm, "actual_purchases_holdout"), inp.bgnbd)
    return sc.with_clv(fit, inp.bgnbd, inp.gamma_gamma, cfg.clv_weeks)


def _segmented(inp: Inputs) -> DataFrame:
    seg = inp.config.segmentation
    scored = stored(_scored(inp), "scored")
    p75 = exact_quantiles(scored, "clv", [seg.high_value_quantile], tie_key="customer_id")[seg.high_value_quantile]
    return scored.withColumns({
        "segment": sc.segment_of(F.col("p_alive"), seg.gone_below, seg.at_risk_below),
        "high_value": (F.col("clv") >= F.lit(p75)) if p75 is not None else F.lit(False),
    })


def segments(spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT) -> DataFrame:
    inp = Inputs(spark, data_dir, config)
    return _segmented(inp).select("customer_id", "p_alive", "clv", "segment", "high_value")


def winback_list(spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT) -> DataFrame:
    inp = Inputs(spark, data_dir, config)
    target = _segmented(inp).filter((F.col("segment") == "at_risk") & F.col("high_value"))
    target = target.select("customer_id", "p_alive", "clv", (-F.col("clv")).alias("_neg_clv"))
    ranked = ordered_index(target, ["_neg_clv", "customer_id"], "rank")
    return ranked.select(F.col("rank").cast("bigint"), "customer_id", "p_alive", "clv")


def customer_scorecard(spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT) -> DataFrame:
    """Everything known about each customer in one table, written and read back."""
    inp = Inputs(spark, data_dir, config)
    w = config.clv_weeks
    card = _segmented(inp).select(
        "customer_id", "x", "t", "T", "m", "p_alive",
        F.col(f"expected_purchases_{w}").alias("expected_purchases_52"),
        "expected_spend", "clv", "segment", "high_value", "actual_purchases_holdout",
    )
    path = write_table(card, output_path(spark, "customer_scorecard"))
    return spark.read.parquet(path)


def home_country(lines: DataFrame) -> DataFrame:
    """Each customer's country with most lines; ties to the smallest text."""
    per = lines.groupBy("customer_id", "country").agg(F.count(F.lit(1)).alias("n"))
    return per.groupBy("customer_id").agg(
        F.min_by("country", F.struct((-F.col("n")).alias("nn"), F.col("country"))).alias("country")
    )


def customer_scorecard_by_country(spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT) -> DataFrame:
    """Customers, expected purchases and lifetime value per home market."""
    card = customer_scorecard(spark, data_dir, config).select("customer_id", "expected_purchases_52", "clv")
    home = home_country(Inputs(spark, data_dir, config).calibration_lines)
    return card.join(home, "customer_id").groupBy("country").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("expected_purchases_52").alias("expected_purchases_52"), F.sum("clv").alias("clv"))


def demand_forecast(spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT) -> DataFrame:
    inp = Inputs(spark, data_dir, config)
    exp = sc.expected_by_horizon(inp.fit_input, inp.bgnbd, config.horizons_weeks)
    countries = home_country(inp.calibration_lines)
    joined = exp.join(countries, "customer_id", "left")
    g = joined.rollup("horizon_weeks", "country").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.sum("expected").alias("expected_total"),
        F.grouping_id().alias("_g"),
    ).filter(F.col("horizon_weeks").isNotNull())
    return g.select(
        F.when(F.col("_g") == 1, F.lit("ALL")).otherwise(F.col("country")).alias("country"),
        "horizon_weeks", "customers", "expected_total",
    )


def _auc(scored: DataFrame, approach: str) -> DataFrame:
    """Rank-sum AUC of ``score`` against ``truth`` (ties count one half),
    from per-score class counts and their distributed prefix sums."""
    per = scored.groupBy("score").agg(
        F.count_if(F.col("truth") == 1).alias("pos"),
        F.count_if(F.col("truth") == 0).alias("neg"),
    )
    ranked = ordered_index(per, ["score"], "_r", prefix_cols=("neg",))
    below = F.col("cum_neg") - F.col("neg")
    g = ranked.agg(
        F.sum(F.col("pos") + F.col("neg")).cast("bigint").alias("customers"),
        F.sum("pos").alias("P"), F.sum("neg").alias("N"),
        F.sum(F.col("pos") * (below + F.col("neg") * 0.5)).alias("U"),
    )
    return g.select(
        F.lit(approach).alias("approach"), "customers",
        (F.col("P") / F.col("customers")).alias("base_rate"),
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("U") / (F.col("P") * F.col("N"))).alias("auc"),
    )


def auc(scored: DataFrame) -> float | None:
    """Area under the ROC curve of ``score`` against ``truth``, ties counted half."""
    return _auc(scored, "").first()["auc"]


def compare_approaches(spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT) -> DataFrame:
    inp = Inputs(spark, data_dir, config)
    rows = sc.with_p_alive(fit_input(inp.rfm, "last_purchase", "actual_purchases_holdout"), inp.bgnbd)
    days = elapsed_days(F.col("last_purchase"), ts(inp.periods.calibration_end))
    base = stored(rows.select(
        (F.col("actual_purchases_holdout") == 0).cast("int").alias("truth"),
        F.when(days > config.inactivity_days, 1.0).otherwise(0.0).alias("s_inactive"),
        (F.lit(1.0) - F.col("p_alive")).alias("s_model"),
    ), "truth_and_scores")
    a = _auc(base.select("truth", F.col("s_inactive").alias("score")), "inactivity")
    b = _auc(base.select("truth", F.col("s_model").alias("score")), "p_alive")
    return a.unionByName(b)


# --- monthly snapshots ----------------------------------------------------

def health_snapshots(spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT) -> DataFrame:
    """RFM and p_alive as of every month end, with the month-on-month change."""
    inp = Inputs(spark, data_dir, config)
    return month_end_snapshots(stored(invoice_months(inp.calibration_lines), "invoice_months"), inp.periods, inp.bgnbd)


def month_end_snapshots(months: DataFrame, periods: Periods, params: BgNbdParams) -> DataFrame:
    """RFM and p_alive as of every month end from a table of the ``invoice_months``
    of the calibration lines, or of parts of them: rows of the same key merge.

    They are read twice and reduced to one row per customer and month of
    activity.  Running totals over the active months give a customer's state,
    which holds until the month before the next active one: only then does every
    month end get its row.
    """
    last_asof = periods.calibration_end.date()
    months = months.filter(F.col("month") <= F.last_day(F.lit(last_asof)))
    # An invoice counts in the month of its first line only.
    begun = months.groupBy("customer_id", "invoice").agg(F.min("month").alias("month"), F.min("lo").alias("lo"))
    activity = (
        months.select("customer_id", "month", "lo", "hi", F.lit(0).alias("new"))
        .unionByName(begun.select("customer_id", "month", "lo", F.col("lo").alias("hi"), F.lit(1).alias("new")))
        .groupBy("customer_id", "month").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"), F.sum("new").alias("new"))
    )
    by_month = Window.partitionBy("customer_id").orderBy("month")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    state = activity.select(
        "customer_id", "month", F.min("lo").over(so_far).alias("first"), F.max("hi").over(so_far).alias("last"),
        F.sum("new").over(so_far).alias("n_inv"), F.lead("month").over(by_month).alias("next"),
    ).filter(F.last_day(F.to_date("first")) <= F.lit(last_asof))
    until = F.coalesce(F.add_months(F.trunc("next", "month"), -1), F.trunc(F.lit(last_asof), "month"))
    held = state.select(
        "customer_id", "first", (F.col("n_inv") - 1).cast("bigint").alias("x"),
        ratio_half_even(elapsed_days(F.col("first"), F.col("last")), F.lit(7), 2).alias("recency"),
        F.explode(F.sequence(F.trunc("month", "month"), until, F.expr("INTERVAL 1 MONTH"))).alias("m"),
    )
    as_of = F.last_day("m").cast("timestamp_ntz")
    snap = held.select("customer_id", as_of.alias("as_of"), "x", "recency", elapsed_days(F.col("first"), as_of).alias("t_days"))
    snap = snap.filter(F.col("t_days") > 0)
    snap = snap.withColumn("T", ratio_half_even(F.col("t_days"), F.lit(7), 2)).withColumn(
        "t", F.least("recency", "T")
    )
    snap = snap.withColumn("p_alive", bgnbd.p_alive(F.col("x").cast("double"), F.col("t"), F.col("T"), params))
    wc = Window.partitionBy("customer_id").orderBy("as_of")
    prev_p = F.lag("p_alive").over(wc)
    prev_at = F.lag("as_of").over(wc)
    expected_prev = F.last_day(F.add_months(F.to_date("as_of"), -1)).cast("timestamp_ntz")
    return snap.select(
        "customer_id", "as_of", "x", "t", "T", "p_alive",
        F.when(prev_at == expected_prev, F.col("p_alive") - prev_p).alias("p_alive_change"),
    )


def segment_moves(snapshots: DataFrame, gone_below: float, at_risk_below: float) -> DataFrame:
    """Per month end, how many customers moved from each segment to each; those
    without a snapshot the month before come from 'new'."""
    own = snapshots.select("customer_id", "as_of", "p_alive", sc.segment_of(F.col("p_alive"), gone_below, at_risk_below).alias("segment"))
    before = F.lag(F.struct("as_of", "segment")).over(Window.partitionBy("customer_id").orderBy("as_of"))
    last_month = F.last_day(F.add_months(F.to_date("as_of"), -1))
    moves = own.withColumn("before", before).withColumn(
        "previous", F.when(F.to_date("before.as_of") == last_month, F.col("before.segment")).otherwise("new"))
    return moves.groupBy("as_of", "previous", "segment").agg(F.count(F.lit(1)).alias("customers"), F.sum("p_alive").alias("expected_active"))
