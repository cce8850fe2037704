"""Churn jobs: behaviour features, the classifier, and the end-to-end flows."""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clvspark.config import DEFAULT, JobConfig
from clvspark.functions.numeric import elapsed_days, ts
from clvspark.operators import classify as clf
from clvspark.operators import explain
from clvspark.operators import features as ft
from clvspark.operators import scoring as sc
from clvspark.operators.ranking import ordered_index
from clvspark.operators.rfm import holdout_actuals, with_holdout
from clvspark.plans import models
from clvspark.plans.inputs import Inputs
from clvspark.session import output_path
from clvspark.sources.params import BgNbdParams, GammaGammaParams, save_params
from clvspark.sources.registry import ModelRegistry, data_version
from clvspark.sources.sheets import table_path
from clvspark.sources.tables import stored, write_table

log = logging.getLogger(__name__)


def _features(inp: Inputs) -> DataFrame:
    return ft.customer_features(inp.calibration_lines, inp.periods.calibration_end)


def customer_features(spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT) -> DataFrame:
    return _features(Inputs(spark, data_dir, config)).select("customer_id", *ft.FEATURE_COLUMNS)


def held_out(customer_id) -> F.Column:
    """Customers kept out of training: id divisible by 5."""
    return F.pmod(customer_id, F.lit(5)) == 0


def _labelled(inp: Inputs, features: DataFrame, params: BgNbdParams | None = None) -> DataFrame:
    """The features with p_alive and the label that follows from it, written as a table."""
    feats = sc.with_p_alive(features.withColumn("T", F.col("tenure_weeks")), params or inp.bgnbd).drop("T")
    return stored(feats.withColumn("label", (F.col("p_alive") < F.lit(inp.config.pseudo_label_threshold)).cast("int")), "features")


def classifiers(inp: Inputs, kind: str = "churn") -> ModelRegistry:
    """The classifiers saved for these tables."""
    return ModelRegistry(inp.spark, kind, data_version(inp.spark, [*inp.sheet_paths, table_path(inp.data_dir, "bgnbd_params")], inp.config))


def _trained(registry: ModelRegistry, labelled: DataFrame) -> clf.TrainedModel:
    """A new classifier, saved and loaded again."""
    training = labelled.filter(~held_out(F.col("customer_id")))
    path = registry.publish(lambda path: clf.save(clf.train(training), path))
    log.info("churn classifier saved to %s", path)
    return clf.load(path)


def saved_classifier(inp: Inputs, features: DataFrame | None = None) -> clf.TrainedModel:
    """The newest classifier saved for these tables.  One is trained only if there
    is none, from the calibration customers' ``features`` if they are at hand."""
    registry = classifiers(inp)
    path = registry.newest()
    return clf.load(path) if path else _trained(registry, _labelled(inp, _features(inp) if features is None else features))


def _held_out_auc(scored: DataFrame) -> float | None:
    test = scored.filter(~F.col("in_training")).select(F.col("label").alias("truth"), F.col("risk").alias("score"))
    return models.auc(test)


def churn_risk(spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT) -> DataFrame:
    """Risk score per customer from boosted trees trained on pseudo-labels.

    Saves the model and a one-row metrics table with the held-out AUC."""
    inp = Inputs(spark, data_dir, config)
    labelled = _labelled(inp, _features(inp))
    scored = clf.score(_trained(classifiers(inp), labelled), labelled)
    scored = stored(scored.withColumn("in_training", ~held_out(F.col("customer_id"))), "churn_risk")
    auc = _held_out_auc(scored)
    log.info("churn classifier held-out AUC: %s", auc)
    metrics = spark.createDataFrame([(auc,)], "held_out_auc double")
    write_table(metrics, output_path(spark, "churn_model_metrics"))
    return scored.select("customer_id", "risk", "in_training")


def score_current_base(spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT) -> DataFrame:
    """Every customer as of the end of the data, holdout included: p_alive, the
    saved classifier's risk, and whether the customer is new since calibration."""
    inp = Inputs(spark, data_dir, config)
    lines = inp.window.filter(F.col("invoice_date") < ts(config.as_of))
    feats = ft.customer_features(lines, config.as_of).withColumn("T", F.col("tenure_weeks"))
    scored = clf.score(saved_classifier(inp), sc.with_p_alive(feats, inp.bgnbd))
    since = elapsed_days(F.col("first_purchase"), ts(inp.periods.calibration_end))
    return scored.select("customer_id", "p_alive", "risk", (since <= 0).alias("new_customer"))


def churn_reasons(spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT) -> DataFrame:
    """How much each feature raises or lowers each customer's score by the saved classifier."""
    inp = Inputs(spark, data_dir, config)
    features = stored(_features(inp), "customer_features")
    return explain.reasons(saved_classifier(inp, features), features)


def feature_importance(spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT) -> DataFrame:
    imp = clf.importances(saved_classifier(Inputs(spark, data_dir, config)), spark)
    w = Window.orderBy(F.desc("importance"), F.asc("feature"))
    # Eleven rows: a single-partition window is the natural tool here.
    return imp.select("feature", "importance", F.row_number().over(w).cast("int").alias("rank"))


def _rated(inp: Inputs) -> DataFrame:
    """Each customer's rating by every approach (higher is riskier), and whether
    it bought nothing in the holdout."""
    features = stored(_features(inp), "customer_features")
    scored = clf.score(saved_classifier(inp, features), sc.with_p_alive(features.withColumn("T", F.col("tenure_weeks")), inp.bgnbd))
    silent_days = elapsed_days(F.col("last_purchase"), ts(inp.periods.calibration_end))
    rated = with_holdout(scored, holdout_actuals(inp.holdout_lines))
    return stored(rated.select(
        "customer_id", (F.col("actual_purchases_holdout") == 0).cast("bigint").alias("lapsed"),
        (silent_days > inp.config.inactivity_days).cast("double").alias("inactivity"), (-F.col("p_alive")).alias("p_alive"),
        F.col("risk").alias("classifier")), "ratings")


def _ranked(rated: DataFrame, approach: str) -> DataFrame:
    """Customers with ``rank`` 1, 2, ... by falling rating, then by id."""
    return ordered_index(rated.select("customer_id", "lapsed", (-F.col(approach)).alias("falling")), ["falling", "customer_id"], "rank")


def approach_deciles(spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT) -> DataFrame:
    """Ten groups of customers by falling risk, for the inactivity rule, p_alive
    and the classifier: those of each who bought nothing in the holdout, and how
    well each approach ranks all customers.  Groups differ by one customer at most."""
    rated = _rated(Inputs(spark, data_dir, config))
    approaches = ("inactivity", "p_alive", "classifier")
    size, more = divmod(rated.count(), 10)  # the first `more` groups have one more
    place = F.col("rank") - 1
    in_small = F.floor((place - more * (size + 1)) / max(size, 1)) + more
    decile = F.when(place < more * (size + 1), F.floor(place / (size + 1))).otherwise(in_small).cast("int") + 1
    groups = [_ranked(rated, a).groupBy(decile.alias("decile")).agg(F.count(F.lit(1)).alias("customers"), F.sum("lapsed").alias(f"lapsed_{a}"))
              for a in approaches]
    areas = [F.lit(models.auc(rated.select(F.col("lapsed").alias("truth"), F.col(a).alias("score")))).cast("double").alias(f"auc_{a}") for a in approaches]
    joined = reduce(lambda x, y: x.join(y.drop("customers"), "decile"), groups)
    return joined.select("decile", "customers", *(f"lapsed_{a}" for a in approaches), *areas)


#: What the classifiers of ``feature_set_comparison`` may know.
FEATURE_SETS = {
    "rfm": ("x", "t", "m", "tenure_weeks", "weeks_silent"),
    "behaviour": ("n_products", "units_per_invoice", "products_per_invoice", "spend_trend", "gap_mean_days", "gap_cv"),
    "all": tuple(ft.FEATURE_COLUMNS),
}


def feature_set_comparison(spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT) -> DataFrame:
    """Does behaviour tell more than RFM?  Per feature set, each customer's risk by
    a classifier that wasn't trained on that customer, and how well these risks
    rank the labels and the customers who bought nothing in the holdout."""
    inp = Inputs(spark, data_dir, config)
    labelled = _labelled(inp, _features(inp))
    lapsed = with_holdout(labelled.select("customer_id"), holdout_actuals(inp.holdout_lines)).select(
        "customer_id", (F.col("actual_purchases_holdout") == 0).cast("int").alias("lapsed"))
    half = F.pmod(F.xxhash64("customer_id"), F.lit(2))

    def trained(name: str, k: int) -> clf.TrainedModel:
        return clf.train(labelled.filter(half != k), features=FEATURE_SETS[name])

    # A training is a long row of short jobs that leave most cores idle, so all six run side by side.
    runs = [(name, k) for name in FEATURE_SETS for k in (0, 1)]
    with ThreadPoolExecutor(len(runs)) as pool:
        classifier = dict(zip(runs, pool.map(inheritable_thread_target(spark)(trained), *zip(*runs))))

    def compared(name: str) -> DataFrame:
        parts = [clf.score(classifier[name, k], labelled.filter(half == k)) for k in (0, 1)]
        scored = stored(parts[0].unionByName(parts[1]).select("customer_id", "risk", "label").join(lapsed, "customer_id"), f"risks-by-{name}")
        areas = [F.lit(models.auc(scored.select(F.col(truth).alias("truth"), F.col("risk").alias("score")))).cast("double").alias(f"auc_{column}")
                 for truth, column in (("label", "label"), ("lapsed", "holdout"))]
        return scored.select("customer_id", F.lit(name).alias("feature_set"), "risk", *areas)

    return reduce(DataFrame.unionByName, map(compared, FEATURE_SETS))


def risk_deciles(spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT) -> DataFrame:
    """Customers by falling risk in ten equal parts, once by 1 - p_alive and
    once by the classifier, with those of each part who bought nothing in the
    holdout.  ``lift`` is their share against that of all customers."""
    rated = _rated(Inputs(spark, data_dir, config))
    n, silent = rated.agg(F.count(F.lit(1)), F.sum("lapsed")).first()

    def deciles(approach: str) -> DataFrame:
        decile = F.floor((F.col("rank") - 1) * 10 / F.lit(n)).cast("int") + 1
        per = _ranked(rated, approach).groupBy(decile.alias("decile")).agg(F.count(F.lit(1)).alias("customers"), F.sum("lapsed").alias("silent"))
        share = F.col("silent") / F.col("customers")
        return per.select(F.lit(approach).alias("approach"), "decile", "customers", "silent", share.alias("silent_share"),
                          F.when(F.lit(silent) > 0, share * n / F.lit(silent)).alias("lift"))

    return deciles("p_alive").unionByName(deciles("classifier"))


def churn_scoring_job(spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT) -> DataFrame:
    """RFM -> fit BG/NBD -> p_alive -> pseudo-labels -> classifier -> risk.

    Uses the parameters fitted on this data (not saved ones), saves them,
    and returns one row per customer with p_alive, label and risk."""
    inp = Inputs(spark, data_dir, config)
    features = stored(_features(inp), "customer_features")
    fit = models.fit_bgnbd(features.withColumn("T", F.col("tenure_weeks")))
    p = BgNbdParams(*fit.params)
    save_params(spark, p, output_path(spark, "churn_job_bgnbd_params"))
    labelled = _labelled(inp, features, p)
    scored = clf.score(_trained(classifiers(inp, "churn_by_fitted_parameters"), labelled), labelled)
    return scored.withColumn("in_training", ~held_out(F.col("customer_id"))).select("customer_id", "p_alive", "label", "risk", "in_training")


def clv_job(spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT) -> DataFrame:
    """Fit BG/NBD and Gamma-Gamma on this data, save both parameter sets, and
    score expected purchases, expected spend and CLV per customer."""
    inp = Inputs(spark, data_dir, config)
    fit = stored(inp.fit_input, "fit_input")
    p, g = BgNbdParams(*models.fit_bgnbd(fit).params), GammaGammaParams(*models.fit_gamma_gamma(fit).params)
    save_params(spark, p, output_path(spark, "clv_job_bgnbd_params"))
    save_params(spark, g, output_path(spark, "clv_job_gamma_gamma_params"))
    w = config.clv_weeks
    out = sc.with_clv(sc.with_p_alive(fit, p), p, g, w)
    return out.select("customer_id", "x", "t", "T", "m", "p_alive",
                      F.col(f"expected_purchases_{w}").alias("expected_purchases_52"), "expected_spend", "clv")
