"""Saved models: found again, used without training, and explained exactly."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from clvspark.config import DEFAULT
from clvspark.functions.kernels import bgnbd_loglik_np
from clvspark.operators import classify as clf
from clvspark.operators import explain
from clvspark.operators.features import FEATURE_COLUMNS
from clvspark.plans import backtest, churn, models
from clvspark.plans.inputs import Inputs
from clvspark.sources.registry import COMPLETE, ModelRegistry, data_version


def test_only_complete_versions_are_found(spark, tmp_path):
    registry = ModelRegistry(spark, "test", tmp_path.name)
    assert registry.newest() is None
    write = lambda path: spark.range(1).write.parquet(path)
    first = registry.publish(write)

    def stopped(path):
        write(path)
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        registry.publish(stopped)
    assert registry.newest() == first
    second = registry.publish(write)
    assert registry.newest() == second > first and spark.read.parquet(second).count() == 1
    assert COMPLETE.startswith("_")  # so that readers of the folder pass over it


def test_changed_data_has_a_new_version(spark, tmp_path):
    path = str(tmp_path / "table")
    spark.range(3).write.parquet(path)
    before = data_version(spark, [path], DEFAULT)
    assert data_version(spark, [path], DEFAULT) == before != data_version(spark, [path])
    spark.range(3).write.mode("append").parquet(path)
    assert data_version(spark, [path], DEFAULT) != before


def auc(positive, negative):
    return np.mean([(p > n) + (p == n) / 2 for p in positive for n in negative])


def test_current_base_is_scored_without_training(spark, small_dir, monkeypatch):
    risks = {r.customer_id: r.risk for r in churn.churn_risk(spark, small_dir).collect()}

    def no_training(*_):
        raise AssertionError("trained again")

    monkeypatch.setattr(clf, "train", no_training)
    once, again = (sorted(churn.score_current_base(spark, small_dir).collect()) for _ in range(2))
    assert once == again and {r.customer_id for r in once if not r.new_customer} == risks.keys()
    assert auc([r.risk for r in once if r.p_alive < 0.5], [r.risk for r in once if r.p_alive >= 0.5]) > 0.85
    inp = Inputs(spark, small_dir)
    reloaded = clf.score(churn.saved_classifier(inp), churn.customer_features(spark, small_dir)).collect()
    assert {r.customer_id: r.risk for r in reloaded} == risks


def expected_value(nodes, known, row, node=0):
    """Mean of a tree with only some features known, by walking it."""
    n = nodes[node]
    if n["leftChild"] < 0:
        return n["prediction"]
    feature, left, right = n["split"]["featureIndex"], n["leftChild"], n["rightChild"]
    if feature in known:
        return expected_value(nodes, known, row, left if row[feature] <= n["split"]["leftCategoriesOrThreshold"][0] else right)
    return sum(nodes[c]["rawCount"] / n["rawCount"] * expected_value(nodes, known, row, c) for c in (left, right))


def test_reasons_are_shapley_values(spark, tmp_path):
    r = np.random.default_rng(3)
    used = FEATURE_COLUMNS[:4]
    rows = [(i, *(None if r.random() < 0.1 else float(r.integers(8)) for _ in used)) for i in range(400)]
    data = spark.createDataFrame(rows, "customer_id long, " + ", ".join(f"{c} double" for c in used))
    data = data.withColumns({c: F.lit(1.0) for c in FEATURE_COLUMNS[4:]})
    data = data.withColumn("label", (F.coalesce(F.col(used[0]) * F.col(used[1]), F.col(used[2])) > 9).cast("int")).fillna(0, ["label"])
    path = str(tmp_path / "model")
    trained = clf.load(clf.save(clf.train(data, max_iter=3, max_depth=4), path))
    got = {}
    for x in explain.reasons(trained, data).collect():
        got.setdefault(x.customer_id, {})[x.feature] = x
    assert len(got) == 400 and all(len(x) == 11 for x in got.values())
    assert all(x[c].contribution == 0 for x in got.values() for c in FEATURE_COLUMNS[4:])
    base = got[0]["x"].base
    assert abs(np.mean([x["x"].score for x in got.values()]) - base) < 1e-9  # all were used to train
    for x in got.values():
        assert abs(base + sum(f.contribution for f in x.values()) - x["x"].score) < 1e-9
        assert abs(1 / (1 + math.exp(-2 * x["x"].score)) - x["x"].risk) < 1e-9

    saved = spark.read.parquet(f"{path}/stages/1_*/data").select("treeID", "nodeData.*").collect()
    trees = [{n["id"]: n for n in saved if n["treeID"] == t} for t in range(3)]
    weights = trained.model.stages[-1].treeWeights
    for i, *values in rows[:12]:
        row = [clf.MISSING if v is None else v for v in values]
        value = {known: sum(w * expected_value(t, known, row) for w, t in zip(weights, trees))
                 for n in range(5) for known in itertools.combinations(range(4), n)}
        for k, name in enumerate(used):
            want = np.mean([value[tuple(sorted((*order[: order.index(k)], k)))] - value[tuple(sorted(order[: order.index(k)]))]
                            for order in itertools.permutations(range(4))])
            assert abs(got[i][name].contribution - want) < 1e-9


def test_backtest_fits_are_maxima(spark, small_dir):
    rows = backtest.rolling_backtest(spark, small_dir).collect()
    assert [r.cutoff for r in rows] == [*backtest.CUTOFFS]
    for r in rows:
        inp = Inputs(spark, small_dir)
        lines = inp.window.filter(F.col("invoice_date") < F.lit(str(r.cutoff)).cast("timestamp_ntz"))
        end = r.cutoff - dt.timedelta(days=1)
        rfm = backtest.rf.rfm_from_rollup(backtest.rf.invoice_rollup(lines), end)
        fit = backtest.rf.fit_input(rfm).toPandas()
        assert len(fit) == r.customers
        total = lambda *theta: float(np.sum(bgnbd_loglik_np(fit["x"].to_numpy(), fit["t"].to_numpy(), fit["T"].to_numpy(), *theta)))
        theta = np.array([r.r, r.alpha, r.a, r.b])
        assert abs(total(*theta) - r.log_likelihood) < 1e-6
        tries = [total(*np.clip(theta * np.exp(s * np.array(d)), 0.001, 1000)) for s in (0.01, 0.1, 0.5) for d in itertools.product((-1, 0, 1), repeat=4)]
        assert max(tries) <= r.log_likelihood + 0.01
        assert abs(models.fit_bgnbd(spark.createDataFrame(fit)).log_likelihood - r.log_likelihood) < 0.01
        until = end + dt.timedelta(days=91)
        later = inp.window.filter(F.col("invoice_date").between(F.lit(str(r.cutoff)).cast("timestamp_ntz"), F.lit(str(until - dt.timedelta(microseconds=1))).cast("timestamp_ntz")))
        assert later.join(rfm, "customer_id", "left_semi").select("customer_id", "invoice").distinct().filter("invoice IS NOT NULL").count() == r.actual


def test_saved_parameters_are_used_again(spark, small_dir, monkeypatch):
    once = sorted(models.saved_model_scores(spark, small_dir).collect())
    monkeypatch.setattr(models, "maximize_each", None)
    monkeypatch.setattr(models, "maximize", None)
    assert sorted(models.saved_model_scores(spark, small_dir).collect()) == once
    assert all(abs(r.clv - r.expected_purchases_52 * r.expected_spend) < 1e-6 for r in once if r.clv is not None)


def test_deciles_of_three_approaches(spark, small_dir):
    got = sorted(churn.approach_deciles(spark, small_dir).collect())
    inp = Inputs(spark, small_dir)
    lapsed = {r.customer_id: r.actual_purchases_holdout == 0 for r in inp.rfm.collect()}
    risks = {"inactivity": {r.customer_id: r.churned for r in models.inactivity_label(spark, small_dir).collect()},
             "p_alive": {r.customer_id: -r.p_alive for r in models.p_alive(spark, small_dir).collect()},
             "classifier": {r.customer_id: r.risk for r in clf.score(churn.saved_classifier(inp), churn.customer_features(spark, small_dir)).collect()}}
    for approach, risk in risks.items():
        groups = np.array_split([lapsed[c] for c in sorted(risk, key=lambda c: (-risk[c], c))], 10)
        assert [(r.decile, r.customers, r[f"lapsed_{approach}"]) for r in got] == [(i, len(g), sum(g)) for i, g in enumerate(groups, 1) if len(g)]
        want = auc([risk[c] for c in risk if lapsed[c]], [risk[c] for c in risk if not lapsed[c]])
        assert all(abs(r[f"auc_{approach}"] - want) < 1e-9 for r in got)


def test_feature_sets_are_compared_on_unseen_customers(spark, small_dir):
    rows = churn.feature_set_comparison(spark, small_dir).toPandas()
    labels = {r.customer_id: r.label for r in models.pseudo_label(spark, small_dir).collect()}
    lapsed = {r.customer_id: r.actual_purchases_holdout == 0 for r in Inputs(spark, small_dir).rfm.collect()}
    assert set(rows.feature_set) == {*churn.FEATURE_SETS} and len(rows) == 3 * len(labels)
    for name, own in rows.groupby("feature_set"):
        risk = dict(zip(own.customer_id, own.risk))
        for truth, column in ((labels, "auc_label"), (lapsed, "auc_holdout")):
            want = auc([risk[c] for c in risk if truth[c]], [risk[c] for c in risk if not truth[c]])
            assert own[column].nunique() == 1 and abs(own[column].iloc[0] - want) < 1e-9
