"""Model jobs checked by their laws and by brute-force recomputation on the
collected (small) results."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from clvspark.functions import bgnbd
from clvspark.functions.kernels import bgnbd_loglik_np, gamma_gamma_loglik_np
from clvspark.plans import models, rfm_jobs
from clvspark.sources.params import BgNbdParams, read_bgnbd_params, read_gamma_gamma_params

PUBLISHED = BgNbdParams(r=0.243, alpha=4.414, a=0.793, b=2.426)


def hyp2f1_series(a, b, c, z, terms=20000):
    """Gauss hypergeometric function by its defining power series (|z| < 1)."""
    total, term = 1.0, 1.0
    for k in range(terms):
        term *= (a + k) * (b + k) / ((c + k) * (k + 1)) * z
        total += term
        if abs(term) < 1e-16 * abs(total):
            break
    return total


def expected_direct(x, t, big_t, h, p: BgNbdParams):
    r, alpha, a, b = p.r, p.alpha, p.a, p.b
    z = h / (alpha + big_t + h)
    f = hyp2f1_series(r + x, b + x, a + b + x - 1, z)
    front = (a + b + x - 1) / (a - 1) * (1 - ((alpha + big_t) / (alpha + big_t + h)) ** (r + x) * f)
    odds = a / (b + x - 1) * ((alpha + big_t) / (alpha + t)) ** (r + x) if x > 0 else 0.0
    return front / (1 + odds)


def test_expected_purchases_check_value(spark):
    df = spark.createDataFrame([(2, 30.43, 38.86, 39.0)], "x int, t double, T double, h double")
    got = df.select(bgnbd.expected_purchases(F.col("x"), F.col("t"), F.col("T"), F.col("h"), PUBLISHED)).first()[0]
    assert got == pytest.approx(1.226, abs=5e-4)
    assert got == pytest.approx(expected_direct(2, 30.43, 38.86, 39.0, PUBLISHED), rel=1e-9)


def test_expected_purchases_matches_series(spark, small_dir):
    p = read_bgnbd_params(spark, small_dir)
    fit = {r["customer_id"]: r for r in rfm_jobs.rfm_fit_input(spark, small_dir).collect()}
    rows = models.expected_purchases(spark, small_dir).collect()
    assert len(rows) == 4 * len(fit)
    by_customer = {}
    for r in rows:
        f = fit[r["customer_id"]]
        want = expected_direct(f["x"], f["t"], f["T"], float(r["horizon_weeks"]), p)
        assert r["expected"] == pytest.approx(want, rel=1e-8, abs=1e-12)
        by_customer.setdefault(r["customer_id"], []).append((r["horizon_weeks"], r["expected"]))
    for series in by_customer.values():
        values = [e for _, e in sorted(series)]
        assert all(v >= 0 for v in values)
        assert values == sorted(values)


def test_clv_is_product(spark, small_dir):
    for r in models.clv(spark, small_dir).collect():
        assert r["clv"] == pytest.approx(r["expected_purchases_52"] * r["expected_spend"], rel=1e-12)
        assert r["clv"] >= 0


def _fit_arrays(spark, data_dir):
    pdf = rfm_jobs.rfm_fit_input(spark, data_dir).toPandas()
    return pdf["x"].to_numpy(float), pdf["t"].to_numpy(float), pdf["T"].to_numpy(float), pdf["m"].to_numpy(float)


def test_bgnbd_fit_is_a_maximum(spark, small_dir):
    x, t, big_t, _ = _fit_arrays(spark, small_dir)
    row = models.bgnbd_fit(spark, small_dir).first()
    theta = (row["r"], row["alpha"], row["a"], row["b"])

    def ll(th):
        return float(np.sum(bgnbd_loglik_np(x, t, big_t, *th)))

    assert row["log_likelihood"] == pytest.approx(ll(theta), abs=1e-6)
    saved = read_bgnbd_params(spark, small_dir)
    assert row["log_likelihood"] >= ll((saved.r, saved.alpha, saved.a, saved.b)) - 0.01
    # No coordinate move of 1% or 5% improves the objective by more than 0.01.
    for i in range(4):
        for f in (0.95, 0.99, 1.01, 1.05):
            moved = list(theta)
            moved[i] = min(max(moved[i] * f, 0.001), 1000.0)
            assert ll(moved) <= row["log_likelihood"] + 0.01
    assert row["mean_dropout"] == pytest.approx(row["a"] / (row["a"] + row["b"]))


def test_gamma_gamma_fit_is_a_maximum(spark, small_dir):
    x, _, _, m = _fit_arrays(spark, small_dir)
    keep = (x >= 1) & (m > 0)
    x, m = x[keep], m[keep]
    row = models.gamma_gamma_fit(spark, small_dir).first()
    theta = (row["p"], row["q"], row["v"])

    def ll(th):
        return float(np.sum(gamma_gamma_loglik_np(x, m, *th)))

    assert row["log_likelihood"] == pytest.approx(ll(theta), abs=1e-6)
    saved = read_gamma_gamma_params(spark, small_dir)
    assert row["log_likelihood"] >= ll((saved.p, saved.q, saved.v)) - 0.01
    for i in range(3):
        for f in (0.95, 0.99, 1.01, 1.05):
            moved = list(theta)
            moved[i] = min(max(moved[i] * f, 0.001), 10000.0)
            assert ll(moved) <= row["log_likelihood"] + 0.01
    if row["q"] > 1:
        assert row["mean_spend"] == pytest.approx(row["p"] * row["v"] / (row["q"] - 1))


def test_p_alive_laws(spark, small_dir):
    rows = models.frequency_recency_matrix(spark, small_dir).collect()
    grid = {(r["x"], r["t"]): r["p_alive"] for r in rows}
    assert all(0 < v <= 1 for v in grid.values())
    for (x, t), v in grid.items():
        nxt = grid.get((x, t + 1))
        if nxt is not None:
            assert nxt >= v - 1e-12


def test_tracking_series_is_cumulative(spark, small_dir):
    rows = sorted(models.tracking_series(spark, small_dir).collect(), key=lambda r: r["week"])
    actual = [r["actual_cum"] for r in rows]
    expected = [r["expected_cum"] for r in rows]
    assert actual == sorted(actual)
    assert all(b >= a - 1e-9 for a, b in zip(expected, expected[1:]))


def test_segments_and_winback(spark, small_dir):
    seg = {r["customer_id"]: r for r in models.segments(spark, small_dir).collect()}
    win = models.winback_list(spark, small_dir).collect()
    for r in win:
        s = seg[r["customer_id"]]
        assert s["segment"] == "at_risk" and s["high_value"]
    clvs = [r["clv"] for r in sorted(win, key=lambda r: r["rank"])]
    assert clvs == sorted(clvs, reverse=True)


def test_holdout_validation_totals(spark, small_dir):
    row = models.holdout_validation(spark, small_dir).first()
    rfm = rfm_jobs.calibration_rfm(spark, small_dir)
    assert row["customers"] == rfm.count()
    assert row["total_actual"] == rfm.agg(F.sum("actual_purchases_holdout")).first()[0]
    assert row["rmse"] >= row["mae"] >= 0


def test_compare_approaches_auc_range(spark, small_dir):
    rows = {r["approach"]: r for r in models.compare_approaches(spark, small_dir).collect()}
    assert set(rows) == {"inactivity", "p_alive"}
    for r in rows.values():
        assert r["auc"] is None or 0 <= r["auc"] <= 1
        assert not math.isnan(r["base_rate"])


def test_churn_classifier_held_out_auc(spark, data_root):
    from clvspark.plans import churn

    data = f"{data_root}/sf0.01"
    scored = churn.churn_risk(spark, data)
    labels = models.pseudo_label(spark, data)
    test = scored.filter(~F.col("in_training")).join(labels, "customer_id").select(
        F.col("label").alias("truth"), F.col("risk").alias("score"))
    auc = models._auc(test, "classifier").first()["auc"]
    assert auc >= 0.85
    assert scored.filter((F.col("risk") < 0) | (F.col("risk") > 1)).count() == 0
    imp = churn.feature_importance(spark, data).collect()
    assert len(imp) == 11
    assert sum(r["importance"] for r in imp) == pytest.approx(1.0, abs=1e-6)
    ordered = sorted(imp, key=lambda r: r["rank"])
    assert [r["rank"] for r in ordered] == list(range(1, 12))
    assert all(a["importance"] >= b["importance"] for a, b in zip(ordered, ordered[1:]))
