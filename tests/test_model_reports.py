"""Reports built on the model scores, recomputed by brute force in plain
Python from the collected small inputs."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from clvspark.plans import churn, models, rfm_jobs
from clvspark.sources.params import read_bgnbd_params, read_gamma_gamma_params
from tests.test_models import expected_direct

HOLDOUT_WEEKS = 40 / 7


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def report_dir(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def base(spark, report_dir):
    fit = {r["customer_id"]: r for r in rfm_jobs.rfm_fit_input(spark, report_dir).collect()}
    rfm = {r["customer_id"]: r for r in rfm_jobs.calibration_rfm(spark, report_dir).collect()}
    p = read_bgnbd_params(spark, report_dir)
    predicted = {c: expected_direct(f["x"], f["t"], f["T"], HOLDOUT_WEEKS, p) for c, f in fit.items()}
    actual = {c: rfm[c]["actual_purchases_holdout"] for c in fit}
    return fit, rfm, p, predicted, actual


def test_holdout_validation(spark, report_dir, base):
    fit, _, _, predicted, actual = base
    row = models.holdout_validation(spark, report_dir).first()
    err = [predicted[c] - actual[c] for c in fit]
    assert row["customers"] == len(fit)
    assert row["total_actual"] == sum(actual.values())
    assert row["total_predicted"] == pytest.approx(sum(predicted.values()), rel=1e-9)
    assert row["mae"] == pytest.approx(sum(abs(e) for e in err) / len(err), rel=1e-9)
    assert row["rmse"] == pytest.approx(math.sqrt(sum(e * e for e in err) / len(err)), rel=1e-9)
    assert row["zero_actual_share"] == pytest.approx(sum(1 for c in fit if actual[c] == 0) / len(fit))


def test_validation_by_frequency(spark, report_dir, base):
    fit, _, _, predicted, actual = base
    groups = defaultdict(list)
    for c, f in fit.items():
        groups["7+" if f["x"] >= 7 else str(f["x"])].append(c)
    got = {r["bucket"]: r for r in models.validation_by_frequency(spark, report_dir).collect()}
    assert set(got) == set(groups)
    for bucket, ids in groups.items():
        r = got[bucket]
        assert r["customers"] == len(ids)
        assert r["mean_actual"] == pytest.approx(np.mean([actual[c] for c in ids]))
        assert r["mean_predicted"] == pytest.approx(np.mean([predicted[c] for c in ids]), rel=1e-9)


def test_validation_trimmed(spark, report_dir, base):
    fit, _, _, predicted, actual = base
    cut = float(np.percentile([f["x"] for f in fit.values()], 99))
    got = {r["subset"]: r for r in models.validation_trimmed(spark, report_dir).collect()}
    for subset, ids in (("all", list(fit)), ("trimmed", [c for c, f in fit.items() if f["x"] <= cut])):
        r = got[subset]
        assert r["cut"] == pytest.approx(cut)
        assert r["customers"] == len(ids)
        assert r["total_actual"] == sum(actual[c] for c in ids)
        assert r["total_predicted"] == pytest.approx(sum(predicted[c] for c in ids), rel=1e-9)
        assert r["mae"] == pytest.approx(np.mean([abs(predicted[c] - actual[c]) for c in ids]), rel=1e-9)


def test_segments(spark, report_dir, base):
    fit, _, p, _, _ = base
    g = read_gamma_gamma_params(spark, report_dir)
    clv = {}
    for c, f in fit.items():
        spend = g.p * (g.v + f["x"] * f["m"]) / (g.p * f["x"] + g.q - 1) if f["x"] >= 1 else g.p * g.v / (g.q - 1)
        clv[c] = expected_direct(f["x"], f["t"], f["T"], 52.0, p) * spend
    p75 = float(np.percentile(list(clv.values()), 75))
    for r in models.segments(spark, report_dir).collect():
        c = r["customer_id"]
        assert r["clv"] == pytest.approx(clv[c], rel=1e-8, abs=1e-12)
        want = "gone" if r["p_alive"] < 0.2 else "at_risk" if r["p_alive"] < 0.5 else "active"
        assert r["segment"] == want
        assert r["high_value"] == (clv[c] >= p75 * (1 - 1e-12))


def test_demand_forecast(spark, report_dir, base):
    fit, _, p, _, _ = base
    lines = rfm_jobs.observation_window(spark, report_dir).filter("invoice_date < TIMESTAMP'2011-11-01'").collect()
    counts = defaultdict(Counter)
    for ln in lines:
        counts[ln["customer_id"]][ln["country"]] += 1
    home = {c: min(cnt.items(), key=lambda kv: (-kv[1], kv[0].encode()))[0] for c, cnt in counts.items()}
    want = defaultdict(lambda: [0, 0.0])
    for c, f in fit.items():
        for h in (4, 13, 26, 52):
            e = expected_direct(f["x"], f["t"], f["T"], float(h), p)
            for key in ((home[c], h), ("ALL", h)):
                want[key][0] += 1
                want[key][1] += e
    got = {(r["country"], r["horizon_weeks"]): r for r in models.demand_forecast(spark, report_dir).collect()}
    assert set(got) == set(want)
    for key, (n, total) in want.items():
        assert got[key]["customers"] == n
        assert got[key]["expected_total"] == pytest.approx(total, rel=1e-8)


def test_risk_deciles(spark, report_dir, base):
    fit, _, _, _, actual = base
    parts = defaultdict(list)
    for r in churn.risk_deciles(spark, report_dir).collect():
        parts[r["approach"]].append(r)
    p_alive = {r["customer_id"]: r["p_alive"] for r in models.p_alive(spark, report_dir).collect()}
    by_risk = sorted(fit, key=lambda c: (-(1 - p_alive[c]), c))
    silent = Counter(i * 10 // len(fit) + 1 for i, c in enumerate(by_risk) if actual[c] == 0)
    assert {r["decile"]: r["silent"] for r in parts["p_alive"] if r["silent"]} == silent
    for own in parts.values():
        assert sum(r["customers"] for r in own) == len(fit) and max(r["customers"] for r in own) - min(r["customers"] for r in own) <= 1
        assert sum(r["silent"] for r in own) == sum(silent.values())
