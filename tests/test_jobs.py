"""Whole jobs that no closed statement describes, against their parts."""

from __future__ import annotations

import numpy as np
import pytest

from clvspark.operators.clean import RULE_NAMES
from clvspark.plans import churn, cleaning, eda, models, rfm_jobs


def test_export_by_month_returns_the_clean_lines(spark, odd_dir, tmp_path):
    clean = cleaning.clean_transactions(spark, odd_dir)
    for _ in range(2):  # a second run replaces the first
        got = cleaning.export_clean_by_month(spark, odd_dir, str(tmp_path / "months"))
        assert got.drop("year_month").exceptAll(clean).isEmpty() and got.count() == clean.count()
    assert got.filter("year_month IS DISTINCT FROM date_format(invoice_date, 'yyyy-MM')").isEmpty()
    undated = clean.filter("invoice_date IS NULL").count()
    assert got.filter("year_month IS NULL").count() == undated


def test_report_is_made_of_the_single_jobs(spark, small_dir):
    report = {(r.section, r.item): r.value for r in eda.eda_report(spark, small_dir).collect()}
    quality = cleaning.quality_counts(spark, small_dir).first().asDict()
    assert {k[1]: v for k, v in report.items() if k[0] == "quality"} == pytest.approx(quality)
    gaps = eda.describe_gaps(spark, small_dir).first().asDict()
    assert {k[1]: v for k, v in report.items() if k[0] == "gap_days"} == pytest.approx(gaps)
    revenue = {f"{r.month}:revenue": float(r.revenue) for r in eda.monthly_revenue(spark, small_dir).collect()}
    assert {k[1]: v for k, v in report.items() if k[0] == "monthly" and k[1].endswith(":revenue")} == pytest.approx(revenue)
    hist = [r["count"] for r in eda.hist_gaps(spark, small_dir).orderBy("bin").collect()]
    assert sorted(v for k, v in report.items() if k[0] == "hist_gaps") == sorted(hist)
    assert len(RULE_NAMES) == 4 and sum(hist) == gaps["count"] == eda.gaps_line_level(spark, small_dir).count()


def test_approximate_quartiles_are_near_the_exact_ones(spark, small_dir):
    rfm = rfm_jobs.calibration_rfm(spark, small_dir).toPandas()
    got = eda.describe_rfm_approx(spark, small_dir).collect()
    assert [r.column_name for r in got] == ["frequency", "recency", "T", "monetary_value"]
    for r in got:
        values = np.sort(rfm[r.column_name].to_numpy(float))
        assert (r["count"], r["min"], r["max"]) == (len(values), values[0], values[-1]) and r["mean"] == pytest.approx(values.mean())
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            low, high = np.searchsorted(values, r[name], "left"), np.searchsorted(values, r[name], "right")
            assert low - 2 <= q * len(values) <= high + 2


def test_lifetime_values_follow_from_the_fits(spark, small_dir):
    job = {r.customer_id: r for r in churn.clv_job(spark, small_dir).collect()}
    saved = models.saved_model_scores(spark, small_dir).collect()
    assert job.keys() == {r.customer_id for r in saved}
    for r in saved:  # the same fits, made apart
        assert job[r.customer_id].clv == pytest.approx(r.clv, rel=1e-3)
        assert job[r.customer_id].p_alive == pytest.approx(r.p_alive, abs=1e-3)
