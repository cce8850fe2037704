"""Late days, machine time zones, repeated calls, reordered ranks and small
or empty inputs."""

from __future__ import annotations

import datetime as dt
import os
import time

import numpy as np
import pandas as pd
import pytest

from clvspark.config import DEFAULT
from clvspark.functions.special import hyp2f1_numpy
from clvspark.operators import profile as pf
from clvspark.operators import rfm as rf
from clvspark.operators.features import customer_features
from clvspark.operators.ranking import ordered_index
from clvspark.plans import churn, cleaning, models, rfm_jobs, streaming_jobs
from clvspark.sources.params import BgNbdParams, GammaGammaParams, load_bgnbd_params, load_gamma_gamma_params, save_params
from clvspark.streaming.upsert import CustomerStateStore, feed_by_day
from tests.compare import rows
from tests.test_incremental import LINES, SCHEMA, _line


def test_late_lines_of_a_merged_day_count(spark, tmp_path):
    store = CustomerStateStore(spark, str(tmp_path / "state"))
    feed_by_day(store, spark.createDataFrame(LINES, SCHEMA))
    # made-up lines that are keyed late: for a merged day and for a new one before the last
    late = spark.createDataFrame([*LINES, _line("600001", 3, 12, 9), _line("600002", 5, 12, 9)], SCHEMA)
    assert feed_by_day(store, late) == 2
    got = rfm_jobs.rfm_from_state(store.customers(), DEFAULT.periods)
    want = rf.calibration_rfm(late, DEFAULT.periods).select(*rf.RFM_COLUMNS)
    assert rows(got.toPandas(), rf.RFM_COLUMNS, 6) == rows(want.toPandas(), rf.RFM_COLUMNS, 6)


def test_upsert_job_equals_batch(spark, small_dir):
    got = rfm_jobs.rfm_incremental_upsert(spark, small_dir)
    want = rfm_jobs.calibration_rfm(spark, small_dir).select(*rf.RFM_COLUMNS)
    assert rows(got.toPandas(), rf.RFM_COLUMNS, 6) == rows(want.toPandas(), rf.RFM_COLUMNS, 6)


@pytest.mark.parametrize("zone", ["Asia/Tokyo", "America/New_York"])
def test_dates_do_not_shift_with_the_machine(spark, small_dir, zone, monkeypatch):
    want = rows(rfm_jobs.rfm_daily(spark, small_dir).toPandas(), None, 6)
    monkeypatch.setenv("TZ", zone)
    time.tzset()
    try:
        assert rows(rfm_jobs.rfm_daily(spark, small_dir).toPandas(), None, 6) == want
    finally:
        monkeypatch.undo()
        time.tzset()


def test_calls_on_two_folders_keep_their_results(spark, small_dir, odd_dir):
    for job in (cleaning.clean_transactions, streaming_jobs.rfm_streaming):
        first, n = (df := job(spark, small_dir)), df.count()
        assert job(spark, odd_dir).count() > 0
        assert first.count() == n


def test_streams_read_folders_of_part_files(spark, small_dir, tmp_path):
    for name in ("lines_2009_2010", "lines_2010_2011"):
        spark.read.parquet(os.path.join(small_dir, f"{name}.parquet")).repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    got = streaming_jobs.monthly_revenue_streaming(spark, str(tmp_path)).toPandas()
    want = streaming_jobs.monthly_revenue_streaming(spark, small_dir).toPandas()
    assert rows(got, None, 2) == rows(want, None, 2)


def test_ranks_survive_coalesce_and_union(spark):
    ranked = ordered_index(spark.range(1000), ["id"], "rank", ("id",))
    for df in (ranked.coalesce(1), ranked.union(ranked).distinct()):
        got = df.orderBy("id").collect()
        assert [r["rank"] for r in got] == list(range(1, 1001))
        assert got[-1]["cum_id"] == 999 * 500


def test_describe_one_and_no_values(spark):
    one = pf.describe(spark.createDataFrame([(3,)], "v int"), "v", 2).first()
    assert (one["count"], one["mean"], one["std"], one["p50"]) == (1, 3.0, None, 3.0)
    none = pf.describe(spark.createDataFrame([], "v int"), "v", 2).collect()
    assert len(none) == 1 and none[0]["count"] == 0 and none[0]["std"] is None


def test_features_of_purchases_minutes_apart(spark):
    # made-up customer: two purchases on one day, value rising by 1 in 12 hours
    lines = spark.createDataFrame([_line("1", 0, 0, 1, 1, "1.00"), _line("2", 0, 12, 1, 2, "1.00"), _line("3", 0, 12, 1, 2, "1.00")], SCHEMA)
    got = customer_features(lines, DEFAULT.periods.calibration_end).collect()
    assert got and got[0]["spend_trend"] == pytest.approx(14.0)
    assert got[0]["gap_mean_days"] is None


def test_empty_scopes_have_a_row(spark):
    df = spark.createDataFrame([("clean", 1, "7", dt.datetime(2011, 1, 1))], "scope string, customer_id long, invoice string, invoice_date timestamp_ntz")
    got = {r["scope"]: r["rows"] for r in pf.sizes_by(df, "scope", ["clean", "window"]).collect()}
    assert got == {"clean": 1, "window": 0}


def test_quarters_change_only_recency_and_age(spark, small_dir):
    days = {r.customer_id: r for r in rfm_jobs.rfm_daily(spark, small_dir).collect()}
    quarters = rfm_jobs.rfm_quarterly(spark, small_dir).collect()
    assert len(quarters) == len(days)
    for q in quarters:
        d = days[q.customer_id]
        assert (q.frequency, q.monetary_value, q.first_purchase, q.total_invoices) == (d.frequency, d.monetary_value, d.first_purchase, d.total_invoices)
        assert (q.recency, q["T"]) == (pytest.approx(d.recency / 91, abs=0.0051), pytest.approx(d["T"] / 91, abs=0.0051))


def test_markets_add_up_to_the_scorecard(spark, small_dir):
    card = models.customer_scorecard(spark, small_dir).toPandas()
    markets = models.customer_scorecard_by_country(spark, small_dir).toPandas()
    assert markets["country"].is_unique and markets["customers"].sum() == len(card)
    for c in ("expected_purchases_52", "clv"):
        assert markets[c].sum() == pytest.approx(card[c].sum())


def test_hypergeometric_series_is_summed_to_the_end():
    # 2F1(a, b; b; z) = (1 - z)**-a, also where the series takes millions of terms
    z = np.array([0.0, 0.3, 0.99, 1 - 1e-5, 1 - 1e-6])
    assert np.allclose(hyp2f1_numpy(0.5, 2.0, 2.0, z), (1 - z) ** -0.5, rtol=1e-9)
    assert np.isnan(hyp2f1_numpy(0.5, 2.0, 2.0, np.array([1.0]))).all()


def test_saved_parameters_load_again(spark, tmp_path):
    p, g = BgNbdParams(0.3, 4.0, 0.8, 2.5), GammaGammaParams(6.0, 4.0, 15.0)
    assert load_bgnbd_params(spark, save_params(spark, p, str(tmp_path / "p"))) == p
    assert load_gamma_gamma_params(spark, save_params(spark, g, str(tmp_path / "g"))) == g


def test_describe_matches_pandas_on_shifted_values(spark):
    values = [1e9 + x for x in (0.25, 0.5, 0.5, 3.75, 9.0)]
    df = spark.createDataFrame([(v, None if i else 4.0) for i, v in enumerate(values)], "big double, one double")
    big, one = pf.describe_columns(df, ["big", "one"], 6, value_scale=2).orderBy("column_name").collect()
    want = pd.Series(values).describe()
    assert (big["count"], big["p25"], big["p50"], big["p75"]) == (5, want["25%"], want["50%"], want["75%"])
    assert big["std"] == pytest.approx(pd.Series(values).sub(1e9).std(), abs=1e-6)
    assert (one["count"], one["std"], one["p25"]) == (1, None, 4.0)


def test_churn_jobs_agree_on_every_customer(spark, small_dir):
    risk = churn.churn_risk(spark, small_dir).toPandas().set_index("customer_id")
    label = models.pseudo_label(spark, small_dir).toPandas()
    job = churn.churn_scoring_job(spark, small_dir).toPandas()
    assert sorted(risk.index) == sorted(label["customer_id"]) == sorted(job["customer_id"])
    assert risk["risk"].between(0, 1).all() and job["p_alive"].between(0, 1).all()
