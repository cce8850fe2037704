"""Steps whose cost must stay in step with the tables.  All lines are made up for the tests."""

from __future__ import annotations

import datetime as dt
import threading
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from clvspark.config import DEFAULT
from clvspark.operators import rfm as rf
from clvspark.operators.features import customer_features
from clvspark.plans import churn, cleaning, eda, models, rfm_jobs, streaming_jobs
from clvspark.session import OUTPUT_CONF
from clvspark.sources.params import BgNbdParams
from clvspark.sources.sheets import LINE_SCHEMA
from clvspark.sources.tables import OPEN_FILES_CONF

FIRST = dt.datetime(2011, 3, 1, 10)


def _line(invoice, code, customer=1, day=0):
    return (invoice, code, None, 1, FIRST + dt.timedelta(days=day), Decimal("2.00"), customer, "Nowhere")


@pytest.fixture()
def output(spark, tmp_path):
    """Folder of all tables that a job writes."""
    spark.conf.set(OUTPUT_CONF, str(tmp_path / "output"))
    yield tmp_path / "output"
    spark.conf.unset(OUTPUT_CONF)


def _sheets(spark, folder, rows):
    lines = spark.createDataFrame(rows, LINE_SCHEMA)
    lines.write.parquet(f"{folder}/lines_2009_2010.parquet")
    lines.limit(0).write.parquet(f"{folder}/lines_2010_2011.parquet")
    return str(folder)


def test_features_write_a_row_per_invoice_not_per_product(spark, output):
    rows = [*(_line("1", str(i)) for i in range(50)), *(_line("2", str(i), day=9) for i in range(40, 60)), _line(None, "only here"), _line("3", None, day=12)]
    lines = spark.createDataFrame(rows, LINE_SCHEMA).withColumn("total_price", F.col("price").cast("decimal(18,2)"))
    got = customer_features(lines, DEFAULT.periods.calibration_end).first()
    assert (got.n_products, got.products_per_invoice, got.units_per_invoice) == (61, pytest.approx(70 / 3), pytest.approx(72 / 3))
    written = [spark.read.parquet(str(table)).count() for table in output.glob("run-*/*")]
    assert written == [4]


@pytest.mark.parametrize("job", [
    churn.score_current_base,
    churn.churn_reasons,
    churn.risk_deciles,
    churn.approach_deciles,
    churn.churn_scoring_job,
    churn.feature_set_comparison,
    churn.churn_risk,
    churn.feature_importance,
])
def test_churn_jobs_write_no_row_per_product(spark, small_dir, output, monkeypatch, job):
    monkeypatch.setattr(churn.clf, "train", partial(churn.clf.train, max_iter=1))  # the tables are the same, and sooner there
    sales = rfm_jobs.observation_window(spark, small_dir).select("customer_id", "invoice", "invoice_date").distinct().count()
    job(spark, small_dir)
    written = [spark.read.parquet(str(table)).count() for table in output.glob("run-*/*")]
    assert written and max(written) <= sales


@pytest.mark.parametrize("job", [cleaning.export_clean_by_month, rfm_jobs.calibration_rfm])
def test_partitioned_tables_are_written_without_a_sort(spark, small_dir, monkeypatch, job):
    before, partitioned, seen = spark.conf.get(OPEN_FILES_CONF), DataFrameWriter.partitionBy, []

    def watched(writer, *columns):
        seen.append(int(spark.conf.get(OPEN_FILES_CONF)))
        return partitioned(writer, *columns)

    monkeypatch.setattr(DataFrameWriter, "partitionBy", watched)
    job(spark, small_dir)
    assert len(seen) == 1 and seen[0] >= 26  # the months of two sheets, and lines without a date
    assert spark.conf.get(OPEN_FILES_CONF) == before


def test_lines_of_a_large_account_are_split_over_tasks(spark, tmp_path):
    rows = [_line(str(i % 50), f"{i * 7919 % 100_003:06d}") for i in range(40_000)]
    rows += [_line(f"{c}-{i}", "A", customer=c) for c in range(2, 400) for i in range(2)] + [_line("once", "A", customer=999)]
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20000", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20000"}
    folder = _sheets(spark, tmp_path, rows)
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        got = eda.repeat_customer_rows(spark, folder).withColumn("task", F.spark_partition_id())
        got = got.collect()
    finally:
        for k in settings:
            spark.conf.unset(k)
    assert len(got) == len(rows) - 1
    assert len({r.task for r in got if r.customer_id == 1}) > 1


@pytest.mark.parametrize("job", [models.health_snapshots, streaming_jobs.segment_moves_streaming])
def test_month_ends_read_lines_and_stream_state_once(spark, small_dir, job):
    # what is returned comes from the invoices' months alone, which were written in one pass
    tables = {file.split("/")[-2].rsplit("-", 1)[0] for file in job(spark, small_dir).inputFiles()}
    assert tables == {"invoice_months"}


def test_month_ends_of_an_invoice_keyed_in_two_months(spark):
    rows = [_line("1", "A"), _line("1", "B", day=70), _line("2", "A", day=70), _line("3", "A", day=150)]
    months = rf.invoice_months(spark.createDataFrame(rows, LINE_SCHEMA))
    got = models.month_end_snapshots(months, DEFAULT.periods, BgNbdParams(1.0, 10.0, 1.0, 3.0)).orderBy("as_of").collect()
    assert [(r.as_of.month, r.x, r.t) for r in got] == [
        (3, 0, 0.0), (4, 0, 0.0), (5, 1, 10.0), (6, 1, 10.0), (7, 2, 21.43), (8, 2, 21.43), (9, 2, 21.43), (10, 2, 21.43)]


def test_feature_sets_are_trained_side_by_side(spark, small_dir, monkeypatch):
    together, train = threading.Barrier(6), churn.clf.train

    def waiting(*args, **settings):
        together.wait(timeout=100)  # raises an error unless all six trainings get here
        return train(*args, max_iter=1, **settings)

    monkeypatch.setattr(churn.clf, "train", waiting)
    assert {r.feature_set for r in churn.feature_set_comparison(spark, small_dir).select("feature_set").distinct().collect()} == set(churn.FEATURE_SETS)
