"""Day-by-day upsert of customer state and the streaming jobs: equal to the
batch RFM, idempotent on replay and resumable after a stop."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from clvspark.config import DEFAULT
from clvspark.operators import rfm as rf
from clvspark.plans import rfm_jobs, streaming_jobs
from clvspark.sources.sheets import SHEET_TABLES, read_sheet, table_path
from clvspark.sources.tables import write_table
from clvspark.streaming import sheets_stream as ss
from clvspark.streaming.upsert import CustomerStateStore, feed_by_day
from tests.compare import rows

SCHEMA = ("invoice string, stock_code string, description string, quantity int, invoice_date timestamp_ntz, "
          "price decimal(10,2), customer_id bigint, country string, total_price decimal(18,2)")


def _line(inv, day, hour, cust, qty=1, price="2.50", code="A1"):
    when = dt.datetime(2011, 1, 1) + dt.timedelta(days=day, hours=hour)
    p = Decimal(price)
    return (inv, code, "made-up item", qty, when, p, cust, "Nowhere", p * qty)


# Made-up lines for the test, with the awkward cases: an invoice keyed on both
# sides of midnight, a repeated identical line, a one-invoice customer, two
# invoices at the same timestamp, and a customer first seen on the last day.
LINES = [
    _line("500001", 0, 10, 1), _line("500001", 0, 10, 1),
    _line("500002", 0, 23.9, 2), _line("500002", 1, 0.1, 2, code="B2"),
    _line("500003", 3, 9, 1, qty=4), _line("500004", 3, 9, 1, price="1.00"),
    _line("500005", 10, 12, 3),
    _line("500006", 20, 8, 2, qty=2), _line("500007", 40, 15, 1),
    _line("500008", 300, 11, 4),
]


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame(LINES, SCHEMA)


def _rfm_rows(df):
    return rows(df.toPandas(), rf.RFM_COLUMNS, 6)


def test_upsert_equals_batch(spark, lines, tmp_path):
    periods = DEFAULT.periods
    store = CustomerStateStore(spark, str(tmp_path / "state"))
    assert feed_by_day(store, lines) == 7
    got = rfm_jobs.rfm_from_state(store.customers(), periods)
    want = rf.calibration_rfm(lines, periods).select(*rf.RFM_COLUMNS)
    assert _rfm_rows(got) == _rfm_rows(want)


def test_upsert_replay_and_resume(spark, lines, tmp_path):
    periods = DEFAULT.periods
    root = str(tmp_path / "state")
    first = CustomerStateStore(spark, root)
    assert feed_by_day(first, lines, stop_after=3) == 3
    # Replaying a committed day changes nothing.
    day0 = lines.filter("to_date(invoice_date) = DATE'2011-01-01'")
    assert first.merge_day(dt.date(2011, 1, 1), day0) is False
    # A new store over the same folder resumes after the last committed day.
    resumed = CustomerStateStore(spark, root)
    assert feed_by_day(resumed, lines) == 4
    assert feed_by_day(CustomerStateStore(spark, root), lines) == 0
    got = rfm_jobs.rfm_from_state(resumed.customers(), periods)
    want = rf.calibration_rfm(lines, periods).select(*rf.RFM_COLUMNS)
    assert _rfm_rows(got) == _rfm_rows(want)


def test_late_lines_add_to_their_day(spark, lines, tmp_path):
    store = CustomerStateStore(spark, str(tmp_path / "state"))
    # made-up late lines: more of a known invoice, a new invoice, and a known line once more
    late = spark.createDataFrame([_line("500001", 0, 10, 1, qty=7), _line("500009", 0, 12, 5)], SCHEMA)
    assert [store.merge(x) for x in (lines, late, late, lines)] == [7, 1, 0, 0]
    again = spark.createDataFrame([_line("500001", 0, 10, 1), _line("500001", 0, 10, 1)], SCHEMA)
    assert [store.merge(again, name="second delivery") for _ in range(2)] == [1, 0]
    got = rfm_jobs.rfm_from_state(store.customers(), DEFAULT.periods)
    want = rf.calibration_rfm(lines.union(late).union(again), DEFAULT.periods).select(*rf.RFM_COLUMNS)
    assert _rfm_rows(got) == _rfm_rows(want)


def test_a_merge_touches_only_its_buckets(spark, lines, tmp_path):
    store = CustomerStateStore(spark, str(tmp_path / "state"), buckets=64)
    store.merge(lines)
    before = dict(store.manifest["folders"])
    store.merge(spark.createDataFrame([_line("500010", 5, 10, 3)], SCHEMA))
    changed = [b for b, folder in store.manifest["folders"].items() if before.get(b) != folder]
    assert len(before) == 4 and len(changed) == 1
    assert CustomerStateStore(spark, store.root, buckets=3).manifest == store.manifest


def test_an_uncommitted_merge_does_not_count(spark, lines, tmp_path, monkeypatch):
    root = str(tmp_path / "state")
    store = CustomerStateStore(spark, root)
    store.merge(lines, stop_after=2)

    def stopped(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(CustomerStateStore, "_commit", stopped)
    with pytest.raises(KeyboardInterrupt):
        store.merge(lines)
    monkeypatch.undo()
    resumed = CustomerStateStore(spark, root)
    assert resumed.merge(lines) == 5
    with pytest.raises(OSError, match="another run"):  # a writer that hasn't seen that merge
        store.merge(lines)
    want = rf.calibration_rfm(lines, DEFAULT.periods).select(*rf.RFM_COLUMNS)
    assert _rfm_rows(rfm_jobs.rfm_from_state(resumed.customers(), DEFAULT.periods)) == _rfm_rows(want)


def test_streaming_restart_does_not_double_count(spark, small_dir, tmp_path):
    work = str(tmp_path / "stream")
    once = _rfm_rows(streaming_jobs.rfm_streaming(spark, small_dir, work_dir=work))
    again = _rfm_rows(streaming_jobs.rfm_streaming(spark, small_dir, work_dir=work))
    assert once == again
    batch = rfm_jobs.calibration_rfm(spark, small_dir).select(*rf.RFM_COLUMNS)
    assert once == _rfm_rows(batch)


def test_monthly_streaming_restart(spark, small_dir, tmp_path):
    work = str(tmp_path / "months")
    once = streaming_jobs.monthly_revenue_streaming(spark, small_dir, work_dir=work).orderBy("month").collect()
    again = streaming_jobs.monthly_revenue_streaming(spark, small_dir, work_dir=work).orderBy("month").collect()
    assert once == again


def _in_files(spark, data, path, files):
    for table in SHEET_TABLES.values():
        read_sheet(spark, table_path(data, table)).repartition(files).write.parquet(table_path(str(path), table))
    return str(path)


def _batches(work):
    return len([f for f in (work / "checkpoint/commits").iterdir() if f.name.isdigit()])


def test_monthly_stream_takes_small_files_together(spark, small_dir, tmp_path):
    want = sorted(streaming_jobs.monthly_revenue_streaming(spark, small_dir).collect())
    folder, work = _in_files(spark, small_dir, tmp_path, 3), tmp_path / "together"
    assert sorted(streaming_jobs.monthly_revenue_streaming(spark, folder, work_dir=str(work)).collect()) == want
    assert _batches(work) == 1
    # one file at a time, the batches add up to the same
    work = tmp_path / "single"
    updates = ss.month_updates(ss.read_sheets_stream(spark, folder, bytes_per_trigger=1))
    ss.run_keyed_aggregate(updates, str(work / "state"), str(work / "checkpoint"), "single_files")
    assert sorted(ss.monthly_from_state(spark, ss.latest_rows(spark, str(work / "state"), ["month", "invoice"])).collect()) == want
    assert _batches(work) == 3


def test_rfm_stream_takes_small_files_together(spark, small_dir, tmp_path):
    got = _rfm_rows(streaming_jobs.rfm_streaming(spark, _in_files(spark, small_dir, tmp_path, 3), work_dir=str(tmp_path / "stream")))
    assert got == _rfm_rows(rfm_jobs.calibration_rfm(spark, small_dir).select(*rf.RFM_COLUMNS))
    assert _batches(tmp_path / "stream") == 1


def test_segment_stream_takes_small_files_together(spark, small_dir, tmp_path):
    spark.read.parquet(table_path(small_dir, "bgnbd_params")).write.parquet(table_path(str(tmp_path), "bgnbd_params"))
    folder = _in_files(spark, small_dir, tmp_path, 3)
    got, want = (streaming_jobs.segment_moves_streaming(spark, d, work_dir=str(tmp_path / w)) for d, w in ((folder, "many"), (small_dir, "one")))
    assert {x[:4] for x in got.collect()} == {x[:4] for x in want.collect()}
    assert _batches(tmp_path / "many") == 1


def test_segment_stream_keeps_its_months_once(spark, small_dir, tmp_path):
    streaming_jobs.segment_moves_streaming(spark, small_dir, work_dir=str(tmp_path))
    assert {f.name for f in tmp_path.iterdir()} == {"invoice_months-0", "checkpoint"}
    assert not list(tmp_path.rglob("state"))  # no second copy of every key


def test_a_stopped_months_stream_neither_loses_nor_repeats_lines(spark, small_dir, tmp_path, monkeypatch):
    folder = _in_files(spark, small_dir, tmp_path, 3)

    def run(work):
        lines = ss.activity_lines(ss.read_sheets_stream(spark, folder, bytes_per_trigger=1), DEFAULT.periods)
        return ss.run_mergeable_aggregate(lines, lambda batch: batch, f"{tmp_path}/{work}/lines", f"{tmp_path}/{work}/checkpoint", work)

    def stopped(batch, path):
        write_table(batch, path)
        if path.endswith("-1"):
            raise ValueError("stopped before the batch was committed")

    monkeypatch.setattr(ss, "write_table", stopped)
    with pytest.raises(StreamingQueryException):
        run("twice")
    monkeypatch.undo()
    columns = ["customer_id", "invoice", "invoice_date"]
    want = rf.calibration(rfm_jobs.observation_window(spark, small_dir), DEFAULT.periods).select(columns)
    assert sorted(run("twice").select(columns).collect(), key=str) == sorted(want.collect(), key=str)
    assert _batches(tmp_path / "twice") == 3
