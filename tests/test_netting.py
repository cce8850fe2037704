"""Reversed sales against a pile of units, and segment moves against the snapshots.
All lines are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from clvspark.operators.clean import merge_overlapping
from clvspark.operators.netting import net_sales, settle
from clvspark.plans import cleaning, models, streaming_jobs
from clvspark.sources.sheets import LINE_SCHEMA

FIRST = dt.datetime(2011, 1, 1)


def piled(rows):
    """Every unit on a pile of its customer and product; returns lines left and unmatched units."""
    order = lambda v: (v is not None, v)
    dated = sorted((r for r in rows if r[4] is not None), key=lambda r: (r[4], r[0].startswith("C"), r[5], order(r[0]), r[3], order(r[2]), r[7]))
    piles, unmatched = defaultdict(list), 0
    for n, r in enumerate(dated):
        pile = piles[r[6], r[1]]
        if not r[0].startswith("C"):
            pile += [(n, r)] * r[3]
        for _ in range(-r[3]):
            if pile:
                pile.pop()
            else:
                unmatched += 1
    left = Counter(unit for pile in piles.values() for unit in pile)
    lines = Counter((*r[:3], units, *r[4:]) for (_, r), units in left.items())
    return lines + Counter(r for r in rows if r[4] is None and not r[0].startswith("C")), unmatched


def test_cancelled_units_come_off_the_latest_sales(spark):
    r = random.Random(6)
    rows = []
    for i in range(1500):
        cancels = r.random() < 0.35
        when = r.choice([None, *(FIRST + dt.timedelta(hours=h) for h in range(30))])
        rows.append(((f"C{i}" if cancels else str(i // 3)), r.choice("ABC"), r.choice([None, "x", "y"]), r.randrange(1, 5) * (-1 if cancels else 1), when,
                     Decimal(r.choice(["1.00", "2.50"])), r.randrange(8), r.choice(["Here", "There"])))
    rows += r.choices(rows, k=300)
    others = [("C1", "A", None, -3, FIRST, Decimal("1.00"), None, "Here"), ("9", "A", None, 3, FIRST, Decimal("0.00"), 1, "Here"),
              ("9", "A", None, -3, FIRST, Decimal("1.00"), 1, "Here"), ("c1", "Q", None, 2, FIRST, Decimal("1.00"), 1, "Here")]
    lines = spark.createDataFrame([*rows, *others], LINE_SCHEMA)
    counted = merge_overlapping(lines, lines.limit(0)).select(*lines.columns, "copies")
    sales, unmatched = net_sales(counted)
    want, missing = piled(rows)
    want[others[3]] += 1
    got = sales.collect()
    assert Counter(tuple(x)[:8] for x in got) == want and all(x.total_price == x.quantity * x.price for x in got)
    assert unmatched.groupBy().sum("unmatched").first()[0] == missing > 0


def test_a_long_history_is_settled_without_looking_ahead_from_every_line(spark):
    sales = [(str(i), "A", None, 2, FIRST + dt.timedelta(minutes=i), Decimal("1.00"), 1, "Here") for i in range(3000)]
    cancelled = [(f"C{i}", "A", None, -3, FIRST + dt.timedelta(minutes=i), Decimal("1.00"), 1, "Here") for i in range(2000, 3000)]
    settled = settle(spark.createDataFrame([*sales, *cancelled], LINE_SCHEMA).withColumn("copies", F.lit(1).cast("long")))
    # a frame that ends with the partition is worked out anew for every row
    assert "unboundedfollowing" not in settled._jdf.queryExecution().toString().lower()
    assert settled.agg(F.sum("left"), F.sum("unmatched")).first()[:] == (3000, 0)


def test_a_history_is_sorted_once_each_way(spark):
    rows = [("1", "A", None, 5, FIRST, Decimal("1.00"), 1, "Here"), (None, "A", None, 2, FIRST, Decimal("1.00"), 1, "Here"),
            ("2", "A", None, 4, None, Decimal("1.00"), 1, "Here"), ("C1", "A", None, -6, FIRST, Decimal("1.00"), 1, "Here"),
            ("C2", "A", None, -3, FIRST + dt.timedelta(1), Decimal("1.00"), 1, "Here")]
    settled = settle(spark.createDataFrame(rows, LINE_SCHEMA).withColumn("copies", F.lit(1).cast("long")))
    assert settled._jdf.queryExecution().executedPlan().toString().count("Sort [") == 2
    assert {(r.invoice, r.left, r.unmatched) for r in settled.collect()} == {("1", 0, 0), (None, 0, 0), ("2", 4, 0), ("C1", 0, 0), ("C2", 0, 2)}


def test_units_left_never_lack_more_than_was_cancelled(spark, odd_dir):
    merged = cleaning.merge_overlapping_sheets(spark, odd_dir)
    sold = cleaning.cl.clean(merged).groupBy().sum("quantity").first()[0]
    cancelled = merged.filter("invoice LIKE 'C%' AND quantity < 0 AND customer_id IS NOT NULL AND invoice_date IS NOT NULL").groupBy().sum("quantity").first()[0]
    left = cleaning.net_transactions(spark, odd_dir).groupBy().sum("quantity").first()[0]
    assert sold + (cancelled or 0) <= left <= sold


def test_segment_moves_follow_the_snapshots(spark, small_dir, tmp_path):
    name = lambda p: "gone" if p < 0.2 else "at_risk" if p < 0.5 else "active"
    at = {(r.customer_id, r.as_of): r.p_alive for r in models.health_snapshots(spark, small_dir).collect()}
    want = defaultdict(list)
    for (customer, as_of), p in at.items():
        before = at.get((customer, as_of.replace(day=1) - dt.timedelta(days=1)))
        want[as_of, "new" if before is None else name(before), name(p)].append(p)
    for _ in range(2):  # the second run resumes a finished stream
        got = streaming_jobs.segment_moves_streaming(spark, small_dir, work_dir=str(tmp_path / "moves")).collect()
        assert {(r.as_of, r.previous, r.segment): r.customers for r in got} == {k: len(v) for k, v in want.items()}
        assert all(abs(r.expected_active - sum(want[r.as_of, r.previous, r.segment])) < 1e-9 for r in got)
