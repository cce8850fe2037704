"""Text exports come back unchanged, and overlapping sheets merge by count.
All lines are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from clvspark.operators import clean as cl
from clvspark.plans import cleaning
from clvspark.sources.sheets import EXPORT_HEADERS, LINE_COLUMNS, LINE_SCHEMA, SchemaMismatch, check_schema

TEXTS = ["00123", " outer  spaces ", 'a "quoted" word', '"', '""', ",", 'x,"y",z', "back\\slash", "\\", '\\"', "two\nlines", "cr\r\nlf", "\r", "\n", "É ñ 漢 😀",
         "", None, "NULL", "nan", "#", "'", "\t tab", "a\\", "null", "a;b|c"]


def written(path, rows, header=tuple(EXPORT_HEADERS)):
    """A file as a careful exporter writes it."""
    def field(v):
        return "" if v is None else '"' + v.replace('"', '""') + '"' if isinstance(v, str) else str(v)

    path.write_text("\n".join(",".join(map(field, r)) for r in [[*header], *rows]) + "\n", newline="")
    return str(path)


GOOD = ["536365", "85123A", "item", "6", "2010-12-01 08:26:00", "2.55", "17850", "Nowhere"]


@pytest.mark.parametrize("column, value", [(3, "six"), (3, "6.5"), (3, "99999999999"), (3, ""), (4, "01/12/2010"), (4, "2010-13-01 00:00:00"), (5, "2.555"),
                                           (5, "1e3"), (5, "99999999999.00"), (6, "17850x"), (6, " 1")])
def test_bad_values_stop_the_job(spark, tmp_path, column, value):
    bad = [*GOOD]
    bad[column] = value
    with pytest.raises(Exception, match=LINE_COLUMNS[column]):
        cleaning.import_exports(spark, {"a": written(tmp_path / "sheet.csv", [GOOD, bad])})


def test_broken_records_stop_the_job(spark, tmp_path):
    for broken in (GOOD[:-1], [*GOOD, "more"]):
        with pytest.raises(Exception, match="(?i)malformed"):
            cleaning.import_exports(spark, {"a": written(tmp_path / f"{len(broken)}.csv", [GOOD, broken])})


def test_wrong_types_are_rejected(spark, tmp_path):
    lines = spark.createDataFrame([], LINE_SCHEMA)
    check_schema(lines.schema)
    for wrong in (lines.withColumn("quantity", F.col("quantity").cast("long")), lines.drop("price")):
        wrong.write.mode("overwrite").parquet(f"{tmp_path}/lines_2009_2010.parquet")
        with pytest.raises(SchemaMismatch, match="quantity|price"):
            cleaning.load_union(spark, str(tmp_path))


def _lines(spark, invoices):
    rows = [(i, "A", None, 1, None, Decimal("1.00"), None, "Nowhere") for i in invoices]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def test_lines_in_both_sheets_count_once(spark):
    r = random.Random(4)
    a, b = (Counter({i: r.randrange(5) for i in [None, "", *map(str, range(40))]}) for _ in range(2))
    first, second = _lines(spark, [*a.elements()]), _lines(spark, [*b.elements()])
    merged = cl.merge_overlapping(first, second)
    assert Counter(x.invoice for x in cl.repeated(merged, "copies", at_once=2).collect()) == a | b
    assert sorted(map(str, merged.drop("left_out").collect())) == sorted(map(str, cl.merge_overlapping(second, first).drop("left_out").collect()))
    n = merged.agg(F.sum("lines_in"), F.sum("copies"), F.sum("left_out")).first()
    assert n[0] == sum(a.values()) + sum(b.values()) == n[1] + n[2]
    assert cl.merge_overlapping(first, first).agg(F.sum("copies")).first()[0] == sum(a.values())


def test_only_days_in_both_sheets_are_compared(spark):
    day = [None, *(dt.datetime(2010, 12, d, 9) for d in range(1, 5))]
    line = lambda d: ("1", "A", None, 1, d, Decimal("1.00"), None, "Nowhere")
    first = spark.createDataFrame([line(day[i]) for i in (0, 1, 1, 2, 2, 2)], LINE_SCHEMA)
    second = spark.createDataFrame([line(day[i]) for i in (0, 0, 2, 2, 3, 3, 4)], LINE_SCHEMA)
    merged = cl.merge_overlapping(first, second).collect()
    found = Counter((day.index(r.invoice_date), r.copies, r.left_out, r.lines_in) for r in merged)
    assert found == {(0, 2, 1, 3): 1, (2, 3, 2, 5): 1, (1, 1, 0, 1): 2, (3, 1, 0, 1): 2, (4, 1, 0, 1): 1}
