"""Global order statistics without a single-task sort.

``ordered_index`` gives every row its 1-based position in a total order:
rows are written in ranges of the order key, each row with the number of its
range; one small job counts the rows of every range (one number per range
reaches the driver), and a row's position is its place in its range plus the
rows of the ranges before it.  A plain ``Window.orderBy`` would move every row into one task.

On top of it: exact quantiles by linear interpolation between order
statistics (only the two bracketing rows are fetched), and prefix sums.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clvspark.sources.tables import stored


def _partitions(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "8")))


def ordered_index(df: DataFrame, order_cols: list[str], index_col: str = "rank",
                  prefix_cols: tuple[str, ...] = ()) -> DataFrame:
    """``df`` with ``index_col`` = 1-based position in the order of
    ``order_cols`` (which must be a total order, e.g. end with a unique key),
    and inclusive prefix sums ``cum_<c>`` for each of ``prefix_cols``."""
    ranged = df.repartitionByRange(_partitions(df), *order_cols).withColumn("_pid", F.spark_partition_id())
    ranged = stored(ranged, "ranged")
    sums = [F.sum(F.col(c).cast("double")).alias(c) for c in prefix_cols]
    totals = ranged.groupBy("_pid").agg(F.count(F.lit(1)), *sums).orderBy("_pid").collect()  # one row per range
    offsets, before = [], [0] + [0.0] * len(prefix_cols)
    for pid, *own in totals:
        offsets.append((pid, *before))
        before = [x + (y or 0) for x, y in zip(before, own)]
    names = [f"_before_{i}" for i in range(len(prefix_cols))]
    schema = ", ".join(["_pid int", "_rows_before long", *(f"{n} double" for n in names)])
    offsets = df.sparkSession.createDataFrame(offsets, schema)
    w = Window.partitionBy("_pid").orderBy(*order_cols)
    so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ranged.join(F.broadcast(offsets), "_pid").select(
        *df.columns,
        (F.col("_rows_before") + F.row_number().over(w)).alias(index_col),
        *((F.col(n) + F.sum(F.coalesce(F.col(c).cast("double"), F.lit(0.0))).over(so_far)).alias(f"cum_{c}")
          for n, c in zip(names, prefix_cols)))


def exact_quantiles(df: DataFrame, column: str, qs: list[float], tie_key: str | None = None) -> dict[float, float | None]:
    """Quantiles of ``column`` by linear interpolation between order
    statistics (position q*(n-1) from 0).  Returns driver-side floats."""
    vals = df.filter(F.col(column).isNotNull())
    order = [column] + ([tie_key] if tie_key else [])
    if not tie_key:
        vals = vals.withColumn("_uid", F.monotonically_increasing_id())
        order = [column, "_uid"]
    vals = vals.select(*order)
    n = vals.count()
    if n == 0:
        return {q: None for q in qs}
    wanted = {}
    for q in qs:
        pos = q * (n - 1)
        lo = math.floor(pos)
        wanted[q] = (lo + 1, min(lo + 2, n), pos - lo)
    ranks = sorted({r for lo, hi, _ in wanted.values() for r in (lo, hi)})
    idx = ordered_index(vals, order, "_rank")
    got = {r["_rank"]: float(r[column]) for r in idx.filter(F.col("_rank").isin(ranks)).select("_rank", column).collect()}
    out = {}
    for q, (lo, hi, frac) in wanted.items():
        out[q] = got[lo] + frac * (got[hi] - got[lo])
    return out
