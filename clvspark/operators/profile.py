"""Exploratory profiles: purchase counts, monthly series, country ranking,
inter-purchase gaps, summary statistics and histograms.

Scale notes
* Quantiles are exact (linear interpolation between order statistics), read
  off running counts over range-partitioned (value, count) rows, so that no
  task holds all values.  ``approx_quantiles`` gives a stated rank error in
  one pass instead.
* Gaps are computed on distinct (customer, timestamp) rows, not on lines:
  lines sharing a timestamp only add zero gaps, which are generated by
  count.  A customer's window partition therefore holds at most one row per
  distinct purchase minute, however many lines it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clvspark.functions.numeric import elapsed_days, ratio_half_even, round_half_even
from clvspark.operators.clean import repeated
from clvspark.operators.ranking import ordered_index

QUARTILES = (0.25, 0.5, 0.75)


def customer_frequency(clean: DataFrame) -> DataFrame:
    """Distinct non-NULL invoices per customer (0 when all are NULL)."""
    return clean.groupBy("customer_id").agg(
        F.count_distinct("invoice").cast("bigint").alias("num_invoices")
    )


def repeat_customer_ids(freq: DataFrame, min_invoices: int = 2) -> DataFrame:
    return freq.filter(F.col("num_invoices") >= min_invoices).select("customer_id")


def buyer_shares(freq: DataFrame, count_col: str, one_value: int, digits: int | None) -> DataFrame:
    """Two rows, 'one_time' (count == one_value) and 'repeat' (count > one_value).

    With ``digits`` the share is a percentage rounded half-to-even, else a
    fraction.
    """
    g = freq.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(count_col) == one_value).alias("one_time"),
        F.count_if(F.col(count_col) > one_value).alias("repeat"),
    )
    rows = g.select(
        F.explode(
            F.array(
                F.struct(F.lit("one_time").alias("buyer_type"), F.col("one_time").alias("customers"), F.col("n").alias("n")),
                F.struct(F.lit("repeat").alias("buyer_type"), F.col("repeat").alias("customers"), F.col("n").alias("n")),
            )
        ).alias("r")
    ).select("r.*")
    if digits is None:
        share = (F.col("customers") / F.nullif(F.col("n"), F.lit(0))).alias("share")
    else:
        share = ratio_half_even(F.col("customers") * 100, F.col("n"), digits).alias("pct")
    return rows.select("buyer_type", F.col("customers").cast("bigint").alias("customers"), share)


def month_end(ts_col: Column) -> Column:
    return F.last_day(F.to_date(ts_col))


def month_calendar(dated: DataFrame, date_col: str = "invoice_date") -> DataFrame:
    """Every month end from the first to the last month of ``date_col``."""
    bounds = dated.agg(
        F.trunc(F.min(date_col), "month").alias("lo"),
        F.trunc(F.max(date_col), "month").alias("hi"),
    )
    months = bounds.select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("m")
    )
    return months.select(F.last_day("m").alias("month"))


def monthly_series(clean: DataFrame) -> DataFrame:
    """Per calendar month: distinct invoices and exact revenue, empty months 0.

    One pass over the lines: after the per-month aggregate, the month rows
    (one per calendar month, so bounded by the date span and not by the data)
    are folded into one row holding the first and last month and a month ->
    totals map, from which the full calendar is exploded.  Joining a separate
    calendar would read the lines a second time for its bounds."""
    dated = clean.filter(F.col("invoice_date").isNotNull())
    per = dated.groupBy(month_end(F.col("invoice_date")).alias("month")).agg(
        F.count_distinct("invoice").cast("bigint").alias("num_invoices"),
        F.sum("total_price").cast("decimal(28,2)").alias("revenue"),
    )
    folded = per.agg(
        F.trunc(F.min("month"), "month").alias("lo"),
        F.trunc(F.max("month"), "month").alias("hi"),
        F.map_from_entries(F.collect_list(F.struct("month", F.struct("num_invoices", "revenue")))).alias("by_month"),
    )
    months = folded.select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("m"), "by_month"
    ).select(F.last_day("m").alias("month"), "by_month")
    totals = F.element_at(F.col("by_month"), F.col("month"))
    return months.select(
        "month",
        F.coalesce(totals["num_invoices"], F.lit(0)).cast("bigint").alias("num_invoices"),
        F.coalesce(totals["revenue"], F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)").alias("revenue"),
    )


def cohort_retention(clean: DataFrame) -> DataFrame:
    """Of the customers who first bought in a month (their cohort), how many
    bought in each month from then on, and for how much.

    The lines are reduced to one row per customer and month, which carries the
    cohort by a window over a customer's months.  What is left is one row per
    cohort and month; each cohort's months, few as they are, are folded into a map
    from which the whole calendar unfolds, months without purchases included."""
    zero = F.lit(0).cast("decimal(28,2)")
    active = clean.filter(F.col("invoice_date").isNotNull()).groupBy("customer_id", month_end(F.col("invoice_date")).alias("month")) \
        .agg(F.sum("total_price").alias("spent"))
    active = active.withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    cells = active.groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("active"), F.sum("spent").cast("decimal(28,2)").alias("revenue"))
    cohorts = cells.groupBy("cohort").agg(
        F.max(F.when(F.col("month") == F.col("cohort"), F.col("active"))).alias("customers"), F.max("month").alias("last"),
        F.map_from_entries(F.collect_list(F.struct("month", F.struct("active", "revenue")))).alias("by_month"))
    # one row per cohort, so this window holds as many rows as there are months
    last = F.max("last").over(Window.partitionBy(F.lit(0)))
    months = F.transform(F.sequence(F.trunc("cohort", "month"), F.trunc(last, "month"), F.expr("INTERVAL 1 MONTH")), F.last_day)
    cell = F.try_element_at("by_month", F.col("month"))
    return cohorts.withColumn("months", months).select("cohort", F.explode("months").alias("month"), "customers", "by_month").select(
        "cohort", "month", "customers", F.coalesce(cell["active"], F.lit(0)).cast("bigint").alias("active"),
        (F.coalesce(cell["active"], F.lit(0)) / F.col("customers")).alias("retention"), F.coalesce(cell["revenue"], zero).alias("revenue"))


def top_countries(clean: DataFrame, k: int = 10) -> DataFrame:
    """k countries with most distinct customers; ties by country (binary)."""
    per = clean.groupBy("country").agg(F.count_distinct("customer_id").alias("unique_customers"))
    top = per.orderBy(F.desc("unique_customers"), F.asc("country")).limit(k)
    w = Window.orderBy(F.desc("unique_customers"), F.asc("country"))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "country",
        F.col("unique_customers").cast("bigint"),
    )


def _gap_counts(per_ts: DataFrame) -> DataFrame:
    """From (customer_id, invoice_date, n) rows to the gaps between the n things
    at each timestamp: one from the previous timestamp, if any, and n - 1 of zero
    days, each with how often it occurs (``n``)."""
    previous = F.lag("invoice_date").over(Window.partitionBy("customer_id").orderBy("invoice_date"))
    per_ts = per_ts.withColumn("gap", elapsed_days(previous, F.col("invoice_date")))
    both = F.array(F.struct(F.col("gap").alias("gap_days"), F.lit(1).cast("bigint").alias("n")),
                   F.struct(F.lit(0).cast("bigint").alias("gap_days"), (F.col("n") - 1).alias("n")))
    return per_ts.select("customer_id", F.explode(both).alias("g")).select("customer_id", "g.*").filter("gap_days IS NOT NULL AND n > 0")


def line_gap_counts(clean: DataFrame, repeat_ids: DataFrame) -> DataFrame:
    """Whole days between consecutive lines (by date) of repeat customers, as
    (customer_id, gap_days, n).  Most gaps are zero, so lines are never unfolded."""
    per_ts = clean.filter(F.col("invoice_date").isNotNull()).groupBy("customer_id", "invoice_date").agg(F.count(F.lit(1)).alias("n"))
    return _gap_counts(per_ts.join(repeat_ids, "customer_id", "left_semi"))


def gaps_line_level(clean: DataFrame, repeat_ids: DataFrame) -> DataFrame:
    """``line_gap_counts`` with one row per gap."""
    return repeated(line_gap_counts(clean, repeat_ids), "n").drop("n")


def gaps_invoice_level(clean: DataFrame, repeat_ids: DataFrame) -> DataFrame:
    """Whole days between consecutive distinct (invoice, timestamp) pairs."""
    per_ts = (
        clean.filter(F.col("invoice_date").isNotNull() & F.col("invoice").isNotNull())
        .groupBy("customer_id", "invoice_date")
        .agg(F.count_distinct("invoice").alias("n"))
        .join(repeat_ids, "customer_id", "left_semi")
    )
    return repeated(_gap_counts(per_ts), "n").drop("n")


def describe_columns(df: DataFrame, columns: list[str], digits: int, value_scale: int = 2,
                     zero_share: bool = False, times: str | None = None) -> DataFrame:
    """count, mean, sample std, min, quartiles (linear interpolation between
    order statistics) and max of each column, rounded half-to-even.

    One pass for all columns: the table is unpivoted to (column_name, v),
    reduced to (column_name, v, count) and aggregated per column.  Values
    carry at most ``value_scale`` decimals, so sums are exact DECIMALs and the
    mean is rounded exactly.  A row counts as often as its column ``times``
    says, if one is named.
    """
    dec = f"decimal(38,{value_scale})"
    long = df.select(
        (F.col(times) if times else F.lit(1)).alias("_times"), F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast(dec).alias("v")) for c in columns])
        ).alias("e")
    ).select("_times", "e.*")
    vc = long.filter(F.col("v").isNotNull()).groupBy("column_name", "v").agg(F.sum("_times").alias("c"))
    # Everything below reads (value, count) rows in order, with running counts.
    ranked = ordered_index(vc, ["column_name", "v"], "_i", prefix_cols=("c",))
    vd, c = F.col("v").cast("double"), F.col("c")
    every = df.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, columns))).alias("column_name"))
    sums = ranked.groupBy("column_name").agg(
        F.sum("c").cast("bigint").alias("count"),
        F.sum(F.col("v") * c).alias("_sum"),
        (F.sum(vd * c) / F.sum("c")).alias("_mean_d"),
        F.min("v").cast("double").alias("min"),
        F.max("v").cast("double").alias("max"),
        F.min(F.col("cum_c") - c).alias("_before"),
        (F.sum(F.when(F.col("v") == 0, c).otherwise(0)) / F.sum("c")).alias("zero_share"),
    )
    at = [F.lit(q) * (F.col("count") - 1) for q in QUARTILES]
    value_at = lambda i: F.min(F.when(F.col("cum_c") - F.col("_before") > i, vd))
    spread = ranked.join(F.broadcast(sums.select("column_name", "count", "_mean_d", "_before")), "column_name").groupBy("column_name").agg(
        F.sum(c * (vd - F.col("_mean_d")) * (vd - F.col("_mean_d"))).alias("_squares"),
        *(value_at(F.floor(i)).alias(f"_lo{k}") for k, i in enumerate(at)),
        *(value_at(F.ceil(i)).alias(f"_hi{k}") for k, i in enumerate(at)),
    )
    part = [i - F.floor(i) for i in at]
    g = sums.join(spread, "column_name").withColumn(
        "_q", F.array(*((1 - f) * F.col(f"_lo{k}") + f * F.col(f"_hi{k}") for k, f in enumerate(part))))
    std = F.sqrt(F.col("_squares") / F.nullif(F.col("count") - 1, F.lit(0)))
    return every.join(g, "column_name", "left").select(
        "column_name",
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        ratio_half_even(F.col("_sum"), F.col("count"), digits, num_scale=value_scale).alias("mean"),
        round_half_even(std, digits).alias("std"),
        round_half_even(F.col("min"), digits).alias("min"),
        round_half_even(F.col("_q")[0], digits).alias("p25"),
        round_half_even(F.col("_q")[1], digits).alias("p50"),
        round_half_even(F.col("_q")[2], digits).alias("p75"),
        round_half_even(F.col("max"), digits).alias("max"),
        *([F.col("zero_share")] if zero_share else []),
    )


def describe(df: DataFrame, column: str, digits: int, value_scale: int = 0, zero_share: bool = False, times: str | None = None) -> DataFrame:
    """``describe_columns`` for one column, without the column_name."""
    return describe_columns(df, [column], digits, value_scale, zero_share, times).drop("column_name")


def approx_quantiles(df: DataFrame, columns: list[str], rel_error: float = 0.001) -> DataFrame:
    """Per column the exact count, mean, min and max, and quartiles within
    ``rel_error * n`` ranks (Greenwald-Khanna sketches merged across partitions),
    all in one aggregation."""
    accuracy = max(1, int(round(1.0 / rel_error)))

    def summary(name: str) -> Column:
        v = F.col(name).cast("double")
        quartiles = F.percentile_approx(v, list(QUARTILES), accuracy)
        return F.struct(
            F.lit(name).alias("column_name"), F.count(v).alias("count"), F.avg(v).alias("mean"), F.min(v).alias("min"),
            *(quartiles[i].alias(f"p{25 * (i + 1)}") for i in range(3)), F.max(v).alias("max"))

    return df.agg(F.array(*map(summary, columns)).alias("all")).select(F.inline("all"))


def histogram_bounds(values: DataFrame, column: str, cap: float | None) -> tuple[float, float] | None:
    """(lo, hi) of the clipped values; widened by 0.5 each side when equal.
    Only these two scalars come back to the driver."""
    v = F.col(column).cast("double")
    if cap is not None:
        v = F.least(v, F.lit(float(cap)))
    row = values.agg(F.min(v).alias("lo"), F.max(v).alias("hi")).collect()[0]
    if row["lo"] is None:
        return None
    lo, hi = float(row["lo"]), float(row["hi"])
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    return lo, hi


def histogram(spark: SparkSession, values: DataFrame, column: str, bins: int, cap: float | None = None,
              times: str | None = None) -> DataFrame:
    """Equal-width histogram of ``column`` clipped at ``cap``: bins 0..bins-1,
    the maximum in the last bin, empty bins kept.  A row counts as often as its
    column ``times`` says, if one is named."""
    bounds = histogram_bounds(values, column, cap)
    edges = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    if bounds is None:
        return edges.select("bin", F.lit(None).cast("double").alias("lower"),
                            F.lit(None).cast("double").alias("upper"), F.lit(0).cast("bigint").alias("count"))
    lo, hi = bounds
    v = F.col(column).cast("double")
    if cap is not None:
        v = F.least(v, F.lit(float(cap)))
    b = F.least(F.floor((v - F.lit(lo)) * F.lit(float(bins)) / F.lit(hi - lo)), F.lit(bins - 1)).cast("int")
    counts = values.filter(F.col(column).isNotNull()).groupBy(b.alias("bin")).agg(F.sum(times or F.lit(1)).alias("count"))
    span = F.lit(hi - lo)
    return edges.join(F.broadcast(counts), "bin", "left").select(
        "bin",
        (F.lit(lo) + F.col("bin") * span / F.lit(float(bins))).alias("lower"),
        (F.lit(lo) + (F.col("bin") + 1) * span / F.lit(float(bins))).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
    ).orderBy("bin")


def size_summary(df: DataFrame) -> list[Column]:
    return [
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_distinct("customer_id").cast("bigint").alias("customers"),
        F.count_distinct("invoice").cast("bigint").alias("invoices"),
        F.min("invoice_date").alias("first_date"),
        F.max("invoice_date").alias("last_date"),
    ]



def sizes_by(df: DataFrame, column: str, values: list[str]) -> DataFrame:
    """``size_summary`` for each of ``values`` of ``column``; a value without
    rows has zero counts and no dates."""
    every = df.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, values))).alias(column))
    sizes = df.groupBy(column).agg(*size_summary(df))
    return every.join(sizes, column, "left").fillna(0, ["rows", "customers", "invoices"])