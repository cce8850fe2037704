"""Cleaning of raw invoice lines.

Rules, applied in this order (a line is removed by the first it fails):

1. ``cancelled``   invoice starts with upper-case 'C' (lower-case 'c' and a
   NULL invoice are kept);
2. ``quantity``    quantity NULL or <= 0;
3. ``price``       price NULL or <= 0;
4. ``no_customer`` customer_id NULL.

All predicates are wrapped so that NULL never silently flips a decision.
Catalyst merges the four filters into one predicate and pushes the
comparisons into the parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clvspark.functions.numeric import ratio_half_even
from clvspark.sources.sheets import LINE_COLUMNS

RULE_NAMES = ("cancelled", "quantity", "price", "no_customer")


def is_cancellation(invoice: Column | None = None) -> Column:
    """True when the invoice starts with upper-case 'C'; never NULL."""
    invoice = F.col("invoice") if invoice is None else invoice
    return F.coalesce(invoice.startswith("C"), F.lit(False))


def rule_failures() -> list[tuple[str, Column]]:
    """(name, fails) per rule; each ``fails`` is a non-NULL boolean."""
    return [
        ("cancelled", is_cancellation()),
        ("quantity", F.coalesce(F.col("quantity") <= 0, F.lit(True))),
        ("price", F.coalesce(F.col("price") <= 0, F.lit(True))),
        ("no_customer", F.col("customer_id").isNull()),
    ]


def first_failed_rule() -> Column:
    """Name of the first rule a line fails, NULL when it passes all."""
    expr = None
    for name, fails in rule_failures():
        expr = F.when(fails, F.lit(name)) if expr is None else expr.when(fails, F.lit(name))
    return expr


def first_failed_step() -> Column:
    """Step number (1..4) of the first failed rule, 5 for a clean line."""
    expr = None
    for step, (_, fails) in enumerate(rule_failures(), start=1):
        expr = F.when(fails, F.lit(step)) if expr is None else expr.when(fails, F.lit(step))
    return expr.otherwise(F.lit(5))


def with_cancellation_flag(raw: DataFrame) -> DataFrame:
    return raw.withColumn("is_cancellation", is_cancellation())


def remove_cancellations(df: DataFrame) -> DataFrame:
    return df.filter(~is_cancellation())


def remove_invalid_quantities(df: DataFrame) -> DataFrame:
    return df.filter(F.col("quantity") > 0)


def remove_invalid_prices(df: DataFrame) -> DataFrame:
    return df.filter(F.col("price") > 0)


def remove_missing_customers(df: DataFrame) -> DataFrame:
    return df.filter(F.col("customer_id").isNotNull())


def add_total_price(df: DataFrame) -> DataFrame:
    """total_price = quantity * price, exact, DECIMAL(18,2)."""
    return df.withColumn(
        "total_price", (F.col("quantity").cast("decimal(10,0)") * F.col("price")).cast("decimal(18,2)")
    )


def clean(raw: DataFrame) -> DataFrame:
    """Clean lines: the rules in order, then line totals.  Multiplicity is kept."""
    return (
        raw.transform(remove_cancellations)
        .transform(remove_invalid_quantities)
        .transform(remove_invalid_prices)
        .transform(remove_missing_customers)
        .transform(add_total_price)
        .select(*LINE_COLUMNS, "total_price")
    )


def merge_overlapping(first: DataFrame, second: DataFrame) -> DataFrame:
    """The lines of two overlapping sheets with the ``copies`` to keep: of every
    different line, as many as the sheet with more of them has.

    A line that both sheets exported is one line, and one that stands twice in a
    sheet is two.  Lines are the same if all columns are equal, NULL to NULL.
    ``lines_in`` and ``left_out`` count what came and what was taken for double.

    Equal lines have equal dates, so only lines of days that stand in both sheets are
    compared; all others pass as they are, each a row of its own."""
    labelled = first.select(*LINE_COLUMNS, F.lit(0).alias("_sheet")).unionByName(second.select(*LINE_COLUMNS, F.lit(1).alias("_sheet")))
    day = F.to_date("invoice_date")
    days = labelled.groupBy(day.alias("_day")).agg(F.min("_sheet").alias("_first"), F.max("_sheet").alias("_last")).filter("_first < _last")
    days, in_both = F.broadcast(days.select("_day")), day.eqNullSafe(F.col("_day"))
    m, n = F.count_if(F.col("_sheet") == 0), F.count_if(F.col("_sheet") == 1)
    compared = labelled.join(days, in_both, "left_semi").groupBy(*LINE_COLUMNS).agg(
        F.greatest(m, n).alias("copies"), F.least(m, n).alias("left_out"), (m + n).alias("lines_in"))
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    others = labelled.join(days, in_both, "left_anti").select(*LINE_COLUMNS, one.alias("copies"), none.alias("left_out"), one.alias("lines_in"))
    return others.unionByName(compared)


def repeated(counted: DataFrame, copies: str, at_once: int = 10_000) -> DataFrame:
    """Every row as often as its column ``copies`` says.  Rows unfold in two
    steps, so that no list of a common row's copies is longer than ``at_once``."""
    blocks = counted.withColumn("_done", F.explode(F.sequence(F.lit(0).cast("long"), F.col(copies) - 1, F.lit(at_once).cast("long"))))
    return blocks.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.least(F.col(copies) - F.col("_done"), F.lit(at_once))))) \
        .select(*counted.columns)


def rejected(raw: DataFrame) -> DataFrame:
    """Every line cleaning removes, with the first rule it fails."""
    return (
        raw.withColumn("reason", first_failed_rule())
        .filter(F.col("reason").isNotNull())
        .select(*LINE_COLUMNS, "reason")
    )


def cleaning_report(raw: DataFrame) -> DataFrame:
    """Waterfall of the cleaning run, one row per step (raw, 4 rules, clean).

    One pass: each line is labelled with the step that removes it (5 = kept),
    counted per customer (partial aggregation absorbs hot customers and the
    NULL-customer group), then reduced globally.  A customer is in the
    output of step k when any of its lines survives step k, i.e. when its
    highest label exceeds k.
    """
    labelled = raw.select(
        first_failed_step().alias("stage"), "customer_id", "invoice_date"
    )
    aggs = [F.count(F.lit(1)).alias("n")]
    for k in range(1, 6):
        aggs.append(F.count_if(F.col("stage") == k).alias(f"n{k}"))
    for k in range(0, 5):
        aggs.append(F.min(F.when(F.col("stage") > k, F.col("invoice_date"))).alias(f"lo{k}"))
        aggs.append(F.max(F.when(F.col("stage") > k, F.col("invoice_date"))).alias(f"hi{k}"))
    aggs.append(F.max("stage").alias("top"))
    per_customer = labelled.groupBy("customer_id").agg(*aggs)

    known = F.col("customer_id").isNotNull()
    totals = [F.sum("n").alias("n")]
    totals += [F.sum(f"n{k}").alias(f"n{k}") for k in range(1, 6)]
    for k in range(0, 5):
        totals.append(F.min(f"lo{k}").alias(f"lo{k}"))
        totals.append(F.max(f"hi{k}").alias(f"hi{k}"))
        totals.append(F.count_if(known & (F.col("top") > k)).alias(f"c{k}"))
    g = per_customer.agg(*totals)

    def nz(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    rows_in = [nz("n")]
    for k in range(1, 5):
        rows_in.append(rows_in[-1] - nz(f"n{k}"))
    steps = [
        F.struct(F.lit(0).alias("step"), F.lit("raw").alias("name"), rows_in[0].alias("rows_in"),
                 F.lit(0).cast("bigint").alias("removed"), F.col("c0").alias("customers"),
                 F.col("lo0").alias("lo"), F.col("hi0").alias("hi"))
    ]
    for k, name in enumerate(RULE_NAMES, start=1):
        steps.append(
            F.struct(F.lit(k).alias("step"), F.lit(name).alias("name"), rows_in[k - 1].alias("rows_in"),
                     nz(f"n{k}").alias("removed"), F.col(f"c{k}").alias("customers"),
                     F.col(f"lo{k}").alias("lo"), F.col(f"hi{k}").alias("hi"))
        )
    steps.append(
        F.struct(F.lit(5).alias("step"), F.lit("clean").alias("name"), nz("n5").alias("rows_in"),
                 F.lit(0).cast("bigint").alias("removed"), F.col("c4").alias("customers"),
                 F.col("lo4").alias("lo"), F.col("hi4").alias("hi"))
    )
    out = g.select(F.explode(F.array(*steps)).alias("s")).select("s.*")
    return out.select(
        F.col("step").cast("int").alias("step"),
        "name",
        F.col("rows_in").cast("bigint").alias("rows_in"),
        F.col("removed").cast("bigint").alias("removed"),
        ratio_half_even(F.col("removed") * 100, F.col("rows_in"), 1).alias("pct_removed"),
        (F.col("rows_in") - F.col("removed")).cast("bigint").alias("rows_out"),
        F.col("customers").cast("bigint").alias("customers"),
        F.to_date("lo").alias("first_date"),
        F.to_date("hi").alias("last_date"),
    )


def quality_counts(raw: DataFrame) -> DataFrame:
    """Independent quality counts over all raw lines, each also as % of rows."""
    cancel = is_cancellation()
    g = raw.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(cancel).alias("cancellations"),
        F.count_if(~cancel & (F.col("quantity") < 0)).alias("negative_quantity"),
        F.count_if(F.col("price") <= 0).alias("nonpositive_price"),
        F.count_if(F.col("customer_id").isNull()).alias("missing_customer"),
    )
    cols = [F.col("rows")]
    for name in ("cancellations", "negative_quantity", "nonpositive_price", "missing_customer"):
        cols.append(F.col(name))
        cols.append(ratio_half_even(F.col(name) * 100, F.col("rows"), 2).alias(f"pct_{name}"))
    return g.select(*cols)


def missing_profile(raw: DataFrame) -> DataFrame:
    """Declared type, non-NULL and NULL counts and NULL share per source column,
    in one aggregation pass."""
    types = {f.name: f.dataType.simpleString() for f in raw.schema.fields}
    g = raw.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count(F.col(c)).alias(c) for c in LINE_COLUMNS],
    )
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(types[c]).alias("data_type"),
            F.col(c).cast("bigint").alias("non_null"),
            (F.col("_n") - F.col(c)).cast("bigint").alias("nulls"),
            F.col("_n").alias("_n"),
        )
        for c in LINE_COLUMNS
    ]
    out = g.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
    return out.select(
        "column_name", "data_type", "non_null", "nulls",
        ratio_half_even(F.col("nulls") * 100, F.col("_n"), 2).alias("pct_null"),
    )
