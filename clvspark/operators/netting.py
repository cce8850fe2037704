"""Taking cancelled units off the sales that they reverse.

In order of time, a cancelled unit reverses the latest unit sold to the same
customer of the same product that isn't reversed yet: sales pile up, and
cancellations take from the top.  The pile is never built.  With the running sum
of sold and cancelled units,

* the height of the pile is that sum, less its lowest value below zero so far
  (units cancelled from an empty pile, which match no sale);
* of a sale that raised the pile from ``low`` to ``high``, what lies under the
  lowest height ever after is left.

So a few running sums and minima settle a product's whole history with a customer,
in time that grows with its lines.  What comes after a line is seen by running from
the end: a window that reaches forward would start anew at every line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clvspark.operators import clean as cl
from clvspark.sources.sheets import LINE_COLUMNS
from clvspark.sources.tables import stored

PRODUCT = ("customer_id", "stock_code")


def settle(lines: DataFrame) -> DataFrame:
    """Sales and cancellations with ``left``, the units of a sale not reversed, and
    ``unmatched``, the units of a cancellation that match no sale.

    ``lines`` has ``copies`` of equal lines each.  A cancellation takes sales of
    its own minute too; of sales at one time, the dearest goes first, then the one
    with the larger invoice, quantity, description and country.  Lines without a
    date take no part: such sales stay whole."""
    sold, dated = ~cl.is_cancellation(), F.col("invoice_date").isNotNull()
    units = F.col("quantity").cast("bigint") * F.col("copies")
    moves = F.when(dated, units).otherwise(0)
    # ordered by columns alone, as Spark sorts anew for each window whose order has an expression
    history = Window.partitionBy(*PRODUCT).orderBy("invoice_date", "cancels", "price", "invoice", "quantity", "description", "country")
    so_far = history.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = history.rowsBetween(Window.unboundedPreceding, -1)
    from_end = Window.partitionBy(*PRODUCT).orderBy(F.desc("place")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    moved = lines.withColumn("cancels", ~sold).withColumns({"sum": F.sum(moves).over(so_far), "place": F.row_number().over(history)})
    moved = moved.withColumns({"lacking": -F.least(F.min("sum").over(so_far), F.lit(0)),
                               "lacked": -F.least(F.min("sum").over(before), F.lit(0))})
    moved = moved.withColumns({"high": F.col("sum") + F.col("lacking"), "unmatched": F.col("lacking") - F.col("lacked")})
    moved = moved.withColumn("stays", F.min("high").over(from_end))
    left = F.greatest(F.least("high", "stays") - (F.col("high") - units), F.lit(0))
    return moved.select(*lines.columns, F.when(~dated, units).when(sold, left).otherwise(0).alias("left"), "unmatched")


def net_sales(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(sales, unmatched) of ``lines`` with ``copies``: each sale line with units
    left, and the different cancellations that match no sale in whole or part.
    Both come from one table of settled lines."""
    failures = dict(cl.rule_failures())
    sale = ~failures["cancelled"] & ~failures["quantity"] & ~failures["price"] & ~failures["no_customer"]
    cancelled = failures["cancelled"] & (F.col("quantity") < 0) & F.col("customer_id").isNotNull() & F.col("invoice_date").isNotNull()
    settled = stored(settle(lines.filter(sale | cancelled)).filter("left > 0 OR unmatched > 0"), "settled_lines")

    # of equal lines, the last are used up first: some stay whole, one may stay in part
    kept = settled.filter("left > 0").drop("unmatched")
    whole = F.floor(F.col("left") / F.col("quantity"))
    parts = F.array(F.struct(F.col("quantity").alias("units"), whole.alias("times")),
                    F.struct((F.col("left") % F.col("quantity")).cast("int").alias("units"), F.lit(1).cast("bigint").alias("times")))
    lines_left = cl.repeated(kept.withColumn("part", F.explode(parts)).select("*", "part.*").filter("units > 0 AND times > 0"), "times")
    result = cl.add_total_price(lines_left.withColumn("quantity", F.col("units"))).select(*LINE_COLUMNS, "total_price")
    return result, settled.filter("unmatched > 0").groupBy(*LINE_COLUMNS).agg(F.sum("unmatched").alias("unmatched"))
