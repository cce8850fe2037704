"""Time and rounding expressions with exact semantics.

* ``elapsed_days``: whole days as the floor of elapsed time (not calendar
  days, not truncation toward zero), computed on naive timestamps so the
  session time zone plays no part.
* ``ratio_half_even``: num/den rounded to ``digits`` decimals, halves to
  even, in exact integer arithmetic; binary floating point would round
  decimal ties such as 2.675 the wrong way.
* ``round_half_even``: the same for values that are already doubles.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def ts(value: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal.  It goes as text: a datetime would pass through
    the time zone of the machine that builds the plan."""
    return F.to_timestamp_ntz(F.lit(value.isoformat(sep=" ")))


def elapsed_micros(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end)


def elapsed_days(start: Column, end: Column) -> Column:
    """floor((end - start) / 1 day) as BIGINT; negative when end < start."""
    return F.floor(elapsed_micros(start, end) / F.lit(float(MICROS_PER_DAY))).cast("bigint")


def ratio_half_even(num: Column, den: Column, digits: int, num_scale: int = 0) -> Column:
    """Exact num/den rounded half-to-even at ``digits`` decimals, as DOUBLE.

    ``num`` is a non-negative integer, or a DECIMAL with ``num_scale``
    decimals; ``den`` a positive integer.  NULL when ``den`` is 0 or NULL.
    """
    n = (num * F.lit(10**num_scale)).cast("bigint") * F.lit(10**digits)
    d = den.cast("bigint") * F.lit(10**num_scale)
    d = F.when(d > 0, d)
    q = F.call_function("div", n, d)
    twice = (n - q * d) * 2
    up = (twice > d) | ((twice == d) & (F.pmod(q, F.lit(2)) == 1))
    rounded = q + F.when(up, 1).otherwise(0)
    return rounded.cast("double") / F.lit(float(10**digits))


def round_half_even(x: Column, digits: int) -> Column:
    """Round a DOUBLE half-to-even at ``digits`` decimals via its shortest
    decimal form, so 0.125 -> 0.12 and 0.375 -> 0.38."""
    return F.bround(x.cast("decimal(38,12)"), digits).cast("double")


def safe_div(num: Column, den: Column) -> Column:
    """num / den, NULL when den is 0 (ANSI mode would raise)."""
    return num / F.nullif(den, F.lit(0))
