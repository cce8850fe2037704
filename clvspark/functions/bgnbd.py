"""BG/NBD formulas as column expressions (time unit: weeks).

x = repeat purchases, t = recency (clamped to T), T = age; parameters
r, alpha (gamma purchase rates) and a, b (beta dropout probability).

Expected purchases use the Euler transformation of the hypergeometric term,
    ((alpha+T)/(alpha+T+h))^(r+x) * 2F1(r+x, b+x; a+b+x-1; z)
  = (1-z)^(a-1) * 2F1(a+b-1-r, a-1; a+b+x-1; z),   z = h/(alpha+T+h),
whose series terms shrink for every x; the untransformed series grows like
n^(r+x-a) before it converges and overflows for heavy buyers.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from clvspark.functions.special import hyp2f1, lgamma
from clvspark.sources.params import BgNbdParams

# Nudge applied when a == 1, where (a+b+x-1)/(a-1) is singular.
_A_ONE_NUDGE = 1e-6


def log_dropout_odds(x: Column, t: Column, big_t: Column, p: BgNbdParams) -> Column:
    """ln( a/(b+x-1) * ((alpha+T)/(alpha+t))^(r+x) ), defined for x > 0."""
    return (
        F.lit(math.log(p.a))
        - F.log(F.lit(p.b) + x - F.lit(1.0))
        + (F.lit(p.r) + x) * (F.log(F.lit(p.alpha) + big_t) - F.log(F.lit(p.alpha) + t))
    )


def p_alive(x: Column, t: Column, big_t: Column, p: BgNbdParams) -> Column:
    """P(alive at T | x, t, T): 1 for x = 0, else 1 / (1 + odds)."""
    odds = F.exp(log_dropout_odds(x, t, big_t, p))
    return F.when(x == 0, F.lit(1.0)).otherwise(F.lit(1.0) / (F.lit(1.0) + odds))


def log_likelihood(x: Column, t: Column, big_t: Column, p: BgNbdParams) -> Column:
    """Per-customer BG/NBD log-likelihood; the x > 0 branch is combined by
    log-sum-exp so that large x neither underflows nor overflows."""
    r, alpha, a, b = p.r, p.alpha, p.a, p.b
    const = -math.lgamma(r) + r * math.log(alpha) + math.lgamma(a + b) - math.lgamma(b)
    gam = lgamma(F.lit(r) + x) + lgamma(F.lit(b) + x) - lgamma(F.lit(a + b) + x)
    l1 = -(F.lit(r) + x) * F.log(F.lit(alpha) + big_t)
    l2 = F.lit(math.log(a)) - F.log(F.lit(b) + x - F.lit(1.0)) - (F.lit(r) + x) * F.log(F.lit(alpha) + t)
    hi = F.greatest(l1, l2)
    lse = hi + F.log(F.exp(l1 - hi) + F.exp(l2 - hi))
    tail = F.when(x > 0, lse).otherwise(l1)
    return F.lit(const) + gam + tail


def expected_purchases(x: Column, t: Column, big_t: Column, h: Column, p: BgNbdParams) -> Column:
    """E[purchases in (T, T+h] | x, t, T]."""
    r, alpha, b = p.r, p.alpha, p.b
    a = p.a + _A_ONE_NUDGE if abs(p.a - 1.0) < _A_ONE_NUDGE else p.a
    z = h / (F.lit(alpha) + big_t + h)
    c = F.lit(a + b - 1.0) + x
    series = hyp2f1(F.lit(a + b - 1.0 - r), F.lit(a - 1.0), c, z)
    g = F.pow(F.lit(1.0) - z, F.lit(a - 1.0)) * series
    front = c / F.lit(a - 1.0) * (F.lit(1.0) - g)
    odds = F.when(x > 0, F.exp(log_dropout_odds(x, t, big_t, p))).otherwise(F.lit(0.0))
    return front / (F.lit(1.0) + odds)


def expected_purchases_new(s: Column, p: BgNbdParams) -> Column:
    """E[X(s)]: expected repeat purchases of a new customer within s weeks of
    the first purchase (the x = 0, T = 0 case)."""
    zero = F.lit(0.0)
    return F.when(s <= 0, zero).otherwise(expected_purchases(zero, zero, zero, s.cast("double"), p))
