"""Gamma-Gamma spend model as column expressions.

x = repeat purchases (>= 1 for the likelihood), m = mean invoice value;
parameters p, q, v.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from clvspark.functions.special import lgamma
from clvspark.sources.params import GammaGammaParams


def log_likelihood(x: Column, m: Column, g: GammaGammaParams) -> Column:
    p, q, v = g.p, g.q, g.v
    px = F.lit(p) * x
    return (
        lgamma(px + F.lit(q)) - lgamma(px) + F.lit(-math.lgamma(q) + q * math.log(v))
        + (px - F.lit(1.0)) * F.log(m) + px * F.log(x) - (px + F.lit(q)) * F.log(x * m + F.lit(v))
    )


def expected_spend(x: Column, m: Column, g: GammaGammaParams) -> Column:
    """E[mean spend | x, m]; the population mean p*v/(q-1) when x = 0.  NULL
    where the divisor isn't positive: there the mean is infinite."""
    p, q, v = g.p, g.q, g.v
    population = F.lit(p * v / (q - 1.0)) if q > 1.0 else F.lit(None).cast("double")
    divisor = F.lit(p) * x + F.lit(q - 1.0)
    conditional = F.when(divisor > 0, F.lit(p) * (F.lit(v) + x * m) / divisor)
    return F.when(x >= 1, conditional).otherwise(population)


def mean_spend(g: GammaGammaParams) -> float | None:
    return g.p * g.v / (g.q - 1.0) if g.q > 1.0 else None
