"""Special functions Spark SQL lacks.

``lgamma`` is a native column expression (shift by 8, then the Stirling
series), accurate to about 1e-13 for positive arguments, so likelihoods stay
inside whole-stage code generation.

``hyp2f1`` is the Gauss hypergeometric function as a vectorised pandas UDF:
its series needs a data-dependent number of terms (hundreds when z is near
1), which a fixed column expression cannot express.  Each Arrow batch is
summed with NumPy until what is left of every row's series is below 1e-16 of
its sum.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

#: Terms of all rows together that are worked out at once.
BLOCK = 1 << 20
_HALF_LOG_2PI = 0.5 * math.log(2.0 * math.pi)

# Ship this module's functions to Python workers by value, so executors need
# only NumPy and pandas, not this package on their path.
try:
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass


def lgamma(x: Column) -> Column:
    """log Gamma(x) for x > 0."""
    y = x + F.lit(8.0)
    inv = F.lit(1.0) / y
    inv2 = inv * inv
    series = inv * (
        F.lit(1.0 / 12)
        - inv2 * (F.lit(1.0 / 360) - inv2 * (F.lit(1.0 / 1260) - inv2 * (F.lit(1.0 / 1680) - inv2 * F.lit(1.0 / 1188))))
    )
    stirling = (y - F.lit(0.5)) * F.log(y) - y + F.lit(_HALF_LOG_2PI) + series
    shift = x
    for k in range(1, 8):
        shift = shift * (x + F.lit(float(k)))
    return stirling - F.log(shift)


def hyp2f1_numpy(a, b, c, z, tol: float = 1e-16) -> np.ndarray:
    """Vectorised 2F1(a, b; c; z) for |z| < 1 by direct series summation; NaN
    for other z.

    Terms come in blocks that lengthen as rows finish.  A row is finished when
    all that can follow, about term / (1 - |z|), is below ``tol`` of its sum."""
    a, b, c, z = (np.array(v, dtype=float) for v in np.broadcast_arrays(a, b, c, z))
    total = np.where(np.abs(z) < 1, 1.0, np.nan)
    term = np.ones(z.shape)
    left = np.flatnonzero(np.abs(z) < 1)
    n = 0
    while len(left):
        k = n + np.arange(min(max(64, BLOCK // len(left)), max(64, n)), dtype=float)
        ai, bi, ci, zi = (v[left, None] for v in (a, b, c, z))
        terms = term[left, None] * np.cumprod((ai + k) * (bi + k) / ((ci + k) * (k + 1.0)) * zi, axis=1)
        total[left] += terms.sum(axis=1)
        term[left] = terms[:, -1]
        n += len(k)
        rest = np.abs(term[left]) / (1 - np.abs(z[left]))
        left = left[rest > tol * np.abs(total[left])]
    return total


@pandas_udf(DoubleType())
def _hyp2f1_udf(a: pd.Series, b: pd.Series, c: pd.Series, z: pd.Series) -> pd.Series:
    out = np.full(len(z), np.nan)
    ok = (~(a.isna() | b.isna() | c.isna() | z.isna())).to_numpy()
    if ok.any():
        out[ok] = hyp2f1_numpy(
            a.to_numpy()[ok], b.to_numpy()[ok], c.to_numpy()[ok], z.to_numpy()[ok]
        )
    return pd.Series(out)


def hyp2f1(a: Column, b: Column, c: Column, z: Column) -> Column:
    """Gauss hypergeometric 2F1(a, b; c; z), 0 <= z < 1."""
    return _hyp2f1_udf(a.cast("double"), b.cast("double"), c.cast("double"), z.cast("double"))
