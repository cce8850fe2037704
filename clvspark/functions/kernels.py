"""NumPy versions of the likelihoods, evaluated inside Spark tasks.

Model fitting evaluates the summed log-likelihood at many parameter vectors;
doing it in ``mapInPandas`` over cached, pre-aggregated rows keeps each
evaluation a light job (a JVM expression would be recompiled for every new
set of parameter literals).  This module is shipped to workers by value.
"""

from __future__ import annotations

import math
import sys

import numpy as np

try:
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass

def lgamma_np(values: np.ndarray) -> np.ndarray:
    """log Gamma elementwise, computed once per distinct value."""
    values = np.asarray(values, dtype=float)
    uniq, inverse = np.unique(values, return_inverse=True)
    return np.array([math.lgamma(v) for v in uniq], dtype=float)[inverse]


def bgnbd_loglik_np(x, t, big_t, r, alpha, a, b) -> np.ndarray:
    x = np.asarray(x, dtype=float)
    const = -math.lgamma(r) + r * math.log(alpha) + math.lgamma(a + b) - math.lgamma(b)
    gam = lgamma_np(r + x) + lgamma_np(b + x) - lgamma_np(a + b + x)
    l1 = -(r + x) * np.log(alpha + big_t)
    with np.errstate(divide="ignore", invalid="ignore"):
        l2 = math.log(a) - np.log(b + x - 1.0) - (r + x) * np.log(alpha + t)
    hi = np.where(x > 0, np.maximum(l1, l2), l1)
    lse = hi + np.log(np.exp(l1 - hi) + np.where(x > 0, np.exp(l2 - hi), 0.0))
    return const + gam + lse


def gamma_gamma_loglik_np(x, m, p, q, v) -> np.ndarray:
    x = np.asarray(x, dtype=float)
    m = np.asarray(m, dtype=float)
    px = p * x
    return (
        lgamma_np(px + q) - lgamma_np(px) - math.lgamma(q) + q * math.log(v)
        + (px - 1.0) * np.log(m) + px * np.log(x) - (px + q) * np.log(x * m + v)
    )
