"""Maximum-likelihood fitting with Spark evaluating the likelihood.

The data are first reduced to distinct model inputs with a weight (for
BG/NBD, (x, t, T) take few distinct values however many customers there
are, because t and T are whole days over a bounded span).  The optimiser
is a box-constrained Newton method in log-parameter space:

* every iteration evaluates the objective at a finite-difference stencil
  (centre, +-h per parameter, +h+h per pair) in ONE job: each task sums the
  weighted log-likelihood of its rows for every candidate (NumPy kernel via
  ``mapInPandas``) and returns one partial sum per candidate;
* the stencil is laid around the end of the full Newton step (with absolute
  eigenvalues, so the step always goes uphill), so a step that gains what it
  promised has its successor's derivatives with it;
* else a second job tries shorter steps and some along the gradient;
* parameters pinned at a bound with the gradient pointing outwards are held
  fixed (active set).

Only parameter vectors and summed log-likelihoods cross the driver boundary.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Generator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


@dataclass
class FitResult:
    params: tuple[float, ...]
    log_likelihood: float
    iterations: int
    gradient_norm: float
    converged: bool
    at_bound: bool


def _near_bound(theta: Sequence[float], lo: float, hi: float, rel: float = 0.01) -> bool:
    return any(v <= lo * (1 + rel) or v >= hi * (1 - rel) for v in theta)


def maximize(
    data: DataFrame,
    weight: str,
    loglik: Callable[[pd.DataFrame, tuple[float, ...]], np.ndarray],
    start: Sequence[float],
    bounds: tuple[float, float],
) -> FitResult:
    """Maximise sum(weight * loglik(rows, theta)) over theta in [lo, hi]^k.

    ``loglik`` maps a pandas batch of ``data`` and a parameter tuple to the
    per-row log-likelihoods; it runs on the executors."""
    return maximize_each(data, None, weight, loglik, [start], bounds)[0]


def maximize_each(
    data: DataFrame,
    fit: str | None,
    weight: str,
    loglik: Callable[[pd.DataFrame, tuple[float, ...]], np.ndarray],
    starts: Sequence[Sequence[float]],
    bounds: tuple[float, float],
) -> list[FitResult]:
    """Several fits of one model at once: column ``fit`` (0, 1, ...) tells to
    which fit a row belongs.  Each job takes every unfinished fit a step on, so
    all of them need as many jobs as the slowest one."""
    def evaluate(points: dict[int, list[np.ndarray]]) -> dict[int, list[float]]:
        thetas = {i: [tuple(np.exp(p).tolist()) for p in asked] for i, asked in points.items()}

        def partial_sums(batches):
            sums = {i: np.zeros(len(asked)) for i, asked in thetas.items()}
            for pdf in batches:
                for i, part in [(0, pdf)] if fit is None else pdf.groupby(fit):
                    w = part[weight].to_numpy(dtype=float)
                    for k, theta in enumerate(thetas.get(i, ())):
                        with np.errstate(all="ignore"):
                            sums[i][k] += float(np.sum(w * loglik(part, theta)))
            yield pd.DataFrame([(i, k, v) for i, own in sums.items() for k, v in enumerate(own)], columns=["fit", "point", "value"])

        totals = {i: np.zeros(len(asked)) for i, asked in points.items()}
        for i, k, value in data.mapInPandas(partial_sums, "fit int, point int, value double").collect():
            totals[i][k] += value
        return {i: np.where(np.isfinite(own), own, -np.inf).tolist() for i, own in totals.items()}

    climbs = [_climb(start, bounds) for start in starts]
    asked, results = {i: next(climb) for i, climb in enumerate(climbs)}, {}
    while asked:
        for i, values in evaluate(asked).items():
            try:
                asked[i] = climbs[i].send(values)
            except StopIteration as done:
                del asked[i]
                results[i] = done.value
    return [results[i] for i in range(len(starts))]


def _climb(start: Sequence[float], bounds: tuple[float, float], h: float = 1e-3,
           tol: float = 1e-7) -> Generator[list[np.ndarray], list[float], FitResult]:
    """The steps of one fit: yields points (logarithms of parameters) and is
    sent the objective at each.

    Steps go on until the gradient vanishes or no step gains ``tol``; as each
    one gains more and the box bounds the sum, they end.  ``converged`` tells
    whether the gradient had vanished relative to the sum."""
    lo, hi = math.log(bounds[0]), math.log(bounds[1])
    k = len(start)
    u = np.clip(np.log(np.asarray(start, dtype=float)), lo, hi)

    eye = np.eye(k)
    pairs = [(i, j) for i in range(k) for j in range(i + 1, k)]

    def stencil(u: np.ndarray) -> list[np.ndarray]:
        steps = [h * e for e in eye] + [-h * e for e in eye] + [h * (eye[i] + eye[j]) for i, j in pairs]
        return [u, *(np.clip(u + s, lo, hi) for s in steps)]

    pts = stencil(u)
    fs = yield pts
    it, gnorm = 0, math.inf
    while True:
        it += 1
        fc = fs[0]
        fp = np.array(fs[1:1 + k])
        fm = np.array(fs[1 + k:1 + 2 * k])
        fpp = fs[1 + 2 * k:]
        step_p = np.array([pts[1 + i][i] - u[i] for i in range(k)])
        step_m = np.array([u[i] - pts[1 + k + i][i] for i in range(k)])
        g = np.zeros(k)
        hess = np.zeros((k, k))
        for i in range(k):
            if step_p[i] > 0 and step_m[i] > 0:
                g[i] = (fp[i] - fm[i]) / (step_p[i] + step_m[i])
                hess[i, i] = 2 * ((fp[i] - fc) / step_p[i] + (fm[i] - fc) / step_m[i]) / (step_p[i] + step_m[i])
            elif step_p[i] > 0:
                g[i] = (fp[i] - fc) / step_p[i]
                hess[i, i] = -1.0
            else:
                g[i] = (fc - fm[i]) / max(step_m[i], 1e-12)
                hess[i, i] = -1.0
        for (i, j), fij in zip(pairs, fpp):
            if step_p[i] > 0 and step_p[j] > 0:
                hess[i, j] = hess[j, i] = (fij - fp[i] - fp[j] + fc) / (step_p[i] * step_p[j])
        free = np.array([
            not ((u[i] <= lo + 1e-12 and g[i] < 0) or (u[i] >= hi - 1e-12 and g[i] > 0)) for i in range(k)
        ])
        gnorm = float(np.max(np.abs(g[free]))) if free.any() else 0.0
        f0 = fc
        if gnorm < 1e-6 * max(1.0, abs(fc)) * 1e-3:
            break
        d = np.zeros(k)
        if free.any():
            hf = hess[np.ix_(free, free)]
            w, v = np.linalg.eigh((hf + hf.T) / 2)
            w = np.maximum(np.abs(w), 1e-8 * max(1.0, float(np.max(np.abs(w)))))
            d[free] = v @ ((v.T @ g[free]) / w)
        norm = float(np.linalg.norm(d))
        if norm > 3.0:
            d *= 3.0 / norm
        after = stencil(np.clip(u + d, lo, hi))
        promised = float(g @ (after[0] - u))
        fs = yield after
        if fs[0] - fc > max(tol, 0.1 * promised):
            u, pts = after[0], after
            continue
        gdir = np.where(free, g, 0.0)
        gn = float(np.linalg.norm(gdir))
        if gn > 0:
            gdir = gdir / gn
        cands = [np.clip(u + s * d, lo, hi) for s in (1.0, 0.5, 0.25, 0.1, 0.02)]
        cands += [np.clip(u + s * gdir, lo, hi) for s in (0.3, 0.03, 0.003)]
        fc_list = yield cands
        best = int(np.argmax(fc_list))
        if fc_list[best] <= fc:
            break
        u, f0 = cands[best], fc_list[best]
        if f0 - fc < tol:
            break
        pts = stencil(u)
        fs = yield pts
    theta = tuple(float(v) for v in np.exp(u))
    converged = gnorm < 1e-6 * max(1.0, abs(f0))
    return FitResult(theta, f0, it, gnorm, bool(converged), _near_bound(theta, bounds[0], bounds[1]))
