"""Least-squares fit of the saturation curve ``y = a*x / (b + x)``.

MLlib has no non-linear least squares, and regressing on reciprocals would
minimise a different loss.  The data reaching the fit is a histogram of
(x, y, count) cells (see :func:`progression.operators.scan.state_histogram`):
a weighted least-squares problem on the cells has the same optimum as the
row-level one, and its size is bounded by (distinct x) x (distinct y), so each
configuration's fit is a small ``applyInPandas`` group.

The solver is Gauss-Newton with step halving, started from ``a = 10, b = 70``.
It iterates until the coefficients stop moving (rather than stopping at a loose
relative-offset tolerance) so that the reported minimum does not depend on
how many iterations happened to be run.  A singular Jacobian (for example when
every x is equal), a diverging iteration or a step that cannot reduce the
error far from a minimum gives ``converged = false`` and null coefficients.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

START_A = 10.0
START_B = 70.0
MAX_ITER = 2000
MIN_FACTOR = 1.0 / 1024.0


def fit_saturation(
    x: np.ndarray, y: np.ndarray, w: np.ndarray | None = None, a0: float = START_A, b0: float = START_B
) -> tuple[float | None, float | None, bool]:
    """Weighted least squares of ``y ~ a*x/(b+x)``; returns (a, b, converged)."""
    x = np.asarray(x, dtype=np.float64)
    y = np.asarray(y, dtype=np.float64)
    w = np.ones_like(x) if w is None else np.asarray(w, dtype=np.float64)
    keep = np.isfinite(x) & np.isfinite(y) & (w > 0)
    x, y, w = x[keep], y[keep], w[keep]
    if len(x) < 2:
        return None, None, False
    sw = np.sqrt(w)
    a, b = a0, b0

    def ssr_of(a_, b_):
        den = b_ + x
        if np.any(den == 0):
            return np.inf
        r = y - a_ * x / den
        return float(np.sum(w * r * r))

    ssr = ssr_of(a, b)
    if not np.isfinite(ssr):
        return None, None, False
    for _ in range(MAX_ITER):
        den = b + x
        g = x / den
        jac = np.column_stack([g, -a * x / (den * den)]) * sw[:, None]
        r = (y - a * g) * sw
        q, rr = np.linalg.qr(jac)
        diag = np.abs(np.diag(rr))
        if diag.min() <= 1e-10 * max(diag.max(), 1e-300):
            return None, None, False
        qtr = q.T @ r
        step = np.linalg.solve(rr, qtr)
        if ssr == 0.0:
            return a, b, True
        fac = 1.0
        accepted = False
        while fac >= MIN_FACTOR:
            na, nb = a + fac * step[0], b + fac * step[1]
            new = ssr_of(na, nb)
            if np.isfinite(new) and new <= ssr:
                accepted = True
                break
            fac /= 2.0
        # Relative offset: projected residual against the remaining residual.
        proj = float(qtr @ qtr)
        rest = max(ssr - proj, 0.0)
        offset = np.sqrt(proj / 2.0) / np.sqrt(rest / max(w.sum() - 2.0, 1.0)) if rest > 0 else 0.0
        if not accepted:
            if offset >= 1e-5:
                return None, None, False
            # Near the minimum the error sum no longer resolves the step, but
            # the gradient still does: take full Gauss-Newton steps while they
            # keep shrinking, so the result does not depend on summation order.
            return _polish(x, y, sw, a, b)
        moved = max(abs(na - a) / (abs(a) + 1e-12), abs(nb - b) / (abs(b) + 1e-12))
        a, b, ssr = na, nb, new
        if not (np.isfinite(a) and np.isfinite(b)):
            return None, None, False
        if moved < 1e-13 or offset < 1e-12:
            return a, b, True
    return None, None, False


def _polish(x, y, sw, a, b, rounds: int = 50) -> tuple[float, float, bool]:
    last = np.inf
    for _ in range(rounds):
        den = b + x
        g = x / den
        jac = np.column_stack([g, -a * x / (den * den)]) * sw[:, None]
        r = (y - a * g) * sw
        step = np.linalg.lstsq(jac, r, rcond=None)[0]
        size = max(abs(step[0]) / (abs(a) + 1e-12), abs(step[1]) / (abs(b) + 1e-12))
        if not np.isfinite(size) or size >= last:
            break
        a, b, last = a + step[0], b + step[1], size
        if size < 1e-15:
            break
    return a, b, True


FIT_SCHEMA = "config_id int, a double, b double, converged boolean"


def fit_groups(pdf: pd.DataFrame) -> pd.DataFrame:
    """``applyInPandas`` body: one histogram group (config_id, x, y, rows) to one fit row."""
    cid = int(pdf["config_id"].iloc[0])
    a, b, ok = fit_saturation(
        pdf["x"].to_numpy(dtype=np.float64, na_value=np.nan),
        pdf["y"].to_numpy(dtype=np.float64, na_value=np.nan),
        pdf["rows"].to_numpy(dtype=np.float64),
    )
    return pd.DataFrame({"config_id": [cid], "a": [a], "b": [b], "converged": [ok]})


# The walk below multiplies 1 + b by this factor per step, up to these ends.
WALK_FACTOR = 1.005
WALK_ENDS = (1e-9, 1e8)


def fit_downhill(x: np.ndarray, y: np.ndarray, w: np.ndarray, b0: float = START_B) -> tuple[float | None, float | None, bool]:
    """First minimum of the squared error met when ``b`` walks downhill from ``b0``.

    For every ``b`` above -1 the best ``a`` is known in closed form, which leaves one
    dimension.  Small steps find where the slope changes its sign, halving the step
    there gives the minimum.  Data whose error falls all the way to an end of the walk
    (or doesn't change, as with a single ``x``) have none: ``converged`` is false.
    """
    keep = np.isfinite(x) & np.isfinite(y) & (w > 0)
    xs, at = np.unique(x[keep], return_inverse=True)
    if len(xs) < 2:
        return None, None, False
    n, total = np.bincount(at, w[keep]), np.bincount(at, (w * y)[keep])

    def best_a(b: np.ndarray) -> np.ndarray:
        g = xs / (b[:, None] + xs)
        return (g @ total) / (g * g @ n)

    def slope(b: np.ndarray) -> np.ndarray:
        """Half the derivative of the squared error in ``b``, at the best ``a``."""
        a, den = best_a(b)[:, None], b[:, None] + xs
        return (a * xs / den**2 * (total - n * a * xs / den)).sum(axis=1)

    left = slope(np.array([b0]))[0] > 0
    factor, end = (1 / WALK_FACTOR, WALK_ENDS[0]) if left else (WALK_FACTOR, WALK_ENDS[1])
    last = 1 + b0
    while last > end if left else last < end:
        walk = last * factor ** np.arange(257)
        turned = np.flatnonzero((slope(walk[1:] - 1) > 0) != left)
        if len(turned):
            low, high = sorted(walk[turned[0] : turned[0] + 2] - 1)
            for _ in range(80):
                middle = (low + high) / 2
                low, high = (low, middle) if slope(np.array([middle]))[0] > 0 else (middle, high)
            return float(best_a(np.array([low]))[0]), float(low), True
        last = walk[-1]
    return None, None, False


def fit_cells(pdf: pd.DataFrame) -> pd.DataFrame:
    """One histogram group (x, y, rows) to a row of a, b (six decimals) and converged."""
    a, b, ok = fit_downhill(*(pdf[c].to_numpy(dtype=np.float64, na_value=np.nan) for c in ("x", "y", "rows")))
    return pd.DataFrame({"a": [round(a, 6) if ok else None], "b": [round(b, 6) if ok else None], "converged": [ok]})
