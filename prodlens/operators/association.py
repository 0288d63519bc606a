"""φK association between mixed categorical and interval columns.

φK (Baak, Koopman, Snoek and Klous, 2020) reads a contingency table as a
discretised bivariate normal distribution: it is the correlation ρ of the
bivariate normal whose cell probabilities, cut at the observed marginal
quantiles, give the same χ² as the observed table once the χ² expected from
noise alone (the pedestal, here the table's degrees of freedom) is removed.

The contingency tables are built by Spark (one ``groupBy`` over all column
pairs at once, combined map-side).  Only those tables, whose size is bounded
by the number of levels per column, reach Python, one pair per group in
``applyInPandas``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The per-pair solver runs in Python workers: ship this module's code with the task.
cloudpickle.register_pickle_by_value(__import__(__name__, fromlist=["_"]))

DEFAULT_BINS = 10
_GL_X, _GL_W = np.polynomial.legendre.leggauss(40)
_CLIP = 8.0


def _norm_cdf(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.vectorize(math.erfc)(-np.asarray(x, dtype=float) / math.sqrt(2.0))


def bvn_cdf(h: np.ndarray, k: np.ndarray, rho: float) -> np.ndarray:
    """P(X <= h, Y <= k) for a standard bivariate normal with correlation ``rho``.

    Uses Φ2 = Φ(h)Φ(k) + 1/(2π) ∫_0^{asin ρ} exp(-(h² + k² - 2hk sin θ) / (2 cos² θ)) dθ,
    integrated by 40-point Gauss-Legendre quadrature.
    """
    h = np.clip(np.asarray(h, dtype=float), -_CLIP, _CLIP)
    k = np.clip(np.asarray(k, dtype=float), -_CLIP, _CLIP)
    base = _norm_cdf(h) * _norm_cdf(k)
    if rho == 0:
        return base
    top = math.asin(max(-1.0, min(1.0, rho)))
    theta = (_GL_X + 1) * top / 2
    w = _GL_W * top / 2
    s, c2 = np.sin(theta), np.cos(theta) ** 2
    hh, kk = h[..., None], k[..., None]
    integrand = np.exp(-(hh * hh + kk * kk - 2 * hh * kk * s) / (2 * np.maximum(c2, 1e-300)))
    return base + (integrand * w).sum(axis=-1) / (2 * math.pi)


def _cell_probs(a: np.ndarray, b: np.ndarray, rho: float) -> np.ndarray:
    """Bivariate-normal cell probabilities for marginal shares ``a`` (rows), ``b`` (cols)."""
    ca = np.concatenate([[0.0], np.cumsum(a)])
    cb = np.concatenate([[0.0], np.cumsum(b)])
    from statistics import NormalDist

    inv = NormalDist().inv_cdf
    hx = np.array([-_CLIP if p <= 0 else _CLIP if p >= 1 else inv(p) for p in ca])
    ky = np.array([-_CLIP if p <= 0 else _CLIP if p >= 1 else inv(p) for p in cb])
    grid = bvn_cdf(hx[:, None] + 0 * ky[None, :], ky[None, :] + 0 * hx[:, None], rho)
    return grid[1:, 1:] - grid[:-1, 1:] - grid[1:, :-1] + grid[:-1, :-1]


def phik_from_table(table: np.ndarray) -> tuple[float, float, int]:
    """(φK, observed χ², n) of a contingency table of counts."""
    t = np.asarray(table, dtype=float)
    t = t[t.sum(axis=1) > 0][:, t.sum(axis=0) > 0]
    n = float(t.sum())
    if n == 0 or t.shape[0] < 2 or t.shape[1] < 2:
        return float("nan"), float("nan"), int(n)
    a, b = t.sum(axis=1) / n, t.sum(axis=0) / n
    expected = np.outer(a, b) * n
    chi2 = float(((t - expected) ** 2 / expected).sum())
    pedestal = (t.shape[0] - 1) * (t.shape[1] - 1)
    target = chi2 - pedestal
    if target <= 0:
        return 0.0, chi2, int(n)
    indep = np.outer(a, b)

    def model_chi2(rho: float) -> float:
        p = _cell_probs(a, b, rho)
        return float(n * ((p - indep) ** 2 / indep).sum())

    if model_chi2(1.0 - 1e-9) <= target:
        return 1.0, chi2, int(n)
    lo, hi = 0.0, 1.0 - 1e-9
    for _ in range(60):
        mid = (lo + hi) / 2
        if model_chi2(mid) < target:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2, chi2, int(n)


def phik_matrix(
    df: DataFrame,
    categorical: Sequence[str],
    interval: Sequence[str],
    bins: int = DEFAULT_BINS,
) -> DataFrame:
    """φK for every unordered pair of columns; interval columns are cut into ``bins``
    equal-width bins between their minimum and maximum.  Rows where either column of
    a pair is NULL are left out of that pair.  Columns: feature_a, feature_b, n, chi2, phik.
    """
    order = list(dict.fromkeys([*categorical, *interval]))
    bounds = df.agg(*[F.min(c).alias(f"_lo_{c}") for c in interval], *[F.max(c).alias(f"_hi_{c}") for c in interval])
    levels = df.join(F.broadcast(bounds), how="inner")
    cols = {}
    for c in categorical:
        cols[c] = F.col(c).cast("string")
    for c in interval:
        lo, hi = F.col(f"_lo_{c}"), F.col(f"_hi_{c}")
        width = (hi - lo) / bins
        # padded, so that text order is the bins' order
        b = F.when(width > 0, F.least(F.floor((F.col(c) - lo) / width), F.lit(bins - 1))).otherwise(0)
        cols[c] = F.when(F.col(c).isNotNull(), F.lpad(b.cast("int").cast("string"), 9, "0"))
    pairs = [(x, y) for i, x in enumerate(order) for y in order[i + 1:]]
    exploded = levels.select(
        F.explode(F.array(*[
            F.struct(F.lit(x).alias("feature_a"), F.lit(y).alias("feature_b"), cols[x].alias("a"), cols[y].alias("b"))
            for x, y in pairs
        ])).alias("_p")
    ).select("_p.*").where(F.col("a").isNotNull() & F.col("b").isNotNull())
    tables = exploded.groupBy("feature_a", "feature_b", "a", "b").agg(F.count(F.lit(1)).alias("cnt"))

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        wide = pdf.pivot_table(index="a", columns="b", values="cnt", aggfunc="sum", fill_value=0)
        phik, chi2, n = phik_from_table(wide.to_numpy())
        return pd.DataFrame({
            "feature_a": [pdf["feature_a"].iloc[0]], "feature_b": [pdf["feature_b"].iloc[0]],
            "n": [n], "chi2": [chi2], "phik": [phik],
        })

    return tables.groupBy("feature_a", "feature_b").applyInPandas(
        solve, "feature_a string, feature_b string, n long, chi2 double, phik double"
    )
