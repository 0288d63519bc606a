"""Tail probabilities of the normal, chi-square and Student t distributions.

The normal tail is a native Column expression (Hart's double-precision rational
approximation as published by West, 2005), so z-tests and Mann-Whitney tests
stay inside whole-stage code generation.  The same formula is available as SQL
text for reference queries.  Chi-square tails for 1 and 2 degrees of freedom
have closed forms in the normal tail and the exponential.

Student's t needs the regularised incomplete beta function, which Spark lacks.
It is evaluated in an Arrow-batched pandas UDF; it is only ever applied to
already-aggregated rows (one per comparison), never to fact rows.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The UDFs below run in Python workers.  Pickling this module's functions by value
# ships their code with the task, so workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(__import__(__name__, fromlist=["_"]))

# Coefficients of Hart's approximation of the lower normal tail Φ(-x), x >= 0:
# numerator (degree 6) and denominator (degree 7), highest power first.
_HART_NUM = [
    3.52624965998911e-02, 0.700383064443688, 6.37396220353165, 33.912866078383,
    112.079291497871, 221.213596169931, 220.206867912376,
]
_HART_DEN = [
    8.83883476483184e-02, 1.75566716318264, 16.064177579207, 86.7807322029461,
    296.564248779674, 637.333633378831, 793.826512519948, 440.413735824752,
]
_HART_SWITCH = 7.07106781186547
_SQRT_2PI = 2.506628274631


def _horner(coeffs: list[float], x):
    acc = coeffs[0] * x + coeffs[1]
    for c in coeffs[2:]:
        acc = acc * x + c
    return acc


def normal_lower_tail(x: Column) -> Column:
    """Φ(-|x|): probability that a standard normal variable is below -|x|."""
    a = F.abs(x)
    e = F.exp(-a * a / 2)
    rational = e * _horner(_HART_NUM, a) / _horner(_HART_DEN, a)
    frac = a + 0.65
    for k in (4, 3, 2, 1):
        frac = a + F.lit(float(k)) / frac
    asymptotic = e / frac / _SQRT_2PI
    return (
        F.when(x.isNull() | F.isnan(x), F.lit(None).cast("double"))
        .when(a > 37, F.lit(0.0))
        .when(a < _HART_SWITCH, rational)
        .otherwise(asymptotic)
    )


def normal_two_sided_p(z: Column) -> Column:
    """Two-sided p-value of a standard normal statistic, capped at 1."""
    # least() skips NULLs, so the guard keeps an undefined statistic's p-value NULL
    return F.when(z.isNotNull(), F.least(F.lit(1.0), 2 * normal_lower_tail(z)))


def chi2_sf(x: Column, df: int) -> Column:
    """Upper tail of the chi-square distribution for 1 or 2 degrees of freedom."""
    if df == 1:
        return F.when(x.isNotNull(), F.least(F.lit(1.0), 2 * normal_lower_tail(F.sqrt(x))))
    if df == 2:
        return F.exp(-x / 2)
    raise ValueError("closed forms exist for df 1 and 2; use chi2_sf_udf otherwise")


def normal_lower_tail_sql(x: str) -> str:
    """Φ(-|x|) as SQL text over the expression ``x`` (for reference queries)."""
    a = f"abs({x})"

    def horner(coeffs):
        s = f"({coeffs[0]!r} * {a} + {coeffs[1]!r})"
        for c in coeffs[2:]:
            s = f"({s} * {a} + {c!r})"
        return s

    e = f"exp(-{a} * {a} / 2)"
    frac = f"({a} + 0.65)"
    for k in (4, 3, 2, 1):
        frac = f"({a} + {k}.0 / {frac})"
    return (
        f"(CASE WHEN {x} IS NULL OR isnan({x}) THEN NULL WHEN {a} > 37 THEN 0.0 "
        f"WHEN {a} < {_HART_SWITCH} THEN {e} * {horner(_HART_NUM)} / {horner(_HART_DEN)} "
        f"ELSE {e} / {frac} / {_SQRT_2PI} END)"
    )


def normal_two_sided_p_sql(z: str) -> str:
    return f"(CASE WHEN ({z}) IS NULL THEN NULL ELSE least(1.0, 2 * {normal_lower_tail_sql(z)}) END)"


# ---------------------------------------------------------------------------
# Student t and general chi-square tails (Python, on aggregated rows only)
# ---------------------------------------------------------------------------

def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    tiny, eps = 1e-300, 3e-16
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = tiny if abs(d) < tiny else d
    d = 1.0 / d
    h = d
    for m in range(1, 10000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = tiny if abs(d) < tiny else d
        c = 1.0 + aa / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = tiny if abs(d) < tiny else d
        c = 1.0 + aa / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < eps:
            break
    return h


def betainc_regularized(a: float, b: float, x: float) -> float:
    """I_x(a, b), the regularised incomplete beta function."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    ln_front = (
        math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
        + a * math.log(x) + b * math.log1p(-x)
    )
    front = math.exp(ln_front)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1.0 - x) / b


def student_t_two_sided(t: float, df: float) -> float | None:
    """Two-sided p-value of a Student t statistic."""
    if t is None or df is None or not math.isfinite(t) or not (df > 0):
        return None
    if df > 1e6:  # log-gamma values would cancel; Wallace's normal form errs by about 1 / df**2
        z = (8 * df + 1) / (8 * df + 3) * math.sqrt(df * math.log1p(t * t / df))
        return math.erfc(z / math.sqrt(2))
    return min(1.0, betainc_regularized(df / 2.0, 0.5, df / (df + t * t)))


def _gammainc_upper_regularized(a: float, x: float) -> float:
    """Q(a, x) by series (x < a + 1) or continued fraction."""
    if x <= 0:
        return 1.0
    gln = math.lgamma(a)
    if x < a + 1.0:
        ap, s, delta = a, 1.0 / a, 1.0 / a
        for _ in range(10000):
            ap += 1.0
            delta *= x / ap
            s += delta
            if abs(delta) < abs(s) * 3e-16:
                break
        return 1.0 - s * math.exp(-x + a * math.log(x) - gln)
    tiny = 1e-300
    b = x + 1.0 - a
    c, d = 1.0 / tiny, 1.0 / b
    h = d
    for i in range(1, 10000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 3e-16:
            break
    return math.exp(-x + a * math.log(x) - gln) * h


def chi2_upper_tail(x: float, df: float) -> float | None:
    if x is None or df is None or not math.isfinite(x) or not (df > 0):
        return None
    return _gammainc_upper_regularized(df / 2.0, x / 2.0)


def _apply(fn, *series: pd.Series) -> pd.Series:
    out = []
    for values in zip(*series):
        if any(v is None or (isinstance(v, float) and math.isnan(v)) for v in values):
            out.append(None)
        else:
            out.append(fn(*[float(v) for v in values]))
    return pd.Series(np.array(out, dtype="float64") if out else np.array([], dtype="float64"))


@F.pandas_udf(T.DoubleType())
def student_t_p_udf(t: pd.Series, df: pd.Series) -> pd.Series:
    """Two-sided Student t p-value; apply only to aggregated rows."""
    return _apply(student_t_two_sided, t, df)


@F.pandas_udf(T.DoubleType())
def chi2_sf_udf(x: pd.Series, df: pd.Series) -> pd.Series:
    """Upper chi-square tail for any degrees of freedom; apply only to aggregated rows."""
    return _apply(chi2_upper_tail, x, df)
