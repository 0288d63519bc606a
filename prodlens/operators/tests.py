"""Hypothesis tests on aggregated counts and moments.

Every function here works on one row per comparison (counts, means, variances),
computed beforehand by ordinary distributed aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from prodlens.functions.distributions import normal_two_sided_p, student_t_p_udf


def _d(c: Column) -> Column:
    return c.cast("double")


def two_proportion_z(x1: Column, n1: Column, x2: Column, n2: Column) -> Column:
    """Pooled two-proportion z statistic of sample 1 minus sample 2, no continuity
    correction; NULL when undefined (empty sample or pooled share 0 or 1)."""
    p1, p2 = F.try_divide(_d(x1), _d(n1)), F.try_divide(_d(x2), _d(n2))
    pooled = F.try_divide(_d(x1) + _d(x2), _d(n1) + _d(n2))
    se2 = pooled * (1 - pooled) * (F.try_divide(F.lit(1.0), _d(n1)) + F.try_divide(F.lit(1.0), _d(n2)))
    return F.when(se2 > 0, (p1 - p2) / F.sqrt(se2))


def z_test_p(z: Column) -> Column:
    return normal_two_sided_p(z)


def bonferroni(p: Column, family_size: int | Column) -> Column:
    """Bonferroni-adjusted p-value, capped at 1."""
    m = F.lit(family_size) if isinstance(family_size, int) else family_size
    return F.when(p.isNotNull(), F.least(F.lit(1.0), p * m))


def student_t(n_a: Column, mean_a: Column, var_a: Column, n_b: Column, mean_b: Column, var_b: Column) -> tuple[Column, Column]:
    """Student's t statistic with pooled sample variance, and its degrees of freedom.

    NULL when a sample has fewer than two values or the pooled variance is 0.
    """
    na, nb = _d(n_a), _d(n_b)
    df = na + nb - 2
    s2 = ((na - 1) * var_a + (nb - 1) * var_b) / df
    ok = (n_a >= 2) & (n_b >= 2) & (s2 > 0)
    t = F.when(ok, (mean_a - mean_b) / F.sqrt(s2 * (1 / na + 1 / nb)))
    return t, F.when(ok, df)


def welch_t(n_a: Column, mean_a: Column, var_a: Column, n_b: Column, mean_b: Column, var_b: Column) -> tuple[Column, Column]:
    """Welch's t statistic and Welch-Satterthwaite degrees of freedom."""
    na, nb = _d(n_a), _d(n_b)
    sa, sb = var_a / na, var_b / nb
    ok = (n_a >= 2) & (n_b >= 2) & ((sa + sb) > 0)
    t = F.when(ok, (mean_a - mean_b) / F.sqrt(sa + sb))
    df = F.when(ok, (sa + sb) * (sa + sb) / (sa * sa / (na - 1) + sb * sb / (nb - 1)))
    return t, df


def t_test_p(t: Column, df: Column) -> Column:
    """Two-sided p-value of a t statistic (Arrow UDF; use on aggregated rows only)."""
    return F.when(t.isNotNull() & df.isNotNull(), student_t_p_udf(t, df.cast("double")))
