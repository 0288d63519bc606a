"""Preparation operators: typing, missing values, de-duplication, banding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prodlens.operators.ranks import exact_quantiles
from prodlens.operators.relational import attach_scalars, first_per_key



def fill_missing(df: DataFrame, col: str, strategy: str = "median", by: Sequence[str] = (), value=None,
                 small_domain: bool = False) -> DataFrame:
    """Fill NULLs of ``col`` with a constant (``strategy='constant'``) or with the
    group's median, mean or mode (NULL groups are groups of their own); groups with
    no value fall back to the statistic over all rows.  ``small_domain`` tells that the
    column takes few distinct values."""
    by = list(by)
    if strategy == "constant":
        return df.withColumn(col, F.coalesce(F.col(col), F.lit(value)))

    def stat(keys):
        if strategy == "median":
            return exact_quantiles(df, col, {"_fill": 0.5}, by=keys, small_domain=small_domain).drop("n")
        if strategy == "mean":
            return df.groupBy(*keys).agg(F.avg(col).alias("_fill"))
        if strategy == "mode":
            # most frequent value, ties to the smallest
            counts = df.where(F.col(col).isNotNull()).groupBy(*keys, col).agg(F.count(F.lit(1)).alias("_n"))
            best = F.min(F.struct((-F.col("_n")).alias("_k"), F.col(col).alias("_v")))
            return counts.groupBy(*keys).agg(best.alias("_m")).select(*keys, F.col("_m._v").alias("_fill"))
        raise ValueError(f"unknown strategy {strategy!r}")

    overall = stat([]).select(F.col("_fill").alias("_all_fill"))
    filled = attach_scalars(df, overall)
    if by:
        local = stat(by).select(*[F.col(b).alias(f"_g_{b}") for b in by], "_fill")
        cond = [F.col(b).eqNullSafe(F.col(f"_g_{b}")) for b in by]
        filled = filled.join(local, cond, "left").drop(*[f"_g_{b}" for b in by])
    else:
        filled = filled.withColumn("_fill", F.lit(None))
    return filled.withColumn(col, F.coalesce(F.col(col), F.col("_fill"), F.col("_all_fill"))).drop("_fill", "_all_fill")


def dedup_exact(
    df: DataFrame, keys: Sequence[str] | None = None, order: Sequence[Column] = (), last: bool = False
) -> DataFrame:
    """Remove explicit duplicates: whole equal rows, or rows equal in ``keys`` keeping
    the first (or ``last``) by ``order`` (an aggregation, so a heavily repeated key is
    combined map-side rather than sorted in one task)."""
    if not keys:
        return df.distinct()
    others = [c for c in df.columns if c not in keys]
    order = list(order) or [F.col(c) for c in others]
    return first_per_key(df, list(keys), order, others, last).select(*df.columns)



def categorize(col: Column, edges: Sequence[float], labels: Sequence[str], missing: str | None = None) -> Column:
    """Label a value by left-closed ranges: labels[0] below edges[0], labels[i] in
    [edges[i-1], edges[i]), the last label from the last edge on."""
    if len(labels) != len(edges) + 1:
        raise ValueError("need one label more than edges")
    expr = F.when(col.isNull(), F.lit(missing))
    for edge, label in zip(edges, labels):
        expr = expr.when(col < edge, F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def relevant_period(df: DataFrame, col: str, periods: int) -> DataFrame:
    """Rows in the last ``periods`` values of an integer period column (e.g. years),
    counted back from its maximum; NULL periods are outside."""
    latest = df.agg(F.max(col).alias("_latest"))
    return attach_scalars(df, latest).where(F.col(col) >= F.col("_latest") - (periods - 1)).drop("_latest")


def parse_number(text: Column, missing_tokens: Sequence[str] = ()) -> Column:
    """Text to double: trimmed; listed tokens (any case) and unparsable text are NULL."""
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    missing = F.lower(trimmed).isin([t.lower() for t in missing_tokens])
    return F.when(missing, F.lit(None).cast(T.DoubleType())).otherwise(trimmed.try_cast(T.DoubleType()))
