"""Exploratory statistics as distributed aggregations: missing-value profiles,
descriptive statistics, histograms, 2-D density grids, correlations, outlier
fences and dependence profiles.

Charts are replaced by the tables behind them; every function returns a small
aggregated DataFrame whose size does not grow with the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prodlens.operators.ranks import exact_quantiles, mid_ranks
from prodlens.operators.relational import attach_scalars, for_each_name


def missing_profile(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Rows, missing values (NULL, or NaN in floating-point columns) and their share
    for each column, from a single aggregation pass."""
    cols = list(cols or df.columns)
    kinds = dict(df.dtypes)
    missing = []
    for c in cols:
        cond = F.col(c).isNull()
        if kinds[c] in ("double", "float"):
            cond = cond | F.isnan(F.col(c))
        missing.append(F.count_if(cond).cast("long").alias(c))
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *missing)
    long = wide.unpivot(["_rows"], cols, "column_name", "missing")
    return long.select(
        "column_name", F.col("_rows").alias("rows"), "missing",
        F.try_divide(F.col("missing").cast("double"), F.col("_rows").cast("double")).alias("share"),
    )


def describe_columns(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (), small_domain: bool = False) -> DataFrame:
    """Count, mean, sample deviation (NULL below two values), minimum, quartiles
    (linear interpolation) and maximum of each column's non-NULL values, per group."""
    by = list(by)
    long = df.select(
        *by,
        F.explode(F.array(*[F.struct(F.lit(c).alias("parameter"), F.col(c).cast("double").alias("v")) for c in cols])).alias("_s"),
    ).select(*by, "_s.parameter", "_s.v").where(F.col("v").isNotNull() & ~F.isnan("v"))
    base = long.groupBy(*by, "parameter").agg(
        F.count(F.lit(1)).alias("n"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("_sd"),
        F.min("v").alias("min"), F.max("v").alias("max"),
    )
    q = exact_quantiles(long, "v", {"q1": 0.25, "median": 0.5, "q3": 0.75}, by=[*by, "parameter"], small_domain=small_domain).drop("n")
    return base.join(q, [*by, "parameter"]).select(
        *by, "parameter", "n", "mean", F.when(F.col("n") >= 2, F.col("_sd")).alias("std"),
        "min", "q1", "median", "q3", "max",
    )


def histogram(df: DataFrame, col: str, bins: int) -> DataFrame:
    """Equal-width histogram between the column's minimum and maximum: bins 0…bins-1,
    empty bins included, the last bin also holding the maximum.  The bounds are one
    aggregate row attached to every value, so no value is collected to the driver."""
    values = df.select(F.col(col).cast("double").alias("_x")).where(F.col("_x").isNotNull())
    bounds = values.agg(F.min("_x").alias("lo"), F.max("_x").alias("hi")).withColumn(
        "w", (F.col("hi") - F.col("lo")) / bins
    )
    b = F.when(F.col("w") > 0, F.least(F.floor((F.col("_x") - F.col("lo")) / F.col("w")), F.lit(bins - 1))).otherwise(0)
    counts = attach_scalars(values, bounds).groupBy(b.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("_n"))
    spine = bounds.where(F.col("lo").isNotNull()).select(
        "lo", "w", F.explode(F.sequence(F.lit(0), F.when(F.col("w") > 0, bins - 1).otherwise(0))).alias("bin")
    )
    return spine.join(counts, "bin", "left").select(
        F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("lower"),
        (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("upper"),
        F.coalesce("_n", F.lit(0)).cast("long").alias("count"),
    )



def correlations(df: DataFrame, target: str, factors: Sequence[str], methods: Sequence[str] = ("pearson",)) -> DataFrame:
    """Correlation of ``target`` with each factor on pairwise-complete rows.

    'pearson' is the product-moment correlation; 'spearman' is Pearson's on mid-ranks
    computed per factor by the distributed rank operator.  Also returns n, the
    least-squares slope of target on factor, and r².  Undefined values (n < 2, a
    constant side) are NULL; a factor without complete rows has n = 0.
    """
    long = df.select(
        F.col(target).cast("double").alias("y"),
        F.explode(F.array(*[F.struct(F.lit(f).alias("factor"), F.col(f).cast("double").alias("x")) for f in factors])).alias("_s"),
    ).select("_s.factor", "_s.x", "y").where(F.col("x").isNotNull() & F.col("y").isNotNull())
    out = None
    for method in methods:
        if method == "pearson":
            data, x, y = long, "x", "y"
        elif method == "spearman":
            data, x, y = mid_ranks(mid_ranks(long, "x", ["factor"], "rx"), "y", ["factor"], "ry"), "rx", "ry"
        else:
            raise ValueError(f"unknown method {method!r}")
        agg = data.groupBy("factor").agg(
            F.count(F.lit(1)).alias("n"), F.corr(x, y).alias("_r"), F.var_samp(x).alias("_vx"),
            F.var_samp(y).alias("_vy"), F.covar_samp(x, y).alias("_cov"),
        )
        agg = for_each_name(agg, "factor", factors)
        ok = (F.col("n") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
        r = F.when(ok, F.col("_r"))
        part = agg.select(
            "factor", F.lit(method).alias("method"), "n", r.alias("corr"),
            F.when(ok, F.col("_cov") / F.col("_vx")).alias("slope"), (r * r).alias("r2"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def iqr_fences(df: DataFrame, col: str, by: Sequence[str] = (), k: float = 1.5) -> DataFrame:
    """Per group: q1, q3 and the fences q1 - k·IQR and q3 + k·IQR of ``col``."""
    q = exact_quantiles(df, col, {"q1": 0.25, "q3": 0.75}, by=by)
    iqr = F.col("q3") - F.col("q1")
    return q.select(*by, "q1", "q3", (F.col("q1") - k * iqr).alias("lower"), (F.col("q3") + k * iqr).alias("upper"))


def flag_outliers(df: DataFrame, col: str, by: Sequence[str] = (), k: float = 1.5) -> DataFrame:
    """Rows of ``df`` with their group's fences and ``outlier`` (outside them).
    The fences are one row per group; the join back to the rows is null-safe."""
    by = list(by)
    fences = iqr_fences(df, col, by, k)
    if not by:
        return attach_scalars(df, fences.select("lower", "upper")).withColumn(
            "outlier", (F.col(col) < F.col("lower")) | (F.col(col) > F.col("upper"))
        )
    renamed = fences.select(*[F.col(b).alias(f"_f_{b}") for b in by], "lower", "upper")
    cond = [F.col(b).eqNullSafe(F.col(f"_f_{b}")) for b in by]
    return df.join(renamed, cond, "left").drop(*[f"_f_{b}" for b in by]).withColumn(
        "outlier", (F.col(col) < F.col("lower")) | (F.col(col) > F.col("upper"))
    )
