"""Exact ranks, quantiles and rank tests without a single-task global sort.

A global rank is a prefix sum over sorted values.  An unpartitioned window would
do it in one task, and Spark's exact ``percentile`` keeps every distinct value of
a group in one aggregation buffer; neither survives a group with billions of
distinct values.  The plan here is the distributed prefix sum:

1. count rows per (group, value), with map-side partial aggregation, so a hot
   value costs one row per task;
2. range-partition those counts by (group, value) — Spark samples the keys and
   cuts them into partitions of similar size — sort within partitions, and
   checkpoint, so the partitions and their order are fixed for what follows;
3. take running sums inside each partition in one vectorised pass;
4. add each partition's offset: a running sum over the per-(partition, group)
   totals, a table with at most (partitions × groups-per-partition) rows.

No task ever holds more than one range partition, whatever the size of a group.
Small value domains (ratings, seat counts, days) can use Spark's exact
``percentile`` directly: its buffer grows with distinct values, not rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The per-partition prefix pass runs in Python workers: ship this module's code
# with the task so that workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(__import__(__name__, fromlist=["_"]))


def _checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the session's checkpoint folder (reliable storage)."""
    spark = df.sparkSession
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for exact ranks")
        sc.setCheckpointDir(folder)
    return df.checkpoint(eager=True)


def _prefix_pass(key: list[str], weights: list[str]):
    """Running sums of ``weights`` per key inside one sorted partition, exclusive of
    the current row; state carries across Arrow batches of the same partition."""

    def run(batches):
        last_key, carry = None, None
        for pdf in batches:
            if pdf.empty:
                continue
            n = len(pdf)
            cols = [pdf[k] for k in key]
            new = np.zeros(n, dtype=bool)
            for c in cols:
                prev = c.shift(1)
                differs = (c != prev) & ~(c.isna() & prev.isna())
                new |= differs.to_numpy(dtype=bool)
            first = tuple(None if pd.isna(c.iloc[0]) else c.iloc[0] for c in cols)
            new[0] = first != last_key
            group = np.cumsum(new)
            out = {}
            for w in weights:
                vals = pdf[w].to_numpy(dtype="int64")
                csum = pd.Series(vals).groupby(group).cumsum().to_numpy() - vals
                if not new[0] and carry is not None:
                    csum[group == group[0]] += carry[w]
                out[f"_local_{w}"] = csum
            last_key = tuple(None if pd.isna(c.iloc[-1]) else c.iloc[-1] for c in cols)
            carry = {w: int(out[f"_local_{w}"][-1] + pdf[w].iloc[-1]) for w in weights}
            yield pdf.assign(**out)

    return run


def value_offsets(
    counts: DataFrame,
    value: str,
    by: Sequence[str] = (),
    weights: Sequence[str] = ("cnt",),
    partitions: int | None = None,
) -> DataFrame:
    """Add, for each weight column ``w``, ``below_w`` (sum of ``w`` over smaller values
    of the group) and ``total_w`` (sum of ``w`` over the group).

    ``counts`` must hold one row per (by, value), e.g. a ``groupBy(by, value)`` count,
    with integer weights.  NULL keys in ``by`` form their own groups.
    """
    by, weights = list(by), list(weights)
    key = by if by else ["_one"]
    base = counts if by else counts.withColumn("_one", F.lit(0))
    order = [F.col(k).asc_nulls_first() for k in key] + [F.col(value).asc_nulls_first()]
    typed = base.select(*[F.col(c).cast("long").alias(c) if c in weights else F.col(c) for c in base.columns])
    # without an explicit count, adaptive execution merges small neighbouring ranges;
    # the checkpoint then fixes whichever partitions were produced
    by_range = typed.repartitionByRange(partitions, *order) if partitions else typed.repartitionByRange(*order)
    ranged = _checkpointed(
        by_range
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
    )
    schema = T.StructType(ranged.schema.fields + [T.StructField(f"_local_{w}", T.LongType()) for w in weights])
    local = ranged.mapInPandas(_prefix_pass(key, weights), schema)
    totals = ranged.groupBy("_pid", *key).agg(*[F.sum(w).alias(f"_pt_{w}") for w in weights])
    before = Window.partitionBy(*key).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*key)
    offsets = totals.select(
        "_pid", *key,
        *[F.coalesce(F.sum(f"_pt_{w}").over(before), F.lit(0)).alias(f"_off_{w}") for w in weights],
        *[F.sum(f"_pt_{w}").over(whole).alias(f"total_{w}") for w in weights],
    )
    renamed = [f"_k{i}" for i in range(len(key))]
    offsets = offsets.toDF("_pid2", *renamed, *offsets.columns[1 + len(key):])
    cond = [F.col("_pid") == F.col("_pid2")] + [F.col(k).eqNullSafe(F.col(r)) for k, r in zip(key, renamed)]
    # one offset row per (range partition, group): small for few groups, but it grows
    # with the number of groups, so the join strategy is left to adaptive execution,
    # which broadcasts only after measuring the table
    joined = local.join(offsets, cond, "inner")
    out = [F.col(c) for c in counts.columns]
    for w in weights:
        out.append((F.col(f"_local_{w}") + F.col(f"_off_{w}")).alias(f"below_{w}"))
        out.append(F.col(f"total_{w}"))
    return joined.select(*out)


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: dict[str, float],
    by: Sequence[str] = (),
    small_domain: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics.

    For n non-NULL values sorted x_0..x_{n-1}, quantile q is
    x_lo + (x_hi - x_lo) * (h - lo) with h = (n - 1) q, lo = floor(h), hi = ceil(h):
    the same definition as ``percentile``/``median`` and NumPy's default.  Returns one
    row per group with one column per entry of ``probs`` and ``n``.

    ``small_domain=True`` declares that the column takes few distinct values (a
    rating, a count of seats or days); Spark's exact ``percentile`` is then used
    directly, since its per-group buffer is bounded by the number of distinct values.
    """
    by = list(by)
    clean = df.where(F.col(value).isNotNull() & ~F.isnan(F.col(value).cast("double")))
    if small_domain:
        names = list(probs)
        agg = clean.groupBy(*by).agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile(F.col(value).cast("double"), [probs[k] for k in names]).alias("_q"),
        )
        return agg.select(*by, "n", *[F.col("_q")[i].alias(k) for i, k in enumerate(names)])
    counts = (
        df.where(F.col(value).isNotNull() & ~F.isnan(F.col(value).cast("double")))
        .groupBy(*by, value)
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    pos = value_offsets(counts, value, by, ("cnt",), partitions)
    n = F.col("total_cnt")
    aggs = [F.max("total_cnt").alias("n")]
    first, last = F.col("below_cnt"), F.col("below_cnt") + F.col("cnt") - 1
    for name, q in probs.items():
        h = (n - 1).cast("double") * q
        lo, hi = F.floor(h), F.ceil(h)
        aggs.append(F.max(F.when((first <= lo) & (lo <= last), F.col(value))).alias(f"_lo_{name}"))
        aggs.append(F.max(F.when((first <= hi) & (hi <= last), F.col(value))).alias(f"_hi_{name}"))
        aggs.append(F.max(h - lo).alias(f"_fr_{name}"))
    grouped = pos.groupBy(*by).agg(*aggs)
    cols = [F.col(b) for b in by] + [F.col("n")]
    for name in probs:
        lo_v = F.col(f"_lo_{name}").cast("double")
        hi_v = F.col(f"_hi_{name}").cast("double")
        cols.append((lo_v + (hi_v - lo_v) * F.col(f"_fr_{name}")).alias(name))
    return grouped.select(*cols)


def mid_ranks(df: DataFrame, value: str, by: Sequence[str] = (), out: str = "rank",
              partitions: int | None = None) -> DataFrame:
    """Attach the mid-rank (1-based, ties share the mean rank) of ``value`` within ``by``.

    Rows with a NULL value get a NULL rank.
    """
    by = list(by)
    counts = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("cnt"))
    pos = value_offsets(counts, value, by, ("cnt",), partitions).select(
        *by, value, (F.col("below_cnt") + (F.col("cnt") + 1) / 2.0).alias(out)
    )
    renamed = [f"_r{i}" for i in range(len(by))] + ["_rv"]
    pos = pos.toDF(*renamed, out)
    on = [F.col(c).eqNullSafe(F.col(r)) for c, r in zip(by + [value], renamed)]
    return df.join(pos, on, "left").drop(*renamed)


def descending_rank(df: DataFrame, value: str, out: str = "rank") -> DataFrame:
    """Add each row's place by ``value``, highest first; equal values share the best place.

    Rows with a NULL value get a NULL rank.  No task sees all rows, unlike with ``rank`` over a
    window without partitions.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy((-F.col(value)).alias("_value")).agg(F.count("*").alias("cnt"))
    places = value_offsets(counts, "_value").select("_value", (F.col("below_cnt") + 1).cast("int").alias(out))
    return df.join(places, -F.col(value) == F.col("_value"), "left").drop("_value")


def mann_whitney(
    df: DataFrame,
    value: str,
    is_a: Column,
    by: Sequence[str] = (),
    partitions: int | None = None,
) -> DataFrame:
    """Two-sided Mann-Whitney test of sample a (``is_a`` true) against b, per group.

    U of sample a counts pairs (a > b) plus half of ties, which equals the rank sum of a
    on mid-ranks minus n_a(n_a+1)/2.  The p-value uses the normal approximation with
    tie correction and a 0.5 continuity correction.  Columns: by…, n_a, n_b, u, z, p.
    """
    from prodlens.functions.distributions import normal_two_sided_p

    by = list(by)
    counts = (
        df.where(F.col(value).isNotNull() & is_a.isNotNull())
        .groupBy(*by, value)
        .agg(
            F.sum(F.when(is_a, 1).otherwise(0)).cast("long").alias("cnt_a"),
            F.sum(F.when(is_a, 0).otherwise(1)).cast("long").alias("cnt_b"),
        )
    )
    pos = value_offsets(counts, value, by, ("cnt_b",), partitions)
    t = (F.col("cnt_a") + F.col("cnt_b")).cast("double")
    agg = pos.groupBy(*by).agg(
        F.sum("cnt_a").cast("long").alias("n_a"),
        F.sum("cnt_b").cast("long").alias("n_b"),
        F.sum(F.col("cnt_a") * (F.col("below_cnt_b") + 0.5 * F.col("cnt_b"))).alias("u"),
        F.sum(t * t * t - t).alias("_ties"),
    )
    n_a, n_b = F.col("n_a").cast("double"), F.col("n_b").cast("double")
    n = n_a + n_b
    var = n_a * n_b / 12.0 * ((n + 1) - F.col("_ties") / (n * (n - 1)))
    dev = F.greatest(F.abs(F.col("u") - n_a * n_b / 2.0) - 0.5, F.lit(0.0))
    z = F.when((F.col("n_a") > 0) & (F.col("n_b") > 0) & (var > 0), dev / F.sqrt(var))
    return agg.withColumn("z", z).withColumn("p", normal_two_sided_p(F.col("z"))).drop("_ties")


def quantiles_of_columns(
    df: DataFrame,
    by: Sequence[str],
    sources: dict[str, Column],
    specs: dict[str, tuple[str, float]],
    partitions: int | None = None,
) -> DataFrame:
    """Several exact quantiles of several columns per group, in one rank plan.

    ``sources`` names the columns (``{"price": F.col("last_price")}``) and ``specs``
    the outputs (``{"median_price": ("price", 0.5)}``).  The columns are stacked into
    one long frame keyed by (group, source) so that a single distributed rank pass
    serves all of them.  Returns one row per group that has any non-NULL value.
    """
    by = list(by)
    long = df.select(
        *by,
        F.explode(
            F.array(*[F.struct(F.lit(name).alias("_m"), col.cast("double").alias("_v")) for name, col in sources.items()])
        ).alias("_s"),
    ).select(*by, "_s._m", "_s._v")
    probs = sorted({q for _, q in specs.values()})
    pnames = {q: f"_p{i}" for i, q in enumerate(probs)}
    q = exact_quantiles(long, "_v", {pnames[p]: p for p in probs}, by=[*by, "_m"], partitions=partitions)
    return q.groupBy(*by).agg(
        *[F.max(F.when(F.col("_m") == src, F.col(pnames[p]))).alias(out) for out, (src, p) in specs.items()]
    )
