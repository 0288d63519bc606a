"""Relational building blocks: de-duplication, first record per key, scalar attach,
top-k and shares of a total."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def attach_scalars(df: DataFrame, scalars: DataFrame) -> DataFrame:
    """Append the columns of a one-row aggregate (a global total) to every row of ``df``.

    ``scalars`` must be a global aggregate (exactly one row), so broadcasting it is
    bounded by construction; the join is a per-row projection, not a pairing.
    """
    return df.join(F.broadcast(scalars), how="inner")


def for_each_name(df: DataFrame, column: str, names: Sequence[str], counts: Sequence[str] = ("n",)) -> DataFrame:
    """One row of ``df`` per name; a name it lacks gets ``counts`` of 0 and NULL elsewhere."""
    every = df.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, names))).alias(column))
    return every.join(df, column, "left").fillna(0, list(counts)).select(*df.columns)


def first_per_key(df: DataFrame, key: Sequence[str], order: Sequence[Column], cols: Sequence[str], last: bool = False) -> DataFrame:
    """First (or ``last``) record of each key by ``order`` (ascending), carrying ``cols``.

    Written as ``min(struct(order…, cols…))`` per key, which aggregates map-side
    before the shuffle, so a key holding a large share of the rows costs one row
    per partition instead of a single-task window sort.
    """
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(c) for c in cols])
    return df.groupBy(*key).agg((F.max if last else F.min)(packed).alias("_first")).select(
        *key, *[F.col(f"_first.{c}").alias(c) for c in cols]
    )


def share_of_total(value: str, by: Sequence[str] = ()) -> Column:
    """Row's ``value`` over the sum of ``value`` in its ``by`` group (use on aggregated rows)."""
    w = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))
    return F.try_divide(F.col(value).cast("double"), F.sum(value).over(w).cast("double"))


def top_k_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each group by ``order``; ties must be broken in ``order``.

    Spark plans the rank filter as a per-group limit before the window sort, so only
    ``k`` rows per group and partition travel through the shuffle.
    """
    w = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` (ties broken inside ``order``), numbered 1…k.

    ``orderBy().limit()`` is planned as a distributed top-k (each partition keeps
    its best ``k``), so only ``k`` rows per partition reach the final merge; the
    numbering window then runs over those ``k`` rows alone.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
