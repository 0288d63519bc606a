"""Least squares with two sets of effects, one of which is absorbed.

A value is explained by one effect per period and one per group.  Groups may be many; their
effects are eliminated first, which leaves a small system with one equation per period.  Its
coefficients are sums over the groups, so Spark adds them up and only the periods are solved
together.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# workers need no installed copy of the package
cloudpickle.register_pickle_by_value(__import__(__name__, fromlist=["_"]))


def _solved(periods: np.ndarray, n: np.ndarray, first: np.ndarray, second: np.ndarray, weight: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Effects against the period with most rows; NaN where no group connects a period to it."""
    place = {p: i for i, p in enumerate(periods)}
    a, b = (np.array([place[p] for p in side], int) for side in (first, second))
    system = np.zeros((len(periods), len(periods)))
    np.add.at(system, (a, b), weight)
    linked = np.zeros_like(system, bool)
    linked[a, b] = True
    base = int(np.argmax(n))
    reached = np.arange(len(periods)) == base
    while (more := reached | linked[reached].any(axis=0)).sum() > reached.sum():
        reached = more
    free = reached & (np.arange(len(periods)) != base)
    effects = np.full(len(periods), np.nan)
    effects[base] = 0.0
    if free.any():
        effects[free] = np.linalg.solve(system[np.ix_(free, free)], total[free])
    return effects


def period_effects(rows: DataFrame, period: str, groups: Sequence[str], value: str) -> DataFrame:
    """``(period, n, effect)``: effects of the periods on ``value``, free of the groups' levels.

    The period with most rows (the first of them on a tie) has effect 0.  Effects are NULL for
    periods that share no group with it, directly or through other periods.  Periods should
    be few, as days or months are; groups may be many and have NULL names.
    """
    cells = rows.groupBy(F.col(period).alias("period"), *groups).agg(F.count("*").alias("n"), F.sum(value).alias("total"))
    each = F.struct("period", "n", "total")
    grouped = cells.groupBy(*groups).agg(
        F.collect_list(each).alias("cells"), F.sum("n").alias("group_n"), F.sum("total").alias("group_total")  # one cell per period
    )
    own = grouped.select("cells", "group_n", "group_total", F.explode("cells").alias("own"))
    sums = own.select(F.col("own.period").alias("period"), (F.col("own.total") - F.col("own.n") * F.col("group_total") / F.col("group_n")).alias("v"), F.col("own.n").alias("n"))
    sums = sums.groupBy("period").agg(F.sum("n").alias("n"), F.sum("v").alias("total"))
    pairs = own.select("own", "group_n", F.explode("cells").alias("other"))
    shared = -F.col("own.n") * F.col("other.n") / F.col("group_n")
    shared = shared + F.when(F.col("own.period") == F.col("other.period"), F.col("own.n")).otherwise(0)
    system = pairs.groupBy(F.col("own.period").alias("first"), F.col("other.period").alias("second")).agg(F.sum(shared).alias("weight"))
    together = sums.agg(F.array_sort(F.collect_list(F.struct("period", "n", "total"))).alias("sums")).join(
        system.agg(F.collect_list(F.struct("first", "second", "weight")).alias("system"))  # both have one row
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for periods, pairs in zip(batch["sums"], batch["system"]):
                if not len(periods):
                    continue
                table, links = pd.DataFrame(list(periods)), pd.DataFrame(list(pairs))
                effects = _solved(*(table[c].to_numpy() for c in ("period", "n")), *(links[c].to_numpy() for c in links), table["total"].to_numpy())
                yield pd.DataFrame({period: table["period"], "n": table["n"], "effect": effects})

    kind = cells.schema["period"].dataType.simpleString()
    found = together.mapInPandas(run, f"`{period}` {kind}, n long, effect double")
    return found.withColumn("effect", F.nanvl("effect", F.lit(None).cast("double")))
