"""Poisson bootstrap: sums over many resamples of a large table in one pass.

Drawing n units with replacement gives each unit a number of copies that is nearly a Poisson
number with mean 1, independent of the others.  So every unit can draw its own copies for all
resamples wherever its row lies, and a resample is an ordinary weighted sum.  Equal units
can share a row: together they have a Poisson number of copies with their count as its mean.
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

CHUNK = 256


def copies(keys: np.ndarray, units: np.ndarray, resamples: int) -> np.ndarray:
    """Copies of each row's units per resample; the first column is the data as it is."""
    drawn = np.empty((len(keys), resamples + 1))
    drawn[:, 0] = units
    for row, (key, n) in enumerate(zip(keys.astype(np.int64).view(np.uint64), units)):
        drawn[row, 1:] = np.random.Generator(np.random.Philox(key=int(key))).poisson(n, resamples)
    return drawn


def resampled_sums(
    rows: DataFrame, by: str, key: str, units: str, values: Sequence[str], resamples: int = 2000
) -> DataFrame:
    """Sums of ``values`` per group and resample: ``(by, resample, values…)``.

    A row stands for ``units`` equal units, each with the row's ``values``.  Resample 0 is the
    data itself.  ``key`` (long) decides what a row draws, so that results do not depend on the
    order or the partitions of the rows.  There should be few groups: each task returns a row
    per group and resample.
    """
    values = list(values)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, part in batch.groupby(by, dropna=False):
                total = sums.setdefault(name, np.zeros((len(values), resamples + 1)))
                for start in range(0, len(part), CHUNK):
                    chunk = part.iloc[start : start + CHUNK]
                    drawn = copies(chunk[key].to_numpy(), chunk[units].to_numpy(), resamples)
                    total += chunk[values].to_numpy(np.float64).T @ drawn
        for name, total in sums.items():
            yield pd.DataFrame({by: name, "resample": np.arange(resamples + 1), **dict(zip(values, total))})

    numbers = "".join(f", `{v}` double" for v in values)
    parts = rows.select(by, key, units, *values).mapInPandas(run, f"`{by}` {rows.schema[by].dataType.simpleString()}, resample int{numbers}")
    return parts.groupBy(by, "resample").agg(*[F.sum(v).alias(v) for v in values])
