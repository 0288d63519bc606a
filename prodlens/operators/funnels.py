"""Funnel operators over event logs.

Both funnels reduce the log to one row per key (device or user) with shuffles on
that key; no window ever sorts a key's raw events, so a key holding a large share
of the log (an automated test device) is pre-aggregated map-side instead of landing
whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Parts that a key's events are dealt into where a join on the key is followed by grouping.
SALTS = 16


def step_flags(events: DataFrame, key: Sequence[str], name: str, steps: Sequence[str]) -> DataFrame:
    """One row per key with a boolean column per step: the key has an event of it."""
    return events.groupBy(*key).agg(
        *[F.max(F.col(name) == s).alias(f"has_{i}") for i, s in enumerate(steps)]
    )


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the session's checkpoint folder (shared, reliable storage)."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        folder = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        if not folder:
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        sc.setCheckpointDir(folder)
    return df.checkpoint(eager=True)


def ordered_step_times(
    starts: DataFrame,
    events: DataFrame,
    key: Sequence[str],
    name: str,
    ts: str,
    steps: Sequence[str],
    horizon_seconds: int,
) -> list[DataFrame]:
    """Times at which each key reaches each step in order, within a horizon.

    ``starts`` holds one row per key with ``start``, the time of its earliest event of
    the first step.  Step k is reached at the earliest event of it strictly after step
    k-1 was reached and at most ``horizon_seconds`` after start.  Returns one frame per
    step with columns key…, start, reached.

    The log is read once more, to keep only the events of later steps inside each
    key's horizon.  That table and every step's keys are checkpointed, so each step is a
    join of two materialised tables and the plan never repeats a scan of the log, however
    many steps the funnel has.  A key may hold a large share of the log, and Spark does not
    split a join whose result is grouped by the same key.  Events therefore carry a salt
    taken from their time, the one row per key of the step before is repeated for each salt,
    and the earliest event is found per salt first.
    """
    key = list(key)
    horizon = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(horizon_seconds))
    first = checkpointed(starts.select(*key, "start").withColumn("reached", F.col("start")))
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("_salt")
    salted = [*key, "_salt"]
    window = checkpointed(
        events.where(F.col(name).isin(list(steps[1:])))
        .select(*key, name, F.col(ts).alias("_t"), F.pmod(F.xxhash64(ts), F.lit(SALTS)).cast("int").alias("_salt"))
        .join(first.select(*key, "start", salts), salted, "inner")
        .where((F.col("_t") > F.col("start")) & (F.col("_t") <= F.col("start") + horizon))
    )
    out, prev = [first], first
    for step in steps[1:]:
        nxt = checkpointed(
            window.where(F.col(name) == step)
            .join(prev.select(*key, F.col("reached").alias("_prev"), salts), salted, "inner")
            .where(F.col("_t") > F.col("_prev"))
            .groupBy(*salted)
            .agg(F.min("start").alias("start"), F.min("_t").alias("reached"))
            .groupBy(*key)
            .agg(F.min("start").alias("start"), F.min("reached").alias("reached"))
        )
        out.append(nxt)
        prev = nxt
    return out
