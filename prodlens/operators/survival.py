"""Kaplan-Meier curves: times to an event when some units are still waiting for it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

INTERVAL_Z = 1.959964
ROUNDING = 1e-9


def survival_curve(rows: DataFrame, by: Sequence[str], time: str, happened: str) -> DataFrame:
    """Share of each group still waiting after each time with an event, and its 95% limits.

    ``rows`` has whole numbers in ``time`` and a boolean ``happened``; a unit that still waits
    counts as at risk up to and including its time.  Returns ``by``, ``time``, ``share``,
    ``lower`` and ``upper``.  Limits use Greenwood's variance on the log(-log) scale.
    Rows are first counted per group and time, so a large group costs one row per distinct time.
    """
    by = list(by)
    counts = rows.groupBy(*by, time).agg(F.count("*").alias("leaving"), F.count_if(happened).alias("events"))
    onwards = Window.partitionBy(*by).orderBy(F.col(time).desc())
    at_risk = counts.withColumn("at_risk", F.sum("leaving").over(onwards)).where("events > 0")
    past = Window.partitionBy(*by).orderBy(time)
    left = F.col("at_risk") - F.col("events")
    curve = at_risk.select(
        *by, time,
        F.min(left).over(past).alias("left"),
        F.sum(F.when(left > 0, F.log(left / F.col("at_risk"))).otherwise(0.0)).over(past).alias("log_share"),
        F.sum(F.when(left > 0, F.col("events") / (F.col("at_risk") * left.cast("double"))).otherwise(0.0)).over(past).alias("variance"),
    )
    spread = F.exp(INTERVAL_Z * F.sqrt("variance") / F.abs("log_share"))
    waiting = F.col("left") > 0
    return curve.select(
        *by, time,
        *[
            F.when(waiting, F.exp(value)).otherwise(0.0).alias(name)
            for name, value in (
                ("share", F.col("log_share")), ("lower", F.col("log_share") * spread), ("upper", F.col("log_share") / spread)
            )
        ],
    )


def survival_quantile(curve: DataFrame, by: Sequence[str], time: str, share: float = 0.5) -> DataFrame:
    """First time at which the curve and its limits are down to ``share``: ``at``, ``at_least``, ``at_most``."""
    down = {name: F.min(F.when(F.col(c) <= share + ROUNDING, F.col(time))) for name, c in (("at", "share"), ("at_least", "lower"), ("at_most", "upper"))}
    return curve.groupBy(*by).agg(*[first.alias(name) for name, first in down.items()])
