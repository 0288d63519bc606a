"""Cohort building blocks: first-touch profiles, event ages, cohort grids.

A user's cohort is fixed by the first session (first touch).  Facts are tied to
profiles with an equi-join on the user, and their age is the calendar distance
from the first date.  Everything after the join is aggregated per cohort, whose
number is small compared with the facts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def first_touch(
    sessions: DataFrame, user: str, ts: str, tie_break: Sequence[str], carry: Sequence[str],
    extra: Sequence[Column] = (),
) -> DataFrame:
    """One row per user from the earliest session: ``first_ts``, ``first_date`` and
    ``carry`` columns; ties on time go to the lowest ``tie_break`` values (NULL last).
    ``extra`` aggregates (e.g. the last session time) are computed in the same pass."""
    order: list[Column] = [F.col(ts)]
    for c in tie_break:
        order += [F.col(c).isNull(), F.col(c)]
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(c) for c in (ts, *carry)])
    agg = sessions.groupBy(user).agg(F.min(packed).alias("_first"), *extra)
    return agg.select(
        user, F.col(f"_first.{ts}").alias("first_ts"), F.to_date(F.col(f"_first.{ts}")).alias("first_date"),
        *[F.col(f"_first.{c}").alias(c) for c in carry], *[c for c in agg.columns if c not in (user, "_first")],
    )


def event_age(event_date: Column, first_date: Column) -> Column:
    """Age of an event in whole days since the first date (calendar difference)."""
    return F.datediff(event_date, first_date)


def age_grid(keys: DataFrame, horizon: int, age: str = "age") -> DataFrame:
    """Every row of ``keys`` repeated for ages 0 … horizon-1."""
    return keys.withColumn(age, F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))))
