"""Search for segments, of any number of conditions, in which an outcome is frequent.

A segment fixes the values of some features.  Segments are built level by level, adding one
condition at a time; as a longer segment never holds more rows, those under the minimum size are
dropped with everything that would extend them.  Rows are first counted per combination of all
feature values, so the search works on those counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prodlens.operators.funnels import checkpointed


def telling_segments(rows: DataFrame, features: Sequence[str], outcome: Column, min_share: float) -> DataFrame:
    """Segments with at least ``min_share`` of all rows in which every condition adds to the outcome's rate.

    A segment is kept if its rate is above that of every segment left without some or all of
    its conditions.  Returns a text column per feature (NULL where the segment leaves it open),
    ``rows``, ``events``, ``rate`` and ``overall``.  Feature values must not be NULL.
    """
    features = list(features)
    values = F.array(*[F.col(f).cast("string") for f in features])
    counts = F.sum("rows").alias("rows"), F.sum("events").alias("events")
    cells = checkpointed(rows.groupBy(values.alias("values")).agg(F.count("*").alias("rows"), F.count_if(outcome).alias("events")))
    n_rows, n_events = cells.agg(*counts).first()
    overall = (n_events or 0) / max(n_rows or 0, 1)
    open_key = F.array(*[F.lit(None).cast("string")] * len(features))
    held = cells.select("values", "rows", "events", open_key.alias("fixed"), F.lit(-1).alias("last"))
    # the highest rate among a segment and all that it narrows down
    highest = cells.limit(0).select(open_key.alias("wider"), F.lit(0.0).alias("bound"))
    levels = []
    for size in range(1, len(features) + 1):
        longer = held.where(F.col("last") < len(features) - 1).withColumn("last", F.explode(F.sequence(F.col("last") + 1, F.lit(len(features) - 1))))
        longer = longer.withColumn("fixed", F.transform("fixed", lambda v, i: F.when(i == F.col("last"), F.get("values", i)).otherwise(v)))
        found = longer.groupBy("fixed").agg(*counts).where(F.col("rows") >= min_share * (n_rows or 0)).withColumn("rate", F.col("events") / F.col("rows"))
        if size > 1:
            places = F.filter(F.sequence(F.lit(0), F.lit(len(features) - 1)), lambda i: F.get("fixed", i).isNotNull())
            wider = found.withColumn("dropped", F.explode(places)).select(
                "fixed", F.transform("fixed", lambda v, i: F.when(i != F.col("dropped"), v)).alias("wider")
            )
            bounds = wider.join(highest, "wider").groupBy("fixed").agg(F.max("bound").alias("bound"))
            found = found.join(bounds, "fixed")
        else:
            found = found.withColumn("bound", F.lit(overall))
        found = checkpointed(found)
        if found.isEmpty():
            break
        levels.append(found.where("rate > bound"))
        highest = found.select(F.col("fixed").alias("wider"), F.greatest("rate", "bound").alias("bound"))
        held = checkpointed(longer.join(found.select("fixed"), "fixed", "left_semi"))
    kept = levels[0] if levels else cells.limit(0).select(open_key.alias("fixed"), "rows", "events", F.lit(0.0).alias("rate"), F.lit(0.0).alias("bound"))
    for level in levels[1:]:
        kept = kept.unionByName(level)
    return kept.select(*[F.get("fixed", F.lit(i)).alias(f) for i, f in enumerate(features)], "rows", "events", "rate", F.lit(overall).alias("overall"))
