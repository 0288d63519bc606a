"""The pace and the price level of the flat market.

Flats still listed say something about the time to sell, and a month's mean price depends
on which flats happen to be on offer.  The analyses here take both into account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prodlens.functions.text import locality
from prodlens.operators.effects import period_effects
from prodlens.operators.relational import attach_scalars
from prodlens.operators.survival import survival_curve, survival_quantile
from prodlens.plans.flats import LOCALITY_NAME_SQL
from prodlens.sources import read_table


def selling_times(ads: DataFrame) -> DataFrame:
    """Locality, days on offer and whether the flat was sold; unsold flats count up to the last known date."""
    ads = ads.select(locality("locality_name").alias("locality"), F.to_date("first_day_exposition").alias("start"), F.col("days_exposition").alias("days"))
    as_of = ads.agg(F.max(F.date_add("start", F.coalesce("days", F.lit(0)))).alias("as_of"))
    days = F.coalesce("days", F.datediff("as_of", "start"))
    return attach_scalars(ads, as_of).select("locality", days.alias("days"), F.col("days").isNotNull().alias("sold"))


def time_to_sell(ads: DataFrame) -> DataFrame:
    """Median days to sell per locality with a 95% interval; NULL where fewer than half are known to sell."""
    times = selling_times(ads)
    medians = survival_quantile(survival_curve(times, ["locality"], "days", "sold"), ["locality"], "days")
    medians = medians.select(F.col("locality").alias("place"), "at", "at_least", "at_most")
    counts = times.groupBy("locality").agg(F.count("*").alias("listings"), F.count_if("sold").alias("sold"))
    return counts.join(medians, F.col("locality").eqNullSafe(F.col("place")), "left").select(
        "locality", "listings", "sold", F.col("at").alias("median_days"), F.col("at_least").alias("low_days"), F.col("at_most").alias("high_days")
    )


def time_to_sell_by_locality(spark: SparkSession, root: str) -> DataFrame:
    """How long flats take to sell in each locality, counting those still unsold."""
    return time_to_sell(read_table(spark, root, "flat_ads"))


TIME_TO_SELL_BY_LOCALITY_SQL = f"""
WITH a AS (SELECT {LOCALITY_NAME_SQL} AS locality, CAST(first_day_exposition AS DATE) AS start, days_exposition AS days FROM flat_ads),
o AS (SELECT max(start + coalesce(days, 0)) AS as_of FROM a),
d AS (SELECT locality, coalesce(days, datediff('day', start, as_of)) AS t, days IS NOT NULL AS sold FROM a, o),
e AS (SELECT DISTINCT locality, t FROM d WHERE sold),
r AS (SELECT e.locality, e.t, count(*) AS r, count(*) FILTER (WHERE d.t = e.t AND sold) AS k
      FROM e JOIN d ON e.locality IS NOT DISTINCT FROM d.locality AND d.t >= e.t GROUP BY 1, 2),
s AS (SELECT locality, t, min(r - k) OVER w AS rest, sum(CASE WHEN r > k THEN ln((r - k) / r) ELSE 0 END) OVER w AS l,
        sum(CASE WHEN r > k THEN k / (r * (r - k)) ELSE 0 END) OVER w AS v
      FROM r WINDOW w AS (PARTITION BY locality ORDER BY t)),
c AS (SELECT locality, t, CASE WHEN rest = 0 THEN 0 ELSE exp(l) END AS share,
        CASE WHEN rest = 0 THEN 0 ELSE exp(-exp(ln(-l) + 1.959964 * sqrt(v) / abs(l))) END AS lower,
        CASE WHEN rest = 0 THEN 0 ELSE exp(-exp(ln(-l) - 1.959964 * sqrt(v) / abs(l))) END AS upper FROM s),
q AS (SELECT locality, min(t) FILTER (WHERE share <= 0.5 + 1e-9) AS median_days, min(t) FILTER (WHERE lower <= 0.5 + 1e-9) AS low_days,
        min(t) FILTER (WHERE upper <= 0.5 + 1e-9) AS high_days FROM c GROUP BY 1),
n AS (SELECT locality, count(*) AS listings, count(*) FILTER (WHERE sold) AS sold FROM d GROUP BY 1)
SELECT n.*, CAST(median_days AS INT) AS median_days, CAST(low_days AS INT) AS low_days, CAST(high_days AS INT) AS high_days
FROM n LEFT JOIN q ON n.locality IS NOT DISTINCT FROM q.locality
"""


def price_index(ads: DataFrame) -> DataFrame:
    """Monthly index of prices per square metre, comparing each flat with its locality and number of rooms.

    The month with most listings is 100."""
    priced = ads.where("last_price > 0 and total_area > 0").select(
        F.to_date(F.trunc("first_day_exposition", "month")).alias("month"), locality("locality_name").alias("locality"), "rooms",
        F.log(F.col("last_price") / F.col("total_area")).alias("level"),
    )
    effects = period_effects(priced, "month", ["locality", "rooms"], "level")
    return effects.select("month", F.col("n").alias("listings"), (100 * F.exp("effect")).alias("price_index"))


def flat_price_index(spark: SparkSession, root: str) -> DataFrame:
    """True seasonality of flat prices, free of changes in which flats are on offer."""
    return price_index(read_table(spark, root, "flat_ads"))
