"""What makes advertising lose money: changes in ROI split by cause.

ROI can fall because money moved to worse segments (mix), because users became dearer
(cost) or because they bring less (revenue).  With shares w of the month's cost, revenue per
user l and users per unit of cost k, ROI is the sum of w·l·k over the segments of a channel
and a country.  Each factor's change is weighed with the mean of the others in both months,
so the three effects add up to the whole change without a rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prodlens.operators.funnels import checkpointed
from prodlens.plans import marketing

SEGMENT = ["month", "channel", "region"]


def monthly_segments(sessions: DataFrame, orders: DataFrame, costs: DataFrame, horizon: int = marketing.HORIZON_DAYS) -> DataFrame:
    """Users, cost and revenue of each month of first visits, channel and country.

    Only paid users whose first ``horizon`` days have passed are counted, with the revenue of those days.
    """
    users = marketing.mature_profiles(marketing.with_acquisition_cost(marketing.profiles(sessions), costs), horizon)
    users = users.where("acquisition_cost > 0").withColumn("month", F.trunc("first_date", "month"))
    spent = users.groupBy(*SEGMENT).agg(F.count("*").alias("users"), F.sum("acquisition_cost").alias("cost"))
    earned = marketing.aged_facts(marketing.clean_orders(orders), users, "event_dt", horizon).groupBy(*SEGMENT).agg(F.sum("revenue").alias("revenue"))
    return spent.join(earned, SEGMENT, "left").fillna(0.0, ["revenue"])


def roi_effects(segments: DataFrame) -> DataFrame:
    """Split each month's change in ROI against the month before, per segment.

    A segment that one of the months lacks has no cost there and the other month's rates.
    """
    totals = segments.groupBy("month").agg(F.sum("cost").alias("total_cost"), (F.sum("revenue") / F.sum("cost")).alias("roi"))
    rated = segments.join(totals, "month").select(
        *SEGMENT, (F.col("cost") / F.col("total_cost")).alias("w"),
        (F.col("revenue") / F.col("users")).alias("l"), (F.col("users") / F.col("cost")).alias("k"),
    )
    later = F.add_months("month", 1).alias("month")
    before = rated.select(later, "channel", "region", *[F.col(c).alias(f"{c}0") for c in "wlk"])
    months = totals.select("month", F.col("roi").alias("roi1")).join(totals.select(later, F.col("roi").alias("roi0")), "month")
    both = rated.join(before, SEGMENT, "full").join(months, "month")
    w0, w1 = F.coalesce("w0", F.lit(0.0)), F.coalesce("w", F.lit(0.0))
    (l0, l1), (k0, k1) = ((F.coalesce(f"{c}0", c), F.coalesce(c, f"{c}0")) for c in "lk")

    def mean(a: Column, b: Column) -> Column:
        return (a + b) / 2

    return both.select(
        *SEGMENT,
        ((w1 - w0) * (mean(l0 * k0, l1 * k1) - mean(F.col("roi0"), F.col("roi1")))).alias("mix_effect"),
        (mean(w0, w1) * mean(l0, l1) * (k1 - k0)).alias("cost_effect"),
        (mean(w0, w1) * mean(k0, k1) * (l1 - l0)).alias("revenue_effect"),
        (F.col("roi1") - F.col("roi0")).alias("roi_change"),
    )


def ad_loss_causes(spark: SparkSession, root: str) -> DataFrame:
    """Mix, cost and revenue effects on each month's change in ROI, by channel and country."""
    return roi_effects(checkpointed(monthly_segments(*marketing.inputs(spark, root))))


AD_LOSS_CAUSES_SQL = f"""
WITH {marketing.USER_TABLES_SQL},
u AS (SELECT m.user_id, CAST(date_trunc('month', m.first_date) AS DATE) AS month, m.channel, m.region, acq.acquisition_cost AS cost
      FROM m JOIN acq USING (user_id) WHERE acq.acquisition_cost > 0),
r AS (SELECT user_id, sum(revenue) AS revenue FROM oa GROUP BY 1),
g AS (SELECT month, channel, region, count(*) AS users, sum(cost) AS cost, coalesce(sum(revenue), 0) AS revenue
      FROM u LEFT JOIN r USING (user_id) GROUP BY 1, 2, 3),
t AS (SELECT month, sum(cost) AS cost, sum(revenue) / sum(cost) AS roi FROM g GROUP BY 1),
pairs AS (SELECT a.month, a.roi AS roi1, b.roi AS roi0, a.cost AS cost1, b.cost AS cost0 FROM t a JOIN t b ON b.month = a.month - INTERVAL 1 MONTH),
names AS (SELECT DISTINCT p.month, g.channel, g.region FROM pairs p JOIN g ON g.month IN (p.month, p.month - INTERVAL 1 MONTH)),
x AS (
  SELECT n.*, p.roi0, p.roi1, coalesce(a.cost / p.cost1, 0) AS w1, coalesce(b.cost / p.cost0, 0) AS w0,
    coalesce(a.revenue / a.users, b.revenue / b.users) AS l1, coalesce(b.revenue / b.users, a.revenue / a.users) AS l0,
    coalesce(a.users / a.cost, b.users / b.cost) AS k1, coalesce(b.users / b.cost, a.users / a.cost) AS k0
  FROM names n JOIN pairs p USING (month)
  LEFT JOIN g a ON a.month = n.month AND a.channel = n.channel AND a.region = n.region
  LEFT JOIN g b ON b.month = n.month - INTERVAL 1 MONTH AND b.channel = n.channel AND b.region = n.region)
SELECT month, channel, region, (w1 - w0) * ((l0 * k0 + l1 * k1) / 2 - (roi0 + roi1) / 2) AS mix_effect,
  (w0 + w1) / 2 * (l0 + l1) / 2 * (k1 - k0) AS cost_effect, (w0 + w1) / 2 * (k0 + k1) / 2 * (l1 - l0) AS revenue_effect,
  roi1 - roi0 AS roi_change
FROM x
"""
