"""Advertising payback: sessions, purchases and spend of a mobile app.

``user_sessions`` (one row per session), ``user_orders`` (one row per purchase)
and ``ad_costs`` (daily spend per paid channel) feed user profiles, acquisition
cost, cohort grids, retention, conversion, LTV, ROI and payback per channel.

Shared definitions:

* repeated rows count once; channels compare trimmed and case-insensitively;
* a user's first session (earliest start; ties to the lowest channel, region,
  device, NULL last) fixes the acquisition date and channel;
* age is the calendar-day distance from the acquisition date; earlier facts are
  ignored;
* ``as_of`` is the date of the last session start; a cohort is mature when its
  whole horizon has been observed (``first_date <= as_of - (horizon - 1)``);
* a day's spend of a channel is the sum of its distinct non-NULL cost rows, and
  is shared equally by the users acquired that day through that channel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prodlens.functions.text import clean_channel, strip_ws
from prodlens.operators.cohorts import age_grid, event_age, first_touch
from prodlens.operators.funnels import checkpointed
from prodlens.operators.ranks import exact_quantiles
from prodlens.operators.relational import attach_scalars, share_of_total
from prodlens.sources import SCHEMAS, read_table, run_folder, table_path

ORGANIC = "organic"
HORIZON_DAYS = 14

# ---------------------------------------------------------------------------
# Inputs
# ---------------------------------------------------------------------------


def clean_sessions(raw: DataFrame) -> DataFrame:
    """Sessions with the channel cleaned.  Repeated rows are not removed: every use
    is a set question (first session, active on a day), which repeats cannot change."""
    return raw.withColumn("channel", clean_channel("channel"))


def session_days(sessions: DataFrame) -> DataFrame:
    """Distinct (user, session date) pairs, the activity facts of cohort analyses.

    Reduced map-side before any join, so a user with many sessions contributes one
    row per active day."""
    return sessions.select("user_id", F.to_date("session_start").alias("session_day")).distinct()


def clean_orders(raw: DataFrame) -> DataFrame:
    return raw.distinct()


def clean_costs(raw: DataFrame) -> DataFrame:
    """Distinct (day, cleaned channel, cost) rows: re-sent reports count once."""
    return raw.withColumn("channel", clean_channel("channel")).distinct()


def daily_spend(costs: DataFrame) -> DataFrame:
    """Spend per (dt, channel): sum of distinct non-NULL cost rows; days without a
    non-NULL cost row are absent."""
    return (
        clean_costs(costs)
        .where(F.col("costs").isNotNull())
        .groupBy("dt", "channel")
        .agg(F.sum("costs").alias("spend"))
    )


def profiles(sessions: DataFrame) -> DataFrame:
    """One row per user: first_ts, first_date, channel, region, device, and last_ts
    (the user's latest session start).

    Built in one aggregation over the sessions and checkpointed: every analysis
    uses the profiles several times (cohort sizes, joins with facts, the as-of date),
    and reading one row per user back is far cheaper than re-scanning the log.
    """
    prof = first_touch(
        clean_sessions(sessions), "user_id", "session_start",
        ["channel", "region", "device"], ["channel", "region", "device"],
        extra=[F.max("session_start").alias("last_ts")],
    )
    return checkpointed(prof)


def as_of_date(prof: DataFrame) -> DataFrame:
    """One-row frame with the date of the last session start, from the profiles."""
    return prof.agg(F.to_date(F.max("last_ts")).alias("as_of"))


def mature_profiles(prof: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Profiles whose whole horizon has been observed by the as-of date."""
    return attach_scalars(prof, as_of_date(prof)).where(
        F.col("first_date") <= F.date_sub(F.col("as_of"), horizon - 1)
    ).drop("as_of")


def with_payer(prof: DataFrame, orders: DataFrame) -> DataFrame:
    """Add ``payer``: the user has an order at or after the first session start."""
    paid = (
        clean_orders(orders).join(prof.select("user_id", "first_ts"), "user_id")
        .where(F.col("event_dt") >= F.col("first_ts"))
        .select("user_id").distinct()
        .withColumn("payer", F.lit(True))
    )
    return prof.join(paid, "user_id", "left").withColumn("payer", F.coalesce("payer", F.lit(False)))


def with_acquisition_cost(prof: DataFrame, costs: DataFrame, new_users_from: DataFrame | None = None) -> DataFrame:
    """Add ``acquisition_cost``: the day's channel spend over the day's new users of
    the channel; 0 for organic users; NULL when the day has no cost row.

    New users are counted in ``new_users_from`` (all profiles) when ``prof`` is a
    subset of them, so that a day's spend is always shared by all of its users."""
    new_users = (new_users_from if new_users_from is not None else prof).groupBy("first_date", "channel").agg(
        F.count(F.lit(1)).alias("_new")
    )
    spend = daily_spend(costs).withColumnRenamed("dt", "first_date")
    per_day = new_users.join(spend, ["first_date", "channel"], "left").select(
        "first_date", "channel", (F.col("spend") / F.col("_new")).alias("_cost")
    )
    return prof.join(per_day, ["first_date", "channel"], "left").withColumn(
        "acquisition_cost",
        F.when(F.col("channel") == ORGANIC, F.lit(0.0)).otherwise(F.col("_cost")),
    ).drop("_cost")


def inputs(spark: SparkSession, root: str):
    return (
        read_table(spark, root, "user_sessions"),
        read_table(spark, root, "user_orders"),
        read_table(spark, root, "ad_costs"),
    )


def aged_facts(facts: DataFrame, prof: DataFrame, ts: str, horizon: int) -> DataFrame:
    """Facts of profiled users with their age, inside [0, horizon)."""
    return (
        facts.join(prof, "user_id")
        .withColumn("age", event_age(F.to_date(F.col(ts)), F.col("first_date")))
        .where((F.col("age") >= 0) & (F.col("age") < horizon))
    )


# Reference SQL pieces ------------------------------------------------------
_CH = "lower(regexp_replace(channel, '^\\s+|\\s+$', '', 'g'))"
USER_TABLES_SQL = f"""
s AS (SELECT DISTINCT user_id, region, device, {_CH} AS channel, session_start, session_end FROM user_sessions),
p AS (
  SELECT user_id, session_start AS first_ts, CAST(session_start AS DATE) AS first_date, channel, region, device
  FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY session_start, channel, region, device NULLS LAST) AS rn FROM s)
  WHERE rn = 1
),
o AS (SELECT DISTINCT user_id, event_dt, revenue FROM user_orders),
a AS (SELECT CAST(max(session_start) AS DATE) AS as_of FROM s),
c AS (SELECT DISTINCT dt, {_CH} AS channel, costs FROM ad_costs),
sp AS (SELECT dt, channel, sum(costs) AS spend FROM c WHERE costs IS NOT NULL GROUP BY 1, 2),
m AS (SELECT p.* FROM p, a WHERE p.first_date <= a.as_of - 13),
pay AS (SELECT DISTINCT o.user_id FROM o JOIN p USING (user_id) WHERE o.event_dt >= p.first_ts),
nu AS (SELECT first_date, channel, count(*) AS new_users FROM p GROUP BY 1, 2),
acq AS (
  SELECT p.user_id, CASE WHEN p.channel = 'organic' THEN 0.0 ELSE sp.spend / nu.new_users END AS acquisition_cost
  FROM p JOIN nu USING (first_date, channel) LEFT JOIN sp ON sp.dt = p.first_date AND sp.channel = p.channel
),
sa AS (SELECT DISTINCT m.user_id, m.channel, m.first_date, datediff('day', m.first_date, CAST(s.session_start AS DATE)) AS age
       FROM s JOIN m USING (user_id) WHERE datediff('day', m.first_date, CAST(s.session_start AS DATE)) BETWEEN 0 AND 13),
oa AS (SELECT m.user_id, m.channel, m.first_date, datediff('day', m.first_date, CAST(o.event_dt AS DATE)) AS age, o.revenue
       FROM o JOIN m USING (user_id) WHERE datediff('day', m.first_date, CAST(o.event_dt AS DATE)) BETWEEN 0 AND 13),
ages AS (SELECT range AS age FROM range(0, 14))"""

# ---------------------------------------------------------------------------
# Ingestion
# ---------------------------------------------------------------------------


def ingest_sessions(raw: DataFrame, out_path: str, quarantine_path: str) -> DataFrame:
    """Trim text columns, drop repeated rows, quarantine sessions that end before
    they start, and write the clean table partitioned by ``session_date``."""
    spark = raw.sparkSession
    trimmed = raw.select(
        "user_id",
        strip_ws("region").alias("region"),
        strip_ws("device").alias("device"),
        strip_ws("channel").alias("channel"),
        "session_start",
        "session_end",
    )
    bad = F.col("session_end") < F.col("session_start")
    trimmed.where(bad).withColumn("reason", F.lit("ends_before_start")).write.mode("overwrite").parquet(quarantine_path)
    # one shuffle: the range partitioning clusters equal rows for the de-duplication
    # and gives each task one or two dates to write
    clean = (
        trimmed.where(~bad)
        .withColumn("session_date", F.to_date("session_start"))
        .repartitionByRange("session_date", "user_id", "session_start")
        .distinct()
        .withColumn(
            "duration_s",
            F.floor(F.expr("timestampdiff(MICROSECOND, session_start, session_end)") / 1_000_000).cast("long"),
        )
    )
    clean.write.mode("overwrite").partitionBy("session_date").parquet(out_path)
    schema = T.StructType(
        SCHEMAS["user_sessions"].fields
        + [T.StructField("duration_s", T.LongType()), T.StructField("session_date", T.DateType())]
    )
    return spark.read.schema(schema).parquet(out_path).select(
        "user_id", "region", "device", "channel", "session_start", "session_end", "session_date", "duration_s"
    )


def ingest_user_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Load the session log with its schema and write the clean session table."""
    folder = run_folder(spark, "ingest_user_sessions")
    raw = spark.read.schema(SCHEMAS["user_sessions"]).parquet(table_path(root, "user_sessions"))
    return ingest_sessions(raw, f"{folder}/sessions", f"{folder}/quarantine")


INGEST_USER_SESSIONS_SQL = """
SELECT DISTINCT user_id, regexp_replace(region, '^\\s+|\\s+$', '', 'g') AS region,
  regexp_replace(device, '^\\s+|\\s+$', '', 'g') AS device, regexp_replace(channel, '^\\s+|\\s+$', '', 'g') AS channel,
  session_start, session_end, CAST(session_start AS DATE) AS session_date,
  CAST(floor(epoch_us(session_end - session_start) / 1000000.0) AS BIGINT) AS duration_s
FROM user_sessions WHERE session_end >= session_start
"""


def clean_spend(costs: DataFrame) -> DataFrame:
    """One row per (dt, cleaned channel) present: sum of distinct non-NULL costs, or
    NULL when all of that day's costs are NULL."""
    return clean_costs(costs).groupBy("dt", "channel").agg(F.sum("costs").alias("costs"))


def ingest_ad_costs(spark: SparkSession, root: str) -> DataFrame:
    """Write the cleaned spend table (one figure per day and paid channel)."""
    folder = run_folder(spark, "ingest_ad_costs")
    spend = clean_spend(spark.read.schema(SCHEMAS["ad_costs"]).parquet(table_path(root, "ad_costs")))
    spend.write.mode("overwrite").parquet(f"{folder}/spend")
    return spark.read.schema("dt date, channel string, costs double").parquet(f"{folder}/spend")


INGEST_AD_COSTS_SQL = f"""
WITH c AS (SELECT DISTINCT dt, {_CH} AS channel, costs FROM ad_costs)
SELECT dt, channel, sum(costs) AS costs FROM c GROUP BY 1, 2
"""

# ---------------------------------------------------------------------------
# Profiles, payers, spend and CAC
# ---------------------------------------------------------------------------


def user_profiles(spark: SparkSession, root: str) -> DataFrame:
    """One profile per user: first visit, channel, country, device, payer flag and
    acquisition cost."""
    sessions, orders, costs = inputs(spark, root)
    prof = with_acquisition_cost(with_payer(profiles(sessions), orders), costs)
    return prof.select("user_id", "first_ts", "first_date", "channel", "region", "device", "payer", "acquisition_cost")


USER_PROFILES_SQL = f"""
WITH {USER_TABLES_SQL}
SELECT p.user_id, p.first_ts, p.first_date, p.channel, p.region, p.device,
       p.user_id IN (SELECT user_id FROM pay) AS payer, acq.acquisition_cost
FROM p JOIN acq USING (user_id)
"""


def payer_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Users, payers and payer share per country, device and channel."""
    sessions, orders, _ = inputs(spark, root)
    prof = with_payer(profiles(sessions), orders)
    long = prof.select(
        "payer",
        F.expr("stack(3, 'region', region, 'device', device, 'channel', channel) AS (dimension, value)"),
    )
    return long.groupBy("dimension", "value").agg(
        F.count(F.lit(1)).alias("users"), F.count_if("payer").alias("payers")
    ).withColumn("payer_share", F.col("payers") / F.col("users"))


PAYER_BREAKDOWN_SQL = f"""
WITH {USER_TABLES_SQL},
pp AS (SELECT p.*, p.user_id IN (SELECT user_id FROM pay) AS payer FROM p),
l AS (SELECT 'region' AS dimension, region AS value, payer FROM pp UNION ALL
      SELECT 'device', device, payer FROM pp UNION ALL SELECT 'channel', channel, payer FROM pp)
SELECT dimension, value, count(*) AS users, count(*) FILTER (WHERE payer) AS payers,
       count(*) FILTER (WHERE payer) / count(*) AS payer_share
FROM l GROUP BY 1, 2
"""


def spend_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Spend per paid channel and Monday-start week, with the channel's share of the
    week's spend and of all spend."""
    costs = read_table(spark, root, "ad_costs")
    weekly = (
        daily_spend(costs)
        .groupBy("channel", F.to_date(F.date_trunc("week", F.col("dt"))).alias("week_start"))
        .agg(F.sum("spend").alias("spend"))
    )
    per_channel = Window.partitionBy("channel")
    return weekly.select(
        "channel", "week_start", "spend",
        share_of_total("spend", ["week_start"]).alias("share"),
        (F.sum("spend").over(per_channel) / F.sum("spend").over(Window.partitionBy(F.lit(0)))).alias("total_share"),
    )


SPEND_BY_CHANNEL_SQL = f"""
WITH c AS (SELECT DISTINCT dt, {_CH} AS channel, costs FROM ad_costs),
w AS (SELECT channel, CAST(date_trunc('week', dt) AS DATE) AS week_start, sum(costs) AS spend
      FROM c WHERE costs IS NOT NULL GROUP BY 1, 2)
SELECT channel, week_start, spend, spend / sum(spend) OVER (PARTITION BY week_start) AS share,
       sum(spend) OVER (PARTITION BY channel) / sum(spend) OVER () AS total_share
FROM w
"""


def cac_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """CAC per paid channel and day: spend over new users, keeping days with spend
    but no new users (NULL CAC) and days with new users but no spend."""
    sessions, _, costs = inputs(spark, root)
    new_users = (
        profiles(sessions).where(F.col("channel") != ORGANIC)
        .groupBy(F.col("first_date").alias("dt"), "channel")
        .agg(F.count(F.lit(1)).alias("new_users"))
    )
    spend = daily_spend(costs).where(F.col("channel") != ORGANIC)
    joined = new_users.join(spend, ["dt", "channel"], "full_outer")
    return joined.select(
        "channel", "dt",
        F.coalesce("new_users", F.lit(0)).cast("long").alias("new_users"),
        "spend",
        F.when(F.col("new_users") > 0, F.col("spend") / F.col("new_users")).alias("cac"),
    )


CAC_BY_CHANNEL_SQL = f"""
WITH {USER_TABLES_SQL},
n AS (SELECT first_date AS dt, channel, count(*) AS new_users FROM p WHERE channel <> 'organic' GROUP BY 1, 2),
j AS (SELECT coalesce(n.channel, sp.channel) AS channel, coalesce(n.dt, sp.dt) AS dt, coalesce(n.new_users, 0) AS new_users, sp.spend
      FROM n FULL OUTER JOIN (SELECT * FROM sp WHERE channel <> 'organic') sp ON n.dt = sp.dt AND n.channel = sp.channel)
SELECT channel, dt, CAST(new_users AS BIGINT) AS new_users, spend,
       CASE WHEN new_users > 0 THEN spend / new_users END AS cac FROM j
"""

# ---------------------------------------------------------------------------
# Cohort curves
# ---------------------------------------------------------------------------


def cohort_matrix(spark: SparkSession, root: str, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Daily cohorts × age: cohort size, active users, buyers and revenue."""
    sessions, orders, _ = inputs(spark, root)
    prof = mature_profiles(profiles(sessions), horizon).select("user_id", "first_date")
    sizes = prof.groupBy("first_date").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (
        aged_facts(session_days(sessions), prof, "session_day", horizon)
        .groupBy("first_date", "age").agg(F.count_distinct("user_id").alias("active"))
    )
    bought = (
        aged_facts(clean_orders(orders), prof, "event_dt", horizon)
        .groupBy("first_date", "age")
        .agg(F.count_distinct("user_id").alias("buyers"), F.sum("revenue").alias("revenue"))
    )
    grid = age_grid(sizes, horizon)
    return (
        grid.join(active, ["first_date", "age"], "left")
        .join(bought, ["first_date", "age"], "left")
        .select(
            "first_date", F.col("age").cast("int").alias("age"), "cohort_size",
            F.coalesce("active", F.lit(0)).cast("long").alias("active"),
            F.coalesce("buyers", F.lit(0)).cast("long").alias("buyers"),
            F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
        )
    )


COHORT_MATRIX_SQL = f"""
WITH {USER_TABLES_SQL},
sz AS (SELECT first_date, count(*) AS cohort_size FROM m GROUP BY 1),
ac AS (SELECT first_date, age, count(DISTINCT user_id) AS active FROM sa GROUP BY 1, 2),
bo AS (SELECT first_date, age, count(DISTINCT user_id) AS buyers, sum(revenue) AS revenue FROM oa GROUP BY 1, 2)
SELECT sz.first_date, CAST(ages.age AS INTEGER) AS age, sz.cohort_size, CAST(coalesce(ac.active, 0) AS BIGINT) AS active,
       CAST(coalesce(bo.buyers, 0) AS BIGINT) AS buyers, coalesce(bo.revenue, 0.0) AS revenue
FROM sz CROSS JOIN ages LEFT JOIN ac ON ac.first_date = sz.first_date AND ac.age = ages.age
LEFT JOIN bo ON bo.first_date = sz.first_date AND bo.age = ages.age
"""


def retention_curves(spark: SparkSession, root: str, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Retention by day of life per channel, split into payers and non-payers."""
    sessions, orders, _ = inputs(spark, root)
    prof = with_payer(mature_profiles(profiles(sessions), horizon), orders).select("user_id", "first_date", "channel", "payer")
    sizes = prof.groupBy("channel", "payer").agg(F.count(F.lit(1)).alias("cohort_size"))
    retained = (
        aged_facts(session_days(sessions), prof, "session_day", horizon)
        .groupBy("channel", "payer", "age").agg(F.count_distinct("user_id").alias("retained"))
    )
    return (
        age_grid(sizes, horizon).join(retained, ["channel", "payer", "age"], "left")
        .select(
            "channel", "payer", F.col("age").cast("int").alias("age"), "cohort_size",
            F.coalesce("retained", F.lit(0)).cast("long").alias("retained"),
        )
        .withColumn("retention", F.col("retained") / F.col("cohort_size"))
    )


RETENTION_CURVES_SQL = f"""
WITH {USER_TABLES_SQL},
mp AS (SELECT m.*, m.user_id IN (SELECT user_id FROM pay) AS payer FROM m),
sz AS (SELECT channel, payer, count(*) AS cohort_size FROM mp GROUP BY 1, 2),
r AS (SELECT mp.channel, mp.payer, sa.age, count(DISTINCT sa.user_id) AS retained FROM sa JOIN mp USING (user_id) GROUP BY 1, 2, 3)
SELECT sz.channel, sz.payer, CAST(ages.age AS INTEGER) AS age, sz.cohort_size, CAST(coalesce(r.retained, 0) AS BIGINT) AS retained,
       coalesce(r.retained, 0) / sz.cohort_size AS retention
FROM sz CROSS JOIN ages LEFT JOIN r ON r.channel = sz.channel AND r.payer = sz.payer AND r.age = ages.age
"""


def conversion_curves(spark: SparkSession, root: str, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Cumulative share of each channel's users who have paid by each day of life."""
    sessions, orders, _ = inputs(spark, root)
    prof = mature_profiles(profiles(sessions), horizon).select("user_id", "first_date", "channel")
    sizes = prof.groupBy("channel").agg(F.count(F.lit(1)).alias("cohort_size"))
    first_buy = (
        clean_orders(orders).join(prof, "user_id")
        .withColumn("age", event_age(F.to_date("event_dt"), F.col("first_date")))
        .where(F.col("age") >= 0)
        .groupBy("user_id", "channel").agg(F.min("age").alias("age"))
        .where(F.col("age") < horizon)
        .groupBy("channel", "age").agg(F.count(F.lit(1)).alias("new_buyers"))
    )
    w = Window.partitionBy("channel").orderBy("age").rowsBetween(Window.unboundedPreceding, 0)
    return (
        age_grid(sizes, horizon).join(first_buy, ["channel", "age"], "left")
        .withColumn("converted", F.sum(F.coalesce("new_buyers", F.lit(0))).over(w).cast("long"))
        .select(
            "channel", F.col("age").cast("int").alias("age"), "cohort_size", "converted",
            (F.col("converted") / F.col("cohort_size")).alias("conversion"),
        )
    )


CONVERSION_CURVES_SQL = f"""
WITH {USER_TABLES_SQL},
sz AS (SELECT channel, count(*) AS cohort_size FROM m GROUP BY 1),
fb AS (SELECT m.user_id, m.channel, min(datediff('day', m.first_date, CAST(o.event_dt AS DATE))) AS age
       FROM o JOIN m USING (user_id) WHERE CAST(o.event_dt AS DATE) >= m.first_date GROUP BY 1, 2)
SELECT sz.channel, CAST(ages.age AS INTEGER) AS age, sz.cohort_size,
       CAST((SELECT count(*) FROM fb WHERE fb.channel = sz.channel AND fb.age <= ages.age) AS BIGINT) AS converted,
       (SELECT count(*) FROM fb WHERE fb.channel = sz.channel AND fb.age <= ages.age) / sz.cohort_size AS conversion
FROM sz CROSS JOIN ages
"""


def _ltv_grid(prof: DataFrame, orders: DataFrame, by: list[str], horizon: int) -> DataFrame:
    """Per ``by`` and age: cohort_size and cumulative revenue through that age."""
    sizes = prof.groupBy(*by).agg(F.count(F.lit(1)).alias("cohort_size"))
    rev = (
        aged_facts(clean_orders(orders), prof.select("user_id", "first_date", *by), "event_dt", horizon)
        .groupBy(*by, "age").agg(F.sum("revenue").alias("_rev"))
    )
    w = Window.partitionBy(*by).orderBy("age").rowsBetween(Window.unboundedPreceding, 0)
    return (
        age_grid(sizes, horizon).join(rev, [*by, "age"], "left")
        .withColumn("revenue", F.sum(F.coalesce("_rev", F.lit(0.0))).over(w))
        .withColumn("ltv", F.col("revenue") / F.col("cohort_size"))
        .withColumn("age", F.col("age").cast("int"))
        .drop("_rev")
    )


def ltv_curves(spark: SparkSession, root: str, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Cumulative revenue per acquired user by day of life, per channel."""
    sessions, orders, _ = inputs(spark, root)
    prof = mature_profiles(profiles(sessions), horizon)
    return _ltv_grid(prof, orders, ["channel"], horizon).select("channel", "age", "cohort_size", "revenue", "ltv")


LTV_CURVES_SQL = f"""
WITH {USER_TABLES_SQL},
sz AS (SELECT channel, count(*) AS cohort_size FROM m GROUP BY 1),
rv AS (SELECT channel, age, sum(revenue) AS rev FROM oa GROUP BY 1, 2)
SELECT sz.channel, CAST(ages.age AS INTEGER) AS age, sz.cohort_size,
       coalesce((SELECT sum(rev) FROM rv WHERE rv.channel = sz.channel AND rv.age <= ages.age), 0.0) AS revenue,
       coalesce((SELECT sum(rev) FROM rv WHERE rv.channel = sz.channel AND rv.age <= ages.age), 0.0) / sz.cohort_size AS ltv
FROM sz CROSS JOIN ages
"""


def _roi_grid(sessions: DataFrame, orders: DataFrame, costs: DataFrame, horizon: int) -> DataFrame:
    everyone = profiles(sessions)
    prof = mature_profiles(everyone, horizon).where(F.col("channel") != ORGANIC)
    prof = with_acquisition_cost(prof, costs, new_users_from=everyone)
    cac = prof.groupBy("channel").agg(F.avg(F.coalesce("acquisition_cost", F.lit(0.0))).alias("cac"))
    grid = _ltv_grid(prof.select("user_id", "first_date", "channel"), orders, ["channel"], horizon)
    return grid.join(cac, "channel").withColumn(
        "roi", F.when(F.col("cac") != 0, F.col("ltv") / F.col("cac"))
    )


def roi_curves(spark: SparkSession, root: str, horizon: int = HORIZON_DAYS) -> DataFrame:
    """ROI by day of life per paid channel: LTV against mean acquisition cost."""
    sessions, orders, costs = inputs(spark, root)
    return _roi_grid(sessions, orders, costs, horizon).select("channel", "age", "cohort_size", "cac", "ltv", "roi")


ROI_CURVES_SQL = f"""
WITH {USER_TABLES_SQL},
mm AS (SELECT m.*, coalesce(acq.acquisition_cost, 0.0) AS cost FROM m JOIN acq USING (user_id) WHERE m.channel <> 'organic'),
sz AS (SELECT channel, count(*) AS cohort_size, avg(cost) AS cac FROM mm GROUP BY 1),
rv AS (SELECT oa.channel, oa.age, sum(oa.revenue) AS rev FROM oa WHERE oa.channel <> 'organic' GROUP BY 1, 2),
g AS (SELECT sz.channel, ages.age, sz.cohort_size, sz.cac,
        coalesce((SELECT sum(rev) FROM rv WHERE rv.channel = sz.channel AND rv.age <= ages.age), 0.0) / sz.cohort_size AS ltv
      FROM sz CROSS JOIN ages)
SELECT channel, CAST(age AS INTEGER) AS age, cohort_size, cac, ltv, CASE WHEN cac <> 0 THEN ltv / cac END AS roi FROM g
"""


def channel_payback(spark: SparkSession, root: str, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Per paid channel: the day of life at which advertising pays back, or the loss
    per user at the end of the horizon."""
    sessions, orders, costs = inputs(spark, root)
    grid = _roi_grid(sessions, orders, costs, horizon)
    last = horizon - 1
    out = grid.groupBy("channel").agg(
        F.min(F.when(F.col("roi") >= 1, F.col("age"))).cast("int").alias("payback_age"),
        F.max(F.when(F.col("age") == last, F.col("roi"))).alias("roi_end"),
        F.max(F.when(F.col("age") == last, F.greatest(F.col("cac") - F.col("ltv"), F.lit(0.0)))).alias("loss_per_user"),
    )
    return out.withColumn("pays_back", F.col("payback_age").isNotNull())


CHANNEL_PAYBACK_SQL = ROI_CURVES_SQL.replace(
    "SELECT channel, CAST(age AS INTEGER) AS age, cohort_size, cac, ltv, CASE WHEN cac <> 0 THEN ltv / cac END AS roi FROM g",
    """, r AS (SELECT channel, age, cac, ltv, CASE WHEN cac <> 0 THEN ltv / cac END AS roi FROM g)
SELECT channel, CAST(min(age) FILTER (WHERE roi >= 1) AS INTEGER) AS payback_age,
       max(roi) FILTER (WHERE age = 13) AS roi_end, max(greatest(cac - ltv, 0.0)) FILTER (WHERE age = 13) AS loss_per_user,
       min(age) FILTER (WHERE roi >= 1) IS NOT NULL AS pays_back
FROM r GROUP BY channel""",
)


def ad_payback_by_country(spark: SparkSession, root: str, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Per country over mature paid users: their acquisition cost, revenue within the
    horizon, ROI, the day of life at which advertising has paid back, and the loss.

    Each user carries the cost of their own day and channel, so costs add up by country."""
    sessions, orders, costs = inputs(spark, root)
    everyone = profiles(sessions)
    prof = mature_profiles(everyone, horizon).where(F.col("channel") != ORGANIC)
    prof = checkpointed(with_acquisition_cost(prof, costs, new_users_from=everyone))
    spent = prof.groupBy("region").agg(F.sum(F.coalesce("acquisition_cost", F.lit(0.0))).alias("spend"))
    users = prof.select("user_id", "first_date", "region")
    payers = aged_facts(clean_orders(orders), users, "event_dt", horizon).groupBy("region").agg(F.count_distinct("user_id").alias("payers"))
    paid_back = (F.col("spend") > 0) & (F.col("revenue") >= F.col("spend"))
    out = _ltv_grid(users, orders, ["region"], horizon).join(spent, "region").groupBy("region").agg(
        F.max("cohort_size").alias("users"), F.max("spend").alias("spend"), F.max_by("revenue", "age").alias("revenue"),
        F.min(F.when(paid_back, F.col("age"))).cast("int").alias("payback_age"),
    ).join(payers, "region", "left")
    return out.select(
        "region", "users", F.coalesce("payers", F.lit(0)).alias("payers"), "spend", "revenue",
        (F.col("spend") / F.col("users")).alias("cac"), (F.col("revenue") / F.col("users")).alias("ltv"),
        F.try_divide("revenue", "spend").alias("roi"), "payback_age",
        F.greatest(F.col("spend") - F.col("revenue"), F.lit(0.0)).alias("loss"),
    )


AD_PAYBACK_BY_COUNTRY_SQL = f"""
WITH {USER_TABLES_SQL},
u AS (SELECT m.user_id, m.region, coalesce(acq.acquisition_cost, 0.0) AS cost FROM m JOIN acq USING (user_id) WHERE m.channel <> 'organic'),
z AS (SELECT region, count(*) AS users, sum(cost) AS spend FROM u GROUP BY 1),
r AS (SELECT u.region, oa.age, oa.revenue, oa.user_id FROM oa JOIN u USING (user_id)),
t AS (SELECT region, count(DISTINCT user_id) AS payers, sum(revenue) AS revenue FROM r GROUP BY 1),
so AS (SELECT z.region, ages.age, z.spend, coalesce((SELECT sum(revenue) FROM r WHERE r.region = z.region AND r.age <= ages.age), 0) AS so_far FROM z CROSS JOIN ages),
b AS (SELECT region, min(age) AS payback_age FROM so WHERE spend > 0 AND so_far >= spend GROUP BY 1)
SELECT z.region, z.users, coalesce(t.payers, 0) AS payers, z.spend, coalesce(t.revenue, 0.0) AS revenue, z.spend / z.users AS cac,
       coalesce(t.revenue, 0.0) / z.users AS ltv, coalesce(t.revenue, 0.0) / NULLIF(z.spend, 0) AS roi, CAST(b.payback_age AS INTEGER) AS payback_age,
       greatest(z.spend - coalesce(t.revenue, 0.0), 0.0) AS loss
FROM z LEFT JOIN t USING (region) LEFT JOIN b USING (region)
"""


def refund_adjusted_ltv(spark: SparkSession, root: str, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Cumulative revenue per acquired user by day of life and channel, before and after
    refunds.  A refund counts at the age of the order it pays back, once, whenever it was paid."""
    sessions, orders, _ = inputs(spark, root)
    prof = checkpointed(mature_profiles(profiles(sessions), horizon))
    ordered = orders.select("user_id", "event_dt").distinct()
    refunds = (
        read_table(spark, root, "order_refunds").distinct()
        .withColumnsRenamed({"order_dt": "event_dt", "amount": "revenue"})
        .join(ordered, ["user_id", "event_dt"], "left_semi")
    )
    paid_back = _ltv_grid(prof, refunds, ["channel"], horizon).select("channel", "age", F.col("revenue").alias("refunds"))
    return _ltv_grid(prof, orders, ["channel"], horizon).join(paid_back, ["channel", "age"]).select(
        "channel", "age", "cohort_size", "revenue", "refunds", "ltv",
        ((F.col("revenue") - F.col("refunds")) / F.col("cohort_size")).alias("net_ltv"),
    )


REFUND_ADJUSTED_LTV_SQL = f"""
WITH {USER_TABLES_SQL},
f AS (SELECT DISTINCT * FROM order_refunds),
ra AS (SELECT m.channel, datediff('day', m.first_date, CAST(f.order_dt AS DATE)) AS age, f.amount
       FROM f JOIN m USING (user_id) WHERE EXISTS (SELECT 1 FROM o WHERE o.user_id = f.user_id AND o.event_dt = f.order_dt)),
sz AS (SELECT channel, count(*) AS cohort_size FROM m GROUP BY 1),
g AS (SELECT sz.channel, ages.age, sz.cohort_size,
        coalesce((SELECT sum(revenue) FROM oa WHERE oa.channel = sz.channel AND oa.age <= ages.age), 0.0) AS revenue,
        coalesce((SELECT sum(amount) FROM ra WHERE ra.channel = sz.channel AND ra.age BETWEEN 0 AND ages.age), 0.0) AS refunds
      FROM sz CROSS JOIN ages)
SELECT channel, CAST(age AS INTEGER) AS age, cohort_size, revenue, refunds, revenue / cohort_size AS ltv, (revenue - refunds) / cohort_size AS net_ltv FROM g
"""


def ad_payback_by_channel(spark: SparkSession, root: str, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Per paid channel over mature users: users, payers, spend to date, CAC,
    horizon LTV and ROI."""
    sessions, orders, costs = inputs(spark, root)
    everyone = profiles(sessions)
    prof = mature_profiles(everyone, horizon).where(F.col("channel") != ORGANIC)
    users = prof.groupBy("channel").agg(F.count(F.lit(1)).alias("users"))
    bought = (
        aged_facts(clean_orders(orders), prof.select("user_id", "first_date", "channel"), "event_dt", horizon)
        .groupBy("channel")
        .agg(F.count_distinct("user_id").alias("payers"), F.sum("revenue").alias("revenue"))
    )
    cutoff = attach_scalars(clean_costs(costs), as_of_date(everyone)).where(
        F.col("dt") <= F.date_sub(F.col("as_of"), horizon - 1)
    )
    spend = cutoff.groupBy("channel").agg(F.sum(F.coalesce("costs", F.lit(0.0))).alias("spend"))
    j = users.join(bought, "channel", "left").join(spend, "channel", "left")
    return j.select(
        "channel",
        F.col("users").cast("long").alias("users"),
        F.coalesce("payers", F.lit(0)).cast("long").alias("payers"),
        F.coalesce("spend", F.lit(0.0)).alias("spend"),
        (F.coalesce("spend", F.lit(0.0)) / F.col("users")).alias("cac"),
        (F.coalesce("revenue", F.lit(0.0)) / F.col("users")).alias("ltv"),
    ).withColumn("roi", F.when(F.col("cac") != 0, F.col("ltv") / F.col("cac")))


AD_PAYBACK_BY_CHANNEL_SQL = f"""
WITH {USER_TABLES_SQL},
u AS (SELECT channel, count(*) AS users FROM m WHERE channel <> 'organic' GROUP BY 1),
b AS (SELECT channel, count(DISTINCT user_id) AS payers, sum(revenue) AS revenue FROM oa GROUP BY 1),
spc AS (SELECT channel, sum(coalesce(costs, 0.0)) AS spend FROM c, a WHERE dt <= a.as_of - 13 GROUP BY 1),
j AS (SELECT u.channel, u.users, coalesce(b.payers, 0) AS payers, coalesce(spc.spend, 0.0) AS spend,
             coalesce(spc.spend, 0.0) / u.users AS cac, coalesce(b.revenue, 0.0) / u.users AS ltv
      FROM u LEFT JOIN b USING (channel) LEFT JOIN spc USING (channel))
SELECT channel, CAST(users AS BIGINT) AS users, CAST(payers AS BIGINT) AS payers, spend, cac, ltv,
       CASE WHEN cac <> 0 THEN ltv / cac END AS roi FROM j
"""


def retention_matrix_wide(spark: SparkSession, root: str, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Cohort retention as a wide table: one row per acquisition day, one column per
    day of life."""
    sessions = read_table(spark, root, "user_sessions")
    prof = mature_profiles(profiles(sessions), horizon).select("user_id", "first_date")
    sizes = prof.groupBy("first_date").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (
        aged_facts(session_days(sessions), prof, "session_day", horizon)
        .groupBy("first_date").pivot("age", list(range(horizon)))
        .agg(F.count_distinct("user_id"))
    )
    j = sizes.join(active, "first_date", "left")
    return j.select(
        "first_date", "cohort_size",
        *[(F.coalesce(F.col(str(a)), F.lit(0)) / F.col("cohort_size")).alias(f"r{a}") for a in range(horizon)],
    )


RETENTION_MATRIX_WIDE_SQL = f"""
WITH {USER_TABLES_SQL},
sz AS (SELECT first_date, count(*) AS cohort_size FROM m GROUP BY 1),
ac AS (SELECT first_date, age, count(DISTINCT user_id) AS n FROM sa GROUP BY 1, 2)
SELECT sz.first_date, sz.cohort_size,
""" + ",\n".join(
    f"  coalesce((SELECT n FROM ac WHERE ac.first_date = sz.first_date AND ac.age = {a}), 0) / sz.cohort_size AS r{a}"
    for a in range(HORIZON_DAYS)
) + "\nFROM sz\n"


def metric_gaps(spark: SparkSession, root: str, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Each channel's shortfall against the unweighted mean of channels on
    conversion, retention, LTV and CAC; ``worst_rank`` 1 is the largest shortfall."""
    sessions, orders, costs = inputs(spark, root)
    everyone = profiles(sessions)
    prof = with_acquisition_cost(mature_profiles(everyone, horizon), costs, new_users_from=everyone).select(
        "user_id", "first_date", "channel", "acquisition_cost"
    )
    users = prof.groupBy("channel").agg(
        F.count(F.lit(1)).alias("users"),
        F.sum(F.coalesce("acquisition_cost", F.lit(0.0))).alias("_cost"),
    )
    orders_aged = aged_facts(clean_orders(orders), prof.select("user_id", "first_date", "channel"), "event_dt", horizon)
    buys = orders_aged.groupBy("channel").agg(
        F.count_distinct("user_id").alias("_buyers"), F.sum("revenue").alias("_rev")
    )
    last_day = (
        aged_facts(session_days(sessions), prof.select("user_id", "first_date", "channel"), "session_day", horizon)
        .where(F.col("age") == horizon - 1)
        .groupBy("channel").agg(F.count_distinct("user_id").alias("_ret"))
    )
    j = users.join(buys, "channel", "left").join(last_day, "channel", "left")
    wide = j.select(
        "channel",
        (F.coalesce("_buyers", F.lit(0)) / F.col("users")).alias("conversion"),
        (F.coalesce("_ret", F.lit(0)) / F.col("users")).alias("retention"),
        (F.coalesce("_rev", F.lit(0.0)) / F.col("users")).alias("ltv"),
        F.when(F.col("channel") == ORGANIC, F.lit(0.0)).otherwise(F.col("_cost") / F.col("users")).alias("cac"),
    )
    long = wide.unpivot(["channel"], ["conversion", "retention", "ltv", "cac"], "metric", "value")
    per_metric = Window.partitionBy("metric")
    mean = F.avg("value").over(per_metric)
    raw_gap = F.try_divide(F.col("value") - mean, mean)
    gap = F.when(F.col("metric") == "cac", -raw_gap).otherwise(raw_gap)
    out = long.select("metric", "channel", "value", mean.alias("mean_value"), gap.alias("gap"))
    return out.withColumn(
        "worst_rank", F.rank().over(Window.partitionBy("metric").orderBy(F.col("gap").asc_nulls_last())).cast("int")
    )


METRIC_GAPS_SQL = f"""
WITH {USER_TABLES_SQL},
mm AS (SELECT m.*, coalesce(acq.acquisition_cost, 0.0) AS cost FROM m JOIN acq USING (user_id)),
u AS (SELECT channel, count(*) AS users, sum(cost) AS cost FROM mm GROUP BY 1),
b AS (SELECT channel, count(DISTINCT user_id) AS buyers, sum(revenue) AS rev FROM oa GROUP BY 1),
r AS (SELECT channel, count(DISTINCT user_id) AS ret FROM sa WHERE age = 13 GROUP BY 1),
w AS (SELECT u.channel, coalesce(b.buyers, 0) / u.users AS conversion, coalesce(r.ret, 0) / u.users AS retention,
             coalesce(b.rev, 0.0) / u.users AS ltv, CASE WHEN u.channel = 'organic' THEN 0.0 ELSE u.cost / u.users END AS cac
      FROM u LEFT JOIN b USING (channel) LEFT JOIN r USING (channel)),
l AS (SELECT 'conversion' AS metric, channel, conversion AS value FROM w UNION ALL SELECT 'retention', channel, retention FROM w
      UNION ALL SELECT 'ltv', channel, ltv FROM w UNION ALL SELECT 'cac', channel, cac FROM w),
g AS (SELECT metric, channel, value, avg(value) OVER (PARTITION BY metric) AS mean_value FROM l),
gg AS (SELECT *, CASE WHEN mean_value = 0 THEN NULL WHEN metric = 'cac' THEN -(value - mean_value) / mean_value
                      ELSE (value - mean_value) / mean_value END AS gap FROM g)
SELECT metric, channel, value, mean_value, gap, CAST(rank() OVER (PARTITION BY metric ORDER BY gap ASC NULLS LAST) AS INTEGER) AS worst_rank
FROM gg
"""

# ---------------------------------------------------------------------------
# Activity
# ---------------------------------------------------------------------------


def active_user_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Mean daily, weekly and monthly active users over the whole span (empty periods
    count 0), and stickiness DAU/WAU and DAU/MAU."""
    sessions = read_table(spark, root, "user_sessions").select(
        "user_id", F.to_date("session_start").alias("d")
    )
    # one scan: the three distinct counts and the span in a single aggregation
    # (Spark expands each row once per distinct group and aggregates in two levels)
    row = sessions.agg(
        F.min("d").alias("lo"), F.max("d").alias("hi"),
        *[F.count_distinct(F.col("user_id"), F.to_date(F.date_trunc(u, F.col("d")))).alias(f"{u}_users")
          for u in ("day", "week", "month")],
    )
    days = F.datediff("hi", "lo") + 1
    weeks = F.datediff(F.date_trunc("week", "hi"), F.date_trunc("week", "lo")) / 7 + 1
    months = F.months_between(F.date_trunc("month", "hi"), F.date_trunc("month", "lo")) + 1
    out = row.select(
        (F.col("day_users") / days).alias("dau"),
        (F.col("week_users") / weeks).alias("wau"),
        (F.col("month_users") / months).alias("mau"),
    )
    return out.select(
        "dau", "wau", "mau",
        F.try_divide(F.col("dau"), F.col("wau")).alias("sticky_week"),
        F.try_divide(F.col("dau"), F.col("mau")).alias("sticky_month"),
    )


ACTIVE_USER_METRICS_SQL = """
WITH s AS (SELECT DISTINCT user_id, CAST(session_start AS DATE) AS d FROM user_sessions),
sp AS (SELECT min(d) AS lo, max(d) AS hi FROM s),
x AS (SELECT
  (SELECT count(*) FROM (SELECT DISTINCT user_id, d FROM s)) / (SELECT datediff('day', lo, hi) + 1 FROM sp) AS dau,
  (SELECT count(*) FROM (SELECT DISTINCT user_id, date_trunc('week', d) FROM s)) /
      (SELECT datediff('day', date_trunc('week', lo), date_trunc('week', hi)) / 7 + 1 FROM sp) AS wau,
  (SELECT count(*) FROM (SELECT DISTINCT user_id, date_trunc('month', d) FROM s)) /
      (SELECT datediff('month', date_trunc('month', lo), date_trunc('month', hi)) + 1 FROM sp) AS mau)
SELECT dau, wau, mau, dau / NULLIF(wau, 0) AS sticky_week, dau / NULLIF(mau, 0) AS sticky_month FROM x
"""


def orders_without_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Buyers with no session at all, with their order count, revenue and order span."""
    sessions, orders, _ = inputs(spark, root)
    orphan = clean_orders(orders).join(sessions.select("user_id").distinct(), "user_id", "left_anti")
    return orphan.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue"),
        F.min("event_dt").alias("first_order"), F.max("event_dt").alias("last_order"),
    )


ORDERS_WITHOUT_SESSIONS_SQL = """
WITH o AS (SELECT DISTINCT user_id, event_dt, revenue FROM user_orders)
SELECT user_id, count(*) AS orders, sum(revenue) AS revenue, min(event_dt) AS first_order, max(event_dt) AS last_order
FROM o WHERE user_id NOT IN (SELECT user_id FROM user_sessions) GROUP BY user_id
"""


def approx_daily_active_users(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per session date (fixed-size sketches)."""
    sessions = read_table(spark, root, "user_sessions")
    return sessions.groupBy(F.to_date("session_start").alias("session_date")).agg(
        F.approx_count_distinct("user_id", rsd).alias("dau_est")
    )


# ---------------------------------------------------------------------------
# Session and purchase timing
# ---------------------------------------------------------------------------


def session_duration_profile(spark: SparkSession, root: str) -> DataFrame:
    """Session length per device and channel: sessions, mean and quartiles in seconds,
    over distinct sessions that do not end before they start.  Unusual medians point
    at a platform that breaks or never closes sessions."""
    s = read_table(spark, root, "user_sessions").select(
        "user_id", strip_ws("region").alias("region"), strip_ws("device").alias("device"),
        clean_channel("channel").alias("channel"), "session_start", "session_end",
    ).where(F.col("session_end") >= F.col("session_start")).distinct()
    s = s.withColumn(
        "duration_s",
        F.floor(F.expr("timestampdiff(MICROSECOND, session_start, session_end)") / 1_000_000),
    )
    base = s.groupBy("device", "channel").agg(F.count(F.lit(1)).alias("sessions"), F.avg("duration_s").alias("mean_s"))
    q = exact_quantiles(s, "duration_s", {"q1_s": 0.25, "median_s": 0.5, "q3_s": 0.75}, by=["device", "channel"]).drop("n")
    cond = [base["device"].eqNullSafe(q["device"]), base["channel"] == q["channel"]]
    return base.join(q, cond).select(base["device"], base["channel"], "sessions", "mean_s", "q1_s", "median_s", "q3_s")


SESSION_DURATION_PROFILE_SQL = f"""
WITH s AS (
  SELECT DISTINCT user_id, regexp_replace(region, '^\\s+|\\s+$', '', 'g') AS region, regexp_replace(device, '^\\s+|\\s+$', '', 'g') AS device,
         {_CH} AS channel, session_start, session_end
  FROM user_sessions WHERE session_end >= session_start
),
d AS (SELECT *, floor(epoch_us(session_end - session_start) / 1000000.0) AS duration_s FROM s)
SELECT device, channel, count(*) AS sessions, avg(duration_s) AS mean_s, quantile_cont(duration_s, 0.25) AS q1_s,
       quantile_cont(duration_s, 0.5) AS median_s, quantile_cont(duration_s, 0.75) AS q3_s
FROM d GROUP BY device, channel
"""


def time_to_first_purchase(spark: SparkSession, root: str) -> DataFrame:
    """Days from the first session to the first order (on or after the first date),
    per acquisition channel: users, payers, mean and quartiles of the days."""
    sessions, orders, _ = inputs(spark, root)
    prof = profiles(sessions).select("user_id", "first_date", "channel")
    first_buy = (
        clean_orders(orders).join(prof, "user_id")
        .withColumn("days", event_age(F.to_date("event_dt"), F.col("first_date")))
        .where(F.col("days") >= 0)
        .groupBy("user_id", "channel").agg(F.min("days").alias("days"))
    )
    users = prof.groupBy("channel").agg(F.count(F.lit(1)).alias("users"))
    stats = first_buy.groupBy("channel").agg(F.count(F.lit(1)).alias("payers"), F.avg("days").alias("mean_days"))
    q = exact_quantiles(first_buy, "days", {"q1_days": 0.25, "median_days": 0.5, "q3_days": 0.75}, by=["channel"], small_domain=True).drop("n")
    return users.join(stats, "channel", "left").join(q, "channel", "left").select(
        "channel", "users", F.coalesce("payers", F.lit(0)).cast("long").alias("payers"),
        "mean_days", "q1_days", "median_days", "q3_days",
    )


TIME_TO_FIRST_PURCHASE_SQL = f"""
WITH {USER_TABLES_SQL},
fb AS (SELECT p.user_id, p.channel, min(datediff('day', p.first_date, CAST(o.event_dt AS DATE))) AS days
       FROM o JOIN p USING (user_id) WHERE CAST(o.event_dt AS DATE) >= p.first_date GROUP BY 1, 2),
u AS (SELECT channel, count(*) AS users FROM p GROUP BY 1),
st AS (SELECT channel, count(*) AS payers, avg(days) AS mean_days, quantile_cont(days, 0.25) AS q1_days,
              quantile_cont(days, 0.5) AS median_days, quantile_cont(days, 0.75) AS q3_days FROM fb GROUP BY 1)
SELECT u.channel, u.users, CAST(coalesce(st.payers, 0) AS BIGINT) AS payers, mean_days, q1_days, median_days, q3_days
FROM u LEFT JOIN st USING (channel)
"""


def weekly_cohort_retention(spark: SparkSession, root: str, horizon_weeks: int = 4) -> DataFrame:
    """Retention of weekly acquisition cohorts by week of life, the coarser view used
    in dashboards.

    Weeks start on Monday.  A cohort is the week of the first session; a user is
    active at age k when a session starts in the k-th calendar week after it.  Only
    cohorts whose last age week ends on or before the as-of date count, so a partial
    week never shows as a drop.
    """
    sessions = read_table(spark, root, "user_sessions")
    everyone = profiles(sessions)
    def week(c):
        return F.to_date(F.date_trunc("week", c))

    prof = attach_scalars(everyone.withColumn("cohort_week", week(F.col("first_date"))), as_of_date(everyone)).where(
        F.date_add(F.col("cohort_week"), 7 * horizon_weeks - 1) <= F.col("as_of")
    ).select("user_id", "cohort_week")
    sizes = prof.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (
        session_days(sessions)
        .select("user_id", week(F.col("session_day")).alias("active_week"))
        .distinct()
        .join(prof, "user_id")
        .withColumn("age_week", (F.datediff("active_week", "cohort_week") / 7).cast("int"))
        .where((F.col("age_week") >= 0) & (F.col("age_week") < horizon_weeks))
        .groupBy("cohort_week", "age_week")
        .agg(F.count(F.lit(1)).alias("active"))
    )
    grid = age_grid(sizes, horizon_weeks, "age_week")
    return grid.join(active, ["cohort_week", "age_week"], "left").select(
        "cohort_week", F.col("age_week").cast("int").alias("age_week"), "cohort_size",
        F.coalesce("active", F.lit(0)).cast("long").alias("active"),
        (F.coalesce("active", F.lit(0)) / F.col("cohort_size")).alias("retention"),
    )


WEEKLY_COHORT_RETENTION_SQL = f"""
WITH {USER_TABLES_SQL},
cw AS (SELECT user_id, CAST(date_trunc('week', first_date) AS DATE) AS cohort_week FROM p, a
       WHERE CAST(date_trunc('week', first_date) AS DATE) + 27 <= a.as_of),
sz AS (SELECT cohort_week, count(*) AS cohort_size FROM cw GROUP BY 1),
aw AS (SELECT DISTINCT s.user_id, CAST(date_trunc('week', CAST(s.session_start AS DATE)) AS DATE) AS active_week FROM s),
ac AS (SELECT cw.cohort_week, CAST(datediff('day', cw.cohort_week, aw.active_week) / 7 AS INTEGER) AS age_week, count(*) AS active
       FROM aw JOIN cw USING (user_id) WHERE aw.active_week >= cw.cohort_week AND aw.active_week < cw.cohort_week + 28 GROUP BY 1, 2),
wk AS (SELECT range AS age_week FROM range(0, 4))
SELECT sz.cohort_week, CAST(wk.age_week AS INTEGER) AS age_week, sz.cohort_size, CAST(coalesce(ac.active, 0) AS BIGINT) AS active,
       coalesce(ac.active, 0) / sz.cohort_size AS retention
FROM sz CROSS JOIN wk LEFT JOIN ac ON ac.cohort_week = sz.cohort_week AND ac.age_week = wk.age_week
"""


def channel_stickiness(spark: SparkSession, root: str) -> DataFrame:
    """DAU, WAU and MAU of each acquisition channel's users and their stickiness
    (DAU/WAU, DAU/MAU): which channels bring habitual users.

    A user belongs to the channel of the first session and is active in a period
    when a session starts in it.  Every day, Monday-start week and month between the
    table's first and last session counts, empty ones as 0, as in the app-wide metric.
    """
    sessions = read_table(spark, root, "user_sessions")
    everyone = profiles(sessions)
    days = session_days(sessions).join(everyone.select("user_id", "channel"), "user_id")
    per = days.groupBy("channel").agg(
        *[F.count_distinct(F.col("user_id"), F.to_date(F.date_trunc(u, F.col("session_day")))).alias(f"{u}_users")
          for u in ("day", "week", "month")]
    )
    span = everyone.agg(F.to_date(F.min("first_ts")).alias("lo"), F.to_date(F.max("last_ts")).alias("hi"))
    j = attach_scalars(per, span)
    days_n = F.datediff("hi", "lo") + 1
    weeks_n = F.datediff(F.date_trunc("week", "hi"), F.date_trunc("week", "lo")) / 7 + 1
    months_n = F.months_between(F.date_trunc("month", "hi"), F.date_trunc("month", "lo")) + 1
    out = j.select(
        "channel",
        (F.col("day_users") / days_n).alias("dau"),
        (F.col("week_users") / weeks_n).alias("wau"),
        (F.col("month_users") / months_n).alias("mau"),
    )
    return out.withColumn("sticky_week", F.try_divide(F.col("dau"), F.col("wau"))).withColumn(
        "sticky_month", F.try_divide(F.col("dau"), F.col("mau"))
    )


CHANNEL_STICKINESS_SQL = f"""
WITH {USER_TABLES_SQL},
sd AS (SELECT DISTINCT s.user_id, CAST(s.session_start AS DATE) AS d FROM s),
j AS (SELECT sd.user_id, sd.d, p.channel FROM sd JOIN p USING (user_id)),
spn AS (SELECT CAST(min(session_start) AS DATE) AS lo, CAST(max(session_start) AS DATE) AS hi FROM s),
cu AS (SELECT channel, count(DISTINCT (user_id, d)) AS du, count(DISTINCT (user_id, date_trunc('week', d))) AS wu,
             count(DISTINCT (user_id, date_trunc('month', d))) AS mu FROM j GROUP BY channel),
x AS (SELECT channel, du / (datediff('day', lo, hi) + 1) AS dau,
             wu / (datediff('day', date_trunc('week', lo), date_trunc('week', hi)) / 7 + 1) AS wau,
             mu / (datediff('month', date_trunc('month', lo), date_trunc('month', hi)) + 1) AS mau FROM cu, spn)
SELECT channel, dau, wau, mau, dau / NULLIF(wau, 0) AS sticky_week, dau / NULLIF(mau, 0) AS sticky_month FROM x
"""
