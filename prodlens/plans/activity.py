"""App activity over long periods: active users from stored sketches, and unusual hours."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


from prodlens.sources import read_table, run_folder

SKETCH_BITS = 14  # 16 KB per day at most, standard error under 1%
SKETCHES = "day date, users binary"
UNUSUAL_SCORE = 3.5
NORMAL_DEVIATION = 1.4826  # standard deviations of a normal variable per median absolute deviation


# ---------------------------------------------------------------------------
# Active users
# ---------------------------------------------------------------------------


def _daily_sketches(spark: SparkSession, store: str) -> DataFrame:
    """The stored sketches; none before the first run."""
    try:
        return spark.read.schema(SKETCHES).parquet(store)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], SKETCHES)


def _outside(ts: str, days: list[dt.date]) -> Column:
    """Is the time outside all these days?  Neighbouring days make one range, which reaches the scan."""
    condition, start = F.lit(True), None
    for day, after in zip(days, [*days[1:], None]):
        start = start or day
        if after != day + dt.timedelta(days=1):
            condition &= (F.col(ts) < F.lit(dt.datetime.combine(start, dt.time())).cast("timestamp_ntz")) | (
                F.col(ts) >= F.lit(dt.datetime.combine(day + dt.timedelta(days=1), dt.time())).cast("timestamp_ntz")
            )
            start = None
    return condition


def store_new_days(sessions: DataFrame, store: str) -> None:
    """Add a sketch of the active users of each day that the store lacks, reading only those days.

    A run that is cut off leaves whole days or nothing, and the next one adds the rest.  Should two
    runs store the same day, its sketches merge into one.
    """
    known = [row.day for row in _daily_sketches(sessions.sparkSession, store).select("day").distinct().orderBy("day").collect()]
    fresh = sessions.where(_outside("session_start", known)).groupBy(F.to_date("session_start").alias("day")).agg(
        F.hll_sketch_agg("user_id", F.lit(SKETCH_BITS)).alias("users")
    )
    fresh.write.mode("append").parquet(store)


def active_users(sketches: DataFrame) -> DataFrame:
    """Estimated active users of every day, Monday week and month between the first and the last stored day."""
    starts = {"day": lambda d: d, "week": lambda d: F.to_date(F.date_trunc("week", d)), "month": lambda d: F.trunc(d, "month")}

    def periods(day: Column) -> Column:
        return F.explode(F.array(*[F.struct(F.lit(p).alias("period"), start(day).alias("start")) for p, start in starts.items()])).alias("p")

    span = sketches.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).where("lo is not null")
    every = span.select(F.explode(F.sequence("lo", "hi")).alias("day")).select(periods(F.col("day"))).select("p.*").distinct()
    merged = sketches.select("users", periods(F.col("day"))).groupBy("p.period", "p.start").agg(
        F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users_est")
    )
    return every.join(merged, ["period", "start"], "left").fillna(0, ["users_est"])


def active_users_by_period(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Active users per day, week and month from one stored sketch per day.

    With the ``store`` of an earlier run, only days that it lacks are read from the log."""
    store = store or f"{run_folder(spark, 'active_users_by_period')}/daily"
    store_new_days(read_table(spark, root, "user_sessions"), store)
    return active_users(_daily_sketches(spark, store))


# ---------------------------------------------------------------------------
# Unusual hours
# ---------------------------------------------------------------------------


def unusual_hours(sessions: DataFrame) -> DataFrame:
    """Hours whose number of sessions is far from the usual one of that hour of the week.

    Both the usual number and the deviation are medians, so the outages and bursts
    themselves hardly move them.  Hours are counted first; what follows has one row per hour.
    """
    hour = F.expr("session_start - make_dt_interval(0, 0, minute(session_start), extract(SECOND FROM session_start))")
    counts = sessions.distinct().groupBy(hour.alias("hour_start")).agg(F.count("*").alias("sessions"))
    span = counts.agg(F.min("hour_start").alias("lo"), F.max("hour_start").alias("hi")).where("lo is not null")
    hours = span.select(F.explode(F.expr("sequence(lo, hi, INTERVAL 1 HOUR)")).alias("hour_start"))
    counts = hours.join(counts, "hour_start", "left").fillna(0, ["sessions"])
    same_hour = Window.partitionBy(F.weekday("hour_start"), F.hour("hour_start"))
    measured = counts.withColumn("baseline", F.median("sessions").over(same_hour))
    measured = measured.withColumn("deviation", F.median(F.abs(F.col("sessions") - F.col("baseline"))).over(same_hour))
    score = (F.col("sessions") - F.col("baseline")) / F.greatest(NORMAL_DEVIATION * F.col("deviation"), F.lit(1.0))
    return measured.select(
        "hour_start", "sessions", "baseline", score.alias("score"), F.when(score > 0, "burst").otherwise("outage").alias("kind")
    ).where(F.abs("score") > UNUSUAL_SCORE)


def session_log_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Hours in which the app's session log shows an outage or a burst."""
    return unusual_hours(read_table(spark, root, "user_sessions"))


SESSION_LOG_ANOMALIES_SQL = """
WITH s AS (SELECT DISTINCT * FROM user_sessions),
c AS (SELECT date_trunc('hour', session_start) AS hour_start, count(*) AS sessions FROM s GROUP BY 1),
h AS (SELECT unnest(generate_series((SELECT min(hour_start) FROM c), (SELECT max(hour_start) FROM c), INTERVAL 1 HOUR)) AS hour_start),
f AS (SELECT h.hour_start, coalesce(sessions, 0) AS sessions, dayofweek(h.hour_start) * 24 + hour(h.hour_start) AS slot FROM h LEFT JOIN c USING (hour_start)),
b AS (SELECT slot, median(sessions) AS baseline FROM f GROUP BY 1),
d AS (SELECT slot, any_value(baseline) AS baseline, median(abs(sessions - baseline)) AS deviation FROM f JOIN b USING (slot) GROUP BY 1),
r AS (SELECT hour_start, sessions, baseline, (sessions - baseline) / greatest(1.4826 * deviation, 1) AS score FROM f JOIN d USING (slot))
SELECT *, CASE WHEN score > 0 THEN 'burst' ELSE 'outage' END AS kind FROM r WHERE abs(score) > 3.5
"""
