"""News-card feed: dashboard data and the CSV extract behind the dashboard.

``card_visits`` holds visits per minute, card topic, source topic and age group.
Topic text is taken exactly as given: case and spaces are significant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pyspark.sql import types as T

from prodlens.sources import SCHEMAS, export_csv, read_csv, read_table, run_folder, run_sql, table_path


def card_topic_shares(spark: SparkSession, root: str) -> DataFrame:
    """Visits per card topic and source topic, each source's share of the topic, and
    the topic's share of all visits."""
    v = read_table(spark, root, "card_visits")
    per = v.groupBy("item_topic", "source_topic").agg(F.sum("visits").alias("visits"))
    topic = F.sum("visits").over(Window.partitionBy("item_topic"))
    return per.select(
        "item_topic", "source_topic", "visits",
        (F.col("visits") / topic).alias("share"),
        (topic / F.sum("visits").over(Window.partitionBy(F.lit(0)))).alias("topic_share"),
    )


CARD_TOPIC_SHARES_SQL = """
WITH p AS (SELECT item_topic, source_topic, sum(visits) AS visits FROM card_visits GROUP BY 1, 2)
SELECT item_topic, source_topic, CAST(visits AS BIGINT) AS visits, visits / sum(visits) OVER (PARTITION BY item_topic) AS share,
       sum(visits) OVER (PARTITION BY item_topic) / sum(visits) OVER () AS topic_share FROM p
"""


def card_visits_by_age(spark: SparkSession, root: str) -> DataFrame:
    """Visits per hour and age group with each group's share of the hour."""
    v = read_table(spark, root, "card_visits")
    per = v.groupBy(F.date_trunc("hour", "dt").cast("timestamp_ntz").alias("hour"), "age_segment").agg(
        F.sum("visits").alias("visits")
    )
    return per.withColumn("share", F.col("visits") / F.sum("visits").over(Window.partitionBy("hour")))


CARD_VISITS_BY_AGE_SQL = """
WITH p AS (SELECT date_trunc('hour', dt) AS hour, age_segment, sum(visits) AS visits FROM card_visits GROUP BY 1, 2)
SELECT hour, age_segment, CAST(visits AS BIGINT) AS visits, visits / sum(visits) OVER (PARTITION BY hour) AS share FROM p
"""

# One parameterised query produces the extract; the bounds select the period.
CARD_EXTRACT_QUERY = """
SELECT item_topic, source_topic, age_segment, dt, CAST(sum(visits) AS BIGINT) AS visits
FROM {cards}
WHERE (:start_ts IS NULL OR dt >= CAST(:start_ts AS TIMESTAMP_NTZ))
  AND (:end_ts IS NULL OR dt < CAST(:end_ts AS TIMESTAMP_NTZ))
GROUP BY item_topic, source_topic, age_segment, dt
"""

EXTRACT_SCHEMA = T.StructType([
    T.StructField("item_topic", T.StringType()), T.StructField("source_topic", T.StringType()),
    T.StructField("age_segment", T.StringType()), T.StructField("dt", T.TimestampNTZType()),
    T.StructField("visits", T.LongType()),
])


def export_card_extract(cards: DataFrame, path: str, start_ts: str | None = None, end_ts: str | None = None) -> DataFrame:
    """Run the extract query over ``cards`` for [start_ts, end_ts) ('yyyy-MM-dd HH:mm:ss'
    text; None leaves that side open), write it as CSV, read it back and check
    that rows and total visits survived the round trip.  Returns the read-back rows."""
    spark = cards.sparkSession
    extract = run_sql(spark, CARD_EXTRACT_QUERY, {"cards": cards}, {"start_ts": start_ts, "end_ts": end_ts})
    export_csv(extract, path)
    back = read_csv(spark, path, EXTRACT_SCHEMA)
    want = extract.agg(F.count(F.lit(1)).alias("n"), F.sum("visits").alias("v")).first()
    got = back.agg(F.count(F.lit(1)).alias("n"), F.sum("visits").alias("v")).first()
    if (want["n"], want["v"]) != (got["n"], got["v"]):
        raise RuntimeError(f"CSV extract check failed: wrote {tuple(want)} read {tuple(got)}")
    return back


def card_dashboard_export(spark: SparkSession, root: str) -> DataFrame:
    """Visits by minute, topics and age group, exported as a CSV extract."""
    cards = spark.read.schema(SCHEMAS["card_visits"]).parquet(table_path(root, "card_visits"))
    return export_card_extract(cards, f"{run_folder(spark, 'card_dashboard_export')}/extract")


CARD_DASHBOARD_EXPORT_SQL = """
SELECT item_topic, source_topic, age_segment, dt, CAST(sum(visits) AS BIGINT) AS visits
FROM card_visits GROUP BY item_topic, source_topic, age_segment, dt
"""
