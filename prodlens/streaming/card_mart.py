"""Daily news-card mart kept current from a stream of feed files.

Each new file is read once (the checkpoint records which files were seen);
its rows update running (day, topic, source, age group) aggregates in the
state store, and the changed days are rewritten in the mart, partitioned by
day.  Backfilled rows arriving after later minutes are still inside the
lateness bound, so no row is dropped; a batch backfill over the whole table
writes the same mart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prodlens.sources import SCHEMAS, read_mart, replace_partitions, run_folder
from prodlens.streaming.upsert import source_glob, upsert_partitions

LATENESS = "8 days"
KEYS = ["day", "item_topic", "source_topic", "age_segment"]
MART_SCHEMA = T.StructType([
    T.StructField("item_topic", T.StringType()), T.StructField("source_topic", T.StringType()),
    T.StructField("age_segment", T.StringType()), T.StructField("visits", T.LongType()),
    T.StructField("records", T.LongType()), T.StructField("day", T.DateType()),
])
OUTPUT = ["day", "item_topic", "source_topic", "age_segment", "visits", "records"]


def daily_card_aggregate(cards: DataFrame) -> DataFrame:
    """The mart computed in one batch over a whole table (the backfill)."""
    return cards.groupBy(F.to_date("dt").alias("day"), "item_topic", "source_topic", "age_segment").agg(
        F.sum("visits").cast("long").alias("visits"), F.count(F.lit(1)).alias("records")
    )


def backfill_card_mart(cards: DataFrame, mart_path: str) -> None:
    """Rewrite the days present in ``cards`` from a batch aggregate."""
    replace_partitions(daily_card_aggregate(cards).select(*MART_SCHEMA.names), mart_path, "day", ["item_topic", "source_topic"])


def run_card_mart(
    spark: SparkSession, source: str, mart_path: str, checkpoint: str,
    lateness: str = LATENESS, max_files: int | None = None,
) -> DataFrame:
    """Process feed files not seen before into the daily mart and return the mart."""
    reader = spark.readStream.schema(SCHEMAS["card_visits"])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    agg = (
        reader.parquet(source)
        .withColumn("day_ts", F.to_date("dt").cast("timestamp"))
        .withWatermark("day_ts", lateness)
        .groupBy("day_ts", "item_topic", "source_topic", "age_segment")
        .agg(F.sum("visits").cast("long").alias("visits"), F.count(F.lit(1)).alias("records"))
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("day", F.to_date("day_ts")).select(*MART_SCHEMA.names)
        upsert_partitions(rows, mart_path, KEYS, "day")

    (
        agg.writeStream.outputMode("update")
        .foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return read_mart(spark, mart_path, MART_SCHEMA, "day").select(*OUTPUT)


def card_dashboard_refresh(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Daily card-visit mart refreshed from the feed as a stream.

    With a ``folder`` from an earlier run, only files it has not seen are read.
    """
    folder = folder or run_folder(spark, "card_dashboard_refresh")
    return run_card_mart(spark, source_glob(root, "card_visits"), f"{folder}/mart", f"{folder}/checkpoint")


CARD_DASHBOARD_REFRESH_SQL = """
SELECT CAST(dt AS DATE) AS day, item_topic, source_topic, age_segment, CAST(sum(visits) AS BIGINT) AS visits, count(*) AS records
FROM card_visits GROUP BY 1, 2, 3, 4
"""
