"""Streaming views of the app log: hourly event and device counts by event
time, and a delivery monitor by upload time.

Both read the log as a stream of files and upsert the changed aggregates into a
partitioned mart after every micro-batch.  The monitor keeps its running
aggregates in Spark's state store, bounded by an event-time watermark; the hourly
counts need every distinct event, and keep these on disk by hour.  The checkpoint
folder records progress, so a stopped job resumes without loss or double
counting, and a run with no new files changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prodlens.functions.text import clean_event_name
from prodlens.session import tasks_for
from prodlens.sources import SCHEMAS, read_mart, run_folder
from prodlens.streaming.upsert import add_new_rows, source_glob, upsert_partitions

#: Longer than uploads span, so that no row, however late, falls behind the watermark.
LATENESS = "17 days"


def _bucket(ts: str, unit: str) -> Column:
    """Start of the ``unit`` containing wall-clock time ``ts``, as an event-time column."""
    return F.date_trunc(unit, F.col(ts)).cast("timestamp_ntz").cast("timestamp")


def _hour_key(hour_ts: str) -> Column:
    """Partition key of an hour (yyyyMMddHH as a number): a late row rewrites only the
    hour it belongs to, not a whole day of the store."""
    return F.date_format(F.col(hour_ts).cast("timestamp_ntz"), "yyyyMMddHH").cast("long")


def _run(query_df: DataFrame, merge, checkpoint: str, name: str) -> None:
    writer = (
        query_df.writeStream.outputMode("update")
        .foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .queryName(f"{name}_{abs(hash(checkpoint)) % 10**8}")
        .trigger(availableNow=True)
    )
    writer.start().awaitTermination()


def _reader(spark: SparkSession, source: str, max_files: int | None):
    r = spark.readStream.schema(SCHEMAS["app_events"])
    if max_files:
        r = r.option("maxFilesPerTrigger", str(max_files))
    return r.parquet(source)


# ---------------------------------------------------------------------------
# Hourly counts by event time
# ---------------------------------------------------------------------------

HOURLY_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()), T.StructField("window_end", T.TimestampNTZType()),
    T.StructField("exp_id", T.IntegerType()), T.StructField("event_name", T.StringType()),
    T.StructField("events", T.LongType()), T.StructField("devices", T.LongType()), T.StructField("hour", T.LongType()),
])


def hourly_counts(events: DataFrame) -> DataFrame:
    """Hourly mart rows from distinct events with their ``hour``: events and devices.

    Events are dealt by hour and device, so counting devices takes no second shuffle of them,
    and a device that sends a large part of the log is spread over its hours."""
    keys = ["hour", "hour_ts", "exp_id", "event_name"]
    dealt = events.select("hour", "event_ts", "exp_id", "event_name", "device_id").repartition(
        *tasks_for(events.sparkSession, events.count()), "hour", "device_id"
    )
    per_device = dealt.withColumn("hour_ts", _bucket("event_ts", "hour")).groupBy(*keys, "device_id").agg(F.count("*").alias("n"))
    return per_device.groupBy(*keys).agg(F.sum("n").alias("events"), F.count("*").alias("devices")).select(
        F.col("hour_ts").cast("timestamp_ntz").alias("window_start"),
        (F.col("hour_ts") + F.expr("INTERVAL 1 HOUR")).cast("timestamp_ntz").alias("window_end"),
        "exp_id", "event_name", "events", "devices", "hour",
    )


def run_hourly_event_counts(
    spark: SparkSession, source: str, store_path: str, checkpoint: str, max_files: int | None = None
) -> DataFrame:
    """Process new log files and return the hourly counts of events and devices.

    Below ``store_path`` the distinct events are kept by hour, and beside them the counts.  A
    batch adds its events to the hours they belong to, however late they come, and only
    these hours are counted anew.  Distinct rows and devices need all earlier rows of an hour;
    they are read from disk when the hour changes, instead of being held in memory as
    the state of the stream.
    """
    ev = (
        _reader(spark, source, max_files)
        .where("event_ts is not null")
        .withColumn("event_name", clean_event_name("event_name"))
        .withColumn("hour", _hour_key("event_ts"))
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        changed = add_new_rows(batch, f"{store_path}/events", "hour", ["device_id", "event_ts"])
        upsert_partitions(hourly_counts(changed), f"{store_path}/counts", ["window_start", "exp_id", "event_name"], "hour")

    _run(ev, merge, checkpoint, "hourly_event_counts")
    return read_mart(spark, f"{store_path}/counts", HOURLY_SCHEMA, "hour").drop("hour")


def hourly_event_counts_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Events and devices per event-time hour, arm and event name, computed as a stream.

    With a ``folder`` from an earlier run, only files it has not seen are read.
    """
    folder = folder or run_folder(spark, "hourly_event_counts_stream")
    return run_hourly_event_counts(
        spark, source_glob(root, "app_events"), f"{folder}/hours", f"{folder}/checkpoint"
    )


HOURLY_EVENT_COUNTS_STREAM_SQL = """
WITH ev AS (SELECT DISTINCT device_id, lower(regexp_replace(event_name, '^\\s+|\\s+$', '', 'g')) AS event_name, event_ts, exp_id, app_version, upload_ts FROM app_events)
SELECT date_trunc('hour', event_ts) AS window_start, date_trunc('hour', event_ts) + INTERVAL 1 HOUR AS window_end, exp_id, event_name,
       count(*) AS events, count(DISTINCT device_id) AS devices
FROM ev GROUP BY 1, 2, 3, 4
"""

# ---------------------------------------------------------------------------
# Delivery monitor by upload time
# ---------------------------------------------------------------------------

DELIVERY_SCHEMA = T.StructType([
    T.StructField("hour_ts", T.TimestampType()), T.StructField("rows", T.LongType()),
    T.StructField("late_rows", T.LongType()), T.StructField("max_delay_us", T.LongType()),
    T.StructField("hour", T.LongType()),
])


def run_late_upload_monitor(
    spark: SparkSession, source: str, mart_path: str, checkpoint: str,
    lateness: str = LATENESS, max_files: int | None = None, late_after_s: int = 3600,
) -> DataFrame:
    """Rows per upload hour, how many arrived more than ``late_after_s`` seconds after
    the event, and the largest delay; every delivered row counts, repeats included."""
    # wall-clock difference of the zone-less times, independent of the session zone
    delay = F.expr("timestampdiff(MICROSECOND, event_ts, upload_ts)")
    agg = (
        _reader(spark, source, max_files)
        .withColumn("hour_ts", _bucket("upload_ts", "hour"))
        .withColumn("delay_us", delay)
        .withWatermark("hour_ts", lateness)
        .groupBy("hour_ts")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("delay_us") > late_after_s * 1_000_000).alias("late_rows"),
            F.max("delay_us").alias("max_delay_us"),
        )
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("hour", _hour_key("hour_ts"))
        upsert_partitions(rows.select(*DELIVERY_SCHEMA.names), mart_path, ["hour_ts"], "hour")

    _run(agg, merge, checkpoint, "late_upload_monitor")
    mart = read_mart(spark, mart_path, DELIVERY_SCHEMA, "hour")
    return mart.select(
        F.col("hour_ts").cast("timestamp_ntz").alias("window_start"),
        "rows", "late_rows",
        (F.col("late_rows") / F.col("rows")).alias("late_share"),
        F.floor(F.col("max_delay_us") / 1_000_000).cast("long").alias("max_delay_s"),
    )


def late_upload_monitor(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Log delivery per upload hour: rows, rows more than an hour late, worst delay.

    With a ``folder`` from an earlier run, only files it has not seen are read.
    """
    folder = folder or run_folder(spark, "late_upload_monitor")
    return run_late_upload_monitor(spark, source_glob(root, "app_events"), f"{folder}/mart", f"{folder}/checkpoint")


LATE_UPLOAD_MONITOR_SQL = """
SELECT date_trunc('hour', upload_ts) AS window_start, count(*) AS rows,
       count(*) FILTER (WHERE upload_ts - event_ts > INTERVAL 1 HOUR) AS late_rows,
       count(*) FILTER (WHERE upload_ts - event_ts > INTERVAL 1 HOUR) / count(*) AS late_share,
       CAST(floor(max(epoch_us(upload_ts - event_ts)) / 1000000) AS BIGINT) AS max_delay_s
FROM app_events GROUP BY 1
"""
