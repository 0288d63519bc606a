"""Mobile-app event log: ingestion, experiment audit, funnels and the A/A/B test.

The log (``app_events``) holds one row per event of a device, with its arm
(``exp_id``: 301 and 302 are controls, 303 is the test arm).  Names arrive with
stray case and white space and rows may be delivered twice, so every analysis
first cleans names and counts repeated rows once.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prodlens.functions.distributions import chi2_sf, normal_two_sided_p, normal_two_sided_p_sql
from prodlens.functions.text import clean_event_name
from prodlens.operators.funnels import checkpointed, ordered_step_times, step_flags
from prodlens.operators.ranks import exact_quantiles
from prodlens.operators.relational import attach_scalars, for_each_name, share_of_total
from prodlens.operators.tests import bonferroni, two_proportion_z
from prodlens.session import tasks_for
from prodlens.sources import SCHEMAS, read_table, run_folder, table_path

FUNNEL_STEPS = ["home_screen", "catalog_screen", "cart_screen", "payment_success"]
KNOWN_EVENTS = FUNNEL_STEPS + ["tutorial_screen"]
CONTROL_ARMS = [301, 302]
TEST_ARM = 303
ARMS = CONTROL_ARMS + [TEST_ARM]
FEW_DEVICES = 1_000_000  # ids that every task can hold
PERIOD_START = _dt.datetime(2026, 8, 1)
PERIOD_END = _dt.datetime(2026, 8, 8)

# Reusable SQL pieces for the reference queries (names trimmed and lower-cased,
# repeated rows once).
_CLEAN_NAME_SQL = "lower(regexp_replace(event_name, '^\\s+|\\s+$', '', 'g'))"
_DISTINCT_EVENTS_SQL = f"""
ev AS (
  SELECT DISTINCT device_id, {_CLEAN_NAME_SQL} AS event_name, event_ts, exp_id, app_version, upload_ts
  FROM app_events
)"""
_EXPERIMENT_EVENTS_SQL = _DISTINCT_EVENTS_SQL + """,
multi AS (
  SELECT device_id FROM ev WHERE exp_id IS NOT NULL GROUP BY device_id HAVING count(DISTINCT exp_id) > 1
),
xev AS (
  SELECT * FROM ev WHERE exp_id IS NOT NULL AND device_id NOT IN (SELECT device_id FROM multi)
)"""


def wall_clock(t: _dt.datetime):
    """A zone-less timestamp literal: compares with the log's wall-clock times in any
    session time zone (a plain datetime literal would be shifted by the zone)."""
    return F.lit(t.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def _steps_sql() -> str:
    return "(VALUES " + ", ".join(f"('{s}', {i + 1})" for i, s in enumerate(FUNNEL_STEPS)) + ") AS s(step, step_no)"


# ---------------------------------------------------------------------------
# Cleaning
# ---------------------------------------------------------------------------

def named_events(raw: DataFrame) -> DataFrame:
    """Event names trimmed of white space and lower-cased."""
    return raw.withColumn("event_name", clean_event_name("event_name"))


def clean_events(raw: DataFrame) -> DataFrame:
    """Names cleaned and rows equal after cleaning kept once: needed wherever rows
    are counted.  The de-duplication shuffles every row of the log, so analyses that
    only ask whether a device did something use :func:`named_events` instead."""
    return named_events(raw).distinct()


def experiment_events(raw: DataFrame) -> DataFrame:
    """Events of devices with exactly one arm; rows without an arm dropped.

    Repeated rows are kept: every consumer asks set questions (did the device reach
    a step, when first), which repeats cannot change, so the log is not shuffled
    whole just to remove them.  Devices seen in two arms are found with one
    map-side-combined aggregation (min and max arm per device) and removed with an
    anti-join, which AQE can split when one device holds a large share of the log.
    """
    ev = named_events(raw).where(F.col("exp_id").isNotNull())
    multi = (
        ev.groupBy("device_id")
        .agg(F.min("exp_id").alias("lo"), F.max("exp_id").alias("hi"))
        .where(F.col("lo") != F.col("hi"))
        .select("device_id")
    )
    return ev.join(multi, "device_id", "left_anti")


def single_arm_devices(raw: DataFrame, *aggs) -> DataFrame:
    """One row per device seen in exactly one arm: ``exp_id`` plus the given aggregates.

    Rows without an arm are ignored.  The arm check (min and max arm) and the
    analysis' own per-device aggregates share one ``groupBy(device_id)``, which
    combines map-side, so the log is scanned and shuffled once and a device holding
    a large share of the log costs one row per task.
    """
    per_device = (
        named_events(raw).where(F.col("exp_id").isNotNull())
        .groupBy("device_id")
        .agg(F.min("exp_id").alias("exp_id"), F.max("exp_id").alias("_hi"), *aggs)
    )
    return per_device.where(F.col("exp_id") == F.col("_hi")).drop("_hi")


def _flags():
    return [F.max(F.col("event_name") == s).alias(f"has_{i}") for i, s in enumerate(FUNNEL_STEPS)]


def _events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "app_events")


# ---------------------------------------------------------------------------
# Ingestion
# ---------------------------------------------------------------------------

def ingest_events(raw: DataFrame, out_path: str, quarantine_path: str) -> DataFrame:
    """Validate and de-duplicate raw events; write the clean table by event date.

    Rows whose cleaned name is not a known event go to ``quarantine_path`` with a
    reason.  The clean table is written partitioned by ``event_date`` in overwrite
    mode, so a re-run replaces the output instead of appending a second copy.
    Returns the written table, read back.
    """
    spark = raw.sparkSession
    cleaned = raw.withColumn("event_name", clean_event_name("event_name"))
    valid = F.col("event_name").isin(KNOWN_EVENTS)
    reason = (
        F.when(F.col("event_name").isNull(), F.lit("missing_event_name"))
        .when(~valid, F.lit("unknown_event"))
    )
    quarantine = cleaned.withColumn("reason", reason).where(F.col("reason").isNotNull())
    quarantine.write.mode("overwrite").parquet(quarantine_path)
    # Range partitioning by (date, device, time) clusters equal rows together, so the
    # de-duplication needs no second shuffle; each task then holds one or two dates
    # (few output files), and a device with a huge share of a day is split by time.
    # A larger log is dealt into more ranges, so a task's memory does not grow with it.
    clean = (
        cleaned.where(valid)
        .withColumn("event_date", F.to_date("event_ts"))
        .repartitionByRange(*tasks_for(spark, raw.count()), "event_date", "device_id", "event_ts")
        .distinct()
    )
    clean.write.mode("overwrite").partitionBy("event_date").parquet(out_path)
    schema = T.StructType(SCHEMAS["app_events"].fields + [T.StructField("event_date", T.DateType())])
    return spark.read.schema(schema).parquet(out_path)


def ingest_app_events(spark: SparkSession, root: str) -> DataFrame:
    """Load the raw app log with its fixed schema and write the clean event table."""
    folder = run_folder(spark, "ingest_app_events")
    raw = spark.read.schema(SCHEMAS["app_events"]).parquet(table_path(root, "app_events"))
    return ingest_events(raw, f"{folder}/events", f"{folder}/quarantine")


INGEST_APP_EVENTS_SQL = f"""
SELECT DISTINCT device_id, {_CLEAN_NAME_SQL} AS event_name, event_ts, exp_id, app_version, upload_ts,
       CAST(event_ts AS DATE) AS event_date
FROM app_events
WHERE {_CLEAN_NAME_SQL} IN ({", ".join(f"'{e}'" for e in KNOWN_EVENTS)})
"""


# ---------------------------------------------------------------------------
# Audit and descriptive queries
# ---------------------------------------------------------------------------

def audit(raw: DataFrame) -> DataFrame:
    """Audit the log against the experiment's specification: one row per rule."""
    cleaned = raw.withColumn("event_name", clean_event_name("event_name"))
    day = F.make_dt_interval(F.lit(1))
    per_row = cleaned.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("exp_id").isNull()).alias("null_arm_rows"),
        F.count_if(F.col("exp_id").isNotNull() & ~F.col("exp_id").isin(ARMS)).alias("foreign_arm_rows"),
        F.count_if(F.col("event_ts") < wall_clock(PERIOD_START)).alias("rows_before_period"),
        F.count_if(F.col("event_ts") >= wall_clock(PERIOD_END)).alias("rows_after_period"),
        F.count_if(~F.coalesce(F.col("event_name").isin(KNOWN_EVENTS), F.lit(False))).alias("unknown_event_rows"),
        F.count_if(F.col("upload_ts") > F.col("event_ts") + day).alias("late_rows"),
    )
    distinct_rows = cleaned.distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))
    two_arm = (
        cleaned.where(F.col("exp_id").isNotNull())
        .groupBy("device_id")
        .agg(F.min("exp_id").alias("lo"), F.max("exp_id").alias("hi"))
        .agg(F.count_if(F.col("lo") != F.col("hi")).alias("two_arm_devices"))
    )
    wide = attach_scalars(attach_scalars(per_row, distinct_rows), two_arm).withColumn(
        "repeated_rows", F.col("rows") - F.col("distinct_rows")
    )
    rules = [
        "repeated_rows", "null_arm_rows", "foreign_arm_rows", "two_arm_devices",
        "rows_before_period", "rows_after_period", "unknown_event_rows", "late_rows",
    ]
    long = wide.select(*[F.col(r).cast("long").alias(r) for r in rules]).unpivot(
        [], rules, "rule", "value"
    )
    return long.withColumn("pass", F.col("value") == 0)


def write_report(folder: str, **frames: DataFrame) -> None:
    """Persist the parts of an experiment report side by side under ``folder``."""
    for name, df in frames.items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def experiment_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rules: repeated rows, missing or foreign arms, two-arm devices, events outside
    the period, unknown events and late uploads; ``pass`` when the count is 0.
    The audit rows are written to the run folder, where test results go too."""
    folder = run_folder(spark, "experiment_audit")
    write_report(folder, audit=audit(_events(spark, root)))
    return spark.read.parquet(f"{folder}/audit")


EXPERIMENT_AUDIT_SQL = f"""
WITH c AS (SELECT device_id, {_CLEAN_NAME_SQL} AS event_name, event_ts, exp_id, app_version, upload_ts FROM app_events),
r AS (
  SELECT 'repeated_rows' AS rule, (SELECT count(*) FROM c) - (SELECT count(*) FROM (SELECT DISTINCT * FROM c)) AS value
  UNION ALL SELECT 'null_arm_rows', count(*) FILTER (WHERE exp_id IS NULL) FROM c
  UNION ALL SELECT 'foreign_arm_rows', count(*) FILTER (WHERE exp_id IS NOT NULL AND exp_id NOT IN (301, 302, 303)) FROM c
  UNION ALL SELECT 'two_arm_devices', count(*) FROM (
      SELECT device_id FROM c WHERE exp_id IS NOT NULL GROUP BY device_id HAVING count(DISTINCT exp_id) > 1)
  UNION ALL SELECT 'rows_before_period', count(*) FILTER (WHERE event_ts < TIMESTAMP '2026-08-01 00:00:00') FROM c
  UNION ALL SELECT 'rows_after_period', count(*) FILTER (WHERE event_ts >= TIMESTAMP '2026-08-08 00:00:00') FROM c
  UNION ALL SELECT 'unknown_event_rows', count(*) FILTER (WHERE event_name IS NULL OR event_name NOT IN ({", ".join(f"'{e}'" for e in KNOWN_EVENTS)})) FROM c
  UNION ALL SELECT 'late_rows', count(*) FILTER (WHERE upload_ts > event_ts + INTERVAL 24 HOUR) FROM c
)
SELECT rule, CAST(value AS BIGINT) AS value, value = 0 AS pass FROM r
"""


def event_summary(spark: SparkSession, root: str) -> DataFrame:
    """Events, devices and share of all devices for each cleaned event name."""
    ev = clean_events(_events(spark, root))
    per_name = ev.groupBy("event_name").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("device_id").alias("devices")
    )
    total = ev.agg(F.count_distinct("device_id").alias("_all"))
    return attach_scalars(per_name, total).select(
        "event_name", "events", "devices",
        F.try_divide(F.col("devices").cast("double"), F.col("_all").cast("double")).alias("device_share"),
    )


EVENT_SUMMARY_SQL = f"""
WITH {_DISTINCT_EVENTS_SQL}
SELECT event_name, count(*) AS events, count(DISTINCT device_id) AS devices,
       count(DISTINCT device_id) / (SELECT count(DISTINCT device_id) FROM ev) AS device_share
FROM ev GROUP BY event_name
"""


def devices_in_two_arms(spark: SparkSession, root: str) -> DataFrame:
    """Devices seen in more than one arm, with their arms, distinct events and time span.

    The few devices are found first, so that repeated rows are only removed among theirs.  They
    are written before the log is read for them: as a small table they go to every task, and the
    log need not be gathered by device, where one device may have a tenth of it."""
    raw = _events(spark, root)
    several = raw.groupBy("device_id").agg(F.min("exp_id").alias("lo"), F.max("exp_id").alias("hi")).where("lo < hi")
    several = checkpointed(several.select("device_id"))
    if several.count() <= FEW_DEVICES:
        several = F.broadcast(several)
    return (
        clean_events(raw.join(several, "device_id", "left_semi")).groupBy("device_id")
        .agg(
            F.array_sort(F.collect_set("exp_id")).alias("arms"),
            F.count(F.lit(1)).alias("events"),
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
        )
    )


DEVICES_IN_TWO_ARMS_SQL = f"""
WITH {_DISTINCT_EVENTS_SQL}
SELECT device_id, list_sort(list(DISTINCT exp_id) FILTER (WHERE exp_id IS NOT NULL)) AS arms,
       count(*) AS events, min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM ev GROUP BY device_id HAVING count(DISTINCT exp_id) > 1
"""


def daily_unique_devices(spark: SparkSession, root: str) -> DataFrame:
    """Distinct devices and distinct events per calendar day and arm."""
    ev = clean_events(_events(spark, root))
    return ev.groupBy(F.to_date("event_ts").alias("event_date"), "exp_id").agg(
        F.count_distinct("device_id").alias("devices"), F.count(F.lit(1)).alias("events")
    )


DAILY_UNIQUE_DEVICES_SQL = f"""
WITH {_DISTINCT_EVENTS_SQL}
SELECT CAST(event_ts AS DATE) AS event_date, exp_id, count(DISTINCT device_id) AS devices, count(*) AS events
FROM ev GROUP BY 1, 2
"""


def approx_daily_devices(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct devices per day and arm.

    Each task keeps a fixed-size sketch per group instead of the set of devices, so
    memory and shuffle volume do not grow with the number of devices; with
    ``rsd=0.01`` the typical relative error is about 1%.
    """
    ev = _events(spark, root)
    return ev.groupBy(F.to_date("event_ts").alias("event_date"), "exp_id").agg(
        F.approx_count_distinct("device_id", rsd).alias("devices_est")
    )


EXACT_DAILY_DEVICES_SQL = """
SELECT CAST(event_ts AS DATE) AS event_date, exp_id, count(DISTINCT device_id) AS devices_est
FROM app_events GROUP BY 1, 2
"""


# ---------------------------------------------------------------------------
# Funnels and the split of traffic
# ---------------------------------------------------------------------------

def _arm_step_counts(raw: DataFrame) -> DataFrame:
    """Per arm: devices (n) and devices with each funnel step (x_0 … x_3), any order."""
    flags = single_arm_devices(raw, *_flags())
    return flags.groupBy("exp_id").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(F.col(f"has_{i}")).alias(f"x_{i}") for i in range(len(FUNNEL_STEPS))],
    )


def _steps_long(per_arm: DataFrame) -> DataFrame:
    """Arm × step rows (exp_id, step, step_no, devices) from wide step counts."""
    stack = ", ".join(f"'{s}', {i + 1}, x_{i}" for i, s in enumerate(FUNNEL_STEPS))
    return per_arm.selectExpr(
        "exp_id", f"stack({len(FUNNEL_STEPS)}, {stack}) AS (step, step_no, devices)"
    )


def _with_conversions(long: DataFrame) -> DataFrame:
    w = Window.partitionBy("exp_id").orderBy("step_no")
    first = F.first("devices").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    prev = F.lag("devices").over(w)
    return long.select(
        "exp_id", "step", F.col("step_no").cast("int").alias("step_no"),
        F.col("devices").cast("long").alias("devices"),
        F.try_divide(F.col("devices").cast("double"), prev.cast("double")).alias("step_conv"),
        F.try_divide(F.col("devices").cast("double"), first.cast("double")).alias("overall_conv"),
    )


def unordered_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Devices per arm reaching each step in any order, with step and overall conversion."""
    return _with_conversions(_steps_long(_arm_step_counts(_events(spark, root))))


UNORDERED_FUNNEL_SQL = f"""
WITH {_EXPERIMENT_EVENTS_SQL},
arms AS (SELECT DISTINCT exp_id FROM xev),
c AS (
  SELECT a.exp_id, s.step, s.step_no,
         (SELECT count(DISTINCT device_id) FROM xev WHERE xev.exp_id = a.exp_id AND xev.event_name = s.step) AS devices
  FROM arms a, {_steps_sql()}
)
SELECT exp_id, step, CAST(step_no AS INTEGER) AS step_no, CAST(devices AS BIGINT) AS devices,
       CAST(devices AS DOUBLE) / NULLIF(lag(devices) OVER (PARTITION BY exp_id ORDER BY step_no), 0) AS step_conv,
       CAST(devices AS DOUBLE) / NULLIF(first_value(devices) OVER (PARTITION BY exp_id ORDER BY step_no), 0) AS overall_conv
FROM c
"""


def ordered_funnel(spark: SparkSession, root: str, horizon_hours: int = 24) -> DataFrame:
    """Devices per arm completing the steps in time order within ``horizon_hours``
    of their first home screen."""
    raw = _events(spark, root)
    starts = single_arm_devices(
        raw, F.min(F.when(F.col("event_name") == FUNNEL_STEPS[0], F.col("event_ts"))).alias("start")
    ).where(F.col("start").isNotNull())
    # keyed by (arm, device): rows without an arm, and other arms of a device, never join
    stages = ordered_step_times(
        starts, named_events(raw), ["exp_id", "device_id"], "event_name", "event_ts", FUNNEL_STEPS, horizon_hours * 3600
    )
    long = None
    for i, (step, stage) in enumerate(zip(FUNNEL_STEPS, stages)):
        part = stage.groupBy("exp_id").agg(F.count(F.lit(1)).alias("devices")).select(
            "exp_id", F.lit(step).alias("step"), F.lit(i + 1).alias("step_no"), "devices"
        )
        long = part if long is None else long.unionByName(part)
    # arms with entrants but nobody at a later step still get a row with 0 devices
    arms = stages[0].select("exp_id").distinct()
    grid = arms.selectExpr(
        "exp_id",
        "explode(array(" + ", ".join(f"named_struct('step', '{s}', 'step_no', {i + 1})" for i, s in enumerate(FUNNEL_STEPS)) + ")) AS g",
    ).select("exp_id", "g.step", "g.step_no")
    full = grid.join(long, ["exp_id", "step", "step_no"], "left").fillna(0, ["devices"])
    return _with_conversions(full)


ORDERED_FUNNEL_SQL = f"""
WITH {_EXPERIMENT_EVENTS_SQL},
s1 AS (SELECT exp_id, device_id, min(event_ts) AS start, min(event_ts) AS t FROM xev WHERE event_name = 'home_screen' GROUP BY 1, 2),
s2 AS (SELECT s1.exp_id, s1.device_id, s1.start, min(x.event_ts) AS t FROM s1 JOIN xev x USING (exp_id, device_id)
       WHERE x.event_name = 'catalog_screen' AND x.event_ts > s1.t AND x.event_ts <= s1.start + INTERVAL 24 HOUR GROUP BY 1, 2, 3),
s3 AS (SELECT s2.exp_id, s2.device_id, s2.start, min(x.event_ts) AS t FROM s2 JOIN xev x USING (exp_id, device_id)
       WHERE x.event_name = 'cart_screen' AND x.event_ts > s2.t AND x.event_ts <= s2.start + INTERVAL 24 HOUR GROUP BY 1, 2, 3),
s4 AS (SELECT s3.exp_id, s3.device_id, s3.start, min(x.event_ts) AS t FROM s3 JOIN xev x USING (exp_id, device_id)
       WHERE x.event_name = 'payment_success' AND x.event_ts > s3.t AND x.event_ts <= s3.start + INTERVAL 24 HOUR GROUP BY 1, 2, 3),
c AS (
  SELECT a.exp_id, s.step, s.step_no,
    CASE s.step_no
      WHEN 1 THEN (SELECT count(*) FROM s1 WHERE s1.exp_id = a.exp_id)
      WHEN 2 THEN (SELECT count(*) FROM s2 WHERE s2.exp_id = a.exp_id)
      WHEN 3 THEN (SELECT count(*) FROM s3 WHERE s3.exp_id = a.exp_id)
      ELSE (SELECT count(*) FROM s4 WHERE s4.exp_id = a.exp_id) END AS devices
  FROM (SELECT DISTINCT exp_id FROM s1) a, {_steps_sql()}
)
SELECT exp_id, step, CAST(step_no AS INTEGER) AS step_no, CAST(devices AS BIGINT) AS devices,
       CAST(devices AS DOUBLE) / NULLIF(lag(devices) OVER (PARTITION BY exp_id ORDER BY step_no), 0) AS step_conv,
       CAST(devices AS DOUBLE) / NULLIF(first_value(devices) OVER (PARTITION BY exp_id ORDER BY step_no), 0) AS overall_conv
FROM c
"""


def compare_arm_funnels(spark: SparkSession, root: str) -> DataFrame:
    """Conversion gap between the test arm and the pooled controls at each step."""
    per_arm = _arm_step_counts(_events(spark, root))
    side = F.when(F.col("exp_id").isin(CONTROL_ARMS), "control").when(F.col("exp_id") == TEST_ARM, "test")
    pooled = (
        per_arm.withColumn("side", side)
        .where(F.col("side").isNotNull())
        .groupBy()
        .agg(
            *[F.sum(F.when(F.col("side") == sd, F.col(c))).alias(f"{sd}_{c}")
              for sd in ("control", "test") for c in ["n"] + [f"x_{i}" for i in range(len(FUNNEL_STEPS))]]
        )
    )
    rows = ", ".join(
        f"'{s}', try_divide(CAST(control_x_{i} AS DOUBLE), control_n), try_divide(CAST(test_x_{i} AS DOUBLE), test_n)"
        for i, s in enumerate(FUNNEL_STEPS)
    )
    long = pooled.selectExpr(f"stack({len(FUNNEL_STEPS)}, {rows}) AS (step, conv_control, conv_test)")
    return long.select(
        "step", "conv_control", "conv_test",
        (F.col("conv_test") - F.col("conv_control")).alias("diff"),
        F.try_divide(F.col("conv_test"), F.col("conv_control")).alias("ratio"),
    )


COMPARE_ARM_FUNNELS_SQL = f"""
WITH {_EXPERIMENT_EVENTS_SQL},
sides AS (SELECT CASE WHEN exp_id IN (301, 302) THEN 'control' WHEN exp_id = 303 THEN 'test' END AS side, device_id, event_name FROM xev),
n AS (SELECT side, count(DISTINCT device_id) AS n FROM sides WHERE side IS NOT NULL GROUP BY side),
x AS (SELECT side, event_name AS step, count(DISTINCT device_id) AS x FROM sides WHERE side IS NOT NULL GROUP BY 1, 2),
c AS (
  SELECT s.step,
    (SELECT x FROM x WHERE x.side = 'control' AND x.step = s.step) / NULLIF((SELECT n FROM n WHERE side = 'control'), 0) AS cc,
    (SELECT x FROM x WHERE x.side = 'test' AND x.step = s.step) / NULLIF((SELECT n FROM n WHERE side = 'test'), 0) AS ct
  FROM {_steps_sql()}
)
SELECT step, coalesce(cc, 0.0) AS conv_control, coalesce(ct, 0.0) AS conv_test, coalesce(ct, 0.0) - coalesce(cc, 0.0) AS diff,
       coalesce(ct, 0.0) / NULLIF(coalesce(cc, 0.0), 0) AS ratio
FROM c
"""


def _arm_devices(raw: DataFrame) -> DataFrame:
    """Distinct devices per arm after dropping devices seen in several arms."""
    per_device = (
        raw.where(F.col("exp_id").isNotNull())
        .groupBy("device_id")
        .agg(F.min("exp_id").alias("lo"), F.max("exp_id").alias("hi"))
        .where(F.col("lo") == F.col("hi"))
    )
    return per_device.groupBy(F.col("lo").alias("exp_id")).agg(F.count(F.lit(1)).alias("devices"))


def traffic_split_check(spark: SparkSession, root: str) -> DataFrame:
    """Chi-square goodness-of-fit of device counts against an equal three-way split.

    An arm that got no devices counts with 0."""
    return arm_split(_events(spark, root))


def arm_split(raw: DataFrame) -> DataFrame:
    """Devices of each planned arm against an equal split."""
    counts = for_each_name(_arm_devices(raw), "exp_id", ARMS, ["devices"])
    k = len(ARMS)
    total = counts.agg(F.sum("devices").alias("_total"))
    with_total = attach_scalars(counts, total)
    expected = F.col("_total").cast("double") / k
    dev = F.try_divide(F.pow(F.col("devices") - expected, 2), expected)
    everything = Window.partitionBy(F.lit(0))
    out = with_total.select(
        "exp_id", "devices",
        F.try_divide(F.col("devices").cast("double"), F.col("_total").cast("double")).alias("share"),
        expected.alias("expected"),
        F.sum(dev).over(everything).alias("chi2"),
    )
    return out.withColumn("p", chi2_sf(F.col("chi2"), k - 1)).withColumn("balanced", F.col("p") >= 0.05)


TRAFFIC_SPLIT_CHECK_SQL = """
WITH d AS (
  SELECT device_id, min(exp_id) AS exp_id FROM app_events WHERE exp_id IS NOT NULL
  GROUP BY device_id HAVING count(DISTINCT exp_id) = 1
),
c AS (SELECT a.exp_id, count(d.device_id) AS devices FROM (VALUES (301), (302), (303)) a(exp_id) LEFT JOIN d USING (exp_id) GROUP BY 1),
t AS (SELECT sum(devices) AS total FROM c),
x AS (SELECT sum(power(devices - total / 3.0, 2) / (total / 3.0)) AS chi2 FROM c, t)
SELECT exp_id, CAST(devices AS BIGINT) AS devices, devices / total AS share, total / 3.0 AS expected, chi2,
       exp(-chi2 / 2) AS p, exp(-chi2 / 2) >= 0.05 AS balanced
FROM c, t, x
"""


# ---------------------------------------------------------------------------
# Experiments
# ---------------------------------------------------------------------------

def aab_arm_counts(raw: DataFrame, start: _dt.datetime = PERIOD_START) -> DataFrame:
    """Devices and devices per funnel step of each arm, from ``start`` on."""
    return _arm_step_counts(raw.where(F.col("event_ts") >= wall_clock(start))).where(F.col("exp_id").isin(ARMS))


def aab_test(raw: DataFrame, start: _dt.datetime = PERIOD_START, per_arm: DataFrame | None = None) -> DataFrame:
    """A/A/B test of funnel-step shares: every pair of arms plus pooled controls
    against the test arm, Bonferroni-corrected over the whole family.

    The A1-A2 pair is the control-against-control check: the test arm is only
    worth comparing when it does not reject.
    """
    per_arm = per_arm if per_arm is not None else aab_arm_counts(raw, start)
    n_steps = len(FUNNEL_STEPS)
    aggs = []
    for arm in ARMS:
        for c in ["n"] + [f"x_{i}" for i in range(n_steps)]:
            aggs.append(F.coalesce(F.sum(F.when(F.col("exp_id") == arm, F.col(c))), F.lit(0)).cast("long").alias(f"{c}_{arm}"))
    wide = per_arm.groupBy().agg(*aggs)
    a1, a2, b = ARMS
    pairs = {
        "A1-A2": ([a1], [a2]),
        "A1-B": ([a1], [b]),
        "A2-B": ([a2], [b]),
        "A-B": ([a1, a2], [b]),
    }
    parts = []
    for i, step in enumerate(FUNNEL_STEPS):
        for pair, (left, right) in pairs.items():
            def total(arms, c):
                return " + ".join(f"{c}_{a}" for a in arms)
            parts.append(
                f"'{step}', '{pair}', {total(left, f'x_{i}')}, {total(left, 'n')}, "
                f"{total(right, f'x_{i}')}, {total(right, 'n')}"
            )
    long = wide.selectExpr(f"stack({len(parts)}, {', '.join(parts)}) AS (step, pair, x1, n1, x2, n2)")
    family = len(parts)
    z = two_proportion_z(F.col("x1"), F.col("n1"), F.col("x2"), F.col("n2"))
    return (
        long.select(*[F.col(c).cast("long").alias(c) if c[0] in "xn" else F.col(c) for c in long.columns])
        .withColumn("z", z)
        .withColumn("p", normal_two_sided_p(F.col("z")))
        .withColumn("p_adj", bonferroni(F.col("p"), family))
        .withColumn("reject", F.col("p_adj") < 0.05)
    )


def control_split(per_arm: DataFrame) -> DataFrame:
    """Devices of the two control arms against an even split (chi-square, 1 df): the
    A/A check that must pass before the test arm is compared.  ``per_arm`` holds the
    devices of each arm in ``n``."""
    row = per_arm.agg(
        *[F.coalesce(F.sum(F.when(F.col("exp_id") == a, F.col("n"))), F.lit(0)).alias(f"a{i + 1}") for i, a in enumerate(CONTROL_ARMS)]
    )
    half = (F.col("a1") + F.col("a2")) / 2.0
    chi2 = F.try_divide(F.pow(F.col("a1") - half, 2) + F.pow(F.col("a2") - half, 2), half)
    return row.withColumn("chi2", chi2).withColumn("p", chi2_sf(F.col("chi2"), 1)).withColumn(
        "balanced", F.col("p") >= 0.05
    )


def aab_font_test(spark: SparkSession, root: str) -> DataFrame:
    """A/A/B test of the app change from 1 August 2026 (earlier logging is incomplete).

    The control split is checked first and written next to the test results.
    """
    raw = _events(spark, root)
    folder = run_folder(spark, "aab_font_test")
    write_report(folder, arms=aab_arm_counts(raw))
    per_arm = spark.read.parquet(f"{folder}/arms")
    write_report(folder, control_split=control_split(per_arm), tests=aab_test(raw, per_arm=per_arm))
    return spark.read.parquet(f"{folder}/tests")


def _aab_sql() -> str:
    pair_rows = " UNION ALL ".join(
        f"SELECT '{p}' AS pair, {l1} AS l1, {l2} AS l2, {r} AS r" for p, l1, l2, r in
        [("A1-A2", 301, 301, 302), ("A1-B", 301, 301, 303), ("A2-B", 302, 302, 303), ("A-B", 301, 302, 303)]
    )
    z = "((x1 / n1 - x2 / n2) / sqrt(((x1 + x2) / (n1 + n2)) * (1 - (x1 + x2) / (n1 + n2)) * (1.0 / n1 + 1.0 / n2)))"
    p = normal_two_sided_p_sql("z")
    return f"""
WITH ev0 AS (SELECT * FROM app_events WHERE event_ts >= TIMESTAMP '2026-08-01 00:00:00'),
ev AS (SELECT DISTINCT device_id, {_CLEAN_NAME_SQL} AS event_name, event_ts, exp_id, app_version, upload_ts FROM ev0),
multi AS (SELECT device_id FROM ev WHERE exp_id IS NOT NULL GROUP BY device_id HAVING count(DISTINCT exp_id) > 1),
xev AS (SELECT * FROM ev WHERE exp_id IS NOT NULL AND device_id NOT IN (SELECT device_id FROM multi)),
n AS (SELECT exp_id, count(DISTINCT device_id) AS n FROM xev GROUP BY exp_id),
x AS (SELECT exp_id, event_name AS step, count(DISTINCT device_id) AS x FROM xev GROUP BY 1, 2),
pairs AS ({pair_rows}),
g AS (
  SELECT s.step, s.step_no, pr.pair,
    CAST(coalesce((SELECT sum(x) FROM x WHERE x.step = s.step AND x.exp_id IN (pr.l1, pr.l2)), 0) AS BIGINT) AS x1,
    CAST(coalesce((SELECT sum(n) FROM n WHERE n.exp_id IN (pr.l1, pr.l2)), 0) AS BIGINT) AS n1,
    CAST(coalesce((SELECT sum(x) FROM x WHERE x.step = s.step AND x.exp_id = pr.r), 0) AS BIGINT) AS x2,
    CAST(coalesce((SELECT sum(n) FROM n WHERE n.exp_id = pr.r), 0) AS BIGINT) AS n2
  FROM {_steps_sql()}, pairs pr
),
zz AS (
  SELECT *, CASE WHEN n1 > 0 AND n2 > 0 AND (x1 + x2) > 0 AND (x1 + x2) < (n1 + n2) THEN {z} END AS z FROM g
),
pp AS (SELECT *, {p} AS p FROM zz)
SELECT step, pair, x1, n1, x2, n2, z, p, CASE WHEN p IS NOT NULL THEN least(1.0, 16 * p) END AS p_adj,
       CASE WHEN p IS NOT NULL THEN least(1.0, 16 * p) END < 0.05 AS reject FROM pp
"""


AAB_FONT_TEST_SQL = _aab_sql()


def recommender_evaluation(
    raw: DataFrame, horizon_days: int = 14, expected_lift: float = 0.10, alpha: float = 0.05
) -> DataFrame:
    """A/B evaluation: conversion to each step within ``horizon_days`` of a device's
    first event, lift of B over pooled A, z-test and verdict against ``expected_lift``."""
    steps = FUNNEL_STEPS[1:]
    horizon = F.make_dt_interval(F.lit(horizon_days))
    per_device = single_arm_devices(
        raw,
        F.min("event_ts").alias("start"),
        *[F.min(F.when(F.col("event_name") == s, F.col("event_ts"))).alias(f"t_{i}") for i, s in enumerate(steps)],
    ).where(F.col("exp_id").isin(ARMS))
    grp = F.when(F.col("exp_id") == TEST_ARM, "b").otherwise("a")
    reached = [(F.col(f"t_{i}") <= F.col("start") + horizon) for i in range(len(steps))]
    counts = per_device.groupBy().agg(
        *[F.count_if(grp == g).alias(f"n_{g}") for g in ("a", "b")],
        *[F.count_if((grp == g) & reached[i]).alias(f"x{i}_{g}") for i in range(len(steps)) for g in ("a", "b")],
    )
    rows = ", ".join(f"'{s}', x{i}_a, x{i}_b" for i, s in enumerate(steps))
    long = counts.selectExpr("n_a", "n_b", f"stack({len(steps)}, {rows}) AS (step, x_a, x_b)")
    conv_a = F.try_divide(F.col("x_a").cast("double"), F.col("n_a").cast("double"))
    conv_b = F.try_divide(F.col("x_b").cast("double"), F.col("n_b").cast("double"))
    out = long.select(
        "step",
        F.col("n_a").cast("long").alias("devices_a"),
        F.col("n_b").cast("long").alias("devices_b"),
        conv_a.alias("conv_a"),
        conv_b.alias("conv_b"),
        F.when(conv_a != 0, conv_b / conv_a - 1).alias("lift"),
        two_proportion_z(F.col("x_b"), F.col("n_b"), F.col("x_a"), F.col("n_a")).alias("z"),
    ).withColumn("p", normal_two_sided_p(F.col("z")))
    significant = F.coalesce(F.col("p") < alpha, F.lit(False))
    return out.withColumn(
        "verdict",
        F.when(significant & (F.col("lift") > 0), "better")
        .when(significant & (F.col("lift") < 0), "worse")
        .otherwise("no difference"),
    ).withColumn("expected_met", significant & F.coalesce(F.col("lift") >= expected_lift, F.lit(False)))


def recommender_test_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """Evaluate the app's recommender A/B test at a 14-day horizon and a 10% expected
    lift; the log is audited against the specification first and the audit is
    written next to the results."""
    raw = _events(spark, root)
    folder = run_folder(spark, "recommender_test_evaluation")
    write_report(folder, audit=audit(raw))
    write_report(folder, results=recommender_evaluation(raw))
    return spark.read.parquet(f"{folder}/results")


def _recommender_sql() -> str:
    z = "((xb / nb - xa / na) / sqrt(((xa + xb) / (na + nb)) * (1 - (xa + xb) / (na + nb)) * (1.0 / na + 1.0 / nb)))"
    p = normal_two_sided_p_sql("z")
    return f"""
WITH {_EXPERIMENT_EVENTS_SQL},
d AS (
  SELECT exp_id, device_id, min(event_ts) AS start,
         min(event_ts) FILTER (WHERE event_name = 'catalog_screen') AS t1,
         min(event_ts) FILTER (WHERE event_name = 'cart_screen') AS t2,
         min(event_ts) FILTER (WHERE event_name = 'payment_success') AS t3
  FROM xev WHERE exp_id IN (301, 302, 303) GROUP BY 1, 2
),
c AS (
  SELECT s.step, s.k,
    CAST(count(*) FILTER (WHERE exp_id <> 303) AS DOUBLE) AS na,
    CAST(count(*) FILTER (WHERE exp_id = 303) AS DOUBLE) AS nb,
    CAST(count(*) FILTER (WHERE exp_id <> 303 AND (CASE s.k WHEN 1 THEN t1 WHEN 2 THEN t2 ELSE t3 END) <= start + INTERVAL 14 DAY) AS DOUBLE) AS xa,
    CAST(count(*) FILTER (WHERE exp_id = 303 AND (CASE s.k WHEN 1 THEN t1 WHEN 2 THEN t2 ELSE t3 END) <= start + INTERVAL 14 DAY) AS DOUBLE) AS xb
  FROM d, (VALUES ('catalog_screen', 1), ('cart_screen', 2), ('payment_success', 3)) AS s(step, k)
  GROUP BY 1, 2
),
zz AS (SELECT *, CASE WHEN na > 0 AND nb > 0 AND xa + xb > 0 AND xa + xb < na + nb THEN {z} END AS z FROM c),
pp AS (SELECT *, {p} AS p, xa / NULLIF(na, 0) AS conv_a, xb / NULLIF(nb, 0) AS conv_b FROM zz),
ll AS (SELECT *, CASE WHEN conv_a <> 0 THEN conv_b / conv_a - 1 END AS lift FROM pp)
SELECT step, CAST(na AS BIGINT) AS devices_a, CAST(nb AS BIGINT) AS devices_b, conv_a, conv_b, lift, z, p,
  CASE WHEN p < 0.05 AND lift > 0 THEN 'better' WHEN p < 0.05 AND lift < 0 THEN 'worse' ELSE 'no difference' END AS verdict,
  coalesce(p < 0.05 AND lift >= 0.10, false) AS expected_met
FROM ll
"""


RECOMMENDER_TEST_EVALUATION_SQL = _recommender_sql()


def screen_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Where devices go after each screen, and where they leave, per experiment arm.

    Events are put in order within each device's hour only; the last event of an hour leads
    to the first of the device's next active hour.  So the device that writes a tenth of the
    log never has all of its events in one task."""
    ev = clean_events(_events(spark, root)).where(F.col("exp_id").isNotNull())
    ev = ev.select("device_id", "exp_id", "event_name", "event_ts", F.date_trunc("hour", "event_ts").alias("hour"))
    hours = checkpointed(ev.groupBy("device_id", "hour").agg(
        F.min(F.struct("event_ts", "event_name"))["event_name"].alias("opening"),
        F.min("exp_id").alias("lo"), F.max("exp_id").alias("hi"),
    ))
    of_device = Window.partitionBy("device_id")
    following = hours.select(
        "device_id", "hour", F.lead("opening").over(of_device.orderBy("hour")).alias("later"),
        (F.min("lo").over(of_device) == F.max("hi").over(of_device)).alias("one_arm"),
    ).where("one_arm")
    in_hour = Window.partitionBy("device_id", "hour").orderBy("event_ts", "event_name")
    moves = ev.withColumn("next", F.lead("event_name").over(in_hour)).join(following, ["device_id", "hour"])
    counted = (
        moves.groupBy("exp_id", F.col("event_name").alias("from_event"), F.coalesce("next", "later", F.lit("(exit)")).alias("to_event"), "device_id")
        .agg(F.count("*").alias("n"))
        .groupBy("exp_id", "from_event", "to_event").agg(F.sum("n").alias("transitions"), F.count("*").alias("devices"))
    )
    return counted.withColumn("share", share_of_total("transitions", ["exp_id", "from_event"]))


SCREEN_TRANSITIONS_SQL = f"""
WITH {_EXPERIMENT_EVENTS_SQL},
n AS (SELECT exp_id, device_id, event_name AS from_event,
             coalesce(lead(event_name) OVER (PARTITION BY device_id ORDER BY event_ts, event_name), '(exit)') AS to_event FROM xev)
SELECT exp_id, from_event, to_event, count(*) AS transitions, count(DISTINCT device_id) AS devices,
       count(*) / sum(count(*)) OVER (PARTITION BY exp_id, from_event) AS share
FROM n GROUP BY 1, 2, 3
"""


def funnel_by_app_version(spark: SparkSession, root: str) -> DataFrame:
    """Unordered funnel per app version and arm: a device counts in every version it
    used, and reaches a step in a version when it has that step's event there.  A
    version whose step conversion falls behind the others points at a broken release."""
    ev = named_events(_events(spark, root)).where(F.col("exp_id").isNotNull())
    flags = step_flags(ev, ["app_version", "exp_id", "device_id"], "event_name", FUNNEL_STEPS)
    # devices in two arms are found and removed among these rows, not among the log's
    two_arms = flags.groupBy("device_id").agg(F.min("exp_id").alias("lo"), F.max("exp_id").alias("hi")).where("lo <> hi")
    per = flags.join(two_arms.select("device_id"), "device_id", "left_anti").groupBy("app_version", "exp_id").agg(
        *[F.count_if(F.col(f"has_{i}")).alias(f"x_{i}") for i in range(len(FUNNEL_STEPS))]
    )
    stack = ", ".join(f"'{s}', {i + 1}, x_{i}" for i, s in enumerate(FUNNEL_STEPS))
    long = per.selectExpr("app_version", "exp_id", f"stack({len(FUNNEL_STEPS)}, {stack}) AS (step, step_no, devices)")
    w = Window.partitionBy("app_version", "exp_id").orderBy("step_no")
    first = F.first("devices").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return long.select(
        "app_version", "exp_id", "step", F.col("step_no").cast("int").alias("step_no"),
        F.col("devices").cast("long").alias("devices"),
        F.try_divide(F.col("devices").cast("double"), F.lag("devices").over(w).cast("double")).alias("step_conv"),
        F.try_divide(F.col("devices").cast("double"), first.cast("double")).alias("overall_conv"),
    )


FUNNEL_BY_APP_VERSION_SQL = f"""
WITH {_EXPERIMENT_EVENTS_SQL},
g AS (SELECT DISTINCT app_version, exp_id FROM xev),
c AS (
  SELECT g.app_version, g.exp_id, s.step, s.step_no,
         (SELECT count(DISTINCT device_id) FROM xev WHERE xev.app_version IS NOT DISTINCT FROM g.app_version
            AND xev.exp_id = g.exp_id AND xev.event_name = s.step) AS devices
  FROM g, {_steps_sql()}
)
SELECT app_version, exp_id, step, CAST(step_no AS INTEGER) AS step_no, CAST(devices AS BIGINT) AS devices,
       CAST(devices AS DOUBLE) / NULLIF(lag(devices) OVER (PARTITION BY app_version, exp_id ORDER BY step_no), 0) AS step_conv,
       CAST(devices AS DOUBLE) / NULLIF(first_value(devices) OVER (PARTITION BY app_version, exp_id ORDER BY step_no), 0) AS overall_conv
FROM c
"""


def funnel_step_durations(spark: SparkSession, root: str, horizon_hours: int = 24) -> DataFrame:
    """Time between consecutive funnel steps, per arm, for devices completing the steps
    in order within ``horizon_hours`` of their first home screen (the ordered funnel):
    devices making each transition, mean and quartiles of the seconds it took."""
    raw = _events(spark, root)
    starts = single_arm_devices(
        raw, F.min(F.when(F.col("event_name") == FUNNEL_STEPS[0], F.col("event_ts"))).alias("start")
    ).where(F.col("start").isNotNull())
    key = ["exp_id", "device_id"]
    stages = ordered_step_times(
        starts, named_events(raw), key, "event_name", "event_ts", FUNNEL_STEPS, horizon_hours * 3600
    )
    parts = None
    for i in range(1, len(FUNNEL_STEPS)):
        prev = stages[i - 1].select(*key, F.col("reached").alias("_from"))
        step = stages[i].join(prev, key).select(
            "exp_id", F.lit(f"{FUNNEL_STEPS[i - 1]}>{FUNNEL_STEPS[i]}").alias("transition"),
            (F.expr("timestampdiff(MICROSECOND, _from, reached)") / 1_000_000).alias("seconds"),
        )
        parts = step if parts is None else parts.unionByName(step)
    base = parts.groupBy("exp_id", "transition").agg(F.count(F.lit(1)).alias("devices"), F.avg("seconds").alias("mean_s"))
    q = exact_quantiles(parts, "seconds", {"q1_s": 0.25, "median_s": 0.5, "q3_s": 0.75}, by=["exp_id", "transition"]).drop("n")
    return base.join(q, ["exp_id", "transition"]).select("exp_id", "transition", "devices", "mean_s", "q1_s", "median_s", "q3_s")


FUNNEL_STEP_DURATIONS_SQL = ORDERED_FUNNEL_SQL.split("c AS (")[0].rstrip().rstrip(",") + """,
d AS (
  SELECT s1.exp_id, 'home_screen>catalog_screen' AS transition, epoch_us(s2.t - s1.t) / 1000000.0 AS seconds FROM s1 JOIN s2 USING (exp_id, device_id)
  UNION ALL SELECT s2.exp_id, 'catalog_screen>cart_screen', epoch_us(s3.t - s2.t) / 1000000.0 FROM s2 JOIN s3 USING (exp_id, device_id)
  UNION ALL SELECT s3.exp_id, 'cart_screen>payment_success', epoch_us(s4.t - s3.t) / 1000000.0 FROM s3 JOIN s4 USING (exp_id, device_id)
)
SELECT exp_id, transition, count(*) AS devices, avg(seconds) AS mean_s, quantile_cont(seconds, 0.25) AS q1_s,
       quantile_cont(seconds, 0.5) AS median_s, quantile_cont(seconds, 0.75) AS q3_s
FROM d GROUP BY 1, 2
"""
