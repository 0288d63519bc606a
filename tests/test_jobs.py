"""Jobs that write: re-runs replace output, quarantines explain themselves, CSV
extracts read back exactly, and the churn model meets its held-out quality."""

import os

import pytest
from pyspark.sql import functions as F

from prodlens.plans import app_log, bank, cards, marketing
from prodlens.sources import SCHEMAS, table_path


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_root):
    return os.path.join(data_root, request.param)


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_ingest_events_rerun_replaces_output(spark, root, scratch):
    raw = spark.read.schema(SCHEMAS["app_events"]).parquet(table_path(root, "app_events"))
    out, quarantine = os.path.join(scratch, "events"), os.path.join(scratch, "quarantine")
    first = _sorted(app_log.ingest_events(raw, out, quarantine))
    second = app_log.ingest_events(raw, out, quarantine)
    assert _sorted(second) == first
    assert second.count() == second.distinct().count()
    assert second.select("device_id").distinct().count() <= raw.select("device_id").distinct().count()
    q = spark.read.parquet(quarantine)
    assert q.where(F.col("reason").isNull()).count() == 0
    assert q.where(F.col("event_name").isin(app_log.KNOWN_EVENTS)).count() == 0


def test_ingest_sessions_quarantine_and_law(spark, root, scratch):
    raw = spark.read.schema(SCHEMAS["user_sessions"]).parquet(table_path(root, "user_sessions"))
    out = marketing.ingest_sessions(raw, os.path.join(scratch, "s"), os.path.join(scratch, "q"))
    assert out.where(F.col("duration_s") < 0).count() == 0
    assert out.count() == out.distinct().count()
    bad = raw.where(F.col("session_end") < F.col("session_start")).count()
    assert spark.read.parquet(os.path.join(scratch, "q")).count() == bad


def test_card_extract_round_trip(spark, root, scratch):
    src = spark.read.schema(SCHEMAS["card_visits"]).parquet(table_path(root, "card_visits"))
    back = cards.export_card_extract(src, os.path.join(scratch, "extract"))
    want = src.groupBy("item_topic", "source_topic", "age_segment", "dt").agg(F.sum("visits").alias("visits"))
    assert _sorted(back) == _sorted(want.select(*back.columns))
    assert back.agg(F.sum("visits")).first()[0] == src.agg(F.sum("visits")).first()[0]


def test_card_extract_keeps_spaces_and_nulls(spark, scratch):
    import datetime as dt

    rows = [(1, " Спорт ", "news", None, dt.datetime(2026, 9, 20, 10, 1), 3),
            (2, "спорт", "", "18-25", dt.datetime(2026, 9, 20, 10, 1), 4)]
    src = spark.createDataFrame(rows, SCHEMAS["card_visits"])
    back = cards.export_card_extract(src, os.path.join(scratch, "x"))
    assert _sorted(back) == sorted([(" Спорт ", "news", None, dt.datetime(2026, 9, 20, 10, 1), 3),
                                    ("спорт", "", "18-25", dt.datetime(2026, 9, 20, 10, 1), 4)], key=str)


def test_churn_model_quality(spark, data_root, scratch):
    customers = spark.read.parquet(table_path(os.path.join(data_root, "sf0.1"), "bank_customers"))
    scores, auc = bank.train_churn_model(customers, os.path.join(scratch, "model"))
    assert scores.count() == customers.count()
    assert scores.where((F.col("churn_prob") < 0) | (F.col("churn_prob") > 1)).count() == 0
    held = customers.where(F.pmod("user_id", F.lit(5)) == 0).where(F.col("churn") == 1).count()
    if held >= 100:
        assert auc >= 0.68
    from pyspark.ml import PipelineModel

    assert PipelineModel.load(os.path.join(scratch, "model")) is not None
