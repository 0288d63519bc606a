"""Incremental jobs: resume after a stop, rerun without input, equal to batch."""

import os
import shutil

import pyarrow.parquet as pq
import pytest

from prodlens.sources import SCHEMAS, marts, read_mart
from prodlens.streaming import app_log_streams, card_mart
from prodlens.streaming.upsert import upsert_partitions
from tests.oracle import assert_same, duck_for
from tests.tables import ts


def _split(data_dir: str, table: str, out_dir: str, parts: int) -> list[str]:
    """Write the table's rows, in file order, as ``parts`` separate feed files."""
    t = pq.read_table(os.path.join(data_dir, f"{table}.parquet"))
    step = -(-t.num_rows // parts)
    paths = []
    for i in range(parts):
        p = os.path.join(out_dir, f"feed-{i:03d}.parquet")
        pq.write_table(t.slice(i * step, step), p)
        paths.append(p)
    return paths


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request, data_root):
    return os.path.join(data_root, request.param)


def _feed(files, source):
    os.makedirs(source, exist_ok=True)
    for f in files:
        shutil.copy(f, source)


def test_hourly_counts_resume_equals_batch(spark, dataset, scratch):
    os.makedirs(os.path.join(scratch, "all"))
    files = _split(dataset, "app_events", os.path.join(scratch, "all"), 4)
    source, store, ckpt = (os.path.join(scratch, d) for d in ("source", "store", "ckpt"))
    _feed(files[:2], source)
    first = app_log_streams.run_hourly_event_counts(spark, source, store, ckpt, max_files=1).count()
    assert first > 0
    _feed(files[2:], source)
    app_log_streams.run_hourly_event_counts(spark, source, store, ckpt, max_files=1)
    again = app_log_streams.run_hourly_event_counts(spark, source, store, ckpt, max_files=1)
    assert_same(again, app_log_streams.HOURLY_EVENT_COUNTS_STREAM_SQL, duck_for(dataset))


def test_delivery_monitor_resume_equals_batch(spark, dataset, scratch):
    os.makedirs(os.path.join(scratch, "all"))
    files = _split(dataset, "app_events", os.path.join(scratch, "all"), 3)
    source, mart, ckpt = (os.path.join(scratch, d) for d in ("source", "mart", "ckpt"))
    # upload times span 16.7 days, more than the default 15-day bound; the law
    # "equals the whole-table aggregate" holds when the bound covers the span
    lateness = "17 days"
    _feed(files[:1], source)
    app_log_streams.run_late_upload_monitor(spark, source, mart, ckpt, lateness=lateness, max_files=1)
    _feed(files[1:], source)
    out = app_log_streams.run_late_upload_monitor(spark, source, mart, ckpt, lateness=lateness, max_files=1)
    assert_same(out, app_log_streams.LATE_UPLOAD_MONITOR_SQL, duck_for(dataset))


def test_card_mart_stream_equals_backfill(spark, dataset, scratch):
    os.makedirs(os.path.join(scratch, "all"))
    files = _split(dataset, "card_visits", os.path.join(scratch, "all"), 5)
    source, mart, ckpt, back = (os.path.join(scratch, d) for d in ("source", "mart", "ckpt", "backfill"))
    _feed(files[:3], source)
    card_mart.run_card_mart(spark, source, mart, ckpt, max_files=2)
    _feed(files[3:], source)
    card_mart.run_card_mart(spark, source, mart, ckpt, max_files=2)
    streamed = card_mart.run_card_mart(spark, source, mart, ckpt, max_files=2)
    assert_same(streamed, card_mart.CARD_DASHBOARD_REFRESH_SQL, duck_for(dataset))
    card_mart.backfill_card_mart(spark.read.parquet(os.path.join(dataset, "card_visits.parquet")), back)
    batch = read_mart(spark, back, card_mart.MART_SCHEMA, "day").select(*card_mart.OUTPUT)
    assert sorted(map(tuple, batch.collect()), key=str) == sorted(map(tuple, streamed.collect()), key=str)


@pytest.mark.parametrize("job", [card_mart.card_dashboard_refresh, app_log_streams.late_upload_monitor])
def test_jobs_go_on_in_a_given_folder(spark, dataset, scratch, job):
    """A second run finds no new files, so nothing is counted twice."""
    first = sorted(map(str, job(spark, dataset, scratch).collect()))
    assert first and sorted(map(str, job(spark, dataset, scratch).collect())) == first


@pytest.mark.parametrize("cut_at", ["data", "commits"])
def test_a_cut_off_merge_loses_nothing(spark, scratch, monkeypatch, cut_at):
    """The job dies after writing the new rows or while committing them; then it runs again."""
    schema = "key long, n long, day long"
    upsert_partitions(spark.createDataFrame([(1, 10, 1), (2, 20, 1), (3, 30, 2)], schema), scratch, ["key"], "day")
    change = spark.createDataFrame([(1, 11, 1)], schema)

    def rows():
        return sorted(tuple(r) for r in read_mart(spark, scratch, change.schema, "day").collect())

    def die(*args):
        raise KeyboardInterrupt(cut_at)

    with monkeypatch.context() as patched:
        if cut_at == "data":
            calls, real = [], marts._commits
            patched.setattr(marts, "_commits", lambda *a: die() if len(calls) else (calls.append(1), real(*a))[1])
        else:
            patched.setattr(type(change), "coalesce", die)
        with pytest.raises(KeyboardInterrupt):
            upsert_partitions(change, scratch, ["key"], "day")
    assert rows() == [(1, 10, 1), (2, 20, 1), (3, 30, 2)]
    for _ in range(2):
        upsert_partitions(change, scratch, ["key"], "day")
        assert rows() == [(1, 11, 1), (2, 20, 1), (3, 30, 2)]


def test_an_unwritten_mart_is_empty(spark, scratch):
    assert read_mart(spark, f"{scratch}/none", card_mart.MART_SCHEMA, "day").count() == 0


def test_late_and_repeated_events_change_only_their_hours(spark, scratch):
    """Made-up events: the second file repeats one row and brings another that is 40 days late."""
    def event(device, day, hour, name="home_screen", month=8):
        return (device, name, ts(day, hour, month, 2026), 301, "1.0", ts(day, hour, month, 2026))

    source, store, checkpoint = (os.path.join(scratch, d) for d in ("source", "store", "checkpoint"))

    def counted(*rows):
        spark.createDataFrame(rows, SCHEMAS["app_events"]).coalesce(1).write.mode("append").parquet(source)
        found = app_log_streams.run_hourly_event_counts(spark, source, store, checkpoint).collect()
        return {(r.window_start, r.event_name): (r.events, r.devices) for r in found}

    def versions():
        return {r.hour: r._metadata.file_path for r in spark.read.parquet(f"{store}/events/data").select("hour", "_metadata").collect()}

    late, first, second = ts(20, 5, 7, 2026), ts(29, 5, 8, 2026), ts(29, 6, 8, 2026)
    assert counted(event(1, 29, 5.25), event(1, 29, 5.5), event(2, 29, 6)) == {
        (first, "home_screen"): (2, 1), (second, "home_screen"): (1, 1)
    }
    before = versions()
    assert counted(event(1, 29, 5.25, " Home_screen"), event(3, 29, 5.75), event(4, 20, 5, month=7)) == {
        (late, "home_screen"): (1, 1), (first, "home_screen"): (3, 2), (second, "home_screen"): (1, 1)
    }
    assert versions()[2026082906] == before[2026082906]
