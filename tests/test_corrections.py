"""Small cases, worked out by hand, where a plausible shortcut gives another answer."""

import datetime as dt

import pytest

from prodlens.operators.association import phik_matrix
from prodlens.operators.components import connected_components
from prodlens.operators.funnels import ordered_step_times
from prodlens.plans.sql_reports import fund_activity, post_activity_report
from prodlens.plans.webshop_test import stop_rule
from prodlens.sources import read_mart
from prodlens.streaming.upsert import upsert_partitions

DAY = dt.date(2026, 8, 1)


def test_more_than_ten_bins_keep_their_order(spark):
    """Value v always meets v + 1, so both columns fall into like bins however they are cut."""
    df = spark.range(400).selectExpr("id % 20 AS x", "id % 20 + 1 AS y", "CASE id % 20 WHEN 19 THEN 0 ELSE id % 20 + 1 END AS shifted")
    fine = {(r.feature_a, r.feature_b): r.phik for r in phik_matrix(df, [], ["x", "y", "shifted"], bins=20).collect()}
    assert fine["x", "y"] > 0.99
    assert fine["x", "shifted"] == fine["y", "shifted"]


def test_growth_needs_the_period_just_before(spark):
    posts = spark.createDataFrame(
        [(1, 1, dt.datetime(2026, 1, 1)), (2, 1, dt.datetime(2026, 1, 2)), (3, None, dt.datetime(2026, 1, 2)), (4, 1, dt.datetime(2026, 1, 4))],
        "post_id long, user_id long, ts timestamp",
    ).selectExpr("*", "1 AS score")
    growth = {r.period.day: (r.posts, r.posts_growth) for r in post_activity_report(spark, posts).collect()}
    assert growth == {1: (1, None), 2: (2, 1.0), 4: (1, None)}
    deals = spark.createDataFrame(
        [(7, y, 1, dt.date(y, 5, 1), a, "ipo") for y, a in ((2020, 10.0), (2021, 15.0), (2023, 30.0))],
        "fund long, round_id long, startup_id long, ts date, amount double, status string",
    )
    assert {r.year: r.amount_growth for r in fund_activity(spark, deals).collect()} == {2020: None, 2021: 0.5, 2023: None}


@pytest.mark.parametrize(
    "uplift,p,decision",
    [
        ([0.10] * 7, 0.01, "stop: B better"),
        ([-0.10] * 7, 0.01, "stop: A better"),
        ([0.10] * 7, 0.20, "stop: no difference"),
        ([0.10] * 6 + [0.16], 0.01, "continue"),
        ([0.10] * 6, 0.01, "continue"),
        ([0.10] * 7, None, "continue"),
    ],
)
def test_when_a_test_may_stop(spark, uplift, p, decision):
    days = [(DAY + dt.timedelta(i), u, u) for i, u in enumerate([9.0, *uplift] if len(uplift) == 7 else uplift)]
    series = spark.createDataFrame(days, "date date, check_uplift double, conversion_uplift double")
    tests = [(m, d, p) for m in ("orders_per_visitor", "average_check") for d in ("raw", "cleaned")]
    rows = stop_rule(series, spark.createDataFrame(tests, "metric string, data string, p double")).collect()
    assert [(r.decision, r.can_stop) for r in rows] == [(decision, decision != "continue")] * 2


def test_funnel_steps_of_a_key_with_many_events(spark):
    """The earliest later event counts, whichever part of the key's events it is in."""
    start = dt.datetime(2026, 8, 1)
    events = spark.createDataFrame(
        [(1, "b", start + dt.timedelta(seconds=s)) for s in range(5, 200)] + [(1, "c", start + dt.timedelta(seconds=s)) for s in (3, 5, 6, 90)],
        "device long, name string, ts timestamp",
    )
    starts = spark.createDataFrame([(1, start)], "device long, start timestamp")
    times = ordered_step_times(starts, events, ["device"], "name", "ts", ["a", "b", "c"], 3600)
    assert [(t.first().reached - start).seconds for t in times] == [0, 5, 6]


def test_unreadable_store_stops_the_merge(spark, scratch):
    """Rows already stored must not be replaced by the batch alone."""
    batch = spark.createDataFrame([(1, 5, 20260801)], "key long, n long, day long")
    with open(f"{scratch}/part-0.parquet", "w") as file:
        file.write("made up for the test: not a Parquet file")
    with pytest.raises(Exception):
        upsert_partitions(batch, f"{scratch}/part-0.parquet/table", ["key"], "day")


def test_merge_leaves_cached_tables_alone(spark, scratch):
    cached = spark.range(3).cache()
    cached.count()
    batch = spark.createDataFrame([(1, 5, 20260801)], "key long, n long, day long")
    for _ in range(2):
        upsert_partitions(batch, f"{scratch}/table", ["key"], "day")
    assert cached.storageLevel.useMemory and spark._jsparkSession.sharedState().cacheManager().lookupCachedData(cached._jdf).isDefined()
    assert [tuple(r) for r in read_mart(spark, f"{scratch}/table", batch.schema, "day").collect()] == [(1, 5, 20260801)]
    cached.unpersist()


def test_components(spark):
    links = spark.createDataFrame([(9, 8), (8, 7), (7, 6), (6, 5), (2, 1), (3, 3), (None, 4), (20, 1), (21, 1)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links, "a", "b").collect()}
    assert found == {5: 5, 6: 5, 7: 5, 8: 5, 9: 5, 1: 1, 2: 1, 20: 1, 21: 1}
    assert connected_components(links.where("false"), "a", "b").count() == 0
