"""Hand-worked cases for advertising losses, the flat market, segments and app activity.

All figures are made up for the tests."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from prodlens.operators.effects import period_effects
from prodlens.operators.segments import telling_segments
from prodlens.operators.survival import survival_curve, survival_quantile
from prodlens.plans.activity import active_users_by_period, unusual_hours
from prodlens.plans.ad_losses import roi_effects
from tests.tables import write_tables

SESSIONS = "user_id long, region string, device string, channel string, session_start timestamp_ntz, session_end timestamp_ntz"


def test_roi_change_by_cause(spark):
    jan, feb, mar, may = (dt.date(2026, m, 1) for m in (1, 2, 3, 5))
    rows = [
        (jan, "ads", "X", 10, 100.0, 50.0),
        (feb, "ads", "X", 10, 200.0, 50.0),  # twice the cost per user
        (mar, "ads", "X", 5, 100.0, 25.0), (mar, "ads", "Y", 5, 100.0, 0.0),  # half of the money goes where nothing comes back
        (may, "ads", "X", 1, 1.0, 1.0),  # no month before it
    ]
    segments = spark.createDataFrame(rows, "month date, channel string, region string, users long, cost double, revenue double")
    found = {(r.month, r.region): tuple(r)[3:] for r in roi_effects(segments).collect()}
    assert set(found) == {(feb, "X"), (mar, "X"), (mar, "Y")}
    assert found[feb, "X"] == pytest.approx((0, -0.25, 0, -0.25))
    # shares 1 and 1/2 of X at ROI 1/4, mean ROI of both months 3/16
    assert found[mar, "X"] == pytest.approx((-0.5 * (1 / 4 - 3 / 16), 0, 0, -0.125))
    assert found[mar, "Y"] == pytest.approx((0.5 * (0 - 3 / 16), 0, 0, -0.125))
    for month, change in ((feb, -0.25), (mar, -0.125)):
        assert sum(sum(v[:3]) for (m, _), v in found.items() if m == month) == pytest.approx(change)


def test_survival_by_hand(spark):
    rows = [("a", 1, True), ("a", 2, True), ("a", 2, False), ("a", 3, True), ("b", 5, False), (None, 4, True)]
    times = spark.createDataFrame(rows, "g string, t int, sold boolean")
    curve = survival_curve(times, ["g"], "t", "sold")
    assert [(r.t, round(r.share, 9)) for r in curve.where("g = 'a'").orderBy("t").collect()] == [(1, 0.75), (2, 0.5), (3, 0)]
    first = curve.where("g = 'a' and t = 1").first()
    spread = math.exp(1.959964 * math.sqrt(1 / 12) / -math.log(0.75))  # Greenwood: 1 / (4 * 3)
    assert (first.lower, first.upper) == pytest.approx((0.75**spread, 0.75 ** (1 / spread)))
    medians = {r.g: (r.at, r.at_least, r.at_most) for r in survival_quantile(curve, ["g"], "t").collect()}
    assert medians == {"a": (2, 1, 3), None: (4, 4, 4)}


def test_period_effects_recover_a_season(spark):
    season, level = [0.0, 0.2, -0.1, 0.4], {"a": 5.0, "b": 1.0, None: 3.0}
    on_offer = {"a": [3, 1, 0, 2], "b": [0, 5, 2, 0], None: [1, 0, 1, 1]}
    rows = [(m, g, level[g] + season[m]) for g, counts in on_offer.items() for m, n in enumerate(counts) for _ in range(n)]
    rows += [(9, "z", 1.0)]  # shares no group with the others
    found = period_effects(spark.createDataFrame(rows, "m int, g string, y double"), "m", ["g"], "y")
    effects = {r.m: (r.n, r.effect) for r in found.collect()}
    assert effects.pop(9) == (1, None)
    assert {m: n for m, (n, _) in effects.items()} == {0: 4, 1: 6, 2: 3, 3: 3}
    assert [effects[m][1] for m in range(4)] == pytest.approx([s - season[1] for s in season])
    assert period_effects(spark.createDataFrame([], "m int, g string, y double"), "m", ["g"], "y").count() == 0


def test_segments_drop_conditions_that_add_nothing(spark):
    """Leaving depends on x alone, except that z matters where x holds."""
    rows = [(x, y, z, int(x and (z or i < 2))) for x in (0, 1) for y in (0, 1) for z in (0, 1) for i in range(5)]
    table = spark.createDataFrame(rows, "x int, y int, z int, left int")
    found = telling_segments(table, ["x", "y", "z"], F.col("left") == 1, 0.1).collect()
    got = {(r.x, r.y, r.z): (r["rows"], r.events) for r in found}
    assert got == {("1", None, None): (20, 14), (None, None, "1"): (20, 10), ("1", None, "1"): (10, 10)}
    assert all(r.overall == pytest.approx(14 / 40) for r in found)
    assert telling_segments(table, ["x", "y", "z"], F.col("left") == 1, 0.3).count() == 2
    assert telling_segments(table.where("false"), ["x", "y", "z"], F.col("left") == 1, 0.1).count() == 0


def session(user, start):
    return user, "r", None, "organic", start, start


def test_active_users_read_new_days_only(spark, scratch):
    day = dt.datetime(2026, 5, 30, 12)  # a Saturday
    old = [session(u, day) for u in range(40)]
    root = write_tables(spark, f"{scratch}/one", user_sessions=old * 2)
    store = f"{scratch}/store"
    assert {tuple(r) for r in active_users_by_period(spark, root, store).collect()} == {
        ("day", day.date(), 40), ("week", dt.date(2026, 5, 25), 40), ("month", dt.date(2026, 5, 1), 40),
    }
    # the stored day is gone from the log; a later one and an earlier one are new
    new = [session(u, day + dt.timedelta(days=2)) for u in range(30, 50)] + [session(7, day - dt.timedelta(days=1))]
    root = write_tables(spark, f"{scratch}/two", user_sessions=new)
    for _ in range(2):  # the second time there is nothing new
        found = {(r.period, r.start): r.users_est for r in active_users_by_period(spark, root, store).collect()}
        assert found == {
            ("day", dt.date(2026, 5, 29)): 1, ("day", dt.date(2026, 5, 30)): 40, ("day", dt.date(2026, 5, 31)): 0, ("day", dt.date(2026, 6, 1)): 20,
            ("week", dt.date(2026, 5, 25)): 40, ("week", dt.date(2026, 6, 1)): 20,
            ("month", dt.date(2026, 5, 1)): 40, ("month", dt.date(2026, 6, 1)): 20,
        }


def test_outages_and_bursts_stand_out(spark):
    """Six weeks with quiet week-ends, one hour without sessions and one with many."""
    start, rows = dt.datetime(2026, 6, 1), []
    for h in range(6 * 7 * 24):
        hour = start + dt.timedelta(hours=h)
        n = {500: 0, 700: 60}.get(h, 4 if hour.weekday() > 4 else 20 + h // 168 % 2)
        rows += [session(1000 * h + i, hour + dt.timedelta(minutes=i % 60, milliseconds=5)) for i in range(n)]
    found = unusual_hours(spark.createDataFrame(rows + rows[:100], SESSIONS)).orderBy("hour_start").collect()
    assert [(r.hour_start, r.sessions, r.kind) for r in found] == [
        (start + dt.timedelta(hours=500), 0, "outage"), (start + dt.timedelta(hours=700), 60, "burst"),
    ]
    assert unusual_hours(spark.createDataFrame([], SESSIONS)).count() == 0
