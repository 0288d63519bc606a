"""Intervals and stopping rules of the web-shop test.  All visitors are made up for the tests."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from prodlens.operators.sequential import spent_alpha, stopping_boundaries
from prodlens.plans.experiment_certainty import early_stops, uplift_intervals

VISITS, ORDERS = "visitor_id long, visit_date date, grp string", "transaction_id long, visitor_id long, order_date date, revenue double, grp string"
DAY = dt.date(2026, 8, 1)


def shop(spark, orders_of, days=1):
    """Visits and orders; ``orders_of`` has the revenues of each visitor's orders per group."""
    visits, orders, visitor = [], [], 0
    for grp, visitors in orders_of.items():
        for place, revenues in enumerate(visitors):
            visitor += 1
            day = DAY + dt.timedelta(days=place * days // len(visitors))
            visits.append((visitor, day, grp))
            orders += [(len(orders) + i, visitor, day, r, grp) for i, r in enumerate(revenues)]
    return spark.createDataFrame(visits, VISITS), spark.createDataFrame(orders, ORDERS)


def test_intervals_match_plain_resampling(spark):
    r = np.random.default_rng(1)
    groups = {g: [r.lognormal(3, 0.5, k).tolist() for k in r.poisson(rate, 400)] for g, rate in (("A", 0.3), ("B", 0.4))}
    visits, orders = shop(spark, groups)
    dear = orders.where("revenue > 60").select("visitor_id")
    found = {(f.metric, f.data): f for f in uplift_intervals(visits, orders, dear).collect()}
    assert len(found) == 4
    for data in ("raw", "cleaned"):
        means = {}
        for g, visitors in groups.items():
            kept = [v for v in visitors if data == "raw" or not any(x > 60 for x in v)]
            n, total = np.array([len(v) for v in kept]), np.array([sum(v) for v in kept])
            drawn = np.vstack([np.arange(len(kept)), r.integers(0, len(kept), (6000, len(kept)))])
            means[g] = n[drawn].mean(axis=1), total[drawn].sum(axis=1) / n[drawn].sum(axis=1)
        for place, metric in enumerate(("orders_per_visitor", "average_check")):
            uplift = means["B"][place] / means["A"][place] - 1
            low, high = np.quantile(uplift[1:], [0.025, 0.975])
            row = found[metric, data]
            assert row.uplift == pytest.approx(uplift[0])
            assert max(abs(row.low - low), abs(row.high - high)) < 0.1 * (high - low)
    again = uplift_intervals(visits.repartition(7), orders.repartition(3).orderBy(F.desc("revenue")), dear).collect()
    assert all(tuple(a)[2:] == pytest.approx(tuple(found[a.metric, a.data])[2:]) for a in again)


def test_intervals_without_orders_are_undefined(spark):
    visits, orders = shop(spark, {"A": [[], []], "B": [[5.0], []]})
    found = uplift_intervals(visits, orders, orders.select("visitor_id").where("false"), resamples=50).collect()
    assert len(found) == 4 and all((f.uplift, f.low, f.high) == (None, None, None) for f in found)


def test_boundaries_keep_false_alarms_at_five_percent():
    """Simulated tests without a difference cross each look's boundary as often as planned."""
    looks = [0.2, 0.3, 0.45, 0.4501, 0.7, 1.0]
    limits = stopping_boundaries(looks)
    assert stopping_boundaries([1.0]) == pytest.approx([1.959964], abs=1e-6)
    steps = np.sqrt(np.diff([0, *looks]))
    z = np.cumsum(np.random.default_rng(2).normal(size=(500_000, len(looks))) * steps, axis=1) / np.sqrt(looks)
    crossed = np.abs(z) >= limits
    for place, share in enumerate(looks):
        planned = spent_alpha(share)
        assert crossed[:, : place + 1].any(axis=1).mean() == pytest.approx(planned, abs=5 * np.sqrt(planned / 500_000) + 1e-6)


def test_boundaries_stand_very_small_steps():
    even = stopping_boundaries([0.25, 0.5, 0.75, 1.0])
    crowded = stopping_boundaries([0.25, 0.5, 0.5 + 1e-8, 0.75, 1.0])
    assert crowded[:2] + crowded[3:] == pytest.approx(even, abs=1e-4)


def test_a_clear_difference_stops_the_test_early(spark):
    r = np.random.default_rng(3)
    groups = {g: [[1.0] * k for k in r.poisson(rate, 500)] for g, rate in (("A", 0.2), ("B", 0.6))}
    visits, orders = shop(spark, groups, days=10)
    both = spark.createDataFrame([(1, DAY + dt.timedelta(days=2), "B")], VISITS)  # the first visitor of A drops out
    rows = early_stops(visits.unionByName(both), orders).orderBy("date").collect()
    assert [x.date for x in rows] == [DAY + dt.timedelta(days=i) for i in range(10)]
    for day, row in enumerate(rows, 1):
        a, b = np.array([len(v) for v in groups["A"][1 : day * 50]]), np.array([len(v) for v in groups["B"][: day * 50]])
        assert row.z == pytest.approx((b.mean() - a.mean()) / np.sqrt(a.var(ddof=1) / len(a) + b.var(ddof=1) / len(b)))
        assert row.information == pytest.approx((len(a) + len(b)) / 999)
        assert (row.boundary is None) == (row.information < 0.2)
    stop = next(i for i, x in enumerate(rows) if x.boundary and abs(x.z) >= x.boundary)
    assert 1 <= stop < 9 and [x.decision for x in rows] == ["continue"] * stop + ["stop: B better"] * (10 - stop)


def test_a_test_without_a_second_group_goes_on_to_the_end(spark):
    visits, orders = shop(spark, {"A": [[1.0], [], []]}, days=3)
    rows = early_stops(visits, orders).orderBy("date").collect()
    assert [(x.z, x.decision) for x in rows] == [(None, "continue")] * 2 + [(None, "stop: no difference")]
    assert early_stops(visits.where("false"), orders.where("false")).count() == 0
