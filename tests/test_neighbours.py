"""Nearest neighbours against a comparison of all pairs.  All places are made up for the tests."""

import math
import random

import pytest

from prodlens.operators.neighbours import nearest_neighbours
from prodlens.plans.venue_sites import chain_reach


def metres(a, b):
    (p1, l1), (p2, l2) = ((math.radians(x) for x in point) for point in (a, b))
    h = math.sin((p1 - p2) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((l1 - l2) / 2) ** 2
    return round(2000 * 6371.0088 * math.asin(min(1, math.sqrt(h))))


def test_nearest_neighbours_match_all_pairs(spark):
    """Crowds, far-off places, the poles, the date line, and many points in one place."""
    r = random.Random(6)
    places = [(60 + r.gauss(0, 0.01), 30 + r.gauss(0, 0.02)) for _ in range(150)]
    places += [(60 + r.gauss(0, 1e-5), 30 + r.gauss(0, 1e-5)) for _ in range(60)]
    places += [(0.0, 179.9999), (0.0, -179.9999), (0.001, 179.99), (89.999, 0.0), (89.999, 180.0), (-90.0, 5.0), (-45.0, -70.0)]
    places += [(59.99, 30.01)] * 12
    rows = [(i, "abc"[i % 7 // 3], *place) for i, place in enumerate(places)] + [(1000, "alone", 1.0, 1.0), (1001, "a", None, 1.0)]
    points = spark.createDataFrame(rows, "id long, kind string, lat double, lon double")
    expected = {}
    for i, kind, *here in rows[:-1]:
        others = sorted((metres(here, there), j) for j, k, *there in rows[:-1] if k == kind and j != i)[:3]
        expected |= {(i, n): (j, d) for n, (d, j) in enumerate(others, 1)}
    found = {(x.id, x.rank): (x.neighbour, x.distance_m) for x in nearest_neighbours(points, "id", "lat", "lon", 3, ["kind"]).collect()}
    assert found == expected
    assert nearest_neighbours(points.where("false"), "id", "lat", "lon", 3).count() == 0


def test_reach_of_a_chain(spark):
    """Two of three districts; spelling variants are one chain."""
    rows = [("Кофе Ёж", "n", 1), ("кофе  еж", "n", 1), ("Кофе ежи", "s", 1), ("Solo", "s", 0), ("Solo", "w", 0), ("Solo", "w", 0)]
    found = chain_reach(spark.createDataFrame(rows, "name string, district string, chain int")).collect()
    assert {r.chain_name for r in found} == {"кофе еж"}
    assert {r.district: (r.venues, r.reach, r.gap) for r in found} == {
        "n": (2, pytest.approx(2 / 3), pytest.approx(-1)), "s": (1, pytest.approx(2 / 3), pytest.approx(0)), "w": (0, pytest.approx(2 / 3), pytest.approx(1)),
    }
