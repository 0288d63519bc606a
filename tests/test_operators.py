"""Distributed operators against brute-force versions on random and odd inputs."""

import itertools

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from prodlens.operators.components import connected_components
from prodlens.operators.ranks import exact_quantiles, mann_whitney, mid_ranks, quantiles_of_columns, value_offsets
from prodlens.plans.venues import one_edit_pairs

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

values = st.lists(
    st.tuples(st.sampled_from(["a", "b", None]), st.one_of(st.none(), st.integers(-5, 5).map(float), st.floats(-1e6, 1e6))),
    min_size=1, max_size=60,
)


@SETTINGS
@given(rows=values, parts=st.sampled_from([1, 2, 4, 16]), small=st.booleans())
def test_exact_quantiles_match_numpy(spark, rows, parts, small):
    df = spark.createDataFrame(rows, "g string, v double")
    probs = {"p0": 0.0, "p10": 0.1, "p50": 0.5, "p99": 0.99, "p100": 1.0}
    got = {r.g: r for r in exact_quantiles(df, "v", probs, by=["g"], small_domain=small, partitions=parts).collect()}
    pdf = pd.DataFrame(rows, columns=["g", "v"]).dropna(subset=["v"])
    assert len(got) == pdf["g"].fillna("<null>").nunique()
    for g, part in pdf.groupby(pdf["g"].fillna("<null>")):
        key = None if g == "<null>" else g
        want = np.quantile(part["v"].to_numpy(), list(probs.values()))
        r = got[key]
        assert r.n == len(part)
        assert [r[k] for k in probs] == pytest.approx(list(want), rel=1e-9, abs=1e-9)


@SETTINGS
@given(rows=values)
def test_mid_ranks_match_pandas(spark, rows):
    df = spark.createDataFrame([(i, g, v) for i, (g, v) in enumerate(rows)], "id long, g string, v double")
    got = {r.id: r.rank for r in mid_ranks(df, "v", ["g"], partitions=4).collect()}
    pdf = pd.DataFrame(rows, columns=["g", "v"])
    pdf["r"] = pdf.groupby(pdf["g"].fillna("<null>"))["v"].rank(method="average")
    for i, r in enumerate(pdf["r"]):
        if np.isnan(r):
            assert got[i] is None
        else:
            assert got[i] == pytest.approx(r)


@SETTINGS
@given(a=st.lists(st.integers(0, 6), min_size=1, max_size=30), b=st.lists(st.integers(0, 6), min_size=1, max_size=30))
def test_mann_whitney_u_by_pair_counting(spark, a, b):
    df = spark.createDataFrame([(float(x), True) for x in a] + [(float(x), False) for x in b], "x double, a boolean")
    r = mann_whitney(df, "x", F.col("a"), partitions=3).first()
    u = sum(1.0 if x > y else 0.5 if x == y else 0.0 for x, y in itertools.product(a, b))
    assert r.u == pytest.approx(u)
    s = mann_whitney(df, "x", ~F.col("a"), partitions=3).first()
    assert r.u + s.u == pytest.approx(len(a) * len(b))
    if r.p is not None:
        assert r.p == pytest.approx(s.p)


def test_offsets_with_a_hot_value(spark):
    # a third of the rows share one value: after counting it is a single row
    rows = [("k", 7.0)] * 300 + [("k", float(i)) for i in range(600)] + [(None, 1.0)] * 3
    df = spark.createDataFrame(rows, "g string, v double")
    counts = df.groupBy("g", "v").agg(F.count(F.lit(1)).alias("cnt"))
    got = {(r.g, r.v): (r.below_cnt, r.total_cnt) for r in value_offsets(counts, "v", ["g"], partitions=16).collect()}
    assert got[("k", 7.0)] == (7, 900)
    assert got[("k", 8.0)] == (7 + 301, 900)
    assert got[(None, 1.0)] == (0, 3)


def test_quantiles_of_columns(spark):
    df = spark.createDataFrame([(1, 1.0, 10.0), (1, 2.0, None), (1, 3.0, 30.0), (2, None, None)], "k int, x double, y double")
    got = {r.k: r for r in quantiles_of_columns(df, ["k"], {"x": F.col("x"), "y": F.col("y")},
                                                {"mx": ("x", 0.5), "my": ("y", 0.5), "qx": ("x", 0.25)}).collect()}
    assert (got[1].mx, got[1].my, got[1].qx) == (2.0, 20.0, 1.5)
    assert 2 not in got or (got[2].mx is None and got[2].my is None)


names = st.lists(st.text(alphabet="абвгдеёжAb ", min_size=0, max_size=6), min_size=1, max_size=25, unique=True)


@SETTINGS
@given(forms=names)
def test_one_edit_pairs_match_brute_force(spark, forms):
    def lev(s, t):
        prev = list(range(len(t) + 1))
        for i, cs in enumerate(s, 1):
            cur = [i]
            for j, ct in enumerate(t, 1):
                cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (cs != ct)))
            prev = cur
        return prev[-1]

    df = spark.createDataFrame([(f, f.lower()) for f in forms], "name string, key string")
    got = {(r.name_a, r.name_b): r.edits for r in one_edit_pairs(df, "name", "key").collect()}
    want = {}
    for a, b in itertools.combinations(forms, 2):
        x, y = (a, b) if a.encode() < b.encode() else (b, a)
        d = lev(x.lower(), y.lower())
        if d <= 1:
            want[(x, y)] = d
    assert got == want


@pytest.mark.parametrize("kind", ["long", "string"])
def test_components_of_chains_settle_in_few_rounds(spark, kind):
    """Made-up chains of 300 nodes in mixed order, and a hub; the smallest node names each component."""
    n = 900
    name = (lambda i: i * 7919 % 10007) if kind == "long" else (lambda i: f"n{i * 7919 % 10007:05d}")
    links = [(name(i), name(i + 1)) for i in range(n) if i % 300 != 299] + [(name(n + 1), name(i)) for i in range(n + 2, n + 200)]
    links += [(None, name(0)), (name(5), name(5))]
    frame = spark.createDataFrame(links, f"a {kind}, b {kind}").repartition(16)
    found = sorted(map(tuple, connected_components(frame, "a", "b", max_rounds=5).collect()))
    groups = [[name(i) for i in range(k, k + 300)] for k in range(0, n, 300)] + [[name(i) for i in range(n + 1, n + 200)]]
    assert found == sorted((node, min(group)) for group in groups for node in group)
