"""Preparation and exploration operators on small hand-made frames."""

import pytest
from pyspark.sql import functions as F

from prodlens.operators.explore import histogram, missing_profile
from prodlens.operators.prep import categorize, dedup_exact, fill_missing, parse_number


@pytest.fixture(scope="module")
def frame(spark):
    rows = [("a", 1.0, "x"), ("a", None, "x"), ("a", 3.0, "y"), ("b", None, "y"), (None, 10.0, None), (None, None, "z")]
    return spark.createDataFrame(rows, "g string, v double, t string")


def _by(df, key):
    return {r[key]: r for r in df.collect()}


def test_fill_missing_strategies(frame):
    med = sorted((r.g or "", r.v) for r in fill_missing(frame, "v", "median", ["g"]).collect())
    # group a: median of 1, 3 = 2; group b has no value: overall median of 1, 3, 10 = 3; NULL group: 10
    assert med == [("", 10.0), ("", 10.0), ("a", 1.0), ("a", 2.0), ("a", 3.0), ("b", 3.0)]
    mean = sorted(r.v for r in fill_missing(frame, "v", "mean").collect())
    assert mean == pytest.approx([1.0, 3.0, 14 / 3, 14 / 3, 14 / 3, 10.0])
    mode = sorted((r.g or "", r.t or "") for r in fill_missing(frame, "t", "mode", ["g"]).collect())
    assert ("", "z") in mode and mode.count(("", "z")) == 2  # NULL group's mode is z
    const = fill_missing(frame, "t", "constant", value="none").where(F.col("t") == "none").count()
    assert const == 1


def test_missing_profile_counts_nan(spark):
    df = spark.createDataFrame([(1.0, "a"), (float("nan"), ""), (None, None)], "x double, s string")
    got = _by(missing_profile(df), "column_name")
    assert (got["x"].missing, got["s"].missing, got["x"].rows) == (2, 1, 3)


def test_dedup_exact_keeps_first_by_order(spark):
    df = spark.createDataFrame([(1, "late", 5), (1, "early", 1), (2, "only", 3), (2, "only", 3)], "k int, v string, t int")
    assert dedup_exact(df).count() == 3
    got = {r.k: r.v for r in dedup_exact(df, ["k"], [F.col("t")]).collect()}
    assert got == {1: "early", 2: "only"}
    assert {r.k: r.v for r in dedup_exact(df, ["k"], [F.col("t")], last=True).collect()} == {1: "late", 2: "only"}


def test_categorize_and_parse(spark):
    df = spark.createDataFrame([(17, "5"), (25, "x"), (None, " 7 "), (70, "tbd")], "age int, score string")
    out = df.select(
        categorize(F.col("age"), [25, 65], ["young", "mid", "old"], "unknown").alias("band"),
        parse_number(F.col("score"), ["tbd"]).alias("s"),
    ).collect()
    assert [r.band for r in out] == ["young", "mid", "unknown", "old"]
    assert [r.s for r in out] == [5.0, None, 7.0, None]


def test_histogram_single_value_and_bounds(spark):
    one = spark.createDataFrame([(4.0,), (4.0,)], "x double")
    assert [tuple(r) for r in histogram(one, "x", 10).collect()] == [(0, 4.0, 4.0, 2)]
    df = spark.createDataFrame([(float(i),) for i in range(11)], "x double")
    h = sorted(tuple(r) for r in histogram(df, "x", 5).collect())
    assert [r[3] for r in h] == [2, 2, 2, 2, 3]  # the maximum falls into the last bin
