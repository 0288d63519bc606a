"""Small cases with answers worked out by hand or with the standard library."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from prodlens.functions.distributions import (
    chi2_upper_tail,
    normal_two_sided_p,
    student_t_two_sided,
)
from prodlens.functions.geo import haversine_km
from prodlens.functions.text import locality, normalize_text, street_of_address
from prodlens.operators.association import phik_from_table
from prodlens.operators.ranks import exact_quantiles, mann_whitney, mid_ranks
from prodlens.operators.tests import bonferroni, student_t, two_proportion_z, welch_t
from prodlens.plans import app_log, webshop_test


def test_quartiles_and_fences(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "v double")
    r = exact_quantiles(df, "v", {"q1": 0.25, "med": 0.5, "q3": 0.75}).first()
    assert (r.q1, r.med, r.q3, r.n) == pytest.approx((1.75, 2.5, 4.75, 4))
    iqr = r.q3 - r.q1
    assert (r.q1 - 1.5 * iqr, r.q3 + 1.5 * iqr) == pytest.approx((-2.75, 9.25))


def test_pearson_and_spearman(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 3.0), (3.0, 2.0), (4.0, 10.0)], "x double, y double")
    assert df.agg(F.corr("x", "y")).first()[0] == pytest.approx(0.822192, abs=1e-6)
    ranked = mid_ranks(mid_ranks(df, "x", [], "rx"), "y", [], "ry")
    assert ranked.agg(F.corr("rx", "ry")).first()[0] == pytest.approx(0.8)
    assert df.agg(F.regr_slope("y", "x")).first()[0] == pytest.approx(2.6)


def test_phik_two_by_two():
    phik, chi2, n = phik_from_table(np.array([[30, 10], [10, 30]]))
    assert chi2 == pytest.approx(20.0)
    # symmetric 2x2 margins: chi2 model = n (2 asin(rho) / pi)^2, pedestal 1
    assert phik == pytest.approx(math.sin(math.pi / 2 * math.sqrt(19 / 80)), abs=1e-6)


def test_phik_independent_table_is_zero():
    phik, _, _ = phik_from_table(np.array([[25, 25], [25, 25]]))
    assert phik == 0.0


def test_haversine(spark):
    df = spark.createDataFrame([(59.9343, 30.3351)], "lat double, lon double")
    d = df.select(haversine_km(F.col("lat"), F.col("lon"), 55.7558, 37.6173)).first()[0]
    assert d == pytest.approx(633.021057, abs=1e-5)


def test_text_normalisation(spark):
    df = spark.createDataFrame(
        [("  Ёлки   ПАЛКИ ", "посёлок  Мурино", "Ладомир, Кленовая улица, 5"),
         ("\tкафе\t", "деревня Кудрово", "Ладомир, улица Кленовая, 7"),
         (None, None, "Ладомир без улицы")],
        "name string, loc string, addr string",
    )
    rows = df.select(
        normalize_text("name").alias("n"), locality("loc").alias("l"), street_of_address("addr").alias("s")
    ).collect()
    assert [r.n for r in rows] == ["елки палки", "кафе", None]
    assert [r.l for r in rows] == ["Мурино", "Кудрово", None]
    assert [r.s for r in rows] == ["улица кленовая", "улица кленовая", None]


def test_normal_tail_matches_erfc(spark):
    zs = [0.0, 0.5, 1.0, 1.96, 2.677398, 5.0, 8.0, 40.0, -3.0]
    df = spark.createDataFrame([(z,) for z in zs], "z double")
    got = [r[0] for r in df.select(normal_two_sided_p(F.col("z"))).collect()]
    for z, p in zip(zs, got):
        # relative error of the rational approximation stays below 2e-8 (absolute below 1e-16)
        assert p == pytest.approx(math.erfc(abs(z) / math.sqrt(2)), rel=2e-8, abs=1e-300)


def test_two_proportion_ztest(spark):
    df = spark.createDataFrame([(200, 1000, 250, 1000), (0, 10, 0, 10), (5, 0, 1, 10)], "x1 long, n1 long, x2 long, n2 long")
    rows = df.select(
        two_proportion_z(F.col("x1"), F.col("n1"), F.col("x2"), F.col("n2")).alias("z")
    ).withColumn("p", normal_two_sided_p(F.col("z"))).collect()
    assert rows[0].z == pytest.approx(-2.677398, abs=1e-6)
    assert rows[0].p == pytest.approx(0.007420, abs=1e-6)
    assert rows[1].z is None and rows[1].p is None  # pooled share 0: undefined
    assert rows[2].z is None  # empty sample


def test_student_and_welch(spark):
    a, b = [1, 2, 3, 4, 5], [2, 4, 6, 8, 10, 12]
    df = spark.createDataFrame([(len(a), float(np.mean(a)), float(np.var(a, ddof=1)), len(b), float(np.mean(b)), float(np.var(b, ddof=1)))],
                               "na long, ma double, va double, nb long, mb double, vb double")
    args = [F.col(c) for c in ("na", "ma", "va", "nb", "mb", "vb")]
    t, d = student_t(*args)
    wt, wd = welch_t(*args)
    r = df.select(t.alias("t"), d.alias("df"), wt.alias("wt"), wd.alias("wdf")).first()
    assert (r.t, r.df) == pytest.approx((-2.215647, 9), abs=1e-6)
    assert (r.wt, r.wdf) == pytest.approx((-2.376354, 6.972256), abs=1e-6)
    assert student_t_two_sided(r.t, r.df) == pytest.approx(0.053946, abs=1e-6)
    assert student_t_two_sided(r.wt, r.wdf) == pytest.approx(0.049284, abs=1e-6)


def test_chi_square_tails():
    assert chi2_upper_tail(3.0, 1) == pytest.approx(math.erfc(math.sqrt(1.5)))
    assert chi2_upper_tail(3.0, 2) == pytest.approx(math.exp(-1.5))
    assert chi2_upper_tail(0.0, 4) == pytest.approx(1.0)


def test_mann_whitney(spark):
    a, b = [1, 2, 2, 3, 5], [2, 3, 4, 4, 6, 7]
    df = spark.createDataFrame([(float(x), "a") for x in a] + [(float(x), "b") for x in b], "x double, g string")
    r = mann_whitney(df, "x", F.col("g") == "a").first()
    assert (r.n_a, r.n_b, r.u) == (5, 6, 6.5)
    assert r.z == pytest.approx(1.480928, abs=1e-6)
    assert r.p == pytest.approx(0.138626, abs=1e-6)
    # swapping the samples gives U_b = n_a n_b - U_a and the same p-value
    s = mann_whitney(df, "x", F.col("g") == "b").first()
    assert s.u == 5 * 6 - 6.5 and s.p == pytest.approx(r.p)


def test_bonferroni(spark):
    df = spark.createDataFrame([(0.01,), (0.02,), (0.5,)], "p double")
    got = [r[0] for r in df.select(bonferroni(F.col("p"), 3)).collect()]
    assert got == pytest.approx([0.03, 0.06, 1.0])


def test_an_arm_without_devices_unbalances_the_split(spark):
    """10, 10 and 0 devices: chi-square is 10 with two degrees of freedom."""
    rows = [(i, 301 + i % 2) for i in range(20)] * 2
    found = app_log.arm_split(spark.createDataFrame(rows, "device_id long, exp_id int")).orderBy("exp_id").collect()
    assert [(r.exp_id, r.devices, r.share) for r in found] == [(301, 10, 0.5), (302, 10, 0.5), (303, 0, 0)]
    assert all(r.chi2 == pytest.approx(10) and r.p == pytest.approx(math.exp(-5)) and not r.balanced for r in found)
    controls = app_log.control_split(spark.createDataFrame([(301, 12)], "exp_id int, n long")).first()
    assert (controls.a2, controls.chi2, controls.balanced) == (0, pytest.approx(12), False)


def test_a_group_without_visitors_unbalances_the_split(spark):
    visits = spark.createDataFrame([(i, "A") for i in range(20)], "visitor_id long, grp string")
    found = webshop_test.group_split(visits).orderBy("grp").collect()
    assert [(r.grp, r.visitors, r.share) for r in found] == [("A", 20, 1.0), ("B", 0, 0.0)]
    assert all(r.chi2 == pytest.approx(20) and not r.balanced for r in found)
