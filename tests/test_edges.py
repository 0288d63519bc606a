"""Edge cases: empty input, one sample only, all ties, zero variance, empty logs."""

import pytest
from pyspark.sql import functions as F

from prodlens.operators.ranks import exact_quantiles, mann_whitney, mid_ranks
from prodlens.operators.tests import student_t, t_test_p
from prodlens.plans import app_log, marketing
from tests.tables import write_tables


def test_empty_inputs(spark):
    empty = spark.createDataFrame([], "g string, v double, a boolean")
    assert exact_quantiles(empty, "v", {"m": 0.5}, by=["g"]).count() == 0
    assert mid_ranks(empty, "v", ["g"]).count() == 0
    assert mann_whitney(empty, "v", F.col("a"), by=["g"]).count() == 0


def test_one_sample_only_and_all_ties(spark):
    only_a = spark.createDataFrame([(1.0, True), (2.0, True)], "v double, a boolean")
    r = mann_whitney(only_a, "v", F.col("a")).first()
    assert (r.n_a, r.n_b, r.z, r.p) == (2, 0, None, None)
    ties = spark.createDataFrame([(5.0, True)] * 3 + [(5.0, False)] * 4, "v double, a boolean")
    t = mann_whitney(ties, "v", F.col("a")).first()
    assert t.u == 6.0 and t.p is None  # all values tied: zero variance, undefined test
    ranks = {r.rank for r in mid_ranks(ties, "v").collect()}
    assert ranks == {4.0}


def test_zero_variance_t_test(spark):
    df = spark.createDataFrame([(3, 1.0, 0.0, 3, 1.0, 0.0)], "na long, ma double, va double, nb long, mb double, vb double")
    t, d = student_t(*[F.col(c) for c in df.columns])
    row = df.select(t.alias("t"), t_test_p(t, d).alias("p")).first()
    assert row.t is None and row.p is None


def test_empty_logs(spark, tmp_path):
    root = write_tables(spark, str(tmp_path), app_events=[], user_sessions=[], user_orders=[], ad_costs=[])
    assert app_log.ordered_funnel(spark, root).count() == 0
    assert app_log.unordered_funnel(spark, root).count() == 0
    assert app_log.aab_test(app_log._events(spark, root)).where(F.col("p").isNotNull()).count() == 0
    assert marketing.cohort_matrix(spark, root).count() == 0
    assert marketing.ltv_curves(spark, root).count() == 0
    a = marketing.active_user_metrics(spark, root).first()
    assert a is None or a.dau is None


@pytest.mark.parametrize("query", [app_log.unordered_funnel, marketing.retention_curves, marketing.session_duration_profile])
def test_partitioning_changes_nothing(spark, data_root, query):
    import os

    root = os.path.join(data_root, "sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(sorted(map(tuple, query(spark, root).collect()), key=str))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(results[0]) == len(results[1])
    for a, b in zip(*results):
        for x, y in zip(a, b):
            assert x == (pytest.approx(y) if isinstance(y, float) else y)
