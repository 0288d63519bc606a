"""Tests chosen by the data's shape, features without values, and estimated flat values.

All rows written here are made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F

from prodlens.functions.distributions import student_t_two_sided
from prodlens.plans.bank import choose_test_method, chosen_churn_tests, churn_group_tests
from prodlens.plans.flat_values import estimate_values, flat_value_estimates
from prodlens.plans.flats import listing_describe, listing_price_correlations, price_factor_ranking
from prodlens.sources import SCHEMAS, read_table


def write_rows(spark, folder, name, rows):
    """``rows`` have some of the table's columns; the others are NULL."""
    full = [tuple(row.get(c) for c in SCHEMAS[name].fieldNames()) for row in rows]
    spark.createDataFrame(full, SCHEMAS[name]).write.parquet(os.path.join(folder, f"{name}.parquet"))


@pytest.fixture()
def customers(spark, scratch):
    """40 leavers and 40 stayers: like ages, scores that spread differently, skewed salaries, no balances."""
    rows = []
    for i in range(40):
        even = i % 2
        rows.append({"churn": 1, "score": 9 + 2 * even, "age": 30 + 2 * even, "est_salary": 1000.0 if i == 0 else 1.0})
        rows.append({"churn": 0, "score": 9 + 6 * even, "age": 30 + 2 * even, "est_salary": 2.0})
    write_rows(spark, scratch, "bank_customers", [{"user_id": i, **r} for i, r in enumerate(rows)])
    return scratch


def test_each_feature_gets_the_test_that_suits_it(spark, customers):
    found = {r.feature: r for r in chosen_churn_tests(spark, customers).collect()}
    assert len(found) == 6
    # variances 40/39 and 9 * 40/39, so the squared error of the difference is 10/39
    welch = found["score"]
    assert (welch.method, welch.n_a, welch.n_b, welch.mean_a, welch.mean_b) == ("welch", 40, 40, 10, 12)
    assert welch.statistic == pytest.approx(-2 / (10 / 39) ** 0.5) and welch.df == pytest.approx(39 * 100 / 82) and welch.differs
    student = found["age"]
    assert (student.method, student.statistic, student.df, student.differs) == ("student", 0, 78, False) and student.p == pytest.approx(1)
    ranks = found["est_salary"]  # only one leaver earns more than the stayers
    assert (ranks.method, ranks.statistic, ranks.df, ranks.differs) == ("mann_whitney", 40, None, True)
    assert tuple(found["balance"]) == ("balance", "mann_whitney", 0, 0, None, None, None, None, None, None)


def test_features_without_values_keep_their_rows(spark, customers, scratch):
    assert {r.feature: r.n_a for r in churn_group_tests(spark, customers).collect()}["balance"] == 0
    assert {r.feature: r.method for r in choose_test_method(spark, customers).collect()}["balance"] == "mann_whitney"
    write_rows(spark, scratch, "flat_ads", [{"listing_id": i, "last_price": 10.0 * i, "total_area": float(i)} for i in range(1, 6)])
    described = {r.parameter: (r.n, r["median"]) for r in listing_describe(spark, scratch).collect()}
    assert described["total_area"] == (5, 3) and described["kitchen_area"] == (0, None) and len(described) == 8
    assert {(r.factor, r.method): r.n for r in listing_price_correlations(spark, scratch).collect()}["rooms", "spearman"] == 0
    ranking = {r.factor: (r.n, r["rank"]) for r in price_factor_ranking(spark, scratch).collect()}
    assert ranking["total_area"] == (5, 1) and ranking["rooms"] == (0, 9)


def test_tail_of_very_many_rows():
    assert student_t_two_sided(1.959963984540054, 1e13) == pytest.approx(0.05, rel=1e-9)
    assert student_t_two_sided(1.5, 1e6 + 1) == pytest.approx(student_t_two_sided(1.5, 1e6), rel=1e-8)


def test_values_do_not_follow_held_out_prices(spark, data_root):
    ads = read_table(spark, os.path.join(data_root, "sf0.01"), "flat_ads")
    held_out = F.col("listing_id") % 5 == 0
    changed = ads.withColumn("last_price", F.when(held_out, F.lit(1e12)).otherwise(F.col("last_price")))
    before, after = (
        {r.listing_id: r.est_price for r in estimate_values(table, held_out).collect()} for table in (ads, changed)
    )
    assert before == pytest.approx(after, rel=1e-6)
    assert estimate_values(ads.where("false"), held_out).count() == 0
    assert {r.est_price for r in estimate_values(ads.limit(5).withColumn("last_price", F.lit(None).cast("double")), held_out).collect()} == {1.0}


def test_values_come_near_held_out_prices(spark, data_root):
    values = flat_value_estimates(spark, os.path.join(data_root, "sf0.1"))
    error = values.where("held_out").agg(F.expr("percentile(abs(est_price - last_price) / last_price, 0.5)")).first()[0]
    assert error < 0.2
