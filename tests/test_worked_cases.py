"""Analyses on tables small enough to work out by hand.  All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from prodlens.operators.ranks import descending_rank
from prodlens.plans import app_log, bank, communities, marketing, venues, webshop_test
from tests.tables import write_tables

START = dt.datetime(2026, 1, 1, 9)
POSTS = "post_id long, kind string, user_id long, parent_id long, created_at timestamp_ntz, score int, tags array<string>"
REFUNDS = "refund_id long, user_id long, order_dt timestamp_ntz, refund_dt timestamp_ntz, amount double, reason string"
RATINGS = "rating_id long, book_id long, reader_id long, rating int, rated_at timestamp_ntz, authors array<string>"
INVESTMENTS = "round_id long, fund_id long, startup_id long, status string, invested_on date"


def after(days=0.0):
    return START + dt.timedelta(days=days)


def write(spark, folder, name, schema, rows):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def app(spark, tmp_path_factory):
    """Two users from ads, one from seo and one organic, all first seen on day 0."""
    sessions = [
        (1, "X", None, " Ads", after(), after()), (1, "X", None, "seo", after(13), after(13)), (2, "Y", None, "ads", after(), after()),
        (3, "X", None, "organic", after(), after()), (4, "Z", None, "seo", after(), after()), (4, "Z", None, "seo", after(), after()),
    ]
    orders = [(1, after(), 10.0), (1, after(5), 20.0), (1, after(5), 20.0), (2, after(-1), 99.0), (3, after(2), 5.0), (1, after(14), 50.0)]
    root = str(tmp_path_factory.mktemp("app"))
    write_tables(spark, root, user_sessions=sessions, user_orders=orders, ad_costs=[(START.date(), "ads", 20.0), (START.date(), "seo", 30.0), (START.date(), "ads", None)])
    return write(spark, root, "order_refunds", REFUNDS, [(7, 1, after(5), after(30), 5.0, None)] * 2 + [(8, 2, after(-1), after(1), 9.0, None)])


def test_payback_by_channel(spark, app):
    found = {r.channel: tuple(r)[1:] for r in marketing.ad_payback_by_channel(spark, app).collect()}
    assert found == {"ads": (2, 1, 20, 10, 15, 1.5), "seo": (1, 0, 30, 30, 0, 0)}


def test_payback_by_country(spark, app):
    found = {r.region: tuple(r)[1:] for r in marketing.ad_payback_by_country(spark, app).collect()}
    assert found == {"X": (1, 1, 10, 30, 10, 30, 3, 0, 0), "Y": (1, 0, 10, 0, 10, 0, 0, None, 10), "Z": (1, 0, 30, 0, 30, 0, 0, None, 30)}


def test_gaps_between_channels(spark, app):
    found = {(r.metric, r.channel): (r.value, r.gap, r.worst_rank) for r in marketing.metric_gaps(spark, app).collect()}
    assert found == {key: pytest.approx(value) for key, value in {
        ("conversion", "ads"): (0.5, 0, 2), ("conversion", "organic"): (1, 1, 3), ("conversion", "seo"): (0, -1, 1),
        ("retention", "ads"): (0.5, 2, 3), ("retention", "organic"): (0, -1, 1), ("retention", "seo"): (0, -1, 1),
        ("ltv", "ads"): (15, 1.25, 3), ("ltv", "organic"): (5, -0.25, 2), ("ltv", "seo"): (0, -1, 1),
        ("cac", "ads"): (10, 0.25, 2), ("cac", "organic"): (0, 1, 3), ("cac", "seo"): (30, -1.25, 1),
    }.items()}


def test_refunds_lower_the_value_of_users(spark, app):
    found = {r.age: tuple(r)[2:] for r in marketing.refund_adjusted_ltv(spark, app).where("channel = 'ads'").collect()}
    assert [found[age] for age in (0, 4, 5, 13)] == [(2, 10, 0, 5, 5), (2, 10, 0, 5, 5), (2, 30, 5, 15, 12.5), (2, 30, 5, 15, 12.5)]


def test_screens_after_screens(spark, scratch):
    seen = [(1, "home_screen", 0), (1, " Catalog_screen", 1), (1, "home_screen", 2), (1, "home_screen", 2), (2, "home_screen", 5)]
    rows = [(d, e, after(t), 301, None, after(9)) for d, e, t in seen]
    rows += [(3, "home_screen", after(), arm, None, after(9)) for arm in (301, 302)]
    found = app_log.screen_transitions(spark, write_tables(spark, scratch, app_events=rows)).collect()
    assert {tuple(r)[:5] + (round(r.share, 6),) for r in found} == {
        (301, "home_screen", "catalog_screen", 1, 1, 0.333333), (301, "home_screen", "(exit)", 2, 2, 0.666667),
        (301, "catalog_screen", "home_screen", 1, 1, 1.0),
    }


def test_recommender_against_both_controls(spark, scratch):
    """Two of four devices reach the catalogue in time in A, all four in B."""
    rows = []
    for device in range(8):
        arm = 303 if device > 3 else 301 + device % 2
        rows.append((device, "home_screen", after(), arm, None, after(20)))
        if device != 0:
            rows.append((device, "catalog_screen", after(14 if device != 1 else 14.01), arm, None, after(20)))
    found = {r.step: r for r in app_log.recommender_test_evaluation(spark, write_tables(spark, scratch, app_events=rows)).collect()}
    step = found["catalog_screen"]
    assert (step.devices_a, step.devices_b, step.conv_a, step.conv_b, step.lift) == (4, 4, 0.5, 1, 1)
    assert (step.z, step.p) == pytest.approx((1.632993, 0.102470), abs=1e-6) and (step.verdict, step.expected_met) == ("no difference", False)
    assert (found["cart_screen"].lift, found["cart_screen"].z) == (None, None)


def test_speed_of_answers(spark, scratch):
    hour = 1 / 24
    rows = [
        (1, "question", 10, None, after(), 0, ["SQL ", "sql", None]), (2, "question", None, None, after(), 0, []), (3, "question", 10, None, after(7), 0, ["new"]),
        (4, "answer", 10, 1, after(hour), 0, None), (5, "answer", 11, 1, after(3 * hour), 0, None), (6, "answer", None, 1, after(2 * hour), 0, None),
        (7, "answer", 12, 2, after(7.5), 0, None), (8, "answer", 12, 99, after(8), 0, None),
    ]
    found = {tuple(r) for r in communities.answer_speed_by_tag(spark, write(spark, scratch, "posts", POSTS, rows)).collect()}
    assert found == {("sql", 1, 1, 1.0, 2.0, 2.0), (None, 1, 0, 0.0, None, None)}


def test_authors_by_their_latest_ratings(spark, scratch):
    rows = [
        (1, 1, 1, 1, after(), ["Ann  Lee", "ann lee"]), (2, 1, 1, 5, after(1), ["Ann  Lee", "ann lee"]), (3, 2, 2, 3, after(), [" ANN LEE", "Bo"]),
        (4, 2, 3, 5, after(), ["Bo", " "]), (5, 3, 1, 5, after(), ["Cy"]), (6, 3, 2, None, after(), ["Cy"]), (7, 4, 1, 5, after(), None),
    ]
    found = communities.author_ratings(spark, write(spark, scratch, "book_ratings", RATINGS, rows), min_ratings=2).collect()
    assert {tuple(r) for r in found} == {("ann lee", 2, 2, 2, 4.0, 1), ("bo", 1, 2, 2, 4.0, 1), ("cy", 1, 1, 1, 5.0, None)}


def test_funds_that_invest_together(spark, scratch):
    day = START.date()
    rows = [(1, 1, 10, "ipo", day), (1, 2, 10, "ipo", day), (1, 2, 10, "ipo", day), (2, 1, 20, "closed", day), (2, 2, 20, "closed", after(5).date()),
            (2, 3, 20, "closed", day), (3, 1, 10, "ipo", after(9).date()), (3, None, 10, "ipo", day)]
    found = communities.fund_coinvestments(spark, write(spark, scratch, "fund_investments", INVESTMENTS, rows)).collect()
    assert {tuple(r)[:5] + (r.last_on, round(r.overlap, 6)) for r in found} == {
        (1, 2, 2, 2, 1, after(5).date(), 0.666667), (1, 3, 1, 1, 0, day, 0.333333), (2, 3, 1, 1, 0, after(5).date(), 0.5),
    }


def venue(i, name, chain=1):
    return i, name, "кафе", "Ладомир, Кленовая улица, 5", "d", None, 1.0, 1.0, 4.0, None, None, chain, None


def test_chains_by_linked_spellings(spark, scratch):
    """Each spelling is one edit from the next, so the first and the last belong together."""
    names = ["Кофе Ёж", " кофе  еж", "кофе ежи", "Кофе ежик", "Solo", "Solo", "SOLO", "solo"]
    root = write_tables(spark, scratch, food_places=[venue(i, n) for i, n in enumerate(names)] + [venue(99, "Кофе еж", 0)])
    assert {tuple(r) for r in venues.unify_chain_names(spark, root).collect()} == {("кофе еж", 4, 4, 1), ("solo", 3, 4, 1)}


def test_segments_of_two_features(spark, scratch):
    """Men of one city leave; every third customer does overall."""
    rows = [(i, 1, "A" if i % 2 else "B", "М" if i % 3 else "Ж", 30, 1, None, 1, 1, 1, 1.0, int(i % 2 and i % 3 > 0)) for i in range(12)]
    found = bank.churn_segments(spark, write_tables(spark, scratch, bank_customers=rows)).where("feature_a = 'city' and feature_b = 'gender'")
    assert {(r.value_a, r.value_b): (r.customers, r.churned, r.lift) for r in found.collect()} == {
        ("A", "М"): (4, 4, pytest.approx(3)), ("A", "Ж"): (2, 0, 0), ("B", "М"): (4, 0, 0), ("B", "Ж"): (2, 0, 0),
    }


def test_visitors_far_from_the_others(spark, scratch):
    """Of 100 buyers one orders five times and one spends 1000 at once."""
    day = START.date()
    orders = [(i, i, day, 10.0 if i else 1000.0, "AB"[i % 2]) for i in range(100)] + [(100 + i, 99, day, 10.0, "B") for i in range(4)]
    orders += [(200, 500, day, 9999.0, "A"), (201, 500, day, 9999.0, "B")]  # in both groups, so left out
    root = write_tables(spark, scratch, test_orders=orders, test_visits=[(o[1], day, o[4]) for o in orders])
    found = {tuple(r) for r in webshop_test.abnormal_test_visitors(spark, root).collect()}
    assert found == {(0, "A", 1, 1000.0, "revenue"), (99, "B", 5, 10.0, "orders")}


def test_ranks_without_one_big_task(spark):
    rows = spark.createDataFrame([("a", 3.0), ("b", 5.0), ("c", 5.0), ("d", None), ("e", 1.0)], "k string, v double")
    assert {r.k: r.rank for r in descending_rank(rows, "v").collect()} == {"b": 1, "c": 1, "a": 3, "e": 4, "d": None}
    assert rows.where(F.lit(False)).count() == descending_rank(rows.where(F.lit(False)), "v").count() == 0
