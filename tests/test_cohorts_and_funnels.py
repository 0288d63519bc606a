"""Cohort economics and funnels on small hand-made logs with known answers."""

import pytest
from pyspark.sql import functions as F

from prodlens import session
from prodlens.plans import app_log, marketing
from tests.tables import ts, write_tables


@pytest.fixture(scope="module")
def cohort_root(spark, tmp_path_factory):
    # Three users; u1 arrives by the paid channel 'ads' on 1 January, u2 on the
    # same day, u3 on 3 January.  Spend on 'ads': 10, 7 and 3.
    folder = str(tmp_path_factory.mktemp("cohorts"))
    sessions = [
        (1, "RU", "iPhone", "ads", ts(1, 10), ts(1, 11)),
        (1, "RU", "iPhone", "organic", ts(2, 10), ts(2, 11)),
        (1, "RU", "iPhone", "organic", ts(2, 10), ts(2, 11)),  # repeated row
        (2, "RU", None, " Ads ", ts(1, 12), ts(1, 13)),
        (2, "RU", None, "ads", ts(3, 9), ts(3, 10)),
        (3, "KZ", "PC", "ads", ts(3, 8), ts(3, 9)),
    ]
    orders = [
        (1, ts(1, 10, ), 4.0),
        (1, ts(3, 12), 8.0),
        (1, ts(3, 12), 8.0),  # repeated row
        (3, ts(3, 12), 100.0),
        (9, ts(2, 1), 50.0),  # a buyer without sessions
    ]
    import datetime as dt

    costs = [
        (dt.date(2024, 1, 1), "ads", 10.0),
        (dt.date(2024, 1, 1), "ADS ", 10.0),  # re-sent report
        (dt.date(2024, 1, 2), "ads", 7.0),
        (dt.date(2024, 1, 3), "ads", 3.0),
        (dt.date(2024, 1, 3), "ads", None),
    ]
    return write_tables(spark, folder, user_sessions=sessions, user_orders=orders, ad_costs=costs)


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_retention_ltv_roi_payback(spark, cohort_root):
    h = 3
    ret = marketing.retention_curves(spark, cohort_root, horizon=h)
    pooled = {}
    for r in ret.collect():
        s = pooled.setdefault(r.age, [0, 0])
        s[0] += r.retained
        s[1] += r.cohort_size
    assert [pooled[a][0] / pooled[a][1] for a in range(h)] == pytest.approx([1, 0.5, 0.5])
    conv = _rows(marketing.conversion_curves(spark, cohort_root, horizon=h), "age", "conversion")
    assert [c for _, c in conv] == pytest.approx([0.5, 0.5, 0.5])
    ltv = _rows(marketing.ltv_curves(spark, cohort_root, horizon=h), "age", "ltv")
    assert [v for _, v in ltv] == pytest.approx([2, 2, 6])
    roi = _rows(marketing.roi_curves(spark, cohort_root, horizon=h), "age", "cac", "roi")
    assert [r[1] for r in roi] == pytest.approx([5, 5, 5])
    assert [r[2] for r in roi] == pytest.approx([0.4, 0.4, 1.2])
    pb = marketing.channel_payback(spark, cohort_root, horizon=h).first()
    assert (pb.channel, pb.payback_age, pb.pays_back) == ("ads", 2, True)
    assert pb.loss_per_user == 0.0


def test_cohort_matrix_law(spark, cohort_root):
    m = marketing.cohort_matrix(spark, cohort_root, horizon=3).collect()
    assert len(m) == 3
    by_age = {r.age: r for r in m}
    assert by_age[0].active == by_age[0].cohort_size == 2
    assert (by_age[0].buyers, by_age[0].revenue) == (1, 4.0)
    assert (by_age[2].buyers, by_age[2].revenue) == (1, 8.0)


def test_cac_keeps_spend_without_users(spark, cohort_root):
    rows = {r.dt.day: r for r in marketing.cac_by_channel(spark, cohort_root).collect()}
    assert (rows[1].new_users, rows[1].spend, rows[1].cac) == (2, 10.0, 5.0)
    assert (rows[2].new_users, rows[2].spend, rows[2].cac) == (0, 7.0, None)
    assert (rows[3].new_users, rows[3].cac) == (1, 3.0)


def test_profiles_cost_sums_to_spend(spark, cohort_root):
    prof = marketing.user_profiles(spark, cohort_root).collect()
    assert {r.user_id for r in prof} == {1, 2, 3}
    assert {r.user_id: r.channel for r in prof} == {1: "ads", 2: "ads", 3: "ads"}
    assert {r.user_id: r.payer for r in prof} == {1: True, 2: False, 3: True}
    assert sum(r.acquisition_cost for r in prof if r.first_date.day == 1) == pytest.approx(10.0)


def test_active_users(spark, cohort_root):
    r = marketing.active_user_metrics(spark, cohort_root).first()
    assert (r.dau, r.wau, r.mau) == pytest.approx((5 / 3, 3, 3))


def test_orders_without_sessions(spark, cohort_root):
    rows = marketing.orders_without_sessions(spark, cohort_root).collect()
    assert [(r.user_id, r.orders, r.revenue) for r in rows] == [(9, 1, 50.0)]


@pytest.fixture(scope="module")
def funnel_root(spark, tmp_path_factory):
    # Hours after 2026-08-02 00:00, all devices in arm 301.
    folder = str(tmp_path_factory.mktemp("funnels"))

    def e(dev, name, hour, arm=301):
        return (dev, name, ts(2, hour, month=8, year=2026), arm, "1.0", ts(2, hour + 0.1, month=8, year=2026))

    rows = [
        e(1, "home_screen", 0), e(1, "catalog_screen", 1), e(1, "cart_screen", 2),
        e(1, " Cart_Screen\t", 2),  # same event after name clean-up: a repeated row
        e(2, "catalog_screen", 0), e(2, "home_screen", 1), e(2, "cart_screen", 2),
        e(3, "home_screen", 0), e(3, "catalog_screen", 25),
        e(4, "cart_screen", 0),
        e(5, "home_screen", 0), e(5, "catalog_screen", 0),
        e(6, "home_screen", 0), e(6, "home_screen", 1, arm=302),  # device in two arms: dropped
        e(7, "home_screen", 0, arm=None),  # no arm: dropped
    ]
    return write_tables(spark, folder, app_events=rows)


def test_unordered_and_ordered_funnels(spark, funnel_root):
    un = {r.step: r.devices for r in app_log.unordered_funnel(spark, funnel_root).where("exp_id = 301").collect()}
    assert [un[s] for s in app_log.FUNNEL_STEPS[:3]] == [4, 4, 3]
    od = {r.step: r.devices for r in app_log.ordered_funnel(spark, funnel_root).where("exp_id = 301").collect()}
    assert [od[s] for s in app_log.FUNNEL_STEPS] == [4, 1, 1, 0]


def test_a_busy_device_is_not_gathered_to_find_those_in_two_arms(spark, funnel_root, monkeypatch):
    """The log is joined where it lies; with too many devices for that, the result is the same."""
    few = app_log.devices_in_two_arms(spark, funnel_root)
    plan = few._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    monkeypatch.setattr(app_log, "FEW_DEVICES", 0)
    assert app_log.devices_in_two_arms(spark, funnel_root).collect() == few.collect()


def test_a_larger_log_is_ingested_by_more_tasks(spark, scratch, monkeypatch):
    """Made-up events of one device on one day; each task writes one file."""
    monkeypatch.setattr(session, "ROWS_PER_TASK", 50)
    at = F.expr("timestamp_ntz'2026-08-01 00:00:00' + make_dt_interval(0, 0, 0, id)")
    raw = spark.range(2000).select(
        F.lit(1).cast("long").alias("device_id"), F.lit("home_screen").alias("event_name"), at.alias("event_ts"),
        F.lit(301).alias("exp_id"), F.lit("1.0").alias("app_version"), at.alias("upload_ts"),
    )
    clean = app_log.ingest_events(raw.union(raw), f"{scratch}/events", f"{scratch}/quarantine")
    files = [r["count"] for r in clean.groupBy("_metadata.file_path").count().collect()]
    assert sum(files) == 2000 and max(files) <= 100


def test_devices_in_two_arms_and_audit(spark, funnel_root):
    two = app_log.devices_in_two_arms(spark, funnel_root).collect()
    assert [(r.device_id, r.arms) for r in two] == [(6, [301, 302])]
    audit = {r.rule: r.value for r in app_log.experiment_audit(spark, funnel_root).collect()}
    assert audit["repeated_rows"] == 1
    assert audit["null_arm_rows"] == 1
    assert audit["two_arm_devices"] == 1
    assert audit["rows_before_period"] == 0
