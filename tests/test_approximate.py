"""Sketch-based queries stay within their error bounds and keep exact group sets."""

import os

import pytest

from prodlens.plans import app_log, flats, marketing
from tests.oracle import duck_for


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request, data_root):
    root = os.path.join(data_root, request.param)
    return root, duck_for(root)


def test_approx_daily_devices_within_5_percent(spark, dataset):
    root, con = dataset
    exact = {(r[0], r[1]): r[2] for r in con.execute(app_log.EXACT_DAILY_DEVICES_SQL).fetchall()}
    got = {(r.event_date, r.exp_id): r.devices_est for r in app_log.approx_daily_devices(spark, root).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_approx_daily_active_users_within_5_percent(spark, dataset):
    root, con = dataset
    exact = dict(con.execute(
        "SELECT CAST(session_start AS DATE), count(DISTINCT user_id) FROM user_sessions GROUP BY 1"
    ).fetchall())
    got = {r.session_date: r.dau_est for r in marketing.approx_daily_active_users(spark, root).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_approx_price_quantiles_rank_error(spark, dataset):
    root, _ = dataset
    q = flats.approx_price_quantiles(spark, root).collect()
    ads = flats.clean_listings(flats.read_table(spark, root, "flat_ads")).select("locality", "last_price").toPandas()
    assert sum(r.listings for r in q) == len(ads)
    for r in q:
        prices = ads[ads["locality"].isna()] if r.locality is None else ads[ads["locality"] == r.locality]
        values = sorted(prices["last_price"])
        n = len(values)
        assert r.listings == n
        assert r.p25 <= r.p50 <= r.p75
        for est, p in ((r.p25, 0.25), (r.p50, 0.5), (r.p75, 0.75)):
            assert est in values
            lo = sum(v < est for v in values)
            hi = sum(v <= est for v in values)
            # some rank held by the estimate lies within 1% of n of the exact rank p*n
            assert lo - 0.01 * n - 1 <= p * n <= hi + 0.01 * n + 1
