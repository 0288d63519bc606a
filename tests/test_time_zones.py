"""Wall-clock semantics: results do not depend on the session time zone."""

import os

import pytest

from prodlens.plans import app_log, cards, marketing
from prodlens.streaming import app_log_streams
from tests.oracle import assert_same, duck_for

CASES = [
    (app_log.experiment_audit, app_log.EXPERIMENT_AUDIT_SQL),
    (app_log.aab_font_test, app_log.AAB_FONT_TEST_SQL),
    (app_log.daily_unique_devices, app_log.DAILY_UNIQUE_DEVICES_SQL),
    (marketing.ingest_user_sessions, marketing.INGEST_USER_SESSIONS_SQL),
    (marketing.spend_by_channel, marketing.SPEND_BY_CHANNEL_SQL),
    (cards.card_visits_by_age, cards.CARD_VISITS_BY_AGE_SQL),
    (app_log_streams.late_upload_monitor, app_log_streams.LATE_UPLOAD_MONITOR_SQL),
]


@pytest.fixture()
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_same_result_in_another_zone(new_york, data_root, query, sql):
    root = os.path.join(data_root, "sf0.01")
    assert_same(query(new_york, root), sql, duck_for(root))
