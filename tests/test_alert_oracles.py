"""Alert queries against DuckDB range self-joins, on the regular and the odd tables."""

import pytest

from tillwatch.plans import alerts, alerts_sql
from tests.oracle import assert_same, duck

CASES = [
    (alerts.high_value_alerts, alerts_sql.HIGH_VALUE_ALERTS),
    (alerts.velocity_alerts, alerts_sql.VELOCITY_ALERTS),
    (alerts.velocity_alerts_all_windows, alerts_sql.VELOCITY_ALERTS_ALL_WINDOWS),
    (alerts.geo_velocity_alerts, alerts_sql.GEO_VELOCITY_ALERTS),
    (alerts.geo_velocity_alerts_all_windows, alerts_sql.GEO_VELOCITY_ALERTS_ALL_WINDOWS),
    (alerts.signup_alerts, alerts_sql.SIGNUP_ALERTS),
    (alerts.signup_alerts_all_windows, alerts_sql.SIGNUP_ALERTS_ALL_WINDOWS),
    (alerts.feed_alerts, alerts_sql.FEED_ALERTS),
    (alerts.fraud_alerts, alerts_sql.STORED_ALERTS),
    (alerts.sliding_distinct_sets, alerts_sql.SLIDING_DISTINCT_SETS),
    (alerts.enrich_transaction_events, alerts_sql.ENRICH_TRANSACTION_EVENTS),
    (alerts.debits_by_user, alerts_sql.DEBITS_BY_USER),
    (alerts.event_user_mismatch, alerts_sql.EVENT_USER_MISMATCH),
    (alerts.orphan_transaction_events, alerts_sql.ORPHAN_TRANSACTION_EVENTS),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_oracle(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(query(spark, data_dir), duck(data_dir), sql)
