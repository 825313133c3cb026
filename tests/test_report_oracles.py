"""Alert reports against DuckDB, and the approximate screens against exact counts."""

import math

import pytest

from tillwatch.plans import reports, reports_sql
from tests.oracle import assert_same, duck

CASES = [
    (reports.fraud_alert_batch, reports_sql.FRAUD_ALERT_BATCH),
    (reports.alert_counts_by_reason, reports_sql.ALERT_COUNTS_BY_REASON),
    (reports.alert_daily_summary, reports_sql.ALERT_DAILY_SUMMARY),
    (reports.top_alerted_users, reports_sql.TOP_ALERTED_USERS),
    (reports.alert_evidence, reports_sql.ALERT_EVIDENCE),
    (reports.user_risk_profile, reports_sql.USER_RISK_PROFILE),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_oracle(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(query(spark, data_dir), duck(data_dir), sql)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_wire_records_parse_back(spark, request, which):
    import json
    data_dir = request.getfixturevalue(which)
    con = duck(data_dir)
    got = sorted((r.record_key or "", json.dumps(json.loads(r.value), sort_keys=True))
                 for r in reports.alert_wire_records(spark, data_dir).collect())
    want = sorted((k or "", json.dumps(json.loads(v), sort_keys=True))
                  for k, v in con.sql(reports_sql.ALERT_WIRE_RECORDS).fetchall())
    assert got == want
    assert all(list(json.loads(r.value)) == ["userId", "reason", "relatedTransactions", "relatedEmails",
                                               "relatedLocations"]
               for r in reports.alert_wire_records(spark, data_dir).limit(50).collect())


def test_signup_screen_within_tolerance(spark, sf001):
    con = duck(sf001)
    got = {(r.ip_address, str(r.day)): (r.events, r.est_emails, r.flagged)
           for r in reports.signup_email_screen_approx(spark, sf001).collect()}
    exact = con.sql("""
        WITH e AS (SELECT try(json(value)) j FROM user_feed),
        d AS (SELECT j->>'ipAddress' AS ip, CAST(make_timestamp(CAST(j->>'created_at' AS BIGINT) * 1000) AS DATE) AS d_day,
                     j->>'email' AS email FROM e
              WHERE json_type(j) = 'OBJECT' AND json_type(j->'event') = 'VARCHAR' AND j->>'event' = 'UserCreatedEvent'
                AND json_type(j->'created_at') IN ('UBIGINT', 'BIGINT'))
        SELECT ip, CAST(d_day AS VARCHAR), count(*), count(DISTINCT email) FROM d WHERE ip IS NOT NULL GROUP BY ALL
    """).fetchall()
    assert len(got) == len(exact)
    for ip, day, n, emails in exact:
        events, est, flagged = got[(ip, day)]
        assert events == n
        assert abs(est - emails) <= max(1, 0.05 * emails)
        assert flagged == (est >= 3)


def test_daily_debit_users_within_tolerance(spark, sf001):
    con = duck(sf001)
    got = {str(r.day): (r.debits, r.est_users) for r in reports.daily_debit_users_approx(spark, sf001).collect()}
    exact = con.sql("""SELECT CAST(CAST(created_at AS DATE) AS VARCHAR), count(*), count(DISTINCT user_id)
                       FROM posted_transactions WHERE type = 1 AND user_id IS NOT NULL GROUP BY 1""").fetchall()
    assert len(got) == len(exact)
    for day, n, users in exact:
        debits, est = got[day]
        assert debits == n and abs(est - users) <= max(1, 0.02 * users)


def test_debit_quantiles_within_rank_tolerance(spark, sf001):
    con = duck(sf001)
    amounts = {}
    for c, amt in con.sql("""SELECT c.name, p.amount FROM posted_transactions p JOIN countries c
                             ON c.ordinal = p.origin_country WHERE p.type = 1""").fetchall():
        amounts.setdefault(c, []).append(amt)
    rows = reports.debit_amount_quantiles_approx(spark, sf001).collect()
    assert len(rows) == len(amounts)
    for r in rows:
        xs = sorted(amounts[r.origin_country])
        n = len(xs)
        assert r.debits == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            want = math.ceil(q * n)
            tol = max(1, 0.01 * n)
            lo = sum(1 for x in xs if x < v) + 1
            hi = sum(1 for x in xs if x <= v)
            assert lo - tol <= want <= hi + tol, (r.origin_country, q, v)
