"""Nightly changes, alert cases, linked users and threshold curves against plain loops over the same rows."""

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tillwatch.operators import groups
from tillwatch.plans import alerts, investigation, nightly
from tillwatch.schemas import ALERT_COLUMNS
from tillwatch.sources.tables import read_table


@pytest.fixture(scope="module")
def data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="module")
def alert_rows(spark, data):
    return alerts.feed_alerts(spark, data).collect()


def plain(row, columns=ALERT_COLUMNS):
    return tuple(tuple(row[c]) if isinstance(row[c], list) else row[c] for c in columns)


def test_nights_add_up_to_the_batch_alerts(spark, data, alert_rows, tmp_path):
    whole = nightly.nightly_alert_job(spark, data, str(tmp_path / "whole")).collect()
    assert Counter(plain(r) for r in whole if r.reason == "HIGH_TRANSACTION_VALUE") == Counter(
        plain(r) for r in alert_rows if r.reason == "HIGH_TRANSACTION_VALUE")
    latest = {}
    for row in sorted((r for r in whole if r.reason != "HIGH_TRANSACTION_VALUE"), key=lambda r: r.run_day):
        key = (row.reason, row.key, row.window_end)
        assert key not in latest or latest[key][0] < row.run_day and latest[key][1] != plain(row)
        latest[key] = (row.run_day, plain(row))
    assert Counter(row for _, row in latest.values()) == Counter(plain(r) for r in alert_rows if r.reason != "HIGH_TRANSACTION_VALUE")

    days = sorted({r.run_day for r in whole})
    for through in (days[len(days) // 3], days[len(days) // 2], days[len(days) // 2] + dt.timedelta(days=1), None, None):
        steps = nightly.nightly_alert_job(spark, data, str(tmp_path / "steps"), through)
    columns = ["run_day", *ALERT_COLUMNS]
    assert Counter(plain(r, columns) for r in steps.collect()) == Counter(plain(r, columns) for r in whole)


def test_a_night_reports_what_its_records_change(spark, data, tmp_path):
    day = dt.date(2026, 2, 14)
    end = F.timestamp_seconds(F.lit((day - dt.date(1970, 1, 1)).days * 86_400))
    states = []
    for name, until in (("before", end), ("after", end + F.expr("interval 1 day"))):
        for table in ("transaction_feed", "user_feed", "posted_transactions", "countries"):
            rows = read_table(spark, data, table)
            (rows.where(F.col("timestamp") < until) if table.endswith("feed") else rows).write.parquet(str(tmp_path / name / f"{table}.parquet"))
        states.append(Counter(map(plain, alerts.feed_alerts(spark, str(tmp_path / name)).collect())))
    found = nightly.nightly_alert_job(spark, data, through=day).where(F.col("run_day") == F.lit(day)).collect()
    assert found and Counter(map(plain, found)) == states[1] - states[0]


def test_cases_join_overlapping_alerts(spark, data, alert_rows):
    amounts = {r.id: r.amount for r in read_table(spark, data, "posted_transactions").collect()}
    subjects = defaultdict(list)
    for row in alert_rows:
        subjects["IP" if row.reason == "SUSPICIOUS_SIGNUP" else "USER", row.key].append(row)
    expected = []
    for subject, rows in subjects.items():
        cases = []
        for row in sorted(rows, key=lambda r: r.window_start):
            if not cases or row.window_start > max(r.window_end for r in cases[-1]):
                cases.append([])
            cases[-1].append(row)
        for case in cases:
            members = [{m for r in case for m in r[f"related_{kind}"]} for kind in ("transactions", "emails", "locations")]
            expected.append((*subject, case[0].window_start, max(r.window_end for r in case), tuple(sorted({r.reason for r in case})),
                             *map(len, members), round(sum(amounts[t] for t in members[0]), 2)))
    found = investigation.alert_cases(spark, data)
    assert Counter(plain(r, found.columns) for r in found.collect()) == Counter(expected)


def test_linked_users(spark, data):
    links = groups.signup_ips(alerts.decoded_user_events(spark, data), read_table(spark, data, "app_users")).unionByName(groups.shared_accounts(
        *(read_table(spark, data, t) for t in ("posted_transactions", "accounts", "app_users")))).collect()
    group = {r.user_id: {r.user_id} for r in links}
    first = {}
    for row in links:
        one, other = group[row.user_id], group[first.setdefault(row.token, row.user_id)]
        if one is not other:
            one |= other
            group.update((user, one) for user in other)
    expected = {(user, min(g), len(g)) for user, g in group.items() if len(g) > 1}
    assert expected and {tuple(r) for r in investigation.linked_user_groups(spark, data).collect()} == expected


def test_groups_of_a_long_chain(spark):
    links = spark.range(1, 100).select(F.format_string("%03d", F.col("id") * 37 % 101).alias("a"), F.format_string("%03d", (F.col("id") - 1) * 37 % 101).alias("b"))
    found = groups.connected_groups(links).collect()
    assert len(found) == 100 and {r.group for r in found} == {min(r.node for r in found)}
    assert groups.connected_groups(links.where("false")).count() == 0


def test_threshold_curve(spark, data, alert_rows):
    found = {(r.reason, r.threshold): (r.alerts, r["keys"]) for r in investigation.rule_threshold_curve(spark, data).collect()}
    for reason, threshold in (("HIGH_TRANSACTION_VELOCITY", 5), ("IMPOSSIBLE_GEOGRAPHIC_VELOCITY", 2), ("SUSPICIOUS_SIGNUP", 3)):
        rows = [r for r in alert_rows if r.reason == reason]
        assert found.get((reason, threshold), (0, 0)) == (len(rows), len({r.key for r in rows}))
    windows = []
    for reason, rows, member, size in (("HIGH_TRANSACTION_VELOCITY", alerts.feed_debits(spark, data), "transaction_id", 60_000),
                                       ("SUSPICIOUS_SIGNUP", alerts.feed_signups(spark, data), "email", 86_400_000)):
        keyed = defaultdict(list)
        for row in rows.collect():
            keyed[row.key].append((row.t_ms, row[member]))
        windows += [(reason, key, len({m for t, m in seen if m is not None and end - size <= t <= end}))
                    for key, seen in keyed.items() for end in {t for t, _ in seen}]
    expected = {(reason, n): (len(hits := [k for r, k, m in windows if r == reason and m >= n]), len(set(hits)))
                for reason, _, largest in windows for n in range(1, largest + 1)}
    assert {k: v for k, v in found.items() if k[0] != "IMPOSSIBLE_GEOGRAPHIC_VELOCITY"} == expected
