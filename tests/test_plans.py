"""Physical-plan checks: shuffles, scan pushdown and no Python in the batch rules."""

import re

import pytest

from tillwatch.plans import alerts, ledger, outbox, reports


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def scans(plan, table):
    return [line for line in plan.splitlines() if "Scan parquet" in line and f"{table}.parquet" in line]


def test_both_debit_windows_share_one_exchange(spark, sf001):
    from tillwatch.operators import enrich, rules

    debits = enrich.debits_from_stored(alerts.stored_debits(spark, sf001))
    plan = rules.debit_window_alerts(debits)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning\(_k", plan)) == 1


def test_debit_filter_and_projection_reach_the_scan(spark, sf001):
    plan = plan_of(alerts.fraud_alerts(spark, sf001))
    posted = scans(plan, "posted_transactions")
    assert posted and all("EqualTo(type,1)" in line for line in posted)
    assert all("updated_at" not in line.split("ReadSchema")[-1] for line in posted)


@pytest.mark.parametrize("query", [alerts.fraud_alerts, alerts.feed_alerts, alerts.velocity_alerts_all_windows,
                                   alerts.signup_alerts, alerts.processing_time_alerts])
def test_batch_rules_run_without_python_or_cross_products(spark, sf001, query):
    plan = plan_of(query(spark, sf001))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                   "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan


def test_ledger_shuffles_requests_once_by_user(spark, sf001):
    plan = ledger.apply_ledger(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning\(user_id", plan)) == 1
    assert "MapInPandas" in plan


@pytest.mark.parametrize("query,table", [(alerts.feed_alerts, "transaction_feed"),
                                         (alerts.fraud_alerts, "posted_transactions"),
                                         (alerts.velocity_alerts_all_windows, "transaction_feed"),
                                         (alerts.geo_velocity_alerts_all_windows, "transaction_feed"),
                                         (alerts.signup_alerts_all_windows, "user_feed")])
def test_rules_read_their_input_once(spark, sf001, query, table):
    plan = plan_of(query(spark, sf001)).split("== Initial Plan ==")[-1]
    assert len(scans(plan, table)) == 1


def test_outbox_reconciliation_reads_the_outbox_once(spark, sf001):
    plan = plan_of(outbox.outbox_feed_reconciliation(spark, sf001)).split("== Initial Plan ==")[-1]
    assert len(scans(plan, "outbox_events")) == 1


def test_counting_reports_collect_no_ids_of_geographic_windows(spark, sf001):
    assert "geo_transaction_id" in plan_of(alerts.feed_alerts(spark, sf001))
    for report in (reports.alert_daily_summary, reports.user_risk_profile):
        assert "geo_transaction_id" not in plan_of(report(spark, sf001))


@pytest.fixture
def small_broadcasts(spark, tmp_path):
    """Made-up feeds and stored tables of some 100 KB, in a session that broadcasts up to 10 KB."""
    event = "to_json(named_struct('id', uuid(), 'transactionId', uuid(), 'userId', uuid(), 'created_at', id))"
    feed = ["id AS offset", "0 AS partition", "'events' AS topic", "string(NULL) AS key", f"{event} AS value", "now() AS timestamp"]
    tables = {
        "transaction_feed": feed, "user_feed": feed, "countries": ["smallint(id) AS ordinal", "string(id) AS name"],
        "posted_transactions": ["uuid() AS id", "now() AS created_at", "now() AS updated_at", "uuid() AS user_id", "uuid() AS account_id",
                                "double(id) AS amount", "1S AS type", "1S AS origin_country"],
        "outbox_events": ["uuid() AS id", "id AS created_at", "uuid() AS payload", "'user-events' AS topic", "string(NULL) AS key", "true AS published"]}
    for table, columns in tables.items():
        spark.range(3 if table == "countries" else 3000).coalesce(1).selectExpr(*columns).write.parquet(f"{tmp_path}/{table}.parquet")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")
    yield str(tmp_path)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.mark.parametrize("query,key", [
    (alerts.enrich_transaction_events, "transaction_id"),
    (alerts.event_user_mismatch, "transaction_id"),
    (outbox.outbox_feed_reconciliation, "topic"),
    (alerts.debits_by_user, "transaction_id"),
    (reports.alert_evidence, "transaction_id"),
])
def test_decoded_feeds_are_not_taken_for_small_tables(spark, small_broadcasts, query, key):
    plan = plan_of(query(spark, small_broadcasts))
    assert re.search(rf"SortMergeJoin \[{key}", plan) and not re.search(rf"BroadcastHashJoin \[{key}", plan)


def test_citations_of_alerts_are_not_sorted(spark, small_broadcasts):
    assert re.search(r"ShuffledHashJoin \[transaction_id\S*\], \[_tid\S*\], LeftOuter, BuildRight", plan_of(reports.alert_evidence(spark, small_broadcasts)))
