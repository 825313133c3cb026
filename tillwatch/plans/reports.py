"""Alert reports, the whole fraud-alert batch job and approximate screens."""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from tillwatch.config import ALERT_TOPIC, DEFAULT_RULES, REASONS, RuleConfig
from tillwatch.operators import enrich, events, reports, rules
from tillwatch.plans import alerts as alert_plans, feeds
from tillwatch.session import new_run_dir
from tillwatch.sources.tables import decode_transactions, read_table

log = logging.getLogger(__name__)


def fraud_alert_batch(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      cfg: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Raw feeds in, one alert table out, with quarantine, wire records and counts per reason.

    Writes under ``out_dir``: ``transaction_events`` and ``user_events`` (typed
    events and the quarantine with the reason of each rejected record, as the
    partitions ``outcome=events`` and ``outcome=quarantine`` of one write),
    ``alerts`` (the alert table), ``wire`` (alert-topic records keyed by user or
    IP) and ``alert_counts``. The counts are also observed while the alert
    table is written and logged as job metrics. Returns the alert table.
    """
    out_dir = out_dir or new_run_dir(spark, "fraud_alert_batch")
    tx_dir, us_dir = f"{out_dir}/transaction_events", f"{out_dir}/user_events"
    feeds.write_ingest(events.ingest_transaction_feed(read_table(spark, data_dir, "transaction_feed")),
                       feeds.TX_INGEST_COLUMNS, tx_dir)
    feeds.write_ingest(events.ingest_user_feed(read_table(spark, data_dir, "user_feed")),
                       feeds.USER_INGEST_COLUMNS, us_dir)

    tx_events = feeds.ingested_events(spark, feeds.TX_INGEST_COLUMNS, tx_dir).withColumn(
        "event_time", F.timestamp_millis("created_ms"))
    us_events = feeds.ingested_events(spark, feeds.USER_INGEST_COLUMNS, us_dir)
    debits = enrich.debits_by_user(enrich.enrich_transaction_events(
        tx_events, alert_plans.stored_debits(spark, data_dir)))
    alerts = rules.union_alerts(rules.debit_alerts(debits, cfg),
                                rules.signup_alerts(enrich.signups_by_ip(us_events), cfg))

    observed_alerts(alerts, f"{out_dir}/alerts")

    written = spark.read.parquet(f"{out_dir}/alerts")
    reports.wire_records(written).write.mode("errorifexists").parquet(f"{out_dir}/wire")
    reports.counts_by_reason(spark, written).write.mode("errorifexists").parquet(f"{out_dir}/alert_counts")
    return written


def observed_alerts(alerts: DataFrame, path: str) -> dict:
    """Write alerts unchanged, counting them per reason as they pass; the counts are logged as job metrics."""
    observation = Observation("alert_counts")
    alerts.observe(observation, F.count(F.lit(1)).alias("alerts"),
                   *[F.count(F.when(F.col("reason") == r, 1)).alias(r) for r in REASONS]
                   ).write.mode("errorifexists").parquet(path)
    log.info("alert counts: %s", json.dumps(observation.get))
    return observation.get


def batch_alerts(spark: SparkSession, data_dir: str, cfg: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """The batch job's alert rows, computed without writing (for reports over them)."""
    return alert_plans.feed_alerts(spark, data_dir, cfg)


def alert_counts_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts per reason (every reason listed, zero included), as a monitoring tap would count them."""
    out_dir = new_run_dir(spark, "alert_counts")
    observed_alerts(batch_alerts(spark, data_dir), f"{out_dir}/alerts")
    return reports.counts_by_reason(spark, spark.read.parquet(f"{out_dir}/alerts"))


def alert_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts per UTC day and reason, to watch how the rules behave over time."""
    return reports.daily_summary(alert_plans.feed_alerts(spark, data_dir, evidence=False))


def top_alerted_users(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The users with the most distinct transactions cited as alert evidence."""
    return reports.top_alerted_users(batch_alerts(spark, data_dir), n)


def alert_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Debit alerts expanded to one row per cited transaction, with its stored amount and country."""
    return reports.evidence(batch_alerts(spark, data_dir), decode_transactions(spark, data_dir))


def alert_wire_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts serialised for the alert topic: keyed by user, or by IP for signup alerts."""
    path = f"{new_run_dir(spark, ALERT_TOPIC)}/records"
    reports.wire_records(batch_alerts(spark, data_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def user_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user with debits: debit behaviour and alert counts per rule from stored history."""
    return reports.risk_profile(decode_transactions(spark, data_dir),
                                alert_plans.fraud_alerts(spark, data_dir, evidence=False))


def signup_email_screen_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct emails per signup IP and day, flagging IPs near the threshold."""
    return reports.signup_email_screen(events.decode_user_events(read_table(spark, data_dir, "user_feed")))


def debit_amount_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate debit-amount quantiles per country, to tune the high-value threshold."""
    return reports.debit_quantiles(decode_transactions(spark, data_dir))


def daily_debit_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct users debiting each UTC day (HyperLogLog++)."""
    return reports.daily_debit_users(read_table(spark, data_dir, "posted_transactions"))
