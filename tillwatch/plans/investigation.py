"""Queries for investigators and rule owners: alert cases, linked users and threshold curves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tillwatch.config import DEFAULT_RULES, GEO_VELOCITY, SUSPICIOUS_SIGNUP, VELOCITY, RuleConfig
from tillwatch.operators import groups, investigation
from tillwatch.plans import alerts
from tillwatch.session import new_run_dir
from tillwatch.sources.tables import read_table


def alert_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The overlapping alerts of one user or IP joined into cases, with what they cite."""
    path = f"{new_run_dir(spark, 'alert_cases')}/alerts"  # read several times
    alerts.feed_alerts(spark, data_dir).write.parquet(path)
    return investigation.alert_cases(spark.read.parquet(path), read_table(spark, data_dir, "posted_transactions"))


def linked_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users tied to others by signup IPs or accounts, with their group."""
    users = read_table(spark, data_dir, "app_users")
    return groups.linked_users(groups.signup_ips(alerts.decoded_user_events(spark, data_dir), users).unionByName(groups.shared_accounts(
        read_table(spark, data_dir, "posted_transactions"), read_table(spark, data_dir, "accounts"), users)))


def rule_threshold_curve(spark: SparkSession, data_dir: str, cfg: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """How many alerts, and how many users or IPs, each windowed rule would give at every threshold."""
    debits = alerts.feed_debits(spark, data_dir)
    counted = [(VELOCITY, debits, "transaction_id", cfg.velocity_window_ms), (GEO_VELOCITY, debits, "origin_country", cfg.geo_window_ms),
               (SUSPICIOUS_SIGNUP, alerts.feed_signups(spark, data_dir), "email", cfg.signup_window_ms)]
    first, *rest = (investigation.window_counts(rows, member, size).withColumn("reason", F.lit(reason)) for reason, rows, member, size in counted)
    for counts in rest:
        first = first.unionByName(counts)
    return investigation.threshold_curve(first)
