"""The nightly alert job: after each day's deliveries, only the alerts that are new or have grown."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from tillwatch.config import DEFAULT_RULES, RuleConfig
from tillwatch.operators import changes, enrich, events
from tillwatch.plans.alerts import stored_debits
from tillwatch.session import new_run_dir
from tillwatch.sources.store import Store
from tillwatch.sources.tables import read_table, utc_date

NIGHT = "night-"
BEFORE_ALL = dt.date(1000, 1, 1)


def nightly_alert_job(spark: SparkSession, data_dir: str, store_dir: str | None = None, through: dt.date | None = None,
                      cfg: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Add the alerts of all days delivered since the last run, up to ``through``; returns the alert table with ``run_day``.

    A run decodes the new records only, and joins them with the earlier events
    that may share a window with them. It keeps the decoded events for later
    nights. Events and alerts appear at once, so a night that failed can run
    again. Several missed nights are made up for in one run, with the same rows.
    No event is too late.
    """
    store = Store(spark, store_dir or new_run_dir(spark, "nightly_alert_job"), data_dir)
    feeds = [read_table(spark, data_dir, name) for name in ("transaction_feed", "user_feed")]
    day = utc_date(F.unix_millis("timestamp"))
    if through is None:
        newest = [feed.agg(F.max("timestamp").alias("t")).select(utc_date(F.unix_millis("t"))).first()[0] for feed in feeds]
        through = max(filter(None, newest), default=dt.date(1970, 1, 1))
    since = max((dt.date.fromisoformat(run.removeprefix(NIGHT)) for run in store.runs()), default=BEFORE_ALL)
    if through > since:
        instant = lambda date: F.timestamp_seconds(F.lit((date - dt.date(1970, 1, 1)).days * 86_400))
        tx_feed, user_feed = (feed.where((F.col("timestamp") >= instant(since + dt.timedelta(days=1))) & (
            F.col("timestamp") < instant(through + dt.timedelta(days=1)))) for feed in feeds)
        bought = events.decode_transaction_events(tx_feed).withColumn("event_id", day)  # the day travels in the place of the id
        debits = enrich.enrich_transaction_events(bought, stored_debits(spark, data_dir)).select(
            F.col("user_id").alias("key"), "transaction_id", "t_ms", "amount", "origin_country", F.col("event_id").alias("day"))
        signed_up = events.decode_user_events(user_feed).where("ip_address is not null").select(
            F.col("ip_address").alias("key"), F.col("created_ms").alias("t_ms"), "email", day.alias("day"))
        new = {"seen_debits": store.stage(debits), "seen_signups": store.stage(signed_up)}

        def with_history(table: str, size_ms: int) -> DataFrame:
            rows = new[table].rows
            return rows.unionByName(changes.around(store.read(table), rows, size_ms)) if store.has(table) else rows

        after = F.lit(since)
        found = changes.debit_alert_changes(with_history("seen_debits", max(cfg.velocity_window_ms, cfg.geo_window_ms)), after, cfg).unionByName(
            changes.signup_alert_changes(with_history("seen_signups", cfg.signup_window_ms), after, cfg)).unionByName(
            changes.high_value_by_day(new["seen_debits"].rows, cfg))
        store.commit(f"{NIGHT}{through}", append={**new, "nightly_alerts": found})
    return store.read("nightly_alerts")
