"""Alert queries: the four rules over the feeds or over stored history.

Each function takes a session and the folder holding the tables and returns
a DataFrame; nothing here collects to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tillwatch.config import DEFAULT_RULES, RuleConfig
from tillwatch.operators import enrich, events, rules
from tillwatch.operators.windows import Frame, sliding_sets
from tillwatch.sources.tables import read_table


def decoded_transaction_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed transaction events of the landed feed; rejected records dropped."""
    return events.decode_transaction_events(read_table(spark, data_dir, "transaction_feed"))


def decoded_user_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed signup events of the landed feed; rejected records dropped."""
    return events.decode_user_events(read_table(spark, data_dir, "user_feed"))


def stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored transactions keyed by id with type and country names, the lookup of the feed."""
    return enrich.stored_transactions(read_table(spark, data_dir, "posted_transactions"),
                                      read_table(spark, data_dir, "countries"))


def enriched_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded transaction events replaced by their stored transactions, with event times."""
    return enrich.enrich_transaction_events(decoded_transaction_events(spark, data_dir),
                                            stored(spark, data_dir))


def stored_debits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored debits with a user, the debit filter pushed to the scan."""
    return enrich.stored_debits(read_table(spark, data_dir, "posted_transactions"),
                                read_table(spark, data_dir, "countries"))


def feed_debits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched debit events; only stored debits enter the join, filtered at the scan."""
    return enrich.debits_by_user(enrich.enrich_transaction_events(decoded_transaction_events(spark, data_dir),
                                                                  stored_debits(spark, data_dir)))


def feed_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded signup events keyed by client IP, the input of the signup rule."""
    return enrich.signups_by_ip(decoded_user_events(spark, data_dir))


def enrich_transaction_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded transaction events replaced by their stored transactions."""
    return enriched_events(spark, data_dir).drop("t_ms")


def debits_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched debits keyed by the stored user."""
    return feed_debits(spark, data_dir)


def event_user_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction events whose sender-side user differs from the stored transaction's user."""
    return enrich.event_user_mismatch(decoded_transaction_events(spark, data_dir),
                                      read_table(spark, data_dir, "posted_transactions"))


def orphan_transaction_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded transaction events that match no stored transaction and so reach no rule."""
    return enrich.orphan_transaction_events(decoded_transaction_events(spark, data_dir),
                                            read_table(spark, data_dir, "posted_transactions"))


def high_value_alerts(spark: SparkSession, data_dir: str, cfg: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """One alert per debit strictly above the high-value threshold."""
    return rules.high_value_alerts(feed_debits(spark, data_dir), cfg)


def velocity_alerts(spark: SparkSession, data_dir: str, cfg: RuleConfig = DEFAULT_RULES,
                    windows: str = "trailing") -> DataFrame:
    """Users with five or more distinct debits within a minute, per trailing window."""
    return rules.velocity_alerts(feed_debits(spark, data_dir), cfg, windows)


def velocity_alerts_all_windows(spark: SparkSession, data_dir: str,
                                cfg: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Velocity alerts on every trailing and following window."""
    return velocity_alerts(spark, data_dir, cfg, "all")


def geo_velocity_alerts(spark: SparkSession, data_dir: str, cfg: RuleConfig = DEFAULT_RULES,
                        windows: str = "trailing") -> DataFrame:
    """Users with debits from two or more countries within thirty minutes, per trailing window."""
    return rules.geo_velocity_alerts(feed_debits(spark, data_dir), cfg, windows)


def geo_velocity_alerts_all_windows(spark: SparkSession, data_dir: str,
                                    cfg: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Geographic-velocity alerts on every trailing and following window."""
    return geo_velocity_alerts(spark, data_dir, cfg, "all")


def signup_alerts(spark: SparkSession, data_dir: str, cfg: RuleConfig = DEFAULT_RULES,
                  windows: str = "trailing") -> DataFrame:
    """Client IPs with three or more distinct signup emails within a day, per trailing window."""
    return rules.signup_alerts(feed_signups(spark, data_dir), cfg, windows)


def signup_alerts_all_windows(spark: SparkSession, data_dir: str,
                              cfg: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Suspicious-signup alerts on every trailing and following one-day window."""
    return signup_alerts(spark, data_dir, cfg, "all")


def feed_alerts(spark: SparkSession, data_dir: str, cfg: RuleConfig = DEFAULT_RULES,
                evidence: bool = True) -> DataFrame:
    """All four rules over the feeds: enriched debits and decoded signups, trailing windows."""
    return rules.union_alerts(rules.debit_alerts(feed_debits(spark, data_dir), cfg, evidence),
                              rules.signup_alerts(feed_signups(spark, data_dir), cfg))


def fraud_alerts(spark: SparkSession, data_dir: str, cfg: RuleConfig = DEFAULT_RULES,
                 evidence: bool = True) -> DataFrame:
    """The four rules over stored history: debit rules on stored transactions, signup rule on the feed."""
    debits = enrich.debits_from_stored(stored_debits(spark, data_dir))
    return rules.union_alerts(rules.debit_alerts(debits, cfg, evidence),
                              rules.signup_alerts(feed_signups(spark, data_dir), cfg))


def sliding_distinct_sets(spark: SparkSession, data_dir: str, size_ms: int = 300_000,
                          cfg: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Distinct transaction ids and country ordinals per user over trailing windows, no threshold."""
    posted = read_table(spark, data_dir, "posted_transactions")
    rows = posted.where(F.col("user_id").isNotNull()).select(
        "user_id", F.unix_millis("created_at").alias("t_ms"), "id", "origin_country")
    f = Frame("w", size_ms, ("id", "origin_country"))
    sets = sliding_sets(rows, "user_id", "t_ms", [f], bucket_ms=cfg.bucket_ms(size_ms))
    return sets.select("user_id", "window_end_ms", F.col("w_id").alias("ids"),
                       F.col("w_origin_country").alias("countries"))


def processing_time_alerts(spark: SparkSession, data_dir: str, cfg: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """The windowed rules on consumption time instead of event time.

    Each record is timed by when a consumer keeping up with the topic reads it:
    its broker append time. A backlog delivered late is then judged by arrival
    (bursts of redelivered or delayed events look like velocity), which is what
    a wall-clock consumer sees. In a live stream the same choice is the
    micro-batch's processing time.
    """
    tx = decoded_transaction_events(spark, data_dir).withColumn("created_ms", F.unix_millis("timestamp"))
    debits = enrich.debits_by_user(enrich.enrich_transaction_events(tx, stored_debits(spark, data_dir)))
    us = decoded_user_events(spark, data_dir).withColumn("created_ms", F.unix_millis("timestamp"))
    return rules.union_alerts(rules.debit_window_alerts(debits, cfg),
                              rules.signup_alerts(enrich.signups_by_ip(us), cfg))
