"""Joining decoded transaction events to the stored transactions.

A transaction event carries ids only; amount, type and country come from the
stored transaction. The lookup is an equi-join on the transaction id. Both
sides grow with the data, so no side is forced into a broadcast: the planner
(with AQE) picks a sort-merge join or a broadcast from runtime sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tillwatch.sources.tables import transaction_type_name, with_country_names


def stored_transactions(posted: DataFrame, countries: DataFrame) -> DataFrame:
    """Stored transactions keyed by id, with type and country names."""
    cols = posted.select(
        F.col("id"), F.unix_millis("created_at").alias("created_ms"), "user_id", "account_id",
        "amount", transaction_type_name(F.col("type")).alias("type"), "origin_country")
    return with_country_names(cols, countries, "origin_country")


def stored_debits(posted: DataFrame, countries: DataFrame) -> DataFrame:
    """Stored debits with a user only (``type = 1`` and the null check reach the Parquet scan)."""
    return stored_transactions(posted.where((F.col("type") == 1) & F.col("user_id").isNotNull()), countries)


def enrich_transaction_events(events: DataFrame, stored: DataFrame) -> DataFrame:
    """Replace each decoded event by its stored transaction; misses are dropped.

    User and account are the stored ones, never the event's. Repeated events
    give repeated rows.
    """
    ev = events.select("event_id", "transaction_id", "event_time", "created_ms")
    st = stored.select(F.col("id").alias("_sid"), "user_id", "account_id", "amount", "type",
                       "origin_country")
    return ev.join(st, ev["transaction_id"] == st["_sid"], "inner").select(
        "event_id", "transaction_id", "event_time", "user_id", "account_id", "amount", "type",
        "origin_country", F.col("created_ms").alias("t_ms"))


def debits_by_user(enriched: DataFrame) -> DataFrame:
    """Debits keyed by the stored user, the input of the debit rules."""
    return enriched.where((F.col("type") == "DEBIT") & F.col("user_id").isNotNull()).select(
        F.col("user_id").alias("key"), "transaction_id", "t_ms", "amount", "origin_country")


def debits_from_stored(stored: DataFrame) -> DataFrame:
    """Debits straight from stored history: each stored transaction counts once."""
    return stored.where((F.col("type") == "DEBIT") & F.col("user_id").isNotNull()).select(
        F.col("user_id").alias("key"), F.col("id").alias("transaction_id"),
        F.col("created_ms").alias("t_ms"), "amount", "origin_country")


def event_user_mismatch(events: DataFrame, posted: DataFrame) -> DataFrame:
    """Events whose sender-side user differs from the stored transaction's user."""
    st = posted.select(F.col("id").alias("_sid"), F.col("user_id").alias("stored_user_id"))
    joined = events.join(st, events["transaction_id"] == st["_sid"], "inner")
    return (joined.where(~F.col("user_id").eqNullSafe(F.col("stored_user_id")))
            .select("event_id", "transaction_id", F.col("user_id").alias("event_user_id"),
                    "stored_user_id")
            .dropDuplicates())


def orphan_transaction_events(events: DataFrame, posted: DataFrame) -> DataFrame:
    """Decoded events whose transaction id matches no stored transaction."""
    st = posted.select(F.col("id").alias("_sid"))
    return (events.join(st, events["transaction_id"] == st["_sid"], "left_anti")
            .select("event_id", "transaction_id", "user_id", "event_time")
            .dropDuplicates())


def signups_by_ip(user_events: DataFrame) -> DataFrame:
    """Decoded signup events keyed by the IP exactly as sent; events without an IP are skipped."""
    return user_events.where(F.col("ip_address").isNotNull()).select(
        F.col("ip_address").alias("key"), F.col("created_ms").alias("t_ms"), "email")
