"""Feed decoding, routing and feed-health reports.

All functions take landed feed DataFrames (``offset, partition, topic, key,
value, timestamp``) and parse each JSON value once. Records that fail a check
are never dropped silently: the ingest functions keep them with the first
failing reason, and the decode functions are the ``OK`` subset of those.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from tillwatch.config import TRANSACTION_CREATED, USER_CREATED
from tillwatch.functions import json_events as je
from tillwatch.session import checkpoint_root

POSITION = ["topic", "partition", "offset"]
FEED_COLUMNS = [*POSITION, "timestamp", "value"]


def ingest_transaction_feed(feed: DataFrame) -> DataFrame:
    """One row per feed record with its status and, when OK, the typed event fields.

    The raw ``value`` is kept so rejected records can be quarantined as landed.
    """
    parsed = je.with_envelope(feed.select(*FEED_COLUMNS), je.TRANSACTION_EVENT_FIELDS)
    st = je.status(F.col("_env"), TRANSACTION_CREATED, require_transaction_id=True)
    ok = F.col("status") == F.lit(je.OK)
    e = F.col("_env")
    return je.with_typed_fields(parsed.withColumn("status", st), FEED_COLUMNS, [
        F.col("status"),
        F.when(ok, je.scalar_text(e["id"])).alias("event_id"),
        F.when(ok, je.string_value(e["transactionId"])).alias("transaction_id"),
        F.when(ok, je.scalar_text(e["accountId"])).alias("account_id"),
        F.when(ok, je.scalar_text(e["userId"])).alias("user_id"),
        F.when(ok, je.long_value(e["created_at"])).alias("created_ms"),
    ])


def ingest_user_feed(feed: DataFrame) -> DataFrame:
    """One row per user feed record with its status and, when OK, the typed event fields."""
    parsed = je.with_envelope(feed.select(*FEED_COLUMNS), je.USER_EVENT_FIELDS)
    st = je.status(F.col("_env"), USER_CREATED, require_transaction_id=False)
    ok = F.col("status") == F.lit(je.OK)
    e = F.col("_env")
    return je.with_typed_fields(parsed.withColumn("status", st), FEED_COLUMNS, [
        F.col("status"),
        F.when(ok, je.scalar_text(e["id"])).alias("event_id"),
        F.when(ok, je.scalar_text(e["email"])).alias("email"),
        F.when(ok, je.scalar_text(e["ipAddress"])).alias("ip_address"),
        F.when(ok, je.long_value(e["created_at"])).alias("created_ms"),
    ])


def decode_transaction_events(feed: DataFrame) -> DataFrame:
    """Typed TransactionCreatedEvent rows; malformed, foreign and incomplete records dropped."""
    return (ingest_transaction_feed(feed).where(F.col("status") == je.OK)
            .select("topic", "partition", "offset", "timestamp", "event_id", "transaction_id",
                    "account_id", "user_id", F.timestamp_millis("created_ms").alias("event_time"),
                    "created_ms"))


def decode_user_events(feed: DataFrame) -> DataFrame:
    """Typed UserCreatedEvent rows; malformed and foreign records dropped."""
    return (ingest_user_feed(feed).where(F.col("status") == je.OK)
            .select("topic", "partition", "offset", "timestamp", "event_id", "email", "ip_address",
                    F.timestamp_millis("created_ms").alias("event_time"), "created_ms"))


def route_by_event_type(feed: DataFrame, event_name: str) -> DataFrame:
    """Keep the records whose ``event`` tag is exactly ``event_name``; no other field is read."""
    return (je.with_envelope(feed, ("event",)).where(je.event_tag(F.col("_env")) == F.lit(event_name))
            .select("topic", "partition", "offset", "value"))


def event_census(feeds: list[DataFrame]) -> DataFrame:
    """Records and distinct event ids per (topic, event tag), each landed position counted once."""
    env = F.col("_env")
    tagged = [je.with_envelope(f.select("topic", "partition", "offset", "value"), ("id", "event"))
              .select("topic", "partition", "offset", je.event_tag(env).alias("event_tag"),
                      F.when(je.is_object(env), je.string_value(env["id"])).alias("event_id"))
              for f in feeds]
    allrec = reduce(DataFrame.unionByName, tagged)
    # Landed copies share their position and their value, so one row per position is exact.
    positions = allrec.dropDuplicates(POSITION)
    return positions.groupBy("topic", "event_tag").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("event_id").alias("distinct_event_ids"))


def decoded_events(transaction_feed: DataFrame, user_feed: DataFrame) -> DataFrame:
    """Decoded events of both feeds in one shape: position, append time, event id and time."""
    cols = ["topic", "partition", "offset", "timestamp", "event_id", "created_ms"]
    return decode_transaction_events(transaction_feed).select(*cols).unionByName(
        decode_user_events(user_feed).select(*cols))


def redeliveries(transaction_feed: DataFrame, user_feed: DataFrame) -> DataFrame:
    """Events delivered at two or more distinct positions of their topic."""
    ev = decoded_events(transaction_feed, user_feed).where(F.col("event_id").isNotNull())
    return (ev.groupBy("topic", "event_id")
            .agg(F.countDistinct("partition", "offset").alias("deliveries"),
                 F.min("timestamp").alias("first_append"),
                 F.max("timestamp").alias("last_append"))
            .where(F.col("deliveries") >= 2))


def delivery_delay(transaction_feed: DataFrame, user_feed: DataFrame,
                   late_after_ms: int = 60_000) -> DataFrame:
    """Hourly delivery delay per topic: events, late events and the largest delay."""
    ev = decoded_events(transaction_feed, user_feed).dropDuplicates(POSITION)
    append_ms = F.unix_millis("timestamp")
    ev = ev.select("topic", (append_ms - F.col("created_ms")).alias("delay_ms"),
                   F.timestamp_millis(F.floor(append_ms / 3_600_000) * 3_600_000).alias("hour"))
    return ev.groupBy("topic", "hour").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("delay_ms") > late_after_ms, 1)).alias("late_events"),
        F.max("delay_ms").alias("max_delay_ms"))


def since_offsets(feed: DataFrame, offsets: Mapping[int, int]) -> DataFrame:
    """Records at or after a saved per-partition position.

    The position becomes a plain predicate on ``partition`` and ``offset``, so
    it is pushed into the Parquet scan and skips row groups already read. A
    partition missing from the map is read from its earliest record.
    """
    if not offsets:
        return feed
    parts = [(F.col("partition") == F.lit(int(p))) & (F.col("offset") >= F.lit(int(o)))
             for p, o in sorted(offsets.items())]
    unknown = ~F.col("partition").isin([int(p) for p in offsets])
    return feed.where(reduce(lambda a, b: a | b, parts, unknown))


def delivery_watermarks(events: DataFrame, grace_ms: int = 0) -> DataFrame:
    """Per topic and delivery period, the newest event time of earlier periods minus ``grace_ms``."""
    newest = events.groupBy("topic", "period_ms").agg(F.max("created_ms").alias("_newest"))
    earlier = Window.partitionBy("topic").orderBy("period_ms").rowsBetween(Window.unboundedPreceding, -1)
    return newest.select("topic", "period_ms",
                         (F.max("_newest").over(earlier) - F.lit(grace_ms)).alias("watermark_ms"))


def delivery_period(trigger_ms: int) -> Column:
    """The start of the period of broker append time that a record was delivered in."""
    return (F.floor(F.unix_millis("timestamp") / F.lit(trigger_ms)) * F.lit(trigger_ms)).cast("long").alias("period_ms")


def late_by_delivery_hour(transaction_feed: DataFrame, user_feed: DataFrame, grace_ms: int = 0,
                          trigger_ms: int = 3_600_000) -> DataFrame:
    """Per topic and delivery period, the events a watermarked stream would drop as late.

    The stream is taken to run one micro-batch per ``trigger_ms`` of broker
    append time. Its watermark in a period is the newest event time the topic
    delivered in earlier periods, minus ``grace_ms``; an event at or before it
    is late. Each landed position counts once. Two passes over the events: one
    for the newest event time per period (combined map-side), one to count
    against the marks, which hold one row per topic and period. The feeds are
    parsed once: the three columns both passes need are checkpointed first.
    """
    checkpoint_root(transaction_feed.sparkSession)
    ev = decoded_events(transaction_feed, user_feed).dropDuplicates(POSITION)
    ev = ev.select("topic", delivery_period(trigger_ms), "created_ms").checkpoint(eager=True)
    marks = delivery_watermarks(ev, grace_ms)
    late = F.col("created_ms") <= F.col("watermark_ms")
    return ev.join(marks, ["topic", "period_ms"]).groupBy("topic", "period_ms", "watermark_ms").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(late, 1)).alias("late_events"),
        F.max(F.when(late, F.col("watermark_ms") - F.col("created_ms"))).alias("max_behind_ms"),
    ).select("topic", F.timestamp_millis("period_ms").alias("hour"), "events", "late_events",
             F.timestamp_millis("watermark_ms").alias("watermark"), "max_behind_ms")


def late_events(transaction_feed: DataFrame, user_feed: DataFrame, grace_ms: int = 0,
                trigger_ms: int = 3_600_000) -> DataFrame:
    """The decoded events that ``late_by_delivery_hour`` counts as late, with the watermark each one missed."""
    checkpoint_root(transaction_feed.sparkSession)
    ev = decode_transaction_events(transaction_feed).unionByName(decode_user_events(user_feed), allowMissingColumns=True)
    ev = ev.select(delivery_period(trigger_ms), "topic", "event_id", "transaction_id", "email", "ip_address",
                   "event_time", "created_ms").checkpoint(eager=True)
    return ev.join(delivery_watermarks(ev, grace_ms), ["topic", "period_ms"]).where("created_ms <= watermark_ms")


def end_offsets(feed: DataFrame) -> DataFrame:
    """The position following the last record of each partition."""
    return feed.groupBy("partition").agg((F.max("offset") + 1).alias("offset"))
