"""Outbox queries and the relay and backfill jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from tillwatch.config import TRANSACTION_CREATED, TRANSACTION_TOPIC, USER_TOPIC
from tillwatch.functions.ids import uuid_from
from tillwatch.operators import events, outbox
from tillwatch.session import finished_folders, new_run_dir
from tillwatch.sources.tables import read_table


def pending_outbox(spark: SparkSession, data_dir: str, limit: int = 500) -> DataFrame:
    """The next relay batch: the newest unpublished outbox rows, ranked."""
    return outbox.newest_pending(read_table(spark, data_dir, "outbox_events"), limit)


def pending_outbox_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unpublished outbox row, ranked in oldest-first send order."""
    return outbox.all_pending_oldest_first(read_table(spark, data_dir, "outbox_events"))


def outbox_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic, how many outbox rows wait to be relayed and how old the oldest is."""
    return outbox.backlog(read_table(spark, data_dir, "outbox_events"))


def outbox_feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published outbox rows whose event never reached the landed feed of their topic."""
    box = read_table(spark, data_dir, "outbox_events")
    tx = events.decode_transaction_events(read_table(spark, data_dir, "transaction_feed"))
    us = events.decode_user_events(read_table(spark, data_dir, "user_feed"))
    return outbox.missing_from_feeds(box, {TRANSACTION_TOPIC: tx, USER_TOPIC: us})


def relay(spark: SparkSession, box: DataFrame, feed_root: str, snapshot_path: str) -> DataFrame:
    """Send every pending row to its topic's folder, then write the outbox marked published.

    Records land in a new batch folder under ``feed_root``, partitioned by
    ``topic``. The new snapshot is
    derived from the records actually written, so a row counts as published
    only once its record is durable; a rerun on the new snapshot sends nothing.
    """
    batch_dir = f"{feed_root}/batch-{uuid.uuid4().hex}"
    to_send = outbox.records_to_send(box)
    earlier = finished_folders(spark, f"{feed_root}/batch-*")
    if earlier:  # an earlier run may have sent records and stopped before the snapshot
        to_send = to_send.join(spark.read.schema(to_send.schema).parquet(*earlier).select("id"), "id", "left_anti").select(to_send.columns)
    to_send.write.mode("errorifexists").partitionBy("topic").parquet(batch_dir)
    sent = spark.read.schema(to_send.schema).parquet(*earlier, batch_dir)
    outbox.mark_published(box, sent).write.mode("errorifexists").parquet(snapshot_path)
    return sent.select("id", "created_at", "topic", "key", "value")


def outbox_relay_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Relay all unpublished outbox rows, oldest and newest alike, and write the new snapshot."""
    out_dir = out_dir or new_run_dir(spark, "outbox_relay_job")
    box = read_table(spark, data_dir, "outbox_events")
    return relay(spark, box, f"{out_dir}/feeds", f"{out_dir}/outbox_events.parquet")


def transaction_backfill_rows(posted: DataFrame, box: DataFrame, tx_events: DataFrame) -> DataFrame:
    """Outbox rows for stored transactions whose creation event was never queued nor delivered."""
    queued = box.select(F.from_json("payload", "transactionId string")["transactionId"].alias("_tid"))
    delivered = tx_events.select(F.col("transaction_id").alias("_tid"))
    known = queued.unionByName(delivered).where(F.col("_tid").isNotNull())
    missing = posted.join(known, posted["id"] == known["_tid"], "left_anti")
    event_id = uuid_from("transaction-created", F.col("id"))
    created = F.unix_millis("created_at")
    payload = outbox.event_payload([("id", event_id), ("created_at", created),
                                    ("transactionId", F.col("id")), ("accountId", F.col("account_id")),
                                    ("userId", F.col("user_id"))], TRANSACTION_CREATED)
    return missing.select(F.col("id").alias("transaction_id"), event_id.alias("id"),
                          created.alias("created_at"), payload.alias("payload"),
                          F.lit(TRANSACTION_TOPIC).alias("topic"), F.lit(None).cast("string").alias("key"),
                          F.lit(False).alias("published"))


def outbox_backfill_transactions(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                 outbox_table: str | None = None) -> DataFrame:
    """Queue creation events for stored transactions that never had one.

    The new outbox rows are written to ``appended`` under ``out_dir``; with
    ``outbox_table`` (a writable table folder) the outbox is read from it and
    the rows appended to it, so a rerun queues nothing. Returns the new rows.
    """
    out_dir = out_dir or new_run_dir(spark, "outbox_backfill_transactions")
    box = spark.read.parquet(outbox_table) if outbox_table else read_table(spark, data_dir, "outbox_events")
    rows = transaction_backfill_rows(read_table(spark, data_dir, "posted_transactions"), box,
                                     events.decode_transaction_events(read_table(spark, data_dir,
                                                                                 "transaction_feed")))
    rows.write.mode("errorifexists").parquet(f"{out_dir}/appended")
    appended = spark.read.parquet(f"{out_dir}/appended")
    if outbox_table:
        appended.select(*outbox.OUTBOX_COLUMNS).write.mode("append").parquet(outbox_table)
    return appended
