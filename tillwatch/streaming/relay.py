"""Continuous outbox relay.

The outbox is read as a stream of appended rows. Each micro-batch sends its
unpublished rows not yet sent by an earlier batch: the records are written to
per-topic folders and the sent ids to a ``published`` table, once per batch
id. The outbox as a reader sees it is the stored rows with ``published`` set
for every id in that table. A batch interrupted before its ids were recorded
sends its records again on restart; readers keep one record per id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tillwatch import schemas
from tillwatch.operators import outbox
from tillwatch.streaming.sources import read_batches, write_batch_once

SENT_SCHEMA = "id string, created_at bigint, key string, value string, topic string"
PUBLISHED_SCHEMA = "id string"


def relay_batch(spark: SparkSession, batch: DataFrame, batch_id: int, feeds_root: str,
                published_root: str) -> None:
    sent_before = read_batches(spark, published_root, PUBLISHED_SCHEMA).where(F.col("batch_id") < batch_id)
    records = outbox.records_to_send(batch).join(sent_before.select("id"), "id", "left_anti")
    write_batch_once(spark, records, feeds_root, batch_id, partition_by="topic")
    sent = read_batches(spark, feeds_root, SENT_SCHEMA, batch_id)
    write_batch_once(spark, sent.select("id"), published_root, batch_id)


def start_relay(spark: SparkSession, outbox_path: str, feeds_root: str, published_root: str, checkpoint: str,
                max_files_per_trigger: int | None = None, trigger: dict | None = None):
    reader = spark.readStream.schema(schemas.OUTBOX_EVENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    writer = (reader.parquet(outbox_path).writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: relay_batch(spark, df, bid, feeds_root, published_root)))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def sent_records(spark: SparkSession, feeds_root: str) -> DataFrame:
    """Sent records, one per outbox id (a resent batch repeats ids)."""
    return read_batches(spark, feeds_root, SENT_SCHEMA).drop("batch_id").dropDuplicates(["id"])


def outbox_view(spark: SparkSession, stored: DataFrame, published_root: str) -> DataFrame:
    """The outbox with every sent id marked published."""
    return outbox.mark_published(stored, read_batches(spark, published_root, PUBLISHED_SCHEMA))
