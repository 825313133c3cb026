"""Streaming account provisioning.

Each micro-batch of the user feed is decoded and matched to users by exact
email, and the accounts it opens join the stored accounts table (see ``Store``)
before the next one starts. Users and accounts are read anew for every batch, so
no user is given two accounts, whoever opened the first. A batch is one run of
the store, named after the stream's checkpoint: if it is executed again after a
stop, it adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tillwatch.operators import entities, events
from tillwatch.sources.store import Store
from tillwatch.streaming.sources import feed_stream

OPENED = "opened_accounts"
OPENED_SCHEMA = "user_id string, account_id string, balance double, opened_at timestamp"


def provision_batch(store: Store, batch: DataFrame, run: str) -> None:
    """Open the accounts that a micro-batch calls for; without any, the store stays as it is."""
    if store.includes(run):
        return
    opened = store.stage(entities.provision_accounts(events.decode_user_events(batch), store.read("app_users"), store.read("accounts")))
    if not opened.rows.isEmpty():
        store.commit(run, append={"accounts": entities.new_account_rows(opened.rows), OPENED: opened})


def start_provisioning(store: Store, user_feed_path: str, checkpoint: str, max_files_per_trigger: int | None = None,
                       trigger: dict | None = None):
    source = feed_stream(store.spark, user_feed_path, max_files_per_trigger)
    writer = source.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: provision_batch(store, batch, f"{checkpoint} {batch_id}"))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def opened_accounts(store: Store) -> DataFrame:
    """All accounts that provisioning streams have opened in a store."""
    return store.read(OPENED) if store.has(OPENED) else store.spark.createDataFrame([], OPENED_SCHEMA)
