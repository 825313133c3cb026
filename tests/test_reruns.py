"""Jobs and micro-batches that are repeated after a failure, on rows made up for the test."""

import os
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tillwatch import session
from tillwatch.functions import json_events as je
from tillwatch.plans import ledger, outbox
from tillwatch.sources.tables import read_table


@pytest.mark.parametrize("text, good", [
    ('{"id": "a"}', True), (' {"id": null} ', True), ("{}", True), ("{'id': 'a'}", False), ('{"id": "a"} x', False),
    ('{"id": "a"}{"id": "b"}', False), ('{"id": "a"},{"id": "b"}', False), ('[{"id": "a"}]', False), ('{"id": NaN}', False),
    ('{"id":"a"}]', False), ('{"id":"a"}] x', False), ('{"id":"a"}],[', False), ("null", False), ("7", False), ("", False), ('{"id": "a"', False)])
def test_only_one_json_object_is_accepted(spark, text, good):
    row = spark.createDataFrame([(text,)], "value string").transform(je.with_envelope, ["id"])
    assert row.select(je.is_object(F.col("_env"))).first()[0] is good


def test_posting_twice_stores_each_transaction_once(spark, tmp_path):
    data, table = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), str(tmp_path / "posted")
    read_table(spark, data, "posted_transactions").write.parquet(table)
    for run in ("a", "b"):
        ledger.transaction_posting_job(spark, data, out_dir=str(tmp_path / run), posted_table=table)
        stored = spark.read.parquet(table)
        assert stored.count() == stored.select("id").distinct().count()


def test_relay_sends_nothing_again_after_a_stop_before_the_snapshot(spark, tmp_path):
    box = spark.createDataFrame([("e1", 1, "{}", "user-events", None, False), ("e2", 2, "{}", "user-events", None, False)],
                                "id string, created_at long, payload string, topic string, key string, published boolean")
    feeds = str(tmp_path / "feeds")
    outbox.relay(spark, box, feeds, str(tmp_path / "lost"))
    outbox.relay(spark, box, feeds, str(tmp_path / "snapshot"))
    assert spark.read.parquet(f"{feeds}/batch-*").count() == 2
    assert spark.read.parquet(str(tmp_path / "snapshot")).where("published").count() == 2


def test_relay_sends_every_row_after_a_failed_first_write(spark, tmp_path):
    schema = "id string, created_at long, payload string, topic string, key string, published boolean"
    rows = [(f"e{i}", i, "{}", "user-events", None, False) for i in range(4)]
    broken = spark.createDataFrame(rows, schema).repartition(2).withColumn("payload", F.when(F.col("id") != "e3", F.col("payload")).otherwise(
        F.raise_error(F.lit("made-up failure")).cast("string")))
    feeds = str(tmp_path / "feeds")
    with pytest.raises(Exception, match="made-up failure"):
        outbox.relay(spark, broken, feeds, str(tmp_path / "lost"))
    sent = outbox.relay(spark, spark.createDataFrame(rows, schema), feeds, str(tmp_path / "snapshot"))
    assert sorted(row.id for row in sent.collect()) == ["e0", "e1", "e2", "e3"]


def test_a_cluster_needs_a_shared_folder():
    context = SimpleNamespace(master="yarn", _jsc=SimpleNamespace(sc=lambda: SimpleNamespace(
        getCheckpointDir=lambda: SimpleNamespace(isDefined=lambda: False))))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.checkpoint_root(SimpleNamespace(conf=SimpleNamespace(get=lambda *_: None), sparkContext=context))
