"""Ledger, client-IP, decoding, admission, provisioning and outbox cases on built rows,
and the rerun laws of the jobs that write."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tillwatch import schemas
from tillwatch.operators import events
from tillwatch.plans import ledger as ledger_plans

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def ts(ms):
    return T0 + dt.timedelta(milliseconds=ms)


def feed(spark, values):
    return spark.createDataFrame([(i, 0, "transaction-events", None, v, ts(i)) for i, v in enumerate(values)],
                                 schemas.FEED)


def test_transaction_feed_statuses(spark):
    # Made-up feed records: malformed, untagged, foreign-tagged and complete events.
    values = [
        '{"id":"e1","created_at":5,"event":"TransactionCreatedEvent","transactionId":"t1","userId":"u1","x":1}',
        '{"id":"e2","created_at":5,"event":"TransactionCreatedEvent","transactionId":"t1"',
        "{}", '{"event":null}', '{"event":7,"created_at":5}', '{"event":"transactioncreatedevent"}',
        '{"event":"TransactionCreatedEvent","transactionId":null,"created_at":5}',
        '{"event":"TransactionCreatedEvent","transactionId":"t2","created_at":"5"}',
        '{"event":"TransactionCreatedEvent","transactionId":"t3","created_at":5,"event":"Other"}',
        '[1,2]',
    ]
    got = [r.status for r in events.ingest_transaction_feed(feed(spark, values)).orderBy("offset").collect()]
    assert got == ["OK", "NOT_JSON", "NO_EVENT", "NO_EVENT", "NO_EVENT", "OTHER_EVENT", "NO_TRANSACTION_ID",
                   "BAD_TIME", "OTHER_EVENT", "NOT_JSON"]


def test_posting_job_laws(spark, sf001, tmp_path):
    out = ledger_plans.transaction_posting_job(spark, sf001, out_dir=str(tmp_path / "post"))
    accepted = out.where("status = 'ACCEPTED'")
    assert accepted.where("transaction_id IS NULL").count() == 0
    assert accepted.select("transaction_id").distinct().count() == accepted.count()
    added = spark.read.parquet(str(tmp_path / "post" / "new_transactions"))
    assert added.count() == accepted.count()
    assert added.select("id").distinct().count() == added.count()
    accounts = spark.read.parquet(str(tmp_path / "post" / "accounts.parquet"))
    last = spark.read.parquet(str(tmp_path / "post" / "ledger")).where("balance_after IS NOT NULL") \
        .groupBy("user_id").agg(F.max_by("balance_after", F.struct("ts", "seq", "id")).alias("b"))
    mismatched = last.join(accounts, "user_id").where(F.col("b") != F.col("balance"))
    assert mismatched.count() == 0
    again = ledger_plans.transaction_posting_job(spark, sf001, out_dir=str(tmp_path / "post2"))
    assert sorted(r.transaction_id or "" for r in again.collect()) == sorted(r.transaction_id or ""
                                                                            for r in out.collect())


def test_posting_appends_to_a_writable_table(spark, sf001, tmp_path):
    table = str(tmp_path / "posted")
    original = spark.read.parquet(os.path.join(sf001, "posted_transactions.parquet"))
    original.write.parquet(table)
    out = ledger_plans.transaction_posting_job(spark, sf001, out_dir=str(tmp_path / "post"), posted_table=table)
    accepted = out.where("status = 'ACCEPTED'").count()
    posted = spark.read.parquet(table)
    assert posted.count() == original.count() + accepted
    assert posted.select("id").distinct().count() == posted.count()
