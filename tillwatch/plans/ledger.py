"""Ledger replay queries and the transaction posting job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tillwatch.functions.ids import uuid_from
from tillwatch.operators import ledger, posting
from tillwatch.session import new_run_dir
from tillwatch.sources.tables import read_table


def replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger replay of the transaction requests against the stored balances."""
    return ledger.apply_ledger(read_table(spark, data_dir, "transaction_requests"),
                               read_table(spark, data_dir, "app_users"),
                               read_table(spark, data_dir, "accounts"))


def apply_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct transaction request replayed in order, with its status and resulting balance."""
    return replay(spark, data_dir).drop("origin_country")


def ledger_final_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, the balance after the replay and the counts of each request status."""
    return ledger.final_balances(replay(spark, data_dir), read_table(spark, data_dir, "accounts"))


def transaction_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted requests as receipts: type, amount and the balance right after."""
    return ledger.receipts(replay(spark, data_dir))


def overdraft_rejections_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, the debits the replay refused for insufficient balance."""
    return ledger.rejections_by_user(replay(spark, data_dir))


def request_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many distinct transaction requests fail each check before posting."""
    return ledger.validation_report(read_table(spark, data_dir, "transaction_requests"),
                                    read_table(spark, data_dir, "app_users"))


def transaction_posting_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            posted_table: str | None = None) -> DataFrame:
    """Post transaction requests: replay, store accepted ones, update balances, queue events.

    Writes under ``out_dir``: ``ledger`` (every request with status, balance
    and transaction id), ``new_transactions`` (the accepted requests as stored
    transactions, with type and country ordinals), ``accounts`` (balances
    updated by id with created_at kept; missing accounts of known users
    opened), the TransactionCreatedEvent ``outbox`` rows, and ``receipts``. The
    stored-transactions table is never rewritten: with ``posted_table`` (a
    writable table folder) the new transactions are appended to it, otherwise
    they stay in ``new_transactions`` for the owner of the table to append.
    Ids derive from the request id, so a rerun on the same input writes the
    same rows.
    """
    out_dir = out_dir or new_run_dir(spark, "transaction_posting_job")
    accounts = read_table(spark, data_dir, "accounts")
    countries = read_table(spark, data_dir, "countries")
    replayed = replay(spark, data_dir)
    replayed.withColumn("transaction_id", F.when(F.col("status") == ledger.ACCEPTED,
                                                 uuid_from("transaction", F.col("id")))) \
        .write.mode("errorifexists").parquet(f"{out_dir}/ledger")
    rows = spark.read.parquet(f"{out_dir}/ledger")
    accepted = rows.where(F.col("status") == ledger.ACCEPTED)

    # Accounts after posting: one per user with requests; existing ids and created_at kept.
    last = (rows.where(F.col("balance_after").isNotNull()).groupBy("user_id")
            .agg(F.max_by("balance_after", F.struct("ts", "seq", "id")).alias("_final"),
                 F.max("ts").alias("_last_ts")))
    merged = accounts.join(last, "user_id", "full")
    new_accounts = merged.select(
        F.coalesce(F.col("id"), uuid_from("account", F.col("user_id"))).alias("id"),
        F.coalesce(F.col("created_at"), F.col("_last_ts")).alias("created_at"),
        F.when(F.col("_final").isNotNull(), F.col("_last_ts")).otherwise(F.col("updated_at")).alias("updated_at"),
        "user_id", F.coalesce(F.col("_final"), F.col("balance")).alias("balance"))
    new_accounts.write.mode("errorifexists").parquet(f"{out_dir}/accounts.parquet")
    posted_new = posting.posted_transactions(accepted, spark.read.parquet(f"{out_dir}/accounts.parquet"), countries)
    posted_new.write.mode("errorifexists").parquet(f"{out_dir}/new_transactions")
    stored_new = spark.read.parquet(f"{out_dir}/new_transactions")
    if posted_table:
        stored_ids = spark.read.parquet(posted_table).select("id")
        stored_new.join(stored_ids, "id", "left_anti").select(stored_new.columns).write.mode("append").parquet(posted_table)

    posting.transaction_created_outbox(stored_new).write.mode("errorifexists").parquet(f"{out_dir}/outbox")
    ledger.receipts(rows).write.mode("errorifexists").parquet(f"{out_dir}/receipts")
    return rows.select("id", "user_id", "status", "balance_after", "transaction_id")
