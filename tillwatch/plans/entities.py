"""Queries over users, accounts and stored transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tillwatch.operators import entities, events
from tillwatch.session import new_run_dir
from tillwatch.sources.tables import decode_transactions as _decode_transactions, read_table


def decode_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored transactions with the type and country ordinals decoded into names."""
    return _decode_transactions(spark, data_dir).drop("created_at")


def attach_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored transaction with its user's email and its account's owner and balance."""
    return entities.attach_owners(read_table(spark, data_dir, "posted_transactions"),
                                  read_table(spark, data_dir, "app_users"),
                                  read_table(spark, data_dir, "accounts"))


def account_owner_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored transactions booked on an account owned by a different user than their own."""
    return entities.account_owner_mismatch(read_table(spark, data_dir, "posted_transactions"),
                                           read_table(spark, data_dir, "accounts"))


def resolve_users_by_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signup events matched to stored users by exact email; misses dropped."""
    return entities.resolve_users_by_email(
        events.decode_user_events(read_table(spark, data_dir, "user_feed")),
        read_table(spark, data_dir, "app_users"))


def account_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user with their account and balance; a user without an account holds zero."""
    return entities.account_balances(read_table(spark, data_dir, "app_users"),
                                     read_table(spark, data_dir, "accounts"))


def account_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions of the overdrawn accounts (balance below zero), for review."""
    accounts = read_table(spark, data_dir, "accounts")
    return entities.account_transactions(read_table(spark, data_dir, "posted_transactions"),
                                         accounts.where(F.col("balance") < 0))


def duplicate_user_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emails held by two or more stored users, which break lookups by email."""
    return entities.duplicate_user_emails(read_table(spark, data_dir, "app_users"))


def user_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored users projected to the public view of id and email."""
    return entities.user_views(read_table(spark, data_dir, "app_users"))


def purge_orphan_accounts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Delete accounts whose owner no longer exists and write the remaining accounts snapshot."""
    accounts = read_table(spark, data_dir, "accounts")
    users = read_table(spark, data_dir, "app_users")
    doomed = entities.orphan_accounts(accounts, users).select("id")
    remaining = entities.delete_entities(accounts, doomed).select(*entities.ACCOUNT_COLUMNS)
    out_dir = out_dir or new_run_dir(spark, "purge_orphan_accounts")
    remaining.write.mode("errorifexists").parquet(f"{out_dir}/accounts.parquet")
    return spark.read.parquet(f"{out_dir}/accounts.parquet")


def ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's stored balance against the net of its stored transactions."""
    return entities.ledger_reconciliation(read_table(spark, data_dir, "accounts"),
                                          read_table(spark, data_dir, "posted_transactions"))


def account_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored transaction of an account with the account's running total, in posting order."""
    return entities.account_statement(read_table(spark, data_dir, "posted_transactions"))


def account_provisioning_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             accounts_table: str | None = None) -> DataFrame:
    """Open a zero-balance account for every known user named by a signup event who has none.

    Writes the opened accounts and, as accounts-table rows, ``new_accounts``
    under ``out_dir``. With ``accounts_table`` (a writable table folder) the
    accounts are read from it and the new rows appended to it: only users
    without an account get one, so this is the merge by user_id, and a rerun
    opens nothing. Returns the opened accounts read back.
    """
    out_dir = out_dir or new_run_dir(spark, "account_provisioning_job")
    accounts = spark.read.parquet(accounts_table) if accounts_table else read_table(spark, data_dir, "accounts")
    opened = entities.provision_accounts(
        events.decode_user_events(read_table(spark, data_dir, "user_feed")),
        read_table(spark, data_dir, "app_users"), accounts)
    opened.write.mode("errorifexists").parquet(f"{out_dir}/opened")
    written = spark.read.parquet(f"{out_dir}/opened")
    written.select(F.col("account_id").alias("id"), F.col("opened_at").alias("created_at"),
                   F.col("opened_at").alias("updated_at"), "user_id", "balance") \
        .write.mode("errorifexists").parquet(f"{out_dir}/new_accounts")
    if accounts_table:
        spark.read.parquet(f"{out_dir}/new_accounts").write.mode("append").parquet(accounts_table)
    return written.select("user_id", "account_id", "balance")
