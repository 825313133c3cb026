"""Readers of the stored entity tables and the landed feeds.

Tables are Parquet folders named ``<table>.parquet`` under one data folder.
Each read passes the table's fixed schema, so Parquet column pruning and
filter pushdown reach the scan and no inference pass runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tillwatch import schemas
from tillwatch.config import TRANSACTION_TYPES


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table or landed feed with its fixed schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(os.path.join(data_dir, f"{name}.parquet"))


def epoch_ms(ts: Column | str) -> Column:
    """Timestamp to epoch milliseconds, truncating any microseconds."""
    return F.unix_millis(F.col(ts) if isinstance(ts, str) else ts)


def utc_date(ms: Column) -> Column:
    """UTC calendar date of an epoch-millisecond value, whatever the session zone."""
    return F.date_from_unix_date(F.floor(ms / F.lit(86_400_000)).cast("int"))


def transaction_type_name(ordinal: Column) -> Column:
    """Enum ordinal to name: 0 -> CREDIT, 1 -> DEBIT, anything else -> null."""
    names = F.array(*[F.lit(n) for n in TRANSACTION_TYPES])
    return F.when(ordinal.between(0, len(TRANSACTION_TYPES) - 1), F.get(names, ordinal.cast("int")))


def with_country_names(df: DataFrame, countries: DataFrame, ordinal_col: str,
                       name_col: str = "origin_country") -> DataFrame:
    """Replace a country ordinal column by the country name (null when unknown).

    The country code table is fixed at 197 rows, so it is broadcast: the join
    never shuffles the large side.
    """
    names = countries.select(F.col("ordinal").alias("_c_ord"), F.col("name").alias("_c_name"))
    joined = df.join(F.broadcast(names), df[ordinal_col] == names["_c_ord"], "left")
    cols = [F.col("_c_name").alias(name_col) if c == ordinal_col else F.col(c) for c in df.columns]
    return joined.select(*cols)


def decode_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored transactions with the type and country enums decoded to names."""
    txns = read_table(spark, data_dir, "posted_transactions")
    countries = read_table(spark, data_dir, "countries")
    decoded = txns.select(
        "id", epoch_ms("created_at").alias("created_ms"), "created_at", "user_id", "account_id",
        "amount", transaction_type_name(F.col("type")).alias("type"), "origin_country")
    decoded = with_country_names(decoded, countries, "origin_country")
    return decoded.select("id", "created_ms", "user_id", "account_id", "amount", "type",
                          "origin_country", "created_at")
