"""Reports over the alert table and stored history, and the alert wire format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tillwatch.config import GEO_VELOCITY, HIGH_VALUE, REASONS, VELOCITY
from tillwatch.sources.tables import utc_date


def counts_by_reason(spark: SparkSession, alerts: DataFrame) -> DataFrame:
    """Alerts and distinct keys per reason; every reason appears, zero when it has none."""
    counts = alerts.groupBy("reason").agg(F.count(F.lit(1)).alias("alerts"),
                                          F.countDistinct("key").alias("distinct_keys"))
    reasons = spark.createDataFrame([(r,) for r in REASONS], "reason string")
    return reasons.join(counts, "reason", "left").select(
        "reason", F.coalesce(F.col("alerts"), F.lit(0)).cast("long").alias("alerts"),
        F.coalesce(F.col("distinct_keys"), F.lit(0)).cast("long").alias("distinct_keys"))


def daily_summary(alerts: DataFrame) -> DataFrame:
    """Alerts and distinct keys per UTC day of the window end and reason."""
    day = utc_date(F.unix_millis("window_end"))
    return alerts.groupBy(day.alias("day"), "reason").agg(
        F.count(F.lit(1)).alias("alerts"), F.countDistinct("key").alias("distinct_keys"))


def top_alerted_users(alerts: DataFrame, n: int = 100) -> DataFrame:
    """Users ranked by distinct transactions cited as evidence, then alerts, then id; the first n.

    One pass: each alert row is exploded into its cited ids with their
    positions, so a row is counted once (position 0, or no ids at all) and the
    ids are counted distinct in the same aggregation.
    """
    per_user = alerts.where(F.col("user_id").isNotNull()).select(
        "user_id", "reason", F.posexplode_outer("related_transactions").alias("pos", "tid"))
    joined = per_user.groupBy("user_id").agg(
        F.countDistinct("tid").alias("alerted_transactions"),
        F.count(F.when(F.col("pos").isNull() | (F.col("pos") == 0), 1)).alias("alerts"),
        F.sort_array(F.collect_set("reason")).alias("reasons"))
    order = [F.desc("alerted_transactions"), F.desc("alerts"), F.asc("user_id")]
    top = joined.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "user_id", "alerted_transactions", "alerts", "reasons")


def evidence(alerts: DataFrame, decoded_transactions: DataFrame) -> DataFrame:
    """One row per (alert, cited transaction) with the stored amount and country.

    Overlapping windows cite a transaction very often, so the citations pass by
    a hash table of the transactions instead of being sorted in memory.
    """
    cited = alerts.where(F.size("related_transactions") > 0).select(
        "reason", "key", "window_end", F.explode("related_transactions").alias("transaction_id"))
    tx = decoded_transactions.select(F.col("id").alias("_tid"), "amount", "origin_country")
    return cited.join(tx.hint("shuffle_hash"), cited["transaction_id"] == tx["_tid"], "left").select(
        "reason", "key", "window_end", "transaction_id", "amount", "origin_country")


def risk_profile(decoded_transactions: DataFrame, stored_alerts: DataFrame) -> DataFrame:
    """Per user with debits: debit count, total, countries, first/last debit and alerts per rule."""
    debits = decoded_transactions.where((F.col("type") == "DEBIT") & F.col("user_id").isNotNull())
    profile = debits.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("debits"), F.sum("amount").alias("debit_amount"),
        F.countDistinct("origin_country").alias("countries"),
        F.min("created_at").alias("first_debit"), F.max("created_at").alias("last_debit"))
    r = F.col("reason")
    per_rule = stored_alerts.where(F.col("user_id").isNotNull()).groupBy(
        F.col("user_id").alias("_uid")).agg(
        F.count(F.when(r == HIGH_VALUE, 1)).alias("high_value"),
        F.count(F.when(r == VELOCITY, 1)).alias("velocity"),
        F.count(F.when(r == GEO_VELOCITY, 1)).alias("geo"))
    j = profile.join(per_rule, profile["user_id"] == per_rule["_uid"], "left")
    return j.select("user_id", "debits", "debit_amount", "countries", "first_debit", "last_debit",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                      for c in ("high_value", "velocity", "geo")])


def wire_records(alerts: DataFrame) -> DataFrame:
    """Alert topic records: the alert key and a five-field JSON value, nulls written out."""
    value = F.to_json(F.struct(
        F.col("user_id").alias("userId"), F.col("reason").alias("reason"),
        F.col("related_transactions").alias("relatedTransactions"),
        F.col("related_emails").alias("relatedEmails"),
        F.col("related_locations").alias("relatedLocations")), {"ignoreNullFields": "false"})
    return alerts.select(F.col("key").alias("record_key"), value.alias("value"))


def signup_email_screen(user_events: DataFrame, threshold: int = 3, bits: int = 13) -> DataFrame:
    """Approximate distinct emails per signup IP and UTC day, flagged at the rule's threshold.

    A sketch per group merges map-side and grows with its emails up to a fixed
    size, so a hot IP costs one sketch per task and a quiet one a few bytes.
    """
    ev = user_events.where(F.col("ip_address").isNotNull())
    return ev.groupBy(F.col("ip_address"), utc_date(F.col("created_ms")).alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.hll_sketch_estimate(F.hll_sketch_agg("email", bits)).alias("est_emails")
    ).withColumn("flagged", F.col("est_emails") >= threshold)


def debit_quantiles(decoded_transactions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of debit amounts per country (rank error about 1/accuracy)."""
    d = decoded_transactions.where((F.col("type") == "DEBIT") & F.col("origin_country").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    agg = d.groupBy("origin_country").agg(F.count(F.lit(1)).alias("debits"), q.alias("_q"))
    return agg.select("origin_country", "debits", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


def daily_debit_users(posted: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Debits and approximate distinct debiting users per UTC day."""
    d = posted.where((F.col("type") == 1) & F.col("user_id").isNotNull())
    return d.groupBy(utc_date(F.unix_millis("created_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("debits"), F.approx_count_distinct("user_id", rsd).alias("est_users"))
