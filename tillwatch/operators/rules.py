"""The four fraud rules and the alert table they share.

Debit rules read a "debits" DataFrame with ``key`` (the stored user),
``transaction_id``, ``t_ms``, ``amount`` and ``origin_country``; the signup rule
reads ``key`` (the client IP), ``t_ms`` and ``email``. Every rule returns the
alert columns of ``schemas.ALERT``: arrays are distinct, sorted and never null.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from tillwatch.config import (DEFAULT_RULES, GEO_VELOCITY, HIGH_VALUE, SUSPICIOUS_SIGNUP, VELOCITY,
                              RuleConfig)
from tillwatch.operators.windows import Frame, sliding_sets
from tillwatch.schemas import ALERT_COLUMNS


def empty_strings() -> Column:
    return F.array().cast("array<string>")


def alert_columns(key: Column, reason: str, user_id: Column, start_ms: Column, end_ms: Column,
                  transactions: Column | None = None, emails: Column | None = None,
                  locations: Column | None = None) -> list[Column]:
    return [
        key.alias("key"),
        F.lit(reason).alias("reason"),
        user_id.cast("string").alias("user_id"),
        F.timestamp_millis(start_ms).alias("window_start"),
        F.timestamp_millis(end_ms).alias("window_end"),
        (transactions if transactions is not None else empty_strings()).alias("related_transactions"),
        (emails if emails is not None else empty_strings()).alias("related_emails"),
        (locations if locations is not None else empty_strings()).alias("related_locations"),
    ]


def high_value_alerts(debits: DataFrame, cfg: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """One alert per debit strictly above the threshold; NaN never fires.

    Stateless: a re-delivered event repeats its alert.
    """
    hits = debits.where((F.col("amount") > F.lit(cfg.high_value_threshold)) & ~F.isnan("amount")
                        & F.col("key").isNotNull())
    t = F.col("t_ms")
    return hits.select(*alert_columns(F.col("key"), HIGH_VALUE, F.col("key"), t, t,
                                      transactions=F.array(F.col("transaction_id"))))


def _velocity_frame(cfg: RuleConfig) -> Frame:
    return Frame("vel", cfg.velocity_window_ms, ("transaction_id",),
                 {"transaction_id": cfg.velocity_threshold})


def _geo_frame(cfg: RuleConfig) -> Frame:
    return Frame("geo", cfg.geo_window_ms, ("transaction_id", "origin_country"),
                 {"origin_country": cfg.geo_min_countries})


def velocity_alerts(debits: DataFrame, cfg: RuleConfig = DEFAULT_RULES,
                    windows: str = "trailing") -> DataFrame:
    """Users with at least ``velocity_threshold`` distinct debits within the window."""
    f = _velocity_frame(cfg)
    sets = sliding_sets(debits, "key", "t_ms", [f], bucket_ms=cfg.bucket_ms(f.size_ms), windows=windows)
    hits = sets.where(F.size("vel_transaction_id") >= cfg.velocity_threshold)
    end = F.col("window_end_ms")
    return hits.select(*alert_columns(F.col("key"), VELOCITY, F.col("key"), end - f.size_ms, end,
                                      transactions=F.col("vel_transaction_id")))


def geo_velocity_alerts(debits: DataFrame, cfg: RuleConfig = DEFAULT_RULES,
                        windows: str = "trailing") -> DataFrame:
    """Users whose debits come from at least two countries within the window."""
    f = _geo_frame(cfg)
    sets = sliding_sets(debits, "key", "t_ms", [f], bucket_ms=cfg.bucket_ms(f.size_ms), windows=windows)
    hits = sets.where(F.size("geo_origin_country") >= cfg.geo_min_countries)
    end = F.col("window_end_ms")
    return hits.select(*alert_columns(F.col("key"), GEO_VELOCITY, F.col("key"), end - f.size_ms, end,
                                      transactions=F.col("geo_transaction_id"),
                                      locations=F.col("geo_origin_country")))


def debit_window_alerts(debits: DataFrame, cfg: RuleConfig = DEFAULT_RULES,
                        with_high_value: bool = False, evidence: bool = True) -> DataFrame:
    """Velocity and geographic alerts on trailing windows in one pass.

    Both frames share one bucketing, so the debits are exchanged and sorted
    once; each anchor yields its alerts through one ``explode``. With
    ``with_high_value`` the high-value rule runs in the same pass: each debit
    above the threshold is listed at its own millisecond and becomes one alert
    per row, so a re-delivered debit repeats its alert as in
    ``high_value_alerts`` and the debits are read only once for all three rules.
    Without ``evidence``, for reports that only count alerts, geographic windows
    collect countries alone and their alerts cite no transactions.
    """
    vel, geo = _velocity_frame(cfg), _geo_frame(cfg)
    if not evidence:
        geo = replace(geo, members=("origin_country",))
    bucket = cfg.bucket_ms(max(vel.size_ms, geo.size_ms))
    instant = ()
    if with_high_value:
        big = (F.col("amount") > F.lit(cfg.high_value_threshold)) & ~F.isnan("amount")
        debits = debits.withColumn("high_value", F.when(big, F.col("transaction_id")))
        instant = ("high_value",)
    sets = sliding_sets(debits, "key", "t_ms", [vel, geo], bucket_ms=bucket, instant=instant)
    end = F.col("window_end_ms")
    key = F.col("key")

    def alert(reason, size, txns, locs):
        cols = alert_columns(key, reason, key, end - size, end, transactions=txns, locations=locs)
        return F.struct(*cols)

    vel_alert = F.when(F.size("vel_transaction_id") >= cfg.velocity_threshold,
                       alert(VELOCITY, vel.size_ms, F.col("vel_transaction_id"), empty_strings()))
    geo_alert = F.when(F.size("geo_origin_country") >= cfg.geo_min_countries,
                       alert(GEO_VELOCITY, geo.size_ms,
                             F.col("geo_transaction_id") if evidence else empty_strings(),
                             F.col("geo_origin_country")))
    found = F.filter(F.array(vel_alert, geo_alert), lambda a: a.isNotNull())
    if with_high_value:
        found = F.concat(found, F.transform(F.col("at_high_value"),
                                            lambda t: alert(HIGH_VALUE, 0, F.array(t), empty_strings())))
    alerts = sets.select(F.explode(found).alias("a"))
    return alerts.select(*[F.col(f"a.{c}").alias(c) for c in ALERT_COLUMNS])


def debit_alerts(debits: DataFrame, cfg: RuleConfig = DEFAULT_RULES, evidence: bool = True) -> DataFrame:
    """The three debit rules (high value, velocity, geographic) over one read of the debits."""
    return debit_window_alerts(debits, cfg, with_high_value=True, evidence=evidence)


def signup_alerts(signups: DataFrame, cfg: RuleConfig = DEFAULT_RULES,
                  windows: str = "trailing") -> DataFrame:
    """Client IPs with at least ``signup_threshold`` distinct emails within a day.

    ``signups`` has ``key`` (the IP), ``t_ms`` and ``email``; emails compare exactly.
    """
    f = Frame("sig", cfg.signup_window_ms, ("email",), {"email": cfg.signup_threshold})
    sets = sliding_sets(signups, "key", "t_ms", [f], bucket_ms=cfg.bucket_ms(f.size_ms), windows=windows)
    hits = sets.where(F.size("sig_email") >= cfg.signup_threshold)
    end = F.col("window_end_ms")
    return hits.select(*alert_columns(F.col("key"), SUSPICIOUS_SIGNUP, F.lit(None), end - f.size_ms,
                                      end, emails=F.col("sig_email")))


def union_alerts(*alerts: DataFrame) -> DataFrame:
    """UNION ALL of alert tables, no ordering or deduplication."""
    return reduce(lambda a, b: a.unionByName(b), [a.select(*ALERT_COLUMNS) for a in alerts])
