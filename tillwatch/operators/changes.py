"""What late and new events change in the windowed alerts, day by day.

Events reach a feed days after they happened, so a window keeps filling after it
was first judged. Given events with the ``day`` each was delivered, these
functions return an alert once for every day on which it first fires or gains a
member, with its members up to that day. All days come out of one pass over the
windows, and only windows that a day's events lie in can change on it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, functions as F

from tillwatch.config import DEFAULT_RULES, GEO_VELOCITY, HIGH_VALUE, SUSPICIOUS_SIGNUP, VELOCITY, RuleConfig
from tillwatch.operators.rules import alert_columns
from tillwatch.operators.windows import Frame, sliding_sets

#: A count that no group reaches: the frame of delivery days keeps no group by itself.
NEVER = 1 << 62


def _delivered(member: str) -> Column:
    """A member with the day it was delivered; null members stay null."""
    return F.when(F.col(member).isNotNull(), F.struct(F.col(member).alias("value"), "day"))


def _changes(sets: DataFrame, reason: str, size_ms: int, members: Mapping[str, str], counted: str, threshold: int,
             user: Column, since: Column) -> DataFrame:
    """The alerts of one rule by day, from window sets of members with their days.

    A window changes on the day that its last event first came and on the days
    that bring it a new member, so every member is kept with its first day only.
    """
    def first_days(column: str) -> Column:
        """One entry per member; the sets are sorted by member, then day."""
        return F.filter(column, lambda m, i: (i == 0) | (m["value"] != F.get(F.col(column), i - 1)["value"]))

    # The entries pass through inline, which keeps the planner from finding them again for every use.
    found = sets.where(F.size(members[counted]) >= threshold).select("key", "window_end_ms", F.inline(F.array(F.struct(
        F.array_min("own_day").alias("first_day"), *(first_days(column).alias(name) for name, column in members.items())))))
    days = F.array_distinct(F.concat(F.array("first_day"), *(F.transform(name, lambda m: m["day"]) for name in members)))
    days = F.filter(days, lambda day: (day >= F.col("first_day")) & (day > since))

    def state(day: Column) -> Column:
        until = lambda name: F.transform(F.filter(name, lambda m: m["day"] <= day), lambda m: m["value"])
        return F.struct(day.alias("run_day"), *(until(name).alias(name) for name in members))

    states = found.where(F.size(counted) >= threshold).select("key", "window_end_ms", F.explode(F.transform(days, state)).alias("s")).where(
        F.size(f"s.{counted}") >= threshold)
    end = F.col("window_end_ms")
    return states.select("s.run_day", *alert_columns(F.col("key"), reason, user, end - size_ms, end, **{
        name: F.col(f"s.{name}") for name in members}))


def debit_alert_changes(debits: DataFrame, since: Column, cfg: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """New and grown velocity and geographic alerts of every day after ``since``, from debits with their ``day``."""
    rows = debits.select("key", "t_ms", "day", _delivered("transaction_id").alias("transaction"), _delivered("origin_country").alias("country"))
    frames = [Frame("vel", cfg.velocity_window_ms, ("transaction",), {"transaction": cfg.velocity_threshold}),
              Frame("geo", cfg.geo_window_ms, ("transaction", "country"), {"country": cfg.geo_min_countries}),
              Frame("own", 0, ("day",), {"day": NEVER})]
    sets = sliding_sets(rows, "key", "t_ms", frames, bucket_ms=cfg.bucket_ms(max(cfg.velocity_window_ms, cfg.geo_window_ms)))
    return _changes(sets, VELOCITY, cfg.velocity_window_ms, {"transactions": "vel_transaction"}, "transactions",
                    cfg.velocity_threshold, F.col("key"), since).unionByName(
        _changes(sets, GEO_VELOCITY, cfg.geo_window_ms, {"transactions": "geo_transaction", "locations": "geo_country"}, "locations",
                 cfg.geo_min_countries, F.col("key"), since))


def signup_alert_changes(signups: DataFrame, since: Column, cfg: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """New and grown signup alerts of every day after ``since``, from signups with their ``day``."""
    rows = signups.select("key", "t_ms", "day", _delivered("email").alias("email"))
    frames = [Frame("sig", cfg.signup_window_ms, ("email",), {"email": cfg.signup_threshold}), Frame("own", 0, ("day",), {"day": NEVER})]
    sets = sliding_sets(rows, "key", "t_ms", frames, bucket_ms=cfg.bucket_ms(cfg.signup_window_ms))
    return _changes(sets, SUSPICIOUS_SIGNUP, cfg.signup_window_ms, {"emails": "sig_email"}, "emails", cfg.signup_threshold, F.lit(None), since)


def high_value_by_day(debits: DataFrame, cfg: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """One alert per delivered debit above the threshold, on its day."""
    t = F.col("t_ms")
    return debits.where((F.col("amount") > cfg.high_value_threshold) & ~F.isnan("amount")).select(F.col("day").alias("run_day"), *alert_columns(
        F.col("key"), HIGH_VALUE, F.col("key"), t, t, transactions=F.array("transaction_id")))


def around(history: DataFrame, new: DataFrame, size_ms: int) -> DataFrame:
    """The rows of ``history`` that may share a window with a new row of their key: those at most a window away or little more."""
    bucket = F.floor(F.col("t_ms") / size_ms)
    touched = new.select(F.col("key").alias("_k"), F.explode(F.array(bucket - 1, bucket, bucket + 1)).alias("_b")).distinct()
    return history.join(touched, (F.col("key") == F.col("_k")) & (bucket == F.col("_b")), "left_semi")
