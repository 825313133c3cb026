"""Alerts joined into cases, and rule thresholds compared, for investigators and those who tune the rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tillwatch.config import DAY_MS, SUSPICIOUS_SIGNUP

CASE = ["subject_type", "subject", "case_start"]


def _highest_before(rows: DataFrame, value: Column, name: str) -> DataFrame:
    """``rows`` with the highest value among the subject's earlier rows, by start and end.

    Values run within a day of the subject first, then over its days, so a busy
    subject is spread over tasks by its days.
    """
    subject = ["subject_type", "subject"]
    within = Window.partitionBy(*subject, "_day").orderBy("_start", "_end").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy(*subject, "_day").agg(F.max(value).alias("_top"))
    earlier = Window.partitionBy(*subject).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumn("_near", F.max(value).over(within)).join(
        days.select(*subject, "_day", F.max("_top").over(earlier).alias("_far")), [*subject, "_day"]).withColumn(
        name, F.greatest("_near", "_far")).drop("_near", "_far")


def alert_cases(alerts: DataFrame, posted: DataFrame) -> DataFrame:
    """One row per case: alerts of one user or IP whose windows overlap, directly or through others.

    An alert opens a case if it starts after all earlier ones of its subject
    have ended. Its case starts where the newest case up to it was opened.
    Members are counted once per case, however many alerts cite them.
    """
    start, end = F.unix_millis("window_start"), F.unix_millis("window_end")
    rows = alerts.select(F.when(F.col("reason") == SUSPICIOUS_SIGNUP, "IP").otherwise("USER").alias("subject_type"), F.col("key").alias("subject"),
                         start.alias("_start"), end.alias("_end"), F.floor(start / DAY_MS).alias("_day"), "reason",
                         "related_transactions", "related_emails", "related_locations")
    reached = _highest_before(rows, F.col("_end"), "_reached")
    opened = reached.withColumn("_opened", F.when(F.col("_reached").isNull() | (F.col("_start") > F.col("_reached")), F.col("_start")))
    placed = _highest_before(opened, F.col("_opened"), "_last").withColumn("case_start", F.coalesce("_opened", "_last"))

    spans = placed.groupBy(*CASE).agg(F.max("_end").alias("_case_end"), F.sort_array(F.collect_set("reason")).alias("reasons"))
    tagged = lambda kind: F.transform(f"related_{kind}", lambda m: F.struct(F.lit(kind).alias("kind"), m.alias("member")))
    kinds = [tagged(kind) for kind in ("transactions", "emails", "locations")]
    members = placed.select(*CASE, F.explode(F.concat(*kinds)).alias("m")).select(*CASE, "m.*").distinct()
    amounts = posted.select(F.lit("transactions").alias("kind"), F.col("id").alias("member"), F.col("amount").cast("decimal(38,6)").alias("amount"))
    count = lambda kind: F.count(F.when(F.col("kind") == kind, 1)).alias(kind)
    totals = members.join(amounts, ["kind", "member"], "left").groupBy(*CASE).agg(
        count("transactions"), count("emails"), count("locations"), F.sum("amount").alias("amount"))
    none = F.lit(0).cast("long")
    return spans.join(totals, CASE, "left").select(
        "subject_type", "subject", F.timestamp_millis("case_start").alias("case_start"), F.timestamp_millis("_case_end").alias("case_end"), "reasons",
        *(F.coalesce(name, none).alias(name) for name in ("transactions", "emails", "locations")),
        F.coalesce(F.round("amount", 2).cast("double"), F.lit(0.0)).alias("amount"))


def window_counts(rows: DataFrame, member: str, size_ms: int) -> DataFrame:
    """``key, n``: the distinct members of every trailing window, one per key and time, without gathering them.

    A member counts in the windows that end from its own time until it is seen
    again or has left the window. So it raises the count at one time and lowers
    it at another, and a running sum gives all counts. Times are cut into
    stretches of eight windows: a member that outlasts a stretch is raised again
    at the start of the next, and a busy key is spread over tasks by stretches.
    """
    stretch = 8 * size_ms
    seen = rows.where(F.col("key").isNotNull() & F.col("t_ms").isNotNull()).select("key", F.col("t_ms").alias("t"), F.col(member).alias("member")).distinct()
    again = F.lead("t").over(Window.partitionBy("key", "member").orderBy("t"))
    until = F.least(F.coalesce(again, F.col("t") + size_ms + 1), F.col("t") + size_ms + 1)
    part = lambda t: F.floor(t / stretch)
    border = (part(F.col("t")) + 1) * stretch
    step = lambda at, by, place=None: F.struct(part(at if place is None else place).alias("part"), at.alias("t"), F.lit(by).alias("by"))
    steps = seen.where("member is not null").withColumn("until", until).select("key", F.explode(F.when(
        F.col("until") < border, F.array(step(F.col("t"), 1), step(F.col("until"), -1))).otherwise(
        F.array(step(F.col("t"), 1), step(border, 1), step(F.col("until"), -1)))).alias("s")).select("key", "s.*")
    ends = seen.select("key", part(F.col("t")).alias("part"), "t", F.lit(0).alias("by"), F.lit(True).alias("end")).distinct()
    both = steps.withColumn("end", F.lit(False)).unionByName(ends).groupBy("key", "part", "t").agg(F.sum("by").alias("by"), F.max("end").alias("end"))
    running = F.sum("by").over(Window.partitionBy("key", "part").orderBy("t"))
    return both.withColumn("n", running).where("end").select("key", "n")


def threshold_curve(counts: DataFrame) -> DataFrame:
    """``reason, threshold, alerts, keys``: windows with at least so many members, and their keys, for every threshold.

    ``counts`` holds ``reason, key, n`` per window. They shrink to one row per
    reason and count first, which are then summed from the highest down.
    """
    windows = counts.where("n > 0").groupBy("reason", "key", "n").agg(F.count("*").alias("alerts"))
    top = windows.groupBy("reason", "key").agg(F.max("n").alias("n"))  # a key passes every threshold up to its largest window
    sizes = windows.groupBy("reason", "n").agg(F.sum("alerts").alias("alerts")).join(
        top.groupBy("reason", "n").agg(F.count("*").alias("keys")), ["reason", "n"], "left")
    down = Window.partitionBy("reason").orderBy(F.desc("n"))
    summed = sizes.select("reason", "n", F.sum("alerts").over(down).alias("alerts"), F.coalesce(F.sum("keys").over(down), F.lit(0)).alias("keys"),
                          F.coalesce(F.lead("n").over(down), F.lit(0)).alias("below"))
    return summed.select("reason", F.explode(F.sequence((F.col("below") + 1).cast("int"), F.col("n").cast("int"))).alias("threshold"), "alerts", "keys")
