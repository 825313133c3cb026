"""Exact distinct sets per key over sliding time windows.

For a key and a window end ``e`` the window is ``[e - size, e]`` in
milliseconds, inclusive at both ends, and the result is the set of distinct
non-null values of each member column among the key's rows in it. Trailing
windows end at every distinct row time; the "all" mode also evaluates the
following windows that end at ``t + size + 1``.

Scaling. A plain ``Window.partitionBy(key)`` would send all of a key's
history to one task, and one key may hold a large share of all rows. Here a
key's history is cut into time buckets of ``bucket_ms`` (several window
sizes). Each row lives in its own bucket; the rows in the last ``size`` ms of
a bucket are also copied, as context, into the following bucket. A window
ending in bucket ``b`` then only needs rows of bucket ``b`` (own or context),
so ``(key, bucket)`` is the window partition: a hot key spreads over as many
tasks as it has buckets, and only ``size / bucket_ms`` of the rows are copied.

Before the sliding frame runs, whole ``(key, bucket)`` groups that cannot
reach a threshold are dropped with cheap necessary conditions (row count and
min != max per member), computed over the same partitioning and order, so
they add neither a shuffle nor a sort. Frames that share the bucketing (the
velocity and geographic rules) are evaluated over one exchange and one sort,
and per-row values listed at their own millisecond (``instant`` columns, used
by the high-value rule) ride along, so all debit rules read the debits once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window, functions as F


@dataclass(frozen=True)
class Frame:
    """One sliding frame: its size, the member columns it collects, and an optional
    minimum distinct count per member used only to prune groups that cannot fire."""

    name: str
    size_ms: int
    members: Sequence[str]
    min_distinct: Mapping[str, int] = field(default_factory=dict)


def _floor_div(col, n: int):
    return ((col - F.pmod(col, F.lit(n))) / F.lit(n)).cast("long")


def sliding_sets(rows: DataFrame, key: str, time_ms: str, frames: Sequence[Frame], *,
                 bucket_ms: int, windows: str = "trailing", instant: Sequence[str] = ()) -> DataFrame:
    """Distinct member sets per ``(key, window end)`` for each frame.

    ``rows`` holds ``key``, ``time_ms`` (epoch milliseconds, bigint) and the
    member columns. Rows with a null key or time are ignored, as are null
    members. Returns ``key``, ``window_end_ms`` and one sorted array column
    ``<frame>_<member>`` per frame and member.

    Each ``instant`` column is listed per row time instead: ``at_<column>``
    holds its non-null values on the key's rows at exactly that millisecond,
    repeats included. A row with a non-null instant value is never pruned, so
    a stateless per-row rule rides along the same exchange and sort.
    """
    if windows not in ("trailing", "all"):
        raise ValueError("windows must be 'trailing' or 'all'")
    if windows == "all" and len(frames) != 1:
        raise ValueError("windows='all' evaluates one frame at a time")
    max_size = max(f.size_ms for f in frames)
    if bucket_ms <= max_size:
        raise ValueError("bucket_ms must exceed the largest window size")
    members = sorted({m for f in frames for m in f.members})
    mcol = {m: f"_m{i}" for i, m in enumerate(members)}
    icol = {m: f"_i{i}" for i, m in enumerate(instant)}

    base = rows.where(F.col(key).isNotNull() & F.col(time_ms).isNotNull()).select(
        F.col(key).alias("_k"), F.col(time_ms).cast("long").alias("_t"),
        *[F.col(m).alias(mcol[m]) for m in members], *[F.col(m).alias(icol[m]) for m in instant])

    # Each row is placed once in its own bucket and, when it lies in the last window size of
    # that bucket, once more as context of the next bucket. In "all" mode it also places a
    # marker at the end of its following window: an anchor with no members of its own.
    # All placements come out of one explode, so the rows are read once.
    t = F.col("_t")
    bucket = _floor_div(t, bucket_ms)
    own = F.struct(bucket.alias("b"), F.lit(True).alias("a"), t.alias("t"), F.lit(1).alias("real"))
    in_overlap = t >= (bucket + 1) * F.lit(bucket_ms) - F.lit(max_size)
    context = F.when(in_overlap, F.struct((bucket + 1).alias("b"), F.lit(False).alias("a"), t.alias("t"),
                                          F.lit(1).alias("real")))
    places = [own, context]
    if windows == "all":
        follow_t = t + F.lit(frames[0].size_ms + 1)
        places.append(F.struct(_floor_div(follow_t, bucket_ms).alias("b"), F.lit(True).alias("a"),
                               follow_t.alias("t"), F.lit(None).cast("int").alias("real")))
    placed = base.select("*", F.explode(F.filter(F.array(*places), lambda p: p.isNotNull())).alias("_p"))
    real = F.col("_p.real").isNotNull()
    # A context copy belongs to the next bucket's windows only; its instant values stay with its own row.
    placed = placed.select("_k", F.col("_p.t").alias("_t"), *[F.when(real, F.col(c)).alias(c) for c in mcol.values()],
                           *[F.when(real & F.col("_p.a"), F.col(c)).alias(c) for c in icol.values()],
                           F.col("_p.b").alias("_b"), F.col("_p.a").alias("_a"), F.col("_p.real").alias("_real"))
    # The work of a busy bucket grows with its windows, not with its bytes. An explicit number of partitions
    # keeps the planner from merging many busy buckets into one task because their rows are few bytes.
    placed = placed.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), "_k", "_b")

    order = Window.partitionBy("_k", "_b").orderBy("_t")
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    conditions = []
    for f in frames:
        if not f.min_distinct:
            conditions = []
            break
        parts = []
        for m, k in f.min_distinct.items():
            c = F.col(mcol[m])
            cond = F.count(c).over(whole) >= F.lit(k)
            if k >= 2:
                cond = cond & (F.min(c).over(whole) != F.max(c).over(whole))
            parts.append(cond)
        conditions.append(_all(parts))
    if conditions:
        conditions += [F.col(c).isNotNull() for c in icol.values()]
        placed = placed.withColumn("_keep", _any(conditions)).where("_keep").drop("_keep")

    out_cols = []
    for f in frames:
        frame = order.rangeBetween(-f.size_ms, 0)
        for m in f.members:
            out_cols.append(F.sort_array(F.collect_set(F.col(mcol[m])).over(frame))
                            .alias(f"{f.name}_{m}"))
    same_instant = order.rangeBetween(0, 0)
    for m in instant:
        out_cols.append(F.collect_list(F.col(icol[m])).over(same_instant).alias(f"at_{m}"))
    anchor = F.col("_a")
    if windows == "all":
        # A following window that holds no rows does not exist; drop its anchor.
        anchor = anchor & (F.count("_real").over(order.rangeBetween(-max_size, 0)) > 0)
    # Rows that share a millisecond share one window (range-frame peers get the same sets), and in a
    # partition they are all anchors or none; the first of them, found with a lag over the same
    # sort, stands for the window, so no aggregation over the evidence arrays is needed.
    before = F.lag("_t", 1).over(order)
    first_of_ms = before.isNull() | (before != F.col("_t"))
    windowed = placed.select("_k", "_t", (anchor & first_of_ms).alias("_a"), *out_cols).where("_a")
    return windowed.select(F.col("_k").alias(key), F.col("_t").alias("window_end_ms"),
                           *[c for c in windowed.columns if c not in ("_k", "_t", "_a")])


def _all(conds):
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def _any(conds):
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out
