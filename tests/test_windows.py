"""Sliding-window rules on small built rows, and a brute-force model of the windows."""

import random

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from tillwatch.config import RuleConfig
from tillwatch.operators import rules
from tillwatch.operators.windows import Frame, sliding_sets

DEBITS = "key string, transaction_id string, t_ms bigint, amount double, origin_country string"


def debits(spark, rows):
    return spark.createDataFrame(rows, DEBITS)


def ends(df):
    return sorted((r.key, r.window_end.timestamp() * 1000, tuple(r.related_transactions),
                   tuple(r.related_locations)) for r in df.collect())


def vel(spark, times, ids=None, cfg=RuleConfig(), windows="trailing"):
    ids = ids or [f"t{i + 1}" for i in range(len(times))]
    rows = [("u", i, t, 10.0, "FRANCE") for i, t in zip(ids, times)]
    return ends(rules.velocity_alerts(debits(spark, rows), cfg, windows))


def test_velocity_bound_is_inclusive(spark):
    assert [e[1] for e in vel(spark, [0, 15000, 30000, 45000, 60000])] == [60000]
    assert vel(spark, [0, 15000, 30000, 45000, 60001]) == []


def test_velocity_every_trailing_window_and_following(spark):
    got = vel(spark, [0, 1000, 2000, 3000, 4000, 5000])
    assert [(e[1], e[2]) for e in got] == [(4000, ("t1", "t2", "t3", "t4", "t5")),
                                            (5000, ("t1", "t2", "t3", "t4", "t5", "t6"))]
    all_ends = [e[1] for e in vel(spark, [0, 1000, 2000, 3000, 4000, 5000], windows="all")]
    assert all_ends == [4000, 5000, 60001]


def test_velocity_ties_share_a_window_and_repeats_count_once(spark):
    got = vel(spark, [1000] * 5)
    assert len(got) == 1 and len(got[0][2]) == 5
    assert vel(spark, [0, 1, 2, 3, 4], ids=["t1"] * 5) == []


def test_velocity_window_straddling_a_minute_grid(spark):
    assert [e[1] for e in vel(spark, [58000, 59000, 60000, 61000, 62000])] == [62000]


def test_velocity_window_straddling_a_bucket_edge(spark):
    cfg = RuleConfig(min_bucket_ms=120_000, bucket_factor=2)
    base = 10 * 120_000 - 2000
    got = vel(spark, [base, base + 1000, base + 2000, base + 3000, base + 4000], cfg=cfg)
    assert [e[1] for e in got] == [base + 4000]


def test_geo_two_countries_inclusive_and_null_country(spark):
    rows = [("u", "t1", 0, 5.0, "FRANCE"), ("u", "t2", 1_800_000, 5.0, "SPAIN")]
    assert len(ends(rules.geo_velocity_alerts(debits(spark, rows)))) == 1
    rows = [("u", "t1", 0, 5.0, "FRANCE"), ("u", "t2", 1_800_001, 5.0, "SPAIN")]
    assert ends(rules.geo_velocity_alerts(debits(spark, rows))) == []
    rows = [("u", "t1", 0, 5.0, "FRANCE"), ("u", "t2", 1000, 5.0, None)]
    assert ends(rules.geo_velocity_alerts(debits(spark, rows))) == []


def test_geo_evidence_and_following_window(spark):
    rows = [("u", "t1", 0, 5.0, "FRANCE"), ("u", "t2", 1000, 5.0, "FRANCE"), ("u", "t3", 2000, 5.0, "SPAIN")]
    got = ends(rules.geo_velocity_alerts(debits(spark, rows)))
    assert got == [("u", 2000.0, ("t1", "t2", "t3"), ("FRANCE", "SPAIN"))]
    got = ends(rules.geo_velocity_alerts(debits(spark, rows), windows="all"))
    assert [(e[1], e[2]) for e in got] == [(2000.0, ("t1", "t2", "t3")), (1_800_001.0, ("t2", "t3"))]


def test_high_value_strict_threshold_and_repeats(spark):
    rows = [("u", "t1", 0, 200000.0, "X"), ("u", "t2", 1, 200000.01, "X"), ("u", "t3", 2, float("nan"), "X"),
            ("u", "t4", 3, 300000.0, "X"), ("u", "t4", 3, 300000.0, "X")]
    got = [r.related_transactions for r in rules.high_value_alerts(debits(spark, rows)).collect()]
    assert sorted(got) == [["t2"], ["t4"], ["t4"]]


def test_signup_rule_case_sensitive_and_inclusive(spark):
    schema = "key string, t_ms bigint, email string"
    mk = lambda rows: [r.related_emails for r in rules.signup_alerts(spark.createDataFrame(rows, schema)).collect()]
    assert mk([("ip", 0, "a"), ("ip", 1000, "b"), ("ip", 86_400_000, "c")]) == [["a", "b", "c"]]
    assert mk([("ip", 0, "a"), ("ip", 1000, "b"), ("ip", 86_400_001, "c")]) == []
    assert mk([("ip", 0, "a"), ("ip", 10, "a"), ("ip", 20, "b")]) == []
    assert mk([("ip", 0, "a"), ("ip", 10, "A"), ("ip", 20, "b")]) == [["A", "a", "b"]]
    assert mk([(None, 0, "a"), (None, 10, "b"), (None, 20, "c")]) == []


def test_union_gives_one_alert_per_rule(spark):
    rows = [("u", f"t{i}", i * 1000, 10.0, "FRANCE") for i in range(4)] + [("u", "t9", 4000, 300000.0, "SPAIN")]
    d = debits(spark, rows)
    out = rules.union_alerts(rules.high_value_alerts(d), rules.debit_window_alerts(d))
    assert sorted(r.reason for r in out.collect()) == [
        "HIGH_TRANSACTION_VALUE", "HIGH_TRANSACTION_VELOCITY", "IMPOSSIBLE_GEOGRAPHIC_VELOCITY"]


def brute_force(rows, size, windows):
    by_key = {}
    for k, t, m in rows:
        if k is not None and t is not None:
            by_key.setdefault(k, []).append((t, m))
    out = set()
    for k, recs in by_key.items():
        candidates = {t for t, _ in recs}
        if windows == "all":
            candidates |= {t + size + 1 for t, _ in recs}
        for e in candidates:
            members = sorted({m for t, m in recs if e - size <= t <= e and m is not None})
            if any(e - size <= t <= e for t, _ in recs):
                out.add((k, e, tuple(members)))
    return out


row_strategy = st.tuples(st.sampled_from(["a", "b", "c", None]), st.integers(0, 400),
                         st.sampled_from(["x", "y", "z", "w", None]))


@settings(max_examples=15, deadline=None)
@given(rows=st.lists(row_strategy, max_size=40), size=st.integers(1, 60), bucket=st.integers(61, 200),
       parts=st.integers(1, 5), windows=st.sampled_from(["trailing", "all"]))
def test_sliding_sets_match_brute_force(spark, rows, size, bucket, parts, windows):
    random.Random(len(rows)).shuffle(rows)
    df = spark.createDataFrame(rows, "k string, t bigint, m string").repartition(parts)
    got = sliding_sets(df, "k", "t", [Frame("f", size, ("m",))], bucket_ms=bucket, windows=windows)
    result = {(r.k, r.window_end_ms, tuple(r.f_m)) for r in got.collect()}
    want = {w for w in brute_force(rows, size, windows)}
    assert result == want


def test_hot_key_spreads_over_buckets(spark):
    rows = [("hot", f"t{i}", i * 7_000, 1.0, "FRANCE" if i % 2 else "SPAIN") for i in range(3000)]
    d = debits(spark, rows)
    out = rules.velocity_alerts(d)
    # 3000 debits 7 s apart: every window of a minute holds 9 distinct debits once warmed up.
    assert out.count() == 3000 - 4
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BatchEvalPython" not in plan


def alert_rows(df):
    return sorted(map(str, df.collect()))


def test_one_pass_debit_rules_equal_the_separate_rules(spark):
    cfg = RuleConfig(min_bucket_ms=1, bucket_factor=2)
    rows = [
        # A lone high-value debit in a group that no windowed rule can fire on.
        ("lone", "h1", 10, 250000.0, "X"),
        # Ties at one millisecond, a re-delivered high-value debit, NaN and the exact threshold.
        ("u", "a1", 0, 300000.0, "X"), ("u", "a1", 0, 300000.0, "X"), ("u", "a2", 0, 1.0, "Y"),
        ("u", "a3", 5, float("nan"), "X"), ("u", "a4", 6, 200000.0, "X"),
        # High-value debits right at a bucket edge, where rows are also copied into the next bucket.
        ("u", "b1", 3_599_999, 900000.0, "Z"), ("u", "b2", 3_600_000, 900000.0, "X"),
        ("u", "b3", 3_600_001, 1.0, "Y"), ("u", "b4", 3_600_002, 2.0, "X"), ("u", "b5", 3_600_003, 3.0, "W"),
        (None, "n1", 7, 500000.0, "X"),
    ]
    d = debits(spark, rows)
    one_pass = rules.debit_alerts(d, cfg)
    separate = rules.union_alerts(rules.high_value_alerts(d, cfg), rules.debit_window_alerts(d, cfg))
    assert alert_rows(one_pass) == alert_rows(separate)
    assert one_pass.where(F.col("reason") == "HIGH_TRANSACTION_VALUE").count() == 5


@settings(max_examples=12, deadline=None)
@given(rows=st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.sampled_from([f"t{i}" for i in range(12)]),
                               st.integers(0, 200_000), st.sampled_from([1.0, 250000.0, float("nan"), 200000.0]),
                               st.sampled_from(["X", "Y", None])), max_size=30),
       bucket=st.integers(1_800_001, 3_000_000))
def test_one_pass_debit_rules_match_separate_rules_on_random_rows(spark, rows, bucket):
    cfg = RuleConfig(min_bucket_ms=bucket, bucket_factor=1)
    d = debits(spark, rows).repartition(3)
    assert alert_rows(rules.debit_alerts(d, cfg)) == alert_rows(
        rules.union_alerts(rules.high_value_alerts(d, cfg), rules.debit_window_alerts(d, cfg)))


@settings(max_examples=15, deadline=None)
@given(rows=st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.sampled_from([f"t{i}" for i in range(9)]),
                               st.integers(0, 400), st.sampled_from(["X", "Y", "Z", None])), max_size=40),
       size=st.integers(1, 60), windows=st.sampled_from(["trailing", "all"]), need=st.integers(1, 4))
def test_thresholded_sets_match_brute_force(spark, rows, size, windows, need):
    """Pruning before the sliding frame never changes a window that reaches the threshold."""
    random.Random(len(rows)).shuffle(rows)
    df = spark.createDataFrame(rows, "k string, id string, t bigint, c string").repartition(3)
    frame = Frame("f", size, ("id", "c"), {"c": need})
    got = sliding_sets(df, "k", "t", [frame], bucket_ms=size * 3 + 1, windows=windows)
    result = {(r.k, r.window_end_ms, tuple(r.f_id), tuple(r.f_c)) for r in got.collect() if len(r.f_c) >= need}
    ids = {(k, e, m) for k, e, m in brute_force([(k, t, i) for k, i, t, _ in rows], size, windows)}
    countries = {(k, e): m for k, e, m in brute_force([(k, t, c) for k, _, t, c in rows], size, windows)}
    want = {(k, e, m, countries[(k, e)]) for k, e, m in ids if len(countries[(k, e)]) >= need}
    assert result == want


def test_busy_buckets_are_not_merged_into_one_task(spark):
    """Few bytes of rows can hold very many windows, so their number of tasks does not follow their bytes."""
    rows = spark.createDataFrame([("busy", hour * 3_600_000, hour) for hour in range(400)], "k string, t bigint, m int")
    sets = sliding_sets(rows, "k", "t", [Frame("w", 60_000, ("m",))], bucket_ms=3_600_000)
    tasks = sets.select(F.spark_partition_id().alias("task")).distinct().count()
    assert tasks == int(spark.conf.get("spark.sql.shuffle.partitions"))
