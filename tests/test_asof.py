"""Nearest-in-time matching against a brute-force minimum over all pairs."""

import datetime as dt
import random


from cadastra.operators.asof import nearest_gaps, nearest_in_time

BASE = dt.datetime(2016, 1, 1)


def brute_force(left, right):
    out = set()
    for lid, key, t in left:
        if key is None or t is None:
            continue
        cands = [(rid, rt) for rid, rkey, rt in right if rkey == key and rt is not None]
        if not cands:
            continue
        gaps = [(abs(rt - t) // dt.timedelta(milliseconds=1), rid) for rid, rt in cands]
        best = min(g for g, _ in gaps)
        out |= {(lid, key, rid, best) for g, rid in gaps if g == best}
    return out


def make(spark, left, right):
    ldf = spark.createDataFrame(left, "lid string, key string, t timestamp_ntz")
    rdf = spark.createDataFrame(right, "rid string, key string, rt timestamp_ntz")
    return ldf, rdf


def check(spark, left, right, bucket_seconds=86400):
    ldf, rdf = make(spark, left, right)
    got = nearest_in_time(ldf, rdf, "lid", "key", "t", "rt", bucket_seconds)
    got = {(r["lid"], r["key"], r["rid"], r["gap_ms"]) for r in got.collect()}
    assert got == brute_force(left, right)
    gaps = nearest_gaps(ldf, rdf, "lid", "key", "t", "rt", bucket_seconds)
    expected_gaps = {(lid, g) for lid, _, _, g in brute_force(left, right)}
    assert {(r["lid"], r["gap_ms"]) for r in gaps.collect()} == expected_gaps


def test_hand_cases(spark):
    t = BASE
    left = [("c1", "u1", t), ("c2", "u1", t + dt.timedelta(days=30)), ("c3", "u2", t),
            ("c4", None, t), ("c5", "u1", None), ("c6", "u3", t)]
    right = [
        ("m1", "u1", t - dt.timedelta(days=1)),   # one day before c1
        ("m2", "u1", t + dt.timedelta(days=1)),   # one day after c1: a tie, both kept
        ("m3", "u1", t + dt.timedelta(days=30)),  # same instant as c2
        ("m4", "u1", t + dt.timedelta(days=30)),  # combination loan at the same second
        ("m5", "u2", t + dt.timedelta(days=400)),  # far away, still the nearest for c3
        ("m6", "u2", None),
    ]
    check(spark, left, right)


def test_random_with_hot_key(spark):
    rng = random.Random(7)
    left, right = [], []
    for i in range(400):
        key = "hot" if rng.random() < 0.4 else f"u{rng.randint(0, 30)}"
        left.append((f"c{i}", key, BASE + dt.timedelta(hours=rng.randint(0, 24 * 60))))
    for i in range(300):
        key = "hot" if rng.random() < 0.4 else f"u{rng.randint(0, 40)}"
        right.append((f"m{i}", key, BASE + dt.timedelta(hours=rng.randint(0, 24 * 60))))
    check(spark, left, right)
    check(spark, left, right, bucket_seconds=3600)
    check(spark, left, right, bucket_seconds=86400 * 365)


def test_ties_within_a_millisecond(spark):
    def at(micros):
        return BASE + dt.timedelta(microseconds=micros)

    check(spark, [("c1", "u", at(0)), ("c2", "u", at(500))],
          [("m1", "u", at(1_000_100)), ("m2", "u", at(1_000_200)), ("m3", "u", at(1_000_900)),
           ("m4", "u", at(-1_000_999)), ("m5", "u", at(1_001_000)), ("m6", "u", at(-1_001_000))])


def test_random_microseconds(spark):
    rng = random.Random(8)
    for span in (3_000, 40_000):
        left = [(f"c{i}", rng.choice("ab"), BASE + dt.timedelta(microseconds=rng.randint(0, span))) for i in range(150)]
        right = [(f"m{i}", rng.choice("abc"), BASE + dt.timedelta(microseconds=rng.randint(-span, span))) for i in range(60)]
        check(spark, left, right)


def test_no_pairs_are_enumerated(spark):
    ldf, rdf = make(spark, [("c", "u", BASE)], [("m", "u", BASE)])
    plan = nearest_in_time(ldf, rdf, "lid", "key", "t", "rt")._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
