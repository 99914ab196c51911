"""The as-of lookup agrees with a brute-force search on small hand-built series."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from sparkledger.functions.asof import asof_lookup

D0 = dt.date(2024, 1, 1)


def _brute(series, key, day, fallback):
    pts = sorted((d, v) for k, d, v in series if k == key)
    if key is None or not pts:
        return None
    before = [v for d, v in pts if d <= day]
    if before:
        return before[-1]
    return pts[0][1] if fallback else None


def _run(spark, series, facts, fallback):
    s = spark.createDataFrame(series, "k string, date date, v double")
    f = spark.createDataFrame(facts, "fid int, k string, d date")
    out = asof_lookup(f, s, [F.col("k")], ["k"], F.col("d"), "date", "v", "val", fallback)
    assert out.columns == ["fid", "k", "d", "val"]
    return {r.fid: r.val for r in out.collect()}


def test_matches_brute_force(spark):
    rng = random.Random(7)
    series = []
    for key in ["A", "B", "C"]:
        days = sorted(rng.sample(range(0, 200), 12))
        series += [(key, D0 + dt.timedelta(days=x), float(rng.randint(1, 99))) for x in days]
    facts = []
    for i in range(400):
        key = rng.choice(["A", "B", "C", "Z", None])
        facts.append((i, key, D0 + dt.timedelta(days=rng.randint(-30, 260))))
    facts.append((1000, "A", None))  # a fact without a date finds nothing
    for fallback in (True, False):
        got = _run(spark, series, facts, fallback)
        assert len(got) == len(facts)
        for fid, key, day in facts:
            want = None if day is None else _brute(series, key, day, fallback)
            assert got[fid] == want, (fid, key, day, fallback)


def test_exact_first_and_last_days(spark):
    series = [("A", D0, 1.0), ("A", D0 + dt.timedelta(days=10), 2.0)]
    facts = [(1, "A", D0), (2, "A", D0 + dt.timedelta(days=9)), (3, "A", D0 + dt.timedelta(days=10)),
             (4, "A", D0 + dt.timedelta(days=500)), (5, "A", D0 - dt.timedelta(days=1))]
    got = _run(spark, series, facts, fallback=False)
    assert got == {1: 1.0, 2: 1.0, 3: 2.0, 4: 2.0, 5: None}


def test_repeated_facts_all_kept(spark):
    series = [("A", D0, 1.5)]
    facts = [(i, "A", D0 + dt.timedelta(days=3)) for i in range(50)]
    got = _run(spark, series, facts, fallback=True)
    assert len(got) == 50 and set(got.values()) == {1.5}


def test_values_at_month_starts(spark):
    series = [("A", dt.date(2024, 1, 1), 1.0), ("A", dt.date(2024, 4, 1), 4.0)]
    facts = [(1, "A", dt.date(2024, 3, 1)), (2, "A", dt.date(2024, 4, 1)), (3, "A", dt.date(2024, 9, 1))]
    got = _run(spark, series, facts, fallback=True)
    assert got == {1: 1.0, 2: 4.0, 3: 4.0}


def test_facts_are_not_shuffled_for_the_bounds_of_few_series(spark):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        s = spark.createDataFrame([("A", D0, 1.0)], "k string, date date, v double")
        f = spark.createDataFrame([(1, "A", D0)], "fid int, k string, d date")
        out = asof_lookup(f, s, [F.col("k")], ["k"], F.col("d"), "date", "v", "val")
        assert out._jdf.queryExecution().sparkPlan().toString().count("BroadcastHashJoin") == 1
        assert [r.val for r in out.collect()] == [1.0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
