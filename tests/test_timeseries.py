import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from sensorlake.operators.timeseries import latest_earlier, trailing_window_stats

BASE = dt.datetime(2026, 6, 1, 0, 0, 0)


def _rows(seed: int, n: int = 300):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        key = rng.choice(["hot", "hot", "hot", "a", "b"])
        t = BASE + dt.timedelta(seconds=rng.randint(0, 600), microseconds=rng.choice([0, 0, 1, 999_999]))
        value = rng.choice([None, float(rng.randint(0, 9))])
        rows.append((key, t, value))
    rows += rows[:10]  # repeated rows
    return rows


@pytest.mark.parametrize("seed, bucket_seconds", [(1, 7), (2, 7), (3, 60), (4, 1), (5, 10_000)])
def test_latest_earlier_matches_brute_force(spark, seed, bucket_seconds):
    rows = _rows(seed)
    df = spark.createDataFrame(rows, "k string, t timestamp, v double")
    out = latest_earlier(df, "k", "t", F.col("v"), "prev", bucket_seconds=bucket_seconds).select(
        "k", "t", "v", F.col("prev.t").alias("pt"), F.col("prev.v").alias("pv")
    )
    got = sorted(((r.k, r.t, r.v, r.pt, r.pv) for r in out.collect()), key=repr)

    def micros(t):
        return (t - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)

    expected = []
    for k, t, v in rows:
        earlier = [(micros(t2), v2) for k2, t2, v2 in rows if k2 == k and t2 < t and v2 is not None]
        best = max(earlier) if earlier else (None, None)
        expected.append((k, t, v, best[0], best[1]))
    assert got == sorted(expected, key=repr)


@pytest.mark.parametrize("seed, parts", [(4, 10), (5, 3), (6, 1), (7, 30)])
def test_trailing_window_matches_brute_force(spark, seed, parts):
    rows = [(k, t, v) for k, t, v in _rows(seed) if v is not None]
    df = spark.createDataFrame(rows, "k string, t timestamp, v double")
    out = trailing_window_stats(df, "k", "t", "v", 30, "n", "m", parts=parts)
    got = sorted(((r.k, r.t, r.v, r.n, round(r.m, 9)) for r in out.collect()), key=repr)
    expected = []
    for k, t, v in rows:
        frame = [v2 for k2, t2, v2 in rows if k2 == k and t - dt.timedelta(seconds=30) < t2 <= t]
        expected.append((k, t, v, len(frame), round(sum(frame) / len(frame), 9)))
    assert got == sorted(expected, key=repr)


def test_huge_value_leaves_later_means_exact(spark):
    values = [10.0, 1e30, 20.0, 30.0, 40.0, 50.0, 60.0]
    rows = [("a", BASE + dt.timedelta(minutes=5 * i), v) for i, v in enumerate(values)]
    out = trailing_window_stats(spark.createDataFrame(rows, "k string, t timestamp, v double"), "k", "t", "v", 600, "n", "m")
    means = [r.m for r in out.orderBy("t").collect()]
    assert means[3:] == [25.0, 35.0, 45.0, 55.0]


def test_hot_key_is_never_dealt_out_whole(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = spark.createDataFrame(_rows(9), "k string, t timestamp, v double").withColumn("payload", F.lit("x"))
        plan = latest_earlier(df, "k", "t", F.col("v"), "prev")._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    joins = [line for line in plan.splitlines() if "Join" in line]
    assert joins and all("_b#" in line for line in joins)
