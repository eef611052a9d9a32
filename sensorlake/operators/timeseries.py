"""Per-sensor time-series primitives that stay balanced when one sensor is very hot.

A window partitioned by sensor alone would send all rows of a sensor to one task, and one
sensor may send a large share of all messages. These primitives partition by
(sensor, time bucket) instead, so a task holds one sensor's rows of one bucket, and carry
what crosses bucket edges through a small per-(sensor, bucket) table whose size depends
on the time span and the number of sensors, not on the message rate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_SECONDS = 600


def _bucket(us: Column, bucket_us: int) -> Column:
    return ((us - F.pmod(us, F.lit(bucket_us))) / bucket_us).cast("long")


def latest_earlier(
    df: DataFrame,
    key: str,
    time_col: str,
    value: Column,
    out: str,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Add ``out``: struct(t, v) of the same key's latest strictly earlier row with a non-NULL value.

    ``t`` is the earlier row's time in microseconds and ``v`` its value; among rows sharing
    that time the greatest value wins. NULL when there is none. A task holds one key's rows
    of ``bucket_seconds`` at a time; the width affects speed alone.
    """
    bucket_us = bucket_seconds * 1_000_000
    us = F.unix_micros(F.col(time_col))
    rows = df.withColumn("_t", us).withColumn("_v", value).withColumn("_b", _bucket(us, bucket_us))
    candidate = F.when(F.col("_v").isNotNull(), F.struct(F.col("_t").alias("t"), F.col("_v").alias("v")))
    inside = Window.partitionBy(key, "_b").orderBy("_t").rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_inside", F.max(candidate).over(inside))
    per_bucket = rows.groupBy(key, "_b").agg(F.max(candidate).alias("_last"))
    earlier = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(key, "_b", F.max("_last").over(earlier).alias("_carry"))
    joined = rows.join(carry, [key, "_b"], "left")
    return joined.withColumn(out, F.coalesce("_inside", "_carry")).drop("_t", "_b", "_v", "_inside", "_carry")


def trailing_window_stats(
    df: DataFrame,
    key: str,
    time_col: str,
    value_col: str,
    window_seconds: int,
    count_out: str,
    avg_out: str,
    parts: int = 10,
) -> DataFrame:
    """For each row: count and mean of the key's values with time in (time - window, time].

    Time is cut into buckets, ``parts`` to a window. A row's frame is its own bucket up to the
    row, the whole buckets before it, and the end of the bucket one window back. Whole buckets
    come from a table of sums per bucket. For the last part each row also stands in the bucket
    one window later, and its later copies are added up backwards in time. Sums only ever grow by
    values of the frame, so a huge value never harms means of frames without it. A task holds one
    key's rows of two buckets.
    """
    width = window_seconds * 1_000_000
    if width % parts:
        raise ValueError("the window must divide into whole microseconds")
    us = F.unix_micros(F.col(time_col))
    rows = df.withColumn("_t", us).withColumn("_b", _bucket(us, width // parts))
    sums = rows.groupBy(key, "_b").agg(F.count(value_col).alias("_n"), F.sum(value_col).alias("_s"))
    whole = Window.partitionBy(key).orderBy("_b").rangeBetween(1 - parts, -1)
    between = sums.select(key, "_b", F.sum("_n").over(whole).alias("_n_whole"), F.sum("_s").over(whole).alias("_s_whole"))

    both = rows.withColumn("_own", F.explode(F.array(F.lit(True), F.lit(False))))
    both = both.withColumn("_b", F.when(F.col("_own"), F.col("_b")).otherwise(F.col("_b") + parts))
    both = both.withColumn("_t", F.when(F.col("_own"), F.col("_t")).otherwise(F.col("_t") + width))
    upto = Window.partitionBy(key, "_b").orderBy("_t").rangeBetween(Window.unboundedPreceding, 0)
    after = Window.partitionBy(key, "_b").orderBy(F.desc("_t")).rangeBetween(Window.unboundedPreceding, -1)
    own, lent = F.when(F.col("_own"), F.col(value_col)), F.when(~F.col("_own"), F.col(value_col))
    framed = (
        both.withColumn("_n_own", F.count(own).over(upto))
        .withColumn("_s_own", F.sum(own).over(upto))
        .withColumn("_n_end", F.count(lent).over(after))
        .withColumn("_s_end", F.sum(lent).over(after))
        .where("_own")
        .join(between, [key, "_b"], "left")
    )
    total = lambda kind, zero: sum((F.coalesce(f"_{kind}_{part}", F.lit(zero)) for part in ("own", "whole", "end")), F.lit(zero))
    helpers = [f"_{kind}_{part}" for kind in "ns" for part in ("own", "whole", "end")]
    return (
        framed.withColumn(count_out, total("n", 0).cast("long"))
        .withColumn(avg_out, F.try_divide(total("s", 0.0), F.col(count_out)))
        .drop("_t", "_b", "_own", *helpers)
    )
