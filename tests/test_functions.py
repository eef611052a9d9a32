import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from sensorlake.functions import readings as R
from sensorlake.functions import time as T


def _one(spark, expr, value, schema):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).first().out


@pytest.mark.parametrize(
    "suffix, expected",
    [
        ("10:00:00.123Z", dt.datetime(2025, 3, 21, 10, 0, 0, 123000)),
        ("10:00:00.1Z", dt.datetime(2025, 3, 21, 10, 0, 0, 100000)),
        ("10:00:00.123+02", dt.datetime(2025, 3, 21, 8, 0, 0, 123000)),
        ("10:00:00.123+0530", dt.datetime(2025, 3, 21, 4, 30, 0, 123000)),
        ("10:00:00Z", None),
        ("10:00:00.123", None),
        ("10:00:00.123456Z", None),
        ("10:00:00.123+02:00", None),
    ],
)
def test_parse_event_time(spark, suffix, expected):
    out = _one(spark, T.parse_event_time("t"), "2025-03-21T" + suffix, "t string")
    assert out == expected


@pytest.mark.parametrize("text", ["2025-03-21 10:00:00.123Z", " 2025-03-21T10:00:00.123Z", "2025-02-30T10:00:00.123Z", ""])
def test_parse_event_time_rejects(spark, text):
    assert _one(spark, T.parse_event_time("t"), text, "t string") is None


def test_time_parts_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        row = (
            spark.createDataFrame([("2026-05-27T23:50:04.0707Z",)], "t string")
            .select(F.to_timestamp("t").alias("ts"))
            .select(
                T.format_event_time("ts").alias("text"),
                T.utc_hour_of_day("ts").alias("hod"),
                T.utc_date("ts").cast("string").alias("day"),
                F.date_format(T.utc_hour("ts"), "HH:mm").alias("hour_local"),
            )
            .first()
        )
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row.text == "2026-05-27T23:50:04.070Z"
    assert row.hod == 23
    assert row.day == "2026-05-27"
    assert row.hour_local == "04:30"


def test_format_then_parse_round_trips(spark):
    df = spark.createDataFrame([("2026-06-01T07:15:02.113456Z",), ("1999-12-31T23:59:59.999Z",)], "t string")
    out = df.select(F.to_timestamp("t").alias("ts")).select(
        "ts", T.parse_event_time(T.format_event_time("ts")).alias("back")
    ).collect()
    for r in out:
        assert r.back == r.ts.replace(microsecond=r.ts.microsecond // 1000 * 1000)


@pytest.mark.parametrize(
    "value, expected",
    [(21.68, 21.6), (-3.57, -3.5), (0.04, 0.0), (2.3, 2.3), (None, None), (1e30, 1e30)],
)
def test_truncate_decimals(spark, value, expected):
    assert _one(spark, R.truncate_decimals("x", 1), value, "x double") == expected


def test_truncate_keeps_nan(spark):
    assert math.isnan(_one(spark, R.truncate_decimals("x", 1), float("nan"), "x double"))


@pytest.mark.parametrize(
    "value, expected", [(31.93815, 31.9382), (-6.06645, -6.0665), (31.93814, 31.9381), (31.93816, 31.9382), (None, None)]
)
def test_site_coordinate(spark, value, expected):
    assert _one(spark, R.site_coordinate("x"), value, "x double") == expected


@pytest.mark.parametrize(
    "value, typed, strict",
    [(12.9, 12, 12), (-0.5, 0, 0), (1e30, None, 2147483647), (-1e30, None, -2147483648), (float("nan"), None, 0), (None, None, None)],
)
def test_int_readings(spark, value, typed, strict):
    df = spark.createDataFrame([(value,)], "x double")
    row = df.select(R.int_reading(F.col("x")).alias("t"), R.int_reading_strict(F.col("x")).alias("s")).first()
    assert (row.t, row.s) == (typed, strict)


@pytest.mark.parametrize(
    "sensor_id, expected",
    [
        ("weather_7", ("weather", 7, "weather_0007")),
        ("air_quality_1000123", ("air_quality", 1000123, "air_quality_1000123")),
        ("weather_0101 ", ("weather", 101, "weather_0101")),
        ("Weather_0101", (None, None, None)),
        ("weather_", (None, None, None)),
        ("weather_99999999999999999999", (None, None, None)),
        ("1234", (None, None, None)),
    ],
)
def test_canonical_sensor_id(spark, sensor_id, expected):
    t, n, c = R.canonical_sensor_id("s")
    row = spark.createDataFrame([(sensor_id,)], "s string").select(t.alias("t"), n.alias("n"), c.alias("c")).first()
    assert (row.t, row.n, row.c) == expected


@pytest.mark.parametrize("name", ["dashboard_series", "site_status_heatmap", "regional_summary", "forecast_air_quality"])
def test_hourly_and_daily_queries_ignore_session_zone(spark, data_root, name):
    from compare import normalize
    from sensorlake.plans import archive

    data_dir = f"{data_root}/sf0.001"
    results = []
    for zone in ("UTC", "Asia/Kolkata"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            results.append(normalize(getattr(archive, name)(spark, data_dir).collect()))
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert results[0] == results[1]


def test_truncation_never_rounds_up(spark):
    rows = spark.createDataFrame([(0.6999999999999999,), (-0.6999999999999999,), (1.25,), (1e30,)], "v double")
    assert [r[0] for r in rows.select(R.truncate_decimals("v", 1)).collect()] == [0.6, -0.6, 1.2, 1e30]
