import pytest
from pyspark.sql import types as T

from sensorlake.functions import status

MAP = T.MapType(T.StringType(), T.DoubleType())


def _status(spark, readings, location, expr):
    schema = T.StructType([T.StructField("Readings", MAP), T.StructField("Location", MAP)])
    return spark.createDataFrame([(readings, location)], schema).select(expr.alias("s")).first().s


@pytest.mark.parametrize(
    "pm25, pm10, ozone, co, no2, expected",
    [
        (60, 100, 100, 9, 50, "SAFE"),
        (61, 100, 100, 9, 50, "SAFE"),
        (61, 101, 100, 9, 50, "ACCEPTABLE"),
        (61, 101, 101, 9, 50, "MODERATE"),
        (120, 350, 175, 35, 100, "MODERATE"),
        (121, 0, 0, 0, 0, "ACCEPTABLE"),
        (121, 101, 101, 10, 0, "MODERATE"),
        (121, 351, 0, 0, 0, "DANGEROUS"),
        (0, 0, 0, 36, 101, "DANGEROUS"),
        (121, 351, None, 0, 0, "ERROR"),
    ],
)
def test_air_quality_status(spark, pm25, pm10, ozone, co, no2, expected):
    readings = {"PM2_5": pm25, "PM10": pm10, "ozone": ozone, "CO": co, "NO2": no2}
    readings = {k: (None if v is None else float(v)) for k, v in readings.items()}
    assert _status(spark, readings, {}, status.air_quality_status()) == expected


@pytest.mark.parametrize(
    "longitude, humidity, temperature, pressure, expected",
    [
        (139.5357, 90, 32.2, 1000, "OK"),
        (139.5357, 91, 20, 1000, "WARNING"),
        (-74.666, 10, 32.21, 1000, "WARNING"),
        (-6.0664, 99, 35, 1000, "OK"),
        (30, 99, 35, 1000, "OK"),
        (-25, 99, 35, 1000, "OK"),
        (170.3022, 99, 35, None, "ERROR"),
        (None, 99, 35, 1000, "OK"),
        (float("nan"), 99, 35, 1000, "OK"),
    ],
)
def test_weather_status(spark, longitude, humidity, temperature, pressure, expected):
    readings = {"humidity": float(humidity), "temperature": float(temperature), "pressure": None if pressure is None else float(pressure)}
    location = {"longitude": None if longitude is None else float(longitude)}
    assert _status(spark, readings, location, status.weather_status()) == expected


def test_missing_readings_rules(spark):
    schema = T.StructType([T.StructField("Readings", MAP), T.StructField("TextReadings", T.MapType(T.StringType(), T.StringType()))])
    rows = [
        ({"a": 1.0}, {}),
        ({"a": None}, {}),
        ({"a": float("nan")}, {}),
        ({"": 1.0}, {}),
        ({"a": 1.0}, {"": "x"}),
        ({}, {"wind_direction": "NE"}),
        ({}, {}),
    ]
    got = [r.m for r in spark.createDataFrame(rows, schema).select(status.has_missing_reading("Readings", "TextReadings").alias("m")).collect()]
    assert got == [False, True, True, True, True, False, False]


def test_band_counts_ignore_nan_and_count_fractions(spark):
    readings = {"PM2_5": float("nan"), "PM10": 350.5, "ozone": 100.5, "CO": None, "NO2": 1e30}
    schema = T.StructType([T.StructField("Readings", MAP)])
    row = spark.createDataFrame([(readings,)], schema).select(
        status.moderate_count().alias("m"), status.dangerous_count().alias("d")
    ).first()
    assert (row.m, row.d) == (1, 2)


def test_sensor_status_other_types(spark):
    schema = T.StructType([T.StructField("SensorType", T.StringType()), T.StructField("Readings", MAP), T.StructField("Location", MAP)])
    rows = [("Weather", {"humidity": 1.0}, {}), ("air_quality", {"CO": 1.0}, {})]
    got = [r.s for r in spark.createDataFrame(rows, schema).select(status.sensor_status().alias("s")).collect()]
    assert got == [None, "SAFE"]


def test_status_totals_match_python_rules(spark, data_root):
    """Status per message recomputed in plain Python from the plain-Python decoder."""
    from python_decoder import decode as python_decode

    from sensorlake.plans import messages

    data_dir = f"{data_root}/sf0.001"
    expected = {}
    for r in spark.read.parquet(f"{data_dir}/sensor_messages.parquet").select("value").collect():
        rec, _ = python_decode(r.value)
        if rec is None or rec["SensorType"] not in ("air_quality", "weather"):
            continue
        label = _python_status(rec)
        expected[(rec["SensorType"], label)] = expected.get((rec["SensorType"], label), 0) + 1
    got = {(r.SensorType, r.status): r.messages for r in messages.status_totals(spark, data_dir).collect()}
    assert got == expected


def _usable(v):
    return v is not None and v == v


def _python_status(rec):
    readings, text = rec["Readings"], rec["TextReadings"]
    missing = any(v is None or v != v or k == "" for k, v in readings.items()) or "" in text
    if missing:
        return "ERROR"
    if rec["SensorType"] == "air_quality":
        bands = [("PM2_5", 60, 120), ("PM10", 100, 350), ("ozone", 100, 175), ("CO", 9, 35), ("NO2", 50, 100)]
        high = sum(1 for n, lo, hi in bands if _usable(readings.get(n)) and readings[n] > hi)
        raised = sum(1 for n, lo, hi in bands if _usable(readings.get(n)) and lo < readings[n] <= hi)
        if high >= 2:
            return "DANGEROUS"
        if raised >= 3:
            return "MODERATE"
        if raised == 2 or high == 1:
            return "ACCEPTABLE"
        return "SAFE"
    lon = rec["Location"].get("longitude")
    outside = _usable(lon) and (lon > 30 or lon < -25)
    hot = (_usable(readings.get("humidity")) and readings["humidity"] > 90) or (
        _usable(readings.get("temperature")) and readings["temperature"] > 32.2
    )
    return "WARNING" if outside and hot else "OK"


def test_counts_leave_out_missing_values_and_nan(spark):
    nan, infinity = float("nan"), float("inf")
    rows = [({"PM2_5": nan, "PM10": None, "ozone": infinity, "CO": 35.0, "NO2": 50.0},), ({},), (None,), ({"PM2_5": 60.5, "ozone": 175.5},)]
    counts = status.moderate_count().alias("m"), status.dangerous_count().alias("d")
    got = spark.createDataFrame(rows, "Readings map<string,double>").select(*counts).collect()
    assert [tuple(r) for r in got] == [(1, 1), (0, 0), (0, 0), (1, 1)]
