"""Incidents, wind directions, clocks, calibration, next-day loads and published streams on small inputs."""

import datetime as dt

from pyspark.sql import functions as F

from compare import normalize
from sensorlake.functions.time import parse_event_time
from sensorlake.operators import correlate, decode, incidents
from sensorlake.plans import messages, storage, streams

BASE = dt.datetime(2026, 6, 1, 8)
ROWS = "timestamp timestamp, SensorId string, SensorType string, Readings map<string,double>, TextReadings map<string,string>, latitude double, longitude double"


def _at(minutes):
    return BASE + dt.timedelta(minutes=minutes)


def _air(minutes, sensor, pm):
    return (_at(minutes), sensor, "air_quality", {"PM2_5": pm}, {}, 1.0, 2.0)


def _wind(minutes, direction):
    return (_at(minutes), "w", "weather", {}, {"wind_direction": direction}, 1.0, 2.0)


def test_only_a_safe_point_ends_an_incident(spark):
    levels = [(0, 130.0), (1, 121.0), (1, 5.0), (2, None), (300, 500.0), (301, 120.0), (302, 121.0)]
    df = spark.createDataFrame([_air(m, "a", v) for m, v in levels], ROWS)
    got = sorted((r.started, r.ended, r.readings, r.peak) for r in incidents.pollution_incidents(df).collect())
    assert got == [(_at(0), _at(300), 3, 500.0), (_at(302), _at(302), 1, 121.0)]


def test_air_readings_take_the_latest_wind_of_ten_minutes(spark):
    rows = [_wind(1, "N"), _wind(8, "S"), _wind(8, "E"), _air(0, "a", 1.0), _air(1, "a", 2.0), _air(7, "a", 4.0)]
    rows += [_air(8, "a", 10.0), _air(18, "b", 20.0), _air(18.1, "b", 99.0)]
    got = incidents.pollution_by_wind_direction(spark.createDataFrame(rows, ROWS)).collect()
    assert sorted((r.wind_direction, r.readings, r["avg_PM2_5"]) for r in got) == [("E", 2, 15.0), ("N", 2, 3.0)]


def test_clock_offset_is_the_rounded_median_delay(spark):
    minutes = {"right": [0, 1, 200], "local": [120, 125, 700], "ahead": [-61, -60, -59], "half": [30, 30], "even": [0, 60]}
    rows = [(s, BASE, m * 60_000_000) for s, lags in minutes.items() for m in lags]
    df = spark.createDataFrame(rows, "SensorId string, timestamp timestamp, lag long")
    df = df.select("SensorId", "timestamp", incidents.whole_hours(F.col("lag")).alias("lag_hours"))
    got = incidents.correct_clocks(df, incidents.clock_offsets(df)).distinct().collect()
    hours = {r.SensorId: r.clock_offset_hours for r in got}
    assert hours == {"right": 0, "local": 2, "ahead": -1, "half": 1, "even": 0}
    assert all(r.corrected_timestamp == BASE + dt.timedelta(hours=r.clock_offset_hours) for r in got)


def test_bias_compares_with_other_sensors_of_the_hour(spark):
    rows = [_air(0, "a", 10.0), _air(1, "a", 20.0), _air(2, "b", 5.0), _air(3, "c", 7.0), _air(90, "a", 50.0)]
    got = incidents.calibration_bias(incidents.sensor_levels(spark.createDataFrame(rows, ROWS))).collect()
    assert sorted((r.SensorId, r.site_hours, r.bias) for r in got) == [("a", 1, 9.0), ("b", 1, -6.0), ("c", 1, -3.0)]


def test_loading_a_day_equals_computing_all_at_once(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.001"
    first, second = (spark.read.parquet(f"{data_dir}/{n}.parquet") for n in ("sensor_messages", "sensor_messages_day2"))
    loads = [f"{scratch}/{i}" for i in range(4)]
    storage.load_records(first, first.limit(0), [], loads[0])
    changes = storage.load_records(second, first, loads[:1], loads[1])
    both = messages.distinct_records(first.union(second))
    at_once = correlate.site_window_averages(correlate.windowed_sides(both))
    assert normalize(correlate.averages_of_totals(storage.stored_totals(spark, loads[:2])).collect()) == normalize(at_once.collect())
    assert {r.change for r in changes.select("change").distinct().collect()} == {"new", "revised"}
    assert changes.where("(change = 'new') != (old_avg_CO is null and old_avg_temperature is null)").count() == 0
    again = storage.load_records(second, first.union(second), loads[:2], loads[2])
    assert again.count() == 0
    assert storage.load_records(second, first, [loads[0], loads[2]], loads[3]).count() == changes.count()


def test_a_load_writes_only_the_dates_that_it_touches(spark, data_root, scratch):
    records = spark.read.parquet(f"{data_root}/sf0.001/sensor_messages_day2.parquet")
    one_day = messages.enriched(spark, f"{data_root}/sf0.001", keep=("partition", "offset")).where("to_date(timestamp) = '2026-06-01'")
    first = spark.read.parquet(f"{data_root}/sf0.001/sensor_messages.parquet").join(one_day.select("partition", "offset"), ["partition", "offset"], "left_semi")
    storage.load_records(records, records.limit(0), [], f"{scratch}/all")
    storage.load_records(first, records, [f"{scratch}/all"], f"{scratch}/one")
    dates = lambda load: {r.date.isoformat() for r in spark.read.parquet(f"{scratch}/{load}/totals").select("date").distinct().collect()}
    assert dates("one") <= {"2026-05-31", "2026-06-01"} and len(dates("all")) > 1


def test_published_stream_decodes_to_the_same_readings(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    fields = ["SensorId", "SensorType", "Status", "Readings", "Location", "TextReadings"]
    written = decode.decode_messages(streams.stream_publish_messages(spark, data_dir), keep=("key",))
    assert written.where(F.col("key").cast("string") != F.col("SensorId")).count() == 0
    got = written.select(parse_event_time("Timestamp").alias("timestamp"), *fields)
    # The wire format has milliseconds.
    want = messages.enriched(spark, data_dir, keep=()).where("timestamp is not null")
    want = want.select(F.date_trunc("millisecond", "timestamp").alias("timestamp"), *fields)
    assert normalize(got.collect()) == normalize(want.collect())
