"""Analyses of sites and sensors on a few made-up readings, with results worked out by hand."""

import datetime as dt

import pytest

from sensorlake.operators import analytics, dedupe, quality

DAY = dt.datetime(2026, 5, 25)
ROWS = """timestamp timestamp, SensorId string, SensorType string, Readings map<string,double>,
    Location map<string,double>, Status string, latitude double, longitude double"""
SITES = "site_id long, site_code string, zone string, latitude double, longitude double"
NAN = float("nan")


def _at(hour, minute=0):
    return DAY + dt.timedelta(hours=hour, minutes=minute)


def _row(time, sensor, kind, readings, status="SAFE", lat=1.0, lon=2.0):
    return (time, sensor, kind, readings, {"latitude": lat, "longitude": lon}, status, lat, lon)


@pytest.fixture(scope="module")
def enriched(spark):
    rows = [
        _row(_at(8, 1), "a", "air_quality", {"PM2_5": 10.0}, "DANGEROUS"),
        _row(_at(8, 4), "a", "air_quality", {"PM2_5": 30.0}),
        _row(_at(8, 5), "a", "air_quality", {"PM2_5": 50.0}, lat=1.00004),  # rounds to the first site
        _row(_at(8, 59), "w", "weather", {"temperature": 20.0}, "OK"),
        _row(_at(9), "w", "weather", {"temperature": NAN}, "OK"),
        _row(_at(24 + 8), "a", "air_quality", {"PM2_5": None}, "DANGEROUS", lat=5.0),
        _row(_at(24 + 9), "b", "air_quality", {"PM2_5": 7.0}, lat=9.0),  # no such site
        _row(_at(24 + 9), "b", "air_quality", {"PM2_5": 7.0}, lat=None),
        _row(None, "b", "air_quality", {"PM2_5": 7.0}),
        _row(_at(8, 2), "x", "Weather", {"temperature": 99.0}, "OK"),  # not the exact type
    ]
    return spark.createDataFrame(rows, ROWS)


@pytest.fixture(scope="module")
def sites(spark):
    return spark.createDataFrame([(1, "S1", " Urban", 1.0, 2.0), (2, "S2", None, 5.0, 2.0), (3, "S3", "rural", 7.0, 2.0)], SITES)


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_stored_readings_get_their_site(enriched, sites):
    found = analytics.geo_enrich_readings(enriched, sites).collect()
    assert len(found) == 10
    by_site = {k: sorted(r.SensorId for r in found if r.site_id == k) for k in (1, 2, 3, None)}
    assert by_site == {1: ["a", "a", "a", "b", "w", "w", "x"], 2: ["a"], 3: [], None: ["b", "b"]}
    assert {(r.site_code, r.zone) for r in found if r.site_id == 1} == {("S1", " Urban")}


def test_dashboard_has_a_row_for_each_site_and_hour(enriched, sites):
    found = analytics.dashboard_series(enriched, sites).select("site_id", "hour", "site_code", "messages", "avg_PM2_5", "avg_temperature")
    assert _sorted(found) == [
        (1, _at(8), "S1", 4, 30.0, 20.0),
        (1, _at(9), "S1", 1, None, None),
        (2, _at(32), "S2", 1, None, None),
    ]


def test_zones_are_summed_up_by_day(enriched, sites):
    found = {(r.zone, str(r.day)[:10]): (r.air_messages, r["avg_PM2_5"], r.dangerous_share) for r in analytics.regional_summary(enriched, sites).collect()}
    assert found == {("urban", "2026-05-25"): (3, 30.0, 1 / 3), ("unknown", "2026-05-26"): (1, None, 1.0)}


def test_heat_map_counts_statuses_by_hour_of_day(enriched, sites):
    found = _sorted(analytics.site_status_heatmap(enriched, sites).select("site_id", "hour_of_day", "Status", "messages"))
    assert found == [(1, 8, "DANGEROUS", 1), (1, 8, "OK", 2), (1, 8, "SAFE", 2), (1, 9, "OK", 1), (2, 8, "DANGEROUS", 1)]


def test_windows_are_five_minutes_and_open_at_their_end(enriched):
    found = analytics.windowed_reading_stats(enriched).where("lat = 1")
    found = found.select("window_start", "lat", "lon", "reading", "n", "min_value", "max_value", "avg_value")
    assert _sorted(found) == [
        (_at(8), 1.0, 2.0, "PM2_5", 2, 10.0, 30.0, 20.0),
        (_at(8, 5), 1.0, 2.0, "PM2_5", 1, 50.0, 50.0, 50.0),
        (_at(8, 55), 1.0, 2.0, "temperature", 1, 20.0, 20.0, 20.0),
    ]


def test_standard_scores_within_type_and_reading(spark):
    rows = [_row(_at(1), "a", "air_quality", {"CO": v, "ozone": 4.0}) for v in (1.0, 2.0, 3.0, NAN, None)]
    rows.append(_row(_at(1), "w", "weather", {"CO": 100.0, "humidity": 5.0}))
    found = analytics.standardize_readings(spark.createDataFrame(rows, ROWS)).collect()
    assert sorted((r.value, r.z) for r in found if r.reading == "CO") == [(1.0, -1.0), (2.0, 0.0), (3.0, 1.0)]
    # Neither a constant reading nor a single one has a deviation.
    assert [(r.reading, r.z) for r in found if r.reading != "CO"].count(("ozone", None)) == 5
    assert ("humidity", None) in [(r.reading, r.z) for r in found]


def test_window_averages_far_from_the_sites_mean(spark):
    schema = "window struct<start:timestamp,end:timestamp>, lat double, lon double, avg_CO double, avg_temperature double"
    window = lambda i: (_at(0, i), _at(0, i + 2))
    rows = [(window(i), 1.0, 2.0, 10.0, float(i)) for i in range(15)] + [(window(20), 1.0, 2.0, 26.0, 15.0)]
    rows += [(window(30), 1.0, 2.0, NAN, 1.0), (window(31), 1.0, 2.0, None, 1.0)]
    rows += [(window(i), 3.0, 2.0, v, None) for i, v in enumerate((1.0, 1.0, 1.0))]
    (found,) = analytics.correlation_anomalies(spark.createDataFrame(rows, schema)).collect()
    # Of sixteen values, fifteen are 10 and one is 26: the mean is 11 and the variance (15 + 225) / 15 = 16.
    assert found.window.start == _at(0, 20) and found.avg_CO == 26.0 and found.z == pytest.approx(15 / 4)


def test_correlation_needs_two_values_that_differ(spark):
    schema = "lat double, lon double, avg_CO double, avg_temperature double"
    rows = [(1.0, 0.0, x, y) for x, y in ((1.0, 6.0), (2.0, 4.0), (3.0, 2.0), (NAN, 50.0), (9.0, None))]
    rows += [(2.0, 0.0, 1.0, 1.0), (2.0, 0.0, 1.0, 5.0), (3.0, 0.0, 1.0, 1.0), (4.0, 0.0, None, 1.0)]
    rows += [(5.0, 0.0, x, y) for x, y in ((1.0, 1.0), (2.0, 3.0), (3.0, 2.0))]
    found = {r.lat: (r.n, r.corr_co_temperature) for r in analytics.site_weather_pollutant_correlation(spark.createDataFrame(rows, schema)).collect()}
    assert found == {1.0: (3, pytest.approx(-1)), 2.0: (2, None), 3.0: (1, None), 5.0: (3, pytest.approx(0.5))}


def test_sensors_that_report_from_more_than_one_site(enriched):
    found = analytics.sensor_location_changes(enriched).select("SensorId", "sites_seen", "rows", "first_seen", "last_seen")
    assert _sorted(found) == [("a", 2, 4, _at(8, 1), _at(32)), ("b", 2, 2, _at(33), _at(33))]


def test_error_rates_of_sensors_and_sites(enriched, sites):
    by_sensor = quality.sensor_error_rate(enriched).select("SensorId", "messages", "errors", "error_rate")
    assert _sorted(by_sensor) == [("a", 4, 1, 0.25), ("b", 3, 0, 0.0), ("w", 2, 1, 0.5)]
    by_site = {(r.site_id, str(r.day)[:10]): (r.site_code, r.messages, r.errors, r.error_rate) for r in analytics.site_error_rate(enriched, sites).collect()}
    assert by_site == {(1, "2026-05-25"): ("S1", 5, 1, 0.2), (2, "2026-05-26"): ("S2", 1, 1, 1.0)}


def test_gaps_are_longer_than_ten_minutes(spark):
    times = [_at(1), _at(1, 10), _at(1, 10), _at(1, 21), None, _at(30)]
    rows = [_row(t, "a", "weather", {}) for t in times] + [_row(_at(2), "b", "weather", {})]
    found = analytics.sensor_reporting_gaps(spark.createDataFrame(rows, ROWS)).select("SensorId", "gap_start", "gap_end", "gap_minutes")
    assert _sorted(found) == [("a", _at(1, 10), _at(1, 21), 11.0), ("a", _at(1, 21), _at(30), 1719.0)]


def test_a_topic_position_counts_once(spark):
    rows = [("t", 0, 5, b"x"), ("t", 0, 5, b"x"), ("t", 1, 5, b"x"), ("u", 0, 5, b"x"), ("t", 0, 6, None), ("t", 0, 6, None)]
    found = dedupe.dedupe_deliveries(spark.createDataFrame(rows, "topic string, partition int, offset long, value binary"))
    assert sorted((r.topic, r.partition, r.offset) for r in found.collect()) == [("t", 0, 5), ("t", 0, 6), ("t", 1, 5), ("u", 0, 5)]
