import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from python_decoder import decode as python_decode
from sensorlake.functions.readings import site_coordinate
from sensorlake.operators import analytics
from sensorlake.plans import archive, messages


def _python_rows(spark, data_dir):
    records = spark.read.parquet(f"{data_dir}/sensor_messages.parquet").select("partition", "offset", "value", "timestamp").collect()
    out = []
    for r in records:
        rec, _ = python_decode(r.value)
        if rec is not None:
            out.append((r, rec))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_sensors_within_tolerance(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    exact = (
        archive.enriched_archive(spark, data_dir)
        .where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .groupBy(site_coordinate("latitude").alias("lat"), site_coordinate("longitude").alias("lon"))
        .agg(F.countDistinct("SensorId").alias("n"))
    )
    exact = {(r.lat, r.lon): r.n for r in exact.collect()}
    approx = {(r.lat, r.lon): r.sensors for r in archive.approx_distinct_sensors(spark, data_dir).collect()}
    assert approx.keys() == exact.keys()
    for key, n in exact.items():
        assert approx[key] == n if n < 100 else abs(approx[key] - n) <= 0.05 * n


def test_approx_percentiles_rank_error(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    values = defaultdict(list)
    for r in archive.enriched_archive(spark, data_dir).collect():
        names = {"weather": ("humidity", "precipitation", "pressure", "temperature", "wind_speed"),
                 "air_quality": ("CO", "NO2", "PM10", "PM2_5", "ozone")}.get(r.SensorType, ())
        for name in names:
            v = (r.Readings or {}).get(name)
            if v is not None and not math.isnan(v):
                values[(r.SensorType, name)].append(v)
    got = {(r.SensorType, r.reading): r for r in archive.approx_reading_percentiles(spark, data_dir).collect()}
    assert got.keys() == values.keys()
    for key, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[key].n == n
        for q, p in ((0.5, got[key].p50), (0.9, got[key].p90), (0.99, got[key].p99)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == p]
            assert ranks, "a percentile must be one of the values"
            target = math.ceil(q * n)
            assert min(abs(rk - target) for rk in ranks) <= 0.01 * n + 1e-9


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_forecast_beats_persistence(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    rows = archive.forecast_air_quality(spark, data_dir).collect()
    assert rows
    from sensorlake.operators.analytics import site_hours

    series = defaultdict(list)
    for r in site_hours(archive.enriched_archive(spark, data_dir)).where(F.col("pm").isNotNull()).collect():
        series[(r.lat, r.lon)].append((r.hour, r.pm))
    persistence_errors, errors = [], []
    for r in rows:
        if r.predicted is not None:
            errors.append(abs(r.predicted - r.observed))
        earlier = [pm for h, pm in sorted(series[(r.lat, r.lon)]) if h < r.hour]
        if earlier:
            persistence_errors.append(abs(earlier[-1] - r.observed))
    assert sum(errors) / len(errors) <= sum(persistence_errors) / len(persistence_errors)


def test_top_sensors_and_type_counts_match_python_rules(spark, data_root):
    data_dir = f"{data_root}/odd"
    rows = _python_rows(spark, data_dir)
    by_sensor = Counter(rec["SensorId"] for _, rec in rows)
    expected_top = sorted(by_sensor.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:10]
    got_top = [(r.SensorId, r.messages) for r in sorted(messages.top_sensors_by_messages(spark, data_dir).collect(), key=lambda r: r.rank)]
    assert got_top == expected_top
    assert {r.SensorType: r.messages for r in messages.sensor_type_counts(spark, data_dir).collect()} == dict(
        Counter(rec["SensorType"] for _, rec in rows)
    )


def test_dedupe_messages_match_python_rules(spark, data_root):
    data_dir = f"{data_root}/odd"
    groups = defaultdict(list)
    for r, rec in _python_rows(spark, data_dir):
        groups[bytes(r.value)].append((r.timestamp, r.partition, r.offset, rec))
    expected = set()
    for copies in groups.values():
        first = min(copies, key=lambda c: c[:3])
        expected.add((first[1], first[2], first[3]["SensorId"], first[3]["Timestamp"], len(copies)))
    got = {(r.partition, r.offset, r.SensorId, r.Timestamp, r.copies) for r in messages.dedupe_messages(spark, data_dir).collect()}
    assert got == expected


def test_threshold_alerts_match_python_rules(spark, data_root):
    data_dir = f"{data_root}/odd"
    limits = {"PM2_5": 120, "PM10": 350, "ozone": 175, "CO": 35, "NO2": 100}
    expected = Counter()
    for r, rec in _python_rows(spark, data_dir):
        if rec["SensorType"] != "air_quality":
            continue
        for name, limit in limits.items():
            v = rec["Readings"].get(name)
            if v is not None and not math.isnan(v) and v > limit:
                expected[(r.partition, r.offset, name, v)] += 1
    got = Counter((r.partition, r.offset, r.pollutant, r.value) for r in messages.threshold_alerts(spark, data_dir).collect())
    assert got == expected


def test_reading_completeness_match_python_rules(spark, data_root):
    data_dir = f"{data_root}/odd"
    expected = {
        ("weather", n): [0, 0] for n in ("humidity", "precipitation", "pressure", "temperature", "wind_direction", "wind_speed")
    }
    expected.update({("air_quality", n): [0, 0] for n in ("CO", "NO2", "PM10", "PM2_5", "ozone")})
    for _, rec in _python_rows(spark, data_dir):
        for (t, name), counts in expected.items():
            if rec["SensorType"] != t:
                continue
            counts[0] += 1
            v = rec["Readings"].get(name)
            if (v is not None and not math.isnan(v)) or rec["TextReadings"].get(name) is not None:
                counts[1] += 1
    got = {(r.SensorType, r.reading): [r.messages, r.present] for r in messages.reading_completeness(spark, data_dir).collect()}
    assert got == expected


def test_format_sensor_id_counts(spark, data_root):
    data_dir = f"{data_root}/odd"
    rows = messages.format_sensor_id(spark, data_dir).collect()
    assert sum(r.messages for r in rows) == messages.decode_messages(spark, data_dir).count()
    for r in rows:
        if r.canonical_id is not None:
            assert r.canonical_id.split("_")[-1].lstrip("0") == str(r.sensor_number).lstrip("0")
            assert len(r.canonical_id.split("_")[-1]) >= 4


def test_delivery_lag_stats_match_python_rules(spark, data_root):
    data_dir = f"{data_root}/odd"
    from sensorlake.functions.time import parse_event_time

    times = spark.createDataFrame(
        [(r.partition, r.timestamp, rec["Timestamp"]) for r, rec in _python_rows(spark, data_dir)],
        "partition int, arrival timestamp, raw string",
    ).select("partition", "arrival", parse_event_time("raw").alias("t")).where(F.col("t").isNotNull()).collect()
    expected = defaultdict(list)
    for r in times:
        expected[r.partition].append((r.arrival - r.t).total_seconds())
    got = {r.partition: r for r in messages.delivery_lag_stats(spark, data_dir).collect()}
    assert got.keys() == expected.keys()
    for p, lags in expected.items():
        assert got[p].records == len(lags)
        assert got[p].late_10s == sum(1 for x in lags if x > 10)
        assert got[p].late_1h == sum(1 for x in lags if x > 3600)
        assert abs(got[p].max_lag_seconds - max(lags)) < 1e-6 and abs(got[p].min_lag_seconds - min(lags)) < 1e-6


def test_historical_baseline_alerts_match_python_rules(spark, data_root):
    data_dir = f"{data_root}/odd"
    import statistics

    history = defaultdict(list)
    for r in archive.enriched_archive(spark, data_dir).collect():
        if r.SensorType != "air_quality" or r.timestamp is None or r.latitude is None or r.longitude is None:
            continue
        v = (r.Readings or {}).get("PM2_5")
        if v is None or math.isnan(v):
            continue
        history[(r.latitude, r.longitude, r.timestamp.hour)].append(v)
    # Site keys are rounded by Spark itself; the rule under test is the 3-sigma comparison.
    rounded = spark.createDataFrame(
        [(lat, lon, h, v) for (lat, lon, h), vs in history.items() for v in vs], "latitude double, longitude double, h int, v double"
    ).select(site_coordinate("latitude").alias("lat"), site_coordinate("longitude").alias("lon"), "h", "v").collect()
    groups = defaultdict(list)
    for r in rounded:
        groups[(r.lat, r.lon, r.h)].append(r.v)
    baseline = {k: (statistics.mean(v), statistics.stdev(v)) for k, v in groups.items() if len(v) >= 2}
    alerts = messages.historical_baseline_alerts(spark, data_dir).collect()
    for a in alerts:
        mean, sd = baseline[(a.lat, a.lon, a.timestamp.hour)]
        assert abs(a.baseline_mean - mean) < 1e-6 and abs(a.baseline_sd - sd) < 1e-6
        assert a.PM2_5 > mean + 3 * sd
    incoming = messages.enrich_messages(spark, data_dir).where(
        (F.col("SensorType") == "air_quality") & F.col("timestamp").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    ).select(site_coordinate("latitude").alias("lat"), site_coordinate("longitude").alias("lon"), "timestamp", F.col("Readings")["PM2_5"].alias("pm")).collect()
    expected = 0
    for r in incoming:
        b = baseline.get((r.lat, r.lon, r.timestamp.hour))
        if b and r.pm is not None and not math.isnan(r.pm) and r.pm > b[0] + 3 * b[1]:
            expected += 1
    assert len(alerts) == expected


def test_every_factor_has_a_row(spark, data_root):
    schema = spark.read.parquet(f"{data_root}/sf0.001/enriched_archive.parquet").schema
    rows = {r.factor: r for r in analytics.pollutant_factor_impact(spark.createDataFrame([], schema)).collect()}
    assert set(rows) == {"humidity", "temperature", "wind_speed"}
    assert all(r.n == 0 and r.slope is None and r.r2 is None for r in rows.values())
