"""Recovered readings, withdrawn sensors, measuring sites and the board of current conditions."""

import datetime as dt
import json
import math
import os

import pytest
from pyspark.sql import functions as F

from compare import diff, duckdb_rows, normalize
from sensorlake.functions.time import parse_written_time
from sensorlake.operators import correlate, recovery, sites
from sensorlake.plans import messages, storage, streams
from sensorlake.plans.expected_sql import ORACLES
from sensorlake.schema import TOPIC_SCHEMA
from sensorlake.streaming import job
from sensorlake.streaming.board import read_board

NOON = dt.datetime(2026, 6, 1, 12)


def test_written_times(spark):
    cases = {
        "2026-06-01 12:00:00Z": NOON,
        "2026-06-01T12:00:00.123456789Z": NOON.replace(microsecond=123456),
        "2026-06-01T14:00:00.5+02:00": NOON.replace(microsecond=500000),
        "2026-06-01T06:30:00-05:30": NOON,
        "2026-06-01T17:30:00+0530": NOON,
        "2026-06-01T14:00:00+02": NOON,
        "2026-02-30T12:00:00Z": None,
        "2026-06-01T25:00:00Z": None,
        "2026-06-01  12:00:00Z": None,
        "2026-06-01T12:00:00": None,
        "2026-06-01T12:00:00.Z": None,
        "2026-06-01T12:00:00Z\n": None,
        "": None,
    }
    rows = spark.createDataFrame([(text,) for text in cases], "text string").select("text", parse_written_time("text").alias("t")).collect()
    assert {r["text"]: r["t"] for r in rows} == cases


def _records(spark, values):
    """Topic records made up for the test."""
    rows = [(None, v.encode(), "t", 0, i, NOON, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def _message(**changes):
    fields = {"Timestamp": "2026-06-01T12:00:00.000Z", "SensorId": "w_1", "SensorType": "weather"}
    fields |= {"Readings": {"temperature": 2.5, "wind_direction": "N", "humidity": None}, "Location": {"latitude": 1, "longitude": 2}, "Status": "OK"}
    for name, value in changes.items():
        fields.pop(name, None)
        fields |= value
    return json.dumps(fields)


def test_readings_with_other_names_or_times_come_back(spark):
    values = [
        _message(),  # not lost
        _message(SensorId={"sensor_id": "w_2"}, Timestamp={"timestamp": "2026-06-01 12:00:00Z"}),
        _message(SensorId={"sensor_id": "w_3", "sensorid": "w_4"}),  # two candidates
        _message(SensorId={"sensor_id": "w_5", "SensorId": None}),  # present, though null
        _message(Timestamp={"Timestamp": "2026-06-01T14:00:00+02:00"}),
        _message(Timestamp={"Timestamp": "yesterday"}),
        _message(Readings={"READINGS": {"temperature": 7}}, Status={"_status_": "OK"}),
        _message(Status={"state": "OK"}),
        _message(SensorId={"sensor_id": 5}),
        _message(SensorId={"sensor_id": "w_6"}) + "{}",
        "[1]",
        "",
    ]
    got = {r["offset"]: r for r in recovery.recover_readings(_records(spark, values)).collect()}
    assert sorted(got) == [1, 4, 6]
    assert all(r["timestamp"] == NOON for r in got.values())
    assert (got[1]["SensorId"], got[1]["Readings"], got[1]["TextReadings"]) == ("w_2", {"temperature": 2.5, "humidity": None}, {"wind_direction": "N"})
    assert (got[6]["Readings"], got[6]["Location"], got[6]["Status"]) == ({"temperature": 7.0}, {"latitude": 1.0, "longitude": 2.0}, "OK")


def test_recovered_readings_are_added_once(spark, data_root, scratch):
    records = messages.topic_records(spark, f"{data_root}/sf0.001")
    rows = messages.distinct_records(records).drop("arrival").withColumn("timed", F.col("timestamp").isNotNull())
    table = f"{scratch}/enriched"
    rows.write.partitionBy("timed").parquet(table)
    before = rows.where("timed").count()
    added = storage.add_recovered(records, table, f"{scratch}/first").count()
    assert added > 0
    assert storage.add_recovered(records, table, f"{scratch}/second").count() == 0
    stored = spark.read.parquet(table).where("timed = 'true'")
    assert stored.count() == stored.select("topic", "partition", "offset").distinct().count() == before + added
    left = spark.read.parquet(f"{scratch}/first/untimed")
    assert left.join(stored, ["topic", "partition", "offset"]).count() == 0


def test_only_records_without_a_timed_row_are_parsed_again(spark, data_root, monkeypatch):
    parsed, recover = [], recovery.recover_readings
    monkeypatch.setattr(recovery, "recover_readings", lambda records: parsed.append(records) or recover(records))
    data_dir = f"{data_root}/sf0.001"
    storage.recover_lost_readings(spark, data_dir)
    records = messages.topic_records(spark, data_dir)
    position = ["topic", "partition", "offset"]
    timed = messages.distinct_records(records).where(F.col("timestamp").isNotNull()).select(*position)
    assert 0 < parsed[0].count() == records.join(timed, position, "left_anti").count() < records.count() / 2


def test_records_without_a_position_or_in_copies_are_not_taken_for_timed(spark):
    position = "topic string, partition int, offset long"
    records = spark.createDataFrame([("t", 0, 1), ("t", 0, 2), ("t", 0, 2), ("t", None, 1), (None, 0, 1)], position)
    timed = spark.createDataFrame([("t", 0, 1), ("t", None, 1), (None, 0, 1)], position)
    rows = recovery.not_timed(records, timed).select("topic", "partition", "offset")
    assert "Broadcast" not in rows._jdf.queryExecution().executedPlan().toString()
    left = [tuple(r) for r in rows.collect()]
    assert sorted(left, key=str) == [("t", 0, 2), ("t", 0, 2), ("t", None, 1), (None, 0, 1)]


@pytest.mark.parametrize("sensor", ["air_quality_0007", "nobody"])
def test_withdrawing_a_sensor_equals_computing_without_it(spark, data_root, scratch, sensor):
    averages = lambda rows: correlate.site_window_averages(correlate.windowed_sides(rows))
    enriched = messages.distinct_records(messages.topic_records(spark, f"{data_root}/sf0.001"))
    enriched.write.parquet(f"{scratch}/enriched")
    enriched = spark.read.parquet(f"{scratch}/enriched")
    changes = storage.withdraw_readings(enriched, averages(enriched), sensor, f"{scratch}/new")
    assert {r.change for r in changes.select("change").distinct().collect()} == ({"removed", "revised"} if sensor != "nobody" else set())
    rest, kept = (spark.read.parquet(f"{scratch}/new/{name}") for name in ("enriched", "averages"))
    expected = enriched.where(F.col("SensorId") != sensor)
    assert rest.count() == expected.count()
    assert normalize(kept.collect()) == normalize(averages(expected).collect())
    assert storage.withdraw_readings(rest, kept, sensor, f"{scratch}/again").count() == 0


def _sites_by_hand(positions, metres):
    def apart(p, q):
        a, b = math.radians(p[0]), math.radians(q[0])
        h = math.sin((a - b) / 2) ** 2 + math.cos(a) * math.cos(b) * math.sin(math.radians(p[1] - q[1]) / 2) ** 2
        return 2 * sites.EARTH_RADIUS * math.asin(min(1, math.sqrt(h)))

    left, found = set(positions), {}
    while left:
        group, todo = set(), [left.pop()]
        while todo:
            p = todo.pop()
            group.add(p)
            near = {q for q in left if apart(p, q) <= metres}
            left -= near
            todo += near
        top = min(group, key=lambda p: (-positions[p], p))
        found |= {p: top for p in group}
    return found


@pytest.mark.parametrize("metres", [150.0, 40.0])
def test_sites_match_a_comparison_of_all_positions(spark, metres):
    step = 0.0001
    positions = {(round(10 + i * 0.0013, 4), 20.0): 1 + i % 3 for i in range(40)}  # a chain, 144.6 m from link to link
    positions |= {(round(50 + (i * 7 % 60) * step, 4), round(5 + (i * 11 % 90) * step, 4)): i % 5 for i in range(150)}
    positions |= {(0.0, 180.0): 5, (0.0, -179.999): 6, (0.0, -179.9): 7, (90.0, 0.0): 1, (90.0, 77.0): 1, (89.9995, -120.0): 1}
    df = spark.createDataFrame([(*p, n) for p, n in positions.items()], "lat double, lon double, readings long")
    got = {(r.lat, r.lon): (r.site_lat, r.site_lon) for r in sites.find_measuring_sites(df, metres).collect()}
    assert got == _sites_by_hand(positions, metres)


def test_sites_of_the_topic(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    got = messages.find_measuring_sites(spark, data_dir).collect()
    expected = _sites_by_hand({(r.lat, r.lon): r.readings for r in got}, 150)
    assert {(r.lat, r.lon): (r.site_lat, r.site_lon) for r in got} == expected
    rows = messages.distinct_records(messages.topic_records(spark, data_dir))
    assert sum(r.readings for r in got) == rows.where("abs(latitude) <= 90 and abs(longitude) <= 180").count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_board_matches_expected_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    expected = normalize(duckdb_rows(data_dir, ORACLES["stream_current_conditions"]))
    actual = normalize(streams.stream_current_conditions(spark, data_dir).collect())
    assert actual == expected, diff(expected, actual)


def test_board_is_the_same_after_a_restart_and_in_any_order(spark, data_root, scratch):
    records = spark.read.parquet(f"{data_root}/sf0.001/sensor_messages.parquet")
    parts = records.randomSplit([1.0] * 8, seed=3)
    landed, board = f"{scratch}/topic", f"{scratch}/board"
    stream = lambda: spark.readStream.schema(TOPIC_SCHEMA).option("maxFilesPerTrigger", "1").parquet(landed)
    for half in (parts[4:], parts[:4]):
        for part in half:
            part.coalesce(1).write.mode("append").parquet(landed)
        job.await_queries([streams.keep_current_conditions(stream(), board, f"{scratch}/checkpoint")])
    whole = streams.stream_current_conditions(spark, f"{data_root}/sf0.001")
    assert normalize(read_board(spark, board).collect()) == normalize(whole.collect())
    assert len(os.listdir(board)) <= 10  # older versions are gone
