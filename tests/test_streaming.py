import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import normalize
from sensorlake.operators import decode
from sensorlake.plans import messages, streams
from sensorlake.sources import topic
from sensorlake.streaming import job
from sensorlake.streaming.dedupe import drop_resends
from sensorlake.streaming.job import Trigger
from sensorlake.streaming.late import LateRows, late_readings

UTC = dt.timezone.utc


def _message(ts: str, kind: str, value: float) -> bytes:
    # Made-up wire message for the test.
    readings = {"CO": value} if kind == "air_quality" else {"temperature": value}
    return json.dumps(
        {
            "Timestamp": f"2026-06-01T{ts}.000Z",
            "SensorId": f"{kind}_0001",
            "SensorType": kind,
            "Readings": readings,
            "Location": {"latitude": 31.9381, "longitude": -6.0664},
            "Status": "OK",
        }
    ).encode()


def _write_batch(folder: str, index: int, rows: list[tuple[str, str, float]]) -> None:
    arrival = dt.datetime(2026, 6, 1, 12, 0, index, tzinfo=UTC)
    table = pa.table(
        {
            "key": pa.array([None] * len(rows), pa.binary()),
            "value": pa.array([_message(*r) for r in rows], pa.binary()),
            "topic": pa.array(["env-readings"] * len(rows)),
            "partition": pa.array([0] * len(rows), pa.int32()),
            "offset": pa.array([index * 10 + i for i in range(len(rows))], pa.int64()),
            "timestamp": pa.array([arrival] * len(rows), pa.timestamp("us", tz="UTC")),
            "timestampType": pa.array([0] * len(rows), pa.int32()),
        }
    )
    path = os.path.join(folder, f"batch-{index:02d}.parquet")
    pq.write_table(table, path)
    stamp = 1_700_000_000 + index * 10
    os.utime(path, (stamp, stamp))


LAGGING = [
    [("10:00:10", "air_quality", 10), ("10:00:20", "air_quality", 20), ("10:00:30", "weather", 5)],
    [("10:05:00", "air_quality", 1)],
    [("10:05:01", "air_quality", 1)],
    [("10:00:40", "weather", 7)],
    [("10:05:00", "weather", 1)],
    [("10:05:02", "air_quality", 1)],
    [("10:00:50", "air_quality", 900), ("10:00:50", "weather", 900)],
    [("10:05:03", "air_quality", 1)],
    [("10:05:04", "air_quality", 1)],
    [("10:05:05", "air_quality", 1)],
]


def test_each_type_keeps_its_own_watermark(spark, scratch):
    source = os.path.join(scratch, "topic")
    os.makedirs(source)
    for i, rows in enumerate(LAGGING):
        _write_batch(source, i, rows)
    records = topic.read_topic_stream(spark, path=source, max_files_per_trigger=1)
    out, checkpoint = os.path.join(scratch, "out"), os.path.join(scratch, "cp")
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "2")  # the count must cover forgotten micro-batches too
    with LateRows(spark) as late:
        query = job.append_parquet(job.site_window_averages_stream(job.enriched_stream(records)), out, checkpoint, Trigger())
        job.await_queries([query])
        dropped = late.dropped(query)
    spark.conf.unset("spark.sql.streaming.numRecentProgressUpdates")
    got = sorted((r.window.start.strftime("%H:%M"), r.avg_CO, r.avg_temperature) for r in spark.read.parquet(out).collect())
    assert got == [("09:59", 15.0, 6.0), ("10:00", 15.0, 6.0)]
    assert len(query.recentProgress) <= 2 and dropped == 2  # two windows of one site


def _final_watermark(enriched):
    rows = enriched.where(
        F.col("SensorType").isin("air_quality", "weather") & F.col("timestamp").isNotNull()
        & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    )
    maxima = {r.SensorType: r.m for r in rows.groupBy("SensorType").agg(F.max("timestamp").alias("m")).collect()}
    return min(maxima.values()) - dt.timedelta(seconds=10)


def test_stream_averages_equal_batch_on_closed_windows(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    watermark = _final_watermark(messages.enriched(spark, data_dir, keep=()))
    batch = messages.site_window_averages(spark, data_dir).where(F.col("window.end") <= F.lit(watermark))
    stream = streams.stream_site_window_averages(spark, data_dir)
    assert normalize(stream.collect()) == normalize(batch.collect())
    pairs = streams.stream_colocated_pairs(spark, data_dir)
    batch_pairs = messages.colocated_pairs(spark, data_dir).where(F.col("window.end") <= F.lit(watermark))
    assert normalize(pairs.collect()) == normalize(batch_pairs.collect())


def test_stream_watermarks(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    got = {r.side: r for r in streams.stream_watermarks(spark, data_dir).collect()}
    assert got["query"].watermark == _final_watermark(messages.enriched(spark, data_dir, keep=()))
    assert got["air"].watermark == got["air"].max_event_time - dt.timedelta(seconds=10)


@pytest.mark.parametrize(
    "stream_name, batch_name",
    [
        ("sensor_stream_run", "enrich_messages"),
        ("backfill_available_now", "enrich_messages"),
        ("stream_resume", "enrich_messages"),
        ("console_stream_preview", "decode_messages"),
        ("stream_threshold_alerts", "threshold_alerts"),
        ("stream_type_counts", "sensor_type_counts"),
    ],
)
def test_stream_equals_batch(spark, data_root, stream_name, batch_name):
    data_dir = f"{data_root}/sf0.001"
    stream = getattr(streams, stream_name)(spark, data_dir)
    batch = getattr(messages, batch_name)(spark, data_dir)
    assert stream.columns == batch.columns
    assert normalize(stream.collect()) == normalize(batch.collect())


def test_a_second_backfill_finds_nothing_new(spark, data_root, scratch):
    first = streams.backfill_available_now(spark, f"{data_root}/sf0.001", scratch).count()
    assert streams.backfill_available_now(spark, f"{data_root}/sf0.001", scratch).count() == first


def test_read_sensor_topic_delivers_every_record(spark, data_root):
    data_dir = f"{data_root}/odd"
    table = spark.read.parquet(f"{data_dir}/sensor_messages.parquet")
    assert normalize(streams.read_sensor_topic(spark, data_dir).collect()) == normalize(table.collect())


def test_stream_dedupe_equals_batch_dedupe(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    stream = streams.stream_dedupe_messages(spark, data_dir)
    batch = messages.dedupe_messages(spark, data_dir).select("partition", "offset", "arrival", "SensorId", "Timestamp")
    assert normalize(stream.collect()) == normalize(batch.collect())


def test_stream_windowed_stats_are_closed_batch_windows(spark, data_root):
    from sensorlake.operators import analytics

    data_dir = f"{data_root}/sf0.001"
    enriched = messages.enriched(spark, data_dir, keep=())
    latest = enriched.agg(F.max("timestamp")).first()[0] - dt.timedelta(seconds=10)
    batch = analytics.windowed_reading_stats(enriched).where(
        F.col("window_start") + F.expr("INTERVAL 5 MINUTES") <= F.lit(latest)
    )
    assert normalize(streams.stream_windowed_reading_stats(spark, data_dir).collect()) == normalize(batch.collect())


def test_main_job_outputs_agree(spark, data_root):
    """The aggregated output of the main job equals the standalone streaming aggregate."""
    data_dir = f"{data_root}/sf0.001"
    run = streams.run_dir(spark, "main_job_test")
    paths = job.SensorStreamPaths(f"{run}/enriched", f"{run}/aggregated", f"{run}/checkpoints")
    job.await_queries(job.start_sensor_stream(streams.topic_stream(spark, data_dir), paths))
    aggregated = spark.read.parquet(paths.aggregated)
    assert normalize(aggregated.collect()) == normalize(streams.stream_site_window_averages(spark, data_dir).collect())


def test_late_readings_are_reported_once(spark, scratch):
    """Of a made-up topic whose readings arrive a second apart, those after their windows closed."""
    source = os.path.join(scratch, "topic")
    os.makedirs(source)
    late = [("10:04:20", "weather", 3)]  # 10:04:50 is the watermark: only its earlier window, to 10:05, is still open
    for i, rows in enumerate([*LAGGING, late, [*LAGGING[0][:1], ("10:20:00", "weather", 1)]]):
        _write_batch(source, i, rows)
    records = topic.arrival(topic.read_topic(spark, path=source))
    keep = ("partition", "offset", "arrival")
    rows = job.correlation_rows(job.enriched_stream(records, keep=keep), keep=keep)
    twice = rows.union(rows.where("offset = 60"))  # a second delivery of one record
    found = late_readings(twice, os.path.join(scratch, "work"), batch_seconds=1, partitions=2).collect()
    windows = {r.offset: [w.end.strftime("%H:%M") for w in r.missed_windows] for r in found}
    assert len(found) == len(windows)
    assert windows == {60: ["10:01", "10:02"], 61: ["10:01", "10:02"], 110: ["10:01", "10:02"]}
    whole = late_readings(twice, os.path.join(scratch, "whole"), batch_seconds=10 * 365 * 86400, partitions=2)
    assert whole.count() == 0  # in one micro-batch nothing can be late


def test_late_rows_of_a_topic(spark, data_root):
    report = streams.stream_late_rows(spark, f"{data_root}/sf0.001").collect()
    assert report and len({(r.partition, r.offset) for r in report}) == len(report)
    assert all(w.start <= r.timestamp < w.end for r in report for w in r.missed_windows)


def test_record_limit_of_a_file_topic(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.001"
    path = f"{data_dir}/sensor_messages.parquet"
    with pytest.raises(ValueError, match="records"):
        topic.read_topic_stream(spark, path=path, max_records_per_trigger=100)
    landed = os.path.join(scratch, "landed")
    topic.land_records(topic.read_topic(spark, path=path), landed, 4, records_per_file=300)
    source = topic.read_topic_stream(spark, path=landed, max_records_per_trigger=700)
    query = job.append_parquet(source, os.path.join(scratch, "out"), os.path.join(scratch, "cp"), Trigger())
    job.await_queries([query])
    sizes = [p["numInputRows"] for p in query.recentProgress]
    assert max(sizes) <= 700 and len(sizes) > 2
    assert sum(sizes) == spark.read.parquet(path).count()
    assert streams.read_sensor_topic(spark, data_dir, max_records_per_trigger=1000).count() == sum(sizes)


def test_records_of_a_partition_arrive_in_offset_order(spark, data_root, scratch):
    seen = []

    def note(batch, _batch_id):
        seen.extend((r.partition, r.offset) for r in batch.select("partition", "offset").collect())

    landed = os.path.join(scratch, "landed")
    topic.land_records(topic.read_topic(spark, path=f"{data_root}/sf0.001/sensor_messages.parquet"), landed, 5)
    source = topic.read_topic_stream(spark, path=landed, max_files_per_trigger=1)
    job.await_queries([job.run_batches(source, note, os.path.join(scratch, "cp"), Trigger())])
    last = {}
    for partition, offset in seen:
        assert last.get(partition, offset) <= offset
        last[partition] = offset


def test_resends_of_a_partition_that_lags_behind(spark, data_root, scratch):
    """The topic in six micro-batches; one partition's records come an hour of arrivals late."""
    records = spark.read.parquet(f"{data_root}/sf0.01/sensor_messages.parquet")
    slow = records.groupBy("partition").count().orderBy(F.desc("count"), "partition").first()["partition"]
    landed = os.path.join(scratch, "topic")
    delay = F.when(F.col("partition") == slow, F.expr("INTERVAL 1 HOUR")).otherwise(F.expr("INTERVAL 0 HOUR"))
    topic.land_by_time(records.withColumn("read", F.col("timestamp") + delay), landed, "read", 4 * 3600 * 1_000_000)
    source = topic.arrival(topic.read_topic_stream(spark, path=landed, max_files_per_trigger=1))
    decoded = decode.decode_messages(source, keep=("partition", "offset", "arrival", "value"))
    out = os.path.join(scratch, "out")
    query = job.append_parquet(drop_resends(decoded, buckets=16), out, os.path.join(scratch, "cp"), Trigger(), partitions=4)
    job.await_queries([query])
    assert len(query.recentProgress) > 4
    batch = messages.dedupe_messages(spark, f"{data_root}/sf0.01").select("partition", "offset", "arrival", "SensorId", "Timestamp")
    assert normalize(spark.read.parquet(out).collect()) == normalize(batch.collect())


def test_landed_files_replay_in_range_order(spark, data_root, scratch):
    records = spark.read.parquet(f"{data_root}/sf0.001/sensor_messages.parquet")
    folder = os.path.join(scratch, "landed")
    topic.land_records(records, folder, 5, order_by=("timestamp", "partition", "offset"))
    parts = sorted(n for n in os.listdir(folder) if n.startswith("part-"))
    times = [os.path.getmtime(os.path.join(folder, n)) for n in parts]
    assert times == sorted(times) and len(set(times)) == len(times)


def test_sessions_combine_before_the_shuffle(spark, scratch):
    """Made-up readings of one busy sensor: each input partition passes on one session, not every reading."""
    from sensorlake.operators import analytics

    start = dt.datetime(2026, 6, 1)
    rows = [("busy", start + dt.timedelta(seconds=i)) for i in range(2000)] + [("busy", start + dt.timedelta(hours=5))]
    spark.createDataFrame(rows, "SensorId string, timestamp timestamp").coalesce(1).write.parquet(f"{scratch}/in")
    stream = spark.readStream.schema("SensorId string, timestamp timestamp").parquet(f"{scratch}/in").withWatermark("timestamp", "1 minute")
    with job.merged_sessions(spark):
        query = job.append_parquet(analytics.sensor_sessions(stream), f"{scratch}/out", f"{scratch}/checkpoint", Trigger())
    query.awaitTermination()
    plan = query._jsq.explainInternal(False)
    assert "MergingSessions" in plan[plan.index("Exchange") :]
    assert [r.readings for r in spark.read.parquet(f"{scratch}/out").collect()] == [2000]
    assert spark.conf.get("spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition") == "false"


def test_stream_sessions_are_closed_batch_sessions(spark, data_root):
    from sensorlake.operators import analytics

    data_dir = f"{data_root}/sf0.001"
    enriched = messages.enriched(spark, data_dir, keep=())
    latest = enriched.agg(F.max("timestamp")).first()[0] - dt.timedelta(seconds=10)
    batch = analytics.sensor_sessions(enriched).where(F.col("session_end") <= F.lit(latest))
    assert normalize(streams.stream_sensor_sessions(spark, data_dir).collect()) == normalize(batch.collect())
