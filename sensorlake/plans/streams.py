"""Streaming queries over the landed topic table.

Each function reads ``sensor_messages`` as a stream (the table stands for the topic), runs
its streaming query as a bounded catch-up (``availableNow``) into a fresh folder under the
session's shared checkpoint folder, and returns the table the stream wrote. Streams that
must be split into several micro-batches first land the topic as a file-backed topic of
several files and read it one file per trigger.
"""

from __future__ import annotations

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorlake.operators import analytics, decode, export, feed, quality, sites
from sensorlake.plans import messages
from sensorlake.schema import AIR, TOPIC_SCHEMA, WATERMARK_DELAY, WEATHER
from sensorlake.session import run_dir
from sensorlake.sources import topic
from sensorlake.sources.tables import table_path
from sensorlake.streaming import dedupe as stream_dedupe
from sensorlake.streaming import job
from sensorlake.streaming.board import read_board, replace_board
from sensorlake.streaming.job import SensorStreamPaths, Trigger
from sensorlake.streaming.late import LateRows, late_readings

MESSAGES = "sensor_messages"


def topic_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed topic table read as a stream, with a partition for each split of its files."""
    return topic.read_topic_stream(
        spark,
        path=table_path(data_dir, MESSAGES),
        max_files_per_trigger=max_files_per_trigger,
        min_partitions=spark.sparkContext.defaultParallelism,
    )


def _cores(df: DataFrame) -> int:
    """State partitions for a bounded run: one per core of the cluster."""
    return df.sparkSession.sparkContext.defaultParallelism


def _bounded(df: DataFrame, work: str, name: str = "out", label: str | None = None) -> DataFrame:
    """Append a stream to ``work/name`` as a bounded catch-up run and read the result back.

    With ``label`` the number of rows dropped as late is reported under that label.
    """
    with LateRows(df.sparkSession) if label else nullcontext() as late:
        query = job.append_parquet(df, f"{work}/{name}", f"{work}/checkpoints/{name}", Trigger(), partitions=_cores(df))
        job.await_queries([query])
        if late:
            late.report(query, label)
    return df.sparkSession.read.parquet(f"{work}/{name}")


def read_sensor_topic(
    spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None, max_records_per_trigger: int | None = None
) -> DataFrame:
    """Every topic record, delivered by the stream from the earliest offset.

    ``max_files_per_trigger`` or ``max_records_per_trigger`` caps each micro-batch. Files of more records than
    the latter are first split, in the order of their offsets.
    """
    work = run_dir(spark, "read_sensor_topic")
    path = table_path(data_dir, MESSAGES)
    if max_records_per_trigger and topic.records_per_file(spark, path) > max_records_per_trigger:
        records = topic.read_topic(spark, path=path)
        path = f"{work}/topic"
        topic.land_records(records, path, _cores(records), records_per_file=max_records_per_trigger)
    source = topic.read_topic_stream(
        spark, path=path, max_files_per_trigger=max_files_per_trigger, max_records_per_trigger=max_records_per_trigger
    )
    return _bounded(source, work)


def console_stream_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print each micro-batch of decoded messages untruncated; returns every printed row."""
    work = run_dir(spark, "console_stream_preview")
    printed = f"{work}/printed"
    decoded = decode.decode_messages(topic_stream(spark, data_dir), keep=("partition", "offset"))

    def show(batch: DataFrame, batch_id: int) -> None:
        target = f"{printed}/batch={batch_id}"
        batch.write.mode("overwrite").parquet(target)
        print_rows(batch.sparkSession.read.parquet(target), f"batch {batch_id}")

    job.await_queries([job.run_batches(decoded, show, f"{work}/checkpoints", Trigger())])
    return spark.read.parquet(printed).drop("batch")


def print_rows(df: DataFrame, title: str) -> None:
    """Print every row in full, one partition at a time, so the driver never holds the whole batch."""
    print(f"-------- {title} --------")
    print(" | ".join(df.columns))
    for row in df.toLocalIterator():
        print(" | ".join("NULL" if v is None else str(v) for v in row))


def sensor_stream_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main job as a bounded run: returns the final enriched table."""
    work = run_dir(spark, "sensor_stream_run")
    paths = SensorStreamPaths(f"{work}/enriched", f"{work}/aggregated", f"{work}/checkpoints")
    job.await_queries(job.start_sensor_stream(topic_stream(spark, data_dir), paths, partitions=spark.sparkContext.defaultParallelism))
    return spark.read.parquet(paths.enriched)


def backfill_available_now(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Catch up on every record available now, then stop; a later run with the same ``work`` folder adds what is new."""
    work = work or run_dir(spark, "backfill_available_now")
    paths = SensorStreamPaths(f"{work}/enriched", f"{work}/aggregated", f"{work}/checkpoints")
    cores = spark.sparkContext.defaultParallelism
    job.await_queries(job.start_sensor_stream(topic_stream(spark, data_dir), paths, Trigger(available_now=True), partitions=cores))
    return spark.read.parquet(paths.enriched)


def stream_resume(spark: SparkSession, data_dir: str, stop_after: int = 2, slice_seconds: int = 3600) -> DataFrame:
    """Stop the main job after a few micro-batches, restart it from its checkpoints, and
    return the enriched table: every accepted record exactly once.

    Each micro-batch reads as many of the topic's files as the cluster has cores. A topic in too few
    files to stop part-way is first dealt into one file for each hour of arrivals.
    """
    work = run_dir(spark, "stream_resume")
    landed, files = table_path(data_dir, MESSAGES), spark.sparkContext.defaultParallelism
    records = topic.read_topic(spark, path=landed)
    if len(records.inputFiles()) <= stop_after * files:
        landed, files = f"{work}/topic", 1
        topic.land_by_time(records, landed, "timestamp", slice_seconds * 1_000_000)
    paths = SensorStreamPaths(f"{work}/enriched", f"{work}/aggregated", f"{work}/checkpoints")
    cores = spark.sparkContext.defaultParallelism
    source = lambda: topic.read_topic_stream(spark, path=landed, max_files_per_trigger=files).select(*TOPIC_SCHEMA.fieldNames())
    queries = job.start_sensor_stream(source(), paths, Trigger(available_now=False, interval="1 second"), partitions=cores)
    job.stop_after_batches(queries, stop_after)
    job.await_queries(job.start_sensor_stream(source(), paths, Trigger(available_now=True), partitions=cores))
    return spark.read.parquet(paths.enriched)


def _correlation_stream(spark: SparkSession, data_dir: str, work: str) -> DataFrame:
    """The topic decoded once into narrow correlation rows, read back as a stream."""
    rows = job.correlation_rows(job.enriched_stream(topic_stream(spark, data_dir)))
    staged, _ = job.staged_stream(rows, f"{work}/rows", f"{work}/checkpoints/rows", Trigger(), job.CORRELATION_ROWS_SCHEMA)
    return staged


def stream_site_window_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The streaming aggregated table: windows closed by the slower type's watermark."""
    work = run_dir(spark, "stream_site_window_averages")
    averages = job.site_window_averages_stream(_correlation_stream(spark, data_dir, work))
    return _bounded(averages, work, label="stream_site_window_averages")


def stream_colocated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Air and weather row counts and pair counts per closed window and site, on the stream."""
    work = run_dir(spark, "stream_colocated_pairs")
    return _bounded(job.colocated_pairs_stream(_correlation_stream(spark, data_dir, work)), work, label="stream_colocated_pairs")


def stream_windowed_reading_stats(spark: SparkSession, data_dir: str, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Five-minute per-site reading summaries, each window emitted once it closes."""
    work = run_dir(spark, "stream_windowed_reading_stats")
    enriched = job.enriched_stream(topic_stream(spark, data_dir)).withWatermark("timestamp", delay)
    return _bounded(analytics.windowed_reading_stats(enriched), work, label="stream_windowed_reading_stats")


def stream_threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dangerous-pollutant alerts appended as messages arrive (no window, no watermark)."""
    work = run_dir(spark, "stream_threshold_alerts")
    enriched = job.enriched_stream(topic_stream(spark, data_dir), keep=("partition", "offset"))
    return _bounded(quality.threshold_alerts(enriched), work, "alerts")


def _complete_to_table(df: DataFrame, work: str, name: str) -> DataFrame:
    """Run a complete-mode aggregate, keeping its latest full result as a table."""
    target = f"{work}/{name}"

    def replace(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    job.await_queries([job.run_batches(df, replace, f"{work}/checkpoints/{name}", Trigger(), "complete", _cores(df))])
    return df.sparkSession.read.parquet(target)


def stream_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running accepted-message totals per sensor type; each micro-batch's weather and
    air-quality counts are reported as observed metrics in the query progress."""
    work = run_dir(spark, "stream_type_counts")
    decoded = decode.decode_messages(topic_stream(spark, data_dir), keep=()).observe(
        "sensor_types",
        F.count_if(F.col("SensorType") == WEATHER).alias(WEATHER),
        F.count_if(F.col("SensorType") == AIR).alias(AIR),
    )
    return _complete_to_table(feed.sensor_type_counts(decoded), work, "type_counts")


def stream_watermarks(spark: SparkSession, data_dir: str, delay_seconds: int = 10) -> DataFrame:
    """Greatest event time and watermark per sensor type, and the query watermark (the lesser)."""
    work = run_dir(spark, "stream_watermarks")
    # The greatest times need no watermark of their own, so one branch parses each record for both types.
    rows = job.correlation_rows(job.enriched_stream(topic_stream(spark, data_dir)))
    side = F.when(F.col("SensorType") == AIR, "air").otherwise("weather")
    maxima = _complete_to_table(rows.groupBy(side.alias("side")).agg(F.max("timestamp").alias("max_event_time")), work, "maxima")
    sides = spark.createDataFrame([("air",), ("weather",)], "side string").join(maxima, "side", "left")
    sides = sides.withColumn("watermark", F.col("max_event_time") - F.expr(f"INTERVAL {delay_seconds} SECONDS"))
    query = sides.agg(
        F.when(F.count("watermark") == 2, F.min("watermark")).alias("watermark")
    ).select(F.lit("query").alias("side"), F.lit(None).cast("timestamp").alias("max_event_time"), "watermark")
    return sides.unionByName(query)


def stream_dedupe_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted records minus producer re-sends seen within ten minutes of arrival."""
    work = run_dir(spark, "stream_dedupe_messages")
    records = topic.arrival(topic_stream(spark, data_dir))
    decoded = decode.decode_messages(records, keep=("partition", "offset", "arrival", "value"))
    return _bounded(stream_dedupe.drop_resends(decoded), work, "kept")


def stream_publish_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the live stream's accepted readings to an outgoing topic; returns what was written."""
    work = run_dir(spark, "stream_publish_messages")
    encoded = export.encode_messages(job.enriched_stream(topic_stream(spark, data_dir)))
    job.await_queries([job.publish_stream(encoded, f"{work}/checkpoint", Trigger(), path=f"{work}/outgoing")])
    return spark.read.parquet(f"{work}/outgoing")


def stream_late_rows(spark: SparkSession, data_dir: str, batch_seconds: int = 3600) -> DataFrame:
    """The readings that the streaming window averages drop as too late for some window, and which windows.

    The topic is replayed in the order of arrival, an hour of it in each micro-batch. One row stands for each
    reading; their number is printed.
    """
    work = run_dir(spark, "stream_late_rows")
    keep = ("partition", "offset", "arrival")
    records = topic.arrival(messages.topic_records(spark, data_dir))
    rows = job.correlation_rows(job.enriched_stream(records, keep=keep), keep=(*keep, "SensorId")).drop("CO", "temperature")
    rows.write.parquet(f"{work}/rows")
    rows = spark.read.parquet(f"{work}/rows")
    late_readings(rows, work, batch_seconds, partitions=_cores(rows)).write.parquet(f"{work}/late")
    late = spark.read.parquet(f"{work}/late")
    print(f"stream_late_rows: {late.count()} readings dropped as late")
    return late


def stream_sensor_sessions(spark: SparkSession, data_dir: str, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Per-sensor reporting sessions (split by ten minutes of silence), each emitted once closed."""
    work = run_dir(spark, "stream_sensor_sessions")
    enriched = job.enriched_stream(topic_stream(spark, data_dir)).withWatermark("timestamp", delay)
    with job.merged_sessions(spark):
        return _bounded(analytics.sensor_sessions(enriched), work, label="stream_sensor_sessions")


def keep_current_conditions(records: DataFrame, board: str, checkpoint: str, trigger: Trigger = Trigger()) -> StreamingQuery:
    """Keep the latest value of every reading at each site in the folder ``board``; ``read_board`` reads it at any time."""
    keep = ("topic", "partition", "offset", "arrival")
    latest = sites.current_conditions(job.enriched_stream(topic.arrival(records), keep=keep))
    return job.run_batches(latest, replace_board(board), checkpoint, trigger, "complete", _cores(records))


def stream_current_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The board of current conditions after the whole topic has been streamed."""
    work = run_dir(spark, "stream_current_conditions")
    job.await_queries([keep_current_conditions(topic_stream(spark, data_dir), f"{work}/board", f"{work}/checkpoint")])
    return read_board(spark, f"{work}/board")
