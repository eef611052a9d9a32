"""The main streaming job and its building blocks.

One topic stream feeds two separately checkpointed Parquet tables:

* ``enriched``: every accepted message, decoded and flattened (append);
* ``aggregated``: per-site average CO and temperature in sliding 2-minute windows where
  both sensor types reported, each window written once when the watermark closes it.

Decoding JSON is the costliest step per record, so it happens once: the aggregated query
streams the enriched table's committed files (the file sink's log makes them visible
exactly once) instead of decoding the topic again in each of its two branches. The
aggregate is therefore always consistent with what the enriched table holds.

Each sensor type keeps its own watermark; the aggregation follows the slower of the two
(Spark's default ``min`` policy for several watermarks), so one type lagging behind does
not make the other type's rows late. A single shared watermark would drop the lagging
type's rows.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sensorlake.operators import correlate, decode, enrich
from sensorlake.schema import AIR, ENRICHED_SCHEMA, TEXT_READINGS_TYPE, WATERMARK_DELAY, WEATHER
from sensorlake.sources.topic import DEFAULT_TOPIC


def enriched_stream(records: DataFrame, mode: str = "typed", keep: tuple[str, ...] = ()) -> DataFrame:
    """Topic records (batch or stream) -> enriched rows."""
    return enrich.enrich_messages(decode.decode_messages(records, mode=mode, keep=keep), mode=mode, keep=keep)


def watermarked_sides(enriched: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Correlation input with a separate event-time watermark per sensor type, as one union.

    Works on enriched rows or on rows already narrowed by ``correlation_rows``.
    """
    rows = enriched if "lat" in enriched.columns else correlation_rows(enriched)
    air = rows.where(F.col("SensorType") == AIR).withWatermark("timestamp", delay)
    weather = rows.where(F.col("SensorType") == WEATHER).withWatermark("timestamp", delay)
    return air.unionByName(weather)


def correlation_rows(enriched: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The narrow rows the window correlation needs: time, type, site key and both measures."""
    return correlate.with_site_key(correlate.correlation_input(enriched)).select(
        *keep, "timestamp", "SensorType", "lat", "lon", "CO", "temperature"
    )


CORRELATION_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("SensorType", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("CO", T.IntegerType()),
        T.StructField("temperature", T.DoubleType()),
    ]
)


def site_window_averages_stream(enriched: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Streaming window averages; in append mode each group is emitted once its window closes."""
    return correlate.site_window_averages(correlate.sliding_windows(watermarked_sides(enriched, delay)))


def colocated_pairs_stream(enriched: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    return correlate.colocated_pairs(correlate.sliding_windows(watermarked_sides(enriched, delay)))


@dataclass(frozen=True)
class Trigger:
    """How a streaming query is triggered: ``available_now`` for a bounded catch-up run,
    otherwise micro-batches every ``interval``."""

    available_now: bool = True
    interval: str = "10 seconds"

    def apply(self, writer):
        if self.available_now:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=self.interval)


@contextmanager
def session_setting(spark, key: str, value: str):
    """Start streaming queries inside this block with a session setting, which they keep, and put the old one back."""
    previous = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def state_partitions(spark, partitions: int | None):
    """Start streaming queries inside this block with ``partitions`` shuffle (state) partitions.

    A streaming query takes the session's ``spark.sql.shuffle.partitions`` when it starts
    and keeps it in its checkpoint; every micro-batch then maintains that many state-store
    partitions. Sizing it to the state (for bounded runs: one per core) avoids paying for
    hundreds of near-empty partitions per micro-batch. ``None`` leaves the session as is.
    """
    return session_setting(spark, "spark.sql.shuffle.partitions", str(partitions)) if partitions else nullcontext()


def merged_sessions(spark):
    """Start session windows inside this block so that readings combine into sessions before the shuffle.

    A sensor that sends a large share of all readings then sends a few sessions to its task from each
    input partition, instead of every reading.
    """
    return session_setting(spark, "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition", "true")


def append_parquet(
    df: DataFrame,
    path: str,
    checkpoint: str,
    trigger: Trigger,
    name: str | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Append a stream to a Parquet table with its own checkpoint (exactly-once file sink)."""
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    with state_partitions(df.sparkSession, partitions):
        return trigger.apply(writer).start(path)


def publish_stream(
    messages: DataFrame, checkpoint: str, trigger: Trigger, *, brokers: str | None = None, topic: str = DEFAULT_TOPIC, path: str | None = None
) -> StreamingQuery:
    """Publish a stream of (key, value) messages to a topic; a failed write fails the query.

    With ``path`` they go to a file-backed topic. A restart from ``checkpoint`` loses no message;
    Kafka may then hold those of the interrupted micro-batch twice.
    """
    frame = messages.select("key", "value")
    if brokers:
        writer = frame.writeStream.format("kafka").option("kafka.bootstrap.servers", brokers).option("topic", topic)
        return trigger.apply(writer.option("checkpointLocation", checkpoint)).start()
    if path is None:
        raise ValueError("give either brokers or the path of a file-backed topic")
    return append_parquet(frame, path, checkpoint, trigger)


def staged_stream(df: DataFrame, path: str, checkpoint: str, trigger: Trigger, schema: T.StructType) -> tuple[DataFrame, StreamingQuery]:
    """Write a stream to a Parquet table and return (stream of that table, writing query).

    A streaming plan cannot share work between branches, so a costly step that several
    branches need (decoding) runs once into a table that each branch then reads cheaply.
    In a bounded run the writer finishes before the reader is returned.
    """
    writer = append_parquet(df, path, checkpoint, trigger)
    if trigger.available_now:
        await_queries([writer])
    return df.sparkSession.readStream.schema(schema).parquet(path), writer


@dataclass(frozen=True)
class SensorStreamPaths:
    """Where the main job keeps its two tables and their checkpoints."""

    enriched: str
    aggregated: str
    checkpoints: str


ENRICHED_STREAM_SCHEMA = T.StructType([*ENRICHED_SCHEMA.fields, T.StructField("TextReadings", TEXT_READINGS_TYPE)])


def read_enriched_stream(spark, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The enriched table as a stream of its committed files."""
    reader = spark.readStream.schema(ENRICHED_STREAM_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def start_sensor_stream(
    records: DataFrame,
    paths: SensorStreamPaths,
    trigger: Trigger = Trigger(),
    delay: str = WATERMARK_DELAY,
    quarantine: str | None = None,
    partitions: int | None = None,
) -> list[StreamingQuery]:
    """Start both outputs of the main job on a stream of topic records.

    In a bounded run the aggregate starts once the enriched run has caught up, so it sees
    every record of the run; otherwise both run side by side. With ``quarantine``, a third
    query appends the records that fail decoding, with a reason, to that table.
    """
    extra = []
    if quarantine:
        invalid = decode.invalid_messages(records, keep=("partition", "offset"))
        extra.append(append_parquet(invalid, quarantine, f"{paths.checkpoints}/quarantine", trigger))
    enriched = append_parquet(enriched_stream(records), paths.enriched, f"{paths.checkpoints}/enriched", trigger)
    if trigger.available_now:
        await_queries([enriched, *extra])
    source = read_enriched_stream(records.sparkSession, paths.enriched)
    try:
        aggregated = append_parquet(
            site_window_averages_stream(source, delay),
            paths.aggregated,
            f"{paths.checkpoints}/aggregated",
            trigger,
            partitions=partitions,
        )
    except Exception:
        for q in (enriched, *extra):
            if q.isActive:
                q.stop()
        raise
    return [enriched, aggregated, *extra]


def await_queries(queries: Iterable[StreamingQuery], poll_seconds: float = 0.5) -> None:
    """Wait until every query has ended; if one fails, stop the others and raise its error."""
    queries = list(queries)
    pending = list(queries)
    try:
        while pending:
            for q in list(pending):
                if q.awaitTermination(poll_seconds):
                    pending.remove(q)
    except Exception:
        for q in queries:
            if q.isActive:
                q.stop()
        raise


def stop_after_batches(queries: Iterable[StreamingQuery], batches: int, timeout_seconds: float = 600) -> None:
    """Stop queries once each has completed at least ``batches`` micro-batches (or ended)."""
    queries = list(queries)
    deadline = time.monotonic() + timeout_seconds
    while time.monotonic() < deadline:
        if any(q.exception() is not None for q in queries):
            break
        if all((not q.isActive) or len(q.recentProgress) >= batches for q in queries):
            break
        time.sleep(0.2)
    for q in queries:
        if q.isActive:
            q.stop()
    for q in queries:
        error = q.exception()
        if error is not None:
            raise error


def run_batches(
    df: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: Trigger,
    output_mode: str = "append",
    partitions: int | None = None,
) -> StreamingQuery:
    """Run ``handle(batch, batch_id)`` on every micro-batch with a checkpoint."""
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(handle)
    with state_partitions(df.sparkSession, partitions):
        return trigger.apply(writer).start()
