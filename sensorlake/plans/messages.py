"""Queries over the landed topic records: decoding, enrichment and the window averages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions import time as event_time
from sensorlake.operators import analytics, correlate, decode, dedupe, enrich, feed, incidents, quality, sites
from sensorlake.session import run_dir
from sensorlake.sources import topic
from sensorlake.sources.tables import deal, read_table, spread

MESSAGES = "sensor_messages"
KEYS = ("partition", "offset")


def topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed topic records, spread over at least one partition per core for decoding."""
    return spread(read_table(spark, data_dir, MESSAGES))


def dealt_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed topic records in partitions small enough to sort once decoded, copies of a record together."""
    return deal(read_table(spark, data_dir, MESSAGES), dedupe.TOPIC_POSITION)


def decoded(spark: SparkSession, data_dir: str, mode: str = "typed") -> DataFrame:
    return decode.decode_messages(topic_records(spark, data_dir), mode=mode, keep=KEYS)


def enriched(spark: SparkSession, data_dir: str, mode: str = "typed", keep: tuple[str, ...] = KEYS) -> DataFrame:
    return enrich.enrich_messages(decoded(spark, data_dir, mode), mode=mode, keep=keep)


def payload_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's value bytes as UTF-8 text (a cheap cast: no spreading needed)."""
    return decode.payload_text(read_table(spark, data_dir, MESSAGES), *KEYS)


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed decoding: accepted records as six-field sensor records plus TextReadings."""
    return decoded(spark, data_dir, "typed")


def decode_messages_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict (legacy) decoding: a non-numeric entry rejects the message, nulls become NaN."""
    return decoded(spark, data_dir, "strict")


def invalid_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that decoding rejects, with the raw value and a reason, written to a
    quarantine table (under the shared folder) and returned from it."""
    target = f"{run_dir(spark, 'invalid_messages')}/quarantine"
    decode.invalid_messages(topic_records(spark, data_dir), keep=KEYS).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def enrich_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed enriched time series."""
    return enriched(spark, data_dir, "typed", keep=())


def enrich_messages_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """The legacy sixteen-column enriched layout with its NaN and zero handling."""
    return enriched(spark, data_dir, "strict", keep=())


def weather_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.weather_columns(decoded(spark, data_dir), keep=KEYS)


def air_quality_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.air_quality_columns(decoded(spark, data_dir), keep=KEYS)


def location_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.location_columns(decoded(spark, data_dir), keep=KEYS)


def split_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.split_by_type(enriched(spark, data_dir), keep=KEYS)


def rows_without_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.rows_without_event_time(decoded(spark, data_dir), keep=KEYS)


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw event-time text next to its parsed UTC instant."""
    return decoded(spark, data_dir).select(
        *KEYS, F.col("Timestamp").alias("raw_time"), event_time.parse_event_time("Timestamp").alias("event_time")
    )


def site_window_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: average CO and temperature per site and sliding 2-minute window with both types."""
    return correlate.site_window_averages(correlate.windowed_sides(enriched(spark, data_dir, keep=())))


def site_window_averages_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship on strictly decoded messages, as the legacy pipeline computed it."""
    return correlate.site_window_averages(correlate.windowed_sides(enriched(spark, data_dir, "strict", keep=())))


def colocated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlate.colocated_pairs(correlate.windowed_sides(enriched(spark, data_dir, keep=())))


def pair_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlate.pair_averages(correlate.windowed_sides(enriched(spark, data_dir, keep=())))


# Feed quality --------------------------------------------------------------------------

def flag_missing_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.flag_missing_readings(enriched(spark, data_dir), keep=KEYS)


def pollutant_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.pollutant_band_counts(enriched(spark, data_dir), keep=KEYS)


def air_quality_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.label_air_quality(enriched(spark, data_dir), keep=KEYS)


def weather_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.label_weather(enriched(spark, data_dir), keep=KEYS)


def status_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.status_mismatch(enriched(spark, data_dir), keep=KEYS)


def status_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.status_totals(enriched(spark, data_dir, keep=()))


def sensor_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.sensor_error_rate(enriched(spark, data_dir, keep=()))


def reading_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.reading_completeness(spark, enriched(spark, data_dir, keep=()))


def threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.threshold_alerts(enriched(spark, data_dir), keep=KEYS)


# Feed statistics and de-duplication ----------------------------------------------------

def sensor_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.sensor_type_counts(decoded(spark, data_dir))


def top_sensors_by_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_sensors_by_messages(decoded(spark, data_dir))


def format_sensor_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.format_sensor_id(decoded(spark, data_dir))


def delivery_lag_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    records = topic.arrival(topic_records(spark, data_dir))
    rows = enrich.enrich_messages(decode.decode_messages(records, keep=("partition", "arrival")), keep=("partition", "arrival"))
    return feed.delivery_lag_stats(rows)


def dedupe_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per topic position; the aggregation's own shuffle spreads the work."""
    return dedupe.dedupe_deliveries(read_table(spark, data_dir, MESSAGES))


def dedupe_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    records = topic.arrival(topic_records(spark, data_dir))
    return dedupe.dedupe_messages(decode.decode_messages(records, keep=(*KEYS, "arrival", "value")))


def historical_baseline_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming PM2.5 readings far above the stored hour-of-day level of their site."""
    history = read_table(spark, data_dir, "enriched_archive")
    return analytics.historical_baseline_alerts(enriched(spark, data_dir), history, keep=KEYS)


def distinct_records(records: DataFrame) -> DataFrame:
    """Enriched rows with ``topic, partition, offset, arrival``, each topic position once."""
    keep = ("topic", *KEYS, "arrival")
    rows = enrich.enrich_messages(decode.decode_messages(topic.arrival(records), keep=keep), keep=keep)
    return rows.dropDuplicates(list(dedupe.TOPIC_POSITION))


def pollution_by_wind_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean PM2.5 at each site under each wind direction."""
    return incidents.pollution_by_wind_direction(distinct_records(dealt_records(spark, data_dir)))


def correct_sensor_clocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event times with the clocks put right that run whole hours off.

    The decoded rows are written once, since the offsets and the correction both read them.
    """
    work = run_dir(spark, "correct_sensor_clocks")
    lag = F.unix_micros("arrival") - F.unix_micros("timestamp")
    rows = distinct_records(dealt_records(spark, data_dir)).where(F.col("timestamp").isNotNull())
    rows.select("topic", *KEYS, "SensorId", "timestamp", incidents.whole_hours(lag).alias("lag_hours")).write.parquet(f"{work}/rows")
    rows = spark.read.parquet(f"{work}/rows")
    incidents.clock_offsets(rows).write.parquet(f"{work}/offsets")
    corrected = incidents.correct_clocks(rows, spark.read.parquet(f"{work}/offsets"))
    return corrected.select("topic", *KEYS, "SensorId", "timestamp", "clock_offset_hours", "corrected_timestamp")


def find_measuring_sites(spark: SparkSession, data_dir: str, metres: float = 150.0) -> DataFrame:
    """Reported positions with the measuring site that they belong to."""
    rows = distinct_records(dealt_records(spark, data_dir))
    return sites.find_measuring_sites(sites.reported_positions(rows), metres)
