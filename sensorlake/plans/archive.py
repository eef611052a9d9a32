"""Queries over the stored tables: the enriched archive, stored window averages and sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.functions.readings import site_coordinate, truncate_decimals
from sensorlake.functions import time as event_time
from sensorlake.operators import analytics, correlate, export, incidents
from sensorlake.session import run_dir
from sensorlake.sources.tables import read_table

ENRICHED = "enriched_archive"
AGGREGATED = "aggregated_archive"
SITES = "sites"


def enriched_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ENRICHED)


def aggregated_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, AGGREGATED)


def sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SITES)


def site_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored coordinates next to their site key (rounded to four decimals)."""
    return enriched_archive(spark, data_dir).select(
        "SensorId", "timestamp", "latitude", "longitude", site_coordinate("latitude").alias("lat"), site_coordinate("longitude").alias("lon")
    )


def sliding_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each timed stored reading in its two overlapping 2-minute windows."""
    rows = enriched_archive(spark, data_dir).select("SensorId", "SensorType", "timestamp")
    return correlate.sliding_windows(rows)


def site_window_averages_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window averages recomputed from the stored enriched rows, for backfills."""
    return correlate.site_window_averages(correlate.windowed_sides(enriched_archive(spark, data_dir)))


def windowed_reading_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.windowed_reading_stats(enriched_archive(spark, data_dir))


def geo_enrich_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.geo_enrich_readings(enriched_archive(spark, data_dir), sites(spark, data_dir))


def dashboard_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.dashboard_series(enriched_archive(spark, data_dir), sites(spark, data_dir))


def regional_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.regional_summary(enriched_archive(spark, data_dir), sites(spark, data_dir))


def site_status_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.site_status_heatmap(enriched_archive(spark, data_dir), sites(spark, data_dir))


def moving_average_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.moving_average_readings(enriched_archive(spark, data_dir))


def reading_rate_of_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.reading_rate_of_change(enriched_archive(spark, data_dir))


def spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.spike_alerts(enriched_archive(spark, data_dir))


def impute_missing_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.impute_missing_readings(enriched_archive(spark, data_dir))


def site_weather_pollutant_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.site_weather_pollutant_correlation(aggregated_archive(spark, data_dir))


def correlation_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.correlation_anomalies(aggregated_archive(spark, data_dir))


def standardize_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.standardize_readings(enriched_archive(spark, data_dir))


def pollutant_factor_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.pollutant_factor_impact(enriched_archive(spark, data_dir))


def forecast_air_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.forecast_air_quality(enriched_archive(spark, data_dir))


def approx_distinct_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_distinct_sensors(enriched_archive(spark, data_dir))


def approx_reading_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_reading_percentiles(enriched_archive(spark, data_dir))


def relabel_archive_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.relabel_archive_status(enriched_archive(spark, data_dir))


def sensor_location_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.sensor_location_changes(enriched_archive(spark, data_dir))


def format_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored event times as the wire format's millisecond UTC text."""
    return enriched_archive(spark, data_dir).select("SensorId", "timestamp", event_time.format_event_time("timestamp").alias("time_text"))


def truncate_readings(spark: SparkSession, data_dir: str, decimals: int = 1) -> DataFrame:
    """Temperature and wind speed cut toward zero to ``decimals`` places."""
    return enriched_archive(spark, data_dir).select(
        "SensorId",
        "timestamp",
        "temperature",
        "wind_speed",
        truncate_decimals("temperature", decimals).alias("temperature_t"),
        truncate_decimals("wind_speed", decimals).alias("wind_speed_t"),
    )


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored enriched rows as keyed wire messages."""
    return export.encode_messages(enriched_archive(spark, data_dir))


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Any fifty stored enriched rows."""
    return enriched_archive(spark, data_dir).limit(50)


def pollution_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's runs of dangerous readings as incidents with start, end and peak."""
    return incidents.pollution_incidents(enriched_archive(spark, data_dir))


def sensor_calibration_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each sensor's PM2.5 lies from that of the other sensors at its site, on average."""
    levels = f"{run_dir(spark, 'sensor_calibration_bias')}/levels"
    incidents.sensor_levels(enriched_archive(spark, data_dir)).write.parquet(levels)
    return incidents.calibration_bias(spark.read.parquet(levels))


def site_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of ERROR statuses (recomputed) per site and UTC day."""
    return analytics.site_error_rate(enriched_archive(spark, data_dir), sites(spark, data_dir))


def sensor_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silences of more than ten minutes between consecutive readings of each sensor."""
    return analytics.sensor_reporting_gaps(enriched_archive(spark, data_dir))
