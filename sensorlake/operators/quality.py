"""Feed-quality operators: status labels, mismatches, totals, error rates, completeness
and threshold alerts. Inputs are enriched rows (with ``Readings``, ``Location`` and, for
decoded messages, ``TextReadings``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.readings import reading, usable
from sensorlake.functions.status import (
    air_quality_status,
    dangerous_count,
    has_missing_reading,
    moderate_count,
    sensor_status,
    weather_status,
)
from sensorlake.schema import AIR, EXPECTED_READINGS, POLLUTANT_THRESHOLDS, SENSOR_TYPES, WEATHER


def _text_readings(df: DataFrame) -> str | None:
    return "TextReadings" if "TextReadings" in df.columns else None


def flag_missing_readings(enriched: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    return enriched.select(*keep, "SensorId", has_missing_reading("Readings", _text_readings(enriched)).alias("has_missing"))


def pollutant_band_counts(enriched: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    return enriched.where(F.col("SensorType") == AIR).select(
        *keep, "SensorId", moderate_count().alias("moderates"), dangerous_count().alias("dangerous")
    )


def label_air_quality(enriched: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    return enriched.where(F.col("SensorType") == AIR).select(
        *keep, "SensorId", air_quality_status("Readings", _text_readings(enriched)).alias("status")
    )


def label_weather(enriched: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    return enriched.where(F.col("SensorType") == WEATHER).select(
        *keep, "SensorId", weather_status("Readings", "Location", _text_readings(enriched)).alias("status")
    )


def with_status(enriched: DataFrame) -> DataFrame:
    """Rows of the two known types with ``computed_status`` recomputed from their readings.

    (Column names are case-insensitive in Spark, so the computed label must not be called
    ``status`` next to the stored ``Status``.)

    The label comes out of a generator, so a filter on it reads its output. Spark would otherwise push the filter
    down to the decoding and make the readings map anew for every threshold. It is computed in front of the
    generator, which would interpret the rules for each row instead of compiling them.
    """
    known = enriched.where(F.col("SensorType").isin(*SENSOR_TYPES))
    labelled = known.withColumn("_status", sensor_status(text_readings=_text_readings(enriched)))
    return labelled.select("*", F.inline(F.array(F.struct(F.col("_status").alias("computed_status"))))).drop("_status")


def status_mismatch(enriched: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    labelled = with_status(enriched)
    return labelled.where(~F.col("Status").eqNullSafe(F.col("computed_status"))).select(
        *keep, "SensorId", "SensorType", F.col("Status").alias("sent_status"), "computed_status"
    )


def status_totals(enriched: DataFrame) -> DataFrame:
    return (
        with_status(enriched)
        .groupBy("SensorType", F.col("computed_status").alias("status"))
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def sensor_error_rate(enriched: DataFrame) -> DataFrame:
    return (
        with_status(enriched)
        .groupBy("SensorId")
        .agg(F.count(F.lit(1)).alias("messages"), F.count_if(F.col("computed_status") == "ERROR").alias("errors"))
        .withColumn("error_rate", F.col("errors") / F.col("messages"))
    )


def reading_completeness(spark: SparkSession, enriched: DataFrame) -> DataFrame:
    """Per sensor type and expected reading: messages, present values, missing and the share present.

    One aggregation pass over the rows counts every expected reading at once; the fixed
    list of (type, reading) pairs then gives each pair a row, even for a type with no rows.
    """
    text = _text_readings(enriched)
    sums = []
    for sensor_type, names in EXPECTED_READINGS.items():
        for name in names:
            present = usable(reading("Readings", name))
            if text is not None:
                present = present | reading(text, name).isNotNull()
            sums.append(F.count_if((F.col("SensorType") == sensor_type) & F.coalesce(present, F.lit(False))).alias(f"{sensor_type}:{name}"))
    totals = enriched.where(F.col("SensorType").isin(*SENSOR_TYPES)).agg(
        *(F.count_if(F.col("SensorType") == t).alias(f"{t}:") for t in SENSOR_TYPES), *sums
    )
    pairs = [(t, name) for t, names in EXPECTED_READINGS.items() for name in names]
    stacked = totals.select(
        F.inline(
            F.array(
                *(
                    F.struct(
                        F.lit(t).alias("SensorType"),
                        F.lit(name).alias("reading"),
                        F.col(f"`{t}:`").alias("messages"),
                        F.col(f"`{t}:{name}`").alias("present"),
                    )
                    for t, name in pairs
                )
            )
        )
    )
    return stacked.select(
        "SensorType",
        "reading",
        "messages",
        "present",
        (F.col("messages") - F.col("present")).alias("missing"),
        F.when(F.col("messages") > 0, F.col("present") / F.col("messages")).alias("completeness"),
    )


def threshold_alerts(enriched: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """One alert per (air-quality row, pollutant) strictly above the dangerous threshold."""
    candidates = F.array(
        *(
            F.struct(F.lit(name).alias("pollutant"), reading("Readings", name).alias("value"), F.lit(float(high)).alias("limit"))
            for name, _, high in POLLUTANT_THRESHOLDS
        )
    )
    alerts = F.filter(candidates, lambda c: usable(c["value"]) & (c["value"] > c["limit"]))
    return (
        enriched.where(F.col("SensorType") == AIR)
        .select(*keep, "SensorId", "timestamp", "latitude", "longitude", F.explode(alerts).alias("_a"))
        .select(*keep, "SensorId", "timestamp", "latitude", "longitude", "_a.pollutant", "_a.value")
    )
