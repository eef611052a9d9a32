"""Exporting enriched rows as wire messages in the producer's JSON shape."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.time import format_event_time


def _nan_to_null(map_col: str) -> Column:
    return F.transform_values(F.col(map_col), lambda _k, v: F.when(~F.isnan(v), v))


def encode_messages(enriched: DataFrame) -> DataFrame:
    """Rows with a timestamp -> (key, value): SensorId bytes and the JSON message.

    NULL and NaN readings are written as JSON null, so a consumer sees every reading name.
    Readings that aren't numbers (``TextReadings``, if there is such a column) are written as strings.
    """
    readings = _nan_to_null("Readings")
    if "TextReadings" in enriched.columns:
        variants = [F.transform_values(m, lambda _k, v: v.cast("variant")) for m in (readings, F.col("TextReadings"))]
        readings = F.map_concat(*variants)
    message = F.struct(
        format_event_time("timestamp").alias("Timestamp"),
        F.col("SensorId"),
        F.col("SensorType"),
        readings.alias("Readings"),
        _nan_to_null("Location").alias("Location"),
        F.col("Status"),
    )
    return enriched.where(F.col("timestamp").isNotNull()).select(
        F.encode("SensorId", "UTF-8").alias("key"),
        F.encode(F.to_json(message, {"ignoreNullFields": "false"}), "UTF-8").alias("value"),
    )
