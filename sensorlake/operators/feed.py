"""Feed statistics over decoded messages and their topic records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.readings import canonical_sensor_id


def sensor_type_counts(decoded: DataFrame) -> DataFrame:
    """Accepted messages per exact SensorType text."""
    return decoded.groupBy("SensorType").agg(F.count(F.lit(1)).alias("messages"))


def format_sensor_id(decoded: DataFrame) -> DataFrame:
    """Canonical form of every distinct SensorId, with its message count."""
    counts = decoded.groupBy("SensorId").agg(F.count(F.lit(1)).alias("messages"))
    sensor_type, sensor_number, canonical = canonical_sensor_id("SensorId")
    return counts.select(
        "SensorId",
        sensor_type.alias("sensor_type"),
        sensor_number.alias("sensor_number"),
        canonical.alias("canonical_id"),
        "messages",
    )


def delivery_lag_stats(enriched: DataFrame, late_seconds: int = 10, very_late_seconds: int = 3600) -> DataFrame:
    """Arrival minus event time per topic partition: counts of late rows and the lag range.

    ``enriched`` needs ``partition``, ``arrival`` and ``timestamp``.
    """
    lag = (F.unix_micros("arrival") - F.unix_micros("timestamp")) / 1_000_000
    rows = enriched.where(F.col("timestamp").isNotNull()).select("partition", lag.alias("lag"))
    return rows.groupBy("partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("lag") > late_seconds).alias("late_10s"),
        F.count_if(F.col("lag") > very_late_seconds).alias("late_1h"),
        F.max("lag").alias("max_lag_seconds"),
        F.min("lag").alias("min_lag_seconds"),
    )
