"""Flattening decoded sensor records into the enriched time series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.readings import int_reading, int_reading_strict, reading
from sensorlake.functions.time import parse_event_time
from sensorlake.schema import AIR, ENRICHED_COLUMNS, WEATHER


def typed_column(map_name: str, key: str, spark_type: str, mode: str = "typed"):
    """One enriched column looked up from a map; INT columns are truncated toward zero."""
    value = reading(map_name, key)
    if spark_type == "int":
        value = int_reading_strict(value) if mode == "strict" else int_reading(value)
    return value.alias(key)


def enrich_messages(decoded: DataFrame, mode: str = "typed", keep: tuple[str, ...] = ()) -> DataFrame:
    """Decoded records -> enriched rows.

    ``timestamp`` replaces the raw ``Timestamp`` text (NULL when it does not parse), the ten
    typed reading and coordinate columns are looked up case-sensitively, and both maps are
    kept. Typed mode also carries ``TextReadings``. Columns named in ``keep`` (for example
    ``partition`` and ``offset``) lead the output.
    """
    cols = [
        *keep,
        parse_event_time("Timestamp").alias("timestamp"),
        "SensorId",
        "SensorType",
        "Readings",
        "Location",
        "Status",
        *(typed_column(m, k, t, mode) for m, k, t in ENRICHED_COLUMNS),
    ]
    if mode == "typed":
        cols.append("TextReadings")
    return decoded.select(*cols)


def weather_columns(decoded: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    return decoded.select(
        *keep, *(typed_column(m, k, t) for m, k, t in ENRICHED_COLUMNS if k in ("temperature", "humidity", "wind_speed"))
    )


def air_quality_columns(decoded: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    return decoded.select(
        *keep, *(typed_column(m, k, t) for m, k, t in ENRICHED_COLUMNS if k in ("CO", "NO2", "PM10", "PM2_5", "ozone"))
    )


def location_columns(decoded: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    return decoded.select(*keep, reading("Location", "latitude").alias("latitude"), reading("Location", "longitude").alias("longitude"))


def split_by_type(enriched: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Route rows to side 'air' or 'weather' by exact SensorType, with the side's measure.

    The measure is CO (as a double) on the air side and temperature on the weather side.
    Other spellings of the type reach neither side.
    """
    side = F.when(F.col("SensorType") == AIR, "air").when(F.col("SensorType") == WEATHER, "weather")
    measure = F.when(F.col("SensorType") == AIR, F.col("CO").cast("double")).otherwise(F.col("temperature"))
    return enriched.where(F.col("SensorType").isin(AIR, WEATHER)).select(
        side.alias("side"), *keep, "SensorId", "timestamp", "latitude", "longitude", measure.alias("measure")
    )


def rows_without_event_time(decoded: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Accepted messages whose event-time text does not parse, with the raw text."""
    return decoded.where(parse_event_time("Timestamp").isNull()).select(
        *keep, "SensorId", "SensorType", F.col("Timestamp").alias("raw_time")
    )
