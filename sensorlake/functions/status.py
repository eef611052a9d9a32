"""The producer's status rules as column expressions over the Readings and Location maps.

Rules, first match wins:

* air quality: a missing reading gives ERROR; two or more dangerous pollutants give
  DANGEROUS; three or more moderate ones MODERATE; exactly two moderate or one dangerous
  ACCEPTABLE; otherwise SAFE.
* weather: a missing reading gives ERROR; longitude outside [-25, 30] together with
  humidity above 90 or temperature above 32.2 gives WARNING; otherwise OK.

A reading is missing when its value is NULL or NaN or its name is empty; an absent name
does not count. NaN compares above every number in Spark, so comparisons exclude it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorlake.functions.readings import reading
from sensorlake.schema import (
    AIR,
    POLLUTANT_THRESHOLDS,
    WEATHER,
    WEATHER_WARNING_HUMIDITY_ABOVE,
    WEATHER_WARNING_LONGITUDE_ABOVE,
    WEATHER_WARNING_LONGITUDE_BELOW,
    WEATHER_WARNING_TEMPERATURE_ABOVE,
)


def has_missing_reading(readings: str = "Readings", text_readings: str | None = None) -> Column:
    """True when a reading value is NULL or NaN, or a reading name is empty."""
    numeric = F.exists(
        F.map_entries(F.col(readings)),
        lambda e: e["value"].isNull() | F.isnan(e["value"]) | (e["key"] == ""),
    )
    if text_readings is None:
        return F.coalesce(numeric, F.lit(False))
    text = F.exists(F.map_keys(F.col(text_readings)), lambda k: k == "")
    return F.coalesce(numeric, F.lit(False)) | F.coalesce(text, F.lit(False))


def _above(value: Column, limit: float) -> Column:
    """True above the limit; False for a missing value and for NaN."""
    return F.coalesce(F.nanvl(value, F.lit(None).cast("double")) > limit, F.lit(False))


def _sum_flags(flags: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, [f.cast("int") for f in flags])


def dangerous_count(readings: str = "Readings") -> Column:
    """Number of pollutants strictly above their dangerous threshold."""
    return _sum_flags([_above(reading(readings, name), high) for name, _, high in POLLUTANT_THRESHOLDS])


def moderate_count(readings: str = "Readings") -> Column:
    """Number of pollutants above their moderate threshold but not above the dangerous one."""
    return _sum_flags([_above(reading(readings, name), low) for name, low, _ in POLLUTANT_THRESHOLDS]) - dangerous_count(readings)


def air_quality_status(readings: str = "Readings", text_readings: str | None = None) -> Column:
    moderates = moderate_count(readings)
    dangerous = dangerous_count(readings)
    return (
        F.when(has_missing_reading(readings, text_readings), "ERROR")
        .when(dangerous >= 2, "DANGEROUS")
        .when(moderates >= 3, "MODERATE")
        .when((moderates == 2) | (dangerous == 1), "ACCEPTABLE")
        .otherwise("SAFE")
    )


def weather_status(
    readings: str = "Readings", location: str = "Location", text_readings: str | None = None
) -> Column:
    longitude = reading(location, "longitude")
    west = F.coalesce(longitude < WEATHER_WARNING_LONGITUDE_BELOW, F.lit(False))
    outside = _above(longitude, WEATHER_WARNING_LONGITUDE_ABOVE) | west
    hot_or_humid = _above(reading(readings, "humidity"), WEATHER_WARNING_HUMIDITY_ABOVE) | _above(
        reading(readings, "temperature"), WEATHER_WARNING_TEMPERATURE_ABOVE
    )
    return (
        F.when(has_missing_reading(readings, text_readings), "ERROR")
        .when(outside & hot_or_humid, "WARNING")
        .otherwise("OK")
    )


def sensor_status(
    sensor_type: str = "SensorType",
    readings: str = "Readings",
    location: str = "Location",
    text_readings: str | None = None,
) -> Column:
    """Status by sensor type (exact match); NULL for other types."""
    return F.when(F.col(sensor_type) == AIR, air_quality_status(readings, text_readings)).when(
        F.col(sensor_type) == WEATHER, weather_status(readings, location, text_readings)
    )
