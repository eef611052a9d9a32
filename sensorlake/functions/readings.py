"""Reading lookups, number conversions, site keys and sensor-id formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorlake.schema import SITE_DECIMALS

_INT_MAX = 2_147_483_647
_INT_MIN = -2_147_483_648


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def reading(map_col: Column | str, key: str) -> Column:
    """Case-sensitive map lookup; NULL when the key is absent."""
    return F.try_element_at(_col(map_col), F.lit(key))


def usable(value: Column) -> Column:
    """True when a reading value exists and is a number (neither NULL nor NaN)."""
    return value.isNotNull() & ~F.isnan(value)


def int_reading(value: Column) -> Column:
    """Double to INT, truncated toward zero; NULL when NULL, NaN or outside the INT range."""
    return value.try_cast("int")


def int_reading_strict(value: Column) -> Column:
    """Double to INT under the legacy rules: NaN gives 0, out-of-range values are clamped."""
    return (
        F.when(F.isnan(value), F.lit(0))
        .when(value >= _INT_MAX, F.lit(_INT_MAX))
        .when(value <= _INT_MIN, F.lit(_INT_MIN))
        .otherwise(value.try_cast("int"))
    )


def site_coordinate(value: Column | str, decimals: int = SITE_DECIMALS) -> Column:
    """Round a coordinate half away from zero on its shortest decimal form (the site key)."""
    return F.round(_col(value), decimals)


def truncate_decimals(value: Column | str, decimals: int) -> Column:
    """Cut a double toward zero to ``decimals`` places, on its shortest decimal form.

    NULL stays NULL; NaN, infinities and very large values are returned unchanged.
    """
    value = _col(value)
    exact = value.try_cast("decimal(38,18)")  # on doubles, floor and ceil first round to 15 places
    cut = F.when(value >= 0, F.floor(exact, F.lit(decimals))).otherwise(F.ceil(exact, F.lit(decimals)))
    # Doubles of magnitude 1e15 and more have no digits to cut at these scales.
    return F.when(F.isnan(value) | (F.abs(value) >= 1e15), value).otherwise(cut.cast("double"))


# Canonical sensor ids: a type prefix, an underscore and a number of at least four digits.
SENSOR_ID_SHAPE = r"^(weather|air_quality)_([0-9]+)$"


def canonical_sensor_id(sensor_id: Column | str) -> tuple[Column, Column, Column]:
    """Split a sensor id into (type, number, canonical id); all NULL when it has another shape."""
    trimmed = F.regexp_replace(_col(sensor_id), r"^\s+|\s+$", "")
    matches = trimmed.rlike(SENSOR_ID_SHAPE)
    number = F.regexp_extract(trimmed, SENSOR_ID_SHAPE, 2).try_cast("bigint")
    ok = matches & number.isNotNull()
    sensor_type = F.when(ok, F.regexp_extract(trimmed, SENSOR_ID_SHAPE, 1))
    sensor_number = F.when(ok, number)
    canonical = F.when(ok, F.format_string("%s_%04d", sensor_type, sensor_number))
    return sensor_type, sensor_number, canonical
