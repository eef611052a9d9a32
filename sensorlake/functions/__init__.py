"""Column expressions: event-time parsing and formatting, reading lookups, site keys,
number formatting and the producer's status rules. All are built-in Spark expressions,
so they stay inside whole-stage code generation and work on streams and batches alike."""

from sensorlake.functions.readings import (
    canonical_sensor_id,
    int_reading,
    int_reading_strict,
    reading,
    site_coordinate,
    truncate_decimals,
    usable,
)
from sensorlake.functions.status import (
    air_quality_status,
    dangerous_count,
    has_missing_reading,
    moderate_count,
    sensor_status,
    weather_status,
)
from sensorlake.functions.time import (
    format_event_time,
    parse_event_time,
    utc_date,
    utc_hour,
    utc_hour_of_day,
)

__all__ = [
    "air_quality_status",
    "canonical_sensor_id",
    "dangerous_count",
    "format_event_time",
    "has_missing_reading",
    "int_reading",
    "int_reading_strict",
    "moderate_count",
    "parse_event_time",
    "reading",
    "sensor_status",
    "site_coordinate",
    "truncate_decimals",
    "usable",
    "utc_date",
    "utc_hour",
    "utc_hour_of_day",
    "weather_status",
]
