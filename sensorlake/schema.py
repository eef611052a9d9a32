"""Schemas, reading lists and thresholds shared by the whole package."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of a topic record as a Kafka source delivers them.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

READINGS_TYPE = T.MapType(T.StringType(), T.DoubleType())
TEXT_READINGS_TYPE = T.MapType(T.StringType(), T.StringType())

# Sensor type names as the producer writes them (compared exactly).
AIR = "air_quality"
WEATHER = "weather"
SENSOR_TYPES = (WEATHER, AIR)

# Reading names each sensor type sends.
WEATHER_READINGS = ("humidity", "precipitation", "pressure", "temperature", "wind_direction", "wind_speed")
AIR_READINGS = ("CO", "NO2", "PM10", "PM2_5", "ozone")
EXPECTED_READINGS = {WEATHER: WEATHER_READINGS, AIR: AIR_READINGS}

# Numeric readings summarised per type (wind_direction is compass text).
NUMERIC_READINGS = {
    WEATHER: ("humidity", "precipitation", "pressure", "temperature", "wind_speed"),
    AIR: AIR_READINGS,
}

# Typed columns of the enriched table: (source map, key, Spark type), in table order.
ENRICHED_COLUMNS = (
    ("Readings", "temperature", "double"),
    ("Readings", "humidity", "int"),
    ("Readings", "wind_speed", "double"),
    ("Readings", "CO", "int"),
    ("Readings", "NO2", "int"),
    ("Readings", "PM10", "int"),
    ("Readings", "PM2_5", "int"),
    ("Readings", "ozone", "int"),
    ("Location", "latitude", "double"),
    ("Location", "longitude", "double"),
)

ENRICHED_FIELDS = (
    "timestamp",
    "SensorId",
    "SensorType",
    "Readings",
    "Location",
    "Status",
    *(name for _, name, _ in ENRICHED_COLUMNS),
)

# Pollutant bands used by the air-quality status: (name, moderate above, dangerous above).
POLLUTANT_THRESHOLDS = (
    ("PM2_5", 60, 120),
    ("PM10", 100, 350),
    ("ozone", 100, 175),
    ("CO", 9, 35),
    ("NO2", 50, 100),
)

# Weather warning rule: longitude outside [-25, 30] and humidity above 90 or temperature above 32.2.
WEATHER_WARNING_LONGITUDE_ABOVE = 30.0
WEATHER_WARNING_LONGITUDE_BELOW = -25.0
WEATHER_WARNING_HUMIDITY_ABOVE = 90.0
WEATHER_WARNING_TEMPERATURE_ABOVE = 32.2

# Window-average defaults of the correlation job.
WINDOW_DURATION = "2 minutes"
WINDOW_SLIDE = "1 minute"
WATERMARK_DELAY = "10 seconds"
SITE_DECIMALS = 4

ENRICHED_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("SensorId", T.StringType()),
        T.StructField("SensorType", T.StringType()),
        T.StructField("Readings", READINGS_TYPE),
        T.StructField("Location", READINGS_TYPE),
        T.StructField("Status", T.StringType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("humidity", T.IntegerType()),
        T.StructField("wind_speed", T.DoubleType()),
        T.StructField("CO", T.IntegerType()),
        T.StructField("NO2", T.IntegerType()),
        T.StructField("PM10", T.IntegerType()),
        T.StructField("PM2_5", T.IntegerType()),
        T.StructField("ozone", T.IntegerType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)
