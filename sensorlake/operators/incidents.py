"""What sensors report over time: pollution incidents, wind directions, clocks and calibration."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.readings import reading
from sensorlake.functions.time import utc_hour
from sensorlake.operators.analytics import reading_values, sited, usable_reading
from sensorlake.operators.timeseries import latest_earlier
from sensorlake.schema import AIR, POLLUTANT_THRESHOLDS, WEATHER

HOUR = 3_600_000_000  # microseconds


def pollution_incidents(enriched: DataFrame) -> DataFrame:
    """Unbroken runs of dangerous readings per sensor and pollutant, with their span and peak.

    Readings of one time count as one point, the greatest. Points of a run share the latest safe
    point before them, so runs are groups of an aggregate and a busy sensor is never held whole.
    """
    air = enriched.where((F.col("SensorType") == AIR) & F.col("timestamp").isNotNull())
    points = (
        reading_values(air, "SensorId", "timestamp")
        .groupBy(F.struct("SensorId", F.col("reading").alias("pollutant")).alias("series"), "timestamp")
        .agg(F.max("value").alias("value"))
    )
    dangerous = F.lit(False)
    for pollutant, _, above in POLLUTANT_THRESHOLDS:
        dangerous = dangerous | ((F.col("series.pollutant") == pollutant) & (F.col("value") > above))
    points = points.withColumn("dangerous", dangerous)
    runs = latest_earlier(points, "series", "timestamp", F.when(~F.col("dangerous"), True), "safe")
    return (
        runs.where("dangerous")
        .groupBy("series", F.col("safe.t").alias("safe_time"))
        .agg(
            F.min("timestamp").alias("started"),
            F.max("timestamp").alias("ended"),
            F.count("*").alias("readings"),
            F.max("value").alias("peak"),
        )
        .select("series.*", "started", "ended", "readings", "peak")
    )


def pollution_by_wind_direction(enriched: DataFrame, minutes: int = 10) -> DataFrame:
    """Mean PM2.5 per site and wind direction.

    An air reading takes the direction of its site's latest wind report, at most ``minutes`` old.
    Rows are first combined per site and time. A task then holds one site's times of ``minutes``,
    with the reports of the ``minutes`` before.
    """
    width = minutes * 60_000_000
    rows = sited(enriched.where(F.col("timestamp").isNotNull()))
    pm = F.when(F.col("SensorType") == AIR, usable_reading("PM2_5"))
    direction = F.when(F.col("SensorType") == WEATHER, reading("TextReadings", "wind_direction"))
    moments = (
        rows.select("lat", "lon", F.unix_micros("timestamp").alias("t"), pm.alias("pm"), direction.alias("direction"))
        .where("pm is not null or direction is not null")
        .groupBy("lat", "lon", "t")
        .agg(F.count("pm").alias("n"), F.sum("pm").alias("total"), F.min("direction").alias("direction"))
    )
    own = F.col("later") == 0
    lent = moments.withColumn("later", F.explode(F.when(F.col("direction").isNotNull(), F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))))
    lent = lent.withColumn("part", F.floor(F.col("t") / width) + F.col("later"))
    until = Window.partitionBy("lat", "lon", "part").orderBy("t").rangeBetween(Window.unboundedPreceding, 0)
    report = F.max(F.when(F.col("direction").isNotNull(), F.struct("t", "direction"))).over(until)
    return (
        lent.withColumn("report", report)
        .where(own & (F.col("n") > 0) & (F.col("t") - F.col("report.t") <= width))
        .groupBy("lat", "lon", F.col("report.direction").alias("wind_direction"))
        .agg(F.sum("n").alias("readings"), (F.sum("total") / F.sum("n")).alias("avg_PM2_5"))
    )


def whole_hours(lag: Column) -> Column:
    """Microseconds as the nearest whole number of hours, halves up."""
    shifted = lag + F.lit(HOUR // 2)
    return ((shifted - F.pmod(shifted, F.lit(HOUR))) / HOUR).cast("int")


def clock_offsets(rows: DataFrame) -> DataFrame:
    """Sensors whose clocks are off: ``SensorId`` and the hours to add to their event times.

    ``rows`` holds ``SensorId`` and ``lag_hours``, the delay of arrival in whole hours; a sensor's
    offset is its median. Rounding keeps the order of delays, so the median comes from a small count
    of readings for each sensor and hour.
    """
    counts = rows.groupBy("SensorId", "lag_hours").count()
    sensor = Window.partitionBy("SensorId")
    upto = F.sum("count").over(sensor.orderBy("lag_hours"))
    ranked = counts.withColumn("upto", upto).withColumn("n", F.sum("count").over(sensor))
    offsets = ranked.where(2 * F.col("upto") >= F.col("n")).groupBy("SensorId").agg(F.min("lag_hours").alias("clock_offset_hours"))
    return offsets.where("clock_offset_hours != 0")


def correct_clocks(rows: DataFrame, offsets: DataFrame) -> DataFrame:
    """Add ``clock_offset_hours`` and ``corrected_timestamp`` to rows with ``SensorId`` and ``timestamp``."""
    hours = F.coalesce("clock_offset_hours", F.lit(0))
    return (
        rows.join(offsets, "SensorId", "left")
        .withColumn("clock_offset_hours", hours)
        .withColumn("corrected_timestamp", F.timestamp_micros(F.unix_micros("timestamp") + F.col("clock_offset_hours") * F.lit(HOUR)))
    )


def sensor_levels(enriched: DataFrame) -> DataFrame:
    """Mean PM2.5 of each sensor at each site in each UTC hour."""
    air = sited(enriched.where((F.col("SensorType") == AIR) & F.col("timestamp").isNotNull()))
    values = air.select("SensorId", "lat", "lon", utc_hour("timestamp").alias("hour"), usable_reading("PM2_5").alias("pm"))
    return values.where("pm is not null").groupBy("SensorId", "lat", "lon", "hour").agg(F.avg("pm").alias("level"))


def calibration_bias(levels: DataFrame) -> DataFrame:
    """How far each sensor's level lies from the mean level of its peers at the same site and hour."""
    place = ["lat", "lon", "hour"]
    sums = levels.groupBy(*place).agg(F.count("*").alias("sensors"), F.sum("level").alias("total")).where("sensors > 1")
    peers = (F.col("total") - F.col("level")) / (F.col("sensors") - 1)
    return levels.join(sums, place).groupBy("SensorId").agg(F.count("*").alias("site_hours"), F.avg(F.col("level") - peers).alias("bias"))
