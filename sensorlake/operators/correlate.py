"""Per-site, per-window correlation of air-quality and weather readings.

Joining the two sensor types on (window, site) and averaging over the pairs is the
naive form. With m air rows and n weather rows in a group every CO value repeats n times and
every temperature m times, so the pair averages equal the per-side averages. The
operators here therefore aggregate once, with conditional averages, and keep groups where
both types occurred: one shuffle, linear work, and partial aggregation absorbs hot sites.
``pair_averages`` gives the result of the join form from the same kind of aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.readings import site_coordinate
from sensorlake.schema import AIR, WEATHER, WINDOW_DURATION, WINDOW_SLIDE

GROUP = ("window", "lat", "lon")


def correlation_input(enriched: DataFrame) -> DataFrame:
    """Rows that can be correlated: exact sensor type, non-NULL time and coordinates."""
    return enriched.where(
        F.col("SensorType").isin(AIR, WEATHER)
        & F.col("timestamp").isNotNull()
        & F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
    )


def with_site_key(df: DataFrame) -> DataFrame:
    """Add ``lat`` and ``lon``: coordinates rounded to the site key."""
    return df.withColumn("lat", site_coordinate("latitude")).withColumn("lon", site_coordinate("longitude"))


def sliding_windows(
    df: DataFrame, time_col: str = "timestamp", duration: str = WINDOW_DURATION, slide: str = WINDOW_SLIDE
) -> DataFrame:
    """Assign each timed row to every sliding window containing it (two for 2 minutes every minute)."""
    return df.where(F.col(time_col).isNotNull()).withColumn("window", F.window(time_col, duration, slide))


def _is_air() -> Column:
    return F.col("SensorType") == AIR


def _is_weather() -> Column:
    return F.col("SensorType") == WEATHER


def windowed_sides(enriched: DataFrame, duration: str = WINDOW_DURATION, slide: str = WINDOW_SLIDE) -> DataFrame:
    """Correlation input with site key and sliding window, narrowed to the needed columns."""
    rows = with_site_key(correlation_input(enriched)).select("timestamp", "SensorType", "lat", "lon", "CO", "temperature")
    return sliding_windows(rows, duration=duration, slide=slide)


def site_window_averages(windowed: DataFrame) -> DataFrame:
    """Average CO (air rows) and temperature (weather rows) per (window, lat, lon) holding both types."""
    return (
        windowed.groupBy(*GROUP)
        .agg(
            F.avg(F.when(_is_air(), F.col("CO"))).alias("avg_CO"),
            F.avg(F.when(_is_weather(), F.col("temperature"))).alias("avg_temperature"),
            F.count_if(_is_air()).alias("_air"),
            F.count_if(_is_weather()).alias("_weather"),
        )
        .where((F.col("_air") > 0) & (F.col("_weather") > 0))
        .select(*GROUP, "avg_CO", "avg_temperature")
    )


def colocated_pairs(windowed: DataFrame) -> DataFrame:
    """Row counts per type and the number of (air, weather) pairs per (window, lat, lon)."""
    return (
        windowed.groupBy(*GROUP)
        .agg(F.count_if(_is_air()).alias("air_rows"), F.count_if(_is_weather()).alias("weather_rows"))
        .where((F.col("air_rows") > 0) & (F.col("weather_rows") > 0))
        .select(*GROUP, "air_rows", "weather_rows", (F.col("air_rows") * F.col("weather_rows")).alias("pairs"))
    )


TOTALS = ("co_sum", "co_n", "air_rows", "t_sum", "t_n", "weather_rows")


def window_totals(windowed: DataFrame, *more: Column) -> DataFrame:
    """Sums and counts of both sides per (window, lat, lon), what averages need to take in later rows; and ``more``."""
    co, temperature = F.when(_is_air(), F.col("CO")), F.when(_is_weather(), F.col("temperature"))
    return windowed.groupBy(*GROUP).agg(
        F.sum(co).alias("co_sum"),
        F.count(co).alias("co_n"),
        F.count_if(_is_air()).alias("air_rows"),
        F.sum(temperature).alias("t_sum"),
        F.count(temperature).alias("t_n"),
        F.count_if(_is_weather()).alias("weather_rows"),
        *more,
    )


def _averages(prefix: str = "") -> tuple[Column, Column, Column]:
    """Whether totals hold both sensor types, and their averages of CO and temperature."""
    co_sum, co_n, air, t_sum, t_n, weather = (F.col(prefix + name) for name in TOTALS)
    both = F.coalesce((air > 0) & (weather > 0), F.lit(False))
    return both, F.when(both, F.try_divide(co_sum, co_n)), F.when(both, F.try_divide(t_sum, t_n))


def averages_of_totals(totals: DataFrame) -> DataFrame:
    """The window averages that totals stand for."""
    both, co, temperature = _averages()
    return totals.where(both).select(*GROUP, co.alias("avg_CO"), temperature.alias("avg_temperature"))


def add_totals(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Stored and new totals together, with the stored ones as ``old_*`` and whether a group is ``touched``."""
    both = stored.withColumn("touched", F.lit(False)).unionByName(new.withColumn("touched", F.lit(True)))
    return both.groupBy(*GROUP).agg(
        *(F.sum(name).alias(name) for name in TOTALS),
        *(F.sum(F.when(~F.col("touched"), F.col(name))).alias(f"old_{name}") for name in TOTALS),
        F.bool_or("touched").alias("touched"),
    )


def changed_averages(added: DataFrame) -> DataFrame:
    """Averages of the groups that new rows touch, next to the stored ones."""
    both, co, temperature = _averages()
    known, old_co, old_temperature = _averages("old_")
    return added.where(F.col("touched") & both).select(
        *GROUP,
        F.when(known, "revised").otherwise("new").alias("change"),
        co.alias("avg_CO"),
        temperature.alias("avg_temperature"),
        old_co.alias("old_avg_CO"),
        old_temperature.alias("old_avg_temperature"),
    )


def averages_without_sensor(enriched: DataFrame, averages: DataFrame, sensor_id: str) -> DataFrame:
    """Stored ``averages`` that a sensor's readings entered, next to what they are without it.

    ``change`` is ``removed`` where no air or no weather reading is left. Only readings of the time in which
    the sensor was active are read; one aggregation splits each group into its readings and the others.
    """
    gone = F.col("SensorId") == sensor_id
    first, last = enriched.where(gone).agg(F.min("timestamp"), F.max("timestamp")).first()
    margin = F.expr(f"INTERVAL {WINDOW_DURATION}")
    near = enriched.where(F.col("timestamp").between(F.lit(first) - margin, F.lit(last) + margin)) if first else enriched.limit(0)
    rows = with_site_key(correlation_input(near)).select(
        "timestamp", "lat", "lon", "CO", "temperature", gone.alias("gone"), F.when(~gone, F.col("SensorType")).alias("SensorType")
    )
    totals = window_totals(sliding_windows(rows), F.bool_or("gone").alias("touched")).where("touched")
    both, co, temperature = _averages()
    old = averages.select(*GROUP, F.col("avg_CO").alias("old_avg_CO"), F.col("avg_temperature").alias("old_avg_temperature"))
    return old.join(totals, list(GROUP)).select(
        *GROUP,
        F.when(both, "revised").otherwise("removed").alias("change"),
        "old_avg_CO",
        "old_avg_temperature",
        co.alias("avg_CO"),
        temperature.alias("avg_temperature"),
    )


def pair_averages(windowed: DataFrame) -> DataFrame:
    """Join-then-average form: averages over all (air, weather) pairs sharing a window and site.

    Both sides come from one aggregation with a row per group. Each side's sum is weighted by the
    other side's row count, which is exactly what averaging over the pairs does.
    """
    return window_totals(windowed).where((F.col("air_rows") > 0) & (F.col("weather_rows") > 0)).select(
        *GROUP,
        F.try_divide(F.col("co_sum") * F.col("weather_rows"), F.col("co_n") * F.col("weather_rows")).alias("avg_CO"),
        F.try_divide(F.col("t_sum") * F.col("air_rows"), F.col("t_n") * F.col("air_rows")).alias("avg_temperature"),
    )
