"""Analyses over stored enriched rows, window averages and the site list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.readings import reading, site_coordinate, usable
from sensorlake.functions.status import sensor_status
from sensorlake.functions.time import utc_date, utc_hour, utc_hour_of_day
from sensorlake.operators.timeseries import latest_earlier, trailing_window_stats
from sensorlake.schema import AIR, NUMERIC_READINGS, SENSOR_TYPES, WEATHER
from sensorlake.sources.tables import stored

# Largest table of sites, or of figures for each site, joined by broadcast; a longer one is joined by a shuffle instead.
MAX_BROADCAST_SITES = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it holds at most ``max_rows`` rows."""
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df


def known_types(df: DataFrame) -> DataFrame:
    return df.where(F.col("SensorType").isin(*SENSOR_TYPES))


def usable_reading(name: str) -> Column:
    """The Readings value of ``name`` when it is usable (present, not NULL, not NaN), else NULL."""
    value = reading("Readings", name)
    return F.when(usable(value), value)


def reading_values(df: DataFrame, *keep: str) -> DataFrame:
    """One row per (row, numeric reading of its type) with a usable value: ``keep``, reading, value."""
    entries = []
    for sensor_type, names in NUMERIC_READINGS.items():
        for name in names:
            entries.append(
                F.struct(
                    F.lit(name).alias("reading"),
                    F.when(F.col("SensorType") == sensor_type, usable_reading(name)).alias("value"),
                )
            )
    values = F.filter(F.array(*entries), lambda e: e["value"].isNotNull())
    return known_types(df).select(*keep, F.inline(values))


def sited(df: DataFrame) -> DataFrame:
    """Rows with non-NULL coordinates and their site key ``lat``, ``lon``."""
    return df.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).withColumn(
        "lat", site_coordinate("latitude")
    ).withColumn("lon", site_coordinate("longitude"))


def windowed_reading_stats(enriched: DataFrame, window: str = "5 minutes") -> DataFrame:
    """Count, minimum, maximum and mean of every reading per site and tumbling window.

    Works on streams too: with a watermark on ``timestamp`` each window is emitted once
    in append mode after it closes.
    """
    rows = sited(enriched.where(F.col("timestamp").isNotNull()))
    values = reading_values(rows, "timestamp", "lat", "lon", "SensorType")
    return (
        values.groupBy(F.window("timestamp", window).alias("window"), "lat", "lon", "reading")
        .agg(
            F.count("value").alias("n"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.avg("value").alias("avg_value"),
        )
        .select(F.col("window.start").alias("window_start"), "lat", "lon", "reading", "n", "min_value", "max_value", "avg_value")
    )


def site_match(enriched: DataFrame, sites: DataFrame, how: str = "left") -> DataFrame:
    """Attach sites whose coordinates equal a row's site key.

    The site list is broadcast after a size check; a row matching several sites gets one
    row per site, and with ``how='left'`` a row matching none is kept with NULL site columns.
    """
    keyed = enriched.withColumn("lat", site_coordinate("latitude")).withColumn("lon", site_coordinate("longitude"))
    site_cols = sites.select(
        F.col("latitude").alias("_site_lat"), F.col("longitude").alias("_site_lon"), "site_id", "site_code", "zone"
    )
    site_cols = broadcast_if_small(site_cols, MAX_BROADCAST_SITES)
    cond = (F.col("lat") == F.col("_site_lat")) & (F.col("lon") == F.col("_site_lon"))
    return keyed.join(site_cols, cond, how).drop("_site_lat", "_site_lon")


def geo_enrich_readings(enriched: DataFrame, sites: DataFrame) -> DataFrame:
    return site_match(enriched, sites).select("SensorId", "SensorType", "timestamp", "lat", "lon", "site_id", "site_code", "zone")


def dashboard_series(enriched: DataFrame, sites: DataFrame) -> DataFrame:
    """Hourly per-site message count, mean PM2.5 (air rows) and mean temperature (weather rows)."""
    rows = known_types(enriched.where(F.col("timestamp").isNotNull()))
    matched = site_match(rows, sites, "inner")
    return matched.groupBy("site_id", utc_hour("timestamp").alias("hour")).agg(
        F.first("site_code").alias("site_code"),
        F.count(F.lit(1)).alias("messages"),
        F.avg(F.when(F.col("SensorType") == AIR, usable_reading("PM2_5"))).alias("avg_PM2_5"),
        F.avg(F.when(F.col("SensorType") == WEATHER, usable_reading("temperature"))).alias("avg_temperature"),
    )


def regional_summary(enriched: DataFrame, sites: DataFrame) -> DataFrame:
    """Daily air-quality summary per zone: messages, mean PM2.5 and share of DANGEROUS statuses."""
    rows = enriched.where((F.col("SensorType") == AIR) & F.col("timestamp").isNotNull())
    matched = site_match(rows, sites, "inner")
    zone = F.coalesce(F.lower(F.trim(F.col("zone"))), F.lit("unknown"))
    return (
        matched.groupBy(zone.alias("zone"), utc_date("timestamp").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("air_messages"),
            F.avg(usable_reading("PM2_5")).alias("avg_PM2_5"),
            F.count_if(F.col("Status") == "DANGEROUS").alias("_dangerous"),
        )
        .select("zone", "day", "air_messages", "avg_PM2_5", (F.col("_dangerous") / F.col("air_messages")).alias("dangerous_share"))
    )


def site_status_heatmap(enriched: DataFrame, sites: DataFrame) -> DataFrame:
    matched = site_match(enriched.where(F.col("timestamp").isNotNull()), sites, "inner")
    return matched.groupBy("site_id", utc_hour_of_day("timestamp").alias("hour_of_day"), "Status").agg(
        F.count(F.lit(1)).alias("messages")
    )


def moving_average_readings(enriched: DataFrame, minutes: int = 10) -> DataFrame:
    """Trailing moving average of PM2.5 per sensor over (timestamp - minutes, timestamp]."""
    rows = enriched.where((F.col("SensorType") == AIR) & F.col("timestamp").isNotNull()).select(
        "SensorId", "timestamp", usable_reading("PM2_5").alias("PM2_5")
    ).where(F.col("PM2_5").isNotNull())
    return trailing_window_stats(rows, "SensorId", "timestamp", "PM2_5", minutes * 60, "n_10m", "avg_10m")


def sensor_points(enriched: DataFrame, sensor_type: str, name: str) -> DataFrame:
    """One point per (SensorId, timestamp): the mean usable value of reading ``name``."""
    rows = enriched.where((F.col("SensorType") == sensor_type) & F.col("timestamp").isNotNull()).select(
        "SensorId", "timestamp", usable_reading(name).alias("value")
    )
    return rows.where(F.col("value").isNotNull()).groupBy("SensorId", "timestamp").agg(F.avg("value").alias("value"))


def _with_previous(points: DataFrame) -> DataFrame:
    with_prev = latest_earlier(points, "SensorId", "timestamp", F.col("value"), "_prev")
    return with_prev.select(
        "SensorId",
        "timestamp",
        "value",
        F.timestamp_micros(F.col("_prev.t")).alias("prev_timestamp"),
        F.col("_prev.v").alias("prev_value"),
    )


def reading_rate_of_change(enriched: DataFrame) -> DataFrame:
    """Temperature change per minute between consecutive points of each weather sensor."""
    p = _with_previous(sensor_points(enriched, WEATHER, "temperature"))
    minutes = (F.unix_micros("timestamp") - F.unix_micros("prev_timestamp")) / 60_000_000
    return p.select(
        "SensorId",
        "timestamp",
        F.col("value").alias("temperature"),
        "prev_timestamp",
        F.col("prev_value").alias("prev_temperature"),
        ((F.col("value") - F.col("prev_value")) / minutes).alias("rate_per_minute"),
    )


def spike_alerts(enriched: DataFrame, jump: float = 50.0) -> DataFrame:
    """Points whose PM2.5 exceeds the sensor's previous point by more than ``jump``."""
    p = _with_previous(sensor_points(enriched, AIR, "PM2_5"))
    return p.where(F.col("value") - F.col("prev_value") > jump).select(
        "SensorId",
        "timestamp",
        "prev_timestamp",
        F.col("prev_value").alias("prev_PM2_5"),
        F.col("value").alias("PM2_5"),
        (F.col("value") - F.col("prev_value")).alias("jump"),
    )


def impute_missing_readings(enriched: DataFrame) -> DataFrame:
    """Fill a missing wind speed from the sensor's latest strictly earlier usable one."""
    rows = enriched.where((F.col("SensorType") == WEATHER) & F.col("timestamp").isNotNull()).select(
        "SensorId", "timestamp", usable_reading("wind_speed").alias("wind_speed")
    )
    filled = latest_earlier(rows, "SensorId", "timestamp", F.col("wind_speed"), "_prev")
    imputed = F.col("wind_speed").isNull() & F.col("_prev").isNotNull()
    return filled.select(
        "SensorId",
        "timestamp",
        F.coalesce("wind_speed", "_prev.v").alias("wind_speed_filled"),
        imputed.alias("imputed"),
    )


def air_baseline(enriched: DataFrame) -> DataFrame:
    """Mean and sample deviation of usable PM2.5 per site and UTC hour of day (2 values at least)."""
    rows = sited(enriched.where((F.col("SensorType") == AIR) & F.col("timestamp").isNotNull()))
    return (
        rows.select("lat", "lon", utc_hour_of_day("timestamp").alias("hour_of_day"), usable_reading("PM2_5").alias("pm"))
        .where(F.col("pm").isNotNull())
        .groupBy("lat", "lon", "hour_of_day")
        .agg(F.count("pm").alias("_n"), F.avg("pm").alias("baseline_mean"), F.stddev_samp("pm").alias("baseline_sd"))
        .where(F.col("_n") >= 2)
        .drop("_n")
    )


def historical_baseline_alerts(incoming: DataFrame, history: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Incoming PM2.5 readings above the site's hour-of-day mean plus three deviations."""
    rows = sited(incoming.where((F.col("SensorType") == AIR) & F.col("timestamp").isNotNull()))
    rows = rows.select(
        *keep, "SensorId", "timestamp", "lat", "lon", utc_hour_of_day("timestamp").alias("hour_of_day"), usable_reading("PM2_5").alias("PM2_5")
    ).where(F.col("PM2_5").isNotNull())
    joined = rows.join(broadcast_if_small(stored(air_baseline(history), "site-baselines"), MAX_BROADCAST_SITES), ["lat", "lon", "hour_of_day"], "inner")
    return joined.where(F.col("PM2_5") > F.col("baseline_mean") + 3 * F.col("baseline_sd")).select(
        *keep, "SensorId", "timestamp", "lat", "lon", "PM2_5", "baseline_mean", "baseline_sd"
    )


def _finite(c: str) -> Column:
    return F.col(c).isNotNull() & ~F.isnan(c)


def pearson(x: str, y: str) -> Column:
    """Pearson correlation as an aggregate; NULL (not an error) when a variance is zero."""
    return F.try_divide(F.covar_samp(x, y), F.sqrt(F.var_samp(x) * F.var_samp(y)))


def site_weather_pollutant_correlation(aggregated: DataFrame) -> DataFrame:
    rows = aggregated.where(_finite("avg_CO") & _finite("avg_temperature"))
    return (
        rows.groupBy("lat", "lon")
        .agg(
            F.count(F.lit(1)).alias("n"),
            pearson("avg_CO", "avg_temperature").alias("_r"),
            F.var_samp("avg_CO").alias("_vx"),
            F.var_samp("avg_temperature").alias("_vy"),
        )
        .select(
            "lat",
            "lon",
            "n",
            F.when((F.col("n") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0), F.col("_r")).alias("corr_co_temperature"),
        )
    )


def correlation_anomalies(aggregated: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Stored windows whose avg_CO lies more than ``sigmas`` deviations from the site's mean."""
    rows = aggregated.where(_finite("avg_CO"))
    stats = (
        rows.groupBy("lat", "lon")
        .agg(F.count(F.lit(1)).alias("_n"), F.avg("avg_CO").alias("_mean"), F.stddev_samp("avg_CO").alias("_sd"))
        .where((F.col("_n") >= 3) & (F.col("_sd") > 0))
    )
    joined = rows.join(broadcast_if_small(stored(stats, "site-figures"), MAX_BROADCAST_SITES), ["lat", "lon"], "inner")
    return joined.where(F.abs(F.col("avg_CO") - F.col("_mean")) > sigmas * F.col("_sd")).select(
        "window", "lat", "lon", "avg_CO", "avg_temperature", ((F.col("avg_CO") - F.col("_mean")) / F.col("_sd")).alias("z")
    )


def standardize_readings(enriched: DataFrame) -> DataFrame:
    """z-score of every usable reading within its sensor type and reading name.

    The statistics table has one row per (type, reading) of the fixed reading list, so it
    is broadcast.
    """
    values = reading_values(enriched, "SensorId", "timestamp", "SensorType")
    stats = values.groupBy("SensorType", "reading").agg(F.avg("value").alias("_mean"), F.stddev_samp("value").alias("_sd"))
    joined = values.join(F.broadcast(stats), ["SensorType", "reading"], "inner")
    z = F.when(F.col("_sd") > 0, (F.col("value") - F.col("_mean")) / F.col("_sd"))
    return joined.select("SensorId", "timestamp", "SensorType", "reading", "value", z.alias("z"))


FACTORS = ("humidity", "temperature", "wind_speed")


def site_hours(enriched: DataFrame) -> DataFrame:
    """Per site and UTC hour: mean usable PM2.5 of air rows and mean factors of weather rows."""
    rows = sited(known_types(enriched.where(F.col("timestamp").isNotNull())))
    is_air = F.col("SensorType") == AIR
    is_weather = F.col("SensorType") == WEATHER
    return rows.groupBy("lat", "lon", utc_hour("timestamp").alias("hour")).agg(
        F.avg(F.when(is_air, usable_reading("PM2_5"))).alias("pm"),
        *(F.avg(F.when(is_weather, usable_reading(f))).alias(f) for f in FACTORS),
    )


def pollutant_factor_impact(enriched: DataFrame) -> DataFrame:
    """Least-squares line PM2.5 = intercept + slope * factor over site-hours: a row for each factor.

    A factor that never meets a PM2.5 value has ``n`` 0 and no line.
    """
    hours = site_hours(enriched)

    def moments(factor: str) -> Column:
        both = F.col("pm").isNotNull() & F.col(factor).isNotNull()
        x, y = F.when(both, F.col(factor)), F.when(both, F.col("pm"))
        return F.struct(
            F.lit(factor).alias("factor"),
            F.count(x).alias("n"),
            F.covar_pop(y, x).alias("_cxy"),
            F.var_pop(x).alias("_vx"),
            F.var_pop(y).alias("_vy"),
            F.avg(x).alias("_mx"),
            F.avg(y).alias("_my"),
        )

    fits = hours.agg(F.array(*map(moments, FACTORS)).alias("fits")).select(F.inline("fits"))
    # Ordinary least squares from the moments; a constant PM2.5 is fitted exactly (r2 = 1).
    slope = F.try_divide(F.col("_cxy"), F.col("_vx"))
    r2 = F.when(F.col("_vy") == 0, F.lit(1.0)).otherwise(
        F.try_divide(F.col("_cxy") * F.col("_cxy"), F.col("_vx") * F.col("_vy"))
    )
    ok = (F.col("n") >= 2) & (F.col("_vx") > 0)
    return fits.select(
        "factor",
        "n",
        F.when(ok, slope).alias("slope"),
        F.when(ok, F.col("_my") - slope * F.col("_mx")).alias("intercept"),
        F.when(ok, r2).alias("r2"),
    )


def forecast_air_quality(enriched: DataFrame, weights: tuple[float, ...] = tuple(i / 10 for i in range(11))) -> DataFrame:
    """Forecast each site's hourly mean PM2.5 on the last stored day from earlier hours.

    The prediction blends persistence (the site's latest earlier observed hour) with the
    site's mean over all earlier observed hours. The blend weight is the one with the
    least mean absolute error over the hours before the last day, so a weight of 1 (pure
    persistence) is among the candidates and is only beaten when the data says so.
    Windows run over the per-site hourly series, whose length is bounded by the time span.
    """
    hours = site_hours(enriched).select("lat", "lon", "hour", F.col("pm").alias("observed")).where(F.col("observed").isNotNull())
    last_day = enriched.where(F.col("timestamp").isNotNull()).select(F.max(utc_date("timestamp"))).scalar()
    site = Window.partitionBy("lat", "lon").orderBy("hour")
    earlier = site.rowsBetween(Window.unboundedPreceding, -1)
    series = (
        hours.withColumn("persistence", F.lag("observed").over(site))
        .withColumn("history_mean", F.avg("observed").over(earlier))
        .withColumn("_test", utc_date("hour") == last_day)
    )

    def blend(w: Column) -> Column:
        return F.when(F.col("persistence").isNull(), F.col("history_mean")).otherwise(
            w * F.col("persistence") + (1 - w) * F.coalesce("history_mean", "persistence")
        )

    train = series.where(~F.col("_test") & F.col("persistence").isNotNull())
    errors = train.agg(
        *(F.avg(F.abs(blend(F.lit(w)) - F.col("observed"))).alias(f"e{i}") for i, w in enumerate(weights))
    )
    # Least training error wins; ties go to the larger persistence weight.
    ranked = F.array_min(
        F.array(
            *(
                F.struct(F.coalesce(F.col(f"e{i}"), F.lit(float("inf"))).alias("e"), F.lit(-w).alias("neg_w"))
                for i, w in enumerate(weights)
            )
        )
    )
    best_weight = errors.select(-ranked["neg_w"]).scalar()
    test = series.where(F.col("_test"))
    predicted = blend(best_weight)
    return test.select("lat", "lon", "hour", "observed", predicted.alias("predicted"))


def approx_distinct_sensors(enriched: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct SensorId texts per site, with mergeable HLL sketches.

    Sketches are exact while a site has few sensors and stay within about 1% (one
    standard error) for lgConfigK 14 beyond that.
    """
    return sited(enriched).groupBy("lat", "lon").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("SensorId", lg_config_k)).alias("sensors")
    )


def approx_reading_percentiles(enriched: DataFrame, accuracy: int = 10_000) -> DataFrame:
    values = reading_values(enriched, "SensorType")
    return (
        values.groupBy("SensorType", "reading")
        .agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy).alias("_p"))
        .select("SensorType", "reading", "n", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"), F.col("_p")[2].alias("p99"))
    )


def relabel_archive_status(enriched: DataFrame) -> DataFrame:
    return known_types(enriched).select(
        "SensorId", "timestamp", "SensorType", F.col("Status").alias("stored_status"), sensor_status().alias("status")
    )


def sensor_location_changes(enriched: DataFrame) -> DataFrame:
    """Sensors seen at two or more sites (rounded coordinates), with row counts and time span."""
    per_site = sited(enriched).groupBy("SensorId", "lat", "lon").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last")
    )
    return (
        per_site.groupBy("SensorId")
        .agg(
            F.count(F.lit(1)).alias("sites_seen"),
            F.sum("_rows").alias("rows"),
            F.min("_first").alias("first_seen"),
            F.max("_last").alias("last_seen"),
        )
        .where(F.col("sites_seen") >= 2)
    )


def top_sensors_by_messages(decoded: DataFrame, n: int = 10) -> DataFrame:
    counts = decoded.groupBy("SensorId").agg(F.count(F.lit(1)).alias("messages"))
    top = counts.orderBy(F.col("messages").desc(), F.col("SensorId").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("messages").desc(), F.col("SensorId").asc()))
    return top.select(rank.alias("rank"), "SensorId", "messages")


def site_error_rate(enriched: DataFrame, sites: DataFrame) -> DataFrame:
    """Share of readings whose recomputed status is ERROR, per matched site and UTC day.

    Set next to ``sensor_error_rate`` it tells a faulty site (many sensors failing there)
    from a faulty sensor.
    """
    rows = known_types(enriched.where(F.col("timestamp").isNotNull())).withColumn("_status", sensor_status())
    matched = site_match(rows, sites, "inner")
    return (
        matched.groupBy("site_id", utc_date("timestamp").alias("day"))
        .agg(
            F.first("site_code").alias("site_code"),
            F.count(F.lit(1)).alias("messages"),
            F.count_if(F.col("_status") == "ERROR").alias("errors"),
        )
        .withColumn("error_rate", F.col("errors") / F.col("messages"))
    )


def sensor_reporting_gaps(enriched: DataFrame, minutes: int = 10) -> DataFrame:
    """Silences longer than ``minutes`` between consecutive timed readings of each sensor.

    One row per gap: the sensor, the last reading time before it, the next reading time and
    the gap's length in minutes.
    """
    times = enriched.where(F.col("timestamp").isNotNull()).select("SensorId", "timestamp").distinct()
    with_prev = latest_earlier(times, "SensorId", "timestamp", F.lit(True), "_prev")
    gap = (F.unix_micros("timestamp") - F.col("_prev.t")) / 60_000_000
    return with_prev.where(gap > minutes).select(
        "SensorId",
        F.timestamp_micros(F.col("_prev.t")).alias("gap_start"),
        F.col("timestamp").alias("gap_end"),
        gap.alias("gap_minutes"),
    )


def sensor_sessions(enriched: DataFrame, gap: str = "10 minutes") -> DataFrame:
    """Reporting sessions per sensor: runs of readings with no silence of ``gap`` or more.

    Built on ``session_window``, so it runs on batches and, with a watermark on
    ``timestamp``, on streams, where each session is emitted once the watermark passes its
    end (last reading plus the gap).

    The start and end are computed from the aggregated first and last reading rather than
    read from the session key: they are the same values, but a later filter on them can
    then not be pushed below the aggregation, where it would cut sessions before they
    are merged.
    """
    timed = enriched.where(F.col("timestamp").isNotNull())
    return (
        timed.groupBy("SensorId", F.session_window("timestamp", gap))
        .agg(F.count(F.lit(1)).alias("readings"), F.min("timestamp").alias("first_reading"), F.max("timestamp").alias("last_reading"))
        .select(
            "SensorId",
            F.col("first_reading").alias("session_start"),
            (F.col("last_reading") + F.expr(f"INTERVAL {gap}")).alias("session_end"),
            "readings",
            "first_reading",
            "last_reading",
        )
    )
