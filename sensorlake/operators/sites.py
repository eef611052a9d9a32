"""Measuring sites behind reported coordinates, and the latest readings at each."""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.operators.components import components
from sensorlake.operators.correlate import correlation_input, with_site_key
from sensorlake.sources.tables import stored

EARTH_RADIUS = 6_371_000.0


def reported_positions(enriched: DataFrame) -> DataFrame:
    """``lat, lon, readings``: each rounded position on the globe with its number of enriched rows."""
    valid = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    return with_site_key(enriched.where(valid)).groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("readings"))


def _in_space() -> tuple[Column, Column, Column]:
    """A position as metres from the centre of the Earth, where neither poles nor the date line matter."""
    lat, lon = F.radians("lat"), F.radians("lon")
    return F.cos(lat) * F.cos(lon) * EARTH_RADIUS, F.cos(lat) * F.sin(lon) * EARTH_RADIUS, F.sin(lat) * EARTH_RADIUS


def find_measuring_sites(positions: DataFrame, metres: float = 150.0) -> DataFrame:
    """Group positions that lie at most ``metres`` apart, directly or through others, into sites.

    Every position gets the ``site_lat, site_lon`` of its site's busiest one. Space is cut into cubes whose
    diagonal is ``metres`` long, so positions of one cube always belong together, and only those of cubes
    near each other are compared. Rounded coordinates bound a cube's positions to some hundreds short of the poles.
    """
    side = metres / math.sqrt(3)
    width = 2 * math.ceil(EARTH_RADIUS / side) + 6  # cubes in a row, with room for neighbours at both ends
    if width**3 >= 2**63:
        raise ValueError("metres must be at least 11, about the distance of neighbouring rounded positions")
    x, y, z = (F.floor(c / side) + width // 2 for c in _in_space())
    placed = stored(positions.select("*", *(c.alias(n) for c, n in zip(_in_space(), "xyz")), ((x * width + y) * width + z).alias("cube")), "positions")

    steps = [(a * width + b) * width + c for a, b, c in product(range(-2, 3), repeat=3)]
    cubes = placed.select("cube").distinct()
    near = cubes.select(F.col("cube").alias("a"), F.explode(F.lit([s for s in steps if s > 0])).alias("step"))
    near = near.select("a", (F.col("a") + F.col("step")).alias("b")).join(cubes.select(F.col("cube").alias("b")), "b")
    ends = [placed.select(F.col("cube").alias(end), F.struct("x", "y", "z").alias(f"at_{end}")) for end in "ab"]
    squares = sum((F.col(f"at_a.{c}") - F.col(f"at_b.{c}")) ** 2 for c in "xyz")
    chord = 2 * EARTH_RADIUS * math.sin(metres / (2 * EARTH_RADIUS))
    links = near.join(ends[0], "a").join(ends[1], "b").where(squares <= chord**2).select("a", "b").distinct()

    roots = components(links, stored, "site-links").select(F.col("a").alias("cube"), F.col("b").alias("root"))
    members = placed.join(roots, "cube", "left").withColumn("site", F.coalesce("root", "cube"))
    busiest = members.groupBy("site").agg(F.min(F.struct(-F.col("readings"), "lat", "lon")).alias("top"))
    return members.join(busiest, "site").select(
        "lat", "lon", "readings", F.col("top.lat").alias("site_lat"), F.col("top.lon").alias("site_lon")
    )


def current_conditions(enriched: DataFrame) -> DataFrame:
    """The latest value of every reading at each site, from a table or a stream.

    ``enriched`` also needs ``topic, partition, offset, arrival``. The value with the latest event time counts, of
    equal ones the latest arrival, so neither the order of records nor repeated ones matter. Missing values never count.
    """
    numbers = F.transform(F.map_entries("Readings"), lambda e: F.struct(e.key.alias("reading"), e.value.alias("value"), F.lit(None).cast("string").alias("text_value")))
    texts = F.transform(F.map_entries("TextReadings"), lambda e: F.struct(e.key.alias("reading"), F.lit(None).cast("double").alias("value"), e.value.alias("text_value")))
    rows = with_site_key(correlation_input(enriched)).select(
        "lat", "lon", "timestamp", "arrival", "topic", "partition", "offset", "SensorId", F.inline(F.concat(numbers, texts))
    )
    known = rows.where((F.col("value").isNotNull() & ~F.isnan("value")) | F.col("text_value").isNotNull())
    latest = F.max(F.struct("timestamp", "arrival", "topic", "partition", "offset", "value", "text_value", "SensorId")).alias("latest")
    return known.groupBy("lat", "lon", "reading").agg(latest).select(
        "lat", "lon", "reading", "latest.value", "latest.text_value", F.col("latest.timestamp").alias("measured"), "latest.SensorId"
    )
