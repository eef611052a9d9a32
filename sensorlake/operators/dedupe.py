"""De-duplication of deliveries and re-sends, and merges into stored tables.

All of these reduce a group of copies with an aggregate (``min``/``max`` over a struct
that orders the candidates) rather than a window, so Spark combines copies map-side before
the shuffle and a key with many copies never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.schema import ENRICHED_FIELDS

TOPIC_POSITION = ("topic", "partition", "offset")


def dedupe_deliveries(records: DataFrame) -> DataFrame:
    """One record per topic position; copies at one position are identical."""
    return records.dropDuplicates(list(TOPIC_POSITION))


def payload_digest(value: str = "value"):
    """SHA-256 of a payload: the identity of a message for de-duplication.

    Grouping on the 32-byte digest instead of the payload keeps messages of any length out
    of the shuffle and the aggregation buffers; equal digests mean equal payloads short of
    a SHA-256 collision.
    """
    return F.unhex(F.sha2(F.col(value), 256))


def dedupe_messages(decoded: DataFrame) -> DataFrame:
    """One row per distinct payload among accepted records, keeping the earliest arrival.

    ``decoded`` needs ``value``, ``arrival``, ``partition``, ``offset`` and the decoded
    fields. Ties on arrival go to the lower partition, then the lower offset.
    """
    first = F.min(
        F.struct("arrival", "partition", "offset", "SensorId", "SensorType", "Timestamp")
    ).alias("_first")
    return (
        decoded.groupBy(payload_digest().alias("_digest"))
        .agg(first, F.count(F.lit(1)).alias("copies"))
        .select("_first.partition", "_first.offset", "_first.arrival", "_first.SensorId", "_first.SensorType", "_first.Timestamp", "copies")
    )


def merge_into_enriched(source: DataFrame, target: DataFrame) -> DataFrame:
    """Upsert enriched readings keyed by (SensorId, timestamp).

    ``source`` holds enriched rows with ``arrival``, ``partition`` and ``offset``. Per key
    the source row of the latest arrival wins (ties: higher partition, then higher
    offset) and replaces every target row of that key. Target rows of other keys are kept
    as they are, repeats included; target rows with NULL time are kept; source rows with
    NULL time are added once per topic position.
    """
    fields = list(ENRICHED_FIELDS)
    timed = source.where(F.col("timestamp").isNotNull())
    latest = (
        timed.groupBy("SensorId", "timestamp")
        .agg(F.max_by(F.struct(*fields), F.struct("arrival", "partition", "offset")).alias("_w"))
        .select(*(F.col(f"_w.{c}").alias(c) for c in fields))
    )
    untimed = (
        source.where(F.col("timestamp").isNull())
        .dropDuplicates(["partition", "offset"])
        .select(*fields)
    )
    keys = latest.select("SensorId", "timestamp")
    kept = target.join(keys, ["SensorId", "timestamp"], "left_anti").select(*fields)
    return kept.unionByName(latest).unionByName(untimed)


WINDOW_KEY = ("window", "lat", "lon")


def upsert_window_averages(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Replace stored window averages by recomputed ones for the same (window, lat, lon).

    The anti-join compares the window's start and end, so the struct column needs no
    special handling; stored keys that were not recomputed stay as they are.
    """
    cols = ["window", "lat", "lon", "avg_CO", "avg_temperature"]

    def flat(df: DataFrame) -> DataFrame:
        return df.withColumn("_ws", F.col("window.start")).withColumn("_we", F.col("window.end"))

    keys = flat(recomputed).select("_ws", "_we", "lat", "lon")
    kept = flat(stored).join(keys, ["_ws", "_we", "lat", "lon"], "left_anti").select(*cols)
    return kept.unionByName(recomputed.select(*cols))
