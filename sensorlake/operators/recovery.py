"""Readings that decoding loses because names or event times are written differently."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.time import parse_event_time, parse_written_time
from sensorlake.operators.decode import decode_messages
from sensorlake.operators.dedupe import TOPIC_POSITION
from sensorlake.operators.enrich import enrich_messages

RECOVERED = (*TOPIC_POSITION, "timestamp", "SensorId", "SensorType", "Readings", "Location", "Status", "TextReadings")


def recover_readings(records: DataFrame) -> DataFrame:
    """The sensor records that topic records hold but that decoding rejects or leaves without an event time.

    Two faults are mended: required names in another case or with underscores, and event times in a variant
    of the wire format. Records with any other fault stay lost. Each topic position comes once, with its
    event time in ``timestamp``.
    """
    decoded = decode_messages(records, keep=TOPIC_POSITION, any_spelling=True)
    lost = decoded.where(F.col("renamed") | parse_event_time("Timestamp").isNull())
    timed = lost.withColumn("timestamp", F.coalesce(parse_event_time("Timestamp"), parse_written_time("Timestamp")))
    return timed.where(F.col("timestamp").isNotNull()).select(*RECOVERED).dropDuplicates(list(TOPIC_POSITION))


def not_timed(records: DataFrame, timed: DataFrame) -> DataFrame:
    """The topic ``records`` without a row in ``timed``, the enriched rows made of them that have an event time.

    Only these can need recovery, and they are few: comparing positions spares parsing all the others again.
    Positions are many but small as files, so that Spark would send them all to every executor without the hint.
    """
    position = list(TOPIC_POSITION)
    return records.join(timed.select(*position).hint("merge"), position, "left_anti")


def not_among(rows: DataFrame, table: DataFrame) -> DataFrame:
    """The ``rows`` whose topic position ``table`` doesn't hold.

    ``rows`` are few beside the table: its positions are first cut down to theirs, a join for which
    Spark can send the few to the table's tasks instead of shuffling the table.
    """
    position = list(TOPIC_POSITION)
    known = table.select(*position).join(rows.select(*position), position, "left_semi")
    return rows.join(known, position, "left_anti")


def enrich_recovered(recovered: DataFrame) -> DataFrame:
    """Recovered readings as enriched rows with their topic position."""
    untimed = recovered.withColumnRenamed("timestamp", "event_time").withColumn("Timestamp", F.lit(None).cast("string"))
    return enrich_messages(untimed, keep=(*TOPIC_POSITION, "event_time")).withColumn("timestamp", F.col("event_time")).drop("event_time")
