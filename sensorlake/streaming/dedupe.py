"""Dropping producer re-sends from a stream.

A record is dropped when another record with a byte-identical payload, read before it, arrived
at most ``horizon`` away from it. Within a micro-batch records are taken in the order of arrival,
partition and offset, so of copies the first one stays; when a slow topic partition delivers the
first copy after a later one has been passed on, the later one stays alone.

A payload is identified by its SHA-256 digest, so state and Python memory hold 32 bytes per
payload however long the message. Digests are spread over hash buckets and each bucket is one
group of ``applyInPandasWithState``: a call handles the bucket's share of a micro-batch, which the
source's per-trigger limit bounds. No watermark applies: it would discard the records of a
partition that lags behind. Instead a bucket remembers how far each partition has come, and
forgets payloads that are more than ``horizon`` older than the slowest of them. Partitions that are over
``patience`` behind the newest don't count, so state is bounded by the payloads of that time.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sensorlake.operators.dedupe import payload_digest

KEPT_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("arrival", T.TimestampType()),
        T.StructField("SensorId", T.StringType()),
        T.StructField("Timestamp", T.StringType()),
    ]
)
KEPT_COLUMNS = [f.name for f in KEPT_SCHEMA.fields]

#: For each run of copies its payload and its first and last arrival; then how far each partition has come.
STATE_SCHEMA = "payloads array<binary>, first_us array<long>, last_us array<long>, partitions array<int>, newest_us array<long>"


def _keeper(horizon_us: int, patience_us: int):
    def keep(_bucket: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        known: dict[bytes, list[list[int]]] = {}
        newest: dict[int, int] = {}
        if state.exists:
            payloads, first, last, partitions, times = state.get
            for payload, a, b in zip(payloads, first, last):
                known.setdefault(bytes(payload), []).append([a, b])
            newest = dict(zip(partitions, times))
        rows = pd.concat(list(batches), ignore_index=True).drop_duplicates(["partition", "offset"])
        rows = rows.sort_values(["arrival_us", "partition", "offset"], kind="stable")
        chosen = []
        for payload, arrival in zip(rows["digest"].map(bytes), rows["arrival_us"]):
            runs = known.setdefault(payload, [])
            near = next((run for run in runs if run[0] - horizon_us <= arrival <= run[1] + horizon_us), None)
            chosen.append(near is None)
            if near is None:
                runs.append([arrival, arrival])
            else:
                near[0], near[1] = min(near[0], arrival), max(near[1], arrival)
        if any(chosen):
            yield rows.loc[chosen, KEPT_COLUMNS]
        for partition, time in rows.groupby("partition")["arrival_us"].max().items():
            newest[partition] = max(time, newest.get(partition, time))
        latest = max(newest.values())
        newest = {p: t for p, t in newest.items() if t >= latest - patience_us}
        oldest = min(newest.values()) - horizon_us
        held = [(payload, a, b) for payload, runs in known.items() for a, b in runs if b >= oldest]
        payloads, first, last = map(list, zip(*held)) if held else ([], [], [])
        state.update((payloads, [int(x) for x in first], [int(x) for x in last], [int(x) for x in newest], [int(x) for x in newest.values()]))

    return keep


def drop_resends(decoded: DataFrame, horizon_seconds: int = 600, patience_seconds: int = 6 * 3600, buckets: int = 256) -> DataFrame:
    """Keep one record of each payload within ``horizon_seconds`` of arrival time.

    ``decoded`` needs ``value``, ``arrival``, ``partition``, ``offset``, ``SensorId`` and ``Timestamp``.
    More ``buckets`` mean smaller calls for larger micro-batches; a stream keeps the number it began with.
    """
    digest = payload_digest()
    rows = decoded.select(
        F.pmod(F.xxhash64(digest), F.lit(buckets)).alias("bucket"),
        digest.alias("digest"),
        "arrival",
        F.unix_micros("arrival").alias("arrival_us"),
        "partition",
        "offset",
        "SensorId",
        "Timestamp",
    )
    keeper = _keeper(horizon_seconds * 1_000_000, patience_seconds * 1_000_000)
    return rows.groupBy("bucket").applyInPandasWithState(keeper, KEPT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)


__all__ = ["drop_resends"]
