"""Readings that arrive after their windows have closed: how many a stream drops, and which."""

from __future__ import annotations

import threading
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from sensorlake.operators import correlate
from sensorlake.schema import WATERMARK_DELAY
from sensorlake.sources import topic
from sensorlake.streaming import job

POSITION = ("partition", "offset")

#: Rows of a replayed file, about; a micro-batch has as many files as this takes, and they are read in parallel.
ROWS_PER_FILE = 100_000


class LateRows(StreamingQueryListener):
    """Counts what the stateful operators of queries drop as late, over all their micro-batches.

    Use it as a context around the queries' start. Spark combines the rows of a micro-batch that belong to one
    group before it drops late ones, so an aggregate's late group counts once for each micro-batch.
    ``late_readings`` names the single readings.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._dropped: dict[str, int] = defaultdict(int)
        self._ended: dict[str, threading.Event] = defaultdict(threading.Event)

    def __enter__(self) -> LateRows:
        self.spark.streams.addListener(self)
        return self

    def __exit__(self, *_error) -> None:
        self.spark.streams.removeListener(self)

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        self._dropped[str(event.progress.runId)] += sum(x.numRowsDroppedByWatermark for x in event.progress.stateOperators)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        self._ended[str(event.runId)].set()

    def dropped(self, query: StreamingQuery, timeout_seconds: float = 60) -> int:
        """The count of a query that has ended; reports of its last micro-batches may take a moment."""
        if not self._ended[str(query.runId)].wait(timeout_seconds):
            raise TimeoutError("the query has not ended, or its end was not reported in time")
        return self._dropped[str(query.runId)]

    def report(self, query: StreamingQuery, label: str) -> int:
        """Print the count of a query that has ended, and return it."""
        dropped = self.dropped(query)
        print(f"{label}: {dropped} rows dropped as later than the watermark")
        return dropped


def late_readings(rows: DataFrame, work: str, batch_seconds: int = 3600, delay: str = WATERMARK_DELAY, partitions: int | None = None) -> DataFrame:
    """The readings that streaming window averages drop from some window, each once.

    ``rows`` are correlation rows with ``partition``, ``offset`` and ``arrival``. They are replayed in the order of
    arrival, ``batch_seconds`` of it in each micro-batch, with the averages' windows and watermarks. A stateful step
    passes on the position of each record for every window that is still open, so positions that are missing
    afterwards were late. Returns the columns of ``rows`` and ``missed_windows``. A record that was delivered
    several times is late for a window if none of its deliveries was in time.
    """
    landed, counted = f"{work}/by_arrival", f"{work}/counted"
    span = rows.agg(F.count("*").alias("n"), F.min("arrival").alias("first"), F.max("arrival").alias("last")).first()
    batches = 1 + (span["last"] - span["first"]).total_seconds() // batch_seconds if span["n"] else 1
    files = max(1, round(span["n"] / batches / ROWS_PER_FILE))
    topic.land_by_time(rows, landed, "arrival", batch_seconds * 1_000_000 // files)
    stream = rows.sparkSession.readStream.schema(rows.schema).option("maxFilesPerTrigger", str(files)).parquet(landed)
    windows = correlate.sliding_windows(job.watermarked_sides(stream.select(*rows.columns), delay))
    in_time = windows.select("window", *POSITION).dropDuplicates(["window", *POSITION])
    job.await_queries([job.append_parquet(in_time, counted, f"{work}/checkpoints", job.Trigger(), partitions=partitions)])
    replayed = rows.sparkSession.read.schema(rows.schema).parquet(landed).dropDuplicates(list(POSITION))
    missed = correlate.sliding_windows(replayed).join(rows.sparkSession.read.schema(in_time.schema).parquet(counted), ["window", *POSITION], "left_anti")
    return missed.groupBy(*rows.columns).agg(F.sort_array(F.collect_list("window")).alias("missed_windows"))
