"""A small table that a stream keeps replacing while others read it."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def _path(spark: SparkSession, path: str):
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark._jsc.hadoopConfiguration())


def replace_board(board: str, versions: int = 5) -> Callable[[DataFrame, int], None]:
    """A micro-batch handler that writes the whole result as a new version in the folder ``board``.

    Readers keep the version they began with: of those that this run wrote, the latest ``versions`` stay.
    """
    written: list[str] = []

    def replace(batch: DataFrame, batch_id: int) -> None:
        version = f"{board}/{batch_id:012d}-{uuid.uuid4().hex}"
        batch.write.parquet(version)
        written.append(version)
        while len(written) > versions:
            path, fs = _path(batch.sparkSession, written.pop(0))
            fs.delete(path, True)

    return replace


def read_board(spark: SparkSession, board: str) -> DataFrame | None:
    """The newest complete version of a board, also while its stream runs; None before the first."""
    path, fs = _path(spark, f"{board}/*/_SUCCESS")
    complete = sorted(status.getPath().getParent().toString() for status in fs.globStatus(path) or [])
    return spark.read.parquet(complete[-1]) if complete else None
