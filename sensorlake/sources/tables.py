"""Batch reads and writes of stored Parquet tables."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from sensorlake.session import run_dir

#: Rows that a task sorts, about: some 150 MB of decoded messages.
ROWS_PER_TASK = 250_000


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stored table by name from a folder of ``<name>.parquet`` tables."""
    return spark.read.parquet(table_path(data_dir, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, for tables that a plan uses more than once."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def scan_table(spark: SparkSession, path: str) -> DataFrame:
    """Batch read with the schema of the files; a corrupt data file fails the read."""
    return spark.read.option("ignoreCorruptFiles", "false").parquet(path)


def scan_table_tolerant(spark: SparkSession, path: str) -> DataFrame:
    """Batch read that skips unreadable data files. The tolerance applies to this read only."""
    return spark.read.option("ignoreCorruptFiles", "true").parquet(path)


def head_rows(df: DataFrame, n: int = 50) -> DataFrame:
    """Any ``n`` rows of a table, for a quick look."""
    return df.limit(n)


def show_rows(df: DataFrame, n: int = 50) -> int:
    """Print up to ``n`` rows in full (no truncation) and return how many were printed."""
    rows = df.limit(n).cache()
    shown = rows.count()
    rows.show(n, truncate=False)
    rows.unpersist()
    return shown


def compact_table(spark: SparkSession, source: str, target: str, files: int = 1) -> DataFrame:
    """Rewrite the table at ``source`` into at most ``files`` files at ``target``, overwriting it.

    The source is read without corrupt-file tolerance, so a damaged input fails the job
    instead of producing a short copy. ``target`` must differ from ``source``: a streaming
    sink folder only shows committed files, so compacting in place would lose rows.
    Returns the rewritten table.
    """
    if source.rstrip("/") == target.rstrip("/"):
        raise ValueError("compaction writes a copy; give a target other than the source")
    scan_table(spark, source).repartition(files).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def compact_to_named_file(spark: SparkSession, source: str, target_file: str, work_dir: str) -> DataFrame:
    """Write the table at ``source`` as exactly one Parquet file named ``target_file``.

    An existing file of that name is never replaced: the call fails instead.

    The file is written through a staging folder under ``work_dir`` (made here and removed
    afterwards) and moved into place with the Hadoop file system, so it is readable on its
    own, without any folder metadata.
    """
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    staging = f"{work_dir.rstrip('/')}/staging"
    scan_table(spark, source).repartition(1).write.mode("errorifexists").parquet(staging)
    staging_path = jvm.org.apache.hadoop.fs.Path(staging)
    fs = staging_path.getFileSystem(conf)
    parts = [s.getPath() for s in fs.listStatus(staging_path) if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one data file in the staging folder, found {len(parts)}")
    target = jvm.org.apache.hadoop.fs.Path(target_file)
    if target.getFileSystem(conf).exists(target):
        raise FileExistsError(f"{target_file} already exists; choose a new snapshot name")
    if not fs.rename(parts[0], target):
        raise RuntimeError(f"could not move the snapshot to {target_file}")
    fs.delete(staging_path, True)
    return spark.read.parquet(target_file)


def write_partitioned_by_date(df: DataFrame, path: str, date_col: str = "event_date", mode: str = "errorifexists") -> None:
    """Write a table partitioned by a date column; NULL dates get their own partition.

    Readers that filter on the date column only open the matching folders. ``mode`` is
    Spark's save mode; by default an existing table is left alone and the write fails.
    """
    df.write.mode(mode).partitionBy(date_col).parquet(path)


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Give a CPU-heavy stage at least one partition per core.

    A scan yields one partition per file split, and a Parquet file cannot be split below
    a row group, so a small table of costly rows (such as JSON messages) can land in a
    single task. Below ``partitions`` (default: the cluster's default parallelism) the
    rows are spread round-robin; a scan that already has enough splits is left alone,
    so large inputs pay no extra shuffle.
    """
    target = partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def deal(df: DataFrame, by: tuple[str, ...]) -> DataFrame:
    """Deal rows by the columns ``by`` into partitions of about ROWS_PER_TASK rows, one per core at least.

    This is for stages that sort decoded messages. Messages compress so well that a file split of usual size holds
    millions of them, and sorting these takes gigabytes in one task. A later grouping on ``by`` needs no
    further shuffle. Counting the rows of a Parquet table reads only its footers.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(cores, math.ceil(df.count() / ROWS_PER_TASK)), *by)
