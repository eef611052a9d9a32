"""Intermediate tables in the shared folder: they cut lineage and survive lost executors."""

from __future__ import annotations

import uuid

from pyarrow import fs as filesystems
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.session import run_dir


class Scratch:
    """A folder for the tables of one run; it removes only what it wrote itself."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = run_dir(spark, name)

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write a table and read it back."""
        df.write.option("compression", "zstd").parquet(f"{self.root}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.root}/{name}")

    def drop(self, name: str) -> None:
        """Remove a table of this run that no later step reads."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def open_folder(folder: str) -> tuple[filesystems.FileSystem, str]:
    """The file system that holds a shared folder, for tasks, and the folder's path in it."""
    return filesystems.FileSystem.from_uri(folder)


def texts(docs: DataFrame, id_col: str, text_col: str, *others: str) -> DataFrame:
    """Ids and texts with a key for joins: ``doc_id, text, row_key``, then ``others``.

    The key depends on both id and text, so rows without an id, or with an id that another
    text has too, stay apart; only equal rows share a key, and they have equal results.
    """
    return docs.select(
        F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"), *others
    ).withColumn("row_key", F.xxhash64("doc_id", "text"))


def with_row_keys(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, str]:
    """``docs`` with the key of ``texts`` in a column of a new name, and that name."""
    name = f"row_key_{uuid.uuid4().hex}"
    return docs.withColumn(name, F.xxhash64(id_col, F.col(text_col).cast("string"))), name


def keep_rows(docs: DataFrame, keys: DataFrame, once: bool = False) -> DataFrame:
    """The rows of ``docs`` whose ``row_key`` is among ``keys``, all columns as they were; ``once``: equal rows count as one."""
    keyed, name = with_row_keys(docs)
    kept = keyed.join(keys.select(F.col("row_key").alias(name)), name, "left_semi")
    return (kept.dropDuplicates([name]) if once else kept).drop(name)


def drop_rows(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``row_key`` isn't among ``keys``, all columns as they were."""
    keyed, name = with_row_keys(docs)
    return keyed.join(keys.select(F.col("row_key").alias(name)), name, "left_anti").drop(name)
