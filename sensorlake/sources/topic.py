"""The sensor topic as a source and as a sink.

With a broker address the topic is read and written through Spark's Kafka connector.
Without one, a folder of Parquet files with the topic-record columns stands for the
topic: it can be read as a stream (new files are new records), and publishing appends
files to it. The same decoding and streaming code runs on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.schema import TOPIC_SCHEMA

DEFAULT_TOPIC = "env-readings"


def read_topic_stream(
    spark: SparkSession,
    *,
    brokers: str | None = None,
    topic: str = DEFAULT_TOPIC,
    path: str | None = None,
    max_records_per_trigger: int | None = None,
    max_files_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """Subscribe to the topic from its earliest record.

    ``max_records_per_trigger`` caps a micro-batch. A file-backed topic is read in whole files, so there
    each micro-batch gets as many files as surely stay within the cap, by the records of the largest one; a
    file of more records than the cap is an error, and files that come later must not be larger.
    ``max_files_per_trigger`` caps a micro-batch's files. ``min_partitions`` asks Kafka to split its offset ranges into at least that
    many partitions. A file-backed topic has a partition for each split of its files, so records
    of a topic partition stay in the order in which their files hold them.
    """
    if brokers:
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", brokers)
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
        )
        if max_records_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_records_per_trigger))
        if min_partitions:
            reader = reader.option("minPartitions", str(min_partitions))
        return reader.load()
    if path is None:
        raise ValueError("give either brokers or the path of a file-backed topic")
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_records_per_trigger:
        largest = records_per_file(spark, path)
        if largest > max_records_per_trigger:
            raise ValueError(f"a file of {path} holds {largest} records; land the topic in files of {max_records_per_trigger} at most")
        fitting = max_records_per_trigger // max(1, largest)
        max_files_per_trigger = min(fitting, max_files_per_trigger or fitting)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(spark, path))


def records_per_file(spark: SparkSession, path: str) -> int:
    """How many records the largest file of a file-backed topic holds."""
    counts = spark.read.schema(TOPIC_SCHEMA).parquet(path).groupBy("_metadata.file_path").count()
    return counts.agg(F.max("count")).first()[0] or 0


def stream_path(spark: SparkSession, path: str) -> str:
    """A path a file stream source accepts.

    A stream source over a plain path needs a directory; a single file is addressed as a
    one-name glob (``parent/{name}``) instead, which the source lists like a folder.
    """
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        return f"{jpath.getParent().toString()}/{{{jpath.getName()}}}"
    return path


def read_topic(spark: SparkSession, *, brokers: str | None = None, topic: str = DEFAULT_TOPIC, path: str | None = None) -> DataFrame:
    """Batch read of every record currently in the topic."""
    if brokers:
        return (
            spark.read.format("kafka")
            .option("kafka.bootstrap.servers", brokers)
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
            .option("endingOffsets", "latest")
            .load()
        )
    if path is None:
        raise ValueError("give either brokers or the path of a file-backed topic")
    return spark.read.schema(TOPIC_SCHEMA).parquet(path)


def publish(messages: DataFrame, *, brokers: str | None = None, topic: str = DEFAULT_TOPIC, path: str | None = None) -> None:
    """Write (key, value) messages to the topic; any failed write fails the job.

    Keys are kept, so one sensor's messages land in one topic partition. The file-backed
    topic appends one batch of files.
    """
    frame = messages.select("key", "value")
    if brokers:
        frame.write.format("kafka").option("kafka.bootstrap.servers", brokers).option("topic", topic).save()
        return
    if path is None:
        raise ValueError("give either brokers or the path of a file-backed topic")
    frame.write.mode("append").parquet(path)


def land_records(
    records: DataFrame,
    path: str,
    files: int,
    order_by: tuple[str, ...] = ("partition", "offset"),
    records_per_file: int | None = None,
) -> None:
    """Copy topic records into a file-backed topic of ``files`` files split by ranges of ``order_by``.

    With the default each file holds a contiguous range of (partition, offset), so replaying the folder one
    file per trigger delivers every partition's records in offset order. With ``records_per_file``, ranges
    of more records take several files.
    """
    ranges = records.select(*TOPIC_SCHEMA.fieldNames()).repartitionByRange(files, *order_by).sortWithinPartitions(*order_by)
    ranges.write.mode("errorifexists").option("maxRecordsPerFile", records_per_file or 0).parquet(path)
    _date_files(records.sparkSession, path, "part-")


def land_by_time(rows: DataFrame, path: str, time_col: str, slice_us: int) -> None:
    """Copy rows into files that a stream reads in the order of ``time_col``, the same way on every run.

    Slice ``k`` holds the times in ``[k * slice_us, (k + 1) * slice_us)`` since the epoch, in microseconds,
    in one file of its own folder ``time_slice=k``.
    """
    us = F.unix_micros(time_col)
    sliced = rows.withColumn("time_slice", ((us - F.pmod(us, F.lit(slice_us))) / slice_us).cast("long"))
    sliced.repartition("time_slice").sortWithinPartitions("time_slice", time_col).write.mode("errorifexists").partitionBy("time_slice").parquet(path)
    _date_files(rows.sparkSession, path, "time_slice=")


def _date_files(spark: SparkSession, path: str, prefix: str) -> None:
    """Set the times of a table's files so that they follow its order.

    A file stream takes files in the order of their modification times, and files written in parallel
    share nearly the same time. ``prefix`` begins the names of the files, or of their numbered folders.
    """
    root = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
    listed = [x for x in fs.listStatus(root) if x.getPath().getName().startswith(prefix)]
    if prefix.endswith("="):
        listed.sort(key=lambda x: int(x.getPath().getName().removeprefix(prefix)))
        files = [y.getPath() for x in listed for y in fs.listStatus(x.getPath()) if y.getPath().getName().startswith("part-")]
    else:
        files = sorted((x.getPath() for x in listed), key=lambda x: x.getName())
    base = max([x.getModificationTime() for x in listed] + [0])
    for i, file in enumerate(files, 1):
        fs.setTimes(file, base + i * 1000, base + i * 1000)


def arrival(records: DataFrame) -> DataFrame:
    """Topic records with the broker time renamed ``arrival``, keeping the other columns."""
    return records.withColumnRenamed("timestamp", "arrival")


__all__ = [
    "DEFAULT_TOPIC",
    "arrival",
    "land_by_time",
    "land_records",
    "publish",
    "read_topic",
    "read_topic_stream",
    "records_per_file",
    "stream_path",
]
