"""Queries that read, rewrite, merge or publish stored tables.

Anything these queries write goes to a fresh folder under the session's shared
checkpoint folder (``spark.checkpoint.dir``); inputs are never modified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.time import utc_date
from sensorlake.operators import correlate, decode, dedupe, enrich, export, recovery
from sensorlake.plans import archive, messages
from sensorlake.session import run_dir
from sensorlake.sources import tables, topic
from sensorlake.sources.tables import deal, table_path

# A summary an analyst might run over both stored tables.
OUTPUTS_SUMMARY_SQL = """
SELECT 'enriched' AS table_name, SensorType AS part, count(*) AS row_count,
       min(timestamp) AS first_time, max(timestamp) AS last_time
FROM enriched GROUP BY SensorType
UNION ALL
SELECT 'aggregated', CAST(NULL AS STRING), count(*), min(window.start), max(window.end)
FROM aggregated
"""


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored enriched table exactly as stored; a corrupt file fails the read."""
    return tables.scan_table(spark, table_path(data_dir, archive.ENRICHED))


def scan_table_tolerant(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored window averages, skipping unreadable data files."""
    return tables.scan_table_tolerant(spark, table_path(data_dir, archive.AGGREGATED))


def _data_files(spark: SparkSession, folder: str) -> int:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return sum(1 for s in fs.listStatus(path) if s.getPath().getName().startswith("part-"))


def compact_table(spark: SparkSession, data_dir: str, files: int = 1) -> DataFrame:
    """The stored window averages rewritten into at most ``files`` files, read back."""
    target = f"{run_dir(spark, 'compact_table')}/aggregated_combined"
    source = table_path(data_dir, archive.AGGREGATED)
    return tables.compact_table(spark, source, target, files)


def compact_to_named_file(spark: SparkSession, data_dir: str, name: str = "enriched_snapshot.parquet") -> DataFrame:
    """A one-file snapshot of the stored enriched table under a chosen file name, read back."""
    work = run_dir(spark, "compact_to_named_file")
    return tables.compact_to_named_file(spark, table_path(data_dir, archive.ENRICHED), f"{work}/{name}", work)


def compact_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-file snapshots ``enriched_combined`` and ``aggregated_combined`` of both stored tables."""
    work = run_dir(spark, "compact_outputs")
    rows = []
    for source, name in ((archive.ENRICHED, "enriched_combined"), (archive.AGGREGATED, "aggregated_combined")):
        target = f"{work}/{name}"
        written = tables.compact_table(spark, table_path(data_dir, source), target, 1)
        rows.append((name, written.count(), _data_files(spark, target)))
    return spark.createDataFrame(rows, "table_name string, rows_written bigint, files_written int")


def show_outputs(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """Print up to ``n`` untruncated rows of both stored tables, skipping unreadable files."""
    rows = []
    for source, name in ((archive.ENRICHED, "enriched"), (archive.AGGREGATED, "aggregated")):
        print(f"== {name}")
        rows.append((name, tables.show_rows(tables.scan_table_tolerant(spark, table_path(data_dir, source)), n)))
    return spark.createDataFrame(rows, "table_name string, rows_shown bigint")


def register_outputs(spark: SparkSession, data_dir: str) -> None:
    """Register the stored tables as temporary views ``enriched`` and ``aggregated``."""
    tables.scan_table_tolerant(spark, table_path(data_dir, archive.ENRICHED)).createOrReplaceTempView("enriched")
    tables.scan_table_tolerant(spark, table_path(data_dir, archive.AGGREGATED)).createOrReplaceTempView("aggregated")


def sql_over_outputs(spark: SparkSession, data_dir: str, sql: str = OUTPUTS_SUMMARY_SQL) -> DataFrame:
    """Run ad-hoc SQL over both stored tables, registered as views ``enriched`` and ``aggregated``."""
    register_outputs(spark, data_dir)
    return spark.sql(sql)


def write_enriched_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the enriched rows partitioned by UTC event date; rows written per date."""
    target = f"{run_dir(spark, 'write_enriched_by_date')}/enriched"
    rows = enrich.enrich_messages(decode.decode_messages(messages.dealt_records(spark, data_dir))).withColumn("event_date", utc_date("timestamp"))
    tables.write_partitioned_by_date(rows, target)
    return spark.read.parquet(target).groupBy("event_date").agg(F.count(F.lit(1)).alias("rows"))


def merge_into_enriched_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the decoded readings into the stored enriched table and return the rewritten table."""
    records = topic.arrival(messages.topic_records(spark, data_dir))
    keep = ("partition", "offset", "arrival")
    source = enrich.enrich_messages(decode.decode_messages(records, keep=keep), keep=keep).drop("TextReadings")
    work = run_dir(spark, "merge_into_enriched_archive")
    # The merge reads its source three times; a written table spares decoding it each time.
    source.write.parquet(f"{work}/decoded")
    merged = dedupe.merge_into_enriched(spark.read.parquet(f"{work}/decoded"), archive.enriched_archive(spark, data_dir))
    target = f"{work}/enriched_archive"
    merged.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def upsert_aggregated_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace stored window averages by ones recomputed from the stored enriched rows."""
    merged = dedupe.upsert_window_averages(
        archive.aggregated_archive(spark, data_dir), archive.site_window_averages_archive(spark, data_dir)
    )
    target = f"{run_dir(spark, 'upsert_aggregated_archive')}/aggregated_archive"
    merged.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


# The table of sums behind the window averages; a load that changes nothing writes no file to tell it.
TOTALS_SCHEMA = (
    "window struct<start:timestamp,end:timestamp>, lat double, lon double, co_sum long, co_n long, air_rows long, "
    "t_sum double, t_n long, weather_rows long, date date"
)


def stored_totals(spark: SparkSession, loads: list[str]) -> DataFrame | None:
    """The sums behind the stored averages after all ``loads``: each date as its latest load wrote it."""
    found, seen = None, []
    for load in reversed(loads):
        part = spark.read.schema(TOTALS_SCHEMA).parquet(f"{load}/totals")
        dates = [row["date"] for row in part.select("date").distinct().collect()]  # folders, one for each day
        part = part.where(~F.coalesce(F.col("date").isin(seen), F.lit(False))) if seen else part
        found, seen = part if found is None else found.unionByName(part), seen + dates
    return found


def load_records(records: DataFrame, landed: DataFrame, loads: list[str], target: str) -> DataFrame:
    """Add topic records to stored window averages and return the averages that they change.

    Records whose position is among ``landed`` are skipped, so loading them again changes nothing. ``loads``
    are the folders of all earlier loads, oldest first. This one writes the ``totals`` and ``averages`` of the dates that its
    records touch, and the ``changes``, to folders of ``target``. Earlier loads stay as they are, so a load that
    fails is run again with a new target. ``stored_totals`` joins the loads to the whole table.
    """
    spark = records.sparkSession
    position = list(dedupe.TOPIC_POSITION)
    fresh = messages.distinct_records(deal(records, dedupe.TOPIC_POSITION)).join(landed.select(*position), position, "left_anti")
    correlate.window_totals(correlate.windowed_sides(fresh)).withColumn("date", utc_date("window.start")).write.parquet(f"{target}/new")
    new = spark.read.parquet(f"{target}/new")
    dates = [row["date"] for row in new.select("date").distinct().collect()]
    known = stored_totals(spark, loads)
    known = known.where(F.col("date").isin(dates)) if known is not None and dates else new.limit(0)
    correlate.add_totals(known.select(*new.drop("date").columns), new.drop("date")).write.parquet(f"{target}/added")
    added = spark.read.parquet(f"{target}/added")
    dated = lambda df: df.withColumn("date", utc_date("window.start")).repartition("date", F.pmod(F.xxhash64("lat", "lon"), F.lit(8)))
    dated(added.select(*correlate.GROUP, *correlate.TOTALS)).write.partitionBy("date").parquet(f"{target}/totals")
    dated(correlate.averages_of_totals(added)).write.partitionBy("date").parquet(f"{target}/averages")
    correlate.changed_averages(added).write.parquet(f"{target}/changes")
    return spark.read.parquet(f"{target}/changes")


def load_next_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the next day's records: window averages that are new or revised, next to the stored ones."""
    work = run_dir(spark, "load_next_day")
    first = tables.read_table(spark, data_dir, messages.MESSAGES)
    load_records(first, first.limit(0), [], f"{work}/day1")
    second = tables.read_table(spark, data_dir, "sensor_messages_day2")
    return load_records(second, first, [f"{work}/day1"], f"{work}/day2")


def withdraw_readings(enriched: DataFrame, averages: DataFrame, sensor_id: str, target: str) -> DataFrame:
    """Take a sensor's readings out of both stored tables and return the averages that this changes.

    The new ``enriched`` and ``averages`` tables and the ``changes`` go to folders of ``target``. The stored
    tables stay as they are, so a run that fails is repeated with a new target.
    """
    spark = enriched.sparkSession
    correlate.averages_without_sensor(enriched, averages, sensor_id).write.parquet(f"{target}/changes")
    changes = spark.read.parquet(f"{target}/changes")
    enriched.where(~F.col("SensorId").eqNullSafe(sensor_id)).write.parquet(f"{target}/enriched")
    kept = averages.join(changes.select(*correlate.GROUP), list(correlate.GROUP), "left_anti")
    revised = changes.where("change = 'revised'").select(*kept.columns)
    kept.unionByName(revised).write.parquet(f"{target}/averages")
    return changes


def withdraw_sensor(spark: SparkSession, data_dir: str, sensor_id: str = "air_quality_0007") -> DataFrame:
    """Withdraw a faulty sensor from the enriched table and the window averages; the averages that change."""
    work = run_dir(spark, "withdraw_sensor")
    messages.distinct_records(messages.dealt_records(spark, data_dir)).write.parquet(f"{work}/enriched")
    enriched = spark.read.parquet(f"{work}/enriched")
    correlate.site_window_averages(correlate.windowed_sides(enriched)).write.parquet(f"{work}/averages")
    return withdraw_readings(enriched, spark.read.parquet(f"{work}/averages"), sensor_id, f"{work}/without")


def add_recovered(records: DataFrame, enriched: str, target: str) -> DataFrame:
    """Add the readings that can be recovered from topic records to the enriched table and return those added.

    ``enriched`` is the table's path; its partition column ``timed`` tells rows with an event time from the others.
    New rows are appended, and positions that the table holds with a time are left out, so a repeated run adds
    nothing. The rows still without a time go to the folder ``untimed`` of ``target``, in place of those stored.
    """
    spark, position = records.sparkSession, list(dedupe.TOPIC_POSITION)
    recovery.recover_readings(records).write.parquet(f"{target}/recovered")
    recovered = spark.read.parquet(f"{target}/recovered")
    timed = lambda rows: recovery.enrich_recovered(rows).withColumn("timed", F.lit(True))
    table = spark.read.schema(timed(recovered).schema).parquet(enriched)
    recovery.not_among(recovered, table.where("timed")).write.parquet(f"{target}/added")
    added = spark.read.parquet(f"{target}/added")
    timed(added).write.mode("append").partitionBy("timed").parquet(enriched)
    table.where("NOT timed").join(recovered.select(*position), position, "left_anti").drop("timed").write.parquet(f"{target}/untimed")
    return added


def recover_lost_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover readings whose field names or event times are written differently, into the enriched table."""
    work = run_dir(spark, "recover_lost_readings")
    records = messages.dealt_records(spark, data_dir)
    rows = messages.distinct_records(records).drop("arrival").withColumn("timed", F.col("timestamp").isNotNull())
    rows.write.partitionBy("timed").parquet(f"{work}/enriched")
    timed = spark.read.schema(rows.schema).parquet(f"{work}/enriched").where("timed")
    return add_recovered(recovery.not_timed(records, timed), f"{work}/enriched", f"{work}/recovery")


def publish_messages(spark: SparkSession, data_dir: str, brokers: str | None = None, topic_name: str = topic.DEFAULT_TOPIC) -> DataFrame:
    """Publish the stored enriched rows as keyed JSON messages and return what was written.

    With ``brokers`` the messages go to Kafka and the returned rows are the encoded
    messages; otherwise they are appended to a file-backed topic, which is read back.
    """
    encoded = export.encode_messages(archive.enriched_archive(spark, data_dir))
    if brokers:
        topic.publish(encoded, brokers=brokers, topic=topic_name)
        return encoded
    target = f"{run_dir(spark, 'publish_messages')}/{topic_name}"
    topic.publish(encoded, path=target)
    return spark.read.parquet(target).select("key", "value")
