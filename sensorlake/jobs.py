"""Command-line entry point: ``python -m sensorlake <mode> [options]`` or ``spark-submit``.

Modes (any letter case):

* ``run``      the main streaming job: topic -> enriched table and window-average table,
               each with its own checkpoint; resumes from the checkpoints after a stop.
* ``show``     print up to 50 untruncated rows of both tables, skipping unreadable files.
* ``combine``  write a one-file snapshot ``<table>_combined`` next to each table, or with ``--snapshot NAME``
               the single file ``<table>_NAME.parquet``, which must not exist yet.
* ``publish``  send the enriched table's readings to a topic as messages, and go on with new ones as
               they are written; a restart sends only what no earlier run has sent.
* ``sql``      print the result of the query given with ``--sql``; both tables are views of their names.

An unknown mode exits with status 1.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from sensorlake.operators import export
from sensorlake.session import run_dir
from sensorlake.sources import tables, topic
from sensorlake.streaming import job
from sensorlake.streaming.late import LateRows



def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="sensorlake", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    p.add_argument("mode", nargs="?", default="run", help="run (the default), show, combine, publish or sql")
    p.add_argument("--output", required=True, help="folder holding the enriched and aggregated tables")
    p.add_argument("--checkpoints", help="checkpoint folder (default: <output>/checkpoints)")
    p.add_argument("--brokers", help="Kafka bootstrap servers; without it --topic-path is the topic")
    p.add_argument("--topic", default=topic.DEFAULT_TOPIC)
    p.add_argument("--topic-path", help="folder (or file) of a file-backed topic")
    p.add_argument("--available-now", action="store_true", help="process what is available, then stop")
    p.add_argument("--interval", default="10 seconds", help="micro-batch interval of a continuous run")
    p.add_argument("--max-records-per-trigger", type=int)
    p.add_argument("--max-files-per-trigger", type=int)
    p.add_argument("--min-partitions", type=int)
    p.add_argument("--quarantine", help="table for records that fail decoding (default: none)")
    p.add_argument("--snapshot", help="name of the single-file snapshots that combine writes")
    p.add_argument("--sql", help="query for the mode sql")
    p.add_argument("--rows", type=int, default=50, help="rows of the query's result to print at most")
    p.add_argument("--state-partitions", type=int, help="state partitions of the window aggregate (first run only)")
    return p


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    records = topic.read_topic_stream(
        spark,
        brokers=args.brokers,
        topic=args.topic,
        path=args.topic_path,
        max_records_per_trigger=args.max_records_per_trigger,
        max_files_per_trigger=args.max_files_per_trigger,
        min_partitions=args.min_partitions,
    )
    out = args.output.rstrip("/")
    paths = job.SensorStreamPaths(f"{out}/enriched", f"{out}/aggregated", args.checkpoints or f"{out}/checkpoints")
    trigger = job.Trigger(available_now=args.available_now, interval=args.interval)
    with LateRows(spark) as late:
        queries = job.start_sensor_stream(records, paths, trigger, quarantine=args.quarantine, partitions=args.state_partitions)
        job.await_queries(queries)
        late.report(queries[1], "aggregated")


def show(spark: SparkSession, args: argparse.Namespace) -> None:
    out = args.output.rstrip("/")
    for name in ("enriched", "aggregated"):
        print(f"== {name}")
        tables.show_rows(tables.scan_table_tolerant(spark, f"{out}/{name}"), 50)


def combine(spark: SparkSession, args: argparse.Namespace) -> None:
    out = args.output.rstrip("/")
    for name in ("enriched", "aggregated"):
        if args.snapshot:
            tables.compact_to_named_file(spark, f"{out}/{name}", f"{out}/{name}_{args.snapshot}.parquet", run_dir(spark, "combine"))
        else:
            tables.compact_table(spark, f"{out}/{name}", f"{out}/{name}_combined", 1)


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    out = args.output.rstrip("/")
    rows = job.read_enriched_stream(spark, f"{out}/enriched", args.max_files_per_trigger)
    trigger = job.Trigger(available_now=args.available_now, interval=args.interval)
    checkpoint = f"{args.checkpoints or f'{out}/checkpoints'}/published"
    sent = job.publish_stream(
        export.encode_messages(rows), checkpoint, trigger, brokers=args.brokers, topic=args.topic, path=args.topic_path
    )
    job.await_queries([sent])


def sql(spark: SparkSession, args: argparse.Namespace) -> None:
    if not args.sql:
        raise SystemExit("give a query with --sql")
    out = args.output.rstrip("/")
    for name in ("enriched", "aggregated"):
        tables.scan_table_tolerant(spark, f"{out}/{name}").createOrReplaceTempView(name)
    tables.show_rows(spark.sql(args.sql), args.rows)


MODES = {"run": run, "show": show, "combine": combine, "publish": publish, "sql": sql}


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    mode = args.mode.lower()
    if mode not in MODES:
        print(f"unknown mode {args.mode!r}; use one of {', '.join(MODES)}", file=sys.stderr)
        return 1
    spark = SparkSession.builder.appName(f"sensorlake-{mode}").getOrCreate()
    MODES[mode](spark, args)
    return 0


if __name__ == "__main__":
    sys.exit(main())
