import os

import duckdb
import pytest
from pyspark.sql import functions as F

from compare import normalize
from sensorlake.operators import dedupe
from sensorlake.plans import archive, messages, storage
from sensorlake.sources import tables, topic


def _copy_with_junk(spark, data_root, scratch):
    folder = os.path.join(scratch, "aggregated")
    spark.read.parquet(f"{data_root}/sf0.001/aggregated_archive.parquet").repartition(3).write.parquet(folder)
    with open(os.path.join(folder, "part-zz.parquet"), "wb") as f:
        f.write(b"not a parquet file")  # deliberately corrupt, made up for the test
    return folder


def test_scan_fails_on_corrupt_file_and_tolerant_scan_skips_it(spark, data_root, scratch):
    folder = _copy_with_junk(spark, data_root, scratch)
    with pytest.raises(Exception):
        tables.scan_table(spark, folder).count()
    good = spark.read.parquet(f"{data_root}/sf0.001/aggregated_archive.parquet")
    assert normalize(tables.scan_table_tolerant(spark, folder).collect()) == normalize(good.collect())
    # The tolerance belongs to that read only.
    with pytest.raises(Exception):
        spark.read.parquet(folder).count()


def test_compaction_keeps_rows_and_input(spark, data_root, scratch):
    source = os.path.join(scratch, "many")
    spark.read.parquet(f"{data_root}/odd/aggregated_archive.parquet").repartition(7).write.parquet(source)
    before = sorted(os.listdir(source))
    target = os.path.join(scratch, "combined")
    for files in (1, 1, 3):
        out = tables.compact_table(spark, source, target, files)
        parts = [n for n in os.listdir(target) if n.startswith("part-")]
        assert 1 <= len(parts) <= files
        assert normalize(out.collect()) == normalize(spark.read.parquet(source).collect())
    assert sorted(os.listdir(source)) == before
    with pytest.raises(ValueError):
        tables.compact_table(spark, source, source)
    with pytest.raises(Exception):
        tables.compact_table(spark, _copy_with_junk(spark, data_root, os.path.join(scratch, "bad")), os.path.join(scratch, "t2"))


def test_named_snapshot_is_one_readable_file(spark, data_root, scratch):
    source = f"{data_root}/odd/enriched_archive.parquet"
    target = os.path.join(scratch, "snapshot.parquet")
    out = tables.compact_to_named_file(spark, source, target, os.path.join(scratch, "work"))
    assert os.path.isfile(target)
    assert normalize(out.collect()) == normalize(spark.read.parquet(source).collect())
    assert duckdb.connect().execute(f"SELECT count(*) FROM read_parquet('{target}')").fetchone()[0] == out.count()
    with pytest.raises(FileExistsError):
        tables.compact_to_named_file(spark, source, target, os.path.join(scratch, "work2"))


def test_compact_and_show_outputs(spark, data_root, capsys):
    data_dir = f"{data_root}/sf0.001"
    got = {r.table_name: (r.rows_written, r.files_written) for r in storage.compact_outputs(spark, data_dir).collect()}
    assert got == {
        "enriched_combined": (archive.enriched_archive(spark, data_dir).count(), 1),
        "aggregated_combined": (archive.aggregated_archive(spark, data_dir).count(), 1),
    }
    shown = {r.table_name: r.rows_shown for r in storage.show_outputs(spark, data_dir).collect()}
    assert shown == {
        "enriched": min(50, archive.enriched_archive(spark, data_dir).count()),
        "aggregated": min(50, archive.aggregated_archive(spark, data_dir).count()),
    }
    assert "== enriched" in capsys.readouterr().out


def test_head_rows_are_table_rows(spark, data_root):
    data_dir = f"{data_root}/odd"
    table = normalize(archive.enriched_archive(spark, data_dir).collect())
    head = normalize(archive.head_rows(spark, data_dir).collect())
    assert sum(head.values()) == min(50, sum(table.values()))
    assert all(table[row] >= n for row, n in head.items())


def test_write_by_date_partitions(spark, data_root):
    data_dir = f"{data_root}/odd"
    got = {r.event_date: r.rows for r in storage.write_enriched_by_date(spark, data_dir).collect()}
    enriched = messages.enriched(spark, data_dir, keep=())
    assert sum(got.values()) == enriched.count()
    assert got.get(None) == enriched.where(F.col("timestamp").isNull()).count()


def test_publish_round_trip(spark, data_root):
    data_dir = f"{data_root}/odd"
    published = storage.publish_messages(spark, data_dir)
    assert normalize(published.collect()) == normalize(archive.encode_messages(spark, data_dir).collect())


def test_encode_decode_round_trip(spark, data_root):
    from sensorlake.functions.time import parse_event_time
    from sensorlake.operators import decode, export

    stored = archive.enriched_archive(spark, f"{data_root}/odd").where(F.col("timestamp").isNotNull())
    encoded = export.encode_messages(stored)
    back = decode.decode_messages(encoded.withColumn("offset", F.lit(0)), keep=())
    nan_free = F.transform_values("Readings", lambda _k, v: F.when(~F.isnan(v), v))
    loc_free = F.transform_values("Location", lambda _k, v: F.when(~F.isnan(v), v))
    left = stored.select(
        F.date_trunc("millisecond", "timestamp").alias("t"), "SensorId", "SensorType", "Status", nan_free.alias("R"), loc_free.alias("L")
    )
    right = back.select(parse_event_time("Timestamp").alias("t"), "SensorId", "SensorType", "Status", F.col("Readings").alias("R"), F.col("Location").alias("L"))
    assert back.count() == stored.count()
    assert normalize(left.collect()) == normalize(right.collect())


def test_merge_replaces_keys_with_latest_arrival(spark):
    from sensorlake.schema import ENRICHED_SCHEMA

    fields = ENRICHED_SCHEMA.fieldNames()

    def row(ts, sensor, status):
        values = {f: None for f in fields}
        values.update(timestamp=ts, SensorId=sensor, SensorType="weather", Readings={}, Location={}, Status=status)
        return tuple(values[f] for f in fields)

    import datetime as dt

    t1, t2 = dt.datetime(2026, 6, 1, 1), dt.datetime(2026, 6, 1, 2)
    target = spark.createDataFrame([row(t1, "a", "old"), row(t1, "a", "old"), row(t2, "b", "keep"), row(None, "c", "keep")], ENRICHED_SCHEMA)
    src_schema = f"arrival timestamp, partition int, offset bigint, {', '.join(f'{f.name} {f.dataType.simpleString()}' for f in ENRICHED_SCHEMA)}"
    source = spark.createDataFrame(
        [
            (t2, 0, 5) + row(t1, "a", "early"),
            (t2, 1, 3) + row(t1, "a", "late"),
            (t1, 0, 9) + row(None, "d", "untimed"),
            (t1, 0, 9) + row(None, "d", "untimed"),
        ],
        src_schema,
    )
    merged = sorted((r.SensorId, r.Status) for r in dedupe.merge_into_enriched(source, target).collect())
    assert merged == [("a", "late"), ("b", "keep"), ("c", "keep"), ("d", "untimed")]


def test_upsert_keeps_other_windows(spark, data_root):
    data_dir = f"{data_root}/odd"
    stored = archive.aggregated_archive(spark, data_dir)
    new = archive.site_window_averages_archive(spark, data_dir)
    merged = storage.upsert_aggregated_archive(spark, data_dir)
    keys = {(r.window.start, r.lat, r.lon) for r in new.collect()}
    kept = [r for r in stored.collect() if (r.window.start, r.lat, r.lon) not in keys]
    assert normalize(merged.collect()) == normalize(kept + new.collect())


def test_land_records_keeps_every_record(spark, data_root, scratch):
    records = spark.read.parquet(f"{data_root}/odd/sensor_messages.parquet")
    topic.land_records(records, os.path.join(scratch, "landed"), 4)
    back = topic.read_topic(spark, path=os.path.join(scratch, "landed"))
    assert normalize(back.collect()) == normalize(records.collect())
