"""Steps whose cost shows in the plan or the partitions rather than in the rows."""

from pyspark.sql import functions as F

from sensorlake.operators import decode, enrich, quality
from sensorlake.operators.recovery import recover_readings
from sensorlake.sources import tables
from sensorlake.streaming import late

RECORDS = "topic string, partition int, offset long, value binary"


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_a_filter_on_the_status_does_not_make_the_readings_again(spark):
    rows = enrich.enrich_messages(decode.decode_messages(spark.createDataFrame([], RECORDS)))
    assert _plan(quality.status_mismatch(rows, keep=())).count("transform_values(") <= _plan(rows).count("transform_values(")


def test_status_rules_are_compiled_and_look_up_few_readings(spark):
    rows = spark.createDataFrame([], "SensorType string, Readings map<string,double>, Location map<string,double>")
    plan = _plan(quality.with_status(rows))
    assert plan.count("PM2_5") <= 6
    assert not any("PM2_5" in line for line in plan.splitlines() if "Generate inline" in line)


def test_recovery_takes_an_object_apart_once(spark):
    plan = _plan(recover_readings(spark.createDataFrame([], RECORDS)))
    assert plan.count("$[0], MapType(StringType,VariantType") == 1


def test_dealt_rows_fill_small_partitions_and_keep_copies_together(spark, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 50)
    rows = spark.range(2000).select((F.col("id") % 1000).alias("offset"))
    dealt = tables.deal(rows, ("offset",)).groupBy("offset", F.spark_partition_id().alias("part")).count()
    assert dealt.count() == 1000 and dealt.groupBy("part").agg(F.sum("count").alias("n")).agg(F.max("n")).first()[0] < 150
    assert "Exchange" not in tables.deal(rows, ("offset",)).groupBy("offset").count()._jdf.queryExecution().executedPlan().toString().split("Exchange", 1)[1]


def test_a_busy_hour_is_replayed_from_several_files(spark, scratch):
    at = F.timestamp_seconds(1_780_272_000 + F.col("id") % 3600)
    rows = spark.range(300_000).select(
        F.lit(0).alias("partition"), F.col("id").alias("offset"), at.alias("arrival"), at.alias("timestamp"),
        F.lit("weather").alias("SensorType"), F.lit(1.0).alias("lat"), F.lit(2.0).alias("lon"),
    )
    assert late.late_readings(rows, scratch, partitions=2).count() == 0
    assert len(spark.read.parquet(f"{scratch}/by_arrival").inputFiles()) == 3
