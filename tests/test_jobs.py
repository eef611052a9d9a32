import os
import subprocess
import sys

from sensorlake import jobs
from sensorlake.operators import export


def test_unknown_mode_exits_with_status_one(tmp_path):
    assert jobs.main(["nonsense", "--output", str(tmp_path)]) == 1
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run(
        [sys.executable, "-m", "sensorlake", "Bogus", "--output", str(tmp_path)], cwd=repo, capture_output=True, timeout=120
    )
    assert done.returncode == 1


def test_run_show_combine(spark, data_root, tmp_path, capsys):
    out = str(tmp_path / "out")
    topic_path = f"{data_root}/sf0.001/sensor_messages.parquet"
    quarantine = str(tmp_path / "quarantine")
    args = ["RUN", "--output", out, "--topic-path", topic_path, "--available-now", "--min-partitions", "4"]
    assert jobs.main([*args, "--quarantine", quarantine]) == 0
    enriched = spark.read.parquet(f"{out}/enriched").count()
    assert enriched > 0
    records = spark.read.parquet(topic_path).count()
    assert spark.read.parquet(quarantine).count() + enriched == records
    assert "rows dropped as later than the watermark" in capsys.readouterr().out
    assert jobs.main(["Show", "--output", out]) == 0
    assert "== aggregated" in capsys.readouterr().out
    assert jobs.main(["combine", "--output", out]) == 0
    assert spark.read.parquet(f"{out}/enriched_combined").count() == enriched
    assert len([n for n in os.listdir(f"{out}/enriched_combined") if n.startswith("part-")]) == 1
    assert jobs.main(["combine", "--output", out, "--snapshot", "june"]) == 0
    assert os.path.isfile(f"{out}/enriched_june.parquet") and spark.read.parquet(f"{out}/enriched_june.parquet").count() == enriched
    capsys.readouterr()
    assert jobs.main(["sql", "--output", out, "--sql", "SELECT count(*) AS n FROM enriched"]) == 0
    assert str(enriched) in capsys.readouterr().out
    sent = str(tmp_path / "sent")
    messages = export.encode_messages(spark.read.parquet(f"{out}/enriched")).count()
    for _ in range(2):  # the second run finds nothing new
        assert jobs.main(["publish", "--output", out, "--topic-path", sent, "--available-now"]) == 0
        assert spark.read.parquet(sent).count() == messages


def test_one_failing_stream_stops_the_others(spark, tmp_path):
    import pytest

    from sensorlake.streaming import job

    # A rate source stands in for a live topic; the second query fails on its first batch.
    live = spark.readStream.format("rate").option("rowsPerSecond", 5).load()

    def fail(_batch, _batch_id):
        raise RuntimeError("made-up failure for the test")

    trigger = job.Trigger(available_now=False, interval="1 second")
    steady = job.append_parquet(live, str(tmp_path / "steady"), str(tmp_path / "cp1"), trigger)
    failing = job.run_batches(live, fail, str(tmp_path / "cp2"), trigger)
    with pytest.raises(Exception):
        job.await_queries([steady, failing])
    assert not steady.isActive and not failing.isActive


def test_console_sink_prints_streams_and_tables(spark, data_root, tmp_path, capsys):
    from sensorlake.plans import streams
    from sensorlake.sources.console import write_console
    from sensorlake.streaming.late import LateRows

    assert write_console(spark.createDataFrame([("x" * 80,)], "s string")) is None
    assert "x" * 80 in capsys.readouterr().out
    with LateRows(spark) as late:
        query = write_console(streams.topic_stream(spark, f"{data_root}/sf0.001").select("offset"), checkpoint=str(tmp_path / "cp"))
        query.processAllAvailable()
        query.stop()
        assert query.lastProgress["numInputRows"] > 0
        assert late.dropped(query) == 0
