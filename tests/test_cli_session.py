"""The command-line runner and the shared output folder."""

from __future__ import annotations

from datetime import datetime, timezone

from tests.conftest import folder_of
from thermoline.__main__ import available_jobs, main
from thermoline.plans import jobs
from thermoline.schemas import READINGS
from thermoline.session import run_folder, shared_root
from thermoline.streaming.sinks import read_landed


def test_every_job_is_runnable_from_the_command_line():
    names = set(available_jobs())
    for expected in ("band_count_by_sensor", "decode_json", "standing_report", "all_feeds_ingest",
                     "stream_count_rows", "upsert", "busiest_sensors"):
        assert expected in names
    assert "stamped_with_seq" not in names and "start_topic_ingest" not in names


def test_runner_prints_a_report(spark, data_root, capsys):
    main(["band_count_by_sensor", folder_of(data_root, "sf0.001"), "--rows", "3"])
    out = capsys.readouterr().out
    assert "sensor_id" in out and "only showing top 3 rows" in out


def test_runner_writes_parquet(spark, data_root, tmp_path):
    target = str(tmp_path / "report")
    main(["count_rows", folder_of(data_root, "sf0.001"), "--out", target])
    assert spark.read.parquet(target).first().n == 2000


def test_run_folders_are_fresh_and_shared(spark):
    root = shared_root(spark)
    first, second = run_folder(spark, "job"), run_folder(spark, "job")
    assert first != second
    assert first.startswith(root + "/job-") and second.startswith(root + "/job-")


def test_runner_takes_an_instant_for_live_reports(spark, data_root, tmp_path):
    target = str(tmp_path / "live")
    folder = folder_of(data_root, "sf0.001")
    main(["live_count", folder, "--as-of", "2026-03-02T08:30:00", "--out", target])
    expected = jobs.live_count(spark, folder, datetime(2026, 3, 2, 8, 30, tzinfo=timezone.utc))
    assert spark.read.parquet(target).first().n == expected.first().n


def test_ingest_command_lands_every_feed_once(spark, data_root, tmp_path):
    folder = folder_of(data_root, "sf0.001")
    landing = str(tmp_path / "landing")
    main(["ingest", folder, landing, "--once"])
    landed = read_landed(spark, f"{landing}/readings", READINGS)
    assert landed.count() == jobs.merge_feeds(spark, folder).count()


def test_runner_runs_caller_sql(spark, data_root, tmp_path):
    target = str(tmp_path / "sql")
    statement = "SELECT count(*) AS n FROM readings r JOIN sensors s ON s.id = r.sensor_id"
    main(["sql_query", folder_of(data_root, "sf0.001"), "--sql", statement, "--out", target])
    readings = spark.read.parquet(folder_of(data_root, "sf0.001") + "/readings.parquet")
    sensors = spark.read.parquet(folder_of(data_root, "sf0.001") + "/sensors.parquet")
    expected = readings.join(sensors, readings.sensor_id == sensors.id).count()
    assert spark.read.parquet(target).first().n == expected


def test_monitor_command_writes_ticks(spark, data_root, tmp_path):
    reports = tmp_path / "reports"
    readings = folder_of(data_root, "sf0.001") + "/readings.parquet"
    main(["monitor", readings, str(reports), "--every", "1", "--seconds", "8"])
    ticks = list((reports / "band_count_by_sensor").glob("batch_id=*"))
    assert len(ticks) >= 1


def test_sql_sees_every_table(spark, data_root):
    statement = (
        "SELECT (SELECT count(*) FROM messages) AS m, (SELECT count(*) FROM socket_lines) AS l, "
        "(SELECT count(*) FROM sensor_registrations) AS r"
    )
    row = jobs.sql_query(spark, folder_of(data_root, "sf0.001"), statement).first()
    assert (row.m, row.l, row.r) == (1250, 450, 100)
