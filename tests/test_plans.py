"""Physical plans: filters reach the Parquet scan, only needed columns are
read, aggregates combine map-side, no Python runs per row, and expensive
per-row parses run once."""

from __future__ import annotations

import pytest

from tests.conftest import folder_of
from thermoline.operators import keyed
from thermoline.plans import jobs
from thermoline.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

BATCH_JOBS = [
    name
    for name in (
        "decode_space", "decode_csv", "decode_json", "decode_envelope", "stamp_readings", "reject_counts",
        "merge_feeds", "dedupe_redeliveries", "time_bucket", "record_key", "group_key", "enrich_json",
        "stats_by_bucket", "filter_band", "count_rows", "band_count_by_sensor", "count_by_sensor",
        "max_by_sensor", "stats_by_sensor", "order_by_sensor", "preview", "preview_readings",
        "count_per_batch", "live_band_count_by_sensor", "standing_report", "standing_max_by_sensor",
        "sensor_band_summary", "unregistered_sensors", "quarantine_rate_by_source", "envelope_lateness",
        "dedupe_readings", "fault_readings_by_sensor", "busiest_sensors", "hourly_rollup",
        "band_count_by_cell",
    )
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return folder_of(data_root, "sf0.001")


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_per_row(spark, folder, name):
    plan = _plan(getattr(jobs, name)(spark, folder))
    assert not any(node in plan for node in PYTHON_NODES)


def test_threshold_report_prunes_and_pushes(spark, folder):
    plan = _plan(jobs.band_count_by_sensor(spark, folder))
    assert "GreaterThan(temp,70.0)" in plan and "LessThan(temp,100.0)" in plan
    assert "ReadSchema: struct<sensor_id:bigint,temp:float>" in plan
    assert plan.index("partial_count") > plan.index("Exchange hashpartitioning(sensor_id")


def test_live_report_pushes_the_time_range(spark, folder):
    plan = _plan(jobs.live_band_count_by_sensor(spark, folder))
    assert "GreaterThan(ts," in plan and "LessThanOrEqual(ts," in plan


@pytest.mark.parametrize("name", ["decode_json", "merge_feeds", "enrich_json"])
def test_parses_run_once_per_row(spark, folder, name):
    plan = _plan(getattr(jobs, name)(spark, folder))
    assert plan.count("from_json") <= (2 if name == "enrich_json" else 1)


def test_sort_splits_a_hot_sensor(spark, folder):
    plan = _plan(jobs.order_by_sensor(spark, folder))
    assert "rangepartitioning(sensor_id" in plan and "ts#" in plan and "uuid#" in plan


def test_upsert_shuffles_only_the_overlap(spark, folder):
    new = jobs.stamped_with_seq(jobs.json_samples(spark, folder))
    plan = _plan(keyed.upsert(read_table(spark, folder, "readings"), new))
    assert "Or(LessThan(ts," in plan
    assert "GreaterThanOrEqual(ts," in plan and "LessThan(ts," in plan


def test_standing_report_aggregates_before_spreading(spark, folder):
    plan = _plan(jobs.standing_report(spark, folder))
    generate = plan.index("Generate")
    assert plan.index("partial_count") > generate
    # The spread rows are combined where they are made: the only exchange
    # above the spread moves panes hashed by sensor.
    assert plan.count("Exchange hashpartitioning") == 2
    assert "REPARTITION_BY_COL" in plan


@pytest.mark.parametrize("name", ["preview", "preview_readings"])
def test_top_rows_are_picked_per_task(spark, folder, name):
    plan = _plan(getattr(jobs, name)(spark, folder))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


def test_redeliveries_collapse_before_each_shuffle(spark, folder):
    plan = _plan(jobs.dedupe_redeliveries(spark, folder))
    first = plan.index("Exchange hashpartitioning(message_id#")
    assert "partial_min" in plan[first:]
    assert "partial_count(distinct" in plan
