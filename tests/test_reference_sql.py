"""Jobs compared with their reference statements, run by DuckDB over the same
tables: the clean ``sf0.01`` folder and the ``odd`` folder of nulls, repeats
and repeated keys."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, duck, duck_rows, folder_of, spark_rows
from thermoline.operators import fleet, history, keyed, messages, neighbours, quality, reports, retention, timelines
from thermoline.plans import jobs
from thermoline.sources import tables

CASES = [
    ("scan_table", jobs.scan_table, reports.SELECT_READINGS_SQL, None),
    ("filter_band", jobs.filter_band, reports.FILTER_BAND_SQL, None),
    ("select_readings", jobs.select_readings, reports.SELECT_READINGS_SQL, None),
    ("count_rows", jobs.count_rows, reports.COUNT_ROWS_SQL, None),
    ("band_count_by_sensor", jobs.band_count_by_sensor, reports.BAND_COUNT_BY_SENSOR_SQL, "sensor_id"),
    ("sql_band_report", jobs.sql_band_report, reports.BAND_COUNT_BY_SENSOR_SQL, "sensor_id"),
    ("count_by_sensor", jobs.count_by_sensor, reports.COUNT_BY_SENSOR_SQL, "sensor_id"),
    ("max_by_sensor", jobs.max_by_sensor, reports.MAX_BY_SENSOR_SQL, None),
    ("stats_by_sensor", jobs.stats_by_sensor, reports.STATS_BY_SENSOR_SQL, None),
    ("order_by_sensor", jobs.order_by_sensor, reports.ORDER_BY_SENSOR_SQL, "sensor_id"),
    ("preview", jobs.preview, reports.PREVIEW_SQL, "sensor_id"),
    ("preview_readings", jobs.preview_readings, reports.PREVIEW_READINGS_SQL, "uuid"),
    ("count_sensors", jobs.count_sensors, reports.COUNT_SENSORS_SQL, None),
    ("live_readings", jobs.live_readings, retention.LIVE_READINGS_SQL, None),
    ("live_count", jobs.live_count, retention.LIVE_COUNT_SQL, None),
    ("live_band_count_by_sensor", jobs.live_band_count_by_sensor, retention.LIVE_BAND_COUNT_BY_SENSOR_SQL, "sensor_id"),
    ("live_stats_by_sensor", jobs.live_stats_by_sensor, retention.LIVE_STATS_BY_SENSOR_SQL, None),
    ("live_max_by_sensor", jobs.live_max_by_sensor, retention.LIVE_MAX_BY_SENSOR_SQL, None),
    ("live_count_by_sensor", jobs.live_count_by_sensor, retention.LIVE_COUNT_BY_SENSOR_SQL, "sensor_id"),
    ("purge_expired", jobs.purge_expired, retention.PURGE_EXPIRED_SQL, None),
    ("standing_report", jobs.standing_report, retention.STANDING_REPORT_SQL, None),
    ("standing_count", jobs.standing_count, retention.STANDING_COUNT_SQL, None),
    ("standing_max_by_sensor", jobs.standing_max_by_sensor, retention.STANDING_MAX_BY_SENSOR_SQL, None),
    ("load_sensors", jobs.load_sensors, keyed.LOAD_SENSORS_SQL, None),
    ("upsert_sensors", jobs.upsert_sensors, keyed.UPSERT_SENSORS_SQL, None),
    ("dedupe_redeliveries", jobs.dedupe_redeliveries, messages.DEDUPE_REDELIVERIES_SQL, None),
    ("sensor_band_summary", jobs.sensor_band_summary, quality.SENSOR_BAND_SUMMARY_SQL, "sensor_id"),
    ("unregistered_sensors", jobs.unregistered_sensors, quality.UNREGISTERED_SENSORS_SQL, None),
    ("dedupe_readings", jobs.dedupe_readings, quality.DEDUPE_READINGS_SQL, None),
    ("fault_readings_by_sensor", jobs.fault_readings_by_sensor, quality.FAULT_READINGS_BY_SENSOR_SQL, None),
    ("busiest_sensors", jobs.busiest_sensors, quality.BUSIEST_SENSORS_SQL, "sensor_id"),
    ("hourly_rollup", jobs.hourly_rollup, quality.HOURLY_ROLLUP_SQL, None),
    ("band_episodes", jobs.band_episodes, timelines.BAND_EPISODES_SQL, None),
    ("sensor_absences", jobs.sensor_absences, timelines.SENSOR_ABSENCES_SQL, None),
    ("place_readings", jobs.place_readings, timelines.PLACE_READINGS_SQL, None),
    ("regular_series", jobs.regular_series, timelines.REGULAR_SERIES_SQL, None),
    ("unusual_readings", jobs.unusual_readings, fleet.UNUSUAL_READINGS_SQL, None),
    ("upsert_changed_hours", jobs.upsert_changed_hours, keyed.UPSERT_CHANGED_HOURS_SQL, None),
    ("compact_readings", jobs.compact_readings, tables.COMPACT_READINGS_SQL, None),
    ("fleet_status", jobs.fleet_status, fleet.FLEET_STATUS_SQL, None),
    ("neighbour_comparison", jobs.neighbour_comparison, neighbours.NEIGHBOUR_COMPARISON_SQL, None),
    ("expired_history", jobs.expired_history, history.EXPIRED_HISTORY_SQL, None),
    ("live_band_count_at", jobs.live_band_count_at, retention.LIVE_BAND_COUNT_AT_SQL, "sensor_id"),
    ("band_count_by_cell", jobs.band_count_by_cell, quality.BAND_COUNT_BY_CELL_SQL, None),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,ordered_by", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, data_root, scale, name, job, sql, ordered_by):
    folder = folder_of(data_root, scale)
    actual = spark_rows(job(spark, folder))
    expected = duck_rows(duck(folder), sql)
    if name == "order_by_sensor":
        ids = list(actual["sensor_id"])
        assert ids == sorted(ids)
        ordered_by = None
    assert_same_rows(actual, expected, ordered_by)
