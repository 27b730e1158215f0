"""Shared fixtures: one local Spark session, the test-data folders, and an
independent SQL engine (DuckDB) over the same Parquet tables."""

from __future__ import annotations

import math
import os
import tempfile
import time

import duckdb
import pandas as pd
import pytest

from thermoline.session import build_session

TABLE_NAMES = ("readings", "messages", "socket_lines", "sensors", "sensor_registrations", "landed_readings", "buffered_readings")

# PySpark hands timestamps to Python as naive local times; the tests compare
# them with UTC instants, so the test process runs in UTC.
os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="thermoline-tests", shuffle_partitions=4)
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="thermoline-tests-")
        session.sparkContext.setCheckpointDir(folder)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def folder_of(data_root: str, name: str) -> str:
    """A table folder under the test-data root: ``sf0.01``, ``odd``, ...

    Tests of a folder that is not there are skipped, not failed: the root
    always holds the scale folders, the odd-rows folder only sometimes.
    """
    folder = os.path.join(data_root, name)
    if not os.path.isdir(folder):
        pytest.skip(f"no {name} folder under {data_root}")
    return folder


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the folder's tables registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalise(frame: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame(index=range(len(frame)))
    for col in frame.columns:
        series = frame[col].reset_index(drop=True)
        if pd.api.types.is_datetime64_any_dtype(series):
            if getattr(series.dt, "tz", None) is not None:
                series = series.dt.tz_convert("UTC").dt.tz_localize(None)
            out[col] = series.astype("datetime64[us]").astype("int64")
        elif pd.api.types.is_float_dtype(series):
            out[col] = series.astype("float64").map(lambda v: "NaN" if math.isnan(v) else v)
        else:
            out[col] = series.map(lambda v: None if v is None or (isinstance(v, float) and math.isnan(v)) else v)
    return out


def spark_rows(df) -> pd.DataFrame:
    return _normalise(df.toPandas())


def duck_rows(con, sql: str) -> pd.DataFrame:
    return _normalise(con.execute(sql).df())


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, ordered_by: str | None = None):
    """Multiset equality of rows; with ``ordered_by``, also that the actual
    rows follow the expected order of that column."""
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)
    if ordered_by is not None:
        assert list(actual[ordered_by]) == list(expected[ordered_by])
    key = list(actual.columns)
    a = actual.astype(str).sort_values(key).reset_index(drop=True)
    e = expected.astype(str).sort_values(key).reset_index(drop=True)
    pd.testing.assert_frame_equal(a, e, check_dtype=False)
