"""Every job over a folder of empty tables: no job fails, counts are one row
holding 0, and reports have no rows."""

from __future__ import annotations

import pytest

from thermoline.__main__ import available_jobs
from thermoline.schemas import TABLES

COUNTS = {"count_rows", "count_sensors", "live_count", "stream_count_rows"}
FAILS_ON_ANY_MALFORMED_ROW = {"decode_json_strict"}


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name, schema in TABLES.items():
        spark.createDataFrame([], schema).coalesce(1).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.mark.parametrize("name", sorted(available_jobs()))
def test_job_over_empty_tables(spark, empty_folder, name):
    rows = available_jobs()[name](spark, empty_folder).collect()
    if name in COUNTS:
        assert [r.n for r in rows] == [0]
    elif name == "purge_expired":
        assert [(r.kept, r.purged) for r in rows] == [(0, 0)]
    elif name not in FAILS_ON_ANY_MALFORMED_ROW:
        assert rows == []
