"""Joining small results to whole documents, and window hashes in full."""

from __future__ import annotations

import numpy as np
import pandas as pd

from thermoline.llm import substring_dedup, tables


def test_rows_with_a_result_are_all_in_the_first_part(spark, monkeypatch):
    monkeypatch.setattr(tables, "KEY_BUCKETS", 50)  # so that others share their hashes
    rows = spark.createDataFrame([(i,) for i in [*range(200), 7, None]], "doc_id long")
    keys = spark.createDataFrame([(i,) for i in range(0, 200, 20)], "doc_id long")
    first, second = (sorted((r[0] is None, r[0] or 0) for r in part.collect()) for part in tables.split_by_keys(rows, keys))
    assert sorted(first + second) == sorted((r[0] is None, r[0] or 0) for r in rows.collect())
    wanted = [(False, i) for i in range(0, 200, 20)]
    assert set(wanted) <= set(first) and not set(wanted) & set(second) and second


def test_windows_that_share_most_bits_stay_apart():
    hashes = np.array([1 << 62 | 5, 5, 1 << 62 | 5], np.uint64)
    bucket = pd.DataFrame({
        "ids": [np.array([1, 2, 3], np.int64).tobytes()], "runs": [np.ones(3, np.uint32).tobytes()],
        "hashes": [hashes.tobytes()], "later": [b""], "earlier": [b""],
    })
    assert substring_dedup._earliest_holders(bucket).values.tolist() == [[3, 1]]
