"""Joining rows with one row per key, where single keys can be very common."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoline.sources.tables import stored

HOT_KEYS = 1000


def join_per_key(rows: DataFrame, table: DataFrame, key: str, n: str) -> DataFrame:
    """``rows`` with the columns of ``table``, which has one row per ``key``.

    ``n`` is the column of ``table`` that counts the rows of each key. Keys
    with more than a thousandth of all rows are fewer than ``HOT_KEYS``, so
    they are broadcast and their rows stay where they are; all others are
    joined by a shuffle, in which no key is large. Nulls are a key like any
    other; rows without a match are left out. ``rows`` is read twice and should
    be cheap to read, such as a stored table.
    """
    table = stored(table.withColumnRenamed(key, "__key"), f"{key}-table")
    least = (table.agg(F.sum(n)).first()[0] or 0) / HOT_KEYS
    hot = F.broadcast(table.where(F.col(n) > least))
    cold = table.where(F.col(n) <= least)
    same = rows[key].eqNullSafe(F.col("__key"))
    common, rare = rows.join(hot, same), rows.join(hot, same, "left_anti").join(cold, same)
    return common.unionByName(rare).drop("__key")
