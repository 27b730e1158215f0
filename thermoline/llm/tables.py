"""Reading the text tables, and joining small results to them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoline.sources.tables import table_files

# White space that separates words: the space and the ASCII controls 9 to 13.
SPACE_PATTERN = r"[\x20\x09-\x0D]+"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of a table folder, with whatever columns it has."""
    return spark.read.parquet(table_files(folder, name))


def words(text: Column) -> Column:
    """The words of a text: maximal runs without white space; none for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE_PATTERN), lambda w: w != "")


KEY_BUCKETS = 1_000_000


def split_by_keys(rows: DataFrame, keys: DataFrame, key: str = "doc_id") -> tuple[DataFrame, DataFrame]:
    """``rows`` whose ``key`` may be among ``keys``, and all others.

    Joining a few results to whole documents would shuffle every text. Here
    hashes of the keys, never more than ``KEY_BUCKETS`` different ones, are
    broadcast; the second part needs no join any more, and only the first has
    to be shuffled. It has all rows with a key and, by chance, some without.
    """
    bucket = lambda column: F.pmod(F.xxhash64(column), F.lit(KEY_BUCKETS))
    present = F.broadcast(keys.select(bucket(F.col(key)).alias("__bucket")).distinct())
    same = bucket(rows[key]) == F.col("__bucket")
    return rows.join(present, same, "left_semi"), rows.join(present, same, "left_anti")
