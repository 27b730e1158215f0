"""Bounded samples of labelled documents, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(doc_id: Column, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def sample(documents: DataFrame, labels: DataFrame, label: str, usable: Column, rows: int) -> DataFrame:
    """``text`` and ``label`` (0 or 1) of at most ``rows`` labelled documents.

    ``usable`` says by ``doc_id`` which labels may be learnt from. Labels are
    taken in the order of a hash; repeated labels of a document count once.
    """
    known = labels.where(usable & F.col(label).isNotNull()).groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    some = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(some, "doc_id").select("text", "label")
