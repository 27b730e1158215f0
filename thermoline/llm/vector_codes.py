"""Compresses vectors to short codes, with integer arithmetic throughout.

Each component becomes ``floor(256 * x)``, and each vector is cut into equal
consecutive parts. Every part position has a codebook of typical parts; the
code of a vector names the nearest entry for each of its parts.

Nearest entries come from matrix products. Integers are broken into limbs so
small that every product of limbs, summed over a part, stays below 2**53:
float64 products are then exact, and the limbs' results add up to the exact
integer. Results depend neither on the order of rows nor on the machine.

Codebooks are refined by sums per entry, which each task adds up before the
shuffle; only those sums, whose number is fixed by the codebooks' size, reach
the driver.

Vectors that are null or have a null or non-finite component are left out.
A vector of another length than the one with the lowest ``vec_id`` can't be
coded: it keeps its row, without a code or an error. Repeated rows count each
time; with fewer vectors than entries, codebooks are smaller; an empty table
gives an empty result; other columns do no harm. Components from 2**19 on are
refused, as squared distances could leave the 64-bit range.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoline.llm.tables import read
from thermoline.operators.joins import join_per_key
from thermoline.sources.tables import stored

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
LARGEST = 1 << 27  # of the integers that components become
ROWS = 8192  # compared with the codebooks at a time


def integers(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of the usable vectors, their components as integers, their ends."""
    rows = np.flatnonzero(vectors.is_valid().to_numpy(zero_copy_only=False))
    lists = vectors.take(pa.array(rows))
    values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)  # null becomes NaN
    lengths = np.diff(lists.offsets.to_numpy())
    owner = np.repeat(np.arange(len(rows)), lengths)
    usable = np.ones(len(rows), bool)
    usable[owner[~np.isfinite(values)]] = False
    scaled = np.floor(values[usable[owner]] * SCALE)
    if len(scaled) and np.abs(scaled).max() > LARGEST:
        raise ValueError(f"vector components must lie within {LARGEST // SCALE} of zero")
    return rows[usable], scaled.astype(np.int64), np.cumsum(lengths[usable])


def _limbs(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """``values`` as a sum of limbs times powers of 2**bits, lowest first."""
    limbs = []
    while np.abs(values).max(initial=0) >= 1 << bits:
        limbs.append((values & ((1 << bits) - 1)).astype(np.float64))
        values = values >> bits
    return [*limbs, values.astype(np.float64)]


def exact_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` of integer matrices, exact where it fits 64 bits."""
    bits = (53 - max(a.shape[1] - 1, 0).bit_length()) // 2
    total = np.zeros((a.shape[0], b.shape[1]), np.int64)
    for i, left in enumerate(_limbs(a, bits)):
        for j, right in enumerate(_limbs(b, bits)):
            total += (left @ right).astype(np.int64) << np.int64(bits * (i + j))
    return total


def nearest(vectors: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry per part, the lowest of equals, and the
    squared distances summed over the parts."""
    parts, _, width = codebooks.shape
    codes = np.empty((len(vectors), parts), np.int64)
    errors = np.zeros(len(vectors), np.int64)
    for part, entries in enumerate(codebooks):
        own = vectors[:, part * width : (part + 1) * width]
        distances = (entries**2).sum(axis=1) - 2 * exact_product(own, entries.T)
        codes[:, part] = distances.argmin(axis=1)
        errors += (own**2).sum(axis=1) + distances[np.arange(len(own)), codes[:, part]]
    return codes, errors


def _matrices(vectors: pa.Array, length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows and components of the vectors of ``length``, some at a time."""
    for start in range(0, len(vectors), ROWS):
        rows, values, ends = integers(vectors.slice(start, ROWS))
        lengths = np.diff(ends, prepend=0)
        fits = lengths == length
        yield start + rows[fits], values[np.repeat(fits, lengths)].reshape(fits.sum(), length)


def _first(vectors: DataFrame, entries: int, parts: int) -> np.ndarray:
    """Codebooks made of the usable vectors with the lowest ``vec_id``."""
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = vectors.where(usable).select("vec_id", "embedding").orderBy("vec_id", "embedding").limit(entries).collect()
    if not rows:
        return np.zeros((parts, 0, 0), np.int64)
    length = len(rows[0]["embedding"])
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    column = pa.array([row["embedding"] for row in rows], pa.list_(pa.float64()))
    matrix = np.concatenate([m for _, m in _matrices(column, length)])
    return matrix.reshape(len(matrix), parts, length // parts).transpose(1, 0, 2).copy()


def _refined(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry moved to the rounded-down mean of the parts nearest to it."""
    parts, entries, width = codebooks.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts * entries, width + 1), np.int64)  # the last column counts
        for batch in batches:
            for _, matrix in _matrices(batch.column(0), parts * width):
                codes, _ = nearest(matrix, codebooks)
                for part in range(parts):
                    own = np.column_stack([matrix[:, part * width : (part + 1) * width], np.ones(len(matrix), np.int64)])
                    np.add.at(totals, part * entries + codes[:, part], own)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(totals.size)), pa.array(totals.ravel())], ["place", "total"])

    placed = vectors.select("embedding").mapInArrow(sums, "place long, total long").groupBy("place").agg(F.sum("total").alias("total"))
    totals = np.zeros(parts * entries * (width + 1), np.int64)
    for row in placed.collect():
        totals[row["place"]] = row["total"]
    totals = totals.reshape(parts, entries, width + 1)
    counts = totals[:, :, width:]
    return np.where(counts > 0, totals[:, :, :width] // np.maximum(counts, 1), codebooks)


def fit_codebooks(vectors: DataFrame, entries: int = ENTRIES, parts: int = PARTS, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks by part, entry and component, from all of ``vectors``."""
    codebooks = _first(vectors, entries, parts)
    for _ in range(rounds if codebooks.size else 0):
        codebooks = _refined(vectors, codebooks)
    return codebooks


def encode(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``vec_id``, ``label``, ``code`` (two hex digits per part) and ``error``."""
    parts, entries, width = codebooks.shape
    if entries > 256:
        raise ValueError("two hex digits name at most 256 entries")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(2)
            rows, _, _ = integers(column)
            codes, errors = np.full(len(batch), None, object), np.full(len(batch), None, object)
            for at, matrix in _matrices(column, parts * width):
                found, error = nearest(matrix, codebooks)
                text = found.astype(np.uint8).tobytes().hex()
                codes[at] = [text[i : i + 2 * parts] for i in range(0, len(text), 2 * parts)]
                errors[at] = error
            kept = batch.select([0, 1]).take(pa.array(rows))
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(codes[rows], pa.string()), pa.array(errors[rows], pa.int64())],
                ["vec_id", "label", "code", "error"],
            )

    source = vectors.select("vec_id", "label", "embedding")
    if not entries:
        source = source.limit(0)
    schema = source.select("vec_id", "label").withColumns({"code": F.lit(None).cast("string"), "error": F.lit(None).cast("long")}).schema
    return source.mapInArrow(run, schema)


def compress_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of the ``embeddings`` table, with the error of each label."""
    vectors = read(spark, folder, "embeddings")
    codebooks = fit_codebooks(vectors)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    coded = stored(encode(vectors, codebooks), "vector-codes")
    labels = coded.groupBy("label").agg(F.sum("error").alias("label_error"), F.count("*").alias("rows"))
    joined = join_per_key(coded, labels, "label", "rows")
    return joined.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
