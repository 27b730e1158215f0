"""Removes every long byte string that already starts earlier in the corpus.

All texts are UTF-8 bytes in order of ``doc_id``. A byte goes when a string
of ``WINDOW`` bytes that covers it also starts earlier, in a document with a
smaller id or earlier in the same one. Strings never cross documents, and are
judged on the input.

Comparing every string (window) with every other is avoided in two steps. Each
window has an anchor, the first of the short strings inside it with the least
hash, which depends on nothing else. Neighbouring windows mostly share their
anchor and form one run. Equal runs are found by one hash for each run, and all
but the earliest go as a whole. Single windows are compared only in runs that
differ although their anchors are equal, and that also agree in enough bytes to
the left or right of the anchor to share a window. This happens around edits.

Both steps send hashes to buckets of bounded size. Later copies among the next
``SETTLED_RUNS`` runs of a task are settled before that, so a passage that a
third of all documents have costs one hash for each of these portions. An anchor
with very many different runs in a portion, such as a line that many documents
share, is not compared as a whole: its windows are compared one by one, which
spreads them over all buckets.

Windows count as equal if 96 bits of two hashes agree. Very long texts are
worked on in overlapping parts, so memory does not grow with them. Null texts
count as empty. Rows without a ``doc_id`` lose nothing and are no earlier copy.
Rows that repeat a ``doc_id`` with the same text get the same result; with other
texts they count as documents of their own. An empty table gives an empty
result.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoline.llm.batches import from_planes, mix, pieces, planes, prefix_sums, window_hashes
from thermoline.llm.tables import read, split_by_keys
from thermoline.sources.tables import stored

WINDOW = 100
SHORT = 32  # bytes of the strings that anchors are chosen from
ANCHORS = WINDOW - SHORT + 1
SIDE = (WINDOW - SHORT) // 2  # every window has so many bytes on one side of its anchor
BUCKET_BYTES = 16 << 20  # text whose runs one task compares at a time
PART_BYTES = 1 << 18  # text hashed at a time
SETTLED_RUNS = 250_000  # compared within a task before they are sent
COMMON_RUNS = 64  # different runs of one anchor among these, beyond which windows are compared singly

_POSITION = np.uint64((1 << 24) - 1)
COMPARE, GONE, OPEN, COMMON = range(4)  # what a bucket is to do with the runs of a row

_PACKED = {
    "ids": np.int64, "versions": np.int64, "runs": np.uint32,  # documents, and how many runs each has here
    "starts": np.int64, "windows": np.uint32,
    "hashes": np.uint64, "checks": np.uint32, "anchors": np.uint32, "lefts": np.uint16, "rights": np.uint16,
}
_PACKED_SCHEMA = "bucket int, state int, " + ", ".join(f"{name} binary" for name in _PACKED)
_FOUND = "doc_id long, version long, start long, windows long, gone boolean"


class _Part(NamedTuple):
    """Some texts, or a part of a long one."""

    data: np.ndarray
    ids: np.ndarray  # of each text
    versions: np.ndarray
    offsets: np.ndarray  # where each text starts in data; below 0 for the later parts of a long one
    owner: np.ndarray  # which text each byte belongs to
    row: int  # of the first text within the batch


class _Runs(NamedTuple):
    """Neighbouring windows of one text, by their columns."""

    ids: np.ndarray
    versions: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    hashes: np.ndarray
    checks: np.ndarray
    anchors: np.ndarray
    lefts: np.ndarray  # bytes to the left of the anchor, 0 if no window has them all
    rights: np.ndarray

    def take(self, rows: np.ndarray) -> _Runs:
        return _Runs(*[column[rows] for column in self])


def _parts(batch: pa.RecordBatch, part_bytes: int) -> Iterator[_Part]:
    ids = batch.column("doc_id").to_numpy()
    versions = np.array([zlib.crc32(text.as_buffer() or b"") for text in batch.column("text")], np.int64)
    for piece in pieces(batch.column("text"), part_bytes):
        texts = slice(piece.start, piece.start + len(piece.offsets) - 1)
        for cut in range(0, max(1, len(piece.data) - WINDOW + 1), part_bytes):
            data = piece.data[cut : cut + part_bytes + WINDOW - 1]
            if len(data) >= WINDOW:
                owner = np.repeat(np.arange(len(piece.offsets) - 1), np.diff(np.clip(piece.offsets - cut, 0, len(data))))
                yield _Part(data, ids[texts], versions[texts], piece.offsets[:-1] - cut, owner, piece.start)


class _Hashes:
    """Hashes of any stretch of a part."""

    def __init__(self, data: np.ndarray):
        self.sums = prefix_sums(data)
        at = np.arange(len(data) - SHORT + 1)
        self.short = window_hashes(self.sums, at, at + SHORT)
        self.totals = np.append(np.uint64(0), np.cumsum(self.short))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One hash of the bytes, and one of all short strings in them."""
        inner = mix(self.totals[ends - SHORT + 1] - self.totals[starts])
        return window_hashes(self.sums, starts, ends), (inner >> np.uint64(32)).astype(np.uint32)


def _anchors(short: np.ndarray) -> np.ndarray:
    """Place of the first least hash among every ``ANCHORS`` in a row."""
    least, width = (short & ~_POSITION) | np.arange(len(short), dtype=np.uint64), 1
    while width < ANCHORS:
        step = min(width, ANCHORS - width)
        least, width = np.minimum(least[: len(least) - step], least[step:]), width + step
    return (least & _POSITION).astype(np.int64)


def _text_runs(part: _Part) -> _Runs:
    """All windows of a part as runs with one anchor."""
    hashes, n = _Hashes(part.data), len(part.data) - WINDOW + 1
    anchors = _anchors(hashes.short)
    inside = part.owner[:n] == part.owner[WINDOW - 1 :]
    starts = np.flatnonzero(np.append(True, (anchors[1:] != anchors[:-1]) | (inside[1:] != inside[:-1])))
    ends = np.append(starts[1:], n)
    starts, ends = starts[inside[starts]], ends[inside[starts]]
    ends += WINDOW - 1
    anchor, text = anchors[starts], part.owner[starts]

    def side(first: np.ndarray, last: np.ndarray) -> np.ndarray:
        held = (first >= starts) & (last <= ends)
        h = window_hashes(hashes.sums, np.where(held, first, 0), np.where(held, last, 0)) >> np.uint64(48)
        return np.where(held, np.maximum(h, np.uint64(1)), np.uint64(0)).astype(np.uint16)

    return _Runs(
        part.ids[text], part.versions[text], starts - part.offsets[text], ends - starts - WINDOW + 1,
        *hashes.of(starts, ends), (mix(hashes.short[anchor]) >> np.uint64(32)).astype(np.uint32),
        side(anchor - SIDE, anchor + SHORT), side(anchor, anchor + SHORT + SIDE),
    )


def _single_windows(part: _Part, listed: pa.ListArray) -> _Runs:
    """The windows of the ``listed`` runs, each as a run of its own."""
    some = listed.slice(part.row, len(part.ids))
    text = np.repeat(np.arange(len(some)), some.value_lengths().to_numpy())
    runs = some.flatten()
    first = runs.field("start").to_numpy() + part.offsets[text]
    last = np.minimum(first + runs.field("windows").to_numpy(), len(part.data) - WINDOW + 1)
    first = np.maximum(first, 0)
    length = np.maximum(last - first, 0)
    at = np.arange(length.sum()) + np.repeat(first - np.cumsum(length) + length, length)
    text, none = np.repeat(text, length), np.zeros(len(at), np.uint16)
    return _Runs(
        part.ids[text], part.versions[text], at - part.offsets[text], np.ones(len(at), np.int64),
        *_Hashes(part.data).of(at, at + WINDOW), none.astype(np.uint32), none, none,
    )


def _settle(runs: _Runs) -> tuple[_Runs, _Runs]:
    """The earliest of equal runs, and all later ones."""
    runs = runs.take(np.lexsort((runs.starts, runs.versions, runs.ids, runs.checks, runs.hashes)))
    new = np.append(True, (runs.hashes[1:] != runs.hashes[:-1]) | (runs.checks[1:] != runs.checks[:-1]))[: len(runs.ids)]
    holder = np.flatnonzero(new)[np.cumsum(new) - 1]
    # Rows that repeat a document have runs at the same place.
    later = np.any([column != column[holder] for column in runs[:3]], axis=0)
    return runs.take(new), runs.take(later)


def _packed(runs: _Runs, state: int, bucket: np.ndarray) -> Iterator[tuple]:
    order = np.lexsort((runs.starts, runs.versions, runs.ids, bucket))
    runs, bucket = runs.take(order), bucket[order]
    edges = np.append(np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])[: len(bucket)]), len(bucket))
    for a, b in zip(edges, edges[1:]):
        own = runs.take(slice(a, b))
        heads = np.flatnonzero(np.append(True, (own.ids[1:] != own.ids[:-1]) | (own.versions[1:] != own.versions[:-1])))
        columns = own._asdict() | {"ids": own.ids[heads], "versions": own.versions[heads], "runs": np.diff(np.append(heads, b - a))}
        kept = _PACKED if state == COMPARE else list(_PACKED)[:5]
        yield int(bucket[a]), state, *[planes(columns[c].astype(kind)) if c in kept else b"" for c, kind in _PACKED.items()]


def _send(buckets: int, part_bytes: int, common_runs: int):
    """Runs of all texts, or single windows where ``runs`` are listed, by bucket."""
    schema = pa.schema([("bucket", pa.int32()), ("state", pa.int32())] + [(name, pa.binary()) for name in _PACKED])

    def rows(runs: _Runs, single: bool) -> Iterator[tuple]:
        spread = lambda some: (some.hashes ^ mix(some.ids.view(np.uint64))) % np.uint64(buckets)
        home = lambda anchors: mix(anchors.astype(np.uint64)) % np.uint64(buckets)
        first, later = _settle(runs)
        yield from _packed(later, GONE, spread(later))
        if single:
            yield from _packed(first, COMPARE, first.hashes % np.uint64(buckets))
            return
        anchors, of, n = np.unique(first.anchors, return_inverse=True, return_counts=True)
        common = n > common_runs
        yield from _packed(first.take(common[of]), OPEN, spread(first.take(common[of])))
        yield from _packed(first.take(~common[of]), COMPARE, home(first.anchors[~common[of]]))
        for anchor, bucket in zip(anchors[common], home(anchors[common])):
            yield int(bucket), COMMON, *[anchor.tobytes() if name == "anchors" else b"" for name in _PACKED]

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[_Runs, bool]]:
        """Portions of the runs of all batches."""
        waiting, single = [], False
        for batch in batches:
            single = "runs" in batch.schema.names
            for part in _parts(batch, part_bytes):
                waiting.append(_single_windows(part, batch.column("runs")) if single else _text_runs(part))
                if sum(len(runs.ids) for runs in waiting) >= SETTLED_RUNS:
                    yield _Runs(*map(np.concatenate, zip(*waiting))), single
                    waiting = []
        if waiting:
            yield _Runs(*map(np.concatenate, zip(*waiting))), single

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for runs, single in found(batches):
            packed = list(rows(runs, single))
            if packed:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*packed), schema.types)], schema=schema)

    return run


def _unpacked(rows: pd.DataFrame) -> _Runs:
    columns = {
        name: np.concatenate([np.zeros(0, kind), *[from_planes(data, kind) for data in rows[name]]]) for name, kind in _PACKED.items()
    }
    runs = columns.pop("runs")
    return _Runs(**columns | {name: np.repeat(columns[name], runs) for name in ("ids", "versions")})


def _shared(anchors: np.ndarray, sides: np.ndarray) -> np.ndarray:
    """Which runs agree with another one in the anchor and the bytes beside it."""
    _, of, n = np.unique(anchors.astype(np.uint64) << np.uint64(16) | sides, return_inverse=True, return_counts=True)
    return (n[of] > 1) & (sides > 0)


def _compare(bucket: pd.DataFrame) -> pd.DataFrame:
    """Runs that go, and runs whose windows have to be compared singly."""
    state = bucket["state"]
    first, later = _settle(_unpacked(bucket[state == COMPARE]))
    common = np.frombuffer(b"".join(bucket["anchors"][state == COMMON]), np.uint32)
    unclear = _shared(first.anchors, first.lefts) | _shared(first.anchors, first.rights) | np.isin(first.anchors, common)
    found = [
        (later, True), (_unpacked(bucket[state == GONE]), True),
        (first.take(unclear), False), (_unpacked(bucket[state == OPEN]), False),
    ]
    return pd.concat([
        pd.DataFrame({"doc_id": r.ids, "version": r.versions, "start": r.starts, "windows": r.windows.astype(np.int64), "gone": gone})
        for r, gone in found
    ])


def repeated_spans(
    texts: DataFrame, bucket_bytes: int = BUCKET_BYTES, part_bytes: int = PART_BYTES, common_runs: int = COMMON_RUNS
) -> DataFrame:
    """``doc_id``, ``version`` and ``runs`` (first window and number of windows) that go.

    ``texts`` has ``doc_id``, ``version`` and ``text``, none of them null.
    ``part_bytes`` may be 2**23 at most.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    send = _send(1 + size // bucket_bytes, part_bytes, common_runs)

    def compared(rows: DataFrame, job: str) -> DataFrame:
        return stored(rows.mapInArrow(send, _PACKED_SCHEMA).groupBy("bucket").applyInPandas(_compare, _FOUND), job)

    def by_document(found: DataFrame) -> DataFrame:
        return found.groupBy("doc_id", "version").agg(F.collect_list(F.struct("start", "windows")).alias("runs"))

    whole = compared(texts.select("doc_id", "text"), "compared-runs")
    unclear = whole.where("not gone")
    some, _ = split_by_keys(texts, unclear)
    some = some.dropDuplicates(["doc_id", "version"]).join(by_document(unclear), ["doc_id", "version"])
    single = compared(some.select("doc_id", "text", "runs"), "compared-windows")
    return by_document(whole.where("gone").unionByName(single.where("gone")))


def _summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for text, runs in zip(batch.column("text"), batch.column("runs")):
            data = np.frombuffer(text.as_buffer() or b"", np.uint8)
            change = np.zeros(len(data) + 1, np.int32)
            if runs.is_valid:
                start, windows = (runs.values.field(name).to_numpy() for name in ("start", "windows"))
                np.add.at(change, start, 1)
                np.add.at(change, start + windows + WINDOW - 1, -1)
            gone = np.cumsum(change)[:-1] > 0
            n_spans = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + (len(gone) and gone[0]))
            out.append((len(data), int(gone.sum()), n_spans, hashlib.sha256(data[~gone].tobytes()).hexdigest()))
        columns = zip(*out) if out else [[]] * 4
        arrays = [pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 3 + [pa.string()])]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *arrays], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
        )


def summarise(documents: DataFrame, **sizes: int) -> DataFrame:
    """Per document: its bytes, how many go in how many spans, and a digest of the rest.

    ``sizes`` are those of ``repeated_spans``; they do not change the result.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("version", F.crc32(F.col("text").cast("binary")))
    runs = stored(repeated_spans(texts.where("doc_id is not null"), **sizes), "repeated-bytes")
    repeating, others = split_by_keys(texts, runs)
    found = repeating.join(runs, ["doc_id", "version"], "left").select("doc_id", "text", "runs")
    found = found.unionByName(others.select("doc_id", "text", F.lit(None).cast(runs.schema["runs"].dataType).alias("runs")))
    return found.mapInArrow(_summary, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def summarise_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The same for every document of the table folder."""
    return summarise(read(spark, folder, "documents"))
