"""Removes long word sequences that an earlier document already has.

A word goes when it lies in a run of ``min_words`` words that also stands in
a document with a smaller ``doc_id``. Runs are judged on the input texts, not
on what is left of them.

The work is done by suffix automata, each built from one reference document
and used in the task that holds it: the documents that may share a run with
the reference are streamed through its automaton, which gives the longest
match ending at every word. To know which documents to stream where, hashes
of all windows of ``min_words`` words are compared first, in buckets of
bounded size; they only propose pairs, and no shared run can escape them.
A window's bucket follows from its anchor, a shorter group of its words that
neighbouring windows mostly share, so a pair of documents is proposed once for
each stretch that they share and not once for each window. Anchors with very
many windows, such as those of a line that a third of all documents have, are
found in a sample and spread over all buckets. Where a window is compared has
no influence on the result.

Each proposal leads from a document to one earlier holder of the window.
Within a batch of documents only the earliest holder is sent on, so a window
that a third of all documents share costs one entry per batch, and its links
form a shallow tree and not all pairs. A reference with many documents to
check is given to several tasks.

Null texts count as empty. Rows without a ``doc_id`` neither lose words nor
serve as references. Rows that repeat a ``doc_id`` do not affect each other.
An empty table gives an empty result; other columns are left alone.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoline.llm.batches import from_planes, mix, pieces, planes, prefix_sums, split_words, window_hashes
from thermoline.llm.tables import read, split_by_keys
from thermoline.sources.tables import stored

MIN_WORDS = 50
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
BUCKET_BYTES = 32 << 20  # text whose windows one task compares at a time
SAMPLE_BYTES = 64 << 20  # text in which anchors with many windows are looked for
LEAST_COMMON = 200  # windows that such an anchor has in the sample at least
DOCUMENTS_PER_REFERENCE = 2000  # streamed through one copy of an automaton

_PROPOSALS = "bucket int, ids binary, runs binary, hashes binary, later binary, earlier binary"


class SuffixAutomaton:
    """All substrings of one sequence of words."""

    def __init__(self, words: list[bytes]):
        self.next: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        last = 0
        for word in words:
            last = self._extend(last, word)

    def _add(self, length: int, link: int, following: dict[bytes, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(following)
        return len(self.next) - 1

    def _extend(self, last: int, word: bytes) -> int:
        new = self._add(self.length[last] + 1, 0, {})
        state = last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            target = self.next[state][word]
            if self.length[target] != self.length[state] + 1:
                copy = self._add(self.length[state] + 1, self.link[target], dict(self.next[target]))
                self.link[target] = copy
                while state >= 0 and self.next[state].get(word) == target:
                    self.next[state][word] = copy
                    state = self.link[state]
                target = copy
            self.link[new] = target
        return new

    def spans(self, words: list[bytes], least: int) -> list[tuple[int, int]]:
        """Maximal runs of ``words`` covered by matches of ``least`` or more."""
        found: list[tuple[int, int]] = []
        state = matched = 0
        for i, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                matched += 1
            if matched >= least:
                start = i + 1 - matched
                while found and found[-1][1] >= start:
                    start = min(start, found.pop()[0])
                found.append((start, i + 1))
        return found


class _Windows(NamedTuple):
    """The windows of one piece of a batch, ordered by hash, then document."""

    hashes: np.ndarray
    anchors: np.ndarray
    ids: np.ndarray  # documents they stand in


def _anchors(groups: np.ndarray, span: int) -> np.ndarray:
    """The least of each ``span`` neighbouring group hashes."""
    least, width = groups, 1
    while width < span:
        step = min(width, span - width)
        least, width = np.minimum(least[: len(least) - step], least[step:]), width + step
    return least


def _windows(batch: pa.RecordBatch, min_words: int) -> Iterator[_Windows]:
    group = (min_words + 1) // 2
    all_ids = batch.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)
    for piece in pieces(batch.column("text")):
        words = split_words(piece)
        n = len(words.starts) - min_words + 1
        if n < 1:
            continue
        at = np.flatnonzero(words.text[:n] == words.text[min_words - 1 :])
        sums = prefix_sums(words.data)
        h = window_hashes(sums, words.starts[at], words.ends[at + min_words - 1])
        groups = window_hashes(sums, words.starts[: len(words.starts) - group + 1], words.ends[group - 1 :])
        anchors = _anchors(groups, min_words - group + 1)[at]
        ids = all_ids[piece.start + words.text[at]]
        order = np.lexsort((ids, h)) if np.any(ids[1:] < ids[:-1]) else np.argsort(h, kind="stable")
        yield _Windows(h[order], anchors[order], ids[order])


def _heads(h: np.ndarray) -> np.ndarray:
    """Marks the first of each run of equal hashes."""
    return np.append(True, h[1:] != h[:-1])[: len(h)]


def _count_anchors(min_words: int):
    """How many different windows each anchor of a piece has."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in _windows(batch, min_words):
                anchors, n = np.unique(found.anchors[_heads(found.hashes)], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(anchors.view(np.int64)), pa.array(n)], ["anchor", "n"])

    return run


def _common_anchors(documents: DataFrame, min_words: int, size: int, buckets: int) -> np.ndarray:
    """Anchors that would fill a good part of a bucket, in ascending order.

    There are never more of them than ``SAMPLE_BYTES / LEAST_COMMON``.
    """
    if buckets == 1:
        return np.zeros(0, np.uint64)
    sample = documents.sample(min(1.0, SAMPLE_BYTES / size), seed=1)
    counts = sample.mapInArrow(_count_anchors(min_words), "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))
    limit = max(LEAST_COMMON, min(size, SAMPLE_BYTES) // (32 * buckets))  # a window for about 8 bytes, a quarter of a bucket
    common = counts.where(F.col("n") > limit).select("anchor").toPandas()["anchor"]
    return np.sort(common.to_numpy(np.int64).view(np.uint64))


def _proposals(min_words: int, buckets: int, common: np.ndarray):
    """Window hashes by bucket, and links between documents of one piece."""

    def packed(h: np.ndarray, anchors: np.ndarray, ids: np.ndarray, pairs: np.ndarray) -> Iterator[tuple]:
        bucket = mix(np.where(np.isin(anchors, common), h, anchors)) % np.uint64(buckets)
        order = np.argsort(bucket, kind="stable")
        edges = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
        for b in np.flatnonzero(np.diff(edges)):
            rows = order[edges[b] : edges[b + 1]]
            rows = rows[np.argsort(ids[rows], kind="stable")]
            held, runs = np.unique(ids[rows], return_counts=True)
            yield int(b), planes(held), planes(runs.astype(np.uint32)), h[rows].tobytes(), b"", b""
        if len(pairs):
            yield int(pairs[0, 0] % buckets), b"", b"", b"", pairs[:, 0].tobytes(), pairs[:, 1].tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("bucket", pa.int32())] + [
            (name, pa.binary()) for name in ("ids", "runs", "hashes", "later", "earlier")
        ])
        for batch in batches:
            for h, anchors, ids in _windows(batch, min_words):
                first = _heads(h)
                holder = ids[first][np.cumsum(first) - 1]
                later = ids != holder
                pairs = np.unique(np.column_stack([ids[later], holder[later]]), axis=0)
                rows = list(packed(h[first], anchors[first], ids[first], pairs))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema
                ) if rows else pa.RecordBatch.from_pylist([], schema)

    return run


def _compare(bucket: pd.DataFrame) -> pd.DataFrame:
    """Links that the packed windows of a bucket give."""
    plain = {c: [from_planes(data, kind).tobytes() for data in bucket[c]] for c, kind in (("ids", np.int64), ("runs", np.uint32))}
    return _earliest_holders(bucket.assign(**plain))


def _earliest_holders(bucket: pd.DataFrame) -> pd.DataFrame:
    """Pairs (later document, earliest document) that share a window."""

    def joined(column: str, kind) -> np.ndarray:
        return np.frombuffer(b"".join(bucket[column]), kind)

    ids = np.repeat(joined("ids", np.int64), joined("runs", np.uint32))
    h = joined("hashes", np.uint64)
    order = np.argsort(ids, kind="stable")
    order = order[np.argsort(h[order], kind="stable")]
    ids, h = ids[order], h[order]
    first = _heads(h)
    holder = ids[first][np.cumsum(first) - 1] if len(h) else ids
    later = ids != holder
    pairs = np.column_stack([
        np.concatenate([ids[later], joined("later", np.int64)]),
        np.concatenate([holder[later], joined("earlier", np.int64)]),
    ])
    return pd.DataFrame(np.unique(pairs, axis=0), columns=["later", "earlier"])


def candidate_pairs(documents: DataFrame, min_words: int = MIN_WORDS, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """``(later, earlier)``: each document with earlier holders of its windows.

    Every window of a document that an earlier one has stands in at least one
    of the earlier documents it is paired with. A few pairs may share nothing.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + size // bucket_bytes
    texts = documents.select("doc_id", "text")
    common = _common_anchors(texts, min_words, size, buckets)
    proposals = texts.mapInArrow(_proposals(min_words, buckets, common), _PROPOSALS)
    return proposals.groupBy("bucket").applyInPandas(_compare, "later long, earlier long").distinct()


def _version(text: bytes) -> int:
    """Tells apart texts that share a ``doc_id``."""
    return zlib.crc32(text)


def _stream(min_words: int):
    """Runs each document through the automata of the reference before it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, automata = None, []
        for batch in batches:
            out = []
            for earlier, part, later, text in zip(*[c.to_pylist() for c in batch.columns]):
                body = text.encode()
                if current != (earlier, part):
                    current, automata = (earlier, part), []
                if later is None:
                    automata.append(SuffixAutomaton(body.split()))
                    continue
                for automaton in automata:
                    for start, end in automaton.spans(body.split(), min_words):
                        out.append((later, _version(body), start, end))
            columns = zip(*out) if out else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "version", "start", "end"])

    return run


def repeated_spans(documents: DataFrame, min_words: int = MIN_WORDS, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """``doc_id`` and its ``spans`` (version of the text, first word, end)."""
    texts = documents.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = stored(candidate_pairs(texts, min_words, bucket_bytes), "shared-window-pairs")
    # References with many documents to check get several parts.
    parts = pairs.groupBy("earlier").agg(F.ceil(F.count("*") / DOCUMENTS_PER_REFERENCE).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("later"), F.col("parts")).cast("int").alias("part")
    streamed = pairs.join(parts, "earlier").select("earlier", part, "later")
    references = parts.select("earlier", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    wanted = streamed.select("earlier", "part", "later", F.col("later").alias("doc_id")).unionByName(
        references.select("earlier", "part", F.lit(None).cast("long").alias("later"), F.col("earlier").alias("doc_id"))
    )
    wanted_texts, _ = split_by_keys(texts, pairs.select(F.explode(F.array("earlier", "later")).alias("doc_id")))
    rows = (
        wanted.join(wanted_texts, "doc_id").select("earlier", "part", "later", "text")
        .repartition("earlier", "part")
        .sortWithinPartitions("earlier", "part", F.col("later").asc_nulls_first())
    )
    spans = rows.mapInArrow(_stream(min_words), "doc_id long, version long, start long, end long")
    return spans.groupBy("doc_id").agg(F.collect_list(F.struct("version", "start", "end")).alias("spans"))


def _kept(words: list[bytes], text: bytes, spans: list[dict] | None) -> np.ndarray:
    """Which words stay."""
    kept = np.ones(len(words), bool)
    for span in spans or ():
        if span["version"] == _version(text):
            kept[span["start"] : span["end"]] = False
    return kept


def _summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
            body = text.encode()
            words = body.split()
            n = len(words)
            if spans:
                words = [w for w, stays in zip(words, _kept(words, body, spans)) if stays]
            out.append((n, n - len(words), hashlib.sha256(b" ".join(words)).hexdigest()))
        columns = zip(*out) if out else [[]] * 3
        arrays = [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *arrays], ["doc_id", "n_words", "n_removed", "kept_sha256"])


def with_spans(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id``, ``text`` (null as empty) and the ``spans`` to remove."""
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return _with_spans(texts, repeated_spans(documents, min_words), "spans")


def _with_spans(documents: DataFrame, spans: DataFrame, name: str) -> DataFrame:
    """``documents`` with their ``spans`` as ``name``, null where there are none."""
    spans = stored(spans, "repeated-spans")
    repeating, others = split_by_keys(documents, spans)
    spans = spans.select(F.col("doc_id").alias("__spans_of"), F.col("spans").alias(name))
    joined = repeating.join(spans, F.col("doc_id") == F.col("__spans_of"), "left").drop("__spans_of")
    return joined.unionByName(others.withColumn(name, F.lit(None).cast(joined.schema[name].dataType)))


def summarise_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, how many go, and a digest of those that stay."""
    documents = with_spans(read(spark, folder, "documents").select("doc_id", "text"))
    return documents.mapInArrow(_summary, "doc_id long, n_words long, n_removed long, kept_sha256 string")


def remove_repeats(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``documents`` without the repeated words; all else of a text stays.

    The white space behind a removed word goes with it. A document that is
    repeated as a whole keeps its row, with an empty text.
    """
    joined = _with_spans(documents, repeated_spans(documents, min_words), "__spans")
    names, text_at = documents.columns, documents.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = batch.columns
            texts = columns[text_at].to_pylist()
            for i, spans in enumerate(columns[-1].to_pylist()):
                if spans and texts[i]:
                    body = texts[i].encode()
                    starts = [m.start() for m in _WORD.finditer(body)] + [len(body)]
                    stays = _kept(starts[:-1], body, spans)
                    parts = [body[a:b] for a, b, stay in zip(starts, starts[1:], stays) if stay]
                    texts[i] = (body[: starts[0]] + b"".join(parts)).decode()
            columns[text_at] = pa.array(texts, columns[text_at].type)
            yield pa.RecordBatch.from_arrays(columns[:-1], names)

    return joined.mapInArrow(run, documents.schema)
