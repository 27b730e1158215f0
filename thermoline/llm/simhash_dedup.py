"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A document's fingerprint has 64 bits: each is the majority vote of the
hashes of its word shingles. Documents whose fingerprints differ in at most
``max_bits`` bits are linked, and each document gets the smallest ``doc_id``
it can reach over links.

All documents with one fingerprint form one class from the start, so exact
copies cost nothing further. The search over classes is exact:

* A vantage-point tree, built from a bounded sample of the fingerprints, splits the
  fingerprints into shards by their Hamming distance from a vantage point.
  Every fingerprint lives in one shard, and is also sent as a query to the
  shards that its ball of ``max_bits`` overlaps (triangle inequality).
* Within a shard the same splitting goes on until blocks are small enough to
  compare directly.
* A shard reports a spanning forest of its links, at most one link a
  fingerprint, so a group of thousands of near copies never becomes pairs.

Components are then found by repeatedly hooking every class to the smallest
neighbour it knows, with each round written out; only links are shuffled.

Null texts count as empty, and texts without words have fingerprint zero.
Repeated rows share a class. A row without a ``doc_id`` gets the component
of its class. An empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoline.llm.tables import read, split_by_keys
from thermoline.sources.tables import stored

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42

SHARD_FINGERPRINTS = 20_000  # that live in one shard of the search
LEAST_SHARDS = 16
SAMPLE_PER_SHARD = 32  # fingerprints from which the tree of shards is built
BLOCK = 512  # fingerprints that are compared directly

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit SimHash of one text.

    Shingles are runs of ``shingle_words`` words with A-Z in lower case,
    hashed by XXH64; a shorter text is one shingle.
    """
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    last = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*[words[i : i + last] for i in range(min(shingle_words, len(words)))]))
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], "<u8")
    votes = np.zeros(64, np.int64)
    for start in range(0, last, 1 << 16):
        part = hashes[start : start + (1 << 16)]
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > last, bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and the ``fingerprint`` (long) of its ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = pa.array([fingerprint(t.as_py(), shingle_words) for t in batch.column("text")], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), prints], ["doc_id", "fingerprint"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def _distance(points: np.ndarray, vantage: np.uint64) -> np.ndarray:
    return np.bitwise_count(points ^ vantage)


def _split(points: np.ndarray) -> tuple[np.uint64, int] | None:
    """A vantage point and the radius that halves the points, if any does."""
    vantage = points[len(points) // 2]
    distance = np.sort(_distance(points, vantage))
    radius = int(distance[(len(points) - 1) // 2])
    if radius == distance[-1]:
        radius -= 1
    return (vantage, radius) if distance[0] <= radius else None


def shard_tree(sample: np.ndarray, depth: int) -> list:
    """Nested ``[vantage, radius, inner, outer]`` nodes; empty where a shard is."""
    split = _split(sample) if depth and len(sample) > 1 else None
    if split is None:
        return []
    inner = _distance(sample, split[0]) <= split[1]
    return [*split, shard_tree(sample[inner], depth - 1), shard_tree(sample[~inner], depth - 1)]


def _visits(tree: list, points: np.ndarray, rows: np.ndarray, bits: int, path: int = 1) -> Iterator[tuple[int, np.ndarray]]:
    """Shards whose part of space the balls of ``bits`` around points reach."""
    if not tree:
        yield path, rows
        return
    vantage, radius, inner, outer = tree
    distance = _distance(points[rows], vantage).astype(np.int64)
    yield from _visits(inner, points, rows[distance <= radius + bits], bits, 2 * path)
    yield from _visits(outer, points, rows[distance > radius - bits], bits, 2 * path + 1)


class Forest:
    """Disjoint sets of rows; a set is known by its smallest row."""

    def __init__(self, n: int):
        self.parent = np.arange(n)

    def find(self, rows: np.ndarray) -> np.ndarray:
        roots = self.parent[rows]
        while np.any((up := self.parent[roots]) != roots):
            roots = up
        self.parent[rows] = roots
        return roots

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = self.find(a), self.find(b)
            apart = a != b
            a, b = a[apart], b[apart]
            np.minimum.at(self.parent, np.maximum(a, b), np.minimum(a, b))


def _link_near(points: np.ndarray, members: np.ndarray, queries: np.ndarray, bits: int, forest: Forest) -> None:
    """Link every query row to all member rows within ``bits``."""
    if not len(members) or not len(queries):
        return
    split = _split(points[members]) if len(members) > BLOCK else None
    if split is None:
        for i in range(0, len(members), BLOCK):
            block = members[i : i + BLOCK]
            for j in range(0, len(queries), BLOCK):
                some = queries[j : j + BLOCK]
                near = np.bitwise_count(points[some][:, None] ^ points[block][None, :]) <= bits
                q, m = np.nonzero(near)
                forest.link(some[q], block[m])
        return
    vantage, radius = split
    of_members = _distance(points[members], vantage).astype(np.int64)
    of_queries = _distance(points[queries], vantage).astype(np.int64)
    _link_near(points, members[of_members <= radius], queries[of_queries <= radius + bits], bits, forest)
    _link_near(points, members[of_members > radius], queries[of_queries > radius - bits], bits, forest)


def near_links(classes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` that connect all ``fingerprint`` values within reach.

    ``classes`` has each fingerprint once. Two of them are connected by the
    links exactly if steps of at most ``max_bits`` bits lead from one to the
    other.
    """
    shards = max(LEAST_SHARDS, classes.count() / SHARD_FINGERPRINTS)
    depth = math.ceil(math.log2(shards))
    sample = classes.orderBy(F.xxhash64("fingerprint")).limit(SAMPLE_PER_SHARD << depth).toPandas()
    tree = shard_tree(sample["fingerprint"].to_numpy(np.int64).view(np.uint64), depth)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("fingerprint").to_numpy()
            points, rows = values.view(np.uint64), np.arange(len(values))
            home = np.zeros(len(values), np.int64)
            for shard, own in _visits(tree, points, rows, 0):
                home[own] = shard
            for shard, near in _visits(tree, points, rows, max_bits):
                # Of two shards, the one with the larger number compares.
                near = near[home[near] <= shard]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(near), shard)), pa.array(values[near]), pa.array(home[near] == shard)],
                    ["shard", "fingerprint", "lives_here"],
                )

    def compare(shard: pd.DataFrame) -> pd.DataFrame:
        values = shard["fingerprint"].to_numpy(np.int64)
        forest, rows = Forest(len(values)), np.arange(len(values))
        _link_near(values.view(np.uint64), np.flatnonzero(shard["lives_here"]), rows, max_bits, forest)
        roots = forest.find(rows)
        return pd.DataFrame({"a": values[roots != rows], "b": values[roots[roots != rows]]})

    sent = classes.select("fingerprint").mapInArrow(send, "shard long, fingerprint long, lives_here boolean")
    return sent.groupBy("shard").applyInPandas(compare, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links`` but the roots themselves.

    Alternates between pointing each node's larger neighbours, and then its
    smaller ones, at the smallest node in sight, until nothing changes. The
    links form stars then. Rounds grow with the logarithm of a component's
    size.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least"))
        least = least.select("node", F.least("node", "least").alias("least"))
        larger = both.where("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        larger = stored(larger.distinct(), "links")
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "node").where("root != least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        edges = stored(smaller.unionByName(least.withColumnRenamed("least", "root")).distinct(), "links")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if now == before:
            return edges
        before = now


def find_near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` of each document."""
    prints = stored(fingerprints(documents, shingle_words), "fingerprints")
    classes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprint-classes")
    roots = components(near_links(classes, max_bits)).withColumnRenamed("node", "fingerprint")
    rooted = classes.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    first = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    known = rooted.join(first, "root").select("fingerprint", "component_id")
    return prints.join(known, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_first(documents: DataFrame) -> DataFrame:
    """One document of each group of near duplicates, with all its columns.

    Rows without a ``doc_id`` stay, and so do rows that repeat the kept one.
    """
    later = find_near_duplicates(documents).where("doc_id != component_id").select("doc_id").distinct()
    later = stored(later, "later-copies")
    suspects, others = split_by_keys(documents, later)
    return others.unionByName(suspects.join(later, "doc_id", "left_anti").select(*[f"`{c}`" for c in documents.columns]))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of every document of the table folder."""
    found = find_near_duplicates(read(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
