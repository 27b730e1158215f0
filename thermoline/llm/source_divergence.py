"""Audits how the sources of a language differ in the words they use.

The vocabulary of a language is every term that at least 30 of its documents
have. For each source the audit compares the smoothed share of each term with
the shares in the other sources, and lists the terms that the source uses
more than its language does.

Vocabularies can outgrow a task, so they are cut into ranges of terms, and
each range becomes a minimal acyclic transducer (see
:mod:`thermoline.llm.transducer`). All texts are streamed through them once
for each ``LOAD_BYTES`` of transducers, usually once in all. Terms are
handled by their place in byte order from then on, which also settles ties,
and only the reported ones are spelt out again.

Texts are counted where they are; only counts by source and term are
shuffled. Shares are whole numbers of billionths, from exact division.

Null texts, languages and sources count as empty ones, and an empty language
or source is one like any other. Repeated rows count each time; a language
without a vocabulary has pairs with a difference of 0; an empty table gives
an empty result; other columns do no harm.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermoline.llm.batches import pieces
from thermoline.llm.tables import read
from thermoline.llm.terms import split_terms
from thermoline.llm.transducer import Transducer
from thermoline.sources.tables import stored

LEAST_DOCUMENTS = 30
TOP_TERMS = 50
RANGE_TERMS = 1_000_000  # in one transducer
LOAD_BYTES = 64 << 20  # of transducers that go to the tasks at a time
BLOCK_TERMS = 4096  # whose shares are compared at a time
HELD_COUNTS = 1_000_000  # that a task adds up before it passes them on

# Smoothed share of a term in billionths, from its count ``n``, the count of
# all terms ``total`` and the size of the vocabulary ``terms``.
SHARE = "1 + CAST(1000000000 AS DECIMAL(10, 0)) * ({n} + 5) DIV ({total} + 5 * terms)"


def _share(n: str, total: str) -> Column:
    return F.expr(SHARE.format(n=n, total=total))


def document_frequencies(documents: DataFrame) -> DataFrame:
    """``lang``, ``term`` (UTF-8) and the number of documents that have it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = batch.column("lang").dictionary_encode()
            codes = languages.indices.to_numpy()
            for piece in pieces(batch.column("text")):
                terms = split_terms(piece)
                found = terms.array().dictionary_encode()
                n = max(len(found.dictionary), 1)
                once = np.unique(terms.text * n + found.indices.to_numpy())
                kinds, counts = np.unique(codes[piece.start + once // n] * n + once % n, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [
                        languages.dictionary.take(pa.array(kinds // n)).cast(pa.string()),
                        found.dictionary.take(pa.array(kinds % n)).cast(pa.binary()),
                        pa.array(counts),
                    ],
                    ["lang", "term", "documents"],
                )

    rows = documents.select("lang", "text").mapInArrow(run, "lang string, term binary, documents long")
    return rows.groupBy("lang", "term").agg(F.sum("documents").alias("documents"))


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One transducer for each language of a partition of sorted terms."""
    rows = ((lang, term) for batch in batches for lang, term in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
    for lang, own in groupby(rows, key=lambda row: row[0]):
        words = [term for _, term in own]
        automaton = Transducer.build(words).to_bytes()
        yield pa.RecordBatch.from_pylist([
            {"lang": lang, "first": words[0], "terms": len(words), "bytes": len(automaton), "automaton": automaton}
        ])


def vocabulary(documents: DataFrame, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """Transducers of the terms of each language, by ranges of terms.

    ``base`` is the number of terms of the language before a range.
    """
    kept = stored(document_frequencies(documents).where(F.col("documents") >= least).select("lang", "term"), "kept-terms")
    ranges = 1 + kept.count() // RANGE_TERMS
    ordered = kept.repartitionByRange(ranges, "lang", "term").sortWithinPartitions("lang", "term")
    built = ordered.mapInArrow(_build, "lang string, first binary, terms long, bytes long, automaton binary")
    earlier = Window.partitionBy("lang").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (built := stored(built, "term-transducers")).select(
        "lang", "first", F.coalesce(F.sum("terms").over(earlier), F.lit(0)).alias("base")
    )
    return built.join(sizes, ["lang", "first"])


def _loads(automata: DataFrame) -> Iterator[list[tuple[str, int, bytes]]]:
    """Language, base and transducer of all ranges, ``LOAD_BYTES`` at a time."""
    sizes = automata.select("lang", "base", "bytes").orderBy("lang", "base").collect()
    loads: list[list] = []
    room = 0
    for row in sizes:
        if row["bytes"] > room or not loads:
            loads.append([])
            room = LOAD_BYTES
        loads[-1].append(row)
        room -= row["bytes"]
    for load in loads:
        first, last = (F.struct(F.lit(r["lang"]).alias("lang"), F.lit(r["base"]).alias("base")) for r in (load[0], load[-1]))
        rows = automata.where(F.struct("lang", "base").between(first, last)).select("lang", "base", "automaton")
        yield [(row["lang"], row["base"], bytes(row["automaton"])) for row in rows.collect()]


def _opened(load: list[tuple[str, int, bytes]]) -> dict[str, list[tuple[int, Transducer]]]:
    opened: dict[str, list[tuple[int, Transducer]]] = {}
    for lang, base, data in load:
        opened.setdefault(lang, []).append((base, Transducer.from_bytes(data)))
    return opened


class _Counts:
    """Counts by group and term, added up within a task."""

    def __init__(self) -> None:
        self.groups: dict[tuple[str, str], int] = {}
        self.keys: list[np.ndarray] = []
        self.counts: list[np.ndarray] = []
        self.size = 0

    def add(self, groups: np.ndarray, ordinals: np.ndarray) -> None:
        keys, counts = np.unique(groups << 40 | ordinals, return_counts=True)
        self.keys.append(keys)
        self.counts.append(counts)
        self.size += len(keys)
        if self.size > 2 * HELD_COUNTS:
            self._combine()

    def _combine(self) -> None:
        keys, place = np.unique(np.concatenate(self.keys), return_inverse=True)
        totals = np.zeros(len(keys), np.int64)
        np.add.at(totals, place, np.concatenate(self.counts))
        self.keys, self.counts, self.size = [keys], [totals], len(keys)

    def take(self) -> pa.RecordBatch:
        """Everything so far, which is then forgotten."""
        if self.keys:
            self._combine()
        keys = np.concatenate([*self.keys, np.zeros(0, np.int64)])
        counts = np.concatenate([*self.counts, np.zeros(0, np.int64)])
        names, at = list(self.groups), pa.array(keys >> 40)
        arrays = [pa.array([name[i] for name in names], pa.string()).take(at) for i in (0, 1)]
        self.__init__()
        return pa.RecordBatch.from_arrays(
            [*arrays, pa.array(keys & ((1 << 40) - 1)), pa.array(counts)], ["lang", "source", "term", "n"]
        )


def _recount(load: list[tuple[str, int, bytes]]):
    """Streams texts through the transducers of their language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automata, counts = _opened(load), _Counts()
        for batch in batches:
            languages, sources = batch.column("lang").to_pylist(), batch.column("source").to_pylist()
            for piece in pieces(batch.column("text")):
                rows = range(piece.start, piece.start + len(piece.offsets) - 1)
                group = np.array([counts.groups.setdefault((languages[i], sources[i]), len(counts.groups)) for i in rows], np.int64)
                terms = split_terms(piece)
                of_text = np.array([languages[i] for i in rows], object)
                for lang in set(of_text) & automata.keys():
                    own = np.flatnonzero((of_text == lang)[terms.text])
                    for base, automaton in automata[lang]:
                        places = automaton.ordinals(terms.data, terms.offsets[own], terms.offsets[own + 1])
                        listed = places >= 0
                        counts.add(group[terms.text[own[listed]]], places[listed] + base)
                if counts.size > HELD_COUNTS:
                    yield counts.take()
        yield counts.take()

    return run


def _spell(load: list[tuple[str, int, bytes]]):
    """Replaces terms' numbers by the terms, for those that ``load`` has."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automata = _opened(load)
        for batch in batches:
            rows, words = [], []
            for i, (lang, term) in enumerate(zip(batch.column("lang").to_pylist(), batch.column("term").to_pylist())):
                for base, automaton in automata.get(lang, ()):
                    if base <= term < base + automaton.size():
                        rows.append(i)
                        words.append(automaton.word(term - base).decode())
            kept = batch.drop_columns(["term"]).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(words, pa.string())], [*kept.schema.names, "item"])

    return run


def _differences(counted: pd.DataFrame, groups: pd.DataFrame) -> pd.DataFrame:
    """Summed differences of shares between the sources, over a block of terms."""
    groups = groups.sort_values("source", ignore_index=True)
    terms = int(min(BLOCK_TERMS, groups["terms"][0] - groups["block"][0] * BLOCK_TERMS))
    shares = np.repeat(groups["absent"].to_numpy()[:, None], terms, axis=1)
    row = pd.Index(groups["source"]).get_indexer(counted["source"])
    shares[row, counted["term"] % BLOCK_TERMS] = counted["share"]
    out = []
    for i, source in enumerate(groups["source"][:-1]):
        sums = np.abs(shares[i + 1 :] - shares[i]).sum(axis=1)
        out.append(pd.DataFrame({"lang": groups["lang"][0], "source": source, "item": groups["source"][i + 1 :], "value": sums}))
    return pd.concat(out) if out else pd.DataFrame({"lang": [], "source": [], "item": [], "value": []})


def audit(documents: DataFrame, least: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    Part ``pair`` has the summed difference to every other source of the
    language, part ``term`` the ``top`` terms that a source uses more than its
    language does.
    """
    texts = documents.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    automata = vocabulary(texts, least)
    loads = lambda: _loads(automata)
    counted = reduce(DataFrame.unionByName, [
        texts.mapInArrow(_recount(load), "lang string, source string, term long, n long") for load in loads()
    ] or [texts.limit(0).select("lang", "source", F.lit(0).cast("long").alias("term"), F.lit(0).cast("long").alias("n"))])
    counts = stored(counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n")), "term-counts")

    sizes = automata.groupBy("lang").agg(F.sum("terms").alias("terms"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = (
        texts.select("lang", "source").distinct()
        .join(sizes, "lang", "left").join(totals, ["lang", "source"], "left")
        .select("lang", "source", F.coalesce("terms", F.lit(0)).alias("terms"), F.coalesce("total", F.lit(0)).alias("total"))
        .withColumn("whole", F.sum("total").over(Window.partitionBy("lang")))
    )
    groups = stored(groups, "source-totals")
    shares = (
        counts.withColumn("everywhere", F.sum("n").over(Window.partitionBy("lang", "term")))
        .join(groups, ["lang", "source"])
        .select("lang", "source", "term", _share("n", "total").alias("share"), _share("everywhere", "whole").alias("usual"))
    )
    shares = stored(shares, "term-shares")

    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "term")
    leading = (
        shares.where("share > usual")
        .select("lang", "source", "term", (F.col("share") - F.col("usual")).alias("value"))
        .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top)
    )
    leading = stored(leading, "leading-terms")
    spelt = [leading.mapInArrow(_spell(load), "lang string, source string, value long, rank int, item string") for load in loads()]

    blocks = F.sequence(F.lit(0).cast("long"), F.greatest(F.ceil(F.col("terms") / BLOCK_TERMS) - 1, F.lit(0)))
    # An empty vocabulary has no share to compare, and no total to divide by.
    absent = F.when(F.col("terms") > 0, F.expr(SHARE.format(n="0", total="total"))).otherwise(0)
    dealt = groups.select("lang", "source", "terms", absent.alias("absent"), F.explode(blocks).alias("block"))
    placed = shares.select("lang", "source", "term", "share", F.floor(F.col("term") / BLOCK_TERMS).alias("block"))
    sums = (
        placed.groupBy("lang", "block").cogroup(dealt.groupBy("lang", "block"))
        .applyInPandas(_differences, "lang string, source string, item string, value long")
        .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    )
    both = F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item")))
    pairs = (
        sums.select("lang", F.inline(both), "value")
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")))
    )
    columns = lambda df, part: df.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")
    return reduce(DataFrame.unionByName, [columns(pairs, "pair"), *[columns(df, "term") for df in spelt]])


def audit_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of the ``documents`` table."""
    return audit(read(spark, folder, "documents"))
