"""Finds secrets in texts: keys of known form, and values hard to guess.

Three kinds have a known form: a long value ``assign``-ed to a name such as
``token`` or ``api_key``, an ``access`` key id, and a long ``hex`` string. A
fourth kind, ``guess``, is any value where a credential is expected (behind
``password is``, ``pwd:``, ``token =`` and the like) that would take at least
``LEAST_GUESSES`` guesses (see :mod:`thermoline.llm.guess_cost`). It finds what
has no known form, and tells real keys from placeholders among the others:
ordinary words in that place are cheap to guess.

How common a word is comes from the documents themselves. Only runs of letters
within the values in question are looked up, by a join with the term counts
of the whole corpus, so no word list has to fit into a task. Each distinct
value is judged once. Texts are read in two passes and never shuffled.

Spans count code points, ends exclusive. Those of known forms cover the whole
match, those of kind ``guess`` the value. Null texts count as empty; repeated
rows are searched alike; an empty table gives an empty result; other columns
do no harm.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoline.llm.batches import pieces
from thermoline.llm.guess_cost import guess_bits, pieces_of
from thermoline.llm.tables import read
from thermoline.llm.terms import split_terms
from thermoline.operators.joins import join_per_key
from thermoline.sources.tables import stored

KINDS = ("assign", "access", "hex", "guess")
LEAST_GUESSES = 1e10

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
# Where a credential is expected: the value has no space and no quote.
CONTEXT = re.compile(
    r"""(?<![a-z])(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|pin|api_?key|auth(?:_?key)?|private_?key)"""
    r"""["']?(?:\x20*(?::=|=>|[:=])\x20*|\x20+(?:is|ist|est|es)\x20+)["'`]?([^\s"'`]{4,})""",
    re.I | re.A,
)
# Every context has one of these, and looking for them is much faster.
HINTS = ("pass", "pwd", "secret", "token", "credential", "pin", "api", "auth", "private")

_SPAN = "struct<kind:int,start:long,end:long>"
_CANDIDATES = "array<struct<start:long,end:long,value:string>>"


def known_forms(text: str) -> list[tuple[int, int, int]]:
    """Kind, start and end of the secrets of known form."""
    spans = []
    low = text.lower()
    if any(name in low for name in ("passw", "secret", "token", "api")):
        spans += [(0, *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        spans += [(1, *m.span()) for m in ACCESS.finditer(text)]
    return spans + [(2, *m.span()) for m in HEX.finditer(text)]


def candidates(text: str) -> list[tuple[int, int, str]]:
    """Start, end and text of the values where a credential is expected."""
    low = text.lower()
    if not any(hint in low for hint in HINTS):
        return []
    found = []
    for match in CONTEXT.finditer(text):
        value = match[1].rstrip(".,;:!?)]}>")
        if value:
            found.append((match.start(1), match.start(1) + len(value), value))
    return found


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans, values = [], []
        for text in batch.column("text"):
            text = text.as_py()
            spans.append([{"kind": k, "start": a, "end": b} for k, a, b in known_forms(text)])
            values.append([{"start": a, "end": b, "value": v} for a, b, v in candidates(text)])
        span = pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64())])
        value = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("value", pa.string())])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(spans, pa.list_(span)), pa.array(values, pa.list_(value))],
            ["doc_id", "spans", "candidates"],
        )


def term_counts(texts: DataFrame) -> DataFrame:
    """``term`` and how often the texts have it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch.column("text")):
                counts = split_terms(piece).array().value_counts()
                yield pa.RecordBatch.from_arrays([counts.field(0).cast(pa.binary()).cast(pa.string()), counts.field(1)], ["term", "n"])

    return texts.select("text").mapInArrow(run, "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))


def _looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(value, term) for value in batch.column(0).to_pylist() for term in set(pieces_of(value))]
        columns = zip(*rows) if rows else ([], [])
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in columns], ["value", "term"])


def hard_values(values: DataFrame, texts: DataFrame, least_guesses: float = LEAST_GUESSES) -> DataFrame:
    """The rows of ``values`` (distinct ``value``) that are hard to guess.

    The more often ``texts`` have a word, the sooner it is tried.
    """
    terms = values.select("value").mapInArrow(_looked_up, "value string, term string")
    wanted = terms.select("term").distinct()
    counts = stored(term_counts(texts).join(wanted, "term"), "credential-words")
    most = counts.agg(F.max("n")).first()[0] or 1
    # A word's place in a list by frequency is about the most common one's
    # count over its own.
    bits = F.log2(F.lit(2.0 * most) / F.col("n")).alias("bits")
    words = terms.join(counts.select("term", bits), "term").groupBy("value").agg(F.collect_list(F.struct("term", "bits")).alias("words"))
    least = log2(least_guesses)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = batch.column("words").to_pylist()
            hard = [
                guess_bits(value, {w["term"]: w["bits"] for w in words or ()}) >= least
                for value, words in zip(batch.column("value").to_pylist(), known)
            ]
            yield batch.drop_columns(["words"]).filter(pa.array(hard, pa.bool_()))

    return values.join(words, "value", "left").select(*values.columns, "words").mapInArrow(run, values.schema)


def find_secrets(documents: DataFrame, least_guesses: float = LEAST_GUESSES) -> DataFrame:
    """``doc_id`` and its ``spans``: kind (place in ``KINDS``), start and end,
    sorted by start, then kind."""
    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    scanned = texts.mapInArrow(_scan, f"doc_id long, spans array<{_SPAN}>, candidates {_CANDIDATES}")
    scanned = stored(scanned.withColumn("row", F.monotonically_increasing_id()), "secret-candidates")
    places = stored(scanned.select("row", F.inline("candidates")), "credential-values")
    values = stored(places.groupBy("value").agg(F.count("*").alias("rows")), "distinct-credential-values")
    hard = join_per_key(places, hard_values(values, texts, least_guesses), "value", "rows")
    span = F.struct(F.lit(KINDS.index("guess")).alias("kind"), "start", "end")
    extra = hard.groupBy("row").agg(F.collect_list(span).alias("extra"))
    ordered = F.array_sort(
        F.concat("spans", F.coalesce("extra", F.array().cast(f"array<{_SPAN}>"))),
        lambda a, b: F.when(F.struct(a.start, a.kind) < F.struct(b.start, b.kind), -1).otherwise(1),
    )
    return scanned.join(extra, "row", "left").select("doc_id", ordered.alias("spans"))


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts, and the spans as text."""
    found = find_secrets(read(spark, folder, "documents"))
    known = F.filter("spans", lambda s: s.kind < KINDS.index("guess"))
    names = F.array(*map(F.lit, KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s.kind), s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, KINDS[:3]), F.sha2(listed(known).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )
