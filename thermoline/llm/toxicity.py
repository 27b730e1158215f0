"""Scores toxicity after undoing disguised spelling.

Disguise is treated as a noisy channel: a letter may have been written as a
look-alike (``1`` for i or l), repeated, or set apart by spaces. Every
suspicious word becomes a lattice of the letters it may stand for, and the
Viterbi path under a character language model is taken as the restored word.
The model's counts come from the words of all documents.

Restored texts are scored by their words and word beginnings. For each of
these the labelled documents tell how likely a text that has it is toxic,
shrunk towards the overall share where there is little evidence, and a
document gets its strongest sign's probability.

Null and empty texts have no signs and get the lowest score. Repeated rows
score alike. Without labels nothing is a sign. An empty table gives an empty
result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoline.llm.batches import pieces
from thermoline.llm.labelled import remainder, sample
from thermoline.llm.tables import read

# What a written character may stand for, besides itself.
LOOK_ALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "*": "aeiou", "€": "e",
}
STRETCHED = 3  # equal letters in a row that may be fewer

SAMPLE_DOCUMENTS = 20_000  # labelled documents that signs are learnt from
LEAST_SIGN = 0.15  # probability from which a sign is kept
MAX_SIGNS = 100_000  # the strongest ones, sent to every task
PRIOR_DOCUMENTS = 30.0  # weight of the overall share
BEGINNINGS = (4, 5, 6)
REMEMBERED = 200_000  # restored words per task
FOLDS, HELD_OUT = 4, 2
TOXIC = 0.3

# Symbols of the language model: 0 ends a word, 1-26 are a-z, 27 is any other letter.
SYMBOLS = 28
_SYMBOL = np.zeros(256, np.int64)
_SYMBOL[128:] = 27
_SYMBOL[ord("A") : ord("Z") + 1] = _SYMBOL[ord("a") : ord("z") + 1] = np.arange(1, 27)

_ALIKE = re.escape("".join(LOOK_ALIKES))
_SPACED = re.compile(rf"(?<!\S)(?:[^\W_]|[{_ALIKE}])(?:[ .\-_](?:[^\W_]|[{_ALIKE}])){{3,}}(?!\S)")
_WORD = re.compile(rf"(?:[^\W_]|[{_ALIKE}])+")
_DISGUISED = re.compile(rf"[{_ALIKE}]|([^\W\d_])\1\1")


def _symbol(character: str) -> int:
    return ord(character) - 96 if "a" <= character <= "z" else 27


def letter_counts(documents: DataFrame) -> np.ndarray:
    """Counts of three letters in a row over the words of all documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SYMBOLS**3, np.int64)
        for batch in batches:
            for piece in pieces(batch.column("text")):
                s = np.concatenate([[0, 0], _SYMBOL[piece.data], [0]])
                total += np.bincount((s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:], minlength=SYMBOLS**3)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["letters", "n"])

    rows = documents.select("text").mapInArrow(run, "letters long, n long").groupBy("letters").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(SYMBOLS**3, np.int64)  # at most this many rows, whatever the corpus
    counts[rows["letters"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS)


class Restorer:
    """Finds the likeliest plain spelling of disguised words."""

    def __init__(self, counts: np.ndarray):
        pairs = counts.sum(0) + 1.0
        base = pairs / pairs.sum(1, keepdims=True)
        self.cost = -np.log((counts + 5 * base) / (counts.sum(2, keepdims=True) + 5)).astype(np.float32)
        self.known: dict[str, str] = {}

    def word(self, written: str) -> str:
        """The likeliest letters behind one word, by Viterbi search."""
        choices: list[tuple[str, ...]] = []
        for run in re.finditer(r"(.)\1*", written):
            letters = LOOK_ALIKES.get(run[1], run[1])
            length = len(run[0])
            for letter in [letters] if length == 1 else []:
                choices.append(tuple(letter))
            if length > 1:
                lengths = (1, 2) if length >= STRETCHED else (length,)
                choices.append(tuple(letter * n for letter in letters for n in lengths))
        # Best path for each pair of last letters.
        paths = {(0, 0): (0.0, "")}
        for options in [*choices, ("",)]:
            longer: dict[tuple[int, int], tuple[float, str]] = {}
            for (a, b), (cost, path) in paths.items():
                for option in options:
                    x, y, total = a, b, cost
                    for symbol in map(_symbol, option) if option else (0,):
                        total += float(self.cost[x, y, symbol])
                        x, y = y, symbol
                    if (x, y) not in longer or total < longer[x, y][0]:
                        longer[x, y] = (total, path + option)
            paths = longer
        return min(paths.values())[1]

    def _restored(self, match: re.Match) -> str:
        written = match[0]
        if not _DISGUISED.search(written) or not any(c.isalpha() for c in written):
            return written
        trimmed = written.rstrip("!|+*$") or written  # punctuation behind a word
        if not _DISGUISED.search(trimmed):
            return trimmed
        if trimmed not in self.known:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            self.known[trimmed] = self.word(trimmed)
        return self.known[trimmed]

    def text(self, text: str) -> str:
        """The text in lower case, with every disguised word restored."""
        joined = _SPACED.sub(lambda m: re.sub(r"[ .\-_]", "", m[0]), text.lower())
        return _WORD.sub(self._restored, joined)


def signs(text: str) -> set[str]:
    """Words of a restored text, and beginnings of words (marked by ``-``)."""
    words = set(re.findall(r"[^\W\d_]{3,}", text))
    return words | {word[:n] + "-" for word in words for n in BEGINNINGS if len(word) > n}


def learn_signs(labelled: DataFrame, restorer: Restorer) -> tuple[dict[str, float], float]:
    """Probability of toxicity by sign, and for texts without any sign.

    ``labelled`` has ``text`` and ``label`` (1: toxic). Equal texts count once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: tuple[Counter, Counter] = (Counter(), Counter())
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
                counts[label].update(signs(restorer.text(text)) | {""})
            found = list(counts[0].keys() | counts[1].keys())
            columns = [pa.array(found, pa.string()), *[pa.array([c[s] for s in found], pa.int64()) for c in counts]]
            yield pa.RecordBatch.from_arrays(columns, ["sign", "clean", "toxic"])

    counted = (
        labelled.distinct().mapInArrow(run, "sign string, clean long, toxic long")
        .groupBy("sign").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    ).persist()
    all_of = counted.where("sign = ''").first()
    share = all_of["toxic"] / (all_of["toxic"] + all_of["clean"]) if all_of else 0.0
    chance = (F.col("toxic") + PRIOR_DOCUMENTS * share) / (F.col("toxic") + F.col("clean") + PRIOR_DOCUMENTS)
    strong = counted.where("sign != ''").select("sign", chance.alias("chance")).where(F.col("chance") >= max(LEAST_SIGN, 1.5 * share))
    rows = strong.orderBy(F.desc("chance"), "sign").limit(MAX_SIGNS).collect()
    counted.unpersist()
    return {row["sign"]: row["chance"] for row in rows}, min(share, LEAST_SIGN) / 2


def score(documents: DataFrame, restorer: Restorer, chances: dict[str, float], otherwise: float) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is more toxic) of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = []
            for text in batch.column("text").to_pylist():
                found = signs(restorer.text(text or "")) & chances.keys()
                scores.append(max((chances[s] for s in found), default=otherwise))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is held out."""
    documents = read(spark, folder, "documents")
    restorer = Restorer(letter_counts(documents))
    fold = remainder(F.col("doc_id"), FOLDS)
    labelled = sample(documents, read(spark, folder, "labels"), "toxic", fold != HELD_OUT, SAMPLE_DOCUMENTS)
    chances, otherwise = learn_signs(labelled, restorer)
    return score(documents, restorer, chances, otherwise).select(
        "doc_id", (fold == HELD_OUT).alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted")
    )
