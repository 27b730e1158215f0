"""Scores text quality with a small convolutional network over bytes.

A document is read as overlapping chunks of bytes that cover all of it. Each
chunk has input channels: how often each byte value occurs, how often each
(hashed) pair of neighbouring bytes occurs, and how often a byte equals the
one a few places before, which shows repetition. Learned filters slide over
the chunks, each filter keeps its largest response in the document, and a
logistic output combines these into one probability.

The network is fitted in numpy on a bounded sample of labelled documents;
their channels are made by the same distributed code that scores. Scoring
needs memory for one piece of a document, however long it is.

Null texts count as empty; an empty text is one chunk without bytes and gets
the score the network gives that. Without labels of both kinds every
score is the share of good ones (0.5 without any). Repeated rows score alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoline.llm.labelled import remainder, sample
from thermoline.llm.tables import read

STEP = 128  # bytes from one chunk to the next; a chunk has twice as many
PAIRS = 256  # channels for pairs of bytes
LAGS = range(2, 18)
CHANNELS = 256 + PAIRS + len(LAGS)
PIECE_STEPS = 4096  # steps whose channels are in memory at a time

SAMPLE_DOCUMENTS = 3000  # labelled documents that the network is fitted on
SAMPLE_BYTES = 32_768  # longer labelled documents are not used for fitting
FILTERS = 24
EPOCHS = 30
BATCH = 64
RATE = 0.01
FOLDS, HELD_OUT = 3, 1
GOOD = 0.5


def channels(text: bytes) -> Iterator[np.ndarray]:
    """Input channels of a text's chunks, some chunks at a time."""
    data = np.frombuffer(text, np.uint8)
    size, reach = PIECE_STEPS * STEP, max(LAGS)
    for start in range(0, max(1, len(data)), size):
        # One more step, so that the chunks of two pieces overlap as well.
        own = data[start : start + size + STEP]
        before = data[max(0, start - reach) : start]
        wide = np.concatenate([np.zeros(reach - len(before), np.uint8), before, own])
        step = np.arange(len(own)) // STEP
        n = max(1, -(-len(own) // STEP))
        pair = (own.astype(np.int64) * 31 + wide[reach - 1 : -1].astype(np.int64) * 17) % PAIRS
        parts = [np.bincount(step * 256 + own, minlength=n * 256).reshape(n, 256)]
        parts.append(np.bincount(step * PAIRS + pair, minlength=n * PAIRS).reshape(n, PAIRS))
        for lag in LAGS:
            same = wide[reach - lag : len(wide) - lag] == own
            parts.append(np.bincount(step, same, minlength=n)[:, None])
        counts = np.concatenate(parts, axis=1).astype(np.float32)
        yield np.sqrt((counts[:-1] + counts[1:] if n > 1 else counts) / (2 * STEP))


class Network(NamedTuple):
    filters: np.ndarray  # channels x filters
    offsets: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def score(self, text: bytes) -> float:
        """Probability that a text is good."""
        peaks = np.max([(part @ self.filters).max(0) for part in channels(text)], axis=0)
        z = np.maximum(peaks + self.offsets, 0) @ self.weights + self.bias[0]
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def train(inputs: list[np.ndarray], labels: np.ndarray, seed: int = 7) -> Network:
    """Fit by Adam on the log loss; ``inputs`` has each document's chunks."""
    rng = np.random.default_rng(seed)
    share = float(np.mean(labels)) if len(labels) else 0.5
    net = [
        rng.normal(0, 0.3, (CHANNELS, FILTERS)), np.zeros(FILTERS), rng.normal(0, 0.3, FILTERS),
        np.array([np.log((share + 1e-3) / (1 - share + 1e-3))]),
    ]
    net = [part.astype(np.float32) for part in net]
    if share in (0.0, 1.0) or not len(labels):
        net[2][:] = 0
        return Network(*net)
    first, second = [np.zeros_like(p) for p in net], [np.zeros_like(p) for p in net]
    step = 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(labels))
        for rows in np.split(order, range(BATCH, len(order), BATCH)):
            filters, offsets, weights, bias = net
            starts = np.cumsum([0] + [len(inputs[i]) for i in rows])
            chunks = np.concatenate([inputs[i] for i in rows])
            response = chunks @ filters
            best = np.stack([response[a:b].argmax(0) + a for a, b in zip(starts, starts[1:])])
            hidden = np.maximum(response[best, np.arange(FILTERS)] + offsets, 0)
            error = (1 / (1 + np.exp(-(hidden @ weights + bias))) - labels[rows]) / len(rows)
            back = error[:, None] * weights * (hidden > 0)
            slopes = [
                np.einsum("dfc,df->cf", chunks[best], back), back.sum(0), hidden.T @ error, error.sum(keepdims=True),
            ]
            step += 1
            for i, slope in enumerate(slopes):
                slope = slope + 1e-4 * net[i]
                first[i] = 0.9 * first[i] + 0.1 * slope
                second[i] = 0.999 * second[i] + 0.001 * slope**2
                move = first[i] / (1 - 0.9**step) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
                net[i] = (net[i] - RATE * move).astype(np.float32)
    return Network(*net)


def fit(labelled: DataFrame) -> Network:
    """Fit the network to ``text`` and ``label`` (1: good) of a bounded sample."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
                made = np.concatenate(list(channels(text.encode()))).astype(np.float16)
                yield pa.RecordBatch.from_pydict({"inputs": [made.tobytes()], "label": pa.array([label], pa.int32())})

    rows = labelled.where(F.octet_length("text") <= SAMPLE_BYTES).mapInArrow(run, "inputs binary, label int").toArrow()
    # In a fixed order, so that the same rows always give the same network.
    found = sorted(zip(rows.column("inputs").to_pylist(), rows.column("label").to_pylist()))
    inputs = [np.frombuffer(x, np.float16).reshape(-1, CHANNELS).astype(np.float32) for x, _ in found]
    return train(inputs, np.array([label for _, label in found], np.float32))


def score(documents: DataFrame, network: Network) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [network.score((text.as_py() or "").encode()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a third of the labels is held out."""
    documents = read(spark, folder, "documents")
    fold = remainder(F.col("doc_id"), FOLDS)
    network = fit(sample(documents, read(spark, folder, "labels"), "quality", fold != HELD_OUT, SAMPLE_DOCUMENTS))
    return score(documents, network).select(
        "doc_id", (fold == HELD_OUT).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted")
    )
