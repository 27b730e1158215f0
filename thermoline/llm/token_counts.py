"""Token counts of documents, without making the tokens.

A text is cut into pre-tokens, the pieces that the tokenizer's merges never
reach across. Each distinct pre-token is counted once by the tokenizer, the
counts are joined to the pre-token frequencies of each document, and the
products are summed; no ids are kept.

A SentencePiece vocabulary allows this where none of its pieces has the space
marker behind another character: then no token crosses from a word into the
space before the next one. For a model without that property, or one that
rewrites white space or characters first, the whole text is its one
pre-token, which is slower and equally right.

Counts are remembered within a task, for a bounded number of pre-tokens.
New words keep coming in real text, so a table of them for the whole corpus
would grow with it and cost a shuffle of every document's words.

Null texts count as empty and have no tokens; repeated rows count alike; an
empty table gives an empty result.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoline.llm.tables import read

MARKER = "▁"
LIMIT = 4096
REMEMBERED = 500_000  # pre-tokens per task
MODEL = "piece_bpe_32k.model"

PRE_TOKEN = re.compile(f"{MARKER}+[^{MARKER}]*")  # spaces, and the word behind them


def splits_at_spaces(processor: sentencepiece.SentencePieceProcessor) -> bool:
    """Whether a text's tokens are those of its words, each with its spaces."""
    pieces = map(processor.id_to_piece, range(processor.get_piece_size()))
    crossing = any(MARKER in piece.lstrip(MARKER) for piece in pieces)
    # White space and letters pass the normaliser unchanged?
    probe = "  a  ÅＡ ½\tb\n "
    return not crossing and processor.normalize(probe) == MARKER + probe.replace(" ", MARKER)


class PieceCounter:
    """Counts the tokens of texts for one SentencePiece model."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.splits = splits_at_spaces(self.processor)
        self.known: dict[str, int] = {}

    def count(self, text: str) -> int:
        if not self.splits or not text:
            return len(self.processor.encode(text))
        frequencies = Counter(PRE_TOKEN.findall(MARKER + text.replace(" ", MARKER)))
        new = [piece for piece in frequencies if piece not in self.known]
        if new:
            if len(self.known) + len(new) > REMEMBERED:
                self.known.clear()
                new = list(frequencies)
            # The tokenizer puts a marker before every text: the piece's first.
            for piece, ids in zip(new, self.processor.encode([piece[1:] for piece in new], num_threads=1)):
                self.known[piece] = len(ids) or 1  # a marker alone is a token
        return sum(self.known[piece] * n for piece, n in frequencies.items())


def count_tokens(documents: DataFrame, model_path: str, limit: int = LIMIT) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` of each document.

    ``model_path`` is a SentencePiece model that the driver can open; it goes
    to the tasks with the job.
    """
    with open(model_path, "rb") as file:
        model = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(model)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            counts = pa.array([counter.count(text) for text in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), counts], ["doc_id", "n_bytes", "n_tokens"])

    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("n_bytes", F.octet_length("text").cast("long"))
    counted = texts.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document; ``TOKENIZER_DIR`` holds the model."""
    return count_tokens(read(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
