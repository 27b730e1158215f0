"""Turns the ``documents`` table into clean, tokenised training data.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's input, so a lost
executor never repeats an earlier stage. All stages but the last return the
columns of ``documents``; the last adds the token ids.

    python -c "import corpus_pipeline as p; p.run(spark, folder).show()"
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoline.llm import decontaminate, quality_rules, sentencepiece_codec, simhash_dedup, substring_dedup
from thermoline.llm.tables import read
from thermoline.sources.tables import stored


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop what the quality rules reject."""
    return quality_rules.keep_good(docs, read(spark, folder, "labels"))


def keep_first_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash_dedup.keep_first(docs)


def remove_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document has, and count characters anew."""
    kept = substring_dedup.remove_repeats(docs)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else kept


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return decontaminate.keep_clean(docs, read(spark, folder, "benchmark"))


def tokenise(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the token ids, and whether decoding them gives the text back.

    ``TOKENIZER_DIR`` names the folder of the model.
    """
    model = os.path.join(os.environ["TOKENIZER_DIR"], sentencepiece_codec.MODEL)
    return sentencepiece_codec.encode(docs, model)


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicate removal", keep_first_copies),
    ("repeated passages", remove_repeats),
    ("benchmark decontamination", drop_leaks),
    ("token ids", tokenise),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the whole ``documents`` table of a folder."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
