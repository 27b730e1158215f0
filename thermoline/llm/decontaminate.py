"""Finds benchmark items in documents, also with other names and numbers.

Texts are reduced to templates: numbers, units that follow a number, and
capitalised words inside a sentence become typed placeholders, everything
else is lower case. A capital at the start of a text, sentence or line may belong
to a name or not, so each text has a second template, in which all capitalised
words are names. Windows of ``WINDOW`` words of a document are then
hash-joined with those of the benchmark. A shared template is a leak only if
the slots agree: wherever the benchmark window repeats a slot value the
document repeats one too, and different values stay different. So a question
asked anew with other names still counts, and text that merely has the same
shape does not.

Windows that are mostly placeholders prove nothing. Items that have no other
windows, or fewer words than a window, are searched word for word instead: by
windows of their plain words, or as a whole if they are shorter. Letter case and
punctuation around words do not count there. An item of one word is therefore
found in every text with that word; such finds are reported, but documents are
removed only for items of ``LEAST_REMOVING`` words or more.

Only DataFrame functions are used. Null texts count as empty and match nothing.
Documents without a ``doc_id`` cannot be reported. Repeated rows of documents
or benchmark change nothing. Empty tables give an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoline.functions.stages import evaluate_once
from thermoline.llm.tables import read, split_by_keys, words
from thermoline.sources.tables import stored

WINDOW = 13
LEAST_LITERAL = 8  # words of a window that must not be placeholders
LEAST_REMOVING = 8  # shorter items also stand in texts that have nothing to do with them

# Benchmark windows up to this number are broadcast (about 30 bytes each);
# more of them are joined by a shuffle.
BROADCAST_WINDOWS = 1_000_000

UNITS = "km|cm|mm|m|kg|mg|g|t|lbs?|miles?|feet|ft|inch(?:es)?|hours?|hrs?|minutes?|mins?|seconds?|days?|weeks?|years?|euros?|dollars?|cents?|percent|l|ml|kwh|mph"
# Punctuation before and behind a word, as parts of character classes.
OPENING, CLOSING = r"\"'„“”‚‘’«»(\[", r"\"'“”‘’«»)\].,;:!?"

NUMBER, UNIT, NAME = "‹number›", "‹unit›", "‹name›"


def _measured(text: Column) -> Column:
    """The text with placeholders for numbers and their units."""
    text = F.regexp_replace(F.coalesce(text, F.lit("")), rf"(?<=\d)(\s?)(?:{UNITS})\b", f"$1{UNIT}")
    return F.regexp_replace(text, r"\d+(?:[.,:/]\d+)*", NUMBER)


def _templates(measured: Column) -> dict[str, Column]:
    """Both templates of a text that :func:`_measured` gave; words keep their positions.

    In ``inside`` only capitalised words inside a sentence are names, in
    ``anywhere`` all are.
    """
    places = {"inside": r"(?<=[\p{Ll}\p{N},;›] )", "anywhere": r"(?<![\p{L}\p{N}›-])"}
    return {view: F.lower(F.regexp_replace(measured, place + r"\p{Lu}[\p{L}'-]*", NAME)) for view, place in places.items()}


def plain(text: Column) -> Column:
    """The text in lower case without punctuation around words, which keep their positions."""
    inner = rf"[^\s{OPENING}{CLOSING}]"
    text = F.regexp_replace(F.coalesce(text, F.lit("")), rf"(?<!\S)[{OPENING}]+(?={inner})|(?<={inner})[{CLOSING}]+(?!\S)", "")
    return F.lower(text)


def _windows(documents: DataFrame, lengths: list[int]) -> DataFrame:
    """``doc_id``, ``at`` and hash of each window of ``text``.

    These are the template windows, and windows of as many plain words as
    ``lengths`` says. Those at the end of a text are shorter.
    """
    df = evaluate_once(documents.select("doc_id", "text"), {"measured": _measured(F.col("text"))})
    views = _templates(F.col("measured")) | ({"plain": plain(F.col("text"))} if lengths else {})
    df = evaluate_once(df, {view: F.transform(words(text), lambda w: F.xxhash64(w)) for view, text in views.items()})

    def cut(view: str, length: int) -> Column:
        return F.transform(view, lambda _, at: F.xxhash64(F.slice(view, at + 1, length)))

    hashes = F.concat(cut("inside", WINDOW), cut("anywhere", WINDOW), *[cut("plain", length) for length in lengths])
    # Every part has one window for each word. Their number is counted before,
    # so that no window's row carries the words along.
    df = evaluate_once(df, {"n": F.size("inside")})
    df = df.select("doc_id", "n", F.posexplode(hashes).alias("place", "window"))
    return df.select("doc_id", (F.col("place") % F.col("n")).alias("at"), "window")


def _is_slot(word: Column) -> Column:
    return word.contains(NUMBER) | word.contains(UNIT) | word.contains(NAME)


def _cuts(view: str, length: Column) -> Column:
    """All windows of ``length`` words of a view, beside the item's own words."""
    cuts = F.transform(view, lambda _, at: F.struct(
        F.slice(view, at + 1, length).alias("shape"), F.slice("words", at + 1, length).alias("item")
    ))
    return F.filter(cuts, lambda x: F.size(x["shape"]) == length)


def _item_windows(benchmark: DataFrame) -> DataFrame:
    """``item_id``, ``window`` (hash), ``shape``, ``item`` (words) and ``is_plain``."""
    items = evaluate_once(benchmark.select("item_id", "text").distinct(), {"measured": _measured(F.col("text"))})
    views = {"words": F.col("text"), "plain": plain(F.col("text"))} | _templates(F.col("measured"))
    items = evaluate_once(items, {view: words(text) for view, text in views.items()})

    def telling(view: str) -> Column:
        return F.filter(_cuts(view, F.lit(WINDOW)), lambda x: F.size(F.filter(x["shape"], lambda w: ~_is_slot(w))) >= LEAST_LITERAL)

    items = evaluate_once(items, {"telling": F.array_union(telling("inside"), telling("anywhere"))})
    items = evaluate_once(items, {"is_plain": F.size("telling") == 0})
    found = F.when(F.col("is_plain"), _cuts("plain", F.least(F.lit(WINDOW), F.size("plain")))).otherwise(F.col("telling"))
    return items.select("item_id", "is_plain", F.inline(found)).withColumn(
        "window", F.xxhash64(F.transform("shape", lambda w: F.xxhash64(w)))
    )


def _consistent() -> Column:
    """Do slots of both windows repeat, and differ, at the same places?"""
    pairs = F.filter(F.arrays_zip("shape", "item", "doc"), lambda x: _is_slot(x["shape"]))
    pairs = F.transform(pairs, lambda x: F.struct(F.lower(x["item"]).alias("item"), F.lower(x["doc"]).alias("doc")))
    n = F.size(F.array_distinct(pairs))
    one_item = F.size(F.array_distinct(F.transform(pairs, lambda x: x["item"]))) == n
    return one_item & (F.size(F.array_distinct(F.transform(pairs, lambda x: x["doc"]))) == n)


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id`` and ``n_windows``, the windows they share.

    One row for each document and each benchmark item found in it.
    """
    item_windows = stored(_item_windows(benchmark), "benchmark-windows")
    # At most WINDOW numbers.
    lengths = item_windows.where("is_plain").select(F.size("shape").alias("n")).distinct().orderBy("n").collect()
    wanted = item_windows.select("window").distinct()
    if wanted.count() <= BROADCAST_WINDOWS:
        wanted = F.broadcast(wanted)
    hits = _windows(documents, [row["n"] for row in lengths]).join(wanted, "window").groupBy("doc_id")
    hits = stored(hits.agg(F.collect_set(F.struct("at", "window")).alias("hits")), "template-hits")
    # Texts are read again only for documents with a hit.
    texts, _ = split_by_keys(documents.select("doc_id", "text"), hits)
    texts = evaluate_once(texts.join(hits, "doc_id"), {"words": words(F.col("text"))})
    found = F.transform("hits", lambda x: F.struct(x["at"].alias("at"), x["window"].alias("window"), F.slice("words", x["at"] + 1, WINDOW).alias("doc")))
    return (
        texts.select("doc_id", F.inline(found)).join(item_windows, "window")
        .where(F.col("is_plain") | _consistent())
        .groupBy("doc_id", "item_id").agg(F.countDistinct("at").alias("n_windows"))
    )


def keep_clean(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without benchmark items, with all their columns.

    Items of fewer than ``LEAST_REMOVING`` words remove nothing.
    """
    benchmark = benchmark.where(F.size(words(F.col("text"))) >= LEAST_REMOVING)
    leaked = stored(find_leaks(documents, benchmark).select("doc_id").distinct(), "leaked-documents")
    suspects, others = split_by_keys(documents, leaked)
    return others.unionByName(suspects.join(leaked, "doc_id", "left_anti").select(*[f"`{c}`" for c in documents.columns]))


def report_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document of the table folder."""
    return find_leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
