"""Rule-based document filter whose cutoffs carry a statistical guarantee.

Every document gets simple measures of its text. A rule rejects a document
whose measure exceeds a cutoff, and the cutoffs are learnt from a labelled
holdout, per stratum (a language, say): a set of cutoffs is proven only if the
exact binomial (Clopper-Pearson) upper bound of the share of good documents
that its rules reject together stays within ``max_rejection``.

Cutoffs are tightened in a fixed order, from the loosest to the strictest, and
each step is tested with all cutoffs proven before it. A rule whose step fails
stays as it was, and the other rules go on. While no step fails, only the first
step that rejects too much can be accepted wrongly, so the whole sequence costs
one test. Each set of failed steps leads to a sequence of its own, and the error
level is divided among these and the strata. With four strata, 117 labelled good
documents without a false rejection prove every cutoff. A stratum with too few
to prove anything keeps every document.

Only DataFrame functions are used. Null texts count as empty; null strata
form a stratum of their own; repeated labels of one document count once
(a document is good only if all its labels say so); extra columns are
ignored; an empty table gives an empty result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermoline.functions.stages import evaluate_once
from thermoline.llm.tables import read, words
from thermoline.sources.tables import stored

SYMBOLS = "#*$%&|<>"  # a character class

# A document with fewer words, or with a larger share of its words in
# repeated three-word windows, fails whatever the labels say.
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Candidate cutoffs of each rule, strictest first. A measure above the cutoff
# rejects the document.
CUTOFFS = {
    "symbol_share": (0.02, 0.05, 0.1, 0.2, 0.4),
    "capital_share": (0.1, 0.2, 0.4, 0.8),
    "shout_share": (0.05, 0.1, 0.2, 0.5),
    "duplicate_line_share": (0.1, 0.2, 0.3, 0.5),
    "repeated_word_share": (0.1, 0.2, 0.3, 0.4),
}

# Shares that the rules compare with their cutoffs: measure, and what it is a
# share of.
SHARES = {
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "shout_share": ("n_shouts", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
}

# Each rule's cutoffs one by one, all rules' loosest first: number of the rule,
# and how many of its cutoffs have been reached.
STEPS = [
    (rule, level)
    for level in range(1, max(map(len, CUTOFFS.values())) + 1)
    for rule, cutoffs in enumerate(CUTOFFS.values())
    if level <= len(cutoffs)
]

MAX_REJECTION = 0.05  # share of good documents that all rules together may reject
ERROR_LEVEL = 0.05  # probability that any guarantee fails


def _count_of(text: Column, characters: str) -> Column:
    """How many characters of a text are in the class ``characters``."""
    return F.length(F.regexp_replace(text, f"[^{characters}]+", ""))


def _windows(hashes: Column) -> Column:
    """Content hash of the three-word window that starts at each word."""
    last = F.size(hashes) - 2
    return F.filter(
        F.transform(hashes, lambda x, i: F.when(i < last, F.xxhash64(x, F.get(hashes, i + 1), F.get(hashes, i + 2)))),
        lambda x: x.isNotNull(),
    )


def _same(a: Column, b: Column) -> Column:
    return F.coalesce(a["h"] == b["h"], F.lit(False))


def measure(documents: DataFrame) -> DataFrame:
    """Measures of each document's ``text``, beside the document as a struct.

    Returns ``document`` (all input columns) and, all long, ``n_words``,
    ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines``
    (lines with a word that equal an earlier line), ``n_repeat_words`` (words
    inside three-word windows found twice or more), ``n_lines`` (lines with a
    word), ``n_capitals`` (A-Z) and ``n_shouts`` (exclamation marks).
    """
    df = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("document"))
    body = F.coalesce(F.col("document.text"), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    df = evaluate_once(df, {"hashes": F.transform(words(body), lambda w: F.xxhash64(w)), "lines": lines})
    df = evaluate_once(df, {"windows": _windows(F.col("hashes"))})
    # Only texts with a repeated window need theirs sorted; equal windows are
    # then neighbours.
    repeats = F.size("windows") > F.size(F.array_distinct("windows"))
    placed = F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("at")))
    df = evaluate_once(df, {"ordered": F.when(repeats, F.sort_array(placed))})
    ordered = F.col("ordered")
    twice = F.filter(ordered, lambda x, i: _same(F.get(ordered, i - 1), x) | _same(F.get(ordered, i + 1), x))
    df = evaluate_once(df, {"starts": F.transform(twice, lambda x: x["at"])})
    covered = F.array_distinct(
        F.concat("starts", F.transform("starts", lambda i: i + 1), F.transform("starts", lambda i: i + 2))
    )
    measures = {
        "n_words": F.size("hashes"),
        "word_chars": F.length(body) - _count_of(body, r"\x20\x09-\x0D"),
        "n_symbols": _count_of(body, SYMBOLS),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.coalesce(F.array_size(covered), F.lit(0)),
        "n_lines": F.size("lines"),
        "n_capitals": _count_of(body, "A-Z"),
        "n_shouts": _count_of(body, "!"),
    }
    return df.select("document", *[c.cast("long").alias(name) for name, c in measures.items()])


def _base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )


def _share(rule: str) -> Column:
    part, whole = SHARES[rule]
    return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))


def _log_gamma(x: Column) -> Column:
    """ln(gamma(x)) for x >= 1: Stirling's series eight steps further up."""
    y = x + 8.0
    steps = F.lit(1.0)
    for i in range(8):
        steps = steps * (x + float(i))
    series = 1 / (12 * y) - 1 / (360 * F.pow(y, 3)) + 1 / (1260 * F.pow(y, 5))
    return (y - 0.5) * F.log(y) - y + 0.5 * math.log(2 * math.pi) + series - F.log(steps)


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p); 1 where k is not below the mean.

    Terms are summed downwards from k. They shrink like a normal tail, so
    those beyond ten standard deviations are below double precision.
    """
    k, n = k.cast("double"), n.cast("double")
    top = _log_gamma(n + 1) - _log_gamma(k + 1) - _log_gamma(n - k + 1) + k * math.log(p) + (n - k) * math.log1p(-p)
    terms = F.least(k, F.ceil(10 * F.sqrt(n * p) + 50)).cast("int")
    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total"))

    def add(state: Column, j: Column) -> Column:
        term = state["term"] * (k - j + 1) * (1 - p) / ((n - k + j) * p)
        return F.struct(term.alias("term"), (state["total"] + term).alias("total"))

    steps = F.when(terms >= 1, F.sequence(F.lit(1), terms)).otherwise(F.array().cast("array<int>"))
    total = F.aggregate(steps, start, add, lambda s: s["total"])
    return F.when(k >= n * p, F.lit(1.0)).otherwise(F.least(F.lit(1.0), F.exp(top) * total))


def _sequences() -> list[int]:
    """How many sets of failed steps there are, by size; a rule fails once.

    The set of all rules is left out, because no test follows it.
    """
    counts = [1]
    for cutoffs in CUTOFFS.values():
        counts = [a + len(cutoffs) * b for a, b in zip([*counts, 0], [0, *counts])]
    return counts[:-1]


def _tighten(n: Column, groups: Column, level: Column, max_rejection: float) -> Column:
    """How many cutoffs of each rule are proven, the loosest counted first.

    ``groups`` holds the good documents as ``n`` by ``exceeded``, the number
    of cutoffs of each rule that they exceed.
    """
    sizes = F.array(*[F.lit(len(cutoffs)) for cutoffs in CUTOFFS.values()])
    levels = F.array(*[level / (len(CUTOFFS) * count) for count in _sequences()])

    def step(state: Column, to: Column) -> Column:
        trial = F.transform(state["reached"], lambda x, rule: F.when(rule == to["rule"], to["level"]).otherwise(x))

        def rejected(group: Column) -> Column:
            # The loosest cutoff rejects what exceeds all, the next what exceeds all but one.
            return F.exists(F.arrays_zip(group["exceeded"].alias("e"), trial.alias("t"), sizes.alias("s")), lambda x: x["e"] + x["t"] > x["s"])

        k = F.aggregate(groups, F.lit(0).cast("long"), lambda total, g: total + F.when(rejected(g), g["n"]).otherwise(0))
        # The lambda evaluates k once for all its uses in the tail.
        tail = F.get(F.transform(F.array(k), lambda x: binomial_tail(x, n, max_rejection)), F.lit(0))
        failed = F.array_append(state["failed"], to["rule"])
        return (
            F.when(F.array_contains(state["failed"], to["rule"]), state)
            .when(tail <= F.get(levels, F.size(state["failed"])), F.struct(trial.alias("reached"), state["failed"].alias("failed")))
            .otherwise(F.struct(state["reached"].alias("reached"), failed.alias("failed")))
        )

    steps = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(reached).alias("level")) for rule, reached in STEPS])
    start = F.struct(
        F.array(*[F.lit(0) for _ in CUTOFFS]).alias("reached"), F.array().cast("array<int>").alias("failed")
    )
    return F.aggregate(steps, start, step, lambda state: state["reached"])


def calibrate(
    measured: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_rejection: float = MAX_REJECTION,
    error_level: float = ERROR_LEVEL,
) -> DataFrame:
    """Per stratum, the strictest proven cutoff of each rule.

    ``measured`` comes from :func:`measure`; ``labels`` has ``doc_id`` and
    ``quality`` (1: good). Returns ``stratum`` and one double column per
    rule, null where no cutoff is proven.
    """
    good = (
        labels.where(F.col("quality").isNotNull())
        .groupBy("doc_id").agg(F.min("quality").alias("quality"))
        .where("quality = 1").select(F.col("doc_id").alias("labelled_id"))
    )
    exceeded = F.array(*[
        sum(((_share(rule) > cutoff).cast("int") for cutoff in cutoffs), F.lit(0)) for rule, cutoffs in CUTOFFS.items()
    ])
    # A stratum has at most a few thousand groups, whatever the input.
    strata = (
        measured.where(~_base_failed())
        .join(good, F.col("document.doc_id") == F.col("labelled_id"))
        .groupBy(F.col(f"document.{stratum}").alias("stratum"), exceeded.alias("exceeded")).agg(F.count("*").alias("n"))
        .groupBy("stratum").agg(F.sum("n").alias("n"), F.collect_list(F.struct("exceeded", "n")).alias("groups"))
        .withColumn("level", error_level / F.count("*").over(Window.partitionBy()))
    )
    reached = _tighten(F.col("n"), F.col("groups"), F.col("level"), max_rejection)
    return evaluate_once(strata, {"reached": reached}).select("stratum", *[
        F.get(F.array(F.lit(None).cast("double"), *map(F.lit, reversed(cutoffs))), F.get("reached", F.lit(i))).alias(rule)
        for i, (rule, cutoffs) in enumerate(CUTOFFS.items())
    ])


def judge(measured: DataFrame, cutoffs: DataFrame, stratum: str = "lang") -> DataFrame:
    """``measured`` with ``base_failed`` and ``kept`` (both boolean) added."""
    limits = cutoffs.select("stratum", F.struct(*CUTOFFS).alias("limits"))
    over = F.lit(False)
    for rule in CUTOFFS:
        over = over | F.coalesce(_share(rule) > F.col(f"limits.{rule}"), F.lit(False))
    return (
        measured.join(limits, F.col(f"document.{stratum}").eqNullSafe(F.col("stratum")), "left")
        .withColumn("base_failed", _base_failed())
        .withColumn("kept", ~F.col("base_failed") & ~over)
        .drop("stratum", "limits")
    )


def keep_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the rules keep, unchanged, with all their columns."""
    measured = stored(measure(documents), "measured-documents")
    cutoffs = stored(calibrate(measured, labels), "quality-cutoffs")
    return judge(measured, cutoffs).where("kept").select("document.*")


def screen_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document of the table folder."""
    documents = read(spark, folder, "documents").select("doc_id", "lang", "text")
    measured = measure(documents)
    narrow = measured.withColumn("document", F.struct("document.doc_id", "document.lang"))
    narrow = stored(narrow, "document-measures")
    judged = judge(narrow, stored(calibrate(narrow, read(spark, folder, "labels")), "quality-cutoffs"))
    return judged.select(
        "document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept",
    )
