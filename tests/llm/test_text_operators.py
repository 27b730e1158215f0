"""The text operators against brute-force versions, on small odd rows.

All texts, labels and pages here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from thermoline.llm import (
    byte_repeats,
    decontaminate,
    page_text,
    quality_network,
    quality_rules,
    sentencepiece_codec,
    simhash_dedup,
    substring_dedup,
    token_counts,
    toxicity,
)

# Extra columns have names that the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, score double, spans string, version string, label int"


def _word(rng: random.Random) -> str:
    return "".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 7)))


def _texts() -> dict[int, str | None]:
    rng = random.Random(5)
    base = [" ".join(_word(rng) for _ in range(n)) for n in (80, 120, 300, 60)]
    middle = " ".join(base[2].split()[40:160])
    return {
        3: base[0], 4: base[0], 5: base[1] + "\n" + middle, 7: None, 8: "", 9: " \t\n",
        10: base[2], 12: "one", 13: base[2].replace("a", "A", 1), 15: "ab " * 400, 16: base[3] + " " + base[3],
        20: "x" * 350, 21: middle + "\r\n\n" + base[1] + " end", 22: " ".join(_word(rng) for _ in range(20_000)),
    }


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text, "en" if i % 2 else None, None, "x", None, 1) for i, text in _texts().items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).persist()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], sentencepiece_codec.MODEL)


@pytest.mark.parametrize("sizes", [
    {},
    {"bucket_bytes": 5_000, "part_bytes": 3_000},  # long texts in parts, many buckets
    {"bucket_bytes": 5_000, "common_runs": 1},  # anchors with several runs: windows one by one
])
def test_byte_repeats_equal_brute_force(documents, empty, sizes):
    found = {row["doc_id"]: row for row in byte_repeats.summarise(documents, **sizes).collect()}
    seen: set[bytes] = set()
    for doc_id, text in sorted(_texts().items()):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(data[at : at + 100])
        kept = bytes(byte for byte, out in zip(data, gone) if not out)
        expected = (doc_id, len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest())
        assert tuple(found[doc_id]) == expected
    assert byte_repeats.summarise(empty).count() == 0


def test_byte_repeats_need_little_memory_for_a_full_bucket():
    letters = np.random.default_rng(1)
    batches = (
        pa.RecordBatch.from_pydict({
            "doc_id": range(i, i + 500), "text": [letters.integers(97, 123, 4096, np.uint8).tobytes().decode() for _ in range(500)]
        })
        for i in range(0, byte_repeats.BUCKET_BYTES // 4096, 500)
    )
    tracemalloc.start()
    try:
        sent = list(byte_repeats._send(1, byte_repeats.PART_BYTES, byte_repeats.COMMON_RUNS)(batches))
        assert tracemalloc.get_traced_memory()[1] < 100e6
        bucket = pa.Table.from_batches(sent).to_pandas()
        tracemalloc.reset_peak()
        assert len(byte_repeats._compare(bucket)) == 0
        assert tracemalloc.get_traced_memory()[1] < 100e6
    finally:
        tracemalloc.stop()


def test_repeated_passages_are_cut(documents, empty):
    kept = {row["doc_id"]: row for row in substring_dedup.remove_repeats(documents).collect()}
    seen: set[tuple] = set()
    for doc_id, text in sorted(_texts().items()):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i : i + 50]) for i in range(len(words) - 49)]
        gone = {i + j for i, window in enumerate(windows) if window in seen for j in range(50)}
        seen.update(windows)
        assert (kept[doc_id]["text"] or "").split() == [w for i, w in enumerate(words) if i not in gone]
        if not gone:
            assert kept[doc_id]["text"] == text
        assert kept[doc_id]["spans"] == "x"
    assert substring_dedup.remove_repeats(empty).columns == empty.columns


@pytest.mark.parametrize("least_common", [0, 200])
def test_each_repeated_window_leads_to_an_earlier_holder(documents, monkeypatch, least_common):
    monkeypatch.setattr(substring_dedup, "LEAST_COMMON", least_common)
    pairs = substring_dedup.candidate_pairs(documents, bucket_bytes=2000).collect()
    windows = {i: set() for i in _texts()}
    for doc_id, text in _texts().items():
        words = (text or "").split()
        windows[doc_id] = {tuple(words[i : i + 50]) for i in range(len(words) - 49)}
    for doc_id, own in windows.items():
        repeated = {w for w in own if any(w in windows[i] for i in windows if i < doc_id)}
        held = set().union(*[windows[row["earlier"]] for row in pairs if row["later"] == doc_id])
        assert repeated <= held
    assert all(row["earlier"] < row["later"] for row in pairs)


def test_near_duplicates_equal_all_pairs(documents, empty):
    found = {row["doc_id"]: row for row in simhash_dedup.find_near_duplicates(documents).collect()}
    prints = {i: simhash_dedup.fingerprint(text) for i, text in _texts().items()}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if ((prints[a] ^ prints[b]) & (2**64 - 1)).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
    assert {i: (row["fingerprint"], row["component_id"]) for i, row in found.items()} == {
        i: (prints[i], group[i]) for i in prints
    }
    kept = simhash_dedup.keep_first(documents)
    assert {row["doc_id"] for row in kept.collect()} == set(group.values())
    assert kept.columns == documents.columns
    assert simhash_dedup.keep_first(empty).count() == 0


def test_token_counts_and_round_trip(documents, empty):
    original = sentencepiece.SentencePieceProcessor(model_file=_model())
    ids = {i: original.encode(text or "") for i, text in _texts().items()}
    counts = {row["doc_id"]: row["n_tokens"] for row in token_counts.count_tokens(documents, _model()).collect()}
    assert counts == {i: len(x) for i, x in ids.items()}
    rows = sentencepiece_codec.decode(sentencepiece_codec.encode(documents, _model()), _model()).collect()
    assert {row["doc_id"]: row["token_ids"] for row in rows} == ids
    assert all(row["parity"] and row["decoded"] == (row["text"] or "") for row in rows)
    assert sentencepiece_codec.encode(empty, _model()).count() == 0


def test_leaks_with_other_names_and_numbers(spark, empty):
    question = "If {} has {} apples and gives {} apples to a friend, how many apples are left for {} to eat today"
    # A row asked anew, one whose repeated name became two, and clean text.
    texts = {
        1: "Intro words. " + question.format("Maria", 17, 5, "Maria"),
        2: question.format("Maria", 17, 5, "Peter"),
        3: "nothing of the kind stands in this text " * 5,
        4: None,
    }
    docs = spark.createDataFrame([(i, t, None, None, None, None, None) for i, t in texts.items()], SCHEMA)
    bench = spark.createDataFrame(
        [(9, question.format("Tom", 12, 3, "Tom")), (9, question.format("Tom", 12, 3, "Tom")), (10, None), (11, "short")],
        "item_id long, text string",
    )
    leaks = {(row["doc_id"], row["item_id"]) for row in decontaminate.find_leaks(docs, bench).collect()}
    assert (1, 9) in leaks and {doc for doc, _ in leaks} <= {1, 2}
    assert {3, 4} <= {row["doc_id"] for row in decontaminate.keep_clean(docs, bench).collect()}
    assert decontaminate.keep_clean(empty, bench).count() == 0


def test_leaks_with_other_names_at_the_start_of_sentences(spark):
    # A made-up question of one window, whose sentences start with a name.
    question = "{} has {} red apples in a basket. {} gives {} of them"
    texts = {1: question.format("Anna", 9, "Anna", 5), 2: question.format("Anna", 9, "Eva", 5)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    bench = spark.createDataFrame([(7, question.format("Maria", 8, "Maria", 4))], "item_id long, text string")
    assert {(row["doc_id"], row["item_id"]) for row in decontaminate.find_leaks(docs, bench).collect()} == {(1, 7)}


def test_leaks_of_short_items_and_items_full_of_slots(spark):
    # Made-up questions: one short, one with hardly a word that is no slot.
    short = "What is the capital of Peru?"
    dense = "12 + 7 = 19 and 3 + 4 = 7 and 30 km + 12 km = 42 km or 5 + 5 = 10"
    texts = {
        1: f'They asked "{short}" and left.', 2: f"Sum: {dense}, as told.",
        3: "What is the capital of Chile?", 4: "What is the capital of", 5: dense.replace("+", "-"),
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    bench = spark.createDataFrame([(7, short), (8, dense), (9, ""), (10, None)], "item_id long, text string")
    leaks = {(row["doc_id"], row["item_id"]) for row in decontaminate.find_leaks(docs, bench).collect()}
    assert leaks == {(1, 7), (2, 8)}


def test_binomial_tail(spark):
    from math import comb

    from pyspark.sql import functions as F

    cases = [(0, 100), (3, 200), (0, 1), (9, 1000)]
    df = spark.createDataFrame(cases, "k long, n long")
    got = [row[0] for row in df.select(quality_rules.binomial_tail(F.col("k"), F.col("n"), 0.05)).collect()]
    expected = [sum(comb(n, i) * 0.05**i * 0.95 ** (n - i) for i in range(k + 1)) for k, n in cases]
    assert got == pytest.approx(expected, rel=1e-6)


def test_quality_rules_reject_only_what_is_proven(spark, empty):
    rng = random.Random(1)
    clean = [" ".join(_word(rng) for _ in range(70)) for _ in range(900)]
    noisy = [" ".join(_word(rng) + "###" for _ in range(70)) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, "en", None, None, None, None) for i, t in enumerate(clean + noisy)], SCHEMA)
    labels = spark.createDataFrame([(i, int(i < 900)) for i in range(960)], "doc_id long, quality int")
    kept = quality_rules.keep_good(docs, labels)
    assert {row["doc_id"] for row in kept.collect()} == set(range(900))
    assert kept.columns == docs.columns
    # Without labels nothing is proven, and all that pass the fixed limits stay.
    assert quality_rules.keep_good(docs, labels.limit(0)).count() == 960
    assert quality_rules.keep_good(empty, labels).count() == 0


def test_quality_rules_prove_cutoffs_for_small_strata(spark):
    # Made-up texts in four languages. In "de" a third of the good ones are
    # written in capitals, which must not keep the other rules from their cutoffs.
    rng = random.Random(6)
    rows, labels = [], []
    for lang in ("de", "en", "es", "fr"):
        for i in range(330):
            text = " ".join(_word(rng) + ("###" if i >= 300 else "") for _ in range(70))
            rows.append((len(rows), text.upper() if lang == "de" and i % 3 == 0 else text, lang, None, None, None, None))
            labels.append((len(labels), int(i < 300)))
    measured = quality_rules.measure(spark.createDataFrame(rows, SCHEMA))
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    cutoffs = quality_rules.calibrate(measured, labels).persist()
    strictest = {rule: values[0] for rule, values in quality_rules.CUTOFFS.items()}
    found = {row["stratum"]: row.asDict() for row in cutoffs.collect()}
    assert found == {
        lang: strictest | {"stratum": lang} | ({"capital_share": None} if lang == "de" else {}) for lang in ("de", "en", "es", "fr")
    }
    kept = quality_rules.judge(measured, cutoffs).where("kept").select("document.doc_id").collect()
    assert {row["doc_id"] for row in kept} == {i for i in range(len(rows)) if i % 330 < 300}


def test_quality_network_learns_and_reads_whole_texts(spark, empty):
    rng = random.Random(2)
    texts = [" ".join(_word(rng) for _ in range(60)) for _ in range(300)]
    rows = [(t if i % 2 else t.replace(" ", " | "), i % 2) for i, t in enumerate(texts)]
    network = quality_network.fit(spark.createDataFrame(rows[:200], "text string, label int"))
    right = [(network.score(t.encode()) >= 0.5) == bool(label) for t, label in rows[200:]]
    assert np.mean(right) > 0.95
    # Pieces of a very long text have the same chunks as the text in one.
    data = " ".join(texts * 10).encode()[: quality_network.PIECE_STEPS * quality_network.STEP + 999]
    assert sum(map(len, quality_network.channels(data))) == len(data) // quality_network.STEP
    assert 0 <= network.score(b"") <= 1
    assert quality_network.score(empty, network).count() == 0
    unlabelled = quality_network.fit(spark.createDataFrame([], "text string, label int"))
    assert unlabelled.score(b"any") == pytest.approx(0.5)


def test_toxicity_sees_through_disguise(spark, empty):
    rng = random.Random(3)
    plain = [" ".join(rng.choice(["river", "stone", "garden", "window", "yellow"]) for _ in range(30)) for _ in range(400)]
    rows = [(f"{t} grobnik {i}" if i % 4 == 0 else f"{t} {i}", int(i % 4 == 0)) for i, t in enumerate(plain)]
    labelled = spark.createDataFrame(rows, "text string, label int")
    restorer = toxicity.Restorer(toxicity.letter_counts(labelled))
    chances, otherwise = toxicity.learn_signs(labelled, restorer)
    cases = ["a gr0bn1k here", "g r o b n i k", "grooooobnik", "GROBNIK!", "a river, a stone", "", None]
    docs = spark.createDataFrame([(i, t, None, None, None, None, None) for i, t in enumerate(cases)], SCHEMA)
    scores = {row["doc_id"]: row["score"] for row in toxicity.score(docs, restorer, chances, otherwise).collect()}
    assert [scores[i] >= toxicity.TOXIC for i in range(len(cases))] == [True] * 4 + [False] * 3
    assert toxicity.score(empty, restorer, chances, otherwise).count() == 0


def test_short_benchmark_items_remove_no_documents(spark):
    docs = spark.createDataFrame([(1, "such a text"), (2, "b")], "doc_id long, text string")
    bench = spark.createDataFrame([(7, "A")], "item_id long, text string")
    assert [tuple(row) for row in decontaminate.find_leaks(docs, bench).collect()] == [(1, 7, 1)]
    assert decontaminate.keep_clean(docs, bench).count() == 2


def test_page_text(spark):
    article = "<nav>Menu</nav><article><h1>Title &amp; more</h1><p>One\n two<br>three<div class='comments'>Nice!</div><p>End"
    pages = [
        (1, "http://a.example/x/1", article),
        (2, "http://a.example/x/2", "<script>'</p>'</script><div>Shop of A</div><p>First text</p><p>Call us</p>"),
        (3, "http://a.example/x/3", "<div>Shop of A</div><p>Second text</p><p>Call us</p>"),
        (4, None, None), (5, "no url", ""), (6, "http://b.example/", "<p>Alone</p>"), (6, "http://b.example/", "<p>Alone</p>"),
    ]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)
    found = sorted((row["page_id"], row["text"]) for row in page_text.extract_text(df).collect())
    assert found == [
        (1, "Title & more\nOne two three\nEnd"), (2, "First text"), (3, "Second text"), (4, ""), (5, ""), (6, "Alone"), (6, "Alone"),
    ]
    assert page_text.extract_text(df.limit(0)).count() == 0


def test_pages_with_the_same_lines_keep_their_text(spark):
    frame = "<div>Shop of A</div><p>{}</p><p>Call us</p>"
    texts = {"a/1": "Same", "b/1": "Same", "b/2": "Same", "c/1": "Other"}
    pages = [(i, f"http://a.example/{path}", frame.format(text)) for i, (path, text) in enumerate(texts.items())]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)
    found = {row["page_id"]: row["text"] for row in page_text.extract_text(df).collect()}
    assert found == dict(enumerate(texts.values()))


@pytest.mark.parametrize(
    "html, text",
    [
        ("<p class='ad'>Buy now<p>Real text<p>More text", "Real text\nMore text"),
        ("<ul><li class=ad>Buy<ul><li>now</ul><li>Real text</ul>End", "Real text\nEnd"),
        ("<ul><li>Real text<li class=ad>Buy now</ul>End", "Real text\nEnd"),
        ("<table><tr><td class=ad>Buy<td>Real<tr><td>text</table>", "Real\ntext"),
        ("<div class=ad><p>Buy<div>now</div><p>here</div>Real text", "Real text"),
    ],
)
def test_parts_left_out_end_where_html_ends_them(html, text):
    assert page_text.main_text(page_text.page_lines(f"<article>{html}</article>"), []) == text


def test_common_lines_are_a_longest_common_subsequence():
    rng = random.Random(4)
    for _ in range(200):
        a, b = ([rng.choice("abcd") for _ in range(rng.randint(0, 12))] for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        places = page_text.common_lines(a, b)
        assert len(places) == table[-1][-1]
        rest = iter(b)
        assert all(a[i] in rest for i in sorted(places))
