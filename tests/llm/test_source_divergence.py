"""The audit of sources against plain counting, and its transducers."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from thermoline.llm import source_divergence
from thermoline.llm.transducer import Transducer

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {code: code + 32 for code in range(65, 91)}
SCHEMA = "doc_id long, text string, lang string, source string, n long, term string, share double, item string"


def _documents() -> list[tuple]:
    rng = random.Random(11)
    words = ["".join(rng.choice("abAéß中-") for _ in range(rng.randint(1, 4))) for _ in range(300)]
    rows = []
    for i in range(400):
        text = " ".join(words[min(int(rng.expovariate(0.03)), 299)] for _ in range(rng.randint(0, 80)))
        source = "hot" if rng.random() < 0.4 else rng.choice(["a", "b", "Z", "é", None, ""])
        rows.append((i, text, rng.choice(["en", "en", None, "xx"] if i < 390 else ["rare"]), source))
    rows += [(400, None, "en", "silent"), (401, "", "en", "quiet"), (402, "one " * 50_000, "en", "a"), (3, *rows[3][1:])]
    return [(*row, 1, "x", 0.5, "y") for row in rows]


def _expected(rows: list[tuple]) -> set[tuple]:
    documents, counts = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        terms = [term.translate(LOWER) for term in TERM.findall(text or "")]
        documents[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    share = lambda n, total, size: 1 + 10**9 * (n + 5) // (total + 5 * size)
    rank = lambda values: enumerate(sorted(values, key=lambda v: (-v[0], v[1].encode())), 1)
    out = set()
    for lang in {lang for lang, _ in counts}:
        kept = [term for term, n in documents[lang].items() if n >= 30]
        own = {source: {t: c[t] for t in kept} for (other, source), c in counts.items() if other == lang}
        every = {t: sum(c[t] for c in own.values()) for t in kept}
        shares = {s: {t: share(c[t], sum(c.values()), len(kept)) for t in kept} for s, c in own.items()}
        usual = {t: share(every[t], sum(every.values()), len(kept)) for t in kept}
        for source, p in shares.items():
            pairs = [(sum(abs(p[t] - q[t]) for t in kept), other) for other, q in shares.items() if other != source]
            more = [(p[t] - usual[t], t) for t in kept if own[source][t] and p[t] > usual[t]]
            out |= {(lang, source, "pair", item, value, i) for i, (value, item) in rank(pairs)}
            out |= {(lang, source, "term", item, value, i) for i, (value, item) in rank(more) if i <= 50}
    return out


@pytest.mark.parametrize("small", [False, True])
def test_audit_equals_plain_counting(spark, monkeypatch, small):
    if small:  # many transducers, loads and blocks
        for name, value in {"RANGE_TERMS": 30, "LOAD_BYTES": 3000, "BLOCK_TERMS": 16, "HELD_COUNTS": 50}.items():
            monkeypatch.setattr(source_divergence, name, value)
    rows = _documents()
    result = source_divergence.audit(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert len(result) == len(set(result))
    assert {tuple(row) for row in result} == _expected(rows)


def test_audit_of_nothing(spark):
    assert source_divergence.audit(spark.createDataFrame([], SCHEMA)).collect() == []


def test_transducer_numbers_its_words():
    rng = random.Random(2)
    words = sorted({"".join(rng.choice("abcé") for _ in range(rng.randint(1, 7))).encode() for _ in range(2000)})
    listed = words[::2]
    automaton = Transducer.from_bytes(Transducer.build(listed).to_bytes())
    ends = np.cumsum([len(word) for word in words])
    places = automaton.ordinals(np.frombuffer(b"".join(words), np.uint8), ends - [len(word) for word in words], ends)
    assert places.tolist() == [i // 2 if i % 2 == 0 else -1 for i in range(len(words))]
    assert [automaton.word(i) for i in range(automaton.size())] == listed
    endings = Transducer.build(sorted(a + b for a in (b"x", b"y", b"z") for b in (b"ing", b"ed", b"s")))
    assert len(endings.final) == 6  # the three stems share their endings
