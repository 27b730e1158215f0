"""The secret scan. All passwords, keys and tokens here are made up."""

from __future__ import annotations

import hashlib
import re

import pytest

from thermoline.llm import secrets
from thermoline.llm.guess_cost import guess_bits

SCHEMA = "doc_id long, text string, spans string, value string, row long, rows long, term string"
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
HEX = "0123456789abcdef" * 2
TEXTS = [
    "Set API_KEY = 'abcdefgh' or apikey:short, then toKen:\"secret: abcdefghij\"",
    f"é中 token = \"{HEX}\" and {HEX[:31]} or x{HEX}z AKIAABCDEFGHIJKL AKIA12 xAKIAAKIAAKIAAKIA",
    "The password is Xk9#mQ2$vL!p. The password is required. pwd: changeme",
    "ſecret=abcdefghijk secret=abcdefghijk",
    "pwd: Xk9#mQ2$vL!p", None, "", " ", "change me, it is required " * 20_000, "change me " * 50,
]


def _known(text: str) -> list[tuple[int, int, int]]:
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    return sorted(found + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32])


def test_scan(spark, tmp_path):
    rows = [(i, text, "x", "y", 1, 2, "z") for i, text in enumerate(TEXTS + TEXTS[:2])]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    result = {row["doc_id"]: row for row in secrets.scan_documents(spark, str(tmp_path)).collect()}
    assert len(result) == len(rows)
    guessed = {}
    for doc_id, text, *_ in rows:
        row, known = result[doc_id], _known(text or "")
        assert [row["n_assign"], row["n_access"], row["n_hex"]] == [sum(k == kind for _, k, _ in known) for kind in range(3)]
        listed = ",".join(f"{secrets.KINDS[kind]}:{start}:{end}" for start, kind, end in known)
        assert row["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
        spans = [span for span in row["spans"].split(",") if span]
        assert [span for span in spans if not span.startswith("guess")] == [span for span in listed.split(",") if span]
        assert spans == sorted(spans, key=lambda s: (int(s.split(":")[1]), secrets.KINDS.index(s.split(":")[0])))
        places = [tuple(map(int, span.split(":")[1:])) for span in spans if span.startswith("guess")]
        guessed[doc_id] = [text[start:end] for start, end in places]
    assert guessed[2] == ["Xk9#mQ2$vL!p"] and guessed[4] == ["Xk9#mQ2$vL!p"]
    assert HEX in guessed[1][0]
    assert not any(guessed[i] for i in (5, 6, 7, 8, 9))


def test_nothing_to_scan(spark):
    assert secrets.find_secrets(spark.createDataFrame([], SCHEMA)).collect() == []


WORDS = {"change": 8.0, "dragon": 11.0, "password": 8.0}


@pytest.mark.parametrize("easy, hard", [
    ("changeme", "cgnahmee"),  # a word
    ("P@ssw0rd", "P#ssw&rd"),  # look-alikes
    ("2024-01-15", "2924-71-95"),  # a date
    ("abcabcabcabc", "abcbacacbcab"),  # a repeat
    ("qwertyuiop", "qetuowryip"),  # a walk over the keys
    ("dragon1999", "dragon7263"),
])
def test_patterns_are_cheaper_than_their_characters(easy, hard):
    assert guess_bits(easy, WORDS) < guess_bits(hard, WORDS) - 3


def test_cost_is_that_of_the_cheapest_segmentation():
    assert guess_bits("", WORDS) == 0
    assert guess_bits("dragonchange", WORDS) == pytest.approx(11 + 8 + 2)
    assert guess_bits("x" * 50_000, WORDS) < 30
