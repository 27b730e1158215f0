"""How many guesses a password withstands, by its cheapest segmentation.

A value is cut into words, dates, repeats, keyboard walks and characters that
have to be tried one by one. Each segment costs the binary logarithm of the
guesses it takes, and dynamic programming over the end positions finds the
cheapest sequence. Time grows in proportion to the value's length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from math import comb, log2

SHORTEST, LONGEST = 3, 32  # letters of a word
UNIT = 16  # characters of what a repeat repeats, at most
JOIN = 1.0  # for the choice of where a segment ends

# Rows of keys, and the two usual sequences, along which walks go either way.
ROWS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./", "abcdefghijklmnopqrstuvwxyz", "0123456789")
STEPS = {pair for row in ROWS for a, b in zip(row, row[1:]) for pair in (a + b, b + a)} | {
    pair for up, down in zip(ROWS[:3], ROWS[1:4]) for a, b in zip(up, down) for pair in (a + b, b + a)
}
WALK_START, WALK_STEP = log2(47), log2(4.6)  # keys, and neighbours of one on average

_YEAR, _MONTH, _DAY = r"(?:19|20)\d\d", r"(?:1[0-2]|0?[1-9])", r"(?:3[01]|[12]\d|0?[1-9])"
DATE = re.compile(
    rf"(?=({_YEAR}([-/._]?){_MONTH}\2{_DAY}|{_DAY}([-/._]?){_MONTH}\3{_YEAR}|{_MONTH}([-/._]?){_DAY}\4{_YEAR}|{_YEAR}))", re.ASCII
)
DAY, YEAR = log2(366 * 200), log2(200)

LETTERS = re.compile("[a-z]+")
LOOKALIKES = str.maketrans("@4831!0$57", "aabeilosst")  # written for letters


def _plain(value: str) -> str:
    """Lower-cased, with letters for look-alikes, character by character."""
    return "".join(c.lower() if len(c.lower()) == 1 else c for c in value).translate(LOOKALIKES)


def pieces_of(value: str) -> Iterator[str]:
    """Every run of letters in ``value`` that might be a word, in lower case."""
    for run in LETTERS.findall(_plain(value)):
        for start in range(len(run) - SHORTEST + 1):
            for end in range(start + SHORTEST, min(start + LONGEST, len(run)) + 1):
                yield run[start:end]


def _alphabet(character: str) -> float:
    if character.isascii():
        return 10 if character.isdigit() else 26 if character.isalpha() else 33
    return 128


def _spelling(text: str) -> float:
    """Guesses for the case of a word's letters, and for look-alikes."""
    lookalikes = float(sum(not c.isalpha() for c in text))
    upper = sum(c.isupper() for c in text)
    if not upper:
        return lookalikes
    usual = upper == len(text) or upper == 1 and text[0].isupper()
    return lookalikes + 1 + (0 if usual else log2(comb(len(text), upper)))


def _patterns(value: str, words: Mapping[str, float]) -> Iterator[tuple[int, int, float]]:
    """Start, end and cost of words, dates and walks, by start."""
    plain = _plain(value)
    walk = [0] * (len(value) + 1)  # steps that lead on from each position
    for i in range(len(value) - 2, -1, -1):
        walk[i] = walk[i + 1] + 1 if value[i : i + 2].lower() in STEPS else 0
    dates = {m.start(): m.end(1) for m in DATE.finditer(value)}
    for i in range(len(value)):
        for end in range(i + SHORTEST, min(i + LONGEST, len(value)) + 1):
            cost = words.get(plain[i:end])
            if cost is not None:
                yield i, end, cost + _spelling(value[i:end])
        if walk[i] >= 2:
            for steps in {2, walk[i]}:
                yield i, i + steps + 1, WALK_START + steps * WALK_STEP
        if i in dates:
            yield i, dates[i], YEAR if dates[i] == i + 4 and value[i : i + 4].isdigit() else DAY + 2


def guess_bits(value: str, words: Mapping[str, float]) -> float:
    """Binary logarithm of the guesses for ``value``.

    ``words`` gives that of single words, in lower case.
    """
    best = [0.0] + [float("inf")] * len(value)
    patterns = _patterns(value, words)
    following = next(patterns, None)
    run = [0] * (UNIT + 1)  # characters so far that equal the one a unit before
    for i, character in enumerate(value):
        best[i + 1] = min(best[i + 1], best[i] + log2(_alphabet(character)))
        while following and following[0] == i:
            _, end, cost = following
            best[end] = min(best[end], best[i] + cost + JOIN)
            following = next(patterns, None)
        for unit in range(1, min(UNIT, i) + 1):
            run[unit] = run[unit] + 1 if character == value[i - unit] else 0
            if run[unit] >= max(unit, 2):
                # The first unit is paid for already; the rest is its number.
                start = i + 1 - run[unit]
                best[i + 1] = min(best[i + 1], best[start] + log2(1 + run[unit] / unit) + JOIN)
    return best[-1]
