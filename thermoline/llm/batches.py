"""Array work on Arrow batches of texts: words, and hashes of text windows.

A batch of texts is one run of UTF-8 bytes with offsets, so words and windows
of every text in it are found together, without a Python step per word.
Batches are cut into pieces of bounded size first; only a single longer text
makes a larger piece.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

PIECE_BYTES = 4 << 20

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True


class Piece(NamedTuple):
    """Some texts of a batch: their rows, bytes and where each one starts."""

    start: int  # first row within the batch
    data: np.ndarray  # uint8
    offsets: np.ndarray  # int64, one more than there are texts


def pieces(texts: pa.Array, piece_bytes: int = PIECE_BYTES) -> Iterator[Piece]:
    """The texts of a string column, null as empty, in pieces of whole texts."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + piece_bytes, "right")) - 1)
        yield Piece(start, data[ends[start] : ends[stop]], ends[start : stop + 1] - ends[start])
        start = stop


class Words(NamedTuple):
    """The words of a piece, as bytes joined by single spaces."""

    data: np.ndarray  # uint8
    starts: np.ndarray  # of each word in data
    ends: np.ndarray
    text: np.ndarray  # which text each word belongs to


def split_words(piece: Piece) -> Words:
    """Words are maximal runs without ASCII white space."""
    data, offsets = piece.data, piece.offsets
    inner = ~_IS_SPACE[data]
    before = np.empty_like(inner)  # is the byte before this one in the same word?
    before[:1] = False
    before[1:] = inner[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    first = inner & ~before
    first[heads] = inner[heads]
    kept = inner | before  # the first space after a word stays as separator
    place = np.cumsum(kept) - kept
    starts = np.flatnonzero(first)
    follows = np.append(~inner[1:], True)
    follows[heads[heads > 0] - 1] = True
    ends = np.flatnonzero(inner & follows)
    text = np.searchsorted(offsets, starts, "right") - 1
    joined = np.where(inner, data, np.uint8(32))[kept]
    return Words(joined, place[starts], place[ends] + 1, text)


# Hash of a byte window: sum of value(byte) * BASE**position modulo 2**64,
# moved to position 0 by the inverse power, so that prefix sums give any
# window. Values are fixed random numbers.
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_VALUES = np.random.default_rng(20240501).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(kind: str, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        steps = np.full(n + n // 2, _BASE if kind == "up" else _INVERSE, np.uint64)
        steps[0] = 1
        _powers[kind] = np.multiply.accumulate(steps)
    return _powers[kind][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all its bits."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def prefix_sums(data: np.ndarray) -> np.ndarray:
    sums = np.empty(len(data) + 1, np.uint64)
    sums[0] = 0
    np.cumsum(_VALUES[data] * _power("up", len(data)), out=sums[1:])
    return sums


def window_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the windows ``data[start:end]`` of one piece."""
    return mix((sums[ends] - sums[starts]) * _power("down", len(sums))[starts])


def planes(values: np.ndarray) -> bytes:
    """Numbers as bytes: the lowest byte of each, then the next, and so on.

    Sorted ids and small counts differ in few of these, so the shuffle
    compresses the rest to almost nothing.
    """
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def from_planes(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()
