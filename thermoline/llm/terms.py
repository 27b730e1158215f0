"""Terms: runs of letters and of characters beyond ASCII, A-Z lower-cased."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from thermoline.llm.batches import Piece

# In UTF-8 every byte of a character beyond ASCII is 128 or more.
_LETTER = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


class Terms(NamedTuple):
    """The terms of a piece: their bytes without gaps, and where each starts."""

    data: np.ndarray  # uint8
    offsets: np.ndarray  # int64, one more than there are terms
    text: np.ndarray  # which text each term belongs to

    def array(self) -> pa.Array:
        return pa.Array.from_buffers(pa.large_binary(), len(self.text), [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)])


def split_terms(piece: Piece) -> Terms:
    """All terms of all texts of a piece, in order."""
    inner = _LETTER[piece.data]
    first = inner.copy()
    first[1:] &= ~inner[:-1]
    heads = piece.offsets[:-1][piece.offsets[:-1] < len(inner)]
    first[heads] = inner[heads]
    starts = np.flatnonzero(first)
    text = np.searchsorted(piece.offsets, starts, "right") - 1
    kept = np.cumsum(inner)
    offsets = np.append(kept[starts] - 1, kept[-1] if len(kept) else 0).astype(np.int64)
    return Terms(_LOWER[piece.data[inner]], offsets, text)
