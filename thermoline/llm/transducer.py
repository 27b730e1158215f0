"""A minimal acyclic transducer: a word list that numbers its own words.

States that accept the same endings are one state, so the list takes little
room. Each transition carries how many words come before those that take it;
the sum along a word's path is the word's place in byte order, from 0.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

import numpy as np


class Transducer:
    """States are numbers; the last one is the start. Transitions are sorted
    by ``state * 256 + byte``, so many words advance by one binary search."""

    def __init__(self, keys: np.ndarray, targets: np.ndarray, before: np.ndarray, final: np.ndarray):
        self.keys, self.targets, self.before, self.final = keys, targets, before, final

    @classmethod
    def build(cls, words: Iterable[bytes]) -> Transducer:
        """From distinct words in byte order."""
        states: dict[tuple, int] = {}  # (final, transitions) of each finished state
        path: list[tuple[list, list]] = [([False], [])]  # the last word's states
        previous = b""

        def finish_below(depth: int) -> None:
            while len(path) > depth + 1:
                (final,), edges = path.pop()
                state = states.setdefault((final, tuple(edges)), len(states))
                path[-1][1].append((previous[len(path) - 1], state))

        for word in words:
            finish_below(len(os.path.commonprefix([previous, word])))
            path.extend(([False], []) for _ in range(len(word) - len(path) + 1))
            path[-1][0][0] = True
            previous = word
        finish_below(0)
        (final,), edges = path[0]
        counts: list[int] = []  # words below each state; targets come first
        rows = []
        for state, (final_state, transitions) in enumerate([*states, (final, tuple(edges))]):
            n = int(final_state)
            for byte, target in transitions:
                rows.append((state * 256 + byte, target, n))
                n += counts[target]
            counts.append(n)
        table = np.array(rows, np.int64).reshape(-1, 3)
        finals = np.array([key[0] for key in states] + [final], bool)
        return cls(table[:, 0].copy(), table[:, 1].astype(np.int32), table[:, 2].copy(), finals)

    def to_bytes(self) -> bytes:
        sizes = np.array([len(self.keys), len(self.final)], np.int64)
        return b"".join(a.tobytes() for a in (sizes, self.keys, self.before, self.targets, self.final))

    @classmethod
    def from_bytes(cls, data: bytes) -> Transducer:
        edges, states = np.frombuffer(data, np.int64, 2)
        keys = np.frombuffer(data, np.int64, edges, 16)
        before = np.frombuffer(data, np.int64, edges, 16 + 8 * edges)
        targets = np.frombuffer(data, np.int32, edges, 16 + 16 * edges)
        return cls(keys, targets, before, np.frombuffer(data, bool, states, 16 + 20 * edges))

    def ordinals(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The place of each word ``data[start:end]``, or -1 if it isn't listed.

        All words advance together, byte by byte, and leave when they end or
        when the list has nothing that starts like them.
        """
        found = np.full(len(starts), -1, np.int64)
        word, at, end = np.arange(len(starts)), starts, ends
        state = np.full(len(starts), len(self.final) - 1)
        place = np.zeros(len(starts), np.int64)
        while len(word):
            ended = at == end
            if ended.any():
                listed = ended & self.final[state]
                found[word[listed]] = place[listed]
                going = np.flatnonzero(~ended)
                word, at, end, state, place = word[going], at[going], end[going], state[going], place[going]
            if not len(word) or not len(self.keys):
                break
            key = state * 256 + data[at]
            edge = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = np.flatnonzero(self.keys[edge] == key)
            edge = edge[known]
            word, at, end = word[known], at[known] + 1, end[known]
            state, place = self.targets[edge].astype(np.int64), place[known] + self.before[edge]
        return found

    def size(self) -> int:
        """How many words are listed."""
        n, state = 0, len(self.final) - 1
        while True:
            last = int(np.searchsorted(self.keys, state * 256 + 256)) - 1
            if last < 0 or self.keys[last] < state * 256:
                return n + int(self.final[state])
            n += int(self.before[last])
            state = int(self.targets[last])

    def word(self, ordinal: int) -> bytes:
        """The word at a place of the list."""
        state, out = len(self.final) - 1, bytearray()
        while not (ordinal == 0 and self.final[state]):
            first, last = np.searchsorted(self.keys, (state * 256, state * 256 + 256))
            edge = first + int(np.searchsorted(self.before[first:last], ordinal, "right")) - 1
            out.append(int(self.keys[edge]) & 255)
            ordinal -= int(self.before[edge])
            state = int(self.targets[edge])
        return bytes(out)
