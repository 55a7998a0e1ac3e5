"""A minimal acyclic transducer: words to numbers, in one flat memory-mapped array.

Words that end alike share their last states. Every transition carries how many
words of the lexicon come before those it leads to, so the outputs along a word
add up to the word's number. Many words are looked up at once, one byte of each
per step.
"""

from __future__ import annotations

import mmap
import tempfile
from collections.abc import Iterable

import numpy as np


def compile_words(words: Iterable[bytes]) -> np.ndarray:
    """The transducer of the distinct ``words``, numbered in byte order, as int64 values.

    Layout: number of transitions; then their keys (state * 256 + byte, rising),
    targets and outputs; then for each state whether a word ends there.
    """
    # A state is a tuple (word ends here, transitions); equal states are one.
    numbers: dict[tuple, int] = {}
    sizes: list[int] = []
    states: list[tuple] = []

    def settle(ends: bool, arcs: list[tuple[int, int]]) -> int:
        state = (ends, tuple(arcs))
        if state not in numbers:
            numbers[state] = len(states)
            states.append(state)
            sizes.append(ends + sum(sizes[target] for _, target in arcs))
        return numbers[state]

    # The open path of the last word: whether a word ends, settled arcs, byte that led here.
    path: list[list] = [[False, [], 0]]

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            ends, arcs, byte = path.pop()
            path[-1][1].append((byte, settle(ends, arcs)))

    last = b""
    for word in sorted(set(words)):
        shared = next((k for k, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
        close(shared)
        path.extend([False, [], byte] for byte in word[shared:])
        path[-1][0] = True
        last = word
    close(0)
    root = settle(path[0][0], path[0][1])

    # The root becomes state 0, so that a lookup starts there.
    order = {root: 0} | {old: new for new, old in enumerate((k for k in range(len(states)) if k != root), start=1)}
    keys, targets, outputs = [], [], []
    for old, (ends, arcs) in enumerate(states):
        before = int(ends)
        for byte, target in arcs:
            keys.append(order[old] * 256 + byte)
            targets.append(order[target])
            outputs.append(before)
            before += sizes[target]
    rising = np.argsort(np.array(keys, dtype=np.int64))
    final = np.zeros(len(states), dtype=np.int64)
    final[[order[old] for old, (ends, _) in enumerate(states) if ends]] = 1
    parts = [np.array(x, dtype=np.int64)[rising] for x in (keys, targets, outputs)]
    return np.concatenate(([len(keys)], *parts, final))


class Lexicon:
    """A compiled transducer; each process that receives one maps it from a file."""

    def __init__(self, compiled: np.ndarray) -> None:
        count = int(compiled[0])
        self._all = compiled
        self._keys, self._targets, self._outputs = (compiled[1 + k * count : 1 + (k + 1) * count] for k in range(3))
        self._final = compiled[1 + 3 * count :]

    def __getstate__(self) -> bytes:
        return self._all.tobytes()

    def __setstate__(self, state: bytes) -> None:
        with tempfile.TemporaryFile() as file:
            file.write(state)
            file.flush()
            mapped = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        self.__init__(np.frombuffer(mapped, dtype=np.int64))

    def numbers(self, words: list[bytes]) -> np.ndarray:
        """Each word's number, or -1 for a word that isn't in the lexicon."""
        lengths = np.array([len(w) for w in words], dtype=np.int64)
        data = np.frombuffer(b"".join(words), dtype=np.uint8).astype(np.int64)
        starts = np.cumsum(lengths) - lengths
        state, number = np.zeros(len(words), dtype=np.int64), np.zeros(len(words), dtype=np.int64)
        alive, depth = np.flatnonzero(lengths > 0), 0
        if not len(self._keys):
            state[alive] = -1
            alive = alive[:0]
        while len(alive):
            key = state[alive] * 256 + data[starts[alive] + depth]
            arc = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
            found = self._keys[arc] == key
            state[alive] = np.where(found, self._targets[arc], -1)
            number[alive] += self._outputs[arc]
            depth += 1
            alive = alive[found & (lengths[alive] > depth)]
        return np.where((state >= 0) & (self._final[state] == 1), number, -1)
