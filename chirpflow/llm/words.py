"""Whole texts as arrays of word hashes and shingle hashes, computed in numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return, with A-Z lower-cased. UTF-8 keeps those bytes apart
from every other character, so the texts' byte buffers are hashed directly and
no Python string is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
# Bytes hashed at a time; a longer text is hashed alone.
CHUNK_BYTES = 1 << 20

_GOLDEN = 0x9E3779B97F4A7C15
_BASE = 0xD1342543DE82EF95
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _byte_codes() -> tuple[np.ndarray, np.ndarray]:
    letters = np.arange(256, dtype=np.uint64)
    letters[65:91] += np.uint64(32)
    blank = np.zeros(256, dtype=bool)
    blank[[9, 10, 11, 12, 13, 32]] = True
    codes = mix((letters + np.uint64(1)) * np.uint64(_GOLDEN))
    codes[blank] = 0
    return codes, blank


_CODES, _BLANK = _byte_codes()
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, length: int) -> np.ndarray:
    """``base`` to the powers 0, 1, ... modulo 2^64; kept for the usual chunk length."""
    if length <= CHUNK_BYTES + 1:
        if base not in _powers:
            _powers[base] = _powers_of_new(base, CHUNK_BYTES + 1)
        return _powers[base][:length]
    return _powers_of_new(base, length)


def _powers_of_new(base: int, length: int) -> np.ndarray:
    factors = np.full(length, base, dtype=np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


def _hash_rows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in ``data`` and the index of each row's first word."""
    word = ~_BLANK[data]
    first = np.zeros(len(data) + 1, dtype=bool)
    first[offsets] = True
    before = np.concatenate(([False], word[:-1])) & ~first[:-1]
    after = np.concatenate((word[1:], [False])) & ~first[1:]
    starts = np.flatnonzero(word & ~before)
    ends = np.flatnonzero(word & ~after) + 1
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_CODES[data] * _powers_of(_BASE, len(data)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _powers_of(_BASE_INVERSE, len(data) + 1)[starts])
    return hashes, np.searchsorted(starts, offsets)


def word_hashes(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text, the hashes of its words in order; none for a null or blank text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer or b"", dtype=np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, side="right")) - 1)
        end = min(end, len(texts))
        part = data[offsets[row] : offsets[end]]
        if len(part):
            hashes, places = _hash_rows(part, offsets[row : end + 1] - offsets[row])
        else:
            hashes, places = np.zeros(0, dtype=np.uint64), np.zeros(end - row + 1, dtype=np.int64)
        for k in range(end - row):
            yield hashes[places[k] : places[k + 1]]
        row = end


def shingle_set(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of the word sequences of length ``size``.

    A text with fewer words gives its whole sequence as one shingle; a text
    without words gives none.
    """
    if not len(words):
        return words
    size = min(size, len(words))
    count = len(words) - size + 1
    hashes = np.full(count, size, dtype=np.uint64)
    for k in range(size):
        hashes = hashes * np.uint64(_BASE) + words[k : k + count]
    return np.unique(mix(hashes))
