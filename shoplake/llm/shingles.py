"""Sets of word shingles as 64-bit hashes, for many texts at a time."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from shoplake.llm.flat import text_bytes

WORDS = 3

_RANDOM = np.random.Generator(np.random.PCG64(7))
#: A random value for each byte, with A-Z as a-z, and odd factors for places in a word and in a shingle.
_BYTE = _RANDOM.integers(1, 2**63, 256, np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_PLACE = _RANDOM.integers(0, 2**63, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_IN_SHINGLE = _RANDOM.integers(0, 2**63, 16, np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; different values stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and the borders of each text's words.

    Words are runs of bytes other than ASCII white space; A-Z count as a-z.
    """
    data, border = text_bytes(texts)
    inside = ~_SPACE[data]
    starts = inside & np.append(True, ~inside[:-1])[:len(data)]
    starts[border[:-1][border[:-1] < border[1:]]] = inside[border[:-1][border[:-1] < border[1:]]]
    first = np.flatnonzero(starts)
    if not len(first):
        return np.zeros(0, np.uint64), np.zeros(len(border), np.int64)
    kept = np.flatnonzero(inside)
    begin = np.searchsorted(kept, first)
    place = np.arange(len(kept)) - np.repeat(begin, np.diff(np.append(begin, len(kept))))
    powers = np.multiply.accumulate(np.full(place.max() + 1, _PLACE))
    return mixed(np.add.reduceat(_BYTE[data[kept]] * powers[place], begin)), np.searchsorted(first, border)


def shingle_sets(texts: pa.Array, words: int = WORDS) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text with fewer words than a shingle has one shingle, all its words; a text without words
    has none.
    """
    word, border = word_hashes(texts)
    whole = np.zeros(max(len(word) - words + 1, 0), np.uint64)
    for k in range(words):
        whole += word[k:k + len(whole)] * _IN_SHINGLE[k]
    whole = mixed(whole)
    sets = []
    for a, b in zip(border[:-1], border[1:]):
        if b - a >= words:
            sets.append(np.unique(whole[a:b - words + 1]))
        elif b > a:
            short = (word[a:b] * _IN_SHINGLE[:b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
            sets.append(mixed(np.array([short], np.uint64)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
