"""The words of many texts at once: runs of ASCII letters, digits and all characters beyond ASCII.

A-Z count as a-z.  Words are told apart by 64-bit hashes of their bytes and length.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shoplake.llm.flat import CHUNK
from shoplake.llm.shingles import mixed

_RANDOM = np.random.Generator(np.random.PCG64(23))
_VALUE = _RANDOM.integers(1, 2**63, 256, np.uint64)
_BASE = int(_RANDOM.integers(0, 2**62)) * 2 + 1
_LENGTH = _RANDOM.integers(0, 2**63, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_INSIDE = np.zeros(256, bool)
_INSIDE[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True


def _powers(base: int, size: int) -> np.ndarray:
    return np.multiply.accumulate(np.append(np.uint64(1), np.full(size, base % 2**64, np.uint64)))


_ROOM = 2 * CHUNK
_POWER, _INVERSE = _powers(_BASE, _ROOM), _powers(pow(_BASE, -1, 2**64), _ROOM)


class Words(NamedTuple):
    #: Lower-cased bytes of all texts, with one byte between texts that is in no word.
    data: np.ndarray
    #: First byte of each word and the byte after its last.
    begin: np.ndarray
    end: np.ndarray
    name: np.ndarray
    #: Text k has the words ``border[k]`` to ``border[k + 1] - 1``.
    border: np.ndarray

    def text(self, first: int, count: int) -> bytes:
        """``count`` words from ``first`` on, with single spaces."""
        span = slice(first, first + count)
        return b" ".join(self.data[a:b].tobytes() for a, b in zip(self.begin[span], self.end[span]))


def split_words(texts: pa.Array) -> Words:
    """All words of an array of texts; null has none."""
    texts = pc.cast(pc.fill_null(texts, ""), pa.binary())
    data = _LOWER[np.frombuffer(b"\0".join([*texts.to_pylist(), b""]), np.uint8)]
    edges = np.flatnonzero(np.diff(np.pad(_INSIDE[data], 1).view(np.int8)))
    begin, end = edges[::2], edges[1::2]
    power, inverse = (_POWER, _INVERSE) if len(data) <= _ROOM else (
        _powers(_BASE, len(data)), _powers(pow(_BASE, -1, 2**64), len(data)))
    sums = np.append(np.uint64(0), np.cumsum(_VALUE[data] * power[:len(data)], dtype=np.uint64))
    name = mixed((sums[end] - sums[begin]) * inverse[begin] + (end - begin).astype(np.uint64) * _LENGTH)
    starts = np.append(0, np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64) + 1))
    return Words(data, begin, end, name, np.searchsorted(begin, starts))
