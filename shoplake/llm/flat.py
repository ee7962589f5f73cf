"""Arrow texts as one numpy array of bytes, in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK = 4 << 20


def text_chunks(texts: pa.Array, size: int = CHUNK) -> Iterator[pa.Array]:
    """Runs of neighbouring texts of about ``size`` bytes; null becomes empty."""
    texts = pc.fill_null(texts, "")
    step = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64)) // size
    cuts = np.append(np.flatnonzero(np.append(True, step[1:] != step[:-1])), len(texts)) if len(texts) else [0]
    for a, b in zip(cuts[:-1], cuts[1:]):
        yield texts.slice(a, b - a)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, one after the other, and their borders."""
    data = np.frombuffer(b"".join(pc.cast(texts, pa.binary()).to_pylist()), np.uint8)
    return data, np.append(0, np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64)))
