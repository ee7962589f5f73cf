"""State that lets only the first version of each row through (runs in Python workers).

Neighbouring ids share one state, so a batch calls Python once for many rows.  Kept free of this
package's other modules so its code can be shipped to executors by value.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

FIRST_VERSION = "table_name string, id long, partition int, offset long, ingest_micros long, row string"
#: A block holds the ids that agree in all but their last ``BLOCK_BITS`` bits.
BLOCK_BITS = 11
#: One bit for each id of the block: whether the row has passed.
PASSED = "passed binary"


def first_version(key: tuple, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Of each id the row with the lowest source position, once per table and id, whatever versions follow."""
    stored = state.get[0] if state.exists else bytes(2 ** BLOCK_BITS // 8)
    passed = np.unpackbits(np.frombuffer(stored, dtype=np.uint8))
    firsts = None
    for frame in frames:
        new = frame[passed[_places(frame)] == 0]
        both = new if firsts is None else pd.concat([firsts, new])
        firsts = both.sort_values(["partition", "offset"]).drop_duplicates("id")
    if firsts is not None and len(firsts):
        passed[_places(firsts)] = 1
        state.update((np.packbits(passed).tobytes(),))
        yield firsts[[column.split()[0] for column in FIRST_VERSION.split(", ")]]


def _places(frame: pd.DataFrame) -> np.ndarray:
    return frame["id"].to_numpy(dtype=np.int64) & (2 ** BLOCK_BITS - 1)
