"""Per-device state for counting new devices (runs in Python workers).

Kept free of this package's other modules so its code can be shipped to executors by value.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd

CHANGES = "day int, dau long, new_devices long"
STATE = "days array<int>"


def day_changes(key: tuple, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """What a device's launches change in the figures of their days.

    The state holds all days of the device.  A launch on an earlier day than any before makes the device new on that day,
    and no longer on the day where it was new so far.
    """
    known = set(state.get[0]) if state.exists else set()
    fresh = {int(day) for frame in frames for day in frame["day"].unique()} - known
    if fresh:
        rows = [(day, 1, 0) for day in fresh]
        if not known or min(fresh) < min(known):
            rows += [(min(fresh), 0, 1), *((day, 0, -1) for day in sorted(known)[:1])]
        state.update((sorted(known | fresh),))
        yield pd.DataFrame(rows, columns=["day", "dau", "new_devices"])
