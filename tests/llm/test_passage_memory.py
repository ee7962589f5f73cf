"""The memory that a scan of long texts takes."""

import tracemalloc

import numpy as np

from shoplake.llm.passages import find_anchors


def test_the_anchor_scan_of_long_texts_takes_little_memory():
    data = np.random.default_rng(1).integers(97, 122, 4 << 20, np.uint8)  # random letters, made up for the test
    tracemalloc.start()
    places = sum(len(at) for at, _, _ in find_anchors(data, np.array([0, len(data)])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert places > 10_000 and peak < 64 << 20
