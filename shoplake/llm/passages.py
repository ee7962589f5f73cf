"""Removing passages that repeat anywhere in a corpus, byte for byte.

Every string of ``LENGTH`` bytes that starts in two places is removed in both.  Instead
of one suffix array over the whole corpus, only suffixes that can matter are sorted:

1. Each window of ``LENGTH`` bytes names an anchor, its ``GRAM`` bytes with the smallest hash.
   Equal windows have equal anchors, so a window whose anchor is unique can't repeat.
2. Anchors that repeat with all the text in reach of them settle every window around them.
3. For the rest, the texts to the right and to the left of equal anchors are
   sorted by deep-shallow sorting.  A window repeats if another anchor's surroundings agree with
   it on both sides far enough, which the common prefixes of neighbours tell.
4. An anchor with more than ``CROWD`` different surroundings, such as a passage that many texts
   quote, isn't sorted in one place.  Hashes of its windows are counted across the cluster:
   first what neighbouring windows have in common, then the single windows that this leaves open.

Windows never cross documents.  A null text counts as empty; texts under ``LENGTH`` bytes lose
nothing.  Repeated rows are copies of each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.flat import text_bytes, text_chunks
from shoplake.llm.shingles import mixed
from shoplake.llm.suffix_sort import sort_strings
from shoplake.session import stage

LENGTH, GRAM = 400, 32
#: Bytes that are scanned for anchors together; the scan takes some 70 times as much memory.
CHUNK = 256 << 10
#: Places that an anchor can have in a window.
SPAN = LENGTH - GRAM + 1
#: Surroundings that are sorted together.
BLOCK = 2048
#: The most surroundings of one anchor that one task sorts; they take about 25 MB.
CROWD = 32_768
#: Neighbouring windows that are compared, or first counted, together.
STEP = 20

_RANDOM = np.random.Generator(np.random.PCG64(5))
_BYTE = _RANDOM.integers(1, 2**63, 256, np.uint64)
_BASE = int(_RANDOM.integers(0, 2**62)) * 2 + 1
_ROOM = CHUNK + 4 * LENGTH
_POWER = np.multiply.accumulate(np.append(np.uint64(1), np.full(_ROOM, _BASE, np.uint64)))
_INVERSE = np.multiply.accumulate(np.append(np.uint64(1), np.full(_ROOM, pow(_BASE, -1, 2**64), np.uint64)))


def _sliding(values: np.ndarray, best: np.ufunc, idle: int) -> np.ndarray:
    """``best`` of each ``SPAN`` neighbouring values, from each place on."""
    rows = -(-len(values) // SPAN) + 1
    grid = np.full(rows * SPAN, idle, np.uint64)
    grid[:len(values)] = values
    grid = grid.reshape(rows, SPAN)
    ahead = best.accumulate(grid, axis=1).ravel()
    back = best.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    return best(back[:len(values)], ahead[SPAN - 1:][:len(values)])


def find_anchors(data: np.ndarray, border: np.ndarray, chunk: int = CHUNK) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Anchors of all windows: their places, hashes and hashes of all text in reach.

    Windows are taken in steps of ``chunk``.  An anchor that windows of two steps share is found by both.
    """
    for a in range(0, len(data), chunk):
        low, high = max(a - SPAN, 0), min(a + chunk + 2 * LENGTH, len(data))
        part = data[low:high]
        if len(part) < LENGTH:
            continue
        sums = np.append(np.uint64(0), np.cumsum(_BYTE[part] * _POWER[:len(part)], dtype=np.uint64))
        grams = len(part) - GRAM + 1
        value = mixed((sums[GRAM:] - sums[:-GRAM]) * _INVERSE[:grams])
        place = np.arange(low, low + grams)
        text = np.searchsorted(border, place, side="right")
        whole = (place + LENGTH <= border[text]) & (place >= a) & (place < a + chunk)
        lowest = np.where(whole, _sliding(value, np.minimum, 2**64 - 1), np.uint64(0))
        chosen = np.flatnonzero(value == _sliding(lowest[::-1], np.maximum, 0)[::-1])
        at, text = place[chosen], text[chosen]
        left, right = np.maximum(at - SPAN + 1, border[text - 1]), np.minimum(at + LENGTH, border[text])
        reach = (sums[right - low] - sums[left - low]) * _INVERSE[left - low]
        yield at, value[chosen], mixed(reach + (right - at).astype(np.uint64) * np.uint64(1 << 20) + (at - left).astype(np.uint64))


def anchor_table(rows: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """``id``, ``key``, ``n_bytes``, ``sha256`` and the ``anchors`` of each row of ``id``, ``key``, ``text``.

    Each place is listed once, so that an anchor counts as repeated only if it is found in two places.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in text_chunks(batch["text"], chunk):
                data, border = text_bytes(texts)
                found = [np.concatenate(x) for x in zip(*find_anchors(data, border, chunk))] or [np.zeros(0, np.uint64)] * 3
                at, once = np.unique(found[0].astype(np.int64), return_index=True)
                value, reach = found[1][once].view(np.int64), found[2][once].view(np.int64)
                text = np.searchsorted(border, at, side="right") - 1
                anchors = pa.StructArray.from_arrays(
                    [pa.array(value), pa.array(reach), pa.array((at - border[text]).astype(np.int32))], ["anchor", "reach", "at"])
                yield pa.RecordBatch.from_pydict({
                    "id": batch["id"].slice(done, len(texts)), "key": batch["key"].slice(done, len(texts)),
                    "n_bytes": pa.array(np.diff(border)),
                    "sha256": [hashlib.sha256(data[a:b]).hexdigest() for a, b in zip(border[:-1], border[1:])],
                    "anchors": pa.ListArray.from_arrays(np.searchsorted(at, border).astype(np.int32), anchors)})
                done += len(texts)

    return rows.mapInArrow(scan, "id long, key long, n_bytes long, sha256 string, "
                                 "anchors array<struct<anchor: long, reach: long, at: int>>")


def repeated_starts(group: np.ndarray, left: np.ndarray, right: np.ndarray,
                    n_left: np.ndarray, n_right: np.ndarray) -> np.ndarray:
    """For each anchor and each number of bytes before it: whether the window that begins there repeats.

    ``left`` (read away from the anchor) and ``right`` are the surroundings of the anchors of each ``group``.
    """
    sides = sort_strings(left, group), sort_strings(right, group)
    out = np.empty((len(group), SPAN), bool)
    for steps in np.array_split(np.arange(SPAN), SPAN // STEP):
        key = np.zeros((len(group), len(steps)), np.int64)
        for (order, shared), needed in zip(sides, (steps, LENGTH - steps)):
            parted = (shared[:, None] < needed) | (shared[:, None] < 0)
            classes = np.empty_like(key)
            classes[order] = np.cumsum(parted, axis=0)
            key = key * (len(group) + 1) + classes
        inside = (steps <= n_left[:, None]) & (LENGTH - steps <= n_right[:, None])
        key = np.where(inside, key, -1 - np.arange(len(group))[:, None])
        order = np.argsort(key, axis=0)
        ranked = np.take_along_axis(key, order, 0)
        same = np.zeros_like(inside)
        same[1:] = ranked[1:] == ranked[:-1]
        same[:-1] |= same[1:]
        part = np.empty_like(same)
        np.put_along_axis(part, order, same, 0)
        out[:, steps] = part
    return out


def _matrix(strings: list[bytes], width: int) -> np.ndarray:
    return np.frombuffer(b"".join(s.ljust(width, b"\0") for s in strings), np.uint8).reshape(-1, width)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranges of repeated window starts, relative to the anchor, for neighbouring rows of equal anchors."""
    def settle(rows: list[tuple]) -> pa.RecordBatch:
        anchor, reach, left, right = zip(*rows)
        found = repeated_starts(np.array(anchor), _matrix([x[::-1] for x in left], SPAN + 7), _matrix(right, LENGTH),
                                np.array([len(x) for x in left]), np.array([len(x) for x in right]))
        edge = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        row, first = np.nonzero(edge == 1)
        last = np.nonzero(edge == -1)[1] - 1
        return pa.RecordBatch.from_pydict({
            "anchor": pa.array(np.array(anchor)[row]), "reach": pa.array(np.array(reach)[row]),
            "low": pa.array((-last).astype(np.int32)), "high": pa.array((-first).astype(np.int32))})

    held: list[tuple] = []
    for batch in batches:
        for row in zip(*(batch[c].to_pylist() for c in ("anchor", "reach", "left", "right"))):
            if len(held) >= BLOCK and row[0] != held[-1][0]:
                yield settle(held)
                held = []
            held.append(row)
    if held:
        yield settle(held)


class _Surroundings:
    """Hashes of stretches around the anchors of a batch, given by their distance from the anchor."""

    def __init__(self, batch: pa.RecordBatch):
        left, right = batch["left"].to_pylist(), batch["right"].to_pylist()
        self.before, self.after = (np.array([len(x) for x in side], np.int64) for side in (left, right))
        text = _matrix([x.rjust(SPAN - 1, b"\0") + y for x, y in zip(left, right)], SPAN - 1 + LENGTH)
        sums = np.cumsum(_BYTE[text] * _POWER[:text.shape[1]], axis=1, dtype=np.uint64)
        self.sums = np.pad(sums, ((0, 0), (1, 0)))

    def windows(self, row: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Whether the windows that begin ``before`` bytes ahead of the anchor lie in the text."""
        return (before <= self.before[row]) & (LENGTH - before <= self.after[row])

    def hashes(self, row: np.ndarray, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        before, after = np.minimum(before, self.before[row]), np.minimum(after, self.after[row])
        a, b = SPAN - 1 - before, SPAN - 1 + after
        value = (self.sums[row, b] - self.sums[row, a]) * _INVERSE[a]
        return mixed(value + (before * 1024 + after).astype(np.uint64)).view(np.int64)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most 1,024, which keeps their hashes small."""
    return (batch.slice(a, 1024) for batch in batches for a in range(0, len(batch), 1024))


def _shared_and_whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every ``STEP`` neighbouring windows of an anchor: hashes of what all share and of all they cover."""
    for batch in _pieces(batches):
        around = _Surroundings(batch)
        low = np.arange(0, SPAN, STEP)
        row, low = np.repeat(np.arange(len(batch)), len(low)), np.tile(low, len(batch))
        high = np.minimum(low + STEP, SPAN) - 1
        real = np.maximum(low, LENGTH - around.after[row]) <= np.minimum(high, around.before[row])
        row, low, high = row[real], low[real], high[real]
        yield pa.RecordBatch.from_pydict({
            "anchor": batch["anchor"].take(pa.array(row)), "reach": batch["reach"].take(pa.array(row)),
            "first": pa.array(low.astype(np.int32)), "shared": pa.array(around.hashes(row, low, LENGTH - high)),
            "whole": pa.array(around.hashes(row, high, LENGTH - low))})


def _single_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of each window in the groups of ``STEP`` that ``firsts`` lists."""
    for batch in _pieces(batches):
        around = _Surroundings(batch)
        firsts = batch["firsts"].to_pylist()
        row = np.repeat(np.arange(len(batch)), [len(x) * STEP for x in firsts])
        before = (np.array([x for some in firsts for x in some], np.int64)[:, None] + np.arange(STEP)).ravel()
        real = (before < SPAN) & around.windows(row, before)
        row, before = row[real], before[real]
        yield pa.RecordBatch.from_pydict({
            "anchor": batch["anchor"].take(pa.array(row)), "reach": batch["reach"].take(pa.array(row)),
            "before": pa.array(before.astype(np.int32)), "window": pa.array(around.hashes(row, before, LENGTH - before))})


def crowded_ranges(sides: DataFrame) -> DataFrame:
    """Repeated window starts around anchors of any number of surroundings, without gathering an anchor's rows.

    Neighbouring windows that cover the same text as another anchor's all repeat.  Those that share
    nothing in full with another anchor's can't.  Only the windows in between are counted one by one.
    """
    groups = stage(sides.mapInArrow(_shared_and_whole, "anchor long, reach long, first int, shared long, whole long"), "window-groups")
    kinds = groups.groupBy("first", "shared", "whole").agg(
        F.count(F.lit(1)).alias("times"), F.min(F.struct("anchor", "reach")).alias("one"))
    all_repeat = groups.join(kinds.filter("times > 1"), ["first", "shared", "whole"], "left_semi").select(
        "anchor", "reach", (1 - F.least(F.col("first") + STEP, F.lit(SPAN))).alias("low"), (-F.col("first")).alias("high"))
    open_groups = kinds.groupBy("first", "shared").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    firsts = (kinds.join(open_groups, ["first", "shared"], "left_semi")
              .groupBy("one.anchor", "one.reach").agg(F.collect_list("first").alias("firsts")))
    windows = stage(sides.join(firsts, ["anchor", "reach"]).mapInArrow(
        _single_windows, "anchor long, reach long, before int, window long"), "single-windows")
    again = windows.groupBy("before", "window").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    some_repeat = windows.join(again, ["before", "window"], "left_semi").select(
        "anchor", "reach", (-F.col("before")).alias("low"), (-F.col("before")).alias("high"))
    return all_repeat.unionByName(some_repeat)


def _around(at: str) -> list[str]:
    """SQL for the ``left`` and ``right`` surroundings of an anchor ``at`` a place of ``bytes``."""
    return [f"substring(bytes, greatest({at} - {SPAN - 1}, 0) + 1, least({at}, {SPAN - 1})) AS left",
            f"substring(bytes, {at} + 1, {LENGTH}) AS right"]


def suspect_texts(rows: DataFrame, seen: DataFrame, crowded: DataFrame) -> DataFrame:
    """Each distinct text with repeated anchors: ``key``, ``bytes`` and what lies ``around`` the ``crowded`` kinds in it.

    Cutting these surroundings out here spares the texts another shuffle.
    """
    places = crowded.groupBy("place.key").agg(F.collect_list(F.struct("anchor", "reach", "place.at")).alias("places"))
    return (rows.groupBy("key").agg(F.first("text").cast("binary").alias("bytes"))
            .join(seen.select("key").distinct().join(places, "key", "left"), "key")
            .select("key", "bytes", F.expr(
                f"transform(places, p -> struct(p.anchor, p.reach, {', '.join(_around('p.at'))}))").alias("around")))


def repeated_ranges(kinds: DataFrame, few: DataFrame, texts: DataFrame) -> DataFrame:
    """Window starts that repeat around each kind of anchor: ``anchor``, ``reach``, ``low``, ``high``.

    The surroundings of the ``few`` kinds are sorted, those of crowded anchors counted.
    """
    sides = (few.select("anchor", "reach", "place.key", "place.at").join(texts.select("key", "bytes"), "key")
             .selectExpr("anchor", "reach", *_around("at")))
    compared = (sides.repartition("anchor").sortWithinPartitions("anchor")
                .mapInArrow(_compare, "anchor long, reach long, low int, high int")
                .unionByName(crowded_ranges(texts.select(F.inline("around")))))
    whole = kinds.filter("times > 1").select("anchor", "reach", F.lit(1 - SPAN).alias("low"), F.lit(0).alias("high"))
    return whole.unionByName(compared.join(kinds.filter("times > 1"), ["anchor", "reach"], "left_anti"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove the windows that begin in each text's ranges."""
    for batch in batches:
        out = []
        for key, text, lows, highs in zip(*(batch[c].to_pylist() for c in ("key", "bytes", "lows", "highs"))):
            change = np.zeros(len(text) + 1, np.int64)
            low, high = np.maximum(lows, 0), np.minimum(highs, len(text) - LENGTH)
            real = low <= high
            np.add.at(change, low[real], 1)
            np.add.at(change, high[real] + LENGTH, -1)
            gone = np.cumsum(change[:-1]) > 0
            kept = np.frombuffer(text, np.uint8)[~gone]
            spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            out.append((key, int(gone.sum()), spans, kept.tobytes()))
        key, removed, spans, kept = zip(*out) if out else ((),) * 4
        yield pa.RecordBatch.from_pydict({"key": pa.array(key, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
                                          "n_spans": pa.array(spans, pa.int64()), "kept": pa.array(kept, pa.binary())})


def cut_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 crowd: int = CROWD, chunk: int = CHUNK) -> tuple[DataFrame, DataFrame]:
    """All rows as ``id``, ``key``, ``n_bytes``, ``sha256`` and, for each distinct text that may lose
    something, ``key``, ``n_removed``, ``n_spans`` and the bytes ``kept``.

    Surroundings of anchors that have more than ``crowd`` kinds of them are counted instead of sorted.
    Texts are scanned in steps of ``chunk`` bytes, at most ``CHUNK``.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("key"), F.col(text_col).alias("text"))
    scanned = stage(anchor_table(rows, chunk), "anchors")
    all_anchors = scanned.select("key", F.inline("anchors"))
    again = all_anchors.groupBy("anchor").agg(F.count(F.lit(1)).alias("times")).filter("times > 1")
    seen = stage(all_anchors.join(again.select("anchor"), "anchor"), "repeated-anchors")
    kinds = stage(seen.groupBy("anchor", "reach").agg(
        F.count(F.lit(1)).alias("times"), F.min(F.struct("key", "at")).alias("place")), "anchor-kinds")
    several = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).filter("kinds > 1")
    few, crowded = (kinds.join(several.filter(size), "anchor") for size in (F.col("kinds") <= crowd, F.col("kinds") > crowd))
    texts = stage(suspect_texts(rows, seen, crowded), "suspect-texts")
    ranges = repeated_ranges(kinds, few, texts)
    marks = (seen.distinct().join(ranges, ["anchor", "reach"]).groupBy("key")
             .agg(F.collect_list(F.col("at") + F.col("low")).alias("lows"), F.collect_list(F.col("at") + F.col("high")).alias("highs")))
    cut = texts.select("key", "bytes").join(marks, "key").mapInArrow(_cut, "key long, n_removed long, n_spans long, kept binary")
    return scanned.select("id", "key", "n_bytes", "sha256"), cut
