"""Finding benchmark passages in a corpus by Wu-Manber search over words.

A passage is ``WINDOW`` consecutive words of a benchmark item, or all words of a shorter item.  Texts are
searched for all passages of one length together:

1. A shift table, read with the last ``BLOCK`` words at hand, tells how far the next passage's end lies
   ahead at least.  Most places of a text are never looked at.
2. Where a passage may end, these words select the bucket of passages that end in them.
3. The words found are compared with the bucket's passages as text, so hashes decide nothing.

Many places advance at the same time, each in a stretch of the text of its own.

A benchmark of any size works: items are dealt to parts of about ``PART`` bytes, and the corpus is searched for
one part after the other.  Null and empty texts have no words.  Items without words are never found.
Equal items count once; items that share an id are found if one of them is.  An item without an id marks words, but can't be listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.flat import text_chunks
from shoplake.llm.shingles import mixed
from shoplake.llm.terms import Words, split_words
from shoplake.session import stage

WINDOW = 10
#: Words that the shift table and the buckets go by.
BLOCK = 3
#: Bytes of benchmark text that are searched for together; bounds what a worker holds.
PART = 1 << 20
#: Words of a text that one place passes through.
STRETCH = 256

_FACTOR = np.random.Generator(np.random.PCG64(29)).integers(0, 2**63, BLOCK, np.uint64) * np.uint64(2) + np.uint64(1)


class Passages:
    """The tables for passages of one length."""

    def __init__(self, length: int):
        self.length, self.block = length, min(BLOCK, length)
        self.items: dict[bytes, set] = {}
        self._names: list[np.ndarray] = []

    def add(self, words: Words, first: int, item) -> None:
        self.items.setdefault(words.text(first, self.length), set()).add(item)
        self._names.append(words.name[first:first + self.length])

    def _blocks(self, names: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the ``block`` words that end at each place."""
        total = np.zeros(len(ends), np.uint64)
        for k in range(self.block):
            total += names[ends - k] * _FACTOR[k]
        return mixed(total)

    def build(self) -> None:
        """Fill the shift table and the list of buckets from the passages added."""
        names = np.concatenate(self._names)
        ends = np.arange(self.length - 1, len(names), self.length)
        longest = self.length - self.block + 1
        self.bits = np.uint64(64 - max(12, int(len(ends) * longest * 16).bit_length()))
        self.shift = np.full(1 << (64 - int(self.bits)), longest, np.uint8)
        for ahead in range(longest - 1, -1, -1):
            self.shift[self._blocks(names, ends - ahead) >> self.bits] = ahead
        self.buckets = np.unique(self._blocks(names, ends))
        self.begins = np.unique(self._blocks(names, ends - self.length + self.block))
        self._names = []

    def search(self, words: Words) -> Iterator[tuple[int, set]]:
        """First word and items of every occurrence, also across the borders of texts."""
        names, size = words.name, len(words.name)
        place = np.arange(self.length - 1, size, STRETCH)
        last = np.minimum(place + STRETCH, size)
        found = []
        while len(place):
            block = self._blocks(names, place)
            step = self.shift[block >> self.bits].astype(np.int64)
            ends = step == 0
            found.append(place[ends][_among(block[ends], self.buckets)])
            place = place + np.maximum(step, 1)
            place, last = place[place < last], last[place < last]
        ends = np.sort(np.concatenate(found)) if found else np.zeros(0, np.int64)
        first = ends - self.length + 1
        for a in first[_among(self._blocks(names, first + self.block - 1), self.begins)].tolist():
            if items := self.items.get(words.text(a, self.length)):
                yield a, items


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def passages_of(items: list[tuple]) -> list[Passages]:
    """Search tables for benchmark items, given as pairs of id and text."""
    tables: dict[int, Passages] = {}
    if items:
        words = split_words(pa.array([text for _, text in items], pa.string()))
        for (item, _), a, b in zip(items, words.border[:-1].tolist(), words.border[1:].tolist()):
            length = min(WINDOW, b - a)
            for first in range(a, b - length + 1) if length else ():
                tables.setdefault(length, Passages(length)).add(words, first, item)
    for table in tables.values():
        table.build()
    return list(tables.values())


def _search(tables: list[Passages], carried: list[str]):
    """Adds what one part of the benchmark finds to the ``hits`` and ``items`` of rows."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in text_chunks(batch["text"]):
                rows = batch.slice(at, len(texts))
                at += len(texts)
                words = split_words(texts)
                change = np.zeros(len(words.name) + 1, np.int32)
                for k, runs in enumerate(rows["hits"].to_pylist()):
                    for run in runs or ():
                        change[words.border[k] + run["first"]] += 1
                        change[words.border[k] + run["last"] + 1] -= 1
                items = [set(x or ()) for x in rows["items"].to_pylist()]
                for table in tables:
                    for first, found in table.search(words):
                        text = int(np.searchsorted(words.border, first, side="right")) - 1
                        if first + table.length <= words.border[text + 1]:
                            change[first] += 1
                            change[first + table.length] -= 1
                            items[text] |= found
                hit = np.cumsum(change[:-1]) > 0
                opens = np.append(True, ~hit[:-1])[:len(hit)]
                opens[words.border[:-1][words.border[:-1] < len(hit)]] = True
                begin = np.flatnonzero(hit & opens)
                closes = np.append(opens[1:] | ~hit[1:], True)[:len(hit)]
                last = np.flatnonzero(hit & closes)
                text = np.searchsorted(words.border, begin, side="right") - 1
                runs = pa.StructArray.from_arrays([pa.array((x - words.border[text]).astype(np.int32)) for x in (begin, last)], ["first", "last"])
                yield pa.RecordBatch.from_arrays(
                    [*(rows[c] for c in carried), pa.array(np.diff(words.border)),
                     pa.ListArray.from_arrays(np.searchsorted(begin, words.border).astype(np.int32), runs),
                     pa.array([sorted(x - {None}) for x in items], rows["items"].type)], [*carried, "n_words", "hits", "items"])
    return search


def find_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_id: str = "item_id",
               item_text: str = "text", part: int = PART) -> DataFrame:
    """All columns of ``docs`` as struct ``row``, with ``n_words``, ``hits`` and ``items``.

    ``hits`` are the runs of words that lie in benchmark passages, as ``first`` and ``last`` word from 0 on;
    ``items`` are the ids of the items whose passages occur, sorted.
    """
    items = benchmark.select(F.col(item_id).alias("item"), F.col(item_text).alias("text")).filter("text is not null").distinct()
    kind = items.schema["item"].dataType.simpleString()
    parts = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 1) // part)
    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"), F.lit(0).cast("long").alias("n_words"),
                       F.lit(None).cast("array<struct<first: int, last: int>>").alias("hits"),
                       F.lit(None).cast(f"array<{kind}>").alias("items"))
    for k in range(parts):
        block = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == k).collect()
        carried = ["row", "text"] if k < parts - 1 else ["row"]
        schema = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in [*carried, "n_words", "hits", "items"])
        rows = rows.mapInArrow(_search(passages_of([tuple(r) for r in block]), carried), schema)
        if k < parts - 1:
            rows = stage(rows, "leaks")
    return rows


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage."""
    return find_leaks(docs, benchmark).filter(F.size("hits") == 0).select("row.*")
