"""Language identification with a string kernel.

Two texts are as alike as the sets of byte n-grams of one to three bytes that
they have in common (a blended-spectrum presence kernel, normalised by the
sets' sizes).  A few landmark texts per language span the kernel's feature
space (Nystroem's method), and one ridge regression per language, against the
rest, is fitted there.  Whole batches of texts are scored by two matrix products:
texts by landmarks, then by languages.

The model is fitted on a bounded sample: ``PER_LANGUAGE`` texts of each language,
chosen by hash.  A text that is null or has no letter is ``und`` with score 0, and so
is every text if there is nothing to learn from.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.flat import CHUNK, text_bytes, text_chunks

LENGTHS = (1, 2, 3)
#: Columns that the n-grams are hashed to.
WIDTH = 8192
PER_LANGUAGE = 400
LANDMARKS = 32
RIDGE = 0.1
BATCH = 512

_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32
UNDEFINED = "und"


class LanguageModel(NamedTuple):
    languages: list[str]
    #: Packed n-gram sets of the landmarks.
    landmarks: np.ndarray
    #: Weight of each landmark for each language, and the languages' base scores.
    weights: np.ndarray
    base: np.ndarray


def ngram_sets(texts: pa.Array) -> np.ndarray:
    """A row of ``WIDTH`` zeros and ones for each text: the n-grams that it has."""
    data, border = text_bytes(texts)
    found = np.zeros((len(texts), WIDTH), np.uint8)
    flat, reach = found.reshape(-1), LENGTHS[-1] - 1
    for a in range(0, len(data), CHUNK):
        part = _LOWER[data[a:a + CHUNK + reach]]
        place = np.arange(a, a + len(part))
        text = np.searchsorted(border, place, side="right") - 1
        code = np.zeros(len(part), np.uint32)
        for n in range(1, LENGTHS[-1] + 1):
            whole = len(part) - n + 1
            if whole <= 0:
                break
            code = code[:whole] * np.uint32(0x01000193) + part[n - 1:] + np.uint32(1)
            inside = text[:whole] == text[n - 1:]
            flat[text[:whole][inside] * WIDTH + ((code * np.uint32(0x9E3779B1)) >> np.uint32(19))[inside]] = 1
    return found


def kernel(rows: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Shared n-grams of each row and landmark over the geometric mean of their numbers."""
    rows, landmarks = rows.astype(np.float32), landmarks.astype(np.float32)
    sizes = np.sqrt(np.outer(np.maximum(rows.sum(1), 1), np.maximum(landmarks.sum(1), 1)))
    return rows @ landmarks.T / sizes


def fit(sets: np.ndarray, languages: list[str]) -> LanguageModel:
    """Fit the regressions on n-gram sets in a repeatable order."""
    names = sorted(set(languages))
    label = np.array([names.index(x) for x in languages])
    chosen = np.concatenate([np.flatnonzero(label == k)[:LANDMARKS] for k in range(len(names))])
    values, vectors = np.linalg.eigh(kernel(sets[chosen], sets[chosen]).astype(np.float64))
    strong = values > 1e-6 * values[-1]
    to_features = vectors[:, strong] / np.sqrt(values[strong])
    features = np.concatenate([kernel(sets[a:a + BATCH], sets[chosen]) for a in range(0, len(sets), BATCH)]) @ to_features
    target = np.eye(len(names))[label]
    middle, base = features.mean(0), target.mean(0)
    centred = features - middle
    solved = np.linalg.solve(centred.T @ centred + RIDGE * np.eye(len(middle)), centred.T @ (target - base))
    return LanguageModel(names, np.packbits(sets[chosen], axis=1), (to_features @ solved).astype(np.float32),
                         base - middle @ solved)


def train(labelled: DataFrame) -> LanguageModel | None:
    """Fit a model on rows with ``text``, ``lang`` and ``ticket`` (a repeatable order)."""
    first = Window.partitionBy("lang").orderBy("ticket")
    known = labelled.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    last = (known.select("lang", "ticket").withColumn("nth", F.row_number().over(first))
            .filter(F.col("nth") <= PER_LANGUAGE).groupBy("lang").agg(F.max("ticket").alias("last")))
    sample = (known.join(F.broadcast(last), "lang").filter("ticket <= last")
              .withColumn("nth", F.row_number().over(first)).filter(F.col("nth") <= PER_LANGUAGE))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [x.tobytes() for texts in text_chunks(batch["text"]) for x in np.packbits(ngram_sets(texts), axis=1)]
            yield pa.RecordBatch.from_pydict({"lang": batch["lang"], "ticket": batch["ticket"], "grams": pa.array(sets, pa.binary())})

    rows = sorted(sample.select("lang", "ticket", "text").mapInArrow(pack, "lang string, ticket long, grams binary").collect())
    if not rows:
        return None
    sets = np.unpackbits(np.frombuffer(b"".join(r["grams"] for r in rows), np.uint8).reshape(len(rows), -1), axis=1)
    return fit(sets, [r["lang"] for r in rows])


def classify(docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language of every text: ``id``, ``lang_pred`` and ``score`` between 0 and 1."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    if model is None:
        return rows.select("id", F.lit(UNDEFINED).alias("lang_pred"), F.lit(0.0).alias("score"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        landmarks = np.unpackbits(model.landmarks, axis=1)
        for batch in batches:
            for a in range(0, batch.num_rows, BATCH):
                part = batch.slice(a, BATCH)
                scores = np.concatenate([kernel(ngram_sets(texts), landmarks) @ model.weights + model.base
                                         for texts in text_chunks(part["text"])])
                best = scores.argmax(1)
                spoken = pc.fill_null(pc.match_substring_regex(part["text"], r"\pL"), False)
                yield pa.RecordBatch.from_pydict({
                    "id": part["id"],
                    "lang_pred": pc.if_else(spoken, pa.array(model.languages).take(pa.array(best)), UNDEFINED),
                    "score": pc.if_else(spoken, pa.array(np.clip(scores.max(1), 0, 1).astype(np.float64)), 0.0)})

    return rows.mapInArrow(score, "id long, lang_pred string, score double")
