"""Toxicity scores from a weighted lexicon.

Texts are folded first: lower case, look-alike letters of other scripts and digits
or signs that stand for letters become the plain letter.  The lexicon holds word
beginnings that labelled toxic texts use far more often than clean ones, weighted by
the cautious (lower) bound of their log odds.  Words too short for that are terms as a whole.  An Aho-Corasick automaton finds them
all in one pass over a text, whatever the lexicon's size; a term inside an
exception phrase doesn't count.  A logistic curve turns the summed weight and the
text's length into a probability.

Lexicon and curve are learned from a bounded sample: ``PER_LABEL`` labelled texts of
each kind, chosen by hash.  Null and empty texts have no term and get the low score of a text
without one.  Without labelled texts of both kinds every score is 0.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.ordering import shuffled

PER_LABEL = 4000
TERMS = 2000
#: Lengths of the word beginnings that may become terms.  A shorter term is a whole word.
PREFIXES = range(4, 9)
LEAST_WEIGHT = 1.0
THRESHOLD = 0.3

#: Letters of other scripts that look like the Latin letters below them.
LOOKALIKES = str.maketrans(
    "аеорсухіјѕԁһνοαιρτκ",
    "aeopcyxijsdhvoaiptk")
#: Digits and signs that stand for the letters below them, where a letter follows.
STAND_INS = str.maketrans(
    "013457@$",
    "oieastas")
_STANDING_IN = re.compile(r"[013457@$]+(?=[^\W\d_])")
_WORD = re.compile(r"[^\W\d_]+")

#: Harmless phrases around words that are insults elsewhere.
EXCEPTIONS = ("trash can", "trash bag", "trash bin", "pond scum", "soap scum", "clown fish", "circus clown")


class ToxicityModel(NamedTuple):
    terms: dict[str, float]
    #: Intercept and weights of the summed term weight and of the length, both as logarithms.
    curve: tuple[float, float, float]


def fold(text: str | None) -> str:
    """Lower case with look-alikes and stand-ins replaced by plain letters."""
    text = (text or "").lower()
    if not text.isascii():
        text = text.translate(LOOKALIKES)
    return _STANDING_IN.sub(lambda m: m[0].translate(STAND_INS), text)


def automaton(terms: dict[str, float], exceptions: tuple[str, ...] = EXCEPTIONS) -> ahocorasick.Automaton:
    """Finds terms (with their weight) and exception phrases (with weight None)."""
    found = ahocorasick.Automaton()
    for term, weight in terms.items():
        found.add_word(term, (len(term), weight))
    for phrase in exceptions:
        found.add_word(phrase, (len(phrase), None))
    found.make_automaton()
    return found


def features(text: str | None, terms: ahocorasick.Automaton) -> tuple[float, float]:
    """The summed weight of a text's terms and its length, as logarithms."""
    text = fold(text)
    hits, harmless = [], []
    for end, (length, weight) in terms.iter(text) if len(terms) else ():
        start = end - length + 1
        inside = length < PREFIXES.start and text[end + 1:end + 2].isalpha()
        if not inside and (start == 0 or not text[start - 1].isalpha()):
            (harmless.append((start, end)) if weight is None else hits.append((start, weight)))
    total = sum(w for at, w in hits if not any(a <= at <= b for a, b in harmless))
    return math.log1p(total), math.log1p(len(text) / 100)


def _count_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and clean texts of this task each word beginning occurs."""
    counts: tuple[Counter, Counter] = (Counter(), Counter())
    for batch in batches:
        for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
            words = set(_WORD.findall(fold(text)))
            counts[toxic].update({w[:n] for w in words for n in PREFIXES if len(w) >= n} | {w for w in words if len(w) < PREFIXES.start})
    names = list(counts[0].keys() | counts[1].keys())
    for a in range(0, len(names), 10_000):
        part = names[a:a + 10_000]
        yield pa.RecordBatch.from_pydict({
            "term": pa.array(part, pa.string()), "toxic": pa.array([counts[1][x] for x in part], pa.int64()),
            "clean": pa.array([counts[0][x] for x in part], pa.int64())})


def lexicon(sample: DataFrame, toxic: int, clean: int) -> dict[str, float]:
    """The strongest word beginnings of ``sample`` (``text``, ``toxic``), which has that many texts of each kind."""
    t, c = F.col("t") + 0.5, F.col("c") + 0.5
    odds = F.log(t / (toxic - F.col("t") + 0.5)) - F.log(c / (clean - F.col("c") + 0.5))
    ranked = (sample.mapInArrow(_count_prefixes, "term string, toxic long, clean long")
              .groupBy("term").agg(F.sum("toxic").alias("t"), F.sum("clean").alias("c")).filter("t >= 3")
              .select("term", (odds - 1.645 * F.sqrt(1 / t + 1 / c)).alias("weight"))
              .filter(F.col("weight") >= LEAST_WEIGHT)
              .orderBy(F.desc("weight"), F.length("term"), "term").limit(TERMS).collect())
    kept: dict[str, float] = {}
    shorter: set[str] = set()
    for term, weight in ranked:
        starts = {term[:n] for n in range(min(len(term), PREFIXES.start), len(term) + 1)}
        if term not in shorter and not starts & kept.keys():
            kept[term] = weight
            shorter |= starts
    return kept


def fit_curve(x: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression by Newton's method, with a slight pull to zero."""
    x = np.column_stack([np.ones(len(x)), x])
    beta, pull = np.zeros(3), np.diag([1e-3, 1e-1, 1e-1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (weight * (toxic - p)) - pull @ beta
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + pull, slope)
        beta += step
        if np.abs(step).max() < 1e-8:
            break
    return tuple(float(b) for b in beta)


def _map_features(terms: dict[str, float]):
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = automaton(terms)
        for batch in batches:
            pairs = [features(text, found) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "id": batch["id"], "hits": pa.array([h for h, _ in pairs], pa.float64()),
                "length": pa.array([n for _, n in pairs], pa.float64())})
    return measure


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """Learn from ``labels`` (``doc_id``, ``toxic``) and the texts of ``docs`` that they name."""
    marked = (labels.filter("doc_id is not null and toxic in (0, 1)").groupBy("doc_id")
              .agg(F.max("toxic").cast("int").alias("toxic")))
    totals = {r["toxic"]: r["count"] for r in marked.groupBy("toxic").count().collect()}
    if len(totals) < 2:
        return None
    # About twice the sample is drawn where the labels lie, so that no task sorts all labels of a kind.
    rate = F.when(F.col("toxic") == 1, 2 * PER_LABEL / totals[1]).otherwise(2 * PER_LABEL / totals[0])
    drawn = marked.withColumn("draw", F.pmod(shuffled("doc_id"), F.lit(1 << 30))).filter(F.col("draw") < rate * (1 << 30))
    first = Window.partitionBy("toxic").orderBy("draw", "doc_id")
    chosen = drawn.withColumn("nth", F.row_number().over(first)).filter(F.col("nth") <= PER_LABEL).drop("nth", "draw")
    sample = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
              .groupBy("doc_id").agg(F.min("text").alias("text"), F.first("toxic").alias("toxic")))
    found = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(found) < 2:
        return None
    terms = lexicon(sample.select("text", "toxic"), found[1], found[0])
    measured = sample.select(F.col("toxic").cast("long").alias("id"), "text").mapInArrow(
        _map_features(terms), "id long, hits double, length double").collect()
    rows = np.array(sorted(tuple(r) for r in measured))
    toxic = rows[:, 0]
    weight = np.where(toxic == 1, totals[1] / found[1], totals[0] / found[0])
    return ToxicityModel(terms, fit_curve(rows[:, 1:], toxic, weight / weight.mean()))


def score(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """All columns of ``docs`` as struct ``row``, and ``score``, the probability that the text is toxic."""
    rows = docs.select(F.struct("*").alias("row"), F.col("text"))
    if model is None:
        return rows.select("row", F.lit(0.0).alias("score"))
    base, by_hits, by_length = model.curve

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = automaton(model.terms)
        for batch in batches:
            x = np.array([features(text, found) for text in batch["text"].to_pylist()]).reshape(-1, 2)
            odds = np.clip(base + x @ np.array([by_hits, by_length]), -30, 30)
            yield pa.RecordBatch.from_pydict({"row": batch["row"], "score": pa.array(1 / (1 + np.exp(-odds)))})

    return rows.mapInArrow(measure, f"row {rows.schema['row'].dataType.simpleString()}, score double")


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose score stays under ``THRESHOLD``."""
    return score(docs, train(docs, labels)).filter(F.col("score") < THRESHOLD).select("row.*")
