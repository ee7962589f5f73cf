"""The best documents for many queries at once, ranked by the words they share.

Words count more the rarer they are, more the oftener they occur, and less in long documents (BM25, in whole
numbers, so that every run gives the same scores).

Every task indexes a part of the corpus and answers all queries over it, term at a time, rarest term
first.  A document gets an accumulator when a term finds it.  Once the terms left can't lift a new
document to the k-th best score known, no more accumulators are made; documents that have one are
scored to the end.  What the parts find best is ranked together.  No document of the true top is lost.

Queries are taken in blocks of about ``BLOCK`` bytes of text.  Null texts have no words.  Texts with an equal query id are one
query.  Documents with a null id rank behind others of equal score; repeated rows are documents of their own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.flat import text_chunks
from shoplake.llm.terms import split_words
from shoplake.session import stage

BEST = 50
#: Bytes of query text that are answered together.
BLOCK = 1 << 20
#: Documents that a task indexes at a time.
PART = 32_768


class Queries(NamedTuple):
    """A block of queries.  Query k has the terms ``term[border[k]:border[k + 1]]``, rarest first."""
    names: np.ndarray
    border: np.ndarray
    term: np.ndarray


def query_words(texts: list[list[str]]) -> Queries:
    """The distinct words of each query, which may have several texts."""
    words = split_words(pa.array([t for some in texts for t in some], pa.string()))
    ends = words.border[np.append(0, np.cumsum([len(some) for some in texts]))]
    names, place = np.unique(words.name, return_inverse=True)
    terms = [np.unique(place[a:b]) for a, b in zip(ends[:-1], ends[1:])]
    return Queries(names, np.append(0, np.cumsum([len(t) for t in terms])), np.concatenate(terms).astype(np.int64))


def _count_terms(names: np.ndarray):
    """How often each document has each of the words ``names``, and all its words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in text_chunks(batch["text"]):
                words = split_words(texts)
                place = np.minimum(np.searchsorted(names, words.name), max(len(names) - 1, 0))
                wanted = names[place] == words.name if len(names) else np.zeros(len(place), bool)
                text = np.repeat(np.arange(len(texts)), np.diff(words.border))[wanted]
                pair, times = np.unique(text * max(len(names), 1) + place[wanted], return_counts=True)
                text, term = np.divmod(pair, max(len(names), 1))
                border = np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_pydict({
                    "id": batch["id"].slice(at, len(texts)), "n": pa.array(np.diff(words.border)),
                    "terms": pa.ListArray.from_arrays(border, pa.array(term.astype(np.int32))),
                    "times": pa.ListArray.from_arrays(border, pa.array(times.astype(np.int32)))})
                at += len(texts)
    return count


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents of this task each term occurs."""
    total = np.zeros(0, np.int64)
    for batch in batches:
        found = np.bincount(batch["terms"].flatten().to_numpy(zero_copy_only=False), minlength=len(total))
        found[:len(total)] += total
        total = found
    term = np.flatnonzero(total)
    yield pa.RecordBatch.from_pydict({"term": pa.array(term.astype(np.int32)), "n": pa.array(total[term])})


class _Top:
    """The best documents so far for one query: scores and ids, best first."""

    def __init__(self) -> None:
        self.score, self.last, self.id = np.zeros(0, np.int64), np.zeros(0, bool), np.zeros(0, np.int64)

    def least(self, best: int) -> int:
        """What a document must reach to get among the ``best``."""
        return int(self.score[best - 1]) if len(self.score) >= best else 1

    def add(self, score: np.ndarray, last: np.ndarray, ids: np.ndarray, best: int) -> None:
        score, last, ids = (np.concatenate(x) for x in ((self.score, score), (self.last, last), (self.id, ids)))
        order = np.lexsort((ids, last, -score))[:best]
        self.score, self.last, self.id = score[order], last[order], ids[order]


def accumulate(lists: list[tuple[np.ndarray, np.ndarray]], n_docs: int, least: int, best: int) -> np.ndarray:
    """Scores of all documents that can reach ``least`` and be among the ``best``; others may have 0 or too little.

    ``lists`` has the documents of each term and what the term adds to their scores, rarest term first.
    """
    total = np.zeros(n_docs, np.int64)
    rest = np.append(np.cumsum([int(add.max(initial=0)) for _, add in lists][::-1])[::-1], 0)
    growing = True
    for k, (docs, add) in enumerate(lists):
        if growing and k:
            if rest[k] < total.max(initial=0) and np.count_nonzero(total) >= best:
                least = max(least, int(np.partition(total, -best)[-best]))
            growing = rest[k] >= least
        if not growing:
            known = total[docs] > 0
            docs, add = docs[known], add[known]
        total[docs] += add
    return total


def _answer(queries: Queries, weight: np.ndarray, n_docs: int, n_words: int, best: int):
    """The ``best`` documents of this task for every query."""
    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += len(batch)
            if rows >= PART:
                yield pa.Table.from_batches(held).combine_chunks()
                held, rows = [], 0
        if rows:
            yield pa.Table.from_batches(held).combine_chunks()

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tops = [_Top() for _ in queries.border[1:]]
        for part in parts(batches):
            columns = {c: part[c].combine_chunks() for c in ("id", "n", "terms", "times")}
            n, terms, times = columns["n"].to_numpy(), *(columns[c].flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
            doc = np.repeat(np.arange(len(n)), np.diff(columns["terms"].offsets.to_numpy()))
            length = 50 + (50 * n * n_docs) // n_words
            adds = weight[terms] * ((1_000_000_000 * times) // (1000 * times + 20 * length[doc]))
            order = np.argsort(terms, kind="stable")
            doc, adds, border = doc[order], adds[order], np.searchsorted(terms[order], np.arange(len(weight) + 1))
            last, ids = columns["id"].is_null().to_numpy(zero_copy_only=False), columns["id"].fill_null(0).to_numpy()
            for top, a, b in zip(tops, queries.border[:-1], queries.border[1:]):
                lists = [(doc[border[t]:border[t + 1]], adds[border[t]:border[t + 1]]) for t in queries.term[a:b]]
                score = accumulate(lists, len(n), top.least(best), best)
                good = np.flatnonzero(score >= top.least(best))
                if len(good) > best:
                    good = good[score[good] >= np.partition(score[good], -best)[-best]]
                top.add(score[good], last[good], ids[good], best)
        yield pa.RecordBatch.from_pydict({
            "query": pa.array(np.repeat(np.arange(len(tops)), [len(t.id) for t in tops]).astype(np.int32)),
            "id": pa.array(np.concatenate([t.id for t in tops]), pa.int64(), mask=np.concatenate([t.last for t in tops])),
            "score": pa.array(np.concatenate([t.score for t in tops]))})
    return answer


def _search_block(docs: DataFrame, texts: list[list[str]], best: int) -> DataFrame:
    """The ``best`` documents for each query of a block: ``query`` (its number), ``id``, ``score``, ``rank``."""
    queries = query_words(texts)
    postings = stage(docs.mapInArrow(_count_terms(queries.names), "id long, n long, terms array<int>, times array<int>"), "postings")
    postings = postings.filter("n > 0")
    n_docs, n_words = postings.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(queries.names), np.int64)
    for term, n in postings.select("terms").mapInArrow(_document_counts, "term int, n long").groupBy("term").agg(F.sum("n")).collect():
        holding[term] = n
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    spans = zip(queries.border[:-1], queries.border[1:])
    rarest = [queries.term[a:b][np.argsort(holding[queries.term[a:b]], kind="stable")] for a, b in spans]
    queries = queries._replace(term=np.concatenate(rarest))
    found = postings.mapInArrow(_answer(queries, weight, n_docs, n_words, best), "query int, id long, score long")
    ranked = Window.partitionBy("query").orderBy(F.desc("score"), F.col("id").asc_nulls_last())
    return found.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= best)


def search(docs: DataFrame, queries: DataFrame, id_col: str = "doc_id", text_col: str = "text", query_id: str = "item_id",
           query_text: str = "text", best: int = BEST, block: int = BLOCK) -> DataFrame:
    """The ``best`` documents for each query, with a score above 0: ``query_id``, ``rank``, ``id``, ``score``."""
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    queries = queries.select(F.col(query_id).alias("query_id"), F.col(query_text).alias("text")).filter("text is not null").distinct()
    kind = queries.schema["query_id"].dataType.simpleString()
    blocks = -(-(queries.agg(F.sum(F.octet_length("text"))).first()[0] or 1) // block)
    answers = docs.sparkSession.createDataFrame([], f"query_id {kind}, rank int, id long, score long")
    for k in range(blocks):
        mine = queries.filter(F.pmod(F.xxhash64("query_id"), F.lit(blocks)) == k).groupBy("query_id").agg(F.collect_list("text").alias("texts")).collect()
        if mine:
            names = docs.sparkSession.createDataFrame([(n, r.query_id) for n, r in enumerate(mine)], f"query int, query_id {kind}")
            answers = answers.unionByName(_search_block(docs, [r.texts for r in mine], best).join(F.broadcast(names), "query").drop("query"))
    return answers
