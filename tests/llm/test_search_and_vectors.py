import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from shoplake.llm import decontamination, search, whitening
from tests.llm.corpus import odd_rows, prose, table

ITEMS = [(1, prose(1, 14)), (2, "Two WORDS"), (3, "same lines here end"), (4, None), (5, " ,. "), (6, prose(2, 40).upper()),
         (7, "one"), (8, prose(2, 40)), (8, "x" * 50), (9, "é日本 b"), (2, "Two WORDS"), (None, "river river river")]


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def leaks(text, items):
    """Words in benchmark windows and the items found, by trying every window everywhere."""
    own, hit, found = words(text), set(), set()
    places = defaultdict(list)
    for n in range(1, 11):
        for at in range(len(own) - n + 1):
            places[tuple(own[at:at + n])].append(at)
    for item, passage in items:
        passage = words(passage)
        n = min(10, len(passage))
        for a in range(len(passage) - n + 1) if n else ():
            for at in places.get(tuple(passage[a:a + n]), ()):
                hit |= set(range(at, at + n))
                found |= {item}
    return len(own), hit, found - {None}


@pytest.mark.parametrize("part", [1 << 20, 150])
def test_leaks_match_every_window(spark, part):
    rows = [*odd_rows(), (90, prose(1, 12) + " two words"), (91, prose(1, 9)), (92, f"{prose(3, 300)}. {prose(2, 25)}; {prose(3, 9)}"),
            (93, "Two, words and two words"), (94, "river\0river\nriver river")]
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    got = decontamination.find_leaks(table(spark, rows), benchmark, part=part).collect()
    assert len(got) == len(rows)

    def key(doc_id, text):
        return repr((doc_id, text))
    expected = {key(r[0], r[1]): leaks(r[1], ITEMS) for r in rows}
    for r in got:
        n, hit, items = expected[key(r.row.doc_id, r.row.text)]
        assert (r.n_words, {k for run in r.hits for k in range(run.first, run.last + 1)}, r.items) == (n, hit, sorted(items))
    assert sum(len(r.hits) > 0 for r in got) > 5
    clean = decontamination.drop_contaminated(table(spark, rows), benchmark)
    assert clean.columns == table(spark, []).columns
    assert clean.count() == sum(not r.hits for r in got)


def test_leaks_of_empty_tables(spark):
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.drop_contaminated(table(spark), nothing).count() == len(odd_rows())
    assert decontamination.find_leaks(table(spark, []), spark.createDataFrame(ITEMS, nothing.schema)).count() == 0


def ranking(docs, text, best):
    """Scores of all documents for one query, by the formula."""
    docs = [(doc_id, Counter(words(t))) for doc_id, t in docs]
    docs = [(doc_id, c, c.total()) for doc_id, c in docs if c]
    n_docs, n_words = len(docs), sum(n for *_, n in docs)
    scores = []
    for doc_id, c, n in docs:
        m, score = 50 + (50 * n * n_docs) // n_words, 0
        for term in set(words(text)):
            holding = sum(term in other for _, other, _ in docs)
            weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding + 1)))
            score += weight * ((10**9 * c[term]) // (1000 * c[term] + 20 * m))
        scores.append((-score, doc_id is None, doc_id or 0))
    return [(k + 1, None if last else doc_id, -score) for k, (score, last, doc_id) in enumerate(sorted(s for s in scores if s[0] < 0)[:best])]


@pytest.mark.parametrize(("best", "part", "block"), [(50, 32_768, 1 << 20), (5, 40, 100)])
def test_search_ranks_like_the_formula(spark, monkeypatch, best, part, block):
    chosen = random.Random(5)
    docs = [*[(r[0], r[1]) for r in odd_rows()], *[(k, prose(k % 150, chosen.randrange(3, 60))) for k in range(100, 400)]]
    queries = [(1, "river stone under the cloud"), (2, "ONE two"), (3, None), (4, ""), (5, prose(7, 30)), (6, "nowhere"), (7, "é 日本"), (None, "green")]
    monkeypatch.setattr(search, "PART", part)
    found = search.search(table(spark, docs), spark.createDataFrame(queries, "item_id long, text string"), best=best, block=block).collect()
    got = defaultdict(list)
    for r in found:
        got[r.query_id].append((r.rank, r.id, r.score))
    for query, text in queries:
        assert sorted(got[query]) == ranking(docs, text, best), query
    assert len(got[5]) == best


def test_accumulators_stop_without_losing_a_top_document():
    draw = np.random.default_rng(1)
    for _ in range(200):
        lists = [(np.sort(draw.choice(300, size, replace=False)), draw.integers(0, 1000 // size + 2, size)) for size in (3, 10, 50, 200, 290)]
        full = np.zeros(300, np.int64)
        for docs, add in lists:
            full[docs] += add
        got, least = search.accumulate(lists, 300, 1, 5), np.sort(full)[-5]
        assert (got[full >= least] == full[full >= least]).all() and (got <= full).all()


def test_search_without_documents_or_queries(spark):
    queries = spark.createDataFrame([(1, "river")], "item_id long, text string")
    assert search.search(table(spark, []), queries).count() == 0
    assert search.search(table(spark), queries.limit(0)).count() == 0


def test_whitening_matches_a_dense_solution(spark):
    draw = np.random.default_rng(2)
    x = np.floor(draw.standard_normal((900, 40)) * np.linspace(300, 20, 40) @ np.linalg.qr(draw.standard_normal((40, 40)))[0]) + 100_000
    x[100:400] = x[100]
    rows = [(k, [int(v) for v in row]) for k, row in enumerate(x)]
    df = spark.createDataFrame([*rows, (None, None), (1000, [1, None]), (1001, [1, 2])], "row long, x array<long>").repartition(3)
    vectors = whitening.usable(df, "x").cache()
    found = whitening.fit(vectors, "x")
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    values, axes = values[::-1][:8], axes[:, ::-1][:, :8]
    assert found.n == 900 and found.sums.tolist() == x.sum(0).astype(int).tolist()
    assert np.allclose(found.values, values, rtol=1e-10) and math.isclose(found.trace, np.cov(x.T, bias=True).trace(), rel_tol=1e-12)
    assert np.allclose(np.abs((found.vectors * axes).sum(0)), 1, atol=1e-9)
    assert whitening.identity_error(vectors, "x", found) < 1e-9
    white = {r.row.row: r.whitened for r in whitening.whiten(vectors, "x", found).collect()}
    expected = (x - x.mean(0)) @ axes / np.sqrt(values)
    got = np.array([white[k] for k in range(900)])
    assert np.allclose(np.abs(got), np.abs(expected), atol=1e-7)


def test_whitening_of_little_data(spark):
    schema = "id long, v array<float>"
    nan = float("nan")
    for rows, n, components in (([], 0, 0), ([(1, [1.0, 2.0])], 1, 0), ([(1, None), (2, [nan, 1.0])], 0, 0),
                                ([(1, [1.0, 2.0]), (2, [3.0, 2.0]), (2, [3.0, 2.0])], 3, 1)):
        vectors = whitening.usable(spark.createDataFrame(rows, schema), "v")
        found = whitening.fit(vectors, "v")
        assert (found.n, len(found.values)) == (n, components)
        assert whitening.whiten(vectors, "v", found).count() == n
        assert whitening.identity_error(vectors, "v", found) < 1e-9
