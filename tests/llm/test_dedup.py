import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from shoplake.llm import exact_dedup, line_runs, near_dedup, passages
from shoplake.llm.suffix_sort import sort_strings
from tests.llm.corpus import odd_rows, prose, table


def test_exact_copies_match_a_dictionary(spark):
    rows = [*odd_rows(), *[(k, "hot", *[None] * 9) for k in range(100, 400)]]
    ids = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids[text or ""].append(doc_id)
    found = exact_dedup.copy_groups(table(spark, rows)).collect()
    assert len(found) == len(rows)
    by_digest = {hashlib.sha256(t.encode()).digest(): (max((i for i in v if i is not None), default=None), len(v)) for t, v in ids.items()}
    assert all((r.keep_id, r.group_size) == by_digest[bytes(r.digest)] for r in found)
    assert Counter(bytes(r.digest) for r in found if r.kept) == Counter(dict.fromkeys(by_digest, 1))
    left = exact_dedup.drop_copies(table(spark, rows))
    assert left.columns == table(spark, []).columns
    assert Counter(r.text or "" for r in left.collect()) == Counter(dict.fromkeys(ids, 1))


def test_summaries_keep_every_frequent_digest():
    chosen = random.Random(3)
    values = [b"hot"] * 300 + [str(chosen.randrange(10**9)).encode() for _ in range(100_000)]
    chosen.shuffle(values)
    parts = [pa.RecordBatch.from_pydict({"digest": pa.array(values[a::7], pa.binary()), "weight": [1] * len(values[a::7])}) for a in range(7)]
    merged = list(exact_dedup._summarise(b for p in parts for b in exact_dedup._summarise(iter([p]))))[0]
    assert b"hot" in merged["digest"].to_pylist() and merged.num_rows <= exact_dedup.COUNTERS


def shingles(text, words=3):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[k:k + words]) for k in range(max(len(found) - words + 1, min(len(found), 1)))}


def test_near_copies_match_all_pairs(spark):
    chosen, rows = random.Random(5), odd_rows()[:15]
    original = prose(50, 150).split()
    for k in range(100, 220):
        copy = original[:]
        for _ in range(chosen.randrange(9)):
            copy[chosen.randrange(len(copy))] = f"edit{chosen.randrange(40)}"
        rows.append((k, " ".join(copy), *[None] * 9))
    sets = {r[0]: shingles(r[1]) for r in rows}
    group = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    found = near_dedup.near_copies(table(spark, rows)).collect()
    assert {r.id: (r.n, r.component_id) for r in found} == {k: (len(sets[k]), group[k]) for k in sets}
    left = near_dedup.drop_near_copies(table(spark, rows))
    assert sorted(r.doc_id for r in left.collect()) == sorted(k for k in sets if group[k] == k)


def test_near_copies_take_odd_rows(spark):
    assert near_dedup.near_copies(table(spark)).count() == len(odd_rows())


def test_one_row_of_a_group_stays_whatever_its_ids(spark):
    copy, other = prose(1), prose(9)
    near = [copy, copy + " end", copy + " last"]
    for ids in ([None] * 3, [5] * 3, [5, None, 5], [7, 6, 6]):
        rows = [*zip(ids, near), (ids[0], near[0]), (ids[0], near[0]), (1, other), (1, other), (2, ""), (2, ""), (None, None)]
        left = near_dedup.drop_near_copies(table(spark, rows)).collect()
        assert sum((r.text or "") in near for r in left) == 1, ids
        assert sum(r.text == other for r in left) == 1 and sum(not r.text for r in left) == 3
    assert left[0].doc_id is None or 7 not in [r.doc_id for r in left]


def test_strings_are_sorted_with_their_common_prefixes():
    chosen = random.Random(2)
    starts = [bytes(chosen.choices(b"ab", k=40)) for _ in range(5)]
    strings = [(chosen.choice(starts) + bytes(chosen.choices(b"ab\0", k=24)))[:64] for _ in range(300)]
    group = np.array([chosen.randrange(3) for _ in strings])
    order, shared = sort_strings(np.frombuffer(b"".join(strings), np.uint8).reshape(-1, 64), group)
    ranked = [(group[k], strings[k]) for k in order]
    assert ranked == sorted(ranked)
    for (g, a), (h, b), n in zip(ranked, ranked[1:], shared[1:]):
        assert n == (-1 if g != h else next((k for k in range(64) if a[k] != b[k]), 64))


@pytest.mark.parametrize(("crowd", "chunk"), [(passages.CROWD, passages.CHUNK), (2, passages.CHUNK), (passages.CROWD, 500)])
def test_passages_match_every_window(spark, crowd, chunk):
    shared, rows = prose(77, 110), odd_rows()[:15]
    rows += [(50 + k, prose(200 + k, 40 + 30 * k) + shared[k:len(shared) - k] + prose(300 + k, 50), *[None] * 9) for k in range(8)]
    rows += [(70, "ab" * 700, *[None] * 9), (71, "tail " + "ab" * 230, *[None] * 9), (72, prose(9, 60) * 3, *[None] * 9)]
    rows = [r for r in rows if len(r[1] or "") < 100_000]
    texts = {r[0]: (r[1] or "").encode() for r in rows}
    seen = Counter(t[k:k + 400] for t in texts.values() for k in range(len(t) - 399))
    wanted = {}
    for doc_id, text in texts.items():
        gone = np.zeros(len(text), bool)
        for k in range(len(text) - 399):
            if seen[text[k:k + 400]] > 1:
                gone[k:k + 400] = True
        wanted[doc_id] = np.frombuffer(text, np.uint8)[~gone].tobytes()
    scanned, cut = passages.cut_passages(table(spark, rows), crowd=crowd, chunk=chunk)
    kept = {r.key: bytes(r.kept) for r in cut.collect()}
    found = {r.id: kept.get(r.key, texts[r.id]) for r in scanned.collect()}
    assert found == wanted
    assert sum(len(t) for t in wanted.values()) < sum(map(len, texts.values()))


def test_later_copies_of_line_runs_go(spark):
    long, unspaced = prose(90, 50), "".join(map(chr, range(0x4E00, 0x4E32)))
    rows = [*odd_rows()[:15], *[(k, text, *[None] * 9) for k, text in enumerate([
        "one", "there", f"a1\n{long}\n{unspaced}\nb1\nhead", f"a2\n{long}\nb2\n{unspaced}\nhead\nc2",
        f"a3\n{long[:-9]}\nb3\n{prose(91, 49)}", f"a4\n{prose(91, 49)}\nb4", "head", "head\na5"], 20)]]
    seen, wanted = set(), {}
    for doc_id, text, *_ in rows:
        lines, gone = [] if text is None else text.split("\n"), set()
        for k, line in enumerate(lines):
            if len(lines) == 1 or len(line.split()) >= 50 or line == unspaced:
                gone |= {k} if line in seen else set()
            seen.add(line)
        for k in range(len(lines) - 1):
            pair = tuple(lines[k:k + 2])
            gone |= {k, k + 1} if pair in seen else set()
            seen.add(pair)
        wanted[doc_id] = None if text is None else "\n".join(x for k, x in enumerate(lines) if k not in gone)
    found = {r.row.doc_id: r.kept for r in line_runs.drop_repeated_runs(table(spark, rows)).collect()}
    assert found == wanted
    assert found[14] == "there"
    assert [found[k] for k in (20, 21, 23, 26, 27)] == ["", "", "a2\nb2\nhead\nc2", "", "head\na5"]
    assert found[25] == rows[20][1]
    assert line_runs.drop_repeated_runs(table(spark), 3).count() == len(odd_rows())


@pytest.mark.parametrize("run", [2, 3])
def test_line_runs_equal_a_search_of_every_run(spark, run):
    pick = random.Random(run)
    texts = ["\n".join(pick.choices("abcd", [6, 3, 2, 1], k=pick.randint(1, 14))) for _ in range(24)]
    texts += [texts[3], "\n".join("xyzuvw" * 3), "q\n" + "\n".join("xyzuvw" * 2) + "\nr", "a\n" * 9 + "a", "only here"]
    lines, seen, wanted = [t.split("\n") for t in texts], set(), {}
    places = Counter(tuple(x[a:b]) for x in lines for a in range(len(x)) for b in range(a + 1, len(x) + 1))
    for doc_id, own in enumerate(lines):
        gone = set(range(len(own))) if texts[doc_id] in texts[:doc_id] or len(own) == 1 and own[0] in seen else set()
        for k in range(len(own)):
            gone |= set(range(k, k + run)) if len(own) >= k + run and tuple(own[k:k + run]) in seen else set()
            seen |= {own[k], tuple(own[k:k + run])}
        longest = max([b - a for a in range(len(own)) for b in range(a + 1, len(own) + 1) if places[tuple(own[a:b])] > 1], default=0)
        wanted[doc_id] = ("\n".join(x for k, x in enumerate(own) if k not in gone), len(gone),
                          sum(k - 1 not in gone for k in gone), longest)
    rows = table(spark, [(k, text, *[None] * 9) for k, text in enumerate(texts)])
    found = line_runs.drop_repeated_runs(rows, run).collect()
    assert {r.row.doc_id: (r.kept, r.n_removed, r.n_runs, r.longest_run) for r in found} == wanted


def test_empty_tables(spark):
    nothing = table(spark, [])
    assert exact_dedup.copy_groups(nothing).count() == exact_dedup.drop_copies(nothing).count() == 0
    assert near_dedup.near_copies(nothing).count() == near_dedup.drop_near_copies(nothing).count() == 0
    assert [d.count() for d in passages.cut_passages(nothing)] == [0, 0]
    assert line_runs.drop_repeated_runs(nothing).count() == 0
