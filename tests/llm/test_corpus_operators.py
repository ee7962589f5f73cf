import random
import re
from collections import Counter

import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from shoplake.llm import language, mixing, pieces, toxicity
from shoplake.llm.order_minhash import add_signatures, likeness
from shoplake.llm.ordering import shuffled
from tests.conftest import data_dir
from tests.llm.corpus import odd_rows, prose, table


def test_pieces_equal_the_library():
    sentencepiece = pytest.importorskip("sentencepiece")
    library = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    chosen = random.Random(4)
    texts = [r[1] or "" for r in odd_rows()] + ["the" * 300, " " * 700, "<s>x</s>", "<0x41>"]
    texts += ["".join(chosen.choice("the an  ▁\nñé😀龘") for _ in range(chosen.randrange(60))) for _ in range(500)]
    coded = pieces.Encoded(pieces.load(pieces._read(None)), pa.array(texts))
    ids = library.encode(texts, add_eos=True)
    assert coded.id_lists().to_pylist() == ids
    assert [x.decode() for x in coded.decoded().to_pylist()] == library.decode(ids)


def test_tokens_keep_rows_and_columns(spark):
    coded = pieces.tokenize(table(spark))
    assert coded.count() == len(odd_rows()) and "node" in coded.columns
    assert pieces.token_digests(table(spark)).filter("id is null").count() == 2


def test_languages_of_held_out_texts(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    learned = F.col("doc_id") % 4 != 0
    model = language.train(docs.filter(learned).select("text", "lang", shuffled("doc_id").alias("ticket")))
    rows = language.classify(docs.filter(~learned), model).join(docs, F.col("id") == F.col("doc_id")).collect()
    assert sum(r.lang == r.lang_pred for r in rows) > 0.97 * len(rows)
    odd = {r.id: r for r in language.classify(table(spark), model).collect()}
    assert {odd[k].lang_pred for k in (0, 1, 2)} == {"und"} and all(0 <= r.score <= 1 for r in odd.values())
    assert language.train(table(spark, []).select("text", "lang", F.lit(1).cast("long").alias("ticket"))) is None


def test_sources_reach_their_targets(spark):
    rows = [(k, prose(k, 20 + k % 30), None, f"s{k % 5}" if k % 31 else None) for k in range(600)]
    docs = table(spark, rows)
    sized = docs.select("doc_id", "source", mixing.source_key().alias("source_key"), mixing.word_count().alias("size"),
                        shuffled("doc_id", "text").alias("ticket"))
    targets = mixing.targets_by_cycle(sized)
    found = {r.source: r for r in targets.collect()}
    total = sum(r.source_size for r in found.values())
    wanted, capped = {}, set()
    while True:  # share by weight, cap, and share the excess again
        rest = total - sum(3 * found[s].source_size for s in capped)
        weights = sum(found[s].weight for s in found if s not in capped)
        wanted = {s: 3 * r.source_size if s in capped else rest * r.weight / weights for s, r in found.items()}
        over = {s for s in found if wanted[s] > 3 * found[s].source_size}
        if not over:
            break
        capped |= over
    assert capped == {None} and [found[s].weight for s in ("s0", "s1", "s2", "s3", "s4", None)] == [1, 2, 3, 1, 2, 3]
    assert {s: round(r.target, 6) for s, r in found.items()} == {s: round(float(x), 6) for s, x in wanted.items()}
    mixed = mixing.mix(docs)
    taken = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum(mixing.word_count()).alias("n")).collect()}
    assert all(abs(taken[s] - wanted[s]) < 50 for s in wanted)
    assert mixed.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 3
    assert [r.doc_id for r in mixed.collect()] == [r.doc_id for r in mixing.mix(docs.repartition(5)).collect()]
    assert mixing.mix(table(spark)).count() > 0 and mixing.mix(table(spark, [])).count() == 0


def labelled(spark):
    """Made-up insults in every third text; the rest is clean."""
    rows = [(k, prose(k) + (" you grobnik " + prose(k + 1000, 9) if k % 3 == 0 else ""), "en", "s", 1) for k in range(300)]
    return table(spark, rows), spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(200)], "doc_id long, toxic int")


def test_toxic_texts_are_found_in_disguise(spark):
    docs, labels = labelled(spark)
    model = toxicity.train(docs, labels)
    found = {r.row.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    assert all((found[k] >= toxicity.THRESHOLD) == (k % 3 == 0) for k in range(200, 300))
    hidden = {r.row.doc_id: r.score for r in toxicity.score(table(spark, [
        (1, "what a gr0bnik"), (2, "what a grоbnіk"), (3, "what a GROBNIK!"), (4, "what a river"), (5, None)]), model).collect()}
    assert min(hidden[k] for k in (1, 2, 3)) > max(hidden[k] for k in (4, 5))
    terms = toxicity.automaton({"trash": 3.0})
    assert toxicity.features("a trash can", terms)[0] == 0 < toxicity.features("utter trash", terms)[0]
    assert toxicity.drop_toxic(table(spark), labels.limit(0)).count() == len(odd_rows())


def test_short_insults_are_whole_words(spark):
    # "zug" is a made-up insult; longer words that begin with it are harmless.
    rows = [(k, prose(k) + (" you zug " if k % 3 == 0 else " zugspitze ") + prose(k + 1000, 9)) for k in range(300)]
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(200)], "doc_id long, toxic int")
    model = toxicity.train(table(spark, rows), labels)
    found = {r.row.doc_id: r.score for r in toxicity.score(table(spark, rows), model).collect()}
    assert "zug" in model.terms and all((found[k] >= toxicity.THRESHOLD) == (k % 3 == 0) for k in range(200, 300))
    assert toxicity.features("a zugspitze", toxicity.automaton({"zug": 3.0}))[0] == 0 < toxicity.features("ZUG!", toxicity.automaton({"zug": 3.0}))[0]


def test_signatures_feel_order_and_edits(spark):
    words = [f"{word}{k * 7919 % 300}" for k, word in enumerate(prose(1, 400).split())]
    text = " ".join(words)
    swapped = " ".join(words[200:] + words[:200])
    shuffled_words = " ".join(random.Random(1).sample(words, len(words)))
    rows = [(1, text, text), (2, text, swapped), (3, text, shuffled_words), (4, text, prose(2, 400)), (5, None, ""), (6, "x", "x"), (7, "x", "")]
    pairs = spark.createDataFrame(rows, "k int, a string, b string")
    both = add_signatures(add_signatures(pairs, "a", "left"), "b", "right")
    alike = {r.k: r.alike for r in both.select("k", likeness("left", "right").alias("alike")).collect()}
    assert alike[1] == alike[5] == alike[6] == 1 and alike[7] == 0
    assert alike[1] > alike[2] > alike[3] and alike[2] > alike[4]


def signatures(text, size=32, gram=3):
    """The signatures of a text, step by step, with the hash function that Spark uses."""
    def hashed(*values):
        seed = 42
        for value in values:
            seed = xxhash.xxh64_intdigest(value, seed)
        return seed

    def whole(number, size=8):
        return number.to_bytes(size, "little")
    runs = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    symbols = [hashed(s.encode()) for run in runs for s in ([run] if len(run) <= 32 else run)]
    seen, picked = Counter(), []
    for at in range(len(symbols)):
        key = hashed(*map(whole, symbols[at:at + gram])) % 2**32
        picked.append((hashed(whole(key), whole(seen[key], 4)) % 2**32, at))
        seen[key] += 1
    chosen = [h for _, h in sorted((at, h) for h, at in sorted(picked)[:size])]
    return {hashed(*map(whole, pair)) for pair in zip(chosen, chosen[1:] if len(chosen) > 1 else [])} or {hashed(whole(h)) for h in chosen}


def test_signatures_match_a_plain_version(spark):
    rows = [r for r in odd_rows() if len(r[1] or "") < 10_000] + [(50, "日本語の文章" * 20, *[None] * 9), (51, prose(4, 600), *[None] * 9)]
    got = add_signatures(table(spark, rows).select("doc_id", "text", F.col("text").alias("copy")), "text", "own").collect()
    assert len(got) == len(rows)
    for r in got:
        assert {s % 2**64 for s in r.own} == signatures(r.copy), r.copy


def test_texts_without_spaces_are_told_apart(spark):
    chosen = random.Random(3)
    text = "".join(chosen.choices("日本語文章字典山川田中", k=900))
    pairs = spark.createDataFrame([(1, text, text[:450] + text[:450][::-1]), (2, text, text[::-1])], "k int, a string, b string")
    both = add_signatures(add_signatures(pairs, "a", "left"), "b", "right")
    alike = {r.k: r.alike for r in both.select("k", likeness("left", "right").alias("alike")).collect()}
    assert alike[1] > 0.1 > alike[2]


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    docs, labels = labelled(spark)
    docs = docs.select("doc_id", "text", "lang", "source", "n_chars")
    docs.union(docs.filter("doc_id < 30").withColumn("doc_id", F.col("doc_id") + 1000)).write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    rows = corpus_pipeline.run(spark, str(tmp_path))
    ids = {r.doc_id % 1000 for r in rows.collect()}
    assert ids == {k for k in range(300) if k % 3} and rows.filter("not restored").count() == 0
