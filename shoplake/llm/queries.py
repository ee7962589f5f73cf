"""One query per operator over the ``documents`` table of a folder.

Each function takes ``(spark, root)``, applies its operator with production
settings to every row and whole text, and returns one row per document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import (
    decontamination, exact_dedup, language, line_runs, mixing, near_dedup, passages, pieces, search, toxicity, whitening)
from shoplake.llm.ordering import shuffled
from shoplake.session import stage

SHARDS = 40


def remainder(divisor: int) -> Column:
    """The remainder of the CRC-32 of the id as text; it deals documents to learning and testing."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are copies of a text, and which one of each group stays."""
    return exact_dedup.copy_groups(documents(spark, root)).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept",
        F.lower(F.hex("digest")).alias("text_sha256"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes from each document, with source weights 1, 2, 3, repeating."""
    sized = stage(documents(spark, root).select(
        "doc_id", "source", mixing.source_key().alias("source_key"), mixing.word_count().alias("size"),
        shuffled("doc_id", "text").alias("ticket")), "mix-sizes")
    targets = stage(mixing.targets_by_cycle(sized), "mix-targets")
    return (sized.join(mixing.queue(sized, targets), ["source_key", "ticket"])
            .join(targets.select("source_key", "source_size", "target"), "source_key")
            .orderBy("finish", "ticket")
            .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                    "source", "copies", "finish"))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each text, learned from four fifths of the documents."""
    docs = documents(spark, root)
    model = language.train(docs.filter(remainder(5) != 0).select(
        "text", "lang", shuffled("doc_id", "text").alias("ticket")))
    return language.classify(docs, model).withColumnRenamed("id", "doc_id").select(
        "doc_id", F.coalesce(remainder(5) == 0, F.lit(False)).alias("held_out"), "lang_pred", "score")


def piece_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of every text, encoded and decoded again."""
    return pieces.token_digests(documents(spark, root)).withColumnRenamed("id", "doc_id")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each text is toxic, learned from three quarters of the labelled documents."""
    docs = documents(spark, root).select("doc_id", "text")
    labels = spark.read.parquet(f"{root}/labels.parquet").filter(remainder(4) != 2)
    scored = toxicity.score(docs, toxicity.train(docs, labels))
    return scored.select("row.doc_id", "score").select(
        "doc_id", F.coalesce(remainder(4) == 2, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 85% of their three-word shingles."""
    return near_dedup.near_copies(documents(spark, root)).select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), "component_id",
        F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What remains of each text without the 400-byte strings that occur more than once."""
    rows, cut = passages.cut_passages(documents(spark, root))
    cut = cut.select("key", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
    return rows.join(cut, "key", "left").select(
        F.col("id").alias("doc_id"), "n_bytes", F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).alias("n_spans"), F.coalesce("kept_sha256", "sha256").alias("kept_sha256"))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each text without later copies of line runs that occur more than once in the corpus."""
    return line_runs.drop_repeated_runs(documents(spark, root).select("doc_id", "text")).select(
        "row.doc_id", "n_lines", "n_removed", "n_runs", "longest_run", F.sha2(F.coalesce("kept", F.lit("")), 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each text lie in passages of benchmark items, and which items these are."""
    found = decontamination.find_leaks(documents(spark, root).select("doc_id", "text"), spark.read.parquet(f"{root}/benchmark.parquet"))
    names = F.array_join(F.array_sort(F.array_distinct(F.col("items").cast("array<string>"))), ",")
    covered = F.aggregate("hits", F.lit(0).cast("long"), lambda total, run: total + run["last"] - run["first"] + 1)
    return found.select("row.doc_id", "n_words", covered.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(names, 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding along the leading components of all embeddings, scaled to unit spread.

    Entries become whole numbers first, so that sums and deviations are exact; a deviation too large for a
    long is null.
    """
    vectors = whitening.usable(spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding"), "embedding")
    vectors = stage(vectors.select("vec_id", F.transform(
        "embedding", lambda c: F.floor(c.cast("double") * 1024).cast("long") + 100_000).alias("x")), "embeddings")
    found = whitening.fit(vectors, "x")
    error = whitening.identity_error(vectors, "x", found)
    sums = F.array(*[F.lit(int(s)).cast("long") for s in found.sums]).cast("array<long>")
    apart = F.zip_with("row.x", sums, lambda x, s: F.try_subtract(F.try_multiply(x, F.lit(found.n).cast("long")), s))
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    shares = F.array(*[F.lit(float(v / found.trace)) for v in found.values]).cast("array<double>")
    return (whitening.whiten(vectors, "x", found)
            .select("row.vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(found.n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error")))


def benchmark_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that are closest to each benchmark item by their words."""
    return search.search(documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet")).select(
        F.col("query_id").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
