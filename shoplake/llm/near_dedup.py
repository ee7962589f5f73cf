"""Near-duplicate documents with SetSketch registers.

A document is its set of distinct word shingles.  Each of ``REGISTERS`` registers keeps
the smallest of the set's hashes under a hash function of its own, on an exponentially
spaced scale that is cut off at both ends.  Registers of a union are the larger of both
sets' registers, and two sets agree in a register about as often as they share
elements.  Bands of registers therefore bring similar documents together in buckets.

Buckets are settled without comparing all their pairs.  A pair is compared in three
steps: the joint likelihood of both sketches rules out pairs that can't be similar enough, and
for the rest the full shingle sets decide.  First every member of a bucket is compared
with one hub.  Members in the hub's component need no more comparisons among each other.
Where a bucket still holds several components, every pair across them that could be
similar enough is compared as well.  So no link between members of a bucket is lost, and a
group of many copies costs about one comparison for each copy.

Two documents of similarity 0.85 miss each other in all bands with a probability
under one in 100,000.  Texts with equal sets are one node.  Null, empty and blank texts have no
shingle and are linked with nothing.  Null ids count after all others; repeated rows are copies.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.components import components
from shoplake.llm.flat import text_chunks
from shoplake.llm.shingles import WORDS, mixed, shingle_sets
from shoplake.session import stage

#: Percentage of the union that two sets must share.
SIMILARITY = 85
BANDS, ROWS = 16, 4
REGISTERS = BANDS * ROWS
#: The register scale: base of the steps, rate of the hashes and largest value.
BASE, RATE, TOP = 1.001, 20.0, 2**16 - 1
#: Pairs are ruled out when a similarity in reach is e^12 times less likely than the best one.
DOUBT = 12.0
#: Members from which on a bucket is crowded.
CROWD = 8
#: Texts that are compared with one copy of a hub's text.
FAN = 256

_RANDOM = np.random.Generator(np.random.PCG64(11))
_FACTOR = _RANDOM.integers(0, 2**63, REGISTERS, np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFT = _RANDOM.integers(0, 2**63, REGISTERS, np.uint64)


def registers(shingles: np.ndarray) -> np.ndarray:
    """The SetSketch registers of a set of 64-bit hashes that isn't empty."""
    low = np.full(REGISTERS, 2**64 - 1, np.uint64)
    for a in range(0, len(shingles), 4096):
        np.minimum(low, (shingles[a:a + 4096, None] * _FACTOR + _SHIFT).min(0), out=low)
    smallest = -np.log1p(-(low.astype(np.float64) + 0.5) / 2.0**64) / RATE
    return np.clip(np.floor(1 - np.log(smallest) / math.log(BASE)), 0, TOP).astype(np.uint16)


def possible(left: np.ndarray, right: np.ndarray, n_left: np.ndarray, n_right: np.ndarray,
             similarity: int = SIMILARITY) -> np.ndarray:
    """Whether pairs of sketches may belong to sets of at least ``similarity`` percent.

    Estimated jointly: how often the left register is larger, smaller or equal, given both sizes,
    has a known likelihood for every similarity.
    """
    larger, smaller = (left > right).sum(1)[:, None], (left < right).sum(1)[:, None]
    share = (n_left / (n_left + n_right))[:, None]
    reach = np.minimum(n_left, n_right) / np.maximum(n_left, n_right)
    grid = np.linspace(0, 1, 101)[None, :] * reach[:, None]

    def chance(x: np.ndarray) -> np.ndarray:
        return np.clip(-np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / math.log(BASE), 1e-9, 1)

    up, down = chance(share - (1 - share) * grid), chance((1 - share) - share * grid)
    fit = (larger * np.log(up) + smaller * np.log(down)
           + (REGISTERS - larger - smaller) * np.log(np.clip(1 - up - down, 1e-9, 1)))
    near = np.where(grid >= similarity / 100 - 0.01, fit, -np.inf).max(1)
    return (reach * 100 >= similarity - 1e-9) & (near >= fit.max(1) - DOUBT)


def sketches(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """``id``, ``text_key``, ``n``, ``node`` (a digest of the set), ``sketch`` and ``bands`` of every row."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in text_chunks(batch["text"]):
                sets = shingle_sets(texts, words)
                rows = np.array([registers(s) if len(s) else np.zeros(REGISTERS, np.uint16) for s in sets])
                keys = np.arange(BANDS, dtype=np.uint64) + np.zeros((len(sets), 1), np.uint64)
                for k in range(ROWS):
                    keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + rows[:, k::ROWS])
                bands = [k.tolist() if len(s) else [] for k, s in zip(keys.view(np.int64), sets)]
                yield pa.RecordBatch.from_pydict({
                    "id": batch["id"].slice(at, len(texts)), "text_key": batch["text_key"].slice(at, len(texts)),
                    "n": pa.array([len(s) for s in sets], pa.int64()),
                    "node": pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    "sketch": pa.array([r.tobytes() for r in rows], pa.binary()),
                    "bands": pa.array(bands, pa.list_(pa.int64()))})
                at += len(texts)

    return docs.mapInArrow(sketch, "id long, text_key long, n long, node binary, sketch binary, bands array<long>")


def star_pairs(members: DataFrame) -> DataFrame:
    """Each member of a bucket with the bucket's hub, as ``hub_node``, ``node``.

    The hub is the member with the most company in all its buckets.  In a group of edited
    copies that is a text close to the common original, so most copies link to it directly.
    """
    company = members.groupBy("node").agg(F.sum("size").alias("company"))
    hubs = (members.join(company, "node").groupBy("band").agg(F.max(F.struct("company", "node")).alias("top"))
            .select("band", F.col("top.node").alias("hub_node")))
    return members.join(hubs, "band").filter("node != hub_node").select("hub_node", "node").distinct()


def rare_shingles(texts: DataFrame, words: int, similarity: int) -> DataFrame:
    """The rarest shingles of each text that others of these texts have too.

    Shingles are ordered from rare to common.  Two similar texts share at least one of
    the first ``100 - similarity`` percent of each.  ``behind`` counts a text's shingles from that one on: two
    texts whose first common shingle it is can't share more.
    """
    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for chunk in text_chunks(batch["text"]):
                sets = shingle_sets(chunk, words)
                row = np.repeat(np.arange(at, at + len(chunk)), [len(s) for s in sets])
                yield pa.RecordBatch.from_pydict(
                    {"node": batch["node"].take(pa.array(row)), "shingle": np.concatenate(sets).view(np.int64)})
                at += len(chunk)

    found = stage(texts.select("node", "text").mapInArrow(explode, "node binary, shingle long"), "shingles")
    shared = found.groupBy("shingle").agg(F.count(F.lit(1)).alias("times")).filter("times > 1")
    ordered = found.join(shared, "shingle").groupBy("node").agg(
        F.sort_array(F.collect_list(F.struct("times", "shingle"))).alias("shingles")).join(texts.select("node", "n"), "node")
    first = F.floor(F.col("n") * (100 - similarity) / 100) + 1 - (F.col("n") - F.size("shingles"))
    return (ordered.filter(first > 0).select("node", "n", F.size("shingles").alias("all"), F.posexplode(
        F.slice("shingles", F.lit(1), first.cast("int"))).alias("at", "item"))
        .select("node", "n", "item.shingle", (F.col("all") - F.col("at")).alias("behind")))


def remaining_pairs(members: DataFrame, labels: DataFrame, texts: DataFrame, words: int, similarity: int) -> DataFrame:
    """Pairs of bucket members that are still in different components and could be similar enough.

    Small buckets give all such pairs.  Members of crowded buckets are paired by the rare shingles
    that they have in common, so that copies with different edits don't meet.
    """
    labelled = members.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    several = labelled.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low != high")
    left = stage(labelled.join(several.select("band"), "band"), "members")
    crowded = left.filter(F.col("size") > CROWD).select("node", "n", "component").distinct()
    rare = stage(rare_shingles(texts.join(crowded.select("node", "n"), "node"), words, similarity)
                 .join(crowded.select("node", "component"), "node"), "rare-shingles")

    def across(side: DataFrame, key: str, most: str) -> DataFrame:
        names = ["node", "component", "n", most]
        other = side.select(key, *[F.col(c).alias(f"hub_{c}") for c in dict.fromkeys(names)])
        enough = F.least(most, f"hub_{most}") * (100 + similarity) >= (F.col("n") + F.col("hub_n")) * similarity
        return (side.join(other, key).filter("node > hub_node and component != hub_component").filter(enough)
                .select("hub_node", "node"))

    small = left.filter(F.col("size") <= CROWD).select("band", "node", "component", "n")
    return across(small, "band", "n").unionByName(across(rare, "shingle", "behind")).distinct()


def plausible(pairs: DataFrame, nodes: DataFrame, similarity: int) -> DataFrame:
    """The pairs that the joint likelihood of their sketches doesn't rule out."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint16).reshape(-1, REGISTERS) for c in ("a", "b"))
                chosen = possible(a, b, batch["n_a"].to_numpy(), batch["n_b"].to_numpy(), similarity)
                yield batch.select(["hub_node", "node"]).filter(pa.array(chosen))

    hubs = nodes.select(F.col("node").alias("hub_node"), F.col("sketch").alias("a"), F.col("n").alias("n_a"))
    others = nodes.select("node", F.col("sketch").alias("b"), F.col("n").alias("n_b"))
    near = F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * similarity
    return pairs.join(hubs, "hub_node").join(others, "node").filter(near).mapInArrow(keep, "hub_node binary, node binary")


def confirmed(pairs: DataFrame, texts: DataFrame, words: int, similarity: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough, as links ``a``, ``b``.

    A hub may have very many partners.  They are dealt to groups of about ``FAN``, each with a copy of the
    hub's text, which comes first in the group.
    """
    groups = pairs.groupBy("hub_node").agg(F.ceil(F.count(F.lit(1)) / FAN).alias("groups"))
    hubs = groups.join(texts.withColumnRenamed("node", "hub_node"), "hub_node").select(
        "hub_node", F.explode(F.sequence(F.lit(0).cast("long"), F.col("groups") - 1)).alias("part"),
        F.lit(None).cast("binary").alias("node"), "text")
    others = pairs.join(groups, "hub_node").join(texts, "node").select(
        "hub_node", F.pmod(F.xxhash64("node"), F.col("groups")).alias("part"), "node", "text")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hub, hub_set = None, None
        for batch in batches:
            sets = (s for chunk in text_chunks(batch["text"]) for s in shingle_sets(chunk, words))
            links = []
            for a, b, own in zip(batch["hub_node"].to_pylist(), batch["node"].to_pylist(), sets):
                if b is None:
                    hub, hub_set = a, own
                elif a == hub:
                    shared = int((hub_set[np.minimum(np.searchsorted(hub_set, own), len(hub_set) - 1)] == own).sum())
                    if 100 * shared >= similarity * (len(own) + len(hub_set) - shared):
                        links.append((a, b))
            yield pa.RecordBatch.from_pydict({"a": pa.array([a for a, _ in links], pa.binary()),
                                              "b": pa.array([b for _, b in links], pa.binary())})

    return (hubs.unionByName(others).repartition("hub_node", "part")
            .sortWithinPartitions("hub_node", "part", F.col("node").asc_nulls_first())
            .mapInArrow(compare, "a binary, b binary"))


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS,
                similarity: int = SIMILARITY) -> DataFrame:
    """Each row's component of near-duplicates: ``id``, ``text_key``, ``n``, ``node``, ``component``
    (a digest; null for rows without shingles) and ``component_id``, its smallest id."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_key"))
    drawn = stage(sketches(rows, words), "sketches")
    nodes = stage(drawn.filter("n > 0").groupBy("node").agg(
        F.min(F.struct(F.col("id").isNull(), "id", "text_key")).alias("row"), F.first("n").alias("n"),
        F.first("sketch").alias("sketch"), F.first("bands").alias("bands")), "nodes")
    members = nodes.select("node", "n", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    members = stage(members.join(shared, "band"), "members")
    near = stage(nodes.join(members.select("node").distinct(), "node").select(
        "node", "n", "sketch", "row.id", "row.text_key"), "near-nodes")
    wanted = near.select("node", F.col("id").alias("wanted_id"), "text_key")
    texts = stage(rows.join(wanted, "text_key").filter(F.col("id").eqNullSafe(F.col("wanted_id")))
                  .dropDuplicates(["node"]).select("node", "text"), "near-texts")

    def links(pairs: DataFrame) -> DataFrame:
        return confirmed(stage(plausible(pairs, near, similarity), "pairs"), texts, words, similarity)

    first = stage(components(links(star_pairs(members))), "labels")
    more = links(remaining_pairs(members, first, texts, words, similarity))
    labels = stage(components(more.unionByName(first.select(F.col("node").alias("a"), F.col("component").alias("b")))), "labels")

    placed = drawn.select("id", "text_key", "n", "node").join(labels, "node", "left").withColumn(
        "component", F.when(F.col("n") > 0, F.coalesce("component", "node")))
    smallest = placed.filter("n > 0").groupBy("component").agg(F.min("id").alias("smallest"))
    return placed.join(smallest, "component", "left").select(
        "id", "text_key", "n", "node", "component",
        F.when(F.col("n") > 0, F.col("smallest")).otherwise(F.col("id")).alias("component_id"))


def drop_near_copies(docs: DataFrame, words: int = WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """One row of ``docs`` for each group of near-duplicates: that with the smallest id.

    Where ids are null or repeat, the text decides among equal ids, and of equal rows one stays.  Rows without
    shingles all stay.
    """
    found = stage(near_copies(docs, words=words, similarity=similarity).filter("n > 0").groupBy("component", "id", "text_key")
                  .agg(F.count(F.lit(1)).alias("times")), "near-groups")
    place = F.struct(F.col("id").isNull().alias("last"), "id", "text_key")
    best = found.groupBy("component").agg(F.min(place).alias("best"))
    marked = found.join(best, "component").withColumn("loses", place != F.col("best")).filter("loses or times > 1")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("row_id"), F.xxhash64("text").alias("row_key"))
    same = (F.col("row_key") == F.col("text_key")) & F.col("row_id").eqNullSafe(F.col("id"))
    repeated = rows.join(marked.filter("not loses"), same, "left_semi")
    first = F.row_number().over(Window.partitionBy("row_id", "row_key").orderBy(F.lit(0)))
    return (rows.join(marked, same, "left_anti").select("row")
            .unionByName(repeated.withColumn("nth", first).filter("nth = 1").select("row")).select("row.*"))
