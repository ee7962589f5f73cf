"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order, replayed up to
``MAX_EPOCHS`` times.  A document's virtual finish time is the number of
tokens its source has sent by then, divided by the source's target.  Sorting
all documents by that time interleaves the sources in proportion to their
targets at every point of the stream, and all sources reach their target at
time 1, where the total budget is used up and the stream is cut.

Whole documents are taken, so a source may miss its target by a part of a
document.  A null text has no tokens; a null source is a source of its own.
Documents without tokens have a place in the queue but add nothing.  If no
document has a token, nothing is taken.  Repeated rows count as separate
documents, and equal input gives equal output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.ordering import cell, running_total, shuffled
from shoplake.session import stage

MAX_EPOCHS = 3


def word_count(text: str = "text") -> Column:
    """The number of words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_key(source: str = "source") -> Column:
    """A source as a text that is never null."""
    return F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit(""))


def cyclic_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1, 2, .. ``cycle``, repeating, over the sources in code point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sources.withColumn("weight", (place - 1) % cycle + 1)


def source_targets(sources: DataFrame, epochs: int = MAX_EPOCHS) -> DataFrame:
    """Share the tokens of all sources by weight, as column ``target``.

    ``sources`` has one row per source, with ``source_size`` and ``weight``.  A
    target stops at ``epochs`` times its source's size and the excess goes to the
    others by weight: every target is the smaller of that limit and one common
    level times the weight.  Sources are filled in the order in which a
    rising level meets their limits.
    """
    limit, everything = F.col("source_size") * epochs, Window.partitionBy()
    by_limit = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    filled = F.coalesce(F.sum(limit).over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    levels = (sources.withColumn("full_at", limit / F.col("weight"))
              .withColumn("level", (F.sum("source_size").over(everything) - filled) / open_weight))
    level = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything)
    return levels.withColumn("target", F.least(limit.cast("double"), level * F.col("weight"))).drop("full_at", "level")


def queue(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """The queues of all sources: ``source_key``, ``ticket``, ``copies``, ``finish``.

    ``sized`` has ``source_key``, ``size`` and ``ticket`` (the shuffled order);
    ``targets`` has ``source_key``, ``source_size`` and ``target``.  ``copies`` says how
    often the mix takes a document and ``finish`` is its first virtual finish
    time.  Rows with equal tickets travel together.

    A source is cut before the first document that would pass its target.
    Where that document is long, a gap remains, and the following documents
    of at most a quarter of the gap fill it.
    """
    packets = (sized.groupBy("source_key", "ticket").agg(F.sum("size").alias("packet"))
               .withColumn("cell", cell("ticket")))
    keys = (["source_key"], ["cell"], ["ticket"])
    rounds = F.floor(F.try_divide("target", "source_size"))
    whole = F.floor((F.col("target") - F.col("start") - F.col("packet")) / F.col("source_size")) + 1
    placed = stage(
        running_total(packets, *keys, "packet", "start")
        .join(targets.select("source_key", "source_size", "target"), "source_key")
        .withColumn("copies", F.when(F.col("source_size") > 0, F.greatest(
            F.lit(0), F.least(F.lit(MAX_EPOCHS), whole))).otherwise(0).cast("int"))
        .withColumn("open", (F.col("copies") <= rounds) & (F.col("copies") < MAX_EPOCHS)), "mix-queue")
    gaps = stage(placed.groupBy("source_key").agg(
        (F.first("target") - F.sum(F.col("copies") * F.col("packet"))).alias("gap")), "mix-gaps")
    fits = F.col("open") & (F.col("packet") * 4 <= F.col("gap"))
    filling = placed.join(gaps, "source_key").withColumn("fill", F.when(fits, F.col("packet")).otherwise(0))
    more = fits & (F.col("filled") + F.col("packet") <= F.col("gap"))
    return running_total(filling, *keys, "fill", "filled").select(
        "source_key", "ticket", (F.col("copies") + F.when(more, 1).otherwise(0)).alias("copies"),
        F.try_divide(F.col("start") + F.col("packet"), "target").alias("finish"))


def targets_by_cycle(sized: DataFrame) -> DataFrame:
    """Targets of all sources of ``sized`` under :func:`cyclic_weights`."""
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    return source_targets(cyclic_weights(sources)).withColumn("source_key", source_key())


def mix(docs: DataFrame) -> DataFrame:
    """The mixed stream: rows of ``docs``, some left out and some repeated, in the
    order of their virtual finish times."""
    rows = docs.select(F.struct("*").alias("row"), source_key().alias("source_key"),
                       shuffled("doc_id", "text").alias("ticket"))
    sized = stage(docs.select("source", source_key().alias("source_key"), word_count().alias("size"),
                              shuffled("doc_id", "text").alias("ticket")), "mix-sizes")
    targets = stage(targets_by_cycle(sized), "mix-targets")
    taken = queue(sized, targets).filter("copies > 0").join(
        targets.select("source_key", (F.col("source_size") / F.col("target")).alias("lap")), "source_key")
    passes = rows.join(taken, ["source_key", "ticket"]).withColumn(
        "pass", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
    return passes.orderBy(F.col("finish") + F.col("pass") * F.col("lap"), "ticket").select("row.*")
