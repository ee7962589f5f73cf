"""Removing runs of lines that repeat in a corpus.

Each distinct text is a sequence of line ids, and all sequences together form one suffix array:

1. Suffixes are put into classes by their first line.  Distributed prefix doubling then splits the
   classes by what follows, so that the members of a class agree in two lines, four, eight and
   so on, until every class has one member or holds equal suffixes only.
2. Neighbours in the array share a common prefix.  Its length is found for those whose preceding lines
   differ, by going back through the classes of all rounds.  Each further line of a text takes one off.
3. Neighbours that share at least ``RUN`` lines form intervals, the repeated runs.  The first
   suffix of an interval stays; the lines at the others are deleted.

A single line is a run too if it has ``LONG`` words or is a whole document.  Short lines in
longer documents, such as headings, stay unless their neighbours repeat with them.  A text
that occurred before as a whole is deleted as a whole.

The first copy is the one with the smallest id (null ids last) and line.  Lines are separated by
``\\n``, compared as they are, and named by 128-bit digests, so that different ones don't meet by chance in a
corpus of any size.  A null text stays null and an empty one is one empty line.  Rows with equal id
and text are treated alike, as one document.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.ordering import running_total
from shoplake.session import run_dir, stage

#: Lines that must repeat together.
RUN = 2
#: Words from which on a line counts as a run by itself.
LONG = 50
#: Neighbouring places or ranks that one task may count together, as a power of two.
CELL_BITS = 20
#: Scripts written without spaces; each of their characters counts as a word.
_UNSPACED = "".join(rf"\p{{Is{name}}}" for name in ("Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar"))
#: Matches a line of ``LONG`` words, and reads no further than these.
_LONG_LINE = (rf"\A(?:[\x20\x09-\x0D]*+(?:[\x00-\x08\x0E-\x1F\x21-\x7F[^\x00-\x7F{_UNSPACED}]]++|[{_UNSPACED}])){{{LONG}}}+")


class SuffixArray(NamedTuple):
    """``suffixes`` has ``pos``, ``left`` (lines up to the end of the text), ``at`` (its index in the array),
    ``agreed`` and ``tied``; ``levels`` gives the class ``rank`` of each ``pos`` by the number of lines its members share.

    A suffix shares at least ``agreed`` lines with the one before it, and fewer than twice as many,
    or all of its lines if it is ``tied``.
    """

    suffixes: DataFrame
    levels: dict[int, DataFrame]


def _name(text: Column | str) -> Column:
    """A 128-bit digest."""
    return F.unhex(F.md5(text))


def _cell(number: str) -> Column:
    return F.shiftright(number, CELL_BITS)


def distinct_texts(rows: DataFrame) -> DataFrame:
    """Each text once: its ``key``, the ``first`` id, whether it has ``copies``, and its ``lines``.

    ``rows`` has ``key``, ``id`` and ``text``.
    """
    # A word takes two bytes at least, with the space after it or in an unspaced script.
    long = lambda line: (F.octet_length(line) >= 2 * LONG - 1) & line.rlike(_LONG_LINE)
    lines = F.split("text", "\n")
    place = F.struct(F.col("id").isNull().alias("last"), "id")
    return (rows.filter("text IS NOT NULL")
            .select("key", place.alias("place"), F.transform(lines, lambda x: _name(x.cast("binary"))).alias("names"),
                    F.transform(lines, long).alias("alone"))
            .groupBy("key").agg(F.min("place").alias("first"), F.max("place").alias("final"),
                                F.any_value("names").alias("names"), F.any_value("alone").alias("alone"))
            .select("key", "first", (F.col("first") != F.col("final")).alias("copies"), F.arrays_zip("names", "alone").alias("lines")))


def number_lines(texts: DataFrame) -> DataFrame:
    """Every line of the texts with ``pos``, ``left``, ``name`` and ``alone``; the first one also has its ``text``.

    ``pos`` grows by one within a text and follows the order in which copies count as first.
    """
    return stage(texts.orderBy("first", "key")
                 .select(F.struct("key", "first.id", "copies", F.size("lines").alias("n_lines")).alias("text"),
                         F.size("lines").alias("n"), F.posexplode("lines").alias("line", "its"))
                 .select(F.monotonically_increasing_id().alias("pos"), (F.col("n") - F.col("line")).alias("left"),
                         "its.names", (F.col("its.alone") | (F.col("n") == 1)).alias("alone"), F.when(F.col("line") == 0, F.col("text")).alias("text"))
                 .withColumnRenamed("names", "name"), "lines")


def line_classes(lines: DataFrame) -> DataFrame:
    """The lines that occur more than once, with the ``rank`` of their class and its number of ``members``."""
    names = (lines.groupBy("name").agg(F.count(F.lit(1)).alias("members")).filter("members > 1")
             .withColumn("cell", F.substring(F.hex("name"), 1, 4)))
    ranks = running_total(names, [], ["cell"], ["name"], "members", "rank").drop("cell")
    return stage(lines.join(ranks, "name").select("pos", "left", "alone", "rank", "members"), "line-classes")


def suffix_array(classes: DataFrame) -> SuffixArray:
    """Order all suffixes that begin with a repeated line, by prefix doubling."""
    spark, path = classes.sparkSession, run_dir(classes.sparkSession, "suffixes")
    known, levels, shared = classes.select("pos", "left", "rank", "members", F.lit(0).alias("agreed")), {}, 1
    while True:
        # One table holds all rounds; a suffix is written again only until its class is settled.
        known = known.withColumns({"shared": F.lit(shared), "settled": (F.col("members") == 1) | (F.col("left") < shared)})
        known.write.mode("append").partitionBy("shared", "settled").parquet(path)
        table = spark.read.schema(known.schema).parquet(path)
        levels[shared] = table.filter((F.col("shared") == shared) | (F.col("settled") & (F.col("shared") < shared))).select("pos", "rank")
        unsettled = table.filter((F.col("shared") == shared) & ~F.col("settled")).select("pos", "left", "rank", "agreed")
        if unsettled.isEmpty():
            break
        follower = levels[shared].select((F.col("pos") - shared).alias("pos"), F.col("rank").alias("after"))
        # A text that ends comes first.  A line that occurs once differs from all others.
        after = F.when(F.col("left") == shared, F.lit(-1)).otherwise(F.coalesce("after", -2 - F.col("pos")))
        pairs = stage(unsettled.join(follower, "pos", "left").withColumn("after", after), "suffix-pairs")
        split = running_total(pairs.groupBy("rank", "after").agg(F.count(F.lit(1)).alias("size")).withColumn("cell", _cell("after")),
                              ["rank"], ["cell"], ["after"], "size", "before")
        known = pairs.join(split, ["rank", "after"]).select(
            "pos", "left", (F.col("rank") + F.col("before")).alias("rank"), F.col("size").alias("members"),
            F.when(F.col("before") > 0, shared).otherwise(F.col("agreed")).alias("agreed"))
        shared *= 2
    settled = table.filter("settled")
    # Equal suffixes follow each other by place.
    ties = running_total(settled.filter("members > 1").withColumns({"cell": _cell("pos"), "one": F.lit(1).cast("long")}),
                         ["rank"], ["cell"], ["pos"], "one", "before")
    columns = ["pos", "left", "agreed"]
    return SuffixArray(stage(
        settled.filter("members = 1").select(*columns, F.col("rank").alias("at"), F.lit(False).alias("tied"))
        .unionByName(ties.select(*columns, (F.col("rank") + F.col("before")).alias("at"), (F.col("before") > 0).alias("tied"))),
        "suffix-array"), levels)


def common_prefixes(array: SuffixArray) -> DataFrame:
    """Suffixes that share lines with the one before them in the array: ``pos``, ``left``, ``at``, the ``other`` suffix with
    its ``other_left``, and ``shared``, the number of lines."""
    before = array.suffixes.select((F.col("at") + 1).alias("at"), F.col("pos").alias("other"), F.col("left").alias("other_left"))
    text = Window.partitionBy(F.col("pos") + F.col("left")).orderBy("pos")
    # If the lines before two neighbours are equal too, the suffixes from there on are neighbours and share one line more.
    goes_on = ((F.lag("pos").over(text) == F.col("pos") - 1) & (F.lag("other").over(text) == F.col("other") - 1)
               & (F.lag("other_left").over(text) == F.col("other_left") + 1))
    pairs = stage(array.suffixes.filter("tied or agreed > 0").join(before, "at")
                  .withColumn("begins", ~F.coalesce(goes_on, F.lit(False))), "neighbours")
    begins = pairs.filter("begins").select(
        "pos", "left", "other", "other_left", "tied", F.when(F.col("tied"), F.col("left")).otherwise(F.col("agreed")).alias("shared"), "agreed")
    found = begins.filter("tied or agreed = 1").select("pos", "shared")
    still = begins.filter("not tied and agreed > 1")
    for step in sorted(array.levels, reverse=True):
        here, there = (array.levels[step].select(F.col("pos").alias(f"{side}_at"), F.col("rank").alias(f"{side}_rank"))
                       for side in ("here", "there"))
        same = ((F.col("agreed") > step) & (F.least("left", "other_left") >= F.col("shared") + step)
                & F.coalesce(F.col("here_rank") == F.col("there_rank"), F.lit(False)))
        still = stage(still.withColumns({"here_at": F.col("pos") + F.col("shared"), "there_at": F.col("other") + F.col("shared")})
                      .join(here, "here_at", "left").join(there, "there_at", "left")
                      .withColumn("shared", F.col("shared") + F.when(same, step).otherwise(0)).select(*still.columns), "common-prefixes")
    found = found.unionByName(still.select("pos", "shared")).withColumnRenamed("shared", "known")
    latest = F.last(F.when(F.col("known").isNotNull(), F.col("pos") + F.col("known")), ignorenulls=True).over(text)
    return stage(pairs.join(found, "pos", "left").withColumn("shared", (latest - F.col("pos")).cast("int"))
                 .select("pos", "left", "at", "other", "other_left", "shared"), "common-prefixes")


def later_runs(array: SuffixArray, prefixes: DataFrame, run: int) -> DataFrame:
    """``pos`` and ``left`` of all suffixes whose first ``run`` lines occurred before."""
    joined = prefixes.filter(F.col("shared") >= run).select("at", F.lit(0).cast("long").alias("opens"))
    entries = stage(array.suffixes.join(joined, "at", "left").select(
        "at", "pos", "left", F.coalesce("opens", F.lit(1)).alias("opens"), _cell("at").alias("cell")), "array-entries")
    members = stage(running_total(entries, [], ["cell"], ["at"], "opens", "before").select(
        "pos", "left", (F.col("before") + F.col("opens")).alias("interval")), "intervals")
    firsts = members.groupBy("interval").agg(F.min("pos").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    return members.join(firsts, "interval").filter("pos != first").select("pos", "left")


def later_lines(classes: DataFrame) -> DataFrame:
    """``pos`` and ``left`` of all lines that are a run by themselves and occurred before."""
    firsts = classes.groupBy("rank").agg(F.min("pos").alias("first"), F.max("alone").alias("any")).filter("any")
    return classes.filter("alone").join(firsts, "rank").filter("pos != first").select("pos", "left")


def later_copies(rows: DataFrame, run: int = RUN) -> DataFrame:
    """What repeats in each text that shares lines with another place: ``key``, the ``first`` id, whether it has ``copies``, the
    ``lines`` to delete from the first copy (sorted), how many ``runs`` they form, and ``longest``, the most lines in
    a row that occur elsewhere too.

    ``rows`` has ``key`` (a name of the text), ``id`` and ``text``.
    """
    lines = number_lines(distinct_texts(rows))
    classes = line_classes(lines)
    array = suffix_array(classes)
    prefixes = common_prefixes(array)
    end = (F.col("pos") + F.col("left")).alias("end")
    gone = (later_runs(array, prefixes, run).withColumn("length", F.lit(run))
            .unionByName(later_lines(classes).withColumn("length", F.lit(1)))
            .select(end, F.explode(F.sequence(F.col("pos"), F.col("pos") + F.col("length") - 1)).alias("pos")).distinct())
    previous = F.lag("pos").over(Window.partitionBy("end").orderBy("pos"))
    cut = gone.withColumn("begins", F.when(previous == F.col("pos") - 1, 0).otherwise(1)).groupBy("end").agg(
        F.sort_array(F.collect_list("pos")).alias("places"), F.sum("begins").alias("runs"))
    longest = (classes.select(end, F.lit(1).alias("shared"))
               .unionByName(prefixes.select(end, "shared"))
               .unionByName(prefixes.select((F.col("other") + F.col("other_left")).alias("end"), "shared"))
               .groupBy("end").agg(F.max("shared").alias("longest")))
    heads = lines.filter("text IS NOT NULL").select("text.*", "pos", end)
    return heads.join(longest, "end", "left").join(cut, "end", "left").filter("copies or longest > 0").select(
        "key", F.col("id").alias("first"), "copies", F.transform("places", lambda p: (p - F.col("pos")).cast("int")).alias("lines"),
        "runs", F.when(F.col("copies"), F.col("n_lines")).otherwise(F.col("longest")).alias("longest"))


def drop_repeated_runs(docs: DataFrame, run: int = RUN) -> DataFrame:
    """``docs`` as struct ``row``, with ``kept``, the text without later copies of repeated runs,
    ``n_lines``, ``n_removed``, ``n_runs`` and ``longest_run``, the most lines in a row that occur elsewhere too."""
    rows = docs.select(F.struct("*").alias("row"), _name(F.col("text").cast("binary")).alias("key"), F.col("doc_id").alias("id"), "text")
    marked = rows.join(later_copies(rows.select("key", "id", "text"), run), "key", "left").withColumn("all", F.split("text", "\n"))
    again = F.coalesce(F.col("copies") & ~F.col("id").eqNullSafe(F.col("first")), F.lit(False))
    every = F.sequence(F.lit(0), F.size("all") - 1)
    marked = marked.withColumns({"lines": F.when(again, every).otherwise(F.col("lines")), "runs": F.when(again, 1).otherwise(F.col("runs"))})
    return marked.select(
        "row", F.when(F.col("lines").isNull(), F.col("text")).otherwise(
            F.array_join(F.transform(F.array_except(every, "lines"), lambda k: F.get("all", k)), "\n")).alias("kept"),
        F.when(F.col("text").isNull(), 0).otherwise(F.size("all")).alias("n_lines"),
        F.when(F.col("lines").isNull(), 0).otherwise(F.size("lines")).alias("n_removed"),
        F.coalesce("runs", F.lit(0)).alias("n_runs"), F.coalesce("longest", F.lit(0)).alias("longest_run"))
