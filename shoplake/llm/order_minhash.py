"""Order MinHash fingerprints, in DataFrame functions only.

A text is a row of symbols: its words or, in runs of more than ``LONGEST`` characters without a space, single
characters.  So scripts written without spaces work too.  ``GRAM`` neighbouring symbols make a k-mer; the
last ones of a text are shorter.

K-mers repeat, so the n-th occurrence of one is told from the others by its number.
The ``SIZE`` numbered k-mers with the smallest hashes are a random but repeatable pick
from the text.  They are put back into text order, and each pair of neighbours is
hashed to one signature.  A signature survives an edit only if both k-mers and their
order do, so the share of common signatures falls with the edit distance, also where
two texts use the same words in another order.

Null counts as empty.  A text without words has no signature; two such texts are alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIZE, GRAM = 32, 3
#: Characters of the longest word that is one symbol.
LONGEST = 32
_SYMBOL = rf"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D]{{1,{LONGEST}}}(?![^\x20\x09-\x0D])|[^\x20\x09-\x0D]"
#: Bits for a k-mer's place in the text, which any array has room for, and for its hash above them.
PLACE_BITS, HASH_BITS = 31, 32
_PLACES, _HASHES = (1 << PLACE_BITS) - 1, (1 << HASH_BITS) - 1


def _packed(high: Column, low: Column) -> Column:
    return F.shiftleft(high, PLACE_BITS).bitwiseOR(low)


def add_signatures(rows: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name``, the signatures of column ``text`` in text order, and drop the text.

    A running fold over the k-mers sorted by hash numbers their occurrences and keeps
    those under a limit that lets about twice ``SIZE`` of them pass.
    """
    symbols = F.transform(F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(_SYMBOL), F.lit(0)), lambda s: F.xxhash64(s))
    placed = F.sort_array(F.transform("symbols", lambda s, i: _packed(
        F.xxhash64(s, *[F.get("symbols", i + k) for k in range(1, GRAM)]).bitwiseAND(F.lit(_HASHES)), i.cast("long"))))
    limit = F.least(F.lit(1.0), F.lit(2.0 * SIZE) / F.greatest(F.size("placed"), F.lit(1))) * _HASHES

    def number(state: Column, x: Column) -> Column:
        gram = F.shiftright(x, PLACE_BITS)
        return F.struct(gram.alias("gram"), F.when(gram == state["gram"], state["nth"] + 1).otherwise(0).alias("nth"),
                        state["kept"].alias("kept"))

    def keep(state: Column, x: Column) -> Column:
        numbered = F.xxhash64(state["gram"], state["nth"]).bitwiseAND(F.lit(_HASHES))
        return F.struct(state["gram"].alias("gram"), state["nth"].alias("nth"), F.when(
            numbered <= F.col("limit"), F.concat(state["kept"], F.array(_packed(numbered, x.bitwiseAND(F.lit(_PLACES))))))
            .otherwise(state["kept"]).alias("kept"))

    start = F.struct(F.lit(-1).cast("long").alias("gram"), F.lit(0).alias("nth"),
                     F.array().cast("array<long>").alias("kept"))
    picked = F.aggregate("placed", start, lambda s, x: keep(number(s, x), x), lambda s: s["kept"])
    in_order = F.sort_array(F.transform(F.slice(F.sort_array("picked"), 1, SIZE), lambda x: F.shiftleft(
        x.bitwiseAND(F.lit(_PLACES)), HASH_BITS).bitwiseOR(F.shiftright(x, PLACE_BITS))))
    neighbours = F.transform("in_order", lambda x, i: F.xxhash64(
        x.bitwiseAND(F.lit(_HASHES)), F.get("in_order", i + 1).bitwiseAND(F.lit(_HASHES))))
    pairs = F.when(F.size("in_order") > 1, F.slice(neighbours, 1, F.greatest(F.size("in_order") - 1, F.lit(1)))
                   ).otherwise(neighbours)
    return (rows.withColumn("symbols", symbols).drop(text).withColumn("placed", placed).drop("symbols").withColumn("limit", limit)
            .withColumn("picked", picked).drop("placed", "limit").withColumn("in_order", in_order).drop("picked")
            .withColumn(name, pairs).drop("in_order"))


def as_text(signatures: str) -> Column:
    """Signatures as one text: 16 hexadecimal digits each."""
    return F.array_join(F.transform(F.col(signatures), lambda s: F.lower(F.lpad(F.hex(s), 16, "0"))), "")


def likeness(a: str, b: str) -> Column:
    """The share of signatures that two fingerprints have in common, from 0 to 1."""
    both = F.size(F.array_union(a, b))
    return F.when(both == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / both)
