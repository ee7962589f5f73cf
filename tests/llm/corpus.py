"""Small corpora for the tests; all texts are made up."""

import random

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "id long, node string, row string, digest int, band int, score string")
WORDS = "river stone green walk happy under table seven cloud paper train window garden letter music bridge".split()


def prose(seed: int, words: int = 120) -> str:
    chosen = random.Random(seed)
    return " ".join(chosen.choice(WORDS) + chosen.choice(["", "s", "ed", ","]) for _ in range(words))


def odd_rows() -> list[tuple]:
    """Nulls in every column, blank and very long texts, copies, and one row twice."""
    texts = [None, "", " \n\t", "one", "One two", prose(1), prose(1), prose(2), prose(2).replace("river", "lake", 1),
             "x" * 200_000, prose(3, 30_000), "é ▁ 日本   😀\x00", "a\n\n\na\n\nb", "same\nlines\nhere\nend", "same\nlines\nthere"]
    rows = [(k, t, "en" if k % 2 else None, f"s{k % 3}" if k % 4 else None, 1, 7, "n", "r", 0, 0, "s") for k, t in enumerate(texts)]
    return [*rows, rows[5], (None, prose(2), *[None] * 9), (None, None, *[None] * 9)]


def table(spark, rows: list[tuple] | None = None):
    rows = odd_rows() if rows is None else [(*r, *[None] * (11 - len(r))) for r in rows]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)
