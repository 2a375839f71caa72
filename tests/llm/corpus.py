"""Small made-up documents for the tests of the corpus operators."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, anchor string, n_words string"


def words(seed: int, n: int) -> str:
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choices("abcdefghijklmnopqrstuvwxyzé", k=rnd.randint(2, 8))) for _ in range(n))


def frame(spark, texts: dict[int, str | None], lang="en", source="s"):
    """Documents with two extra columns whose names the operators use inside."""
    rows = [(i, t, lang, source, len(t or ""), "x", "y") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)


#: Null, empty, blank and very short texts, and one long one.
ODD = {900: None, 901: "", 902: " \n\t ", 903: "a", 904: "a\n\na\nb", 905: words(99, 30_000)}
