"""Small document rows that the tests build, odd ones included."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, schema=SCHEMA):
    """One row a text; ids count from 0."""
    rows = [(n, t, None, "made", None if t is None else len(t)) for n, t in enumerate(texts)]
    return spark.createDataFrame(rows, schema)


def prose(seed: int, words: int, pool: int = 400) -> str:
    """Made-up words in lines of a dozen."""
    draw = random.Random(seed)
    names = ["".join(draw.choice("aeioustnrl") for _ in range(2 + n % 7)) for n in range(pool)]
    chosen = [draw.choice(names) for _ in range(words)]
    return "\n".join(" ".join(chosen[n : n + 12]) for n in range(0, words, 12))


#: Null, empty, blank, repeated, many-script and unbroken texts.
ODD_TEXTS = [
    None, "", " \n\t ", "a", "naïve café ☕ 漢字かな 🎉🎉", "x" * 5000, "\r\n\r\n  two   spaces here ",
    "same text", "same text", "0123456789 " * 40, "!!! ??? ***", "it's we'll I'm <|endoftext|> done",
]
