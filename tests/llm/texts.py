"""Small documents with odd cases, and plain versions of the word rules. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

LETTERS = "der die und the of and to le la que ñar é ß".split()


def fold(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", fold(text))


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", fold(text))


def documents() -> list[tuple[int, str | None]]:
    """NULL, empty, blank and very long texts, copies, near copies, and texts without letters."""
    rng = random.Random(5)
    texts: list[str | None] = [None, "", " \n\t", "One", "one", "ONE two", "123 -- 456", "…", "é", "a b c\x1fd", "x" * 70_000]
    base = [[rng.choice(LETTERS) + rng.choice(["", ",", ".", "s", "'s", "!?"]) for _ in range(rng.randint(3, 60))] for _ in range(12)]
    for _ in range(90):
        words = list(rng.choice(base))
        for _ in range(rng.choice([0, 0, 1, 2])):
            words[rng.randrange(len(words))] = rng.choice(["new", "X", "2"])
        texts.append(rng.choice([" ", "\n", "  "]).join(words))
    texts.append(" ".join(rng.choice(LETTERS) + str(rng.randint(0, 999)) for _ in range(30_000)))
    return [(3 * i - 7, text) for i, text in enumerate(texts)]


def frame(spark, rows, schema: str = "doc_id long, text string"):
    """The rows with extra columns whose names the operators use themselves."""
    df = spark.createDataFrame(rows, schema)
    return df.selectExpr("*", "'x' AS component_id", "1 AS keys", "'y' AS position", "2 AS count", "3 AS block")
