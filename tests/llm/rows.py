"""Small document tables for the corpus tests. All texts are made up."""

from __future__ import annotations

import random

DOCS = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"


def documents(spark, texts, langs=None):
    """One document for each text, with ids from 0."""
    langs = langs or ["en"] * len(texts)
    rows = [(i, t, lang, "made-up", len(t or "")) for i, (t, lang) in enumerate(zip(texts, langs))]
    return spark.createDataFrame(rows, DOCS)


def odd_documents(spark):
    """Nulls in every column, empty and very long texts, repeated rows, and columns named like results."""
    rows = [
        (1, None, None, None, None), (2, "", "en", "s", 0), (3, " \n\t ", "en", "s", 4), (4, "word", "en", "s", 4),
        (5, "a b c d e f g h i j k l m n o p", "en", "s", 31), (5, "a b c d e f g h i j k l m n o p", "en", "s", 31),
        (None, "no id at all here", "en", "s", 17), (7, "long " * 30_000, "en", "s", 150_000), (8, "x" * 60_000, None, "s", 60_000),
        (9, "ß É 日本語 🙂 \x00 end", "de", None, None),
    ]
    docs = spark.createDataFrame(rows, DOCS)
    clashing = ["n_tokens", "score", "found", "kept", "digest", "label", "perplexity", "toxicity", "row", "start", "ids"]
    return docs.selectExpr("*", *(f"'taken' AS {name}" for name in clashing))


def sentences(seed: int, words: list[str], count: int, length: int = 40) -> list[str]:
    """Texts of words drawn at random."""
    draw = random.Random(seed)
    return [" ".join(draw.choice(words) for _ in range(length)) for _ in range(count)]
