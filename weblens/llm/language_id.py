"""Language identification with string kernels.

Two texts are as alike as the byte n-grams they share: the blended-spectrum
presence kernel counts the n-grams of several lengths that occur in both, no
matter how often, scaled by how many each has. A few landmark texts stand for
the training set (the Nyström method), and kernel ridge regression separates
each language from the rest in their feature space.

n-grams are hashed into a fixed number of buckets, so a text is one row of a 0/1
matrix. The kernel is linear in these rows; landmarks and regression weights
therefore combine into one small matrix, and a batch of texts is scored by one
matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from weblens.functions.ranking import top_per_group
from weblens.llm.common import fetched

LENGTHS = (1, 2, 3, 4)
BITS = 13
PER_LANGUAGE = 500
LANDMARKS = 64
UNKNOWN = "und"
PREDICTED = "lang STRING, score DOUBLE"

_LETTER = regex.compile(r"\p{L}")
_BLOCK = 1 << 20
_ROWS = 256


@dataclass(frozen=True)
class LanguageModel:
    """Languages and the weight of each n-gram bucket for each of them."""

    languages: tuple[str, ...]
    weights: np.ndarray


def presence(text: str, out: np.ndarray) -> None:
    """Set the buckets of ``out`` whose n-grams occur in ``text``."""
    raw = np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8)
    for at in range(0, len(raw), _BLOCK):
        part = raw[at:at + _BLOCK + max(LENGTHS) - 1].astype(np.uint32)
        grams = np.zeros(len(part), np.uint32)
        for n in range(1, max(LENGTHS) + 1):
            grams = (grams[:len(part) - n + 1] << np.uint32(8)) | part[n - 1:]
            if n in LENGTHS:
                out[((grams + np.uint32(n)) * np.uint32(2654435761)) >> np.uint32(32 - BITS)] = 1
            if len(grams) < 2:
                break


def presence_rows(texts: list[str]) -> np.ndarray:
    """One row for each text, scaled so that a row's kernel with itself is 1."""
    rows = np.zeros((len(texts), 1 << BITS), np.float32)
    for text, row in zip(texts, rows):
        presence(text, row)
    return rows / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))


def train(rows: np.ndarray, languages: list[str], landmarks: int = LANDMARKS, ridge: float = 1.0) -> LanguageModel:
    """One-versus-rest kernel ridge regression; ``landmarks`` texts of each language span the feature space."""
    names = sorted(set(languages))
    labels = np.array([names.index(x) for x in languages])
    chosen = np.concatenate([np.flatnonzero(labels == i)[:landmarks] for i in range(len(names))])
    marks = rows[chosen].astype(np.float64)
    values, vectors = np.linalg.eigh(marks @ marks.T)
    good = values > 1e-6 * values[-1]
    to_features = marks.T @ (vectors[:, good] / np.sqrt(values[good]))
    features = rows @ to_features
    # Each language has the same weight in the loss, however many examples it has.
    weight = (1 / np.bincount(labels))[labels][:, None] * len(labels) / len(names)
    target = np.eye(len(names))[labels]
    solved = np.linalg.solve(features.T @ (features * weight) + ridge * np.eye(features.shape[1]), features.T @ (target * weight))
    return LanguageModel(tuple(names), (to_features @ solved).astype(np.float32))


def _packed_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [presence_rows([text]) > 0 for text in batch["text"]]
        yield pd.DataFrame({"lang": batch["lang"], "bits": [np.packbits(row).tobytes() for row in rows]})


def fit(docs: DataFrame, where: Column | None = None, per_language: int = PER_LANGUAGE,
        landmarks: int = LANDMARKS) -> LanguageModel | None:
    """Learn from up to ``per_language`` documents of each value of ``lang``; None if there are none.

    The choice goes by a hash of the id and is made without reading texts.
    Only the chosen ids are broadcast, and only their packed n-gram bits, a
    kilobyte for each, reach the driver.
    """
    known = docs.filter(F.col("lang").isNotNull() & F.col("doc_id").isNotNull())
    if where is not None:
        known = known.filter(where)
    chosen = top_per_group(known.select("lang", "doc_id"), ["lang"], [F.xxhash64("doc_id"), F.col("doc_id")], per_language)
    examples = fetched(docs.filter(F.col("text").isNotNull()).select("doc_id", "lang", "text")
                       .join(F.broadcast(chosen.select("doc_id", "lang").distinct()), ["doc_id", "lang"])
                       .mapInPandas(_packed_rows, "lang STRING, bits BINARY"))
    if examples.empty:
        return None
    rows = np.unpackbits(np.frombuffer(b"".join(examples["bits"]), np.uint8)).reshape(len(examples), -1).astype(np.float32)
    return train(rows / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1)), list(examples["lang"]), landmarks)


def language(model: LanguageModel | None, text: Column) -> Column:
    """The likeliest language of each whole text, and a score from 0 to 1.

    Null texts and texts without a letter get ``und`` and 0, as does every text
    if there is no model.
    """

    @pandas_udf(PREDICTED)
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
            written = [i for i, t in enumerate(texts) if model and t and _LETTER.search(t)]
            for at in range(0, len(written), _ROWS):
                part = written[at:at + _ROWS]
                found = presence_rows([texts.iloc[i] for i in part]) @ model.weights
                for i, best, score in zip(part, found.argmax(axis=1), found.max(axis=1)):
                    names[i], scores[i] = model.languages[best], min(1.0, max(0.0, float(score)))
            yield pd.DataFrame({"lang": names, "score": scores})

    return predict(text)
