"""Toxic passages by maximum-scoring segment search.

Words count by their stem, the first few bytes, so that inflected forms share
their evidence. A stem's weight is its log-odds between toxic and clean
documents under a symmetric Dirichlet prior, less a multiple of its standard
error: only significant stems score above zero. All
other words cost a little. A linear scan then finds every maximal segment of a
text: no longer or shorter stretch around it scores higher.

Scores are comparable across lengths through extreme-value calibration. Segment
scores of clean text fall off exponentially, so a text of ``n`` words holds
about ``n * rate * exp(-decay * score)`` segments of a score by chance. Several
moderate segments count together: the chance of as many segments of their score
follows a Poisson law, and the least likely number of best segments is taken. The
chance values of toxic training documents give the other side of the odds, and
both make the document's probability of being toxic.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from weblens.llm.common import free_name, labelled_sample
from weblens.llm.decontamination import normalised

STEM = 5
COST = 0.05
ERRORS = 2.0
#: Segment score from which the exponential fall is fitted.
FLOOR = 0.5
#: Documents that each stem is taken to have had in either class before any was seen.
PRIOR = 0.5
SAMPLE_ROWS = 20_000
SCORED = "score DOUBLE, segments ARRAY<STRUCT<first_word: BIGINT, last_word: BIGINT, score: DOUBLE>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Positive stem weights and the calibration of segment scores."""

    weights: dict[bytes, float]
    rate: float = 1.0
    decay: float = 1.0
    spread: float = 0.1
    prior: float = 0.1

    def chance(self, words: int, total: float) -> float:
        """Probability that a clean text of so many words scores ``total`` or more."""
        return -math.expm1(-words * self.rate * math.exp(-self.decay * total)) if total > 0 else 1.0

    def together(self, words: int, scores: list[float]) -> tuple[float, int]:
        """The chance of the best segments of a clean text together, and how many of them make it lowest.

        The chance for ``r`` segments counts ``2 ** r`` times, for the choice among all ``r``.
        """
        lowest, count = 1.0, 0
        for r, score in enumerate(sorted(scores, reverse=True), 1):
            expected = words * self.rate * math.exp(-self.decay * score)
            if (r > 1 and score <= FLOOR) or score <= 0:
                break
            if 0 < expected < r:
                term = total = 1.0
                k = r
                while term > 1e-9 * total:
                    k += 1
                    term *= expected / k
                    total += term
                log_chance = r * math.log(2 * expected) - expected - math.lgamma(r + 1) + math.log(total)
                if log_chance < math.log(lowest):
                    lowest, count = max(math.exp(log_chance), 1e-300), r
        return lowest, count

    def probability(self, chance: float) -> float:
        """Probability that the text is toxic, given the chance of its segments.

        Chance values of clean texts are spread evenly, those of toxic texts
        as ``spread * p ** (spread - 1)``.
        """
        toxic = self.prior * self.spread * max(chance, 1e-300) ** (self.spread - 1)
        return toxic / (toxic + 1 - self.prior)


def stems(text: str | None) -> list[bytes]:
    """Stems of the words of a text, in order."""
    return [word[:STEM] for word in normalised((text or "").lower()).split()]


def segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments ``(first, last, score)`` in one linear pass.

    Each candidate remembers the nearest earlier one that starts from a lower
    running total, so candidates are skipped at most once.
    """
    totals = np.concatenate([[0.0], np.cumsum(scores)])
    found: list[list] = []  # first, last, total before, total after, index of the candidate to look at next
    for k in np.flatnonzero(scores > 0).tolist():
        first, before, after = k, float(totals[k]), float(totals[k + 1])
        j = len(found) - 1
        while True:
            while j >= 0 and found[j][2] >= before:
                j = found[j][4]
            if j < 0 or found[j][3] >= after:
                found.append([first, k, before, after, j])
                break
            first, before, look = found[j][0], found[j][2], found[j][4]
            del found[j:]
            j = look
    return [(a, b, after - before) for a, b, before, after, _ in found]


def word_scores(words: list[bytes], weights: dict[bytes, float]) -> np.ndarray:
    """Score of each word; a word right after itself adds nothing new."""
    get = weights.get
    scores = np.fromiter((get(w, 0.0) for w in words), float, len(words))
    for k in np.flatnonzero(scores[1:]).tolist():
        if words[k + 1] == words[k]:
            scores[k + 1] = 0.0
    return scores - COST


def stem_weights(toxic: Counter, clean: Counter, errors: float = ERRORS) -> dict[bytes, float]:
    """Positive weights from the numbers of toxic and clean documents that hold each stem."""
    out = {}
    stems_known = len(toxic.keys() | clean.keys())
    in_toxic, in_clean = (sum(c.values()) + PRIOR * stems_known for c in (toxic, clean))
    for stem, n in toxic.items():
        a, b = n + PRIOR, clean[stem] + PRIOR
        odds = math.log(a / (in_toxic - a)) - math.log(b / (in_clean - b))
        if (weight := odds - errors * math.sqrt(1 / a + 1 / b)) > 0:
            out[stem] = weight
    return out


def _stem_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts = [Counter(), Counter()]
    for batch in batches:
        for text, label in zip(batch["text"], batch["label"]):
            counts[label > 0].update(set(stems(text)))
    for toxic in (0, 1):
        yield pd.DataFrame({"stem": list(counts[toxic]), "toxic": toxic, "n": list(counts[toxic].values())})


def _segment_sums(weights: dict[bytes, float]):
    """Per document: label, number of words, number of segments above the floor, their total excess, and all scores."""

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, label in zip(batch["text"], batch["label"]):
                words = stems(text)
                found = [s for *_, s in segments(word_scores(words, weights))]
                above = [s - FLOOR for s in found if s > FLOOR]
                rows.append((int(label), len(words), len(above), float(sum(above)), found))
            yield pd.DataFrame(rows, columns=["label", "words", "found", "total", "scores"])

    return sums


def fit(docs: DataFrame, labels: DataFrame, where: Column | None = None, rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn from up to ``rows`` labelled documents; ``where`` restricts the labels used.

    Without toxic or without clean examples no stem has a weight and every
    text gets the prior, which is then the share of toxic labels.
    """
    sample = labelled_sample(docs, labels, "toxic", rows, where)
    counts = [Counter(), Counter()]
    for row in (sample.mapInPandas(_stem_counts, "stem BINARY, toxic INT, n BIGINT")
                .groupBy("stem", "toxic").agg(F.sum("n").alias("n")).toLocalIterator()):
        counts[row["toxic"]][bytes(row["stem"])] = row["n"]
    sizes = {r["label"]: r["count"] for r in sample.groupBy((F.col("label") > 0).cast("int").alias("label")).count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    prior = (toxic + 1) / (toxic + clean + 10)
    if not toxic or not clean:
        return ToxicityModel({}, prior=prior)
    weights = stem_weights(counts[1], counts[0])
    sums = sample.mapInPandas(_segment_sums(weights), "label INT, words BIGINT, found BIGINT, total DOUBLE, scores ARRAY<DOUBLE>")
    sums = sums.persist()
    base = sums.filter("label = 0").agg(F.sum("words"), F.sum("found"), F.sum("total")).first()
    words, found, total = (v or 0 for v in base)
    decay = (found + 1) / (total + 1)
    model = ToxicityModel(weights, (found + 1) / (words + 1) * math.exp(decay * FLOOR), decay, prior=prior)
    # Mean log chance value of toxic documents: the maximum-likelihood spread.
    def surprise(words: pd.Series, scores: pd.Series) -> pd.Series:
        return pd.Series([-math.log(model.together(n, list(s))[0]) for n, s in zip(words, scores)], dtype="float64")

    mean = sums.filter("label > 0").select(pandas_udf(surprise, "double")("words", "scores").alias("s")).agg(F.avg("s")).first()[0]
    sums.unpersist()
    return ToxicityModel(weights, model.rate, model.decay, min(0.9, 1 / max(mean or 1.0, 1e-9)), prior)


def judged(model: ToxicityModel, text: str | None) -> tuple[float, list[tuple[int, int, float]]]:
    """Probability of being toxic, and the segments that chance would rarely give, alone or together."""
    words = stems(text)
    found = segments(word_scores(words, model.weights))
    chance, count = model.together(len(words), [s for *_, s in found])
    least = sorted((s for *_, s in found), reverse=True)[count - 1] if count and chance < 0.01 else math.inf
    return model.probability(chance), [s for s in found if s[2] >= least or model.chance(len(words), s[2]) < 0.01]


def toxicity(model: ToxicityModel, text: Column) -> Column:
    """``score`` (0 to 1) of each whole text and its significant ``segments``; null and empty texts have no words."""

    @pandas_udf(SCORED)
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([judged(model, t) for t in texts], columns=["score", "segments"])

    return score(text)


def without_toxic(docs: DataFrame, model: ToxicityModel, limit: float = 0.3, text: str = "text") -> DataFrame:
    """The documents that score below ``limit``, with their own columns."""
    judged_as = free_name(docs, "toxicity")
    return docs.withColumn(judged_as, toxicity(model, F.col(text))).filter(F.col(judged_as)["score"] < limit).select(*docs.columns)
