"""Drawing documents that resemble a target collection, by importance resampling.

Features are runs of words, hashed into buckets. A bucket's gain says how much more
frequent its features are in the target than in the documents. The gains of its
features add up to a document's weight, and Gumbel noise of the document's own id
turns the highest scores into a draw without replacement.

A text is hashed once, whatever the lengths of the runs: its words, joined by single
spaces, are scanned with a running CRC. The CRC of any run follows from the running
values before and after it, as ``crc(ab) = crc(a) * x^(8|b|) + crc(b)`` over GF(2). All
runs of a text are computed together, with tables for the products.

The documents are read twice, for the counts and for the weights, which costs less
than to store the features of every text. What leaves a task is one count for each
bucket, and one short row for each document.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from weblens.functions.ranking import with_position
from weblens.llm.common import stored

BUCKETS = 10_000
_POLYNOMIAL = 0xEDB88320
_SHORT = 64  # run lengths with a product table of their own
#: ASCII letters in lower case and digits stay, and so do all bytes of other characters; the rest separates words.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
_SPACED_WORD = re.compile(rb" [^ ]+")


def spaced_words(text: str | None) -> list[bytes]:
    """The words of a text in lower case, each after one space."""
    return _SPACED_WORD.findall(b" " + b" ".join((text or "").encode("utf-8", "replace").translate(_WORD_BYTES).split()))


def _times_x8(crc: np.ndarray) -> np.ndarray:
    """The product with x^8, for CRCs whose lowest bit is the highest power."""
    for _ in range(8):
        crc = crc >> np.uint32(1) ^ np.uint32(_POLYNOMIAL) * (crc & np.uint32(1))
    return crc


def _apply(tables: np.ndarray, crc: np.ndarray) -> np.ndarray:
    """Products of CRCs by tables for each of their four bytes."""
    return (tables[..., 0, :][crc & np.uint32(255)] ^ tables[..., 1, :][crc >> np.uint32(8) & np.uint32(255)]
            ^ tables[..., 2, :][crc >> np.uint32(16) & np.uint32(255)] ^ tables[..., 3, :][crc >> np.uint32(24)])


@lru_cache(1)
def _products() -> tuple[np.ndarray, list[np.ndarray]]:
    """Tables of the products with x^(8n): for all n below ``_SHORT``, and for its doublings up to 2^40."""
    tables = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    short = [tables]
    for _ in range(_SHORT):
        short.append(_times_x8(short[-1]))
    doubled = [short.pop()]
    while len(doubled) < 34:
        doubled.append(_apply(doubled[-1], doubled[-1]))
    return np.stack(short), doubled


def shifted(crc: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRCs as if ``length`` zero bytes followed, without the CRC of these bytes."""
    short, doubled = _products()
    low = length % _SHORT
    out = short[low, 0, crc & np.uint32(255)]
    for k in (1, 2, 3):
        out = out ^ short[low, k, crc >> np.uint32(8 * k) & np.uint32(255)]
    high = length // _SHORT
    k = 0
    while high.any():
        odd = np.flatnonzero(high & 1)
        out[odd] = _apply(doubled[k], out[odd])
        high, k = high >> 1, k + 1
    return out


def run_hashes(words: list[bytes], longest: int) -> np.ndarray:
    """CRC-32 of every run of 1 to ``longest`` words, joined by one space, repeats included."""
    if not words:
        return np.empty(0, np.uint32)
    running = np.fromiter(accumulate(words, lambda crc, word: zlib.crc32(word, crc), initial=0), np.uint32, len(words) + 1)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
    starts = np.concatenate([[0], ends[:-1]]) + 1
    before = shifted(running[:-1], np.ones(len(words), np.int64)) ^ np.uint32(zlib.crc32(b" "))
    return np.concatenate([
        running[n:] ^ shifted(before[:len(words) - n + 1], ends[n - 1:] - starts[:len(words) - n + 1])
        for n in range(1, min(longest, len(words)) + 1)])


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch["text"]:
                total += np.bincount(run_hashes(spaced_words(text), longest) % buckets, minlength=buckets)
        held = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": held, "n": total[held]})

    total = np.zeros(buckets, np.int64)
    for row in texts.mapInPandas(count, "bucket BIGINT, n BIGINT").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row["bucket"]] = row["n"]
    return total


def bucket_gains(docs: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the documents, smoothed by one."""
    all_docs, all_target, buckets = float(docs.sum()), float(target.sum()), len(docs)
    return np.array([math.floor(1000 * math.log((t + 1) * (all_docs + buckets) / ((s + 1) * (all_target + buckets))))
                     for s, t in zip(docs.astype(float), target.astype(float))], np.int64)


def _weigh(gains: np.ndarray, longest: int):
    @pandas_udf("words BIGINT, features BIGINT, weight BIGINT")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = spaced_words(text)
            found = run_hashes(words, longest)
            rows.append((len(words), len(found), int(gains[found % len(gains)].sum())))
        return pd.DataFrame(rows, columns=["words", "features", "weight"])

    return weigh


def gumbel_noise(seed: int, doc_id: Column) -> Column:
    """Thousandths of standard Gumbel noise, drawn by a hash of seed and id."""
    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")).cast("binary"), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))


def importance_resampled(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1,
                         buckets: int = BUCKETS, seed: int = 2024) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` of every document, for texts that resemble those of ``target``.

    ``percent`` hundredths of the documents with at least ``least_words`` words are
    drawn and have a rank from 1; the others' is null. Equal scores go to the
    smaller id. Null and empty texts have no features and the weight 0. Rows
    without an id have no score and are never drawn. Rows that share an id are
    scored and drawn by their own text.
    """
    gains = bucket_gains(bucket_counts(docs.select("text"), longest, buckets), bucket_counts(target.select("text"), longest, buckets))
    rows = docs.select("doc_id", _weigh(gains, longest)(F.col("text")).alias("found")).select(
        "doc_id", F.col("found.features").alias("n_features"), "found.weight",
        (F.col("found.weight") + gumbel_noise(seed, F.col("doc_id"))).alias("score"), "found.words")
    rows = stored(rows)
    takes_part = F.coalesce((F.col("words") >= least_words) & F.col("score").isNotNull(), F.lit(False))
    drawn = rows.filter(takes_part).count() * percent // 100
    placed = with_position(rows.filter(takes_part).drop("words"), [F.desc("score"), F.asc("doc_id"), F.asc("n_features")], "rank")
    placed = placed.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return placed.union(rows.filter(~takes_part).select(
        "doc_id", "n_features", "weight", "score", F.lit(None).cast("bigint").alias("rank")))
