"""Text quality as perplexity under a language model of trusted text.

The model is an interpolated modified Kneser-Ney model over characters; rare
characters count as their UTF-8 bytes. Its n-gram counts come from the trusted
documents as one table for each order; lower orders count in how many contexts an
n-gram continues. Probabilities follow from joins of these tables: each n-gram meets
the totals of its context and the probability of its shorter form.

For scoring, the finished tables are cut into shards by the two symbols before
the predicted one. All rows that one prediction can need then lie in one shard,
backed-off ones too, so each shard gives every document a part of its log
probability and the parts add up. Tables up to ``SHARD_ROWS`` rows are one shard.

Documents are rejected if their perplexity is above a high quantile of all
trusted documents in the same language. Passages that a text
repeats are easy to predict but worth little, so their characters cost a fixed amount,
which is more than that of good text and less than that of noise. A model finds its own
training texts less perplexing than others, so there are two models, each of one half
of the texts, and every document is scored by the model of the other half. Equal
texts are in one half. Documents are scored once, and the limits come from the same scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from weblens.llm.common import WorkTables, fetched, free_name, stored

ORDER = 5
BITS = 10
#: Symbol 0 stands before a text, 1 to 256 are bytes of rare characters, and the rest are the most frequent characters.
_FIRST = 257
SYMBOLS = (1 << BITS) - _FIRST
SHARD_ROWS = 4_000_000
QUANTILE = 0.995
#: Up to so many ids of trusted documents, of about 50 bytes each, are sent to the documents; more are joined by a shuffle.
BROADCAST_ROWS = 2_000_000
_PART = 1 << 20
#: A character is repeated if it and those before it, four n-grams in all, stood in the text before.
_REPEATED_GRAMS = 4
#: What a repeated character costs: as much as one of so many equally likely ones.
REPEATED_COST = 32.0


def symbols_of(alphabet: np.ndarray) -> np.ndarray:
    """Symbol of each character code, 0 for characters outside the alphabet."""
    table = np.zeros(0x110000, np.uint16)
    table[alphabet] = np.arange(_FIRST, _FIRST + len(alphabet))
    return table


def coded(text: str, table: np.ndarray, order: int = ORDER) -> np.ndarray:
    """Symbols of a text after ``order - 1`` start symbols."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    symbols = table[codes].astype(np.int64)
    rare = symbols == 0
    if rare.any():
        size = np.where(rare, 1 + (codes >= 0x80) + (codes >= 0x800) + (codes >= 0x10000), 1)
        as_bytes = np.repeat(rare, size)
        symbols = np.repeat(symbols, size)
        symbols[as_bytes] = np.frombuffer(codes[rare].tobytes().decode("utf-32-le").encode(), np.uint8).astype(np.int64) + 1
    return np.concatenate([np.zeros(order - 1, np.int64), symbols])


def grams(symbols: np.ndarray, n: int) -> np.ndarray:
    """The n-gram that ends at each position, as one number."""
    out = symbols[:len(symbols) - n + 1].copy()
    for k in range(1, n):
        out = out << BITS | symbols[k:len(symbols) - n + 1 + k]
    return out


def _char_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total = np.zeros(0x110000, np.int64)
    for batch in batches:
        for text in batch["text"]:
            codes, n = np.unique(np.frombuffer((text or "").encode("utf-32-le", "replace"), np.uint32), return_counts=True)
            total[codes] += n
    seen = np.flatnonzero(total)
    yield pd.DataFrame({"code": seen, "n": total[seen]})


def _gram_counts(alphabet: np.ndarray, order: int):
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = symbols_of(alphabet)
        for batch in batches:
            for at in range(0, len(batch), 256):
                found = [grams(coded(t, table, order), order) for t in batch["text"].iloc[at:at + 256] if t]
                if found:
                    gram, n = np.unique(np.concatenate(found), return_counts=True)
                    yield pd.DataFrame({"gram": gram, "n": n})

    return count


def _discounts(counts: DataFrame) -> tuple[float, float, float]:
    """Discounts of n-grams seen once, twice and more often, from how many there are of each."""
    seen = {r["n"]: r["count"] for r in counts.filter("n <= 4").groupBy("n").count().collect()}
    n1, n2, n3, n4 = (seen.get(k, 0) for k in (1, 2, 3, 4))
    if not (n1 and n2 and n3):
        return 0.5, 0.75, 0.9
    y = n1 / (n1 + 2 * n2)
    return tuple(min(k - 0.05, max(0.05, k - (k + 1) * y * b / a)) for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4)))


def gram_table(texts: DataFrame, alphabet: np.ndarray, tables: WorkTables, order: int = ORDER) -> DataFrame:
    """``n, kind, gram, value``: log probability of each n-gram and log back-off weight of each context.

    ``kind`` is 0 for an n-gram and 1 for the context of order-``n`` n-grams. The rows are stored in ``tables``.
    """
    stored = tables.stored
    counts = stored(texts.mapInPandas(_gram_counts(alphabet, order), "gram BIGINT, n BIGINT")
                    .groupBy("gram").agg(F.sum("n").alias("n")))
    levels = {order: counts}
    for k in range(order - 1, 0, -1):
        levels[k] = stored(levels[k + 1].groupBy(F.col("gram").bitwiseAND((1 << BITS * k) - 1).alias("gram")).agg(F.count("*").alias("n")))
    shorter = None
    parts = []
    for k in range(1, order + 1):
        level = levels[k]
        d1, d2, d3 = _discounts(level)
        off = F.when(F.col("n") == 1, d1).when(F.col("n") == 2, d2).otherwise(d3)
        context = F.shiftright("gram", BITS) if k > 1 else F.lit(0).cast("bigint")
        level = level.select("gram", "n", context.alias("context"), off.alias("off"))
        totals = stored(level.groupBy("context").agg(F.sum("n").alias("total"), (F.sum("off") / F.sum("n")).alias("backoff")))
        joined = level.join(totals, "context")
        if shorter is None:
            below = F.lit(1.0 / (len(alphabet) + _FIRST - 1))
        else:
            joined = joined.withColumn("suffix", F.col("gram").bitwiseAND((1 << BITS * (k - 1)) - 1)).join(shorter, "suffix")
            below = F.col("below")
        finished = stored(joined.select("gram", ((F.col("n") - F.col("off")) / F.col("total") + F.col("backoff") * below).alias("p")))
        shorter = finished.select(F.col("gram").alias("suffix"), F.col("p").alias("below"))
        parts.append(finished.select(F.lit(k).alias("n"), F.lit(0).alias("kind"), "gram", F.log("p").alias("value")))
        parts.append(totals.select(F.lit(k).alias("n"), F.lit(1).alias("kind"), F.col("context").alias("gram"),
                                   F.log("backoff").alias("value")))
    table = parts[0]
    for part in parts[1:]:
        table = table.unionByName(part)
    return table


_MIX = np.uint64(0x9E3779B97F4A7C15)


class GramLookup:
    """An open-addressing table from n-gram keys to values, read for whole arrays at once."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.bits = max(4, int(2 * len(keys)).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.values = np.zeros(1 << self.bits, np.float32)
        slot, left = self._slots(keys), np.arange(len(keys))
        while len(left):
            free = self.keys[slot[left]] == -1
            self.keys[slot[left[free]]] = keys[left[free]]  # of several keys for a slot, one stays
            placed = self.keys[slot[left]] == keys[left]
            self.values[slot[left[placed]]] = values[left[placed]]
            left = left[~placed]
            slot[left] = (slot[left] + 1) & ((1 << self.bits) - 1)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * _MIX >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each key is known, and its value or 0."""
        slot = self._slots(keys)
        there = self.keys[slot]
        known = there == keys
        look = np.flatnonzero(~known & (there != -1))
        while len(look):
            slot[look] = (slot[look] + 1) & ((1 << self.bits) - 1)
            there = self.keys[slot[look]]
            known[look] = there == keys[look]
            look = look[(there != -1) & (there != keys[look])]
        return known, np.where(known, self.values[slot], np.float32(0))


def _key(n: int, kind: int) -> int:
    return (2 * n + kind) << BITS * ORDER


def repeated(gram: np.ndarray, order: int = ORDER) -> np.ndarray:
    """Which n-grams end a passage that stood earlier in the text."""
    found = np.zeros(len(gram), bool)
    skip = (_REPEATED_GRAMS - 1) * order
    if len(gram) > skip:
        passage = gram[skip:].astype(np.uint64)
        for k in range(1, _REPEATED_GRAMS):
            passage = (passage ^ passage >> np.uint64(29)) * _MIX + gram[skip - k * order:len(gram) - k * order].astype(np.uint64)
        found[skip:] = True
        found[skip + np.unique(passage, return_index=True)[1]] = False
    return found


def log_probability(text: str, table: np.ndarray, lookup: GramLookup, shard: int, shards: int, order: int = ORDER) -> float:
    """Sum of log probabilities of the characters of a text that belong to ``shard``.

    Passages repeated within a part of about a million characters cost a fixed amount instead.
    """
    total = 0.0
    for at in range(0, len(text), _PART):
        before = text[max(0, at - order + 1):at]
        symbols = coded(before + text[at:at + _PART], table, order)[len(coded(before, table, order)) - order + 1:]
        gram = grams(symbols, order)
        again = repeated(gram, order)
        if shards > 1:
            own = (gram >> BITS & (1 << 2 * BITS) - 1) % shards == shard
            gram, again = gram[own], again[own]
        total -= np.log(REPEATED_COST) * np.count_nonzero(again)
        gram = gram[~again]
        for n in range(order, 0, -1):
            known, value = lookup.find(gram | _key(n, 0))
            total += float(value.sum(dtype=np.float64))
            gram = gram[~known]
            if not len(gram):
                break
            context = gram >> BITS if n > 1 else np.zeros_like(gram)
            total += float(lookup.find(context | _key(n, 1))[1].sum(dtype=np.float64))
            gram = gram & ((1 << BITS * (n - 1)) - 1)
        else:
            total -= len(gram) * np.log(max(int(table.max()), _FIRST - 1))
    return total


def _partial(alphabet: np.ndarray, lookup: Broadcast, shard: int, shards: int):
    @pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = symbols_of(alphabet)
        for texts in batches:
            yield pd.Series([log_probability(t, table, lookup.value, shard, shards) if t else 0.0 for t in texts], dtype="float64")

    return score


class QualityModel:
    """A character model of trusted text in shards."""

    def __init__(self, texts: DataFrame, shard_rows: int = SHARD_ROWS):
        counts = texts.mapInPandas(_char_counts, "code BIGINT, n BIGINT").groupBy("code").agg(F.sum("n").alias("n"))
        self.alphabet = np.array(sorted(r["code"] for r in counts.orderBy(F.desc("n"), "code").limit(SYMBOLS).collect()), np.int64)
        tables = WorkTables(texts.sparkSession, "grams")
        table = gram_table(texts, self.alphabet, tables)
        self.shards = max(1, -(-table.count() // shard_rows))
        pair = F.when(F.col("kind") == 0, F.shiftright("gram", BITS)).otherwise(F.col("gram")).bitwiseAND((1 << 2 * BITS) - 1)
        self.lookups = []
        for shard in range(self.shards):
            rows = fetched(table.filter((F.col("n") <= 2) | (pair % self.shards == shard)))
            keys = rows["gram"].to_numpy() | (2 * rows["n"] + rows["kind"]).to_numpy(np.int64) << BITS * ORDER
            self.lookups.append(texts.sparkSession.sparkContext.broadcast(GramLookup(keys, rows["value"].to_numpy(np.float32))))
        tables.remove()

    def scored(self, docs: DataFrame, into: str, text: str = "text") -> DataFrame:
        """``docs`` with the perplexity per character of each whole text; null for empty and null texts."""
        total = free_name(docs, "log_probability")
        out = docs.withColumn(total, F.lit(0.0))
        for shard, lookup in enumerate(self.lookups):
            if shard:
                out = stored(out)
            out = out.withColumn(total, F.col(total) + _partial(self.alphabet, lookup, shard, self.shards)(F.col(text)))
        chars = F.nullif(F.char_length(F.col(text)), F.lit(0))
        return out.select(*docs.columns, F.exp(-F.col(total) / chars).alias(into))


class CrossModel:
    """A model of each half of the trusted texts."""

    def __init__(self, texts: DataFrame):
        self.halves = tuple(QualityModel(texts.filter(half_of(F.col("text")) == half)) for half in (0, 1))

    def scored(self, docs: DataFrame, into: str, text: str = "text") -> DataFrame:
        """``docs`` with the perplexity of each text under the model that has not learned from it."""
        half = F.coalesce(half_of(F.col(text)), F.lit(0))
        first, second = (self.halves[1 - k].scored(docs.filter(half == k), into, text) for k in (0, 1))
        return first.union(second)

    def release(self) -> None:
        """Free the memory that the model takes on the executors. It can't score after that."""
        for half in self.halves:
            for lookup in half.lookups:
                lookup.destroy()


def half_of(text: Column) -> Column:
    """0 or 1, the same for equal texts."""
    return F.pmod(F.xxhash64(text), F.lit(2))


def trusted_texts(docs: DataFrame, labels: DataFrame, rows: int | None = None) -> DataFrame:
    """``text`` of all documents with quality label 1, or of ``2 * rows`` of them, chosen by id."""
    ids = labels.filter("quality = 1 AND doc_id IS NOT NULL").select("doc_id").distinct()
    if rows is not None:
        ids = ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(2 * rows)
    if ids.count() <= BROADCAST_ROWS:
        ids = F.broadcast(ids)
    return docs.select("doc_id", "text").filter("text IS NOT NULL").join(ids, "doc_id").select("text")


def with_perplexity(docs: DataFrame, labels: DataFrame, into: str, columns: list[str], rows: int | None = None, text: str = "text") -> DataFrame:
    """``columns`` of ``docs`` with the perplexity of each text, stored as a Parquet table in the shared scratch space.

    The two models learn from all documents with quality label 1, or from about ``rows`` each.
    """
    trusted = WorkTables(docs.sparkSession, "trusted")
    model = CrossModel(trusted.stored(trusted_texts(docs, labels, rows)))
    trusted.remove()
    scores = WorkTables(docs.sparkSession, "scores").stored(model.scored(docs, into, text).select(*columns, into))
    model.release()
    return scores


class Limits:
    """The highest accepted perplexity of each language, from all trusted documents.

    A language needs ``least`` trusted documents for a limit of its own; others that
    have any share a common one, and those without any accept everything.
    """

    def __init__(self, scores: DataFrame, labels: DataFrame, quantile: float = QUANTILE, least: int = 100):
        trusted = labels.filter("quality = 1 AND doc_id IS NOT NULL").select("doc_id").distinct()
        scores = scores.select("doc_id", "lang", "perplexity").filter("perplexity IS NOT NULL").join(trusted, "doc_id")
        high = F.percentile_approx("perplexity", quantile, 10_000).alias("high")
        common = scores.agg(high).first()["high"]
        self.known = {r["lang"]: r["high"] if r["n"] >= least else common
                      for r in scores.groupBy("lang").agg(high, F.count("*").alias("n")).collect()}

    def highest(self, lang: Column) -> Column:
        limit = F.when(lang.isNull(), F.lit(float(self.known.get(None, "inf"))))
        for known, high in self.known.items():
            if known is not None:
                limit = limit.when(lang == known, F.lit(float(high)))
        return limit.otherwise(F.lit(float("inf")))


def judged(docs: DataFrame, labels: DataFrame, rows: int | None = None, least: int = 100, text: str = "text") -> DataFrame:
    """``doc_id, lang, perplexity, max_perplexity, accepted`` of every document.

    Null texts and those of white space alone have no perplexity and are not accepted.
    """
    blank = ~F.coalesce(F.col(text).rlike(r"[^\x00-\x20]"), F.lit(False))
    docs = docs.select("doc_id", "lang", F.when(~blank, F.col(text)).alias("text"))
    scores = with_perplexity(docs, labels, "perplexity", ["doc_id", "lang"], rows)
    highest = Limits(scores, labels, least=least).highest(F.col("lang"))
    return scores.select("doc_id", "lang", "perplexity", highest.alias("max_perplexity"),
                         F.coalesce(F.col("perplexity") <= highest, F.lit(False)).alias("accepted"))


def accepted_shares(judgements: DataFrame, labels: DataFrame) -> DataFrame:
    """``quality, documents, accepted``: how many labelled documents there are, and the share of them that is accepted."""
    marks = labels.filter("quality IS NOT NULL").select("doc_id", "quality").distinct()
    return judgements.select("doc_id", "accepted").join(marks, "doc_id").groupBy("quality").agg(
        F.count("*").alias("documents"), F.avg(F.col("accepted").cast("int")).alias("accepted"))


def without_poor(docs: DataFrame, labels: DataFrame, rows: int | None = None, least: int = 100, text: str = "text") -> DataFrame:
    """The documents whose text reads like trusted text, with their own columns. Texts without characters stay."""
    perplexity = free_name(docs, "perplexity")
    scores = with_perplexity(docs, labels, perplexity, docs.columns, rows, text)
    lang = F.col("lang") if "lang" in docs.columns else F.lit(None).cast("string")
    limits = Limits(scores.select("doc_id", lang.alias("lang"), F.col(perplexity).alias("perplexity")), labels, least=least)
    accepted = F.coalesce(F.col(perplexity) <= limits.highest(lang), F.lit(True))
    return scores.filter(accepted).select(*docs.columns)
