"""A class-based bigram language model with exchange clustering.

The probability of a word is that of its class after the class of the word
before it, times that of the word within its class. Classes come from exchange
clustering: each word moves to the class that raises the likelihood of the
training text most, until no move helps. The most frequent words are clustered
one by one, all others by their ending at first. Then every other word of the
training text, however rare, moves to the class that fits the classes before and
after it best. Only words never seen in training keep the class of their ending.

Counting covers the whole training text. What the driver and the tasks hold is of
fixed size: bigram counts between the clustered units, and the counts of the
``LEXICON`` most frequent words. The counts and classes of all other words stay in
a table, and the rare words of each document are joined with it.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weblens.llm.common import ascii_words, fetched, stored

OWN_UNITS = 1024
ENDINGS = 256
ENDING_BYTES = 3
CLASSES = 64
LEXICON = 300_000
#: The end of a text, as a token; no word holds white space.
END = b"\n"
_FLUSH = 1_000_000
_CODED = "doc_id BIGINT, held_out BOOLEAN, numbers BINARY, rare BINARY"
_CLASSED = "row BIGINT, doc_id BIGINT, held_out BOOLEAN, n_tokens BIGINT, n_known BIGINT, log_counts DOUBLE, classes BINARY"


def tokens(text: str | None) -> list[bytes]:
    """Words with A-Z in lower case, then one end token."""
    return [*ascii_words(text), END]


def ending(word: bytes) -> int:
    """Number of the unit that first stands for all less frequent words with this ending."""
    return OWN_UNITS + zlib.crc32(word[-ENDING_BYTES:]) % ENDINGS


def _word_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: Counter = Counter()
    for batch in batches:
        for text in batch["text"]:
            counts.update(tokens(text))
            if len(counts) >= _FLUSH:
                yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})
                counts = Counter()
    yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})


def packed(numbers: np.ndarray) -> bytes:
    """Numbers below 2 ** 24 in three bytes each."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3].tobytes()


def unpacked(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // 3, 4), np.uint8)
    out[:, :3] = np.frombuffer(data, np.uint8).reshape(-1, 3)
    return out.reshape(-1).view("<u4").astype(np.int64)


def _coded(lexicon: Broadcast):
    """Each text as numbers of words; a word outside the lexicon has the number of its ending after all others, and is kept in ``rare``."""

    def code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        get, after = lexicon.value.get, len(lexicon.value) - OWN_UNITS
        for batch in batches:
            numbers, rare = [], []
            for text in batch["text"]:
                words = tokens(text)
                found = np.fromiter((get(w, -1) for w in words), np.int64, len(words))
                others = np.flatnonzero(found < 0).tolist()
                for i in others:
                    found[i] = after + ending(words[i])
                numbers.append(packed(found))
                rare.append(b" ".join([words[i] for i in others]))
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "held_out": batch["held_out"], "numbers": numbers, "rare": rare})

    return code


def _summed(waiting: list[np.ndarray], name: str) -> pd.DataFrame:
    values, times = np.unique(np.concatenate(waiting or [np.empty(0, np.int64)]), return_counts=True)
    return pd.DataFrame({name: values, "n": times})


def _unit_bigrams(units: Broadcast):
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        size = OWN_UNITS + ENDINGS
        waiting, n = [], 0
        for batch in batches:
            for data in batch["numbers"]:
                found = units.value[unpacked(data)]
                waiting.append(np.roll(found, 1) * size + found)  # the end token stands before the first word
                n += len(found)
                if n >= 4 * _FLUSH:
                    yield _summed(waiting, "pair")
                    waiting, n = [], 0
        yield _summed(waiting, "pair")

    return count


def _neighbours(of_number: Broadcast, known: int, classes: int):
    """How often each class stands after (``cell``) and before (``classes + cell``) each word that has no unit of its own."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, n = [], 0

        def flush() -> pd.DataFrame:
            out = _summed(waiting, "key")
            return pd.DataFrame({"word": out["key"] // (2 * classes), "cell": out["key"] % (2 * classes), "n": out["n"]})

        for batch in batches:
            for data in batch["numbers"]:
                numbers = unpacked(data)
                found = of_number.value[numbers]
                at = np.flatnonzero((numbers >= OWN_UNITS) & (numbers < known))
                key = numbers[at] * (2 * classes)
                waiting += [key + np.roll(found, -1)[at], key + classes + np.roll(found, 1)[at]]
                n += 2 * len(at)
                if n >= 6 * _FLUSH:
                    yield flush()
                    waiting, n = [], 0
        yield flush()

    return count


def _rare_neighbours(of_number: Broadcast, known: int, classes: int):
    """``word, cell`` of each rare word of a text: ``cell`` is the class after it times ``classes``, plus the class before it."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words, cells = [], [np.empty(0, np.int64)]
            for data, rare in zip(batch["numbers"], batch["rare"]):
                if rare:
                    numbers = unpacked(data)
                    found, at = of_number.value[numbers], np.flatnonzero(numbers >= known)
                    words += rare.split(b" ")
                    cells.append(np.roll(found, -1)[at] * classes + np.roll(found, 1)[at])
            yield pd.DataFrame({"word": words, "cell": np.concatenate(cells)})

    return find


def best_classes(after: np.ndarray, before: np.ndarray, old: np.ndarray, between: np.ndarray) -> np.ndarray:
    """The class of highest likelihood for each word, given how often each class stands after and before it.

    ``between`` counts the words themselves in their ``old`` class, so they are taken out there.
    """
    def log_share(counts: np.ndarray) -> np.ndarray:
        return np.log(counts + 0.5) - np.log(counts.sum(axis=-1, keepdims=True) + 0.5 * len(between))

    gain = after @ log_share(between).T + before @ log_share(between.T).T
    others = np.maximum(between[old] - after, 0), np.maximum(between.T[old] - before, 0)
    gain[np.arange(len(old)), old] = (after * log_share(others[0])).sum(axis=1) + (before * log_share(others[1])).sum(axis=1)
    return gain.argmax(axis=1)


def _assigned(old_class: Broadcast, between: np.ndarray):
    """``word, class, n`` of each word from rows in the order of words; ``n`` is how often it occurs."""
    classes = len(between)

    def of(rows: pd.DataFrame, first: np.ndarray) -> pd.DataFrame:
        group = np.zeros(len(rows), np.int64)
        group[first[1:]] = 1
        group, cell = np.cumsum(group), rows["cell"].to_numpy(np.int64)
        words = rows["word"].iloc[first]
        if "n" in rows:
            n, old = rows["n"].to_numpy(float), old_class.value[words.to_numpy(np.int64)]
        else:
            n, old = None, old_class.value[[ending(w) for w in words]]
            group, cell = np.tile(group, 2), np.concatenate([cell // classes, classes + cell % classes])
        counts = np.bincount(group * (2 * classes) + cell, n, len(words) * 2 * classes).reshape(-1, 2 * classes).astype(float)
        after, before = counts[:, :classes], counts[:, classes:]
        return pd.DataFrame({"word": words.to_numpy(), "class": best_classes(after, before, old, between),
                             "n": after.sum(axis=1).astype(np.int64)})

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            if not len(rows):
                continue
            words = rows["word"].to_numpy()
            first = np.concatenate([[0], np.flatnonzero(words[1:] != words[:-1]) + 1])
            if len(first) > 1:  # the last word may go on in the next batch
                yield of(rows.iloc[:first[-1]], first[:-1])
            rest = rows.iloc[first[-1]:]
        if rest is not None:
            yield of(rest, np.array([0]))

    return assign


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1e-300))


def exchange(bigrams: np.ndarray, classes: int, rounds: int = 20) -> np.ndarray:
    """Class of each unit; units move one by one to the class of highest likelihood until none moves."""
    units = len(bigrams)
    total = bigrams.sum(axis=0) + bigrams.sum(axis=1)
    order = np.argsort(-total, kind="stable")
    of = np.zeros(units, np.int64)
    of[order] = np.arange(units) % classes
    member = np.eye(classes)[of]
    between = member.T @ bigrams @ member
    for _ in range(rounds):
        moved = 0
        for u in order.tolist():
            if not total[u]:
                continue
            old, self_ = int(of[u]), bigrams[u, u]
            after = np.bincount(of, bigrams[u], classes)
            before = np.bincount(of, bigrams[:, u], classes)
            after[old] -= self_
            before[old] -= self_
            between[old] -= after
            between[:, old] -= before
            between[old, old] -= self_
            gain = (_xlogx(between + after) - _xlogx(between)).sum(axis=1) + (_xlogx(between.T + before) - _xlogx(between.T)).sum(axis=1)
            own = between.diagonal()
            gain += _xlogx(own + after + before + self_) + _xlogx(own) - _xlogx(own + after) - _xlogx(own + before)
            for sums, more in ((between.sum(axis=1) + before, after.sum() + self_), (between.sum(axis=0) + after, before.sum() + self_)):
                gain -= _xlogx(sums + more) - _xlogx(sums)
            new = int(gain.argmax())
            if gain[new] <= gain[old] + 1e-9:
                new = old
            between[new] += after
            between[:, new] += before
            between[new, new] += self_
            of[u] = new
            moved += new != old
        if not moved:
            break
    return of


@dataclass(frozen=True)
class ClassModel:
    """Log10 probabilities between classes, and what the words of a class share."""

    transitions: np.ndarray
    log_sizes: np.ndarray

    def score(self, classes: np.ndarray) -> float:
        """Log10 probability of a text's classes, less the log size of each word's class."""
        return float((self.transitions[np.roll(classes, 1), classes] - self.log_sizes[classes]).sum())


def class_model(between: np.ndarray, distinct: np.ndarray) -> ClassModel:
    """Smooth the bigram counts of classes: each class keeps one count for words never seen in it.

    ``distinct`` is the number of different words of each class. Transitions are
    drawn towards the overall frequency of the class that follows.
    """
    classes, sizes = len(between), between.sum(axis=0)
    overall = (sizes + 1) / (sizes.sum() + classes)
    following = (between + classes * overall) / (between.sum(axis=1, keepdims=True) + classes)
    return ClassModel(np.log10(following), np.log10(sizes + distinct + 1))


def _classed(of_number: Broadcast, logs: Broadcast):
    """Each document with the class of every word; rare words still have the class of their ending."""

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for row, doc_id, held_out, data in zip(batch["row"], batch["doc_id"], batch["held_out"], batch["numbers"]):
                numbers = unpacked(data)
                frequent = numbers[numbers < len(logs.value)]
                rows.append((row, None if pd.isna(doc_id) else int(doc_id), held_out, len(numbers), len(frequent),
                             float(logs.value[frequent].sum()), of_number.value[numbers].astype("<u2").tobytes()))
            yield pd.DataFrame(rows, columns=["row", "doc_id", "held_out", "n_tokens", "n_known", "log_counts", "classes"]
                               ).astype({"doc_id": "Int64"})

    return look_up


def _rare_words(known: int):
    """``row, at, word``: the place of each rare word."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, places, words = [np.empty(0, np.int64)], [np.empty(0, np.int64)], []
            for row, data, rare in zip(batch["row"], batch["numbers"], batch["rare"]):
                if rare:
                    places.append(np.flatnonzero(unpacked(data) >= known))
                    rows.append(np.full(len(places[-1]), row))
                    words += rare.split(b" ")
            yield pd.DataFrame({"row": np.concatenate(rows), "at": np.concatenate(places), "word": words})

    return find


def _with_rare(classes: pd.Series, found: pd.Series) -> pd.Series:
    """Classes with those of the rare words put in; each of ``found`` is a place times 65,536 plus the class there."""
    out = []
    for data, rare in zip(classes, found):
        if rare is not None:
            of = np.frombuffer(data, "<u2").copy()
            of[rare >> 16] = rare & 0xFFFF
            data = of.tobytes()
        out.append(data)
    return pd.Series(out, dtype=object)


def _class_bigrams(classes: int):
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(classes * classes, np.int64)
        for batch in batches:
            for data in batch["classes"]:
                of = np.frombuffer(data, "<u2").astype(np.int64)
                total += np.bincount(np.roll(of, 1) * classes + of, minlength=classes * classes)
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"pair": seen, "n": total[seen]})

    return count


def _matrix(pairs: DataFrame, size: int) -> np.ndarray:
    """Summed counts ``pair, n`` as a square matrix."""
    counts = fetched(pairs.groupBy("pair").agg(F.sum("n").alias("n")))
    out = np.zeros(size * size)
    out[counts["pair"].to_numpy(np.int64)] = counts["n"]
    return out.reshape(size, size)


def score_texts(docs: DataFrame, held_out: Column, lexicon: int = LEXICON, classes: int = CLASSES) -> DataFrame:
    """Log10 probability of every text under a model of the texts that aren't held out.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score``. ``n_known`` counts the tokens seen in training, ``base_score`` is the
    log10 probability under single-word counts with one added to each. A null
    text is its end token alone. Without training text every token is unseen.
    Rows that share an id are scored one by one.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), held_out.alias("held_out"), "text")
    counts = stored(docs.filter(~F.col("held_out")).select("text").mapInPandas(_word_counts, "word BINARY, n BIGINT").groupBy("word").agg(F.sum("n").alias("n")))

    # The lowest count at which no more than ``lexicon`` words are as frequent.
    by_count = fetched(counts.groupBy("n").agg(F.count("*").alias("words"))).sort_values("n", ascending=False)
    total, distinct = int((by_count["n"] * by_count["words"]).sum()), int(by_count["words"].sum())
    fits = by_count["n"][by_count["words"].cumsum() <= lexicon]
    least = int(fits.min()) if len(fits) else 1 << 62
    frequent = fetched(counts.filter(F.col("n") >= least)).sort_values(["n", "word"], ascending=[False, True])
    words = [bytes(w) for w in frequent["word"]]
    known, share = len(words), spark.sparkContext.broadcast
    coded = docs.mapInPandas(_coded(share({w: i for i, w in enumerate(words)})), _CODED)
    coded = stored(coded.withColumn("row", F.monotonically_increasing_id()))
    train = coded.filter(~F.col("held_out"))

    units = np.array([*(i if i < OWN_UNITS else ending(w) for i, w in enumerate(words)), *range(OWN_UNITS, OWN_UNITS + ENDINGS)], np.int64)
    bigrams = _matrix(train.select("numbers").mapInPandas(_unit_bigrams(share(units)), "pair BIGINT, n BIGINT"), OWN_UNITS + ENDINGS)
    of_unit = exchange(bigrams, classes)
    member = np.eye(classes)[of_unit]
    between = member.T @ bigrams @ member
    of_number = of_unit[units]
    first = share(of_number)

    # All words without a unit of their own move to the class that fits their neighbours.
    near = (train.select("numbers").mapInPandas(_neighbours(first, known, classes), "word BIGINT, cell INT, n BIGINT")
            .groupBy("word", "cell").agg(F.sum("n").alias("n")))
    moved = fetched(near.repartition("word").sortWithinPartitions("word")
                    .mapInPandas(_assigned(first, between), "word BIGINT, class INT, n BIGINT"))
    of_number[moved["word"].to_numpy(np.int64)] = moved["class"]
    near = train.select("numbers", "rare").mapInPandas(_rare_neighbours(first, known, classes), "word BINARY, cell INT")
    # A word outside the lexicon occurs in training only if it is rarer than all words in it.
    rare = stored(near.repartition("word").sortWithinPartitions("word")
                  .mapInPandas(_assigned(share(of_unit), between), "word BINARY, class INT, n BIGINT"))
    different = np.bincount(of_number[:known], minlength=classes).astype(float)
    for row in rare.groupBy("class").count().collect():
        different[row["class"]] += row["count"]

    seen = (coded.select("row", "numbers", "rare").mapInPandas(_rare_words(known), "row BIGINT, at BIGINT, word BINARY")
            .join(rare, "word").groupBy("row")
            .agg(F.count("*").alias("seen"), F.sum(F.log10(F.col("n") + 1.0)).alias("logs"),
                 F.collect_list(F.col("at") * 65536 + F.col("class")).alias("found")))
    logs = np.log10(frequent["n"].to_numpy(float) + 1)
    parts = coded.select("row", "doc_id", "held_out", "numbers").mapInPandas(_classed(share(of_number), share(logs)), _CLASSED)
    with_rare = F.pandas_udf(_with_rare, "binary")
    parts = stored(parts.join(seen, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("seen", F.lit(0))).alias("n_known"),
        (F.col("log_counts") + F.coalesce("logs", F.lit(0.0))).alias("log_counts"), with_rare("classes", "found").alias("classes")))
    pairs = parts.filter(~F.col("held_out")).select("classes").mapInPandas(_class_bigrams(classes), "pair BIGINT, n BIGINT")
    model = share(class_model(_matrix(pairs, classes), different))

    @F.pandas_udf("double")
    def log_classes(texts: pd.Series) -> pd.Series:
        return pd.Series([model.value.score(np.frombuffer(data, "<u2")) for data in texts], dtype="float64")

    return parts.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("log_counts") - F.col("n_tokens") * math.log10(total + distinct + 1)).alias("base_score"),
        (F.col("log_counts") + log_classes("classes")).alias("score"))
