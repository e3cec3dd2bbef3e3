"""Near-duplicate documents through an inverted index of MinHash signatures.

1. Each document becomes a set of word shingles. Documents with equal sets count
   as one from here on, so exact copies cost nothing more.
2. A set's signature holds the lowest hash under each of ``coordinates`` hash
   functions. Two sets of the wanted similarity agree on at least ``matches``
   coordinates, but for a chance below ``miss``. Sets are posted under the values
   of every two neighbouring coordinates: in a large corpus most sets share single
   values with unrelated ones, which would connect nearly all of them, but rarely
   two at once.
3. Prefix and skip merging: sets that agree so often meet in so many postings that
   they also meet in the rarest ones of each. Only these are merged; the longer
   ones, which hold passages that many documents share, are skipped.
4. Among the sets that meet, directly or through others, collisions are counted
   over all coordinates. Only pairs with at least ``matches`` of them are retained,
   and these form the candidate groups. So documents that merely share a passage
   part here, before any text is moved.
5. Each group is checked on its full shingle sets, exactly. Pairs that are already
   connected are skipped.
6. The links found give the final components.

Steps 4 and 5 split large groups into blocks, and each pair of blocks is a task of
its own.

No step lists the pairs of a group, and a posting of any length is only ever
aggregated.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData

from weblens.llm.common import ascii_words, stored
from weblens.llm.graph import components

COORDINATES = 64
MISS = 1e-6
BLOCK_DOCS = 2048
BLOCK_BYTES = 1 << 23
#: Up to so many candidates, of about 50 bytes each, are sent to the documents; more are joined by a shuffle.
BROADCAST_ROWS = 500_000


def matches_needed(similarity: float, coordinates: int = COORDINATES, miss: float = MISS) -> int:
    """The most matches that sets of the given similarity still reach, but for a chance below ``miss``."""
    below = 0.0
    for k in range(coordinates + 1):
        below += math.comb(coordinates, k) * similarity ** k * (1 - similarity) ** (coordinates - k)
        if below >= miss:
            return max(1, k)
    return coordinates


def shingles(words: list[bytes], size: int) -> set[bytes]:
    """Distinct runs of ``size`` words; fewer words make one run, none make none."""
    if not words:
        return set()
    if len(words) <= size:
        return {b" ".join(words)}
    return set(map(b" ".join, zip(*(words[i:] for i in range(size)))))


def shingle_hashes(words: list[bytes], size: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles, made from one hash for each word."""
    if not words:
        return np.empty(0, np.uint64)
    single = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    mixed = single[:len(words) - size + 1].copy()
    for k in range(1, size):
        mixed ^= mixed >> np.uint64(29)
        mixed *= np.uint64(0xBF58476D1CE4E5B9)
        mixed += single[k:len(words) - size + 1 + k]
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0x94D049BB133111EB)
    return np.unique(mixed ^ mixed >> np.uint64(29))


def signatures(hashes: list[np.ndarray], coordinates: int) -> np.ndarray:
    """Lowest value of each non-empty set under each hash function, one row for each set."""
    factors = np.random.default_rng(20).integers(1, 1 << 31, coordinates, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    flat = np.concatenate(hashes)
    low, high = flat.astype(np.uint32), (flat >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *(len(h) for h in hashes[:-1])])
    out = np.empty((len(hashes), coordinates), np.uint32)
    for k, factor in enumerate(factors):
        mixed = low * factor
        mixed ^= mixed >> np.uint32(15)
        mixed += high
        mixed *= factor
        out[:, k] = np.minimum.reduceat(mixed, starts)
    return out


def _digest(hashes: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(hashes.tobytes())


def _sign(size: int, coordinates: int):
    """Shingle count, set digest and signature of each document; an empty set has neither."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.iloc[at:at + 256]
                sets = [shingle_hashes(ascii_words(text), size) for text in part["text"]]
                full = [i for i, s in enumerate(sets) if len(s)]
                digests, marks = [None] * len(sets), [None] * len(sets)
                if full:
                    for i, row in zip(full, signatures([sets[i] for i in full], coordinates)):
                        digests[i], marks[i] = _digest(sets[i]), row.view(np.int32)
                yield pd.DataFrame({"doc_id": part["doc_id"].astype("Int64"), "mark": part["mark"], "n_shingles": [len(s) for s in sets],
                                    "digest": digests, "signature": marks})

    return sign


def met_in_postings(sets: DataFrame, matches: int, coordinates: int = COORDINATES) -> DataFrame:
    """``digest, root`` of the sets that meet in rare postings, directly or through others.

    All sets that agree on at least ``matches`` of the ``coordinates`` meet.
    """
    # Each coordinate that differs spoils one posting. If that may spoil all postings of two, each coordinate has its own.
    width = 2 if matches > coordinates // 2 and coordinates % 2 == 0 else 1
    meetings = coordinates // width - (coordinates - matches)
    starts = F.sequence(F.lit(0), F.lit(coordinates - width), F.lit(width))
    values = F.transform(starts, lambda i: F.xxhash64(i, F.slice("signature", i + 1, F.lit(width))))
    posts = sets.select("digest", F.explode(values).alias("post"))
    shared = posts.groupBy("post").agg(F.count("*").alias("held")).filter("held > 1")
    met = posts.join(shared, "post").groupBy("digest").agg(F.array_sort(F.collect_list(F.struct("held", "post"))).alias("met"))
    # Postings held by one set alone come first in the order of rarity, and merge nothing.
    rare = F.greatest(F.size("met") - F.lit(meetings - 1), F.lit(0))
    merged = stored(met.select("digest", F.explode(F.slice("met", F.lit(1), rare)["post"]).alias("post")))
    first = merged.groupBy("post").agg(F.min("digest").alias("first"))
    return _members(components(merged.join(first, "post").select(F.col("digest").alias("a"), F.col("first").alias("b"))))


def _members(found: DataFrame) -> DataFrame:
    """``digest, root`` of all sets in components, roots included."""
    return found.select(F.col("node").alias("digest"), "root").union(found.select("root", "root").distinct())


def _block_pairs(members: DataFrame, sizes: DataFrame) -> GroupedData:
    """The members of each group by pairs of its ``blocks``: each goes to the pair of its own block with each block."""
    own = F.pmod(F.xxhash64("digest"), F.col("blocks")).cast("int")
    dealt = members.join(sizes, "root").select(*members.columns, own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    return dealt.select(*members.columns, F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")).groupBy("root", "low", "high")


class _Links:
    """Union-find over the documents of one task."""

    def __init__(self, n: int):
        self.up = np.arange(n)

    def root(self, i: int) -> int:
        while self.up[i] != i:
            self.up[i] = self.up[self.up[i]]
            i = self.up[i]
        return int(i)

    def join(self, i: int, j: int) -> bool:
        i, j = self.root(i), self.root(j)
        self.up[max(i, j)] = min(i, j)
        return i != j


def matched_links(marks: np.ndarray, matches: int) -> list[tuple[int, int]]:
    """Links that connect all signatures with at least ``matches`` equal coordinates, directly or through others."""
    found, links = _Links(len(marks)), []
    for i in range(len(marks)):
        # Whatever is connected with the first one meets the rest when their turn comes.
        if i == 0 or found.root(i) != 0:
            collisions = np.count_nonzero(marks == marks[i], axis=1)
            links += [(i, j) for j in np.flatnonzero(collisions >= matches).tolist() if found.join(i, j)]
    return links


def _match(matches: int):
    def match(group: pd.DataFrame) -> pd.DataFrame:
        digests = list(group["digest"])
        links = matched_links(np.stack(list(group["signature"])), matches)
        return pd.DataFrame({"a": [digests[i] for i, _ in links], "b": [digests[j] for _, j in links]})

    return match


def candidate_groups(sets: DataFrame, matches: int, coordinates: int = COORDINATES) -> DataFrame:
    """``digest, root`` of the sets whose signatures match in at least ``matches`` coordinates, directly or through others."""
    met = met_in_postings(sets, matches, coordinates)
    sizes = met.groupBy("root").agg(F.ceil(F.count("*") / BLOCK_DOCS).cast("int").alias("blocks"))
    signed = met.join(sets.select("digest", "signature"), "digest").select("root", "digest", "signature")
    return _members(components(_block_pairs(signed, sizes).applyInPandas(_match(matches), "a BINARY, b BINARY")))


def exact_links(sets: list[set[bytes]], percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets whose similarity is at least ``percent`` hundredths, directly or through others."""
    numbers: dict[bytes, int] = {}
    coded = [np.fromiter((numbers.setdefault(s, len(numbers)) for s in one), np.int64, len(one)) for one in sets]
    sizes = np.array([len(one) for one in sets])
    found, links = _Links(len(sets)), []

    def compare(i: int, common: np.ndarray) -> None:
        for j in np.flatnonzero(100 * common >= percent * (sizes + sizes[i] - common)).tolist():
            if j != i and found.join(i, j):
                links.append((i, j))

    # The first document alone often connects most of a group of copies.
    flat, owner = np.concatenate(coded), np.repeat(np.arange(len(sets)), sizes)
    inside = np.zeros(len(numbers), bool)
    inside[coded[0]] = True
    compare(0, np.bincount(owner[inside[flat]], minlength=len(sets)))
    roots = np.array([found.root(i) for i in range(len(sets))])
    order = np.argsort(flat, kind="stable")
    holders, begins = owner[order], np.concatenate([[0], np.cumsum(np.bincount(flat, minlength=len(numbers)))])
    for i in np.flatnonzero(roots != roots[0]).tolist():
        common = np.zeros(len(sets), np.int64)
        for s in coded[i].tolist():
            common[holders[begins[s]:begins[s + 1]]] += 1
        compare(i, common)
    return links


def _check(size: int, percent: int):
    def check(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("digest")
        sets = [shingles(ascii_words(text), size) for text in group["text"]]
        digests = list(group["digest"])
        links = exact_links(sets, percent)
        return pd.DataFrame({"a": [digests[i] for i, _ in links], "b": [digests[j] for _, j in links]})

    return check


def exact_groups(docs: DataFrame, sets: DataFrame, groups: DataFrame, size: int, percent: int) -> DataFrame:
    """``digest, root`` of the sets linked by exact similarity; links are sought within candidate groups.

    A set's text is found by document id and text hash (``mark``), as rows may share an id.
    """
    member = stored(sets.join(groups, "digest").select("doc_id", "mark", "digest", "root"))
    if member.count() <= BROADCAST_ROWS:
        member = F.broadcast(member)
    texts = stored(docs.join(member, ["doc_id", "mark"]))
    sizes = texts.groupBy("root").agg(
        F.greatest(F.ceil(F.count("*") / BLOCK_DOCS), F.ceil(F.sum(F.octet_length("text")) / BLOCK_BYTES)).cast("int").alias("blocks"))
    links = _block_pairs(texts.select("root", "digest", "text"), sizes).applyInPandas(_check(size, percent), "a BINARY, b BINARY")
    return components(links).select(F.col("node").alias("digest"), "root")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8, coordinates: int = COORDINATES,
                    miss: float = MISS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` of every document.

    ``component_id`` is the smallest id that can be reached over links of at
    least ``similarity`` (in whole hundredths), and the document with that id is
    kept. A document without words is linked with nothing. One without an id
    is kept too, with no component, and links nothing. If several rows share an
    id, each row is judged by its own text; rows equal in both are all kept or
    all dropped.
    """
    percent = round(100 * similarity)
    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("mark"))
    signed = stored(rows.mapInPandas(_sign(shingle_words, coordinates),
                                     "doc_id BIGINT, mark BIGINT, n_shingles BIGINT, digest BINARY, signature ARRAY<INT>"))
    sets = signed.filter("digest IS NOT NULL AND doc_id IS NOT NULL").groupBy("digest").agg(
        F.min(F.struct("doc_id", "mark")).alias("text"), F.first("signature").alias("signature"))
    sets = stored(sets.select("digest", "text.*", "signature"))
    groups = candidate_groups(sets, matches_needed(percent / 100, coordinates, miss), coordinates)
    linked = exact_groups(rows, sets.select("digest", "doc_id", "mark"), groups, shingle_words, percent)
    roots = sets.select("digest", "doc_id").join(linked, "digest", "left").select(
        "digest", "doc_id", F.coalesce("root", "digest").alias("root"))
    lowest = roots.groupBy("root").agg(F.min("doc_id").alias("lowest"))
    known = roots.join(lowest, "root").select("digest", F.col("lowest").alias("component"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return signed.drop("signature", "mark").join(known, "digest", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))
