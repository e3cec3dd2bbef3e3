"""Exact similarity of sets by blocks of sets, so that no pair leaves a task unless it is wanted.

Pairs of sets that share some member are far more than the sets, so storing or
shuffling them would take most of a job's disk. Here the sets are numbered and
dealt to blocks twice. A task gets the members that one block shares with one
other block, counts the overlaps of one set at a time in memory, and returns
only the pairs asked for. What is shuffled follows the number of members.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblens.functions.ranking import with_position

_SLACK = 1e-9  # lowers bounds so that rounding drops nothing
DEALS = 32
BLOCK_MEMBERS = 4_000_000
_ID_BITS = 32


class Overlaps:
    """What one set shares with each set of a block. ``held`` has the sets that hold each of its members, rarest first."""

    def __init__(self, size: int, held: list[np.ndarray], own: int | None, sizes: np.ndarray, shared: np.ndarray):
        self.size, self.held, self.sizes, self.shared = size, held, sizes, shared
        for sets in held:
            shared[sets] += 1
        if own is not None:
            shared[own] = 0

    def clear(self) -> None:
        for sets in self.held:
            self.shared[sets] = 0

    def similarity(self, sets: np.ndarray) -> np.ndarray:
        n = self.shared[sets]
        return n / (self.size + self.sizes[sets] - n)

    def reach(self, least: float) -> int:
        """Among how many of the first members every set at least ``least`` alike holds one."""
        return len(self.held) - max(1, math.ceil(least * self.size * (1 - _SLACK))) + 1

    def above(self, least: float, reach: int) -> tuple[np.ndarray, np.ndarray]:
        """The sets that hold one of the first ``reach`` members and are at least ``least`` alike, and how much they are."""
        if reach < 1:
            return np.empty(0, np.int64), np.empty(0)
        sets = np.concatenate(self.held[:reach])
        alike = self.similarity(sets)
        sets = np.unique(sets[(alike >= least) & (alike > 0)])
        return sets, self.similarity(sets)

    def best(self, k: int, reach: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` most similar sets that hold one of the first ``reach`` members; ties go to the first sets."""
        if reach < 1:
            return np.empty(0, np.int64), np.empty(0)
        # The most widely held member alone gives a first bound.
        alike = self.similarity(self.held[reach - 1])
        sets, alike = self.above(np.partition(alike, -k)[-k] if len(alike) >= k else 0.0, reach)
        order = np.lexsort((sets, -alike))[:k]
        return sets[order], alike[order]


def most_similar(k: int, rare: int) -> Callable[[Overlaps], tuple[np.ndarray, np.ndarray]]:
    """Finds the ``k`` most similar sets, first among those that share a member held by at most ``rare`` sets."""
    def find(overlaps: Overlaps) -> tuple[np.ndarray, np.ndarray]:
        first = sum(len(sets) <= rare for sets in overlaps.held)
        sets, alike = overlaps.best(k, first)
        reach = overlaps.reach(alike[-1] if len(sets) == k else 0.0)
        return overlaps.best(k, reach) if reach > first else (sets, alike)

    return find


def at_least(least: float) -> Callable[[Overlaps], tuple[np.ndarray, np.ndarray]]:
    """Finds all sets that are at least ``least`` alike."""
    return lambda overlaps: overlaps.above(least, overlaps.reach(least))


def _each_set(group: pd.DataFrame) -> Iterator[tuple[int, Overlaps, np.ndarray]]:
    """Each set of the first block with its overlaps and the sets of the second block."""
    group = group.iloc[np.argsort(group["others"].map(len).to_numpy(), kind="stable")]
    # Codes hold size and number. Within the task sets go by their place in the order of numbers.
    codes, places = np.unique(np.concatenate(group["others"].to_list()), return_inverse=True)
    by_id = np.argsort(codes & (2 ** _ID_BITS - 1))
    codes, places = codes[by_id], np.argsort(by_id)[places]
    held = np.split(places, np.cumsum(group["others"].map(len).to_numpy())[:-1])
    place = {code: i for i, code in enumerate(codes.tolist())}
    sizes, shared = codes >> _ID_BITS, np.zeros(len(codes), np.int64)

    own = np.concatenate(group["own"].to_list())
    member = np.repeat(np.arange(len(group)), group["own"].map(len).to_numpy())
    order = np.argsort(own, kind="stable")
    own, member = own[order], member[order]
    starts = np.flatnonzero(np.diff(own, prepend=-1))
    for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(own)]):
        code = int(own[start])
        overlaps = Overlaps(code >> _ID_BITS, [held[m] for m in member[start:end].tolist()], place.get(code), sizes, shared)
        yield code, overlaps, codes
        overlaps.clear()


def _search(find: Callable[[Overlaps], tuple[np.ndarray, np.ndarray]]):
    def search(group: pd.DataFrame) -> pd.DataFrame:
        found = [(np.full(len(sets), code), codes[sets], alike)
                 for code, overlaps, codes in _each_set(group) for sets, alike in [find(overlaps)]]
        a, b, alike = (np.concatenate(x) for x in zip(*found))
        return pd.DataFrame({"a": a & (2 ** _ID_BITS - 1), "b": b & (2 ** _ID_BITS - 1), "similarity": alike})

    return search


def similar_sets(edges: DataFrame, find: Callable[[Overlaps], tuple[np.ndarray, np.ndarray]],
                 block_members: int = BLOCK_MEMBERS) -> DataFrame:
    """``host, other, similarity`` of the pairs that ``find`` picks for each host from each block of hosts.

    ``edges`` holds distinct ``host, path`` rows; similarity is the Jaccard index
    of two hosts' path sets. Blocks hold about ``block_members`` edges.
    """
    edges = edges.select("host", "path").checkpoint()
    # Numbers follow the names, so ties can be settled by number.
    hosts = with_position(edges.groupBy("host").agg(F.count(F.lit(1)).alias("size")), [F.asc("host")], "id").checkpoint()
    blocks = math.ceil((hosts.agg(F.sum("size")).first()[0] or 1) / block_members)
    code = F.shiftleft("size", _ID_BITS).bitwiseOR(F.col("id")).alias("code")
    held = edges.join(hosts, "host").select("path", "id", code).checkpoint()

    own = held.groupBy("path", F.pmod("id", F.lit(max(DEALS, blocks))).alias("deal")).agg(F.collect_list("code").alias("own"))
    others = held.groupBy("path", F.pmod("id", F.lit(blocks)).alias("block")).agg(F.collect_list("code").alias("others"))
    # A host alone with a path shares it with nobody.
    met = own.join(others, "path").filter((F.size("others") > 1) | (F.col("own") != F.col("others"))).drop("path")
    found = met.groupBy("deal", "block").applyInPandas(_search(find), "a BIGINT, b BIGINT, similarity DOUBLE")
    return found.join(hosts.select(F.col("id").alias("a"), "host"), "a").join(
        hosts.select(F.col("id").alias("b"), F.col("host").alias("other")), "b").select("host", "other", "similarity")
