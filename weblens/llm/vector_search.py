"""Exact top-k search by inner product with a pivot-distance index.

Inner products become distances once every vector gets one more component that
brings it to the length of the longest: the nearest vectors are then those of the
highest product. Each vector is keyed by its nearest pivot and its distance to
it, and the index is sorted by that key. A query at distance ``d`` from a pivot is
at least ``|d - r|`` away from a vector at distance ``r`` from it, so a ring of
vectors around a pivot has a highest product it can hold. Rings are searched from
the nearest outwards, and a query stops at the first that can't reach its k-th
best product. The bounds only save work; results are exact.

Queries are a stated set. They are read in blocks of bounded size, and each block
is sent to all parts of the index.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from weblens.functions.ranking import top_per_group
from weblens.llm.common import fetched, stored

PIVOTS = 64
RING = 256
QUERY_BLOCK = 2048
FOUND = "query_id BIGINT, vec_id BIGINT, score DOUBLE"


def usable(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``vec_id, vector`` of the rows with an id and a vector of finite components; repeated rows count once."""
    values = F.col(vector).cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select(F.col(vec_id).cast("bigint").alias("vec_id"), values.alias("vector"), finite.alias("finite"))
            .filter("vec_id IS NOT NULL AND finite AND size(vector) > 0").select("vec_id", "vector").distinct())


def _matrix(rows: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    out = np.zeros((len(rows), width))
    for row, values in zip(out, rows):
        row[:len(values)] = values
    return out


def _lifted(matrix: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with the component that brings their squared length to ``longest``."""
    rest = np.maximum(longest - (matrix ** 2).sum(axis=1), 0)
    return np.hstack([matrix, np.sqrt(rest)[:, None]])


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squared = (a ** 2).sum(axis=1)[:, None] + (b ** 2).sum(axis=1) - 2 * a @ b.T
    return np.sqrt(np.maximum(squared, 0))


def _key(pivots: np.ndarray, width: int, longest: float):
    @pandas_udf("pivot INT, distance DOUBLE")
    def key(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            away = _distances(_lifted(_matrix(rows, width), longest), pivots)
            yield pd.DataFrame({"pivot": away.argmin(axis=1).astype("int32"), "distance": away.min(axis=1)})

    return key


class _Best:
    """The k best matches of each query so far; equal scores go to the smaller id."""

    def __init__(self, query_ids: np.ndarray, k: int, least: np.ndarray):
        self.query_ids, self.k, self.least = query_ids, k, least.copy()
        self.query, self.vec = np.empty(0, np.int64), np.empty(0, np.int64)
        self.score = np.empty(0)

    def add(self, query: np.ndarray, vec: np.ndarray, score: np.ndarray) -> None:
        query, vec, score = (np.concatenate(x) for x in ((self.query, query), (self.vec, vec), (self.score, score)))
        order = np.lexsort((vec, -score, query))
        query, vec, score = query[order], vec[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        last = rank == self.k - 1
        self.least[query[last]] = np.maximum(self.least[query[last]], score[last])
        self.query, self.vec, self.score = (x[rank < self.k] for x in (query, vec, score))


def _search(query_ids: np.ndarray, queries: np.ndarray, least: np.ndarray, pivots: np.ndarray, longest: float, k: int):
    """Best matches of a block of queries within one part of the sorted index."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        width = queries.shape[1]
        squared = (queries ** 2).sum(axis=1)
        to_pivot = _distances(np.hstack([queries, np.zeros((len(queries), 1))]), pivots)
        slack = 1e-6 * (longest + squared) + 1e-9
        best = _Best(query_ids, k, least)
        for batch in batches:
            pivot, distance = batch["pivot"].to_numpy(), batch["distance"].to_numpy()
            ids, vectors = batch["vec_id"].to_numpy(), _matrix(batch["vector"], width)
            cuts = np.flatnonzero(np.diff(pivot)) + 1
            rings = [(a, min(a + RING, end)) for start, end in zip([0, *cuts], [*cuts, len(pivot)]) for a in range(start, end, RING)]
            # Gap between each query and each ring: the least distance its vectors can have.
            gaps = np.stack([np.maximum(0, np.maximum(distance[a] - to_pivot[:, pivot[a]], to_pivot[:, pivot[a]] - distance[b - 1]))
                             for a, b in rings])
            for ring in np.argsort(gaps.min(axis=1), kind="stable"):
                highest = (squared + longest - gaps[ring] ** 2) / 2 + slack
                open_ = np.flatnonzero(highest >= best.least)
                if not len(open_):
                    continue
                a, b = rings[ring]
                scores = queries[open_] @ vectors[a:b].T
                q, v = np.nonzero((scores >= best.least[open_, None]) & (query_ids[open_, None] != ids[a:b]))
                if len(q):
                    best.add(open_[q], ids[a + v], scores[q, v])
        yield pd.DataFrame({"query_id": query_ids[best.query], "vec_id": best.vec, "score": best.score})

    return search


def _blocks(queries: DataFrame, size: int) -> Iterator[pd.DataFrame]:
    rows = []
    for row in queries.toLocalIterator():
        rows.append(tuple(row))
        if len(rows) == size:
            yield pd.DataFrame(rows, columns=["vec_id", "vector"])
            rows = []
    if rows:
        yield pd.DataFrame(rows, columns=["vec_id", "vector"])


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 10, pivots: int = PIVOTS,
                 query_block: int = QUERY_BLOCK) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` highest inner products of each query with the other vectors.

    Both tables are ``vec_id, vector`` as :func:`usable` gives them. Ties go to
    the smaller id; vectors with the query's own id are left out; a query has
    fewer rows if there are fewer others. Shorter vectors count as ending in
    zeros. The pivots are the vectors with the lowest id hashes.
    """
    spark = vectors.sparkSession
    vectors = stored(vectors)
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    width, longest = vectors.agg(F.max(F.size("vector")), F.max(length)).first()
    if width is None:
        return spark.createDataFrame([], "query_id BIGINT, rank INT, vec_id BIGINT, score DOUBLE")
    sample = fetched(vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots))
    near = _matrix(sample["vector"], width)
    marks = _lifted(near, longest)
    index = stored(vectors.withColumn("key", _key(marks, width, longest)(F.col("vector")))
                   .select("vec_id", "vector", "key.pivot", "key.distance")
                   .repartitionByRange("pivot", "distance", "vec_id").sortWithinPartitions("pivot", "distance", "vec_id"))
    found = []
    for block in _blocks(queries, query_block):
        ids, matrix = block["vec_id"].to_numpy(), _matrix(block["vector"], width)
        # The k-th best product with the pivots is a first bound for every part of the index.
        products = np.where(ids[:, None] == sample["vec_id"].to_numpy(), -np.inf, matrix @ near.T)
        least = np.sort(products, axis=1)[:, -k] if products.shape[1] >= k else np.full(len(ids), -np.inf)
        found.append(index.mapInPandas(_search(ids, matrix, least, marks, longest, k), FOUND))
    if not found:
        return spark.createDataFrame([], "query_id BIGINT, rank INT, vec_id BIGINT, score DOUBLE")
    best = top_per_group(reduce(DataFrame.unionByName, found), ["query_id"], [F.desc("score"), F.col("vec_id")], k)
    return best.select("query_id", "rank", "vec_id", "score")
