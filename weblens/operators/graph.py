"""Connected components of the host-path graph.

Hosts are linked through shared deep paths (depth 2 or more). Instead of
forming host-host pairs, which would emit every pair of hosts sharing a path,
labels travel over the bipartite host-path edges: each path takes the
smallest label of its hosts, each host the smallest label of its paths, and
each host then jumps to the label of its label (the label is itself a host
of the same component). The loop ends when no label changes; labels are
checkpointed every round so the plan does not grow with the rounds.

The same edges give each host its most similar hosts by the Jaccard index of
their deep-path sets (:func:`similar_hosts`), and all pairs of hosts above a
similarity (:func:`pairs_above_similarity`). Both are exact and compare the sets
by blocks (:mod:`weblens.operators.overlap`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblens.functions import urls as U
from weblens.functions.ranking import top_per_group
from weblens.operators.overlap import at_least, most_similar, similar_sets
from weblens.operators.registry import spread_join
from weblens.operators.traffic import hosted_visits


def host_path_edges(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Hosts seen (not NULL or ``''``) and distinct (host, deep path) edges."""
    rows = hosted_visits(log).filter(F.col("host") != "").select("host", "path")
    hosts = rows.select("host").distinct()
    edges = rows.filter(U.path_depth("path") >= 2).distinct()
    return hosts, edges


def connected_components(hosts: DataFrame, edges: DataFrame) -> DataFrame:
    """``host, component``: the smallest host of each host's component."""
    # A path of one host links nothing.
    shared = edges.groupBy("path").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("path")
    edges = spread_join(edges, shared, "path", "host").select("host", "path").checkpoint()
    labels = hosts.select("host", F.col("host").alias("component")).checkpoint()
    while True:
        by_path = spread_join(edges, labels, "host", "path").groupBy("path").agg(F.min("component").alias("via"))
        by_host = spread_join(edges, by_path, "path", "host").groupBy("host").agg(F.min("via").alias("via"))
        spread = labels.join(by_host, "host", "left").select(
            "host", F.least("component", F.coalesce("via", "component")).alias("component"))
        target = spread.select(F.col("host").alias("component"), F.col("component").alias("jump"))
        jumped = spread_join(spread, target, "component", "host").select(
            "host", F.least("component", "jump").alias("component")).checkpoint()
        changed = jumped.join(labels.withColumnRenamed("component", "before"), "host").filter(
            F.col("component") != F.col("before")).limit(1).count()
        labels = jumped
        if changed == 0:
            return labels


def host_path_components(log: DataFrame) -> DataFrame:
    """Components of std hosts linked through shared deep std paths."""
    hosts, edges = host_path_edges(log)
    return connected_components(hosts, edges)


def mirror_host_groups(log: DataFrame) -> DataFrame:
    """``host, mirror_group, hosts, paths``: std hosts that serve exactly the same deep paths.

    A host without deep paths is a group alone.
    """
    hosts, edges = host_path_edges(log)
    return hosts.join(equal_path_sets(edges), "host", "left").select(
        "host", F.coalesce("mirror_group", "host").alias("mirror_group"), F.coalesce("hosts", F.lit(1)).cast("bigint").alias("hosts"),
        F.coalesce("paths", F.lit(0)).cast("bigint").alias("paths"))


def equal_path_sets(edges: DataFrame) -> DataFrame:
    """``host, mirror_group, hosts, paths``: the smallest host with the same path set, the number of such hosts and of their paths.

    A host's path set is summed up as its size and two 64-bit checksums that
    don't depend on order, so no host's paths are gathered in one row.
    """
    sums = edges.groupBy("host").agg(
        F.count(F.lit(1)).alias("paths"), F.bit_xor(F.xxhash64("path")).alias("a"),
        F.bit_xor(F.xxhash64(F.reverse("path"), F.lit(1))).alias("b"))
    groups = sums.groupBy("paths", "a", "b").agg(F.min("host").alias("mirror_group"), F.count(F.lit(1)).alias("hosts"))
    return sums.join(groups, ["paths", "a", "b"]).select("host", "mirror_group", "hosts", "paths")


def pairs_above_similarity(edges: DataFrame, least: float = 0.5) -> DataFrame:
    """``host, other, similarity`` of all pairs of hosts whose path sets have a Jaccard index of at least ``least``.

    ``edges`` holds distinct ``host, path`` rows. Hosts with equal sets take part
    as one and are told apart in the result only.
    """
    if not 0 < least <= 1:
        raise ValueError(f"least must be above 0 and at most 1, got {least}")
    edges = edges.select("host", "path").checkpoint()
    same = equal_path_sets(edges).select("host", "mirror_group").checkpoint()
    first = edges.join(same.filter("host = mirror_group").select("host"), "host")
    alike = similar_sets(first, at_least(least)).filter("host < other")

    others = same.select(F.col("host").alias("b"), F.col("mirror_group").alias("other"))
    between = alike.join(same.select(F.col("host").alias("a"), F.col("mirror_group").alias("host")), "host").join(others, "other")
    within = same.select(F.col("host").alias("a"), F.col("mirror_group").alias("other")).join(others, "other").filter("a < b")
    return between.select(F.least("a", "b").alias("host"), F.greatest("a", "b").alias("other"), "similarity").union(
        within.select("a", "b", F.lit(1.0)))


def host_pairs_above_similarity(log: DataFrame, least: float = 0.5) -> DataFrame:
    """Pairs of std hosts whose deep-path sets are at least ``least`` alike."""
    _, edges = host_path_edges(log)
    return pairs_above_similarity(edges, least)


def similar_hosts(edges: DataFrame, k: int = 5, pair_group_limit: int = 256) -> DataFrame:
    """``host, other, similarity, rank``: each host's ``k`` most similar hosts.

    Similarity is the Jaccard index of the hosts' path sets (``edges`` holds
    distinct ``host, path`` rows); ranks order by similarity descending, ties
    by ``other`` ascending, and only pairs sharing a path appear. Hosts that share
    a path held by at most ``pair_group_limit`` hosts of a block are ranked first; the
    others are ranked only where they can still be among the ``k``. The result is
    exact with any limit.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    found = similar_sets(edges, most_similar(k, pair_group_limit))
    ranked = top_per_group(found, ["host"], [F.desc("similarity"), F.asc("other")], k)
    return ranked.select("host", "other", "similarity", F.col("rank").cast("int"))


def host_similarity_top_pairs(log: DataFrame, k: int = 5, pair_group_limit: int = 256) -> DataFrame:
    """Each std host's ``k`` std hosts with the most alike deep-path sets."""
    _, edges = host_path_edges(log)
    return similar_hosts(edges, k, pair_group_limit)
