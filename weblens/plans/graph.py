"""Graph queries over the visit log, as ``(spark, root)`` queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weblens.operators import graph as G
from weblens.plans.visits import WITH_PARSED as _P
from weblens.session import checkpoint_root
from weblens.sources.tables import visit_log

# Components by reachability over hosts that share a deep path (a recursive
# statement; fine for checking small tables).
HOST_PATH_COMPONENTS_SQL = _P + """
, h AS (SELECT DISTINCT std_host AS host FROM p WHERE NOT std_bad AND std_host IS NOT NULL AND std_host <> '')
, e AS (SELECT DISTINCT std_host AS host, stripped AS path FROM p
        WHERE NOT std_bad AND std_host IS NOT NULL AND std_host <> ''
          AND len(list_filter(string_split(stripped, '/'), lambda x: x <> '')) >= 2)
, l AS (SELECT DISTINCT a.host AS a, b.host AS b FROM e a JOIN e b ON a.path = b.path)
, r AS (SELECT * FROM (
    WITH RECURSIVE reach(host, other) AS (
      SELECT host, host FROM h
      UNION
      SELECT reach.host, l.b FROM reach JOIN l ON reach.other = l.a)
    SELECT host, min(other) AS component FROM reach GROUP BY host))
SELECT host, component FROM r
"""


def host_path_components(spark: SparkSession, root: str) -> DataFrame:
    """Each std host with the smallest host of its component."""
    checkpoint_root(spark)
    return G.host_path_components(visit_log(spark, root))


# Every pair of hosts sharing a deep path with its Jaccard index, then the
# first five per host (pairs all hosts of a path; fine for checking small
# tables).
HOST_SIMILARITY_TOP_PAIRS_SQL = _P + """
, e AS (SELECT DISTINCT std_host AS host, stripped AS path FROM p
        WHERE NOT std_bad AND std_host IS NOT NULL AND std_host <> ''
          AND len(list_filter(string_split(stripped, '/'), lambda x: x <> '')) >= 2)
, s AS (SELECT host, count(*) AS n FROM e GROUP BY host)
, i AS (SELECT a.host AS host, b.host AS other, count(*) AS shared
        FROM e a JOIN e b ON a.path = b.path AND a.host <> b.host GROUP BY 1, 2)
, j AS (SELECT i.host, i.other, CAST(i.shared AS DOUBLE) / (sa.n + sb.n - i.shared) AS similarity
        FROM i JOIN s sa ON sa.host = i.host JOIN s sb ON sb.host = i.other)
, r AS (SELECT *, row_number() OVER (PARTITION BY host ORDER BY similarity DESC, other) AS rank FROM j)
SELECT host, other, similarity, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 5
"""


def host_similarity_top_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Each std host's five std hosts with the most alike deep-path sets."""
    checkpoint_root(spark)
    return G.host_similarity_top_pairs(visit_log(spark, root))


# Hosts by their sorted list of deep paths.
MIRROR_HOST_GROUPS_SQL = _P + """
, h AS (SELECT DISTINCT std_host AS host FROM p WHERE NOT std_bad AND std_host IS NOT NULL AND std_host <> '')
, e AS (SELECT DISTINCT std_host AS host, stripped AS path FROM p
        WHERE NOT std_bad AND std_host IS NOT NULL AND std_host <> ''
          AND len(list_filter(string_split(stripped, '/'), lambda x: x <> '')) >= 2)
, s AS (SELECT host, list(path ORDER BY path) AS served FROM e GROUP BY host)
, g AS (SELECT served, min(host) AS mirror_group, count(*) AS hosts FROM s GROUP BY served)
SELECT h.host, coalesce(g.mirror_group, h.host) AS mirror_group, coalesce(g.hosts, 1) AS hosts,
       CAST(coalesce(len(s.served), 0) AS BIGINT) AS paths
FROM h LEFT JOIN s ON s.host = h.host LEFT JOIN g ON g.served = s.served
"""


def mirror_host_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each std host with the group of hosts that serve exactly the same deep paths."""
    return G.mirror_host_groups(visit_log(spark, root))


# Every pair of hosts sharing a deep path with its Jaccard index, from one half up.
HOST_PAIRS_ABOVE_SIMILARITY_SQL = _P + """
, e AS (SELECT DISTINCT std_host AS host, stripped AS path FROM p
        WHERE NOT std_bad AND std_host IS NOT NULL AND std_host <> ''
          AND len(list_filter(string_split(stripped, '/'), lambda x: x <> '')) >= 2)
, s AS (SELECT host, count(*) AS n FROM e GROUP BY host)
, i AS (SELECT a.host AS host, b.host AS other, count(*) AS shared
        FROM e a JOIN e b ON a.path = b.path AND a.host < b.host GROUP BY 1, 2)
SELECT i.host, i.other, CAST(i.shared AS DOUBLE) / (sa.n + sb.n - i.shared) AS similarity
FROM i JOIN s sa ON sa.host = i.host JOIN s sb ON sb.host = i.other WHERE 2 * i.shared >= sa.n + sb.n - i.shared
"""


def host_pairs_above_similarity(spark: SparkSession, root: str) -> DataFrame:
    """All pairs of std hosts whose deep-path sets are at least half alike: mirrors and cloned sites."""
    checkpoint_root(spark)
    return G.host_pairs_above_similarity(visit_log(spark, root))
