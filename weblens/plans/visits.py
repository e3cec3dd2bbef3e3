"""Queries over the visit log: the counting pipelines and their steps.

Each public function takes ``(spark, root)``, reads the visit log stored
under ``root`` and returns a DataFrame. The ``*_SQL`` constants state the
same results in plain SQL over a ``visit_log`` table (DuckDB dialect); the
test suite checks each query against its statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblens.functions import urls as U
from weblens.operators import counts as C
from weblens.operators import params as P
from weblens.operators import urls as O
from weblens.session import scratch_path
from weblens.sources.tables import visit_log

# Every visit row with its URL parts under both rule sets (DuckDB dialect).
PARSED_VISITS_SQL = r"""
SELECT uid, ts, url,
  split_part(url, '#', 1) AS base,
  split_part(base, '?', 1) AS head,
  CASE WHEN strpos(base, '?') > 0 THEN substr(base, strpos(base, '?') + 1) END AS query,
  regexp_replace(head, '^([^:/]+:)?/{0,2}', '') AS page,
  split_part(page, '/', 1) AS raw_host,
  substr(page, length(raw_host) + 1) AS raw_path,
  CASE WHEN ends_with(raw_path, '/') THEN raw_path ELSE raw_path || '/' END AS slashed,
  (NOT starts_with(url, 'http:')) AND regexp_matches(url, '^[^:]+:[0-9]+$') AS port_only,
  CASE WHEN port_only THEN '' ELSE lower(regexp_extract(head, '^([A-Za-z0-9+.-]+):', 1)) END AS scheme,
  CASE WHEN scheme = '' THEN head ELSE substr(head, length(scheme) + 2) END AS rest,
  regexp_extract(url, '^(?:[A-Za-z0-9+.-]+:)?//([^/?#]*)', 1) AS netloc,
  split_part(netloc, '@', -1) AS hostport,
  contains(hostport, '[') AND contains(hostport, ']') AS bracketed,
  lower(CASE WHEN bracketed THEN substr(split_part(hostport, ']', 1), 2)
             WHEN hostport <> '' THEN split_part(hostport, ':', 1) END) AS std_host,
  regexp_replace(rest, '^//[^/]*', '') AS full_path,
  CASE WHEN scheme IN ('', 'ftp', 'hdl', 'prospero', 'http', 'imap', 'https', 'shttp',
                       'rtsp', 'rtspu', 'sip', 'sips', 'mms', 'sftp', 'tel')
       THEN regexp_replace(full_path, ';[^/]*$', '') ELSE full_path END AS std_path,
  rtrim(std_path, '/') AS stripped,
  url IS NULL OR (contains(netloc, '[') <> contains(netloc, ']')) AS std_bad,
  CASE WHEN regexp_full_match(ts, '[0-9]{1,10}') THEN CAST(ts AS BIGINT)
       WHEN regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         OR regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
       THEN CAST(epoch(try_strptime(substr(ts, 1, 10) || ' ' || substr(ts, 12, 8), '%Y-%m-%d %H:%M:%S')) AS BIGINT)
  END AS ev,
  uid IS NOT NULL AND uid <> '' AND uid <> '-' AS visitor
FROM visit_log
"""

WITH_PARSED = "WITH p AS (" + PARSED_VISITS_SQL + ")\n"
_P = WITH_PARSED

# Distinct raw hosts per slashed raw path.
PATH_HOST_COUNTS_SQL = _P + """
SELECT slashed AS path, count(*) AS count
FROM (SELECT DISTINCT raw_host, slashed FROM p WHERE url IS NOT NULL) d
GROUP BY slashed
"""

# Distinct raw (host, slashed path) pairs.
DISTINCT_HOST_PATHS_SQL = _P + """
SELECT DISTINCT raw_host AS host, slashed AS path FROM p WHERE url IS NOT NULL
"""

# Distinct (std host, stripped path) pairs of rows the std rules read.
DISTINCT_HOST_PATHS_STD_SQL = _P + """
SELECT DISTINCT std_host AS host, stripped AS path FROM p WHERE NOT std_bad
"""

# Distinct std hosts per stripped path, ranked.
RANKED_PATH_HOST_COUNTS_SQL = _P + """
SELECT path, count, row_number() OVER (ORDER BY count DESC, path) AS pos
FROM (SELECT stripped AS path, count(*) AS count
      FROM (SELECT DISTINCT std_host, stripped FROM p WHERE NOT std_bad) d
      GROUP BY stripped) c
"""

_NAMES = """
  SELECT DISTINCT page, split_part(token, '=', 1) AS param
  FROM (SELECT page, unnest(string_split(query, '&')) AS token
        FROM p WHERE url IS NOT NULL AND query IS NOT NULL) t
  WHERE contains(token, '=') AND token <> '='
"""

# Distinct (page, parameter name) pairs, empty names included.
DISTINCT_PAGE_PARAMS_SQL = _P + _NAMES

# Distinct (page, parameter name) pairs with a non-empty name.
NAMED_PARAMS_SQL = _P + "SELECT * FROM (" + _NAMES + ") n WHERE param <> ''"

# Distinct pages per non-empty parameter name.
PARAM_PAGE_COUNTS_SQL = _P + """
SELECT param, count(*) AS count FROM (""" + _NAMES + """) n WHERE param <> '' GROUP BY param
"""

# Parameter counts ranked by count, ties by name.
RANK_BY_COUNT_SQL = _P + """
SELECT param, count, row_number() OVER (ORDER BY count DESC, param) AS pos
FROM (SELECT param, count(*) AS count FROM (""" + _NAMES + """) n WHERE param <> '' GROUP BY param) c
"""

# Hosts-per-path counts in ascending byte order of path.
SORT_BY_KEY_SQL = _P + """
SELECT path, count, row_number() OVER (ORDER BY path) AS pos
FROM (SELECT slashed AS path, count(*) AS count
      FROM (SELECT DISTINCT raw_host, slashed FROM p WHERE url IS NOT NULL) d
      GROUP BY slashed) c
"""

# Data-quality counters.
LOG_COUNTERS_SQL = _P + """
SELECT count(*) AS rows,
       count(*) FILTER (WHERE url IS NULL) AS skipped_urls,
       count(*) FILTER (WHERE std_bad) AS skipped_std,
       count(*) FILTER (WHERE url IS NOT NULL AND query IS NULL) AS no_query
FROM p
"""

# Visits per raw host.
COUNT_BY_KEY_SQL = _P + """
SELECT raw_host AS host, count(*) AS count FROM p WHERE url IS NOT NULL GROUP BY raw_host
"""

# Visits per std host counting only non-NULL hosts.
COUNT_NON_NULL_BY_KEY_SQL = _P + """
SELECT std_host AS host, count(std_host) AS count FROM p WHERE NOT std_bad GROUP BY std_host
"""

SPLIT_URLS_RAW_SQL = _P + """
SELECT uid, ts, url, raw_host AS host, raw_path AS path, query FROM p
"""

EXTRACT_HOSTS_SQL = _P + "SELECT url, std_host AS host FROM p WHERE NOT std_bad"

EXTRACT_PATHS_SQL = _P + "SELECT url, std_path AS path FROM p WHERE NOT std_bad"

ADD_TRAILING_SLASH_SQL = _P + "SELECT url, raw_path AS path, slashed FROM p WHERE url IS NOT NULL"

STRIP_TRAILING_SLASHES_SQL = _P + "SELECT url, std_path AS path, stripped FROM p WHERE NOT std_bad"

PAGE_KEYS_SQL = _P + "SELECT url, page FROM p WHERE url IS NOT NULL"

EXPLODE_QUERY_TOKENS_SQL = _P + """
SELECT url, query, unnest(string_split(query, '&')) AS token
FROM p WHERE url IS NOT NULL AND query IS NOT NULL
"""

KEY_VALUE_TOKENS_SQL = _P + """
SELECT * FROM (SELECT url, query, unnest(string_split(query, '&')) AS token
               FROM p WHERE url IS NOT NULL AND query IS NOT NULL) t
WHERE contains(token, '=') AND token <> '='
"""

PARAM_NAMES_SQL = _P + """
SELECT url, token, split_part(token, '=', 1) AS param
FROM (SELECT url, unnest(string_split(query, '&')) AS token
      FROM p WHERE url IS NOT NULL AND query IS NOT NULL) t
WHERE contains(token, '=') AND token <> '='
"""

VALID_URLS_RAW_SQL = "SELECT uid, ts, url FROM visit_log WHERE url IS NOT NULL"

VALID_URLS_STD_SQL = _P + "SELECT uid, ts, url FROM p WHERE NOT std_bad"

WITH_QUERY_SQL = _P + "SELECT uid, ts, url FROM p WHERE url IS NOT NULL AND query IS NOT NULL"

MALFORMED_ROW_QUARANTINE_SQL = _P + """
SELECT uid, ts, url, CASE WHEN url IS NULL THEN 'null_url' ELSE 'unbalanced_bracket' END AS reason
FROM p WHERE std_bad
"""


# ------------------------------------------------------------ pipelines

def path_host_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct raw hosts per slash-terminated raw path."""
    return C.path_host_counts(visit_log(spark, root))


def param_page_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct pages (raw host + raw path) per query parameter name."""
    return C.param_page_counts(visit_log(spark, root))


def ranked_path_host_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct std hosts per slash-stripped std path, most widespread first."""
    return C.ranked_path_host_counts(visit_log(spark, root))


def log_counters(spark: SparkSession, root: str) -> DataFrame:
    """Row, skipped and no-query counters of the visit log."""
    return C.log_counters(visit_log(spark, root))


def distinct_host_paths(spark: SparkSession, root: str) -> DataFrame:
    """The raw (host, slashed path) pair table."""
    return C.distinct_host_paths(visit_log(spark, root))


def distinct_host_paths_std(spark: SparkSession, root: str) -> DataFrame:
    """The std (host, stripped path) pair table."""
    return C.distinct_host_paths_std(visit_log(spark, root))


def distinct_page_params(spark: SparkSession, root: str) -> DataFrame:
    """The (page, parameter name) pair table, empty names included."""
    return C.distinct_page_params(visit_log(spark, root))


def named_params(spark: SparkSession, root: str) -> DataFrame:
    """The (page, parameter name) pairs that are counted: non-empty names."""
    return P.named_params(C.distinct_page_params(visit_log(spark, root)))


def count_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Visits per raw host text."""
    log = O.valid_urls(visit_log(spark, root).select("url"), "raw")
    return C.count_by_key(log.select(U.raw_host("url").alias("host")), "host")


def count_non_null_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Visits per std host; the group without a host reports 0."""
    log = O.valid_urls(visit_log(spark, root).select("url"), "std")
    return C.count_non_null_by_key(log.select(U.std_host("url").alias("host")), "host")


def sort_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Hosts-per-path counts in ascending byte order of path, with ``pos``."""
    return C.sort_by_key(C.path_host_counts(visit_log(spark, root)), "path")


def rank_by_count(spark: SparkSession, root: str) -> DataFrame:
    """Pages-per-parameter counts ranked by count, ties by name, with ``pos``."""
    return C.rank_by_count(C.param_page_counts(visit_log(spark, root)), "param")


# ------------------------------------------------------- per-row steps

def split_urls_raw(spark: SparkSession, root: str) -> DataFrame:
    """Every visit row with its raw host, raw path and query."""
    return O.split_urls_raw(visit_log(spark, root))


def extract_hosts(spark: SparkSession, root: str) -> DataFrame:
    """The std host of every URL the std rules read."""
    log = O.valid_urls(visit_log(spark, root).select("url"), "std")
    return O.extract_hosts(log)


def extract_paths(spark: SparkSession, root: str) -> DataFrame:
    """The std path of every URL the std rules read."""
    log = O.valid_urls(visit_log(spark, root).select("url"), "std")
    return O.extract_paths(log)


def add_trailing_slash(spark: SparkSession, root: str) -> DataFrame:
    """Raw path and its slash-terminated form for every non-NULL URL."""
    log = O.valid_urls(visit_log(spark, root).select("url"), "raw")
    return O.add_trailing_slash(log.withColumn("path", U.raw_path("url")))


def strip_trailing_slashes(spark: SparkSession, root: str) -> DataFrame:
    """Std path and its slash-stripped form for every URL the std rules read."""
    log = O.valid_urls(visit_log(spark, root).select("url"), "std")
    return O.strip_trailing_slashes(O.extract_paths(log))


def page_keys(spark: SparkSession, root: str) -> DataFrame:
    """Page identity (raw host + raw path) of every non-NULL URL."""
    log = O.valid_urls(visit_log(spark, root).select("url"), "raw")
    return O.page_keys(log)


def _queries(spark: SparkSession, root: str) -> DataFrame:
    log = O.valid_urls(visit_log(spark, root).select("url"), "raw")
    return log.withColumn("query", U.raw_query("url")).filter(F.col("query").isNotNull())


def explode_query_tokens(spark: SparkSession, root: str) -> DataFrame:
    """One row per ``&``-separated token of every query."""
    return P.explode_query_tokens(_queries(spark, root))


def key_value_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Query tokens that carry a name-value pair."""
    return P.key_value_tokens(P.explode_query_tokens(_queries(spark, root)))


def param_names(spark: SparkSession, root: str) -> DataFrame:
    """Parameter name of every key-value token of every query."""
    tokens = P.key_value_tokens(P.explode_query_tokens(_queries(spark, root)))
    return P.param_names(tokens).select("url", "token", "param")


def valid_urls_raw(spark: SparkSession, root: str) -> DataFrame:
    """Rows the raw rules read (every non-NULL URL)."""
    return O.valid_urls(visit_log(spark, root), "raw")


def valid_urls_std(spark: SparkSession, root: str) -> DataFrame:
    """Rows the std rules read."""
    return O.valid_urls(visit_log(spark, root), "std")


def with_query(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose URL has a query, an empty one included."""
    return O.with_query(visit_log(spark, root))


def split_quarantine(log: DataFrame, target: str) -> tuple[str, str]:
    """Write clean rows and quarantined rows as two tables in one pass.

    The rows are written once, partitioned by kind, so the log is scanned a
    single time; ``<target>/kind=clean`` and ``<target>/kind=quarantine``
    are the two tables. Fails if ``target`` exists. Returns both folders.
    """
    tagged = log.withColumn("reason", O.quarantine_reason()).withColumn(
        "kind", F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine")))
    tagged.write.mode("errorifexists").partitionBy("kind").parquet(target)
    return f"{target}/kind=clean", f"{target}/kind=quarantine"


def malformed_row_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Split the log into clean rows and a quarantine; return the quarantine."""
    target = scratch_path(spark, "quarantine")
    split_quarantine(visit_log(spark, root), target)
    written = spark.read.schema("uid STRING, ts STRING, url STRING, reason STRING, kind STRING").parquet(target)
    return written.filter(F.col("kind") == "quarantine").drop("kind")
