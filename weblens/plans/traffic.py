"""Traffic reports over the visit log, as ``(spark, root)`` queries.

The ``*_SQL`` constants state each result in plain SQL (DuckDB dialect) over
a ``visit_log`` table, built on the parsed rows of
:data:`weblens.plans.visits.PARSED_VISITS_SQL`.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession

from weblens.operators import counts as C
from weblens.operators import routes
from weblens.operators import sessions as S
from weblens.operators import sharing
from weblens.operators import traffic as X
from weblens.plans.visits import WITH_PARSED as _P
from weblens.session import checkpoint_root, scratch_path
from weblens.sources.tables import visit_log

_VISITOR = "CASE WHEN visitor THEN uid END"
_HOUR = "make_timestamp((ev - ((ev % 3600) + 3600) % 3600) * 1000000)"
_DAY = "CAST(make_timestamp(ev * 1000000) AS DATE)"

# Visits and distinct visitors per UTC hour of event time.
HOURLY_VISIT_COUNTS_SQL = _P + f"""
SELECT {_HOUR} AS hour, count(*) AS visits, count(DISTINCT {_VISITOR}) AS visitors
FROM p WHERE ev IS NOT NULL GROUP BY 1
"""

# Distinct visitors and visits per stripped std path.
PATH_USER_COUNTS_SQL = _P + f"""
SELECT stripped AS path, count(DISTINCT {_VISITOR}) AS visitors, count(*) AS visits
FROM p WHERE NOT std_bad GROUP BY 1
"""

# Visits, visitors and distinct paths per std host.
HOST_VISIT_COUNTS_SQL = _P + f"""
SELECT std_host AS host, count(*) AS visits, count(DISTINCT {_VISITOR}) AS visitors,
       count(DISTINCT stripped) AS paths
FROM p WHERE NOT std_bad AND std_host IS NOT NULL GROUP BY 1
"""

# Distinct std hosts per stripped path and UTC day.
DAILY_PATH_HOST_COUNTS_SQL = _P + f"""
SELECT day, path, count(*) AS count
FROM (SELECT DISTINCT {_DAY} AS day, stripped AS path, std_host FROM p
      WHERE NOT std_bad AND ev IS NOT NULL) d
GROUP BY 1, 2
"""

# Ten most visited stripped paths per std host.
TOP_PATHS_PER_HOST_SQL = _P + """
SELECT host, path, visits, rank FROM (
  SELECT host, path, visits,
         CAST(row_number() OVER (PARTITION BY host ORDER BY visits DESC, path) AS INTEGER) AS rank
  FROM (SELECT std_host AS host, stripped AS path, count(*) AS visits FROM p
        WHERE NOT std_bad AND std_host IS NOT NULL GROUP BY 1, 2) c) r
WHERE rank <= 10
"""

_ROW_NAMES = """
, r AS (SELECT row_number() OVER () AS rid, * FROM p WHERE url IS NOT NULL AND query IS NOT NULL)
, t AS (SELECT rid, std_host, std_bad, page, unnest(string_split(query, '&')) AS token FROM r)
, n AS (SELECT DISTINCT rid, std_host, std_bad, page, split_part(token, '=', 1) AS param FROM t
        WHERE contains(token, '=') AND token <> '=' AND split_part(token, '=', 1) <> '')
"""

# Ten parameter names used in most visits per std host.
TOP_PARAMS_PER_HOST_SQL = _P + _ROW_NAMES + """
SELECT host, param, visits, rank FROM (
  SELECT host, param, visits,
         CAST(row_number() OVER (PARTITION BY host ORDER BY visits DESC, param) AS INTEGER) AS rank
  FROM (SELECT std_host AS host, param, count(*) AS visits FROM n
        WHERE NOT std_bad AND std_host IS NOT NULL GROUP BY 1, 2) c) x
WHERE rank <= 10
"""

# Distinct pages per pair of names sharing one query.
PARAM_COOCCURRENCE_SQL = _P + _ROW_NAMES + """
SELECT a.param AS name_a, b.param AS name_b, count(DISTINCT a.page) AS pages
FROM n a JOIN n b ON a.rid = b.rid AND a.param < b.param
GROUP BY 1, 2
"""

# Uses and distinct values per non-empty parameter name.
PARAM_VALUE_COUNTS_SQL = _P + """
, t AS (SELECT unnest(string_split(query, '&')) AS token FROM p WHERE url IS NOT NULL AND query IS NOT NULL)
SELECT split_part(token, '=', 1) AS param, count(*) AS uses,
       count(DISTINCT substr(token, strpos(token, '=') + 1)) AS "values"
FROM t WHERE contains(token, '=') AND token <> '=' AND split_part(token, '=', 1) <> ''
GROUP BY 1
"""

# Names that differ only in letter case.
PARAM_NAME_CASE_CONFLICTS_SQL = _P + _ROW_NAMES + """
SELECT lower(param) AS name, list_sort(list(DISTINCT param)) AS variants, count(DISTINCT page) AS pages
FROM n GROUP BY 1 HAVING count(DISTINCT param) >= 2
"""

# Distinct host-path pairs and visits per path depth.
PATH_DEPTH_COUNTS_SQL = _P + """
, d AS (SELECT std_host, stripped,
               CAST(len(list_filter(string_split(stripped, '/'), lambda x: x <> '')) AS INTEGER) AS depth
        FROM p WHERE NOT std_bad)
SELECT v.depth, c.pairs, v.visits
FROM (SELECT depth, count(*) AS visits FROM d GROUP BY 1) v
JOIN (SELECT depth, count(*) AS pairs FROM (SELECT DISTINCT depth, std_host, stripped FROM d) u GROUP BY 1) c
USING (depth)
"""

# Visits per URL scheme.
SCHEME_COUNTS_SQL = _P + "SELECT scheme, count(*) AS visits FROM p WHERE url IS NOT NULL GROUP BY 1"

# Visits and distinct std hosts per explicit port.
PORT_COUNTS_SQL = _P + """
, q AS (SELECT std_host, hostport, split_part(hostport, ':', -1) AS tail FROM p WHERE NOT std_bad)
SELECT CAST(tail AS INTEGER) AS port, count(*) AS visits, count(DISTINCT std_host) AS hosts
FROM q WHERE strpos(hostport, ':') > 0 AND regexp_full_match(tail, '[0-9]{1,5}')
GROUP BY 1
"""

# Std hosts under several raw spellings.
HOST_CASE_VARIANTS_SQL = _P + """
SELECT std_host AS host, count(DISTINCT raw_host) AS spellings, count(*) AS visits
FROM p WHERE NOT std_bad AND std_host IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT raw_host) >= 2
"""

# First and last event time per stripped path.
PATH_FIRST_LAST_SEEN_SQL = _P + """
SELECT stripped AS path, make_timestamp(min(ev) * 1000000) AS first_seen,
       make_timestamp(max(ev) * 1000000) AS last_seen, count(*) AS visits
FROM p WHERE NOT std_bad AND ev IS NOT NULL GROUP BY 1
"""

# Paths seen and first seen per UTC day.
NEW_PATHS_PER_DAY_SQL = _P + f"""
, d AS (SELECT DISTINCT {_DAY} AS day, stripped AS path FROM p WHERE NOT std_bad AND ev IS NOT NULL)
, f AS (SELECT path, min(day) AS day FROM d GROUP BY 1)
SELECT s.day, s.paths, coalesce(n.new_paths, 0) AS new_paths
FROM (SELECT day, count(*) AS paths FROM d GROUP BY 1) s
LEFT JOIN (SELECT day, count(*) AS new_paths FROM f GROUP BY 1) n USING (day)
"""

# Rows logged more than once.
DUPLICATE_VISIT_REPORT_SQL = """
SELECT uid, ts, url, count(*) AS copies FROM visit_log GROUP BY uid, ts, url HAVING count(*) >= 2
"""

_SESSIONS = """
, r AS (SELECT uid, ev, CASE WHEN NOT std_bad THEN stripped END AS path FROM p WHERE visitor AND ev IS NOT NULL)
, g AS (SELECT *, CASE WHEN lag(ev) OVER w IS NULL OR ev - lag(ev) OVER w > 1800 THEN 1 ELSE 0 END AS new
        FROM r WINDOW w AS (PARTITION BY uid ORDER BY ev))
, s AS (SELECT *, sum(new) OVER (PARTITION BY uid ORDER BY ev RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
        FROM g)
"""

# Sessions split by gaps of more than 30 minutes.
USER_SESSIONS_SQL = _P + _SESSIONS + """
SELECT uid, make_timestamp(min(ev) * 1000000) AS session_start, make_timestamp(max(ev) * 1000000) AS session_end,
       count(*) AS visits, count(DISTINCT path) AS paths
FROM s GROUP BY uid, sid
"""

# Sessions per landing path.
LANDING_PATH_COUNTS_SQL = _P + _SESSIONS + """
, st AS (SELECT uid, sid, min(ev) AS start FROM s GROUP BY 1, 2)
SELECT path, count(*) AS sessions FROM (
  SELECT s.uid, s.sid, min(s.path) AS path FROM s JOIN st ON s.uid = st.uid AND s.sid = st.sid AND s.ev = st.start
  GROUP BY 1, 2) l
WHERE path IS NOT NULL GROUP BY 1
"""

# Sessions and visits per whole minute of session length.
SESSION_DURATION_HISTOGRAM_SQL = _P + _SESSIONS + """
SELECT CAST(floor((ev1 - ev0) / 60) AS BIGINT) AS minutes, count(*) AS sessions, CAST(sum(n) AS BIGINT) AS visits
FROM (SELECT uid, sid, min(ev) AS ev0, max(ev) AS ev1, count(*) AS n FROM s GROUP BY 1, 2) x
GROUP BY 1
"""

_USER_VISITS = """
SELECT uid, count(*) AS visits FROM visit_log WHERE uid IS NOT NULL AND uid <> '' AND uid <> '-' GROUP BY 1
"""

# Visitors per number of visits.
VISITS_PER_USER_HISTOGRAM_SQL = "SELECT visits, count(*) AS visitors FROM (" + _USER_VISITS + ") u GROUP BY 1"

# Twenty most active visitors.
TOP_USERS_BY_VISITS_SQL = """
SELECT uid, visits, rank FROM (
  SELECT uid, visits, CAST(row_number() OVER (ORDER BY visits DESC, uid) AS INTEGER) AS rank
  FROM (""" + _USER_VISITS + """) u) r
WHERE rank <= 20
"""

# Raw and std hosts-per-path counts matched on path text.
PATH_DIALECT_COMPARISON_SQL = _P + """
, a AS (SELECT slashed AS path, count(*) AS count FROM (SELECT DISTINCT raw_host, slashed FROM p WHERE url IS NOT NULL) d
        GROUP BY 1)
, b AS (SELECT stripped AS path, count(*) AS count FROM (SELECT DISTINCT std_host, stripped FROM p WHERE NOT std_bad) d
        GROUP BY 1)
SELECT coalesce(a.path, b.path) AS path, a.count AS raw_count, b.count AS std_count
FROM a FULL OUTER JOIN b ON a.path = b.path
"""

# Distinct std hosts per path prefix at every depth.
PATH_PREFIX_HOST_COUNTS_SQL = _P + """
, d AS (SELECT DISTINCT std_host, stripped FROM p WHERE NOT std_bad)
, l AS (SELECT std_host, list_filter(string_split(stripped, '/'), lambda x: x <> '') AS parts FROM d)
, k AS (SELECT std_host, parts, unnest(range(0, len(parts) + 1)) AS depth FROM l)
, x AS (SELECT DISTINCT CASE WHEN depth = 0 THEN '' ELSE '/' || array_to_string(parts[1:depth], '/') END AS prefix,
               CAST(depth AS INTEGER) AS depth, std_host FROM k)
SELECT prefix, depth, count(*) AS hosts FROM x GROUP BY 1, 2
"""

# Distinct pages per (host, name), per name and overall.
PARAM_HOST_ROLLUP_SQL = _P + _ROW_NAMES + """
, m AS (SELECT DISTINCT std_host AS host, page, param FROM n WHERE NOT std_bad)
SELECT 'host_param' AS level, host, param, count(DISTINCT page) AS pages FROM m GROUP BY host, param
UNION ALL SELECT 'param', NULL, param, count(DISTINCT page) FROM m GROUP BY param
UNION ALL SELECT 'total', NULL, NULL, count(DISTINCT page) FROM m
"""


def hourly_visit_counts(spark: SparkSession, root: str) -> DataFrame:
    """Visits and distinct visitors per UTC hour of event time."""
    return X.hourly_visit_counts(visit_log(spark, root))


def path_user_counts(spark: SparkSession, root: str) -> DataFrame:
    """Reach of each std path: distinct visitors and visits."""
    return X.path_user_counts(visit_log(spark, root))


def host_visit_counts(spark: SparkSession, root: str) -> DataFrame:
    """Traffic profile of each std host."""
    return X.host_visit_counts(visit_log(spark, root))


def daily_path_host_counts(spark: SparkSession, root: str) -> DataFrame:
    """Hosts per std path for each UTC day of event time."""
    return X.daily_path_host_counts(visit_log(spark, root))


def top_paths_per_host(spark: SparkSession, root: str) -> DataFrame:
    """Ten most visited std paths of each std host."""
    return X.top_paths_per_host(visit_log(spark, root))


def top_params_per_host(spark: SparkSession, root: str) -> DataFrame:
    """Ten parameter names used in most visits of each std host."""
    return X.top_params_per_host(visit_log(spark, root))


def param_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """Distinct pages per pair of names used together in one query."""
    return X.param_cooccurrence(visit_log(spark, root))


def param_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Uses and distinct values of each parameter name."""
    return X.param_value_counts(visit_log(spark, root))


def param_name_case_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Parameter names that differ only in letter case."""
    return X.param_name_case_conflicts(C.named_page_params(visit_log(spark, root)))


def path_depth_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct host-path pairs and visits per std path depth."""
    return X.path_depth_counts(visit_log(spark, root))


def scheme_counts(spark: SparkSession, root: str) -> DataFrame:
    """Visits per URL scheme."""
    return X.scheme_counts(visit_log(spark, root))


def port_counts(spark: SparkSession, root: str) -> DataFrame:
    """Visits and hosts per explicit port."""
    return X.port_counts(visit_log(spark, root))


def host_case_variants(spark: SparkSession, root: str) -> DataFrame:
    """Std hosts written in several raw spellings."""
    return X.host_case_variants(visit_log(spark, root))


def path_first_last_seen(spark: SparkSession, root: str) -> DataFrame:
    """First and last event time of each std path."""
    return X.path_first_last_seen(visit_log(spark, root))


def new_paths_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Paths seen and first seen per UTC day."""
    return X.new_paths_per_day(visit_log(spark, root))


def duplicate_visit_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows logged more than once, with their number of copies."""
    return X.duplicate_visit_report(visit_log(spark, root))


def user_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Visitor sessions split by gaps of more than thirty minutes."""
    checkpoint_root(spark)
    return S.user_sessions(visit_log(spark, root))


def landing_path_counts(spark: SparkSession, root: str) -> DataFrame:
    """Sessions starting on each std path."""
    checkpoint_root(spark)
    return S.landing_path_counts(visit_log(spark, root))


def visits_per_user_histogram(spark: SparkSession, root: str) -> DataFrame:
    """How many visitors made each number of visits."""
    return X.visits_per_user_histogram(visit_log(spark, root))


def top_users_by_visits(spark: SparkSession, root: str) -> DataFrame:
    """The twenty most active visitors."""
    return X.top_users_by_visits(visit_log(spark, root))


def path_dialect_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Raw and std hosts-per-path counts side by side."""
    return X.path_dialect_comparison(visit_log(spark, root))


def path_prefix_host_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct std hosts per path prefix at every depth."""
    return X.path_prefix_host_counts(visit_log(spark, root))


def param_host_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Distinct pages per (host, name), per name and overall."""
    return X.param_host_rollup(visit_log(spark, root))


def session_duration_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Sessions and visits per whole minute of session length."""
    checkpoint_root(spark)
    return S.session_duration_histogram(visit_log(spark, root))


# Visitors by the date of their first visit and the days from then to each date seen.
VISITOR_RETENTION_SQL = _P + f"""
, d AS (SELECT DISTINCT uid, {_DAY} AS day FROM p WHERE visitor AND ev IS NOT NULL)
, f AS (SELECT uid, min(day) AS cohort FROM d GROUP BY uid)
SELECT f.cohort, CAST(d.day - f.cohort AS INTEGER) AS days_later, count(*) AS visitors
FROM d JOIN f USING (uid) GROUP BY 1, 2
"""


def visitor_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many of each day's new visitors come back how many days later."""
    return X.visitor_retention(visit_log(spark, root))


# Moves between neighbouring hosts of a session.
HOST_TRANSITION_COUNTS_SQL = _P + _SESSIONS.replace("stripped END AS path", "std_host END AS host") + """
, d AS (SELECT DISTINCT uid, sid, ev, host FROM s WHERE host <> '')
, m AS (SELECT uid, lag(host) OVER (PARTITION BY uid, sid ORDER BY ev, host) AS from_host, host AS to_host FROM d)
SELECT from_host, to_host, count(*) AS moves, count(DISTINCT uid) AS visitors FROM m WHERE from_host <> to_host GROUP BY 1, 2
"""


def host_transition_counts(spark: SparkSession, root: str) -> DataFrame:
    """How often visitors move from one std host to another within a session."""
    checkpoint_root(spark)
    return S.host_transition_counts(visit_log(spark, root))


def _first_value(name: str) -> str:
    """SQL for the first non-empty value of a parameter in ``query``."""
    return f"""list_filter(list_transform(list_filter(string_split(query, '&'), lambda t: starts_with(t, '{name}=')),
                              lambda t: substr(t, {len(name) + 2})), lambda v: v <> '')[1]"""


# Sessions by the latest campaign link of their visitor up to their end.
CAMPAIGN_SESSIONS_SQL = _P + _SESSIONS + f"""
, u AS (SELECT uid, sid, max(ev) AS session_end, count(*) AS visits FROM s GROUP BY uid, sid)
, c AS (SELECT DISTINCT uid, ev, {_first_value("utm_source")} AS source, {_first_value("utm_medium")} AS medium,
               {_first_value("utm_campaign")} AS campaign
        FROM p WHERE visitor AND ev IS NOT NULL)
, k AS (SELECT * FROM c WHERE source IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY uid, ev ORDER BY source, medium NULLS LAST, campaign NULLS LAST) = 1)
SELECT k.source, k.medium, k.campaign, count(*) AS sessions, CAST(sum(u.visits) AS BIGINT) AS visits, count(DISTINCT u.uid) AS visitors
FROM u ASOF LEFT JOIN k ON u.uid = k.uid AND u.session_end >= k.ev GROUP BY 1, 2, 3
"""


def campaign_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions, visits and visitors that each advertising campaign brought."""
    return S.campaign_sessions(visit_log(spark, root))


def host_route_templates(spark: SparkSession, root: str) -> DataFrame:
    """The URL routes of each std host, with a wildcard for parts that take many values."""
    checkpoint_root(spark)
    return routes.host_route_templates(visit_log(spark, root))


def page_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Pages that the log holds under several spellings."""
    return routes.page_spelling_variants(visit_log(spark, root))


def shareable_visit_log(spark: SparkSession, root: str) -> DataFrame:
    """Write a copy of the visit log without names, exact times or rare pages, and return it.

    The key of the pseudonyms is taken from ``WEBLENS_PSEUDONYM_KEY``. Without it a new one is
    drawn and forgotten, so that the pseudonyms of two runs can't be matched.
    """
    out = scratch_path(spark, "shareable-log")
    key = os.environ.get("WEBLENS_PSEUDONYM_KEY") or secrets.token_hex(32)
    sharing.shareable_visits(visit_log(spark, root), key).write.parquet(out)
    return spark.read.parquet(out)
