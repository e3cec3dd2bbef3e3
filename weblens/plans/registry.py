"""Queries joining the visit log with the host registry and bot labels.

The ``*_SQL`` constants state each result in plain SQL (DuckDB dialect) over
``visit_log``, ``host_registry`` and ``uid_labels`` tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weblens.operators import registry as R
from weblens.plans.visits import WITH_PARSED as _P
from weblens.session import checkpoint_root
from weblens.sources.tables import host_registry, uid_labels, visit_log

_REG = r"""
, reg_n AS (SELECT regexp_replace(lower(trim(host, ' ')), '\.$', '') AS nhost, * FROM host_registry)
, reg AS (SELECT nhost AS host, host_id, site_id, category, country, registered FROM (
    SELECT *, row_number() OVER (PARTITION BY nhost ORDER BY registered DESC, host_id DESC) AS rn FROM reg_n) x
  WHERE rn = 1)
"""

_LABELS = """
, lab AS (SELECT uid, is_bot, labeled_at, labeler FROM (
    SELECT *, row_number() OVER (PARTITION BY uid ORDER BY labeled_at DESC, is_bot DESC, labeler ASC NULLS LAST) AS rn
    FROM uid_labels) x
  WHERE rn = 1)
"""

# One current registration per normalised host.
HOST_REGISTRY_CURRENT_SQL = "WITH x AS (SELECT 1)" + _REG + "SELECT * FROM reg"

# One current label per uid.
UID_LABELS_CURRENT_SQL = "WITH x AS (SELECT 1)" + _LABELS + "SELECT * FROM lab"

_MATCHED = _P + _REG + """
, m AS (SELECT p.uid, p.std_host AS host, p.stripped AS path, reg.category, reg.site_id, reg.country
        FROM p JOIN reg ON p.std_host = reg.host WHERE NOT p.std_bad)
"""

# Distinct registered hosts per (category, path).
CATEGORY_PATH_HOST_COUNTS_SQL = _MATCHED + """
SELECT category, path, count(DISTINCT host) AS hosts FROM m GROUP BY 1, 2
"""

# Distinct registered sites per path.
SITE_PATH_COUNTS_SQL = _MATCHED + "SELECT path, count(DISTINCT site_id) AS sites FROM m GROUP BY 1"

# Visits, visitors and hosts per registered country.
COUNTRY_VISIT_COUNTS_SQL = _MATCHED + """
SELECT country, count(*) AS visits,
       count(DISTINCT CASE WHEN uid IS NOT NULL AND uid <> '' AND uid <> '-' THEN uid END) AS visitors,
       count(DISTINCT host) AS hosts
FROM m GROUP BY 1
"""

# Traffic to std hosts missing from the registry.
UNREGISTERED_HOST_VISITS_SQL = _P + _REG + """
SELECT std_host AS host, count(*) AS visits, count(DISTINCT CASE WHEN visitor THEN uid END) AS visitors
FROM p WHERE NOT std_bad AND std_host IS NOT NULL AND std_host <> ''
  AND std_host NOT IN (SELECT host FROM reg)
GROUP BY 1
"""

# Share of labelled visits made by bots, per std host.
BOT_VISIT_SHARE_BY_HOST_SQL = _P + _LABELS + """
SELECT std_host AS host, count(*) AS visits, count(lab.is_bot) AS labeled,
       count(*) FILTER (WHERE lab.is_bot) AS bots,
       CASE WHEN count(lab.is_bot) > 0
            THEN (count(*) FILTER (WHERE lab.is_bot))::DOUBLE / count(lab.is_bot) END AS bot_share
FROM p LEFT JOIN lab ON p.uid = lab.uid
WHERE NOT std_bad AND std_host IS NOT NULL
GROUP BY 1
"""


# Visits, labelled visits and bot visits per UTC hour.
HOURLY_BOT_SHARE_SQL = _P + _LABELS + """
SELECT make_timestamp((ev - ((ev % 3600) + 3600) % 3600) * 1000000) AS hour, count(*) AS visits,
       count(lab.is_bot) AS labeled, count(*) FILTER (WHERE lab.is_bot) AS bots,
       CASE WHEN count(lab.is_bot) > 0
            THEN (count(*) FILTER (WHERE lab.is_bot))::DOUBLE / count(lab.is_bot) END AS bot_share
FROM p LEFT JOIN lab ON p.uid = lab.uid
WHERE ev IS NOT NULL
GROUP BY 1
"""


def host_registry_current(spark: SparkSession, root: str) -> DataFrame:
    """One current registration per normalised host name."""
    return R.host_registry_current(host_registry(spark, root))


def uid_labels_current(spark: SparkSession, root: str) -> DataFrame:
    """One current bot label per visitor."""
    return R.uid_labels_current(uid_labels(spark, root))


def category_path_host_counts(spark: SparkSession, root: str) -> DataFrame:
    """Registered hosts per site category and std path."""
    return R.category_path_host_counts(visit_log(spark, root), host_registry(spark, root))


def site_path_counts(spark: SparkSession, root: str) -> DataFrame:
    """Registered sites per std path."""
    return R.site_path_counts(visit_log(spark, root), host_registry(spark, root))


def unregistered_host_visits(spark: SparkSession, root: str) -> DataFrame:
    """Visits and visitors of hosts missing from the registry."""
    return R.unregistered_host_visits(visit_log(spark, root), host_registry(spark, root))


def country_visit_counts(spark: SparkSession, root: str) -> DataFrame:
    """Visits, visitors and hosts per country of the registered host."""
    return R.country_visit_counts(visit_log(spark, root), host_registry(spark, root))


def bot_visit_share_by_host(spark: SparkSession, root: str) -> DataFrame:
    """Share of labelled visits made by bots, per std host."""
    return R.bot_visit_share_by_host(visit_log(spark, root), uid_labels(spark, root))


def hourly_bot_share(spark: SparkSession, root: str) -> DataFrame:
    """Bot share of labelled visits per UTC hour."""
    return R.hourly_bot_share(visit_log(spark, root), uid_labels(spark, root))


# Visits per day and category of the latest registration at or before each visit.
DAILY_CATEGORY_VISITS_SQL = _P + _REG + """
, given AS (SELECT nhost, registered, arg_max(coalesce(category, chr(0)), host_id) AS category FROM reg_n GROUP BY 1, 2)
, v AS (SELECT uid, std_host, visitor, make_timestamp(ev * 1000000) AS t FROM p
        WHERE NOT std_bad AND ev IS NOT NULL AND std_host IS NOT NULL)
SELECT CAST(v.t AS DATE) AS day, nullif(given.category, chr(0)) AS category, count(*) AS visits,
       count(DISTINCT CASE WHEN v.visitor THEN v.uid END) AS visitors
FROM v ASOF JOIN given ON v.std_host = given.nhost AND v.t >= given.registered
GROUP BY 1, 2
"""


def daily_category_visits(spark: SparkSession, root: str) -> DataFrame:
    """Daily visits and visitors per site category, by the registration in force at the time."""
    checkpoint_root(spark)
    return R.daily_category_visits(visit_log(spark, root), host_registry(spark, root))
