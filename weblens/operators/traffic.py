"""Traffic reports over the visit log: time, visitors, hosts, paths, params.

All reports start from :func:`std_visits`, the rows the std URL rules can
read with their std host and slash-stripped path. Distinct counts are
written either as ``distinct`` followed by a count (which lets a NULL key
count as one value) or as ``count_distinct`` (which ignores NULLs), chosen
by what each report counts. Both plan as partial aggregations, so a host or
visitor holding a large share of all rows is combined on every task before
any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weblens.functions import eventtime as T
from weblens.functions import params as P
from weblens.functions import urls as U
from weblens.functions.ranking import top_per_group
from weblens.operators.counts import path_host_counts, std_path_host_counts
from weblens.operators.urls import valid_urls, with_std_parts


def std_visits(log: DataFrame) -> DataFrame:
    """Rows the std rules read, with ``host`` (std) and ``path`` (stripped)."""
    return with_std_parts(valid_urls(log, "std"))


def hosted_visits(log: DataFrame) -> DataFrame:
    """The rows of :func:`std_visits` that have a host.

    The test is one pattern on the URL. ``host`` can't be NULL here, and saying
    so keeps NULL checks on it, with all its expressions, out of the scan's filter.
    """
    rows = with_std_parts(valid_urls(log, "std").filter(U.has_std_host("url")))
    return rows.withColumn("host", F.coalesce("host", F.lit("")))


def _visitor():
    return F.when(T.is_visitor("uid"), F.col("uid"))


# --------------------------------------------------------------- time

def hourly_visit_counts(log: DataFrame) -> DataFrame:
    """Visits and distinct visitors per UTC hour of event time."""
    timed = log.select("uid", T.event_epoch("ts").alias("e")).filter(F.col("e").isNotNull())
    hourly = timed.groupBy((F.col("e") - F.pmod("e", F.lit(3600))).alias("h")).agg(
        F.count(F.lit(1)).alias("visits"), F.count_distinct(_visitor()).alias("visitors"))
    return hourly.select(F.timestamp_seconds("h").alias("hour"), "visits", "visitors")


def path_first_last_seen(log: DataFrame) -> DataFrame:
    """First and last event time and visits of each stripped std path."""
    timed = std_visits(log).select("path", T.event_epoch("ts").alias("e")).filter(F.col("e").isNotNull())
    return timed.groupBy("path").agg(
        F.timestamp_seconds(F.min("e")).alias("first_seen"),
        F.timestamp_seconds(F.max("e")).alias("last_seen"),
        F.count(F.lit(1)).alias("visits"))


def new_paths_per_day(log: DataFrame) -> DataFrame:
    """Distinct stripped paths per UTC day and how many were first seen then."""
    timed = std_visits(log).select("path", T.event_epoch("ts").alias("e")).filter(F.col("e").isNotNull())
    day_paths = timed.select(T.utc_day("e").alias("day"), "path").distinct()
    seen = day_paths.groupBy("day").agg(F.count(F.lit(1)).alias("paths"))
    first = day_paths.groupBy("path").agg(F.min("day").alias("day")).groupBy("day").agg(
        F.count(F.lit(1)).alias("new_paths"))
    return seen.join(first, "day", "left").select(
        "day", "paths", F.coalesce("new_paths", F.lit(0)).cast("bigint").alias("new_paths"))


def daily_path_host_counts(log: DataFrame) -> DataFrame:
    """Distinct std hosts per stripped path and UTC day (NULL host counts)."""
    timed = std_visits(log).select("host", "path", T.event_epoch("ts").alias("e")).filter(F.col("e").isNotNull())
    triples = timed.select(T.utc_day("e").alias("day"), "path", "host").distinct()
    return triples.groupBy("day", "path").agg(F.count(F.lit(1)).alias("count"))


# ------------------------------------------------------------ visitors

def path_user_counts(log: DataFrame) -> DataFrame:
    """Distinct visitors and visits per stripped std path."""
    return std_visits(log).groupBy("path").agg(
        F.count_distinct(_visitor()).alias("visitors"), F.count(F.lit(1)).alias("visits"))


def visits_per_user(log: DataFrame) -> DataFrame:
    """Visits of each visitor (rows without a visitor left out)."""
    return log.filter(T.is_visitor("uid")).groupBy("uid").agg(F.count(F.lit(1)).alias("visits"))


def visits_per_user_histogram(log: DataFrame) -> DataFrame:
    """How many visitors made each number of visits."""
    return visits_per_user(log).groupBy("visits").agg(F.count(F.lit(1)).alias("visitors"))


def top_users_by_visits(log: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most active visitors, ties by uid in byte order.

    ``orderBy`` + ``limit`` plans as a per-task top-n merged once, so only
    ``n`` rows per task ever leave their task.
    """
    top = visits_per_user(log).orderBy(F.col("visits").desc(), F.col("uid").asc()).limit(n)
    w = Window.orderBy(F.col("visits").desc(), F.col("uid").asc())
    return top.select("uid", "visits", F.row_number().over(w).alias("rank"))


def duplicate_visit_report(log: DataFrame) -> DataFrame:
    """Rows logged more than once (uid, ts and url equal, NULLs equal)."""
    return (log.groupBy("uid", "ts", "url").agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") >= 2))


def visitor_retention(log: DataFrame) -> DataFrame:
    """Visitors by the UTC day of their first visit and the number of days after it."""
    days = log.filter(T.is_visitor("uid")).select("uid", T.utc_day(T.event_epoch("ts")).alias("day")).filter(
        F.col("day").isNotNull()).distinct()
    first = days.groupBy("uid").agg(F.min("day").alias("cohort"))
    return (days.join(first, "uid").groupBy("cohort", F.date_diff("day", "cohort").alias("days_later"))
            .agg(F.count(F.lit(1)).alias("visitors")))


# --------------------------------------------------------------- hosts

def host_visit_counts(log: DataFrame) -> DataFrame:
    """Visits, distinct visitors and distinct stripped paths per std host."""
    return hosted_visits(log).groupBy("host").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_distinct(_visitor()).alias("visitors"),
        F.count_distinct("path").alias("paths"))


def top_paths_per_host(log: DataFrame, n: int = 10) -> DataFrame:
    """Each std host's ``n`` most visited stripped paths, ties by path."""
    visits = hosted_visits(log).groupBy("host", "path").agg(
        F.count(F.lit(1)).alias("visits"))
    return top_per_group(visits, ["host"], [F.col("visits").desc(), F.col("path").asc()], n)


def host_case_variants(log: DataFrame) -> DataFrame:
    """Std hosts seen under two or more distinct raw host spellings."""
    rows = hosted_visits(log).select("host", U.raw_host("url").alias("raw"))
    return (rows.groupBy("host").agg(F.count_distinct("raw").alias("spellings"), F.count(F.lit(1)).alias("visits"))
            .filter(F.col("spellings") >= 2))


def scheme_counts(log: DataFrame) -> DataFrame:
    """Visits per lower-cased URL scheme (``''`` for none)."""
    return (valid_urls(log.select("url"), "raw").groupBy(U.url_scheme("url").alias("scheme"))
            .agg(F.count(F.lit(1)).alias("visits")))


def port_counts(log: DataFrame) -> DataFrame:
    """Visits and distinct non-NULL std hosts per explicit authority port."""
    rows = valid_urls(log.select("url"), "std").select(U.url_port("url").alias("port"), U.std_host("url").alias("host"))
    return rows.filter(F.col("port").isNotNull()).groupBy("port").agg(
        F.count(F.lit(1)).alias("visits"), F.count_distinct("host").alias("hosts"))


# --------------------------------------------------------------- paths

def path_depth_counts(log: DataFrame) -> DataFrame:
    """Distinct (std host, stripped path) pairs and visits per path depth."""
    rows = std_visits(log).select("host", "path", U.path_depth("path").alias("depth"))
    # A struct is never NULL, so pairs with a NULL host are counted too.
    return rows.groupBy("depth").agg(
        F.count_distinct(F.struct("host", "path")).alias("pairs"), F.count(F.lit(1)).alias("visits"))


def path_prefixes(path) -> F.Column:
    """Array of (prefix, depth) structs: ``''`` and every leading part run."""
    parts = F.filter(F.split(path, "/"), lambda s: s != "")
    return F.transform(
        F.sequence(F.lit(0), F.size(parts)),
        lambda k: F.struct(
            F.when(k == 0, F.lit("")).otherwise(F.concat(F.lit("/"), F.array_join(F.slice(parts, 1, k), "/")))
            .alias("prefix"),
            k.cast("int").alias("depth")))


def path_prefix_host_counts(log: DataFrame) -> DataFrame:
    """Distinct std hosts (NULL counts as one) per stripped path prefix."""
    pairs = std_visits(log).select("host", "path").distinct()
    exploded = pairs.select("host", F.explode(path_prefixes(F.col("path"))).alias("p")).select(
        "p.prefix", "p.depth", "host")
    return exploded.distinct().groupBy("prefix", "depth").agg(F.count(F.lit(1)).alias("hosts"))


def path_dialect_comparison(log: DataFrame) -> DataFrame:
    """Raw and std hosts-per-path counts side by side, matched on path text."""
    raw = path_host_counts(log).withColumnRenamed("count", "raw_count")
    std = std_path_host_counts(log).withColumnRenamed("count", "std_count")
    return raw.join(std, "path", "full_outer").select("path", "raw_count", "std_count")


# -------------------------------------------------------------- params

def _row_names(df: DataFrame) -> DataFrame:
    """Add ``names``: the distinct non-empty parameter names of the row."""
    return df.withColumn("query", U.raw_query("url")).filter(F.col("query").isNotNull()).withColumn(
        "names", P.name_set("query"))


def top_params_per_host(log: DataFrame, n: int = 10) -> DataFrame:
    """Each std host's ``n`` parameter names used in most visits."""
    rows = _row_names(hosted_visits(log).select("url", "host"))
    used = rows.select("host", F.explode("names").alias("param")).groupBy("host", "param").agg(
        F.count(F.lit(1)).alias("visits"))
    return top_per_group(used, ["host"], [F.col("visits").desc(), F.col("param").asc()], n)


def param_cooccurrence(log: DataFrame) -> DataFrame:
    """Distinct pages on which two different names share one query.

    Pairs are formed inside each row from its own name set, never across
    rows of a group.
    """
    rows = _row_names(valid_urls(log.select("url"), "raw")).select(U.raw_page("url").alias("page"), "names")
    pairs = rows.select(
        "page",
        F.explode(F.flatten(F.transform(
            "names", lambda a: F.transform(F.filter("names", lambda b: a < b),
                                           lambda b: F.struct(a.alias("name_a"), b.alias("name_b")))))).alias("pr"))
    return (pairs.select("page", "pr.name_a", "pr.name_b").distinct()
            .groupBy("name_a", "name_b").agg(F.count(F.lit(1)).alias("pages")))


def param_value_counts(log: DataFrame) -> DataFrame:
    """Uses and distinct values of each non-empty parameter name."""
    q = valid_urls(log.select("url"), "raw").select(U.raw_query("url").alias("query")).filter(
        F.col("query").isNotNull())
    tokens = q.select(F.explode(P.query_tokens("query")).alias("token")).filter(P.is_key_value("token"))
    named = tokens.select(P.param_name("token").alias("param"), P.param_value("token").alias("value")).filter(
        F.col("param") != "")
    return named.groupBy("param").agg(F.count(F.lit(1)).alias("uses"), F.count_distinct("value").alias("values"))


def param_name_case_conflicts(named_pairs: DataFrame) -> DataFrame:
    """Names differing only in case: lower form, spellings and reach.

    ``named_pairs`` holds distinct (page, param) pairs with non-empty names.
    """
    return (named_pairs.groupBy(F.lower("param").alias("name")).agg(
        F.array_sort(F.collect_set("param")).alias("variants"), F.count_distinct("page").alias("pages"))
        .filter(F.size("variants") >= 2))


def param_host_rollup(log: DataFrame) -> DataFrame:
    """Distinct pages per (std host, name), per name, and overall.

    One ``rollup`` over (param, host) yields all three levels in one job;
    ``grouping`` tells a rolled-up NULL from a real NULL host.
    """
    rows = _row_names(std_visits(log).select("url", "host")).select(
        "host", U.raw_page("url").alias("page"), F.explode("names").alias("param"))
    triples = rows.distinct()
    agg = triples.rollup("param", "host").agg(
        F.count_distinct("page").alias("pages"), F.grouping("param").alias("gp"), F.grouping("host").alias("gh"))
    level = (F.when(F.col("gp") == 1, F.lit("total")).when(F.col("gh") == 1, F.lit("param"))
             .otherwise(F.lit("host_param")))
    return agg.select(level.alias("level"), "host", "param", "pages")
