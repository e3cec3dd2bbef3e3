"""The counting pipelines: hosts per path, pages per parameter, ranked paths.

Every pipeline removes duplicates before it counts, so the results are
counts of distinct things, not visits. ``distinct`` is planned as a partial
aggregation on each task followed by a hash shuffle of the distinct pairs,
and the per-key count again aggregates partially before its shuffle: a hot
host or path therefore never concentrates raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weblens.functions import params as P
from weblens.functions import urls as U
from weblens.functions.ranking import with_position
from weblens.operators.urls import valid_urls, with_std_parts



# ------------------------------------------------------------ generic steps

def count_by_key(df: DataFrame, key: str | Column, name: str = "count") -> DataFrame:
    """Rows per key, NULL keys included."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def count_non_null_by_key(df: DataFrame, key: str, name: str = "count") -> DataFrame:
    """Non-NULL key values per key: the NULL group, if any, reports 0."""
    return df.groupBy(key).agg(F.count(F.col(key)).alias(name))


def sort_by_key(df: DataFrame, key: str, name: str = "pos") -> DataFrame:
    """Rows in ascending byte order of ``key`` with their 1-based position."""
    return with_position(df, [F.col(key).asc()], name)


def rank_by_count(df: DataFrame, key: str, count: str = "count", name: str = "pos") -> DataFrame:
    """Rows by descending count, ties by ascending key, with positions."""
    return with_position(df, [F.col(count).desc(), F.col(key).asc()], name)


# ----------------------------------------------------- hosts per raw path

def raw_host_paths(log: DataFrame, on_error: str = "skip") -> DataFrame:
    """``host, path`` of every readable row: raw host and slashed raw path."""
    return valid_urls(log.select("url"), "raw", on_error).select(
        U.raw_host("url").alias("host"), U.slashed(U.raw_path("url")).alias("path"))


def distinct_host_paths(log: DataFrame, on_error: str = "skip") -> DataFrame:
    """Distinct (raw host, slashed path) pairs: the pair table of the job."""
    return raw_host_paths(log, on_error).distinct()


def path_host_counts(log: DataFrame, on_error: str = "skip") -> DataFrame:
    """Distinct raw hosts per slashed raw path: ``path, count``."""
    return count_by_key(distinct_host_paths(log, on_error), "path")


# ---------------------------------------------------- hosts per std path

def std_host_paths(log: DataFrame, on_error: str = "skip") -> DataFrame:
    """``host, path`` of every row the std rules read: std host (may be
    NULL) and slash-stripped std path."""
    return with_std_parts(valid_urls(log.select("url"), "std", on_error)).select("host", "path")


def distinct_host_paths_std(log: DataFrame, on_error: str = "skip") -> DataFrame:
    """Distinct (std host, stripped path) pairs; NULL hosts equal each other."""
    return std_host_paths(log, on_error).distinct()


def std_path_host_counts(log: DataFrame, on_error: str = "skip") -> DataFrame:
    """Distinct std hosts per stripped path, a NULL host counting as one."""
    return count_by_key(distinct_host_paths_std(log, on_error), "path")


def ranked_path_host_counts(log: DataFrame, on_error: str = "skip") -> DataFrame:
    """``path, count, pos``: std hosts per stripped path, most widespread
    first, ties by path in byte order."""
    return rank_by_count(std_path_host_counts(log, on_error), "path")


# ------------------------------------------------ pages per parameter name

def page_params(log: DataFrame, on_error: str = "skip") -> DataFrame:
    """``page, param`` for every parameter name of every row with a query.

    Names are de-duplicated inside each row before the explode, so a name
    repeated in one query leaves the row once.
    """
    rows = valid_urls(log.select("url"), "raw", on_error).select(
        U.raw_page("url").alias("page"), U.raw_query("url").alias("query"))
    names = F.array_distinct(F.transform(F.filter(P.query_tokens("query"), P.is_key_value), P.param_name))
    return rows.filter(F.col("query").isNotNull()).select("page", F.explode(names).alias("param"))


def distinct_page_params(log: DataFrame, on_error: str = "skip") -> DataFrame:
    """Distinct (page, name) pairs, empty names included."""
    return page_params(log, on_error).distinct()


def named_page_params(log: DataFrame, on_error: str = "skip") -> DataFrame:
    """Distinct (page, name) pairs with a non-empty name."""
    return page_params(log, on_error).filter(F.col("param") != "").distinct()


def param_page_counts(log: DataFrame, on_error: str = "skip") -> DataFrame:
    """Distinct pages per non-empty parameter name: ``param, count``."""
    return count_by_key(named_page_params(log, on_error), "param")


# ------------------------------------------------------------- counters

def log_counters(log: DataFrame) -> DataFrame:
    """One row of data-quality counters over every row, repeats included.

    ``skipped_urls``: NULL url (the only rows the raw rules reject);
    ``skipped_std``: rows the std rules reject; ``no_query``: non-NULL url
    without a raw query.
    """
    url = F.col("url")
    return log.select("url").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(url.isNull()).alias("skipped_urls"),
        F.count_if(U.std_unreadable(url)).alias("skipped_std"),
        F.count_if(url.isNotNull() & U.raw_query(url).isNull()).alias("no_query"),
    )
