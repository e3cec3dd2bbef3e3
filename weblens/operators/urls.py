"""Table transforms that add URL parts to any DataFrame with a URL column.

Each function takes a DataFrame and returns it with columns added or rows
filtered, so steps chain with ``DataFrame.transform``. All work is done by
built-in expressions (see :mod:`weblens.functions.urls`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblens.functions import urls as U


def split_urls_raw(df: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host``, ``path`` and ``query`` under the raw rules."""
    return df.withColumns({
        "host": U.raw_host(url),
        "path": U.raw_path(url),
        "query": U.raw_query(url),
    })


def extract_hosts(df: DataFrame, url: str = "url", out: str = "host") -> DataFrame:
    """Add the std host (lower case, no credentials, port or brackets)."""
    return df.withColumn(out, U.std_host(url))


def extract_paths(df: DataFrame, url: str = "url", out: str = "path") -> DataFrame:
    """Add the std path (no query, fragment or final ``;params``)."""
    return df.withColumn(out, U.std_path(url))


def with_std_parts(df: DataFrame, url: str = "url", host: str = "host", path: str = "path",
                   strip: bool = True) -> DataFrame:
    """Add the std host and the std path (slash-stripped by default).

    The parts are computed in stages (head and authority, then scheme, then
    the path) so that each regular expression runs once per row; a single
    nested expression would repeat the shared parts in its branches.
    """
    u = F.col(url)
    staged = df.withColumns({"_head": U.url_head(u), "_net": U.authority(u)})
    staged = staged.withColumn("_scheme", U.url_scheme(u, F.col("_head")))
    staged = staged.withColumn("_full", U.path_after_scheme("_head", "_scheme"))
    p = U.cut_params("_full", "_scheme")
    return staged.withColumns({
        host: U.host_of_authority("_net"),
        path: U.stripped(p) if strip else p,
    }).drop("_head", "_net", "_scheme", "_full")


def add_trailing_slash(df: DataFrame, path: str = "path", out: str = "slashed") -> DataFrame:
    """Add the slash-terminated form of a raw path."""
    return df.withColumn(out, U.slashed(path))


def strip_trailing_slashes(df: DataFrame, path: str = "path", out: str = "stripped") -> DataFrame:
    """Add the path with every trailing ``/`` removed."""
    return df.withColumn(out, U.stripped(path))


def page_keys(df: DataFrame, url: str = "url", out: str = "page") -> DataFrame:
    """Add the page identity: raw host directly followed by raw path."""
    return df.withColumn(out, U.raw_page(url))


def unreadable(dialect: str, url: str = "url"):
    """Condition that is true for rows the given rules cannot read."""
    if dialect == "raw":
        return F.col(url).isNull()
    if dialect == "std":
        return U.std_unreadable(url)
    raise ValueError(f"unknown URL rules: {dialect!r}")


def valid_urls(df: DataFrame, dialect: str = "raw", on_error: str = "skip", url: str = "url") -> DataFrame:
    """Keep rows the given rules can read.

    ``on_error="skip"`` drops the other rows (count them with
    :func:`weblens.operators.counts.log_counters`); ``on_error="fail"``
    stops the job at the first such row instead. The check sits in the
    filter condition so that it cannot be pruned away.
    """
    bad = unreadable(dialect, url)
    if on_error == "skip":
        return df.filter(~bad)
    if on_error == "fail":
        return df.filter(F.when(bad, F.raise_error(F.concat(
            F.lit(f"unreadable URL under {dialect} rules: "), F.coalesce(F.col(url), F.lit("NULL")))))
            .otherwise(F.lit(True)))
    raise ValueError(f"on_error must be 'skip' or 'fail', not {on_error!r}")


def with_query(df: DataFrame, url: str = "url") -> DataFrame:
    """Keep rows whose URL has a query component, an empty one included."""
    return df.filter(U.raw_query(url).isNotNull())


def quarantine_reason(url: str = "url"):
    """Why a row would stop a job: ``null_url``, ``unbalanced_bracket`` or NULL."""
    return (F.when(F.col(url).isNull(), F.lit("null_url"))
            .when(U.std_unreadable(url), F.lit("unbalanced_bracket")))
