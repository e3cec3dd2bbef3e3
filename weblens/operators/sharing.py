"""A copy of the visit log that can be given away.

Visitors are named by a keyed hash, times are cut to days, and hosts and paths that few
visitors requested are hidden. The key reaches the tasks as the one row of a table, so
it stands in no expression, and with that in no plan, event log or output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblens.functions import eventtime as T
from weblens.operators.registry import spread_join
from weblens.operators.traffic import hosted_visits

LEAST_VISITORS = 5


def shareable_visits(log: DataFrame, key: str, least: int = LEAST_VISITORS) -> DataFrame:
    """``visitor, day, host, path``: one row for each visit that has a visitor, a time and a std host.

    A host is NULL if fewer than ``least`` visitors requested it, and a path if fewer
    did on its host. The same key gives the same pseudonyms again.
    """
    if not key:
        raise ValueError("an empty key would let anyone work out the pseudonyms")
    visits = hosted_visits(log).filter(T.is_visitor("uid") & (F.col("host") != "")).select(
        "uid", T.event_epoch("ts").alias("e"), "host", "path").filter("e IS NOT NULL")
    visits = visits.select("uid", T.utc_day("e").alias("day"), "host", F.struct("host", "path").alias("page"))
    seen = visits.select("page", "uid").distinct().checkpoint()  # used for pages and hosts
    pages = seen.groupBy("page").agg(F.count("*").alias("on_page"))
    hosts = seen.select("page.host", "uid").distinct().groupBy("host").agg(F.count("*").alias("on_host"))
    known = spread_join(pages.withColumn("host", F.col("page.host")), hosts, "host", "page").select(
        "page", F.when(F.col("on_host") >= least, F.col("host")).alias("shown_host"),
        F.when(F.col("on_page") >= least, F.col("page.path")).alias("shown_path"))
    rows = spread_join(visits, known, "page", "uid")
    # One row, so that joining it adds none.
    secret = F.broadcast(log.sparkSession.createDataFrame([(key,)], "secret STRING").select(F.sha2("secret", 256).alias("secret")))
    inner = F.sha2(F.concat("secret", "uid"), 256)
    return rows.join(secret).select(F.sha2(F.concat("secret", inner), 256).alias("visitor"), "day",
                                    F.col("shown_host").alias("host"), F.col("shown_path").alias("path"))
