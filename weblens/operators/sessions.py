"""Visitor sessions: runs of visits split by gaps of more than 30 minutes.

A plain window over each visitor's rows sends all rows of a visitor to one
task, and one crawler may own a large share of the log. Here the rows are
first aggregated into half-hour buckets per visitor. Two visits in one
bucket are at most 30 minutes apart, so a bucket never splits; the window
that decides where sessions break then runs over bucket summaries, whose
number per visitor is bounded by the time span of the log (48 per day), not
by the visitor's row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weblens.functions import eventtime as T
from weblens.functions import params as P
from weblens.functions import urls as U
from weblens.operators.urls import with_std_parts

GAP_SECONDS = 1800


def session_rows(log: DataFrame) -> DataFrame:
    """Rows with a visitor and an event time: ``uid, e, b, path``.

    ``path`` is the stripped std path, NULL for rows the std rules reject.
    """
    timed = log.select("uid", "url", T.event_epoch("ts").alias("e")).filter(
        T.is_visitor("uid") & F.col("e").isNotNull())
    rows = with_std_parts(timed).select(
        "uid", "e", F.when(~U.std_unreadable("url"), F.col("path")).alias("path"))
    return rows.withColumn("b", F.floor(F.col("e") / GAP_SECONDS))


def _bucket_paths(rows: DataFrame) -> DataFrame:
    """Per (uid, bucket, path): first and last time and visits.

    Both the session summaries and the distinct paths per session derive
    from this pre-aggregate. It is checkpointed (far smaller than the log),
    so the log is read, parsed and shuffled once, and the later stages
    restart from the checkpoint if an executor is lost.
    """
    return rows.groupBy("uid", "b", "path").agg(
        F.min("e").alias("first"), F.max("e").alias("last"), F.count(F.lit(1)).alias("visits")).checkpoint()


def _bucket_sessions(triples: DataFrame) -> DataFrame:
    """Per (uid, bucket): first/last time, visits, landing candidate and session number."""
    buckets = triples.groupBy("uid", "b").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("visits").alias("visits"),
        # Smallest (time, has-no-path, path): the earliest rows, those with a
        # path first, then the smallest path.
        F.min(F.struct(F.col("first").alias("e"), F.col("path").isNull().alias("no_path"), "path")).alias("lead"),
    )
    return _numbered(buckets)


def _numbered(buckets: DataFrame) -> DataFrame:
    """Add the session number of each (uid, bucket) within its visitor as ``sid``; ``new`` is 1 where a session starts."""
    w = Window.partitionBy("uid").orderBy("b")
    prev_last = F.lag("last").over(w)
    starts = buckets.withColumn(
        "new", (prev_last.isNull() | ((F.col("first") - prev_last) > GAP_SECONDS)).cast("int"))
    return starts.withColumn("sid", F.sum("new").over(w.rowsBetween(Window.unboundedPreceding, 0)))


def user_sessions(log: DataFrame) -> DataFrame:
    """One row per session: ``uid, session_start, session_end, visits, paths``."""
    triples = _bucket_paths(session_rows(log))
    buckets = _bucket_sessions(triples)
    sessions = buckets.groupBy("uid", "sid").agg(
        F.min("first").alias("start"), F.max("last").alias("end"), F.sum("visits").alias("visits"))
    paths = (triples.select("uid", "b", "path")
             .join(buckets.select("uid", "b", "sid"), ["uid", "b"])
             .groupBy("uid", "sid").agg(F.count_distinct("path").alias("paths")))
    return sessions.join(paths, ["uid", "sid"], "left").select(
        "uid",
        F.timestamp_seconds("start").alias("session_start"),
        F.timestamp_seconds("end").alias("session_end"),
        F.col("visits").cast("bigint").alias("visits"),
        F.coalesce("paths", F.lit(0)).cast("bigint").alias("paths"),
    )


def landing_path_counts(log: DataFrame) -> DataFrame:
    """Sessions per landing path: the smallest path among a session's rows
    at its start time; sessions whose first rows have no path are left out."""
    buckets = _bucket_sessions(_bucket_paths(session_rows(log)))
    first = buckets.filter(F.col("new") == 1).select(
        F.when(~F.col("lead.no_path"), F.col("lead.path")).alias("path"))
    return first.filter(F.col("path").isNotNull()).groupBy("path").agg(F.count(F.lit(1)).alias("sessions"))


def session_duration_histogram(log: DataFrame) -> DataFrame:
    """Sessions and their visits per whole minute of session length."""
    sessions = user_sessions(log)
    minutes = F.floor((F.unix_seconds("session_end") - F.unix_seconds("session_start")) / 60).cast("bigint")
    return sessions.groupBy(minutes.alias("minutes")).agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("visits").cast("bigint").alias("visits"))


def host_transition_counts(log: DataFrame) -> DataFrame:
    """``from_host, to_host, moves, visitors``: how often visitors go from one std host to another within a session.

    Moves within a half-hour bucket come from the bucket's own rows. For moves from
    one bucket to a later one, only the first and last host of each bucket meet, so
    no task orders all rows of a visitor.
    """
    timed = log.select("uid", "url", T.event_epoch("ts").alias("e")).filter(T.is_visitor("uid") & F.col("e").isNotNull())
    host = F.when(~U.std_unreadable("url") & (F.col("host") != ""), F.col("host"))
    steps = with_std_parts(timed).select("uid", "e", F.floor(F.col("e") / GAP_SECONDS).alias("b"), host.alias("host")).distinct().checkpoint()

    hosted = steps.filter("host IS NOT NULL")
    before = F.lag("host").over(Window.partitionBy("uid", "b").orderBy("e", "host"))
    inside = hosted.select("uid", before.alias("from_host"), F.col("host").alias("to_host"))

    place = F.when(F.col("host").isNotNull(), F.struct("e", "host"))
    buckets = _numbered(steps.groupBy("uid", "b").agg(
        F.min("e").alias("first"), F.max("e").alias("last"), F.min(place).alias("entry"), F.max(place).alias("leave")))
    earlier = Window.partitionBy("uid", "sid").orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    between = buckets.select("uid", F.last("leave.host", ignorenulls=True).over(earlier).alias("from_host"), F.col("entry.host").alias("to_host"))

    moves = inside.union(between).filter("from_host <> to_host").groupBy("from_host", "to_host", "uid").agg(F.count("*").alias("n"))
    return moves.groupBy("from_host", "to_host").agg(F.sum("n").alias("moves"), F.count("*").alias("visitors"))


def campaign_sessions(log: DataFrame) -> DataFrame:
    """``source, medium, campaign, sessions, visits, visitors``: each session credited to its visitor's latest campaign link.

    A link counts if its URL names a ``utm_source``. Sessions consist of whole half-hour
    buckets, so the latest link of each bucket is enough, and no task orders all rows
    of a visitor.
    """
    tokens = F.filter(P.query_tokens(U.raw_query("url")), P.is_key_value)

    def first_value(name: str) -> Column:
        values = F.transform(F.filter(tokens, lambda t: P.param_name(t) == name), P.param_value)
        return F.try_element_at(F.filter(values, lambda v: v != ""), F.lit(1))

    timed = log.select("uid", T.event_epoch("ts").alias("e"), *(first_value(f"utm_{name}").alias(name) for name in ("source", "medium", "campaign")))
    # The smallest of these is the latest link; at equal times the smallest names, missing ones last.
    link = F.struct((-F.col("e")).alias("age"), "source", F.col("medium").isNull().alias("no_medium"), "medium",
                    F.col("campaign").isNull().alias("no_campaign"), "campaign")
    buckets = timed.filter(T.is_visitor("uid") & F.col("e").isNotNull()).groupBy("uid", F.floor(F.col("e") / GAP_SECONDS).alias("b")).agg(
        F.min("e").alias("first"), F.max("e").alias("last"), F.count(F.lit(1)).alias("visits"),
        F.min(F.when(F.col("source").isNotNull(), link)).alias("link"))
    so_far = Window.partitionBy("uid").orderBy("b").rowsBetween(Window.unboundedPreceding, 0)
    credited = _numbered(buckets).withColumn("link", F.last("link", ignorenulls=True).over(so_far))
    sessions = credited.groupBy("uid", "sid").agg(F.sum("visits").alias("visits"), F.max_by("link", "b").alias("link"))
    names = ["source", "medium", "campaign"]
    by_visitor = sessions.select("uid", "visits", *(F.col(f"link.{name}") for name in names)).groupBy(*names, "uid").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("visits").alias("visits"))
    return by_visitor.groupBy(*names).agg(F.sum("sessions").alias("sessions"), F.sum("visits").alias("visits"), F.count(F.lit(1)).alias("visitors"))
