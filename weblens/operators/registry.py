"""Reports that join the visit log with the host registry and bot labels.

The registry and the label table are reduced to one current row per key
with ``max_by``/``min_by`` aggregations (partial on each task, no window
over a key). Visits are pre-aggregated per (host, uid) before they meet the
registry or the labels, so the joins see one row per pair instead of one
per visit. Join strategy is left to the planner: a side found small at run
time is broadcast, a large one is sort-merge joined. Joins on the host deal
each host's rows to several places, so that a hub host does not fill one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weblens.functions import eventtime as T
from weblens.operators.traffic import hosted_visits


def normalized_host(host: str | Column = "host") -> Column:
    """Registry host made comparable to std hosts: spaces trimmed, lower
    case, one trailing ``.`` removed."""
    h = F.col(host) if isinstance(host, str) else host
    return F.regexp_replace(F.lower(F.trim(h)), r"\.\z", "")


def host_registry_current(registry: DataFrame) -> DataFrame:
    """One registration per normalised host: the latest, ties to the larger
    host_id."""
    latest = registry.groupBy(normalized_host("host").alias("host")).agg(
        F.max_by(F.struct("host_id", "site_id", "category", "country", "registered"),
                 F.struct("registered", "host_id")).alias("r"))
    return latest.select("host", "r.host_id", "r.site_id", "r.category", "r.country", "r.registered")


def uid_labels_current(labels: DataFrame) -> DataFrame:
    """One label per uid: the latest; among equal times ``true`` first, then
    labeler ascending with NULL last."""
    order = F.struct(
        (-F.unix_micros("labeled_at")).alias("t"),
        (~F.col("is_bot")).alias("not_bot"),
        F.col("labeler").isNull().alias("no_labeler"),
        F.col("labeler").alias("labeler"))
    latest = labels.groupBy("uid").agg(
        F.min_by(F.struct("is_bot", "labeled_at", "labeler"), order).alias("r"))
    return latest.select("uid", "r.is_bot", "r.labeled_at", "r.labeler")


def _host_paths(log: DataFrame) -> DataFrame:
    return hosted_visits(log).select("host", "path").distinct()


def _host_uid_visits(log: DataFrame) -> DataFrame:
    """Visits per (std host, uid): the pre-aggregate joined to other tables."""
    return hosted_visits(log).groupBy("host", "uid").agg(
        F.count(F.lit(1)).alias("n"))


def spread_join(rows: DataFrame, table: DataFrame, key: str, spread: str, parts: int = 16) -> DataFrame:
    """Inner join on ``key`` that deals the rows of each key to ``parts`` places.

    A hub host has a large share of all rows; a hash of ``spread`` says which
    copy of the table's row each of them meets. The table has one short row for
    each key, so the copies are cheap.
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(spread), F.lit(parts)).cast("int"))
    copies = table.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return dealt.join(copies, [key, "_part"]).drop("_part")


def category_path_host_counts(log: DataFrame, registry: DataFrame) -> DataFrame:
    """Distinct registered hosts per (category, stripped path)."""
    reg = host_registry_current(registry).select("host", "category")
    matched = spread_join(_host_paths(log), reg, "host", "path")
    return matched.groupBy("category", "path").agg(F.count(F.lit(1)).alias("hosts"))


def site_path_counts(log: DataFrame, registry: DataFrame) -> DataFrame:
    """Distinct registered sites per stripped path."""
    reg = host_registry_current(registry).select("host", "site_id")
    matched = spread_join(_host_paths(log), reg, "host", "path").select("site_id", "path").distinct()
    return matched.groupBy("path").agg(F.count(F.lit(1)).alias("sites"))


def unregistered_host_visits(log: DataFrame, registry: DataFrame) -> DataFrame:
    """Visits and visitors of std hosts that have no registration."""
    reg = host_registry_current(registry).select("host")
    hosts = _host_uid_visits(log).filter(F.col("host") != "").groupBy("host").agg(
        F.sum("n").alias("visits"), F.count(F.when(T.is_visitor("uid"), F.col("uid"))).alias("visitors"))
    return hosts.join(reg, "host", "left_anti")


def country_visit_counts(log: DataFrame, registry: DataFrame) -> DataFrame:
    """Visits, visitors and hosts per country of the registered host."""
    reg = host_registry_current(registry).select("host", "country")
    matched = spread_join(_host_uid_visits(log), reg, "host", "uid")
    return matched.groupBy("country").agg(
        F.sum("n").alias("visits"),
        F.count_distinct(F.when(T.is_visitor("uid"), F.col("uid"))).alias("visitors"),
        F.count_distinct("host").alias("hosts"))


def bot_visit_share_by_host(log: DataFrame, labels: DataFrame) -> DataFrame:
    """Per std host: visits, labelled visits, bot visits and the bot share."""
    current = uid_labels_current(labels).select("uid", "is_bot")
    joined = _host_uid_visits(log).join(current, "uid", "left")
    agg = joined.groupBy("host").agg(
        F.sum("n").alias("visits"),
        F.sum(F.when(F.col("is_bot").isNotNull(), F.col("n")).otherwise(0)).alias("labeled"),
        F.sum(F.when(F.col("is_bot"), F.col("n")).otherwise(0)).alias("bots"))
    return agg.select("host", "visits", "labeled", "bots",
                      F.when(F.col("labeled") > 0, F.col("bots") / F.col("labeled")).alias("bot_share"))


def hourly_bot_share(log: DataFrame, labels: DataFrame) -> DataFrame:
    """Per UTC hour of event time: visits, labelled visits, visits of
    visitors labelled as bots, and the bot share of labelled visits."""
    timed = log.select("uid", T.event_epoch("ts").alias("e")).filter(F.col("e").isNotNull())
    per_uid = timed.groupBy((F.col("e") - F.pmod("e", F.lit(3600))).alias("h"), "uid").agg(
        F.count(F.lit(1)).alias("n"))
    current = uid_labels_current(labels).select("uid", "is_bot")
    joined = per_uid.join(current, "uid", "left")
    agg = joined.groupBy("h").agg(
        F.sum("n").alias("visits"),
        F.sum(F.when(F.col("is_bot").isNotNull(), F.col("n")).otherwise(0)).alias("labeled"),
        F.sum(F.when(F.col("is_bot"), F.col("n")).otherwise(0)).alias("bots"))
    return agg.select(F.timestamp_seconds("h").alias("hour"), "visits", "labeled", "bots",
                      F.when(F.col("labeled") > 0, F.col("bots") / F.col("labeled")).alias("bot_share"))


def registrations_by_day(host_days: DataFrame, registry: DataFrame) -> DataFrame:
    """``host, day, known``: for each of ``host_days``, the registrations that may be in force on that day.

    These are the last one before the day and those of the day, in order of time.
    So a visit never meets more registrations than its host got on one day.
    """
    entry = F.struct("registered", "host_id", "category")
    given = registry.select(normalized_host("host").alias("host"), T.utc_day(F.unix_seconds("registered")).alias("day"), entry.alias("entry"))
    days = host_days.select("host", "day", F.lit(None).cast(given.schema["entry"].dataType).alias("entry")).union(given)
    # One row for each host and day; the window over a host is bounded by the time span and its registrations.
    days = days.groupBy("host", "day").agg(F.array_sort(F.collect_list("entry")).alias("today"), F.max("entry").alias("last"))
    before = F.max("last").over(Window.partitionBy("host").orderBy("day").rowsBetween(Window.unboundedPreceding, -1))
    known = F.concat(F.array_compact(F.array(before)), "today")
    return days.select("host", "day", known.alias("known")).filter(F.size("known") > 0)


def daily_category_visits(log: DataFrame, registry: DataFrame) -> DataFrame:
    """Visits and visitors per UTC day and site category, by the registration in force at the time of each visit."""
    rows = hosted_visits(log).select("host", "uid", T.event_epoch("ts").alias("e")).filter("e IS NOT NULL")
    rows = rows.groupBy("host", "uid", "e").agg(F.count("*").alias("n"))
    rows = rows.select(F.struct("host", T.utc_day("e").alias("day")).alias("host_day"), "uid", "e", "n").checkpoint()
    known = registrations_by_day(rows.select("host_day.*").distinct(), registry)
    known = known.select(F.struct("host", "day").alias("host_day"), "known")
    at = F.timestamp_seconds("e")
    in_force = F.get(F.reverse(F.filter("known", lambda r: r["registered"] <= at)), F.lit(0))
    counted = spread_join(rows, known, "host_day", "uid").select("host_day.day", in_force.alias("r"), "uid", "n").filter("r IS NOT NULL")
    counted = counted.groupBy("day", F.col("r.category").alias("category"), "uid").agg(F.sum("n").alias("n"))
    return counted.groupBy("day", "category").agg(
        F.sum("n").alias("visits"), F.count(F.when(T.is_visitor("uid"), F.col("uid"))).alias("visitors"))
