"""Reports and loads over collected log lines (``file, line_no, line``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblens.functions import eventtime as T
from weblens.functions import urls as U
from weblens.sources.logfiles import cut_fields


def tab_count(line: str = "line"):
    """Number of TAB characters in a line."""
    return F.length(line) - F.length(F.replace(F.col(line), F.lit("\t"), F.lit("")))


def log_line_quality(lines: DataFrame) -> DataFrame:
    """Per file: lines, and lines that are blank, short, have extra fields
    or a quoted url. Each line counts in at most one defect."""
    tabs = tab_count("line")
    url = F.get(F.split("line", "\t", 3), 2)
    blank = F.col("line").rlike(r"^ *\z")
    short = ~blank & (tabs < 2)
    quoted = (tabs == 2) & (F.length(url) >= 2) & url.startswith('"') & url.endswith('"')
    return lines.groupBy("file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(blank).alias("blank"),
        F.count_if(short).alias("short"),
        F.count_if(tabs > 2).alias("extra"),
        F.count_if(quoted).alias("quoted"))


def file_hour_epoch(file: str = "file"):
    """Epoch seconds of the UTC hour a file was collected for, read from a
    name like ``collect/yyyy-MM-dd/HH/...``; NULL for other names."""
    m = r"^collect/([0-9]{4}-[0-9]{2}-[0-9]{2})/([0-9]{2})/"
    day = F.try_to_date(F.regexp_extract(file, m, 1), "yyyy-MM-dd")
    hour = F.regexp_extract(file, m, 2).try_cast("int")
    return F.when(F.col(file).rlike(m) & (hour < 24), F.unix_date(day).cast("bigint") * 86400 + hour * 3600)


def late_row_report(lines: DataFrame) -> DataFrame:
    """Per file: timed lines, lines timed before the file's hour, and the
    largest such lag in seconds."""
    _, ts, _ = cut_fields("line")
    rows = lines.select("file", T.event_epoch(ts).alias("e"), file_hour_epoch("file").alias("h"))
    late = F.col("e") < F.col("h")
    return rows.groupBy("file").agg(
        F.count("e").alias("timed"),
        F.count_if(late).alias("late"),
        F.max(F.when(late, F.col("h") - F.col("e"))).alias("max_late_seconds"))


def parsed_visits(lines: DataFrame) -> DataFrame:
    """Lines with at least two TABs as visit rows keyed by file and line:
    fields as cut, event time, and raw host, path and query."""
    uid, ts, url = cut_fields("line")
    cut = lines.select("file", "line_no", uid.alias("uid"), ts.alias("ts"), url.alias("url"))
    return cut.filter(F.col("url").isNotNull()).select(
        "file", "line_no", "uid", "ts", "url",
        T.event_time("ts").alias("event_time"),
        U.raw_host("url").alias("host"), U.raw_path("url").alias("path"), U.raw_query("url").alias("query"))


def bad_lines(lines: DataFrame) -> DataFrame:
    """Lines with fewer than two TABs: ``file, line_no, text``."""
    return lines.filter(tab_count("line") < 2).select("file", "line_no", F.col("line").alias("text"))
