"""Queries over collected log lines and the text outputs of the jobs.

The ``*_SQL`` constants state results in plain SQL (DuckDB dialect) over
``log_lines`` and ``visit_log`` tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblens.operators import counts as C
from weblens.operators import lines as L
from weblens.plans.visits import WITH_PARSED as _P
from weblens.session import scratch_path
from weblens.sources import textio
from weblens.sources.logfiles import cut_log_lines, parse_tsv_lines, read_lines
from weblens.sources.tables import log_lines, visit_log

_TAB = "chr(9)"

# Lines cut at their first two TABs.
READ_LOG_TEXT_SQL = f"""
SELECT file, line_no, split_part(line, {_TAB}, 1) AS uid,
       CASE WHEN strpos(line, {_TAB}) > 0 THEN split_part(line, {_TAB}, 2) END AS ts,
       CASE WHEN regexp_matches(line, '^[^\\t]*\\t[^\\t]*\\t')
            THEN regexp_extract(line, '(?s)^[^\\t]*\\t[^\\t]*\\t(.*)$', 1) END AS url
FROM log_lines
"""

_UNQUOTE = """CASE WHEN {f} IS NULL OR {f} = '' THEN NULL
     WHEN length({f}) >= 2 AND starts_with({f}, '"') AND ends_with({f}, '"') THEN substr({f}, 2, length({f}) - 2)
     ELSE {f} END"""

# Lines parsed as headerless TSV with the declared schema.
READ_LOG_TSV_SQL = f"""
WITH l AS (SELECT file, line_no, string_split(line, {_TAB}) AS f FROM log_lines WHERE line <> '')
SELECT file, line_no, {_UNQUOTE.format(f='f[1]')} AS uid, {_UNQUOTE.format(f='f[2]')} AS ts,
       {_UNQUOTE.format(f='f[3]')} AS url
FROM l
"""

# Lines per file by defect.
LOG_LINE_QUALITY_SQL = f"""
WITH l AS (SELECT file, line, length(line) - length(replace(line, {_TAB}, '')) AS tabs,
                  regexp_full_match(line, ' *') AS blank,
                  regexp_extract(line, '(?s)^[^\\t]*\\t[^\\t]*\\t(.*)$', 1) AS u FROM log_lines)
SELECT file, count(*) AS lines, count(*) FILTER (WHERE blank) AS blank,
       count(*) FILTER (WHERE NOT blank AND tabs < 2) AS short,
       count(*) FILTER (WHERE tabs > 2) AS extra,
       count(*) FILTER (WHERE tabs = 2 AND length(u) >= 2 AND starts_with(u, '"') AND ends_with(u, '"')) AS quoted
FROM l GROUP BY file
"""

# Lines timed before the hour their file was collected for.
LATE_ROW_REPORT_SQL = f"""
WITH l AS (
  SELECT file, CASE WHEN strpos(line, {_TAB}) > 0 THEN split_part(line, {_TAB}, 2) END AS ts,
         CASE WHEN regexp_matches(file, '^collect/[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}/[0-9]{{2}}/')
              THEN CAST(epoch(try_strptime(regexp_extract(file, '^collect/([0-9-]+)/([0-9]{{2}})/', 1) || ' '
                   || regexp_extract(file, '^collect/([0-9-]+)/([0-9]{{2}})/', 2), '%Y-%m-%d %H')) AS BIGINT) END AS h
  FROM log_lines),
e AS (SELECT file, h,
  CASE WHEN regexp_full_match(ts, '[0-9]{{1,10}}') THEN CAST(ts AS BIGINT)
       WHEN regexp_full_match(ts, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
         OR regexp_full_match(ts, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z')
       THEN CAST(epoch(try_strptime(substr(ts, 1, 10) || ' ' || substr(ts, 12, 8), '%Y-%m-%d %H:%M:%S')) AS BIGINT)
  END AS ev FROM l)
SELECT file, count(ev) AS timed, count(*) FILTER (WHERE ev < h) AS late,
       max(CASE WHEN ev < h THEN h - ev END) AS max_late_seconds
FROM e GROUP BY file
"""

# Distinct raw host TAB slashed path lines.
WRITE_PAIR_TABLE_SQL = _P + """
SELECT DISTINCT raw_host || chr(9) || slashed AS line FROM p WHERE url IS NOT NULL
"""

# The stored pair table read back and split at the first TAB.
READ_PAIR_TABLE_SQL = _P + """
SELECT split_part(l, chr(9), 1) AS host, substr(l, strpos(l, chr(9)) + 1) AS path
FROM (SELECT DISTINCT raw_host || chr(9) || slashed AS l FROM p WHERE url IS NOT NULL) t
"""

# Hosts-per-path count lines in ascending byte order of path.
WRITE_COUNTS_TEXT_SQL = _P + """
SELECT row_number() OVER (ORDER BY path) AS pos, path || chr(9) || CAST(count AS VARCHAR) AS line
FROM (SELECT slashed AS path, count(*) AS count
      FROM (SELECT DISTINCT raw_host, slashed FROM p WHERE url IS NOT NULL) d GROUP BY 1) c
"""

# Every line with its place in the log of its file's day.
DAILY_TEXT_LOGS_SQL = """
SELECT day, row_number() OVER (PARTITION BY day ORDER BY file, line_no) AS pos, line
FROM (SELECT CAST(substr(file, 9, 10) AS DATE) AS day, file, line_no, line FROM log_lines) l
"""


def read_log_text(spark: SparkSession, root: str) -> DataFrame:
    """Every collected line cut at its first two TABs."""
    return cut_log_lines(log_lines(spark, root))


def read_log_tsv(spark: SparkSession, root: str) -> DataFrame:
    """Every collected line parsed as headerless TSV with the declared schema."""
    return parse_tsv_lines(log_lines(spark, root))


def log_line_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per collected file, counts of lines by defect."""
    return L.log_line_quality(log_lines(spark, root))


def late_row_report(spark: SparkSession, root: str) -> DataFrame:
    """Per collected file, lines timed before the file's hour."""
    return L.late_row_report(log_lines(spark, root))


def write_pair_table(spark: SparkSession, root: str) -> DataFrame:
    """Write the raw pair table as text and return its lines as read back."""
    out = scratch_path(spark, "pair-table")
    textio.write_pair_table(C.distinct_host_paths(visit_log(spark, root)), out, "host", "path")
    return read_lines(spark, f"{out}/part*").select(F.col("value").alias("line"))


def read_pair_table(spark: SparkSession, root: str) -> DataFrame:
    """Write the raw pair table, then read it back into two columns."""
    out = scratch_path(spark, "pair-table")
    textio.write_pair_table(C.distinct_host_paths(visit_log(spark, root)), out, "host", "path")
    return textio.read_pair_table(spark, out, ("host", "path"))


def write_counts_text(spark: SparkSession, root: str) -> DataFrame:
    """Write hosts-per-path counts as sorted text; return the lines in order."""
    out = scratch_path(spark, "path-counts")
    textio.write_counts_text(C.path_host_counts(visit_log(spark, root)), out, "path")
    return textio.read_lines_in_order(spark, out)


def write_ranked_tsv(spark: SparkSession, root: str) -> DataFrame:
    """Write the ranked std hosts-per-path result as TSV; return its lines."""
    out = scratch_path(spark, "ranked-tsv")
    textio.write_ranked_tsv(C.ranked_path_host_counts(visit_log(spark, root)), out)
    return textio.read_lines_in_order(spark, out)


def daily_text_logs(spark: SparkSession, root: str) -> DataFrame:
    """Merge the collected files into one text log for each day; return the lines read back from the logs."""
    out = scratch_path(spark, "daily-logs")
    day = F.regexp_extract("file", "^collect/([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1).cast("date")
    textio.write_daily_logs(log_lines(spark, root).withColumn("day", day), out)
    return textio.read_daily_logs(spark, out)
