"""File-to-file jobs over collected log lines, one-shot and incremental.

``path_host_counts_job`` and ``param_page_counts_job`` write a pair table
(``unique_urls``) and sorted counts as unquoted text; the ranked job writes
TSV with CSV quoting. The distinct pairs are stored once as Parquet and both
text outputs are made from that copy, so the log is scanned once and the
counts never depend on re-splitting text that may hold TABs.

Counters (skipped lines, lines without a query) are gathered in the same
single scan: such lines travel through the pair aggregation as marker
groups with NULL pair columns, so their counts arrive with the stored pairs
and are written as a one-row table ``counters`` beside the outputs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weblens.functions import eventtime as T
from weblens.functions import params as P
from weblens.functions import urls as U
from weblens.operators import counts as C
from weblens.operators import lines as L
from weblens.operators.urls import with_std_parts
from weblens.session import scratch_path
from weblens.sources import runs, textio
from weblens.sources.logfiles import cut_log_lines, parse_tsv_lines
from weblens.plans.lines import READ_LOG_TEXT_SQL, READ_LOG_TSV_SQL
from weblens.plans.visits import PARSED_VISITS_SQL
from weblens.sources.tables import log_lines

_CUT = "WITH p AS (" + PARSED_VISITS_SQL.replace("FROM visit_log", "FROM (" + READ_LOG_TEXT_SQL + ") cut") + ")\n"
_TSV = "WITH p AS (" + PARSED_VISITS_SQL.replace("FROM visit_log", "FROM (" + READ_LOG_TSV_SQL + ") tsv") + ")\n"

# Distinct raw hosts per slashed path from the collected lines.
PATH_HOST_COUNTS_JOB_SQL = _CUT + """
SELECT slashed AS path, count(*) AS count
FROM (SELECT DISTINCT raw_host, slashed FROM p WHERE url IS NOT NULL) d GROUP BY 1
"""

# Distinct pages per non-empty parameter name from the collected lines.
PARAM_PAGE_COUNTS_JOB_SQL = _CUT + """
SELECT param, count(*) AS count FROM (
  SELECT DISTINCT page, split_part(token, '=', 1) AS param
  FROM (SELECT page, unnest(string_split(query, '&')) AS token FROM p WHERE url IS NOT NULL AND query IS NOT NULL) t
  WHERE contains(token, '=') AND token <> '=') n
WHERE param <> '' GROUP BY 1
"""

# Ranked std hosts per stripped path from lines read as TSV.
RANKED_PATH_HOST_COUNTS_JOB_SQL = _TSV + """
SELECT path, count, row_number() OVER (ORDER BY count DESC, path) AS pos
FROM (SELECT stripped AS path, count(*) AS count
      FROM (SELECT DISTINCT std_host, stripped FROM p WHERE NOT std_bad) d GROUP BY 1) c
"""

# Every line with a url as a visit row keyed by file and line.
INGEST_LOG_LINES_SQL = "WITH p AS (" + PARSED_VISITS_SQL.replace(
    "SELECT uid, ts, url,", "SELECT file, line_no, uid, ts, url,").replace(
    "FROM visit_log", "FROM (" + READ_LOG_TEXT_SQL + ") cut") + ")\n" + """
SELECT file, line_no, uid, ts, url, make_timestamp(ev * 1000000) AS event_time,
       raw_host AS host, raw_path AS path, query
FROM p WHERE url IS NOT NULL
"""


@dataclass
class JobResult:
    """Output of a job: its result rows and its counters."""

    rows: DataFrame
    counters: dict[str, int] = field(default_factory=dict)


def _write_counters(spark: SparkSession, counters: dict[str, int], path: str) -> None:
    spark.createDataFrame([tuple(counters.values())], ", ".join(f"{k} BIGINT" for k in counters)).coalesce(1) \
        .write.mode("errorifexists").json(path)


def _store_pairs(spark: SparkSession, keyed: DataFrame, cols: list[str], out: str) -> tuple[DataFrame, dict]:
    """Aggregate (pair, marker) rows once, store them, and split the stored
    table into the distinct pairs and the marker counts."""
    stored = f"{out}/_pairs"
    keyed.groupBy(*cols, "marker").agg(F.count(F.lit(1)).alias("n")).write.mode("errorifexists").parquet(stored)
    table = spark.read.schema(keyed.select(*cols, "marker").schema.add("n", "long")).parquet(stored)
    # At most one row per marker kind.
    counters = {r.marker: int(r.n) for r in table.filter(F.col("marker").isNotNull()).collect()}
    return table.filter(F.col("marker").isNull()).select(*cols), counters


def _only_when_clean(marker: Column, value: Column) -> Column:
    return F.when(marker.isNull(), value)


def run_path_host_counts_job(spark: SparkSession, lines: DataFrame, out: str) -> JobResult:
    """Distinct raw hosts per slashed raw path, from log lines to text.

    Writes ``<out>/unique_urls`` (host TAB path), ``<out>/path_counts``
    (path TAB count, ascending byte order of path) and ``<out>/counters``.
    Lines without a url are skipped and counted as ``skipped_urls``.
    """
    url = F.col("url")
    marker = F.when(url.isNull(), F.lit("skipped_urls"))
    keyed = cut_log_lines(lines).select("url").select(
        _only_when_clean(marker, U.raw_host(url)).alias("host"),
        _only_when_clean(marker, U.slashed(U.raw_path(url))).alias("path"),
        marker.alias("marker"))
    pairs, found = _store_pairs(spark, keyed, ["host", "path"], out)
    counters = {"skipped_urls": found.get("skipped_urls", 0)}
    textio.write_pair_table(pairs, f"{out}/unique_urls", "host", "path")
    textio.write_counts_text(C.count_by_key(pairs, "path"), f"{out}/path_counts", "path")
    _write_counters(spark, counters, f"{out}/counters")
    return JobResult(textio.read_counts_text(spark, f"{out}/path_counts", "path"), counters)


def run_param_page_counts_job(spark: SparkSession, lines: DataFrame, out: str) -> JobResult:
    """Distinct pages per parameter name, from log lines to text.

    Writes ``<out>/unique_urls`` (page TAB name, empty names included),
    ``<out>/param_counts`` (name TAB count for non-empty names, ascending
    byte order) and ``<out>/counters`` (``skipped_urls``, ``no_query``).
    """
    url, query = F.col("url"), U.raw_query(F.col("url"))
    marker = F.when(url.isNull(), F.lit("skipped_urls")).when(query.isNull(), F.lit("no_query"))
    names = F.array_distinct(F.transform(F.filter(P.query_tokens(query), P.is_key_value), P.param_name))
    keyed = cut_log_lines(lines).select("url").select(
        _only_when_clean(marker, U.raw_page(url)).alias("page"),
        F.explode(F.when(marker.isNull(), names).otherwise(F.array(F.lit(None).cast("string")))).alias("param"),
        marker.alias("marker"))
    pairs, found = _store_pairs(spark, keyed, ["page", "param"], out)
    counters = {"skipped_urls": found.get("skipped_urls", 0), "no_query": found.get("no_query", 0)}
    textio.write_pair_table(pairs, f"{out}/unique_urls", "page", "param")
    named = pairs.filter(F.col("param") != "")
    textio.write_counts_text(C.count_by_key(named, "param"), f"{out}/param_counts", "param")
    _write_counters(spark, counters, f"{out}/counters")
    return JobResult(textio.read_counts_text(spark, f"{out}/param_counts", "param"), counters)


def run_ranked_path_host_counts_job(spark: SparkSession, lines: DataFrame, out: str) -> JobResult:
    """Std hosts per stripped std path, ranked, from TSV log lines to TSV.

    Lines are parsed with the declared schema; rows the std rules cannot
    read are skipped and counted as ``skipped``. Writes ``<out>/ranked``
    (path TAB count in rank order) and ``<out>/counters``.
    """
    marker = F.when(U.std_unreadable("url"), F.lit("skipped"))
    parts = with_std_parts(parse_tsv_lines(lines).select("url"))
    keyed = parts.select(
        _only_when_clean(marker, F.col("host")).alias("host"),
        _only_when_clean(marker, F.col("path")).alias("path"),
        marker.alias("marker"))
    pairs, found = _store_pairs(spark, keyed, ["host", "path"], out)
    counters = {"skipped": found.get("skipped", 0)}
    ranked = C.rank_by_count(C.count_by_key(pairs, "path"), "path")
    textio.write_ranked_tsv(ranked, f"{out}/ranked")
    _write_counters(spark, counters, f"{out}/counters")
    return JobResult(ranked, counters)


def path_host_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the hosts-per-path job over the stored log lines into a fresh
    folder and return the counts it wrote."""
    out = scratch_path(spark, "path-host-counts-job")
    return run_path_host_counts_job(spark, log_lines(spark, root), out).rows


def param_page_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the pages-per-parameter job over the stored log lines."""
    out = scratch_path(spark, "param-page-counts-job")
    return run_param_page_counts_job(spark, log_lines(spark, root), out).rows


def ranked_path_host_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the ranked std hosts-per-path job over the stored log lines."""
    out = scratch_path(spark, "ranked-path-host-counts-job")
    return run_ranked_path_host_counts_job(spark, log_lines(spark, root), out).rows


# ------------------------------------------------------------- ingest

def ingest_lines(spark: SparkSession, lines: DataFrame, target: str) -> int:
    """Load the lines not loaded before; return how many files they are from.

    They go to a visits table, stored by UTC day of event time, and bad
    lines to a quarantine. Lines loaded by a committed run are skipped, and a
    stopped run is done again, so there is one row for each line at all times.
    """
    run, files, batch = runs.take_files(spark, lines, target)
    if files:
        visits = L.parsed_visits(batch).withColumn("day", T.utc_day(F.unix_seconds("event_time")))
        (visits.hint("rebalance", "day").write.mode("overwrite").partitionBy("day")
         .parquet(f"{target}/visits/run={run}"))
        L.bad_lines(batch).write.mode("overwrite").parquet(f"{target}/quarantine/run={run}")
        runs.commit(spark, target, run)
    return files


_VISITS_TABLE = ("line_no BIGINT, uid STRING, ts STRING, url STRING, event_time TIMESTAMP, "
                 "host STRING, path STRING, query STRING, file STRING, day DATE")
_QUARANTINE_TABLE = "file STRING, line_no BIGINT, text STRING"


def ingested_visits(spark: SparkSession, target: str) -> DataFrame:
    """All visits loaded into ``target``."""
    return runs.committed(spark, target, "visits", _VISITS_TABLE)


def quarantined_lines(spark: SparkSession, target: str) -> DataFrame:
    """All bad lines found by loads into ``target``."""
    return runs.committed(spark, target, "quarantine", _QUARANTINE_TABLE)


def ingest_log_lines(spark: SparkSession, root: str) -> DataFrame:
    """Load all stored log lines into a fresh visits table and return it."""
    target = scratch_path(spark, "ingest")
    ingest_lines(spark, log_lines(spark, root), target)
    return ingested_visits(spark, target).select(
        "file", "line_no", "uid", "ts", "url", "event_time", "host", "path", "query")
