"""Streaming queries run over the stored visit log as it arrives.

Each query treats the visit-log file(s) under ``root`` as the arriving
stream, runs until everything available is processed (``availableNow``)
with its checkpoint and output in fresh folders under the shared
checkpoint root, and returns the published result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weblens.plans.visits import LOG_COUNTERS_SQL as _COUNTERS_SQL
from weblens.plans.visits import WITH_PARSED as _P
from weblens.plans.visits import PARAM_PAGE_COUNTS_SQL, PATH_HOST_COUNTS_SQL, RANKED_PATH_HOST_COUNTS_SQL
from weblens.session import scratch_path
from weblens.streaming import counts as S
from weblens.streaming import scans

# After the whole log has arrived the streams equal the batch results.
STREAMING_PATH_HOST_COUNTS_SQL = PATH_HOST_COUNTS_SQL
STREAMING_PARAM_PAGE_COUNTS_SQL = PARAM_PAGE_COUNTS_SQL
STREAMING_RANKED_PATH_HOST_COUNTS_SQL = RANKED_PATH_HOST_COUNTS_SQL
STREAMING_LOG_COUNTERS_SQL = "SELECT skipped_urls, skipped_std, no_query, rows FROM (" + _COUNTERS_SQL + ") c"
STREAMING_VISIT_DEDUP_SQL = "SELECT DISTINCT uid, ts, url FROM visit_log"
STREAMING_SCAN_ALERTS_SQL = _P + """
SELECT uid, stripped AS path FROM p WHERE visitor AND NOT std_bad AND std_host <> '' AND stripped <> ''
GROUP BY uid, stripped HAVING count(DISTINCT std_host) >= 10
"""

FILES_PER_BATCH = 1000


def _run(spark: SparkSession, root: str, name: str, start) -> str:
    base = scratch_path(spark, name)
    # As a glob, the path may name one file or a folder of them.
    stream = S.visit_stream(spark, f"{root.rstrip('/')}/{{visit_log.parquet}}", max_files_per_trigger=FILES_PER_BATCH)
    query = start(stream, f"{base}/checkpoint", f"{base}/output")
    query.awaitTermination()
    return f"{base}/output"


def streaming_path_host_counts(spark: SparkSession, root: str) -> DataFrame:
    """Hosts-per-path counts kept current over the arriving visit log."""
    return S.read_path_host_counts(spark, _run(spark, root, "stream-path-hosts", S.start_path_host_counts))


def streaming_param_page_counts(spark: SparkSession, root: str) -> DataFrame:
    """Pages-per-parameter counts kept current over the arriving visit log."""
    return S.read_param_page_counts(spark, _run(spark, root, "stream-param-pages", S.start_param_page_counts))


def streaming_ranked_path_host_counts(spark: SparkSession, root: str) -> DataFrame:
    """The ranked std hosts-per-path result kept current."""
    return S.read_ranked_path_host_counts(
        spark, _run(spark, root, "stream-ranked", S.start_ranked_path_host_counts))


def streaming_log_counters(spark: SparkSession, root: str) -> DataFrame:
    """Data-quality counters kept current over the arriving visit log."""
    return S.read_log_counters(spark, _run(spark, root, "stream-counters", S.start_log_counters))


def streaming_visit_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The visit log with resent copies removed while it arrives."""
    return S.read_visit_dedup(spark, _run(spark, root, "stream-dedup", S.start_visit_dedup))


def streaming_scan_alerts(spark: SparkSession, root: str) -> DataFrame:
    """One alert for each visitor and path seen together on ten hosts, given while the log arrives."""
    return scans.read_scan_alerts(spark, _run(spark, root, "stream-scans", scans.start_scan_alerts))
