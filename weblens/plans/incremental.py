"""Counts kept current over a growing set of log files, one run at a time.

Beside the files taken and the commits (:mod:`weblens.sources.runs`), the state
holds the distinct pairs first seen in each run and the counts after it. A run
finds the new files' distinct pairs, keeps those not stored yet, and adds their
counts to the previous ones. Nothing is counted twice, also after a stop.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblens.operators import counts as C
from weblens.plans.jobs import PARAM_PAGE_COUNTS_JOB_SQL, PATH_HOST_COUNTS_JOB_SQL
from weblens.session import scratch_path
from weblens.sources import runs
from weblens.sources.logfiles import cut_log_lines
from weblens.sources.tables import log_lines


# After all files are taken the results equal the one-shot jobs.
PATH_HOST_COUNTS_INCREMENTAL_SQL = PATH_HOST_COUNTS_JOB_SQL
PARAM_PAGE_COUNTS_INCREMENTAL_SQL = PARAM_PAGE_COUNTS_JOB_SQL


@dataclass(frozen=True)
class PairCount:
    """What an incremental job stores and counts."""

    pair_schema: str
    key: str
    pairs: Callable[[DataFrame], DataFrame]
    counted: Callable[[DataFrame], DataFrame]


HOSTS_PER_PATH = PairCount(
    "host STRING, path STRING", "path",
    lambda visits: C.distinct_host_paths(visits),
    lambda pairs: pairs)

PAGES_PER_PARAM = PairCount(
    "page STRING, param STRING", "param",
    lambda visits: C.distinct_page_params(visits),
    lambda pairs: pairs.filter(F.col("param") != ""))


def current_counts(spark: SparkSession, state: str, spec: PairCount) -> DataFrame:
    """Counts after the last committed run."""
    counts = runs.stored_table(spark, state, "counts", f"{spec.key} STRING, count BIGINT")
    return counts.filter(F.col("run") == runs.next_run(spark, state) - 1).select(spec.key, "count")


def not_stored(pairs: DataFrame, stored: DataFrame) -> DataFrame:
    """The pairs that are not in ``stored``.

    The stored pairs grow with the log, and far beyond the size of their compressed
    files once they are read, so they are shuffled and never broadcast.
    """
    return pairs.join(stored.hint("merge"), list(stored.columns), "left_anti")


def run_once(spark: SparkSession, lines: DataFrame, state: str, spec: PairCount, max_files: int | None = None) -> int:
    """Take up to ``max_files`` new files; return how many were taken."""
    run, files, batch = runs.take_files(spark, lines, state, max_files)
    if not files:
        return 0
    stored = runs.committed(spark, state, "pairs", spec.pair_schema)
    fresh = not_stored(spec.pairs(cut_log_lines(batch)), stored)
    fresh.write.mode("overwrite").parquet(f"{state}/pairs/run={run}")
    new_pairs = spark.read.schema(spec.pair_schema).parquet(f"{state}/pairs/run={run}")
    delta = C.count_by_key(spec.counted(new_pairs), spec.key)
    merged = current_counts(spark, state, spec).unionByName(delta).groupBy(spec.key).agg(
        F.sum("count").cast("bigint").alias("count"))
    merged.write.mode("overwrite").parquet(f"{state}/counts/run={run}")
    runs.commit(spark, state, run)
    return files


def run_until_done(spark: SparkSession, lines: DataFrame, state: str, spec: PairCount,
                   files_per_run: tuple[int, ...] = (64, 256)) -> DataFrame:
    """Take all pending files in runs of the given sizes (the last size
    repeats) and return the current counts."""
    i = 0
    while run_once(spark, lines, state, spec, files_per_run[min(i, len(files_per_run) - 1)]):
        i += 1
    return current_counts(spark, state, spec)


def path_host_counts_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Hosts-per-path counts built run by run over the collected files."""
    return run_until_done(spark, log_lines(spark, root), scratch_path(spark, "incremental-paths"), HOSTS_PER_PATH)


def param_page_counts_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Pages-per-parameter counts built run by run over the collected files."""
    return run_until_done(spark, log_lines(spark, root), scratch_path(spark, "incremental-params"),
                          PAGES_PER_PARAM)
