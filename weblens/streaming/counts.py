"""The counting jobs as Structured Streaming queries over arriving visit rows.

Distinct pairs are kept by streaming ``dropDuplicates`` in the state store
(choose the RocksDB provider for large state); only a pair's first arrival
reaches the per-key count, so repeats never add. Counts are emitted in
update mode and written per micro-batch by :mod:`weblens.streaming.sinks`.
Progress and state live in the query checkpoint: a restarted query resumes
from the last committed batch without double counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weblens.functions import params as P
from weblens.functions import urls as U
from weblens.functions.ranking import with_position
from weblens.operators.counts import log_counters
from weblens.operators.urls import valid_urls
from weblens.sources.tables import VISIT_LOG_SCHEMA
from weblens.streaming.sinks import batch_writer, current_from_updates, latest_snapshot


def visit_stream(spark: SparkSession, folder: str, file_glob: str = "*", max_files_per_trigger: int | None = None
                 ) -> DataFrame:
    """Visit rows arriving as Parquet files in ``folder`` (declared schema)."""
    reader = spark.readStream.schema(VISIT_LOG_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _start(df: DataFrame, mode: str, checkpoint: str, writer, name: str, available_now: bool) -> StreamingQuery:
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(writer).queryName(name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def raw_pair_stream(visits: DataFrame) -> DataFrame:
    """First arrivals of (raw host, slashed path) pairs."""
    pairs = valid_urls(visits.select("url"), "raw").select(
        U.raw_host("url").alias("host"), U.slashed(U.raw_path("url")).alias("path"))
    return pairs.dropDuplicates(["host", "path"])


def std_pair_stream(visits: DataFrame) -> DataFrame:
    """First arrivals of (std host, stripped path) pairs; NULL hosts equal."""
    pairs = valid_urls(visits.select("url"), "std").select(
        U.std_host("url").alias("host"), U.stripped(U.std_path("url")).alias("path"))
    return pairs.dropDuplicates(["host", "path"])


def page_param_stream(visits: DataFrame) -> DataFrame:
    """First arrivals of (page, non-empty parameter name) pairs."""
    rows = valid_urls(visits.select("url"), "raw").select(
        U.raw_page("url").alias("page"), U.raw_query("url").alias("query")).filter(F.col("query").isNotNull())
    pairs = rows.select("page", F.explode(P.name_set("query")).alias("param"))
    return pairs.dropDuplicates(["page", "param"])


def start_path_host_counts(visits: DataFrame, checkpoint: str, output: str, available_now: bool = True
                           ) -> StreamingQuery:
    """Keep distinct raw hosts per slashed path current; updates per batch."""
    counts = raw_pair_stream(visits).groupBy("path").agg(F.count(F.lit(1)).alias("count"))
    return _start(counts, "update", checkpoint, batch_writer(output), "path_host_counts", available_now)


def start_param_page_counts(visits: DataFrame, checkpoint: str, output: str, available_now: bool = True
                            ) -> StreamingQuery:
    """Keep distinct pages per parameter name current; updates per batch."""
    counts = page_param_stream(visits).groupBy("param").agg(F.count(F.lit(1)).alias("count"))
    return _start(counts, "update", checkpoint, batch_writer(output), "param_page_counts", available_now)


def start_ranked_path_host_counts(visits: DataFrame, checkpoint: str, output: str, available_now: bool = True
                                  ) -> StreamingQuery:
    """Keep the ranked std hosts-per-path result current: each batch
    publishes the whole ranking (complete mode) as a snapshot."""
    counts = std_pair_stream(visits).groupBy("path").agg(F.count(F.lit(1)).alias("count"))

    def ranked(batch: DataFrame) -> DataFrame:
        return with_position(batch, [F.col("count").desc(), F.col("path").asc()])

    return _start(counts, "complete", checkpoint, batch_writer(output, ranked), "ranked_path_host_counts",
                  available_now)


def start_log_counters(visits: DataFrame, checkpoint: str, output: str, available_now: bool = True
                       ) -> StreamingQuery:
    """Keep the data-quality counters current; one row per batch."""
    return _start(log_counters(visits), "complete", checkpoint, batch_writer(output), "log_counters", available_now)


def start_visit_dedup(visits: DataFrame, checkpoint: str, output: str, available_now: bool = True
                      ) -> StreamingQuery:
    """Pass on each distinct (uid, ts, url) once; append to a Parquet table.

    The file sink commits each batch in its own log, so a restart neither
    repeats nor loses rows.
    """
    distinct = visits.dropDuplicates(["uid", "ts", "url"])
    w = (distinct.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint)
         .option("path", output).queryName("visit_dedup"))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


# ------------------------------------------------------------ readers

def read_path_host_counts(spark: SparkSession, output: str) -> DataFrame:
    return current_from_updates(spark, output, "path STRING, count BIGINT", ["path"], "count")


def read_param_page_counts(spark: SparkSession, output: str) -> DataFrame:
    return current_from_updates(spark, output, "param STRING, count BIGINT", ["param"], "count")


def read_ranked_path_host_counts(spark: SparkSession, output: str) -> DataFrame:
    return latest_snapshot(spark, output, "path STRING, count BIGINT, pos BIGINT")


def read_log_counters(spark: SparkSession, output: str) -> DataFrame:
    snap = latest_snapshot(spark, output, "rows BIGINT, skipped_urls BIGINT, skipped_std BIGINT, no_query BIGINT")
    return snap.select("skipped_urls", "skipped_std", "no_query", "rows")


def read_visit_dedup(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema(VISIT_LOG_SCHEMA).parquet(output)
