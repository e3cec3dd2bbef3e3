"""One alert for each visitor who requests the same path on many hosts, as scanners do.

The state of a visitor and path is a sketch of the hosts seen. It holds hashes of a
bounded number of hosts and counts exactly up to that number, which is more than an alert
needs. Rows are combined on every task before they reach the state, so a crawler
that keeps requesting one path does not fill a task.

The alerts given so far are the mark that keeps a pair from being reported again.
Each batch adds those that are new in a folder of its own, and a replayed batch
replaces its folder, so a restart neither repeats nor loses an alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weblens.functions import eventtime as T
from weblens.operators.urls import valid_urls, with_std_parts
from weblens.sources.runs import path_exists

HOSTS = 10
_ALERT = "uid STRING, path STRING"


def scanned_paths(visits: DataFrame, hosts: int = HOSTS) -> DataFrame:
    """``uid, path`` of visitors and paths seen together on at least ``hosts`` distinct std hosts."""
    rows = with_std_parts(valid_urls(visits.filter(T.is_visitor("uid")), "std")).filter("host <> '' AND path <> ''")
    # A theta sketch is exact up to its nominal number of entries, a power of two from 16.
    entries = max(4, (hosts - 1).bit_length())
    seen = F.theta_sketch_estimate(F.theta_sketch_agg("host", entries))
    return rows.groupBy("uid", "path").agg(seen.alias("hosts")).filter(F.col("hosts") >= hosts).select("uid", "path")


def start_scan_alerts(visits: DataFrame, checkpoint: str, output: str, hosts: int = HOSTS, available_now: bool = True) -> StreamingQuery:
    """Append ``uid, path`` to the table ``output`` once a visitor has requested a path on ``hosts`` distinct std hosts."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if path_exists(spark, output):
            given = spark.read.schema(f"{_ALERT}, batch_id BIGINT").parquet(output).filter(F.col("batch_id") < batch_id)
            batch = batch.join(given, ["uid", "path"], "left_anti")
        batch.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    w = scanned_paths(visits, hosts).writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(
        publish).queryName("scan_alerts")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def read_scan_alerts(spark: SparkSession, output: str) -> DataFrame:
    """All alerts given so far."""
    return spark.read.schema(_ALERT).parquet(output).select("uid", "path")
