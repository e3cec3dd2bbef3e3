"""Hourly distinct std hosts per std path over log lines arriving as a stream.

Lines are cut at their first two TABs; rows the std rules cannot read and rows
without an event time are skipped. Each collected file has its own watermark:
the latest event time of all files before it by name, less two hours. A line
whose UTC hour ends at or before the watermark of its file is dropped as late.

A micro-batch may hold any number of files, as long as later batches hold later
names; the result does not depend on how files are grouped. Every batch stores
three small results in folders of its own, so a replayed batch replaces its own
output: the (hour, path, host) rows seen for the first time, the rows of hours
that are still open, and the latest event time. The next batch reads the last
two from the batch before it, so closed hours are never read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weblens.functions import eventtime as T
from weblens.functions import urls as U
from weblens.sources.logfiles import cut_fields
from weblens.sources.tables import LOG_LINES_SCHEMA

HOUR = 3600
DELAY = 2 * HOUR
_ROWS = "h BIGINT, path STRING, host STRING"


def line_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Collected log lines arriving as Parquet files under ``folder``."""
    reader = spark.readStream.schema(LOG_LINES_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def timed_host_paths(lines: DataFrame) -> DataFrame:
    """``file, e, h, path, host`` of the readable lines with an event time; ``h`` is the start of its hour."""
    _, ts, url = cut_fields("line")
    rows = lines.select("file", ts.alias("ts"), url.alias("url")).filter(~U.std_unreadable("url")).select(
        "file", T.event_epoch("ts").alias("e"), U.std_host("url").alias("host"), U.stripped(U.std_path("url")).alias("path"))
    return rows.filter(F.col("e").isNotNull()).select("file", "e", (F.col("e") - F.pmod("e", F.lit(HOUR))).alias("h"), "path", "host")


def on_time(rows: DataFrame, latest: int | None, delay: int = DELAY) -> DataFrame:
    """Rows whose hour is open when their file arrives; ``latest`` is the latest event time before this batch."""
    files = rows.groupBy("file").agg(F.max("e").alias("top"))  # one row for each file
    earlier = F.max("top").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    marks = files.select("file", (F.greatest(earlier, F.lit(latest).cast("bigint")) - delay).alias("mark"))
    return rows.join(marks, "file").filter(F.col("mark").isNull() | (F.col("h") + HOUR > F.col("mark")))


def start_hourly_path_hosts(lines: DataFrame, checkpoint: str, output: str, available_now: bool = True
                            ) -> StreamingQuery:
    """Keep the distinct hosts per hour and path current under ``output``."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        latest, known = None, spark.createDataFrame([], _ROWS)
        if batch_id:
            latest = spark.read.parquet(f"{output}/latest/batch_id={batch_id - 1}").first()["e"]
            known = spark.read.schema(_ROWS).parquet(f"{output}/open/batch_id={batch_id - 1}")
        rows = timed_host_paths(batch).persist()
        try:
            seen = on_time(rows, latest).select("h", "path", "host").distinct().alias("s")
            old = known.alias("k")
            same = (F.col("s.h") == F.col("k.h")) & (F.col("s.path") == F.col("k.path")) & F.col("s.host").eqNullSafe(F.col("k.host"))
            target = f"{output}/hosts/batch_id={batch_id}"
            seen.join(old, same, "left_anti").write.mode("overwrite").parquet(target)
            top = rows.agg(F.max("e")).first()[0]
        finally:
            rows.unpersist()
        latest = max((t for t in (latest, top) if t is not None), default=None)
        still_open = known.unionByName(spark.read.schema(_ROWS).parquet(target))
        if latest is not None:
            still_open = still_open.filter(F.col("h") + HOUR > latest - DELAY)
        still_open.write.mode("overwrite").parquet(f"{output}/open/batch_id={batch_id}")
        spark.createDataFrame([(latest,)], "e BIGINT").write.mode("overwrite").parquet(f"{output}/latest/batch_id={batch_id}")

    w = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(publish).queryName("hourly_path_hosts")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def read_hourly_path_hosts(spark: SparkSession, output: str) -> DataFrame:
    """Current hosts per (hour, path); a NULL host counts as one."""
    rows = spark.read.schema(_ROWS).parquet(f"{output}/hosts")
    return rows.groupBy("h", "path").agg(F.count(F.lit(1)).alias("hosts")).select(
        F.timestamp_seconds("h").alias("hour"), "path", "hosts")
