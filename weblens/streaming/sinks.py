"""Idempotent micro-batch outputs and readers for the published results.

Each micro-batch writes its rows to ``<output>/batch_id=<n>`` with overwrite,
so replaying a batch after a failure rewrites the same folder instead of
adding rows. Together with the query checkpoint (offsets and state) this
gives exactly-once results.

* ``updates`` outputs hold, per batch, the rows whose value changed. For
  monotone measures (distinct counts only grow) the current value of a key
  is its largest published value.
* ``snapshot`` outputs hold a whole result per batch; the current result is
  the snapshot of the highest batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def batch_writer(output: str, prepare: Callable[[DataFrame], DataFrame] | None = None, skip_empty: bool = False):
    """A ``foreachBatch`` function writing each batch to its own folder.

    With ``skip_empty`` the batch is cached and counted first and a batch
    without rows writes nothing; caching keeps the stateful operators from
    running twice for one batch.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        if skip_empty:
            batch = batch.persist()
            try:
                if batch.count() > 0:
                    rows = prepare(batch) if prepare else batch
                    rows.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")
            finally:
                batch.unpersist()
            return
        rows = prepare(batch) if prepare else batch
        rows.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    return write


def _read(spark: SparkSession, output: str, schema: str) -> DataFrame:
    return spark.read.schema(f"{schema}, batch_id BIGINT").parquet(output)


def current_from_updates(spark: SparkSession, output: str, schema: str, key: list[str], value: str) -> DataFrame:
    """Current value per key of a monotone measure: its largest update."""
    rows = _read(spark, output, schema)
    return rows.groupBy(*key).agg(F.max(value).alias(value))


def latest_snapshot(spark: SparkSession, output: str, schema: str) -> DataFrame:
    """Rows of the highest batch's snapshot."""
    rows = _read(spark, output, schema)
    # The number comes from folder names alone, and then only that folder is read.
    last = rows.agg(F.max("batch_id")).first()[0]
    return rows.filter(F.col("batch_id") == F.lit(last)).drop("batch_id")
