"""Ordering helpers that keep work spread over the cluster.

``row_number()`` over an un-partitioned window moves every row into one
task. :func:`with_position` numbers rows in a total order instead with a
range-partitioned sort: each task numbers its own sorted slice, and a tiny
table of slice sizes (one row per partition) turns local numbers into global
positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weblens.session import checkpoint_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def with_position(df: DataFrame, order: list[Column], name: str = "pos") -> DataFrame:
    """Add a 1-based position column for a total order over ``df``.

    The order must be total (ties broken by a key) for positions to be
    reproducible. The sorted rows are checkpointed so that slice sizes and
    row numbers come from one and the same sort; the result keeps the sort
    order within and across partitions.
    """
    checkpoint_root(df.sparkSession)
    cols = df.columns
    ordered = df.orderBy(*order).select(
        *cols,
        F.spark_partition_id().alias("_slice"),
        F.monotonically_increasing_id().alias("_rid"),
    )
    ordered = ordered.checkpoint(eager=True)
    sizes = ordered.groupBy("_slice").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the bound that makes this safe to broadcast.
    offsets = sizes.select(
        "_slice",
        (F.sum("_n").over(Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, subset=["_off"])
    local = F.col("_rid") - F.shiftleft(F.col("_slice").cast("bigint"), _LOCAL_BITS)
    return (
        ordered.join(F.broadcast(offsets), "_slice")
        .select(*cols, (F.col("_off") + local + 1).alias(name))
        .sortWithinPartitions(name)
    )


def top_per_group(df: DataFrame, group: list[str], order: list[Column], n: int, name: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each group by ``order``, numbered 1..n.

    Spark plans the ``row_number() <= n`` filter as a group limit that is
    also applied before the shuffle, so a very large group sends at most
    ``n`` rows per task to its reducer.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= n)
