"""Tables that grow run by run over arriving files; only committed runs count.

A state folder holds one folder per table and run (``<table>/run=n``), the files
taken by each run (``files/run=n``) and its commit (``commits/run=n``), which is
written last. Runs follow each other, so every run below the next one is
committed. A run that stopped part way is done again under the same number and
overwrites what it left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the path's own file system."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def stored_table(spark: SparkSession, state: str, name: str, schema: str) -> DataFrame:
    """All runs of a table, with their number as ``run``; filter by it to read only some."""
    path = f"{state}/{name}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], f"{schema}, run BIGINT")
    return spark.read.schema(f"{schema}, run BIGINT").parquet(path)


def next_run(spark: SparkSession, state: str) -> int:
    """The number after the last committed run."""
    last = stored_table(spark, state, "commits", "committed BOOLEAN").agg(F.max("run")).first()[0]
    return 0 if last is None else last + 1


def committed(spark: SparkSession, state: str, name: str, schema: str) -> DataFrame:
    """A table's rows of all committed runs."""
    return stored_table(spark, state, name, schema).filter(F.col("run") < next_run(spark, state)).drop("run")


_FILES = "file STRING, last BIGINT, loaded BIGINT"


def new_files(lines: DataFrame, loaded: DataFrame) -> DataFrame:
    """``file, last, loaded``: the files that are new or longer than what was ``loaded`` of them.

    The files taken grow with the history, so they are shuffled and never broadcast.
    """
    held = lines.filter("file IS NOT NULL").groupBy("file").agg(F.max("line_no").alias("last"))
    return held.join(loaded.hint("merge"), "file", "left").filter("loaded IS NULL OR last > loaded").select("file", "last", "loaded")


def take_files(spark: SparkSession, lines: DataFrame, state: str, max_files: int | None = None) -> tuple[int, int, DataFrame]:
    """The next run's number, how many new or longer files it takes, and their new lines.

    Files are taken in name order, ``max_files`` at most. Each run notes the last line
    number of its files, so lines that are added to a file later are taken later.
    Only ``file`` and ``line_no`` are scanned to find them. Their range of names reaches
    the scan of the lines, which skips stored blocks that hold other files. Lines
    without a file name are never taken. Each run would broadcast its list of files anew,
    and runs add up as files arrive, so the lines are shuffled to it instead.
    """
    run = next_run(spark, state)
    loaded = committed(spark, state, "files", _FILES).groupBy("file").agg(F.max("last").alias("loaded"))
    new = new_files(lines, loaded)
    if max_files:
        new = new.orderBy("file").limit(max_files)
    path = f"{state}/files/run={run}"
    new.write.mode("overwrite").parquet(path)
    taken = spark.read.schema(_FILES).parquet(path)
    first, last, files = taken.agg(F.min("file"), F.max("file"), F.count("*")).first()
    batch = lines.filter(F.col("file").between(first, last)).join(taken.select("file", "loaded").hint("merge"), "file")
    return run, files, batch.filter("loaded IS NULL OR line_no > loaded").select(*lines.columns)


def commit(spark: SparkSession, state: str, run: int) -> None:
    """Make a run count."""
    spark.createDataFrame([(True,)], "committed BOOLEAN").write.mode("overwrite").parquet(f"{state}/commits/run={run}")
