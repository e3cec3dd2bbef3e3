"""Reading collected log files: lines cut into ``uid, ts, url``.

Two ways of cutting a line are supported:

* text cutting (:func:`cut_log_lines`): the line is cut at its first two TAB
  characters; everything after the second TAB, later TABs included, is the
  url. Nothing is trimmed or unquoted.
* TSV parsing (:func:`parse_tsv_lines`): headerless tab-separated values with
  the declared schema ``uid, ts, url``; quotes around a field are removed,
  fields after the third are dropped and empty or missing fields are NULL.

Both work on any DataFrame with a line column, so the same code serves
stored line tables and text files. The file readers keep each line's file
and 1-based line number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LOG_SCHEMA = "uid STRING, ts STRING, url STRING"


def cut_fields(line: str | Column = "line") -> tuple[Column, Column, Column]:
    """``uid, ts, url`` of a line cut at its first two TABs; missing fields
    are NULL, so a line without a TAB gives its whole text as uid."""
    parts = F.split(F.col(line) if isinstance(line, str) else line, "\t", 3)
    return F.get(parts, 0), F.get(parts, 1), F.get(parts, 2)


def cut_log_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Replace the line column by ``uid, ts, url`` cut at the first two TABs."""
    uid, ts, url = cut_fields(line)
    keep = [c for c in lines.columns if c != line]
    return lines.select(*keep, uid.alias("uid"), ts.alias("ts"), url.alias("url"))


def parse_tsv_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Parse lines as headerless TSV with the declared schema.

    Empty lines give no row. The schema is applied, never inferred.
    """
    keep = [c for c in lines.columns if c != line]
    parsed = lines.filter(F.col(line) != "").select(
        *keep, F.from_csv(F.col(line), LOG_SCHEMA, {"sep": "\t", "mode": "PERMISSIVE"}).alias("_r"))
    return parsed.select(*keep, "_r.uid", "_r.ts", "_r.url")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files as ``value``. Only a line feed ends a line; a carriage return is text."""
    return spark.read.text(path, lineSep="\n")


def number_lines(spark: SparkSession, path: str, group: Column, name: str, number: str) -> DataFrame:
    """Lines of text files with their group as ``name`` and their 1-based ``number`` in it.

    ``group`` is made from the file's path (``file``). The lines of a group are
    numbered through all of its files in name order. Files of any size are read
    in splits. Lines are counted within each split, and a table with one row for
    each split says how many lines of the group lie before it.
    """
    lines = read_lines(spark, path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"), F.col("value").alias("line"))
    splits = lines.groupBy("file", "block").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n")).withColumn(name, group)
    earlier = F.sum("n").over(Window.partitionBy(name).orderBy("file", "block").rowsBetween(Window.unboundedPreceding, -1))
    splits = splits.select("file", "block", F.col(name).alias("_group"), (F.coalesce(earlier, F.lit(0)) - F.col("first")).alias("shift"))
    return lines.join(splits, ["file", "block"]).select(
        F.col("_group").alias(name), (F.col("row") + F.col("shift") + 1).cast("bigint").alias(number), "line")


def read_numbered_lines(spark: SparkSession, path: str, relative_to: str | None = None) -> DataFrame:
    """Lines of text files with their ``file`` and 1-based ``line_no``.

    ``path`` may name a file, a folder or a glob; a final line end does not
    start a new line. With ``relative_to`` (a folder) file names are given
    relative to it.
    """
    numbered = number_lines(spark, path, F.col("file"), "file", "line_no")
    if relative_to:
        numbered = numbered.withColumn("file", F.substring_index("file", relative_to.rstrip("/") + "/", -1))
    return numbered


def read_log_text(spark: SparkSession, path: str, relative_to: str | None = None) -> DataFrame:
    """Read log files as text: ``file, line_no, uid, ts, url``."""
    return cut_log_lines(read_numbered_lines(spark, path, relative_to))


def read_log_tsv(spark: SparkSession, path: str, relative_to: str | None = None) -> DataFrame:
    """Read log files as headerless TSV with the declared schema."""
    return parse_tsv_lines(read_numbered_lines(spark, path, relative_to))
