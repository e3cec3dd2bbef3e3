"""Text outputs of the file-based jobs and readers for them.

Writers fail if the target folder exists (Spark's ``errorifexists`` mode)
and write no header. Sorted outputs are range-partitioned before writing,
so the part files taken in name order hold the rows in order. Only a line feed
ends a line, so any text without one comes back as it was written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weblens.functions.ranking import with_position
from weblens.sources.logfiles import number_lines, read_lines, read_numbered_lines


def write_pair_table(pairs: DataFrame, path: str, first: str = "host", second: str = "path") -> None:
    """Store pairs as unquoted ``first<TAB>second`` lines."""
    pairs.select(F.concat(F.col(first), F.lit("\t"), F.col(second)).alias("value")).write.mode(
        "errorifexists").text(path)


def read_pair_table(spark: SparkSession, path: str, names: tuple[str, str] = ("host", "path")) -> DataFrame:
    """Read the part files of a pair table; split each line at its first TAB
    (further TABs stay in the second field, which is NULL without a TAB)."""
    lines = read_lines(spark, f"{path.rstrip('/')}/part*")
    at = F.instr("value", "\t")
    return lines.select(
        F.substring_index("value", "\t", 1).alias(names[0]),
        F.when(at > 0, F.col("value").substr(at + 1, F.length("value"))).alias(names[1]),
    )


def write_counts_text(counts: DataFrame, path: str, key: str, count: str = "count") -> None:
    """Store ``key<TAB>count`` lines, unquoted, in ascending byte order of key."""
    counts.orderBy(F.col(key).asc()).select(
        F.concat(F.col(key), F.lit("\t"), F.col(count).cast("string")).alias("value")).write.mode(
        "errorifexists").text(path)


def read_counts_text(spark: SparkSession, path: str, key: str, count: str = "count") -> DataFrame:
    """Read ``key<TAB>count`` lines back; the count follows the last TAB."""
    lines = read_lines(spark, f"{path.rstrip('/')}/part*")
    n = F.substring_index("value", "\t", -1)
    return lines.select(
        F.col("value").substr(F.lit(1), F.length("value") - F.length(n) - 1).alias(key),
        n.cast("bigint").alias(count))


def write_ranked_tsv(ranked: DataFrame, path: str, cols: tuple[str, ...] = ("path", "count")) -> None:
    """Store rows in their current order as tab-separated lines without a header.

    Surrounding white space is trimmed, and ``''`` is written as ``""``. A field
    that holds a double quote or a TAB is put in double quotes, with a backslash
    before each inner one. Other text, backslashes included, is written as it is,
    and NULL as nothing."""
    text = {f.name for f in ranked.schema.fields if f.dataType.simpleString() == "string"}
    fields = [_tsv_field(c) if c in text else F.col(c).cast("string") for c in cols]
    line = F.concat_ws("\t", *(F.coalesce(field, F.lit("")) for field in fields))
    ranked.select(line.alias("value")).write.mode("errorifexists").text(path)


def _tsv_field(name: str) -> Column:
    trimmed = F.regexp_replace(name, r"^[\x00-\x20]+|[\x00-\x20]+\z", "")
    quoted = F.concat(F.lit('"'), F.replace(trimmed, F.lit('"'), F.lit('\\"')), F.lit('"'))
    return F.when((trimmed == "") | trimmed.contains('"') | trimmed.contains("\t"), quoted).otherwise(trimmed)


def read_lines_in_order(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a folder's part files in file-name order, then line order:
    ``pos`` (1-based) and ``line``."""
    lines = read_numbered_lines(spark, f"{path.rstrip('/')}/part*")
    return with_position(lines, [F.col("file").asc(), F.col("line_no").asc()]).select("pos", "line")


def write_daily_logs(lines: DataFrame, path: str) -> None:
    """Store log lines as one text log for each day, in a folder ``day=yyyy-mm-dd`` each.

    ``lines`` has ``day``, ``file``, ``line_no`` and ``line``. A log holds the
    lines by file name, then line number, through its part files in name order.
    A day of any size is written by many tasks, since the sorted lines are cut by
    their number and not by day. Fails if ``path`` exists.
    """
    (lines.select("day", "file", "line_no", "line").orderBy("day", "file", "line_no").select("day", "line")
     .write.mode("errorifexists").partitionBy("day").text(path))


def read_daily_logs(spark: SparkSession, path: str) -> DataFrame:
    """``day, pos, line`` of the logs stored by day; ``pos`` is the 1-based place in the day's log."""
    day = F.regexp_extract("file", "/day=([0-9-]+)/[^/]+$", 1).cast("date")
    return number_lines(spark, f"{path.rstrip('/')}/day=*/part*", day, "day", "pos")
