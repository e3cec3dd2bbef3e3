"""URL routes of hosts, and pages that the log holds under several spellings.

Routes form a prefix tree of path parts for each host. It is built level by level,
since a level depends on which parts the one before replaced. A branch with few
paths can't get a wildcard any more, so its paths are finished at once, and
only crowded branches go to the next level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weblens.functions import urls as U
from weblens.operators.registry import spread_join
from weblens.operators.traffic import hosted_visits
from weblens.operators.urls import valid_urls, with_std_parts

MOST_PARTS = 30


def route_templates(pages: DataFrame, most: int = MOST_PARTS) -> DataFrame:
    """``host, template, paths, visits`` for distinct ``host, path`` rows with their ``visits``.

    Where paths of a host that agree so far go on with more than ``most``
    different parts, ``*`` stands for the part.
    """
    parts = F.filter(F.split("path", "/"), lambda part: part != "")
    paths = pages.select(F.struct("host", F.lit("").alias("template")).alias("branch"), "path", parts.alias("parts"), "visits").checkpoint()
    done = []
    while True:
        done.append(paths.filter("size(parts) = 0").select("branch", "visits"))
        # One row for each branch and next part, then one for each branch: a hub host is counted on every task first.
        grown = paths.filter("size(parts) > 0").withColumn("part", F.col("parts")[0])
        branches = grown.groupBy("branch", "part").agg(F.count("*").alias("n")).groupBy("branch").agg(
            F.count("*").alias("kinds"), F.sum("n").alias("held"))
        crowded = F.col("held") > most
        if not branches.filter(crowded).limit(1).count():
            done.append(grown.select(_extended("parts"), "visits"))
            break
        placed = spread_join(grown, branches, "branch", "path")
        done.append(placed.filter(~crowded).select(_extended("parts"), "visits"))
        part = F.when(F.col("kinds") > most, "*").otherwise(F.col("part"))
        paths = placed.filter(crowded).select(
            _extended(F.array(part)), "path", F.slice("parts", 2, F.size("parts")).alias("parts"), "visits").checkpoint()
    finished = done[0]
    for rows in done[1:]:
        finished = finished.union(rows)
    return finished.groupBy("branch").agg(F.count("*").alias("paths"), F.sum("visits").alias("visits")).select("branch.*", "paths", "visits")


def _extended(parts: str | Column) -> Column:
    """The branch with more parts at its end."""
    template = F.concat(F.col("branch.template"), F.lit("/"), F.array_join(parts, "/"))
    return F.struct(F.col("branch.host").alias("host"), template.alias("template")).alias("branch")


def host_route_templates(log: DataFrame) -> DataFrame:
    """Routes of each std host, from its distinct stripped paths."""
    rows = hosted_visits(log).filter("host <> ''")
    return route_templates(rows.groupBy("host", "path").agg(F.count("*").alias("visits")))


# ---------------------------------------------------------- spellings

def plain_escapes(path: Column) -> Column:
    """Escaped letters, digits and ``-._~`` as characters, other escapes with upper-case digits. Nothing is decoded twice."""

    def after_percent(piece: Column) -> Column:
        digits, rest = F.upper(F.substring(piece, 1, 2)), F.substring(piece, 3, 1 << 30)
        char = F.char(F.conv(digits, 16, 10).cast("int"))
        return (F.when(~piece.rlike("^[0-9A-Fa-f]{2}"), F.concat(F.lit("%"), piece))
                .when(char.rlike("^[A-Za-z0-9._~-]$"), F.concat(char, rest)).otherwise(F.concat(F.lit("%"), digits, rest)))

    pieces = F.split(path, "%")
    decoded = F.concat(pieces[0], F.array_join(F.transform(F.slice(pieces, 2, 1 << 30), after_percent), ""))
    return F.when(path.contains("%"), decoded).otherwise(path)


def without_dot_segments(path: Column) -> Column:
    """A path without ``.`` and ``..`` parts, as RFC 3986 resolves them; a trailing slash may be lost."""
    kept = F.aggregate(
        F.slice(F.split(path, "/"), 2, 1 << 30), F.array().cast("array<string>"),
        lambda kept, part: F.when(part == ".", kept).when(part == "..", F.slice(kept, 1, F.greatest(F.size(kept) - 1, F.lit(0))))
        .otherwise(F.concat(kept, F.array(part))))
    return F.when(path.rlike(r"/\.\.?(/|\z)"), F.concat(F.lit("/"), F.array_join(kept, "/"))).otherwise(path)


def page_spelling_variants(log: DataFrame) -> DataFrame:
    """``host, path, spellings, visits`` of pages logged under several raw spellings; ``path`` is the canonical one."""
    rows = with_std_parts(valid_urls(log, "std").filter(U.has_std_host("url")), strip=False).filter("host <> ''")
    rows = rows.select("host", plain_escapes(F.col("path")).alias("path"), U.raw_page("url").alias("spelling"))
    rows = rows.withColumn("path", U.stripped(without_dot_segments(F.col("path"))))
    spelled = rows.groupBy("host", "path", "spelling").agg(F.count("*").alias("visits"))
    return spelled.groupBy("host", "path").agg(F.count("*").alias("spellings"), F.sum("visits").alias("visits")).filter("spellings > 1")
