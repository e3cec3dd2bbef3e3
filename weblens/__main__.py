"""Command-line runner: ``python -m weblens <query> <tables_dir> [options]``.

Runs one query over the tables in ``tables_dir`` and either shows the first
rows or writes the whole result (Parquet, CSV or JSON) to ``--out``. Use
``python -m weblens --list`` to see the query names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from weblens.plans import (graph, incremental, jobs, lines, models, registry, sketches, streams, traffic,
                           visits)

_MODULES = (visits, traffic, registry, lines, jobs, incremental, sketches, graph, models, streams)


def catalog() -> dict:
    """Every runnable query: public functions of the plans modules that
    take ``(spark, root)``."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            if list(inspect.signature(fn).parameters) == ["spark", "root"]:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m weblens", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out", help="write the whole result here instead of showing rows")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--rows", type=int, default=20, help="rows to show when --out is not given")
    parser.add_argument("--list", action="store_true", help="list the query names")
    args = parser.parse_args(argv)
    queries = catalog()
    if args.list or not args.query:
        print("\n".join(queries))
        return 0
    if args.query not in queries or not args.tables_dir:
        parser.error(f"unknown query {args.query!r} or missing tables_dir; see --list")
    from weblens.session import local_session
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession() or local_session()
    result = queries[args.query](spark, args.tables_dir)
    if args.out:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer.option("header", True).csv(args.out)
        else:
            getattr(writer, args.format)(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
