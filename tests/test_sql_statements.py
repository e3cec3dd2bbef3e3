"""Every query that has a plain-SQL statement returns the same rows as it.

A query ``name`` in a plans module has its statement in ``NAME_SQL`` beside
it. The statement runs in DuckDB over the same Parquet tables; the rows are
compared as multisets, and the column names must agree.
"""

from __future__ import annotations

import os

import duckdb
import pytest

from weblens.plans import graph, incremental, jobs, lines, registry, streams, traffic, visits
from tests.sqlcheck import diff, duck_connection, rows_of_df, rows_of_sql

MODULES = (visits, traffic, registry, lines, jobs, incremental, streams, graph)


def _pairs():
    for module in MODULES:
        for attr in sorted(dir(module)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                fn = getattr(module, attr[:-4].lower(), None)
                if callable(fn):
                    yield attr[:-4].lower(), fn, getattr(module, attr)


PAIRS = list(_pairs())


def _folders():
    root = os.environ["TEST_DATA_DIR"]
    yield os.path.join(root, "sf0.001")
    odd = os.path.join(root, "odd")
    if os.path.isdir(odd):
        yield odd


@pytest.mark.parametrize("folder", list(_folders()), ids=os.path.basename)
def test_queries_match_their_sql(spark, folder):
    con = duck_connection(folder)
    failures = []
    for name, fn, sql in PAIRS:
        ecols, expected = rows_of_sql(con, sql)
        acols, actual = rows_of_df(fn(spark, folder))
        if ecols != acols:
            failures.append(f"{name}: columns {acols} != {ecols}")
        elif sorted(map(repr, expected)) != sorted(map(repr, actual)):
            failures.append(f"{name}: {diff(expected, actual)}")
    assert not failures, "\n".join(failures)
    assert len(PAIRS) >= 60


def test_repeated_first_rows_stay_in_one_session(spark, tmp_path):
    # Made-up visits: v1's first two rows are the same visit logged twice.
    rows = [("v1", "2026-02-02 00:39:11", "https://a.example/news/x?id=1"),
            ("v1", "2026-02-02 00:39:11", "https://a.example/news/x?id=1"),
            ("v1", "2026-02-02 02:39:11", "https://a.example/news/y"),
            ("v2", "2026-02-02 00:00:00", "https://b.example/p"),
            ("v2", "2026-02-02 00:30:00", "https://b.example/q"),
            ("v2", "2026-02-02 00:30:00", "https://b.example/q"),
            ("v2", "2026-02-02 01:00:01", "https://b.example/p")]
    spark.createDataFrame(rows, "uid STRING, ts STRING, url STRING").coalesce(1).write.parquet(
        str(tmp_path / "visit_log.parquet"))
    got = sorted((r.uid, str(r.session_start), r.visits, r.paths)
                 for r in traffic.user_sessions(spark, str(tmp_path)).collect())
    assert got == [("v1", "2026-02-02 00:39:11", 2, 1), ("v1", "2026-02-02 02:39:11", 1, 1),
                   ("v2", "2026-02-02 00:00:00", 3, 2), ("v2", "2026-02-02 01:00:01", 1, 1)]
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW visit_log AS SELECT * FROM read_parquet('{tmp_path}/visit_log.parquet/*.parquet')")
    _, expected = rows_of_sql(con, traffic.USER_SESSIONS_SQL)
    _, actual = rows_of_df(traffic.user_sessions(spark, str(tmp_path)))
    assert sorted(map(repr, expected)) == sorted(map(repr, actual))
