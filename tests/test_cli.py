"""The command-line runner lists and runs the queries."""

from __future__ import annotations

from weblens.__main__ import catalog, main


def test_catalog_holds_the_main_queries():
    names = catalog()
    for name in ("path_host_counts", "param_page_counts", "ranked_path_host_counts", "user_sessions",
                 "bot_user_classifier", "streaming_path_host_counts", "path_host_counts_incremental"):
        assert name in names


def test_run_writes_a_result(spark, small_dir, tmp_path):
    out = str(tmp_path / "counts")
    assert main(["path_host_counts", small_dir, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
