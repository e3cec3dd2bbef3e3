"""Incremental jobs: any grouping into runs and a stopped run give the
one-shot result."""

from __future__ import annotations

import pytest

from weblens.operators import counts as C
from weblens.plans import incremental as I
from weblens.sources import runs
from weblens.sources.logfiles import cut_log_lines
from weblens.sources.tables import log_lines


def test_runs_and_a_stop_give_the_one_shot_counts(spark, small_dir, tmp_path):
    lines = log_lines(spark, small_dir)
    want_paths = sorted(tuple(r) for r in C.path_host_counts(cut_log_lines(lines)).collect())
    want_params = sorted(tuple(r) for r in C.param_page_counts(cut_log_lines(lines)).collect())

    state = str(tmp_path / "paths")
    assert I.run_once(spark, lines, state, I.HOSTS_PER_PATH, 10) == 10
    # A run that stopped after writing some of its parts: made-up leftovers
    # under the next run number, with no commit.
    spark.createDataFrame([("junk.example", "/junk/")], "host STRING, path STRING").write.parquet(f"{state}/pairs/run=1")
    spark.createDataFrame([("/junk/", 99)], "path STRING, count BIGINT").write.parquet(f"{state}/counts/run=1")
    got = I.run_until_done(spark, lines, state, I.HOSTS_PER_PATH, (7, 50))
    assert sorted(tuple(r) for r in got.collect()) == want_paths
    # Nothing is left to take and a rerun changes nothing.
    assert I.run_once(spark, lines, state, I.HOSTS_PER_PATH) == 0
    assert sorted(tuple(r) for r in I.current_counts(spark, state, I.HOSTS_PER_PATH).collect()) == want_paths

    got = I.run_until_done(spark, lines, str(tmp_path / "params"), I.PAGES_PER_PARAM, (3, 1000))
    assert sorted(tuple(r) for r in got.collect()) == want_params


@pytest.mark.parametrize("spec", [I.PAGES_PER_PARAM, I.HOSTS_PER_PATH])
def test_stored_pairs_are_never_broadcast(spark, capsys, spec):
    pairs = spark.createDataFrame([("a", "x"), ("b", "y")], spec.pair_schema)
    fresh = I.not_stored(pairs, pairs.limit(1))
    assert fresh.count() == 1
    fresh.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_runs_broadcast_no_file_lists(spark, small_dir, tmp_path, capsys):
    lines = log_lines(spark, small_dir)
    _, files, batch = runs.take_files(spark, lines, str(tmp_path), 5)
    assert files == 5
    batch.explain()
    runs.new_files(lines, spark.createDataFrame([("a", 1)], "file STRING, loaded BIGINT")).explain()
    plans = capsys.readouterr().out
    assert plans.count("SortMergeJoin") == 2 and "Broadcast" not in plans
