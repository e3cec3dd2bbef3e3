"""File-to-file jobs, the idempotent load and the quarantine split."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from weblens.operators import counts as C
from weblens.plans import jobs
from weblens.plans.visits import split_quarantine
from weblens.sources.logfiles import cut_log_lines
from weblens.sources.tables import log_lines, visit_log


def test_path_job_writes_pairs_counts_and_counters(spark, small_dir, tmp_path):
    lines = log_lines(spark, small_dir)
    out = str(tmp_path / "job")
    result = jobs.run_path_host_counts_job(spark, lines, out)
    cut = cut_log_lines(lines)
    assert result.counters["skipped_urls"] == cut.filter(F.col("url").isNull()).count()
    assert sorted(map(tuple, result.rows.collect())) == sorted(map(tuple, C.path_host_counts(cut).collect()))
    pairs = spark.read.text(f"{out}/unique_urls").count()
    assert pairs == C.distinct_host_paths(cut).count()
    counted = []
    for name in sorted(glob.glob(os.path.join(out, "path_counts", "part*"))):
        with open(name, "rb") as fh:
            counted += [line.rsplit(b"\t", 1)[0] for line in fh.read().splitlines()]
    assert counted == sorted(counted)
    assert spark.read.json(f"{out}/counters").collect()[0].skipped_urls == result.counters["skipped_urls"]
    with pytest.raises(Exception):
        jobs.run_path_host_counts_job(spark, lines, out)


def test_param_job_counts_lines_without_query(spark, small_dir, tmp_path):
    lines = log_lines(spark, small_dir)
    result = jobs.run_param_page_counts_job(spark, lines, str(tmp_path / "job"))
    cut = cut_log_lines(lines)
    no_query = F.col("url").isNotNull() & (F.instr(F.substring_index("url", "#", 1), "?") == 0)
    assert result.counters["no_query"] == cut.filter(no_query).count()
    assert sorted(map(tuple, result.rows.collect())) == sorted(map(tuple, C.param_page_counts(cut).collect()))


def test_ingest_twice_keeps_one_row_per_line(spark, small_dir, tmp_path):
    lines = log_lines(spark, small_dir)
    target = str(tmp_path / "ingest")
    early = lines.filter(F.col("file") < "collect/2026-02-10")
    files = lines.select("file").distinct().count()
    first = jobs.ingest_lines(spark, early, target)
    # Made-up leftovers of a stopped load, which never count.
    spark.createDataFrame([("left over", 1, "x")], "file STRING, line_no BIGINT, text STRING").write.parquet(f"{target}/quarantine/run=1")
    assert jobs.quarantined_lines(spark, target).filter("file = 'left over'").count() == 0
    assert 0 < first < files and jobs.ingest_lines(spark, lines, target) == files - first
    assert jobs.ingest_lines(spark, early, target) == 0
    visits, bad = jobs.ingested_visits(spark, target), jobs.quarantined_lines(spark, target)
    assert visits.count() == visits.select("file", "line_no").distinct().count()
    assert visits.count() + bad.count() == lines.count()


def test_lines_added_to_a_loaded_file_are_loaded_later(spark, tmp_path):
    rows = [(f"collect/2026-02-01/0{f}/n.tsv", i, f"u{i}\t1\thttp://a.example/{f}" if i % 5 else "bad") for f in range(4) for i in range(1, 21)]
    lines = spark.createDataFrame(rows, "file STRING, line_no BIGINT, line STRING")
    target = str(tmp_path / "ingest")
    loads = [lines.filter("line_no <= 7 AND file < 'collect/2026-02-01/03'"), lines.filter("line_no <= 7 OR file LIKE '%/01/%'"), lines, lines]
    assert [jobs.ingest_lines(spark, load, target) for load in loads] == [3, 2, 3, 0]
    visits, bad = jobs.ingested_visits(spark, target), jobs.quarantined_lines(spark, target)
    assert sorted((r.file, r.line_no) for r in visits.select("file", "line_no").union(bad.select("file", "line_no")).collect()) == [r[:2] for r in rows]
    assert bad.count() == 16


def test_quarantine_holds_every_row_once(spark, small_dir, tmp_path):
    log = visit_log(spark, small_dir).union(spark.createDataFrame(
        [("u", "t", None), ("u", "t", "http://[::1/x"), ("u", "t", "http://a.example/[x")],
        "uid STRING, ts STRING, url STRING"))
    clean, quarantine = split_quarantine(log, str(tmp_path / "q"))
    c, q = spark.read.parquet(clean), spark.read.parquet(quarantine)
    assert c.count() + q.count() == log.count()
    reasons = {r.url: r.reason for r in q.collect()}
    assert reasons[None] == "null_url" and reasons["http://[::1/x"] == "unbalanced_bracket"
    assert "http://a.example/[x" not in reasons


def test_jobs_keep_carriage_returns_and_backslashes(spark, tmp_path):
    urls = ["http://a.example/x\ry?p\rq=1", "http://b.example/x\ry?p\rq=2", "http://a.example/c\\d?\\=1", "http://a.example/\r"]
    lines = spark.createDataFrame([("f", i, f"u\t1\t{url}") for i, url in enumerate(urls)], "file STRING, line_no BIGINT, line STRING")
    paths = jobs.run_path_host_counts_job(spark, lines, str(tmp_path / "paths")).rows
    assert {tuple(r) for r in paths.collect()} == {("/x\ry/", 2), ("/c\\d/", 1), ("/\r/", 1)}
    params = jobs.run_param_page_counts_job(spark, lines, str(tmp_path / "params")).rows
    assert {tuple(r) for r in params.collect()} == {("p\rq", 2), ("\\", 1)}
