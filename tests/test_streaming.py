"""Streaming jobs: arrival in several batches, restarts, late lines."""

from __future__ import annotations

import os
import time

import duckdb

from weblens.operators import counts as C
from weblens.plans import streams
from weblens.streaming import counts as S
from weblens.streaming import scans
from weblens.streaming.hourly import line_stream, read_hourly_path_hosts, start_hourly_path_hosts
from tests.conftest import log_frame
from tests.sqlcheck import rows_of_df, rows_of_sql
from tests.test_pipelines import GOLDEN_LOG, PARAM_COUNTS, PATH_COUNTS, RANKED

ODD_ROWS = [("x", "1", None), ("y", "2", "http://[::1/x"), (None, None, "http://a.example/news?id=1&ref=x")]


def _land(spark, folder, rows, index):
    """Write rows as one arriving Parquet file with a modification time in
    arrival order."""
    target = os.path.join(folder, f"batch-{index:03d}")
    log_frame(spark, rows).coalesce(1).write.parquet(target)
    for name in os.listdir(target):
        if name.endswith(".parquet"):
            os.rename(os.path.join(target, name), os.path.join(folder, f"part-{index:03d}.parquet"))
    stamp = time.time() - 1000 + index
    os.utime(os.path.join(folder, f"part-{index:03d}.parquet"), (stamp, stamp))


def _run(spark, start, folder, base):
    query = start(S.visit_stream(spark, folder, "part-*", max_files_per_trigger=1), f"{base}/ck", f"{base}/out")
    query.awaitTermination()


def test_counts_survive_a_restart_between_batches(spark, tmp_path):
    rows = GOLDEN_LOG + ODD_ROWS
    folder, base = str(tmp_path / "in"), str(tmp_path / "q")
    os.makedirs(folder)
    for i in range(3):
        _land(spark, folder, rows[i * 5:(i + 1) * 5], i)
    runs = [(S.start_path_host_counts, "paths"), (S.start_param_page_counts, "params"),
            (S.start_ranked_path_host_counts, "ranked"), (S.start_log_counters, "counters"),
            (S.start_visit_dedup, "dedup")]
    for start, name in runs:
        _run(spark, start, folder, f"{base}/{name}")
    # More rows arrive, repeats included; the same checkpoints resume.
    _land(spark, folder, rows[15:] + rows[:4], 3)
    for start, name in runs:
        _run(spark, start, folder, f"{base}/{name}")
    every = log_frame(spark, rows + rows[:4])
    paths = sorted(tuple(r) for r in S.read_path_host_counts(spark, f"{base}/paths/out").collect())
    assert paths == sorted(tuple(r) for r in C.path_host_counts(every).collect())
    assert set(PATH_COUNTS) <= set(paths)
    params = sorted(tuple(r) for r in S.read_param_page_counts(spark, f"{base}/params/out").collect())
    assert params == sorted(tuple(r) for r in C.param_page_counts(every).collect()) == PARAM_COUNTS
    ranked = S.read_ranked_path_host_counts(spark, f"{base}/ranked/out").orderBy("pos").collect()
    assert [tuple(r) for r in ranked] == [tuple(r) for r in C.ranked_path_host_counts(every).collect()] == RANKED
    want = C.log_counters(every).select("skipped_urls", "skipped_std", "no_query", "rows").collect()[0]
    assert S.read_log_counters(spark, f"{base}/counters/out").collect()[0] == want
    dedup = S.read_visit_dedup(spark, f"{base}/dedup/out")
    assert dedup.count() == len(set(rows))


def _land_lines(spark, folder, lines, index):
    target = os.path.join(folder, f"stage-{index:03d}")
    df = spark.createDataFrame([(f"collect/f{index:03d}", i + 1, s) for i, s in enumerate(lines)],
                               "file STRING, line_no BIGINT, line STRING")
    df.coalesce(1).write.parquet(target)
    for name in os.listdir(target):
        if name.endswith(".parquet"):
            os.rename(os.path.join(target, name), os.path.join(folder, f"a-{index:03d}.parquet"))
    stamp = time.time() - 1000 + index
    os.utime(os.path.join(folder, f"a-{index:03d}.parquet"), (stamp, stamp))


def test_hourly_stream_drops_lines_behind_the_watermark(spark, tmp_path):
    folder = str(tmp_path / "lines")
    os.makedirs(folder)
    arrivals = [
        ["u\t2026-02-01 10:05:00\thttp://a.example/x", "u\t2026-02-01 10:06:00\thttp://b.example/x"],
        [],
        ["u\t2026-02-01 15:00:00\thttp://a.example/y"],
        [],
        # Made-up late lines: the first ends its hour at 13:00, exactly the
        # watermark (15:00 minus two hours), so it is dropped.
        ["u\t2026-02-01 12:30:00\thttp://a.example/x", "u\t2026-02-01 13:10:00\thttp://c.example/x",
         "u\t2026-02-01 13:20:00\thttp://C.example/x/", "u\tnot a time\thttp://a.example/x"],
    ]
    for i, lines in enumerate(arrivals):
        _land_lines(spark, folder, lines, i)
    spark.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", "false")
    try:
        q = start_hourly_path_hosts(line_stream(spark, folder), str(tmp_path / "ck"), str(tmp_path / "out"))
        q.awaitTermination()
    finally:
        spark.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", "true")
    got = sorted((r.hour.strftime("%H:%M"), r.path, r.hosts)
                 for r in read_hourly_path_hosts(spark, str(tmp_path / "out")).collect())
    assert got == [("10:00", "/x", 2), ("13:00", "/x", 1), ("15:00", "/y", 1)]


def test_hourly_stream_resumes_after_a_stop(spark, tmp_path):
    folder, ck, out = str(tmp_path / "lines"), str(tmp_path / "ck"), str(tmp_path / "out")
    os.makedirs(folder)
    # Made-up lines; the third arrival repeats a line (a resent copy).
    arrivals = [
        ["u\t2026-02-01 10:05:00\thttp://a.example/x"], [],
        ["v\t2026-02-01 11:00:00\thttp://b.example/x", "v\t2026-02-01 11:10:00\thttp://b.example/x"], [],
        ["u\t2026-02-01 10:05:00\thttp://a.example/x", "w\t2026-02-01 11:20:00\thttp://c.example/x/"], [],
    ]
    spark.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", "false")
    try:
        for i, lines in enumerate(arrivals[:3]):
            _land_lines(spark, folder, lines, i)
        start_hourly_path_hosts(line_stream(spark, folder), ck, out).awaitTermination()
        for i, lines in enumerate(arrivals[3:], start=3):
            _land_lines(spark, folder, lines, i)
        start_hourly_path_hosts(line_stream(spark, folder), ck, out).awaitTermination()
    finally:
        spark.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", "true")
    got = sorted((r.hour.strftime("%H:%M"), r.path, r.hosts) for r in read_hourly_path_hosts(spark, out).collect())
    assert got == [("10:00", "/x", 1), ("11:00", "/x", 2)]


def test_a_scanner_is_reported_once(spark, tmp_path):
    folder, ck, out = str(tmp_path / "in"), str(tmp_path / "ck"), str(tmp_path / "out")
    os.makedirs(folder)
    # Made-up scans: s reaches the tenth host in the third arrival, t stays at nine, r needs one arrival alone.
    scan = [("s", "1", f"http://h{i}.example/admin/") for i in range(14)]
    arrivals = [scan[:4] * 3, scan[2:9] + [("t", "1", url) for _, _, url in scan[:9]], [*scan[9:], ("r", "1", "http://x.example/"), *(("r", "1", url) for _, _, url in scan)],
                scan + [("t", "1", "http://H3.example/admin"), ("t", "1", "/admin"), ("t", "1", None), *(("-", "1", url) for _, _, url in scan)]]
    given = []
    for i, rows in enumerate(arrivals):
        _land(spark, folder, rows, i)
        scans.start_scan_alerts(S.visit_stream(spark, folder, "part-*"), ck, out).awaitTermination()
        given.append(sorted(tuple(r) for r in scans.read_scan_alerts(spark, out).collect()))
    assert given == [[], [], [("r", "/admin"), ("s", "/admin")], [("r", "/admin"), ("s", "/admin")]]


def test_streams_read_a_table_stored_as_a_folder(spark, tmp_path, monkeypatch):
    log_frame(spark, GOLDEN_LOG + ODD_ROWS).repartition(3).write.parquet(str(tmp_path / "visit_log.parquet"))
    monkeypatch.setattr(streams, "FILES_PER_BATCH", 1)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW visit_log AS SELECT * FROM read_parquet('{tmp_path}/visit_log.parquet/*.parquet')")
    for name in ("path_host_counts", "param_page_counts", "ranked_path_host_counts", "log_counters", "visit_dedup", "scan_alerts"):
        _, expected = rows_of_sql(con, getattr(streams, f"STREAMING_{name.upper()}_SQL"))
        _, actual = rows_of_df(getattr(streams, f"streaming_{name}")(spark, str(tmp_path)))
        assert sorted(map(repr, actual)) == sorted(map(repr, expected)), name


def test_scans_are_counted_exactly(spark):
    # Made-up visits: visitor n requests one path on n distinct hosts, most of them often.
    rows = [(f"v{n}", "1", f"http://h{i}.example/p") for n in range(1, 200) for i in range(n) for _ in range(1 + i % 2)]
    log = log_frame(spark, rows).repartition(7)
    for hosts in (2, 10, 16, 17, 33):
        assert {r.uid for r in scans.scanned_paths(log, hosts).collect()} == {f"v{n}" for n in range(hosts, 200)}
