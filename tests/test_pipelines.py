"""The three counting pipelines on a small hand-checked log."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from weblens.operators import counts as C
from tests.conftest import log_frame

GOLDEN_LOG = [
    ("u1", "1", "http://a.example/news?id=1&ref=x"),
    ("u2", "2", "https://a.example/news?id=2"),
    ("u3", "3", "http://a.example/news/?id=3"),
    ("u4", "4", "http://b.example/news#top"),
    ("u5", "5", "http://B.example:8080/news"),
    ("u6", "6", "http://b.example"),
    ("u7", "7", "http://c.example/?q=&flag&=v"),
    ("u8", "8", "c.example/news?ref=y"),
    ("u9", "9", "http://c.example/docs//"),
    ("u1", "10", "http://a.example/docs;v=1?"),
    ("u1", "11", "http://a.example/news?id=1&ref=x"),
    ("u2", "12", "/news"),
]

RAW_PAIRS = {
    ("B.example:8080", "/news/"), ("a.example", "/docs;v=1/"), ("a.example", "/news/"),
    ("b.example", "/"), ("b.example", "/news/"), ("c.example", "/"),
    ("c.example", "/docs//"), ("c.example", "/news/"), ("news", "/")}
PATH_COUNTS = [("/", 3), ("/docs//", 1), ("/docs;v=1/", 1), ("/news/", 4)]
PAGE_PARAMS = {
    ("a.example/news", "id"), ("a.example/news", "ref"), ("a.example/news/", "id"),
    ("c.example/", ""), ("c.example/", "q"), ("c.example/news", "ref")}
PARAM_COUNTS = [("id", 2), ("q", 1), ("ref", 2)]
RANKED = [("/news", 3, 1), ("", 2, 2), ("/docs", 2, 3), ("c.example/news", 1, 4)]


def test_hosts_per_raw_path(spark):
    log = log_frame(spark, GOLDEN_LOG)
    assert {tuple(r) for r in C.distinct_host_paths(log).collect()} == RAW_PAIRS
    assert sorted(tuple(r) for r in C.path_host_counts(log).collect()) == PATH_COUNTS
    ordered = C.sort_by_key(C.path_host_counts(log), "path").collect()
    assert [(r.path, r["count"], r.pos) for r in ordered] == [(p, c, i + 1) for i, (p, c) in enumerate(PATH_COUNTS)]


def test_pages_per_parameter(spark):
    log = log_frame(spark, GOLDEN_LOG)
    assert {tuple(r) for r in C.distinct_page_params(log).collect()} == PAGE_PARAMS
    assert sorted(tuple(r) for r in C.param_page_counts(log).collect()) == PARAM_COUNTS
    ranked = C.rank_by_count(C.param_page_counts(log), "param").collect()
    assert [(r.param, r["count"], r.pos) for r in ranked] == [("id", 2, 1), ("ref", 2, 2), ("q", 1, 3)]


def test_ranked_std_paths_in_order(spark):
    log = log_frame(spark, GOLDEN_LOG)
    got = [tuple(r) for r in C.ranked_path_host_counts(log).collect()]
    assert got == RANKED


def test_counters(spark):
    log = log_frame(spark, GOLDEN_LOG + [("x", "1", None), ("y", "2", "http://[::1/x")])
    row = C.log_counters(log).collect()[0]
    assert row.asDict() == {"rows": 14, "skipped_urls": 1, "skipped_std": 2, "no_query": 6}


def test_results_ignore_copies_order_uid_and_ts(spark):
    rng = random.Random(7)
    shuffled = [(f"z{rng.randint(0, 9)}", str(rng.random()), url) for _, _, url in GOLDEN_LOG * 3]
    rng.shuffle(shuffled)
    log = log_frame(spark, shuffled).repartition(5)
    assert sorted(tuple(r) for r in C.path_host_counts(log).collect()) == PATH_COUNTS
    assert sorted(tuple(r) for r in C.param_page_counts(log).collect()) == PARAM_COUNTS
    assert [tuple(r) for r in C.ranked_path_host_counts(log).collect()] == RANKED


def test_counts_sum_to_distinct_pairs(spark, small_dir):
    from weblens.sources.tables import visit_log
    log = visit_log(spark, small_dir)
    pairs = C.distinct_host_paths(log).count()
    assert C.path_host_counts(log).agg(F.sum("count")).collect()[0][0] == pairs
    std_pairs = C.distinct_host_paths_std(log).count()
    assert C.ranked_path_host_counts(log).agg(F.sum("count")).collect()[0][0] == std_pairs
    named = C.named_page_params(log).count()
    assert C.param_page_counts(log).agg(F.sum("count")).collect()[0][0] == named


def test_unreadable_rows_can_stop_the_job(spark):
    import pytest
    log = log_frame(spark, [("u", "t", "http://[::1/x")])
    with pytest.raises(Exception, match="unreadable URL"):
        C.std_host_paths(log, on_error="fail").collect()
    assert C.std_host_paths(log, on_error="skip").count() == 0
