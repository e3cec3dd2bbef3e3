"""URL rules checked against values worked out by hand."""

from __future__ import annotations

from pyspark.sql import functions as F

from weblens.functions import urls as U

# url, raw host, raw path, slashed path, query, std host, stripped std path
CASES = [
    ("http://a.example/x", "a.example", "/x", "/x/", None, "a.example", "/x"),
    ("https://a.example/x/", "a.example", "/x/", "/x/", None, "a.example", "/x"),
    ("http://a.example/x//", "a.example", "/x//", "/x//", None, "a.example", "/x"),
    ("http://a.example", "a.example", "", "/", None, "a.example", ""),
    ("http://a.example/", "a.example", "/", "/", None, "a.example", ""),
    ("HTTP://A.Example/X", "A.Example", "/X", "/X/", None, "a.example", "/X"),
    ("http://u:p@a.example:8080/x", "u:p@a.example:8080", "/x", "/x/", None, "a.example", "/x"),
    ("a.example/x", "a.example", "/x", "/x/", None, None, "a.example/x"),
    ("//a.example/x", "a.example", "/x", "/x/", None, "a.example", "/x"),
    ("/x/y", "x", "/y", "/y/", None, None, "/x/y"),
    ("a.example:8080/x", "8080", "/x", "/x/", None, None, "8080/x"),
    ("a.example:8080", "8080", "", "/", None, None, "a.example:8080"),
    ("http://a.example/x;v=1", "a.example", "/x;v=1", "/x;v=1/", None, "a.example", "/x"),
    ("http://a.example/x;v=1/", "a.example", "/x;v=1/", "/x;v=1/", None, "a.example", "/x;v=1"),
    ("ws://a.example/x;v=1", "a.example", "/x;v=1", "/x;v=1/", None, "a.example", "/x;v=1"),
    ("http://a.example/x?", "a.example", "/x", "/x/", "", "a.example", "/x"),
    ("http://a.example/x?a=1?b=2#f", "a.example", "/x", "/x/", "a=1?b=2", "a.example", "/x"),
    ("http://a.example/x#f?a=1", "a.example", "/x", "/x/", None, "a.example", "/x"),
    ("http://a.example?u=http://b.example/y", "a.example", "", "/", "u=http://b.example/y", "a.example", ""),
    ("http://[::1]:80/x", "[::1]:80", "/x", "/x/", None, "::1", "/x"),
    ("http://:80/x", ":80", "/x", "/x/", None, "", "/x"),
    ("file:///etc/x", "", "/etc/x", "/etc/x/", None, None, "/etc/x"),
    ("mailto:me@a.example", "me@a.example", "", "/", None, None, "me@a.example"),
    ("http://a_b.example/a b/../%7E", "a_b.example", "/a b/../%7E", "/a b/../%7E/", None, "a_b.example",
     "/a b/../%7E"),
    ("http://Пример.example/é", "Пример.example", "/é", "/é/", None, "пример.example", "/é"),
    ("", "", "", "/", None, None, ""),
]


def test_both_rule_sets_match_hand_worked_cases(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "url STRING")
    got = df.select(
        "url", U.raw_host("url"), U.raw_path("url"), U.slashed(U.raw_path("url")), U.raw_query("url"),
        U.std_host("url"), U.stripped(U.std_path("url"))).collect()
    by_url = {r[0]: tuple(r) for r in got}
    for case in CASES:
        assert by_url[case[0]] == case, case[0]


def test_unbalanced_brackets_only_count_inside_the_authority(spark):
    rows = [("http://[::1/x", True), ("http://a]b/x", True), ("http://[::1]/x", False),
            ("http://a.example/[x", False), ("http://a.example/x?q=[", False), (None, True)]
    df = spark.createDataFrame(rows, "url STRING, bad BOOLEAN")
    for url, bad, got in df.select("url", "bad", U.std_unreadable("url")).collect():
        assert got == bad, url


def test_port_only_urls_have_no_scheme_unless_http(spark):
    rows = [("a.example:8080", ""), ("http:80", "http"), ("HTTPS://x/y", "https"), ("abc:", "abc"),
            ("x1+y.z-w:/p", "x1+y.z-w"), ("//h:1/x", "")]
    df = spark.createDataFrame(rows, "url STRING, scheme STRING")
    for url, want, got in df.select("url", "scheme", U.url_scheme("url")).collect():
        assert got == want, url


def test_ports_and_depth(spark):
    rows = [("http://a.example:8080/x", 8080), ("http://[2001:db8::1]/", None), ("http://[::1]:80/", 80),
            ("http://u:p@h/x", None), ("http://h:123456/", None), ("a.example:80/x", None)]
    df = spark.createDataFrame(rows, "url STRING, port INT")
    for url, want, got in df.select("url", "port", U.url_port("url")).collect():
        assert got == want, url
    depths = spark.createDataFrame([("",), ("/a/b",), ("/a//b",), ("a.example/x",), ("/",)], "p STRING")
    assert [r[0] for r in depths.select(U.path_depth(F.col("p"))).collect()] == [0, 2, 2, 2, 0]


def test_has_std_host_says_whether_there_is_one(spark):
    hosted = ["http://a.example/x", "//a.example", "HTTP://u:p@a.example:80?q", "http://:80/", "http://[::1]/", "//[]", "//a@b#f",
              "http://u@:9", "//a\n", "//@a"]
    hostless = ["", "a.example/x", "http:/a", "http:///x", "http://u@/x", "//@", "//u@?q", "mailto:a@b.example", "http://", "/x//y", "//a@#b"]
    df = spark.createDataFrame([(u, True) for u in hosted] + [(u, False) for u in hostless] + [(None, None)], "url STRING, want BOOLEAN")
    for r in df.select("url", "want", U.has_std_host("url").alias("has"), U.std_host("url").alias("host")).collect():
        assert r.has == r.want and (r.host is not None) == bool(r.want), r
