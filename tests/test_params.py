"""Query tokens and parameter names against hand-worked cases."""

from __future__ import annotations

from pyspark.sql import functions as F

from weblens.functions import params as P
from weblens.operators.counts import distinct_page_params, named_page_params
from tests.conftest import log_frame

# query, distinct names (empty ones included), names that are counted
CASES = [
    ("a=1&b=2", ["a", "b"], ["a", "b"]),
    ("a=1&a=2", ["a"], ["a"]),
    ("a=1&A=2", ["A", "a"], ["A", "a"]),
    ("a=", ["a"], ["a"]),
    ("a=b=c", ["a"], ["a"]),
    ("flag", [], []),
    ("=", [], []),
    ("", [], []),
    ("=v", [""], []),
    ("&&a=1&&", ["a"], ["a"]),
    ("a=1;b=2", ["a"], ["a"]),
    ("a=1&amp;b=2", ["a", "amp;b"], ["a", "amp;b"]),
    ("a%5B%5D=1&a[]=2", ["a%5B%5D", "a[]"], ["a%5B%5D", "a[]"]),
    ("==", [""], []),
]


def test_names_per_query(spark):
    log = log_frame(spark, [("u", "t", f"http://h.example/p?{q}") for q, _, _ in CASES])
    pairs = distinct_page_params(log).collect()
    assert {r.page for r in pairs} <= {"h.example/p"}
    every = sorted({r.param for r in pairs})
    assert every == sorted({n for _, names, _ in CASES for n in names})
    for q, names, counted in CASES:
        one = log_frame(spark, [("u", "t", f"http://h.example/p?{q}")])
        assert sorted(r.param for r in distinct_page_params(one).collect()) == names, q
        assert sorted(r.param for r in named_page_params(one).collect()) == counted, q


def test_token_functions(spark):
    df = spark.createDataFrame([("a=1&&b",), ("",), ("k=&=v&a=b=c",)], "q STRING")
    tokens = [r[0] for r in df.select(P.query_tokens("q")).collect()]
    assert tokens == [["a=1", "", "b"], [""], ["k=", "=v", "a=b=c"]]
    kv = df.select(F.explode(P.query_tokens("q")).alias("t")).filter(P.is_key_value("t"))
    got = sorted((r.t, r.n, r.v) for r in kv.select("t", P.param_name("t").alias("n"),
                                                        P.param_value("t").alias("v")).collect())
    assert got == [("=v", "", "v"), ("a=1", "a", "1"), ("a=b=c", "a", "b=c"), ("k=", "k", "")]
