"""Physical plans: no Python evaluation, pruned scans, partial aggregation."""

from __future__ import annotations

from weblens.functions.ranking import top_per_group, with_position
from weblens.operators import counts as C
from weblens.operators import traffic as X
from weblens.sources.tables import visit_log


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_pipelines_stay_in_the_jvm_and_read_only_url(spark, small_dir):
    log = visit_log(spark, small_dir)
    for df in (C.path_host_counts(log), C.param_page_counts(log), C.std_path_host_counts(log)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "ReadSchema: struct<url:string>" in plan
        assert "partial_count" in plan or "PartialAggregate" in plan or "HashAggregate" in plan


def test_distinct_is_combined_before_the_shuffle(spark, small_dir):
    plan = _plan(C.distinct_host_paths(visit_log(spark, small_dir)))
    # One aggregate below the exchange (map side) and one above it.
    assert plan.count("HashAggregate") >= 2


def test_top_per_group_limits_before_the_shuffle(spark, small_dir):
    df = X.top_paths_per_host(visit_log(spark, small_dir))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan


def test_position_numbers_rows_in_order_across_partitions(spark):
    import random
    rng = random.Random(3)
    rows = [(f"k{i}", rng.randint(0, 20)) for i in range(500)]
    df = spark.createDataFrame(rows, "key STRING, n INT").repartition(9)
    from pyspark.sql import functions as F
    got = [(r.key, r.n, r.pos) for r in with_position(df, [F.col("n").desc(), F.col("key").asc()]).collect()]
    want = sorted(rows, key=lambda t: (-t[1], t[0].encode()))
    assert got == [(k, n, i + 1) for i, (k, n) in enumerate(want)]


def test_top_per_group_matches_a_sort(spark):
    from pyspark.sql import functions as F
    rows = [("a", f"p{i}", i % 4) for i in range(30)] + [("b", "x", 1)]
    df = spark.createDataFrame(rows, "host STRING, path STRING, visits INT")
    got = sorted(tuple(r) for r in top_per_group(df, ["host"], [F.col("visits").desc(), F.col("path")], 3).collect())
    a = sorted([r for r in rows if r[0] == "a"], key=lambda t: (-t[2], t[1]))[:3]
    want = sorted([r + (i + 1,) for i, r in enumerate(a)] + [("b", "x", 1, 1)])
    assert got == want


def test_host_reports_test_for_a_host_with_one_pattern(spark, small_dir):
    log = visit_log(spark, small_dir)
    for df in (X.host_visit_counts(log), X.top_paths_per_host(log)):
        conditions = [line for line in df._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Filter" in line]
        assert sum(line.count("RLIKE") for line in conditions) == 1
        assert sum(line.count("regexp_extract") for line in conditions) <= 2
