"""Learned reports meet their held-out quality bars."""

from __future__ import annotations

from pyspark.sql import functions as F

from weblens.functions import eventtime as T
from weblens.operators import models as M
from weblens.sources.tables import host_registry, uid_labels, visit_log


def test_bot_scores_cover_every_visitor_and_rank_held_out_bots(spark, data_root):
    root = f"{data_root}/sf0.1"
    log = visit_log(spark, root)
    result = M.bot_user_classifier(log, uid_labels(spark, root))
    rows = result.predictions
    visitors = log.filter(T.is_visitor("uid")).select("uid").distinct().count()
    assert rows.count() == visitors == rows.select("uid").distinct().count()
    assert rows.filter((F.col("bot_score") < 0) | (F.col("bot_score") > 1)).count() == 0
    assert result.held_out_metric is not None and result.held_out_metric >= 0.85
    again = M.bot_user_classifier(log, uid_labels(spark, root)).predictions
    assert sorted(map(tuple, rows.collect())) == sorted(map(tuple, again.collect()))


def test_categories_of_held_out_hosts(spark, data_root):
    root = f"{data_root}/sf0.1"
    result = M.host_category_classifier(visit_log(spark, root), host_registry(spark, root))
    assert result.held_out_metric is not None and result.held_out_metric >= 0.8
    cats = {r.category for r in result.predictions.select("category").distinct().collect()}
    assert cats <= set(M.CATEGORIES)


def test_host_bot_scores_are_weighted_means(spark, small_dir):
    from tests.conftest import log_frame
    # Made-up visitors and scores for the test.
    log = log_frame(spark, [("a", "1", "http://h.example/x"), ("a", "2", "http://h.example/y"),
                            ("b", "3", "http://H.example/z"), ("c", "4", "http://g.example/")])
    scores = spark.createDataFrame([("a", 0.9), ("b", 0.3)], "uid STRING, bot_score DOUBLE")
    got = {r.host: (r.visits, r.scored, r.mean_bot_score) for r in M.bot_score_by_host(log, scores).collect()}
    assert got["g.example"] == (1, 0, None)
    visits, scored, mean = got["h.example"]
    assert (visits, scored) == (3, 3) and abs(mean - (0.9 * 2 + 0.3) / 3) < 1e-12
