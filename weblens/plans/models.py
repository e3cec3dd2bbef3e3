"""Learned reports, as ``(spark, root)`` queries. Their quality is checked
on held-out rows (see the tests), so they have no SQL statement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weblens.operators import models as M
from weblens.sources.tables import host_registry, uid_labels, visit_log


def bot_user_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Bot score and predicted label of every visitor."""
    return M.bot_user_classifier(visit_log(spark, root), uid_labels(spark, root)).predictions


def host_category_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Predicted site category of unregistered and held-out hosts."""
    return M.host_category_classifier(visit_log(spark, root), host_registry(spark, root)).predictions


def bot_score_by_host(spark: SparkSession, root: str) -> DataFrame:
    """Visit-weighted mean bot score of each std host's visitors."""
    log = visit_log(spark, root)
    scores = M.bot_user_classifier(log, uid_labels(spark, root)).predictions
    return M.bot_score_by_host(log, scores)
