"""Learned scores: bot visitors and site categories of unregistered hosts.

Features are aggregated per visitor or per host with built-in expressions
(partial aggregation, so a crawler or a hub host does not load one task),
and the models are Spark ML estimators trained and applied on the cluster.
Evaluation sets are fixed by rule, so the held-out quality is reproducible
for the same inputs and seed.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblens.functions import eventtime as T
from weblens.functions import params as P
from weblens.functions import urls as U
from weblens.operators.registry import host_registry_current, uid_labels_current
from weblens.operators.traffic import hosted_visits
from weblens.session import checkpoint_root

log = logging.getLogger(__name__)

CATEGORIES = ("news", "shop", "docs", "forum", "video", "travel", "portal")

_CRAWL_PATHS = ("robots.txt", "sitemap.xml", "favicon.ico")


@dataclass
class ModelResult:
    """Predictions and the held-out quality measure."""

    predictions: DataFrame
    held_out_metric: float | None


# ----------------------------------------------------------------- bots

BOT_FEATURES = ["crawl_share", "log_crawl", "log_visits", "query_share", "log_gap", "log_hours"]


def visitor_features(log_df: DataFrame) -> DataFrame:
    """Per-visitor behaviour features from the whole log."""
    rows = log_df.filter(T.is_visitor("uid")).select(
        "uid", "url", T.event_epoch("ts").alias("e"),
        F.lower(F.substring_index(U.stripped(U.std_path(F.coalesce("url", F.lit("")))), "/", -1)).alias("leaf"))
    agg = rows.groupBy("uid").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("leaf").isin(*_CRAWL_PATHS)).alias("crawl"),
        F.count_if(U.raw_query(F.col("url")).isNotNull()).alias("queries"),
        F.count_distinct(F.floor(F.col("e") / 3600)).alias("hours"),
        (F.max("e") - F.min("e")).alias("span"))
    n = F.col("n")
    return agg.select(
        "uid", "n",
        F.log1p(n).alias("log_visits"),
        (F.col("crawl") / n).alias("crawl_share"),
        (F.col("queries") / n).alias("query_share"),
        F.log1p(F.coalesce(F.col("span") / F.greatest(n - 1, F.lit(1)), F.lit(0.0))).alias("log_gap"),
        F.log1p(F.col("hours")).alias("log_hours"),
        F.log1p(F.col("crawl")).alias("log_crawl"))


def roc_auc(scored: DataFrame, score: str, label: str) -> float | None:
    """Area under the ROC curve of ``score`` against a 0/1 ``label``; None when one class is missing."""
    if scored.select(label).distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label, numBins=0).evaluate(scored)


def held_out_uid(uid: str = "uid"):
    """Visitors kept out of training: uid ending in 0, 1 or 2."""
    return F.col(uid).substr(-1, 1).isin("0", "1", "2")


def bot_user_classifier(log_df: DataFrame, labels: DataFrame) -> ModelResult:
    """Score every visitor for being a bot; report held-out ROC AUC.

    A logistic regression on standardised behaviour features: crawler paths
    (robots, sitemap, favicon), volume, query use, pace and active hours.
    The fit is deterministic for the same inputs.
    """
    checkpoint_root(log_df.sparkSession)
    feats = visitor_features(log_df).fillna(0.0).checkpoint()  # used by the fit, the check and the output
    current = uid_labels_current(labels).select("uid", F.col("is_bot").cast("double").alias("label"))
    labelled = feats.join(current, "uid")
    train = labelled.filter(~held_out_uid())
    model = Pipeline(stages=[
        VectorAssembler(inputCols=BOT_FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True),
        LogisticRegression(labelCol="label", featuresCol="features", maxIter=200, regParam=0.01),
    ]).fit(train)
    scored = model.transform(feats).select(
        "uid", "n", vector_to_array("probability")[1].alias("bot_score"))
    held = scored.join(current, "uid").filter(held_out_uid() & (F.col("n") >= 5))
    auc = roc_auc(held, "bot_score", "label")
    if auc is not None:
        log.info("bot classifier held-out ROC AUC: %.4f", auc)
    out = scored.select("uid", "bot_score", (F.col("bot_score") >= 0.5).alias("is_bot"))
    return ModelResult(out, auc)


def bot_score_by_host(log_df: DataFrame, scores: DataFrame) -> DataFrame:
    """Per std host: visits, visits by scored visitors and their
    visit-weighted mean bot score; visits are pre-aggregated per
    (host, visitor) before the scores are joined."""
    per_uid = hosted_visits(log_df).groupBy("host", "uid").agg(
        F.count(F.lit(1)).alias("n"))
    joined = per_uid.join(scores.select("uid", "bot_score"), "uid", "left")
    scored_n = F.when(F.col("bot_score").isNotNull(), F.col("n")).otherwise(0)
    agg = joined.groupBy("host").agg(
        F.sum("n").alias("visits"), F.sum(scored_n).alias("scored"),
        F.sum(F.col("bot_score") * F.col("n")).alias("_w"))
    return agg.select("host", "visits", "scored",
                      F.when(F.col("scored") > 0, F.col("_w") / F.col("scored")).alias("mean_bot_score"))


# ------------------------------------------------------------ categories

def host_features(log_df: DataFrame, buckets: int = 512) -> DataFrame:
    """``host, rows, features``: per std host, the share of its rows in each token bucket, and its log size.

    Tokens are the lower-cased first path segment (``p:``) and the lower-cased
    parameter names (``q:``) of each row, hashed into ``buckets``. Each row
    also counts once in bucket -1, which gives the host's number of rows.
    """
    rows = hosted_visits(log_df).filter(F.col("host") != "").select(
        "host", "path", U.raw_query("url").alias("query"))
    first = F.lower(F.get(F.filter(F.split("path", "/"), lambda s: s != ""), 0))
    names = F.transform(P.name_set(F.coalesce("query", F.lit(""))), lambda n: F.concat(F.lit("q:"), F.lower(n)))
    tokens = F.array_union(F.array(F.concat(F.lit("p:"), F.coalesce(first, F.lit("")))), names)
    hashed = F.transform(tokens, lambda t: F.pmod(F.xxhash64(t), F.lit(buckets)).cast("int"))
    counts = rows.select("host", F.explode(F.concat(hashed, F.array(F.lit(-1)))).alias("bucket")).groupBy("host", "bucket").agg(
        F.count(F.lit(1)).alias("n"))
    by_host = counts.groupBy("host").agg(F.map_from_entries(F.collect_list(F.struct("bucket", "n"))).alias("held"))
    total = F.col("held")[F.lit(-1)]
    shares = F.transform(F.sequence(F.lit(0), F.lit(buckets - 1)), lambda i: F.coalesce(F.col("held")[i] / total, F.lit(0.0)))
    return by_host.select("host", total.alias("rows"), F.concat(shares, F.array(F.log1p(total))).alias("features"))


def host_category_classifier(log_df: DataFrame, registry: DataFrame, buckets: int = 512) -> ModelResult:
    """Predict the category of unregistered and held-out hosts from all tokens that they serve."""
    checkpoint_root(log_df.sparkSession)
    features = host_features(log_df, buckets).checkpoint()  # used by the fit, the check and the output
    reg = host_registry_current(registry).select("host", "host_id", "category")
    index = F.create_map(*[x for i, c in enumerate(CATEGORIES) for x in (F.lit(c), F.lit(float(i)))])
    data = features.withColumn("features", array_to_vector("features")).join(reg, "host", "left").withColumn(
        "label", index[F.col("category")])
    matched = F.col("host_id").isNotNull()
    held = matched & (F.pmod(F.col("host_id"), F.lit(2)) == 0)
    train = data.filter(matched & ~held & F.col("label").isNotNull())
    model = LogisticRegression(family="multinomial", maxIter=200, regParam=0.001).fit(train)
    names = F.array(*[F.lit(c) for c in CATEGORIES])
    predicted = model.transform(data.filter(~matched | held)).withColumn(
        "predicted", F.element_at(names, F.col("prediction").cast("int") + 1))
    check = predicted.filter(held & F.col("label").isNotNull() & (F.col("rows") >= 20))
    acc = check.agg(F.avg((F.col("predicted") == F.col("category")).cast("double"))).collect()[0][0]
    if acc is not None:
        log.info("category classifier held-out accuracy: %.4f", acc)
    return ModelResult(predicted.select("host", F.col("predicted").alias("category")), acc)
