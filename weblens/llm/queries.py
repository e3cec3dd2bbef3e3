"""The corpus operators applied to the stored corpus tables.

Every function takes the session and the folder of the tables and returns one
row for each document, page, piece or match, for all of the table.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblens.llm import (class_lm, decontamination, fill_in_middle, html_text, importance, language_id, near_duplicates, packing,
                         personal_data, quality_lm, token_counts, toxicity, vector_search)
from weblens.llm.common import corpus_table, in_fold, tokenizer_file

logger = logging.getLogger(__name__)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 4,096."""
    docs = corpus_table(spark, root, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        token_counts.token_count(F.col("text"), tokenizer_file("piece_bpe_32k.model")).alias("n_tokens"))
    return docs.withColumn("over_limit", F.col("n_tokens") > 4096)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents as token pieces packed into sequences of up to 2,048 tokens."""
    pieces = packing.pack_documents(corpus_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
    return pieces.select("doc_id", "start", "length", packing.ids_checksum(F.col("ids")).alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset", "sequence_length")


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents with the benchmark items whose passages they hold."""
    docs = decontamination.with_benchmark_passages(
        corpus_table(spark, root, "documents").select("doc_id", "text"), corpus_table(spark, root, "benchmark"))
    hit = decontamination.covered_words(F.col("found.spans"))
    return docs.select("doc_id", "found.n_words", hit.alias("n_hit"), F.size("found.items").cast("bigint").alias("n_items"),
                       F.sha2(F.array_join("found.items", ",").cast("binary"), 256).alias("items_sha256"),
                       (hit > 0).alias("contaminated"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    docs = corpus_table(spark, root, "documents")
    held_out = in_fold(F.col("doc_id"), 4, 2)
    model = language_id.fit(docs, ~held_out)
    return (docs.select("doc_id", held_out.alias("held_out"), language_id.language(model, F.col("text")).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def page_articles(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    pages = corpus_table(spark, root, "pages").select("page_id", "url", html_text.article(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("bigint"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels of three quarters of them."""
    docs, labels = corpus_table(spark, root, "documents"), corpus_table(spark, root, "labels")
    held_out = in_fold(F.col("doc_id"), 4, 2)
    model = toxicity.fit(docs, labels, ~held_out)
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(model, F.col("text")).alias("found"))
    return scored.select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.3).cast("int").alias("predicted"),
                         "found.segments")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Perplexity of every document under a model of trusted text, and whether it is accepted.

    Labelled documents whose id is a multiple of five take no part in learning. The
    shares of them that are accepted are logged.
    """
    docs, labels = corpus_table(spark, root, "documents"), corpus_table(spark, root, "labels")
    found = quality_lm.judged(docs, labels.filter("doc_id % 5 <> 0"))
    for row in quality_lm.accepted_shares(found, labels.filter("doc_id % 5 = 0")).collect():
        logger.info("held-out documents of quality %s: %s, accepted: %.3f", *row)
    return found


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles, directly or through others."""
    return near_duplicates.near_duplicates(corpus_table(spark, root, "documents"), shingle_words=3, similarity=0.85)


def document_log_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of every document under a class-based bigram model of six sevenths of them."""
    return class_lm.score_texts(corpus_table(spark, root, "documents"), in_fold(F.col("doc_id"), 7, 2))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector with all others, in steps of 1/1024."""
    stored_vectors = vector_search.usable(corpus_table(spark, root, "embeddings"))
    vectors = stored_vectors.select("vec_id", F.transform("vector", lambda x: F.floor(x * 1024).cast("double")).alias("vector"))
    best = vector_search.top_products(vectors, vectors.filter("vec_id % 100 = 0"), k=10)
    return best.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", F.col("score").cast("bigint").alias("score"))


def documents_like_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of the documents, drawn so that their words resemble those of the benchmark items."""
    return importance.importance_resampled(corpus_table(spark, root, "documents"), corpus_table(spark, root, "benchmark"))


def fill_in_middle_texts(spark: SparkSession, root: str) -> DataFrame:
    """Checksums of the fill-in-middle form of every document and of the text restored from it."""
    docs = fill_in_middle.fill_in_middle(corpus_table(spark, root, "documents"))
    original = fill_in_middle.restored(F.col("output"), F.col("form"))
    return docs.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
                       F.sha2(original.cast("binary"), 256).alias("restored_sha256"))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Places of personal data in every document, with a checksum of those of the usual forms."""
    found = personal_data.personal_data(corpus_table(spark, root, "documents"))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone",
                        F.sha2(F.col("base").cast("binary"), 256).alias("base_sha256"), "spans")
