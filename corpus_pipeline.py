"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, tables)``: the documents that the stage before
left, and the folder with the other corpus tables. The result of each stage is
stored and read again as the next one's documents, so a lost executor repeats one
stage at most. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblens.llm import decontamination, packing, quality_lm, toxicity
from weblens.llm.common import corpus_table, tokenizer_file
from weblens.llm.near_duplicates import near_duplicates
from weblens.session import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without a significant toxic passage."""
    return toxicity.without_toxic(docs, toxicity.fit(docs, corpus_table(spark, tables, "labels")))


def drop_poor(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that read like trusted text in their language."""
    return quality_lm.without_poor(docs, corpus_table(spark, tables, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near copies, and one of rows that repeat whole.

    Rows that share an id but not their text stay together: they go only if
    none of them is to be kept.
    """
    dropped = near_duplicates(docs).groupBy("doc_id").agg(F.max("kept").alias("kept")).filter("NOT kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns).distinct()


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no passage of a benchmark question or answer."""
    return decontamination.without_contaminated(docs, corpus_table(spark, tables, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token pieces and their places in training sequences of up to 2,048 tokens."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the stored documents; each result is a Parquet folder in the shared scratch space."""
    docs = corpus_table(spark, tables, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
