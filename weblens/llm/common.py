"""Table access, word splitting and small column helpers of the corpus operators."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weblens.session import checkpoint_root, scratch_path
from weblens.sources.tables import table_path


def corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of the stored corpus tables under ``root``."""
    return spark.read.parquet(table_path(root, name))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def fold_remainder(doc_id: Column, folds: int) -> Column:
    """``crc32(doc_id as text) mod folds``: a stable split that needs no stored fold column."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to ``fold``; rows without an id belong to none."""
    return F.coalesce(fold_remainder(doc_id, folds) == fold, F.lit(False))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back from there."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


class WorkTables:
    """Intermediate tables as Parquet folders in the shared scratch space, removed together once they are no longer needed."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.path, self.count = spark, scratch_path(spark, name), 0

    def stored(self, df: DataFrame) -> DataFrame:
        """``df`` written to a folder of its own and read back from there."""
        path = f"{self.path}/{self.count}"
        self.count += 1
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def remove(self) -> None:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def ascii_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case, as UTF-8 bytes.

    ``bytes`` methods treat only ASCII letters and ASCII white space, which is
    the rule wanted here: other letters keep their case and other spaces stay
    inside words.
    """
    return (text or "").encode("utf-8", "replace").lower().split()


def fetched(df: DataFrame) -> pd.DataFrame:
    """A small result on the driver, sent as Arrow columns and not row by row."""
    return df.toArrow().to_pandas()


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, where: Column | None = None) -> DataFrame:
    """``doc_id, text, lang, label`` of up to ``rows`` labelled documents, stored for repeated use.

    The labels with the lowest id hashes are taken, so the choice is stable and
    unrelated to the text. Only their ids are broadcast, ``rows`` of them at
    most. A document labelled more than once counts with its highest label;
    rows without an id or a label take no part.
    """
    known = labels.filter(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    if where is not None:
        known = known.filter(where)
    chosen = (known.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    lang = F.col("lang") if "lang" in docs.columns else F.lit(None).cast("string").alias("lang")
    return stored(docs.select("doc_id", "text", lang).join(F.broadcast(chosen), "doc_id"))
