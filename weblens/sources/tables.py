"""Readers for the stored tables, with their declared schemas.

Schemas are declared, never inferred, so that a folder of many files is
opened without reading every footer and a column of the wrong type fails
at once. Only the columns a query selects are read: Parquet scans prune the
rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

VISIT_LOG_SCHEMA = "uid STRING, ts STRING, url STRING"
LOG_LINES_SCHEMA = "file STRING, line_no BIGINT, line STRING"
HOST_REGISTRY_SCHEMA = (
    "host_id BIGINT, host STRING, site_id BIGINT, category STRING, country STRING, registered TIMESTAMP")
UID_LABELS_SCHEMA = "uid STRING, is_bot BOOLEAN, labeled_at TIMESTAMP, labeler STRING"

_SCHEMAS = {
    "visit_log": VISIT_LOG_SCHEMA,
    "log_lines": LOG_LINES_SCHEMA,
    "host_registry": HOST_REGISTRY_SCHEMA,
    "uid_labels": UID_LABELS_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in the folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the log tables stored as Parquet under ``root``."""
    return spark.read.schema(_SCHEMAS[name]).parquet(table_path(root, name))


def visit_log(spark: SparkSession, root: str) -> DataFrame:
    """The visit log: ``uid, ts, url``, one row per logged page view."""
    return read_table(spark, root, "visit_log")


def log_lines(spark: SparkSession, root: str) -> DataFrame:
    """Collected log files as lines: ``file, line_no, line``."""
    return read_table(spark, root, "log_lines")


def host_registry(spark: SparkSession, root: str) -> DataFrame:
    """Registered hosts, one row per registration."""
    return read_table(spark, root, "host_registry")


def uid_labels(spark: SparkSession, root: str) -> DataFrame:
    """Bot labels of visitors, one row per label given."""
    return read_table(spark, root, "uid_labels")
