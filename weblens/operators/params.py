"""Table transforms over query strings: tokens and parameter names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblens.functions import params as P


def explode_query_tokens(df: DataFrame, query: str = "query", out: str = "token") -> DataFrame:
    """One row per ``&``-separated token of ``query``; rows whose query is
    NULL give no row, a bare ``?`` gives one empty token."""
    return df.withColumn(out, F.explode(P.query_tokens(query)))


def key_value_tokens(df: DataFrame, token: str = "token") -> DataFrame:
    """Keep tokens that contain ``=`` and are not exactly ``=``."""
    return df.filter(P.is_key_value(token))


def param_names(df: DataFrame, token: str = "token", out: str = "param") -> DataFrame:
    """Add the parameter name: the token text before its first ``=``."""
    return df.withColumn(out, P.param_name(token))


def named_params(pairs: DataFrame, param: str = "param") -> DataFrame:
    """Drop pairs whose parameter name is empty."""
    return pairs.filter(F.col(param) != "")
