"""Column expressions for query-string tokens and parameter names.

A query is split at every ``&`` (``;`` is not a separator) and empty tokens
are kept. A token carries a parameter when it contains ``=`` and is not
exactly ``=``; its name is the text before the first ``=``, case-sensitive
and not decoded, and its value the text after it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def query_tokens(query) -> Column:
    """Array of the ``&``-separated tokens of a query, empty ones kept."""
    return F.split(_col(query), "&", -1)


def is_key_value(token) -> Column:
    """True for tokens that hold ``=`` and are not exactly ``=``."""
    t = _col(token)
    return t.contains("=") & (t != "=")


def param_name(token) -> Column:
    """Text of the token before its first ``=``."""
    return F.substring_index(_col(token), "=", 1)


def param_value(token) -> Column:
    """Text of the token after its first ``=`` (``''`` for ``k=``)."""
    t = _col(token)
    return t.substr(F.instr(t, "=") + 1, F.length(t) + 1)


def name_set(query) -> Column:
    """Distinct non-empty parameter names of a query, as an array.

    Built with higher-order array functions, so a row's names stay within the
    row and no shuffle or explode is needed to de-duplicate them.
    """
    tokens = F.filter(query_tokens(query), is_key_value)
    names = F.transform(tokens, param_name)
    return F.array_distinct(F.filter(names, lambda n: n != ""))
