"""weblens: URL analytics over web-visit logs, built on Spark DataFrames.

Sub-packages:

* ``functions``: column expressions (URL rules, query tokens, event time).
* ``sources``: table and text-file readers and writers.
* ``operators``: DataFrame transforms and aggregations.
* ``plans``: runnable queries that read the stored tables.
* ``streaming``: the same measures kept current over arriving data.
"""
