"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own interface; :mod:`weblens.llm.queries`
applies them to the stored corpus tables, and ``corpus_pipeline.py`` at the top
of the repository chains five of them into one cleaning and packing run.
Nothing else in the library depends on this subpackage.
"""
