"""Find passages of test questions and answers inside documents.

Texts are normalised to words joined by single spaces: A-Z in lower case, and
words are runs of digits, ASCII letters and characters beyond ASCII. Every
window of consecutive item words becomes a pattern of one Aho-Corasick
automaton, which reads each document once. Matches are reported as word ranges
and mapped back to character offsets of the original text.

The item table goes to the driver in blocks of bounded size. One block is the
usual case; a larger table is searched block after block, each against all
documents, and the matches add up.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from weblens.llm.common import free_name, stored

WINDOW = 10
BLOCK_CHARS = 1 << 22
FOUND = ("n_words BIGINT, items ARRAY<STRING>, "
         "spans ARRAY<STRUCT<first_word: BIGINT, last_word: BIGINT, start: BIGINT, end: BIGINT>>")

#: Byte map: A-Z to lower case, word characters to themselves, all others to a space.
_KEEP = bytes(b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else b + 32 if 0x41 <= b <= 0x5A else 32
              for b in range(256))


def normalised(text: str | None) -> bytes:
    """UTF-8 text of the same length in bytes, with a space for each character outside words."""
    return (text or "").encode("utf-8", "replace").translate(_KEEP)


def windows(words: list[bytes], size: int) -> set[bytes]:
    """Each run of ``size`` words; fewer words make one window, none make no window."""
    if not words:
        return set()
    return {b" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))}


def item_blocks(items: DataFrame, item_id: str, text: str, size: int, block_chars: int) -> Iterator[dict[bytes, list[str]]]:
    """Windows with the ids of their items, in blocks of about ``block_chars`` item characters."""
    block: dict[bytes, list[str]] = {}
    chars = 0
    for row in items.select(F.col(item_id).cast("string"), F.col(text)).toLocalIterator():
        for window in windows(normalised(row[1]).split(), size):
            ids = block.setdefault(window, [])
            if row[0] is not None:
                ids.append(row[0])
        chars += len(row[1] or "")
        if chars >= block_chars:
            yield block
            block, chars = {}, 0
    if block or not chars:
        yield block


def automaton(patterns: dict[bytes, list[str]]) -> ahocorasick.Automaton:
    """An automaton over whole words: every pattern stands between two spaces."""
    found = ahocorasick.Automaton()
    for window, ids in patterns.items():
        found.add_word(f" {window.decode('latin-1')} ", (len(window), ids))
    found.make_automaton()
    return found


def _char_offsets(raw: bytes, places: np.ndarray) -> np.ndarray:
    """Character offsets in UTF-8 text of the given byte offsets."""
    begins = (np.frombuffer(raw, np.uint8) & 0xC0) != 0x80
    return np.concatenate([[0], np.cumsum(begins)])[places]


def find(text: str | None, search: ahocorasick.Automaton) -> tuple[int, list[str], list[tuple[int, int, int, int]]]:
    """Number of words, items found, and the word and character ranges they cover, merged where they overlap."""
    spaced = normalised(text)
    words = spaced.split()
    if not words or not len(search):
        return len(words), [], []
    line = f" {b' '.join(words).decode('latin-1')} "
    matches = [(end - n, end - 1, ids) for end, (n, ids) in search.iter(line)]
    if not matches:
        return len(words), [], []
    # A match starts at the first character of its first word and ends after its last one.
    word_at = np.cumsum([0, *(len(w) + 1 for w in words)]) + 1
    ranges: list[list[int]] = []
    for first, last in sorted({(int(np.searchsorted(word_at, a)), int(np.searchsorted(word_at, b, side="right")) - 1)
                               for a, b, _ in matches}):
        if ranges and first <= ranges[-1][1] + 1:
            ranges[-1][1] = max(last, ranges[-1][1])
        else:
            ranges.append([first, last])
    inside = np.frombuffer(b" " + spaced + b" ", np.uint8) != 32
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    firsts, lasts = np.array(ranges).T
    chars = _char_offsets((text or "").encode("utf-8", "replace"), np.stack([edges[0::2][firsts], edges[1::2][lasts]]))
    spans = [(a, b, int(s), int(e)) for (a, b), s, e in zip(ranges, *chars)]
    return len(words), sorted({i for *_, ids in matches for i in ids}), spans


def merged(spans: list[tuple[int, int, int, int]]) -> list[tuple[int, int, int, int]]:
    """Ranges joined where they touch or overlap."""
    out: list[tuple[int, int, int, int]] = []
    for a, b, s, e in sorted(spans):
        if out and a <= out[-1][1] + 1:
            p = out[-1]
            out[-1] = (p[0], max(b, p[1]), p[2], max(e, p[3]))
        else:
            out.append((a, b, s, e))
    return out


_built: dict[str, ahocorasick.Automaton] = {}


def _search(name: str, patterns: Broadcast) -> ahocorasick.Automaton:
    """The automaton of the block called ``name``, built once in each worker process."""
    if name not in _built:
        _built.clear()
        _built[name] = automaton(patterns.value)
    return _built[name]


def _finder(patterns: Broadcast):
    name = uuid.uuid4().hex

    @pandas_udf(FOUND)
    def search(batches: Iterator[tuple[pd.Series, pd.DataFrame]]) -> Iterator[pd.DataFrame]:
        known = _search(name, patterns)
        for texts, before in batches:
            rows = []
            for text, items, spans in zip(texts, before["items"], before["spans"]):
                n, new_items, new_spans = find(text, known)
                old = [] if spans is None else [(s["first_word"], s["last_word"], s["start"], s["end"]) for s in spans]
                rows.append((n, sorted({*new_items, *(() if items is None else items)}), merged(old + new_spans) if old else new_spans))
            yield pd.DataFrame(rows, columns=["n_words", "items", "spans"])

    return search


def with_benchmark_passages(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
                            item_text: str = "text", window: int = WINDOW, into: str = "found",
                            block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``docs`` with a column ``into``: number of words, sorted ids of the items found, and covered spans.

    A span gives the first and last covered word (from 0) and the character
    range ``[start, end)`` in the original text. A null text has no words.
    Items without words match nothing; the words of an item without an id
    count as covered, but it has no id to report. Rows are neither joined nor
    dropped, so repeated ids and other columns don't matter.
    """
    spark = docs.sparkSession
    none = F.from_json(F.lit("{}"), FOUND)
    out = docs.withColumn(into, none)
    for i, patterns in enumerate(item_blocks(items, item_id, item_text, window, block_chars)):
        if i:
            out = stored(out)
        out = out.withColumn(into, _finder(spark.sparkContext.broadcast(patterns))(F.col(text), F.col(into)))
    return out


def covered_words(spans: Column) -> Column:
    """Number of words inside the spans."""
    return F.aggregate(spans, F.lit(0).cast("bigint"), lambda n, s: n + s["last_word"] - s["first_word"] + 1)


def without_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """The documents that hold no passage of any item, with their own columns."""
    found = free_name(docs, "found")
    rows = with_benchmark_passages(docs, items, into=found, **options)
    return rows.filter(F.size(F.col(found)["spans"]) == 0).select(*docs.columns)
