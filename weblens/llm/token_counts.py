"""Exact token counts of whole texts, huge ones included.

A long text is encoded in overlapping chunks. Two neighbouring chunks are
spliced at a common boundary: a character position at which both encodings
start a token and which no piece of the vocabulary can span. The vocabulary
proves the second part: a merge across the position would need a piece that
holds the two characters around it side by side, so a pair of characters that
no piece holds is a boundary in every encoding, whatever stands around it. If
the overlap has no such position, it is widened until it has one; a text
without any boundary is then encoded in one go. Counts therefore equal those of
the whole text, while memory stays bounded by a chunk.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

CHUNK = 1 << 14
OVERLAP = 1 << 7


class ChunkedCounter:
    """Counts the pieces of texts under one sentencepiece model.

    Only models whose normaliser leaves characters as they are (spaces become
    the piece marker) can be cut; with any other model texts are encoded whole.
    """

    def __init__(self, model_file: str, chunk: int = CHUNK, overlap: int = OVERLAP):
        if chunk < 2 or overlap < 1:
            raise ValueError("chunk must be 2 or more and overlap 1 or more")
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.chunk, self.overlap = chunk, overlap
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.inside = {piece[i:i + 2] for piece in pieces for i in range(len(piece) - 1)}
        self.widths = np.array([self._width(i, piece) for i, piece in enumerate(pieces)], dtype=np.int64)
        probe = "Ａ  Å\t\nΩ x"
        self.cuttable = self.model.normalize(probe).lstrip("▁") == probe.replace(" ", "▁")

    def _splits(self, text: str, at: int) -> bool:
        return text[at - 1:at + 1].replace(" ", "▁") not in self.inside

    def _width(self, i: int, piece: str) -> int:
        """Characters of text a piece covers; of the bytes of a character outside the vocabulary, the first counts."""
        if self.model.is_byte(i):
            return int(not 0x80 <= int(piece[1:-1], 16) < 0xC0)
        return len(piece)

    def _starts(self, text: str) -> np.ndarray:
        """Character offset at which each piece of ``text`` starts; the encoder puts one space before the text."""
        widths = self.widths[self.model.encode(text, return_type="numpy")]
        return np.cumsum(widths) - widths - 1

    @staticmethod
    def _index(starts: np.ndarray, offset: int) -> int | None:
        """Index of the piece that starts at ``offset``, if one does."""
        i = int(np.searchsorted(starts, offset, side="right")) - 1
        return i if i >= 0 and starts[i] == offset else None

    def _splice(self, text, left_at, left, right_at, right, end) -> tuple[int, int, int] | None:
        """A common boundary in the overlap and the two piece indexes there."""
        for at in range(right_at + 1, end):
            if self._splits(text, at):
                i, j = self._index(left, at - left_at), self._index(right, at - right_at)
                if i is not None and j is not None:
                    return at, i, j
        return None

    def count(self, text: str) -> int:
        if len(text) <= self.chunk or not self.cuttable:
            return len(self.model.encode(text, return_type="numpy"))
        total = 0
        left_at, left, first, end = 0, self._starts(text[:self.chunk]), 0, self.chunk
        start = 0  # pieces before this character are in the total
        while end < len(text):
            overlap = self.overlap
            while True:
                # One character before a proven boundary is context enough.
                right_at = max(end - overlap, start - 1, 0)
                new_end = min(end + self.chunk, len(text))
                right = self._starts(text[right_at:new_end])
                whole = right_at == max(start - 1, 0)
                found = None if whole else self._splice(text, left_at, left, right_at, right, end)
                if found or whole:
                    break
                overlap *= 2
            if found:
                start, i, j = found
                total += i - first
                first = j
            else:
                first = self._index(right, start - right_at) if start else 0
            left_at, left, end = right_at, right, new_end
        return total + len(left) - first


@lru_cache(maxsize=4)
def _counter(model_file: str, chunk: int, overlap: int) -> ChunkedCounter:
    return ChunkedCounter(model_file, chunk, overlap)


def token_count(text: Column, model_file: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> Column:
    """Number of pieces of each whole text; null counts as empty, which has 0.

    No begin, end or other special pieces are added. ``model_file`` must be
    readable at that path on every executor.
    """

    @pandas_udf("bigint")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(model_file, chunk, overlap)
        for texts in batches:
            yield pd.Series([counter.count(t) if t else 0 for t in texts], dtype="int64")

    return count(text)
