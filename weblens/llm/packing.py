"""Pack token ids into training sequences of equal attention cost.

Every task tokenises its own documents and packs them in groups of about a
million tokens, so nothing is shuffled and memory is bounded by a group (or by
one document). In a group the documents go in descending length, each to the
sequence of lowest estimated cost that still has room for it. The cost of a
piece of ``n`` tokens is ``linear * n + quadratic * n**2``: attention sees only
the piece's own tokens. A document that fits nowhere whole is cut: its head
fills the cheapest sequence with room, its tail goes on as a shorter document.
What is left when all sequences of a group are full moves to the next group; at
a task's end the rest fills sequences whose lengths are powers of two. So every
sequence is full, and its length is ``length`` or a smaller power of two.
"""

from __future__ import annotations

import base64
import heapq
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The split pattern of the byte-level vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
GROUP_TOKENS = 1 << 20
PACKED = ("doc_id BIGINT, start BIGINT, length BIGINT, ids BINARY, doc_tokens BIGINT, "
          "sequence_id BIGINT, offset BIGINT, sequence_length BIGINT")


#: White space runs from this length on are encoded apart: the split pattern recurses once for each character of a run.
LONG_RUN = re.compile(r"\s{4096,}")


@lru_cache(maxsize=4)
def byte_encoder(rank_file: str, split: str = SPLIT) -> tiktoken.Encoding:
    """The byte-level encoder of a rank file; its next free id is the end-of-text token."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=split, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def encode(rank_file: str, text: str) -> list[int]:
    """Ids of a text; the end-of-text string inside it is that one token."""
    encoder = byte_encoder(rank_file)
    if END_OF_TEXT in text:
        ids = []
        for i, part in enumerate(text.split(END_OF_TEXT)):
            ids += ([encoder.eot_token] if i else []) + encode(rank_file, part)
        return ids
    ids, at = [], 0
    for run in LONG_RUN.finditer(text) if len(text) >= 4096 else ():
        # The split pattern takes a run as one word, but for a last character that the next word may take.
        end = run.end() - (run.end() < len(text))
        ids += encoder.encode_ordinary(text[at:run.start()])
        ids += byte_encoder(rank_file, r"(?s).+").encode_ordinary(text[run.start():end])
        at = end
    return ids + encoder.encode_ordinary(text[at:])


def assign(lengths: list[int], rooms: list[int], linear: float, quadratic: float) -> Iterator[tuple[int, int, int, int]]:
    """Fill sequences with ``rooms``: ``(document, start, length, sequence)`` of each piece placed.

    Documents go by descending length to the cheapest sequence with room for
    them, cut only if none has. Pieces come in the order of their place in
    each sequence. Stops when all rooms are full or all documents placed.
    """
    room, cost = np.array(rooms, dtype=np.int64), np.zeros(len(rooms))
    waiting = [(-n, i, 0) for i, n in enumerate(lengths) if n]
    heapq.heapify(waiting)
    left = int(room.sum())
    while waiting and left:
        n, i, start = heapq.heappop(waiting)
        n = -n
        fits = room >= n
        open_ = fits if fits.any() else room > 0
        s = int(np.where(open_, cost, np.inf).argmin())
        take = min(n, int(room[s]))
        room[s] -= take
        left -= take
        cost[s] += linear * take + quadratic * take * take
        yield i, start, take, s
        if take < n:
            heapq.heappush(waiting, (take - n, i, start + take))


def _powers(n: int) -> list[int]:
    """Powers of two, largest first, that add up to ``n``."""
    return [1 << b for b in range(n.bit_length() - 1, -1, -1) if n >> b & 1]


class _Packer:
    """Packs the documents of one task. A waiting document is ``(doc_id, ids, start, doc_tokens)``."""

    def __init__(self, length: int, linear: float, quadratic: float, first_sequence: int):
        self.length, self.linear, self.quadratic, self.next = length, linear, quadratic, first_sequence
        self.waiting: list[tuple] = []
        self.tokens = 0

    def add(self, doc_id, ids: np.ndarray) -> None:
        self.waiting.append((doc_id, ids, 0, len(ids)))
        self.tokens += len(ids)

    def pack(self, last: bool) -> pd.DataFrame:
        """Full sequences from what waits; the rest waits on, or is packed too if ``last``."""
        rooms = [self.length] * (self.tokens // self.length) + (_powers(self.tokens % self.length) if last else [])
        filled, done, rows = [0] * len(rooms), [0] * len(self.waiting), []
        for i, start, n, s in assign([len(d[1]) for d in self.waiting], rooms, self.linear, self.quadratic):
            doc_id, ids, before, doc_tokens = self.waiting[i]
            rows.append((doc_id, before + start, n, ids[start:start + n].tobytes(), doc_tokens, self.next + s, filled[s], rooms[s]))
            filled[s] += n
            done[i] = start + n
        self.waiting = [(d, ids[k:], at + k, n) for (d, ids, at, n), k in zip(self.waiting, done) if k < len(ids)]
        self.tokens -= sum(rooms)
        self.next += len(rooms)
        out = pd.DataFrame(rows, columns=[c.split()[0] for c in PACKED.split(", ")])
        return out.astype({"doc_id": "Int64"})


def pack_documents(docs: DataFrame, rank_file: str, doc_id: str = "doc_id", text: str = "text", end_id: int = 1,
                   length: int = 2048, linear: float = 1.0, quadratic: float = 1 / 2048,
                   group_tokens: int = GROUP_TOKENS) -> DataFrame:
    """Token pieces with their place in packed sequences, one row per piece.

    A document is its ids followed by ``end_id``; a null text is empty and so
    has that one id. ``ids`` holds a piece's ids as little-endian unsigned
    32-bit integers, ``start`` the number of its document's ids before it,
    ``offset`` its place in the sequence. Equal or null document ids are packed
    row by row like any others; other columns are not read.
    """
    if length < 1 or length & (length - 1):
        raise ValueError("length must be a power of two")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packer = _Packer(length, linear, quadratic, TaskContext.get().partitionId() << 33)
        for batch in batches:
            for key, value in zip(batch["doc_id"], batch["text"]):
                ids = encode(rank_file, value) if value else []
                packer.add(None if pd.isna(key) else int(key), np.array([*ids, end_id], dtype="<u4"))
                if packer.tokens >= group_tokens:
                    yield packer.pack(last=False)
        yield packer.pack(last=True)

    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInPandas(pack, PACKED)


def ids_checksum(ids: Column) -> Column:
    """Unsigned CRC-32 of a piece's packed ids."""
    return F.crc32(ids)
