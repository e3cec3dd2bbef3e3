"""Token counts and packing against whole-text encodings."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.rows import documents, odd_documents
from weblens.llm.common import tokenizer_file
from weblens.llm.packing import assign, encode, pack_documents
from weblens.llm.token_counts import ChunkedCounter, token_count

PIECES = ["a", " ", "  ", "the ", "日本語", "é", "\n", "🙂", "ing", "ou", "xxxxx", "     ", "<s>", "▁", "\x00", "12", "."]


def random_text(draw, pieces, n):
    return "".join(draw.choice(pieces) for _ in range(n))


@pytest.mark.parametrize("pieces", [PIECES, ["ing", "ou", "x"], ["a", " "]])
def test_spliced_counts_equal_whole_counts(pieces):
    counter = ChunkedCounter(tokenizer_file("piece_bpe_32k.model"), chunk=64, overlap=4)
    draw = random.Random(4)
    for _ in range(300):
        text = random_text(draw, pieces, draw.randint(1, 200))
        assert counter.count(text) == len(counter.model.encode(text)), repr(text)


def test_token_counts_of_odd_rows(spark):
    model = tokenizer_file("piece_bpe_32k.model")
    whole = sentencepiece.SentencePieceProcessor(model_file=model)
    rows = odd_documents(spark).select("text", token_count(F.col("text"), model).alias("n")).collect()
    assert len(rows) == 10
    assert all(r["n"] == len(whole.encode(r["text"] or "")) for r in rows)


def test_byte_ids_equal_the_tokenizer_file():
    whole = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    draw = random.Random(5)
    texts = [random_text(draw, [*PIECES, "'s", "<|endoftext|>", "½", "\t"], 40) for _ in range(300)]
    texts += ["a" + " " * 5000 + "b", "\n" * 5000, " " * 4096 + "<|endoftext|>" + "\t" * 4097 + "é"]
    for text in texts:
        assert encode(ranks, text) == whole.encode(text, add_special_tokens=False).ids


def test_cheapest_sequence_with_room_comes_first():
    placed = list(assign([6, 5, 3, 2], [8, 8], linear=1, quadratic=1))
    # 6 and 5 open a sequence each; 3 fits only beside 5, then 2 only beside 6.
    assert placed == [(0, 0, 6, 0), (1, 0, 5, 1), (2, 0, 3, 1), (3, 0, 2, 0)]
    # No sequence has room for 6 tokens, so they are cut.
    assert sorted(assign([6, 6, 6], [8, 8, 2], 1, 1))[-1][2] + 12 <= 18
    assert sum(n for _, _, n, _ in assign([6, 6, 6], [8, 8, 2], 1, 1)) == 18


def test_packing_is_a_round_trip(spark):
    docs = odd_documents(spark).filter("doc_id IS NULL OR doc_id <> 5").union(
        odd_documents(spark).withColumn("doc_id", F.lit(5).cast("bigint")).filter("n_chars = 31").limit(1))
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    pieces = pack_documents(docs, ranks, length=64, group_tokens=1000).collect()
    parts, sequences = defaultdict(dict), defaultdict(dict)
    for p in pieces:
        assert len(p["ids"]) == 4 * p["length"]
        assert p["start"] not in parts[p["doc_id"]] and p["offset"] not in sequences[p["sequence_id"]]
        parts[p["doc_id"]][p["start"]] = np.frombuffer(bytes(p["ids"]), "<u4")
        sequences[p["sequence_id"]][p["offset"]] = p["length"], p["sequence_length"]
    for row in docs.collect():
        ids = np.concatenate([ids for _, ids in sorted(parts[row["doc_id"]].items())])
        assert ids.tolist() == [*encode(ranks, row["text"] or ""), 1]
    for pieces_of in sequences.values():
        at = 0
        for offset, (n, size) in sorted(pieces_of.items()):
            assert offset == at
            at += n
        assert at == size and size <= 64 and size & (size - 1) == 0


def test_packing_an_empty_table(spark):
    assert pack_documents(documents(spark, ["x"]).limit(0), tokenizer_file("byte_bpe_50k.tiktoken")).count() == 0
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(documents(spark, ["x"]), "unused", length=100)
