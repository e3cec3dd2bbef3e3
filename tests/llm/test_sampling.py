"""Importance resampling and fill-in-middle texts against plain versions of them."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib

from pyspark.sql import functions as F

from tests.llm.rows import documents, odd_documents
from weblens.llm import queries
from weblens.llm.fill_in_middle import fill_in_middle, restored
from weblens.llm.importance import importance_resampled, run_hashes, spaced_words

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def runs(text: str | None, longest: int) -> list[str]:
    words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    return [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def test_run_hashes_are_checksums_of_the_runs():
    draw = random.Random(1)
    for _ in range(200):
        text = "".join(draw.choice(["a", "B", "é", "日本", " ", "-", "9", "\x00", "x" * draw.choice([60, 64, 5000])]) for _ in range(30))
        for longest in (1, 3):
            expected = [zlib.crc32(run.encode()) for run in runs(text, longest)]
            assert run_hashes(spaced_words(text), longest).tolist() == expected


def expected_draw(docs, target, percent, least, longest, buckets, seed):
    """``n_features, weight, score, rank`` by id, in plain Python."""
    held, wanted = [0] * buckets, [0] * buckets
    found = {i: [zlib.crc32(r.encode()) % buckets for r in runs(t, longest)] for i, t in docs}
    for counts, features in ((held, found.values()), (wanted, [[zlib.crc32(r.encode()) % buckets for r in runs(t, longest)] for t in target])):
        for b in (b for one in features for b in one):
            counts[b] += 1
    all_held, all_wanted = sum(held) + buckets, sum(wanted) + buckets
    gain = [math.floor(1000 * math.log((t + 1) * all_held / ((s + 1) * all_wanted))) for s, t in zip(held, wanted)]
    out = {}
    for i, features in found.items():
        h, weight = int(sha(f"{seed}:{i}")[:8], 16), sum(gain[b] for b in features)
        out[i] = [len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), None]
    ranked = sorted((i for i, t in docs if len(runs(t, 1)) >= least), key=lambda i: (-out[i][2], i))
    for place, i in enumerate(ranked[:len(ranked) * percent // 100]):
        out[i][3] = place + 1
    return {i: tuple(row) for i, row in out.items()}


def test_draw_equals_a_plain_version(spark):
    draw = random.Random(2)
    texts = [" ".join(draw.choice(["Ab", "cd-ef", "7", "é", "gh"]) for _ in range(draw.randint(0, 30))) for _ in range(60)] + [None, "", " - "]
    target = ["ab ab cd", None, "GH 7 zz"]
    for longest in (1, 2):
        rows = importance_resampled(documents(spark, texts), documents(spark, target).select("text"), percent=30, least_words=5,
                                    longest=longest, buckets=50, seed=7).collect()
        assert {r[0]: tuple(r)[1:] for r in rows} == expected_draw(list(enumerate(texts)), target, 30, 5, longest, 50, 7)


def test_odd_rows_are_all_returned(spark):
    docs = odd_documents(spark)
    rows = importance_resampled(docs, docs, percent=100, least_words=4).collect()
    assert len(rows) == 10
    assert sorted(r["rank"] for r in rows if r["rank"]) == [1, 2, 3, 4]  # three texts, one of them twice
    assert [r["score"] for r in rows if r["doc_id"] is None] == [None]
    assert importance_resampled(docs.limit(0), docs.limit(0)).count() == 0


def expected_middle(i, text, percent=50, spm=80):
    text = text or ""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    h = [int(sha(f"42:{i}")[8 * k:8 * k + 8], 16) for k in range(4)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if i is None or not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return i, len(units), "plain", None, None, text
    if h[3] % 100 < spm:
        return i, len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return i, len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_fill_in_middle_equals_a_plain_version_and_can_be_undone(spark):
    draw = random.Random(3)
    pieces = ["a", "é🙂", " ", "\n", "\t\v", "<", "S>", "<S", "<P", "\x00", "\x1f", " "]
    texts = ["".join(draw.choice(pieces) for _ in range(draw.randint(0, 40))) for _ in range(700)]
    docs = documents(spark, [*texts, None, "", " ", "has <M> inside"]).coalesce(1)
    for percent, spm in ((50, 80), (100, 50)):
        made = fill_in_middle(docs, percent=percent, spm_percent=spm)
        rows = made.select("*", restored(F.col("output"), F.col("form")).alias("back")).collect()
        assert {r["form"] for r in rows} == {"plain", "psm", "spm"}
        originals = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
        for r in rows:
            assert tuple(r)[:6] == expected_middle(r["doc_id"], originals[r["doc_id"]], percent, spm)
            assert r["back"] == originals[r["doc_id"]]


def test_fill_in_middle_of_odd_rows(spark):
    docs = odd_documents(spark)
    rows = fill_in_middle(docs, percent=100).collect()
    assert sorted(map(str, rows)) == sorted(str(r) for r in fill_in_middle(docs.repartition(3), percent=100).collect())
    assert len(rows) == 10 and [r["form"] for r in rows if r["doc_id"] is None] == ["plain"]
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_stored_tables(spark, tmp_path):
    texts = [" ".join(["one two three"] * (i % 9)) for i in range(40)]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("q1", "two two")], "item_id STRING, text STRING").write.parquet(f"{tmp_path}/benchmark.parquet")
    drawn = queries.documents_like_benchmark(spark, str(tmp_path))
    assert drawn.dtypes == [("doc_id", "bigint"), ("n_features", "bigint"), ("weight", "bigint"), ("score", "bigint"), ("rank", "bigint")]
    assert {r[0]: tuple(r)[1:] for r in drawn.collect()} == expected_draw(list(enumerate(texts)), ["two two"], 10, 20, 1, 10_000, 2024)
    middles = queries.fill_in_middle_texts(spark, str(tmp_path))
    assert middles.dtypes == [("doc_id", "bigint"), ("n", "bigint"), ("form", "string"), ("prefix_chars", "bigint"),
                              ("middle_chars", "bigint"), ("output_sha256", "string"), ("restored_sha256", "string")]
    for r in middles.collect():
        assert tuple(r) == (*expected_middle(r["doc_id"], texts[r["doc_id"]])[:5], sha(expected_middle(r["doc_id"], texts[r["doc_id"]])[5]),
                            sha(texts[r["doc_id"]]))
