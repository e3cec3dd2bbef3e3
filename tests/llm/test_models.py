"""Learned operators: exact sums against brute force, quality on held-out made-up texts."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.rows import documents, odd_documents, sentences
from weblens.llm import class_lm, language_id, quality_lm, toxicity

ENGLISH = "the and of that with from this other would when there which people first house water under light".split()
GERMAN = "der und die das nicht eine auch über straße wenn haus wasser schön größe mädchen licht unter leute".split()
INSULTS = ["grumblehead", "snotling", "muckface"]  # made up for the test


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id BIGINT, quality INT, toxic INT")


def test_language_of_held_out_texts(spark):
    texts = sentences(1, ENGLISH, 60) + sentences(2, GERMAN, 60)
    docs = documents(spark, texts, ["en"] * 60 + ["de"] * 60)
    model = language_id.fit(docs, F.col("doc_id") % 2 == 0, per_language=20)
    found = docs.select("lang", language_id.language(model, F.col("text")).alias("p")).collect()
    assert sum(r["lang"] == r["p"]["lang"] for r in found) >= 118
    assert all(0 <= r["p"]["score"] <= 1 for r in found)
    odd = odd_documents(spark).select("doc_id", language_id.language(model, F.col("text")).alias("p")).collect()
    assert {r["doc_id"] for r in odd if r["p"]["lang"] == "und"} == {1, 2, 3}
    assert language_id.fit(docs.limit(0)) is None
    assert docs.select(language_id.language(None, F.col("text")).alias("p")).select("p.lang").distinct().collect() == [("und",)]


def test_presence_ignores_repeats_and_block_borders(monkeypatch):
    once, often = language_id.presence_rows(["abcab", "abcababcab" * 50])
    assert (once > 0).sum() <= (often > 0).sum()
    text = sentences(3, ENGLISH, 1, 200)[0]
    whole = language_id.presence_rows([text])
    monkeypatch.setattr(language_id, "_BLOCK", 37)
    assert (language_id.presence_rows([text]) == whole).all()


def maximal_segments(scores):
    """The definition: the best stretch, then the same left and right of it."""
    best = max(((sum(scores[a:b + 1]), a, b) for a in range(len(scores)) for b in range(a, len(scores))), default=(0, 0, 0))
    if best[0] <= 0:
        return []
    total, a, b = best
    return [*maximal_segments(scores[:a]), (a, b, total), *((x + b + 1, y + b + 1, s) for x, y, s in maximal_segments(scores[b + 1:]))]


def test_segments_equal_their_definition():
    draw = random.Random(8)
    for _ in range(300):
        scores = [draw.uniform(-5, 5) for _ in range(draw.randint(0, 12))]
        found, expected = toxicity.segments(np.array(scores, float)), maximal_segments(scores)
        assert [f[:2] for f in found] == [e[:2] for e in expected]
        assert [f[2] for f in found] == pytest.approx([e[2] for e in expected])


def test_toxic_passages_of_held_out_texts(spark):
    draw = random.Random(9)
    clean = sentences(4, ENGLISH, 200)
    toxic = [" ".join([*t.split()[:20], *draw.sample(INSULTS, 2), *t.split()[20:]]) for t in sentences(5, ENGLISH, 60)]
    docs = documents(spark, clean + toxic)
    marks = labels(spark, [(i, 1, int(i >= 200)) for i in range(260)] + [(None, 1, 1), (3, None, None)])
    model = toxicity.fit(docs, marks, F.col("doc_id") % 4 != 2)
    rows = docs.select("doc_id", toxicity.toxicity(model, F.col("text")).alias("t")).filter("doc_id % 4 = 2").collect()
    assert all((r["t"]["score"] >= 0.3) == (r["doc_id"] >= 200) for r in rows)
    assert all(s["first_word"] == 20 and s["last_word"] == 21 for r in rows for s in r["t"]["segments"])
    kept = toxicity.without_toxic(odd_documents(spark), model)
    assert kept.count() == 10 and kept.columns == odd_documents(spark).columns
    untaught = toxicity.fit(docs, marks.limit(0))
    assert toxicity.without_toxic(docs, untaught).count() == 260


def test_separate_moderate_passages_count_together():
    model = toxicity.ToxicityModel({b"muckf": 3.05}, rate=0.01, decay=1.5, spread=0.1, prior=0.1)
    clean = "water " * 200
    one, many = (toxicity.judged(model, (clean + "muckface ") * n + clean * (12 - n)) for n in (1, 12))  # made up for the test
    assert one[0] < 0.3 and not one[1]
    assert many[0] > 0.9 and len(many[1]) == 12


def test_quality_of_held_out_texts(spark):
    good = sentences(6, ENGLISH, 150) + sentences(7, GERMAN, 150)
    poor = ["".join(random.Random(i).choice("qxzjk#%&§ ") for _ in range(200)) for i in range(30)]  # made-up noise
    docs = documents(spark, good + poor, ["en"] * 150 + ["de"] * 150 + ["en"] * 30)
    marks = labels(spark, [(i, int(i < 300), 0) for i in range(330) if i % 3])
    rows = quality_lm.judged(docs, marks, least=50).collect()
    assert len({(r["lang"], r["max_perplexity"]) for r in rows}) == 2
    rows = [r for r in rows if r["doc_id"] % 3 == 0]
    assert all(not r["accepted"] for r in rows if r["doc_id"] >= 300)
    assert sum(r["accepted"] for r in rows if r["doc_id"] < 300) >= 95


def test_quality_of_odd_rows(spark):
    odd = odd_documents(spark)
    marks = labels(spark, [(i, 1, 0) for i in range(1, 8)])
    kept = quality_lm.without_poor(odd, marks)
    assert kept.columns == odd.columns and kept.filter("doc_id < 4").count() == 3
    rows = quality_lm.judged(odd, marks).collect()
    assert len(rows) == 10 and [r["doc_id"] for r in rows if r["perplexity"] is None] == [1, 2, 3]
    assert not any(r["accepted"] for r in rows if r["perplexity"] is None)
    for docs, known in ((odd.limit(0), marks), (odd, marks.limit(0))):
        assert quality_lm.without_poor(docs, known).count() == docs.count()


def test_repetition_is_poor(spark):
    # Made-up texts: half of the poor ones repeat one good word, the others a good sentence.
    good = sentences(16, ENGLISH, 300)
    poor = [" ".join(text.split()[:n] * (40 // n)) for text in good[:40] for n in (1, 5)]
    docs = documents(spark, good + poor)
    rows = quality_lm.judged(docs, labels(spark, [(i, 1, 0) for i in range(200)]), least=50).collect()
    assert all(not r["accepted"] for r in rows if r["doc_id"] >= 300)
    assert sum(r["accepted"] for r in rows if 200 <= r["doc_id"] < 300) >= 95


def test_rare_characters_keep_their_content():
    table = quality_lm.symbols_of(np.array([ord(c) for c in "ab"]))
    for text in ("ab日b本🙂", "é", "", "ba", "\x00a"):
        expected = [0] * 4 + [x for c in text for x in ([table[ord(c)]] if c in "ab" else [b + 1 for b in c.encode()])]
        assert quality_lm.coded(text, table).tolist() == expected


def test_unseen_clean_texts_are_rarely_rejected(spark):
    draw = random.Random(13)
    texts = ["".join(draw.choice("eeeettaaoinshrdlu  ") for _ in range(200)) for _ in range(1000)]  # made-up text
    docs = documents(spark, texts)
    rows = quality_lm.judged(docs, labels(spark, [(i, 1, 0) for i in range(400)]), rows=100).filter("doc_id >= 400")
    assert rows.count() == 600 and rows.filter("NOT accepted").count() <= 12


def test_quality_models_learn_from_all_trusted_texts(spark):
    docs = spark.range(50_000).selectExpr("id AS doc_id", "CAST(id AS STRING) AS text")
    marks = docs.selectExpr("doc_id", "CAST(doc_id % 10 <> 0 AS INT) AS quality")
    assert quality_lm.trusted_texts(docs, marks.union(marks)).distinct().count() == 45_000
    assert quality_lm.trusted_texts(docs, marks, rows=100).count() == 200


def test_character_probabilities_add_up_to_one(spark):
    texts = documents(spark, sentences(8, ENGLISH, 40))
    model = quality_lm.QualityModel(texts)
    table, lookup = quality_lm.symbols_of(model.alphabet), model.lookups[0].value
    for before in ("", "th", "the w", "zzz"):
        so_far = quality_lm.log_probability(before, table, lookup, 0, 1)
        # One of the 256 bytes of rare characters stands for all of them, as none was seen.
        following = [(chr(c), 1) for c in model.alphabet] + [("\x01", 256)]
        total = sum(n * math.exp(quality_lm.log_probability(before + c, table, lookup, 0, 1) - so_far) for c, n in following)
        assert total == pytest.approx(1, abs=1e-4)


def test_shards_add_up_to_the_whole(spark):
    texts = documents(spark, sentences(9, ENGLISH, 40))
    one, many = quality_lm.QualityModel(texts), quality_lm.QualityModel(texts, shard_rows=300)
    assert one.shards == 1 and many.shards > 2
    a, b = (sorted(m.scored(texts, "p").select("doc_id", "p").collect()) for m in (one, many))
    assert [r["p"] for r in a] == pytest.approx([r["p"] for r in b], rel=1e-5)


def test_word_scores_equal_brute_force(spark):
    texts = [*sentences(10, ENGLISH, 30), *sentences(11, GERMAN, 30), None, "", "unseen ÉÉ words"]
    docs = documents(spark, texts)
    held_out = F.col("doc_id") >= 50
    tokens = [class_lm.tokens(t) for t in texts]
    counts = Counter(w for t in tokens[:50] for w in t)
    n, v = sum(counts.values()), len(counts)
    for lexicon in (10, 1000):  # the first leaves most words to the join
        rows = sorted(class_lm.score_texts(docs, held_out, lexicon=lexicon, classes=4).collect())
        for r, words in zip(rows, tokens):
            assert r["train_tokens"] == n and r["n_tokens"] == len(words)
            assert r["n_known"] == sum(counts[w] > 0 for w in words)
            assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words))
        assert sum(r["score"] for r in rows[50:60]) > sum(r["base_score"] for r in rows[50:60])
    assert class_lm.score_texts(docs, F.lit(True)).filter("n_known > 0 OR base_score <> 0").count() == 0


def test_less_frequent_words_have_the_class_of_their_neighbours(spark):
    draw = random.Random(12)
    words = [[f"{draw.getrandbits(40):x}" for _ in range(2000)] for _ in range(2)]  # words of both kinds take turns
    texts = [" ".join(draw.choice(words[i % 2][:draw.choice((400, 2000))]) for i in range(100)) for _ in range(1000)]
    for lexicon in (1500, 10_000):  # the first leaves most words to the join
        rows = class_lm.score_texts(documents(spark, texts), F.col("doc_id") >= 900, lexicon=lexicon, classes=2)
        gain = rows.filter("held_out").agg(F.sum(F.col("score") - F.col("base_score")) / F.sum("n_tokens")).first()[0]
        assert gain > 0.8 * math.log10(2)


def test_exchange_finds_groups_that_follow_each_other():
    counts = np.random.default_rng(3).integers(1, 50, (10, 10)).astype(float)
    first = np.arange(10) % 3 == 0
    of = class_lm.exchange(counts * (first[:, None] != first), 2)  # both groups are followed by the other one only
    assert len(set(of[first])) == 1 and len(set(of[~first])) == 1 and of[0] != of[1]
