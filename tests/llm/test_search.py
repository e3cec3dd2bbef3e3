"""Near duplicates, benchmark passages and vector search against brute force."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.rows import documents, odd_documents, sentences
from weblens.llm import near_duplicates as near
from weblens.llm.decontamination import covered_words, with_benchmark_passages, without_contaminated
from weblens.llm.graph import components
from weblens.llm.vector_search import top_products, usable

WORDS = [f"w{i}" for i in range(400)]


def edited(text: str, share: float, draw: random.Random) -> str:
    return " ".join(draw.choice(WORDS) if draw.random() < share else w for w in text.split())


def expected_components(texts: list[str | None], size: int, percent: int) -> list[int]:
    sets = [near.shingles((t or "").encode().lower().split(), size) for t in texts]
    of = list(range(len(texts)))
    changed = True
    links = [(i, j) for i, j in combinations(range(len(texts)), 2)
             if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    while changed:
        changed = False
        for i, j in links:
            low = min(of[i], of[j])
            changed |= of[i] != low or of[j] != low
            of[i] = of[j] = low
    return of


def test_components_equal_brute_force(spark, monkeypatch):
    draw = random.Random(6)
    first = sentences(1, WORDS, 12, 80)
    texts = [*first, first[0], first[1].upper(), None, "", "two words", "Two  words", "one"]
    texts += [edited(t, share, draw) for t in first[:6] for share in (0.01, 0.02, 0.03, 0.05) for _ in range(3)]
    shared = " ".join(WORDS[:60])  # a passage that unrelated documents hold
    texts += [f"{shared} {t}" for t in sentences(2, WORDS, 15, 30)]
    for block in (near.BLOCK_DOCS, 4):  # the second splits every larger group
        monkeypatch.setattr(near, "BLOCK_DOCS", block)
        rows = near.near_duplicates(documents(spark, texts), shingle_words=3, similarity=0.85).collect()
        assert len(rows) == len(texts)
        assert [r["component_id"] for r in sorted(rows, key=lambda r: r["doc_id"])] == expected_components(texts, 3, 85)
        assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in rows)


def test_near_duplicates_of_odd_rows(spark):
    rows = near.near_duplicates(odd_documents(spark)).collect()
    assert len(rows) == 10 and all(r["kept"] for r in rows)
    assert {r["doc_id"]: r["n_shingles"] for r in rows if r["doc_id"]} == {1: 0, 2: 0, 3: 0, 4: 1, 5: 12, 7: 1, 8: 1, 9: 2}
    assert near.near_duplicates(odd_documents(spark).limit(0)).count() == 0


def test_rows_with_one_id_are_linked_by_their_own_text(spark):
    a, b = sentences(5, WORDS, 2, 80)
    rows = [(5, a), (5, b), (6, f"{a} x"), (8, f"{b} y"), (3, f"{b} z")]
    found = near.near_duplicates(spark.createDataFrame(rows, "doc_id BIGINT, text STRING"))
    assert sorted((r["doc_id"], r["component_id"]) for r in found.collect()) == [(3, 3), (5, 3), (5, 5), (6, 5), (8, 3)]


def test_documents_that_only_share_passages_are_no_candidates(spark):
    # Each text holds a passage of the one before and one of the next, so all meet in postings that few others hold.
    parts = sentences(8, [f"{w}{i}" for w in WORDS for i in range(9)], 81, 40)
    texts = [" ".join(parts[i:i + 2]) for i in range(80)]
    texts += [f"{texts[i]} more" for i in range(0, 80, 8)]
    rows = [(str(i).encode(), near.shingle_hashes(t.encode().split(), 3)) for i, t in enumerate(texts)]
    marks = near.signatures([hashes for _, hashes in rows], 64).view("int32").tolist()
    sets = spark.createDataFrame([(digest, m) for (digest, _), m in zip(rows, marks)], "digest BINARY, signature ARRAY<INT>")
    matches = near.matches_needed(0.85)
    assert near.met_in_postings(sets, matches).count() > 40
    groups = {}
    for r in near.candidate_groups(sets, matches).collect():
        groups.setdefault(bytes(r["root"]), set()).add(int(r["digest"]))
    assert sorted(map(sorted, groups.values())) == [[i, 80 + i // 8] for i in range(0, 80, 8)]


def test_sets_that_share_single_values_with_many_others_do_not_meet(spark):
    # As in a large corpus, nearly every value is held by some unrelated set too.
    marks = np.random.default_rng(3).integers(0, 500, (1000, 64))
    marks[1, :40] = marks[0, :40]
    sets = spark.createDataFrame([(str(i).encode(), m) for i, m in enumerate(marks.tolist())], "digest BINARY, signature ARRAY<INT>")
    assert {int(r["digest"]) for r in near.met_in_postings(sets, 39).collect()} == {0, 1}


def test_matched_links_connect_what_all_pairs_connect():
    draw = np.random.default_rng(4)
    marks = draw.integers(0, 3, (150, 12), dtype=np.int32)
    for matches in (6, 8, 9, 12):
        roots = []
        alike = [(i, j) for i, j in combinations(range(150), 2) if (marks[i] == marks[j]).sum() >= matches]
        for links in (alike, near.matched_links(marks, matches)):
            found = near._Links(150)
            for i, j in links:
                found.join(i, j)
            roots.append([found.root(i) for i in range(150)])
        assert roots[0] == roots[1]


def test_matches_needed_leaves_little_to_chance():
    assert near.matches_needed(0.85, 64) < 0.85 * 64
    assert near.matches_needed(1.0, 64) == 64


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = dict(components(spark.createDataFrame(links, "a BIGINT, b BIGINT")).collect())
    assert found == {i: 0 for i in range(1, 21)} | {i: 100 for i in range(101, 140)}


def test_passages_equal_hand_worked_spans(spark):
    items = spark.createDataFrame([("q1", "One two three, four!"), ("q2", "B-52"), ("q3", "..."), (None, "left right"), ("q4", None)],
                                  "item_id STRING, text STRING")
    docs = documents(spark, ["So: ONE  two three. Then TWO three four", "é b 52 flew; b52", "left-right", "none", None])
    found = with_benchmark_passages(docs, items, window=3).select("doc_id", "text", "found", covered_words("found.spans").alias("hit"))
    rows = {r["doc_id"]: r for r in found.collect()}
    assert [rows[i]["found"]["n_words"] for i in range(5)] == [8, 5, 2, 1, 0]
    assert [rows[i]["hit"] for i in range(5)] == [6, 2, 2, 0, 0]
    assert [rows[i]["found"]["items"] for i in range(5)] == [["q1"], ["q2"], [], [], []]
    cut = lambda r: [r["text"][s["start"]:s["end"]] for s in r["found"]["spans"]]
    assert cut(rows[0]) == ["ONE  two three", "TWO three four"]
    assert cut(rows[1]) == ["b 52"] and cut(rows[2]) == ["left-right"]


def test_blocks_of_items_add_up(spark):
    texts = sentences(3, WORDS, 30, 50)
    items = spark.createDataFrame([(i, " ".join(texts[i].split()[k:k + 15])) for i in range(0, 30, 3) for k in (0, 10)],
                                  "item_id BIGINT, text STRING")
    docs = documents(spark, texts)
    once = with_benchmark_passages(docs, items).select("doc_id", "found").collect()
    blocks = with_benchmark_passages(docs, items, block_chars=500).select("doc_id", "found").collect()
    assert sorted(once) == sorted(blocks)
    assert without_contaminated(docs, items).count() == 20


def test_passages_in_odd_rows(spark):
    items = spark.createDataFrame([(1, "c d e f g h i j k l m")], "item_id BIGINT, text STRING")
    assert without_contaminated(odd_documents(spark), items).count() == 8
    assert without_contaminated(odd_documents(spark), items.limit(0)).columns == odd_documents(spark).columns


def test_top_products_equal_brute_force(spark):
    draw = random.Random(7)
    rows = [(i, [float(draw.randint(-9, 9)) for _ in range(6)], "x") for i in range(300)]
    rows += [(i, [1.0, 2.0, 3.0, 4.0, 5.0, 6.0], "same") for i in range(300, 700)]
    rows += [(700, None, "x"), (701, [1.0, None], "x"), (702, [float("nan")] * 6, "x"), (703, [float("inf")] * 6, "x"),
             (704, [], "x"), (None, [1.0] * 6, "x"), (3, rows[3][1], "x")]
    vectors = usable(spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>, score STRING"))
    known = dict((i, v) for i, v, _ in rows[:700])
    found = top_products(vectors, vectors.filter("vec_id % 50 = 0"), k=5, pivots=8, query_block=4).collect()
    expected = []
    for q in range(0, 700, 50):
        scores = sorted((-sum(a * b for a, b in zip(known[q], v)), i) for i, v in known.items() if i != q)
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)]
    assert sorted(tuple(r) for r in found) == expected


@pytest.mark.parametrize("n", [0, 1, 3])
def test_fewer_vectors_than_asked_for(spark, n):
    vectors = usable(spark.createDataFrame([(i, [float(i), 1.0]) for i in range(n)], "vec_id BIGINT, embedding ARRAY<DOUBLE>"))
    assert top_products(vectors, vectors, k=10).count() == n * max(0, n - 1)
