"""Connected components against a union-find, and host similarity against a
brute force, over the same edges."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from weblens.operators import graph as G
from weblens.operators.graph import (connected_components, host_path_components, host_similarity_top_pairs,
                                     similar_hosts)
from weblens.operators.overlap import at_least, most_similar, similar_sets
from tests.conftest import log_frame


def _union_find(hosts, edges):
    parent = {h: h for h in hosts}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_path = {}
    for h, p in edges:
        by_path.setdefault(p, []).append(h)
    for members in by_path.values():
        for other in members[1:]:
            a, b = find(members[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for h in hosts:
        groups.setdefault(find(h), []).append(h)
    return {h: min(g) for g in groups.values() for h in g}


def test_long_chains_and_random_graphs(spark):
    rng = random.Random(11)
    # A chain h00-h01-...-h39 linked through one path per neighbouring pair,
    # in an order that makes the smallest label travel far.
    hosts = [f"h{i:02d}" for i in range(40)]
    order = hosts[::-1]
    edges = [(order[i], f"/c/{i}") for i in range(39)] + [(order[i + 1], f"/c/{i}") for i in range(39)]
    for _ in range(60):
        edges.append((f"r{rng.randint(0, 30):02d}", f"/r/{rng.randint(0, 25)}"))
    every = sorted({h for h, _ in edges} | {"lonely"})
    got = connected_components(spark.createDataFrame([(h,) for h in every], "host STRING"),
                               spark.createDataFrame(edges, "host STRING, path STRING"))
    assert {r.host: r.component for r in got.collect()} == _union_find(every, edges)


def test_only_deep_paths_link_hosts(spark):
    log = log_frame(spark, [
        ("u", "t", "http://b.example/a/x"), ("u", "t", "http://c.example/a/x/"),
        ("u", "t", "http://c.example/top"), ("u", "t", "http://d.example/top"),
        ("u", "t", "http://[::1/a/x"), ("u", "t", "/a/x"), ("u", "t", "http://:80/a/x")])
    got = {r.host: r.component for r in host_path_components(log).collect()}
    assert got == {"b.example": "b.example", "c.example": "b.example", "d.example": "d.example"}


def _top_similar(edges, k):
    sets = {}
    for h, p in set(edges):
        sets.setdefault(h, set()).add(p)
    out = {}
    for h, mine in sets.items():
        scored = []
        for o, theirs in sets.items():
            both = len(mine & theirs)
            if o != h and both:
                scored.append((-(both / len(mine | theirs)), o))
        out[h] = [(o, -s) for s, o in sorted(scored)[:k]]
    return out


def _collect_ranked(df):
    got = {}
    for r in df.orderBy("host", "rank").collect():
        got.setdefault(r.host, []).append((r.other, r.similarity))
        assert r.rank == len(got[r.host])
    return got


def _same(got, want):
    assert got.keys() == want.keys()
    for h in want:
        assert [o for o, _ in got[h]] == [o for o, _ in want[h]], h
        assert [round(s, 12) for _, s in got[h]] == [round(s, 12) for _, s in want[h]], h


def test_similar_hosts_matches_brute_force(spark):
    rng = random.Random(5)
    edges = []
    # Three paths held by most hosts, so that hot paths and classes matter.
    for i in range(45):
        host = f"h{i:02d}"
        for hot in ("/hot/a", "/hot/b", "/hot/c"):
            if rng.random() < 0.7:
                edges.append((host, hot))
        for _ in range(rng.randint(0, 6)):
            edges.append((host, f"/p/{rng.randint(0, 40)}"))
    # Hosts that only share hot paths, with equal sizes: one class.
    for i in range(8):
        edges += [(f"z{i}", "/hot/a"), (f"z{i}", "/hot/b"), (f"z{i}", f"/own/{i}")]
    edges = sorted(set(edges))
    frame = spark.createDataFrame(edges, "host STRING, path STRING")
    want = _top_similar(edges, 5)
    for limit in (1, 3, 10, 1000):
        _same(_collect_ranked(similar_hosts(frame, 5, limit)), want)
    _same(_collect_ranked(similar_hosts(frame, 2, 3)), _top_similar(edges, 2))


def test_similar_hosts_ties_and_lone_hosts(spark):
    edges = [("b", "/x/1"), ("a", "/x/1"), ("c", "/x/1"), ("d", "/x/1"), ("e", "/x/1"),
             ("f", "/x/1"), ("g", "/x/1"), ("solo", "/y/1"), ("a", "/x/2"), ("b", "/x/2")]
    frame = spark.createDataFrame(edges, "host STRING, path STRING")
    for limit in (1, 100):
        got = _collect_ranked(similar_hosts(frame, 5, limit))
        assert "solo" not in got
        assert got["a"] == [("b", 1.0), ("c", 0.5), ("d", 0.5), ("e", 0.5), ("f", 0.5)]
        assert got["c"] == [("d", 1.0), ("e", 1.0), ("f", 1.0), ("g", 1.0), ("a", 0.5)]


def test_similarity_uses_std_hosts_and_deep_paths(spark):
    log = log_frame(spark, [
        ("u", "t", "http://B.example/a/x"), ("u", "t", "http://c.example/a/x/"),
        ("u", "t", "http://c.example/a/y"), ("u", "t", "http://d.example/top"),
        ("u", "t", "http://e.example/top"), ("u", "t", "http://[::1/a/x")])
    got = _collect_ranked(host_similarity_top_pairs(log))
    assert got == {"b.example": [("c.example", 0.5)], "c.example": [("b.example", 0.5)]}


def test_similar_hosts_random_sizes(spark):
    # Hosts of very different sizes, so that many have five candidates and
    # meet only the hot-path classes of a narrow size range.
    for seed in (1, 2, 3):
        rng = random.Random(seed)
        edges = set()
        for i in range(60):
            host = f"s{i:02d}"
            for j in range(6):
                if rng.random() < 0.5:
                    edges.add((host, f"/hot/{j}"))
            for _ in range(rng.choice((0, 1, 2, 8, 20))):
                edges.add((host, f"/q/{rng.randint(0, 60)}"))
        edges = sorted(edges)
        frame = spark.createDataFrame(edges, "host STRING, path STRING")
        want = _top_similar(edges, 5)
        for limit in (4, 12):
            _same(_collect_ranked(similar_hosts(frame, 5, limit)), want)


def test_similar_hosts_needs_a_positive_k(spark):
    frame = spark.createDataFrame([("a", "/x/1")], "host STRING, path STRING")
    with pytest.raises(ValueError):
        similar_hosts(frame, 0)


def test_mirror_groups_by_hand(spark):
    from tests.conftest import log_frame
    from weblens.operators.graph import mirror_host_groups
    urls = ["a.example/x/1", "a.example/x/2", "b.example/x/2/", "B.example/x/1", "c.example/x/1", "d.example/top", "e.example/x/1"]
    log = log_frame(spark, [("u", "1", f"http://{u}") for u in urls] + [("u", "1", None)])
    assert sorted(map(tuple, mirror_host_groups(log).collect())) == [
        ("a.example", "a.example", 2, 2), ("b.example", "a.example", 2, 2), ("c.example", "c.example", 2, 1),
        ("d.example", "d.example", 1, 0), ("e.example", "c.example", 2, 1)]


@pytest.mark.parametrize("least", [0.3, 0.5, 0.75, 1.0])
def test_pairs_above_similarity_equal_all_pairs(spark, least):
    draw = random.Random(11)
    sets = {f"h{i:03d}": {f"/p/{int(draw.paretovariate(0.6)) % 60}" for _ in range(draw.choice([1, 2, 5, 12, 40]))} for i in range(120)}
    sets |= {f"copy{i}": sets["h007"] for i in range(5)}
    sets |= {f"part{i}": {f"/q/{k}" for k in range(2 ** i)} for i in range(7)}  # neighbours are exactly half alike
    edges = spark.createDataFrame([(h, p) for h, paths in sets.items() for p in paths], "host STRING, path STRING")
    expected = {(a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b]) for a, b in combinations(sorted(sets), 2)}
    got = G.pairs_above_similarity(edges, least).collect()
    assert len(got) == len({(r.host, r.other) for r in got})
    assert {(r.host, r.other): r.similarity for r in got} == {pair: s for pair, s in expected.items() if s >= least}


def test_similar_hosts_store_few_rows_for_many_pairs(spark, tmp_path):
    # 250 hosts share one path, which makes 31,125 pairs.
    edges = spark.createDataFrame([(f"h{i:03d}", p) for i in range(250) for p in ("/x/1", f"/own/{i}")], "host STRING, path STRING")
    context = spark.sparkContext
    before = context.getCheckpointDir()
    context.setCheckpointDir(str(tmp_path))
    try:
        got = _collect_ranked(similar_hosts(edges, 2))
    finally:
        context.setCheckpointDir(before)
    assert got["h000"] == [("h001", 1 / 3), ("h002", 1 / 3)] and len(got) == 250
    assert sum(f.stat().st_size for f in tmp_path.rglob("part-*")) < 200_000


def test_similar_sets_are_the_same_in_many_blocks(spark):
    draw = random.Random(3)
    edges = sorted({(f"h{i:02d}", f"/p/{int(draw.paretovariate(0.7)) % 30}") for i in range(50) for _ in range(draw.choice([1, 4, 15]))})
    frame = spark.createDataFrame(edges, "host STRING, path STRING")
    found = similar_sets(frame, most_similar(3, 4), block_members=60).collect()
    assert len(found) > 3 * 50  # each block of hosts gives its best
    got = {}
    for r in sorted(found, key=lambda r: (r.host, -r.similarity, r.other)):
        got.setdefault(r.host, []).append((r.other, r.similarity))
    _same({h: pairs[:3] for h, pairs in got.items()}, {h: pairs for h, pairs in _top_similar(edges, 3).items() if pairs})


def test_only_alike_pairs_leave_the_comparison(spark, capsys):
    # Every two of the first 60 hosts share two of their five paths; only the copies are alike.
    sets = {f"h{i:02d}": {"/x/1", "/x/2", *(f"/own/{i}/{j}" for j in range(3))} for i in range(60)}
    sets |= {f"near{i}": sets["h07"] | {f"/more/{i}"} for i in range(3)}
    edges = spark.createDataFrame([(h, p) for h, paths in sets.items() for p in paths], "host STRING, path STRING")
    alike = {(a, b) for a, b in combinations(sorted(sets), 2) if len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= 0.5}
    compared = similar_sets(edges, at_least(0.5), block_members=80).collect()
    assert sorted((r.host, r.other) for r in compared) == sorted([*alike, *((b, a) for a, b in alike)])
    pairs = G.pairs_above_similarity(edges, 0.5)
    assert {(r.host, r.other) for r in pairs.collect()} == alike
    pairs.explain()
    assert "FlatMapGroupsInPandas" in capsys.readouterr().out  # the pairs are counted within tasks, not joined
