"""The shareable log hides rare pages and keeps its key to itself."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from tests.conftest import log_frame
from weblens.operators.sharing import shareable_visits
from weblens.plans import traffic

KEY = "made-up key of the test"


def _visits():
    draw = random.Random(9)
    hosts = ["a.example"] * 30 + [f"h{i}.example" for i in range(30)]
    return [(f"u{draw.randint(1, 12)}", str(draw.randint(0, 300_000)), draw.choice(hosts), draw.choice(["", "/x", "/y", "/z/1", "/z/2"]))
            for _ in range(250)]


def test_rows_equal_a_plain_version(spark):
    visits = _visits() * 2
    on_host, on_page = defaultdict(set), defaultdict(set)
    for uid, _, host, path in visits:
        on_host[host].add(uid)
        on_page[host, path].add(uid)
    expected = Counter((uid, int(t) // 86400, host if len(on_host[host]) >= 5 else None, path if len(on_page[host, path]) >= 5 else None)
                       for uid, t, host, path in visits)
    assert {None, "a.example"} <= {row[2] for row in expected} and None in {row[3] for row in expected}
    log = log_frame(spark, [(uid, t, f"http://{host}{path}") for uid, t, host, path in visits]
                    + [("-", "1", "http://a.example/x"), ("u1", "", "http://a.example/x"), ("u1", "1", "/x"), ("u1", "1", None)])
    rows = shareable_visits(log, KEY).collect()
    names = {}  # pseudonyms by their rows: each visitor's rows are unlike all others'
    for uid in {v[0] for v in visits}:
        own = Counter({row[1:]: n for row, n in expected.items() if row[0] == uid})
        names[frozenset(own.items())] = uid
    found = defaultdict(Counter)
    for r in rows:
        found[r.visitor][(r.day.toordinal() - 719163, r.host, r.path)] += 1
    assert sorted(names[frozenset(own.items())] for own in found.values()) == sorted(names.values())


def test_pseudonyms_depend_on_the_key_alone(spark, capsys):
    log = log_frame(spark, [(f"u{i}", "1", "http://a.example/x") for i in range(9)])
    first, again, other = ({r.visitor for r in shareable_visits(log, key).collect()} for key in (KEY, KEY, "another"))
    assert first == again and len(first) == 9 and not first & other
    shareable_visits(log, KEY).explain(True)
    assert KEY not in capsys.readouterr().out
    with pytest.raises(ValueError, match="empty key"):
        shareable_visits(log, "")


def test_stored_log_holds_no_uid_or_key(spark, tmp_path, monkeypatch):
    log_frame(spark, [(f"u{i}", "1", "http://a.example/x") for i in range(9)]).write.parquet(f"{tmp_path}/visit_log.parquet")
    monkeypatch.setenv("WEBLENS_PSEUDONYM_KEY", KEY)
    first, again = (sorted(tuple(r) for r in traffic.shareable_visit_log(spark, str(tmp_path)).collect()) for _ in range(2))
    assert first == again and {row[2:] for row in first} == {("a.example", "/x")} and not any("u" in row[0] for row in first)
    monkeypatch.delenv("WEBLENS_PSEUDONYM_KEY")
    assert not {row[0] for row in first} & {r.visitor for r in traffic.shareable_visit_log(spark, str(tmp_path)).collect()}
