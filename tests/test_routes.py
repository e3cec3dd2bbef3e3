"""URL routes, page spellings, moves between hosts and registrations in force, against plain versions."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import duckdb

from tests.conftest import log_frame
from tests.sqlcheck import diff, rows_of_df, rows_of_sql
from weblens.operators import routes
from weblens.operators.sessions import campaign_sessions, host_transition_counts
from weblens.plans import registry, traffic


def expected_templates(paths: list[str], most: int) -> Counter:
    """Templates of one host's distinct paths, by recursion over their parts."""
    out = Counter()

    def grow(template: str, rest: list[list[str]]) -> None:
        out[template] += sum(not parts for parts in rest)
        longer = [parts for parts in rest if parts]
        many = len({parts[0] for parts in longer}) > most
        branches = defaultdict(list)
        for parts in longer:
            branches["*" if many else parts[0]].append(parts[1:])
        for part, below in branches.items():
            grow(f"{template}/{part}", below)

    grow("", [[part for part in path.split("/") if part] for path in paths])
    return +out


def test_route_templates_equal_a_recursive_version(spark):
    draw = random.Random(6)
    hosts = {f"h{i}": sorted({"/".join(["", *(draw.choice(["a", "b", "*", "", *map(str, range(9))]) for _ in range(draw.randint(0, 5)))])
                              for _ in range(draw.choice([3, 40, 400]))}) for i in range(6)}
    pages = spark.createDataFrame([(host, path, 2) for host, paths in hosts.items() for path in paths], "host STRING, path STRING, visits BIGINT")
    for most in (1, 3, 8, 30):
        got = routes.route_templates(pages, most).collect()
        assert {(r.host, r.template): r.paths for r in got} == {
            (host, t): n for host, paths in hosts.items() for t, n in expected_templates(paths, most).items()}
        assert len(got) == len({(r.host, r.template) for r in got}) and all(r.visits == 2 * r.paths for r in got)


def test_thirty_values_stay_and_more_become_a_wildcard(spark):
    rows = [("v", "1", f"http://a.example/item/{i}") for i in range(31)] + [("v", "1", f"http://b.example/item/{i}/") for i in range(30)]
    got = {(r.host, r.template): (r.paths, r.visits) for r in routes.host_route_templates(log_frame(spark, [*rows, ("v", "1", "http://a.example/about")] * 2)).collect()}
    assert got == {("a.example", "/item/*"): (31, 62), ("a.example", "/about"): (1, 2)} | {("b.example", f"/item/{i}"): (1, 2) for i in range(30)}


def remove_dot_segments(path: str) -> str:
    """The steps of RFC 3986, section 5.2.4, for paths that begin with a slash."""
    out = ""
    while path:
        if path.startswith("/./") or path == "/.":
            path = "/" + path[3:]
        elif path.startswith("/../") or path == "/..":
            path, out = "/" + path[4:], out[:max(out.rfind("/"), 0)]
        else:
            part = re.match("/?[^/]*", path)[0]
            path, out = path[len(part):], out + part
    return out


def canonical(path: str) -> str:
    def plain(match: re.Match) -> str:
        char = chr(int(match[1], 16))
        return char if re.fullmatch("[A-Za-z0-9._~-]", char) else match[0].upper()

    return remove_dot_segments(re.sub("%([0-9A-Fa-f]{2})", plain, path)).rstrip("/")


def test_spellings_equal_a_plain_version(spark):
    draw = random.Random(7)
    parts = ["/", "/", "a", ".", "..", "%7e", "%7E", "~", "%2e", "%2f", "%", "%%34%31", "%e9", "B", "é"]
    paths = {"/" + "".join(draw.choice(parts) for _ in range(draw.randint(0, 7))) for _ in range(3000)} | {"/x/../%7eb", "/~b/"}
    spellings = defaultdict(set)
    for path in paths:
        spellings[canonical(path)].add(path)
    log = log_frame(spark, [("v", "1", f"http://A.example:80{path}") for path in paths] * 2)
    got = {r.path: (r.host, r.spellings, r.visits) for r in routes.page_spelling_variants(log).collect()}
    assert got == {path: ("a.example", len(found), 2 * len(found)) for path, found in spellings.items() if len(found) > 1}


def _tables(spark, folder, visits, registrations=()):
    log_frame(spark, visits).coalesce(1).write.parquet(f"{folder}/visit_log.parquet")
    rows = spark.createDataFrame(list(registrations), "host_id BIGINT, host STRING, site_id BIGINT, category STRING, country STRING, registered STRING")
    rows.withColumn("registered", rows.registered.cast("timestamp")).coalesce(1).write.parquet(f"{folder}/host_registry.parquet")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("visit_log", "host_registry"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet/*.parquet')")
    return con


def _same(con, sql, df):
    expected, actual = rows_of_sql(con, sql)[1], rows_of_df(df)[1]
    assert sorted(map(repr, expected)) == sorted(map(repr, actual)), diff(expected, actual)
    return actual


def test_moves_cross_buckets_but_not_sessions(spark, tmp_path):
    visits = [("v", str(t), f"http://{host}/p") for t, host in (
        (100, "b.example"), (100, "a.example"), (100, "a.example"), (1900, "a.example"), (1950, "c.example"), (3700, "b.example"), (9000, "a.example"))]
    visits += [("v", "2500", "/no/host"), ("v", "5400", None), ("w", "10", "http://a.example/"), ("w", "20", "http://b.example/"), ("-", "5", "http://a.example/")]
    draw = random.Random(8)
    visits += [(f"u{draw.randint(1, 9)}", str(draw.randint(0, 90_000)), f"http://{draw.choice('abcd')}.example/") for _ in range(900)]
    con = _tables(spark, str(tmp_path), visits)
    moves = {r[:2]: r[2:] for r in _same(con, traffic.HOST_TRANSITION_COUNTS_SQL, traffic.host_transition_counts(spark, str(tmp_path)))}
    assert len(moves) == 12
    only = log_frame(spark, [v for v in visits if v[0] in "vw"])
    # v: a, b at 100, a at 1900, c at 1950, b at 3700; w: a, b. The last row of v starts a new session.
    assert {tuple(r) for r in host_transition_counts(only).collect()} == {
        ("a.example", "b.example", 2, 2), ("b.example", "a.example", 1, 1), ("a.example", "c.example", 1, 1), ("c.example", "b.example", 1, 1)}


def test_visits_count_under_the_registration_in_force(spark, tmp_path):
    registrations = [(1, "A.example.", 1, "news", None, "2026-02-02 10:00:00.5"), (2, " a.example ", 1, "shop", None, "2026-02-02 12:00:00"),
                     (3, "a.example", 1, None, None, "2026-02-02 12:00:00"), (4, "a.example", 1, "docs", None, "2026-02-05 00:00:00"),
                     (5, "b.example", 1, "video", None, "2020-01-01 00:00:00")]
    times = ["2026-02-01 23:00:00", "2026-02-02 10:00:00", "2026-02-02 10:00:01", "2026-02-02 11:59:59", "2026-02-02 12:00:00", "2026-02-04 08:00:00",
             "2026-02-05 00:00:00", "2026-02-09 00:00:00"]
    visits = [(uid, t, f"http://{host}/") for t in times for uid in ("v", "-", "w", "w") for host in ("a.example", "b.example", "other.example")]
    con = _tables(spark, str(tmp_path), visits, registrations)
    rows = _same(con, registry.DAILY_CATEGORY_VISITS_SQL, registry.daily_category_visits(spark, str(tmp_path)))
    counted = {(str(day), category): (n, visitors) for day, category, n, visitors in rows if category != "video"}
    assert counted == {("2026-02-02", "news"): (8, 2), ("2026-02-02", None): (4, 2), ("2026-02-04", None): (4, 2),
                       ("2026-02-05", "docs"): (4, 2), ("2026-02-09", "docs"): (4, 2)}


def test_sessions_are_credited_to_the_latest_campaign_link(spark):
    at = lambda day, clock: f"2026-02-{day:02d} {clock}"
    rows = [
        ("a", at(2, "10:00:00"), "http://x.example/"), ("a", at(2, "10:20:00"), "http://x.example/?utm_source=&utm_source=mail&utm_medium=m"),
        ("a", at(2, "10:45:00"), "http://x.example/q"),
        ("a", at(3, "10:00:00"), None), ("a", at(4, "10:00:00"), "/?utm_medium=only"),  # still the link of the 2nd
        ("a", at(5, "10:00:00"), "/?utm_source=b=c&utm_campaign=z"), ("a", at(5, "10:00:00"), "/?utm_source=b=c&utm_medium=m"),
        ("b", at(2, "09:00:00"), "/"), ("b", at(3, "09:00:00"), "/?utm_source=mail&utm_medium=m#x"), ("-", at(3, "09:00:00"), "/?utm_source=mail"),
    ]
    got = {tuple(r[:3]): tuple(r[3:]) for r in campaign_sessions(log_frame(spark, rows)).collect()}
    assert got == {("mail", "m", None): (4, 6, 2), ("b=c", "m", None): (1, 2, 1), (None, None, None): (1, 1, 1)}
