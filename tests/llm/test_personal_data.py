"""Personal data against Python's patterns, and what contexts reveal. All addresses and numbers are made up."""

from __future__ import annotations

import hashlib
import random
import re

from tests.llm.rows import documents, odd_documents
from weblens.llm import queries
from weblens.llm.personal_data import personal_data

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def valid(kind: str, match: str) -> bool:
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        total = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
        return 13 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def usual(text: str | None) -> list[str]:
    return [f"{kind}:{m.start()}:{m.end()}" for kind, pattern in PATTERNS.items()
            for m in re.finditer(pattern, text or "") if valid(kind, m[0])]


def test_usual_forms_equal_the_plain_patterns(spark):
    draw = random.Random(4)
    pieces = ["a@b.c", "_x@d.e", "@", ".", "1.2.3.4", "256.1.1.1", ".0007", "4111 1111 1111 1111", "4111111111111112", "-", " ", "+1 (017) 555-7713",
              "+49", "1", "23", "456789", "é🙂", "x", "\n", ")", "(", "%"]
    texts = ["".join(draw.choice(pieces) for _ in range(draw.randint(1, 14))) for _ in range(1500)]
    texts += ["a@b.c" * 3000, "7" * 50_000, "a." * 30_000 + "@", "x@y" + ".z" * 30_000, "1.1." * 20_000, "+1 " * 20_000]
    rows = personal_data(documents(spark, texts), support=10_000).collect()
    assert len(rows) == len(texts)
    for r in rows:
        found = usual(texts[r["doc_id"]])
        assert r["base"] == ",".join(found), texts[r["doc_id"]][:200]
        assert [r[f"n_{kind}"] for kind in PATTERNS] == [sum(f.startswith(kind) for f in found) for kind in PATTERNS]


def test_contexts_reveal_unusual_forms(spark):
    draw = random.Random(5)
    texts = [f"Item {i} for you. Call me at +1 202 555 {draw.randint(1000, 9999)} or write to box{i}@mail.example today" for i in range(20)]
    texts += ["Nobody home? Call me at 555-0199-22 then", "Just write to jo (at) mail.example now", "The part 555-0199-23 was sold",
              "Also known: dial 555-0199-22 here", "Pages 100-200 and 300"]
    rows = {r["doc_id"]: r for r in personal_data(documents(spark, texts)).collect()}
    added = {i: set(r["spans"].split(",")) - set(r["base"].split(",")) for i, r in rows.items()}
    place = {i: f"phone:{texts[i].index('555')}:{texts[i].index('555') + 11}" for i in (20, 23)}
    start = texts[21].index("jo ")
    assert {i: found for i, found in added.items() if found} == {
        20: {place[20]}, 21: {f"email:{start}:{start + len('jo (at) mail.example')}"}, 23: {place[23]}}


def test_what_contexts_revealed_reveals_more(spark):
    texts = [f"phone +1 202 555 {1000 + i}" for i in range(20)] + [f"phone 555-0{100 + i}-22" for i in range(5)]
    texts += [f"home {i} line 555-0{100 + i}-22" for i in range(5)] + ["our line 555-0777-22"]
    rows = {r["doc_id"]: r["spans"] for r in personal_data(documents(spark, texts)).collect()}
    assert rows[30] == "phone:9:20"


def test_odd_rows(spark):
    docs = odd_documents(spark)
    rows = personal_data(docs).collect()
    assert len(rows) == 10 and {r["spans"] for r in rows} == {""}
    assert personal_data(docs.limit(0)).count() == 0


def test_stored_documents(spark, tmp_path):
    texts = ["mail a@b.c and 10.0.0.1", None, "", "mail a@b.c and 10.0.0.1"]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.document_personal_data(spark, str(tmp_path))
    assert found.dtypes == [("doc_id", "bigint"), *((f"n_{kind}", "bigint") for kind in PATTERNS), ("base_sha256", "string"), ("spans", "string")]
    assert {tuple(r) for r in found.collect()} == {
        (i, sum(f[0] == "e" for f in usual(t)), sum(f[0] == "i" for f in usual(t)), 0, 0,
         hashlib.sha256(",".join(usual(t)).encode()).hexdigest(), ",".join(usual(t))) for i, t in enumerate(texts)}
