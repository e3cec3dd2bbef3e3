"""Personal data in texts, found by form and, where the form is unusual, by context.

E-mail addresses, IP addresses, card and phone numbers of the usual forms are found by
their patterns. They are also the seeds for others: a *mention* is anything that
looks like an identifier, and a *context* is the one or two words before it. Contexts
in which most distinct mentions are known to be of one kind are trusted, and what else
stands in them becomes known as that kind, if it is plausible for it. New known mentions
make further contexts trustworthy, so this is repeated until nothing is new.

Everything is built from DataFrame and SQL functions. A text is cut by a pattern into
matches and the text between them, and a running sum of both lengths gives the places.
Equal texts are searched as one, so a large group of copies costs no more than one of
them after the first step. What is shuffled are matches, never texts.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weblens.llm.common import stored

KINDS = ("email", "ip", "card", "phone")
# Each pattern starts only where a longer match can't have started before, or right after the last match (\G). With
# possessive repeats, long runs of letters or digits are then read once, and no recursion is needed.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}+"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: What may identify somebody: addresses, also with a spelled-out @, groups of hexadecimal digits, and numbers in groups.
MENTION = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++(?:@|\x20?[(\[]at[)\]]\x20?)[A-Za-z0-9-]++(?:(?:\.|\x20?[(\[]dot[)\]]\x20?)[A-Za-z0-9-]++)*+"
           r"|(?<![0-9A-Za-z:])[0-9A-Fa-f]{0,4}+(?::[0-9A-Fa-f]{0,4}+){3,7}+(?![0-9A-Za-z:])"
           r"|[+(]{0,2}+[0-9]++(?:[\x20().-]{1,3}+[0-9]++)*+")
#: What every match holds. Texts without it aren't searched for the kind.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9]", "phone": r"\+[0-9]", "mention": r"[0-9@]|[(\[]at[)\]]"}
#: How much text before a mention is searched for its context.
_NEAR = 60


def _digits(match: str | Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid check digit."""
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda d, i: d.cast("int") * F.when(i % 2 == 1, 2).otherwise(1))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + F.when(d > 9, d - 9).otherwise(d)) % 10 == 0


def is_valid(kind: Column, match: Column) -> Column:
    """Whether a match of a kind's pattern is one: parts of an IP address, number and check of digits."""
    digits = _digits(match)
    # Longer parts than three digits are over 255, but for zeros in front.
    parts = F.transform(F.split(match, r"\."), lambda part: F.regexp_replace(part, "^0+(?=[0-9])", ""))
    in_range = F.forall(parts, lambda part: (F.length(part) <= 3) & (F.coalesce(part.try_cast("int"), F.lit(999)) <= 255))
    return (F.when(kind == "email", True).when(kind == "ip", in_range)
            .when(kind == "card", F.when(F.length(digits).between(13, 19), passes_luhn(digits)).otherwise(False))
            .otherwise(F.length(digits).between(9, 15)))


def pattern_matches(texts: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """``text_key, kind, start, end, match, before`` of all matches, in code points, for ``texts(text_key, text)``.

    ``before`` is the end of the text between the match and the one before it. Rows with equal keys count as one.
    """
    cut = []
    for kind, pattern in patterns.items():
        may_hold = F.rlike("text", F.lit(HINTS[kind]))
        cut.append(F.struct(F.lit(kind).alias("kind"), F.when(may_hold, F.regexp_extract_all("text", F.lit(pattern), F.lit(0))).alias("matches"),
                            F.when(may_hold, F.split("text", pattern, -1)).alias("gaps")))
    found = texts.select("text_key", F.explode(F.array(*cut)).alias("found")).filter(F.size("found.matches") > 0)
    rows = found.select("text_key", "found.kind", F.posexplode(F.arrays_zip("found.matches", "found.gaps")).alias("place", "cut"))
    rows = rows.filter("cut.matches IS NOT NULL").select(
        "text_key", "kind", "place", F.col("cut.matches").alias("match"), F.length("cut.gaps").alias("gap"),
        F.when(F.col("kind") == "mention", F.right("cut.gaps", F.lit(_NEAR))).alias("before"))
    rows = rows.groupBy("text_key", "kind", "place").agg(*(F.first(c).alias(c) for c in ("match", "gap", "before")))
    end = F.sum(F.col("gap") + F.length("match")).over(Window.partitionBy("text_key", "kind").orderBy("place"))
    return rows.withColumn("end", end).select(
        "text_key", "kind", (F.col("end") - F.length("match")).alias("start"), "end", "match", "before")


def known_form(match: str | Column) -> Column:
    """The first kind whose usual form a mention holds, or null."""
    found = F.lit(None).cast("string")
    for kind, pattern in reversed(list(zip(KINDS, (EMAIL, IP, CARD, PHONE)))):
        valid = partial(is_valid, F.lit(kind))
        holds = F.exists(F.regexp_extract_all(match, F.lit(pattern), F.lit(0)), lambda m: valid(m))
        found = F.when(holds, kind).otherwise(found)
    return found


def plausible(kind: Column, match: Column) -> Column:
    """Whether a mention of unusual form can be of a kind at all."""
    digits = F.length(_digits(match))
    address = match.rlike(r"@|[(\[]at[)\]]")
    return (F.when(kind == "email", address).when(address, False)
            .when(kind == "ip", match.contains(":") | match.rlike(r"^[0-9]+(\.[0-9]+){2,}$")).when(match.contains(":"), False)
            .when(kind == "card", digits.between(12, 19)).otherwise(digits.between(6, 15)))


def context_edges(mentions: DataFrame) -> DataFrame:
    """Distinct ``context, match, form``: the one and the two words before each mention, with the mention."""
    words = F.split(F.trim(F.regexp_replace(F.lower("before"), r"[\s:=]+", " ")), " ")
    # The first word of the searched text may be cut, so it is left out if the text is as long as that.
    words = F.when(F.length("before") == _NEAR, F.slice(words, 2, _NEAR)).otherwise(F.filter(words, lambda w: w != ""))
    near = mentions.select("match", "form", words.alias("words"))
    contexts = F.array(*(F.when(F.size("words") >= n, F.array_join(F.slice("words", -n, n), " ")) for n in (1, 2)))
    return near.select(F.explode(contexts).alias("context"), "match", "form").filter("context IS NOT NULL").distinct()


def discovered(edges: DataFrame, trust: float = 0.8, support: int = 5, rounds: int = 4) -> DataFrame:
    """``match, kind`` of mentions without a usual form that trusted contexts show to be of a kind.

    A context is trusted for a kind if at least ``support`` distinct mentions in it,
    and the share ``trust`` of all, are known to be of this kind. A mention that
    trusted contexts claim for several kinds goes to the one with most of them.
    """
    edges = stored(edges)
    found = stored(edges.select("match", F.col("form").alias("kind")).limit(0))
    held = 0
    for _ in range(rounds):
        known = edges.join(found, "match", "left").withColumn("kind", F.coalesce("form", "kind"))
        per_kind = known.groupBy("context", "kind").agg(F.count("*").alias("n"))
        counts = per_kind.groupBy("context").agg(F.sum("n").alias("all"), F.max_by("kind", F.when(F.col("kind").isNotNull(), F.col("n"))).alias("kind"),
                                                 F.max(F.when(F.col("kind").isNotNull(), F.col("n"))).alias("n"))
        trusted = counts.filter((F.col("n") >= support) & (F.col("n") >= trust * F.col("all"))).select("context", "kind")
        claims = edges.filter("form IS NULL").join(trusted, "context").filter(plausible(F.col("kind"), F.col("match")))
        claims = claims.groupBy("match", "kind").agg(F.count("*").alias("n"))
        found = stored(claims.groupBy("match").agg(F.max_by("kind", F.struct("n", "kind")).alias("kind")))
        before, held = held, found.count()
        if held == before:
            break
    return found


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of spans in the order of kinds and places, joined by commas."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.element_at(F.array(*map(F.lit, KINDS)), s["kind"]),
                                                                                 s["start"], s["end"])), ",")


def personal_data(docs: DataFrame, trust: float = 0.8, support: int = 5, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_email, n_ip, n_card, n_phone, base, spans`` of every document.

    The counts and ``base`` cover what has the usual forms, ``spans`` also what its
    contexts reveal; both list ``kind:start:end`` in code points, by kind and place. Null and
    empty texts hold nothing. Rows may share an id or have none: each is judged by its own text.
    """
    keyed = docs.select(F.col(doc_id).alias("doc_id"), F.md5(F.coalesce(F.col(text), F.lit("")).cast("binary")).alias("text_key"),
                        F.col(text).alias("text"))
    patterns = dict(zip(KINDS, (EMAIL, IP, CARD, PHONE))) | {"mention": MENTION}
    matches = stored(pattern_matches(keyed.filter("text <> ''").select("text_key", "text"), patterns))
    base = matches.filter((F.col("kind") != "mention") & is_valid(F.col("kind"), F.col("match"))).select(
        "text_key", "kind", "start", "end", F.lit(True).alias("base"))
    mentions = matches.filter("kind = 'mention'").withColumn("form", known_form(F.col("match")))
    new = discovered(context_edges(mentions), trust, support)
    added = matches.filter("kind = 'mention'").drop("kind").join(new, "match").select("text_key", "kind", "start", "end", F.lit(False).alias("base"))
    span = F.struct(F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int").alias("kind"), "start", "end")
    per_text = base.union(added).groupBy("text_key").agg(
        *(F.count_if((F.col("kind") == kind) & F.col("base")).alias(f"n_{kind}") for kind in KINDS),
        F.collect_list(F.when(F.col("base"), span)).alias("base"), F.collect_list(span).alias("spans"))
    per_text = per_text.withColumns({"base": _listed(F.col("base")), "spans": _listed(F.col("spans"))})
    return keyed.drop("text").join(per_text, "text_key", "left").select(
        "doc_id", *(F.coalesce(f"n_{kind}", F.lit(0)).cast("bigint").alias(f"n_{kind}") for kind in KINDS),
        F.coalesce("base", F.lit("")).alias("base"), F.coalesce("spans", F.lit("")).alias("spans"))
