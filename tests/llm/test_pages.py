"""Main text of made-up web pages."""

from __future__ import annotations

from pyspark.sql import functions as F

from weblens.llm.html_text import article, main_text

LONG = "A paragraph with enough words to look like running text, and then some more of them."
ARTICLE = f"<h1>Title &amp; more</h1><p>{LONG}<p>Short.</p><p>{LONG} <a href=x>link</a>\n  end</p><ul><li>one<li>two</ul>"
EXPECTED = f"Title & more\n{LONG}\nShort.\n{LONG} link end\none\ntwo"


def page(body: str) -> str:
    return f"<!DOCTYPE html><html><head><title>t</title><style>p{{}}</style></head><body>{body}</body></html>"


def test_article_among_other_parts():
    around = page(
        f"<header>Site</header><nav><ul><li><a href=/>Home</a></ul></nav><div class='cookie-notice'><p>{LONG}</p></div>"
        f"<main><article>{ARTICLE}<div class=ad>Buy</div><form>Name <input></form></article></main><aside>{LONG}</aside>"
        f"<section id=comments><p>{LONG}</p></section><script>var t='</p>';</script><footer>&copy; us</footer>")
    assert main_text(around) == EXPECTED


def test_region_without_semantic_elements():
    links = "".join(f"<div><a href={i}>Link {i}</a></div>" for i in range(12))
    assert main_text(page(f"<div>{links}</div><div>{ARTICLE}</div><div>{links}</div>")) == EXPECTED


def test_article_whose_text_is_mostly_in_one_part():
    start, items = f"<h1>Title</h1><p>{LONG}</p>", [f"{i} {LONG}" for i in range(8)]
    expected = "\n".join(["Title", LONG, *items, "The end."])
    rows = {"ul": "li", "ol": "li", "dl": "dd", "table": "tr", "blockquote": "p", "section": "p", "div": "p"}
    links = "".join(f"<div><a href={i}>Link {i}</a></div>" for i in range(12))
    for part, row in rows.items():
        cells = "".join(f"<{row}>{'<td>' * (row == 'tr')}{i}</{row}>" for i in items)
        text = f"{start}<{part}>{cells}</{part}><p>The end.</p>"
        for around in ("article", "main", "div"):
            assert main_text(page(f"<div>{links}</div><{around}>{text}</{around}><div>{links}</div>")) == expected, (part, around)
        apart = f"<main><h1>Title</h1><article>{text.removeprefix('<h1>Title</h1>')}</article><div>{links}</div></main>"
        assert main_text(page(apart)) == expected


def test_names_are_weighed_against_the_text():
    for name in ("content has-sidebar", "page with-banner"):
        assert main_text(page(f"<div class='{name}'>{ARTICLE}<div class=sidebar><p>{LONG}</p></div></div>")) == EXPECTED
        assert main_text(page(f"<div class='{name}'><div class='{name}'>{ARTICLE}</div></div>")) == EXPECTED
    chapters = "".join(f"<h2 id={i}>{t}</h2><p>{LONG}</p>" for i, t in (("related-work", "Related work"), ("search", "Search")))
    expected = f"{EXPECTED}\nRelated work\n{LONG}\nSearch\n{LONG}"
    assert main_text(page(f"<article>{ARTICLE}{chapters}</article>")) == expected
    chapters = chapters.replace("<h2 id", "<section id").replace("Related work</h2>", "<h2>Related work</h2>").replace(
        "Search</h2>", "<h2>Search</h2>").replace("</p>", "</p></section>")
    assert main_text(page(f"<article>{ARTICLE}{chapters}</article>")) == expected
    comments = "".join(f"<p>{LONG}</p>" for _ in range(30))
    for name in ("comments", "comment-list"):
        assert main_text(page(f"<div>{ARTICLE}</div><div id={name}><h2>Comments</h2>{comments}</div>")) == EXPECTED


def test_pages_that_leave_out_tags():
    assert main_text(page(f"<article>{ARTICLE}</article>").replace("</head>", "")) == EXPECTED
    assert main_text(page(f"<article>{ARTICLE}</article>").replace("</head><body>", "")) == EXPECTED
    assert main_text(f"<title>t</title><article>{ARTICLE}</article>") == EXPECTED
    assert main_text(f"<head><noscript><img src=x></noscript><title>t</title><article>{ARTICLE}</article>") == EXPECTED


def test_forms_around_a_page_stay_and_others_go():
    contact = "<form><label>Your name</label><input><p>We never share it.</p><button>Send</button></form>"
    for text in (f"<article>{ARTICLE}</article>", f"<div>{ARTICLE}</div>", f"<div><div>{ARTICLE}</div></div>"):
        wrapped = f"<form id=page method=post><nav><a href=/>Home</a></nav>{text}<footer>us</footer></form>"
        assert main_text(page(wrapped)) == EXPECTED
        assert main_text(page(text + contact)) == EXPECTED
    assert main_text(page("<form><label>User</label><input><label>Password</label><input><button>Go</button></form>")) == ""


def test_header_of_an_article_holds_its_title():
    title, rest = ARTICLE.split("</h1>")
    for around in ("article", "main"):
        text = f"<header>Site name</header><{around}><header>{title}</h1></header>{rest}</{around}><footer>us</footer>"
        assert main_text(page(text)) == EXPECTED


def test_truncated_and_odd_pages(spark):
    pages = [None, "", "   ", "plain text", page(""), page(f"<article>{ARTICLE}")[:-19], "<p>x" * 500,
             "<div>" * 3000 + LONG]
    rows = spark.createDataFrame([(i, p, "taken") for i, p in enumerate(pages)], "page_id INT, html STRING, text STRING")
    found = [r[0] for r in rows.orderBy("page_id").select(article(F.col("html"))).collect()]
    assert found == ["", "", "", "plain text", "", EXPECTED, "\n".join("x" * 500), LONG]
