"""Main text of web pages by text density.

The parser's events cut a page into lines: the text of one block element each,
with the number of tags seen in it. Menus, headers, footers, side bars, forms and
scripts are left out by their elements. The ratio of text to tags is smoothed
with a Gaussian, so that a short line between long ones counts as dense, and a
threshold taken from the page's own spread splits dense lines from sparse ones.

Words in class, id and role that name notices, adverts, comments and the like
are evidence against an element. It is weighed against the dense text: wrappers
that hold most of it stay, and so do chapters named after their own heading.

The content region is the article around the innermost element that holds most
of the dense text; all its lines are kept, short ones too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

#: Elements whose text never belongs to the article.
LEFT_OUT = frozenset("""head title script style noscript template svg math canvas iframe object audio video map nav header footer
aside button select textarea dialog menu""".split())
#: Elements that may stand in a page's head; any other ends it, as the end tag may be missing.
IN_HEAD = frozenset("title meta link style script base noscript template".split())
#: Elements that start a new line of text.
BLOCKS = frozenset("""address article blockquote body center dd details div dl dt fieldset figcaption figure form h1 h2 h3 h4 h5 h6
hr html li main ol p pre section summary table tbody td tfoot th thead tr ul""".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that an element of the same kind, or the end of the one around it, closes.
OPTIONAL_END = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
                "th": ("td", "th"), "option": ("option",)}
#: Words in class, id or role that speak against a part of the page being article text.
MARKS = frozenset("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary
contentinfo cookie cookies consent disqus footer masthead menu modal nav navbar navigation newsletter notice pagination
popup promo promotion related replies search share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split())
#: Those that name readers' comments, which can outweigh the article.
TALK = frozenset("comment comments disqus replies".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Parts of an article that are never all of it.
PARTS = frozenset("""ul ol li dl dt dd table thead tbody tfoot tr blockquote section details figure pre p address""".split()) | HEADINGS
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SPACE = re.compile(r"\s+")


@lru_cache(10_000)
def _named(value: str) -> tuple[bool, bool]:
    """Whether a class, id or role speaks against an element, and whether one of its names says nothing else."""
    names = [{w.lower() for w in _WORD.findall(name)} for name in value.split()]
    found = [words for words in names if not MARKS.isdisjoint(words)]
    return bool(found), any(words <= MARKS or not TALK.isdisjoint(words) for words in found)


class _Lines(HTMLParser):
    """Collects ``(text, tags, path, parts)`` of each line.

    ``path`` holds the numbers of the elements around it, ``parts`` its pieces of
    text, each with the innermost marked element around it, or 0, and whether it is a link.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, tuple[int, ...], list[tuple[str, int, bool]]]] = []
        self.open: list[tuple[str, int, bool]] = []
        self.parts: list[tuple[str, int, bool]] = []
        self.tags = self.hidden = self.links = self.headings = 0
        self.names = [""]  # of the elements by number
        self.marked = [0]  # open marked elements
        self.marks: dict[int, tuple[int, bool, str]] = {}  # marked element around it, whether surely marked, id
        self.titled: set[int] = set()  # innermost marked elements around titles and main elements
        self.prose: set[int] = set()  # and around headings, paragraphs and articles

    def cut(self) -> None:
        text = _SPACE.sub(" ", "".join([part[0] for part in self.parts])).strip()
        if text:
            self.lines.append((text, self.tags, tuple([n for _, n, _ in self.open]), self.parts))
        self.parts, self.tags = [], 0

    def _close(self, depth: int) -> None:
        for tag, number, left_out in self.open[depth:]:
            self.hidden -= left_out
            self.links -= tag == "a"
            self.headings -= tag in HEADINGS
            while self.marked[-1] >= number:
                self.marked.pop()
        del self.open[depth:]

    def handle_starttag(self, tag, attrs):
        self.tags += 1
        if self.open and self.open[-1][0] == "head" and tag not in IN_HEAD:
            self._close(len(self.open) - 1)
        self.names.append(tag)
        if tag in BLOCKS or tag in LEFT_OUT:
            self.cut()
        if tag == "br":
            self.parts.append((" ", self.marked[-1], False))
        if tag in VOID:
            return
        closes = OPTIONAL_END.get(tag, ())
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] in closes:
                self._close(depth)
                break
            if self.open[depth][0] in BLOCKS or self.open[depth][0] in LEFT_OUT:
                break
        number = len(self.names) - 1
        # An article's own header holds its title.
        left_out = tag in LEFT_OUT and not (tag == "header" and any(name in ("article", "main") for name, _, _ in self.open))
        against = surely = tag == "form"
        for name, value in attrs:
            if name == "hidden" or name == "aria-hidden" and value == "true":
                left_out = True
            elif value and (name in ("class", "role") or name == "id" and not self.headings):
                found = _named(value)
                against, surely = against or found[0], surely or found[1]
        if tag in HEADINGS or tag in ("html", "body", "article", "main"):
            against = False
        if against and not left_out and not self.hidden:
            self.marks[number] = self.marked[-1], surely, dict(attrs).get("id") or ""
            self.marked.append(number)
        if tag in ("h1", "main"):
            self.titled.add(self.marked[-1])
        if tag in HEADINGS or tag in ("p", "article", "main"):
            self.prose.add(self.marked[-1])
        self.hidden += left_out
        self.links += tag == "a"
        self.headings += tag in HEADINGS
        self.open.append((tag, number, left_out))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        self.tags += 1
        if tag in BLOCKS or tag in LEFT_OUT:
            self.cut()
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] == tag:
                self._close(depth)
                break

    def handle_data(self, data):
        if not self.hidden:
            self.parts.append((data, self.marked[-1], self.links > 0))


def smoothed(values: np.ndarray, sigma: float) -> np.ndarray:
    """Gaussian mean over neighbouring values, the weights at the edges scaled to add up to one."""
    reach = min(len(values) - 1, int(np.ceil(3 * sigma)))
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    return np.convolve(values, kernel, "full")[reach:-reach or None] / np.convolve(np.ones(len(values)), kernel, "full")[reach:-reach or None]


def dense_chars(lines: list[tuple], sigma: float) -> np.ndarray:
    """Characters of each line, 0 for sparse lines."""
    chars = np.array([len(line[0]) for line in lines], dtype=float)
    density = smoothed(chars / np.array([max(1, line[1]) for line in lines]), sigma)
    return chars * (density >= min(density.mean(), density.std() or density.mean()))


def _is_chapter(parser: _Lines, element: int, inside: list[tuple]) -> bool:
    """Whether a marked part of an article begins with the heading that it is named after, and goes on with text."""
    words = [w.lower() for w in _WORD.findall(parser.marks[element][2])]
    if len(inside) < 2 or not words or not TALK.isdisjoint(words) or words != [w.lower() for w in _WORD.findall(inside[0][0])]:
        return False
    path = inside[0][2]
    if HEADINGS.isdisjoint(parser.names[n] for n in path) or {"article", "main"}.isdisjoint(parser.names[n] for n in path):
        return False
    return 2 * _linked(inside) < sum(len(line[0]) for line in inside)


def _linked(lines: list[tuple]) -> int:
    """Characters of link text."""
    return sum(len(text.strip()) for line in lines for text, _, link in line[3] if link)


def without_marked(parser: _Lines, sigma: float, share: float) -> list[tuple]:
    """The lines without the marked elements that hold no article text.

    A marked element stays if it holds all dense text, or over ``share`` of it
    and either the title or a name that also says something else. A form stays if it is
    wrapped around the page: with most of the dense text, and headings or paragraphs.
    """
    if not parser.marks or not parser.lines:
        return parser.lines
    held = dict.fromkeys([0, *parser.marks], 0.0)
    first, last = {}, {}
    for i, (line, n) in enumerate(zip(parser.lines, dense_chars(parser.lines, sigma))):
        for element in line[2]:
            first.setdefault(element, i)
            last[element] = i
        if n:
            for text, mark, _ in line[3]:
                held[mark] += len(text.strip())
    total, titled, prose, stay = sum(held.values()), set(parser.titled), set(parser.prose), {0}
    for element in sorted(parser.marks, reverse=True):  # inner ones first: what stays counts for the element around it
        outer, surely, _ = parser.marks[element]
        if parser.names[element] == "form":
            stays = held[element] > share * total and element in prose
        else:
            stays = held[element] > share * total and (not surely or element in titled) or 0 < total == held[element] or _is_chapter(
                parser, element, parser.lines[first.get(element, 0):last.get(element, -1) + 1])
        if stays:
            stay.add(element)
            held[outer] += held[element]
            if element in titled:
                titled.add(outer)
            if element in prose:
                prose.add(outer)
    for element in sorted(parser.marks):
        if parser.marks[element][0] not in stay:
            stay.discard(element)
    lines = []
    for line in parser.lines:
        parts = [part for part in line[3] if part[1] in stay]
        if len(parts) == len(line[3]):
            lines.append(line)
        elif text := _SPACE.sub(" ", "".join([part[0] for part in parts])).strip():
            lines.append((text, *line[1:3], parts))
    return lines


def whole_article(names: list[str], lines: list[tuple], region: int) -> int:
    """The element that holds all of the article of which ``region`` holds most.

    That is the article or main element around it. Without one it is the
    outermost element that adds headings or paragraphs of its own, or the missing
    title, and not mostly links.
    """
    path = next(line[2] for line in lines if region in line[2])
    path = path[:path.index(region) + 1]
    for kind in ("article", "main"):
        if found := [n for n in path if names[n] == kind]:
            return found[0]
    beside: dict[int, list[tuple]] = {}  # lines outside the region by the innermost element that they share with it
    titled = False
    for line in lines:
        shared = next((i for i, (a, b) in enumerate(zip(path, line[2])) if a != b), min(len(path), len(line[2])))
        if shared == len(path):
            titled = titled or any(names[n] == "h1" for n in line[2])
        else:
            beside.setdefault(shared - 1, []).append(line)
    added: list[tuple] = []
    for depth in sorted(beside, reverse=True):
        if depth < 0:
            break
        added += beside[depth]
        own = any(names[n] == "p" or names[n] in HEADINGS for line in beside[depth] for n in line[2][depth + 1:depth + 2])
        title = not titled and any(names[n] == "h1" for line in beside[depth] for n in line[2])
        if names[region] in PARTS or (own or title) and 2 * _linked(added) < sum(len(line[0]) for line in added):
            region, added, titled = path[depth], [], titled or title
    return region


def main_text(page: str | None, sigma: float = 1.0, share: float = 0.5) -> str:
    """The article's lines in page order, joined by line feeds; '' if there are none.

    ``share`` of the dense text must lie in an element for the content region to be around it.
    """
    parser = _Lines()
    parser.feed(page or "")
    parser.close()
    parser.cut()
    lines = without_marked(parser, sigma, share)
    if not lines:
        return ""
    dense = dense_chars(lines, sigma)
    inside: dict[int, float] = {}
    # Paragraphs are lines, not regions: the region is around the innermost element that holds several lines, if any does.
    several: dict[int, int] = {}
    for line, n in zip(lines, dense):
        for element in line[2]:
            inside[element] = inside.get(element, 0.0) + n
            several[element] = several.get(element, 0) + 1
    regions = [e for e, n in inside.items() if n > share * dense.sum() and (several[e] > 1 or len(lines) == 1)]
    if not regions:
        return "\n".join(line[0] for line in lines)
    region = whole_article(parser.names, lines, max(regions))
    main = next((n for n in next(line[2] for line in lines if region in line[2]) if parser.names[n] == "main"), None)
    titled = any(parser.names[n] == "h1" for line in lines if region in line[2] for n in line[2])
    return "\n".join(line[0] for line in lines if region in line[2] or not titled and main in line[2]
                     and any(parser.names[n] == "h1" for n in line[2]))


def article(html: Column, sigma: float = 1.0, share: float = 0.5) -> Column:
    """Main text of each whole page; null and empty pages give ''."""

    @pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([main_text(page, sigma, share) for page in pages], dtype=object)

    return extract(html)
