"""Main text of web pages: containers that a host's pages agree on.

Each page scores its containers by the text in them. The pages of a host vote on the path
of the best ones, a path being the tags from the page's root with their class names, less
any digits. The container with the most text seldom holds the headline and the lead, so it
stands for the article around it, or where there is none for the nearest element with more
text, if the host's pages agree on that too. Every page then gives up the text under its
host's path; a page that has little of its text there uses its own best container.
"""

from __future__ import annotations

import html
import re
from functools import lru_cache
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.llm.common import pack_row, unpack_row

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|iframe|svg|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*+)>|<[!?][^>]*>",
    re.S | re.I,
)
_ATTRIBUTE = re.compile(r"\b(class|id|role|itemtype|hidden|style)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?", re.I)
_WORD = re.compile(r"[a-z]+")
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
CONTAINERS = {"html", "body", "main", "article", "section", "div", "td", "center"}
PARAGRAPHS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "pre", "blockquote", "figcaption", "tr", "th"}
BLOCKS = CONTAINERS | PARAGRAPHS | {
    "ul", "ol", "dl", "table", "tbody", "thead", "figure", "hr", "nav", "header", "footer", "aside", "form",
}
# Parts of a page beside its article, by tag, or by a name in their class, id or role.
SIDE_TAGS = {"head", "nav", "footer", "aside", "form", "button", "select", "dialog", "menu"}
SIDE_WORDS = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "complementary", "consent", "contentinfo", "cookie", "cookies", "discussion", "footer", "login", "menu",
    "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pagination", "popup", "promo", "related",
    "replies", "reviews", "search", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe",
    "comentarios", "commentaires", "commenti", "disqus", "guestbook", "kommentare", "reacties", "respond", "responses",
}
# Those that can hold more text than a short article does.
LONG_TAGS = {"footer", "dialog"}
LONG_WORDS = {
    "comment", "comments", "consent", "contentinfo", "cookie", "cookies", "discussion", "footer", "related", "replies",
    "comentarios", "commentaires", "commenti", "disqus", "guestbook", "kommentare", "reacties", "respond", "responses", "reviews",
}
# What a name can have beside such a word and still mean the same part, as in "site-footer" but not "has-sidebar".
PLACE_WORDS = {
    "area", "bar", "block", "bottom", "box", "buttons", "container", "customer", "form", "global", "inner", "item", "left",
    "links", "list", "main", "outer", "page", "post", "posts", "primary", "reader", "right", "secondary", "section", "site",
    "slot", "thread", "top", "unit", "user", "widget", "wrap", "wrapper",
}
HEADER_NAMES = {"header", "site-header", "main-header", "page-header", "top-header", "global-header"}
# What an element is by itself.
TEXT, SIDE, LONG_SIDE, HIDDEN = range(4)
VOTES = 3
# The least part of a page's text that its host's path, or an element kept despite its name, must hold.
MIN_SHARE = 0.1


class Element(NamedTuple):
    tag: str
    path: str
    parent: int
    part: int


class Page(NamedTuple):
    """Elements in page order with the number after their last descendant, which lie in side parts, and text blocks."""

    elements: list[Element]
    ends: list[int]
    side: list[bool]
    blocks: list[tuple[int, str, int]]


@lru_cache(1 << 14)
def _part_of_name(name: str) -> int:
    """The part that a whole class name, id or role stands for."""
    words = set(_WORD.findall(name))
    if not words & SIDE_WORDS or words - SIDE_WORDS - PLACE_WORDS:
        return TEXT
    return LONG_SIDE if words & LONG_WORDS else SIDE


def _element(tag: str, attributes: str, parent: int, above: Element | None, in_article: bool) -> Element:
    values = {m[1].lower(): (m[2] or m[3] or m[4] or "") for m in _ATTRIBUTE.finditer(attributes)} if attributes else {}
    classes = values.get("class", "").lower()
    names = f"{classes} {values.get('id', '').lower()} {values.get('role', '').lower()}".split()
    part = TEXT
    # Pages can mark readers' comments in the vocabulary of schema.org.
    kind = values.get("itemtype", "").rstrip("/").rsplit("/", 1)[-1].lower()
    if "hidden" in values or "display:none" in values.get("style", "").replace(" ", "").lower():
        part = HIDDEN
    elif tag in SIDE_TAGS:
        part = LONG_SIDE if tag in LONG_TAGS else SIDE
    elif kind in ("comment", "usercomments"):
        part = LONG_SIDE
    elif tag not in ("html", "body", "main", "article") and names:
        part = max(map(_part_of_name, names))
    if part == TEXT and not in_article and (tag == "header" or not HEADER_NAMES.isdisjoint(names)):
        part = SIDE
    name = ".".join([tag, *sorted(re.sub(r"\d+", "", classes).split())])
    return Element(tag, f"{above.path}>{name}" if above else name, parent, part)


def _side_parts(elements: list[Element], pieces: list[tuple[int, str, bool]], long_too: bool = False) -> list[bool]:
    """Whether each element lies in a side part of the page.

    An element around the page's main element, all its articles or most of its unlinked
    text is no side part, whatever its name, unless it stands beside the article. Comments,
    notices on cookies and the like can outweigh a short article, so their text only
    counts (`long_too`) where no other is left.
    """
    # The last place in a list, which a parent of -1 means, is the whole page's.
    mains = [e.tag == "main" for e in elements] + [False]
    for i in range(len(elements) - 1, -1, -1):
        mains[elements[i].parent] |= mains[i]
    left_out = [False] * (len(elements) + 1)
    article_of = [-1] * (len(elements) + 1)
    for i, e in enumerate(elements):
        own = e.part == HIDDEN or e.part == LONG_SIDE and not long_too and not mains[i]
        left_out[i] = own or left_out[e.parent]
        article_of[i] = article_of[e.parent]
        if article_of[i] < 0 and e.tag in ("article", "main"):
            article_of[i] = i
    size = [0] * (len(elements) + 1)
    with_long = size.copy()
    for i, text, linked in pieces:
        if not linked:
            with_long[i] += len(text.strip())
            size[i] += 0 if left_out[i] else len(text.strip())
    articles = [int(e.tag == "article" and not out) for e, out in zip(elements, left_out)] + [0]
    for i in range(len(elements) - 1, -1, -1):
        size[elements[i].parent] += size[i]
        with_long[elements[i].parent] += with_long[i]
        articles[elements[i].parent] += articles[i]
    marked = mains[-1] or articles[-1] > 0

    def is_whole(i: int) -> bool:
        if mains[i] or 0 < articles[i] == articles[-1]:
            return True
        top = article_of[i]
        most = 2 * size[i] > size[top] and with_long[i] >= MIN_SHARE * with_long[top]
        return most and (not marked or top >= 0 or articles[i] > 0)

    side = [False] * (len(elements) + 1)
    for i, e in enumerate(elements):
        side[i] = side[e.parent] or left_out[i] or e.part != TEXT and not is_whole(i)
    if not long_too and not any(text.strip() and not linked and not side[i] for i, text, linked in pieces):
        return _side_parts(elements, pieces, True)
    return side


def parse_page(source: str) -> Page:
    """The page's elements and the text blocks outside side parts, as (element, text, linked characters)."""
    elements: list[Element] = []
    ends: list[int] = []
    stack: list[int] = []
    # (innermost element, text, whether it is linked), and where each block's pieces end.
    pieces: list[tuple[int, str, bool]] = []
    breaks: list[int] = []
    articles = 0

    def close(depth: int) -> None:
        nonlocal articles
        while len(stack) > depth:
            i = stack.pop()
            ends[i] = len(elements)
            articles -= elements[i].tag in ("article", "main")

    def read(text: str) -> None:
        if text:
            pieces.append((stack[-1] if stack else -1, text, any(elements[i].tag == "a" for i in stack[-3:])))

    done = 0
    for m in _TOKEN.finditer(source):
        read(source[done : m.start()])
        done = m.end()
        if not m[3]:
            continue
        tag = m[3].lower()
        if tag in BLOCKS:
            breaks.append(len(pieces))
        elif tag == "br":
            read(" ")
        if m[2]:
            depth = next((d for d in range(len(stack) - 1, -1, -1) if elements[stack[d]].tag == tag), None)
            if depth is not None:
                close(depth)
        elif tag not in VOID:
            if tag in BLOCKS:
                # An open paragraph ends where the next block begins.
                for d in range(len(stack) - 1, -1, -1):
                    above = elements[stack[d]].tag
                    if above == "p" or above == tag == "li":
                        close(d)
                        break
                    if above in BLOCKS:
                        break
            above = elements[stack[-1]] if stack else None
            elements.append(_element(tag, m[4], stack[-1] if stack else -1, above, articles > 0))
            ends.append(0)
            stack.append(len(elements) - 1)
            articles += tag in ("article", "main")
    read(source[done:])
    close(0)

    side = _side_parts(elements, pieces)
    blocks: list[tuple[int, str, int]] = []
    start = 0
    for end in [*breaks, len(pieces)]:
        own = [p for p in pieces[start:end] if not side[p[0]]]
        start = end
        if own and (text := " ".join(html.unescape("".join(p[1] for p in own)).split())):
            owner = own[0][0]
            while owner >= 0 and elements[owner].tag not in BLOCKS:
                owner = elements[owner].parent
            blocks.append((owner, text, sum(len(p[1]) for p in own if p[2])))
    return Page(elements, ends, side, blocks)


def score_containers(page: Page) -> dict[int, float]:
    """The text that each container holds directly, and half of what the next ones inside it hold."""
    scores: dict[int, float] = {}
    for owner, text, linked in page.blocks:
        value = float(len(text) - linked)
        i = owner
        while i >= 0 and value >= 1:
            if page.elements[i].tag in CONTAINERS:
                scores[i] = scores.get(i, 0.0) + value
                value /= 2
            i = page.elements[i].parent
    return scores


def text_below(page: Page) -> list[int]:
    """The unlinked characters in each element and all that is inside it."""
    below = [0] * len(page.elements)
    for owner, text, linked in page.blocks:
        if owner >= 0:
            below[owner] += max(len(text) - linked, 0)
    for i in range(len(below) - 1, -1, -1):
        if page.elements[i].parent >= 0:
            below[page.elements[i].parent] += below[i]
    return below


def _article_around(page: Page, i: int) -> int | None:
    """The outermost article or main element that an element is or lies in."""
    found = None
    while i >= 0:
        if page.elements[i].tag in ("article", "main"):
            found = i
        i = page.elements[i].parent
    return found


def _whole(page: Page, below: list[int], i: int) -> int:
    """The article around a container, or else the nearest element around it with more text."""
    if (article := _article_around(page, i)) is not None:
        return article
    above = page.elements[i].parent
    while above >= 0 and below[above] == below[i]:
        above = page.elements[above].parent
    return above if above >= 0 else i


def vote(source: str) -> list[tuple[str, str, float]]:
    """The paths of a page's best containers, those of the whole texts around them, and their share of its score."""
    page = parse_page(source)
    scores = score_containers(page)
    below = text_below(page)
    best = sorted(scores, key=lambda i: (-scores[i], i))[:VOTES]
    total = sum(scores[i] for i in best) or 1.0
    paths = [e.path for e in page.elements]
    return [(paths[i], paths[_whole(page, below, i)], scores[i] / total) for i in best if scores[i] > 0]


def extract(source: str, path: str | None) -> str:
    """The text under a path, or around the page's best container where the path holds little of its text."""
    page = parse_page(source)
    below = text_below(page)
    chosen = [i for i, e in enumerate(page.elements) if e.path == path and not page.side[i]]
    chosen = sorted({i if (a := _article_around(page, i)) is None else a for i in chosen})
    total = sum(max(len(text) - linked, 0) for _, text, linked in page.blocks)
    if not chosen or sum(below[i] for i in chosen) < MIN_SHARE * total:
        scores = score_containers(page)
        if not scores:
            return "\n\n".join(text for _, text, _ in page.blocks)
        chosen = [_whole(page, below, min(scores, key=lambda i: (-scores[i], i)))]
    inside = [(i, page.ends[i]) for i in chosen]
    return "\n\n".join(text for owner, text, _ in page.blocks if any(a <= owner < b for a, b in inside))


def host_of(url: Column) -> Column:
    """The host name in a URL, in lower case; null where there is none."""
    host = F.lower(F.regexp_extract(url, r"^[a-zA-Z][^:/?#]*://(?:[^/?#@]*@)?([^/:?#]+)", 1))
    return F.nullif(host, F.lit(""))


def host_paths(pages: DataFrame, source: str = "html", url: str = "url") -> DataFrame:
    """(host, path): where the whole text lies around the container path with the most votes; ties go by name."""

    @F.pandas_udf("array<struct<path:string,whole:string,share:double>>")
    def votes(sources: pd.Series) -> pd.Series:
        return pd.Series([vote(s) if s else [] for s in sources])

    cast = pages.select(host_of(F.col(url)).alias("host"), F.explode(votes(source)).alias("vote"))
    each = cast.where("host IS NOT NULL").groupBy("host", F.col("vote.path").alias("path"), F.col("vote.whole").alias("whole"))
    each = each.agg(F.round(F.sum("vote.share"), 6).alias("votes"))
    sums = each.groupBy("host", "path").agg(
        F.round(F.sum("votes"), 6).alias("votes"), F.max_by("whole", F.struct("votes", "whole")).alias("whole")
    )
    return sums.groupBy("host").agg(F.max_by("whole", F.struct("votes", "path")).alias("path"))


def extract_pages(pages: DataFrame, source: str = "html", url: str = "url") -> DataFrame:
    """The pages with `text`, their main text in blocks that two line breaks separate.

    Menus, headers, footers, sidebars, adverts, notices, forms, scripts, styles and reader
    comments are left out. A missing or empty page gives an empty text. A page without a
    host decides alone. Repeated rows stay and vote like others.
    """

    @F.pandas_udf("string")
    def texts(sources: pd.Series, paths: pd.Series) -> pd.Series:
        return pd.Series([extract(s, p) if s else "" for s, p in zip(sources, paths)], dtype=object)

    packed = pack_row(pages, host=host_of(F.col(url)), source=F.col(source))
    joined = packed.join(host_paths(pages, source, url), "host", "left")
    return unpack_row(joined, pages.columns, text=texts("source", "path"))
