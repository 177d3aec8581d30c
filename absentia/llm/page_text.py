"""Main text of web pages by the distribution of text over their blocks.

Markup is stripped and each page becomes a list of blocks, such as paragraphs
and headings.  Blocks in parts that are never article text (menus, forms,
adverts, comments and the like) and text inside links count as length 0.  Sums
of these lengths over sliding windows of blocks rise where the main text
begins (the surge) and fall to nothing where it ends (the dive); what lies
between is kept, but for the parts set apart.
"""

from __future__ import annotations

import html as entities
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from absentia.sources.tables import read_table

#: Blocks in a sliding window.
WINDOW = 5

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:"[^"]*"|'[^']*'|[^'">])*+)>""", re.S)
#: For what follows a quotation mark that nothing closes: a tag ends with the next angle bracket.
_LOOSE_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)([^>]*)>", re.S)
_MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HREF = re.compile(r"(?:^|\s)href\s*=", re.I)
_TAG_BEGINS = re.compile(r"<(?:[!?]|/?[a-zA-Z])")
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)

#: Elements whose content is no markup.
RAW = {"script", "style", "textarea", "title", "noscript", "template", "svg", "iframe"}
#: Elements that never hold article text.
APART = {"nav", "footer", "aside", "form", "button", "select", "menu", "dialog", "head"}
#: Elements that begin and end a block.
BLOCKS = {"address", "article", "blockquote", "body", "caption", "center", "dd", "div", "dl", "dt", "fieldset",
          "figcaption", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "html", "li", "main",
          "ol", "p", "pre", "section", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul", *APART}
#: Elements without content.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements that end where one of the same kind begins in the same list, row or table: that kind, and what holds it.
SIBLINGS = {"li": ({"li"}, {"ul", "ol", "menu"}), **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl"})),
            **dict.fromkeys(("td", "th"), ({"td", "th"}, {"tr", "table"})), "tr": ({"tr"}, {"table"})}
#: Elements that only their own end tags and those of the others here can end.
FENCES = {"article", "main", "table", "tbody", "td", "tfoot", "th", "thead", "tr"}
#: Classes, ids and roles of lists of other articles.
LIST_NAMES = {"related", "related-articles", "related-posts", "replies", "sidebar"}
#: Beginnings of those of comments, and of adverts and notices.
_COMMENTS = re.compile(r"comment(?!ar|at)|disqus")
_NOTICES = re.compile(r"advert|sponsor|gdpr|newsletter|cookie-?(?:banner|bar|consent|info|law|message|notice|policy|wall)")
#: Classes that also stand around the main text.
LOOSE_NAMES = {"widget", "widget-area"}
#: Classes, ids and roles that mark an element as no article text.
APART_NAMES = {"ad", "ad-banner", "ad-container", "ads", "banner", "breadcrumb", "breadcrumbs", "consent", "contentinfo",
               "cookie", "cookies", "footer", "login", "main-nav", "masthead", "menu", "modal", "nav", "nav-menu", "navbar",
               "navigation", "notice", "pagination", "popup", "promo", "share",
               "share-buttons", "sharing", "signup", "site-footer", "site-header", "social", "social-links",
               "social-share", "subscribe", "toolbar"}


class Element(NamedTuple):
    """An open element, with what it takes over from those around it.

    ``number`` is 0 for elements within a line.  ``apart`` holds if it is no article text, ``listed`` if it is in a
    list of comments or other articles.  ``loose`` is the outermost element with a name that may also stand around
    the main text, ``article`` the outermost article, ``box`` the nearest element with a number, from itself on, and
    ``outer`` the next one around that.
    """
    number: int
    tag: str
    apart: bool = False
    listed: bool = False
    loose: int = 0
    article: int = 0
    box: Element | None = None
    outer: Element | None = None


class Block(NamedTuple):
    """A block's text, its length outside links, the innermost element around it, and its containers."""
    text: str
    length: int
    inside: Element
    containers: frozenset[int]


PAGE = Element(0, "")


def _mark(tag: str, attributes: str, in_article: bool) -> str:
    """Why an element is set apart: as "list", "part", by a "loose" name, or not at all."""
    if tag in APART or tag == "header" and not in_article:
        return "list" if tag in ("aside", "footer") else "part"
    if tag in ("html", "body") or not attributes:
        return ""
    if _HIDDEN.search(attributes):
        return "part"
    # The id of a heading is made from its text.
    names = {name for m in _MARKS.finditer(attributes) if tag not in HEADINGS or m[0][:2].lower() != "id"
             for name in (m[1] or m[2] or m[3] or "").lower().replace("_", "-").split()}
    if names & LIST_NAMES or any(map(_COMMENTS.match, names)):
        return "list"
    return "part" if names & APART_NAMES or any(map(_NOTICES.match, names)) else "loose" if names & LOOSE_NAMES else ""


class _Open:
    """The open elements, and where each tag is open, so that ends are found at once however deep a page is."""

    def __init__(self) -> None:
        self.stack = [PAGE]
        self.at: dict[str, list[int]] = {}

    def enter(self, tag: str, mark: str, number: int) -> None:
        around = self.stack[-1]
        apart, listed, loose, article = around.apart, around.listed, around.loose, around.article
        if tag in ("article", "main"):
            # An article is never inside an unclosed menu or advert.
            apart, loose, article = listed, 0, article or number
        element = Element(number, tag, apart or mark in ("list", "part"), listed or mark == "list",
                          loose or (number if mark == "loose" else 0), article, around.box, around.outer)
        self.at.setdefault(tag, []).append(len(self.stack))
        self.stack.append(element._replace(box=element, outer=around.box) if number else element)

    def leave(self, tags: set[str], within: set[str]) -> None:
        """End the innermost open element of these tags, and all in it, unless one of ``within`` is nearer."""
        here = max((self.at[t][-1] for t in tags if self.at.get(t)), default=0)
        if here and all(self.at[t][-1] <= here for t in within if self.at.get(t)):
            while len(self.stack) > here:
                self.at[self.stack.pop().tag].pop()


def _containers(element: Element) -> frozenset[int]:
    """The two elements around the one whose text a block is; the page itself counts only if it is the nearer."""
    near = element.outer
    far = near and near.outer
    return frozenset(e.number for e in (near, far) if e and (e is near or e.tag not in ("html", "body")))


def blocks(page: str) -> list[Block]:
    """The page's blocks in order, in time proportional to its length."""
    out: list[Block] = []
    parts: list[str] = []
    free: list[str] = []  # the parts outside links
    opened = _Open()
    in_link, number, tags = False, 0, _TAG

    def clean(pieces: list[str]) -> str:
        return " ".join(entities.unescape("".join(pieces)).split())

    def close() -> None:
        text = clean(parts)
        if text:
            length = len(text) if len(free) == len(parts) else len(clean(free))
            inside = opened.stack[-1]
            out.append(Block(text, length, inside, _containers(inside)))
        parts.clear()
        free.clear()

    def add(text: str) -> None:
        parts.append(text)
        if not in_link:
            free.append(text)

    at = 0
    while begin := _TAG_BEGINS.search(page, at):
        match = tags.match(page, begin.start())
        if not match and tags is _TAG:
            tags = _LOOSE_TAG
            match = tags.match(page, begin.start())
        add(page[at:begin.start()])
        if not match:  # the page breaks off within a tag
            at = len(page)
            break
        at = match.end()
        end, tag, attributes = match[1], (match[2] or "").lower(), match[3] or ""
        if not tag:
            continue
        if tag in RAW and not end:
            if not attributes.endswith("/"):
                stop = re.compile(rf"</{tag}\s*>", re.I).search(page, at)
                at = stop.end() if stop else len(page)
            continue
        if tag in BLOCKS:
            close()
        elif tag in ("br", "wbr"):
            add(" " if tag == "br" else "")
        if tag == "a":
            in_link = not end and bool(_HREF.search(attributes))
        if end:
            if tag not in ("html", "body"):
                opened.leave({tag}, set() if tag in FENCES else FENCES if tag in BLOCKS else BLOCKS)
            continue
        if tag in BLOCKS:
            opened.leave({"p"}, BLOCKS - {"p"})
        if tag in SIBLINGS:
            opened.leave(*SIBLINGS[tag])
        if tag in VOID:
            continue
        mark = _mark(tag, attributes, bool(opened.stack[-1].article))
        if mark:
            close()
        if mark or tag in BLOCKS:
            number += 1
            opened.enter(tag, mark, number)
        elif tag != "a":
            opened.enter(tag, "", 0)
    add(page[at:])
    close()
    return out


def _set_apart(found: list[Block]) -> list[bool]:
    """Which blocks are no article text.  A loose name sets nothing apart that holds most of the page's plain text."""
    plain = [0 if block.inside.apart else block.length for block in found]
    held: dict[int, int] = {}
    for block, n in zip(found, plain):
        held[block.inside.loose] = held.get(block.inside.loose, 0) + n
    return [block.inside.apart or block.inside.loose > 0 and 2 * held[block.inside.loose] <= sum(plain) for block in found]


def main_text(page: str | None, window: int = WINDOW) -> str:
    """The main text of a page, its blocks joined by an empty line; empty if it has none."""
    found = blocks(page or "")
    apart = _set_apart(found)
    lengths = np.array([0 if out else block.length for block, out in zip(found, apart)], int)
    inside = np.array([block.inside.article > 0 for block in found], bool)
    # Articles are the main text if they hold most of it.  Otherwise several are teasers or the like; one is kept with the rest.
    articles = 2 * lengths[inside].sum() > lengths.sum()
    if articles:
        apart = [out or not block.inside.article for block, out in zip(found, apart)]
        lengths[~inside] = 0
    elif len({block.inside.article for block, n in zip(found, lengths) if block.inside.article and n}) > 1:
        apart = [out or block.inside.article > 0 for block, out in zip(found, apart)]
        lengths[inside] = 0
    if not lengths.any():
        return ""
    # near[i]: text in the window of blocks around block i.
    near = np.convolve(lengths, np.ones(window, int), "same") if len(lengths) >= window else np.full(
        len(lengths), lengths.sum())
    # Surges and dives: where the window's text rises from nothing and where it falls back.
    some = np.concatenate(([0], near > 0, [0])).astype(int)
    stretches = []
    for surge, dive in zip(np.flatnonzero(np.diff(some) > 0), np.flatnonzero(np.diff(some) < 0)):
        texts = surge + np.flatnonzero(lengths[surge:dive])
        first = texts[0]
        # A heading may be a link as a whole.
        while first and not apart[first - 1] and found[first - 1].inside.tag in HEADINGS:
            first -= 1
        stretches.append((first, texts[-1] + 1))
    if not articles:
        # Links or adverts in its midst part the main text: what is kept shares a container with the longest stretch
        # or has at least half of its text.
        texts = [lengths[first:last].sum() for first, last in stretches]
        first, last = stretches[int(np.argmax(texts))]
        home = frozenset().union(*(found[i].containers for i in range(first, last) if lengths[i]))
        stretches = [(a, b) for (a, b), n in zip(stretches, texts) if 2 * n >= max(texts) or any(
            home & found[i].containers for i in range(a, b) if lengths[i])]
    return "\n\n".join(found[i].text for first, last in stretches for i in range(first, last) if not apart[i])


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for each row of ``pages(page_id, url, html)``.

    Null and empty pages, and pages without main text, get an empty text.  Whole pages are read, whatever
    their length; broken markup is read as far as it goes.  Other columns are ignored.
    """
    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(page) for page in batch["html"]]
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts,
                                "n_chars": [len(text) for text in texts]})

    key = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInPandas(
        extract, f"page_id {key}, url string, text string, n_chars long")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of each stored web page."""
    return extract_text(read_table(spark, tables_dir, "pages"))
