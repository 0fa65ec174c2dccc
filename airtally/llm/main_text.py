"""Extract the main text of web pages.

A streaming parser turns each page into lines, one for each block of text, and notes how much
text stands in a line for each tag. Smoothed over neighbouring lines this ratio is high in
articles and low in menus and lists of links. Lines above the ratio's standard deviation are
content; the part of the page that holds most of it is the article, and all of that part's
text is returned, short lines included. Parts whose tag, role or class says that they are
something else (menus, adverts, forms, reader comments) are left out while parsing.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from airtally.settings import table_path

VOID = {
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr",
}
#: Elements that begin and end a line.
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "dir", "div",
    "dl", "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head",
    "header", "hgroup", "hr", "html", "legend", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary",
    "table", "tbody", "tfoot", "thead", "tr", "ul",
}
#: Elements whose text stands apart from its neighbours in the same line.
SPACED = {"br", "td", "th", "option", "img"}
#: Parts of a page that can hold an article.
PARTS = {"article", "body", "center", "div", "main", "section", "td"}
#: Elements that hold running text; their lines count as text at the edges of a part, too.
RUNNING = {"blockquote", "dd", "dt", "figcaption", "h1", "h2", "h3", "h4", "h5", "h6", "li", "p", "pre", "tr"}
#: Elements that an opening tag ends, and those it doesn't reach beyond.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}

OTHER_TAGS = {
    "aside", "audio", "button", "canvas", "dialog", "footer", "form", "head", "iframe", "nav", "noscript", "object",
    "script", "select", "style", "svg", "template", "textarea", "title", "video",
}
OTHER_ROLES = {
    "alert", "alertdialog", "banner", "complementary", "contentinfo", "dialog", "form", "menu", "menubar", "navigation",
    "search", "toolbar",
}
#: Words in a class or id that mark something else than the article.
OTHER_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "adsense", "banner", "breadcrumb", "breadcrumbs",
    "comment", "comments", "commentlist", "consent", "cookie", "cookies", "copyright", "disclaimer", "disqus", "footer",
    "gdpr", "login", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notices",
    "notification", "pager", "pagination", "popup", "promo", "promotion", "recommended", "related", "replies",
    "respond", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "teaser",
    "toolbar", "topbar", "widget",
}
#: A class that starts with one of these words tells about the layout around it.
LAYOUT_WORDS = {"has", "with", "no", "without", "is", "show", "hide"}

#: So many lines of links in a row are a list of links; fewer belong to the text around them.
LINK_LIST = 4

_WORDS = re.compile(r"[-_:]+|(?<=[a-z])(?=[A-Z])")
_TAG_OPENS = re.compile(r"<[A-Za-z/!?]")


class PageLines(HTMLParser):
    """The lines of a page and the parts they stand in, gathered while the page is read."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int]] = []  # tag and part of every open element
        self.count: Counter[str] = Counter()
        self.dropped = 0  # depth of the element that is being left out
        self.parts: list[tuple[int, bool]] = [(-1, False)]  # parent, and whether it is marked as the article
        self.pieces: list[str] = []
        self.linked = self.tags = 0
        self.lines: list[tuple[str, int, int, int, bool]] = []  # text, unlinked characters, tags, part, running text

    def _end_line(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            running = any(self.count[tag] for tag in RUNNING)
            part = self.open[-1][1] if self.open else 0
            self.lines.append((text, max(0, len(text) - self.linked), self.tags, part, running))
        self.pieces.clear()
        self.linked = self.tags = 0

    def _pop(self, tags: set[str], limits: frozenset[str] | set[str] = frozenset()) -> None:
        """Close the innermost open element of ``tags`` and all inside it."""
        if not any(self.count[tag] for tag in tags):
            return
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] in tags:
                break
            if self.open[depth][0] in limits:
                return
        for tag, _ in self.open[depth:]:
            self.count[tag] -= 1
        del self.open[depth:]
        if self.dropped > depth:
            self.dropped = 0

    def _is_other(self, tag: str, attributes: dict[str, str | None]) -> bool:
        if tag in OTHER_TAGS:
            return True
        if tag in ("html", "body", "main"):
            return False
        inside = self.count["article"] or self.count["main"]
        if tag == "header" and not inside:
            return True
        if not attributes:
            return False
        if "hidden" in attributes or (attributes.get("role") or "").lower() in OTHER_ROLES:
            return True
        if "display:none" in (attributes.get("style") or "").replace(" ", "").lower():
            return True
        for name in f"{attributes.get('class') or ''} {attributes.get('id') or ''}".split():
            words = [word.lower() for word in _WORDS.split(name)]
            if words[0] not in LAYOUT_WORDS and (
                not OTHER_WORDS.isdisjoint(words) or ("header" in words and not inside)
            ):
                return True
        return False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if not self.dropped:
            if tag in BLOCKS:
                self._end_line()
            elif tag in SPACED:
                self.pieces.append(" ")
            self.tags += 1
        if tag in BLOCKS:
            self._pop({"p"})
        if tag in ENDS:
            self._pop(*ENDS[tag])
        if tag in VOID:
            return
        part = self.open[-1][1] if self.open else 0
        attributes = dict(attrs)
        if not self.dropped and self._is_other(tag, attributes):
            self.dropped = len(self.open) + 1
        elif not self.dropped and tag in PARTS:
            article = tag in ("article", "main") or attributes.get("itemprop") == "articleBody" or (
                attributes.get("role") in ("article", "main")
            )
            self.parts.append((part, article))
            part = len(self.parts) - 1
        self.open.append((tag, part))
        self.count[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # a slash closes nothing in a page

    def handle_endtag(self, tag: str) -> None:
        if not self.dropped:
            if tag in BLOCKS:
                self._end_line()
            elif tag in SPACED:
                self.pieces.append(" ")
            self.tags += 1
        self._pop({tag})

    def handle_data(self, data: str) -> None:
        if self.dropped:
            return
        self.pieces.append(data)
        if self.count["a"]:
            self.linked += len(data)

    def parse_comment(self, i: int, report: int = 1) -> int:
        end = self.rawdata.find("-->", i + 2)
        return len(self.rawdata) if end < 0 else end + 3

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i, 0)

    def read(self, html: str) -> list[tuple[str, int, int, int, bool]]:
        """Lines of the whole page. A tag that the page's end cuts off is no text."""
        end = html.rfind(">") + 1
        self.feed(html[:end])
        if not self.cdata_elem:
            cut = _TAG_OPENS.search(html, end)
            self.handle_data(unescape(html[end : cut.start() if cut else len(html)]))
        self._end_line()
        return self.lines


def smooth(ratios: np.ndarray, deviation: float = 1.0) -> np.ndarray:
    """``ratios`` averaged with their neighbours, weighted by a Gaussian."""
    reach = int(np.ceil(2 * deviation))
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / deviation) ** 2)
    total = np.convolve(np.ones(len(ratios)), weights)[reach : reach + len(ratios)]
    return np.convolve(ratios, weights)[reach : reach + len(ratios)] / total


def link_lists(linked: np.ndarray, parts: np.ndarray) -> np.ndarray:
    """Which lines belong to a list of links: ``LINK_LIST`` ``linked`` ones in a row in one part."""
    changes = np.flatnonzero((np.diff(linked.astype(int)) != 0) | (np.diff(parts) != 0)) + 1
    edges = np.concatenate(([0], changes, [len(linked)]))
    return linked & np.repeat(np.diff(edges) >= LINK_LIST, np.diff(edges))


def main_text(html: str, share: float = 0.9) -> str:
    """The article of a page: its blocks in page order, joined by line feeds.

    White space within a block becomes one space. The article is the innermost part marked as
    one that holds most of the content, or else the innermost part with ``share`` of it.
    """
    page = PageLines()
    lines = page.read(html)
    if not lines:
        return ""
    unlinked, tags = (np.array([line[k] for line in lines], np.float64) for k in (1, 2))
    ratios = smooth(unlinked / np.maximum(tags, 1))
    content = ratios >= ratios.std()
    at = np.array([line[3] for line in lines])
    held = np.zeros(len(page.parts))
    np.add.at(held, at, np.where(content, unlinked + 1, 0))
    for part in range(len(page.parts) - 1, 0, -1):  # parts come after those around them
        held[page.parts[part][0]] += held[part]
    marked = [part for part, (_, article) in enumerate(page.parts) if article and held[part] > held[0] / 2]
    chosen = marked[-1] if marked else max(part for part in range(len(held)) if held[part] >= share * held[0])
    inside = np.zeros(len(held), bool)
    inside[chosen] = True
    for part in range(chosen + 1, len(held)):
        inside[part] = inside[page.parts[part][0]]
    own = np.flatnonzero(content & inside[at])
    links = link_lists(2 * unlinked < np.array([len(line[0]) for line in lines]), at)
    kept = []
    for n, (text, _, _, part, running) in enumerate(lines):
        between = bool(marked) or running or own[0] <= n <= own[-1]
        if inside[part] and between and not links[n]:
            kept.append(text)
    return "\n".join(kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) of every page.

    The whole html is read. A page without html or without an article has an empty text.
    Repeated rows are reported as often as they stand there; other columns are not read.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html) if html else "" for html in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array([len(text) for text in texts], pa.int64())],
                names=["page_id", "url", "text", "n_chars"],
            )

    return pages.selectExpr("cast(page_id as long) page_id", "url", "html").mapInArrow(
        extract, "page_id long, url string, text string, n_chars long"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every stored page."""
    return extract_main_text(spark.read.parquet(table_path(data_dir, "pages")))
