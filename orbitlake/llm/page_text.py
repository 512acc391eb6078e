"""The main text of web pages.

The standard library's parser streams through a page once. Its events become
lines, one per block of text, each with its characters and tags. Main text
has many characters to a tag and stands together, menus have few. The ratios
are smoothed with a Gaussian, lines above a threshold form the clusters of
content, and the innermost element that holds all of these clusters, with the
headings and paragraphs beside them, is the article. All its lines are
returned, short ones too, but for parts that are marked as something else,
such as navigation, adverts, forms or comments, and do not hold the article.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitlake.llm import text_arrays as ta

#: Width of the smoothing, in lines.
SPREAD = 1.0
#: Shares of the content that a marked element must hold to be kept.
MOST, NEARLY_ALL = 0.5, 0.95

# Elements whose text a page does not show as such.
_HIDDEN = frozenset("head script style template button select textarea iframe object svg canvas".split())
# Elements that are other text than the article, unless they hold it.
_OTHER = frozenset("nav aside footer dialog menu".split())
# Elements that are often other text, but may be wrapped around a whole page.
_WRAPPERS = frozenset("form noscript".split())
# Words in class, id and role that mark other text, if the rest of the name only says where and what kind of box it is.
_MARKS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs consent cookie cookies footer masthead menu nav navbar "
    "navigation newsletter notice pager pagination popup promo related search share sharing sidebar social sponsor sponsored "
    "subscribe toolbar complementary contentinfo".split()
)
# The same for comments, which can be longer than the article.
_COMMENTS = frozenset("comment comments disqus replies".split())
# Such words for places and boxes. With any other word a name is about the text: related-work, share-of-market.
_LAYOUT = frozenset(
    "area article articles bar block bottom box button buttons center column container content desktop fixed floating form "
    "global group header icons inline inner items left link links list main mobile module outer page panel post posts primary "
    "right row secondary section signup site slot sticky stories thread top unit user widget wrap wrapper".split()
)
# With these, a name such as has-sidebar tells what an element contains, not what it is.
_STATES = frozenset("has with no without enabled disabled open closed".split())
_BLOCKS = frozenset(
    "address article blockquote body caption center dd details div dl dt figcaption figure h1 h2 h3 h4 h5 h6 header hr html "
    "li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Text in these belongs to the article, however short; a line of links alone does not.
_PROSE = frozenset("p li dd dt blockquote pre figcaption caption td th".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# A start tag of the first kind ends an open element of the second.
_ENDS = {"body": "head", "li": "li", "dt": "dd", "dd": "dt", "tr": "tr", "td": "td", "th": "th", "option": "option"}
_UNFINISHED = re.compile(r"<[a-zA-Z/!?][^>]*\Z")


def _mark(tag: str, attrs: list[tuple[str, str | None]], within: bool) -> str:
    """What marks an element as other text: its "tag", "comments", another
    "name", or nothing."""
    if tag in _OTHER:
        return "tag"
    marked: set[str] = set()
    # A heading's id says what its text is about.
    names = [] if tag in _HEADINGS else " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower().split()
    for name in names:
        words = set(re.split(r"[^a-z]+", name)) - {""}
        if _STATES.isdisjoint(words) and words <= _MARKS | _COMMENTS | _LAYOUT:
            marked |= words
    if not _COMMENTS.isdisjoint(marked):
        return "comments"
    return "name" if tag in _WRAPPERS or (tag == "header" and not within) or not _MARKS.isdisjoint(marked) else ""


class _Line(NamedTuple):
    path: tuple[int, ...]  # numbers of the elements around it
    text: str
    tags: int
    own: int  # characters outside links
    said: bool  # a heading, or prose outside links


class _Lines(HTMLParser):
    """Collects a line for each block."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[_Line] = []
        self.open: list[tuple[str, int]] = []  # name and number of every open element
        self.hidden = 0  # depth of the outermost open element whose text is not shown
        self.marks: dict[int, str] = {}  # by number of the element
        self.articles: dict[int, tuple[str, tuple[int, ...]]] = {}  # name and path of article and main elements
        self.link = 0  # depth of the outermost open link
        self.text: list[str] = []
        self.tags = self.count = self.own = 0

    def finish(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            names = [name for name, _ in self.open]
            said = not _HEADINGS.isdisjoint(names) or (self.own > 0 and not _PROSE.isdisjoint(names))
            self.lines.append(_Line(tuple(n for _, n in self.open), text, self.tags, self.own, said))
        self.text, self.tags, self.own = [], 0, 0

    def _leave(self, depth: int) -> None:
        if any(name in _BLOCKS or n in self.marks for name, n in self.open[depth:]):
            self.finish()
        del self.open[depth:]
        if len(self.open) < self.hidden:
            self.hidden = 0
        if len(self.open) < self.link:
            self.link = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        names = [name for name, _ in self.open]
        if tag in _BLOCKS:
            if "p" in names:
                self._leave(names.index("p"))
            elif _ENDS.get(tag) in names:
                self._leave(len(names) - 1 - names[::-1].index(_ENDS[tag]))
            self.finish()
        elif tag == "br":
            self.text.append(" ")
        if tag in _VOID:
            return
        self.count += 1
        self.open.append((tag, self.count))
        if tag in ("article", "main"):
            self.articles[self.count] = tag, tuple(n for _, n in self.open)
        elif tag == "a" and not self.link:
            self.link = len(self.open)
        if self.hidden or tag in ("html", "body", "main", "article"):
            return
        if tag in _HIDDEN:
            self.finish()
            self.hidden = len(self.open)
        elif mark := _mark(tag, attrs, "article" in names or "main" in names):
            self.open.pop()
            self.finish()
            self.open.append((tag, self.count))
            self.marks[self.count] = mark

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] == tag:
                self._leave(depth)
                return

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.text.append(data)
            if not self.link:
                self.own += len(data.strip())


def content_lines(characters: np.ndarray, tags: np.ndarray) -> np.ndarray:
    """Which lines belong to clusters of content: those whose smoothed ratio
    of characters to tags is above half the mean ratio."""
    ratio = characters / np.maximum(tags, 1)
    reach = int(3 * SPREAD)
    bell = np.exp(-0.5 * (np.arange(-reach, reach + 1) / SPREAD) ** 2)
    smooth = np.convolve(ratio, bell, "full")[reach : reach + len(ratio)]
    smooth /= np.convolve(np.ones(len(ratio)), bell, "full")[reach : reach + len(ratio)]
    return smooth >= smooth.mean() / 2


def _content(lines: list[_Line]) -> list[bool]:
    return content_lines(np.array([len(line.text) for line in lines]), np.array([line.tags for line in lines])).tolist()


def _without_other_text(page: _Lines) -> list[_Line]:
    """The lines outside marked elements. A mark does not count if the element
    holds the page's article or most of its content. Comments can be longer
    than what they are about, and adverts longer than a short article, so
    these must hold nearly all of the content."""
    if not page.marks:
        return page.lines
    sizes: Counter[int] = Counter()  # characters outside links by element
    held: Counter[int] = Counter()  # those of them in clusters of content
    total = proper = 0  # content of the page, and without what is surely other text
    sure = {n for n, mark in page.marks.items() if mark != "name"}
    for line, content in zip(page.lines, _content(page.lines), strict=True):
        for n in line.path:
            sizes[n] += line.own
            held[n] += line.own * content
        total += line.own * content
        proper += line.own * content * sure.isdisjoint(line.path)
    comments = {n for n, mark in page.marks.items() if mark == "comments"}
    articles = [n for n, (name, path) in page.articles.items() if sizes[n] and (name == "main" or comments.isdisjoint(path))]
    article = max(articles, key=lambda n: (page.articles[n][0] == "main", sizes[n]), default=None)
    around = page.articles[article][1] if article else ()
    within = {n for line in page.lines if article is None or article in line.path for n in line.path}
    other = set()
    for n, mark in page.marks.items():
        least = total if mark == "tag" else proper * MOST if mark == "name" and n in within else total * NEARLY_ALL
        if n not in around and held[n] <= least:
            other.add(n)
    return [line for line in page.lines if other.isdisjoint(line.path)]


def main_text(html: str | None) -> str:
    """The article of a page, a line per block; empty if there is none.

    Character references are decoded, and white space inside a block is one
    blank. A tag that the end of the page cuts off is ignored."""
    if not html:
        return ""
    cut = _UNFINISHED.search(html, html.rfind("<")) if "<" in html else None
    page = _Lines()
    page.feed(html[: cut.start()] if cut else html)
    page.close()
    page.finish()
    lines = _without_other_text(page) if page.lines else []
    if not lines:
        return ""
    belongs = [line.said or (line.own > 0 and content) for line, content in zip(lines, _content(lines), strict=True)]
    inside, depth = range(len(lines)), 0
    while True:  # enter the element that holds all of the content
        holders = {lines[k].path[depth] if len(lines[k].path) > depth else None for k in inside if belongs[k]}
        if len(holders) != 1 or None in holders:
            break
        (best,) = holders
        chosen = [k for k in inside if len(lines[k].path) > depth and lines[k].path[depth] == best]
        if len(chosen) == 1 and len(inside) > 1:
            break
        inside, depth = chosen, depth + 1
        if best in page.articles:
            break
    return "\n".join(lines[k].text for k in inside)


def page_texts(pages: DataFrame) -> DataFrame:
    """One row per page of ``pages`` (page_id, url, html): page_id, url, text
    and n_chars, the text's code points. A null page has an empty text. Other
    columns are ignored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.released(batches):
            texts = [main_text(html.as_py()) for html in batch.column(2)]
            sizes = pa.array([len(t) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()), sizes], names)

    names = ["page_id", "url", "text", "n_chars"]
    rows = pages.select("page_id", "url", F.col("html").cast("string"))
    schema = rows.drop("html").schema.add("text", "string").add("n_chars", "long")
    return rows.mapInArrow(run, schema)
