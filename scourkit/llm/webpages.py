"""Extract the main text of web pages.

The standard library's parser sends each page's tags and text as events. They
become lines: what stands between the starts and ends of blocks and line
breaks. A line's ratio is its text outside links over its tags; menus, adverts
and other parts that markup names as such count 0. The ratios are smoothed
along the page with a Gaussian, so that a short line amid long ones counts as
part of them, and a threshold between their two clusters tells dense from
sparse lines.

The lines of one section of a page, such as an article, are kept or dropped
together: kept if the section has a dense line. Where a page marks its
articles, only those are sections.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from scourkit.llm.common import texts

# White space of HTML: it separates words, and repeats of it count once.
SPACE = re.compile(r"[\x20\x09-\x0D]+")
UNFINISHED = re.compile(r"<[a-zA-Z/!?]")
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that start and end a line.
BLOCKS = frozenset(
    "address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " header html legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul".split()
)
#: Blocks that end at the start of the next block, or of the next one alike.
OPEN_ENDED = {"p": BLOCKS, "li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"}}
ARTICLES = frozenset(("article", "main"))
SECTIONS = ARTICLES | {"body", "div", "section"}
#: Elements and roles that never hold main text.
SIDE_TAGS = frozenset("aside button dialog footer form iframe menu nav noscript object script search select style svg template textarea title".split())
SIDE_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
#: Words of a class or id that name such an element.
SIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer login menu modal"
    " nav navbar navigation newsletter notice notices pager pagination popup promo recommended related replies respond share sharing sidebar"
    " signup skip social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that make a name speak of the page around such an element.
AROUND = frozenset("has no page with without wrapper".split())
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Lines on each side that weigh on a smoothed ratio, and the Gaussian's width.
REACH, WIDTH = 3, 1.0


def is_aside(tag: str, attributes: list[tuple[str, str | None]], in_article: bool) -> bool:
    """Whether an element is by its tag, role or names not main text. The
    header of an article belongs to it, that of a page does not."""
    if tag in SIDE_TAGS or (tag == "header" and not in_article):
        return True
    if tag in ("html", "body"):
        return False
    for key, value in attributes:
        if key == "hidden" or (key == "role" and (value or "").strip().lower() in SIDE_ROLES):
            return True
        if key in ("class", "id"):
            for name in (value or "").split():
                parts = {p.lower() for p in NAME_PART.findall(name)}
                if (parts & SIDE_NAMES or (not in_article and "header" in parts)) and not parts & AROUND:
                    return True
    return False


class LineReader(HTMLParser):
    """Turns a page's events into lines: their ``pieces`` of text, number of
    ``tags``, characters in ``links``, and the ``section`` they are in, -1 if
    that is none of the main text."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.pieces: list[list[str]] = [[]]
        self.tags, self.links, self.section = [0], [0], [0]
        # Open elements: tag, section and whether they are in an article.
        self.open: list[tuple[str, int, bool]] = [("", 0, False)]
        self.count: Counter = Counter()
        self.articles: set[int] = set()
        self.sections, self.in_link = 0, False

    def parse_comment(self, i: int, report: bool = True) -> int:
        """A comment without an end takes the rest of the page."""
        end = super().parse_comment(i, report)
        return len(self.rawdata) if end < 0 else end

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Sections such as ``<![if IE]>`` are comments up to the next ``>``."""
        end = self.rawdata.find(">", i)
        return len(self.rawdata) if end < 0 else end + 1

    def new_line(self) -> None:
        if self.pieces[-1] or self.tags[-1]:
            for column, start in ((self.pieces, []), (self.tags, 0), (self.links, 0), (self.section, 0)):
                column.append(start)
        self.section[-1] = self.open[-1][1]

    def close_top(self) -> None:
        self.count[self.open.pop()[0]] -= 1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        while tag in OPEN_ENDED.get(self.open[-1][0], ()):
            self.close_top()
        _, section, in_article = self.open[-1]
        if section < 0 or is_aside(tag, attrs, in_article):
            section = -1
        elif tag in SECTIONS and not in_article:
            self.sections += 1
            section = self.sections
            if tag in ARTICLES:
                in_article = True
                self.articles.add(section)
        if tag not in VOID and (section < 0 or tag in BLOCKS):
            self.open.append((tag, section, in_article))
            self.count[tag] += 1
        if tag in BLOCKS or tag in ("br", "hr") or self.open[-1][1] != self.section[-1]:
            self.new_line()
        self.in_link = self.in_link or tag == "a"
        self.tags[-1] += 1

    def handle_endtag(self, tag: str) -> None:
        self.in_link = self.in_link and tag != "a"
        self.tags[-1] += 1
        if not self.count[tag]:
            return
        # What is still open inside ends too, but no inline element ends a block around it.
        at = len(self.open) - 1
        while self.open[at][0] != tag:
            if tag not in BLOCKS and self.open[at][0] in BLOCKS:
                return
            at -= 1
        while len(self.open) > at:
            self.close_top()
        if tag in BLOCKS or self.open[-1][1] != self.section[-1]:
            self.new_line()

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_data(self, data: str) -> None:
        self.pieces[-1].append(data)
        if self.in_link:
            self.links[-1] += len(data)


def smooth(ratios: np.ndarray) -> np.ndarray:
    """Gaussian mean of each ratio and its neighbours."""
    weights = np.exp(-0.5 * (np.arange(-REACH, REACH + 1) / WIDTH) ** 2)
    return np.convolve(np.pad(ratios, REACH), weights / weights.sum(), "valid")


def threshold(values: np.ndarray) -> float:
    """The point midway between the means of the two clusters of ``values``."""
    cut = (values.min() + values.max()) / 2
    while True:
        high = values >= cut
        if high.all():
            return cut
        after = (values[high].mean() + values[~high].mean()) / 2
        if abs(after - cut) < 1e-9:
            return cut
        cut = after


def main_text(page: str) -> str:
    """The main text of one page, its lines joined by single spaces. A text
    without markup is all main text; a tag that the page's end cuts off is
    none."""
    reader = LineReader()
    unfinished = UNFINISHED.search(page, page.rfind(">") + 1)
    reader.feed(page[: unfinished.start()] if unfinished else page)
    reader.close()
    lines = [SPACE.sub(" ", "".join(p)).strip(" ") for p in reader.pieces]
    section = np.array(reader.section)
    usable = (section >= 0) & np.array([bool(x) for x in lines])
    if reader.articles and (usable & np.isin(section, list(reader.articles))).any():
        usable &= np.isin(section, list(reader.articles))
    if not usable.any():
        return ""
    plain = np.maximum(0, np.array([len(x) for x in lines]) - np.array(reader.links))
    dense = smooth(np.log1p(np.where(usable, plain / np.maximum(1, reader.tags), 0.0)))
    kept = usable & np.isin(section, section[usable & (dense >= min(threshold(dense), dense[usable].max()))])
    return " ".join(line for line, keep in zip(lines, kept) if keep)


def extract_text(html: Column) -> Column:
    """Column expression: the main text of an HTML page; empty if it has none
    or is null."""

    @arrow_udf("string")
    def extracted(column: pa.Array) -> pa.Array:
        return pa.array([main_text(page) for page in texts(column)], pa.string())

    return extracted(html)
