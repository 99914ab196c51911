"""The main text of web pages.

The page is read as a stream of parser events. Each block of text is a line
with a ratio of text to tags. The ratios are smoothed with a Gaussian, and
lines above a threshold are content. They select regions of the page: the
articles, or the text outside of them, or both, by where the content is. A
selected article is kept whole, its short paragraphs included, without the
elements that are never part of it. The only article of a page is its main
text, however long the text around it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements that end a block of text.
BLOCKS = frozenset("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 "
                   "h4 h5 h6 header hr li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split())
#: Elements whose text is never content.
HIDDEN = frozenset("script style noscript template svg math title iframe object canvas select option button textarea nav aside form dialog "
                   "menu footer".split())
#: Elements without an end.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose end tag may be missing, and those whose start then ends them.
IMPLIED = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}
#: Elements that hold others: an end tag of another kind inside them closes nothing around them.
HOLDERS = HIDDEN | frozenset("article main section div header ul ol table".split())
#: Words in an element's class, id or role that mark it as not part of the article.
NOT_CONTENT = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comment(?:s|[_-]?(?:list|area|form|section|thread))?|consent|cookies?|disqus|footer|masthead|menu|modal|nav\w*|"
                         r"newsletter|notice|popup|promo\w*|related|replies|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])", re.I)
#: Least content of the text outside articles, or of the longest article, as a share of the other's.
SHARE = 0.5
#: Width of the Gaussian, in lines.
SIGMA = 1.0


class _Lines(HTMLParser):
    """Collects lines: text, number of tags, and the article or main element around them."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int]] = []
        self.open: list[tuple[str, bool, int]] = []
        self.text: list[str] = []
        self.tags = self.regions = 0

    def end_line(self) -> None:
        if text := " ".join("".join(self.text).split()):
            self.lines.append((text, self.tags, self.open[-1][2] if self.open else 0))
            self.tags = 0
        self.text.clear()

    def end_implied(self, tag: str) -> None:
        """Close the elements that the start of another one ends."""
        for k in range(len(self.open) - 1, -1, -1):
            if tag in IMPLIED.get(self.open[k][0], ()):
                del self.open[k:]
            elif self.open[k][0] in HOLDERS:
                break

    def handle_starttag(self, tag, attrs):
        self.tags += 1
        if tag in BLOCKS:
            self.end_line()
        elif tag in ("br", "td", "th", "img"):
            self.text.append(" ")
        if tag in VOID or tag in ("html", "body"):
            return
        self.end_implied(tag)
        _, hidden, region = self.open[-1] if self.open else ("", False, 0)
        if tag in ("article", "main"):
            hidden = hidden and any(t in ("aside", "template", "dialog") for t, _, _ in self.open)
            if not region:
                self.regions += 1
                region = self.regions
        values = dict(attrs)
        marked = " ".join(values.get(k) or "" for k in ("class", "id", "role"))
        hidden = (hidden or tag in HIDDEN or "hidden" in values or tag == "header" and not region
                  or tag not in ("article", "main") and bool(NOT_CONTENT.search(marked)))
        self.open.append((tag, hidden, region))

    def handle_startendtag(self, tag, attrs):
        if tag in BLOCKS:
            self.end_line()
        else:
            self.text.append(" " if tag in ("br", "img") else "")

    def handle_endtag(self, tag):
        self.tags += 1
        if tag in BLOCKS:
            self.end_line()
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] == tag:
                del self.open[k:]
                break
            if tag not in HOLDERS and self.open[k][0] in HOLDERS:
                break

    def handle_data(self, data):
        if not (self.open and self.open[-1][1]):
            self.text.append(data)


def _smooth(values: np.ndarray) -> np.ndarray:
    reach = min(int(3 * SIGMA), len(values) - 1)
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / SIGMA) ** 2)
    spread = lambda x: np.convolve(x, weights)[reach:reach + len(x)]
    return spread(values) / spread(np.ones(len(values)))


def main_text(html: str | None) -> str:
    """The article's blocks, one per line, white space as single spaces; empty if there is none."""
    page = _Lines()
    page.feed(html or "")
    page.close()
    page.end_line()
    if not page.lines:
        return ""
    texts, tags, regions = zip(*page.lines)
    ratio = _smooth(np.array([len(t) for t in texts]) / np.maximum(tags, 1))
    content = ratio >= min(ratio.std(), ratio.max())
    regions = np.array(regions)
    if len(np.unique(regions[regions > 0])) == 1:
        return "\n".join(t for t, r in zip(texts, regions) if r)
    sizes = np.bincount(regions, content * np.array([len(t) for t in texts]))
    outside, inside = sizes[0], sizes[1:].max(initial=0)
    keep = np.zeros(len(texts), bool)
    if inside and inside >= SHARE * outside:
        # every article with content
        keep = (regions > 0) & (sizes > 0)[regions]
    if outside and outside >= SHARE * inside:
        # outside of articles: from the first line of content to the last
        at = np.flatnonzero(content & (regions == 0))
        keep[at[0]:at[-1] + 1] |= regions[at[0]:at[-1] + 1] == 0
    return "\n".join(t for t, k in zip(texts, keep) if k)


def extract_pages(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add ``text``, the main text of each page, and ``n_chars``, its code points, in place of the HTML.

    Null and empty pages, and pages without an article, have an empty text.
    Every other column stays.
    """
    names = [c for c in pages.columns if c not in (html_col, "text", "n_chars")]
    schema = ", ".join([*(f"`{c}` {pages.schema[c].dataType.simpleString()}" for c in names), "text string", "n_chars long"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h.as_py()) for h in batch.column(html_col)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(texts, pa.string()),
                                              pa.array([len(t) for t in texts], pa.int64())], [*names, "text", "n_chars"])

    return pages.select(*(F.col(f"`{c}`") for c in names), F.col(f"`{html_col}`")).mapInArrow(run, schema)
