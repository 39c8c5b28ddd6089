"""Main text of web pages by text-to-tag ratios.

The standard library's parser streams a page's events.  Block elements cut its text into
lines, each with the number of tags in it.  Lines with much text and few tags are content;
the ratios are smoothed over neighbouring lines, so that a short paragraph between long
ones is not lost, and lines above a threshold form the content regions.  Lines that share
a region's section belong to it, such as its heading, and so does all between the first
and the last of these lines; an article is one section with all it holds.  Elements that never hold the main text are left out from the start.  Those that
only their name marks as a side part, and forms, stay if they hold the article or, on a page
without one, most of the text, as wrappers do.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar.session import prepare

BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
SECTIONS = frozenset("article aside body div footer header main nav section td".split())
HIDDEN = frozenset("head title script style noscript template svg iframe object select textarea button".split())
#: What a head may hold; anything else ends it, as its end tag can be omitted.
HEAD_PARTS = frozenset("base link meta noscript script style template title".split())
SIDE = frozenset("aside dialog footer menu nav".split())
#: Elements whose end tag is often omitted: the next one of their kind, or for p the next block, ends them.
SELF_ENDING = frozenset("p li dt dd td th tr".split())
#: Words in a class or role that mark what is not the main text; an id has to be such a word.
SIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|consent|cookies?|footer|menu|nav|navbar|"
    r"navigation|newsletter|notices?|popup|promo|related|share|sharing|sidebar|social|sponsored|subscribe|widget)"
    r"(?:$|[\s_-])", re.IGNORECASE)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Characters a tag that running text has.  Ratios count up to here, so that one very long line sets no standard.
RUNNING_TEXT = 100.0
#: Width of the smoothing in lines, and the share of the highest smoothed ratio that content reaches.
SIGMA = 1.0
THRESHOLD = 0.2


def _is_side(name: str, value: str | None) -> bool:
    if not value or name not in ("class", "id", "role"):
        return False
    found = SIDE_NAMES.search(value)
    return bool(found) and (name != "id" or found[0] == value)


class _Lines(HTMLParser):
    """Collects lines as (text, tags in it, section, doubtful element, whether in an article).

    Doubtful elements are those that may be side parts; ``doubtful`` has the one around each, 0 for none.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int, int, bool]] = []
        self.parts: list[str] = []
        self.tags = 0
        self.open: list[tuple[str, bool, int, int, bool]] = []  # tag, whether left out, then as in lines
        self.held: Counter[str] = Counter()  # tags in open
        self.sections = 0
        self.doubtful = [0]

    def _end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.lines.append((text, self.tags, *(self.open[-1][2:] if self.open else (0, 0, False))))
        self.parts, self.tags = [], 0

    def _end_head(self) -> None:
        if self.open and self.open[-1][0] == "head":
            self._leave(len(self.open) - 1)

    def _leave(self, place: int) -> None:
        """Close the open element at ``place`` and all within it."""
        self.held.subtract(tag for tag, *_ in self.open[place:])
        del self.open[place:]

    def handle_starttag(self, tag: str, attributes: list) -> None:
        if tag not in HEAD_PARTS:
            self._end_head()
        if tag in BLOCKS:
            self._end_line()
            if self.open and (self.open[-1][0] == "p" or self.open[-1][0] == tag and tag in SELF_ENDING):
                self._leave(len(self.open) - 1)
        self.tags += 1
        if tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        left_out, section, doubt, article = self.open[-1][1:] if self.open else (False, 0, 0, False)
        side = tag == "form" or tag not in ("html", "body") and any(_is_side(*attribute) for attribute in attributes)
        if side or self.held[tag] or tag in SECTIONS or tag in HIDDEN or tag in SIDE:
            left_out = left_out or tag in HIDDEN or tag in SIDE or tag == "header" and not article
            if side:
                self.doubtful.append(doubt)
                doubt = len(self.doubtful) - 1
            if not article and (tag in SECTIONS or side):
                self.sections += 1
                section = self.sections
            # Only what can change the section needs to be remembered, and what is within an element
            # of the same kind; other elements may stay unclosed.
            self.held[tag] += 1
            self.open.append((tag, left_out, section, doubt, article or tag in ("article", "main")))

    def handle_startendtag(self, tag: str, attributes: list) -> None:
        self.handle_starttag(tag, attributes)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._end_line()
        self.tags += 1
        if self.held[tag]:
            self._leave(next(i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] == tag))

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._end_head()
        if not (self.open and self.open[-1][1]):
            self.parts.append(data)

    def close(self) -> None:
        super().close()
        self._end_line()

    def kept_lines(self) -> list[tuple[str, int, int]]:
        """Lines as (text, tags in it, section) without those of side parts.

        Inner elements are judged first, so that comments do not count for what is around them.
        """
        held = np.zeros((len(self.doubtful), 2), np.int64)  # characters, and those in articles
        for text, _, _, doubt, article in self.lines:
            held[doubt] += len(text), len(text) * article
        total = held.sum(0)
        dropped = np.zeros(len(held), bool)
        for i in range(len(held) - 1, 0, -1):
            measure = int(total[1] > 0)
            if 2 * held[i, measure] > total[measure]:
                held[self.doubtful[i]] += held[i]
            else:
                dropped[i] = True
                total -= held[i]
        for i in range(1, len(held)):
            dropped[i] |= dropped[self.doubtful[i]]
        return [line[:3] for line in self.lines if not dropped[line[3]]]


def main_text(html: str | None) -> str:
    """Blocks of the main text in page order, an empty line between them; "" if there are none."""
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    lines = parser.kept_lines()
    if not lines:
        return ""
    texts, tags, sections = zip(*lines)
    ratios = np.minimum(np.array([len(t) for t in texts]) / np.maximum(tags, 1), RUNNING_TEXT)
    reach = np.arange(-3, 4)
    weights = np.exp(-reach ** 2 / (2 * SIGMA ** 2))
    smooth = np.convolve(np.pad(ratios, 3), weights / weights.sum(), "valid")
    regions = {s for s, r in zip(sections, smooth) if r >= THRESHOLD * smooth.max()}
    places = [i for i, s in enumerate(sections) if s in regions]
    return "\n\n".join(texts[places[0]:places[-1] + 1])


def with_main_text(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with the main text of each page; a NULL page has an empty one."""
    extract = F.pandas_udf(lambda batch: pd.Series([main_text(h) for h in batch], dtype=object), "string")
    return pages.withColumn(text, extract(F.col(html)))


def page_texts(spark: SparkSession, location: str) -> DataFrame:
    """Main text of every page: page_id, url, text and n_chars."""
    prepare(spark)
    pages = spark.read.parquet(f"{location}/pages.parquet").select("page_id", "url", "html")
    return with_main_text(pages).select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
