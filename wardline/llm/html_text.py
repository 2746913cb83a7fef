"""Main text of web pages from flat text blocks.

A page is read as a flat row of text blocks. Each block is described by its
word count and link density and those of the blocks before and after it.
Decision trees, grown from small labelled tables, tell main text from the
rest: one for blocks that the page marks as article, one for blocks that it
marks as something else, and one for those without a mark.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.sources.tables import read_table

# An unclosed tag, quote or comment runs to the end of the page, so no part of a
# page is read twice.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|template|noscript|iframe|svg|select|button)\b[^>]*+(?:>|\Z).*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:=\s*+(?:\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))?|[^>=])*+)(?:>|\Z)"
    r"|<[!?][^>]*+(?:>|\Z)|([^<]+|<)", re.S | re.I)
ATTRIBUTE = re.compile(r"([^\s=\"'>/]++)(?:\s*+=\s*+(?:\"([^\"]*+)\"?|'([^']*+)'?|([^\s>]++)))?")
NO_DISPLAY = re.compile(r"display\s*:\s*none", re.I)

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section "
    "summary table tbody tfoot thead tr ul".split())
SPACES = frozenset("br td th img wbr".split())
EMPTY = frozenset("hr br img wbr input meta link area base col embed source track param".split())
OUTSIDE = frozenset("nav aside footer form dialog menu header".split())
OUTSIDE_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies disqus footer gdpr header login masthead menu modal nav navbar navigation newsletter notice "
    "notification pager pagination popup promo promotion recommended related replies reply respond search "
    "share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget".split())
MARKED, PLAIN, OTHER, UNSEEN = 1, 0, -1, -2

# Labelled blocks of pages without marks: words and link density of the
# previous, the own and the next block, and whether it is main text. 0 words
# mean that there is no such block.
LABELLED = """
0 0.0   4 1.0   3 1.0  0
4 1.0   3 1.0   4 1.0  0
3 1.0   2 0.0   5 1.0  0
5 1.0  24 0.9   6 1.0  0
60 0.0 12 0.8   3 1.0  0
20 0.0 30 0.7  20 0.0  0
50 0.0  5 0.0   4 1.0  0
20 0.0  7 0.0   9 1.0  0
3 1.0   6 0.0   3 1.0  0
7 0.5   8 0.1   0 0.0  0
45 0.0  6 0.0   0 0.0  0
18 0.0  9 0.0   0 0.0  0
0 0.0   9 0.0   3 1.0  0
6 1.0   6 0.0  45 0.0  1
1 1.0   3 0.0  18 0.0  1
45 0.0  4 0.0  50 0.0  1
18 0.0  3 0.0  18 0.0  1
18 0.0  1 0.0  60 0.0  1
6 0.0  45 0.0  60 0.1  1
4 0.0  16 0.0  18 0.0  1
18 0.0 16 0.0   3 0.0  1
3 0.0  18 0.0   9 1.0  1
60 0.1 28 0.0   4 1.0  1
40 0.0 22 0.2  30 0.0  1
0 0.0  90 0.0   0 0.0  1
0 0.0  16 0.0   0 0.0  1
5 1.0  35 0.1   5 1.0  1
"""

# Within an article short lines count too, and so do linked headings; lists of
# links do not.
LABELLED_MARKED = """
0 0.0   1 0.0   0 0.0  1
3 1.0   1 0.0   3 1.0  1
5 1.0  30 0.1   5 1.0  1
45 0.0  3 0.0  18 0.0  1
18 0.0 20 0.5  18 0.0  1
4 1.0  12 0.4   4 1.0  1
30 0.0  6 0.5   0 0.0  1
0 0.0   1 1.0  45 0.0  1
0 0.0  12 1.0   3 1.0  1
0 0.0   4 1.0   4 1.0  1
45 0.0  1 1.0  45 0.0  1
4 0.0   4 1.0   4 0.0  1
20 0.0 12 1.0   0 0.0  1
3 1.0   1 1.0   3 1.0  0
4 1.0  12 1.0   0 0.0  0
20 1.0  4 1.0  45 0.0  0
45 0.0  1 1.0   4 1.0  0
4 0.0  12 1.0  45 1.0  0
20 0.0  4 0.9   3 1.0  0
"""

# Names such as "notice" or "share" may also stand around real text, which is
# longer than what such places hold otherwise.
LABELLED_OTHER = """
0 0.0   4 1.0   3 1.0  0
3 1.0   6 0.0   3 1.0  0
4 0.0  21 0.0   4 0.0  0
21 0.0 35 0.0  21 0.0  0
60 0.0  8 0.0  60 0.0  0
5 0.0  70 0.8   5 0.0  0
60 0.0 90 0.6  60 0.0  0
4 0.0  50 0.0   4 0.0  1
60 0.0 60 0.1  60 0.0  1
0 0.0  90 0.0   0 0.0  1
5 1.0  70 0.2   5 1.0  1
"""


class Node(NamedTuple):
    feature: int
    limit: float
    low: Node | bool
    high: Node | bool


def grow(rows: np.ndarray, labels: np.ndarray, depth: int = 6) -> Node | bool:
    """Grow a decision tree: split where the two sides are purest (Gini)."""
    if depth == 0 or labels.min() == labels.max():
        return bool(labels.mean() >= 0.5)
    best = (np.inf, 0, 0.0)
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            low = rows[:, feature] < limit
            mixed = sum(side.sum() * labels[side].mean() * (1 - labels[side].mean()) for side in (low, ~low))
            best = min(best, (mixed, feature, limit))
    if best[0] == np.inf:
        return bool(labels.mean() >= 0.5)
    _, feature, limit = best
    low = rows[:, feature] < limit
    return Node(feature, limit, grow(rows[low], labels[low], depth - 1), grow(rows[~low], labels[~low], depth - 1))


@lru_cache(maxsize=3)
def block_tree(mark: int) -> Node | bool:
    """The tree for blocks whose surroundings have this mark."""
    table = {MARKED: LABELLED_MARKED, PLAIN: LABELLED, OTHER: LABELLED_OTHER}[mark]
    rows = np.array([line.split() for line in table.strip().splitlines()], float)
    return grow(rows[:, :-1], rows[:, -1])


def decide(tree: Node | bool, row: tuple) -> bool:
    while isinstance(tree, Node):
        tree = tree.low if row[tree.feature] < tree.limit else tree.high
    return tree


def _attributes(text: str) -> dict[str, str]:
    found: dict[str, str] = {}
    for name, *values in ATTRIBUTE.findall(text):
        found.setdefault(name.lower(), "".join(values))
    return found


def _marking(tag: str, attributes: str, around: int, seen_article: bool, frame: bool) -> int:
    """How a tag marks what it holds: the surroundings' mark if it says nothing.
    A frame of the whole page is never a mere side part of it."""
    if tag in ("html", "body"):
        return around
    given = _attributes(attributes) if attributes else {}
    names = {w for name in ("class", "id", "role") if name in given for w in re.split(r"[\s_-]+", given[name].lower())}
    if ("hidden" in given or given.get("aria-hidden", "").lower() == "true"
            or NO_DISPLAY.search(given.get("style", ""))):
        return UNSEEN
    outside = names & OUTSIDE_NAMES
    if around == MARKED:            # an article has headers of its own
        outside = outside - {"header"}
        tag = "" if tag == "header" else tag
    if (outside or tag in OUTSIDE) and not frame:
        return min(around, OTHER)
    if tag == "main" or "main" in names or (tag == "article" and not (seen_article and around <= OTHER)):
        return MARKED
    return around


def text_blocks(html: str, parents: list[int], frames: frozenset[int] = frozenset()
                ) -> Iterator[tuple[str, float, int, int]]:
    """The text, link density, surroundings' mark and element of each block.

    Elements are numbered from 1 in page order, 0 is the page. The empty list
    ``parents`` is filled with the parent of each. ``frames`` names elements
    that hold the page as a whole.
    """
    stack: list[tuple[str, int, int]] = []
    is_open: Counter[str] = Counter()
    parents.append(0)
    parts: list[str] = []
    linked: list[str] = []
    links, seen_article = 0, False

    def block() -> Iterator[tuple[str, float, int, int]]:
        text = " ".join(unescape("".join(parts)).split())
        if text:
            link_words = len(unescape("".join(linked)).split())
            yield text, min(1.0, link_words / len(text.split())), *(stack[-1][1:] if stack else (PLAIN, 0))
        parts.clear()
        linked.clear()

    for raw, closing, name, attributes, text in TOKEN.findall(html):
        if text:
            parts.append(text)
            if links:
                linked.append(text)
            continue
        tag = name.lower()
        if tag == "a":
            links = max(0, links - 1) if closing else 1
            linked.append(" ")
        elif tag in SPACES:
            parts.append(" ")
        elif tag in BLOCKS:
            yield from block()
            if not closing:
                if tag not in EMPTY:
                    around, parent = stack[-1][1:] if stack else (PLAIN, 0)
                    number = len(parents)
                    parents.append(parent)
                    is_open[tag] += 1
                    stack.append((tag, _marking(tag, attributes, around, seen_article, number in frames), number))
                    seen_article |= tag in ("article", "main")
            elif is_open[tag]:
                closed = ""
                while closed != tag:
                    closed = stack.pop()[0]
                    is_open[closed] -= 1
            links = 0
    yield from block()


def _frames(blocks: list[tuple[str, float, int, int]], parents: list[int]) -> frozenset[int]:
    """The elements that hold more than half of the page's words outside links."""
    words = [0.0] * len(parents)
    for text, density, _, element in blocks:
        words[element] += len(text.split()) * (1 - density)
    for element in range(len(parents) - 1, 0, -1):
        words[parents[element]] += words[element]
    return frozenset(i for i, held in enumerate(words) if 2 * held > words[0])


def main_text(html: str) -> str:
    """The main text of a page, one line per block.

    What a page marks as something else than its article doesn't count, unless the
    mark is on an element that frames the whole page or nothing else is text.
    """
    parents: list[int] = []
    blocks = list(text_blocks(html, parents))
    marks = {mark for _, _, mark, _ in blocks}
    if MARKED not in marks and OTHER in marks:
        blocks = list(text_blocks(html, [], _frames(blocks, parents)))
        marks = {mark for _, _, mark, _ in blocks}
    sizes = [(len(text.split()), density) for text, density, _, _ in blocks]

    def near(i: int, mark: int) -> tuple[int, float]:
        """The size of a neighbour. What surrounds an article is no neighbour of its text."""
        inside = 0 <= i < len(blocks) and (mark != MARKED or blocks[i][2] == MARKED)
        return sizes[i] if inside else (0, 0.0)

    def chosen(wanted: set[int]) -> str:
        return "\n".join(text for i, (text, _, mark, _) in enumerate(blocks) if mark in wanted
                         and decide(block_tree(mark), (*near(i - 1, mark), *sizes[i], *near(i + 1, mark))))
    return chosen({MARKED, PLAIN}) or (chosen({OTHER}) if MARKED not in marks else "")


def extract_text(pages: DataFrame) -> DataFrame:
    """Per page: page_id, url, text (empty if none) and n_chars. Pages are read
    whole; null html has no text; every row gives one row."""
    def extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            text = frame["html"].map(lambda html: main_text(html) if isinstance(html, str) else "").astype("object")
            yield frame[["page_id", "url"]].assign(text=text, n_chars=text.map(len).astype("int64"))
    return pages.selectExpr("cast(page_id as string) page_id", "url", "html").mapInPandas(
        extract, "page_id string, url string, text string, n_chars long").withColumn(
        "page_id", F.col("page_id").cast("long"))


def extract_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of all ``pages``."""
    return extract_text(read_table(spark, folder, "pages"))
