"""Main text of web pages from flat text blocks.

A page is cut into blocks at its block-level tags. Each block is described by
its number of words, the share of them inside links, the same of the blocks
before and after it, and whether its container names itself as content or as
page furniture. A decision tree, trained on the small labelled table below,
decides which blocks are article text. Items of a list, cells of a table and
paragraphs side by side are also judged together, since each alone may be short.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.batches import pieces

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
HIDDEN = frozenset("script style noscript template svg annotation annotation-xml title textarea select button object iframe canvas".split())
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
SERIES = frozenset("li td th dd dt p".split())  # blocks that are judged with their like as well
SERIES_IN = {"li": ("ul", "ol", "menu"), "td": ("table",), "th": ("table",), "dd": ("dl",), "dt": ("dl",)}
CONTENT = frozenset("article main".split())
FURNITURE = frozenset("nav aside footer menu dialog".split())
# Names that sites give to containers of page furniture and of what readers wrote.
NAMED = re.compile(
    r"(?i)(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|masthead|menu|nav\w*|newsletter|notice|"
    r"pagination|popup|promo\w*|related|replies|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])"
)
# Those of them that hold articles by others: comments and teasers.
OTHERS = re.compile(r"(?i)(?:^|[\s_-])(?:comments?|disqus|related|replies)(?:$|[\s_-])")

# Labelled blocks: container (1 content, 0 unmarked, -1 furniture), words, link share, words and link share of
# the block before, the same of the block after, and whether the block is article text.
LABELLED = """
 1   8 0.00    5 0.00   40 0.00  1
 1   1 0.00   60 0.00   80 0.00  1
 1   3 0.00    0 0.00    0 0.00  1
 1  70 0.02    9 0.00   55 0.00  1
 1 160 0.00   70 0.00    4 0.00  1
 1  12 0.50   80 0.00   60 0.05  1
 1  25 0.10   12 1.00   90 0.00  1
 1   4 1.00   90 0.00    5 1.00  0
 1   6 1.00    4 1.00    3 1.00  0
 1   3 1.00    6 1.00    8 0.00  0
 1   9 0.95   40 0.00    0 0.00  0
 1   6 1.00    0 0.00   60 0.00  1
 1   5 1.00   70 0.00   80 0.00  1
 1   8 1.00   12 0.00   15 0.00  1
 1   9 0.25    4 0.00   10 0.00  1
 1  10 0.30    6 0.00    0 0.00  1
 1  20 0.40    3 0.00    2 1.00  1
-1   1 1.00    0 0.00    1 1.00  0
-1   6 0.00    1 1.00    9 0.00  0
-1  40 0.00    8 0.00   60 0.00  0
-1  90 0.03   30 0.00   75 0.00  0
-1  15 0.20   80 0.00    0 0.00  0
-1 200 0.00   50 0.00   40 0.00  0
-1   3 0.00  120 0.00    2 0.00  0
 0  45 0.00    8 0.00   60 0.00  1
 0  90 0.05   45 0.00   30 0.10  1
 0  30 0.08   90 0.05    3 1.00  1
 0 130 0.00    2 1.00    0 0.00  1
 0  22 0.00   70 0.00   18 0.00  1
 0   8 0.00    2 1.00   65 0.00  1
 0   6 0.00   55 0.00   70 0.00  1
 0   9 0.00   40 0.00   35 0.00  1
 0   2 1.00    3 1.00    2 1.00  0
 0   2 1.00    0 0.00   60 0.00  0
 0   3 1.00    2 1.00   90 0.00  0
 0   2 1.00   60 0.00   40 0.00  0
 0   8 0.90    3 1.00   45 0.00  0
 0   5 0.90    2 1.00    8 0.00  0
 0   4 0.00    3 1.00    2 1.00  0
 0   7 0.00    5 0.00    4 0.00  0
 0   6 0.10   60 0.00    2 1.00  0
 0  14 0.70   12 0.80   15 0.75  0
 0  35 0.85    4 1.00   20 0.90  0
 0   3 0.00    0 0.00    4 0.00  0
 1   2 0.00    3 0.00    4 0.00  1
 1   6 0.00    2 1.00    3 1.00  1
 1   5 0.00    4 0.00    0 0.00  1
 0   3 0.00    0 0.00   30 0.00  1
 0   4 0.00    2 1.00   12 0.00  1
 0   2 0.00    4 0.00   22 0.00  1
 0   5 0.00   28 0.00   25 0.00  1
 0   3 0.00   12 0.00   14 0.00  1
 0   6 0.00   30 0.00    0 0.00  1
 0   4 0.00   12 0.00    4 0.00  1
 0   5 0.00   35 0.00    3 1.00  1
 0   1 0.00   16 0.00    2 1.00  1
 0   7 0.00   60 0.00    2 1.00  1
 0  12 0.00    3 0.00    5 0.00  1
 0   2 0.00    4 0.00    3 0.00  0
 0   5 0.00    2 1.00    0 0.00  0
 0   6 0.00    8 0.00    2 1.00  0
 0   1 0.00    0 0.00    8 0.00  0
 0   2 0.00    4 0.00   15 1.00  0
 0   3 0.00   20 1.00    4 0.00  0
 0   2 0.00   12 1.00   25 1.00  0
"""


def _impurity(rows: list[tuple]) -> float:
    good = sum(r[-1] for r in rows)
    return 2 * good * (len(rows) - good) / len(rows) if rows else 0.0


def grow_tree(rows: list[tuple]):
    """A decision tree by least Gini impurity: (feature, limit, tree up to the limit, tree above it), or a label."""
    if _impurity(rows) == 0:
        return bool(rows[0][-1])
    cuts = []
    for k in range(len(rows[0]) - 1):
        values = sorted({r[k] for r in rows})
        for low, high in zip(values, values[1:], strict=False):
            limit = (low + high) / 2
            cuts.append((_impurity([r for r in rows if r[k] <= limit]) + _impurity([r for r in rows if r[k] > limit]), k, limit))
    if not cuts:
        return 2 * sum(r[-1] for r in rows) >= len(rows)
    _, k, limit = min(cuts)
    return k, limit, grow_tree([r for r in rows if r[k] <= limit]), grow_tree([r for r in rows if r[k] > limit])


@lru_cache(maxsize=8)
def block_tree(table: str = LABELLED):
    return grow_tree([tuple(map(float, line.split())) for line in table.strip().splitlines()])


def decide(tree, block: tuple) -> bool:
    while isinstance(tree, tuple):
        k, limit, low, high = tree
        tree = low if block[k] <= limit else high
    return tree


class BlockReader(HTMLParser):
    """Collects the text blocks of a page as (container, words in all, words in links, text, series).

    ``series`` is a number that blocks of one list, one table or one run of
    paragraphs share; any other block has its own.

    Forms and containers with a name of furniture may also wrap a whole page. An
    article inside starts a content container again, and a wrapper around more
    than half of the words is no furniture. Where the page marks its article,
    what follows in unmarked containers is furniture: mostly comments.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[int, frozenset[int], int, int, str, int]] = []
        self.open: list[tuple[str, int, frozenset[int], int]] = []  # tag, container, doubtful wrappers around it, number
        self.opened = 0
        self.wrapped: list[int] = []  # words in each doubtful wrapper
        self.others: set[int] = set()  # wrappers of what others wrote
        self.articles = 0
        self.text: list[str] = []
        self.hidden = self.links = self.linked = 0
        self.hider = ""

    def _place(self) -> tuple[int, frozenset[int]]:
        return self.open[-1][1:3] if self.open else (0, frozenset())

    def _series(self) -> int:
        """Number of the list, table or container whose items the current block belongs to."""
        self.opened += 1
        tag = self.open[-1][0] if self.open else ""
        if tag not in SERIES:
            return self.opened
        around = self.open[-2::-1]
        return next((number for outer, _, _, number in around if tag == "p" or outer in SERIES_IN[tag]), 0)

    @property
    def blocks(self) -> list[tuple[int, int, int, str, int]]:
        half = sum(block[2] for block in self.found) / 2
        furniture = {k for k, n in enumerate(self.wrapped) if n <= half or k in self.others}
        placed = [(-1 if wrappers & furniture else place, *rest) for place, wrappers, *rest in self.found]
        marked = sum(n for place, n, *_ in placed if place == 1)
        if 4 * marked < sum(n for place, n, *_ in placed if place >= 0) or not marked:
            return placed
        last = max(k for k, block in enumerate(placed) if block[0] == 1)
        return [(-1 if k > last else place, *rest) for k, (place, *rest) in enumerate(placed)]

    def flush(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            place, wrappers = self._place()
            n = len(text.split())
            self.found.append((place, wrappers, n, self.linked, text, self._series()))
            for k in wrappers:
                self.wrapped[k] += n
        self.text, self.linked = [], 0

    def handle_starttag(self, tag, attrs):
        if self.hidden:
            self.hidden += tag == self.hider
        elif tag in HIDDEN:
            self.hidden, self.hider = 1, tag
        elif tag in BLOCKS:
            self.flush()
            if tag == "p" and self.open and self.open[-1][0] == "p":
                self.open.pop()
            names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
            place, wrappers = self._place()
            if tag in FURNITURE or tag == "header" and place < 1:
                place = -1
            elif tag in CONTENT:
                if place >= 0 and not (self.articles and wrappers & self.others):
                    self.others -= wrappers  # they wrap the page's own article
                    place, wrappers = 1, frozenset()
                self.articles += tag == "article"
            elif place >= 0 and (tag == "form" or NAMED.search(names) and tag not in ("body", "html")):
                if OTHERS.search(names):
                    self.others.add(len(self.wrapped))
                wrappers |= {len(self.wrapped)}
                self.wrapped.append(0)
            if tag not in EMPTY:
                self.opened += 1
                self.open.append((tag, place, wrappers, self.opened))
        elif tag == "a":
            self.links += 1
        elif tag == "br":
            self.text.append(" ")

    def handle_startendtag(self, tag, attrs):
        if tag in EMPTY:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if self.hidden:
            self.hidden -= tag == self.hider
        elif tag in BLOCKS:
            self.flush()
            at = next((k for k in range(len(self.open) - 1, -1, -1) if self.open[k][0] == tag), None)
            if at is not None:
                del self.open[at:]
        elif tag == "a":
            self.links = max(0, self.links - 1)

    def handle_data(self, data):
        if not self.hidden:
            self.text.append(data)
            if self.links:
                self.linked += len(data.split())


def accepted(tree, blocks: list[tuple[int, int, int]]) -> list[bool]:
    """Whether each block (container, words, words in links) is article text, given those beside it."""
    around = [(0, 0.0), *((n, min(1.0, linked / n)) for _, n, linked in blocks), (0, 0.0)]
    return [decide(tree, (block[0], *around[k + 1], *around[k], *around[k + 2])) for k, block in enumerate(blocks)]


def main_text(html: str, tree=None) -> str:
    """The article of one page: its text blocks in order, an empty line between two."""
    reader = BlockReader()
    reader.feed(html)
    reader.close()
    reader.flush()
    tree, blocks = tree or block_tree(), reader.blocks
    alone = accepted(tree, [block[:3] for block in blocks])
    runs = [list(run) for _, run in groupby(blocks, key=lambda block: (block[0], block[4]))]
    joined = accepted(tree, [(run[0][0], sum(block[1] for block in run), sum(block[2] for block in run)) for run in runs])
    together = [good for good, run in zip(joined, runs, strict=True) for _ in run]
    kept = [text for (_, n, linked, text, _), own, other in zip(blocks, alone, together, strict=True) if own or other and 2 * linked <= n]
    return "\n\n".join(kept)


def extract_pages(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", labelled: str = LABELLED) -> DataFrame:
    """The main text of every page: ``page_id`` and ``text``.

    The whole page is read, however long or broken. Character references are
    decoded and white space inside a block becomes one space. A null page, or
    one without article text, gives an empty text. Rows may repeat and ids may
    be null. ``labelled`` replaces the table that the tree is trained on.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tree = block_tree(labelled)
        for frame in pieces(frames, "html"):
            yield frame[["page_id"]].assign(text=[main_text(h, tree) for h in frame["html"]])

    kind = pages.schema[id_col].dataType.simpleString()
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(html_col).cast("string").alias("html"))
    return rows.mapInPandas(run, f"page_id {kind}, text string")
