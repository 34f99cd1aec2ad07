"""Main text of web pages by the best-scoring contiguous region.

A page is read as a row of words and tags. A word scores by how often words in
elements like those around it belong to articles, a tag costs a little, and one
scan finds the run with the largest sum. The weights are log odds counted on
pages whose own markup names their article, so they follow the pages at hand.
"""

from __future__ import annotations

import html
import math
import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose content is not text of the page.
RAW = ("script", "style", "noscript", "template", "svg", "iframe", "object", "textarea", "select", "title")
#: Elements that never have content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements within a block; all others begin a new one.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp small"
    " span strike strong sub sup time tt u var wbr".split()
)
#: Element, class or id words that name other things than the article, and words that name the article.
#: They count as if seen on PRIOR of every SEEN words of labelled pages, which settles what those pages don't show.
OTHER = frozenset(
    "nav menu menubar navbar navigation breadcrumb breadcrumbs header masthead banner footer aside sidebar sidenav widget"
    " notice notices alert cookie cookies consent gdpr popup modal overlay ad ads advert adverts advertisement advertising"
    " sponsor sponsored promo promotion form button search login signup subscribe newsletter comment comments disqus"
    " discussion replies reply respond related recommended share sharing social copyright legal pagination head".split()
)
ARTICLE = frozenset("article main".split())
PRIOR, SEEN = 1000, 100_000
#: Elements that only lay out or mark text; just their class and id words tell anything.
NEUTRAL = INLINE | frozenset("html body div section center p ul ol li dl dt dd table tbody thead tfoot tr td th pre blockquote".split())
#: Share of words in articles that is assumed, at least: for names never seen, and for all words where pages
#: hold more of other things. A word that nothing speaks against then outweighs the tags around a short heading.
LEAST_SHARE = 0.8
#: Element and class words are counted in so many cells, a bound on what reaches the driver.
CELLS = 1 << 16
#: Names with a prior have cells of their own after those, so no other name changes or inherits their weight.
OWN_CELLS = {name: CELLS + i for i, name in enumerate(sorted(OTHER | ARTICLE))}
ARTICLE_CELL = OWN_CELLS["article"]
#: These name an article's own headline if they lie within it, and say nothing there.
HEADLINE = frozenset(OWN_CELLS[name] for name in ("header", "head"))
#: All others are no part of the article that they lie in.
FOREIGN = frozenset(OWN_CELLS[name] for name in OTHER) - HEADLINE
#: Names count for the elements within up to this number, which no sensible page reaches.
MOST_AROUND = 300
#: The cell of every word.
ANY = CELLS + len(OWN_CELLS)
#: What a tag costs, and a word outside articles at most, in the units of a word's log odds.
#: The bound lets a region reach across an advert within an article.
TAG_COST, WORD_COST = 0.25, 1.0

# A tag ends before the next "<" outside quotes at the latest, so broken ones are read once.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>" + "|".join(RAW) + r")\b[^<>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:\"[^\"]*\"|'[^']*'|[^'\"<>])*+)>|<[!?/][^<>]*>|(?P<text>[^<]+|<)",
    re.I | re.S,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_WORD = re.compile(r"[^\W_]+")
#: Elements that close an open one of the same kind.
_CLOSES_SAME = frozenset("p li tr td th option dt dd".split())


def _cell(name: str) -> int:
    return OWN_CELLS[name] if name in OWN_CELLS else zlib.crc32(name.encode()) % CELLS


def _cells(tag: str, rest: str) -> tuple[int, ...]:
    names = set() if tag in NEUTRAL else {tag}
    for found in _NAMES.findall(rest):
        names.update(_WORD.findall(" ".join(found).lower()))
    # The article's cell comes last, so that cells after it are those of elements within.
    return tuple(sorted({_cell(n) for n in names}, key=lambda c: (c == ARTICLE_CELL, c)))


def _within(around: tuple[int, ...]) -> tuple[int, ...]:
    """Cells of the elements within the outermost article, or of all without one."""
    return around[around.index(ARTICLE_CELL) + 1 :] if ARTICLE_CELL in around else around


def _foreign(around: tuple[int, ...]) -> bool:
    """Whether words there lie in an article, but in an advert, a form, comments or the like within it."""
    return ARTICLE_CELL in around and not FOREIGN.isdisjoint(_within(around))


def _tokens(page: str) -> Iterator[tuple[str, str, tuple[int, ...]]]:
    """Texts and tags of a page in order: what it is ("text", "block", "inline"),
    the text, and the cells of all elements around it."""
    stack: list[tuple[str, tuple[int, ...]]] = []
    open_tags: Counter[str] = Counter()
    around: tuple[int, ...] = ()
    for found in _TOKEN.finditer(page):
        if (text := found["text"]) is not None:
            yield "text", text, around
            continue
        if (tag := found["tag"]) is None:
            continue
        tag = tag.lower()
        if not found["end"]:
            if tag in _CLOSES_SAME and stack and stack[-1][0] == tag:
                around = stack.pop()[1]
                open_tags[tag] -= 1
            if tag not in VOID and not found["rest"].endswith("/"):
                stack.append((tag, around))
                open_tags[tag] += 1
                if len(around) < MOST_AROUND and (new := _cells(tag, found["rest"])):
                    known = {*_within(around), *(HEADLINE if ARTICLE_CELL in around else ())}
                    around = around + tuple(c for c in new if c not in known)
        elif open_tags[tag]:  # all that it closes is taken off the stack once
            closed = ""
            while closed != tag:
                closed, around = stack.pop()
                open_tags[closed] -= 1
        yield "inline" if tag in INLINE else "block", " " if tag == "br" else "", around


def _log_odds(inside: np.ndarray, outside: np.ndarray) -> np.ndarray:
    """By cell, the log odds that a word belongs to an article; for the last cell, those of any word.

    Counts are taken as shares, so the size of a table doesn't matter. Cells seen little lean towards the odds of any word. Where less than ``LEAST_SHARE`` of all words are in
    articles, those count more, so an element around a whole page never speaks against its article.
    """
    if total := inside[-1] + outside[-1]:
        inside, outside = inside * (SEEN / total), outside * (SEEN / total)
    if inside[-1]:
        inside = inside * max(1.0, LEAST_SHARE / (1 - LEAST_SHARE) * outside[-1] / inside[-1])
    words = inside[-1] + outside[-1]
    share = max(LEAST_SHARE, inside[-1] / words) if words else LEAST_SHARE
    seen = np.stack([inside + 10 * min(share, 0.95), outside + 10 * (1 - min(share, 0.95))], axis=1)
    for names, column in ((ARTICLE, 0), (OTHER, 1)):
        for name in names:
            seen[OWN_CELLS[name], column] += PRIOR
    return np.maximum(np.log(seen[:, 0] / seen[:, 1]), -WORD_COST)


def fit_weights(pages: DataFrame, html_col: str = "html") -> np.ndarray:
    """Log odds, by cell, that a word within such an element belongs to an article.

    Pages with an ``article`` element are the labelled ones; all of them count. Adverts, forms, comments and the
    like within an article count as outside, however many pages have them.
    Without any, only the prior speaks. The driver receives one row per cell at most.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[tuple[int, ...], int] = {}
        total = np.zeros((ANY + 1, 2), np.int64)

        def add() -> None:
            for around, n in seen.items():
                total[[*around, ANY], 0 if ARTICLE_CELL in around and not _foreign(around) else 1] += n
            seen.clear()

        for batch in batches:
            for page in batch.column(0).to_pylist():
                for kind, text, around in _tokens(page):
                    if kind == "text" and (n := len(text.split())):
                        seen[around] = seen.get(around, 0) + n
                if len(seen) > 100_000:
                    add()
        add()
        cells = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells, 0]), pa.array(total[cells, 1])], ["cell", "inside", "outside"])

    labelled = pages.where(F.lower(html_col).contains("<article")).select(html_col)
    counted = labelled.mapInArrow(count, "cell long, inside long, outside long")
    sums = counted.groupBy("cell").agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside")).toPandas()
    seen = np.zeros((2, ANY + 1))
    seen[:, sums["cell"].to_numpy(int)] = sums[["inside", "outside"]].to_numpy(float).T
    return _log_odds(*seen)


def main_text(page: str, weights: np.ndarray) -> str:
    """Text of a page's best-scoring region, one line per block."""
    scores: dict[tuple[int, ...], float] = {}
    best = run = 0.0
    start, region = 0, (0, 0)
    parts: list[tuple[str, str, float]] = []
    for kind, text, around in _tokens(page):
        if (weight := scores.get(around)) is None:
            # What lies in an article without being part of it is left out, but never ends the region.
            weight = scores[around] = 0.0 if _foreign(around) else float(weights[[*around, ANY]].min())
        parts.append((kind, text, weight))
        run += weight * len(text.split()) if kind == "text" else -TAG_COST
        if run <= 0:
            run, start = 0.0, len(parts)
        elif run > best:
            best, region = run, (start, len(parts))
    blocks, block = [], []
    for kind, text, weight in parts[slice(*region)]:
        if kind == "block":
            blocks.append(block)
            block = []
        elif weight > 0 or not text.strip():  # adverts, forms or comments can lie within the region
            block.append(text)
    blocks.append(block)
    lines = (" ".join(html.unescape("".join(b)).split()) for b in blocks)
    return "\n".join(line for line in lines if line)


def extract_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with ``html_col`` replaced by ``text_col``, each page's main text, and its length ``n_chars``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles
    and comments are left out; character references are decoded and white space
    within a block becomes one space. A null, empty or textless page gives an
    empty text. Columns already called ``text_col`` or ``n_chars`` are replaced.
    """
    weights = pages.sparkSession.sparkContext.broadcast(fit_weights(pages, html_col))

    @F.pandas_udf("string")
    def extract(column):
        return column.map(lambda page: main_text(page, weights.value))

    text = extract(F.coalesce(F.col(html_col), F.lit("")))
    kept = [c for c in pages.columns if c not in (html_col, text_col, "n_chars")]
    return pages.select(*kept, text.alias(text_col)).withColumn("n_chars", F.char_length(text_col).cast("long"))
