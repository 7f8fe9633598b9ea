"""The main text of web pages, by a decision tree over flat text blocks.

A page is cut into blocks of text at block-level tags. Each block has its number of words
and its link density, those of the blocks before and after it, and the kind of region it
lies in. A small tree, trained on the labelled table below, tells article from boilerplate.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A comment, an element whose content is not text, or any tag. What is never closed reaches to the end.
# Quotes enclose a value only after an equals sign.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|title|textarea|select|iframe|object)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)>|<[!?][^>]*>", re.S | re.I)
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small span "
                   "strike strong sub sup time tt u var wbr br".split())
REGIONS = frozenset("nav header footer aside form menu dialog button article main div section ul ol table p h1 h2 h3 h4 h5 h6 span figure blockquote".split())
BOILERPLATE_TAGS = frozenset("nav footer aside form menu dialog button".split())
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
# Whole names only, with words beside them that say where or what the element is: "site-footer"
# is a footer, but "has-sidebar" and "content-sidebar-wrap" are elements around an article.
_NAME = (r"(?:ads?|advert\w*|adsense|sponsor\w*|promo\w*|banner|cookies?|cookiebar|consent|notice|newsletter|subscribe|popup|modal|nav|navbar|navigation|menu\w*|"
         r"breadcrumbs?|sidebar|footer|header|masthead|comments?|disqus|share|sharing|social|related|recommended|widget|pagination|complementary|search)")
_BESIDE = (r"(?:site|page|main|global|top|bottom|left|right|primary|secondary|mobile|sticky|post|article|user|reader|google|gdpr|bar|box|block|list|item|links?|"
           r"buttons?|icons?|media|form|section|area|slot|unit|thread|posts|articles|stories|policy|message|text|title|inner|"
           r"container|wrapper|signup|sign|up|form|this|entry|\d+)")
BOILERPLATE_NAMES = re.compile(rf"(?:{_BESIDE}[-_]+)*{_NAME}(?:[-_]+(?:{_NAME}|{_BESIDE}))*", re.I)

# Invented blocks as they occur on news, shop and forum pages, labelled by hand: words and link
# density of the block before, the block and the block after; region (-1 boilerplate, 0 plain,
# 1 article); 1 for main text.
FEATURES = ("words_before", "links_before", "words", "links", "words_after", "links_after", "region")
LABELLED_BLOCKS = (
    (0, 0.0, 1, 1.0, 1, 1.0, -1, 0), (1, 1.0, 2, 1.0, 1, 1.0, -1, 0), (1, 1.0, 8, 0.0, 12, 0.0, -1, 0), (3, 1.0, 30, 0.0, 9, 0.0, -1, 0),
    (60, 0.0, 12, 0.0, 0, 0.0, -1, 0), (80, 0.0, 45, 0.1, 40, 0.0, -1, 0), (120, 0.0, 70, 0.0, 65, 0.0, -1, 0), (2, 0.5, 110, 0.0, 90, 0.0, -1, 0),
    (8, 0.0, 9, 0.0, 70, 0.0, 1, 1), (9, 0.0, 70, 0.0, 3, 0.0, 1, 1), (70, 0.0, 3, 0.0, 55, 0.1, 1, 1), (3, 0.0, 55, 0.1, 1, 0.0, 1, 1),
    (55, 0.1, 1, 0.0, 20, 0.0, 1, 1), (1, 1.0, 2, 0.0, 12, 0.0, 1, 1), (40, 0.0, 6, 1.0, 50, 0.0, 1, 1), (20, 0.0, 25, 0.6, 10, 0.0, 1, 1),
    (0, 0.0, 9, 0.0, 2, 1.0, 1, 1), (9, 0.0, 2, 1.0, 60, 0.0, 1, 1), (75, 0.0, 8, 0.0, 3, 1.0, 1, 1), (3, 1.0, 4, 1.0, 3, 1.0, 1, 1),
    (1, 1.0, 3, 1.0, 2, 1.0, 0, 0), (2, 1.0, 5, 0.8, 4, 1.0, 0, 0), (4, 1.0, 6, 0.0, 3, 1.0, 0, 0), (0, 0.0, 4, 0.0, 2, 1.0, 0, 0),
    (5, 0.0, 80, 0.0, 60, 0.0, 0, 1), (80, 0.0, 60, 0.1, 45, 0.0, 0, 1), (60, 0.1, 7, 0.0, 75, 0.0, 0, 1), (2, 1.0, 35, 0.0, 50, 0.0, 0, 1),
    (45, 0.0, 30, 0.0, 2, 1.0, 0, 1), (50, 0.0, 5, 0.0, 40, 0.0, 0, 1), (30, 0.0, 25, 0.9, 10, 1.0, 0, 0), (12, 1.0, 18, 0.7, 15, 0.8, 0, 0),
    (0, 0.0, 8, 0.0, 22, 0.0, 0, 1), (8, 0.0, 22, 0.0, 15, 0.0, 0, 1),
    (2, 1.0, 1, 1.0, 60, 0.0, 0, 0), (1, 1.0, 2, 1.0, 8, 0.0, 0, 0), (0, 0.0, 1, 1.0, 35, 0.0, 0, 0), (40, 0.0, 3, 1.0, 0, 0.0, 0, 0),
    (2, 1.0, 4, 0.9, 12, 0.0, 0, 0), (3, 1.0, 3, 1.0, 0, 0.0, 0, 0), (1, 1.0, 9, 0.0, 70, 0.0, 0, 1), (2, 1.0, 6, 0.0, 30, 0.0, 0, 1),
)

Tree = int | tuple  # a label, or (feature, limit, tree up to the limit, tree above)


def grow_tree(rows: list[tuple], depth: int = 5) -> Tree:
    """Split labelled rows (label last) where the squared label shares of both sides are purest."""
    ones = sum(r[-1] for r in rows)
    if not depth or ones in (0, len(rows)):
        return int(2 * ones >= len(rows))
    purity = lambda part: (sum(r[-1] for r in part) ** 2 + sum(1 - r[-1] for r in part) ** 2) / len(part)
    splits = []
    for feature in reversed(range(len(rows[0]) - 1)):
        values = sorted({r[feature] for r in rows})
        for low, high in zip(values, values[1:], strict=False):
            limit = (low + high) / 2
            sides = [r for r in rows if r[feature] <= limit], [r for r in rows if r[feature] > limit]
            splits.append((purity(sides[0]) + purity(sides[1]), feature, limit, sides))
    if not splits:
        return int(2 * ones >= len(rows))
    _, feature, limit, sides = max(splits, key=lambda s: s[0])
    return feature, limit, grow_tree(sides[0], depth - 1), grow_tree(sides[1], depth - 1)


def classify(tree: Tree, row: tuple) -> int:
    while isinstance(tree, tuple):
        feature, limit, low, high = tree
        tree = low if row[feature] <= limit else high
    return tree


def text_blocks(page: str) -> list[tuple[str, int, int, int]]:
    """(text, words, words in links, region) of each block that has text, in page order."""
    blocks: list[tuple[str, int, int, int]] = []
    parts: list[str] = []
    linked, links, at = 0, 0, 0
    open_tags: list[tuple[str, int]] = [("", 0)]

    def close() -> None:
        nonlocal links
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            words = text.count(" ") + 1
            blocks.append((text, words, min(links, words), open_tags[-1][1]))
        parts.clear()
        links = 0

    def add(piece: str) -> None:
        nonlocal links
        parts.append(piece)
        if linked:
            links += len(piece.split())

    for match in MARKUP.finditer(page):
        add(page[at:match.start()])
        at = match.end()
        name = (match[3] or "").lower()
        if not name:
            continue
        if name == "a":
            linked = 0 if match[2] else 1
        if name == "br":
            parts.append(" ")
        if name not in INLINE:
            close()
        if name not in REGIONS or match[4].endswith("/"):
            continue
        if not match[2]:
            names = " ".join(n.strip("\"'") for n in NAMED.findall(match[4])).split()
            outer = open_tags[-1][1]
            # The header of an article holds its headline.
            if outer > 0:
                names = [n for n in names if not n.lower().endswith(("header", "title"))]
            boilerplate = name in BOILERPLATE_TAGS or name == "header" and outer < 1 or any(map(BOILERPLATE_NAMES.fullmatch, names))
            region = -1 if outer < 0 or boilerplate else 1 if name in ("article", "main") else outer
            if name == "span" and region == outer:
                open_tags.append((name, outer))
                continue
            if region != outer:
                close()
            if name not in ("p",):  # a paragraph need not be closed
                open_tags.append((name, region))
        else:
            for k in range(len(open_tags) - 1, 0, -1):
                if open_tags[k][0] == name:
                    if open_tags[k][1] != open_tags[k - 1][1]:
                        close()
                    del open_tags[k:]
                    break
    add(page[at:])
    close()
    return blocks


def main_text(page: str, tree: Tree) -> str:
    """The article blocks of one page, joined by line breaks."""
    blocks = text_blocks(page)
    shape = [(0, 0.0), *[(words, links / words) for _, words, links, _ in blocks], (0, 0.0)]
    return "\n".join(b[0] for k, b in enumerate(blocks) if classify(tree, (*shape[k], *shape[k + 1], *shape[k + 2], b[3])))


def extract_pages(pages: DataFrame, page_id: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars``.

    Navigation, headers, footers, sidebars, notices, adverts, forms, scripts and reader
    comments are left out. Character references are decoded, white space within a block
    becomes one space, and blocks are joined by a line break. A null or empty page, or one
    without an article, has an empty text. Pages of any length are read whole. Repeated rows are extracted alike, other columns
    are ignored, and an empty table gives an empty result.
    """
    tree = grow_tree(list(LABELLED_BLOCKS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(p.as_py() or "", tree) for p in batch.column("html")]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                             names=["page_id", "url", "text", "n_chars"])

    chosen = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.col(page).alias("html"))
    kind = chosen.schema["page_id"].dataType.simpleString()
    return chosen.mapInArrow(run, f"page_id {kind}, url {chosen.schema['url'].dataType.simpleString()}, text string, n_chars long")
