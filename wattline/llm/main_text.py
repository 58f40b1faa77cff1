"""The main text of web pages, by a decision tree over flat text blocks.

A page is cut into blocks at its block-level tags, read as browsers read them.  Each block has its
number of words and its link density, those of the blocks before and after it, and the kind of
page part it stands in.  Where tags and names leave that part open, the numbers decide: a
decision tree, trained on the small labelled table below, keeps the blocks of the article.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Page parts: 0 article, 1 none known, 2 a part of an article whose name may be about its subject
#: (related-work) or its use (related-links), 3 navigation, notices, adverts, forms, comments and the like.
ARTICLE, OPEN, UNCLEAR, FRAME = 0, 1, 2, 3
#: Counts as FRAME, but only by a name that layouts also give to what surrounds the article: an <article> or <main> in it is one.
AROUND = 4
#: Holds no text of the page.
UNSEEN = 5
_FRAME_TAGS = {"nav", "header", "footer", "aside", "form", "button", "dialog", "menu", "fieldset", "figcaption", "label"}
_ARTICLE_TAGS = {"article", "main"}
_WORDS = (
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|consent|disqus|footer|header"
    r"|masthead|menu|nav\w*|newsletter|notices?|popup|modal|promo\w*|recommended|related|replies|reply|share|sharing|sidebar"
    r"|signup|social|sponsor\w*|subscribe|toolbar|widget)"
)
#: Words in a class, id or role that name a page part outside the article.
_FRAME_NAMES = re.compile(rf"(?:^|[\s_-]){_WORDS}(?=$|[\s_-])", re.IGNORECASE)
#: Names that say no more than that: comments, post-comments, comment-list.
_ONLY_FRAME_NAMES = re.compile(
    rf"(?<!\S)(?:(?:article|entry|page|post|reader|site|user)[_-])?{_WORDS}"
    r"(?:[_-](?:area|articles|bar|block|body|box|buttons?|container|content|form|inner|items?|links?|list|posts|section|stories|thread|wrap|wrapper))?(?!\S)",
    re.IGNORECASE,
)
#: Those of them whose elements hold articles of their own, such as comments and teasers.
_OTHER_TEXTS = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|comments?|disqus|promo\w*|recommended|related|replies|reply|sponsor\w*|widget)(?=$|[\s_-])", re.IGNORECASE)
#: Start of a line that says who owns a page.
_OWNER = re.compile(r"(?:©|\(c\)|copyright\b|all rights reserved)", re.IGNORECASE)
#: Names that say what an element has beside or in it, not what it is: with-sidebar, has-header.
_HAS = re.compile(r"(?<!\S)(?:has|no|with|without)[_-]\S+", re.IGNORECASE)
_ARTICLE_NAMES = re.compile(r"(?:^|[\s_-])(?:article|content|entry|main|post|story)(?:-?(?:body|content|text))?(?=$|[\s_-])", re.IGNORECASE)
_INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q ruby rt rp s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Tags that end an open paragraph or list item, as browsers do.
_ENDS_P = set("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
#: Elements without text to read; unlike scripts, they nest and can close themselves.
_UNSEEN_TAGS = {"svg", "math", "template", "select", "object"}
#: Headings often have an id made from their text, which says nothing about their use.
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# A quote only counts after an equals sign, so a stray one ends with its tag.  A tag, comment or script that never ends
# runs to the end of the page.  No part is read twice, so the time is proportional to the length of the page.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|textarea|iframe|title)(?=[\s/>])[^>]*+>.*?(?:</\1(?=[\s/>])[^>]*+>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+(?:\"[^\"]*+\"|'[^']*+')|[^>])*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)

#: Labelled blocks of example pages in page order: page part, words, words in links, 1 if main text.
LABELLED = """
3 6 6 0, 3 9 0 0, 0 8 0 1, 0 60 0 1, 0 120 3 1, 0 2 0 1, 0 44 0 1, 3 9 0 0
3 1 1 0, 3 1 1 0, 3 1 1 0, 0 5 0 1, 0 3 0 1, 0 1 0 1, 3 40 0 0, 0 25 25 1, 3 12 4 0
1 4 4 0, 1 3 3 0, 1 7 0 1, 1 80 2 1, 1 35 0 1, 1 150 9 1, 1 6 5 0, 1 4 4 0
1 1 1 0, 1 2 2 0, 1 9 0 1, 1 55 1 1, 1 12 0 1, 1 70 0 1, 1 5 5 0, 1 3 3 0
3 20 0 0, 3 3 0 0, 0 12 0 1, 0 200 0 1, 0 90 12 1, 3 30 0 0, 3 65 0 0, 3 110 1 0, 3 7 2 0
1 5 4 0, 1 2 2 0, 1 30 0 1, 1 41 3 1, 1 8 0 1, 1 33 0 1, 1 6 6 0, 1 3 2 0
3 8 8 0, 1 10 0 1, 1 64 0 1, 1 22 1 1, 3 15 15 0, 3 25 3 0, 3 80 0 0
0 1 0 1, 0 2 2 1, 0 14 7 1, 0 1 1 1, 0 300 20 1, 3 1 0 0, 3 2 0 0
1 3 3 0, 1 4 4 0, 1 3 3 0, 1 6 6 0, 1 18 0 1, 1 95 4 1, 1 3 3 0, 1 2 2 0
1 1 0 0, 1 3 3 0, 1 4 4 0, 1 2 0 0, 1 5 5 0, 1 2 2 0, 1 7 0 1, 1 70 3 1, 1 2 0 1, 1 60 0 1, 1 2 0 0, 1 6 6 0, 1 5 5 0
1 2 0 0, 1 2 2 0, 1 6 0 1, 1 90 0 1, 1 3 0 1, 1 48 2 1, 1 1 0 0, 1 4 4 0, 1 3 0 0, 1 5 5 0
0 8 0 1, 0 60 0 1, 2 2 0 1, 2 70 6 1, 2 35 0 1, 2 2 0 1, 2 50 2 1, 0 2 0 1, 0 80 0 1
0 70 2 1, 2 2 0 0, 2 7 7 0, 2 9 9 0, 2 6 6 0, 3 3 3 0
0 90 0 1, 0 30 0 1, 2 3 0 0, 2 8 8 0, 2 5 5 0, 2 10 10 0, 0 12 0 1
0 3 1 1, 0 40 20 1, 0 4 4 1, 0 6 6 1, 0 5 5 1, 0 7 3 1, 0 2 2 1, 0 1 1 1, 0 12 12 1, 3 5 5 0
0 2 1 1, 3 4 4 0, 3 3 3 0, 0 9 9 1, 0 3 3 1, 0 8 4 1, 0 6 6 1, 0 30 12 1, 0 2 2 1, 3 30 1 0, 3 12 0 0
3 30 0 0, 3 6 0 0, 0 4 2 1, 0 5 5 1, 0 5 2 1, 0 4 4 1, 3 70 0 0, 3 44 1 0, 3 90 0 0
1 12 12 0, 1 9 9 0, 1 7 7 0, 1 8 0 1, 1 75 2 1, 1 4 0 1, 1 52 6 1, 1 40 1 1, 1 15 14 0, 1 11 11 0, 1 20 18 0
1 8 8 0, 1 14 13 0, 1 11 0 1, 1 64 5 1, 1 3 0 1, 1 110 9 1, 1 24 2 1, 1 10 10 0, 1 9 8 0, 1 30 28 0
0 5 0 1, 2 3 0 1, 2 120 9 1, 2 4 0 1, 2 40 0 1, 2 3 0 0, 2 6 6 0, 3 8 8 0
"""


def blocks(page: str | None) -> list[tuple[str, int, int, int]]:
    """(text, page part, words, words in links) of every text block of a page, in order."""
    found, texts, linked = [], [], 0
    stack: list[tuple[str, int]] = []  # open tags with the page part they stand for
    opened: Counter[str] = Counter()

    def part() -> int:
        return stack[-1][1] if stack else OPEN

    def close() -> None:
        nonlocal linked
        text = " ".join("".join(texts).split())
        if text:
            kind = FRAME if part() == AROUND or part() == OPEN and _OWNER.match(text) else part()
            found.append((text, kind, len(text.split()), linked))
        texts.clear()
        linked = 0

    def add(raw: str) -> None:
        nonlocal linked
        if raw and part() != UNSEEN:
            text = html.unescape(raw)
            texts.append(text)
            if any(tag == "a" for tag, _ in stack[-4:]):
                linked += len(text.split())

    def leave(tag: str) -> None:
        """End the innermost open ``tag`` and everything in it."""
        while opened[tag]:
            name, _ = stack.pop()
            opened[name] -= 1
            if name == tag:
                return

    page, at = page or "", 0
    for token in _TOKEN.finditer(page):
        add(page[at : token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag == "br":
            texts.append(" ")
            continue
        if tag not in _INLINE and tag not in _UNSEEN_TAGS and part() != UNSEEN:
            close()
        if token[2]:
            leave(tag)
            continue
        if tag in _ENDS_P:
            leave("p")
        if tag in _VOID or (token[4].endswith("/") and (tag in _UNSEEN_TAGS or part() == UNSEEN)):
            continue
        stack.append((tag, _part_of(tag, token[4], part())))
        opened[tag] += 1
    add(page[at:])
    close()
    return found


def _part_of(tag: str, attributes: str, inside: int) -> int:
    """Page part of an element, from its tag, its names and the part around it."""
    if tag in _UNSEEN_TAGS or inside == UNSEEN:
        return UNSEEN
    if inside == FRAME or tag in ("html", "head", "body"):
        return inside
    names = "" if tag in _HEADINGS else _HAS.sub("", " ".join(x or y or z for x, y, z in _NAMED.findall(attributes)))
    if inside == AROUND:
        if tag in _FRAME_TAGS or _OTHER_TEXTS.search(names):
            return FRAME
        return ARTICLE if tag in _ARTICLE_TAGS and not _FRAME_NAMES.search(names) else AROUND
    if tag in _ARTICLE_TAGS or inside == OPEN and _ARTICLE_NAMES.search(names) and not _FRAME_NAMES.search(names):
        return ARTICLE
    if tag in _FRAME_TAGS and not (tag in ("header", "figcaption") and inside != OPEN):
        return FRAME
    if inside == OPEN and _FRAME_NAMES.search(names) or _ONLY_FRAME_NAMES.search(names):
        return FRAME if _OTHER_TEXTS.search(names) else AROUND
    return UNCLEAR if _FRAME_NAMES.search(names) else inside


def features(page: list[tuple[int, int, int]]) -> list[list[float]]:
    """For each block (page part, words, words in links): its part, and words and link density of it and its neighbours."""
    own = [(float(words), linked / max(words, 1)) for _, words, linked in page]
    around = [(0.0, 0.0), *own, (0.0, 0.0)]
    return [[float(part), *around[i + 1], *around[i], *around[i + 2]] for i, (part, _, _) in enumerate(page)]


def train_tree(spark: SparkSession, labelled: str = LABELLED) -> tuple:
    """Decision tree over ``labelled``, as nested (feature, threshold, left, right) with 0.0 or 1.0 as leaves."""
    rows = []
    for line in labelled.strip().splitlines():
        page = [tuple(map(int, block.split())) for block in line.split(",")]
        rows += [(Vectors.dense(x), float(b[3])) for x, b in zip(features([b[:3] for b in page]), page, strict=True)]
    table = spark.createDataFrame(rows, ["features", "label"])
    model = DecisionTreeClassifier(maxDepth=5, seed=1).fit(table)

    def nested(node):
        if node.numDescendants() == 0:
            return float(node.prediction())
        return node.split().featureIndex(), node.split().threshold(), nested(node.leftChild()), nested(node.rightChild())

    return nested(model._call_java("rootNode"))


def is_main(tree, block: list[float]) -> bool:
    """Follow the tree to the leaf of a block."""
    while isinstance(tree, tuple):
        feature, threshold, left, right = tree
        tree = left if block[feature] <= threshold else right
    return tree > 0.5


def _extract(batches: Iterator[pa.RecordBatch], tree) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for cut in range(0, batch.num_rows, 500):
            rows, texts = batch.slice(cut, 500), []
            for page in rows["html"].to_pylist():
                found = blocks(page)
                kept = features([b[1:] for b in found])
                texts.append("\n".join(b[0] for b, x in zip(found, kept, strict=True) if is_main(tree, x)))
            yield pa.RecordBatch.from_arrays([rows["page_id"], rows["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])


def extract_main_text(pages: DataFrame, tree: tuple | None = None) -> DataFrame:
    """(page_id, url, text) of every row of ``pages`` (page_id, url, html, any others).

    text holds the article's blocks in page order, one per line, with character references
    decoded and white space inside a block as one space.  A null or empty page, or one without an article, has an
    empty text.  Repeated rows and null ids are treated like any other; an empty table gives an empty table.
    """
    tree = tree or train_tree(pages.sparkSession)
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html")
    return rows.mapInArrow(partial(_extract, tree=tree), "page_id long, url string, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all ``pages`` and its length in characters."""
    found = extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))
