"""Main text of web pages, by block rules in two passes.

A page is cut into blocks at its block-level tags. The first pass decides the
clear ones. A block is boilerplate if it lies in a part of the page with that
role (navigation, footer, form, advert, reader comments ...) or is mostly
links. It is text if it is long and dense in stop words. Short blocks and long ones
without them, such as tables of figures, stay open. The second pass gives each open
block the label of the nearest decided one in the same part of the page, so that
they go with the text around them.

Stop words of four languages are known. Where most of a page's long blocks lack
them, its language is another one, and every long block without many links is text.

A form or an element with a telling class name can also be the frame of the
whole page or its article. Such a frame doesn't make its blocks boilerplate.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from stardepot.llm.shared import record_batch, table

#: Most frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a about all an and are as at be but by can for from had has have he her his i if in is it its my no not of on one"
    " only or our she so that the their there they this to was we were what when which who will with would you your"
    " aber als am auch auf aus bei das dass dem den der des die ein eine einem einen einer er es für hat ich im ist mit"
    " nach nicht noch oder sich sie sind um und von vor war wie wird wir zu zum zur"
    " au aux avec ce ces cette dans de du elle en est et il ils je la le les leur lui mais ne nous ou par pas plus pour"
    " qu que qui sa se ses son sur un une vous"
    " al como con del el ella ellos entre era este esta fue ha hay las lo los más muy o para pero por si sin sobre su"
    " sus también y ya".split()
)
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure"
    " footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section select summary"
    " table tbody td tfoot th thead tr ul".split()
)
#: Elements that divide a page into parts; they nest, and only these are tracked.
PARTS = frozenset("article aside details dialog div fieldset footer form header main menu nav ol section select table ul".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav select".split())
BOILERPLATE_NAMES = re.compile(
    r"""(?:\b(?:class|id|role)\s*=\s*)(?:"[^"]*|'[^']*|)(?<![a-z])(?<!has-)(?<!with-)(?<!no-)(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary"""
    r"""|consent|contentinfo|cookies?|disqus|footer|masthead|menu|modal|nav\w*|newsletter|notices?|popup|promo\w*"""
    r"""|related|repl(?:y|ies)|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?![a-z])""",
    re.I,
)
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|title|textarea|svg|iframe|object|canvas|math)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<[a-z/!?](?:[^"'>]|"[^"]*"|'[^']*')*+>"""
    r"|<[a-z/!?][^>]*(?:>|\Z)",
    re.I | re.S,
)
TAG = re.compile(r"<(/?)([a-z][a-z0-9]*)", re.I)
WORD = re.compile(r"[^\W\d_]+")

LONG = 60  # characters from which a block can be decided by its words
STOP_DENSITY = 0.15
LINK_DENSITY = 0.5


class Block(NamedTuple):
    text: str
    linked: int  # characters within links
    boilerplate: bool
    doubtful: tuple[int, ...]  # enclosing forms and elements with a telling name, by number
    article: int  # number of the enclosing article, 0 outside


def blocks_of(page: str) -> Iterator[Block]:
    """Non-empty blocks in page order, with character references decoded and white space reduced."""
    texts: list[str] = []
    parts: list[tuple[str, bool, tuple[int, ...], int]] = []  # open elements: tag, boilerplate, doubtful, article
    linked = articles = link_depth = last = 0

    def block() -> Iterator[Block]:
        nonlocal linked
        if text := " ".join("".join(texts).split()):
            yield Block(text, linked, *(parts[-1][1:] if parts else (False, (), 0)))
        texts.clear()
        linked = 0

    for found in MARKUP.finditer(page + "<hr>"):
        if found.start() > last:
            texts.append(html.unescape(page[last : found.start()]))
            linked += len(texts[-1]) if link_depth else 0
        last = found.end()
        tag = TAG.match(found[0])
        if found[1] or not tag:
            continue
        closing, name = tag[1], tag[2].lower()
        if name == "a":
            link_depth = 0 if closing else 1
        elif name == "br":
            texts.append(" ")
        elif name in BLOCK_TAGS:
            yield from block()
            if name not in PARTS:
                continue
            _, boilerplate, doubtful, article = parts[-1] if parts else ("", False, (), 0)
            if not closing:
                boilerplate |= name in BOILERPLATE_TAGS - {"form"} or (name == "header" and not article)
                if name == "form" or BOILERPLATE_NAMES.search(found[0]):
                    doubtful += (found.start(),)
                if name in ("article", "main") and not article:
                    articles += 1
                    article = articles
                parts.append((name, boilerplate, doubtful, article))
            elif any(name == part[0] for part in parts):
                while parts.pop()[0] != name:
                    pass


def stop_density(text: str) -> float:
    """Share of the text's words that are known stop words."""
    words = WORD.findall(text.lower())
    return sum(map(STOP_WORDS.__contains__, words)) / max(1, len(words))


def in_known_language(blocks: list[Block]) -> bool:
    """Whether at least half of the page's long blocks, by characters, are dense in known stop words."""
    long = [b.text for b in blocks if len(b.text) >= LONG and not b.boilerplate and b.linked <= LINK_DENSITY * len(b.text)]
    return 2 * sum(len(text) for text in long if stop_density(text) >= STOP_DENSITY) >= sum(map(len, long))


def first_pass(block: Block, known_language: bool = True) -> bool | None:
    """True for text, False for boilerplate, None if the block alone doesn't tell."""
    if block.boilerplate or block.linked > LINK_DENSITY * len(block.text):
        return False
    if len(block.text) >= LONG and (not known_language or stop_density(block.text) >= STOP_DENSITY):
        return True
    return None


def without_frames(blocks: list[Block], known_language: bool = True) -> list[Block]:
    """``blocks`` with those in doubtful elements marked as boilerplate, unless the element frames the main article.

    Frames are those around the page's first dense text that hold most of all
    dense text. A page with an article outside doubtful elements has none.
    """
    dense = [block for block in blocks if not block.boilerplate and first_pass(block, known_language)]
    frames: set[int] = set()
    clear = (block for block in blocks if not block.boilerplate and not block.doubtful)
    if dense and not any(block.article for block in clear):
        held = Counter[int]()
        for block in dense:
            held.update(dict.fromkeys(block.doubtful, len(block.text)))
        frames = {number for number in dense[0].doubtful if 2 * held[number] > sum(len(block.text) for block in dense)}
    return [block._replace(boilerplate=block.boilerplate or not frames.issuperset(block.doubtful)) for block in blocks]


def main_text(page: str | None) -> str:
    """The page's main text, one line per block; empty for a null or empty page and one without text."""
    blocks = list(blocks_of(page or ""))
    known_language = in_known_language(blocks)
    blocks = without_frames(blocks, known_language)
    labels = [first_pass(block, known_language) for block in blocks]
    nearest: list[tuple[float, bool]] = []  # distance to the nearest decided block before, its label
    for step in (1, -1):
        seen: dict[int, tuple[int, bool]] = {}
        for i in range(len(blocks))[::step]:
            article = blocks[i].article
            if labels[i] is not None and not blocks[i].boilerplate:
                seen[article] = (i, labels[i])
            at, label = seen.get(article, (None, article > 0))
            nearest.append((float("inf") if at is None else abs(i - at), label))
    before, after = nearest[: len(blocks)], nearest[len(blocks) :][::-1]
    kept = []
    for block, label, one, other in zip(blocks, labels, before, after):
        if label is None:
            # At equal distance text wins.
            label = min(one, other, key=lambda found: (found[0], not found[1]))[1]
        if label:
            kept.append(block.text)
    return "\n".join(kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every row of ``pages(page_id, url, html)``.

    Whole pages are read, however long. Further columns are ignored, repeated
    rows are extracted each, and an empty table gives an empty result.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page) for page in batch.column(2).to_pylist()]
            rows = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), texts, map(len, texts))
            yield record_batch(rows, page_id=pa.int64(), url=pa.string(), text=pa.string(), n_chars=pa.int64())

    return pages.selectExpr("cast(page_id as long)", "url", "html").mapInArrow(
        extract, "page_id long, url string, text string, n_chars long"
    )


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every landed page."""
    return extract_main_text(table(spark, folder, "pages"))
