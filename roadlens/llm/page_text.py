"""Main text of web pages, found by deducing the template that pages of one host share.

Pages of a host are compared in groups. Every opened container and every text block is a token,
named by the containers around it. Tokens that occur equally often on every page of a group
form an equivalence class (Arasu and Garcia-Molina, "Extracting structured data from web
pages", 2003). Classes found on most pages, whose tokens keep their order, make up the template;
what lies between its tokens are the slots. The main text is what the slots hold, menus, notices
and the like excepted. Where articles are marked and hold most of it, the slots outside them are
left out.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.urls import url_host

#: Pages compared with each other. Larger hosts are worked through in groups of one to two times this size.
GROUP_PAGES = 48
#: A host with at least this share of all pages is dealt to several tasks; there can be no more of them than its inverse.
LARGE_SHARE = 1 / 1000

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg\b[^<>]*/>"
    r"|<(script|style|noscript|template|textarea|title|svg|iframe|select)\b.*?(?:</\1\s*>|\Z)"
    r"|<button\b[^<>]*>(?:[^<]|<(?!/?(?:button|p|div|section|article|main|h[1-6]|[uo]l|table|form|body)\b))*</button\s*>"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>"""
    r"|<[a-z/!?][^>]*(?:>|\Z)",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

_INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr br".split()
)
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_CONTAINERS = set("html body main article section div nav header footer aside form ul ol dl table td th details dialog menu fieldset".split())
#: Containers that part an article into sections; lists and tables belong to the section around them, unless they are named.
_SECTIONS = _CONTAINERS - set("ul ol dl table td th".split())
#: These belong to the section around them even if they are named.
_WITHIN = set("h1 h2 h3 h4 h5 h6 li dt dd tr td th".split())

_OUTSIDE = set("nav footer aside form menu dialog".split())
#: These hold the main text, whatever the layout that their class or id names.
_NEVER_OUTSIDE = set("html body main article".split())
_OUTSIDE_WORD = (
    r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|newsletter|subscri\w+|sidebar|side"
    r"|menu|nav|navbar|navigation|breadcrumbs?|footer|contentinfo|masthead|complementary|comments?|respond|replies|reply"
    r"|disqus|related|shar(?:e|ing)|social|popup|modal|login|signup|search)"
)
#: Words that only say where or in what form something stands.
_FORM_WORD = r"(?:site|page|main|top|bottom|primary|secondary|global|mobile|widget|area|list|box|bar|block|form|links?|buttons?|icons?|posts|articles|items)"
#: A whole class, id or role that marks what is not the page's own text: "side" and "site-menu", but not "side-effects".
_OUTSIDE_NAME = re.compile(rf"(?<!\S)(?:{_FORM_WORD}[_-]+)*{_OUTSIDE_WORD}(?:[_-]+(?:{_OUTSIDE_WORD}|{_FORM_WORD}|\d+))*(?!\S)", re.I)
_HEADER_NAME = re.compile(rf"(?<!\S)(?:{_FORM_WORD}[_-]+)*header(?:[_-]+{_FORM_WORD})*(?!\S)", re.I)


class Block(NamedTuple):
    """A run of text: a hash of the containers around it, whether they are outside the main text, in an article, and the section's number."""

    place: int
    text: str
    outside: bool
    in_article: bool
    section: int


def parse(page: str | None) -> tuple[list[Block], list[int]]:
    """The text blocks of a page and the places of the containers that it opens, in page order.

    Time and memory grow with the page's length, however deep its containers are nested.
    """
    page = page or ""
    blocks: list[Block] = []
    opened: list[int] = []
    stack: list[tuple[str, int, bool, bool, int]] = []  # tag, place, outside, in an article, section
    open_tags: Counter = Counter()
    text: list[str] = []

    def close_block() -> None:
        if text:
            # character references are decoded first, so a reference to a space counts as one
            words = " ".join(html.unescape("".join(text)).split())
            if words:
                blocks.append(Block(*(stack[-1][1:2] if stack else (0,)), words, *(stack[-1][2:] if stack else (False, False, -1))))
            text.clear()

    at = 0
    for match in _MARKUP.finditer(page):
        if match.start() > at:
            text.append(page[at : match.start()])
        at = match.end()
        if match[3] is None:
            continue
        tag = match[3].lower()
        names = " ".join(a or b or c for a, b, c in _NAMES.findall(match[4])) if match[4] and not match[2] else ""
        if tag == "br":
            text.append(" ")
        if tag in _INLINE and not (match[2] and open_tags[tag]):
            # a named link that stands alone may be a share button, but one inside a sentence is part of it
            if not (names and _OUTSIDE_NAME.search(names)) or any(map(str.strip, text)):
                continue
        close_block()
        if match[2]:
            while open_tags[tag]:
                last = stack.pop()[0]
                open_tags[last] -= 1
                if last == tag:
                    break
            continue
        if stack and stack[-1][0] == "p":
            open_tags[stack.pop()[0]] -= 1
        if tag in _VOID or tag not in _CONTAINERS and not names:
            continue
        outside, in_article, section = stack[-1][2:] if stack else (False, False, -1)
        if tag == "main":  # a page has one, so what is around it is layout
            outside = False
        elif tag not in _NEVER_OUTSIDE:
            outside = outside or tag in _OUTSIDE or bool(_OUTSIDE_NAME.search(names))
            outside = outside or not in_article and (tag == "header" or bool(_HEADER_NAME.search(names)))
        if tag in _SECTIONS or names and tag not in _WITHIN:
            section = len(opened)
        place = hash((stack[-1][1] if stack else 0, tag, names))
        stack.append((tag, place, outside, in_article or tag in ("article", "main"), section))
        open_tags[tag] += 1
        opened.append(place)
    text.append(page[at:])
    close_block()
    return blocks, opened


def deduce_template(pages: list[tuple[list[Block], list[int]]]) -> set[tuple]:
    """The tokens that make up the template shared by parsed pages of one host."""
    if len(pages) < 3:
        return set()
    occurrences: dict[tuple, Counter] = defaultdict(Counter)
    order: dict[tuple, dict[int, int]] = defaultdict(dict)
    for number, (blocks, opened) in enumerate(pages):
        tokens = [*((place, None) for place in opened), *((block.place, block.text) for block in blocks)]
        for position, token in enumerate(tokens):
            occurrences[token][number] += 1
            order[token].setdefault(number, position)
    classes: dict[frozenset, list[tuple]] = defaultdict(list)
    for token, vector in occurrences.items():
        if 2 * len(vector) > len(pages):
            classes[frozenset(vector.items())].append(token)
    template: set[tuple] = set()
    for vector, tokens in classes.items():
        ranked = {tuple(sorted(tokens, key=lambda token: order[token][number])) for number, _ in vector}
        if len(ranked) == 1:  # the tokens keep their order on all pages, so the class nests
            template.update(tokens)
    return template


def extract(pages: Iterable[str | None]) -> list[str]:
    """The main text of each of some pages of one host."""
    parsed = [parse(page) for page in pages]
    # copies of a page count once, also under other notices, or their text would pass for template
    distinct = {tuple((b.place, b.text) for b in page[0] if not b.outside): page for page in parsed}
    template = deduce_template(list(distinct.values()))
    return ["\n\n".join(block.text for block in _main_blocks(blocks, template)) for blocks, _ in parsed]


def _main_blocks(blocks: list[Block], template: set[tuple]) -> list[Block]:
    """The blocks of a page that are its main text."""
    own = [block for block in blocks if not block.outside]
    filled = {block.section for block in own if (block.place, block.text) not in template}
    # a line that articles share is part of the text around it, but a section of nothing else is template
    held = [b for b in own if (b.section in filled if b.in_article else (b.place, b.text) not in template)]
    article = [block for block in held if block.in_article]
    if 2 * sum(len(block.text) for block in article) >= sum(len(block.text) for block in held):
        held = article
    # nothing tells an article that other pages repeat whole from the template
    return held or [block for block in own if block.in_article]


def main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """The main text of every page: page_id, url, text (blocks parted by an empty line; empty if none).

    Null and empty pages have an empty text; pages without a host are compared with each other;
    repeated rows stay; an empty table gives no rows; other columns are ignored.
    """
    page = pages.select(
        F.col(id_column).cast("long").alias("page_id"), F.col(url_column).cast("string").alias("url"), F.col(html_column).cast("string").alias("html")
    ).withColumn("host", url_host(F.col("url")))
    counts = page.groupBy("host").count()
    least = (counts.agg(F.sum("count")).first()[0] or 0) * LARGE_SHARE
    parts = F.ceil(F.least(F.col("count") / GROUP_PAGES, F.col("count") / F.lit(max(least, 1e-9)))).alias("parts")
    large = counts.filter(F.col("count") >= least).select("host", parts)
    # groups are made in the order of this hash, so they depend neither on the order of rows nor on retries
    hashed = page.withColumn("page_hash", F.xxhash64("page_id", "url", "html"))
    dealt = hashed.join(F.broadcast(large), "host", "left").withColumn("part", F.coalesce(F.pmod("page_hash", "parts"), F.lit(0)))

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns))):
            ids, addresses, htmls = ([row[k] for row in group] for k in (2, 3, 4))
            columns = [pa.array(ids, pa.int64()), pa.array(addresses, pa.string()), pa.array(extract(htmls), pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text"])

    return (
        dealt.repartition("host", "part")
        .sortWithinPartitions("host", "part", "page_hash")
        .select("host", "part", "page_id", "url", "html")
        .mapInArrow(texts, "page_id long, url string, text string")
    )


def _groups(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    """Neighbouring rows with the same first two values, in groups of bounded size."""
    for _, own in groupby(rows, key=lambda row: row[:2]):
        held: list[tuple] = []
        for row in own:
            held.append(row)
            if len(held) == 2 * GROUP_PAGES:  # so that no small group is left at the end
                yield held[:GROUP_PAGES]
                held = held[GROUP_PAGES:]
        yield held
