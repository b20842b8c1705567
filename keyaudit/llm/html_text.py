"""Main text of web pages: blocks labelled content or boilerplate by a minimum cut.

A page is read into text blocks, split where block elements begin and end. What is known of a
block alone (the elements around it and their names, links, length, punctuation) gives the
cost of either label. Neighbouring blocks, and more so blocks of the same parent element, cost
extra if their labels differ. The minimum cut has the labels with the lowest total cost.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyaudit.llm.min_cut import min_cut_labels

_TOKEN = re.compile(
    r"<!--.*?(?:-->|$)"
    r"|<(?P<raw>script|style|noscript|template|textarea|svg|iframe|object|canvas|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|$)"
    r"|<(?P<close>/?)(?P<name>[a-zA-Z][a-zA-Z0-9:-]*)(?P<more>(?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[!?][^>]*>|(?P<text>[^<]+|<)",
    re.S | re.I,
)
_NAMES = re.compile(r"\b(?:class|id|role|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_WORDS = re.compile(r"[a-z]+")

#: Elements that run on within a line of text, or have no content.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_LISTS = "ul ol menu dl table blockquote article section nav aside main".split()
#: Elements whose end tags may be left out, with the open elements that their start ends and
#: those beyond which it ends none.
ENDS = {
    "li": (["li"], _LISTS),
    **dict.fromkeys(("dt", "dd"), (["dt", "dd"], _LISTS)),
    "option": (["option"], ["select", "datalist"]),
    "optgroup": (["optgroup", "option"], ["select", "datalist"]),
    **dict.fromkeys(("td", "th"), (["td", "th"], ["table", "tr"])),
    "tr": (["tr"], ["table"]),
    **dict.fromkeys(("thead", "tbody", "tfoot"), (["thead", "tbody", "tfoot", "tr"], ["table"])),
}
#: Elements that never hold article text.
OUTSIDE = frozenset("nav footer aside form button select menu dialog head".split())
ARTICLE = frozenset("article main".split())
#: Elements that hold no article even if an ``article`` element is inside.
CLOSED = OUTSIDE - {"form"}
#: Words that mark what readers wrote, and with that every article inside.
READER_WORDS = frozenset("comment comments reply replies disqus discussion".split())
#: Names such as ``has-sidebar`` describe the layout of the page around.
_LAYOUT = re.compile(r"\b(?:has|no|with|without)[-_]\S*", re.I)
#: Words in class, id and role that mark boilerplate.
BOILERPLATE_WORDS = frozenset(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar nav navbar navigation menu "
    "breadcrumb breadcrumbs cookie cookies consent notice alert popup modal overlay comment comments reply replies disqus discussion "
    "share sharing social related recommended newsletter subscribe signup login search footer masthead widget toolbar pagination pager "
    "complementary contentinfo".split()
)


class Block(NamedTuple):
    """A text block: ``inside`` an article, ``outside`` of what may be main text, or in an
    article with a marked element ``around`` it."""

    text: str
    parent: int
    linked: float
    inside: bool
    outside: bool
    around: bool
    heading: bool


class Element(NamedTuple):
    name: str
    number: int = 0
    inside: bool = False
    outside: bool = False
    #: Whether the mark can't be lifted by an article inside.
    closed: bool = False
    around: bool = False


def text_blocks(page: str) -> list[Block]:
    """The text blocks of a page, character references decoded, white space made single."""
    stack = [Element("")]
    # Places in the stack by name, and those of all elements that aren't inline.
    places: defaultdict[str, list[int]] = defaultdict(list)
    outer = [0]
    blocks: list[Block] = []
    parts: list[str] = []
    linked = number = 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            place = outer[-1]
            own = stack[place]
            share = min(1.0, linked / len(text))
            blocks.append(Block(text, stack[max(0, place - 1)].number, share, own.inside, stack[-1].outside, own.around, own.name in _HEADINGS))
        parts.clear()
        linked = 0

    def close(place: int) -> None:
        """End the element at a place and all inside it."""
        for element in stack[place:]:
            places[element[0]].pop()
        del stack[place:]
        while outer[-1] >= place:
            outer.pop()

    def last(names: list[str]) -> int:
        return max(places[n][-1] if places[n] else 0 for n in names)

    for token in _TOKEN.finditer(page):
        if token["text"] is not None:
            parts.append(token["text"])
            if stack[-1][0] == "a" or any(e[0] == "a" for e in stack[-4:]):
                linked += len(token["text"].strip())
            continue
        if token["name"] is None:
            continue
        name = token["name"].lower()
        if name in EMPTY:
            parts.append(" ")
            continue
        if name not in INLINE:
            end_block()
        if token["close"]:
            place = last([name])
            # An end tag doesn't close the block elements around an inline one.
            if place and (name not in INLINE or place > outer[-1]):
                close(place)
            continue
        if name not in INLINE and len(stack) > 1:
            # Blocks don't nest in paragraphs, nor in inline elements left open there.
            while len(stack) > 1 and (stack[-1][0] == "p" or (stack[-1][0] in INLINE and any(e[0] == "p" for e in stack[-8:]))):
                close(len(stack) - 1)
        if name in ENDS:
            ended, around = ENDS[name]
            first = min((places[n][-1] for n in ended if places[n] and places[n][-1] > last(around)), default=0)
            if first:
                close(first)
        number += 1
        parent = stack[-1]
        names = " ".join("".join(found) for found in _NAMES.findall(token["more"])).lower() if "=" in token["more"] else ""
        named = set(_WORDS.findall(_LAYOUT.sub(" ", names)))
        marked = name in OUTSIDE or (name == "header" and not parent.inside) or not named.isdisjoint(BOILERPLATE_WORDS)
        outside, around = parent.outside or marked, parent.around
        if name in ("body", "html") and not parent.outside:
            outside = False
        if name in ARTICLE and not parent.closed:
            # The article's own names don't matter, unless one says that a reader wrote it.
            outside, around = not READER_WORDS.isdisjoint(names.split()), around or parent.outside
        closed = parent.closed or (outside and (name in CLOSED or not named.isdisjoint(READER_WORDS)))
        if not token["more"].endswith("/") or name not in INLINE:
            places[name].append(len(stack))
            if name not in INLINE:
                outer.append(len(stack))
            stack.append(Element(name, number, parent.inside or name in ARTICLE, outside, closed, around))
    end_block()
    return blocks


_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())


def extract_text(page: str | None) -> str:
    """The main text of a page, its blocks in order, an empty line between them."""
    blocks = text_blocks(page or "")
    if not blocks:
        return ""
    # A marked element around an article counts, unless the page has little else.
    open_, marked = (sum(b.text.count(" ") + 1 for b in blocks if not b.outside and b.around == around) for around in (False, True))
    if open_ >= marked:
        blocks = [b._replace(outside=b.outside or b.around) for b in blocks]
    article = any(b.inside and not b.outside for b in blocks)
    content, boilerplate = [], []
    for block in blocks:
        words = block.text.count(" ") + 1
        good = 0.8 + min(3.0, words / 12) + (1.0 if block.heading else 0.0) + (0.5 if block.text[-1] in ".!?:\"" else 0.0)
        bad = 0.6 + 4.0 * block.linked * (words < 40)
        if article:
            good, bad = (good + 8.0, bad) if block.inside else (good, bad + 6.0)
        content.append(good)
        boilerplate.append(1000.0 if block.outside else bad)
    edges, last = [], {}
    for place, block in enumerate(blocks):
        if place:
            edges.append((place - 1, place, 0.2))
        if block.parent in last:
            edges.append((last[block.parent], place, 0.5))
        last[block.parent] = place
    labels = min_cut_labels(content, boilerplate, edges)
    return "\n\n".join(b.text for b, keep in zip(blocks, labels, strict=True) if keep)


def main_text(page: Column) -> Column:
    """The main text of a column of HTML pages; empty for null and where there is none."""

    @F.pandas_udf("string")
    def extract(pages):
        return pages.map(extract_text)

    return extract(F.coalesce(page.cast("string"), F.lit("")))


def extract_pages(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """The pages, without their HTML, with its main ``text`` and ``n_chars``, its length.

    Every row gives one row, repeated ones too. Columns named ``text`` or ``n_chars`` are
    replaced; an empty table gives an empty result.
    """
    text = pages.withColumn("text", main_text(F.col(html_column)))
    return text.withColumn("n_chars", F.char_length("text").cast("long")).drop(html_column)
