"""Main text of web pages by tag-path ratios.

Text blocks that sit at the same path of tags from the root form a group, as paragraphs of an
article do. Groups are weighed by text length and punctuation per block, smoothed over their
neighbours on the page, and those above a threshold are content. The main text is what lies in the
smallest element that holds the content, short headings too. Left out are elements that are
something else by their tag or name, such as menus, forms, adverts and comments. A name with other
words besides, as "related-work" has, is a hint: there the weight decides.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickpath.llm import texts

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|select|svg|iframe|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none", re.IGNORECASE)

#: Elements that never hold main text.
_OTHER_TAGS = {"head", "nav", "header", "footer", "aside", "form", "button", "menu", "dialog"}
#: Names in class, id or role that mark an element as something else than main text.
_OTHER_NAMES = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary", "consent", "contentinfo",
    "cookie", "cookies", "disqus", "footer", "header", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "promoted",
    "related", "replies", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "widget",
}
_INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark",
    "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
_EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Blocks that end where the next block of the same kind begins.
_CLOSED_BY_NEXT = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}

_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements that are one part of a text.
_PARTS = {*_HEADINGS, *_CLOSED_BY_NEXT, "blockquote", "dl", "figure", "ol", "pre", "table", "tbody", "ul"}

THRESHOLD = 0.3  # of the heaviest path's weight
HELD = 0.9  # share of the content that the main element holds


@dataclass(frozen=True)
class Element:
    """An open element; ``other`` if it isn't main text, ``doubtful`` if a part of its name says so."""

    number: int
    tag: str
    other: bool = False
    doubtful: bool = False


def _opened(number: int, tag: str, attributes: str) -> Element:
    names = [set(re.findall("[a-z]+", name.lower())) for found in _NAMES.findall(attributes) for name in found.strip("\"'").split()] if attributes else []
    other = tag in _OTHER_TAGS or any(words and words <= _OTHER_NAMES for words in names) or bool(attributes and _HIDDEN.search(attributes))
    return Element(number, tag, other, not other and any(words & _OTHER_NAMES for words in names))


def blocks(page: str) -> list[tuple[tuple[Element, ...], str]]:
    """The page's text blocks in order, each in the elements that hold it; what is something else is left out."""
    found: list[tuple[tuple[Element, ...], str]] = []
    stack: list[Element] = []
    hidden = 0  # open elements that are something else
    parts: list[str] = []
    at = number = 0

    def flush() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text and not hidden:
            found.append((tuple(stack), text))

    for token in _TOKEN.finditer(page):
        parts.append(page[at : token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if tag == "br":
            parts.append(" ")
        if not tag:
            continue
        if token[2]:
            place = next((i for i in range(len(stack) - 1, -1, -1) if stack[i].tag == tag), None)
            if place is None and tag in _INLINE:
                continue
            flush()
            if place is not None:
                hidden -= sum(element.other for element in stack[place:])
                del stack[place:]
            continue
        number += 1
        element = _opened(number, tag, token[4])
        # Inline elements are part of their block, but for those that are something else and all within them.
        if tag in _INLINE and not hidden and not element.other:
            continue
        flush()
        if tag not in _EMPTY:
            if stack and (tag in _CLOSED_BY_NEXT and stack[-1].tag == tag or stack[-1].tag == "p" and tag not in _INLINE):
                hidden -= stack.pop().other
            stack.append(element)
            hidden += element.other
    parts.append(page[at:])
    flush()
    return found


def _path(elements: tuple[Element, ...]) -> tuple[str, ...]:
    return tuple(element.tag + "?" * element.doubtful for element in elements)


def path_weights(found: list[tuple[tuple[Element, ...], str]]) -> tuple[dict, dict]:
    """Each tag path's weight, alone and smoothed over the paths before and after it, as a share of the heaviest."""
    groups: dict[tuple[str, ...], list[str]] = {}
    for elements, text in found:
        groups.setdefault(_path(elements), []).append(text)
    length, stops = (np.array([sum(map(measure, group)) / len(group) for group in groups.values()]) for measure in (len, lambda text: sum(map(text.count, ".,;:!?"))))
    weight = length * (1 + stops)
    around = np.r_[weight[:1], weight, weight[-1:]]
    smooth = np.maximum((around[:-2] + 2 * weight + around[2:]) / 4, weight)
    return dict(zip(groups, weight / weight.max(), strict=True)), dict(zip(groups, smooth / weight.max(), strict=True))


def main_text(page: str | None) -> str:
    """The main text: blocks in page order, joined by an empty line; empty if the page has none."""
    found = blocks(page or "")
    if not found:
        return ""
    alone, smooth = path_weights(found)
    # A doubtful element stays if something in it weighs as much as content does.
    weighty = {element.number for elements, _ in found if alone[_path(elements)] >= THRESHOLD for element in elements}
    found = [(elements, text) for elements, text in found if all(element.number in weighty for element in elements if element.doubtful)]
    content: Counter[Element] = Counter()
    total = 0
    for elements, text in found:
        if smooth[_path(elements)] >= THRESHOLD:
            total += len(text)
            content.update(dict.fromkeys(elements, len(text)))
    # A single long paragraph is not the whole text.
    holders = [element for element, held in content.items() if held >= HELD * total and element.tag not in _PARTS]
    if not holders:
        return "\n\n".join(text for _, text in found)
    main = max(holders, key=lambda element: element.number)
    chain = next(elements[: elements.index(main) + 1] for elements, _ in found if main in elements)
    outer = [element for element in chain if element.tag in ("article", "main")]
    if outer:
        main = outer[-1]
    else:  # a title often stands just outside the element with the paragraphs
        for parent in reversed(chain[:-1]):
            if any(parent in elements and main not in elements and elements[-1].tag not in _HEADINGS for elements, _ in found):
                break
            main = parent
    return "\n\n".join(text for elements, text in found if main in elements)


def with_main_text(pages: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """The pages with the main ``text`` of their whole ``html``; a null or empty page has an empty one.

    A column ``text`` of the pages is replaced.
    """

    def work(rows: pa.Array, data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        return [pa.array([main_text(page) for page in rows.to_pylist()], pa.string())]

    return texts.append(pages, "text string", work, carry, column="html")
