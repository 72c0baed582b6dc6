"""Split an HTML page into text blocks, each annotated with context from its ancestor elements.

The single-pass parser keeps a stack of open elements. Like a browser, it tolerates omitted or unmatched
end tags and truncated pages.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

from crowdtopics.llm.webpages.markup import (
    BLOCK_TAGS,
    IMPLIED_END_TAGS,
    RAW_TEXT_TAGS,
    VOID_TAGS,
    Hint,
    get_element_hint,
)

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    r"<(?:!--.*?(?:--!?>|\Z)"
    rf"|(?P<raw>{'|'.join(RAW_TEXT_TAGS)})(?=[\s/>]){_ATTRIBUTES}(?:(?<=/)>|.*?(?:</(?P=raw)\b[^>]*+>?|\Z))"
    rf"|(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?"
    r"|[!?/][^>]*+>?)",
    re.DOTALL | re.IGNORECASE,
)
# Keep at most eight digits: that already exceeds the Unicode range, and int() rejects thousands of digits.
_NUMERIC_CHAR_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True, eq=False)
class Boilerplate:
    """A suspected boilerplate element, such as a menu or ad. ``outer`` is the enclosing one, if any."""

    outer: Boilerplate | None
    is_certain: bool
    wraps_page: bool = False


@dataclass(slots=True, eq=False)
class Box:
    """A block-level element. ``outer`` is its nearest block-level ancestor."""

    outer: Box | None = None
    depth: int = 0
    tag: str = ""
    attributes: str = ""


class Element(NamedTuple):
    """An open element, with its innermost box and the state inherited from its ancestors."""

    tag: str
    box: Box
    in_link: bool = False
    in_main: bool = False
    in_article: bool = False
    invisible: bool = False
    furniture: Boilerplate | None = None


class Block(NamedTuple):
    """A run of text between block-level tags, with its tree distance from the previous block."""

    text: str
    link_share: float
    distance: int
    element: Element

    @property
    def box(self) -> Box:
        """The block-level element that contains the text."""
        return self.element.box

    @property
    def in_furniture(self) -> bool:
        """Whether the markup identifies this block as boilerplate."""
        return (
            self.element.furniture is not None and not self.element.furniture.wraps_page
        )


def extract_text_blocks(html: str) -> list[Block]:
    """Return the visible blocks in page order, with character references decoded and whitespace collapsed."""
    parser, position = _PageParser(), 0
    for match in _MARKUP.finditer(html):
        start, end = match.span()
        if start > position:
            parser.add_text(html[position:start])
        position = end
        _, is_end_tag, tag, attributes = match.groups()
        if is_end_tag:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.add_text(html[position:])
    parser.end_block()
    return parser.blocks


class _PageParser:
    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._open = [Element("", Box())]
        self._n_open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._n_link_chars = 0
        self._after_break = False
        self._last_depth = self._least_depth = 0

    def add_text(self, text: str) -> None:
        if not self._open[-1].invisible:
            self._parts.append(
                text := unescape(
                    _NUMERIC_CHAR_REFERENCE.sub(r"&#\1", text) if "&#" in text else text
                )
            )
            self._after_break &= text.isspace()
            if self._open[-1].in_link:
                self._n_link_chars += len(text.strip())

    def open(self, tag: str, attributes: str) -> None:
        if tag == "br":
            # A single <br> counts as whitespace; two in a row start a new paragraph.
            if self._after_break:
                self.end_block()
            self.add_text(" ")
            self._after_break = True
        is_block = tag in BLOCK_TAGS
        if is_block:
            self.end_block()
            while (
                block_tag := self._open[-1].box.tag
            ) == "p" or block_tag in IMPLIED_END_TAGS.get(tag, ()):
                self.close(block_tag)
        if tag not in VOID_TAGS and (
            is_block or tag == "a" or not attributes.endswith("/")
        ):
            self._open.append(self._inside(self._open[-1], tag, is_block, attributes))
            self._n_open[tag] += 1

    def close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with its open descendants."""
        closed_tag = None
        while self._n_open[tag] and closed_tag != tag:
            if self._open[-1].tag in BLOCK_TAGS:
                self.end_block()
            closed_tag = self._open.pop().tag
            self._n_open[closed_tag] -= 1
        self._least_depth = min(self._least_depth, self._open[-1].box.depth)

    def end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            element = self._open[-1]
            distance = self._last_depth + element.box.depth - 2 * self._least_depth
            self.blocks.append(
                Block(text, min(self._n_link_chars / len(text), 1.0), distance, element)
            )
            self._last_depth = self._least_depth = element.box.depth
        self._parts, self._n_link_chars = [], 0

    def _inside(
        self, parent: Element, tag: str, is_block: bool, attributes: str
    ) -> Element:
        _, box, in_link, in_main, in_article, invisible, boilerplate = parent
        # Ignore syntax highlighting spans, where class names such as "comment" describe the code.
        hint = (
            None
            if box.tag == "pre" and tag == "span"
            else get_element_hint(tag, attributes)
        )
        if is_block:
            box = Box(box, box.depth + 1, tag, attributes)
        if hint is Hint.MAIN:
            in_main = True
        elif hint is Hint.ARTICLE:
            in_article = True
        elif hint is Hint.INVISIBLE or (
            hint and not is_block and hint is not Hint.HEADER
        ):
            # An inline ad or share button cannot be removed as a separate block, so hide its text.
            invisible = True
        elif hint and is_block and not (hint is Hint.HEADER and in_article):
            is_certain = hint is not Hint.LIKELY_FURNITURE or (
                boilerplate is not None and boilerplate.is_certain
            )
            boilerplate = Boilerplate(boilerplate, is_certain)

        if tag in ("h1", "main"):
            # Uncertain boilerplate that contains the page heading or main element is really a layout wrapper.
            ancestor = boilerplate
            while ancestor and not ancestor.is_certain and not ancestor.wraps_page:
                ancestor.wraps_page, ancestor = True, ancestor.outer
        in_link |= tag == "a" and "href" in attributes.lower()
        return Element(tag, box, in_link, in_main, in_article, invisible, boilerplate)
