"""Locate a page's article container from semantic markup, falling back to text length."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence

from crowdtopics.llm.webpages.blocks import Block, Box

# A semantic container with less than this share of the page's text is treated as a teaser.
_MIN_SEMANTIC_CONTAINER_SHARE = 0.25
# A sibling of the best container counts as another section if it has the same tag and attributes and at
# least this share of its text.
_MIN_SECTION_SHARE = 0.2
# Boost the container of the first text after the page heading, which most likely starts the article.
_AFTER_HEADING_FACTOR = 3


def in_semantic_container(blocks: Sequence[Block]) -> list[bool] | None:
    """Return a mask of the blocks in articles, falling back to the main area, or ``None`` if neither qualifies."""
    lengths = [_count_content_chars(block) for block in blocks]
    for mask in (
        [block.element.in_article for block in blocks],
        [block.element.in_main for block in blocks],
    ):
        tags = [
            block.box.tag
            for block, in_container, length in zip(blocks, mask, lengths)
            if in_container and length
        ]
        if {"h1", "p"} <= set(tags) or math.sumprod(
            mask, lengths
        ) > _MIN_SEMANTIC_CONTAINER_SHARE * sum(lengths):
            return mask
    return None


def in_largest_text_container(blocks: Sequence[Block]) -> list[bool]:
    """Return a mask of the blocks in the element with the most paragraph text. Text one level deeper counts half."""
    n_blocks = Counter(block.box for block in blocks)
    direct_chars = Counter()
    scores = Counter()
    lead_container, after_heading = None, False
    for block in filter(_count_content_chars, blocks):
        # An element with multiple text blocks is itself a container; otherwise it is a paragraph of its parent.
        container = (
            block.box if n_blocks[block.box] > 1 else block.box.outer or block.box
        )
        direct_chars[container] += _count_content_chars(block)
        lead_container = container if after_heading else lead_container
        after_heading = block.box.tag == "h1"
    for container, n_chars in direct_chars.items():
        scores[container] += n_chars * (
            _AFTER_HEADING_FACTOR if container is lead_container else 1
        )
        scores[container.outer or container] += n_chars / 2

    in_container: dict[Box | None, bool] = {None: False}
    for best, _ in scores.most_common(1):
        in_container[best] = True
        for box, n_chars in direct_chars.items():
            is_matching_sibling = box.outer is best.outer and (
                box.tag,
                box.attributes,
            ) == (best.tag, best.attributes)
            if (
                is_matching_sibling
                and n_chars >= _MIN_SECTION_SHARE * direct_chars[best]
            ):
                in_container[box] = True
    return [_resolve_from_ancestors(block.box, in_container) for block in blocks]


def _count_content_chars(block: Block) -> float:
    return 0 if block.in_furniture else len(block.text) * (1 - block.link_share)


def _resolve_from_ancestors(box: Box | None, cache: dict[Box | None, bool]) -> bool:
    """Return the cached value of ``box`` or its nearest cached ancestor, memoizing it along the path."""
    path = []
    while box not in cache:
        path.append(box)
        box = box.outer
    cache.update(dict.fromkeys(path, cache[box]))
    return cache[box]
