"""Estimate the log odds that a block is content, from a logistic model of shape features plus markup evidence.

The shape model needs no manual labels. It is trained on pages whose semantic markup identifies the content
blocks, and can then be applied to pages without such markup.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from crowdtopics.llm.webpages.blocks import Block
from crowdtopics.llm.webpages.containers import (
    in_largest_text_container,
    in_semantic_container,
)
from crowdtopics.llm.webpages.markup import HEADING_TAGS

# Default weights, in ``extract_shape_features`` order. Training is regularized towards them, so a sample
# from a few sites does not make the model treat unseen kinds of content as boilerplate.
_PRIOR_WEIGHTS = {
    "constant": -4.0,
    "log_length": 0.9,
    "link_share": -4.0,
    "ends_sentence": 0.5,
    "paragraph": 1.0,
    "heading": 1.0,
    "copyright": -3.0,
}
_PRIOR_STRENGTH = 0.05
_NEWTON_STEPS = 25

# Shape scores are clipped to this magnitude so that unambiguous markup takes precedence.
_SHAPE_LIMIT = 3.0
_BOILERPLATE_LOG_ODDS = -20.0
# Log odds added for blocks inside the container and subtracted for blocks outside it.
_NAMED_CONTAINER, _FULLEST_CONTAINER = 4.0, 3.2
_CONTAINER_LINKS_LOG_ODDS = -6.0


def extract_shape_features(block: Block) -> tuple[float, ...]:
    """Return the block features that are independent of the surrounding elements."""
    text, tag = block.text, block.box.tag
    is_paragraph = tag in ("p", "blockquote", "pre")
    return (
        1.0,
        math.log(len(text)),
        block.link_share,
        text[-1] in ".!?。",
        is_paragraph,
        tag in HEADING_TAGS,
        "©" in text,
    )


def compute_markup_log_odds(blocks: Sequence[Block]) -> list[float]:
    """Compute log odds from each block's location: in boilerplate, in the article container, or outside it."""
    semantic_mask = in_semantic_container(blocks)
    strength = _NAMED_CONTAINER if semantic_mask else _FULLEST_CONTAINER
    container_mask = semantic_mask or in_largest_text_container(blocks)
    # The page heading often comes just before the container. Use the last h1, as an earlier one is the site name.
    heading_indices = [
        index
        for index, block in enumerate(blocks)
        if block.box.tag == "h1" and not block.in_furniture
    ]
    if heading_indices and not any(container_mask[index] for index in heading_indices):
        container_mask[heading_indices[-1]] = True

    def score_block(block: Block, in_container: bool) -> float:
        if block.in_furniture:
            return _BOILERPLATE_LOG_ODDS
        return (
            strength + _CONTAINER_LINKS_LOG_ODDS * block.link_share**2
            if in_container
            else -strength
        )

    return list(map(score_block, blocks, container_mask))


@dataclass(frozen=True)
class BlockClassifier:
    """A content/boilerplate classifier, defined by the weights of the shape model."""

    weights: tuple[float, ...] = tuple(_PRIOR_WEIGHTS.values())

    @classmethod
    def fit(cls, features: np.ndarray, is_content: np.ndarray) -> BlockClassifier:
        """Fit a logistic regression by Newton's method, using an upper bound on the Hessian to avoid overshooting."""
        prior = weights = np.array(cls().weights)
        n_blocks = max(len(features), 1)
        hessian_bound = features.T @ features / (
            4 * n_blocks
        ) + _PRIOR_STRENGTH * np.eye(len(prior))
        for _ in range(_NEWTON_STEPS):
            errors = 1 / (1 + np.exp(-features @ weights)) - is_content
            gradient = errors @ features / n_blocks + _PRIOR_STRENGTH * (
                weights - prior
            )
            weights = weights - np.linalg.solve(hessian_bound, gradient)
        return cls(tuple(weights.tolist()))

    def log_odds(self, blocks: Sequence[Block]) -> list[float]:
        """Return the content log odds of each block in a page: boilerplate label cost minus content label cost."""
        shape_scores = (
            math.sumprod(extract_shape_features(block), self.weights)
            for block in blocks
        )
        return [
            max(-_SHAPE_LIMIT, min(shape_score, _SHAPE_LIMIT)) + markup_score
            for shape_score, markup_score in zip(
                shape_scores, compute_markup_log_odds(blocks)
            )
        ]
