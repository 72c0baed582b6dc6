"""Extract main text by labelling a page's blocks jointly, using both their features and their neighbours.

Classifier costs connect each block to the content and boilerplate terminals. Edges also connect
consecutive blocks and blocks that share a parent element. The minimum cut therefore keeps a one-word line
inside an article, but drops a long line inside a list of links.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from crowdtopics.llm.arrays import rows_to_batches
from crowdtopics.llm.corpus import bounded_sample, sanitize_text
from crowdtopics.llm.webpages.blocks import Block, Box, extract_text_blocks
from crowdtopics.llm.webpages.classifier import (
    BlockClassifier,
    compute_markup_log_odds,
    extract_shape_features,
)
from crowdtopics.llm.webpages.containers import in_semantic_container
from crowdtopics.llm.webpages.min_cut import solve_min_cut

# Edge capacities are integers. One unit of log odds equals a capacity of 100 for a 100-character block.
_NEXT_BLOCK, _NEXT_SIBLING = 120, 60
_LABELLED_BLOCK_SCHEMA = pa.schema(
    {"shape": pa.list_(pa.float64()), "is_content": pa.bool_()}
)


def fit_block_classifier(
    pages: DataFrame, max_pages: int = 1000, max_blocks: int = 50_000
) -> BlockClassifier:
    """Fit the shape model on at most ``max_blocks`` blocks sampled from at most ``max_pages`` pages.

    Labels come from pages with a semantic container. If there are none, the classifier keeps its prior weights.
    """

    def label_blocks(html: str) -> Iterator[tuple[list[float], bool]]:
        blocks = extract_text_blocks(html)
        if in_semantic_container(blocks):
            for block, log_odds in zip(blocks, compute_markup_log_odds(blocks)):
                yield list(map(float, extract_shape_features(block))), log_odds > 0

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for html in batch["html"]
            for row in label_blocks(html.as_py())
        )
        yield from rows_to_batches(rows, _LABELLED_BLOCK_SCHEMA)

    sample = bounded_sample(
        pages.select("page_id", sanitize_text("html")), "page_id", max_pages
    )
    blocks = sample.mapInArrow(label_batches, from_arrow_schema(_LABELLED_BLOCK_SCHEMA))
    table = (
        blocks.orderBy(F.xxhash64("shape"), "is_content").limit(max_blocks).toArrow()
    )
    features = np.array(table["shape"].to_pylist()).reshape(
        len(table), len(BlockClassifier().weights)
    )
    return BlockClassifier.fit(features, table["is_content"].to_numpy())


def extract_main_text(
    pages: DataFrame, classifier: BlockClassifier = BlockClassifier()
) -> DataFrame:
    """Return ``(page_id, url, text)`` for every row, parsing its ``html`` in one pass without a shuffle.

    ``text`` holds the content blocks in page order, separated by blank lines. It is empty for null, empty
    or all-boilerplate pages; a block with equal label costs is treated as boilerplate. Pages are parsed in
    full regardless of length or nesting depth. Ids and URLs pass through unchanged, including nulls and
    duplicates. Other columns are ignored, and empty input produces empty output.
    """

    @F.arrow_udf("string")
    def extract_texts(htmls: pa.Array) -> pa.Array:
        return pa.array(
            (extract_page_text(html.as_py(), classifier) for html in htmls),
            pa.string(),
            size=len(htmls),
        )

    return pages.select(
        "page_id", "url", extract_texts(sanitize_text("html")).alias("text")
    )


def extract_page_text(
    html: str, classifier: BlockClassifier = BlockClassifier()
) -> str:
    """Extract the main text of a single page."""
    blocks = extract_text_blocks(html)
    capacities = [
        round(_block_weight(block) * log_odds)
        for block, log_odds in zip(blocks, classifier.log_odds(blocks))
    ]
    return "\n\n".join(
        block.text
        for block in compress(
            blocks, solve_min_cut(capacities, _neighbour_edges(blocks))
        )
    )


def _block_weight(block: Block) -> float:
    """Weight mislabelling cost by text length, so short blocks adopt their neighbours' label more readily."""
    return 10 * math.sqrt(len(block.text))


def _neighbour_edges(blocks: Sequence[Block]) -> Iterator[tuple[int, int, int]]:
    """Yield ``(a, b, capacity)`` edges between consecutive blocks and between siblings.

    Capacity between consecutive blocks decreases with tree distance, where siblings are at distance two.
    Boilerplate blocks get no edges, so an ad inside an article does not affect the surrounding text.
    """
    last_child: dict[Box | None, int] = {}
    for index, block in enumerate(blocks):
        if block.in_furniture:
            continue
        if index and not blocks[index - 1].in_furniture:
            yield index - 1, index, _NEXT_BLOCK // max(block.distance - 1, 1)
        if (sibling := last_child.get(block.box.outer)) is not None:
            yield sibling, index, _NEXT_SIBLING
        last_child[block.box.outer] = index
