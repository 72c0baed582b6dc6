"""Tagger training, and corpus-wide PII detection and redaction using the tagger and fixed patterns."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from crowdtopics.llm.adam import Adam
from crowdtopics.llm.arrays import MEGABYTE, split_batches
from crowdtopics.llm.corpus import bounded_sample, select_id_and_text, sanitize_text
from crowdtopics.llm.privacy.examples import EXAMPLE_CHARS, SPANS_TYPE
from crowdtopics.llm.privacy.network import OUTSIDE_TAG, PADDING, Tagger, encode_chars
from crowdtopics.llm.privacy.patterns import KINDS, Span, base_spans
from crowdtopics.llm.privacy.windows import split_into_windows, tag_texts
from crowdtopics.sources.scratch import scratch_scope, stage

_FINDINGS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "base_spans": SPANS_TYPE, "spans": SPANS_TYPE}
)
_BATCH_BYTES = 8 * MEGABYTE


@dataclass(frozen=True)
class TrainingSettings:
    """Tagger hyperparameters. ``max_examples`` caps the sample size, in chunks of ``EXAMPLE_CHARS`` characters."""

    max_examples: int = 16_000
    embedding_width: int = 6
    width: int = 10
    n_steps: int = 450
    batch_size: int = 48
    rate: float = 0.04
    seed: int = 1


def train_tagger(
    examples: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> Tagger:
    """Fit a tagger to ``text`` and its ``spans``, a list of ``(kind, start, end)`` with kinds from ``KINDS``.

    Texts are split into short chunks, and training uses a bounded sample of them. A null list means no spans.
    Spans with a null field or an unknown kind are ignored. If there is no training text, the returned
    tagger predicts no spans.
    """
    chunks = _sample_chunks(examples, settings.max_examples)
    texts = [chunk["text"] for chunk in chunks]
    tagger = Tagger.untrained(settings.embedding_width, settings.width, settings.seed)
    if not texts:
        tagger.weights["emission"][:] = 0
        return tagger

    windows = split_into_windows(texts, EXAMPLE_CHARS, overlap=0)
    symbols = encode_chars("".join(texts))
    tags = np.full(len(symbols), OUTSIDE_TAG, np.uint8)
    for offset, length, chunk in zip(windows.offsets, windows.lengths, chunks):
        for span in chunk["spans"]:
            start, end = np.clip(
                [span["start"] - chunk["first"], span["end"] - chunk["first"]],
                0,
                length,
            )
            tags[offset + start : offset + end] = KINDS.index(span["kind"]) + 1

    optimizer = Adam(tagger.weights, max_norm=5.0)
    rng = np.random.default_rng(settings.seed)
    for step in range(settings.n_steps):
        batch = windows.take(rng.integers(len(texts), size=settings.batch_size))
        _, gradients = tagger.loss_and_gradients(
            batch.grid(symbols, PADDING), batch.grid(tags, OUTSIDE_TAG)
        )
        optimizer.step(
            gradients, settings.rate * min(1.0, 2 - 2 * step / settings.n_steps)
        )
    return tagger


def find_personal_data(documents: DataFrame, tagger: Tagger) -> DataFrame:
    """Return ``(doc_id, base_spans, spans)`` for every row, in one pass without a shuffle.

    ``base_spans`` holds the pattern matches. ``spans`` adds the tagger's predictions that overlap none of them.
    Both are lists of ``(kind, start, end)`` with code point offsets, sorted in ``KINDS`` order and then by start.

    Null or empty text has no spans, and long texts are scanned in full. Rows with null or duplicate ids are
    processed separately. Other columns are ignored, and empty input returns an empty DataFrame.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, pattern_spans, spans in _detect_spans(batches, tagger):
            yield pa.record_batch(
                [batch["doc_id"], pattern_spans, spans], schema=_FINDINGS_SCHEMA
            )

    return select_id_and_text(documents).mapInArrow(
        scan_partition, from_arrow_schema(_FINDINGS_SCHEMA)
    )


def redact_personal_data(documents: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each span that ``find_personal_data`` detects in ``text`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. Texts without spans (including nulls)
    and all other columns are unchanged.
    """

    def redact_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts, _, spans_per_text in _detect_spans(batches, tagger):
            masked = [
                mask_spans(text, spans) if spans else None
                for text, spans in zip(texts, spans_per_text)
            ]
            yield pa.record_batch(
                {"columns": batch["columns"], "text": pa.array(masked, pa.string())}
            )

    rows = documents.select(F.struct("*").alias("columns"), sanitize_text())
    redacted = rows.mapInArrow(
        redact_partition, rows.select("columns").schema.add("text", "string")
    )
    updated_struct = F.col("columns").withField(
        "text", F.coalesce("text", "columns.text")
    )
    return redacted.select(updated_struct.alias("columns")).select("columns.*")


def mask_spans(text: str, spans: Sequence[Span]) -> str:
    """Return the text with the spans replaced by placeholders."""
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span.start):
        if start >= cursor:
            parts += text[cursor:start], f"[{kind.upper()}]"
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def _sample_chunks(examples: DataFrame, max_chunks: int) -> list[dict]:
    """Sample text chunks, each with its starting code point offset (``first``) and the spans that overlap it."""
    chunk_array = F.regexp_extract_all(
        sanitize_text(), F.lit(f"(?s).{{1,{EXAMPLE_CHARS}}}"), 0
    )
    exploded = examples.select(
        "spans", F.posexplode(chunk_array).alias("number", "text")
    )
    offset = F.col("number") * EXAMPLE_CHARS
    valid_spans = F.filter("spans", lambda span: span["kind"].isin(*KINDS))
    overlapping = F.filter(
        valid_spans,
        lambda span: (span["end"] > offset) & (span["start"] < offset + EXAMPLE_CHARS),
    )
    with scratch_scope(examples.sparkSession):
        chunks = exploded.select(
            "text",
            offset.alias("first"),
            F.coalesce(overlapping, F.array()).alias("spans"),
        )
        return (
            bounded_sample(stage(chunks, "examples"), "text", max_chunks)
            .toArrow()
            .to_pylist()
        )


def _detect_spans(
    batches: Iterable[pa.RecordBatch], tagger: Tagger
) -> Iterator[tuple[pa.RecordBatch, list[str], list[list[Span]], list[list[Span]]]]:
    """Yield each size-bounded batch with its texts, the pattern spans per text and the merged spans per text."""
    for batch in split_batches(batches, _BATCH_BYTES):
        texts = batch["text"].to_pylist()
        pattern_spans = [base_spans(text) for text in texts]
        yield batch, texts, pattern_spans, list(
            map(_merge_spans, pattern_spans, tag_texts(tagger, texts))
        )


def _merge_spans(base: list[Span], tagged: list[Span]) -> list[Span]:
    if not tagged:
        return base
    is_covered = np.zeros(max((span.end for span in base), default=0), bool)
    for span in base:
        is_covered[span.start : span.end] = True
    non_overlapping = [
        span for span in tagged if not is_covered[span.start : span.end].any()
    ]
    return sorted(
        base + non_overlapping, key=lambda span: (KINDS.index(span.kind), span.start)
    )
