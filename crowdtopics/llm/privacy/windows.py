"""Sliding-window tagging for texts of any length, with predictions merged across each text's windows."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np

from crowdtopics.llm.arrays import lengths_to_offsets, concat_ranges
from crowdtopics.llm.privacy.network import OUTSIDE_TAG, PADDING, Tagger, encode_chars
from crowdtopics.llm.privacy.patterns import TRIGGER_PATTERN, KINDS, Span, is_plausible

WINDOW, OVERLAP = 768, 64
_WINDOW_BATCH_SIZE = 768
_WORD = re.compile(r"\S+")
_WITHIN_VALUE = re.compile(r"(?<=[A-Za-z0-9])[A-Za-z0-9]")


class Windows(NamedTuple):
    """Each window's text index, start within that text, offset in the concatenated texts, and length."""

    texts: np.ndarray
    starts: np.ndarray
    offsets: np.ndarray
    lengths: np.ndarray

    def take(self, indexer: np.ndarray) -> Windows:
        """Select windows by index array or boolean mask."""
        return Windows(*(values[indexer] for values in self))

    def grid(self, values: np.ndarray, padding: int) -> np.ndarray:
        """Gather the concatenated texts' per-character values as ``(time, window)``. Every window ends in padding."""
        steps = np.arange(self.lengths.max() + 1)[:, None]
        return np.where(
            steps < self.lengths,
            values.take(self.offsets + steps, mode="clip"),
            padding,
        )


class CandidateSpan(NamedTuple):
    """A span predicted in one window. ``evidence`` is its total emission score margin over the outside tag."""

    start: int
    end: int
    kind: str
    evidence: float


def split_into_windows(texts: Sequence[str], window: int, overlap: int) -> Windows:
    """Split each text into windows that cover it fully, with consecutive windows sharing ``overlap`` characters."""
    if not 0 <= overlap < window:
        raise ValueError("the overlap must be shorter than the window")
    lengths = np.fromiter(map(len, texts), np.int64)
    stride = window - overlap
    n_windows = np.maximum(-(-(lengths - overlap) // stride), lengths > 0)
    text_indices = np.repeat(np.arange(len(texts)), n_windows)
    starts = stride * concat_ranges(np.zeros_like(lengths), n_windows)
    return Windows(
        text_indices,
        starts,
        lengths_to_offsets(lengths)[text_indices] + starts,
        np.minimum(lengths[text_indices] - starts, window),
    )


def tag_texts(
    tagger: Tagger, texts: Sequence[str], window: int = WINDOW, overlap: int = OVERLAP
) -> list[list[Span]]:
    """Return the predicted spans for each text. Results are independent of the other texts in the batch.

    The output is equivalent to tagging every window. A merged span without a ``TRIGGER_PATTERN`` match always fails
    validation, regardless of the model, so inference skips windows that cannot contribute to a span with one.
    """
    triggered_indices = np.flatnonzero(
        [bool(TRIGGER_PATTERN.search(text)) for text in texts]
    )
    predictions = _predict_near_triggers(
        tagger, [texts[text_idx] for text_idx in triggered_indices], window, overlap
    )
    proposals = {
        triggered_indices[i]: candidates for i, candidates in predictions.items()
    }
    return [
        reconcile(text, proposals[text_idx]) if text_idx in proposals else []
        for text_idx, text in enumerate(texts)
    ]


def reconcile(text: str, proposals: Sequence[CandidateSpan]) -> list[Span]:
    """Resolve the candidates from all windows into non-overlapping spans.

    Overlapping or adjacent candidates are merged, which recovers spans that cross window boundaries. Each merged
    span is expanded to word boundaries to avoid partial redaction, and gets the highest-scoring kind that passes
    validation. If none passes, it may contain several consecutive values, so each word is validated separately.
    """

    def classify_span(start: int, end: int, kind_scores: Counter) -> list[Span]:
        return [
            Span(kind, start, end)
            for kind, _ in kind_scores.most_common()
            if is_plausible(kind, text[start:end])
        ][:1]

    spans = []
    for start, end, kind_scores in _merge_candidates(text, proposals):
        words = _WORD.finditer(text, start, end)
        spans += classify_span(start, end, kind_scores) or [
            span for word in words for span in classify_span(*word.span(), kind_scores)
        ]
    return spans


def _merge_candidates(
    text: str, proposals: Sequence[CandidateSpan]
) -> list[tuple[int, int, Counter]]:
    """Merge overlapping or adjacent candidates, returning each merged span's start, end and score per kind."""
    merged: list[tuple[int, int, Counter]] = []
    for start, end, kind, evidence in sorted(proposals):
        kind_scores: Counter = Counter()
        if merged and start <= merged[-1][1]:
            start, prev_end, kind_scores = merged.pop()
            end = max(end, prev_end)
        kind_scores[kind] += evidence
        merged.append((*_align_to_word_boundaries(text, start, end), kind_scores))
    return merged


def _align_to_word_boundaries(text: str, start: int, end: int) -> tuple[int, int]:
    while _WITHIN_VALUE.match(text, start):
        start -= 1
    while _WITHIN_VALUE.match(text, end):
        end += 1
    return start, end


def _predict_near_triggers(
    tagger: Tagger, texts: Sequence[str], window: int, overlap: int
) -> dict[int, list[CandidateSpan]]:
    """Return candidates by text index, complete for every merged span that contains a trigger.

    Windows near a trigger are tagged first. If its span reaches another window, the rest of that text is tagged too.
    Each window is tagged at most once.
    """
    char_ids = encode_chars("".join(texts))
    windows = split_into_windows(texts, window, overlap)
    proposals = defaultdict(list)

    def tag_windows(selected: Windows) -> None:
        length_order = np.argsort(-selected.lengths, kind="stable")
        for batch_start in range(0, len(length_order), _WINDOW_BATCH_SIZE):
            for text_idx, proposal in _predict_candidates(
                tagger,
                char_ids,
                selected.take(
                    length_order[batch_start : batch_start + _WINDOW_BATCH_SIZE]
                ),
            ):
                proposals[text_idx].append(proposal)

    def needs_tagging(untagged: Windows) -> np.ndarray:
        is_needed = []
        for text_idx, text_windows in groupby(
            zip(untagged.texts, untagged.starts, untagged.lengths), itemgetter(0)
        ):
            trigger_mask = _build_trigger_mask(
                texts[text_idx], proposals.get(text_idx, [])
            )
            is_needed += (
                trigger_mask[start : start + length].any()
                for _, start, length in text_windows
            )
        return np.array(is_needed, bool)

    is_near_trigger = needs_tagging(windows)
    tag_windows(windows.take(is_near_trigger))
    remaining = windows.take(~is_near_trigger)
    tag_windows(
        remaining.take(
            np.isin(remaining.texts, remaining.texts[needs_tagging(remaining)])
        )
    )
    return proposals


def _build_trigger_mask(text: str, proposals: Sequence[CandidateSpan]) -> np.ndarray:
    """Return a mask of positions from which a candidate could expand to reach a trigger or a span connected to one."""
    mask = np.zeros(len(text), bool)

    def mark_span(start: int, end: int) -> None:
        mask[slice(*_align_to_word_boundaries(text, max(start - 1, 0), end + 1))] = True

    for trigger in TRIGGER_PATTERN.finditer(text):
        mark_span(*trigger.span())
    for start, end, _ in _merge_candidates(text, proposals):
        if mask[start:end].any():
            mark_span(start, end)
    return mask


def _predict_candidates(
    tagger: Tagger, char_ids: np.ndarray, windows: Windows
) -> Iterator[tuple[int, CandidateSpan]]:
    emissions = tagger.emissions(windows.grid(char_ids, PADDING))
    tags = tagger.best_tags(emissions)
    for window in np.flatnonzero(tags.any(axis=0)):
        window_tags = tags[:, window]
        scores = emissions[:, :, window]
        window_start = int(windows.starts[window])
        boundaries = np.flatnonzero(np.diff(window_tags, prepend=OUTSIDE_TAG)).tolist()
        for start, end in zip(boundaries, boundaries[1:]):
            if (tag := window_tags[start]) != OUTSIDE_TAG:
                evidence = float(
                    (scores[start:end, tag] - scores[start:end, OUTSIDE_TAG]).sum()
                )
                yield int(windows.texts[window]), CandidateSpan(
                    window_start + start, window_start + end, KINDS[tag - 1], evidence
                )
