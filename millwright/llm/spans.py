"""Word-aligned text spans with both word and character offsets."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from millwright.llm.arrays import lengths_to_offsets, find_true_runs

SPANS_TYPE = "array<struct<word_start int, word_end int, start int, end int>>"


class Span(NamedTuple):
    """Zero-based, half-open ranges of word and code point offsets in a text."""

    word_start: int
    word_end: int
    start: int
    end: int


def merge_spans(
    text: bytes, word_mask: np.ndarray, starts: Sequence[int], ends: Sequence[int]
) -> list[Span]:
    """Merge overlapping or adjacent word ranges and add character offsets. ``word_mask`` marks bytes inside words."""
    byte_starts, byte_ends = find_true_runs(word_mask)
    num_boundaries = len(byte_starts) + 1
    coverage = np.cumsum(
        np.bincount(starts, minlength=num_boundaries)
        - np.bincount(ends, minlength=num_boundaries)
    )
    word_starts, word_ends = find_true_runs(coverage > 0)
    char_offsets = lengths_to_offsets(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)
    columns = (
        word_starts,
        word_ends,
        char_offsets[byte_starts[word_starts]],
        char_offsets[byte_ends[word_ends - 1]],
    )
    return [Span(*row) for row in np.column_stack(columns).tolist()]


def count_span_words(spans: Sequence[Span]) -> int:
    """Return the total number of words in ``spans``, which must not overlap."""
    return sum(span.word_end - span.word_start for span in spans)
