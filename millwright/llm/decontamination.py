"""Detect evaluation benchmark contamination in training documents.

All word n-grams of the normalized questions and answers are indexed in one Aho-Corasick automaton, and each document
is scanned once. Normalization preserves byte offsets, so matches map directly to the original text. Documents are
never shuffled. A benchmark too large for a task's memory is split into chunks, with one pass per chunk.
"""

import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from ahocorasick import Automaton
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    floor,
    octet_length,
    sha2,
    struct,
    to_json,
)

from millwright.llm.arrays import as_bytes
from millwright.llm.frames import make_batch_udf, text_of, with_struct_fields
from millwright.llm.spans import SPANS_TYPE, merge_spans, count_span_words
from millwright.operators.slices import Slices, sum_before
from millwright.scratch import materialize

# With 10-word n-grams, the automaton uses about 500 bytes of memory per byte of benchmark text.
MAX_PART_BYTES = 1 << 20

# Words consist of digits, ASCII letters and non-ASCII bytes; all other bytes are replaced with spaces.
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_NORMALISE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)
_RESULT_SCHEMA = f"n_words long, n_hit long, hits {SPANS_TYPE}, item_ids array<string>, contaminated boolean"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    item_texts: Sequence[str] = ("text",),
    item_id: str = "item_id",
    text_column: str = "text",
    max_part_bytes: int = MAX_PART_BYTES,
) -> DataFrame:
    """Flag document spans that match ``window`` consecutive words of a benchmark item.

    ``item_texts`` lists the benchmark's text columns, such as a question and an answer. A text with at least one
    word but fewer than ``window`` is matched in full. Matching ignores ASCII case and punctuation.

    Adds or replaces ``n_words``, ``n_hit``, ``hits`` (maximal spans in the original text), ``item_ids`` (distinct,
    sorted lexicographically) and ``contaminated``. Null and empty texts have no words, and an empty benchmark
    produces no matches. Items with a null ID still match but are omitted from ``item_ids``. Duplicate items count
    once; duplicate documents are preserved. Empty input returns an empty DataFrame.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    texts = explode(array(*map(text_of, item_texts)))
    items = benchmark.select(
        col(item_id).cast("string").alias("id"), texts.alias("text")
    )
    result = documents.withColumns(
        {"hits": array().cast(SPANS_TYPE), "item_ids": array().cast("array<string>")}
    )
    for chunk_index, chunk in enumerate(_chunk_by_bytes(items, max_part_bytes)):
        # Materialize between passes so that a task never holds multiple automata in memory.
        result = materialize(result, "contamination") if chunk_index else result
        scan_udf = make_batch_udf(
            _ContaminationScanner(chunk, window).scan, _RESULT_SCHEMA
        )
        result = with_struct_fields(
            result, scan_udf(text_of(text_column), "hits", "item_ids")
        )
    return result


def _chunk_by_bytes(items: DataFrame, max_bytes: int) -> Iterator[pa.Table]:
    """Yield all items in chunks that exceed ``max_bytes`` by at most one item."""
    item_bytes = octet_length(concat_ws(" ", "id", "text")) + 1
    if (items.agg(F.sum(item_bytes)).first()[0] or 0) <= max_bytes:
        yield items.toArrow()
        return
    keyed_items = items.distinct().withColumn(
        "key", sha2(to_json(struct("id", "text")), 256)
    )
    offsets = Slices.of(keyed_items, [], ["key"]).scan(
        keyed_items, offset=sum_before(item_bytes)
    )
    chunks = materialize(
        offsets.select("id", "text", floor(col("offset") / max_bytes).alias("part")),
        "benchmark",
    )
    for chunk_index in range(chunks.agg(F.max("part")).first()[0] + 1):
        yield chunks.where(col("part") == chunk_index).toArrow()


class _ContaminationScanner:
    """Scans documents for benchmark n-grams.

    The automaton is built lazily on the executors, so only the much smaller item texts are serialized.
    """

    def __init__(self, items: pa.Table, window: int):
        self._items = items
        self._window = window

    @cached_property
    def _automaton(self) -> Automaton:
        """Map each n-gram to its word count and item IDs. Patterns are space-padded to match only whole words."""
        item_ids_by_ngram = defaultdict(set)
        for item_id, text in zip(
            self._items["id"].to_pylist(), as_bytes(self._items["text"]), strict=True
        ):
            words = text.translate(_NORMALISE).split()
            ngram_size = min(self._window, len(words))
            for start in range(len(words) - ngram_size + 1 if words else 0):
                item_ids_by_ngram[
                    _join_and_pad(words[start : start + ngram_size]), ngram_size
                ].add(item_id)
        automaton = Automaton()
        for (pattern, ngram_size), item_ids in item_ids_by_ngram.items():
            automaton.add_word(
                pattern.decode("latin-1"), (ngram_size, frozenset(item_ids - {None}))
            )
        automaton.make_automaton()
        return automaton

    def scan(
        self, texts: pa.Array, prev_hits: pa.Array, prev_item_ids: pa.Array
    ) -> list[tuple]:
        """Scan each text and merge its matches with those from previous passes."""
        return list(
            map(
                self._scan_text,
                as_bytes(texts),
                prev_hits.to_pylist(),
                prev_item_ids.to_pylist(),
            )
        )

    def _scan_text(
        self, text: bytes, prev_hits: list[dict], prev_item_ids: list[str]
    ) -> tuple:
        normalized = text.translate(_NORMALISE)
        words = normalized.split()
        padded_text = _join_and_pad(words)
        matches = (
            list(self._automaton.iter(padded_text.decode("latin-1")))
            if len(self._automaton)
            else []
        )
        if not matches and not prev_hits:
            return len(words), 0, [], [], False
        space_offsets = np.flatnonzero(np.frombuffer(padded_text, np.uint8) == 0x20)
        word_ends = np.searchsorted(
            space_offsets, [end_index for end_index, _ in matches]
        ).tolist()
        word_ranges = [
            (end - ngram_size, end)
            for end, (_, (ngram_size, _)) in zip(word_ends, matches, strict=True)
        ]
        word_ranges += [(hit["word_start"], hit["word_end"]) for hit in prev_hits]
        hits = merge_spans(
            text,
            np.frombuffer(normalized, np.uint8) != 0x20,
            *zip(*word_ranges, strict=True),
        )
        item_ids = set(prev_item_ids).union(*{ids for _, (_, ids) in matches})
        return len(words), count_span_words(hits), hits, sorted(item_ids), True


def _join_and_pad(words: list[bytes]) -> bytes:
    return b" " + b" ".join(words) + b" "
