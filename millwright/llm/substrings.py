"""Remove duplicate passages that already appear in an earlier document.

Each sliding window of words gets a Rabin-Karp hash. The hashes are shuffled into evenly sized buckets and grouped
there. A hash found in several documents is joined back to all but the first, where the matching windows are merged
into maximal intervals. Hashes are shuffled in packed blocks of about nine bytes per window. Each batch resolves its
own duplicates before the shuffle to limit skew: a passage shared by a third of the corpus reaches its bucket only
once per batch.

A second, independent hash selects the bucket. Two different windows collide only if both hashes match, which
affects fewer than one window in 10^12 regardless of corpus size.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, octet_length, xxhash64

from millwright.llm.arrays import as_bytes, run_offsets, text_slices
from millwright.llm.frames import (
    make_batch_udf,
    to_document_id,
    text_of,
    temp_column_name,
    with_struct_fields,
)
from millwright.llm.spans import SPANS_TYPE, merge_spans, count_span_words
from millwright.session import get_shuffle_partitions

# Odd multipliers for the two polynomial hashes, which are computed modulo 2^64.
_HASH_BASE = 0x9E3779B97F4A7C15
_BUCKET_BASE = 0xD1342543DE82EF95

_TEXT_BYTES_PER_BUCKET = 6 << 20
_TEXT_BYTES_PER_BATCH = 4 << 20
_BLOCK_SCHEMA = "bucket long, settled boolean, owners binary, hashes binary"
_RESULT_SCHEMA = f"n_words long, n_removed long, removed {SPANS_TYPE}, kept_text string"


def remove_repeated_passages(
    documents: DataFrame,
    window: int = 13,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every run of ``window`` consecutive words that also appears in a document with a smaller id.

    Adds or replaces ``n_words``, ``n_removed``, ``removed`` (the maximal intervals) and ``kept_text`` (the remaining
    text, with whitespace preserved). Windows are matched against the original input, not the deduplicated text.

    Null and empty texts have no words, and texts shorter than the window are unchanged. Repeats within a text are
    kept, and rows with the same id are not deduplicated against each other. Rows with a null id cannot be ordered,
    so they keep their text and do not affect other rows. Empty input produces empty output.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    texts = documents.select(
        to_document_id(id_column).alias("id"), text_of(text_column).alias("text")
    ).dropna(subset="id")
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_buckets = max(
        4 * get_shuffle_partitions(documents.sparkSession),
        text_bytes // _TEXT_BYTES_PER_BUCKET,
    )
    temp_id_column = temp_column_name()
    temp_hashes_column = temp_column_name()
    duplicates_df = (
        texts.mapInArrow(
            partial(_build_window_blocks, window=window, buckets=num_buckets),
            _BLOCK_SCHEMA,
        )
        .groupBy("bucket")
        .applyInArrow(_find_duplicate_occurrences, "id long, hash long")
        .groupBy(col("id").alias(temp_id_column))
        .agg(collect_list("hash").alias(temp_hashes_column))
    )
    # Null ids never match; salt their join key so they do not all land in one partition.
    join_key = coalesce(to_document_id(id_column), xxhash64(text_column))
    joined_df = documents.join(
        duplicates_df,
        (join_key == col(temp_id_column)) & col(id_column).isNotNull(),
        "left",
    )
    remove_spans_udf = make_batch_udf(
        partial(_remove_duplicate_spans_batch, window=window), _RESULT_SCHEMA
    )
    return with_struct_fields(
        joined_df, remove_spans_udf(text_of(text_column), temp_hashes_column)
    ).drop(temp_id_column, temp_hashes_column)


def rabin_karp(tokens: np.ndarray, window: int, base: int) -> np.ndarray:
    """Compute the polynomial hash of every token window, using prefix sums for constant time per window."""
    powers, inverse_powers = (
        np.full(len(tokens), factor, np.uint64).cumprod()
        for factor in (base, pow(base, -1, 2**64))
    )
    prefix_sums = np.zeros(len(tokens) + 1, np.uint64)
    np.cumsum(tokens * inverse_powers, out=prefix_sums[1:])
    return (prefix_sums[window:] - prefix_sums[:-window]) * powers[window - 1 :]


def _hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _hash_distinct_windows(text: bytes, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the content hash and bucket hash of each distinct window in a text."""
    tokens = _hash_words(text.split())
    hashes, first_indices = np.unique(
        rabin_karp(tokens, window, _HASH_BASE), return_index=True
    )
    return hashes, rabin_karp(tokens, window, _BUCKET_BASE)[first_indices]


def _has_earlier_owner(hashes: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the occurrences whose hash also appears under a smaller document id."""
    order = np.argsort(hashes)
    group_offsets = run_offsets(hashes[order])
    doc_ids = doc_ids[order]
    is_duplicate = np.empty(len(hashes), bool)
    is_duplicate[order] = doc_ids > np.repeat(
        np.minimum.reduceat(doc_ids, group_offsets[:-1]), np.diff(group_offsets)
    )
    return is_duplicate


def _build_window_blocks(
    batches: Iterator[pa.RecordBatch], window: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in text_slices(batch["text"], _TEXT_BYTES_PER_BATCH):
            window_hashes = [
                _hash_distinct_windows(text, window)
                for text in as_bytes(batch["text"][row_slice])
            ]
            doc_ids = np.repeat(
                batch["id"][row_slice].to_numpy(),
                [len(hashes) for hashes, _ in window_hashes],
            )
            hashes, bucket_hashes = map(
                np.concatenate, zip(*window_hashes, strict=True)
            )
            is_duplicate = _has_earlier_owner(hashes, doc_ids)
            # Known duplicates need no further comparison, so bucket them by document id to avoid skew.
            bucket_hashes[is_duplicate] = doc_ids[is_duplicate].view(
                np.uint64
            ) * np.uint64(_BUCKET_BASE)
            bucket_ids = ((bucket_hashes >> 24) % buckets).astype(np.int64)
            for flag in (False, True):
                if (mask := is_duplicate == flag).any():
                    yield _pack_blocks(
                        bucket_ids[mask], flag, doc_ids[mask], hashes[mask]
                    )


def _pack_blocks(
    buckets: np.ndarray,
    is_known_duplicate: bool,
    doc_ids: np.ndarray,
    hashes: np.ndarray,
) -> pa.RecordBatch:
    order = np.argsort(buckets, kind="stable")
    blocks = [order[start:end] for start, end in pairwise(run_offsets(buckets[order]))]
    compress = zstandard.ZstdCompressor(level=1).compress
    return pa.record_batch(
        {
            "bucket": [buckets[block[0]] for block in blocks],
            "settled": [is_known_duplicate] * len(blocks),
            "owners": [
                compress(np.diff(doc_ids[block], prepend=0).tobytes())
                for block in blocks
            ],
            "hashes": [hashes[block].tobytes() for block in blocks],
        }
    )


def _find_duplicate_occurrences(blocks: pa.Table) -> pa.Table:
    """Return the (id, hash) pairs in this bucket whose hash also appears in an earlier document."""
    decompress = zstandard.ZstdDecompressor().decompress
    doc_ids_by_block = [
        np.frombuffer(decompress(deltas), np.int64).cumsum()
        for deltas in blocks["owners"].to_pylist()
    ]
    doc_ids = np.concatenate(doc_ids_by_block)
    hashes = np.frombuffer(b"".join(blocks["hashes"].to_pylist()), np.uint64)
    is_known_duplicate = np.repeat(
        blocks["settled"].to_numpy(), list(map(len, doc_ids_by_block))
    )
    duplicate_indices = np.flatnonzero(
        is_known_duplicate | _has_earlier_owner(hashes, doc_ids)
    )
    duplicate_indices = duplicate_indices[np.argsort(doc_ids[duplicate_indices])]
    return pa.table(
        {
            "id": doc_ids[duplicate_indices],
            "hash": hashes[duplicate_indices].view(np.int64),
        }
    )


def _remove_duplicate_spans_batch(
    texts: pa.Array, repeats: pa.Array, window: int
) -> list[tuple]:
    return [
        _remove_duplicate_spans(*pair, window)
        for pair in zip(
            as_bytes(texts), repeats.to_numpy(zero_copy_only=False), strict=True
        )
    ]


def _remove_duplicate_spans(
    text: bytes, repeats: np.ndarray | None, window: int
) -> tuple:
    words = text.split()
    if repeats is None:
        return len(words), 0, [], text
    hashes = rabin_karp(_hash_words(words), window, _HASH_BASE)
    starts = np.flatnonzero(np.isin(hashes.view(np.int64), repeats))
    byte_values = np.frombuffer(text, np.uint8)
    removed_spans = merge_spans(
        text,
        (byte_values != 0x20) & ((byte_values < 0x09) | (byte_values > 0x0D)),
        starts,
        starts + window,
    )
    decoded_text = text.decode()
    boundaries = [
        0,
        *(offset for span in removed_spans for offset in (span.start, span.end)),
        len(decoded_text),
    ]
    kept_text = "".join(
        decoded_text[start:end]
        for start, end in zip(boundaries[::2], boundaries[1::2], strict=True)
    )
    return len(words), count_span_words(removed_spans), removed_spans, kept_text
