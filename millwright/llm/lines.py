"""Line-level deduplication of boilerplate shared by many documents, such as menus, footers and licence notices.

The first pass builds two Bloom filters, for line keys seen once and seen twice. Each batch builds partial filters
that are merged per shard: a bit is seen twice if two partial filters set it or one set it twice. The second pass
shuffles only lines that match the seen-twice filter, to get exact document counts and select the first occurrence.

The filter has no false negatives. Its size is capped; a corpus that exceeds its capacity shuffles more false
positives but produces the same result.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    lit,
    octet_length,
    replace,
    size,
    sort_array,
    struct,
)

from millwright.functions.columns import alias_columns
from millwright.llm.arrays import as_bytes, to_list_array, text_slices
from millwright.llm.frames import (
    make_batch_udf,
    identity_columns,
    text_of,
    join_results,
)
from millwright.operators.keyed import join_lookup
from millwright.scratch import materialize
from millwright.session import get_shuffle_partitions

MAX_FILTER_BYTES = 128 << 20

_FILTER_BYTES_PER_LINE = 1
_NUM_HASHES = 3
_MAX_SHARD_BYTES = 1 << 20
_TEXT_BYTES_PER_PART = 16 << 20


@dataclass(frozen=True)
class _FilterShape:
    shards: int
    shard_bits: int

    def bits_of(self, keys: Iterable[bytes]) -> np.ndarray:
        """Return one row of bit indices per key, using double hashing."""
        hash_pairs = np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, keys)), "<u8"
        ).reshape(-1, 2)
        probes = hash_pairs[:, :1] + hash_pairs[:, 1:] * np.arange(
            _NUM_HASHES, dtype=np.uint64
        )
        return (probes % (self.shards * self.shard_bits)).astype(np.int64)

    def by_shard(self, bit_indices: np.ndarray) -> pa.ListArray:
        """Split sorted bit indices into one list per shard, relative to the start of the shard."""
        offsets = np.searchsorted(
            bit_indices, np.arange(self.shards + 1) * self.shard_bits
        )
        return to_list_array(offsets, (bit_indices % self.shard_bits).astype(np.int32))


def remove_repeated_lines(
    documents: DataFrame,
    min_documents: int = 10,
    keep_first: bool = True,
    max_filter_bytes: int = MAX_FILTER_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop lines whose key occurs in at least ``min_documents`` rows.

    Lines are split on ``\\n``. The key is the line with whitespace trimmed and A-Z lowercased; blank lines are
    always kept. ``keep_first`` preserves each key's first occurrence in the document with the smallest id.

    Adds or replaces ``n_lines``, ``n_dropped``, ``dropped_lines`` (zero-based) and ``kept_text``. A null or empty
    text counts as one blank line. Duplicate rows count as separate documents and get the same result. Null ids
    sort last, and a text hash breaks ties between equal ids. Empty input gives empty output.
    """
    if min_documents < 2:
        raise ValueError("min_documents must be at least 2")
    identity = identity_columns(id_column, text_column)
    texts_df = documents.select(
        *alias_columns(identity), text_of(text_column).alias("text")
    )
    candidates_df = materialize(
        find_duplicate_candidates(texts_df, max_filter_bytes), "suspected-lines"
    )

    sort_key = struct(col("id").isNull().alias("is_last"), "id", "digest")
    duplicate_keys_df = (
        candidates_df.groupBy("key")
        .agg(count("*").alias("documents"), F.min(sort_key).alias("first"))
        .where(col("documents") >= min_documents)
    )
    keep_count = (lit(keep_first) & (sort_key == col("first"))).cast("int")
    dropped_lines_df = (
        join_lookup(candidates_df, duplicate_keys_df, ["key"], "inner")
        .select(
            *identity,
            explode(F.slice("lines", keep_count + 1, size("lines"))).alias("line")
        )
        .groupBy(*identity)
        .agg(sort_array(collect_set("line")).alias("lines"))
    )
    return join_results(
        documents,
        identity,
        dropped_lines_df,
        lambda result: _remove_lines(text_of(text_column), result["lines"]),
    )


def find_duplicate_candidates(
    texts_df: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return each possibly duplicated ``key`` and its ``lines`` for every row of ``id``, ``digest`` and ``text``."""
    shape = _compute_filter_shape(texts_df, max_filter_bytes)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _merge_shard(batches, shape)

    shards = (
        texts_df.select("text")
        .mapInArrow(
            partial(_build_partial_filters, shape=shape),
            "shard long, once array<int>, twice array<int>",
        )
        .where(size("once") > 0)
        .groupBy("shard")
        .applyInArrow(merge, "shard long, twice binary")
        .toArrow()
    )
    seen_twice = np.zeros((shape.shards, shape.shard_bits // 8), np.uint8)
    for shard, bitmap in zip(shards["shard"].to_pylist(), shards["twice"], strict=True):
        seen_twice[shard] = np.frombuffer(bitmap.as_buffer(), np.uint8)
    probe = partial(
        _probe_filter,
        shape=shape,
        seen_twice=texts_df.sparkSession.sparkContext.broadcast(seen_twice.ravel()),
    )
    return texts_df.mapInArrow(
        probe, "id long, digest long, key binary, lines array<int>"
    )


def _compute_filter_shape(texts_df: DataFrame, max_bytes: int) -> _FilterShape:
    line_count = octet_length("text") - octet_length(replace("text", lit("\n"))) + 1
    filter_bytes = min(
        (texts_df.agg(F.sum(line_count)).first()[0] or 0) * _FILTER_BYTES_PER_LINE,
        max_bytes,
    )
    num_shards = max(
        1,
        min(
            filter_bytes,
            max(
                4 * get_shuffle_partitions(texts_df.sparkSession),
                filter_bytes // _MAX_SHARD_BYTES,
            ),
        ),
    )
    return _FilterShape(num_shards, 8 * max(1, filter_bytes // num_shards))


def _line_keys(text: bytes) -> Iterator[bytes]:
    return map(bytes.strip, text.lower().split(b"\n"))


def _build_partial_filters(
    batches: Iterator[pa.RecordBatch], shape: _FilterShape
) -> Iterator[pa.RecordBatch]:
    """Yield both filters per batch as sparse lists of set bits, so their size is bounded by the batch size."""
    for batch in batches:
        for row_slice in text_slices(batch["text"], _TEXT_BYTES_PER_PART):
            keys = (
                key
                for text in as_bytes(batch["text"][row_slice])
                for key in set(_line_keys(text))
                if key
            )
            bit_indices, counts = np.unique(shape.bits_of(keys), return_counts=True)
            filters = {
                "once": shape.by_shard(bit_indices),
                "twice": shape.by_shard(bit_indices[counts > 1]),
            }
            yield pa.record_batch({"shard": np.arange(shape.shards), **filters})


def _merge_shard(
    batches: Iterator[pa.RecordBatch], shape: _FilterShape
) -> pa.RecordBatch:
    seen_once, seen_twice = np.zeros((2, shape.shard_bits), bool)
    for batch in batches:
        bit_indices, counts = np.unique(
            batch["once"].flatten().to_numpy(), return_counts=True
        )
        seen_twice[bit_indices] |= seen_once[bit_indices] | (counts > 1)
        seen_twice[batch["twice"].flatten().to_numpy()] = True
        seen_once[bit_indices] = True
    return pa.record_batch(
        {
            "shard": batch["shard"][:1],
            "twice": [np.packbits(seen_twice, bitorder="little").tobytes()],
        }
    )


def _probe_filter(
    batches: Iterator[pa.RecordBatch], shape: _FilterShape, seen_twice: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in text_slices(batch["text"]):
            line_numbers = defaultdict(list)
            for row_index, text in enumerate(
                as_bytes(batch["text"][row_slice]), row_slice.start
            ):
                for line_number, key in enumerate(_line_keys(text)):
                    if key:
                        line_numbers[row_index, key].append(line_number)
            keys = [key for _, key in line_numbers]
            bit_indices = shape.bits_of(keys)
            yield (
                batch.select(["id", "digest"])
                .take(
                    pa.array([row_index for row_index, _ in line_numbers], pa.int32())
                )
                .append_column("key", pa.array(keys, pa.binary()))
                .append_column(
                    "lines", pa.array(list(line_numbers.values()), pa.list_(pa.int32()))
                )
                .filter(
                    (seen_twice.value[bit_indices >> 3] >> (bit_indices & 7) & 1).all(
                        axis=1
                    )
                )
            )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def drop_lines(text: bytes, indices: list[int]) -> tuple:
        lines = text.split(b"\n")
        drop_indices = set(indices)
        kept_text = b"\n".join(
            line for index, line in enumerate(lines) if index not in drop_indices
        )
        return len(lines), len(indices), indices, kept_text

    def drop_lines_batch(texts: pa.Array, index_lists: pa.Array) -> list[tuple]:
        return [
            drop_lines(text, indices or [])
            for text, indices in zip(
                as_bytes(texts), index_lists.to_pylist(), strict=True
            )
        ]

    schema = "n_lines long, n_dropped long, dropped_lines array<int>, kept_text string"
    return make_batch_udf(drop_lines_batch, schema)(text, line_numbers)
