"""Count keys, such as words or byte sequences, across a corpus and sum their weights per text.

The key table grows with the corpus, so it cannot be broadcast. A few hot keys account for most occurrences, so a
plain join would be large and skewed. Instead, a bounded number of the most frequent keys are broadcast and their
weights summed map-side. Only the remaining occurrences, which are rare by construction, are joined.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    log2,
    monotonically_increasing_id,
    octet_length,
)

from millwright.llm.arrays import filter_lists, run_offsets, sum_lists, text_slices
from millwright.llm.frames import make_batch_udf, with_struct_fields
from millwright.operators.unions import union_by_name
from millwright.scratch import materialize

# Together these cap the broadcast size of a lookup at about 50 MB.
MAX_FREQUENT_KEYS = 600_000
_MAX_FREQUENT_KEY_LENGTH = 64
_SLOT_BITS = 21

_KEYS_PER_PARTIAL_COUNT = 1_500_000
_KEYS_PER_SEARCH = 100_000
_GOLDEN_RATIO = 0x9E3779B97F4A7C15

KeyExtractor = Callable[[pa.Array], pa.ListArray]


@dataclass(frozen=True)
class Lookup:
    """A key extractor and its weight table. Keys are strings or non-negative 64-bit integers.

    ``known`` has the columns ``key``, ``count`` and one double per weight. ``weigh_unknown`` computes weights for a
    DataFrame of keys missing from ``known``; if omitted, those keys have zero weight.
    """

    keys_of: KeyExtractor
    known: DataFrame
    weigh_unknown: Callable[[DataFrame], DataFrame] | None = None

    @property
    def weights(self) -> list[str]:
        """The names of the weight columns."""
        return self.known.drop("key", "count").columns


def count_keys(texts: DataFrame, keys_of: KeyExtractor, key_type: str) -> DataFrame:
    """Return each ``key`` in the ``text`` column with its ``count``, pre-aggregating before the shuffle."""
    partial_counts_df = texts.select("text").mapInArrow(
        partial(_count_partition_keys, keys_of=keys_of), f"key {key_type}, count long"
    )
    return partial_counts_df.groupBy("key").agg(F.sum("count").alias("count"))


def sum_weights(
    texts: DataFrame, max_broadcast_keys: int = MAX_FREQUENT_KEYS, **lookups: Lookup
) -> DataFrame:
    """Return the id, the sum of each weight and the key count ``n_<lookup>`` for each row of ``id`` and ``text``."""
    broadcast = texts.sparkSession.sparkContext.broadcast
    frequent = {
        name: (
            lookup.keys_of,
            broadcast(_collect_frequent_keys(lookup.known, max_broadcast_keys)),
        )
        for name, lookup in lookups.items()
    }
    sum_fields = {f"n_{name}": "long" for name in lookups} | {
        weight: "double" for lookup in lookups.values() for weight in lookup.weights
    }
    rare_fields = {
        f"rare_{name}": f"array<{dict(lookup.known.dtypes)['key']}>"
        for name, lookup in lookups.items()
    }
    sum_udf = make_batch_udf(
        partial(_sum_frequent_weights, frequent=frequent),
        ", ".join(map(" ".join, (sum_fields | rare_fields).items())),
    )
    # Row ids are non-deterministic, but safe to use once materialized.
    indexed_df = with_struct_fields(texts, sum_udf("text")).withColumn(
        "row", monotonically_increasing_id()
    )
    partial_sums_df = materialize(
        indexed_df.select("row", "id", *sum_fields, *rare_fields), "partial-sums"
    )
    rare_weight_dfs = [
        _join_weights(
            partial_sums_df.select("row", explode(f"rare_{name}").alias("key")), lookup
        )
        for name, lookup in lookups.items()
    ]
    combined_df = union_by_name([partial_sums_df.drop(*rare_fields), *rare_weight_dfs])
    return (
        combined_df.groupBy("row")
        .agg(F.max("id").alias("id"), *[F.sum(name).alias(name) for name in sum_fields])
        .drop("row")
    )


def _count_partition_keys(
    batches: Iterator[pa.RecordBatch], keys_of: KeyExtractor
) -> Iterator[pa.RecordBatch]:
    def merge_counts(partial_counts: list[pa.Table]) -> list[pa.RecordBatch]:
        totals = (
            pa.concat_tables(partial_counts)
            .group_by("key", use_threads=False)
            .aggregate([("count", "sum")])
        )
        return (
            totals.select(["key", "count_sum"])
            .rename_columns(["key", "count"])
            .to_batches(100_000)
        )

    pending: list[pa.Table] = []
    for batch in batches:
        for row_slice in text_slices(batch["text"]):
            pending.append(_value_counts(keys_of(batch["text"][row_slice]).values))
            if sum(map(len, pending)) > _KEYS_PER_PARTIAL_COUNT:
                yield from merge_counts(pending)
                pending = []
    if pending:
        yield from merge_counts(pending)


def _value_counts(keys: pa.Array) -> pa.Table:
    if not pa.types.is_integer(keys.type):
        return pa.table(pc.value_counts(keys).flatten(), ["key", "count"])
    # For integers, sort-based counting is several times faster than hashing.
    sorted_keys = np.sort(keys.to_numpy())
    offsets = run_offsets(sorted_keys)
    return pa.table({"key": sorted_keys[offsets[:-1]], "count": np.diff(offsets)})


def _collect_frequent_keys(
    known_df: DataFrame, limit: int
) -> tuple[pa.Array, np.ndarray | None, dict[str, np.ndarray]]:
    """Collect up to ``limit`` sorted keys, a hash index for integer keys, and their weights padded with a final 0.

    To avoid a global sort, keys are bucketed by ``floor(log2(count))`` and the highest buckets that fit are selected.
    """
    short_keys_df = known_df.where(
        octet_length(col("key").cast("string")) <= _MAX_FREQUENT_KEY_LENGTH
    )
    count_bucket = floor(log2("count"))
    bucket_sizes = dict(short_keys_df.groupBy(count_bucket).count().collect())
    top_buckets = [
        cutoff
        for cutoff in bucket_sizes
        if sum(size for bucket, size in bucket_sizes.items() if bucket >= cutoff)
        <= limit
    ]
    table = short_keys_df.where(count_bucket.isin(top_buckets)).toArrow().sort_by("key")
    keys = table["key"].combine_chunks()
    hash_index = None
    if pa.types.is_integer(keys.type):
        count_order = np.argsort(table["count"].to_numpy())
        hash_index = np.full(1 << _SLOT_BITS, len(keys), np.int32)
        hash_index[_hash_to_slots(keys.to_numpy()[count_order])] = count_order
    return (
        keys,
        hash_index,
        {
            name: np.append(table[name].to_numpy(), 0.0)
            for name in known_df.drop("key", "count").columns
        },
    )


def _hash_to_slots(keys: np.ndarray) -> np.ndarray:
    hashes = keys.view(np.uint64) * np.uint64(_GOLDEN_RATIO)
    hashes >>= np.uint64(64 - _SLOT_BITS)
    return hashes.view(np.int64)


def _find_key_indices(
    query_keys: pa.Array, keys: pa.Array, hash_index: np.ndarray | None
) -> np.ndarray:
    """Return the index of each query key in ``keys``, or ``len(keys)`` if it is not found."""
    if hash_index is None:
        return pc.index_in(query_keys, keys).fill_null(len(keys)).to_numpy()
    padded_keys = np.append(keys.to_numpy(), -1)

    def search(queries: np.ndarray) -> np.ndarray:
        indices = hash_index.take(_hash_to_slots(queries))
        # On a hash collision the slot holds only the most frequent key. Fall back to binary search for misses.
        misses = np.flatnonzero(padded_keys.take(indices) != queries)
        insertion_points = np.searchsorted(padded_keys[:-1], queries[misses])
        indices[misses] = np.where(
            padded_keys[insertion_points] == queries[misses],
            insertion_points,
            len(keys),
        )
        return indices

    return np.concatenate(
        list(
            map(
                search,
                np.array_split(
                    query_keys.to_numpy(), len(query_keys) // _KEYS_PER_SEARCH + 1
                ),
            )
        )
    )


def _sum_frequent_weights(
    texts: pa.Array, frequent: dict[str, tuple[KeyExtractor, Broadcast]]
) -> dict:
    columns = {}
    for name, (keys_of, broadcast_table) in frequent.items():
        keys, (frequent_keys, hash_index, weights) = (
            keys_of(texts),
            broadcast_table.value,
        )
        indices = _find_key_indices(keys.values, frequent_keys, hash_index)
        columns[f"n_{name}"] = keys.value_lengths().cast(pa.int64())
        columns[f"rare_{name}"] = filter_lists(keys, indices == len(frequent_keys))
        columns |= {
            weight: sum_lists(keys, values[indices])
            for weight, values in weights.items()
        }
    return columns


def _join_weights(occurrences_df: DataFrame, lookup: Lookup) -> DataFrame:
    weights_df = lookup.known.drop("count")
    if lookup.weigh_unknown:
        unknown_keys_df = (
            occurrences_df.select("key")
            .distinct()
            .join(lookup.known, "key", "left_anti")
        )
        weights_df = weights_df.unionByName(lookup.weigh_unknown(unknown_keys_df))
    return occurrences_df.join(weights_df, "key").drop("key")
