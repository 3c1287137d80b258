"""Near-duplicate detection using SimHash (Charikar, 2002) and meet-in-the-middle Hamming ball hashing.

Two fingerprints are within a Hamming radius if and only if their balls of half that radius intersect. Each distinct
fingerprint therefore emits every variant in its ball (2,081 for a radius of 4). The variants are shuffled, and
fingerprints that collide on a variant are verified and linked. Each is linked only to the hub, the fingerprint
nearest to that variant, which gives the same connected components as linking all pairs.

Variants are shuffled in compact form. The shuffle key is a variant's low-order bits (``head``), and one row
represents all of a fingerprint's variants with that head; the receiving task expands them. Skewed heads are extended
with more bits, up to the full variant, where the number of fingerprints per key is bounded by the ball size.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    lit,
    row_number,
    size,
    struct,
)

from millwright.functions.columns import all_of, alias_columns
from millwright.llm.arrays import as_bytes, bounded_slices, run_offsets
from millwright.llm.components import connected_components
from millwright.llm.frames import (
    make_batch_udf,
    identity_columns,
    text_of,
    temp_column_name,
)
from millwright.operators.keyed import join_lookup
from millwright.operators.unions import union_by_name
from millwright.scratch import materialize
from millwright.session import get_shuffle_partitions

BITS = 64
MAX_VARIANTS_PER_HEAD = 2_000_000

_SEED = 42
_HEAD_BITS = (16, 26, 40, BITS)
# A ball of half this radius already contains 43,745 variants per fingerprint.
_MAX_RADIUS = 6
_VARIANTS_PER_SORT = 100_000
_SHINGLES_PER_VOTE = 50_000


def compute_simhash(text: bytes, shingle: int) -> int:
    """Compute the signed 64-bit fingerprint: the bits set in over half of the word shingles' XXH64 hashes."""
    words = text.lower().split()
    shingles = zip(
        *(islice(words, start, None) for start in range(min(shingle, len(words)))),
        strict=False,
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), ">u8"
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_VOTE):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_VOTE].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle: int = 4,
    radius: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each input row's id, ``fingerprint`` and ``component_id``, the smallest id in its cluster.

    A cluster is a connected component of fingerprints linked at Hamming distance ``radius`` or less. A-Z are
    lowercased. A text shorter than ``shingle`` words is a single shingle; null, empty and blank texts share
    fingerprint 0 and form one cluster. Clustering uses only the text, so null and duplicate ids do not link rows.
    ``component_id`` is null if all of a cluster's ids are. Other columns are ignored; empty input gives empty output.
    """
    members_df, clusters_df = _cluster_documents(
        documents, shingle, radius, id_column, text_column
    )
    return members_df.join(clusters_df, "fingerprint").select(
        col("id").alias(id_column),
        "fingerprint",
        col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle: int = 4,
    radius: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate each ``near_duplicate_groups`` cluster to exactly one unchanged row, the one with the smallest id.

    Null ids sort last. A text hash breaks ties between equal ids; any remaining tie is broken arbitrarily.
    """
    _, clusters_df = _cluster_documents(
        documents, shingle, radius, id_column, text_column
    )
    canonical_column = temp_column_name()
    rank_column = temp_column_name()
    canonical_df = clusters_df.where(col("fingerprint") == col("root")).select(
        col("leader").alias(canonical_column)
    )
    identity = identity_columns(id_column, text_column)
    deduplicated_df = documents.join(
        canonical_df,
        all_of(
            key.eqNullSafe(col(canonical_column)[name])
            for name, key in identity.items()
        ),
    )
    # Dropping exact duplicates shuffles the texts again, so only do it if a canonical row has duplicates.
    if not canonical_df.where(col(canonical_column)["copies"] > 1).isEmpty():
        window = Window.partitionBy(canonical_column).orderBy(id_column)
        deduplicated_df = deduplicated_df.withColumn(
            rank_column, row_number().over(window)
        ).where(col(rank_column) == 1)
    return deduplicated_df.drop(canonical_column, rank_column)


def link_fingerprints(
    fingerprints_df: DataFrame, radius: int, max_variants: int = MAX_VARIANTS_PER_HEAD
) -> DataFrame:
    """Return distinct (``fingerprint``, ``hub``) edges within ``radius``, enough to connect all pairs within it.

    The ``fingerprint`` column of ``fingerprints_df`` must be unique. Each task expands at most ``max_variants``
    variants at a time, or one Hamming ball if that is larger.
    """
    if not 0 <= radius <= _MAX_RADIUS:
        raise ValueError(f"radius must be between 0 and {_MAX_RADIUS}")
    reach = (radius + 1) // 2
    keyed_df = fingerprints_df.select("fingerprint", lit(0).cast("long").alias("head"))
    prev_head_bits = 0
    collision_dfs = []
    for head_bits in _HEAD_BITS:
        keyed_df = _extend_heads(keyed_df, prev_head_bits, head_bits, reach)
        variant_counts_df = keyed_df.groupBy("head").agg(
            F.sum(_variant_count(head_bits, reach)).alias("variants")
        )
        skewed_keys_df = materialize(
            variant_counts_df.where(
                (col("variants") > max_variants) & lit(head_bits < BITS)
            ),
            "heads",
        )
        if skewed_keys_df.isEmpty():
            collision_dfs.append(_find_collisions(keyed_df, head_bits, reach))
            break
        collision_dfs.append(
            _find_collisions(
                keyed_df.join(skewed_keys_df, "head", "left_anti"), head_bits, reach
            )
        )
        keyed_df = keyed_df.join(skewed_keys_df, "head", "left_semi")
        prev_head_bits = head_bits
    return (
        union_by_name(collision_dfs)
        .distinct()
        .where(bit_count(col("fingerprint").bitwiseXOR(col("hub"))) <= radius)
    )


def _cluster_documents(
    documents: DataFrame, shingle: int, radius: int, id_column: str, text_column: str
) -> tuple[DataFrame, DataFrame]:
    """Return each row's identity and fingerprint, and each distinct fingerprint's cluster root and canonical row."""
    if shingle < 1:
        raise ValueError("shingle must be at least 1")
    simhash_udf = make_batch_udf(
        lambda texts: {
            "bits": [compute_simhash(text, shingle) for text in as_bytes(texts)]
        },
        "bits long",
    )
    columns = identity_columns(id_column, text_column) | {
        "fingerprint": simhash_udf(text_of(text_column))["bits"]
    }
    members_df = materialize(documents.select(*alias_columns(columns)), "fingerprints")
    sort_key = struct(
        col("id").isNull().alias("is_last"),
        "id",
        "digest",
        col("count").alias("copies"),
    )
    first_rows_df = (
        members_df.groupBy(*columns)
        .count()
        .groupBy("fingerprint")
        .agg(F.min(sort_key).alias("first"))
    )
    distinct_df = materialize(first_rows_df, "distinct-fingerprints")
    # The table is tiny compared with the variants it expands to, so file-based partitioning gives too few tasks.
    repartitioned_df = distinct_df.select("fingerprint").repartition(
        get_shuffle_partitions(documents.sparkSession), "fingerprint"
    )
    components_df = connected_components(
        link_fingerprints(repartitioned_df, radius)
    ).withColumnRenamed("node", "fingerprint")
    clustered_df = distinct_df.join(components_df, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    canonical_df = clustered_df.groupBy("root").agg(F.min("first").alias("leader"))
    return members_df, join_lookup(
        clustered_df.drop("first"), canonical_df, ["root"], "inner"
    )


def _low_bits_mask(num_bits: int) -> int:
    return -1 if num_bits == BITS else (1 << num_bits) - 1


def _generate_flip_masks(start: int, stop: int, max_flips: int) -> np.ndarray:
    """Return all masks with at most ``max_flips`` bits set in positions ``[start, stop)``."""
    bits = [1 << bit for bit in range(start, stop)]
    masks = [
        sum(subset)
        for num_flips in range(max_flips + 1)
        for subset in combinations(bits, num_flips)
    ]
    return np.array(masks, np.uint64).view(np.int64)


def _head_distance(head_bits: int) -> Column:
    return bit_count(
        col("fingerprint").bitwiseAND(_low_bits_mask(head_bits)).bitwiseXOR(col("head"))
    )


def _variant_count(head_bits: int, reach: int) -> Column:
    """Return the number of variants represented by a (``fingerprint``, ``head``) row."""
    counts = [
        sum(
            comb(BITS - head_bits, num_flips)
            for num_flips in range(reach - distance + 1)
        )
        for distance in range(reach + 1)
    ]
    return get(lit(counts), _head_distance(head_bits))


def _extend_heads(
    keyed_df: DataFrame, prev_head_bits: int, head_bits: int, reach: int
) -> DataFrame:
    """Extend each head to ``head_bits`` bits, emitting one row per value its variants take in the added bits."""
    masks_by_distance = array(
        *[
            lit(_generate_flip_masks(prev_head_bits, head_bits, reach - distance))
            for distance in range(reach + 1)
        ]
    )
    added_bits = col("fingerprint").bitwiseAND(
        _low_bits_mask(head_bits) ^ _low_bits_mask(prev_head_bits)
    )
    exploded_df = keyed_df.withColumn(
        "flip", explode(get(masks_by_distance, _head_distance(prev_head_bits)))
    )
    return exploded_df.select(
        "fingerprint",
        col("head").bitwiseOR(added_bits.bitwiseXOR(col("flip"))).alias("head"),
    )


def _find_collisions(keyed_df: DataFrame, head_bits: int, reach: int) -> DataFrame:
    return (
        keyed_df.repartition(get_shuffle_partitions(keyed_df.sparkSession), "head")
        .groupBy("head")
        .agg(
            collect_list("fingerprint").alias("members"),
            F.sum(_variant_count(head_bits, reach)).alias("variants"),
        )
        .where(size("members") > 1)
        .mapInArrow(
            partial(_find_batch_collisions, head_bits=head_bits, reach=reach),
            "fingerprint long, hub long",
        )
    )


def _find_batch_collisions(
    batches: Iterator[pa.RecordBatch], head_bits: int, reach: int
) -> Iterator[pa.RecordBatch]:
    tail_masks = [
        _generate_flip_masks(head_bits, BITS, reach - distance)
        for distance in range(reach + 1)
    ]
    for batch in batches:
        for row_slice in bounded_slices(
            batch["variants"].to_numpy(), _VARIANTS_PER_SORT
        ):
            members = batch["members"][row_slice]
            fingerprints = members.flatten().to_numpy()
            heads = np.repeat(
                batch["head"][row_slice].to_numpy(), members.value_lengths().to_numpy()
            )
            base_variants = heads | fingerprints & ~_low_bits_mask(head_bits)
            head_distances = _hamming_distance(base_variants, fingerprints)
            variants = [
                (base_variants[head_distances == distance, None] ^ masks).ravel()
                for distance, masks in enumerate(tail_masks)
            ]
            source_fingerprints = [
                np.repeat(fingerprints[head_distances == distance], len(masks))
                for distance, masks in enumerate(tail_masks)
            ]
            yield _pair_with_hubs(
                np.concatenate(variants), np.concatenate(source_fingerprints)
            )


def _pair_with_hubs(variants: np.ndarray, fingerprints: np.ndarray) -> pa.RecordBatch:
    """Pair fingerprints that share a variant with the one nearest to that variant, and deduplicate the pairs."""
    sort_indices = np.argsort(variants)
    group_sizes = np.diff(run_offsets(variants[sort_indices]))
    collision_indices = sort_indices[np.repeat(group_sizes > 1, group_sizes)]
    group_sizes = group_sizes[group_sizes > 1]
    variants = variants[collision_indices]
    fingerprints = fingerprints[collision_indices]
    fingerprints = fingerprints[
        np.lexsort((fingerprints, _hamming_distance(variants, fingerprints), variants))
    ]
    hubs = np.repeat(fingerprints[np.cumsum(group_sizes) - group_sizes], group_sizes)
    pairs = np.unique(
        np.column_stack([fingerprints, hubs])[fingerprints != hubs], axis=0
    )
    return pa.record_batch({"fingerprint": pairs[:, 0], "hub": pairs[:, 1]})


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))
