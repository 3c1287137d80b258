"""Deduplication by key and lookup joins."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, min_by, struct, xxhash64


def latest(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row per key when sorted by ``order``, with nulls first.

    Uses an aggregate instead of a window, so a hot key is reduced to one row per task before the shuffle.
    """
    return _deduplicate_by_key(rows, keys, order, max_by)


def get_first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key when sorted by ``order``."""
    return _deduplicate_by_key(rows, keys, order, min_by)


def _deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    payload = struct(*[name for name in rows.columns if name not in keys])
    return (
        rows.groupBy(*keys)
        .agg(agg_fn(payload, struct(*order)).alias("chosen"))
        .select(*keys, "chosen.*")
    )


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join potentially skewed rows to a lookup table with few rows per key.

    Spark broadcasts the lookup table if it is small enough. Otherwise adaptive query execution (AQE) splits skewed
    partitions, unless the join shares its partitioning with an adjacent aggregate or window, in which case they
    all run in one task per key. Adding a hash of the keys as an extra join key gives the join its own shuffle.
    """
    dtypes = dict(lookup_df.dtypes)
    key_hash = xxhash64(*[col(key).try_cast(dtypes[key]) for key in keys])
    left_df, right_df = (
        df.withColumn("_key_hash", key_hash) for df in (rows, lookup_df)
    )
    return left_df.join(right_df, ["_key_hash", *keys], how).drop("_key_hash")
