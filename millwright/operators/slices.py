"""Skew-resistant running aggregates and lag/lead values over ordered groups of any size.

A window partitioned by equipment sorts all rows of a hot key in one task, and an unpartitioned window sorts
the entire feed in one. ``Slices`` instead range-partitions rows by sort key (keys, then order columns) into balanced
slices, using sampled boundaries. Windows run within a slice, and the few groups that cross a boundary are joined to
one summary row of their other slices. Sampling only affects load balancing, never results.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    from_json,
    get,
    greatest,
    lag,
    last,
    lit,
    max_by,
    min_by,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from millwright.functions.columns import ColumnOrName, all_of, as_column, is_true
from millwright.session import get_shuffle_partitions

SLICE = "_slice"
# Config key for the minimum target rows per slice, since each boundary adds a fixed overhead.
MIN_SLICE_ROWS_SETTING = "spark.millwright.minSliceRows"

# Caps the size of the sample, the boundary list and the broadcast summaries, regardless of data volume.
MAX_SLICES = 65_536
_SLICES_PER_TASK = 4
_SAMPLES_PER_SLICE = 16


def _min_slice_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MIN_SLICE_ROWS_SETTING, "2000"))


def _slice_count(spark: SparkSession, row_count: int) -> int:
    return min(
        get_shuffle_partitions(spark) * _SLICES_PER_TASK,
        row_count // _min_slice_rows(spark),
        MAX_SLICES,
    )


def _rows_per_candidate(spark: SparkSession) -> int:
    return max(_min_slice_rows(spark) // _SAMPLES_PER_SLICE, 1)


def is_boundary_candidate(spark: SparkSession, sort_key: Column) -> Column:
    """Hash-sample sort keys at the rate required for minimum-size slices, so no row count is needed."""
    return xxhash64(sort_key) % _rows_per_candidate(spark) == 0


def _preceding_frame(window: WindowSpec, order: Sequence[str]) -> WindowSpec:
    return window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)


def _following_frame(window: WindowSpec, order: Sequence[str]) -> WindowSpec:
    # Spark recomputes an UNBOUNDED FOLLOWING frame for every row; reversing the sort makes it incremental.
    return window.orderBy(*map(desc, order)).rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec, order: Sequence[str]) -> WindowSpec:
    return window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


@dataclass(frozen=True)
class RunningAggregate:
    """A window aggregate that can be computed by combining partial aggregates from a group's slices."""

    value: Column
    frame: Callable[[WindowSpec, Sequence[str]], WindowSpec]
    # Aggregates values or slice summaries that are already sorted.
    fold: Callable[[Column], Column]
    # Combines the result from the row's own slice with the result from the other slices.
    combine: Callable[[Column, Column], Column]
    # Selects a slice's summary by sort key, for order-dependent aggregates.
    pick: Callable[[Column, Column], Column] | None = None

    def summary(self, sort_key: Column) -> Column:
        """Aggregate the unsorted rows of one slice."""
        if self.pick is None:
            return self.fold(self.value)
        return self.pick(self.value, when(self.value.isNotNull(), sort_key))


def _null_safe_add(own: Column, others: Column) -> Column:
    return coalesce(own, lit(0)) + coalesce(others, lit(0))


def _last_non_null(value: Column) -> Column:
    return last(value, ignorenulls=True)


def sum_before(value: ColumnOrName) -> RunningAggregate:
    """Sum ``value`` over the group's preceding rows, defaulting to 0."""
    return RunningAggregate(as_column(value), _preceding_frame, F.sum, _null_safe_add)


def sum_after(value: ColumnOrName) -> RunningAggregate:
    """Sum ``value`` over the group's following rows, defaulting to 0."""
    return RunningAggregate(as_column(value), _following_frame, F.sum, _null_safe_add)


def group_sum(value: ColumnOrName) -> RunningAggregate:
    """Sum ``value`` over all rows in the group."""
    return RunningAggregate(
        as_column(value),
        _unbounded_frame,
        F.sum,
        lambda own, total: coalesce(total, own),
    )


def count_before(condition: Column | None = None) -> RunningAggregate:
    """Count the preceding rows that match ``condition``. With no condition, this is the zero-based row index."""
    return sum_before(lit(1) if condition is None else condition.cast("int"))


def max_before(value: ColumnOrName) -> RunningAggregate:
    """Take the maximum value over the group's preceding rows."""
    return RunningAggregate(as_column(value), _preceding_frame, F.max, greatest)


def last_before(value: ColumnOrName) -> RunningAggregate:
    """Take the last non-null value from the group's preceding rows."""
    return RunningAggregate(
        as_column(value), _preceding_frame, _last_non_null, coalesce, max_by
    )


def first_after(value: ColumnOrName) -> RunningAggregate:
    """Take the first non-null value from the group's following rows."""
    return RunningAggregate(
        as_column(value), _following_frame, _last_non_null, coalesce, min_by
    )


@dataclass(frozen=True)
class Slices:
    """A balanced range partitioning, reusable for any DataFrame with the same key and order columns."""

    keys: tuple[str, ...]
    order: tuple[str, ...]
    cut_schema: StructType
    # Sorted lower boundaries of the slices, stored as JSON to avoid a round trip through Python types.
    cuts: Sequence[str] = ()
    # Whether the sample suggests that a single sort key has more rows than the target slice size.
    has_hot_ties: bool = False

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        at_most: int | None = None,
        candidates_df: DataFrame | None = None,
    ) -> "Slices":
        """Compute slice boundaries from a sample of ``rows``, which may be a cheaper proxy for the data to be scanned.

        Keys and order together should be unique, since tied rows always share a slice. ``at_most`` is a
        tight upper bound on the row count and avoids a count. ``candidates_df`` holds the sort keys selected by
        ``is_boundary_candidate`` in an earlier pass, and avoids rereading ``rows`` for the sample.
        """
        sort_keys_df = rows.select(*keys, *order)
        row_count = sort_keys_df.count() if at_most is None else at_most
        slice_count = _slice_count(rows.sparkSession, row_count)
        if slice_count < 2:
            return cls(tuple(keys), tuple(order), sort_keys_df.schema)
        samples_per_slice = min(_SAMPLES_PER_SLICE, row_count // slice_count)
        source_df, weight = (
            (sort_keys_df, 1)
            if candidates_df is None
            else (candidates_df, _rows_per_candidate(rows.sparkSession))
        )
        sample_df = source_df.sample(
            slice_count * samples_per_slice * weight / row_count, seed=0
        )
        sorted_sample = sort_array(collect_list(struct(*keys, *order)))
        boundaries = F.filter(
            sorted_sample, lambda _, index: (index + 1) % samples_per_slice == 0
        )
        duplicate_boundaries = F.filter(
            "cuts", lambda boundary, index: boundary == get("cuts", index - 1)
        )
        boundaries_json = transform("cuts", lambda boundary: to_json(boundary))
        boundaries_df = sample_df.agg(boundaries.alias("cuts")).select(
            boundaries_json, size(duplicate_boundaries) > 0
        )
        return cls(
            tuple(keys), tuple(order), sort_keys_df.schema, *boundaries_df.first()
        )

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add the ``SLICE`` column: the number of boundaries at or before the row, found by binary search.

        An existing ``SLICE`` column is reused, so consecutive scans share one shuffle.
        """
        if SLICE in rows.columns:
            return rows
        search_df = rows.withColumns(
            {"_position": struct(*self.keys, *self.order), "_node": lit(0)}
        )
        node = col("_node")
        for height in reversed(range(len(self.cuts).bit_length())):
            # Each step embeds only its own level of the search tree, so each boundary appears once in the plan.
            level = _boundaries_literal(
                self.cuts[2**height - 1 :: 2 ** (height + 1)], self.cut_schema
            )
            is_at_or_after = is_true(get(level, node) <= col("_position"))
            search_df = search_df.withColumn(
                "_node", node * 2 + is_at_or_after.cast("int")
            )
        # The explode blocks predicate pushdown, so the optimizer does not inline the whole search into each filter.
        return search_df.withColumn(SLICE, explode(array(node))).drop(
            "_position", "_node"
        )

    def scan(self, rows: DataFrame, **measures: RunningAggregate) -> DataFrame:
        """Add one column per measure. ``rows`` is evaluated twice, so it must be deterministic."""
        rows = self.assign(rows)
        partition_cols = [*self.keys, SLICE]
        window = Window.partitionBy(*partition_cols)
        local_aggs = {
            name: m.fold(m.value).over(m.frame(window, self.order))
            for name, m in measures.items()
        }
        if not self.cuts:
            return rows.withColumns(
                {
                    name: m.combine(local_aggs[name], lit(None))
                    for name, m in measures.items()
                }
            )
        join_condition = all_of(
            col(name).eqNullSafe(col(f"_carried.{name}")) for name in partition_cols
        )
        return (
            rows.withColumns(local_aggs)
            .join(broadcast(self._carried(rows, measures)), join_condition, "left")
            .withColumns(
                {
                    name: m.combine(col(name), col(f"_carried.{name}"))
                    for name, m in measures.items()
                }
            )
            .drop("_carried")
        )

    def thin_out(self, rows: DataFrame) -> DataFrame:
        """Drop exact duplicates, at the cost of an extra shuffle, only if a hot sort key would skew its slice."""
        return rows.distinct() if self.has_hot_ties else rows

    def first_of_ties(self, rows: DataFrame) -> DataFrame:
        """Deduplicate by key and order columns, reusing the shuffle and sort of an adjacent ``scan``."""
        sort_key = struct(*self.order)
        is_tie = (
            lag(sort_key)
            .over(Window.partitionBy(*self.keys, SLICE).orderBy(*self.order))
            .eqNullSafe(sort_key)
        )
        return (
            self.assign(rows)
            .withColumn("_is_tie", is_tie)
            .where(~col("_is_tie"))
            .drop("_is_tie")
        )

    def _carried(
        self, rows: DataFrame, measures: dict[str, RunningAggregate]
    ) -> DataFrame:
        """Compute cross-slice aggregates. At most two groups per slice cross a boundary, so the result is small."""
        if self.keys:
            boundary_keys = _boundaries_literal(
                self.cuts, self.cut_schema[: len(self.keys)]
            )
            adjacent_keys = F.slice(boundary_keys, greatest(col(SLICE), lit(1)), 2)
            rows = rows.where(array_contains(adjacent_keys, struct(*self.keys)))
        sort_key = struct(*self.order)
        summaries_df = rows.groupBy(*self.keys, SLICE).agg(
            *[m.summary(sort_key).alias(n) for n, m in measures.items()]
        )
        # With no keys, partition by a constant to suppress the unpartitioned-window warning: there is one row per slice.
        window = Window.partitionBy(*(self.keys or [col(SLICE) >= 0]))
        cross_slice_aggs = [
            m.fold(col(name)).over(m.frame(window, [SLICE])).alias(name)
            for name, m in measures.items()
        ]
        return summaries_df.select(
            struct(*self.keys, SLICE, *cross_slice_aggs).alias("_carried")
        )


def _boundaries_literal(boundaries: Sequence[str], schema: StructType) -> Column:
    return from_json(lit(f"[{','.join(boundaries)}]"), ArrayType(schema))


def assign_row_numbers(
    rows: DataFrame,
    order: Sequence[str],
    output_col: str,
    first: int = 1,
    at_most: int | None = None,
    candidates_df: DataFrame | None = None,
) -> DataFrame:
    """Number all rows consecutively from ``first`` in the given order, without a single-partition sort."""
    numbered_df = Slices.of(rows, [], order, at_most, candidates_df).scan(
        rows, **{output_col: count_before()}
    )
    return numbered_df.withColumn(output_col, col(output_col) + first).drop(SLICE)
