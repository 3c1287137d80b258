"""Trailing window aggregation and resampling for readings with whole-second timestamps.

Both operate on rows pre-aggregated by key and second, in time blocks that overlap by the lookback interval. This
keeps window partitions small, even for skewed keys.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    explode_outer,
    greatest,
    lag,
    lead,
    least,
    lit,
    sequence,
    when,
)

from millwright.functions.numbers import integer_divide
from millwright.operators.keyed import latest
from millwright.session import get_shuffle_partitions

AggregateFunction = Callable[[Column], Column]

SPAN_COLUMNS = ("_span", "_block")

_BLOCKS_PER_SPAN = 16
_BLOCK_SECONDS = 6 * 3600
_COMBINE = {
    F.min: least,
    F.max: greatest,
    F.sum: lambda left, right: coalesce(left + right, left, right),
}


def aggregate_trailing_window(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    length: int,
    measures: Mapping[str, tuple[AggregateFunction, Column]],
) -> DataFrame:
    """Return each row's keys, ``order`` columns and measures over the trailing ``length`` seconds, bounds inclusive.

    ``order`` is the time column in seconds, followed by any tie-breakers. The input should be pre-aggregated to a few
    rows per second. A measure pairs a column with ``F.sum``, ``F.min`` or ``F.max``, or with ``F.lag`` to get the
    previous row's value if that row is in the window.

    Spark would recompute a sliding frame for every row. Splitting time into blocks of ``length`` seconds instead makes
    each window a suffix of one block plus a prefix of the next, both of which are running aggregates (van Herk, 1992).
    """
    second = col(order[0])
    is_original = col("_ahead") == 0
    block_window = Window.partitionBy(*keys, *SPAN_COLUMNS)
    span_window = Window.partitionBy(*keys, "_span").orderBy("_block", *order)

    def aggregate_prefix(agg_func: AggregateFunction, value: Column) -> Column:
        if agg_func is lag:
            return when(
                second - lag(second).over(span_window) <= length,
                lag(value).over(span_window),
            )
        return agg_func(value).over(block_window.orderBy(second))

    def combine_with_suffix(
        prefix: Column, agg_func: AggregateFunction, value: Column
    ) -> Column:
        if agg_func is lag:
            return prefix
        previous_suffix = agg_func(when(~is_original, value)).over(
            block_window.orderBy(desc("_offset"))
        )
        return _COMBINE[agg_func](prefix, previous_suffix)

    exploded = (
        repartition_by_span(df, keys, order[0], length)
        .withColumns(
            {
                f"_head_{name}": aggregate_prefix(*measure)
                for name, measure in measures.items()
            }
        )
        .withColumn("_ahead", explode(lit([0, 1])))
        .withColumns(
            {"_block": col("_block") + col("_ahead"), "_offset": second % length}
        )
        .where(_span_of(col("_block")).eqNullSafe(col("_span")))
    )
    aggregates = [
        combine_with_suffix(col(f"_head_{name}"), *measure).alias(name)
        for name, measure in measures.items()
    ]
    return (
        exploded.select(*keys, *order, "_ahead", *aggregates)
        .where(is_original)
        .drop("_ahead")
    )


def repartition_by_span(
    df: DataFrame, keys: Sequence[str], time_col: str, length: int
) -> DataFrame:
    """Repartition by key and span (a run of consecutive ``length``-second blocks), and add ``SPAN_COLUMNS``.

    Only the last block of a span is duplicated, because the next span's lookback needs it. Input that already has
    the columns is returned unchanged, so windows partitioned by the keys and those columns share a shuffle with
    ``aggregate_trailing_window``.
    """
    if "_span" in df.columns:
        return df
    block = integer_divide(time_col, length)
    exploded = df.withColumn(
        "_span", explode_outer(sequence(_span_of(block), _span_of(block + 1)))
    )
    # The data expands after this shuffle, so partitions coalesced by shuffle size would be too large to sort.
    return exploded.repartition(
        get_shuffle_partitions(df.sparkSession), *keys, "_span"
    ).withColumn("_block", block)


def find_skewed_keys(
    df: DataFrame, keys: Sequence[str], time_col: str, length: int, max_rows: int
) -> DataFrame:
    """Return the keys with more than ``max_rows`` rows in any span's time range (see ``repartition_by_span``)."""
    span_counts = df.groupBy(*keys, _span_of(integer_divide(time_col, length))).count()
    return span_counts.where(col("count") > max_rows).select(*keys).distinct()


def forward_fill_on_grid(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tie_breaker: str,
    step: int,
    max_age: int,
) -> DataFrame:
    """Forward-fill each key's latest row to every ``grid_second`` (a multiple of ``step``).

    A row expires once it is ``max_age`` seconds old.
    """
    grid_time, block = col("_tick"), col("_block")
    aligned = df.withColumn("_tick", _next_multiple(col(time_col), step))
    latest_rows = latest(aligned, [*keys, "_tick"], [time_col, tie_breaker])
    expiry = col(time_col) + max_age
    superseded_at = lead(grid_time).over(
        Window.partitionBy(*keys, "_block").orderBy(grid_time)
    )
    return (
        _explode_into_blocks(
            latest_rows.where(grid_time < expiry), grid_time, expiry - 1
        )
        .withColumns(
            {
                "_from": greatest(
                    grid_time, _next_multiple(block * _BLOCK_SECONDS, step)
                ),
                "_until": least(superseded_at, expiry, (block + 1) * _BLOCK_SECONDS)
                - 1,
            }
        )
        .where(col("_from") <= col("_until"))
        .select(
            *df.columns,
            explode(sequence("_from", "_until", lit(step))).alias("grid_second"),
        )
    )


def _span_of(block: Column) -> Column:
    return integer_divide(block, _BLOCKS_PER_SPAN)


def _explode_into_blocks(
    df: DataFrame, first_second: Column, last_second: Column
) -> DataFrame:
    """Replicate each row into every block that its time range overlaps."""
    blocks = sequence(
        integer_divide(first_second, _BLOCK_SECONDS),
        integer_divide(last_second, _BLOCK_SECONDS),
    )
    return df.withColumn("_block", explode(blocks))


def _next_multiple(second: Column, step: int) -> Column:
    return integer_divide(second + (step - 1), step) * step
