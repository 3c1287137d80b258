"""Time interval merging and point-in-interval joins.

Intervals and points are never compared pairwise within a key, which would be quadratic for a hot key.
Instead each span, the half-open interval [``start_second``, ``end_second``), is split into hour, minute and
second buckets called cells. A point falls in exactly three cells, so the range join becomes an equi-join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    timestamp_add,
    try_element_at,
    when,
)

from millwright.functions.columns import is_true
from millwright.functions.numbers import integer_divide
from millwright.operators.keyed import join_lookup
from millwright.operators.slices import SLICE, Slices, count_before, max_before

MAX_BROADCAST_CELLS = 2_000_000

_HOUR = 3600
_CELL_SECONDS = (_HOUR, 60, 1)
# Each end of a span can need up to 59 minute cells and 59 second cells.
_MAX_CELLS_AT_ENDS = 4 * 59


def assign_period_numbers(
    intervals_df: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    tie_break: Sequence[str] = (),
    gap_seconds: int = 0,
) -> DataFrame:
    """Sessionize intervals per key: those separated by at most ``gap_seconds`` share a ``period_no``.

    The ``tie_break`` columns distinguish intervals with the same start, so they can be distributed across slices.
    """
    slices = Slices.of(intervals_df, keys, [start, *tie_break])
    is_within_gap = col(start) <= timestamp_add(
        "SECOND", lit(gap_seconds), col("_reach")
    )
    flagged_df = slices.scan(intervals_df, _reach=max_before(end)).withColumn(
        "_opens", ~is_true(is_within_gap)
    )
    return (
        slices.scan(flagged_df, period_no=count_before(col("_opens")))
        .withColumn("period_no", col("period_no") + col("_opens").cast("int"))
        .drop("_reach", "_opens", SLICE)
    )


def join_min_covering_span(
    points_df: DataFrame,
    spans_df: DataFrame,
    keys: Sequence[str],
    second: Column,
    value_col: str,
) -> DataFrame:
    """Add the minimum ``value_col`` over the same-key spans that cover each point's ``second``, or null if none do.

    Cells are deduplicated, so an hour has at most 3,661 of them regardless of how many spans overlap. Each point
    needs one join row and three map lookups.
    """
    hourly_cells_df = (
        _split_into_cells(
            spans_df.select(*keys, "start_second", "end_second", value_col)
        )
        .groupBy(*keys, "_hour", "_cell")
        .agg(F.min(value_col).alias(value_col))
        .groupBy(*keys, "_hour")
        .agg(map_from_entries(collect_list(struct("_cell", value_col))).alias("_cells"))
    )
    return (
        join_lookup(
            points_df.withColumn("_hour", integer_divide(second, _HOUR)),
            _disable_broadcast_if_large(hourly_cells_df, spans_df),
            [*keys, "_hour"],
        )
        .withColumn(
            value_col,
            least(
                *[
                    try_element_at("_cells", cell_id)
                    for cell_id in _covering_cell_ids(second)
                ]
            ),
        )
        .select(*points_df.columns, value_col)
    )


def join_covering_spans(
    points_df: DataFrame, spans_df: DataFrame, keys: Sequence[str], second: Column
) -> DataFrame:
    """Join each point to every same-key span that covers it. The equi-join is exact and needs no post-filter."""
    point_cells_df = points_df.withColumns(
        {
            "_hour": integer_divide(second, _HOUR),
            "_cell": explode(array(_covering_cell_ids(second))),
        }
    )
    return point_cells_df.join(
        _disable_broadcast_if_large(_split_into_cells(spans_df), spans_df),
        [*keys, "_hour", "_cell"],
    ).drop("_hour", "_cell")


def _split_into_cells(spans_df: DataFrame) -> DataFrame:
    """Split spans into whole hours, then split the remainder into whole minutes and finally seconds."""
    start, end, block, is_whole = map(
        col, ("start_second", "end_second", "_block", "_is_whole")
    )
    segments_df = spans_df.where(start < end).withColumn("_is_whole", lit(False))
    for width in _CELL_SECONDS:
        blocks = when(
            ~is_whole,
            sequence(integer_divide(start, width), integer_divide(end - 1, width)),
        )
        clamped_bounds = {
            "start_second": greatest(start, block * width),
            "end_second": least(end, (block + 1) * width),
        }
        segments_df = segments_df.withColumn(
            "_block", explode_outer(blocks)
        ).withColumns(clamped_bounds)
        segments_df = segments_df.withColumn(
            "_is_whole", is_whole | (end - start == width)
        )
    cells_df = segments_df.withColumns(
        {"_hour": integer_divide(start, _HOUR), "_cell": _cell_id(start, end - start)}
    )
    return cells_df.drop("start_second", "end_second", "_block", "_is_whole")


def _disable_broadcast_if_large(cells_df: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Hint a sort-merge join if the cells may be too large to broadcast. Spark's size estimate ignores the explode."""
    duration = greatest(col("end_second") - col("start_second"), lit(0))
    max_cells = (
        spans_df.agg(
            F.sum(least(duration, integer_divide(duration, _HOUR) + _MAX_CELLS_AT_ENDS))
        ).first()[0]
        or 0
    )
    return cells_df if max_cells <= MAX_BROADCAST_CELLS else cells_df.hint("merge")


def _covering_cell_ids(second: Column) -> list[Column]:
    return [_cell_id(second - second % width, lit(width)) for width in _CELL_SECONDS]


def _cell_id(start: Column, width: Column) -> Column:
    """Return a cell id that is unique within its hour."""
    return width * _HOUR + start % _HOUR
