"""Find maximal runs of consecutive rows (gaps and islands), for groups and runs of any length."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lag, posexplode, struct, when

from millwright.functions.columns import is_true
from millwright.operators.slices import SLICE, Slices

ContinuationPredicate = Callable[[Column, Column], Column]


def find_runs(
    df: DataFrame,
    slices: Slices,
    value_cols: Sequence[str],
    continues_run: ContinuationPredicate,
    carry: Sequence[str] = (),
    min_length: int = 1,
) -> DataFrame:
    """Return the keys, ``track_no``, ``length``, ``first`` and ``last`` row of each run of at least ``min_length`` rows.

    The ``value_cols`` must share a type. Each is indexed by ``track_no`` and searched independently, ignoring nulls.
    ``continues_run(earlier, later)`` tests whether two adjacent values belong to the same run. ``first`` and ``last``
    are structs of the order columns, the searched column's ``value`` and the ``carry`` columns.
    """
    keys = [*slices.keys, "track_no"]
    boundaries_df = _find_run_boundaries(
        slices.assign(df), slices, value_cols, continues_run, carry
    )
    if min_length > 1:
        boundaries_df = boundaries_df.where(
            ~(col("opens") & col("closes")) | col("at_edge")
        )
    segments_df = _pair_run_boundaries(boundaries_df, keys).where(
        col("at_edge") | (col("length") >= min_length)
    )
    return _merge_runs_across_slices(segments_df, keys, continues_run).where(
        col("length") >= min_length
    )


def _find_run_boundaries(
    df: DataFrame,
    slices: Slices,
    value_cols: Sequence[str],
    continues_run: ContinuationPredicate,
    carry: Sequence[str],
) -> DataFrame:
    """Return the values that start or end a run within their slice. All ``value_cols`` share a single sort."""
    # Use SQL because the Python API does not support IGNORE NULLS for lag and lead.
    window = f"PARTITION BY {', '.join([*slices.keys, SLICE])} ORDER BY {', '.join(slices.order)}"
    lag_lead_exprs = [
        f"struct({name} AS value, count({name}) OVER ({window} ROWS UNBOUNDED PRECEDING) AS row_no, "
        f"lag({name}) IGNORE NULLS OVER ({window}) AS earlier, lead({name}) IGNORE NULLS OVER ({window}) AS later)"
        for name in value_cols
    ]
    value, prev_value, next_value = (
        col(f"track.{field}") for field in ("value", "earlier", "later")
    )
    return (
        df.withColumn("_tracks", expr(f"array({', '.join(lag_lead_exprs)})"))
        .select("*", posexplode("_tracks").alias("track_no", "track"))
        .where(value.isNotNull())
        .select(
            *slices.keys,
            SLICE,
            "track_no",
            "track.row_no",
            struct(*slices.order, value, *carry).alias("row"),
            (prev_value.isNull() | ~is_true(continues_run(prev_value, value))).alias(
                "opens"
            ),
            (next_value.isNull() | ~is_true(continues_run(value, next_value))).alias(
                "closes"
            ),
            (prev_value.isNull() | next_value.isNull()).alias("at_edge"),
        )
        .where(col("opens") | col("closes"))
    )


def _pair_run_boundaries(boundaries_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pair run starts with their ends, returning one row per run segment within a slice."""
    window = Window.partitionBy(*keys, SLICE).orderBy("row_no")
    boundary = struct("row_no", "row", "at_edge")
    return (
        boundaries_df.withColumn(
            "opening",
            when(col("opens"), boundary).otherwise(lag(boundary).over(window)),
        )
        .where(col("closes"))
        .select(
            *keys,
            SLICE,
            col("opening.row_no").alias("first_no"),
            col("opening.row").alias("first"),
            col("row").alias("last"),
            (col("row_no") - col("opening.row_no") + 1).alias("length"),
            (col("at_edge") | col("opening.at_edge")).alias("at_edge"),
        )
    )


def _merge_runs_across_slices(
    segments_df: DataFrame, keys: Sequence[str], continues_run: ContinuationPredicate
) -> DataFrame:
    """Merge segments into runs. Each slice's two edge segments are partitioned by key; the rest also by slice."""
    window = Window.partitionBy(*keys, "inner_slice").orderBy(SLICE, "first_no")
    is_continuation = (col("first_no") == 1) & is_true(
        continues_run(lag("last.value").over(window), col("first.value"))
    )
    return (
        segments_df.withColumn("inner_slice", when(~col("at_edge"), col(SLICE)))
        .withColumn("goes_on", is_continuation)
        .withColumn("run_no", count_if(~col("goes_on")).over(window))
        .groupBy(*keys, "inner_slice", "run_no")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("length").alias("length"),
        )
        .drop("inner_slice", "run_no")
    )
