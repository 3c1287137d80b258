"""Split a feed into consecutive batches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from millwright.operators.slices import assign_row_numbers

# Row limit for Spark's top-k strategy, which keeps a heap per task and merges the heaps in a single task.
_MAX_TOP_ROWS = 10_000


def take_first_rows(df: DataFrame, order: str, num_rows: int) -> DataFrame:
    """Return the first ``num_rows`` rows ordered by a unique column, using a range filter that can be pushed down."""
    sort_keys_df = df.select(order)
    if num_rows <= _MAX_TOP_ROWS:
        first_keys_df = sort_keys_df.orderBy(order).limit(num_rows)
    else:
        first_keys_df = assign_row_numbers(sort_keys_df, [order], "row_no").where(
            col("row_no") <= num_rows
        )
    return df.where(col(order) <= lit(first_keys_df.agg(F.max(order)).first()[0]))


def split_into_ranges(
    df: DataFrame, order: str, num_ranges: int
) -> dict[int, DataFrame]:
    """Split ``df`` into at most ``num_ranges`` equal-width ranges of a non-null integer column, keyed by upper bound.

    Each range is an inclusive filter that is pushed down to the scan, so only files containing its rows are read.
    """
    if num_ranges < 1:
        raise ValueError("There must be at least one part")
    low, high = df.agg(F.min(order), F.max(order)).first()
    if low is None:
        return {}
    ends = sorted(
        {low + (high - low) * i // num_ranges for i in range(1, num_ranges + 1)}
    )
    starts = [low, *(end + 1 for end in ends[:-1])]
    return {
        end: df.where(col(order).between(start, end))
        for start, end in zip(starts, ends, strict=True)
    }
