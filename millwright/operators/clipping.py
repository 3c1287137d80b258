"""Executor-side summary statistics and sigma clipping for blocks of a sorted histogram."""

import math
import sys
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Summary(NamedTuple):
    """Summary statistics. ``squares`` sums the squared deviations from the mean, in units of ``_scale_factor``."""

    size: float
    lowest: float
    highest: float
    mean: float
    squares: float


def cut_blocks(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str], block_size: int
) -> Iterator[pa.RecordBatch]:
    """Pack sorted histogram rows into single-key blocks of ``value_list``, ``count_list`` and their ``Summary``."""
    for batch in batches:
        for start in range(0, len(batch), block_size):
            groups = pa.table(batch.slice(start, block_size)).group_by(
                keys, use_threads=False
            )
            blocks = groups.aggregate([("value", "list"), ("count", "list")])
            pairs = zip(blocks["value_list"], blocks["count_list"], strict=True)
            summaries = np.array(
                [
                    _merge_summaries(_summarise_values(values, counts))
                    for values, counts in pairs
                ]
            )
            columns = {
                name: blocks[name] for name in (*keys, "value_list", "count_list")
            }
            yield from pa.table(
                columns | dict(zip(Summary._fields, summaries.T, strict=True))
            ).to_batches()


def clip_blocks(
    blocks: pa.Table, sigmas: float, max_passes: int, schema: pa.Schema
) -> pa.Table:
    """Sigma-clip a group until it converges, reaches ``max_passes`` or a bound falls inside a summary-only block.

    Every block holds the group's state, which retains values from ``lower`` to ``upper``. Returns the next state.
    """
    state = {
        name: blocks[name][0].as_py()
        for name in schema.names
        if name in blocks.column_names
    }
    lower = state["lower"]
    upper = state["upper"]
    num_passes = state["rounds"]
    summaries = _summarise_blocks(blocks)
    while True:
        partials = Summary(*summaries)
        summaries = summaries[
            :, (partials.highest >= lower) & (partials.lowest <= upper)
        ]
        if not summaries.size:
            return schema.empty_table()
        stats = _merge_summaries(summaries)
        if stats.lowest < lower or stats.highest > upper:
            state |= {"lower": lower, "upper": upper, "settled": False}
            break
        scale = float(_scale_factor(stats.lowest, stats.highest))
        scaled_stddev = math.sqrt(stats.squares / max(stats.size - 1, 1))
        clip_lower, clip_upper = (
            _clip_bound(stats.mean / scale, sign * sigmas * scaled_stddev) * scale
            for sign in (-1, 1)
        )
        if num_passes == max_passes or (
            clip_lower <= stats.lowest and stats.highest <= clip_upper
        ):
            state |= {
                "kept_count": int(stats.size),
                "baseline_mean": stats.mean,
                "settled": True,
            }
            state["baseline_stddev"] = scaled_stddev * scale if stats.size > 1 else None
            break
        lower = max(stats.lowest, clip_lower)
        upper = min(stats.highest, clip_upper)
        num_passes = num_passes + 1
    return pa.Table.from_pylist([state | {"rounds": num_passes}], schema)


def _summarise_blocks(blocks: pa.Table) -> np.ndarray:
    """Return summaries as matrix columns: one per value for blocks with values, and one per summary-only block."""
    summary_only_blocks = blocks.filter(blocks["value_list"].is_null())
    pairs = zip(blocks["value_list"], blocks["count_list"], strict=True)
    value_summaries = [
        _summarise_values(values, counts) for values, counts in pairs if values.is_valid
    ]
    return np.hstack(
        [
            np.stack(
                [summary_only_blocks[name].to_numpy() for name in Summary._fields]
            ),
            *value_summaries,
        ]
    )


def _summarise_values(values: pa.ListScalar, counts: pa.ListScalar) -> np.ndarray:
    numbers = values.values.to_numpy()
    return np.stack(
        Summary(
            counts.values.to_numpy(), numbers, numbers, numbers, np.zeros(len(numbers))
        )
    )


def _merge_summaries(summaries: np.ndarray) -> Summary:
    partials = Summary(*summaries)
    count = partials.size.sum()
    min_value = partials.lowest.min()
    max_value = partials.highest.max()
    scale = _scale_factor(min_value, max_value)
    means = partials.mean / scale
    # Clamp to the value range so rounding error cannot shift the mean of identical values.
    mean = min(
        max((partials.size * means).sum() / count, min_value / scale), max_value / scale
    )
    squares = (
        partials.size * (means - mean) ** 2
        + partials.squares
        * (_scale_factor(partials.lowest, partials.highest) / scale) ** 2
    )
    return Summary(
        *map(float, (count, min_value, max_value, mean * scale, squares.sum()))
    )


def _scale_factor(
    min_value: np.ndarray | float, max_value: np.ndarray | float
) -> np.ndarray:
    """Return a power of two near the largest magnitude, for exact scaling that avoids overflow in sums and squares."""
    magnitude = np.maximum(np.maximum(-min_value, max_value), sys.float_info.min)
    return np.ldexp(0.5, np.frexp(magnitude)[1])


def _clip_bound(mean: float, reach: float) -> float:
    """Return ``mean + reach``, rounded toward the mean so that rounding never widens the clipping range."""
    bound = mean + reach
    return math.nextafter(bound, mean) if abs(bound - mean) > abs(reach) else bound
