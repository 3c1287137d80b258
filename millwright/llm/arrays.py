"""NumPy and Arrow helpers used inside Spark tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays are several times larger than the input text, so batches are processed in chunks of this size.
MAX_CHUNK_BYTES = 2 << 20


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``limit``. An oversized item gets its own slice."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def text_slices(texts: pa.Array, max_bytes: int = MAX_CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of about ``max_bytes`` each, without splitting any text."""
    yield from bounded_slices(pc.binary_length(texts).to_numpy(), max_bytes)
    # Workers are reused, and the Arrow and NumPy allocators would otherwise each retain their peak memory usage.
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Convert texts to UTF-8 bytes, whose ``split``, ``strip`` and ``lower`` methods are ASCII-only."""
    return texts.cast(pa.large_binary()).to_pylist()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Build a list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def filter_lists(lists: pa.ListArray, mask: np.ndarray) -> pa.ListArray:
    """Filter each list's elements using a boolean ``mask`` over the flattened values."""
    return to_list_array(
        np.searchsorted(np.flatnonzero(mask), lists.offsets.to_numpy()),
        lists.values.filter(mask),
    )


def sum_lists(lists: pa.ListArray, weights: np.ndarray) -> np.ndarray:
    """Sum the weights for each list, given one weight per flattened value."""
    offsets = lists.offsets.to_numpy()
    non_empty_indices = np.flatnonzero(np.diff(offsets))
    sums = np.zeros(len(lists), weights.dtype)
    sums[non_empty_indices] = np.add.reduceat(weights, offsets[non_empty_indices])
    return sums


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text into words on ASCII whitespace, dropping empty tokens."""
    tokens = pc.ascii_split_whitespace(texts.cast(pa.string()))
    return filter_lists(tokens, pc.binary_length(tokens.values).to_numpy() > 0)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the total length."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of the maximal runs of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]
