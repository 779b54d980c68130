"""NumPy helpers for ragged data, stored as one flat array plus segment offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each (start, size) pair."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def count_per_segment(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element and each element that differs from the previous one in any key."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return is_start


def run_offsets(is_start: np.ndarray) -> np.ndarray:
    """Convert a `run_starts` mask to run offsets."""
    return np.append(np.flatnonzero(is_start), len(is_start))


def run_sizes(is_start: np.ndarray) -> np.ndarray:
    """Return the length of the run that each element belongs to."""
    sizes = np.diff(run_offsets(is_start))
    return np.repeat(sizes, sizes)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Much faster than `np.unique` on large integer arrays."""
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def batch_segments(offsets: np.ndarray, max_elements: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive segment ranges of at most `max_elements` elements; a larger segment gets its own batch."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_elements, "right")) - 1,
        )
        yield start, end
        start = end


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on uint64 in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def merge_spans(
    groups: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans within each group. The result is sorted by group and start."""
    stride = int(ends.max(initial=0)) + 1
    base = groups.astype(np.int64) * stride
    sorted_starts = np.sort(base + starts)
    sorted_ends = np.sort(base + ends)
    is_first = np.ones(len(sorted_starts), bool)
    is_first[1:] = sorted_starts[1:] > sorted_ends[:-1]
    return (
        sorted_starts[is_first] // stride,
        sorted_starts[is_first] % stride,
        sorted_ends[np.roll(is_first, -1)] % stride,
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Convert the segments to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
