"""NumPy helpers for executor-side code: ragged arrays, hashing and size-bounded batches."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]

SLICE_BYTES = 1 << 20
ODD_MULTIPLIER = 0x9E3779B97F4A7C15


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to the index of the run that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ...`` of the given lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(sorted_values), bool)
    mask[1:] = sorted_values[1:] != sorted_values[:-1]
    return mask


def window_coverage_mask(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Mark which of ``size`` positions are covered by windows of ``width`` at ``starts``."""
    window_ends = np.zeros(size, np.int64)
    window_ends[starts] = starts + width
    return np.maximum.accumulate(window_ends) > np.arange(size)


def factorize(values: pa.Array | np.ndarray) -> np.ndarray:
    """Encode values as collision-free integer codes, in order of first appearance."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def to_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Build an Arrow list column from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return an Arrow list column's flat values and list lengths. Null lists count as empty."""
    values = pc.list_flatten(column).to_numpy(zero_copy_only=False)
    return values, pc.list_value_length(column).fill_null(0).to_numpy().astype(np.int64)


def bounded_slices(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into slices whose total weight, excluding the last row, is below ``limit``."""
    starts = np.flatnonzero(run_start_mask(lengths_to_offsets(weights)[:-1] // limit))
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(weights)]))


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a column into slices of about ``limit`` bytes, keeping each text whole."""
    return bounded_slices(pc.binary_length(texts).fill_null(0).to_numpy(), limit)


def split_batches(batches: Batches, limit: int = SLICE_BYTES) -> Batches:
    """Split batches to about ``limit`` bytes of ``text`` to bound the size of per-word arrays."""
    return (
        batch[part] for batch in batches for part in text_slices(batch["text"], limit)
    )
