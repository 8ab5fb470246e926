"""Statistics that measure how uniform a payload's byte distribution is, using all of its bytes."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value, so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STATISTICS = ("repetition", "ascii_excess", "zero_share")
_WINDOW_BYTES = 4 * 1024 * 1024


def byte_statistics(contents: pa.Array) -> pa.Array:
    """Compute three statistics in [0, 1] for each payload of at least two bytes.

    All are near 0 for ciphertext. ``repetition`` is the collision entropy deficit as a fraction of
    eight bits. Unlike Shannon entropy, it is not biased for short payloads. ``ascii_excess``
    measures how far the fraction of bytes below 128 deviates from one half, and ``zero_share`` is
    the fraction of zero bytes.
    """
    counts = _byte_histograms(contents.cast(pa.large_binary()))
    size = counts.sum(axis=1)
    collision_prob = (counts * (counts - 1)).sum(axis=1) / (size * (size - 1))
    repetition = np.log2(np.maximum(collision_prob * 256, 1)) / 8
    ascii_excess = np.abs(2 * counts[:, :128].sum(axis=1) / size - 1)
    return pa.StructArray.from_arrays(
        [repetition, ascii_excess, counts[:, 0] / size], STATISTICS
    )


def _byte_histograms(contents: pa.LargeBinaryArray) -> np.ndarray:
    """Count each byte value per payload, one window at a time to bound memory usage."""
    _, offsets, values = contents.buffers()
    offsets = np.frombuffer(offsets, np.int64)[contents.offset :][: len(contents) + 1]
    values = np.frombuffer(values, np.uint8)
    counts = np.zeros(len(contents) * 256)
    for start in range(offsets[0], offsets[-1], _WINDOW_BYTES):
        stop = min(start + _WINDOW_BYTES, offsets[-1])
        bin_offsets = np.repeat(
            np.arange(0, counts.size, 256), np.diff(offsets.clip(start, stop))
        )
        counts += np.bincount(bin_offsets + values[start:stop], minlength=counts.size)
    return counts.reshape(-1, 256)
