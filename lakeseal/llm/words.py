"""Vectorized tokenization of text batches into flat arrays of characters, words and word windows."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lakeseal.llm.arrays import (
    ODD_MULTIPLIER,
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    ranges,
)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of all texts, appending a line feed to each."""
    empty, line_feed = (pa.scalar(value, pa.large_binary()) for value in (b"", b"\n"))
    terminated = pc.binary_join_element_wise(
        texts.cast(empty.type).fill_null(empty), empty, line_feed
    )
    offsets = lengths_to_offsets(pc.binary_length(terminated).to_numpy())
    return np.frombuffer(terminated.buffers()[2], np.uint8, offsets[-1]), offsets


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and offsets of all texts."""
    codepoints = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    return codepoints, lengths_to_offsets(
        np.fromiter(map(len, texts), np.int64, len(texts))
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from slices of ``data`` between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets * data.itemsize), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class Words:
    """Tokenized texts: word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` starts at word ``offsets[t]``."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize on ASCII whitespace (space and U+0009 to U+000D). Null texts have no words."""
        data, text_offsets = utf8_bytes(texts)
        return cls.where((data != 32) & (data - 9 > 4), data, text_offsets)

    @classmethod
    def where(
        cls, word_mask: np.ndarray, data: np.ndarray, text_offsets: np.ndarray
    ) -> "Words":
        """Build words from runs of true values in a mask, which must be false at each text's end."""
        boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
        starts, ends = boundaries.reshape(-1, 2).T.copy()
        return cls(
            data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
        )

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def strings(self) -> pa.Array:
        """Return the bytes of each word."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        return to_binary_array(self.data, boundaries).take(
            np.arange(0, 2 * len(self), 2)
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading eight bytes at a time."""
        padded = np.concatenate([self.data.view(np.uint8), np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
        starts = self.starts * self.data.itemsize
        sizes = (self.ends - self.starts) * self.data.itemsize

        def hash_chunks(
            byte_offsets: np.ndarray, remaining_bytes: np.ndarray
        ) -> np.ndarray:
            remaining_bytes = remaining_bytes.view(np.uint64)
            return mix64(
                (uint64_view[byte_offsets] << (64 - 8 * np.minimum(remaining_bytes, 8)))
                + remaining_bytes * ODD_MULTIPLIER
            )

        hashes = hash_chunks(starts, sizes)
        long_word_indices = np.flatnonzero(sizes > 8)
        n_extra_chunks = (sizes[long_word_indices] - 1) // 8
        word_indices = np.repeat(long_word_indices, n_extra_chunks)
        chunk_offsets = 8 * ranges(1, n_extra_chunks)
        np.add.at(
            hashes,
            word_indices,
            hash_chunks(
                starts[word_indices] + chunk_offsets,
                sizes[word_indices] - chunk_offsets,
            ),
        )
        return hashes


def window_starts(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start word index and text index of every ``width``-word window within a text."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return ranges(offsets[:-1], counts), lengths_to_parent_indices(counts)


def window_hashes(
    hashes: np.ndarray, starts: np.ndarray, width: int, seed: int = 1
) -> np.ndarray:
    """Combine the ``width`` word hashes at each start index into a 64-bit window hash."""
    state = np.full(len(starts), seed, np.uint64)
    for step in range(width):
        state += hashes[step:][starts]
        state *= ODD_MULTIPLIER
        state ^= state >> 32
    return mix64(state)
