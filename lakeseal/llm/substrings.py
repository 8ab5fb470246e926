"""Cross-document substring deduplication using difference-cover anchors.

A difference cover is a set of residues whose pairwise differences yield every residue. For any two
equal windows, some common shift of less than one period therefore puts both on a cover position.
It is enough to hash a shorter window, the anchor, at those positions. Anchors shared by two
documents are extended to their enclosing full windows, and only those windows are compared.

Occurrences are never compared pairwise, so cost is linear in the number of occurrences.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    ifnull,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    struct,
    trim,
)
from pyspark.sql.types import StructType

from lakeseal.execution import shuffle_partitions
from lakeseal.llm.arrays import (
    Batches,
    window_coverage_mask,
    flatten_list_array,
    to_list_array,
    lengths_to_parent_indices,
    split_batches,
)
from lakeseal.llm.occurrences import (
    PACK_SCHEMA,
    OccurrenceSearch,
    in_earlier_document,
    in_other_document,
)
from lakeseal.llm.tables import read_table
from lakeseal.llm.words import Words, to_binary_array, window_hashes, window_starts

# Perfect difference sets, keyed by period. These are the smallest possible covers.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}
TEXT_BYTES_PER_BUCKET = 8 << 20
TEXT_BYTES_PER_BATCH = 4 << 20

_DEDUP_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class DifferenceCover:
    """Anchor layout for windows of ``width`` words. Each anchor spans at least half a window."""

    width: int

    def __post_init__(self):
        if self.width < 1:
            raise ValueError("A window needs at least one word")

    @property
    def period(self) -> int:
        return max(
            period for period in DIFFERENCE_COVERS if 2 * period <= self.width + 1
        )

    @property
    def anchor_words(self) -> int:
        return self.width - self.period + 1

    def holds(self, positions: np.ndarray) -> np.ndarray:
        """Return a mask of the word positions at which an anchor starts."""
        return np.isin(np.arange(self.period), DIFFERENCE_COVERS[self.period])[
            positions % self.period
        ]


def deduplicate_substrings(docs: DataFrame, window_words: int = 13) -> DataFrame:
    """Remove words covered by a window that also occurs in a document with a smaller ``doc_id``.

    Each output row has ``doc_id``, the remaining ``text``, the original ``n_words``, ``n_removed``,
    the ``removed`` word index spans (end exclusive), and the other columns in the ``rest`` struct.
    Words are split on ASCII whitespace and compared without normalization, using hashes of at least
    64 bits. Windows are matched on the original text. Removed words lose their trailing whitespace.

    Null, empty and short texts are unchanged, and long texts are not truncated. Duplicates within
    one text or between rows with the same ID are ignored. Rows with a null ID are unchanged and
    cause no removals from other rows. Empty input produces empty output.
    """
    cover = DifferenceCover(window_words)
    passthrough_columns = [
        docs[_quote_identifier(name)] for name in docs.drop("text").columns
    ]
    df = docs.select(col("doc_id").cast("long"), struct(*passthrough_columns), "text")
    df = df.toDF("doc_id", "rest", "text")
    text_bytes = df.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_buckets = max(
        shuffle_partitions(df), math.ceil(text_bytes / TEXT_BYTES_PER_BUCKET)
    )
    # An anchor hash collision only costs an unnecessary extension, so shorter keys are safe.
    anchor_search = OccurrenceSearch(in_other_document, np.uint32, n_buckets)
    window_search = OccurrenceSearch(in_earlier_document, np.uint64, n_buckets)

    def find_matches(
        search: OccurrenceSearch, extract_occurrences: Callable, texts: DataFrame
    ) -> DataFrame:
        # Packing depends on which texts share a batch, so row order must be stable across retries.
        sorted_texts = texts.sortWithinPartitions("doc_id")
        return search.find(
            sorted_texts.mapInArrow(
                partial(extract_occurrences, cover, search), PACK_SCHEMA
            )
        )

    # Both joins use all of ``df`` so that Spark can reuse a single shuffle of the texts.
    duplicates = find_matches(
        window_search,
        _extend_anchors,
        df.join(find_matches(anchor_search, _extract_anchors, df), "doc_id", "left"),
    )
    schema = StructType(
        [df.schema["doc_id"], df.schema["rest"], *StructType.fromDDL(_DEDUP_SCHEMA)]
    )
    return df.join(duplicates, "doc_id", "left").mapInArrow(
        partial(_remove_duplicate_windows, cover), schema
    )


def drop_duplicate_substrings(docs: DataFrame, window_words: int = 13) -> DataFrame:
    """Apply ``deduplicate_substrings`` to the texts and drop rows whose words were all removed."""
    deduplicated = deduplicate_substrings(docs, window_words).where(
        "n_removed = 0 OR n_removed < n_words"
    )
    return deduplicated.select("rest.*", "text").select(
        *map(_quote_identifier, docs.columns)
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _extract_anchors(
    cover: DifferenceCover, search: OccurrenceSearch, batches: Batches
) -> Batches:
    for batch in split_batches(
        _filter_not_null("doc_id", batches), TEXT_BYTES_PER_BATCH
    ):
        words = Words.of(batch["text"])
        starts, row_indices = window_starts(words.offsets, cover.anchor_words)
        is_anchor = cover.holds(starts - words.offsets[row_indices])
        yield _pack_occurrences(
            search,
            batch,
            words,
            starts[is_anchor],
            row_indices[is_anchor],
            cover.anchor_words,
        )


def _extend_anchors(
    cover: DifferenceCover, search: OccurrenceSearch, batches: Batches
) -> Batches:
    """Extend each shared anchor in both directions to every full window that contains it."""
    for batch in split_batches(
        _filter_not_null("positions", batches), TEXT_BYTES_PER_BATCH
    ):
        words = Words.of(batch["text"])
        after_anchor = window_coverage_mask(
            _marked_window_starts(batch, words, cover.anchor_words),
            cover.period,
            len(words),
        )
        starts, row_indices = window_starts(words.offsets, cover.width)
        has_anchor = after_anchor[starts + cover.period - 1]
        yield _pack_occurrences(
            search,
            batch,
            words,
            starts[has_anchor],
            row_indices[has_anchor],
            cover.width,
        )


def _filter_not_null(column: str, batches: Batches) -> Batches:
    return (batch.filter(batch[column].is_valid()) for batch in batches)


def _pack_occurrences(
    search: OccurrenceSearch,
    batch: pa.RecordBatch,
    words: Words,
    starts: np.ndarray,
    row_indices: np.ndarray,
    width: int,
) -> pa.RecordBatch:
    word_hashes = words.hashes()
    keys, partition_hashes = (
        window_hashes(word_hashes, starts, width, seed) for seed in (1, 2)
    )
    doc_ids = batch["doc_id"].to_numpy()[row_indices]
    return search.pack(
        keys, partition_hashes, doc_ids, starts - words.offsets[row_indices]
    )


def _marked_window_starts(
    batch: pa.RecordBatch, words: Words, width: int
) -> np.ndarray:
    """Convert ``positions`` to batch-level word indices, skipping windows that overrun their row."""
    positions, counts = flatten_list_array(batch["positions"])
    row_indices = lengths_to_parent_indices(counts)
    starts = words.offsets[row_indices] + positions
    return starts[starts + width <= words.offsets[row_indices + 1]]


def _remove_duplicate_windows(cover: DifferenceCover, batches: Batches) -> Batches:
    for batch in split_batches(batches):
        words = Words.of(texts := batch["text"])
        is_removed = window_coverage_mask(
            _marked_window_starts(batch, words, cover.width), cover.width, len(words)
        )
        continues_span = np.zeros(len(words) + 1, bool)
        continues_span[1:-1] = is_removed[:-1] & is_removed[1:]
        continues_span[words.offsets] = False
        span_starts = np.flatnonzero(is_removed & ~continues_span[:-1])
        span_ends = np.flatnonzero(is_removed & ~continues_span[1:]) + 1
        row_indices = np.searchsorted(words.offsets, span_starts, "right") - 1
        spans = pa.StructArray.from_arrays(
            [
                span_starts - words.offsets[row_indices],
                span_ends - words.offsets[row_indices],
            ],
            ["start", "end"],
        )
        n_removed = np.bincount(
            row_indices, span_ends - span_starts, len(batch)
        ).astype(np.int64)
        remaining = _remove_word_spans(words, span_starts, span_ends, row_indices).view(
            pa.large_string()
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "rest": batch["rest"],
                "text": pc.if_else(n_removed > 0, remaining.cast(texts.type), texts),
                "n_words": words.counts,
                "n_removed": n_removed,
                "removed": to_list_array(
                    np.searchsorted(span_starts, words.offsets), spans
                ),
            }
        )


def _remove_word_spans(
    words: Words,
    span_starts: np.ndarray,
    span_ends: np.ndarray,
    row_indices: np.ndarray,
) -> pa.Array:
    text_ends = words.text_offsets[1:] - 1
    byte_starts = words.starts[span_starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[span_ends], text_ends[row_indices]
    )
    boundaries = np.concatenate(
        [[0], np.column_stack([byte_starts, byte_ends]).ravel(), [len(words.data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    keep_mask[text_ends] = False
    n_removed_bytes = (
        np.bincount(row_indices, byte_ends - byte_starts, len(text_ends)).astype(
            np.int64
        )
        + 1
    )
    return to_binary_array(
        words.data[keep_mask],
        words.text_offsets - np.append(0, np.cumsum(n_removed_bytes)),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows that occur in an earlier document and hash the remaining words."""
    deduplicated = deduplicate_substrings(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalized_text = trim(
        regexp_replace(ifnull("text", lit("")), r"\s{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )
