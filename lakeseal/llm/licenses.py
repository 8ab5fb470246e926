"""Fuzzy matching of license texts and notices in documents.

Each template is winnowed to a few fingerprints (Schleimer et al., "Winnowing: Local Algorithms for
Document Fingerprinting"), which form a small inverted index. Every word trigram of a text is looked
up in that index. Hits that imply a similar template start position form a candidate, and a banded
local alignment around that position measures how much of the template is covered.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, array_sort, arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from lakeseal.llm.arrays import (
    lengths_to_parent_indices,
    ranges,
    run_start_mask,
    text_slices,
)
from lakeseal.llm.license_templates import standard_templates
from lakeseal.llm.tables import read_table, sanitize_text
from lakeseal.llm.words import Words, code_points, window_hashes, window_starts

GRAM_WORDS = 3
WINNOWING_WINDOW = 3
# Minimum fraction of a template's fingerprints that a candidate must match.
MIN_FINGERPRINT_SHARE = 0.15
# Shorter templates must match in full, because a single word can distinguish two licenses.
MIN_WORDS_FOR_PARTIAL_MATCH = 16

# Each alignment cell is a bit-packed integer: score, matched word count, start offset (high to low).
_FIELD_BITS = 20
_MATCHED = 1 << _FIELD_BITS
_POINT = 1 << 2 * _FIELD_BITS
_MATCH = 2 * _POINT + _MATCHED
_MISMATCH = -_POINT
_GAP = -_POINT

_MATCHES = "array<struct<license: string, coverage: double, start: long, end: long>>"


@dataclass(frozen=True)
class TemplateIndex:
    """Word-hashed templates with (fingerprint, template, position) postings in fingerprint order."""

    licenses: list[str]
    templates: list[np.ndarray]
    fingerprints: np.ndarray
    owners: np.ndarray
    positions: np.ndarray
    folding: np.ndarray

    @classmethod
    def of(cls, templates: Iterable[tuple[str, str]]) -> "TemplateIndex":
        """Build an index from (license, template text) pairs."""
        licenses, texts = map(list, zip(*templates, strict=True))
        characters = map(chr, range(1 << 16))
        casefold_table = np.array(
            [ord(c.lower()[0]) if c.isalnum() else 0 for c in characters], np.uint16
        )
        words = _normalize_words(texts, casefold_table)
        if not ((words.counts >= GRAM_WORDS) & (words.counts < _MATCHED // 2)).all():
            raise ValueError(f"A template needs {GRAM_WORDS} to {_MATCHED // 2} words")
        hashes = np.split(words.hashes(), words.offsets[1:-1])
        positions, fingerprints = zip(*map(winnow, hashes), strict=True)
        template_ids = lengths_to_parent_indices(
            [len(template_positions) for template_positions in positions]
        )
        postings = np.concatenate(fingerprints), template_ids, np.concatenate(positions)
        order = np.argsort(postings[0])
        return cls(
            licenses, hashes, *(column[order] for column in postings), casefold_table
        )


def winnow(word_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of the trigrams that are a window's rightmost minimum."""
    ngram_hashes = window_hashes(
        word_hashes, np.arange(len(word_hashes) - GRAM_WORDS + 1), GRAM_WORDS
    )
    window_size = min(WINNOWING_WINDOW, len(ngram_hashes))
    offsets_from_right = sliding_window_view(ngram_hashes, window_size)[:, ::-1].argmin(
        1
    )
    positions = np.unique(
        np.arange(window_size - 1, len(ngram_hashes)) - offsets_from_right
    )
    return positions, ngram_hashes[positions]


def licenses_in(
    text: Column | str = "text",
    templates: Iterable[tuple[str, str]] | None = None,
    min_coverage: float = 0.7,
    band: int = 40,
) -> Column:
    """Return matches in text order: ``license``, ``coverage``, ``start`` and exclusive ``end``.

    Coverage is the fraction of the template's words that match, and spans are in code points. Case,
    punctuation and layout are ignored, and edits may shift words by up to ``band`` positions. When
    matches mostly overlap, the highest-scoring one is kept, with ties broken by template order.
    Null and empty texts have no matches, and long texts are not truncated.
    """
    index = TemplateIndex.of(standard_templates() if templates is None else templates)
    arrow_type = to_arrow_type(DataType.fromDDL(_MATCHES))

    @arrow_udf(_MATCHES)
    def match_licenses(texts: pa.Array) -> pa.Array:
        chunks = (texts[text_slice].to_pylist() for text_slice in text_slices(texts))
        matches = [
            row
            for chunk in chunks
            for row in _find_matches(index, chunk, min_coverage, band)
        ]
        return pa.array(matches, arrow_type)

    return match_licenses(sanitize_text(text))


def scan_licenses(docs: DataFrame, **options) -> DataFrame:
    """Return each row's ``doc_id``, distinct ``licenses`` and ``matches`` from ``licenses_in``.

    Rows are scanned independently without a shuffle, including duplicates and rows with a null id.
    Empty input returns no rows.
    """
    scanned = docs.select("doc_id", licenses_in("text", **options).alias("matches"))
    license_names = array_sort(array_distinct("matches.license")).alias("licenses")
    return scanned.select("doc_id", license_names, "matches")


def _normalize_words(texts: list[str], casefold_table: np.ndarray) -> Words:
    """Tokenize texts into lowercase alphanumeric words."""
    char_codes, offsets = code_points([f"{text} " for text in texts])
    normalized = casefold_table.take(char_codes, mode="clip")
    return Words.where(normalized > 0, normalized, offsets)


def _find_matches(
    index: TemplateIndex, texts: list[str], min_coverage: float, band: int
) -> list[list]:
    words = _normalize_words(texts, index.folding)
    matches_by_row = [[] for _ in texts]
    is_covered = np.zeros(len(words), bool)
    ranked_alignments = sorted(_find_alignments(index, words, min_coverage, band))
    for _, template_id, start, end, row, coverage in ranked_alignments:
        if is_covered[start:end].mean() < 0.5:
            is_covered[start:end] = True
            span = (
                np.array([words.starts[start], words.ends[end - 1]])
                - words.text_offsets[row]
            )
            matches_by_row[row].append(
                (index.licenses[template_id], coverage, *span.tolist())
            )
    return [sorted(matches, key=lambda match: match[2:]) for matches in matches_by_row]


def _find_alignments(
    index: TemplateIndex, words: Words, min_coverage: float, band: int
) -> Iterator[tuple]:
    """Yield (-score, template id, start word, end word, row, coverage) per qualifying alignment."""
    hashes = words.hashes()
    band_radii = np.minimum(band, [len(template) // 2 for template in index.templates])
    template_ids, rows, starts = _find_candidates(index, words, hashes, band_radii)
    for template_id in np.unique(template_ids):
        template, mask = index.templates[template_id], template_ids == template_id
        text_bounds = words.offsets[rows[mask]], words.offsets[rows[mask] + 1]
        alignments = _align(
            template, hashes, starts[mask], text_bounds, band_radii[template_id]
        )
        required_coverage = (
            min_coverage if len(template) >= MIN_WORDS_FOR_PARTIAL_MATCH else 1
        )
        for row, score, num_matched, start, end in zip(
            rows[mask], *alignments, strict=True
        ):
            if num_matched >= required_coverage * len(template):
                yield -score, template_id, start, end, row, num_matched / len(template)


def _find_candidates(
    index: TemplateIndex, words: Words, hashes: np.ndarray, band_radii: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the template id, row and estimated start of hit clusters with enough fingerprints."""
    ngram_starts, rows = window_starts(words.offsets, GRAM_WORDS)
    ngram_hashes = window_hashes(hashes, ngram_starts, GRAM_WORDS)
    posting_starts = index.fingerprints.searchsorted(ngram_hashes)
    hit_indices = np.flatnonzero(
        index.fingerprints.take(posting_starts, mode="clip") == ngram_hashes
    )
    counts = (
        index.fingerprints.searchsorted(ngram_hashes[hit_indices], "right")
        - posting_starts[hit_indices]
    )
    postings = ranges(posting_starts[hit_indices], counts)
    hit_indices = np.repeat(hit_indices, counts)
    hits = np.array(
        [
            postings,
            ngram_starts[hit_indices] - index.positions[postings],
            rows[hit_indices],
        ]
    )
    postings, starts, rows = hits[:, np.lexsort([*hits, index.owners[postings]])]
    template_ids = index.owners[postings]

    exceeds_band = np.diff(starts, prepend=0) > band_radii[template_ids]
    is_cluster_start = (
        run_start_mask(template_ids) | run_start_mask(rows) | exceeds_band
    )
    cluster_starts = np.flatnonzero(is_cluster_start)
    num_postings = len(index.fingerprints)
    distinct_counts = np.bincount(
        np.unique((np.cumsum(is_cluster_start) - 1) * num_postings + postings)
        // num_postings
    )
    is_candidate = (
        distinct_counts
        >= MIN_FINGERPRINT_SHARE
        * np.bincount(index.owners)[template_ids[cluster_starts]]
    )
    median_indices = (
        cluster_starts + np.diff(cluster_starts, append=len(is_cluster_start)) // 2
    )[is_candidate]
    return template_ids[median_indices], rows[median_indices], starts[median_indices]


def _align(
    template: np.ndarray,
    hashes: np.ndarray,
    starts: np.ndarray,
    text_bounds: tuple[np.ndarray, np.ndarray],
    band_radius: int,
) -> tuple[np.ndarray, ...]:
    """Run vectorized Smith-Waterman; return each candidate's score, match count and word span.

    Each row of cells covers the diagonals within ``band_radius`` of a candidate's start.
    """
    diagonals = np.arange(2 * band_radius + 1)
    origins = starts - band_radius
    cells = np.zeros((len(starts), len(diagonals)), np.int64)
    best, ends = np.zeros((2, len(starts)), np.int64)
    for row, word_hash in enumerate(template):
        positions = origins[:, None] + row + diagonals
        in_bounds = (positions >= text_bounds[0][:, None]) & (
            positions < text_bounds[1][:, None]
        )
        is_match = in_bounds & (hashes.take(positions, mode="clip") == word_hash)
        next_cells = np.where(cells < _POINT, row + diagonals, cells)
        next_cells += np.where(is_match, _MATCH, _MISMATCH)
        next_cells[:, :-1] = np.maximum(next_cells[:, :-1], cells[:, 1:] + _GAP)
        cells = (
            np.maximum.accumulate(next_cells - diagonals * _GAP, 1) + diagonals * _GAP
        )
        row_max = cells.max(1)
        improved = row_max // _MATCHED > best // _MATCHED
        best[improved], ends[improved] = (
            row_max[improved],
            row + cells.argmax(1)[improved] + 1,
        )
    return (
        best // _POINT,
        best % _POINT // _MATCHED,
        origins + best % _MATCHED,
        origins + ends,
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses in each document, with the coverage and span of every match."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
