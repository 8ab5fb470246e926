"""SentencePiece encoding and decoding as column expressions, using vectorized Viterbi search.

Each batch of texts is split into words at boundaries that no piece can span, including every space.
Distinct words of equal length are then processed together, one character at a time: hashes of the
substrings ending at that position are looked up in the sorted piece keys, and an argmax selects
each word's backpointer. The ids match the SentencePiece library's, and no shuffle is required.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, arrow_udf, col, make_valid_utf8

from lakeseal.execution import with_column_once
from lakeseal.llm.arrays import (
    ODD_MULTIPLIER,
    bounded_slices,
    to_list_array,
    lengths_to_offsets,
    ranges,
    run_start_mask,
    text_slices,
)
from lakeseal.llm.piece_model import NO_PIECE, PieceModel, load_piece_model
from lakeseal.llm.tables import read_table
from lakeseal.llm.words import to_binary_array, code_points

# Words are deduplicated per batch, so larger batches avoid more repeated searches.
_TEXT_BYTES_PER_BATCH = 2 << 20
_CHARACTERS_PER_SEARCH = 1 << 18
_IDS_PER_BATCH = 1 << 18


def encode(text: Column | str, model: PieceModel) -> Column:
    """Encode text as an array of piece ids, without truncation.

    Null text returns null and empty text returns an empty array. Out-of-vocabulary characters fall
    back to UTF-8 bytes if the model has byte pieces; otherwise each run of them collapses into one
    unknown piece. Ties go to the path ending in the longer piece. Rows are encoded independently,
    so duplicates and other columns do not affect the result.
    """

    @arrow_udf("array<int>")
    def encode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in text_slices(texts, _TEXT_BYTES_PER_BATCH):
                yield _encode(model, texts[batch_slice])

    return encode_pieces(make_valid_utf8(text))


def decode(ids: Column | str, model: PieceModel) -> Column:
    """Decode an array of piece ids to text. Null input returns null.

    Control pieces decode to empty strings, null or out-of-range ids to the unknown piece, and
    invalid UTF-8 byte sequences to U+FFFD. Text round-trips exactly, except for model normalization
    and the character U+2581, which the model cannot distinguish from a space.
    """
    surfaces = pa.concat_arrays([model.surfaces, model.opening_surfaces])
    unk_id = model.unknown

    @arrow_udf("binary")
    def decode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            lengths = id_lists.value_lengths().fill_null(0).to_numpy()
            for batch_slice in bounded_slices(lengths, _IDS_PER_BATCH):
                yield _decode(surfaces, unk_id, id_lists[batch_slice])

    return make_valid_utf8(decode_pieces(ids).cast("string"))


def _encode(model: PieceModel, texts: pa.Array) -> pa.Array:
    normalized = [model.processor.normalize(text or "") for text in texts.to_pylist()]
    codepoints, text_offsets = code_points(normalized)
    is_boundary = np.ones(len(codepoints) + 1, bool)
    is_boundary[1:-1] = model.borders(codepoints)
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)

    words = to_binary_array(codepoints, boundaries).dictionary_encode()
    encoded_words = _encode_words(model, words.dictionary).take(words.indices)
    ids = encoded_words.values.to_numpy()
    offsets = encoded_words.offsets.to_numpy()[
        np.searchsorted(boundaries, text_offsets)
    ]
    if model.byte_ids is None:
        keep_mask = np.append((ids != model.unknown) | run_start_mask(ids), True)
        keep_mask[offsets] = True
        ids = ids[keep_mask[:-1]]
        offsets = lengths_to_offsets(keep_mask)[offsets]
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), ids, mask=texts.is_null()
    )


def _encode_words(model: PieceModel, words: pa.Array) -> pa.ListArray:
    """Encode each UTF-32 word as a list of piece ids."""
    lengths = pc.binary_length(words).to_numpy() // 4
    offsets = lengths_to_offsets(lengths)
    codepoints = np.frombuffer(words.buffers()[2], np.uint32, offsets[-1])
    ids_by_end = np.empty(len(codepoints), np.int32)
    for length in np.unique(lengths):
        starts = offsets[:-1][lengths == length]
        for batch_slice in bounded_slices(
            np.full(len(starts), length), _CHARACTERS_PER_SEARCH
        ):
            char_indices = starts[batch_slice] + np.arange(length)[:, None]
            ids_by_end[char_indices] = _viterbi(model, codepoints[char_indices])

    counts = (ids_by_end != NO_PIECE).astype(np.int64)
    if model.byte_ids is None:
        return to_list_array(
            lengths_to_offsets(counts)[offsets], np.repeat(ids_by_end, counts)
        )
    unk_indices = np.flatnonzero(ids_by_end == model.unknown)
    counts[unk_indices] = 1 + np.searchsorted(
        [0x7F, 0x7FF, 0xFFFF], codepoints[unk_indices]
    )
    ids = np.repeat(ids_by_end, counts)
    id_offsets = lengths_to_offsets(counts)
    utf8 = np.frombuffer(
        codepoints[unk_indices].tobytes().decode("utf-32-le").encode(), np.uint8
    )
    ids[ranges(id_offsets[unk_indices], counts[unk_indices])] = model.byte_ids[utf8]
    return to_list_array(id_offsets[offsets], ids)


def _viterbi(model: PieceModel, codepoints: np.ndarray) -> np.ndarray:
    """Find the best segmentation of each word, given one word per column of ``codepoints``.

    Return the id of the piece ending at each character, or ``NO_PIECE`` where none ends.
    """
    length, n_words = codepoints.shape
    char_hashes = model.keys.symbols(codepoints)
    word_indices = np.arange(n_words)
    max_piece_len = model.lengths.max()
    hashes = np.zeros((length, n_words), np.uint64)
    best_scores = np.zeros((length + 1, n_words))
    last_piece = np.full((length + 1, n_words), NO_PIECE, np.int32)
    for end in range(1, length + 1):
        starts = slice(max(0, end - max_piece_len), end)
        hashes[starts] += char_hashes[end - 1]
        hashes[starts] *= ODD_MULTIPLIER
        pieces = model.keys.find(hashes[starts])
        pieces[-1, pieces[-1] == NO_PIECE] = model.unknown
        path_scores = best_scores[starts] + model.step_scores(
            last_piece[starts], pieces
        )
        best = path_scores.argmax(0)
        best_scores[end], last_piece[end] = (
            path_scores[best, word_indices],
            pieces[best, word_indices],
        )

    ids_by_end = np.full((length, n_words), NO_PIECE, np.int32)
    ends = np.full(n_words, length)
    while len(word_indices):
        pieces = ids_by_end[ends - 1, word_indices] = last_piece[ends, word_indices]
        ends = ends - model.lengths[pieces]
        word_indices = word_indices[ends > 0]
        ends = ends[ends > 0]
    return ids_by_end


def _decode(surfaces: pa.Array, unk_id: int, id_lists: pa.Array) -> pa.Array:
    vocab_size = len(surfaces) // 2
    ids = id_lists.flatten().fill_null(unk_id).to_numpy()
    ids = np.where((ids >= 0) & (ids < vocab_size), ids, unk_id)
    offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    # Strip the dummy prefix space added during encoding from each row's first non-empty piece.
    nonempty_indices = np.append(
        np.flatnonzero(pc.binary_length(surfaces).to_numpy()[ids]), len(ids)
    )
    first_nonempty = nonempty_indices[np.searchsorted(nonempty_indices, offsets[:-1])]
    ids[first_nonempty[first_nonempty < offsets[1:]]] += vocab_size
    texts = pc.binary_join(to_list_array(offsets, surfaces.take(ids)), b"")
    return pc.if_else(id_lists.is_valid(), texts, None)


def piece_encodings(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode every document and check whether its ids round-trip to the original text."""
    model = load_piece_model(spark, model_path)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_column_once(docs, "token_ids", encode("text", model)).select(
        "doc_id",
        array_size("token_ids").cast("long").alias("n_tokens"),
        decode("token_ids", model).eqNullSafe(col("text")).alias("round_trip"),
        "token_ids",
    )
