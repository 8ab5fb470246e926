"""Load a SentencePiece model into lookup arrays for Spark tasks, sized by its vocabulary."""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor

from lakeseal.llm.arrays import ODD_MULTIPLIER, mix64, lengths_to_offsets, ranges
from lakeseal.llm.words import code_points

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARK = "▁"
NO_PIECE = -1

# Field numbers and enum values from the SentencePiece model's protobuf schema.
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TYPE, _MODEL_TYPE, _DUMMY_PREFIX = 3, 3, 3
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_UNIGRAM, _BPE = 1, 2

_UNKNOWN_PENALTY = 10.0
_FILTER_BITS = 20
_DIRECTORY_BITS = 18


@dataclass(frozen=True)
class PieceKeys:
    """Index of pieces, keyed by the polynomial hash of their characters.

    The sorted keys end with a max-uint64 sentinel. ``directory`` maps each hash prefix to its start
    offset in the keys, so a lookup rarely probes more than one key.
    """

    hashes: np.ndarray
    powers: np.ndarray
    sorted_keys: np.ndarray
    sorted_ids: np.ndarray
    directory: np.ndarray

    @classmethod
    def of(cls, pieces: list[str], usable_ids: list[int]) -> "PieceKeys":
        """Hash all pieces and index those in ``usable_ids``."""
        codepoints, offsets = code_points(pieces)
        lengths = np.diff(offsets)
        powers = np.cumprod(np.full(lengths.max(), ODD_MULTIPLIER, np.uint64))
        power_indices = np.repeat(lengths, lengths) - ranges(1, lengths)
        hashes = np.add.reduceat(
            cls.symbols(codepoints) * powers[power_indices], offsets[:-1]
        )
        ids = np.array(usable_ids, np.int32)[np.argsort(hashes[usable_ids])]
        keys = np.append(hashes[ids], np.uint64(2**64 - 1))
        prefixes = np.arange(1 << _DIRECTORY_BITS, dtype=np.uint64) << (
            64 - _DIRECTORY_BITS
        )
        ids = np.append(ids, np.int32(NO_PIECE))
        directory = keys.searchsorted(prefixes)
        return cls(hashes, powers[lengths - 1], keys, ids, directory.astype(np.int32))

    @staticmethod
    def symbols(codepoints: np.ndarray) -> np.ndarray:
        """Return each character's hash term, before multiplication by ``ODD_MULTIPLIER``."""
        return mix64(codepoints.astype(np.uint64) + 1)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Look up the piece id for each hash, returning ``NO_PIECE`` on a miss."""
        queries = hashes.ravel()
        slots = self.directory.take((queries >> (64 - _DIRECTORY_BITS)).view(np.int64))
        pending = np.flatnonzero(self.sorted_keys.take(slots) < queries)
        while len(pending):
            slots[pending] += 1
            pending = pending[self.sorted_keys[slots[pending]] < queries[pending]]
        slots[self.sorted_keys.take(slots) != queries] = -1
        return self.sorted_ids.take(slots).reshape(hashes.shape)

    def find_joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the concatenation of each pair of pieces, returning ``NO_PIECE`` on a miss."""
        return self.find(self.hashes[left] * self.powers[right] + self.hashes[right])


@dataclass(frozen=True)
class MergeHistories:
    """The sequence of byte-pair encoding (BPE) merge states that builds each piece.

    Each state holds the current leftmost and rightmost symbols and the score of the next merge,
    which is ``-inf`` once the piece is fully merged.
    """

    first_state: np.ndarray
    leftmost: np.ndarray
    rightmost: np.ndarray
    next_score: np.ndarray

    def stay_apart(
        self, left: np.ndarray, right: np.ndarray, keys: PieceKeys, scores: np.ndarray
    ) -> np.ndarray:
        """Return whether BPE builds both adjacent pieces without merging across their boundary."""
        compatible = np.zeros(len(left), bool)
        pairs = np.arange(len(left))
        left_state = self.first_state[left]
        right_state = self.first_state[right]
        while len(pairs):
            cross_score = scores[
                keys.find_joined(self.rightmost[left_state], self.leftmost[right_state])
            ]
            left_score = self.next_score[left_state]
            right_score = self.next_score[right_state]
            # The highest-scoring merge is applied first; ties go to the leftmost.
            unmerged = (cross_score <= left_score) | (cross_score < right_score)
            complete = np.isinf(left_score) & np.isinf(right_score)
            compatible[pairs[unmerged & complete]] = True
            active = unmerged & ~complete
            left_first = left_score >= right_score
            pairs = pairs[active]
            left_state = (left_state + left_first)[active]
            right_state = (right_state + ~left_first)[active]
        return compatible


@dataclass(frozen=True)
class PieceModel:
    """A unigram or BPE model. ``scores`` ends with a ``-inf`` sentinel for ``NO_PIECE``."""

    processor: SentencePieceProcessor
    keys: PieceKeys
    scores: np.ndarray
    lengths: np.ndarray
    maybe_inside: np.ndarray
    histories: MergeHistories | None
    unknown: int
    byte_ids: np.ndarray | None
    surfaces: pa.Array
    opening_surfaces: pa.Array

    def borders(self, codepoints: np.ndarray) -> np.ndarray:
        """Return a mask of adjacent character pairs that every segmentation must split."""
        return ~self.maybe_inside.take(_pair_slots(codepoints))

    def step_scores(self, prev_pieces: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Return the transition scores from ``prev_pieces`` to ``pieces``.

        For a unigram model, this is the piece's log probability. BPE scores only rank merges, so
        they cannot be summed. However, the BPE encoding is the unique path on which all adjacent
        pairs satisfy ``stay_apart``, so those transitions score 0 and all others score ``-inf``.
        """
        if self.histories is None:
            return self.scores[pieces]
        allowed = pieces != NO_PIECE
        has_prev = allowed & (prev_pieces != NO_PIECE)
        pairs = pc.dictionary_encode(
            prev_pieces[has_prev].astype(np.int64) << 32 | pieces[has_prev]
        )
        left, right = np.divmod(pairs.dictionary.to_numpy(), 1 << 32)
        compatible = self.histories.stay_apart(left, right, self.keys, self.scores)
        allowed[has_prev] = compatible[pairs.indices.to_numpy()]
        return np.where(allowed, 0.0, -np.inf)


def load_piece_model(spark: SparkSession, path: str | None = None) -> PieceModel:
    """Load a model from a local path or URI; defaults to ``DEFAULT_MODEL`` in ``TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    if "://" in path:
        return parse_piece_model(
            bytes(spark.read.format("binaryFile").load(path).first().content)
        )
    with open(path, "rb") as file:
        return parse_piece_model(file.read())


def parse_piece_model(content: bytes) -> PieceModel:
    """Parse a serialized SentencePiece model. User-defined and unused pieces are not supported."""
    processor = SentencePieceProcessor(model_proto=content)
    messages = [
        (field_no, dict(_fields(message))) for field_no, message in _fields(content)
    ]
    kinds = [
        fields.get(_PIECE_TYPE, _NORMAL)
        for field_no, fields in messages
        if field_no == _PIECE
    ]
    model_type = dict(messages).get(_TRAINER, {}).get(_MODEL_TYPE, _UNIGRAM)
    if model_type not in (_UNIGRAM, _BPE) or not {
        _NORMAL,
        _UNKNOWN,
        _CONTROL,
        _BYTE,
    } >= set(kinds):
        raise ValueError(
            "Only unigram and byte-pair models without custom pieces are supported"
        )

    pieces = processor.id_to_piece(list(range(len(kinds))))
    scores = [*processor.get_score(list(range(len(kinds)))), -np.inf]
    normal_vocab = {
        piece: id for id, piece in enumerate(pieces) if kinds[id] == _NORMAL
    }
    scores[processor.unk_id()] = (
        min(scores[id] for id in normal_vocab.values()) - _UNKNOWN_PENALTY
    )
    usable_ids = list(normal_vocab.values())
    histories = None
    if model_type == _BPE:
        usable_ids, histories = _build_merge_histories(pieces, normal_vocab, scores)

    codepoints, offsets = code_points(list(normal_vocab))
    bigram_filter = np.zeros(1 << _FILTER_BITS, bool)
    bigram_filter[np.delete(_pair_slots(codepoints), offsets[1:-1] - 1)] = True
    byte_ids = processor.piece_to_id([f"<0x{value:02X}>" for value in range(256)])
    dummy_prefix = (
        SPACE_MARK if dict(messages).get(_NORMALIZER, {}).get(_DUMMY_PREFIX, 1) else ""
    )
    unprefixed_pieces = [piece.removeprefix(dummy_prefix) for piece in pieces]
    return PieceModel(
        processor=processor,
        keys=PieceKeys.of(pieces, usable_ids),
        scores=np.array(scores),
        lengths=np.array(
            [len(piece) if piece in normal_vocab else 1 for piece in pieces]
        ),
        maybe_inside=bigram_filter,
        histories=histories,
        unknown=processor.unk_id(),
        byte_ids=np.array(byte_ids, np.int32) if _BYTE in kinds else None,
        surfaces=pa.array(map(_surface_form, pieces, kinds)),
        opening_surfaces=pa.array(map(_surface_form, unprefixed_pieces, kinds)),
    )


def _surface_form(piece: str, kind: int) -> bytes:
    if kind == _BYTE:
        return bytes.fromhex(piece[3:5])
    return (
        {_CONTROL: "", _UNKNOWN: " ⁇ "}
        .get(kind, piece.replace(SPACE_MARK, " "))
        .encode()
    )


def _pair_slots(codepoints: np.ndarray) -> np.ndarray:
    return (codepoints[:-1] * 0x85EBCA6B + codepoints[1:] * 0x9E3779B1) >> (
        32 - _FILTER_BITS
    )


def _build_merge_histories(
    pieces: list[str], normal_vocab: dict[str, int], scores: list[float]
) -> tuple[list[int], MergeHistories]:
    """Return the piece ids reachable through BPE merges and the merge histories of all pieces."""
    reachable_ids, histories = [], []
    for id, piece in enumerate(pieces):
        symbols, states = list(piece) if piece in normal_vocab else [], []
        while len(symbols) > 1:
            merge_scores = [
                scores[normal_vocab.get(a + b, NO_PIECE)] for a, b in pairwise(symbols)
            ]
            if (best_score := max(merge_scores)) == -np.inf:
                break
            states.append(
                (normal_vocab[symbols[0]], normal_vocab[symbols[-1]], best_score)
            )
            pos = merge_scores.index(best_score)
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        if len(symbols) == 1:
            reachable_ids.append(id)
        histories.append([*states, (id, id, -np.inf)])
    columns = zip(*(state for states in histories for state in states), strict=True)
    first_state = lengths_to_offsets([len(states) for states in histories])[:-1]
    return reachable_ids, MergeHistories(first_state, *map(np.array, columns))


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while True:
            byte, pos = message[pos], pos + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while pos < len(message):
        field_no, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_no, read_varint()
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            yield field_no, message[pos : pos + size]
            pos += size
