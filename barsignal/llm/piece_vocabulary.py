"""Parse SentencePiece model files and validate which pieces can be adjacent after BPE merging."""

import struct
from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd

SPACE_MARK = "▁"

# Enum values from the model file's protobuf schema.
_UNIGRAM, _BPE = 1, 2
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6


class Vocabulary:
    """The vocabulary of a unigram or BPE model, with ``SPACE_MARK`` replaced by a plain space.

    Attributes:
        pieces: The text of each id.
        scores: The log-probability (unigram) or merge priority (BPE) of each id.
        ids: Mapping from piece to id, for normal text pieces only.
        byte_ids: Byte fallback ids, indexed by byte; empty if out-of-vocabulary characters map to ``unknown_id``.
        surfaces: The bytes that each id decodes to.
        adds_space: Whether a space is prepended to every text.
        rewrites_text: Whether the model applies any further normalisation.
    """

    def __init__(self, serialized: bytes):
        # Field numbers come from SentencePiece's public protobuf definition.
        model = _parse_proto_fields(serialized)
        trainer_spec, normalizer_spec = (
            _parse_singular_fields(b"".join(model[field_number]))
            for field_number in (2, 3)
        )
        entries = [_parse_singular_fields(entry) for entry in model[1]]
        piece_types = [entry.get(3, _NORMAL) for entry in entries]
        self.serialized = serialized
        self.is_bpe = trainer_spec.get(3, _UNIGRAM) == _BPE
        self.adds_space = bool(normalizer_spec.get(3, True))
        self.rewrites_text = bool(
            normalizer_spec.get(2) or normalizer_spec.get(4, True)
        )
        self.pieces = [entry[1].decode().replace(SPACE_MARK, " ") for entry in entries]
        self.scores = [
            struct.unpack("<f", entry.get(2, bytes(4)))[0] for entry in entries
        ]
        self.ids = {
            piece: piece_id
            for piece_id, piece in enumerate(self.pieces)
            if piece_types[piece_id] == _NORMAL
        }
        self.unknown_id = piece_types.index(_UNKNOWN)
        if trainer_spec.get(3, _UNIGRAM) not in (_UNIGRAM, _BPE) or trainer_spec.get(
            24
        ):
            raise ValueError(
                "only unigram and BPE models that mark the start of a word are supported"
            )
        if not set(piece_types) <= {_NORMAL, _UNKNOWN, _CONTROL, _BYTE}:
            raise ValueError("user-defined and unused pieces are not supported")
        if self.is_bpe and not set("".join(self.ids)) <= self.ids.keys():
            raise ValueError("every character of a BPE piece must be a piece itself")

        byte_by_id = {
            piece_id: int(self.pieces[piece_id][1:-1], 16)
            for piece_id, piece_type in enumerate(piece_types)
            if piece_type == _BYTE
        }
        self.byte_ids = np.array(sorted(byte_by_id, key=byte_by_id.get), np.int32)
        self.surfaces = [
            piece.encode() if piece_type == _NORMAL else b""
            for piece, piece_type in zip(self.pieces, piece_types)
        ]
        self.surfaces[self.unknown_id] = trainer_spec.get(44, " ⁇ ".encode())
        for piece_id, byte in byte_by_id.items():
            self.surfaces[piece_id] = bytes([byte])

    def merges(self, text: str) -> Iterator[tuple[list[str], float]]:
        """Merge a short text in priority order, yielding each stage's parts and the priority of the next merge."""
        parts = list(text)
        while True:
            priorities = [
                self.scores[self.ids[a + b]] if a + b in self.ids else -np.inf
                for a, b in pairwise(parts)
            ]
            max_priority = max(priorities, default=-np.inf)
            yield parts, max_priority
            if max_priority == -np.inf:
                return
            pos = priorities.index(max_priority)
            parts = [*parts[:pos], parts[pos] + parts[pos + 1], *parts[pos + 2 :]]


class BpePairValidator:
    """Checks whether running BPE on the concatenation of two pieces produces exactly those pieces.

    A segmentation matches BPE's output if and only if this holds for every adjacent pair. Each merge stage of
    each piece is precomputed as its first part, its last part and the priority of the next merge.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._size = len(vocabulary.pieces)
        self._n_stages = max(map(len, vocabulary.ids))
        self._first, self._last = np.full(
            (2, self._size * self._n_stages), vocabulary.unknown_id, np.int32
        )
        self._priority = np.full(self._size * self._n_stages, -np.inf, np.float32)
        #: Mapping from piece to id, for the pieces that BPE merging can produce.
        self.reachable = {}
        splits = {}
        ids = vocabulary.ids
        for piece, piece_id in ids.items():
            for stage, (parts, priority) in enumerate(
                vocabulary.merges(piece), piece_id * self._n_stages
            ):
                self._first[stage], self._last[stage], self._priority[stage] = (
                    ids[parts[0]],
                    ids[parts[-1]],
                    priority,
                )
            if len(parts) == 1:
                self.reachable[piece] = piece_id
            for pos in range(1, len(piece)):
                if piece[:pos] in ids and piece[pos:] in ids:
                    splits[ids[piece[:pos]] * self._size + ids[piece[pos:]]] = (
                        vocabulary.scores[piece_id]
                    )
        self._splits = pd.Index(list(splits), np.int64)
        self._split_priority = np.array([*splits.values(), -np.inf], np.float32)

    def allows(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges and return a mask of the pairs where no cross-boundary merge takes priority."""
        is_allowed = np.ones(len(left), bool)
        pair_idx = np.arange(len(left))
        left = left * self._n_stages
        right = right * self._n_stages
        while len(pair_idx):
            boundary_keys = (
                self._last[left].astype(np.int64) * self._size + self._first[right]
            )
            boundary_priority = self._split_priority[
                self._splits.get_indexer(boundary_keys)
            ]
            left_priority = self._priority[left]
            right_priority = self._priority[right]
            crosses_boundary = (boundary_priority > left_priority) & (
                boundary_priority >= right_priority
            )  # Ties go to the leftmost merge.
            is_allowed[pair_idx[crosses_boundary]] = False
            is_active = ~crosses_boundary & (
                np.maximum(left_priority, right_priority) > -np.inf
            )
            left_first = left_priority >= right_priority
            pair_idx = pair_idx[is_active]
            left = (left + left_first)[is_active]
            right = (right + ~left_first)[is_active]
        return is_allowed


def _parse_proto_fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into values by field number: integers for varints, raw bytes otherwise."""
    fields, offset = defaultdict(list), 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        if tag & 7 == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if tag & 7 == 2
                else ({1: 8, 5: 4}[tag & 7], offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        fields[tag >> 3].append(value)
    return fields


def _parse_singular_fields(message: bytes) -> dict:
    return {
        field_number: values[-1]
        for field_number, values in _parse_proto_fields(message).items()
    }


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 128:
        value = value | (message[offset] & 127) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
