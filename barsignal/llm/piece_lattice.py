"""Find the best segmentation into pieces with an Aho-Corasick automaton and a single Viterbi pass.

Each character moves the automaton to a state whose output links list every piece ending at that position.
Each matching piece relaxes the best score at its end position using the score at its start position.

In a unigram model, a piece's score is its log-probability. BPE scores are only merge priorities, so their sum
is meaningless. For BPE, a piece instead scores 0 if it forms a valid BPE pair with the previous piece and
negative infinity otherwise. This leaves a single path: the segmentation that BPE merging produces.
"""

from collections import deque
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from barsignal.llm.arrays import lengths_to_offsets, concat_ranges
from barsignal.llm.piece_vocabulary import BpePairValidator, Vocabulary

_ROOT = 0
_NO_PIECE = -1
_CODE_BITS = 21
_UNKNOWN_PENALTY = 10.0
_PAIR_CACHE_SLOTS = 1_048_573
# Strings advance in lockstep, one array operation per character. Past this length, too few remain to benefit.
_MAX_LOCKSTEP_LENGTH = 512


class PieceLattice:
    """Segments strings using an Aho-Corasick automaton over a vocabulary's pieces."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._rule = BpePairValidator(vocabulary) if vocabulary.is_bpe else None
        ids = self._rule.reachable if self._rule else vocabulary.ids
        unknown_id = vocabulary.unknown_id
        self._lengths = np.array(list(map(len, vocabulary.pieces)))
        self._lengths[unknown_id] = 1
        self._scores = np.zeros(len(self._lengths))
        if not self._rule:
            self._scores[:] = vocabulary.scores
            self._scores[unknown_id] = self._scores.min() - _UNKNOWN_PENALTY

        # Each state is a prefix of a piece. Sorting by length ensures that its failure state is built first.
        prefixes = sorted(
            {piece[:end] for piece in ids for end in range(len(piece) + 1)},
            key=lambda p: (len(p), p),
        )
        state_by_prefix = {prefix: state for state, prefix in enumerate(prefixes)}
        self._goto = {
            state_by_prefix[prefix[:-1]] << _CODE_BITS
            | ord(prefix[-1]): state_by_prefix[prefix]
            for prefix in prefixes[1:]
        }
        self._failure = np.full(len(prefixes), _ROOT)
        self._first_output = np.full(len(prefixes), unknown_id)
        self._output_link = np.full(len(self._lengths), _NO_PIECE)
        for state, prefix in enumerate(prefixes):
            if len(prefix) > 1:
                self._failure[state] = self._step(
                    int(self._failure[state_by_prefix[prefix[:-1]]]), ord(prefix[-1])
                )
            suffix_output = self._first_output[self._failure[state]]
            self._first_output[state] = ids.get(prefix, suffix_output)
            if prefix in ids and len(prefix) > 1:
                self._output_link[ids[prefix]] = suffix_output
        self._edges = pd.Index(list(self._goto), np.int64)

    def segment(self, strings: pa.Array) -> pa.ListArray:
        """Return the token ids of each string."""
        lengths = np.asarray(pc.utf8_length(strings)).astype(np.int64)
        # Each string gets a start position in the lattice, followed by one position per character.
        padded = pc.binary_join_element_wise("", strings, " ")
        codepoints = np.frombuffer(
            "".join(padded.to_numpy(zero_copy_only=False)).encode("utf-32-le"),
            np.uint32,
        )
        starts = lengths_to_offsets(lengths + 1)
        last_piece = np.full(len(codepoints), self.vocabulary.unknown_id)
        on_best_path = np.zeros(len(codepoints), bool)

        is_short = lengths <= _MAX_LOCKSTEP_LENGTH
        self._viterbi_in_step(
            codepoints,
            starts[:-1][is_short],
            lengths[is_short],
            last_piece,
            on_best_path,
        )
        for i in np.flatnonzero(~is_short):
            span = slice(starts[i], starts[i + 1])
            self._viterbi_alone(
                codepoints[span].tolist(), last_piece[span], on_best_path[span]
            )

        token_ends = np.flatnonzero(on_best_path)
        tokens = last_piece[token_ends].astype(np.int32)
        offsets = token_ends.searchsorted(starts)
        unknown_idx = np.flatnonzero(tokens == self.vocabulary.unknown_id)
        if len(self.vocabulary.byte_ids) and len(unknown_idx):
            fallback_bytes = [
                chr(codepoint).encode()
                for codepoint in codepoints[token_ends[unknown_idx]]
            ]
            widths = np.ones(len(tokens), np.int64)
            widths[unknown_idx] = list(map(len, fallback_bytes))
            tokens = np.repeat(tokens, widths)
            new_offsets = lengths_to_offsets(widths)
            tokens[concat_ranges(new_offsets[unknown_idx], widths[unknown_idx])] = (
                self.vocabulary.byte_ids[list(b"".join(fallback_bytes))]
            )
            offsets = new_offsets[offsets]
        return pa.ListArray.from_arrays(offsets, tokens)

    def _viterbi_in_step(
        self,
        codepoints,
        starts,
        lengths,
        last_piece: np.ndarray,
        on_best_path: np.ndarray,
    ) -> None:
        """Run vectorised Viterbi: record the best piece ending at each position and mark each string's best path."""
        best_scores = np.full(len(codepoints), -np.inf)
        best_scores[starts] = 0
        positions = starts
        remaining = lengths
        states = np.full(len(starts), _ROOT)
        while (is_active := remaining > 0).any():
            positions = positions[is_active] + 1
            remaining = remaining[is_active] - 1
            states = self._steps(states[is_active], codepoints[positions])
            piece_ends = positions
            piece_ids = self._first_output[states]
            while len(piece_ends):
                piece_starts = piece_ends - self._lengths[piece_ids]
                path_scores = best_scores[piece_starts] + self._scores[piece_ids]
                improved = np.flatnonzero(path_scores > best_scores[piece_ends])
                if self._rule:
                    improved = improved[
                        self._may_follow(
                            last_piece[piece_starts[improved]], piece_ids[improved]
                        )
                    ]
                best_scores[piece_ends[improved]], last_piece[piece_ends[improved]] = (
                    path_scores[improved],
                    piece_ids[improved],
                )
                piece_ids = self._output_link[piece_ids]
                pending = np.flatnonzero(piece_ids != _NO_PIECE)
                piece_ends = piece_ends[pending]
                piece_ids = piece_ids[pending]
        positions = starts + lengths
        while (is_active := positions > starts).any():
            positions = positions[is_active]
            starts = starts[is_active]
            on_best_path[positions] = True
            positions = positions - self._lengths[last_piece[positions]]

    def _viterbi_alone(
        self, codepoints: list[int], last_piece: np.ndarray, on_best_path: np.ndarray
    ) -> None:
        """Run the scalar equivalent of ``_viterbi_in_step`` on a single long string."""
        first_output, output_link, lengths, scores = self._as_lists
        pieces, pair_cache = self.vocabulary.pieces, {}

        def is_valid_pair(*pair: int) -> bool:
            if pair not in pair_cache:
                parts = [pieces[i] for i in pair]
                is_unconstrained = not self._rule or self.vocabulary.unknown_id in pair
                pair_cache[pair] = (
                    is_unconstrained
                    or deque(self.vocabulary.merges("".join(parts)), 1)[0][0] == parts
                )
            return pair_cache[pair]

        best_scores = [0.0] + [-np.inf] * (len(codepoints) - 1)
        best_pieces = last_piece.tolist()
        state = _ROOT
        for pos in range(1, len(codepoints)):
            state = self._step(state, codepoints[pos])
            piece_id = first_output[state]
            while piece_id != _NO_PIECE:
                start = pos - lengths[piece_id]
                if best_scores[start] + scores[piece_id] > best_scores[
                    pos
                ] and is_valid_pair(best_pieces[start], piece_id):
                    best_scores[pos], best_pieces[pos] = (
                        best_scores[start] + scores[piece_id],
                        piece_id,
                    )
                piece_id = output_link[piece_id]
        last_piece[:], pos = best_pieces, len(codepoints) - 1
        while pos:
            on_best_path[pos] = True
            pos -= lengths[best_pieces[pos]]

    def _step(self, state: int, codepoint: int) -> int:
        """Return the next state for a character, following failure links as needed."""
        while state != _ROOT and state << _CODE_BITS | codepoint not in self._goto:
            state = int(self._failure[state])
        return self._goto.get(state << _CODE_BITS | codepoint, _ROOT)

    def _steps(self, states: np.ndarray, codepoints: np.ndarray) -> np.ndarray:
        """Vectorised ``_step``. Edge ``i`` leads to state ``i + 1``, so a missing edge (-1) maps to the root."""
        next_states = self._edges.get_indexer(states << _CODE_BITS | codepoints) + 1
        failed = np.flatnonzero((next_states == _ROOT) & (states != _ROOT))
        if len(failed):
            next_states[failed] = self._steps(
                self._failure[states[failed]], codepoints[failed]
            )
        return next_states

    def _may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Validate BPE pairs, caching each result as ``2 * pair_key + is_valid``."""
        pair_keys = left * len(self._lengths) + right
        entries = self._pair_cache[pair_keys % _PAIR_CACHE_SLOTS]
        misses = np.flatnonzero(entries >> 1 != pair_keys)
        entries[misses] = 2 * pair_keys[misses] + self._rule.allows(
            left[misses], right[misses]
        )
        self._pair_cache[pair_keys[misses] % _PAIR_CACHE_SLOTS] = entries[misses]
        return entries & 1 == 1

    @cached_property
    def _pair_cache(self) -> np.ndarray:
        return np.full(_PAIR_CACHE_SLOTS, -1)

    @cached_property
    def _as_lists(self) -> list[list]:
        return [
            table.tolist()
            for table in (
                self._first_output,
                self._output_link,
                self._lengths,
                self._scores,
            )
        ]
