"""A linear-chain conditional random field (CRF) over hashed features: training, marginals and Viterbi decoding.

Sequences are concatenated into one flat token stream, where ``is_seq_start`` marks the first token of each.
Tag 0 is the *outside* tag, which also serves as the implicit start state of every sequence.
"""

from dataclasses import dataclass
from itertools import count

import numpy as np

from barsignal.llm.arrays import concat_ranges, shift_right

OUTSIDE_TAG = 0

_LANE_LENGTH = 32
_MAX_SCORE_GAP = 100.0


@dataclass(frozen=True)
class ChainCrf:
    """The parameters of a linear-chain CRF.

    Attributes:
        weights: Emission weights, indexed by tag (row) and feature (column).
        transitions: Transition scores, indexed by previous tag (row) and next tag (column).
    """

    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Compute emission scores per tag (row) and token (column), given one row of feature ids per template."""
        return sum(self.weights.take(feature_ids, axis=1) for feature_ids in features)

    def marginals(self, scores: np.ndarray, is_seq_start: np.ndarray) -> np.ndarray:
        """Return the marginal probability of each tag at each token, given the token's whole sequence."""
        return self.expectations(scores, is_seq_start)[0]

    def expectations(
        self, scores: np.ndarray, is_seq_start: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the ``marginals`` and expected transition counts with the forward-backward algorithm."""
        potentials = np.exp(np.maximum(scores - scores.max(axis=0), -_MAX_SCORE_GAP))
        exp_transitions = np.exp(self.transitions)
        forward = _propagate_messages(
            exp_transitions.T, potentials, is_seq_start, exp_transitions[OUTSIDE_TAG]
        )
        backward = _propagate_messages(
            exp_transitions,
            potentials[:, ::-1],
            np.roll(is_seq_start, -1)[::-1],
            np.ones(len(exp_transitions)),
        )[:, ::-1]
        prev_forward = np.where(
            is_seq_start,
            np.eye(len(exp_transitions))[:, [OUTSIDE_TAG]],
            np.roll(forward, 1, axis=1),
        )
        prior = exp_transitions.T @ prev_forward
        evidence = backward / (prior * backward).sum(axis=0)
        return prior * evidence, exp_transitions * (prev_forward @ evidence.T)

    def decode(
        self, scores: np.ndarray, score_idx: np.ndarray, is_seq_start: np.ndarray
    ) -> np.ndarray:
        """Viterbi-decode the tags, using ``scores[:, score_idx[i]]`` for token ``i``. Ties go to the lower tag.

        If *outside* outscores the other tags by more than any two transitions can offset, the token is outside
        regardless of its neighbours. Sequences are split at these tokens, and only the spans between them are searched.
        """
        transitions = self.transitions
        max_gain = (transitions - transitions[:, [OUTSIDE_TAG]]).max(axis=0) + (
            transitions - transitions[OUTSIDE_TAG]
        ).max(axis=1).clip(0)
        is_candidate = ((scores + max_gain[:, None]).max(axis=0) > scores[OUTSIDE_TAG])[
            score_idx
        ]
        continues_span = is_candidate & shift_right(is_candidate, False) & ~is_seq_start
        starts = np.flatnonzero(is_candidate & ~continues_span)
        ends = np.flatnonzero(is_candidate & ~np.roll(continues_span, -1))

        tags = np.full(len(score_idx), OUTSIDE_TAG, np.uint8)
        token_idx = starts
        path_scores = np.tile(transitions[OUTSIDE_TAG], (len(starts), 1))
        history = []
        while len(token_idx):
            path_scores += scores[:, score_idx[token_idx]].T
            is_last = token_idx == ends
            has_next = ~is_seq_start[(token_idx[is_last] + 1) % len(is_seq_start)]
            tags[token_idx[is_last]] = (
                path_scores[is_last] + has_next[:, None] * transitions[:, OUTSIDE_TAG]
            ).argmax(axis=1)
            token_idx = token_idx[~is_last] + 1
            ends = ends[~is_last]
            next_scores = path_scores[~is_last, None, :] + transitions.T
            path_scores = next_scores.max(axis=2)
            history.append((token_idx, next_scores.argmax(axis=2).astype(np.uint8)))
        for token_idx, backpointers in reversed(history):
            tags[token_idx - 1] = backpointers[
                np.arange(len(token_idx)), tags[token_idx]
            ]
        return tags


def fit_crf(
    features: np.ndarray,
    tags: np.ndarray,
    is_seq_start: np.ndarray,
    shape: tuple[int, int],
    n_steps: int,
    batch_sequences: int,
    learning_rate: float = 0.5,
) -> ChainCrf:
    """Fit a CRF by maximum likelihood, using AdaGrad on mini-batches of sequences sampled with a fixed seed.

    ``shape`` is ``(n_tags, n_features)``. If there are no tokens, all weights stay zero.
    """
    crf = ChainCrf(np.zeros(shape), np.zeros((shape[0], shape[0])))
    weight_grad_sq_sum = np.ones_like(crf.weights)
    transition_grad_sq_sum = np.ones_like(crf.transitions)
    starts = np.flatnonzero(is_seq_start)
    lengths = np.diff(starts, append=len(tags))
    batches = np.resize(
        np.random.default_rng(0).permutation(len(starts)),
        (n_steps, min(batch_sequences, len(starts))),
    )
    for seq_idx in batches if len(starts) else ():
        token_idx = concat_ranges(starts[seq_idx], lengths[seq_idx])
        batch_features = features.take(token_idx, axis=1)
        batch_tags = tags[token_idx]
        batch_is_seq_start = is_seq_start[token_idx]
        score_grad, transition_grad = crf.expectations(
            crf.scores(batch_features), batch_is_seq_start
        )
        score_grad[batch_tags, np.arange(len(token_idx))] -= 1
        np.subtract.at(
            transition_grad,
            (
                np.where(batch_is_seq_start, OUTSIDE_TAG, np.roll(batch_tags, 1)),
                batch_tags,
            ),
            1,
        )

        active_features, inverse_idx = np.unique(
            batch_features.ravel(), return_inverse=True
        )
        weight_grad = np.array(
            [
                np.bincount(inverse_idx, np.tile(row, len(features)))
                for row in score_grad
            ]
        )
        weight_grad_sq_sum[:, active_features] += weight_grad**2
        crf.weights[:, active_features] -= (
            learning_rate
            * weight_grad
            / np.sqrt(weight_grad_sq_sum[:, active_features])
        )
        transition_grad_sq_sum += transition_grad**2
        crf.transitions[:] -= (
            learning_rate * transition_grad / np.sqrt(transition_grad_sq_sum)
        )
    return crf


def _propagate_messages(
    transition_matrix: np.ndarray,
    potentials: np.ndarray,
    reset_mask: np.ndarray,
    initial_message: np.ndarray,
) -> np.ndarray:
    """Compute normalised messages: each token's potentials times ``transition_matrix @`` the previous message.

    Where ``reset_mask`` is set, the potentials are multiplied by ``initial_message`` instead.

    The stream is reshaped into short lanes that are updated in parallel. Each lane starts from the previous
    lane's last message, which is initially a guess, so the sweep repeats until convergence. The influence of
    the guess decays quickly, so this takes little more than one sweep, even for a single very long sequence.
    """
    n_tags, n_tokens = potentials.shape
    n_lanes = -(-n_tokens // _LANE_LENGTH)
    padding = (0, n_lanes * _LANE_LENGTH - n_tokens)
    potentials = np.pad(potentials, ((0, 0), padding), constant_values=1).reshape(
        n_tags, n_lanes, _LANE_LENGTH
    )
    potentials = potentials.transpose(2, 0, 1).copy()
    reset_mask = np.pad(reset_mask, padding).reshape(n_lanes, _LANE_LENGTH).T
    messages = np.ones_like(potentials)
    for iteration in count():
        lane_pos = iteration % _LANE_LENGTH
        message = transition_matrix @ (
            messages[lane_pos - 1] if lane_pos else np.roll(messages[-1], 1, axis=1)
        )
        message[:, reset_mask[lane_pos]] = initial_message[:, None]
        message *= potentials[lane_pos]
        message /= message.sum(axis=0)
        if (
            iteration >= _LANE_LENGTH
            and not (np.abs(message - messages[lane_pos]) > 1e-12 * message).any()
        ):
            return messages.transpose(1, 2, 0).reshape(n_tags, n_lanes * _LANE_LENGTH)[
                :, :n_tokens
            ]
        messages[lane_pos] = message
