"""Test the linear-chain CRF against brute-force enumeration of all tag sequences."""

from itertools import product

import numpy as np
import pytest

from barsignal.llm.arrays import change_mask, segment_ids
from barsignal.llm.chain_crf import ChainCrf, fit_crf


def decode_by_brute_force(transitions, scores):
    """Return the highest-scoring tag path and the marginal probabilities for one sequence."""
    n_tags, length = scores.shape
    paths = np.array(list(product(range(n_tags), repeat=length)))
    previous_tags = np.pad(paths, ((0, 0), (1, 0)))[:, :-1]
    path_scores = (
        scores[paths, np.arange(length)] + transitions[previous_tags, paths]
    ).sum(axis=1)
    unnormalized_probs = np.exp(path_scores - path_scores.max())
    return (
        paths[path_scores.argmax()],
        np.array([unnormalized_probs @ (paths == tag) for tag in range(n_tags)])
        / unnormalized_probs.sum(),
    )


@pytest.mark.parametrize("seed", range(8))
def test_batched_marginals_and_decoding_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    lengths = rng.integers(1, 8, 40)
    crf = ChainCrf(np.zeros((3, 1)), rng.normal(0, 2, (3, 3)))
    scores = rng.normal(0, 3, (3, lengths.sum())) + [[seed], [0], [0]]
    sequences = np.split(scores, lengths.cumsum()[:-1], axis=1)
    best_paths, marginals = zip(
        *(decode_by_brute_force(crf.transitions, sequence) for sequence in sequences)
    )
    start_mask = change_mask(segment_ids(lengths))
    assert crf.marginals(scores, start_mask) == pytest.approx(
        np.hstack(marginals), abs=1e-9
    )
    assert (
        crf.decode(scores, np.arange(lengths.sum()), start_mask).tolist()
        == np.concatenate(best_paths).tolist()
    )


def test_evidence_propagates_through_long_sequence_with_high_transition_penalty():
    crf = ChainCrf(np.zeros((2, 1)), np.array([[0.0, -30], [-30, 0]]))
    scores = np.zeros((2, 1000))
    scores[1, -1] = 60
    # The single transition to tag 1 is equally likely at each token.
    assert crf.marginals(scores, np.arange(1000) == 0)[1] == pytest.approx(
        np.arange(1, 1001) / 1000, abs=1e-9
    )


def test_training_learns_transition_dependent_tags():
    is_marked = np.random.default_rng(0).random(6000) < 0.2
    start_mask = np.arange(6000) % 20 == 0
    features = is_marked[None].astype(int)
    tags = np.select([is_marked, np.roll(is_marked, 1) & ~start_mask], [1, 2])
    crf = fit_crf(
        features[:, :4000],
        tags[:4000],
        start_mask[:4000],
        (3, 2),
        n_steps=300,
        batch_sequences=20,
    )
    assert (
        crf.decode(crf.weights, features[0, 4000:], start_mask[4000:]).tolist()
        == tags[4000:].tolist()
    )
