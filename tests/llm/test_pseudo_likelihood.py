"""Tests for the masked language model's probabilities, gradients and scores on held-out texts."""

import math
from collections import Counter
from random import Random

import numpy as np
import pytest

from barsignal.llm.pseudo_likelihood import (
    TrainingSettings,
    score_documents,
    train_model,
)
from barsignal.llm.window_network import NetworkShape, WindowNetwork
from barsignal.llm.words import Words
from tests.llm.support import collect_by_doc_id, create_documents_df, generate_text

TINY_SHAPE = NetworkShape(reach=1, n_classes=3, embedding_size=2, hidden_size=4)


def generate_sentences(rng, n_sentences):
    """Generate sentences of three words that share a numeric suffix, so each is predictable from either neighbour."""
    return " ".join(
        f"who{n} does{n} what{n}." for n in rng.choices(range(12), k=n_sentences)
    )


@pytest.fixture
def network():
    n_parameters = len(WindowNetwork.from_counts(TINY_SHAPE, np.ones(9)).parameters)
    return WindowNetwork(TINY_SHAPE, np.random.default_rng(0).normal(size=n_parameters))


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(25)
    docs_df = create_documents_df(
        spark,
        [*(generate_sentences(rng, 100) for _ in range(600)), None, "rare"],
        partitions=2,
    )
    return train_model(
        docs_df, TrainingSettings(NetworkShape(n_classes=8), mask_rate=1.0, rate=0.03)
    )


def test_token_probabilities_sum_to_one(network):
    assert np.exp(
        network.log_probabilities(np.tile([4, 7], (9, 1)), np.arange(9))
    ).sum() == pytest.approx(1)


def test_gradient_matches_finite_differences(network):
    contexts = np.array([[1, 1], [0, 8], [1, 5], [2, 3]])
    tokens = np.array([0, 2, 2, 7])

    def compute_loss(parameters):
        return (
            -WindowNetwork(TINY_SHAPE, parameters)
            .log_probabilities(contexts, tokens)
            .sum()
        )

    steps = 1e-6 * np.eye(len(network.parameters))
    expected = [
        (
            compute_loss(network.parameters + step)
            - compute_loss(network.parameters - step)
        )
        / 2e-6
        for step in steps
    ]
    assert network.gradient(contexts, tokens) == pytest.approx(expected, abs=1e-6)


def test_score_sums_log_probabilities_of_individually_masked_words(spark, model):
    texts = ["Who3 does3, WHAT3 unseen rare who1", "does5"]
    network = WindowNetwork(model.shape, model.parameters)
    expected = []
    for text in texts:
        tokens, counts = model.lexicon.encode(Words([text.encode()]))
        padded, context_offsets = np.pad(tokens, 2), np.array([[0, 1, 3, 4]])
        log_probs = (
            network.log_probabilities(padded[i + context_offsets], tokens[[i]])
            for i in range(len(tokens))
        )
        expected.append(
            sum(log_probs)[0]
            + np.log(counts.clip(1) / model.lexicon.token_counts[tokens]).sum()
        )
    scored_df = score_documents(create_documents_df(spark, texts, partitions=1), model)
    assert collect_by_doc_id(scored_df, "pseudo_log_likelihood") == pytest.approx(
        expected, rel=1e-5
    )


def test_held_out_text_has_much_lower_perplexity_than_shuffled_text(spark, model):
    rng = Random(26)
    words = generate_sentences(rng, 100).split()
    docs_df = create_documents_df(
        spark, [" ".join(words), " ".join(rng.sample(words, len(words))), None, "?!"]
    )
    fluent_ppl, shuffled_ppl, *no_word_ppls = collect_by_doc_id(
        score_documents(docs_df, model), "pseudo_perplexity"
    )
    assert fluent_ppl < 2 and shuffled_ppl > 36 and no_word_ppls == [None, None]


@pytest.mark.parametrize("max_lexicon", [10, 1000])
def test_word_counts_match_corpus_with_broadcast_or_join(spark, max_lexicon):
    rng = Random(32)
    texts = [generate_text(rng, 60) for _ in range(10)]
    counts = Counter(" ".join(texts).split())
    docs_df = create_documents_df(spark, texts)
    untrained_model = train_model(
        docs_df, TrainingSettings(TINY_SHAPE, max_lexicon, epochs=0)
    )
    assert len(untrained_model.lexicon.words) == min(
        max_lexicon, sum(n > 1 for n in counts.values())
    )
    # The boundary token and the two shared tokens each add a pseudocount of one.
    expected = [
        sum(math.log(counts[word] / (600 + 3)) for word in text.split())
        for text in texts
    ]
    assert collect_by_doc_id(
        score_documents(docs_df, untrained_model), "pseudo_log_likelihood"
    ) == pytest.approx(expected)


def test_empty_corpus_produces_uniform_model(spark):
    scored_df = score_documents(
        create_documents_df(spark, ["any text"]),
        train_model(create_documents_df(spark, []), TrainingSettings(TINY_SHAPE)),
    )
    assert collect_by_doc_id(scored_df, "pseudo_log_likelihood") == pytest.approx(
        [-2 * math.log(9)]
    )
