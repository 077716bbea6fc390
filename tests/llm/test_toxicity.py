"""Tests for toxicity scoring on held-out texts. The insults are synthetic nonsense words."""

from random import Random

import pytest

from barsignal.llm.samples import bounded_sample
from barsignal.llm.toxicity import (
    drop_toxic,
    score_toxicity,
    train_on_documents,
    train_on_spans,
)
from barsignal.small_tables import create_small_df
from tests.llm.support import collect_by_doc_id, create_documents_df, generate_text

INSULTS = ["blargh", "snorkwit", "grumbosh", "grumbolt", "grumbozz"]


def generate_labelled_texts(seed, n_texts):
    """Yield (text, toxic spans) pairs in which every fifth text is toxic."""
    rng = Random(seed)
    for i in range(n_texts):
        text = generate_text(rng, rng.randint(5, 100))
        spans = []
        for insult in rng.choices(INSULTS, k=2 * (i % 5 == 0)):
            spans.append((len(text) + 1, len(text) + 1 + len(insult)))
            text = f"{text} {insult} {generate_text(rng, 10)}"
        yield text, spans


def create_labels_df(spark, rows):
    return create_small_df(spark, rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    examples = list(generate_labelled_texts(21, 400))
    examples += [
        (f"quite harmless words stand around this blargh in all copies {n}", [()])
        for n in range(60)
    ]
    labels = [(doc_id, int(bool(spans))) for doc_id, (_, spans) in enumerate(examples)]
    edge_case_labels = [labels[0], (None, 1), (1, None), (2, 7), (10**9, 1)]
    return train_on_documents(
        create_documents_df(spark, [text for text, _ in examples]),
        create_labels_df(spark, labels + edge_case_labels),
    )


def assert_finds_held_out_spans(spark, model):
    texts, expected_spans = zip(*generate_labelled_texts(22, 100))
    results = collect_by_doc_id(
        score_toxicity(create_documents_df(spark, texts), model),
        "toxicity",
        "toxic_spans",
    )
    assert [score >= 0.5 for score, _ in results] == list(map(bool, expected_spans))
    assert [
        [tuple(span.values()) for span in doc_spans] for _, doc_spans in results
    ] == list(expected_spans)


def test_model_trained_on_document_labels_predicts_scores_and_spans(spark, model):
    assert_finds_held_out_spans(spark, model)


def test_model_trained_on_span_labels_predicts_scores_and_spans(spark):
    rows = [
        *generate_labelled_texts(23, 400),
        (None, None),
        ("odd", [None, (None, None)]),
    ]
    examples = create_small_df(
        spark, rows, "text string, spans array<struct<start int, end int>>"
    )
    assert_finds_held_out_spans(spark, train_on_spans(examples))


def test_drops_unseen_inflections_but_keeps_long_clean_texts_and_benign_context(
    spark, model
):
    clean_texts = [
        None,
        "",
        "quite harmless words stand around this in all copies",
        generate_text(Random(24), 50_000),
    ]
    docs = create_documents_df(
        spark,
        [
            *clean_texts,
            "you GRUMBOKIN, you grumbolina",
            f"{clean_texts[-1]} {'blargh on ' * 40}",
        ],
    )
    assert collect_by_doc_id(drop_toxic(docs, model), "text") == clean_texts


def test_learns_rare_insult_alongside_common_insults(spark):
    rng = Random(25)
    examples = [
        (text, int(bool(spans))) for text, spans in generate_labelled_texts(21, 400)
    ]
    examples += [
        (" vexnork ".join(generate_text(rng, 15) for _ in range(3)), 1)
        for _ in range(4)
    ]
    labels = create_labels_df(
        spark, [(doc_id, label) for doc_id, (_, label) in enumerate(examples)]
    )
    model = train_on_documents(
        create_documents_df(spark, [text for text, _ in examples]), labels
    )
    clean_texts = [generate_text(rng, 45) for _ in range(20)]
    assert (
        collect_by_doc_id(
            drop_toxic(
                create_documents_df(
                    spark, [*clean_texts, " vexnork ".join(clean_texts[:3])]
                ),
                model,
            ),
            "text",
        )
        == clean_texts
    )


@pytest.mark.parametrize(("labels", "n_kept"), [([], 2), ([(0, 0)], 2), ([(0, 1)], 0)])
def test_predicts_constant_class_when_trained_on_fewer_than_two_classes(
    spark, labels, n_kept
):
    docs = create_documents_df(spark, ["some text", None])
    assert (
        drop_toxic(
            docs, train_on_documents(docs, create_labels_df(spark, labels))
        ).count()
        == n_kept
    )


def test_bounded_sample_respects_both_limits_regardless_of_partitioning(spark):
    texts = [f"{i:03d}" * 10 for i in range(100)] * 2 + ["x" * 5000]
    single_partition_df, multi_partition_df = (
        create_documents_df(spark, texts, n_partitions).select("text")
        for n_partitions in (1, 7)
    )
    assert bounded_sample(single_partition_df, 500, 1000) == bounded_sample(
        multi_partition_df, 500, 1000
    )
    assert [
        len(bounded_sample(single_partition_df, *limits))
        for limits in ((500, 1000), (20, 10**6), (500, 10**6))
    ] == [33, 20, 101]
