"""Tests for language identification on held-out texts."""

from dataclasses import replace
from random import Random

import numpy as np
import pytest

from barsignal.llm.language_id import identify_languages, train_filters
from barsignal.small_tables import create_small_df
from tests.llm.support import (
    SYLLABLES,
    collect_by_doc_id,
    create_documents_df,
    generate_text,
)


def create_labelled_df(spark, rows):
    return create_small_df(spark, rows, "lang string, text string")


@pytest.fixture(scope="module")
def filters(spark):
    rng = Random(8)
    rows = [
        (language, generate_text(rng, 100, language))
        for language in ["en", *SYLLABLES] * 30
    ]
    mislabelled = ("de", generate_text(rng, 100, "en"))
    return train_filters(
        create_labelled_df(
            spark, [*rows, mislabelled, (None, "qqq"), ("xx", None), ("yy", "123")]
        )
    )


def test_identifies_language_of_short_held_out_texts(spark, filters):
    rng, languages = Random(9), list(SYLLABLES) * 30
    texts = [generate_text(rng, 4, language).upper() for language in languages]
    predictions = collect_by_doc_id(
        identify_languages(create_documents_df(spark, texts), filters),
        "lang_pred",
        "lang_score",
    )
    assert [language for language, _ in predictions] == languages
    assert all(0.7 < score <= 1 for _, score in predictions)


def test_texts_without_letters_are_undetermined_and_unseen_letters_tie(spark, filters):
    predictions_df = identify_languages(
        create_documents_df(spark, [None, "", "12 + 3 = ½", "字"]), filters
    )
    assert collect_by_doc_id(predictions_df, "lang_pred", "lang_score") == [
        ("und", 0)
    ] * 3 + [("de", 0)]


def test_corrects_for_false_positive_rate_of_saturated_filter(spark, filters):
    noise = (np.random.default_rng(0).random(filters.masks.shape) < 0.9).astype(
        np.uint8
    )
    saturated = replace(filters, masks=filters.masks | noise)
    corrected = replace(
        saturated,
        false_positive_rates=np.array([0.9**3, *filters.false_positive_rates[1:]]),
    )
    rng = Random(10)
    docs_df = create_documents_df(
        spark, [generate_text(rng, 300) + "".join(rng.choices("αβγδεζηθικλμ", k=2000))]
    )
    assert collect_by_doc_id(identify_languages(docs_df, saturated), "lang_pred") == [
        "de"
    ]
    assert collect_by_doc_id(identify_languages(docs_df, corrected), "lang_pred") == [
        "en"
    ]


def test_supports_more_than_64_languages(spark):
    rows = [(f"l{i:02d}", chr(0x4E00 + i) * 5) for i in range(70)]
    predictions_df = identify_languages(
        create_documents_df(spark, [text for _, text in rows]),
        train_filters(create_labelled_df(spark, rows)),
    )
    assert collect_by_doc_id(predictions_df, "lang_pred") == [
        language for language, _ in rows
    ]


def test_predicts_undetermined_when_training_set_is_empty(spark):
    predictions_df = identify_languages(
        create_documents_df(spark, ["text"]),
        train_filters(create_labelled_df(spark, [])),
    )
    assert collect_by_doc_id(predictions_df, "lang_pred", "lang_score") == [("und", 0)]
