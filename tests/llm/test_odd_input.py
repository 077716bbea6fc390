"""Edge-case tests for document operators: nulls, very long texts, duplicate rows, column name conflicts, empty input."""

from random import Random

import pytest
from pyspark.sql import functions as F

from barsignal.llm import (
    decontamination,
    language_id,
    personal_data,
    pieces,
    pseudo_likelihood,
    repeats,
    secret_scan,
    simhash,
    toxicity,
)
from barsignal.llm.personal_data_examples import generate_synthetic_examples
from barsignal.small_tables import create_small_df
from tests.llm.support import create_documents_df, generate_text
from tests.support import assert_rows
from tests.test_lost_executors import lose_shuffle_outputs

#: Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMNS = (
    "n_words hit_words item_ids longest_match removed_spans kept_text lang_pred token_ids personal_spans secret_spans "
    "fingerprint toxicity pseudo_perplexity row key doc digest start end found first lot n count toxic spans a.b"
).split()

OPERATORS = {
    "hit_words": lambda df: decontamination.find_contamination(
        df, df.selectExpr("doc_id AS item_id", "left(text, 60) AS text")
    ),
    "kept_text": repeats.remove_repeats,
    "lang_pred": lambda df: language_id.identify_languages(
        df, language_id.train_filters(df)
    ),
    "token_ids": pieces.encode,
    "personal_spans": lambda df: personal_data.find_pii(
        df, personal_data.train_tagger(generate_synthetic_examples(df))
    ),
    "secret_spans": secret_scan.find_secrets,
    "fingerprint": simhash.add_fingerprints,
    "toxicity": lambda df: toxicity.score_toxicity(
        df,
        toxicity.train_on_documents(
            df, df.selectExpr("doc_id", "doc_id % 2 AS toxic", "text")
        ),
    ),
    "n_words": lambda df: pseudo_likelihood.score_documents(
        df, pseudo_likelihood.train_model(df)
    ),
}


@pytest.fixture(scope="module")
def odd_documents(spark):
    """Return synthetic edge-case documents. The last text is deliberately invalid UTF-8."""
    duplicate_row = (1, generate_text(Random(27), 80).encode(), "en")
    texts = [None, "", " \n", "\0", "😀"]
    texts += [
        generate_text(Random(28), 200_000, "de"),
        "x" * 300_000,
        "1 " * 20_000,
        "a." * 50_000 + "@",
    ]
    rows = [
        (doc_id, text and text.encode(), [None, "de"][doc_id % 2])
        for doc_id, text in enumerate(texts, 2)
    ]
    rows += [
        duplicate_row,
        duplicate_row,
        (None, b"no id", "en"),
        (-(2**63), b"broken \xff\xc3 bytes " * 20, "en"),
    ]
    docs_df = create_small_df(spark, rows, "doc_id bigint, text binary, lang string")
    docs_df = docs_df.withColumn("text", F.expr("string(text)"))
    return docs_df.withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine"))
    ).repartition(3)


@pytest.mark.parametrize("column", OPERATORS)
def test_returns_result_for_every_row_and_preserves_other_columns(
    odd_documents, column
):
    result_df = OPERATORS[column](odd_documents)
    assert result_df.columns[: len(odd_documents.columns)] == odd_documents.columns
    assert len(set(result_df.columns)) == len(result_df.columns)
    passthrough_expr = "concat(row, key, doc, digest, start, end, found, first, lot, n, count, toxic, spans, `a.b`)"
    rows = result_df.selectExpr(
        "doc_id", f"xxhash64({column})", f"string({column}) <> 'mine'", passthrough_expr
    ).collect()
    assert_rows([row[:1] for row in rows], odd_documents.select("doc_id"))
    assert len(set(rows)) == len(rows) - 1
    assert {row[2:] for row in rows} == {(True, "mine" * 14)}


@pytest.mark.parametrize("column", OPERATORS)
def test_empty_input_returns_empty_output(odd_documents, column):
    assert OPERATORS[column](odd_documents.limit(0)).select(column).collect() == []


@pytest.mark.parametrize("column", OPERATORS)
def test_returns_non_null_result_when_all_texts_are_null(odd_documents, column):
    (row,) = (
        OPERATORS[column](odd_documents.where("text IS NULL")).select(column).collect()
    )
    assert row[0] is not None


@pytest.mark.parametrize(
    "operator",
    [repeats.remove_repeats, simhash.drop_near_duplicates],
    ids=["repeats", "simhash"],
)
def test_results_are_unchanged_after_losing_all_shuffle_outputs(spark, operator):
    rng = Random(33)
    result_df = operator(
        create_documents_df(spark, [generate_text(rng, 40) for _ in range(20)] * 3)
    )
    expected = result_df.toArrow()
    lose_shuffle_outputs(spark)
    assert_rows(result_df, expected)
