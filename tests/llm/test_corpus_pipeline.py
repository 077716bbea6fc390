"""Test the pipeline on a corpus with one synthetic case for each stage, including a fake password."""

from random import Random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from barsignal.folders import write_and_reload
from barsignal.llm.pieces import decode
from barsignal.small_tables import create_small_df
from tests.llm.support import collect_by_doc_id, generate_text
from tests.llm.test_odd_input import CONFLICTING_COLUMNS
from tests.llm.test_toxicity import generate_labelled_texts, create_labels_df

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
QUESTION = generate_text(Random(29), 15, "ru")
ORIGINAL = generate_text(Random(30), 2000)
PLANTED_TEXTS = {
    1000: "you blargh, you snorkwit",
    1001: ORIGINAL,
    1002: f"{ORIGINAL} again",
    1003: f"as they say: {QUESTION}!",
    1004: "log in with password=hunter2hunter2 today",
    1005: None,
    1006: "",
}
LABELLED_TEXTS = list(generate_labelled_texts(31, 300))


def write_tables(spark, output_dir, texts, labels, benchmark_items):
    rows = [
        (doc_id, text, None, "test", None if text is None else len(text))
        for doc_id, text in texts.items()
    ]
    write_and_reload(
        create_small_df(spark, rows, SCHEMA), f"{output_dir}/documents.parquet"
    )
    write_and_reload(create_labels_df(spark, labels), f"{output_dir}/labels.parquet")
    write_and_reload(
        create_small_df(spark, benchmark_items, "item_id bigint, text string"),
        f"{output_dir}/benchmark.parquet",
    )
    return str(output_dir)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    texts = {
        doc_id: text for doc_id, (text, _) in enumerate(LABELLED_TEXTS)
    } | PLANTED_TEXTS
    labels = [
        (doc_id, int(bool(spans))) for doc_id, (_, spans) in enumerate(LABELLED_TEXTS)
    ]
    return write_tables(
        spark, tmp_path_factory.mktemp("corpus"), texts, labels, [(1, QUESTION)]
    )


def test_pipeline_filters_redacts_and_tokenizes_documents(spark, data_dir):
    result_df = corpus_pipeline.run(spark, data_dir)
    expected = [
        *(text for text, spans in LABELLED_TEXTS if not spans),
        ORIGINAL,
        "log in with password=[SECRET] today",
    ]
    actual = collect_by_doc_id(decode(result_df), "text", "n_chars", "decoded_text")
    assert actual == [*((text, len(text), text) for text in expected), (None, None, "")]
    assert result_df.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "token_ids",
        "n_tokens",
    ]


def test_stages_handle_duplicate_rows_and_preserve_conflicting_columns(
    spark, data_dir, tmp_path
):
    test_cases_df = spark.read.parquet(f"{data_dir}/documents.parquet").where(
        "doc_id >= 1000"
    )
    docs = test_cases_df.union(test_cases_df).union(
        create_small_df(spark, [(None, "no id", None, None, None)], SCHEMA)
    )
    docs, row_counts = (
        docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine"))),
        [],
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs, data_dir)
        assert result_df.dtypes == docs.dtypes
        docs = write_and_reload(result_df, f"{tmp_path}/{name}")
        row_counts.append(docs.count())
    assert row_counts == [13, 5, 4, 4]
    assert {row[5:] for row in docs.collect()} == {("mine",) * len(CONFLICTING_COLUMNS)}
    assert collect_by_doc_id(
        corpus_pipeline.tokenize(spark, docs, data_dir), "n_tokens"
    )[2:] == [0, 2]


def test_empty_input_produces_empty_output(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, {}, [], [])).collect()
        == []
    )
