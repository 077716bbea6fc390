"""Tests for report queries on the sample tables, compared with SQL, brute-force results or held-out labels."""

import hashlib
import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from barsignal.llm import queries, queries_sql
from barsignal.llm.pieces import DEFAULT_MODEL
from barsignal.llm.tables import get_tokenizer_path
from tests.llm.support import collect_by_doc_id
from tests.llm.test_neighbours import brute_force_neighbours
from tests.llm.test_personal_data import well_formed
from tests.llm.test_repeats import deduplicate_by_brute_force
from tests.llm.test_secret_scan import known_forms
from tests.llm.test_simhash import find_connected_components, fingerprint
from tests.support import assert_rows


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def docs(data_dir):
    return pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id").to_pydict()


def assign_fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.benchmark_overlap, queries_sql.BENCHMARK_OVERLAP),
        (queries.repeated_passages, queries_sql.REPEATED_PASSAGES),
    ],
    ids=["overlap", "repeats"],
)
def test_query_matches_reference_sql(spark, data_root, query, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.register(
                name, pq.read_table(f"{data_root}/sf0.001/{name}.parquet")
            )
        expected = pa.table(connection.sql(statement))
    actual = (
        query(spark, f"{data_root}/sf0.001").select(expected.column_names).toArrow()
    )
    assert actual.schema.types == expected.schema.types
    assert_rows(actual, expected)


def test_deduplicated_bytes_match_brute_force(spark, data_dir, docs):
    expected = [
        hashlib.sha256(kept_bytes).hexdigest()
        for kept_bytes in deduplicate_by_brute_force(docs["text"], 100)
    ]
    assert (
        collect_by_doc_id(queries.repeated_passages(spark, data_dir), "kept_sha256")
        == expected
    )


def test_nearest_embeddings_recall(spark, data_root):
    table = pq.read_table(f"{data_root}/sf0.1/embeddings.parquet").to_pydict()
    vectors = dict(zip(table["vec_id"], table["embedding"]))
    exact_pairs = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_neighbours(
            vectors, [i for i in vectors if i % 100 == 0]
        )
    }
    approx_df = queries.nearest_embeddings(spark, f"{data_root}/sf0.1")
    assert approx_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert approx_df.count() == len(exact_pairs)
    assert len(
        exact_pairs & set(approx_df.select("query_id", "vec_id").collect())
    ) >= 0.95 * len(exact_pairs)


def test_language_accuracy_on_held_out_documents(spark, data_dir, docs):
    actual = collect_by_doc_id(
        queries.document_languages(spark, data_dir), "held_out", "lang_pred"
    )
    assert [held_out for held_out, _ in actual] == [
        assign_fold(doc_id, 4) == 2 for doc_id in docs["doc_id"]
    ]
    assert (
        np.mean(
            [
                predicted == lang
                for (held_out, predicted), lang in zip(actual, docs["lang"])
                if held_out
            ]
        )
        > 0.98
    )


def test_tokens_match_sentencepiece(spark, data_dir, docs):
    expected = SentencePieceProcessor(
        model_file=get_tokenizer_path(DEFAULT_MODEL)
    ).encode(docs["text"])
    actual = collect_by_doc_id(
        queries.document_tokens(spark, data_dir), "n_tokens", "token_ids", "round_trip"
    )
    assert actual == [(len(ids), ids, True) for ids in expected]


@pytest.mark.parametrize(
    ("query", "spans_of", "kinds"),
    [
        (queries.personal_data_report, well_formed, ("email", "ip", "card", "phone")),
        (queries.secrets_report, known_forms, ("assign", "access", "hex")),
    ],
    ids=["personal", "secret"],
)
def test_span_reports_match_reference_regexes(
    spark, data_dir, docs, query, spans_of, kinds
):
    actual = collect_by_doc_id(
        query(spark, data_dir), "spans", "base_sha256", *(f"n_{kind}" for kind in kinds)
    )
    for text, (reported_spans, digest, *counts) in zip(
        docs["text"], actual, strict=True
    ):
        expected_spans = [":".join(map(str, span)) for span in spans_of(text)]
        assert digest == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        assert counts == [
            sum(span.startswith(kind) for span in expected_spans) for kind in kinds
        ]
        assert [
            span for span in reported_spans.split(",") if span in expected_spans
        ] == expected_spans
    assert (
        sum(
            bool(reported_spans) and not any(counts)
            for reported_spans, _, *counts in actual
        )
        <= len(actual) // 500
    )


def test_near_duplicates_match_brute_force(spark, data_dir, docs):
    fingerprints = list(map(fingerprint, docs["text"]))
    roots = find_connected_components(fingerprints, 4)
    expected = [
        (f"{value:016x}", docs["doc_id"][root])
        for value, root in zip(fingerprints, roots)
    ]
    assert (
        collect_by_doc_id(
            queries.near_duplicates(spark, data_dir), "fingerprint", "component_id"
        )
        == expected
    )


def test_toxicity_f1_on_held_out_documents(spark, data_root):
    labels_df = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    rows = (
        queries.toxicity_scores(spark, f"{data_root}/sf0.1")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (assign_fold(row.doc_id, 5) == 0)
        and row.predicted == (0.5 <= row.score <= 1)
        for row in rows
    )
    predicted, toxic = np.array(
        [(row.predicted, row.toxic) for row in rows if row.held_out]
    ).T
    assert 2 * predicted @ toxic / (predicted.sum() + toxic.sum()) > 0.9


def test_fluency_scores_cover_every_document(spark, data_dir, docs):
    actual = collect_by_doc_id(
        queries.fluency_scores(spark, data_dir),
        "n_words",
        "pseudo_log_likelihood",
        "pseudo_perplexity",
    )
    n_words = [
        len("".join(c if c.isalnum() else " " for c in text).split())
        for text in docs["text"]
    ]
    assert [n for n, _, _ in actual] == n_words
    assert all(
        log_likelihood < 0 and perplexity == pytest.approx(np.exp(-log_likelihood / n))
        for n, log_likelihood, perplexity in actual
        if n
    )
