"""Tests for exact substring deduplication, compared with a brute-force sliding-window implementation."""

from random import Random

import pytest
from pyspark.sql import functions as F

from barsignal.llm import repeats
from barsignal.llm.repeats import RepeatSettings, remove_repeats
from tests.llm.support import collect_by_doc_id, create_documents_df, generate_text


def deduplicate_by_brute_force(texts, window_size):
    seen, deduplicated = set(), []
    for text in texts:
        data = (text or "").encode()
        is_removed = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                is_removed[start : start + window_size] = b"\1" * window_size
            seen.add(data[start : start + window_size])
        deduplicated.append(
            bytes(byte for byte, removed in zip(data, is_removed) if not removed)
        )
    return deduplicated


def generate_corpus_with_repeats():
    """Generate duplicates, near-duplicates, shared passages, periodic texts and long texts spanning several chunks."""
    rng = Random(1)
    long_text = generate_text(rng, 3000, "de")
    shared_text = generate_text(rng, 30, "ru")
    texts = [
        None,
        "",
        "short",
        long_text,
        "a" * 9000,
        "ab" * 300,
        "\0" * 150,
        long_text[777:9999],
        long_text,
        shared_text * 3,
    ]
    for _ in range(40):
        offset = rng.randrange(len(shared_text))
        texts += [
            shared_text,
            f"{shared_text[:offset]}#{shared_text[offset:]}",
            f"{generate_text(rng, 20)} {shared_text[:offset]} {generate_text(rng, 20)}",
        ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "settings",
    [
        RepeatSettings(),
        RepeatSettings(max_crowd=8, shard_bytes=4000, memory_bytes=1 << 19),
        RepeatSettings(min_bytes=13, anchor_bytes=5),
    ],
    ids=["standard", "crowded-and-spilled", "short-windows"],
)
def test_removes_exactly_the_repeated_bytes(spark, settings):
    texts = generate_corpus_with_repeats()
    actual = collect_by_doc_id(
        remove_repeats(create_documents_df(spark, texts), settings),
        "kept_bytes",
        "removed_spans",
    )
    assert [kept_bytes for kept_bytes, _ in actual] == deduplicate_by_brute_force(
        texts, settings.min_bytes
    )
    for text, (kept_bytes, spans) in zip(texts, actual):
        offsets = [offset for span in spans for offset in span.values()]
        assert offsets == sorted(set(offsets))
        assert sum(offsets[1::2]) - sum(offsets[::2]) == len(
            (text or "").encode()
        ) - len(kept_bytes)


def test_results_match_brute_force_when_anchors_are_hot_keys(spark, monkeypatch):
    monkeypatch.setattr(repeats, "HOT_KEY_ROWS", 2)
    texts = generate_corpus_with_repeats()
    assert collect_by_doc_id(
        remove_repeats(create_documents_df(spark, texts, partitions=6)), "kept_bytes"
    ) == deduplicate_by_brute_force(texts, 100)


def test_matches_respect_document_boundaries_and_min_length(spark):
    texts = ["abc", "def", "abcdef", "xabcdx", "abcdeé", "-bcdeè"]
    result_df = remove_repeats(
        create_documents_df(spark, texts), RepeatSettings(min_bytes=5)
    )
    assert collect_by_doc_id(result_df, "kept_text") == [
        "abc",
        "def",
        "abcdef",
        "xabcdx",
        "é",
        "-�",
    ]


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    text = generate_text(Random(2), 60)
    result_df = remove_repeats(
        create_documents_df(spark, [(None, text), (7, text), (7, text), (9, text)])
    )
    assert collect_by_doc_id(result_df, "kept_text") == [text, text, "", ""]


def test_heavily_duplicated_text_does_not_skew_routing_keys(spark):
    text = F.lit(generate_text(Random(3), 60).encode())
    passages_df = spark.range(2000).select(
        F.col("id").alias("doc"), F.xxhash64("id").alias("digest"), text.alias("text")
    )
    settings = RepeatSettings(max_crowd=50)
    candidates_df = repeats._find_candidates(
        repeats._blocks(passages_df.withColumn("start", F.expr("0L")), settings),
        settings,
    )
    assert candidates_df.groupBy("route").count().agg(F.max("count")).first()[0] < 100
