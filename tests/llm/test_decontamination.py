"""Test benchmark overlap detection against a brute-force comparison of all item and document positions."""

import re
from random import Random
from types import SimpleNamespace

import pyarrow as pa
import pytest

from barsignal import folders
from barsignal.llm import decontamination, word_suffix_array
from barsignal.llm.decontamination import (
    OverlapSettings,
    decontaminate,
    find_contamination,
    find_longest_matches,
)
from barsignal.small_tables import create_small_df
from tests.llm.support import collect_by_doc_id, create_documents_df
from tests.support import assert_rows

ITEM_SCHEMA = "item_id string, text string"


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def find_matches(text, items):
    """Yield (length, doc_offset, item_id, item_offset, item length) for each match with a benchmark item."""
    doc_tokens = tokenize(text)
    for item_id, item_tokens in (
        (item_id, tokenize(item_text)) for item_id, item_text in items
    ):
        for item_offset in range(len(item_tokens)):
            for doc_offset in range(len(doc_tokens)):
                match_mask = [
                    a == b
                    for a, b in zip(doc_tokens[doc_offset:], item_tokens[item_offset:])
                ]
                if length := [*match_mask, False].index(False):
                    yield length, doc_offset, item_id, item_offset, len(item_tokens)


def expected_contamination(text, items, window):
    matches = [
        match
        for match in find_matches(text, items)
        if match[0] >= min(window, match[4])
    ]
    hit_words = sorted(
        {
            offset
            for length, start, *_ in matches
            for offset in range(start, start + length)
        }
    )
    longest_match = min(matches, key=lambda match: (-match[0], match[1]), default=None)
    longest_match = longest_match and dict(
        zip(("n_words", "doc_word", "item_id", "item_word"), longest_match)
    )
    return (
        len(tokenize(text)),
        hit_words,
        sorted({match[2] for match in matches} - {None}),
        longest_match,
    )


@pytest.fixture(scope="module")
def corpus():
    """Generate documents and benchmark items from a tiny vocabulary, so matches of all lengths occur by chance."""
    rng = Random(4)

    def make_text(n_words):
        return "".join(
            rng.choice(["a", "A", "b", "É", "7"]) + rng.choice(" ,_\n")
            for _ in range(n_words)
        )

    items = [(str(i), make_text(rng.randint(3, 25))) for i in range(12)]
    items += [
        items[0],
        ("empty", "?!"),
        ("null", None),
        (None, "only here"),
        ("one", "é"),
        ("run", "b " * 20),
    ]
    texts = [make_text(rng.randint(0, 50)) for _ in range(30)]
    return [
        *texts,
        None,
        "",
        f"x {items[3][1]} x",
        "Only, HERE",
        "x é x",
        "b " * 30,
        "b " * 9,
    ], items


SETTINGS = [
    OverlapSettings(window=5),
    OverlapSettings(window=5, shard_bytes=200, block_bytes=200),
]


@pytest.mark.parametrize("settings", SETTINGS, ids=["one-block", "many-blocks"])
def test_find_contamination_matches_brute_force(spark, corpus, settings):
    texts, items = corpus
    actual_df = find_contamination(
        create_documents_df(spark, texts),
        create_small_df(spark, items, ITEM_SCHEMA),
        settings,
    )
    expected = [expected_contamination(text, items, settings.window) for text in texts]
    assert (
        collect_by_doc_id(
            actual_df, "n_words", "hit_words", "item_ids", "longest_match"
        )
        == expected
    )


@pytest.mark.parametrize("settings", SETTINGS, ids=["one-block", "many-blocks"])
def test_finds_longest_match_per_benchmark_suffix_across_shards(
    spark, corpus, settings
):
    texts, items = corpus
    best_matches = {}
    for doc_id, text in enumerate(texts):
        for length, doc_offset, item_id, item_offset, _ in find_matches(text, items):
            best_matches[item_id, item_offset] = min(
                best_matches.get((item_id, item_offset), (0,)),
                (-length, doc_id, doc_offset),
            )
    actual_df = find_longest_matches(
        create_documents_df(spark, texts),
        create_small_df(spark, items, ITEM_SCHEMA),
        settings,
    )
    assert_rows(
        actual_df,
        [
            (*suffix, -negated_length, *location)
            for suffix, (negated_length, *location) in best_matches.items()
        ],
    )


def test_contamination_requires_ten_word_overlap_within_one_document(spark):
    words = [f"w{i}" for i in range(20_000)]
    texts = [" ".join(part) for part in (words[:9], words[9:14], words[-10:], words)]
    benchmark_df = create_small_df(
        spark, [(1, " ".join(words))], "item_id bigint, text string"
    )
    assert (
        collect_by_doc_id(
            decontaminate(
                create_documents_df(spark, texts, partitions=1), benchmark_df
            ),
            "text",
        )
        == texts[:2]
    )
    assert (
        collect_by_doc_id(
            decontaminate(create_documents_df(spark, texts), benchmark_df.limit(0)),
            "text",
        )
        == texts
    )


@pytest.mark.parametrize("n_other_words", [0, 300, 70_000])
@pytest.mark.parametrize("window", [1, 2, 8, 300])
def test_overlap_is_independent_of_vocabulary_and_search_batch_size(
    corpus, monkeypatch, window, n_other_words
):
    texts, items = corpus
    monkeypatch.setattr(word_suffix_array, "_SEARCHED_AT_ONCE", 7)
    unmatched_item = ("other", " ".join(f"w{i}" for i in range(n_other_words)))
    block = decontamination._BenchmarkBlock(
        [
            (item_id, (text or "").encode())
            for item_id, text in (*items, unmatched_item)
        ],
        window,
    )
    columns = decontamination._compute_overlap(
        SimpleNamespace(value=block), [(text or "").encode() for text in texts]
    )
    actual = zip(*(pa.array(column).to_pylist() for column in columns))
    assert list(actual) == [
        expected_contamination(text, items, window) for text in texts
    ]


def test_multi_block_benchmark_keeps_one_corpus_copy_on_disk(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(folders, "shared_folder", lambda _: str(tmp_path))
    benchmark_df = create_small_df(
        spark, [(word, word) for word in "abcd"], ITEM_SCHEMA
    )
    clean_df = decontaminate(
        create_documents_df(spark, list("abcde")),
        benchmark_df,
        OverlapSettings(block_bytes=1),
    )
    assert collect_by_doc_id(clean_df, "text") == ["e"]
    assert len(list(tmp_path.rglob("_SUCCESS"))) == 1
