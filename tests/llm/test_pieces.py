"""Tests for token encoding and decoding, compared with the SentencePiece library."""

from pathlib import Path
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from barsignal.llm.pieces import DEFAULT_MODEL, Tokenizer, decode, encode
from barsignal.llm.tables import get_tokenizer_path
from barsignal.small_tables import create_small_df
from tests.llm.support import collect_by_doc_id, create_documents_df, generate_text

TEXTS = [
    "",
    " ",
    "Hello,  wörld!\n\tIt's 2024 ",
    "<s> <unk> <0x41> \0 😀𠜎 ﬁ 梦",
    *(" " * length + "x" for length in range(1, 40)),
    "a" * 3001,
    " " * 2000,
    "=-" * 700,
    generate_text(Random(11), 600).replace(" ", ""),
    *(generate_text(Random(12), 300, language) for language in ("en", "de", "ru")),
]

# Later protobuf fields override earlier ones, so appending these bytes to a serialised model changes its settings.
UNIGRAM_MODEL_PROTO = b"\x12\x02\x18\x01"
REMOVE_EXTRA_WHITESPACE_PROTO = b"\x1a\x02\x20\x01"


@pytest.fixture(scope="module")
def model():
    return Path(get_tokenizer_path(DEFAULT_MODEL)).read_bytes()


@pytest.fixture(scope="module")
def both(model):
    return Tokenizer(model), SentencePieceProcessor(model_proto=model)


def test_token_ids_match_sentencepiece_and_round_trip(spark, both):
    encoded_df = encode(create_documents_df(spark, TEXTS), verify=True)
    expected = [(ids, True, text) for ids, text in zip(both[1].encode(TEXTS), TEXTS)]
    assert (
        collect_by_doc_id(decode(encoded_df), "token_ids", "round_trip", "decoded_text")
        == expected
    )


CHARACTERS_OR_PIECE = (
    st.text(max_size=3) | st.integers(259, 31_999) | st.integers(259, 600)
)


@settings(max_examples=60, deadline=None, derandomize=True, database=None)
@given(st.lists(st.lists(CHARACTERS_OR_PIECE, max_size=30), min_size=1))
def test_token_ids_match_sentencepiece_for_mixed_pieces_and_characters(both, samples):
    tokenizer, reference = both
    texts = [
        "".join(
            reference.id_to_piece(part) if isinstance(part, int) else part
            for part in sample
        )
        for sample in samples
    ]
    assert tokenizer.encode(
        [text.encode() for text in texts]
    ).to_pylist() == reference.encode(texts)


def test_unigram_model_selects_highest_scoring_segmentation(model, both):
    reference = both[1]
    scores = {
        reference.id_to_piece(token_id): reference.get_score(token_id)
        for token_id in range(259, len(reference))
    }
    texts = [
        generate_text(Random(13), 40),
        generate_text(Random(14), 200).replace(" ", ""),
    ]
    for text, ids in zip(
        texts,
        Tokenizer(model + UNIGRAM_MODEL_PROTO)
        .encode([text.encode() for text in texts])
        .to_pylist(),
    ):
        normalised, best_scores = "▁" + text.replace(" ", "▁"), [0.0]
        for end in range(1, len(normalised) + 1):
            starts = range(max(end - 16, 0), end)
            best_scores.append(
                max(
                    best_scores[start] + scores[normalised[start:end]]
                    for start in starts
                    if normalised[start:end] in scores
                )
            )
        assert reference.decode(ids) == text
        assert sum(map(reference.get_score, ids)) == best_scores[-1]


def test_applies_model_normalisation_settings(model):
    ids = (
        Tokenizer(model + REMOVE_EXTRA_WHITESPACE_PROTO)
        .encode([text.encode() for text in TEXTS])
        .to_pylist()
    )
    assert ids == SentencePieceProcessor(
        model_proto=model + REMOVE_EXTRA_WHITESPACE_PROTO
    ).encode(TEXTS)


def test_null_has_no_tokens_and_whitespace_marker_does_not_round_trip(spark):
    decoded_df = decode(encode(create_documents_df(spark, [None, "a▁b"]), verify=True))
    assert collect_by_doc_id(decoded_df, "decoded_text", "round_trip") == [
        ("", True),
        ("a b", False),
    ]


def test_decode_handles_null_special_and_invalid_ids(spark, both):
    word_ids = both[1].encode("word")
    rows = enumerate(
        [None, [], [1, *word_ids, 2], [*word_ids, None, -1, 99_999], [3 + 0xFF]]
    )
    decoded_df = decode(
        create_small_df(spark, rows, "doc_id bigint, token_ids array<bigint>")
    )
    assert collect_by_doc_id(decoded_df, "decoded_text") == [
        "",
        "",
        "word",
        "word" + " ⁇ " * 3,
        "�",
    ]
