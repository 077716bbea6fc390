"""Tests for PII detection and redaction. All names, addresses and numbers here are synthetic."""

import re
from random import Random

import pytest

from barsignal.llm.personal_data import find_pii, redact_pii, train_tagger
from barsignal.llm.personal_data_examples import generate_synthetic_examples
from barsignal.small_tables import create_small_df
from tests.llm.support import (
    collect_by_doc_id,
    create_documents_df,
    extract_span_texts,
    generate_text,
)

EXAMPLE_SCHEMA = "text string, spans array<struct<start int, end int, kind string>>"


def well_formed(text):
    """Return (kind, start, end) for each valid match of the reference regexes, ordered by kind, then start."""

    def extract_digits(match):
        return [int(char) for char in match[0] if char.isdigit()]

    def passes_luhn(digits):
        return (
            sum(
                int(c)
                for position, digit in enumerate(digits[::-1])
                for c in str(digit << position % 2)
            )
            % 10
            == 0
        )

    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda match: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match[0].split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 13 <= len(extract_digits(match)) <= 19
            and passes_luhn(extract_digits(match)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in filter(is_valid, re.finditer(pattern, text or ""))
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    rng = Random(15)
    corpus = [
        ". ".join(generate_text(rng, 9).capitalize() for _ in range(8))
        for _ in range(100)
    ]
    return train_tagger(generate_synthetic_examples(create_documents_df(spark, corpus)))


def test_pattern_spans_equal_valid_leftmost_regex_matches(spark, tagger):
    fragments = [
        "a@b.c",
        "@",
        ".",
        "_",
        "é😀",
        " ",
        "-",
        "+1",
        "(",
        "255",
        "256",
        "007",
        "1.2.3",
        "4111111111111111",
    ]
    rng = Random(16)
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(600)]
    spans_by_doc = collect_by_doc_id(
        find_pii(create_documents_df(spark, texts), tagger), "personal_spans"
    )
    pattern_spans = [
        {
            (span["kind"], span["start"], span["end"])
            for span in spans
            if span["by_pattern"]
        }
        for spans in spans_by_doc
    ]
    assert pattern_spans == [set(well_formed(text)) for text in texts]
    assert {kind for spans in pattern_spans for kind, *_ in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }


def test_tagger_detects_pii_missed_by_patterns(spark, tagger):
    cases = {
        "please ring (202) 555-0143 after noon": [("phone", "(202) 555-0143")],
        "write to jo.doe at example dot org for more": [
            ("email", "jo.doe at example dot org")
        ],
        "we met Dr. Élise Quorn at 12 Elm Street today": [
            ("name", "Élise Quorn"),
            ("address", "12 Elm Street"),
        ],
        "both 4111111111111111 5500005555555559 work": [
            ("card", "4111111111111111"),
            ("card", "5500005555555559"),
        ],
        "the number 000-12-3456 is on file": [("ssn", "000-12-3456")],
    }
    spans_by_doc = collect_by_doc_id(
        find_pii(create_documents_df(spark, list(cases)), tagger), "personal_spans"
    )
    assert [
        extract_span_texts(text, spans) for text, spans in zip(cases, spans_by_doc)
    ] == list(cases.values())


def test_no_false_positives_on_clean_or_pii_like_text(spark, tagger):
    rng = Random(17)
    texts = [generate_text(rng, 200, "de").title() for _ in range(30)]
    texts += [
        "released 2021-04-30 as Version 2.0.",
        "order 4111111111111112 of",
        "at 300.1.2.3 now",
        "at " * 50,
    ]
    assert not any(
        collect_by_doc_id(
            find_pii(create_documents_df(spark, texts), tagger), "personal_spans"
        )
    )


def test_redaction_replaces_only_detected_spans(spark, tagger):
    docs_df = create_documents_df(
        spark, ["mail jo@example.org or +1 (202) 555-0143 now", "nothing", None]
    )
    assert collect_by_doc_id(redact_pii(docs_df, tagger), "text") == [
        "mail [EMAIL] or [PHONE] now",
        "nothing",
        None,
    ]


def test_tagger_learns_custom_kind_and_uses_only_patterns_without_examples(spark):
    rng = Random(18)
    rows = [(None, None), ("odd", [None, (2, 1, "badge"), (0, 3, None)])]
    for _ in range(100):
        prefix = f"{generate_text(rng, rng.randint(1, 5))} {rng.randrange(99_999)} {generate_text(rng, 2)} "
        text = f"{prefix}XY-{rng.randint(1000, 9999)} {generate_text(rng, 4)}"
        rows.append((text, [(len(prefix), len(prefix) + 7, "badge")]))
    text = "room 4711 takes badge QZ-0815 only, says a@b.c"
    for examples, expected in ((rows, [("badge", "QZ-0815")]), ([], [])):
        result_df = find_pii(
            create_documents_df(spark, [text]),
            train_tagger(create_small_df(spark, examples, EXAMPLE_SCHEMA)),
        )
        assert extract_span_texts(
            text, *collect_by_doc_id(result_df, "personal_spans")
        ) == [*expected, ("email", "a@b.c")]
