"""Tests for secret detection and redaction. All credentials here are synthetic."""

import base64
import hashlib
import re
from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from barsignal.llm.secret_scan import find_secrets, redact_secrets
from tests.llm.support import collect_by_doc_id, create_documents_df, extract_span_texts


def known_forms(text):
    """Return (kind, start, end) for reference regex matches meeting the minimum length, ordered by start, then kind."""
    rules = {
        "assign": (
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            8,
        ),
        "access": (r"AKIA[A-Z0-9]+", 0, 16),
        "hex": (r"[0-9a-f]+", 0, 32),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in rules.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_pattern_spans_equal_leftmost_regex_matches_meeting_min_length(spark):
    fragments = ["Token", "API_KEY", "paſſword", "secret=", " ", ":", '"', "é😀"]
    fragments += ["AKIA", "Q7Q7Q7", "0123456789abcdef", "f" * 16]
    rng = Random(19)
    texts = ["".join(rng.choices(fragments, k=20)) for _ in range(600)]
    spans_by_doc = collect_by_doc_id(
        find_secrets(create_documents_df(spark, texts)), "secret_spans"
    )
    pattern_spans = [
        {
            (span["kind"], span["start"], span["end"])
            for span in spans
            if span["by_pattern"]
        }
        for spans in spans_by_doc
    ]
    assert pattern_spans == [set(known_forms(text)) for text in texts]
    assert {kind for spans in pattern_spans for kind, *_ in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_detects_random_strings_without_keywords(spark):
    rng = Random(20)
    for alphabet in (
        ascii_letters + digits + "+/",
        ascii_uppercase + digits,
        ascii_lowercase,
    ):
        keys = [
            "".join(rng.choices(alphabet, k=rng.randint(28, 48))) for _ in range(200)
        ]
        texts = [f"üse {key} here" for key in keys]
        spans_by_doc = collect_by_doc_id(
            find_secrets(create_documents_df(spark, texts)), "secret_spans"
        )
        assert (
            sum(
                extract_span_texts(text, spans) == [("random", key)]
                for text, key, spans in zip(texts, keys, spans_by_doc)
            )
            >= 180
        )


def test_no_false_positives_on_digests_or_identifiers(spark):
    digest = hashlib.sha256(b"made up")
    texts = [
        digest.hexdigest().upper(),
        f"sha256-{base64.b64encode(digest.digest()).decode()}",
        "123e4567-e89b-12d3-a456-426614174000",
        "AbstractSingletonProxyFactoryBean parseHTTPResponseHeader2 MAX_CONNECTION_RETRY_COUNT",
        "/usr/lib/x86_64-linux-gnu/libssl backup_2024_01_31_120000 3141592653589793238462643",
        "Donaudampfschifffahrtsgesellschaft ------------------------------",
    ]
    assert collect_by_doc_id(
        find_secrets(create_documents_df(spark, texts)), "secret_spans"
    ) == [[]] * len(texts)


def test_redaction_preserves_key_name_and_leaves_no_detectable_secrets(spark):
    docs_df = create_documents_df(
        spark,
        [f'a token = "{"0a" * 20}" and q8Zx3LmP0vTk7RbN2wYc5HdJ.', "nothing", None],
    )
    redacted_df = redact_secrets(docs_df)
    assert collect_by_doc_id(redacted_df, "text") == [
        'a token = "[SECRET]" and [SECRET].',
        "nothing",
        None,
    ]
    assert not any(collect_by_doc_id(find_secrets(redacted_df), "secret_spans"))
