"""Detect credentials using regexes for known formats and a token-efficiency test for the rest.

A byte-pair encoding (BPE) vocabulary covers several characters of natural language or code per token, but
tokenizes random strings almost character by character. Long strings with few characters per token are
therefore flagged, unless they match a common digest format or look like an identifier.
"""

import base64
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from pathlib import Path

import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame

from barsignal.llm.batches import add_text_columns, rewrite_texts
from barsignal.llm.spans import (
    SPANS_TYPE,
    Span,
    redact_spans,
    filter_texts_by_pattern,
    add_uncovered_spans,
)
from barsignal.llm.tables import get_tokenizer_path
from barsignal.llm.words import decoded

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

#: Maps each kind to its regex and minimum capture length. Matches are leftmost and non-overlapping within a kind.
_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
PATTERN_KINDS = tuple(_PATTERNS)
RANDOM_KIND = "random"

# Pre-tokenization regex, applied before the BPE merges.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_DIGEST = re.compile(
    r"""(?: [a-z0-9]+ [-_/] ){0,4}
        (?: (?:0x)? (?: [0-9a-f]{32} | [0-9a-f]{40} | [0-9a-f]{56} | [0-9a-f]{64} | [0-9a-f]{96} | [0-9a-f]{128} )
          | [0-9a-f]{8} (?:-[0-9a-f]{4}){3} -[0-9a-f]{12} )     # MD5, SHA or a UUID, perhaps after a label or path
      | (?:md5|sha1|sha256|sha384|sha512) - [a-z0-9+/]+ =*      # subresource integrity
    """,
    re.IGNORECASE | re.VERBOSE,
)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+")
_MIN_DISTINCT_CHARACTERS = 10
_TOKENIZE_BATCH_SIZE = 4096


@dataclass(frozen=True)
class SecretSettings:
    """Settings for classifying a string as random.

    Attributes:
        vocabulary_path: Path to a tiktoken rank file, which only needs to exist on the driver. Defaults
            to ``DEFAULT_VOCABULARY`` in ``TOKENIZER_DIR``.
        min_length: Minimum length of a string to test.
        max_chars_per_token: Detection threshold. Random base64 scores about 1.4, hex 1.8, and identifiers over 3.
        max_chars_per_word_token: Stricter threshold for alphabetic strings, which may be foreign compound words.
    """

    vocabulary_path: str | None = None
    min_length: int = 20
    max_chars_per_token: float = 2.0
    max_chars_per_word_token: float = 1.85


def find_secrets(
    docs: DataFrame, settings: SecretSettings = SecretSettings(), text_col: str = "text"
) -> DataFrame:
    """Add a ``secret_spans`` column, with spans sorted by ``start``, ``end`` and ``kind``.

    Includes every match of the ``PATTERN_KINDS``, flagged ``by_pattern``, even where kinds overlap: assignments
    to a name such as ``password``, access key ids, and long hexadecimal strings. The token-efficiency test
    adds spans of kind ``random`` unless they are contained in a pattern match.

    Null and empty texts have no spans. Texts are never truncated, and duplicate rows get the same
    result. Empty input gives empty output; an existing column with the same name is replaced.
    """
    scanner = _broadcast_scanner(docs, settings)
    return add_text_columns(
        docs,
        text_col,
        f"secret_spans {SPANS_TYPE}",
        lambda texts: [scanner.value.find(texts)],
    )


def redact_secrets(
    docs: DataFrame, settings: SecretSettings = SecretSettings(), text_col: str = "text"
) -> DataFrame:
    """Replace only the ``find_secrets`` matches with ``[SECRET]``. In assignments, just the value is replaced."""
    return rewrite_texts(
        docs, text_col, partial(_redact_batch, _broadcast_scanner(docs, settings))
    )


class _SecretScanner:
    def __init__(self, settings: SecretSettings):
        self._settings = settings
        self._rank_file = Path(
            settings.vocabulary_path or get_tokenizer_path(DEFAULT_VOCABULARY)
        ).read_bytes()

    def find(self, texts: list[bytes]) -> list[list[Span]]:
        """Return the sorted secret spans for each text."""
        spans = [[] for _ in texts]
        for kind, (pattern, min_length) in _PATTERNS.items():
            for idx, text in filter_texts_by_pattern(texts, pattern):
                matches = re.finditer(pattern, text, re.ASCII)
                spans[idx] += (
                    Span(*match.span(), kind, True)
                    for match in matches
                    if len(match[1]) >= min_length
                )
        candidate_pattern = f"[A-Za-z0-9+/_-]{{{self._settings.min_length},}}={{0,2}}"
        for idx, text in filter_texts_by_pattern(texts, candidate_pattern):
            spans[idx] = add_uncovered_spans(
                spans[idx], self._random_strings(candidate_pattern, text)
            )
        return list(map(sorted, spans))

    def _random_strings(self, candidate_pattern: str, text: str) -> Iterator[Span]:
        for match in re.finditer(f"(?<![A-Za-z0-9+/_-]){candidate_pattern}", text):
            if self._is_random(match[0]):
                yield Span(*match.span(), RANDOM_KIND, False)

    def _is_random(self, value: str) -> bool:
        if _DIGEST.fullmatch(value) or len(set(value)) < _MIN_DISTINCT_CHARACTERS:
            return False
        if value.isalpha() and _NAME_PART.fullmatch(value):
            return (
                self._chars_per_token(value.lower())
                <= self._settings.max_chars_per_word_token
            )
        return (
            not _is_identifier(value)
            and self._chars_per_token(value) <= self._settings.max_chars_per_token
        )

    def _chars_per_token(self, value: str) -> float:
        # Tokenize in slices, because BPE merging takes superlinear time on a single long piece.
        slices = (
            value[start : start + _TOKENIZE_BATCH_SIZE]
            for start in range(0, len(value), _TOKENIZE_BATCH_SIZE)
        )
        return len(value) / sum(
            len(self._encoding.encode_ordinary(part)) for part in slices
        )

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, self._rank_file.splitlines())
        }
        return tiktoken.Encoding(
            "secret-scan",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )


def _is_identifier(value: str) -> bool:
    """Return whether a string consists of words and numbers, like ``parseHTTPHeader2`` or ``log_2024_01_31``.

    Random strings switch between digits, uppercase and lowercase every one or two characters.
    """
    n_transitions = sum(
        len(_NAME_PART.findall(segment)) - 1
        for segment in re.findall("[A-Za-z0-9]+", value)
    )
    return 5 * n_transitions <= len(value)


def _broadcast_scanner(docs: DataFrame, settings: SecretSettings) -> Broadcast:
    return docs.sparkSession.sparkContext.broadcast(_SecretScanner(settings))


def _redact_batch(scanner: Broadcast, texts: list[bytes]) -> list[str | None]:
    assignment_re = re.compile(_PATTERNS["assign"][0], re.ASCII)

    def redact_text(text: str, spans: list[Span]) -> str:
        value_spans = (
            Span(
                (
                    assignment_re.match(text, start).start(1)
                    if kind == "assign"
                    else start
                ),
                end,
                "secret",
                by_pattern,
            )
            for start, end, kind, by_pattern in spans
        )
        return redact_spans(text, value_spans)

    return [
        redact_text(decoded(text), spans) if spans else None
        for text, spans in zip(texts, scanner.value.find(texts))
    ]
