"""Detect PII with validated regexes for well-formed values and a conditional random field (CRF) for the rest.

The CRF's only features are *word shapes*, such as "three digits", "capitalised word", "@" or "street word", in a
window around each token. It therefore generalises from a small labelled dataset to unseen values, and detects
national phone formats, spelled-out email addresses, run-together numbers, and anything else covered by the
training data. ``personal_data_examples`` generates a training set if none is available.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pandas as pd
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignal.llm.arrays import change_mask, hash64, segment_ids, shift_right
from barsignal.llm.batches import add_text_columns, rewrite_texts, text_to_bytes
from barsignal.llm.chain_crf import OUTSIDE_TAG, ChainCrf, fit_crf
from barsignal.llm.samples import bounded_sample
from barsignal.llm.spans import (
    SPANS_TYPE,
    Span,
    redact_spans,
    filter_texts_by_pattern,
    add_uncovered_spans,
)
from barsignal.llm.words import (
    DIGIT,
    SPACE,
    SYMBOL,
    UPPER,
    Words,
    character_kinds,
    decoded,
)


def passes_luhn(digits: str) -> bool:
    """Return whether the digits have a valid Luhn checksum."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _is_email(value: str) -> bool:
    _, *domains = (
        value.split("@")
        if "@" in value
        else re.split(r"\Wat\W", value, flags=re.IGNORECASE)
    )
    return len(domains) == 1 and bool(
        re.search(r"\.[\w-]|\Wdot\W", domains[0], re.IGNORECASE)
    )


def _is_ip(value: str) -> bool:
    octets = value.split(".")
    return len(octets) == 4 and all(
        re.fullmatch("0*(1?[0-9]?[0-9]|2[0-4][0-9]|25[0-5])", octet) for octet in octets
    )


#: Matches are leftmost and don't overlap within a kind. ``(*SKIP)`` only prevents a failed run from being
#: retried at each of its characters, which could not succeed and would take quadratic time.
_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(*SKIP)\.[0-9]+\.[0-9]+\.[0-9]+",
    "card": r"[0-9](?:[ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
PATTERN_KINDS = tuple(_PATTERNS)

#: Validators by PII kind, applied to both regex matches and CRF predictions.
_VALIDATORS: dict[str, Callable[[str], bool]] = {
    "email": _is_email,
    "ip": _is_ip,
    "card": lambda value: 13 <= len(digits := _digits(value)) <= 19
    and passes_luhn(digits),
    "phone": lambda value: 9 <= len(_digits(value)) <= 15,
    "ssn": lambda value: len(_digits(value)) == 9,
    "address": lambda value: bool(_digits(value)) and any(map(str.isalpha, value)),
}

#: Context words that indicate PII. Each group has its own word shape.
_CUE_WORDS = (
    "mr mrs ms miss dr prof herr frau mme mlle monsieur madame sr sra señor señora",
    "street avenue road lane drive boulevard court rue calle avenida",
    "at",
    "dot",
    "com org net edu gov",
    "phone tel telephone mobile fax call",
    "ssn",
    "card visa mastercard amex",
)

# Shape ids: 0 is padding outside the text, ASCII symbols use their code points, and these ranges follow.
# A token is encoded as twice its shape id, plus 1 if no space precedes it.
_OTHER_SYMBOL = 127
_NUMBER = 128
_WORD = 150
_MIXED = 156
_CUE = 160
_MAX_NUMBER_LENGTH = 20
_SHAPE_BITS = 9
_CONTEXT_RADIUS = 3
#: Each template covers the shapes in an inclusive range of offsets relative to the token.
_FEATURE_TEMPLATES = (
    *((i, i) for i in range(-3, 4)),
    (-1, 0),
    (0, 1),
    (-1, 1),
    (-2, 0),
    (0, 2),
    (-3, 0),
    (0, 3),
    (-2, 2),
)
_N_FEATURES = 1 << 17
_MAX_KINDS = 32


@dataclass(frozen=True)
class PiiTagger:
    """A CRF with BIO tags: ``2 * i + 1`` begins a span of ``kinds[i]``, and ``2 * i + 2`` continues it."""

    kinds: tuple[str, ...]
    crf: ChainCrf


def train_tagger(
    examples: DataFrame, max_examples: int = 20_000, max_bytes: int = 4 << 20
) -> PiiTagger:
    """Train the CRF on a table of short ``text`` values and their ``spans`` (``start``, ``end``, ``kind``).

    Uses at most ``max_examples`` distinct rows and ``max_bytes`` of text. Null or incomplete spans are
    ignored. If there are no spans, the tagger adds nothing to the regex matches.
    """
    spans = F.expr(
        "filter(spans, span -> span.start < span.end AND span.kind IS NOT NULL) AS spans"
    )
    sample = bounded_sample(
        examples.select(text_to_bytes("text").alias("text"), spans),
        max_examples,
        max_bytes,
    )
    spans = [
        (text_id, span)
        for text_id, text_spans in enumerate(sample["spans"].to_pylist())
        for span in text_spans or ()
    ]
    kinds = tuple(sorted({span["kind"] for _, span in spans}))
    if len(kinds) > _MAX_KINDS:
        raise ValueError(f"the examples hold more than {_MAX_KINDS} kinds")

    tokens = _Tokens(sample["text"].to_pylist())
    tags = np.full(len(tokens.starts), OUTSIDE_TAG)
    for text_id, span in spans:
        bounds = slice(*tokens.text.searchsorted([text_id, text_id + 1]))
        token_idx = bounds.start + np.flatnonzero(
            (tokens.ends[bounds] > span["start"])
            & (tokens.starts[bounds] < span["end"])
        )
        tags[token_idx] = 2 * kinds.index(span["kind"]) + 2
        tags[token_idx[:1]] -= 1
    shape = (2 * len(kinds) + 1, _N_FEATURES)
    crf = fit_crf(
        _features(tokens.windows),
        tags,
        change_mask(tokens.text),
        shape,
        n_steps=250,
        batch_sequences=48,
    )
    return PiiTagger(kinds, crf)


def find_pii(docs: DataFrame, tagger: PiiTagger, text_col: str = "text") -> DataFrame:
    """Add the detected PII as ``personal_spans``, sorted by ``start``, then ``end`` and ``kind``.

    Every valid regex match for the ``PATTERN_KINDS`` is included and flagged ``by_pattern``, even where
    kinds overlap. CRF spans are added unless they are contained in one of those matches or fail validation.

    Null and empty texts have no spans. Texts are never truncated, and duplicate rows get the same result.
    Empty input gives empty output; an existing column with the same name is overwritten.
    """
    tagger_bc = docs.sparkSession.sparkContext.broadcast(tagger)
    return add_text_columns(
        docs,
        text_col,
        f"personal_spans {SPANS_TYPE}",
        lambda texts: [_find_spans(tagger_bc, texts)],
    )


def redact_pii(docs: DataFrame, tagger: PiiTagger, text_col: str = "text") -> DataFrame:
    """Replace the spans ``find_pii`` detects with placeholders such as ``[EMAIL]``. Other texts are unchanged."""
    return rewrite_texts(
        docs,
        text_col,
        partial(_redact_batch, docs.sparkSession.sparkContext.broadcast(tagger)),
    )


class _Tokens:
    """A batch of texts tokenised into words and single symbols, with offsets relative to each token's ``text``.

    ``windows`` packs the shapes around each token into one integer.
    """

    def __init__(self, texts: list[bytes]):
        words = Words(texts)
        char_kinds = character_kinds().take(words.codes)
        symbols = np.flatnonzero(char_kinds == SYMBOL)
        insert_idx = words.starts.searchsorted(symbols)
        starts = np.insert(words.starts, insert_idx, symbols)
        ends = np.insert(words.ends, insert_idx, symbols + 1)
        shapes = np.insert(
            _word_shapes(words, char_kinds),
            insert_idx,
            words.codes[symbols].clip(1, _OTHER_SYMBOL),
        )
        self.text = segment_ids(np.diff(starts.searchsorted(words.offsets)))
        text_offsets = words.origins(self.text)
        self.starts = starts - text_offsets
        self.ends = ends - text_offsets

        # Zero padding keeps context windows from crossing text boundaries.
        positions = np.arange(len(starts)) + _CONTEXT_RADIUS * self.text
        padded = np.zeros(len(starts) + _CONTEXT_RADIUS * (len(texts) + 2), np.int64)
        padded[positions + _CONTEXT_RADIUS] = 2 * shapes + (
            char_kinds[starts - 1] != SPACE
        )
        n_windows = len(padded) - 2 * _CONTEXT_RADIUS
        self.windows = sum(
            padded[i : i + n_windows] << i * _SHAPE_BITS
            for i in range(2 * _CONTEXT_RADIUS + 1)
        )[positions]


def _word_shapes(words: Words, char_kinds: np.ndarray) -> np.ndarray:
    def count_chars(kind: int) -> np.ndarray:
        return np.bincount(
            words.ends.searchsorted(np.flatnonzero(char_kinds == kind)),
            minlength=len(words),
        )

    lengths = words.ends - words.starts
    n_digits = count_chars(DIGIT)
    n_uppercase = count_chars(UPPER)
    is_capitalised = char_kinds[words.starts] == UPPER
    shapes = _WORD + is_capitalised + 2 * (n_uppercase > is_capitalised)
    shapes = np.where(n_digits > 0, _MIXED + (lengths > 12), shapes)
    shapes = np.where(
        n_digits == lengths, _NUMBER + np.minimum(lengths, _MAX_NUMBER_LENGTH), shapes
    )
    cue_hashes, cue_groups = _cue_index()
    cue_idx = cue_hashes.get_indexer(words.hashes())
    return np.where(
        cue_idx >= 0, _CUE + 2 * cue_groups[cue_idx] + is_capitalised, shapes
    )


@cache
def _cue_index() -> tuple[pd.Index, np.ndarray]:
    words = Words([group.encode() for group in _CUE_WORDS])
    return pd.Index(words.hashes()), words.text


def _features(windows: np.ndarray) -> np.ndarray:
    features = np.empty((len(_FEATURE_TEMPLATES), len(windows)), np.int32)
    for template_id, (first, last) in enumerate(_FEATURE_TEMPLATES):
        packed_shapes = (
            windows >> (first + _CONTEXT_RADIUS) * _SHAPE_BITS
            & (1 << (last - first + 1) * _SHAPE_BITS) - 1
        )
        features[template_id] = (
            hash64(packed_shapes * len(_FEATURE_TEMPLATES) + template_id) % _N_FEATURES
        )
    return features


def _predict_spans(tagger: PiiTagger, texts: list[bytes]) -> Iterator[tuple[int, Span]]:
    """Decode the best tag sequences and yield ``(text index, span)`` pairs. Duplicate windows are scored once."""
    tokens = _Tokens(texts)
    window_ids, unique_windows = pd.factorize(tokens.windows)
    is_text_start = change_mask(tokens.text)
    tags = tagger.crf.decode(
        tagger.crf.scores(_features(unique_windows)), window_ids, is_text_start
    )
    kind_ids = (tags + 1) // 2
    continues = (
        (tags != OUTSIDE_TAG)
        & (tags % 2 == 0)
        & (kind_ids == shift_right(kind_ids, 0))
        & ~is_text_start
    )
    first_idx, last_idx = (
        np.flatnonzero((tags != OUTSIDE_TAG) & ~mask)
        for mask in (continues, np.roll(continues, -1))
    )
    for first, last in zip(first_idx, last_idx):
        if tags[first] % 2:
            span = Span(
                int(tokens.starts[first]),
                int(tokens.ends[last]),
                tagger.kinds[kind_ids[first] - 1],
                False,
            )
            yield tokens.text[first], span


def _is_valid_span(text: str, span: Span) -> bool:
    return span.kind not in _VALIDATORS or _VALIDATORS[span.kind](
        text[span.start : span.end]
    )


def _find_spans(tagger: Broadcast, texts: list[bytes]) -> list[list[Span]]:
    regex_spans = [[] for _ in texts]
    crf_spans = [[] for _ in texts]
    for kind, pattern in _PATTERNS.items():
        for text_id, text in filter_texts_by_pattern(
            texts, pattern.replace("(*SKIP)", "")
        ):
            spans = (
                Span(*match.span(), kind, True)
                for match in regex.finditer(pattern, text)
            )
            regex_spans[text_id] += filter(partial(_is_valid_span, text), spans)
    for text_id, span in _predict_spans(tagger.value, texts):
        crf_spans[text_id].append(span)
    return [
        (
            add_uncovered_spans(
                matched, filter(partial(_is_valid_span, decoded(text)), predicted)
            )
            if predicted
            else sorted(matched)
        )
        for text, matched, predicted in zip(texts, regex_spans, crf_spans)
    ]


def _redact_batch(tagger: Broadcast, texts: list[bytes]) -> list[str | None]:
    return [
        redact_spans(decoded(text), spans) if spans else None
        for text, spans in zip(texts, _find_spans(tagger, texts))
    ]
