"""Labelled text spans. Offsets are zero-based code point positions, and end offsets are exclusive."""

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barsignal.llm.words import decoded

SPANS_TYPE = "array<struct<start int, end int, kind string, by_pattern boolean>>"


class Span(NamedTuple):
    """A detected span. ``by_pattern`` is true for a pattern match and false for a model prediction."""

    start: int
    end: int
    kind: str
    by_pattern: bool


def filter_texts_by_pattern(
    texts: list[bytes], pattern: str
) -> Iterator[tuple[int, str]]:
    """Yield (index, decoded text) for each text matching an ASCII regex. Arrow matches in linear time."""
    has_match = pc.match_substring_regex(pa.array(texts, pa.binary()), pattern)
    return ((index, decoded(texts[index])) for index in np.flatnonzero(has_match))


def add_uncovered_spans(base: list[Span], candidates: Iterable[Span]) -> list[Span]:
    """Return the base spans plus all candidates not contained in a base span, in sorted order."""
    base = sorted(base)
    max_ends = [0, *accumulate((span.end for span in base), max)]
    return sorted(
        [
            *base,
            *(
                span
                for span in candidates
                if max_ends[bisect_left(base, (span.start + 1,))] < span.end
            ),
        ]
    )


def redact_spans(text: str, spans: Iterable[Span]) -> str:
    """Replace each span with a placeholder such as ``[EMAIL]``. Overlapping spans share one placeholder."""
    parts, cursor = [], 0
    for span in sorted(spans):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
