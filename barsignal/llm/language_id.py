"""Identify languages with bit-sliced Bloom filters over character n-grams.

Every language has a Bloom filter of its n-grams, and all use the same hash functions. The filters are
stored transposed, one bitmask of languages per slot, so three lookups and two ANDs find all the languages
that contain an n-gram. Counting each bit over a text gives the hits per language. A higher fill ratio causes
more false positives, so their expected number is subtracted before the languages are compared.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsignal.folders import materialize, scratch_scope
from barsignal.functions.sql import quoted
from barsignal.llm.arrays import bit_counts, hash64, segment_ids, shift_right
from barsignal.llm.batches import (
    add_text_columns,
    chunks,
    preaggregate_counts,
    text_to_bytes,
)
from barsignal.llm.shipping import ship_library
from barsignal.llm.words import LOWER, code_points, folded_characters
from barsignal.small_tables import create_small_df

UNDETERMINED = "und"

#: Limits the broadcast size of the filters to 64 MB.
MAX_LANGUAGES = 256

_SLOT_BITS = 21
_N_SLOTS = 1 << _SLOT_BITS
_PROBE_SHIFTS = (0, _SLOT_BITS, 2 * _SLOT_BITS)
_HASH_FACTOR = 0x9E3779B97F4A7C15
_CHUNK_BYTES = 1 << 17


@dataclass(frozen=True)
class LanguageBloomFilters:
    """Bit-sliced Bloom filters, one per language.

    Attributes:
        languages: Sorted language names.
        orders: The n-gram lengths.
        masks: One row of bytes per slot, in which bit ``i`` belongs to the filter of language ``i``.
        false_positive_rates: Per language, the probability that its filter matches an n-gram that was never inserted.
    """

    languages: tuple[str, ...]
    orders: tuple[int, ...]
    masks: np.ndarray
    false_positive_rates: np.ndarray


@scratch_scope()
def train_filters(
    docs: DataFrame,
    orders: tuple[int, ...] = (2, 3, 4),
    min_share: float = 4e-6,
    max_lead: float = 4.0,
    lang_col: str = "lang",
    text_col: str = "text",
) -> LanguageBloomFilters:
    """Build the filters from the n-gram counts of all documents that have a language label.

    An n-gram is added to a language's filter if its relative frequency is at least ``min_share``, which bounds
    the fill ratio, unless it is over ``max_lead`` times as frequent in another language. This keeps quotations
    and mislabelled documents from leaking into a filter regardless of corpus size. Raises ``ValueError`` if
    there are more than ``MAX_LANGUAGES`` languages.
    """
    labelled = docs.select(
        F.expr(f"string({quoted(lang_col)}) AS lang"),
        text_to_bytes(text_col).alias("text"),
    ).dropna()
    counts = ship_library(labelled).mapInArrow(
        partial(_count_ngrams, orders), "lang string, ngram bigint, n bigint"
    )
    counts = materialize(
        counts.groupBy("lang", "ngram").agg(F.sum("n").alias("n")), "ngram-counts"
    )
    totals = sorted(counts.groupBy("lang").sum("n").take(MAX_LANGUAGES + 1))
    if len(totals) > MAX_LANGUAGES:
        raise ValueError(f"{lang_col} holds more than {MAX_LANGUAGES} languages")

    lang_rows = [
        (language, total, lang_id) for lang_id, (language, total) in enumerate(totals)
    ]
    languages = create_small_df(
        docs.sparkSession, lang_rows, "lang string, total bigint, number int"
    )
    frequencies = counts.join(F.broadcast(languages), "lang").selectExpr(
        "ngram", "number", "n / total AS share"
    )
    frequencies = frequencies.where(F.col("share") >= min_share)
    candidates = frequencies.withColumn(
        "lead", F.max("share").over(Window.partitionBy("ngram")) / F.col("share")
    )
    probes = F.array(
        *(
            F.shiftrightunsigned("ngram", shift).bitwiseAND(_N_SLOTS - 1)
            for shift in _PROBE_SHIFTS
        )
    )
    mask_words = (
        candidates.where(F.col("lead") <= max_lead)
        .select("number", F.explode(probes).alias("slot"))
        .groupBy("slot", F.expr("number DIV 64 AS word"))
        .agg(F.expr("bit_or(shiftleft(1L, number % 64)) AS bits"))
        .toArrow()
    )
    masks = np.zeros((_N_SLOTS, -(-len(totals) // 64)), "<i8")
    masks[np.asarray(mask_words["slot"]), np.asarray(mask_words["word"])] = np.asarray(
        mask_words["bits"]
    )
    masks = masks.view(np.uint8)[:, : -(-len(totals) // 8)].copy()
    fill_ratios = (
        np.array(
            [np.count_nonzero(masks[:, i // 8] & 1 << i % 8) for _, _, i in lang_rows]
        )
        / _N_SLOTS
    )
    return LanguageBloomFilters(
        tuple(language for language, _ in totals),
        orders,
        masks,
        fill_ratios ** len(_PROBE_SHIFTS),
    )


def identify_languages(
    docs: DataFrame, filters: LanguageBloomFilters, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the language matching the most n-grams of a text, and ``lang_score``, the fraction matched.

    A text that is null or has no letters gets ``und`` and 0, as do all texts if no language was learned.
    Ties are broken by language name. Texts are never truncated, and duplicate rows get the same result.
    Empty input gives empty output; existing columns with the same names are overwritten.
    """
    kernel = partial(_identify_batch, docs.sparkSession.sparkContext.broadcast(filters))
    return add_text_columns(
        docs, text_col, "lang_pred string, lang_score double", kernel, _CHUNK_BYTES
    )


def _normalize_letters(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased letters, with a single 0 delimiting words, and the text index of each element."""
    codes, offsets = code_points(texts)
    letters = folded_characters(LOWER).take(codes)
    keep_mask = (letters | shift_right(letters, 0)) != 0
    keep_mask[offsets[:-1]] = True
    return letters[keep_mask].astype(np.uint64), segment_ids(
        np.add.reduceat(keep_mask, offsets[:-1])
    )


def _hash_ngrams(
    letters: np.ndarray, text_ids: np.ndarray, orders: tuple[int, ...]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram hashes and their text indices for each order."""
    hashes = np.ones(len(letters) + 1, np.uint64)
    for order in range(1, max(orders) + 1):
        hashes = hashes[:-1] * np.uint64(_HASH_FACTOR) + letters[order - 1 :]
        if order in orders:
            is_same_text = text_ids[: len(hashes)] == text_ids[order - 1 :]
            yield hash64(hashes[is_same_text]).view(np.int64), text_ids[order - 1 :][
                is_same_text
            ]


def _count_ngrams(
    orders: tuple[int, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_partial_counts() -> Iterator[pa.Table]:
        for batch in batches:
            for language in pc.unique(batch["lang"]):
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for rows in chunks(texts):
                    for hashes, _ in _hash_ngrams(
                        *_normalize_letters(texts[rows].to_pylist()), orders
                    ):
                        ngrams, counts = np.unique(hashes, return_counts=True)
                        yield pa.table(
                            {
                                "lang": pa.repeat(language, len(counts)),
                                "ngram": ngrams,
                                "n": counts,
                            }
                        )

    return preaggregate_counts(iter_partial_counts(), ["lang", "ngram"])


def _identify_batch(broadcast: Broadcast, texts: list[bytes]) -> list:
    filters: LanguageBloomFilters = broadcast.value
    if not filters.languages:
        return [[UNDETERMINED] * len(texts), np.zeros(len(texts))]
    letters, letter_text_ids = _normalize_letters(texts)
    hits, n_ngrams = 0, 0
    for hashes, text_ids in _hash_ngrams(letters, letter_text_ids, filters.orders):
        mask1, mask2, mask3 = (
            filters.masks.take(hashes >> shift & _N_SLOTS - 1, axis=0)
            for shift in _PROBE_SHIFTS
        )
        hits += bit_counts(mask1 & mask2 & mask3, text_ids, len(texts))[
            :, : len(filters.languages)
        ]
        n_ngrams += np.bincount(text_ids, minlength=len(texts))
    # Correct for false positives: a true hit rate s is observed as s + (1 - s) * fp_rate.
    fp_rates = filters.false_positive_rates
    scores = (hits / np.maximum(n_ngrams, 1)[:, None] - fp_rates) / np.maximum(
        1 - fp_rates, np.finfo(float).tiny
    )
    scores = scores.clip(0, 1)
    has_letter = np.bincount(letter_text_ids, minlength=len(texts)) > 1
    best_lang_ids = np.where(has_letter, scores.argmax(axis=1), len(filters.languages))
    return [
        pa.array([*filters.languages, UNDETERMINED]).take(best_lang_ids),
        scores.max(axis=1) * has_letter,
    ]
