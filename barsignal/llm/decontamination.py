"""Find and remove training documents that contain verbatim benchmark text.

Each task splits its documents into shards, builds a word suffix array per shard, and binary-searches it
for every suffix of every benchmark item. The corpus is never shuffled. The benchmark is broadcast in
size-bounded blocks, with its suffixes sorted once for all shards. A block holds about five million
words; each additional block requires another pass over the corpus.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Items are
identified by their id cast to a string. Items with a null id still count as contamination, but are not listed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignal.folders import new_path_with_cleanup, new_scratch_path, write_and_reload
from barsignal.llm.arrays import (
    change_mask,
    to_list_array,
    lengths_to_offsets,
    argsort_rows,
    concat_ranges,
)
from barsignal.llm.batches import (
    add_text_columns,
    chunks,
    text_to_bytes,
    temp_column_name,
)
from barsignal.llm.shipping import ship_library
from barsignal.llm.word_suffix_array import PrefixIndex, WordSuffixArray

_MATCH_FIELDS = ["n_words", "doc_word", "item_id", "item_word"]
_REPORT_SCHEMA = (
    "n_words bigint, hit_words array<int>, item_ids array<string>, "
    "longest_match struct<n_words int, doc_word int, item_id string, item_word int>"
)
_MAX_BLOCK_ITEMS = 1 << 20
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()


@dataclass(frozen=True)
class OverlapSettings:
    """Settings for benchmark overlap detection. Only ``window`` affects results.

    Attributes:
        window: Minimum number of consecutive words in a match. Shorter items must match in full.
        shard_bytes: Bytes of document text per suffix array.
        block_bytes: Bytes of benchmark text per broadcast block. An oversized item gets its own block.
    """

    window: int = 10
    shard_bytes: int = 4 << 20
    block_bytes: int = 32 << 20

    def __post_init__(self):
        if min(self.window, self.shard_bytes, self.block_bytes) < 1:
            raise ValueError("all settings must be positive")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: OverlapSettings = OverlapSettings(),
    text_col: str = "text",
) -> DataFrame:
    """Annotate each document with its overlap with the benchmark items (``item_id``, ``text``).

    Adds ``n_words``; ``hit_words``, the zero-based positions of the words covered by any match;
    ``item_ids``, the sorted ids of the matched items; and ``longest_match``, the length of the longest match
    and its position in both texts, or null. Ties go to the earliest match in the document, then in the benchmark.

    Null and empty texts on either side have no words and never match; an empty benchmark flags no
    documents. Duplicate items count once, and duplicate documents each get the same result. Texts are never
    truncated. Empty input gives empty output, and the added columns overwrite any with the same name.
    """
    spark = docs.sparkSession
    kernels = (
        partial(_compute_overlap, block)
        for block in _broadcast_benchmark_blocks(benchmark, settings)
    )
    docs = add_text_columns(
        docs, text_col, _REPORT_SCHEMA, next(kernels), settings.shard_bytes
    )
    cleanup_previous_pass = lambda: None
    for kernel in kernels:
        previous_col, (path, cleanup) = temp_column_name(), new_path_with_cleanup(
            spark, new_scratch_path(spark, "overlaps"), "pass"
        )
        checkpointed = write_and_reload(
            docs.withColumn(
                previous_col, F.struct("hit_words", "item_ids", "longest_match")
            ),
            path,
        )
        cleanup_previous_pass()
        cleanup_previous_pass = cleanup
        old_match = F.col(previous_col)["longest_match"]
        new_match = F.col("longest_match")
        is_better = F.array(new_match["n_words"], -new_match["doc_word"]) > F.array(
            old_match["n_words"], -old_match["doc_word"]
        )
        merged_cols = {
            "hit_words": F.sort_array(
                F.array_union(f"{previous_col}.hit_words", "hit_words")
            ),
            "item_ids": F.sort_array(
                F.array_union(f"{previous_col}.item_ids", "item_ids")
            ),
            "longest_match": F.when(is_better, new_match).otherwise(old_match),
        }
        docs = (
            add_text_columns(
                checkpointed, text_col, _REPORT_SCHEMA, kernel, settings.shard_bytes
            )
            .withColumns(merged_cols)
            .drop(previous_col)
        )
    return docs


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: OverlapSettings = OverlapSettings(),
    text_col: str = "text",
) -> DataFrame:
    """Drop the documents in which ``find_contamination`` finds a match, leaving all columns unchanged."""
    wrapped = docs.select(
        F.struct("*").alias("row"), text_to_bytes(text_col).alias("text")
    )
    return (
        find_contamination(wrapped, benchmark, settings)
        .where("size(hit_words) = 0")
        .select("row.*")
    )


def find_longest_matches(
    docs: DataFrame, benchmark: DataFrame, settings: OverlapSettings = OverlapSettings()
) -> DataFrame:
    """Find the longest verbatim match of each item suffix across all documents (``doc_id``, ``text``).

    Returns one row per ``item_id`` and ``item_word`` whose word occurs in the corpus, with the match length
    ``n_words`` and location (``doc_id``, ``doc_word``). Ties go to the smallest location. Documents with a
    null id are ignored.
    """
    texts = docs.select(
        F.col("doc_id").cast("bigint"), text_to_bytes("text").alias("text")
    ).dropna()
    schema = "item_id string, item_word bigint, n_words bigint, doc_id bigint, doc_word bigint"
    partition_matches = (
        ship_library(texts).mapInArrow(
            partial(_longest_matches_in_partition, block, settings.shard_bytes), schema
        )
        for block in _broadcast_benchmark_blocks(benchmark, settings)
    )
    best_match = F.min_by(
        F.struct("n_words", "doc_id", "doc_word"),
        F.struct(-F.col("n_words"), "doc_id", "doc_word"),
    )
    best_per_suffix = (
        reduce(DataFrame.union, partition_matches)
        .groupBy("item_id", "item_word")
        .agg(best_match.alias("best"))
    )
    return best_per_suffix.select("item_id", "item_word", "best.*")


class _BenchmarkBlock:
    """A block of benchmark items encoded as one sequence of word ids, with a 0 terminating each item.

    Attributes:
        window_at: Minimum match length in words for each suffix.
        short_items: Start offsets of the items too short to appear in the ``openings`` prefix index.
    """

    def __init__(self, rows: list[tuple[str | None, bytes]], window: int):
        texts = [text for _, text in rows]
        distinct_words = dict.fromkeys(
            word for text in texts for word in _split_words(text)
        )
        self.vocabulary = {
            word: word_id for word_id, word in enumerate(distinct_words, 1)
        }
        self.words, self.offsets = self.encode(texts)
        lengths = np.diff(self.offsets) - 1
        self.window = window
        self.window_at = np.repeat(
            np.minimum(lengths, window).astype(np.min_scalar_type(window)), lengths + 1
        )
        self.openings = PrefixIndex(self.words, window)
        self.short_items = self.offsets[:-1][lengths < self.openings.length]
        ids = [None, *sorted({item_id for item_id, _ in rows} - {None})]
        id_to_code = {item_id: code for code, item_id in enumerate(ids)}
        self.ids = pa.array(ids, pa.string())
        # The trailing sentinel keeps the item lookup for unmatched documents in bounds when the benchmark is empty.
        self.id_numbers = np.array(
            [*(id_to_code[item_id] for item_id, _ in rows), 0], np.int64
        )

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the texts as 0-terminated word ids, with their offsets. Out-of-vocabulary words also map to 0."""
        encoded = [
            np.fromiter(
                map(self.vocabulary.get, [*_split_words(text), b""], repeat(0)),
                np.int32,
            )
            for text in texts
        ]
        return np.concatenate([np.empty(0, np.int32), *encoded]), lengths_to_offsets(
            list(map(len, encoded))
        )


def _split_words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _locate(
    offsets: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Map each position in the concatenated texts to a text index and a position within that text."""
    text_idx = offsets.searchsorted(positions, side="right") - 1
    return text_idx, positions - offsets[text_idx]


def _broadcast_benchmark_blocks(
    benchmark: DataFrame, settings: OverlapSettings
) -> Iterator[Broadcast]:
    """Read the benchmark one partition at a time and yield its items as one or more broadcast blocks."""
    broadcast = benchmark.sparkSession.sparkContext.broadcast
    rows, n_bytes = [], 0
    for item_id, text in benchmark.select(
        F.col("item_id").cast("string"), text_to_bytes("text")
    ).toLocalIterator():
        item_size = len(text) + len(item_id or "") + 1
        if (
            rows
            and n_bytes + item_size > settings.block_bytes
            or len(rows) == _MAX_BLOCK_ITEMS
        ):
            yield broadcast(_BenchmarkBlock(rows, settings.window))
            rows, n_bytes = [], 0
        rows.append((item_id, bytes(text)))
        n_bytes += item_size
    yield broadcast(_BenchmarkBlock(rows, settings.window))


def _compute_overlap(block: Broadcast, texts: list[bytes]) -> list:
    items: _BenchmarkBlock = block.value
    words, offsets = items.encode(texts)
    suffix_array = WordSuffixArray(words)
    initial_states = suffix_array.unsearched(
        items.short_items
    ), suffix_array.find_openings(items.openings)

    is_hit = np.zeros(len(words), bool)
    doc_item_pairs = [np.empty(0, np.int64)]
    # Break ties on match length by the lowest packed location: ``doc_word * 2**32`` plus the benchmark suffix offset.
    best_lengths, best_locations = np.zeros((2, len(texts)), np.int64)
    for matches in chain.from_iterable(
        suffix_array.search(items.words, state, items.window)
        for state in initial_states
    ):
        matches = matches.where(items.window_at[matches.tests] <= matches.length)
        query_to_phrase, phrase_idx, position = suffix_array.occurrences(matches)
        doc_idx, doc_word = _locate(offsets, position)
        if matches.length <= items.window:
            for word_offset in range(matches.length):
                is_hit[position + word_offset] = True
            item_idx, _ = _locate(items.offsets, matches.tests)
            doc_item_pairs.append(
                _join_on_phrase(
                    phrase_idx, doc_idx, query_to_phrase, items.id_numbers[item_idx]
                )
            )
        position_order = argsort_rows(position)
        first_per_doc = position_order[change_mask(doc_idx[position_order])]
        query_idx = np.unique(query_to_phrase, return_index=True)[1][
            phrase_idx[first_per_doc]
        ]
        doc_idx = doc_idx[first_per_doc]
        location = doc_word[first_per_doc] * 2**32 + matches.tests[query_idx]
        is_better = (matches.length > best_lengths[doc_idx]) | (
            matches.length == best_lengths[doc_idx]
        ) & (location < best_locations[doc_idx])
        best_lengths[doc_idx[is_better]], best_locations[doc_idx[is_better]] = (
            matches.length,
            location[is_better],
        )

    hit_doc_idx, hit_word = _locate(offsets, np.flatnonzero(is_hit))
    matched_doc_idx, id_code = np.divmod(
        np.unique(np.concatenate(doc_item_pairs)), 2**32
    )
    has_id = id_code > 0
    item_idx, item_word = _locate(items.offsets, best_locations % 2**32)
    match_columns = [
        best_lengths,
        best_locations // 2**32,
        items.ids.take(items.id_numbers[item_idx]),
        item_word,
    ]
    return [
        np.diff(offsets) - 1,
        to_list_array(hit_word, hit_doc_idx, len(texts)),
        to_list_array(
            items.ids.take(id_code[has_id]), matched_doc_idx[has_id], len(texts)
        ),
        pa.StructArray.from_arrays(
            match_columns, _MATCH_FIELDS, mask=pa.array(best_lengths == 0)
        ),
    ]


def _join_on_phrase(
    doc_phrase: np.ndarray,
    doc_idx: np.ndarray,
    item_phrase: np.ndarray,
    id_code: np.ndarray,
) -> np.ndarray:
    """Return the distinct document-item pairs that share a phrase, packed as ``doc_idx * 2**32 + id_code``."""
    doc_phrase, doc_idx = np.divmod(np.unique(doc_phrase * 2**32 + doc_idx), 2**32)
    item_phrase, id_code = np.divmod(np.unique(item_phrase * 2**32 + id_code), 2**32)
    starts = item_phrase.searchsorted(doc_phrase)
    counts = item_phrase.searchsorted(doc_phrase, side="right") - starts
    return np.unique(
        np.repeat(doc_idx, counts) * 2**32 + id_code[concat_ranges(starts, counts)]
    )


def _longest_matches_in_partition(
    block: Broadcast, shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    items: _BenchmarkBlock = block.value
    best = np.zeros((3, len(items.words)), np.int64)
    for batch in (batch.sort_by("doc_id") for batch in batches):
        for rows in chunks(batch["text"], shard_bytes):
            words, offsets = items.encode(batch["text"][rows].to_pylist())
            length, position = _longest_matches_in_shard(
                WordSuffixArray(words), items.words
            )
            doc_idx, doc_word = _locate(offsets, position)
            doc_id = np.asarray(batch["doc_id"][rows])[doc_idx]
            is_earlier = (doc_id < best[1]) | (doc_id == best[1]) & (doc_word < best[2])
            best = np.where(
                (length > best[0]) | (length == best[0]) & is_earlier,
                [length, doc_id, doc_word],
                best,
            )
    matched_suffixes = np.flatnonzero(best[0])
    item_idx, item_word = _locate(items.offsets, matched_suffixes)
    columns = [
        items.ids.take(items.id_numbers[item_idx]),
        item_word,
        *best.take(matched_suffixes, axis=1),
    ]
    yield pa.record_batch(
        columns, names=["item_id", "item_word", "n_words", "doc_id", "doc_word"]
    )


def _longest_matches_in_shard(
    suffix_array: WordSuffixArray, query_words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length and first shard position of the longest match for each suffix of ``query_words``."""
    length, position = np.zeros((2, len(query_words)), np.int64)
    for matches in suffix_array.search(
        query_words,
        suffix_array.unsearched(np.flatnonzero(query_words)),
        complete_up_to=1,
    ):
        query_to_phrase, phrase_idx, match_positions = suffix_array.occurrences(matches)
        length[matches.tests] = matches.length
        position[matches.tests] = np.minimum.reduceat(
            match_positions, np.flatnonzero(change_mask(phrase_idx))
        )[query_to_phrase]
    # Fill in the suffixes the search skipped: each one's match ends where an earlier suffix's match ends.
    suffix_idx = np.arange(len(query_words))
    match_end = np.maximum.accumulate(suffix_idx + length)
    covering_idx = np.maximum.accumulate(
        suffix_idx * (suffix_idx + length == match_end)
    )
    return match_end - suffix_idx, position[covering_idx] + suffix_idx - covering_idx
