"""Exact substring deduplication: remove passages that occur earlier in the corpus, using sharded suffix arrays.

A suffix array only finds repeats within its shard, so text is partitioned by content. A *window* is
any substring of the minimum length, and its *anchor* (a minimizer) is the smallest hash of the shorter
substrings inside it. Identical windows have identical anchors, which allows the following steps:

1. Count anchors across the corpus. A window with a unique anchor cannot repeat and is filtered out.
2. Route all windows of an anchor to the shard of one of its occurrences. Adjacent windows of a duplicated
   passage usually select the same occurrence, so the passage is shuffled in one piece.
3. Suffix-sort each shard with ``induced_sort``, after deduplicating identical passages. Among suffixes
   that share a full window, all but the earliest are repeats. Hashes are used only for routing, never
   to establish a match.

Hot anchors are salted across several shards. Each window's first occurrence in such a shard then goes
through the same steps again, with the full window as its anchor, until no hot anchors remain.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsignal.folders import materialize, new_scratch_path, storing_result
from barsignal.functions.sql import project, aggregate_by
from barsignal.llm.arrays import (
    change_mask,
    hash64,
    lengths_to_offsets,
    concat_ranges,
    find_true_runs,
)
from barsignal.llm.batches import chunks, document_key, text_to_bytes, temp_column_name
from barsignal.llm.induced_sort import sort_suffixes
from barsignal.llm.shipping import ship_library
from barsignal.llm.spill import BucketQueue, Tape, Workspace
from barsignal.operators.hot_keys import HOT_KEY_ROWS, find_hot_keys
from barsignal.session import overriding

_PASSAGE_SCHEMA = "doc bigint, digest bigint, start bigint, text binary"
_BLOCK_SCHEMA = "pieces binary, n_bytes bigint"
_WINDOWS_PER_PIECE = 4096
_BLOCK_BYTES = 2 << 20
_SHARDS_PER_TASK = 4
_MAX_TASKS = 200_000
_HASH_BATCH_SIZE = 1 << 16
_HASH_FACTOR = 0x9E3779B97F4A7C15
# Deletes each step's shuffle files as soon as it is materialized, instead of waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = (
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
    "true",
)
# In a shard's text, 0 is the end sentinel, 1 terminates each passage, and byte values are offset past both.
_END, _SEPARATOR, _FIRST_BYTE = range(3)


@dataclass(frozen=True)
class RepeatSettings:
    """Substring deduplication settings. Only ``min_bytes`` affects the result; the rest tune performance.

    Attributes:
        min_bytes: Minimum length of a repeated substring to remove.
        anchor_bytes: Length of the hashed substrings. Larger values give more anchors but fewer chance matches.
        max_crowd: Occurrence count above which an anchor is salted across several shards.
        shard_bytes: Corpus bytes per suffix array. Only text that may repeat actually reaches the shard.
        memory_bytes: Sort memory budget (about 60 bytes per input byte). The excess spills to the shared folder.
    """

    min_bytes: int = 100
    anchor_bytes: int = 40
    max_crowd: int = 1024
    shard_bytes: int = 2 << 20
    memory_bytes: int = 64 << 20

    def __post_init__(self):
        if (
            min(
                self.min_bytes,
                self.anchor_bytes,
                self.max_crowd,
                self.shard_bytes,
                self.memory_bytes,
            )
            < 1
        ):
            raise ValueError("all settings must be positive")


def remove_repeats(
    docs: DataFrame,
    settings: RepeatSettings = RepeatSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that also starts earlier in the corpus.

    The corpus is ordered by integer document id, then by offset. Substrings may overlap but never cross
    documents. They are matched against the original input, so every first occurrence counts.

    Adds ``removed_spans`` (maximal removed ranges, as end-exclusive byte offsets), ``kept_bytes`` (the
    remaining bytes) and ``kept_text`` (those bytes decoded, with U+FFFD for partially removed characters).

    Null text is treated as empty. Null ids sort last, and different texts with the same id are ordered by
    hash. Rows with the same id and text count as one document and all receive its result. Long texts are
    split across shards. Empty input gives empty output; existing columns with the same names are replaced.
    """
    key_col = temp_column_name()
    spans_col = temp_column_name()
    keyed = docs.withColumn(key_col, document_key(id_col, text_col))
    passages = keyed.select(
        f"{key_col}.*",
        F.lit(0).cast("bigint").alias("start"),
        text_to_bytes(text_col).alias("text"),
    )
    spans_by_doc = (
        _repeated_spans(passages, settings)
        .groupBy(F.struct("doc", "digest").alias(key_col))
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("found"))
        .select(key_col, F.expr(_MERGE_SPANS_EXPR).alias(spans_col))
    )
    removed = F.coalesce(spans_col, F.array())
    # Bind the text as a lambda argument so it is read once per row rather than once per span.
    kept = F.transform(
        F.array(text_to_bytes(text_col)), lambda text: _remove_spans(text, removed)
    )[0]
    output_cols = {
        "removed_spans": removed,
        "kept_bytes": kept.cast("binary"),
        "kept_text": F.make_valid_utf8(kept),
    }
    return (
        keyed.join(spans_by_doc, key_col, "left")
        .withColumns(output_cols)
        .drop(key_col, spans_col)
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Concatenate the bytes outside the spans into a string, which may not be valid UTF-8."""
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length(text))
    parts = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substr(text, start + 1, end - start).cast("string"),
    )
    return F.concat_ws("", parts)


# Spans are never nested, so a span starts a new range unless it overlaps or adjoins the previous one.
_MERGE_SPANS_EXPR = """zip_with(
    filter(found, (span, i) -> coalesce(span.start > get(found, i - 1).end, true)),
    filter(found, (span, i) -> coalesce(span.end < get(found, i + 1).start, true)),
    (opening, closing) -> named_struct('start', int(opening.start), 'end', int(closing.end)))"""


@storing_result
def _repeated_spans(passages: DataFrame, settings: RepeatSettings) -> DataFrame:
    """Return a materialized DataFrame with the byte range of each run of repeated windows."""
    span_dfs = []
    while True:
        with overriding(passages.sparkSession, *_SHUFFLE_CLEANUP_CONF):
            blocks = _blocks(passages, settings)
            n_shards = (
                1
                + (blocks.agg(F.sum("n_bytes")).first()[0] or 0) // settings.shard_bytes
            )
            results = materialize(
                _sort_shards(_find_candidates(blocks, settings), n_shards, settings),
                "repeats-outcome",
            )
        span_dfs.append(results.where("text IS NULL").drop("text"))
        passages = results.where("text IS NOT NULL").drop("end")
        if passages.isEmpty():
            return reduce(DataFrame.unionByName, span_dfs)
        # Doubling the salting threshold guarantees termination even if many distinct windows collide on one hash.
        settings = replace(
            settings, anchor_bytes=settings.min_bytes, max_crowd=2 * settings.max_crowd
        )


def _blocks(passages: DataFrame, settings: RepeatSettings) -> DataFrame:
    """Pack passages into compressed blocks, materialized so that block ids stay stable after executor loss."""
    packed = ship_library(passages).mapInArrow(
        partial(_pack_blocks, settings.min_bytes), _BLOCK_SCHEMA
    )
    return materialize(
        packed.withColumn("block", F.monotonically_increasing_id()), "repeats-blocks"
    )


def _aggregate_anchor_counts(blocks: DataFrame, settings: RepeatSettings) -> DataFrame:
    """For each ``block`` and ``anchor``, return the anchor's corpus-wide ``total`` and its routing key, ``home``."""
    anchors = blocks.mapInArrow(
        partial(_count_anchors, settings),
        "anchor bigint, block bigint, piece int, n int",
    )
    agg_exprs = {"total": "sum(n)", "home": "min(xxhash64(block, piece))"}
    window_exprs = {
        name: f"{expr} OVER (PARTITION BY anchor)" for name, expr in agg_exprs.items()
    }
    # An anchor has at most one row per block, so it can only be a hot key when there are many blocks.
    if blocks.count() > HOT_KEY_ROWS:
        anchors = materialize(anchors, "repeats-all-anchors")
        if hot_keys := find_hot_keys(anchors, ["anchor"], HOT_KEY_ROWS):
            hot_totals = F.broadcast(
                aggregate_by(hot_keys.only(anchors), ["anchor"], agg_exprs)
            )
            hot_anchors = anchors.select("block", "anchor").join(hot_totals, "anchor")
            return project(
                hot_keys.without(anchors), "block", "anchor", **window_exprs
            ).unionByName(hot_anchors)
    return project(anchors, "block", "anchor", **window_exprs)


def _find_candidates(blocks: DataFrame, settings: RepeatSettings) -> DataFrame:
    """Return the passages with recurring anchors, each with its ``route`` key and ``is_salted`` flag."""
    recurring = (
        _aggregate_anchor_counts(blocks, settings)
        .where("total > 1")
        .groupBy("block")
        .agg(F.collect_list(F.struct("anchor", "total", "home")).alias("recurring"))
    )
    routed = blocks.join(materialize(recurring, "repeats-anchors"), "block").mapInArrow(
        partial(_route_passages, settings),
        f"{_PASSAGE_SCHEMA}, route bigint, is_salted boolean",
    )
    return routed.distinct()


def _sort_shards(
    candidates: DataFrame, n_shards: int, settings: RepeatSettings
) -> DataFrame:
    """Suffix-sort each shard and return repeated spans (null text) and unresolved passages (non-null text)."""
    spark = candidates.sparkSession
    n_tasks = min(
        max(n_shards // _SHARDS_PER_TASK, spark.sparkContext.defaultParallelism),
        _MAX_TASKS,
    )
    search = partial(_search_shards, settings, new_scratch_path(spark, "repeats-spill"))
    dedup_window = Window.partitionBy("shard", "text").orderBy("doc", "digest", "start")
    return (
        candidates.withColumn(
            "shard", F.pmod(F.xxhash64("route"), F.lit(max(n_shards, n_tasks)))
        )
        .drop("route")
        .repartition(n_tasks, "shard")
        .withColumn("is_copy", F.row_number().over(dedup_window) > 1)
        .sortWithinPartitions("shard", "doc", "digest", "start")
        .mapInArrow(search, f"{_PASSAGE_SCHEMA}, end bigint")
    )


def _pack_blocks(
    min_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split passages into pieces, with each window in exactly one, and compress them into one row per block."""
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for batch in batches:
        data, offsets = _flatten_texts(batch["text"])
        n_windows = np.maximum(np.diff(offsets) - min_bytes + 1, 0)
        n_pieces = -(-n_windows // _WINDOWS_PER_PIECE)
        starts = (
            np.repeat(offsets[:-1], n_pieces)
            + concat_ranges(np.zeros_like(n_pieces), n_pieces) * _WINDOWS_PER_PIECE
        )
        ends = np.minimum(
            starts + _WINDOWS_PER_PIECE + min_bytes - 1,
            np.repeat(offsets[1:], n_pieces),
        )
        for first, stop in pairwise(
            [*np.flatnonzero(change_mask(starts // _BLOCK_BYTES)), len(starts)]
        ):
            pieces = _slice_passages(
                batch, data, offsets, starts[first:stop], ends[first:stop]
            )
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, pieces.schema, options=options) as writer:
                writer.write_batch(pieces)
            yield pa.record_batch(
                {"pieces": [sink.getvalue().to_pybytes()], "n_bytes": [pieces.nbytes]}
            )


def _count_anchors(
    settings: RepeatSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block_id, packed in zip(batch["block"], batch["pieces"]):
            _, piece_ids, anchors, _, _ = _segment_by_anchor(packed, settings)
            distinct, first_idx, counts = np.unique(
                anchors, return_index=True, return_counts=True
            )
            columns = [
                distinct,
                pa.repeat(block_id, len(distinct)),
                *np.array([piece_ids[first_idx], counts], np.int32),
            ]
            yield pa.record_batch(columns, names=["anchor", "block", "piece", "n"])


def _route_passages(
    settings: RepeatSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for packed, recurring in zip(batch["pieces"], batch["recurring"]):
            pieces, piece_ids, anchors, starts, stops = _segment_by_anchor(
                packed, settings
            )
            keys, totals, base_routes = map(
                np.asarray, recurring.values.sort(by="anchor").flatten()
            )
            idx = np.minimum(keys.searchsorted(anchors), len(keys) - 1)
            piece_ids, idx, starts, stops = (
                values[keys[idx] == anchors]
                for values in (piece_ids, idx, starts, stops)
            )

            # Round up to a power of two so that adjacent anchors with similar counts get the same salt.
            n_salts = 1 << np.frexp((totals[idx] - 1) // settings.max_crowd)[1].astype(
                np.int64
            )
            salts = hash64(
                np.asarray(pieces["digest"]) + np.asarray(pieces["start"])
            ).view(np.int64)
            routes = base_routes[idx] + (salts[piece_ids] & (n_salts - 1))
            is_salted = n_salts > 1

            is_start = change_mask(piece_ids, routes, is_salted)
            is_start[1:] |= starts[1:] != stops[:-1]
            ends = stops[np.roll(is_start, -1)] + settings.min_bytes - 1
            passages = _slice_passages(
                pieces, *_flatten_texts(pieces["text"]), starts[is_start], ends
            )
            yield passages.append_column("route", routes[is_start]).append_column(
                "is_salted", is_salted[is_start]
            )


def _segment_by_anchor(packed: pa.BinaryScalar, settings: RepeatSettings) -> tuple:
    """Return a block's pieces and the piece index, anchor, start and stop of each run of windows sharing an anchor.

    A run also ends when the anchor substring slides out of the window, even if an identical one remains.
    Identical windows therefore never share a run, and periodic text counts as recurring.
    """
    pieces = pa.ipc.open_stream(packed.as_buffer()).read_next_batch()
    data, offsets = _flatten_texts(pieces["text"])
    window_stops = offsets[1:] - settings.min_bytes + 1
    anchor_bytes = min(settings.anchor_bytes, settings.min_bytes)
    runs = []
    for rows in chunks(pieces["text"], _HASH_BATCH_SIZE):
        base = offsets[rows.start]
        hashes = _rolling_reduce(
            data[base : offsets[rows.stop]].astype(np.uint64),
            anchor_bytes,
            _combine_hashes,
        )
        anchors = _rolling_reduce(
            hashes, settings.min_bytes - anchor_bytes + 1, np.minimum
        )
        is_start = change_mask(anchors)
        is_start[1:] |= hashes[: len(anchors) - 1] == anchors[:-1]
        is_start[offsets[rows] - base] = True
        run_starts = np.flatnonzero(is_start)
        runs.append([anchors[run_starts].view(np.int64), run_starts + base])
    anchors, starts = np.concatenate(runs, axis=1)
    piece_ids = offsets.searchsorted(starts, side="right") - 1
    stops = np.minimum(np.append(starts[1:], len(data)), window_stops[piece_ids])
    return pieces, *(
        values[starts < stops] for values in (piece_ids, anchors, starts, stops)
    )


def _rolling_reduce(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by repeatedly combining two possibly overlapping ranges."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    hashes = left * np.uint64(_HASH_FACTOR)
    hashes ^= hashes >> 29
    hashes += right
    return hashes


def _search_shards(
    settings: RepeatSettings, folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    parts = (
        batch[start:stop]
        for batch in batches
        for start, stop in pairwise(
            [*np.flatnonzero(change_mask(np.asarray(batch["shard"]))), len(batch)]
        )
    )
    for _, shard in groupby(parts, key=lambda part: part["shard"][0].as_py()):
        with Workspace(folder, settings.memory_bytes) as workspace:
            yield from _search_shard(shard, settings.min_bytes, workspace)


def _search_shard(
    parts: Iterable[pa.RecordBatch], min_bytes: int, workspace: Workspace
) -> Iterator[pa.RecordBatch]:
    """Suffix-sort passages given in corpus order, and yield the runs of repeated or unresolved windows."""
    fields = ("doc", "digest", "start", "is_salted")
    text = Tape(workspace, 1)
    passages = Tape(workspace, len(fields) + 1)
    chunk_starts = [(0, 0)]
    for batch in parts:
        duplicates, distinct = batch.filter(batch["is_copy"]), batch.filter(
            ~np.asarray(batch["is_copy"])
        )
        _, offsets = _flatten_texts(duplicates["text"])
        yield _build_result_batch(duplicates, None, offsets, offsets[:-1], offsets[1:])
        for rows in chunks(distinct["text"], workspace.block_records):
            data, offsets = _flatten_texts(distinct["text"][rows])
            text.append(
                [
                    np.insert(
                        data.astype(np.int32) + _FIRST_BYTE, offsets[1:], _SEPARATOR
                    )
                ]
            )
            passages.append(
                [
                    *(np.asarray(distinct[name][rows], np.int64) for name in fields),
                    np.diff(offsets),
                ]
            )
            chunk_starts.append((len(passages), len(text)))
    text.append([[_END]])
    repeat_flags = _flag_repeats(
        sort_suffixes(text, _FIRST_BYTE + 256, min_bytes), min_bytes
    )

    for (row_start, byte_start), (row_stop, byte_stop) in pairwise(chunk_starts):
        *columns, lengths = passages.read(row_start, row_stop).astype(np.int64)
        metadata = dict(zip(fields, columns))
        offsets = lengths_to_offsets(lengths + 1)
        data = (text.read(byte_start, byte_stop)[0] - _FIRST_BYTE).astype(np.uint8)
        is_repeat = repeat_flags.read(byte_start, byte_stop)[0] > 0
        is_window_start = np.arange(len(data)) < np.repeat(
            offsets[1:] - min_bytes, lengths + 1
        )
        is_unresolved = ~is_repeat & np.repeat(metadata["is_salted"] > 0, lengths + 1)
        for mask, has_text in ((is_repeat, False), (is_unresolved, True)):
            starts, stops = find_true_runs(mask & is_window_start)
            yield _build_result_batch(
                metadata,
                data if has_text else None,
                offsets,
                starts,
                stops + min_bytes - 1,
            )


def _build_result_batch(
    passages, data: np.ndarray | None, offsets: np.ndarray, starts, ends
) -> pa.RecordBatch:
    batch = _slice_passages(passages, data, offsets, starts, ends)
    return batch.append_column("end", np.asarray(batch["start"]) + ends - starts)


def _flag_repeats(suffix_array: Tape, min_bytes: int) -> Tape:
    """Return a flag per text position: 1 if the ``min_bytes`` symbols starting there also start earlier."""
    workspace = suffix_array.workspace
    step = suffix_array.workspace.block_records
    repeats = BucketQueue(workspace, 1, range(0, len(suffix_array) + step, step))
    earliest = np.zeros(1, np.int32)
    for positions, lcp in suffix_array.forwards():
        # Carry over the earliest position of the previous block's last group, which may continue in this block.
        positions = np.append(earliest[-1], positions)
        is_start = np.append(True, lcp < min_bytes)
        earliest = np.minimum.reduceat(positions, np.flatnonzero(is_start))
        repeats.push([positions[positions != earliest[np.cumsum(is_start) - 1]]])
    buckets = enumerate(repeats.bounds[:-1])
    return Tape(
        workspace,
        1,
        (
            [np.bincount(repeats.pop(i).read()[0] - start, minlength=step)]
            for i, start in buckets
        ),
    )


def _flatten_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts and their offsets."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(
        texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset
    )
    return (
        np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _slice_passages(
    passages, data: np.ndarray | None, offsets: np.ndarray, starts, ends
) -> pa.RecordBatch:
    """Extract ranges of the flattened bytes as new passages. Their text is null if ``data`` is None."""
    rows = offsets.searchsorted(starts, side="right") - 1
    doc, digest, start = (
        np.asarray(passages[name])[rows] for name in ("doc", "digest", "start")
    )
    texts = (
        [None] * len(rows)
        if data is None
        else [data[a:b].tobytes() for a, b in zip(starts.tolist(), ends.tolist())]
    )
    columns = [
        doc,
        digest,
        start + starts - offsets[rows],
        pa.array(texts, pa.binary()),
    ]
    return pa.record_batch(columns, names=["doc", "digest", "start", "text"])
