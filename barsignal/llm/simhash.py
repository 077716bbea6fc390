"""Near-duplicate document detection using SimHash fingerprints and pigeonhole blocking.

When fingerprints are split into blocks, two within Hamming distance ``d`` differ in at most ``d`` blocks.
Each combination of all but ``d`` blocks defines a *table*, whose bits serve as a join key, as in Manku,
Jain and Das Sarma, "Detecting Near-Duplicates for Web Crawling" (2007). More blocks give more tables with
longer keys. The block count scales with the corpus to keep buckets small and never affects the result.

Fingerprints are deduplicated before the join. Skewed buckets, such as those caused by shared boilerplate, are split
recursively in the same way on their varying bits, as long as that saves comparisons. Buckets that remain skewed are
salted into parts, and each pair of parts is verified separately. No edge is missed; tasks emit only spanning forests.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from barsignal.folders import materialize, storing_result
from barsignal.functions.sql import quoted, aggregate_by
from barsignal.llm.arrays import bit_counts, segment_ids
from barsignal.llm.batches import add_text_columns, document_key, temp_column_name
from barsignal.llm.components import connected_components
from barsignal.llm.shipping import ship_library
from barsignal.operators.lookups import skew_join

_SEED = 42
_MEAN_BUCKET = 256
_MAX_TABLES = 256
_PAIR_BATCH_SIZE = 1 << 18


@dataclass(frozen=True)
class SimHashSettings:
    """Settings for near-duplicate detection.

    Attributes:
        shingle_words: Number of words per shingle. A shorter text forms a single shingle.
        max_distance: Maximum Hamming distance between near-duplicate fingerprints.
        part_size: Target number of fingerprints per part of a skewed bucket. Does not affect the result.
    """

    shingle_words: int = 4
    max_distance: int = 4
    part_size: int = 8192

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or self.part_size < 1
            or not 0 <= self.max_distance < 64
        ):
            raise ValueError(
                "sizes must be positive, and the distance between 0 and 63"
            )


def add_fingerprints(
    docs: DataFrame, shingle_words: int = 4, text_col: str = "text"
) -> DataFrame:
    """Add a 64-bit SimHash ``fingerprint``, made of the bits set in over half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace and only A-Z is lowercased. Null or blank text gets fingerprint 0.
    """
    return add_text_columns(
        docs,
        text_col,
        "fingerprint bigint",
        partial(_compute_fingerprints, shingle_words),
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the integer ``doc_id``, ``fingerprint`` and ``component_id`` for each row.

    ``component_id`` is the smallest id in the connected component, and is null only if all of its ids are null.
    Null and empty texts share fingerprint 0 and are matched like any other. Duplicate rows are preserved.
    Texts are never truncated, other columns are ignored, and empty input gives empty output.
    """
    groups = _groups(docs, settings, id_col, text_col)
    return groups.select(
        "doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicate_groups`` group: the one with the smallest id, unchanged."""
    # Use flat join keys: a struct key would be cast for the join, shuffling the texts a second time.
    keys = [temp_column_name(), temp_column_name()]
    rank_col = temp_column_name()
    canonical = (
        _groups(docs, settings, id_col, text_col)
        .where("key = first.key")
        .select("key.*")
        .toDF(*keys)
    )
    doc_key = document_key(id_col, text_col)
    keyed = docs.withColumns(dict(zip(keys, (doc_key["doc"], doc_key["digest"]))))
    deduped = keyed.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(keys).orderBy(keys))
    ).where(F.col(rank_col) == 1)
    return deduped.join(canonical.distinct(), keys, "semi").drop(*keys, rank_col)


def find_near_duplicate_edges(
    fingerprints: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Return edges (``a``, ``b``) that form the same connected components as all near-duplicate pairs.

    ``fingerprints`` must be materialized and distinct.
    """
    masks = F.lit(
        np.array(
            table_masks(fingerprints.count(), settings.max_distance), np.uint64
        ).view(np.int64)
    )
    entries = _assign_buckets(
        fingerprints.select(
            "fingerprint", F.lit(0).alias("bucket"), masks.alias("masks")
        )
    )
    parts = _partition_buckets(entries.drop("parent"), settings)
    left = parts.selectExpr(
        "bucket",
        "part AS low",
        "explode(sequence(part, n_parts - 1)) AS high",
        "members AS a",
    )
    right = parts.selectExpr(
        "bucket", "explode(sequence(0, part)) AS low", "part AS high", "members AS b"
    )
    tiles = left.join(right, ["bucket", "low", "high"]).select("a", "b")
    return ship_library(tiles).mapInArrow(
        partial(_verify_candidate_pairs, settings.max_distance), "a bigint, b bigint"
    )


def table_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Return the bitmask of each table, using the fewest blocks that keep the mean bucket size small."""
    n_blocks = max_distance + 1
    while n_fingerprints > _MEAN_BUCKET * 2 ** (
        64 * (n_blocks - max_distance) / n_blocks
    ):
        if n_blocks == 64 or math.comb(n_blocks + 1, max_distance) > _MAX_TABLES:
            break
        n_blocks += 1
    block_masks = [
        sum(1 << bit for bit in range(block, 64, n_blocks)) for block in range(n_blocks)
    ]
    return [
        sum(subset) for subset in combinations(block_masks, n_blocks - max_distance)
    ]


def _assign_buckets(entries: DataFrame) -> DataFrame:
    """Assign each ``fingerprint`` in a ``bucket`` to one child bucket for each of its ``masks``."""
    exploded = entries.selectExpr(
        "fingerprint", "bucket AS parent", "explode(masks) AS mask"
    )
    return exploded.selectExpr(
        "xxhash64(parent, mask, fingerprint & mask) AS bucket", "fingerprint", "parent"
    )


def _partition_buckets(entries: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Partition each non-singleton ``bucket`` into ``n_parts`` and collect the ``members`` of each ``part``."""
    agg_exprs = {
        "size": "count(*)",
        "varying": "bit_or(fingerprint) ^ bit_and(fingerprint)",
    }
    buckets = materialize(
        aggregate_by(entries, ["bucket"], agg_exprs).where("size > 1"), "buckets"
    )
    skewed = buckets.where(F.col("size") > settings.part_size)
    child_parts = []
    if (
        not skewed.isEmpty()
        and not (
            to_split := _find_buckets_to_split(entries, skewed, settings.max_distance)
        ).isEmpty()
    ):
        child_entries = _assign_buckets(skew_join(entries, to_split, ["bucket"])).drop(
            "parent"
        )
        child_parts = [
            _partition_buckets(materialize(child_entries, "entries"), settings)
        ]
        buckets = buckets.join(to_split, "bucket", "anti")
    part_counts = buckets.select(
        "bucket", F.ceil(F.col("size") / settings.part_size).alias("n_parts")
    )
    parts = (
        skew_join(entries, part_counts, ["bucket"])
        .groupBy(
            F.expr(
                "struct(bucket, n_parts, pmod(xxhash64(fingerprint), n_parts) AS part) AS id"
            )
        )
        .agg(F.collect_list("fingerprint").alias("members"))
        .select("id.*", "members")
    )
    return reduce(DataFrame.union, child_parts, parts)


def _find_buckets_to_split(
    entries: DataFrame, skewed: DataFrame, max_distance: int
) -> DataFrame:
    """Return the buckets where splitting on the varying bits at least halves comparisons, with their new ``masks``."""
    bits = "filter(sequence(0, 63), bit -> getbit(varying, bit) = 1)"
    masks = f"""transform(sequence(0, {max_distance}), block -> aggregate(
        filter({bits}, (bit, i) -> i % {max_distance + 1} = block), 0L, (mask, bit) -> mask | shiftleft(1L, bit)))"""
    skewed = skewed.selectExpr("bucket", "size", f"{masks} AS masks")
    child_sizes = (
        _assign_buckets(skew_join(entries, skewed, ["bucket"]))
        .groupBy("parent", "bucket")
        .count()
    )
    costs = child_sizes.groupBy(F.col("parent").alias("bucket")).agg(
        F.sum(F.pow("count", 2)).alias("cost")
    )
    return materialize(
        skewed.join(costs, "bucket").where("2 * cost <= pow(size, 2)"), "split-buckets"
    )


@storing_result
def _groups(
    docs: DataFrame, settings: SimHashSettings, id_col: str, text_col: str
) -> DataFrame:
    """Materialize each row's ``key``, id and fingerprint, with its group's canonical key and id in ``first``."""
    doc_id = F.expr(f"bigint({quoted(id_col)}) AS doc_id")
    text = F.expr(f"{quoted(text_col)} AS text")
    keyed = docs.select(document_key(id_col, text_col).alias("key"), doc_id, text)
    hashed = materialize(
        add_fingerprints(keyed, settings.shingle_words).drop("text"), "fingerprints"
    )
    distinct = materialize(
        hashed.groupBy("fingerprint").agg(F.expr("min(struct(key, doc_id)) AS first")),
        "distinct",
    )

    components = connected_components(find_near_duplicate_edges(distinct, settings))
    members = components.union(components.select("root", "root").distinct()).toDF(
        "fingerprint", "root"
    )
    canonical = (
        members.join(distinct, "fingerprint")
        .groupBy("root")
        .agg(F.min("first").alias("first_linked"))
    )
    member_labels = skew_join(members, canonical, ["root"])
    labels = distinct.join(member_labels, "fingerprint", "left")
    labels = labels.select(
        "fingerprint", F.coalesce("first_linked", "first").alias("first")
    )
    return skew_join(hashed, materialize(labels, "labels"), ["fingerprint"])


def _compute_fingerprints(shingle_words: int, texts: list[bytes]) -> list[np.ndarray]:
    hashes = []
    for text in texts:
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes.append(np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8"))
    n_shingles = np.array(list(map(len, hashes)))
    n_set = bit_counts(
        np.concatenate(hashes).view(np.uint8).reshape(-1, 8),
        segment_ids(n_shingles),
        len(texts),
    )
    return [np.packbits(2 * n_set > n_shingles[:, None], bitorder="little").view("<i8")]


def _verify_candidate_pairs(
    max_distance: int, tiles: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in tiles:
        edge_arrays = [np.empty((2, 0), np.uint64)]
        for left, right in zip(batch["a"], batch["b"]):
            left, right = (
                np.asarray(side.values).view(np.uint64) for side in (left, right)
            )
            edges = edge_arrays[0]
            step = max(_PAIR_BATCH_SIZE // len(right), 1)
            for start in range(0, len(left), step):
                distances = np.bitwise_count(left[start : start + step, None] ^ right)
                i, j = np.nonzero((distances <= max_distance) & (distances > 0))
                if len(i):
                    edges = _spanning_forest(
                        np.hstack([edges, [left[start + i], right[j]]])
                    )
            edge_arrays.append(edges)
        yield pa.record_batch(
            list(np.hstack(edge_arrays).view(np.int64)), names=["a", "b"]
        )


def _spanning_forest(links: np.ndarray) -> np.ndarray:
    """Reduce the edges to a forest that connects each node to the smallest node in its component."""
    nodes, endpoints = np.unique(links.view(np.int64), return_inverse=True)
    root = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        endpoints = root[endpoints]
    return (
        np.array([nodes, nodes[root]])
        .compress(nodes != nodes[root], axis=1)
        .view(np.uint64)
    )
