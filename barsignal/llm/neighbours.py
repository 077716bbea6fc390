"""Approximate nearest neighbour search by Euclidean distance, using one small-world graph per shard.

Rows are hash-partitioned into shards by id, so duplicate vectors do not cause skew.
The index is a table with one row of flat arrays per shard. Each block of queries is run against every
shard, and the per-shard results are merged into a global top k.

Input tables need an integer ``vec_id`` and an array ``embedding``; other columns are ignored.
Rows are dropped if the id is null, or the vector is null, empty, all zeros or contains a null or non-finite
value. Rows are deduplicated by id, keeping the smallest vector. Only vectors of equal dimension are compared.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsignal.folders import (
    materialize,
    new_temp_path,
    scratch_scope,
    write_and_reload,
    storing_result,
)
from barsignal.llm.arrays import change_mask, hash64, lengths_to_offsets, concat_ranges
from barsignal.llm.shipping import ship_library
from barsignal.llm.small_world import BATCH_SIZE, SmallWorldGraph

_INDEX_SCHEMA = (
    "dim int, shard int, degree int, vectors array<double>, links array<int>, "
    "vec_ids array<bigint>, n_copies array<bigint>"
)
_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score double"
_VALID_VECTOR_FILTER = (
    "vec_id IS NOT NULL AND exists(embedding, x -> x != 0) "
    "AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity'))"
)


@dataclass(frozen=True)
class GraphSettings:
    """Shard size and graph construction parameters.

    Attributes:
        shard_rows: Upper bound on the average number of rows per graph.
        degree: The number of edges created when a node is inserted.
        build_beam: The beam width used to find candidates for those edges.
    """

    shard_rows: int = 10_000
    degree: int = 24
    build_beam: int = 64

    def __post_init__(self):
        if self.shard_rows < 1 or self.degree < 2 or self.build_beam < 1:
            raise ValueError("sizes must be positive, and the degree at least 2")


@scratch_scope()
def build_index(
    vectors: DataFrame,
    settings: GraphSettings = GraphSettings(),
    path: str | None = None,
) -> DataFrame:
    """Index all valid rows and write the index as a new table at ``path``, or by default in the shared folder."""
    rows = _prepare_vectors(vectors)
    n_shards = _partition_counts_by_dim(rows, settings.shard_rows)
    sharded = rows.withColumn("shard", _partition_id(n_shards)).repartition(
        _n_tasks(sum(n_shards.values())), "dim", "shard"
    )
    index = sharded.groupBy("dim", "shard").applyInArrow(
        lambda shard: _build_shard(settings, shard), _INDEX_SCHEMA
    )
    return write_and_reload(
        index, path or new_temp_path(vectors.sparkSession, "neighbour-index")
    )


def find_nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    beam: int = 192,
    block_rows: int = 16_384,
) -> DataFrame:
    """Find up to ``k`` approximate nearest neighbours per query, excluding the row with the query's own id.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact distance ``score``. Ties go to the smaller
    id. A wider ``beam`` raises recall and cost. The result is empty if there are no valid queries or indexed rows.
    """
    return _search(
        index,
        queries,
        k,
        block_rows,
        partial(SmallWorldGraph.search, beam=max(beam, k + 1)),
    )


def find_exact_neighbours(
    index: DataFrame, queries: DataFrame, k: int = 10, block_rows: int = 16_384
) -> DataFrame:
    """Compute the ground truth for ``find_nearest_neighbours`` by brute-force search."""
    return _search(index, queries, k, block_rows, _brute_force_search)


def compute_recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of the exact neighbours that were retrieved, or 1 if there are no exact neighbours."""
    joined = exact.select("query_id", "vec_id").join(
        approximate, ["query_id", "vec_id"], "left"
    )
    return joined.selectExpr("coalesce(avg(int(rank IS NOT NULL)), 1)").first()[0]


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    rows = (
        ship_library(vectors)
        .selectExpr("bigint(vec_id)", "cast(embedding AS array<double>)")
        .where(_VALID_VECTOR_FILTER)
    )
    deduplicated = rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    return materialize(deduplicated.withColumn("dim", F.size("embedding")), "vectors")


def _partition_counts_by_dim(
    rows: DataFrame, rows_per_partition: int
) -> dict[int, int]:
    """Return the number of partitions needed for each vector dimension."""
    return {
        dim: -(-count // rows_per_partition)
        for dim, count in rows.groupBy("dim").count().collect()
    }


def _lookup_by_dim(values: dict[int, int]) -> Column:
    return F.try_element_at(
        F.create_map(*(F.lit(x) for entry in ({0: 1} | values).items() for x in entry)),
        "dim",
    )


def _partition_id(n_partitions: dict[int, int]) -> Column:
    return F.pmod(F.xxhash64("vec_id"), _lookup_by_dim(n_partitions)).cast("int")


def _explode_partition_ids(n_partitions: dict[int, int]) -> Column:
    return F.explode(F.sequence(F.lit(0), _lookup_by_dim(n_partitions) - 1))


def _n_tasks(n_groups: int) -> int:
    """Return an explicit task count, so that small but compute-heavy groups are not coalesced by size."""
    return min(2 * n_groups + 1, 100_000)


@storing_result
def _search(
    index: DataFrame, queries: DataFrame, k: int, block_rows: int, find: Callable
) -> DataFrame:
    queries = _prepare_vectors(queries)
    n_shards = dict(index.groupBy("dim").agg(F.max("shard") + 1).collect())
    n_blocks = _partition_counts_by_dim(queries, block_rows)
    group_keys = ["dim", "shard", "block"]
    n_tasks = _n_tasks(sum(n * n_blocks.get(dim, 0) for dim, n in n_shards.items()))
    shards = index.withColumn("block", _explode_partition_ids(n_blocks)).repartition(
        n_tasks, *group_keys
    )
    blocks = queries.withColumn("block", _partition_id(n_blocks)).withColumn(
        "shard", _explode_partition_ids(n_shards)
    )
    candidates = (
        shards.groupBy(*group_keys)
        .cogroup(blocks.repartition(n_tasks, *group_keys).groupBy(*group_keys))
        .applyInArrow(
            lambda shard, block: _search_shard(shard, block, k, find), _RESULT_SCHEMA
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _flatten_column(table: pa.Table, column: str) -> np.ndarray:
    return np.asarray(pc.list_flatten(table[column]))


@np.errstate(over="ignore", invalid="ignore")
def _build_shard(settings: GraphSettings, rows: pa.Table) -> pa.Table:
    """Build a shard's graph. Duplicate vectors share one node so they don't fill each other's neighbour lists."""
    rows = rows.sort_by("vec_id")
    vec_ids = np.asarray(rows["vec_id"])
    vectors = _flatten_column(rows, "embedding").reshape(len(rows), -1)
    _, first_idx, node, n_copies = np.unique(
        vectors, axis=0, return_index=True, return_inverse=True, return_counts=True
    )
    node_hashes = hash64(vec_ids[first_idx])
    insertion_order = np.argsort(node_hashes)
    graph = SmallWorldGraph(vectors[first_idx[insertion_order]], settings.degree)
    graph.build(settings.build_beam)
    arrays = {
        "vectors": graph.vectors.ravel(),
        "links": graph.links,
        "vec_ids": vec_ids[np.argsort(node_hashes[node], kind="stable")],
        "n_copies": n_copies[insertion_order],
    }
    metadata = {
        "dim": rows["dim"][:1],
        "shard": rows["shard"][:1],
        "degree": pa.array([settings.degree], pa.int32()),
    }
    return pa.table(metadata | {name: [values] for name, values in arrays.items()})


@np.errstate(over="ignore", invalid="ignore")
def _search_shard(shard: pa.Table, block: pa.Table, k: int, find: Callable) -> pa.Table:
    results = [
        pa.table(
            {
                "query_id": np.empty(0, np.int64),
                "vec_id": np.empty(0, np.int64),
                "score": np.empty(0),
            }
        )
    ]
    if not len(shard):
        return results[0]
    dim = shard["dim"][0].as_py()
    degree = shard["degree"][0].as_py()
    graph = SmallWorldGraph(
        _flatten_column(shard, "vectors").reshape(-1, dim),
        degree,
        _flatten_column(shard, "links"),
    )
    vec_ids = _flatten_column(shard, "vec_ids")
    n_copies = _flatten_column(shard, "n_copies")
    id_offsets = lengths_to_offsets(n_copies)
    for start in range(0, len(block), BATCH_SIZE):
        batch = block[start : start + BATCH_SIZE]
        queries = _flatten_column(batch, "embedding").reshape(-1, dim)
        nodes, distances = find(graph, queries)
        # Keep the top k + 1, since one may be the query itself, plus any ties at the cutoff.
        query_idx, rank = np.nonzero(
            distances <= distances[:, : k + 1].max(axis=1, keepdims=True) * (1 + 1e-12)
        )
        node = nodes[query_idx, rank]
        score = np.sqrt(
            np.cumsum(np.square(queries[query_idx] - graph.vectors[node]), axis=1)[
                :, -1
            ]
        )
        n_ids = np.minimum(n_copies[node], k + 1)
        id_cols = (
            np.repeat(np.asarray(batch["vec_id"])[query_idx], n_ids),
            vec_ids[concat_ranges(id_offsets[node], n_ids)],
        )
        matches = pa.table(
            [*id_cols, np.repeat(score, n_ids)], schema=results[0].schema
        ).filter(id_cols[0] != id_cols[1])
        matches = matches.sort_by(
            [(name, "ascending") for name in ("query_id", "score", "vec_id")]
        )
        row = np.arange(len(matches))
        results.append(
            matches.filter(
                row
                - np.maximum.accumulate(
                    row * change_mask(np.asarray(matches["query_id"]))
                )
                < k
            )
        )
    return pa.concat_tables(results)


def _brute_force_search(
    graph: SmallWorldGraph, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    distances = np.array(
        [np.square(graph.vectors - query).sum(axis=1) for query in queries]
    )
    return np.argsort(distances, axis=1), np.sort(distances, axis=1)
