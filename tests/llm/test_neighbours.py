"""Tests for nearest neighbour search, compared with a brute-force search."""

import math

import numpy as np
import pytest

from barsignal.llm.neighbours import (
    GraphSettings,
    build_index,
    find_exact_neighbours,
    find_nearest_neighbours,
    compute_recall,
)
from barsignal.llm.small_world import NO_NODE, SmallWorldGraph
from barsignal.small_tables import create_small_df
from tests.support import INF, NAN, assert_rows


def create_embeddings_df(spark, rows):
    return create_small_df(spark, rows, "vec_id bigint, embedding array<double>")


def brute_force_neighbours(vectors, query_ids, k=10):
    for query_id in query_ids:
        query = vectors[query_id]
        candidates = [
            (math.dist(query, v), i)
            for i, v in vectors.items()
            if i != query_id and len(v) == len(query)
        ]
        yield from (
            (query_id, rank, i, distance)
            for rank, (distance, i) in enumerate(sorted(candidates)[:k], 1)
        )


def test_recall_across_shards_and_query_blocks_with_many_duplicates(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(4500, 24))
    points[::3] = points[0]
    points[1::9] = points[1] + rng.normal(scale=1e-3, size=(500, 24))
    vectors = dict(enumerate(points.tolist()))
    embeddings_df = create_embeddings_df(spark, vectors.items())
    index_df = build_index(embeddings_df, GraphSettings(shard_rows=1500))
    queries_df = embeddings_df.where("vec_id % 50 = 0")
    assert_rows(index_df.selectExpr("count(*)", "sum(size(vec_ids))"), [(3, 4500)])

    exact_df = find_exact_neighbours(index_df, queries_df)
    approx_df = find_nearest_neighbours(index_df, queries_df, block_rows=40)
    assert_rows(exact_df, list(brute_force_neighbours(vectors, range(0, 4500, 50))))
    assert compute_recall(approx_df, exact_df) > 0.97
    for row in approx_df.collect():
        assert row.score == pytest.approx(
            math.dist(vectors[row.query_id], vectors[row.vec_id])
        )


def test_ignores_invalid_vectors_and_breaks_ties_by_smaller_id(spark):
    valid_vectors = {
        1: [1.0, 0],
        2: [0, 1.0],
        3: [0, -1.0],
        4: [1.0, 0],
        -5: [3e38, 1e-40],
    }
    valid_vectors |= {6: [1.0], 7: [2.0], 8: [1.0, 2, 3]}
    invalid_rows = [
        (10, None),
        (11, []),
        (12, [0, 0]),
        (13, [1, None]),
        (14, [NAN, 1]),
        (15, [1, -INF]),
        (None, [1, 1]),
    ]
    embeddings_df = create_embeddings_df(
        spark, [*valid_vectors.items(), *invalid_rows, (1, [1, 0]), (2, [5, 5])]
    ).selectExpr("*", "1 AS rank", "2 AS shard")
    assert_rows(
        find_nearest_neighbours(build_index(embeddings_df), embeddings_df),
        list(brute_force_neighbours(valid_vectors, valid_vectors)),
    )


def test_empty_index_or_queries_return_no_neighbours(spark):
    embeddings_df = create_embeddings_df(spark, [(1, [1.0]), (2, [2.0])])
    assert find_nearest_neighbours(
        build_index(embeddings_df.limit(0)), embeddings_df
    ).isEmpty()
    assert find_nearest_neighbours(
        build_index(embeddings_df), embeddings_df.limit(0)
    ).isEmpty()


def test_graph_is_layered_and_can_be_restored_from_flat_link_array():
    vectors = np.random.default_rng(1).normal(size=(2000, 6))
    graph = SmallWorldGraph(vectors, degree=8)
    graph.build(beam=32)
    assert len(graph.links) == 2000 * 16 + (250 + 32 + 4) * 8
    for node, row in enumerate(graph.links[: 2000 * 16].reshape(2000, 16).tolist()):
        neighbours = [neighbour for neighbour in row if neighbour != NO_NODE]
        assert (
            neighbours
            and node not in neighbours
            and len(set(neighbours)) == len(neighbours)
        )
    nodes, _ = SmallWorldGraph(vectors, 8, graph.links.copy()).search(
        vectors[-200:], beam=10
    )
    assert np.mean(nodes[:, 0] == np.arange(1800, 2000)) > 0.98


def test_recall_when_all_vectors_are_nearest_to_one_hub():
    vectors = np.random.default_rng(2).normal(size=(1000, 64))
    vectors[0] = 0
    graph = SmallWorldGraph(vectors, degree=16)
    graph.build(beam=64)
    nodes, _ = graph.search(vectors[-200:], beam=64)
    assert np.mean(nodes[:, 0] == np.arange(800, 1000)) > 0.95
