"""Hierarchical navigable small-world (HNSW) index over the vectors of one shard.

See Malkov and Yashunin, "Efficient and robust approximate nearest neighbor search using Hierarchical
Navigable Small World graphs" (2016). This implementation vectorizes searches across queries with NumPy
and inserts nodes in batches, treating nodes in the same batch as additional neighbour candidates.
"""

import numpy as np

from barsignal.llm.arrays import lengths_to_offsets, concat_ranges

#: Sentinel for unused slots in neighbour lists and search results.
NO_NODE = -1

BATCH_SIZE = 256


class SmallWorldGraph:
    """HNSW graph over distinct, shuffled vectors. Each layer holds the first ``1 / degree`` of the layer below.

    Attributes:
        links: All neighbour lists in one flat array, ordered from the bottom layer up. Each node has
            ``2 * degree`` slots in the bottom layer and ``degree`` slots in each upper layer.
    """

    def __init__(
        self, vectors: np.ndarray, degree: int, links: np.ndarray | None = None
    ):
        self.vectors, self.degree = vectors, degree
        shapes = [(len(vectors), 2 * degree)]
        while shapes[-1][0] > degree:
            shapes.append((-(-shapes[-1][0] // degree), degree))
        offsets = lengths_to_offsets([size * width for size, width in shapes])
        self.links = np.full(offsets[-1], NO_NODE, np.int32) if links is None else links
        self._layers = [
            part.reshape(shape)
            for part, shape in zip(np.split(self.links, offsets[1:-1]), shapes)
        ]

    def build(self, beam: int) -> None:
        """Insert all nodes, selecting each node's neighbours from the ``beam`` nearest candidates found."""
        n_inserted = 1
        while n_inserted < len(self.vectors):
            nodes = np.arange(
                n_inserted,
                min(n_inserted + min(n_inserted, BATCH_SIZE), len(self.vectors)),
            )
            entry_points = np.zeros((len(nodes), 1), np.int64)
            for layer in reversed(self._layers):
                new_nodes = nodes[nodes < len(layer)]
                candidates, _ = self._search_layer(
                    layer, self.vectors[new_nodes], entry_points[: len(new_nodes)], beam
                )
                entry_points, _ = self._search_layer(
                    layer, self.vectors[nodes], entry_points, 1
                )
                if len(new_nodes):
                    self._connect(layer, new_nodes, candidates)
            n_inserted += len(nodes)

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's ``beam`` approximate nearest neighbours and their squared distances, nearest first."""
        entry_points = np.zeros((len(queries), 1), np.int64)
        for layer in self._layers[:0:-1]:
            entry_points, _ = self._search_layer(layer, queries, entry_points, 1)
        # Pre-fill the beam so that there are enough results even if few nodes are reachable.
        seed_nodes = np.arange(min(beam, len(self.vectors)))
        entry_points = np.hstack(
            [entry_points, np.where(seed_nodes == entry_points, NO_NODE, seed_nodes)]
        )
        return self._search_layer(
            self._layers[0], queries, entry_points, len(seed_nodes)
        )

    def _search_layer(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> tuple:
        """Run beam search on one layer, expanding each query's nearest unexpanded node until none remain."""
        nodes = np.full((len(queries), beam), NO_NODE)
        distances = np.full((len(queries), beam), np.inf)
        in_frontier = np.zeros((len(queries), beam), bool)
        is_visited = np.zeros((len(queries), len(layer) + 1), bool)
        is_visited[:, NO_NODE] = True
        active = np.arange(len(queries))
        candidates = entry_points
        while len(active):
            row, column = np.nonzero(~is_visited[active[:, None], candidates])
            query, node = active[row], candidates[row, column]
            is_visited[query, node] = True
            new_distances = np.full(candidates.shape, np.inf)
            new_distances[row, column] = _squared_norms(
                self.vectors.take(node, axis=0) - queries.take(query, axis=0)
            )

            has_closer = new_distances.min(axis=1) < distances[active, -1]
            rows = active[has_closer]
            candidates = candidates[has_closer]
            new_distances = new_distances[has_closer]
            top_k = np.argsort(
                np.hstack([distances[rows], new_distances]), axis=1, kind="stable"
            )[:, :beam]
            top_k += np.arange(len(rows))[:, None] * (beam + candidates.shape[1])
            for state, new in (
                (nodes, candidates),
                (distances, new_distances),
                (in_frontier, new_distances < np.inf),
            ):
                state[rows] = np.hstack([state[rows], new]).take(top_k)

            active = active[in_frontier[active].any(axis=1)]
            nearest = in_frontier[active].argmax(axis=1)
            in_frontier[active, nearest] = False
            candidates = layer[nodes[active, nearest]]
        return nodes, distances

    def _connect(
        self, layer: np.ndarray, new_nodes: np.ndarray, search_results: np.ndarray
    ) -> None:
        """Link new nodes to their search results and to each other, then add the reverse links."""
        batch_distances = _pairwise_squared_distances(
            self.vectors[new_nodes] - self.vectors[new_nodes[0]]
        )
        batch_nearest = new_nodes[np.argsort(batch_distances, axis=1)[:, : self.degree]]
        candidates = np.hstack(
            [
                search_results,
                np.where(batch_nearest == new_nodes[:, None], NO_NODE, batch_nearest),
            ]
        )
        layer[new_nodes, : self.degree] = self._select(
            new_nodes, candidates, self.degree
        )

        row, column = np.nonzero(layer[new_nodes] != NO_NODE)
        source = new_nodes[row]
        target = layer[new_nodes[row], column]
        is_one_way = (layer[target] != source[:, None]).all(axis=1)
        order = np.argsort(target[is_one_way], kind="stable")
        targets, row, counts = np.unique(
            target[is_one_way][order], return_inverse=True, return_counts=True
        )
        incoming = np.full((len(targets), counts.max(initial=0)), NO_NODE)
        incoming[row, concat_ranges(np.zeros_like(counts), counts)] = source[
            is_one_way
        ][order]
        merged = -np.sort(-np.hstack([layer[targets], incoming]), axis=1)
        sizes = (merged != NO_NODE).sum(axis=1)
        width = layer.shape[1]
        layer[targets] = merged[:, :width]
        overflow_rows = np.argsort(sizes, kind="stable")[
            np.count_nonzero(sizes <= width) :
        ]
        for start in range(0, len(overflow_rows), BATCH_SIZE):
            rows = overflow_rows[start : start + BATCH_SIZE]
            layer[targets[rows]] = self._select(
                targets[rows], merged[rows, : sizes[rows[-1]]], width
            )

    def _select(
        self, nodes: np.ndarray, candidates: np.ndarray, max_neighbours: int
    ) -> np.ndarray:
        """Select neighbours nearest first, deferring candidates closer to a selected neighbour than to the node.

        Deferred candidates fill any remaining slots. Otherwise, nodes around a hub would link only to the hub.
        """
        offsets = self.vectors[candidates]
        offsets -= self.vectors[nodes, None]
        pairwise_distances = _pairwise_squared_distances(offsets)
        distances = np.where(candidates == NO_NODE, np.inf, _squared_norms(offsets))
        selected = np.full((len(nodes), max_neighbours), NO_NODE)
        rows = np.arange(len(nodes))
        preferred = distances.copy()
        for slot in range(max_neighbours):
            nearest = np.where(
                preferred.min(axis=1) < np.inf,
                preferred.argmin(axis=1),
                distances.argmin(axis=1),
            )
            selected[:, slot] = np.where(
                distances[rows, nearest] < np.inf, candidates[rows, nearest], NO_NODE
            )
            preferred[pairwise_distances[rows, nearest] < preferred] = np.inf
            preferred[rows, nearest] = distances[rows, nearest] = np.inf
        return selected


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    """Return squared L2 norms, clamped on overflow because infinity marks an unused slot."""
    return np.minimum(
        np.einsum("...i,...i->...", vectors, vectors), np.finfo(float).max
    )


def _pairwise_squared_distances(vectors: np.ndarray) -> np.ndarray:
    norms = _squared_norms(vectors)
    return (
        norms[..., :, None]
        + norms[..., None, :]
        - 2 * (vectors @ vectors.swapaxes(-1, -2))
    )
