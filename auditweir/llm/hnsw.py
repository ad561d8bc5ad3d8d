"""Per-shard hierarchical navigable small-world (HNSW) graph for inner-product search (Malkov and Yashunin, 2018).

Nodes are numbered from the top layer down, so each layer is a prefix of the nodes, node 0 is the entry point, and the
whole graph is one flat array of neighbours. Searches and insertions are vectorized in batches, one matrix row each.
"""

from __future__ import annotations

import numpy as np

NO_NODE = -1
INSERT_BATCH_SIZE = 256
SEARCH_BATCH_SIZE = 512
# Number of top-scoring unexpanded nodes to expand per beam in each search step.
EXPANSIONS = 4


class HnswGraph:
    """An index of float32 `vectors` with per-layer adjacency lists, bottom layer first, padded with `NO_NODE`."""

    def __init__(
        self, vectors: np.ndarray, layer_sizes: np.ndarray, neighbours: np.ndarray
    ):
        self.vectors = vectors
        self.layer_sizes = layer_sizes
        self.neighbours = neighbours
        self._layers = np.split(
            neighbours.reshape(layer_sizes.sum(), -1), np.cumsum(layer_sizes)[:-1]
        )

    @classmethod
    def build(cls, vectors: np.ndarray, links: int, beam: int) -> HnswGraph:
        """Build from randomly ordered vectors. Each adds `links` edges per layer, with a max degree of `2 * links`."""
        layer_sizes = [len(vectors)]
        while layer_sizes[-1] >= links:
            layer_sizes.append(layer_sizes[-1] // links)
        graph = cls(
            vectors,
            np.array(layer_sizes),
            np.full(sum(layer_sizes) * 2 * links, NO_NODE, np.int32),
        )
        n_inserted = 1
        for level in reversed(range(len(layer_sizes))):
            while n_inserted < layer_sizes[level]:
                batch = np.arange(
                    n_inserted,
                    min(
                        2 * n_inserted,
                        n_inserted + INSERT_BATCH_SIZE,
                        layer_sizes[level],
                    ),
                )
                graph._insert(batch, level, links, beam)
                n_inserted += len(batch)
        return graph

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return the top `beam` nodes found for each query by descending score, padded with `NO_NODE`."""
        results = []
        for start in range(0, len(queries), SEARCH_BATCH_SIZE):
            batch = queries[start : start + SEARCH_BATCH_SIZE]
            results.append(
                self._search_layer(
                    batch, self._descend(batch, 0), self._layers[0], beam
                )
            )
        return np.vstack(results)

    def _descend(self, queries: np.ndarray, level: int) -> np.ndarray:
        """Greedily search the layers above `level` and return each query's entry point into that level."""
        entry_points = np.zeros(len(queries), np.int32)
        for layer in self._layers[:level:-1]:
            entry_points = self._search_layer(queries, entry_points, layer, 1)[:, 0]
        return entry_points

    def _search_layer(
        self,
        queries: np.ndarray,
        entry_points: np.ndarray,
        layer: np.ndarray,
        beam: int,
    ) -> np.ndarray:
        """Run beam search on a layer. A beam is a sorted row of keys, each packing a score, node and expanded flag."""
        active = np.arange(len(queries))
        # The extra last column is a sentinel indexed by `NO_NODE`.
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[:, NO_NODE] = visited[active, entry_points] = True
        beams = np.full((len(queries), beam), _EMPTY_KEY)
        beams[:, 0] = _pack_sort_keys(
            np.einsum("qd,qd->q", queries, self.vectors[entry_points]), entry_points
        )
        results = beams.copy()
        while len(active):
            rows = np.arange(len(active))
            candidate_keys = np.full(
                (len(active), min(EXPANSIONS, beam), layer.shape[1]), _EMPTY_KEY
            )
            unexpanded = beams & 1 == 0
            for expansion in range(candidate_keys.shape[1]):
                best = unexpanded.argmax(axis=1)
                neighbours = layer[_unpack_nodes(beams[rows, best])]
                unexpanded[rows, best] = False
                beams[rows, best] |= 1
                row, column = np.nonzero(~visited[active[:, None], neighbours])
                query, node = active[row], neighbours[row, column]
                visited[query, node] = True
                scores = np.einsum(
                    "pd,pd->p",
                    queries.take(query, axis=0),
                    self.vectors.take(node, axis=0),
                )
                candidate_keys[row, expansion, column] = _pack_sort_keys(scores, node)
            beams = np.sort(
                np.hstack((beams, candidate_keys.reshape(len(active), -1))), axis=1
            )[:, :beam]
            unfinished = (beams & 1 == 0).any(axis=1)
            results[active[~unfinished]] = beams[~unfinished]
            active = active[unfinished]
            beams = beams[unfinished]
        return np.where(results == _EMPTY_KEY, NO_NODE, _unpack_nodes(results))

    def _insert(self, batch: np.ndarray, level: int, links: int, beam: int) -> None:
        vectors = self.vectors[batch]
        # Nodes in the same batch are not reachable in the graph yet, so add the nearest directly as candidates.
        batch_neighbours = self._best(
            batch, np.where(np.eye(len(batch), dtype=bool), NO_NODE, batch), links
        )
        entry_points = self._descend(vectors, level)
        for layer in self._layers[level::-1]:
            candidates = self._search_layer(vectors, entry_points, layer, beam)
            selected = self._diverse(
                batch, np.hstack((candidates, batch_neighbours)), links
            )
            layer[batch, : selected.shape[1]] = selected
            self._link_back(
                layer, np.repeat(batch, selected.shape[1]), selected.ravel()
            )
            entry_points = candidates[:, 0]

    def _link_back(
        self, layer: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ) -> None:
        """Add reverse edges from targets to sources, pruning nodes over the max degree with the diversity heuristic."""
        is_new = (targets != NO_NODE) & (layer[targets] != sources[:, None]).all(axis=1)
        order = np.argsort(targets[is_new], kind="stable")
        sources = sources[is_new][order]
        targets = targets[is_new][order]
        max_degree = layer.shape[1]
        edge_rank = np.arange(len(targets)) - np.searchsorted(targets, targets)
        edges_per_pass = max_degree // 4 + 1
        for start in range(0, edge_rank.max(initial=-1) + 1, edges_per_pass):
            in_pass = (edge_rank >= start) & (edge_rank < start + edges_per_pass)
            nodes, row = np.unique(targets[in_pass], return_inverse=True)
            candidates = np.full((len(nodes), edges_per_pass), NO_NODE)
            candidates[row, edge_rank[in_pass] - start] = sources[in_pass]
            merged = np.sort(np.hstack((layer[nodes], candidates)), axis=1)[:, ::-1]
            needs_pruning = merged[:, max_degree] != NO_NODE
            layer[nodes] = merged[:, :max_degree]
            layer[nodes[needs_pruning]] = self._diverse(
                nodes[needs_pruning], merged[needs_pruning], max_degree
            )

    def _scores(self, nodes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        scores = np.einsum(
            "nd,ncd->nc", self.vectors[nodes], self.vectors.take(candidates, axis=0)
        )
        return np.where(candidates == NO_NODE, -np.inf, scores)

    def _best(
        self, nodes: np.ndarray, candidates: np.ndarray, count: int | None = None
    ) -> np.ndarray:
        return np.take_along_axis(
            candidates,
            np.argsort(-self._scores(nodes, candidates), axis=1)[:, :count],
            axis=1,
        )

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, count: int
    ) -> np.ndarray:
        """Select candidates closer to the node than to any already selected, then backfill with the nearest others."""
        candidates = self._best(nodes, candidates)
        vectors = self.vectors.take(candidates, axis=0)
        dominates = (
            vectors @ vectors.transpose(0, 2, 1)
            > self._scores(nodes, candidates)[:, None, :]
        )
        pruned = candidates == NO_NODE
        for rank in range(candidates.shape[1] - 1):
            pruned[:, rank + 1 :] |= (
                dominates[:, rank, rank + 1 :] & ~pruned[:, rank, None]
            )
        return np.take_along_axis(
            candidates, np.argsort(pruned, axis=1, kind="stable")[:, :count], axis=1
        )


# Sentinel for an empty beam slot: it sorts last and counts as expanded.
_EMPTY_KEY = np.iinfo(np.int64).max


def _pack_sort_keys(scores: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Pack keys that sort by descending score. Flipping the bits of negative floats makes them sortable as integers."""
    bits = (-scores).view(np.int32)
    return (bits ^ (bits >> 31 & 0x7FFFFFFF)).astype(np.int64) << 32 | nodes << 1


def _unpack_nodes(keys: np.ndarray) -> np.ndarray:
    return (keys & 0xFFFFFFFF) >> 1
