"""A hierarchical navigable small-world (HNSW) graph over one shard of unit vectors.

Based on Malkov and Yashunin (2018). Inserts and queries are processed in blocks, so that each
traversal step is vectorized across the whole block.
"""

from typing import NamedTuple

import numpy as np

from calltrail.llm import arrays

BLOCK_SIZE = 256

_NO_NODE = -1
_EXPANSION_BATCH_SIZE = 4
_PAIR_BATCH_SIZE = 4096


class Hnsw(NamedTuple):
    """An HNSW index where `layers[l][i]` lists the neighbours of node `i`, padded with -1.

    Layer 0 contains all nodes. Each higher layer contains the first 1/degree of the nodes in the
    layer below, so the vectors must be in random order.
    """

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> "Hnsw":
        layers = [np.full((len(vectors), 2 * degree), _NO_NODE, np.int32)]
        while len(layers[-1]) > degree:
            layers.append(
                np.full((len(layers[-1]) // degree, degree), _NO_NODE, np.int32)
            )
        graph = cls(vectors, layers)
        n_inserted = 0
        for level in reversed(range(len(layers))):
            for start in range(n_inserted, len(layers[level]), BLOCK_SIZE):
                n_inserted = min(start + BLOCK_SIZE, len(layers[level]))
                graph._insert(np.arange(start, n_inserted), level, degree, beam)
        return graph

    def nearest(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return up to `beam` approximate nearest neighbours per query, padded with -1."""
        if beam >= len(self.vectors):
            return np.tile(np.arange(len(self.vectors)), (len(queries), 1))
        entry_points = np.zeros((len(queries), 1), np.int32)
        for layer in self.layers[:0:-1]:
            entry_points = self._search(
                layer, queries, entry_points, _EXPANSION_BATCH_SIZE
            )
        return self._search(self.layers[0], queries, entry_points, beam)

    def two_way_links(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the undirected adjacency lists of layer 0 in CSR form (neighbours, offsets)."""
        n_nodes = len(self.vectors)
        sources, slots = np.nonzero(self.layers[0] != _NO_NODE)
        targets = self.layers[0][sources, slots].astype(np.int64)
        links = arrays.sorted_distinct(
            np.hstack([sources * n_nodes + targets, targets * n_nodes + sources])
        )
        return links % n_nodes, np.searchsorted(links, np.arange(n_nodes + 1) * n_nodes)

    def flood(
        self,
        queries: np.ndarray,
        seeds: np.ndarray,
        min_score: float,
        links: tuple[np.ndarray, ...],
    ) -> np.ndarray:
        """Mark nodes reachable from each query's seeds via nodes with similarity >= `min_score`.

        This finds a whole cluster of matches from any one member, regardless of the beam width.
        """
        neighbours, offsets = links
        n_nodes = len(self.vectors)
        visited, reached = np.zeros((2, len(queries) * n_nodes), bool)
        stack = []

        def visit(pairs: np.ndarray) -> None:
            pairs = arrays.sorted_distinct(pairs[~visited[pairs]])
            visited[pairs] = True
            matches = pairs[
                paired_dot_products(queries, self.vectors, *np.divmod(pairs, n_nodes))
                >= min_score
            ]
            reached[matches] = True
            for start in range(0, len(matches), _PAIR_BATCH_SIZE):
                stack.append(matches[start : start + _PAIR_BATCH_SIZE])

        visit((np.arange(len(queries))[:, None] * n_nodes + seeds)[seeds != _NO_NODE])
        while stack:
            query, node = np.divmod(stack.pop(), n_nodes)
            degrees = offsets[node + 1] - offsets[node]
            next_nodes = neighbours[arrays.concat_ranges(offsets[node], degrees)]
            visit(np.repeat(query * n_nodes, degrees) + next_nodes)
        return reached.reshape(len(queries), n_nodes)

    def _search(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        width: int,
    ) -> np.ndarray:
        """Beam search one layer, expanding each query's best unexpanded nodes until none remain."""
        # The -1 padding indexes the extra column, which is marked as already visited.
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[:, _NO_NODE] = True
        nodes = np.full((len(queries), width), _NO_NODE, np.int32)
        scores, unexpanded = np.full((2, len(queries), width), -np.inf, np.float32)
        active = np.arange(len(queries))
        candidate_batches = [entry_points]
        while len(active):
            unvisited = []
            for candidates in candidate_batches:
                unvisited.append(
                    np.where(visited[active[:, None], candidates], _NO_NODE, candidates)
                )
                visited[active[:, None], candidates] = True
            new_nodes = np.hstack(unvisited)
            new_scores = self._scores(queries[active], new_nodes)
            merged_scores = np.hstack([scores[active], new_scores])
            best = np.argsort(-merged_scores, axis=1)[:, :width]
            for beam, added in (
                (nodes, new_nodes),
                (scores, new_scores),
                (unexpanded, new_scores),
            ):
                beam[active] = np.take_along_axis(
                    np.hstack([beam[active], added]), best, axis=1
                )

            active = active[unexpanded[active].max(axis=1) > -np.inf]
            to_expand = (
                active[:, None],
                np.argsort(-unexpanded[active], axis=1)[:, :_EXPANSION_BATCH_SIZE],
            )
            is_valid = unexpanded[to_expand] > -np.inf
            candidate_batches = np.where(
                is_valid[..., None], layer[nodes[to_expand]], _NO_NODE
            ).swapaxes(0, 1)
            unexpanded[to_expand] = -np.inf
        return nodes

    def _scores(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        scores = np.full(nodes.shape, -np.inf, np.float32)
        is_valid = nodes != _NO_NODE
        rows = np.repeat(np.arange(len(nodes)), is_valid.sum(axis=1))
        scores[is_valid] = paired_dot_products(
            queries, self.vectors, rows, nodes[is_valid]
        )
        return scores

    def _insert(
        self, new_nodes: np.ndarray, level: int, degree: int, beam: int
    ) -> None:
        candidates = np.zeros((len(new_nodes), 1), np.int32)
        for layer_index in reversed(range(len(self.layers))):
            layer = self.layers[layer_index]
            width = beam if layer_index <= level else _EXPANSION_BATCH_SIZE
            candidates = self._search(layer, self.vectors[new_nodes], candidates, width)
            if layer_index <= level:
                # Nodes in this block are not reachable in the graph yet, so add them as candidates.
                similarity = self.vectors[new_nodes] @ self.vectors[new_nodes].T
                np.fill_diagonal(similarity, -np.inf)
                in_block = new_nodes[
                    np.argsort(-similarity, axis=1)[
                        :, : min(degree, len(new_nodes) - 1)
                    ]
                ]
                existing = np.where(candidates < new_nodes[0], candidates, _NO_NODE)
                neighbours = self._diverse(
                    new_nodes, np.hstack([existing, in_block]), degree
                )
                layer[new_nodes, : neighbours.shape[1]] = neighbours
                self._link_back(layer, new_nodes, neighbours)

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, count: int
    ) -> np.ndarray:
        """Select neighbours, preferring candidates closer to the node than to any already selected.

        This heuristic keeps links in diverse directions, including out of dense clusters.
        """
        scores = self._scores(self.vectors[nodes], candidates)
        candidate_vectors = self.vectors[candidates]
        dominates = (
            candidate_vectors @ candidate_vectors.swapaxes(1, 2) > scores[:, None, :]
        )
        rows = np.arange(len(nodes))
        remaining = scores.copy()
        priority = scores.copy()
        for _ in range(count):
            selected = rows, remaining.argmax(axis=1)
            priority[selected] += 4 * (remaining[selected] > -np.inf)
            remaining[dominates[selected]] = remaining[selected] = -np.inf
        return np.take_along_axis(
            candidates, np.argsort(-priority, axis=1)[:, :count], axis=1
        )

    def _link_back(
        self, layer: np.ndarray, new_nodes: np.ndarray, neighbours: np.ndarray
    ) -> None:
        sources = np.repeat(new_nodes, neighbours.shape[1])
        targets = neighbours.ravel()
        is_missing = (targets != _NO_NODE) & (layer[targets] != sources[:, None]).all(
            axis=1
        )
        order = np.flatnonzero(is_missing)[
            np.argsort(targets[is_missing], kind="stable")
        ]
        offsets = arrays.run_offsets(targets[order])
        counts = np.diff(offsets)
        max_degree = layer.shape[1]
        for count in arrays.sorted_distinct(counts):
            incoming = order[offsets[:-1][counts == count, None] + np.arange(count)]
            nodes = targets[incoming[:, 0]]
            links = -np.sort(-np.hstack([layer[nodes], sources[incoming]]), axis=1)
            to_prune = links[:, max_degree] != _NO_NODE
            links[to_prune, :max_degree] = self._diverse(
                nodes[to_prune], links[to_prune], max_degree
            )
            layer[nodes] = links[:, :max_degree]


def paired_dot_products(
    left: np.ndarray, right: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Compute the dot product of `left[a[i]]` and `right[b[i]]` for each i, in bounded memory."""
    products = np.empty(len(a), left.dtype)
    for start in range(0, len(a), _PAIR_BATCH_SIZE):
        batch = slice(start, start + _PAIR_BATCH_SIZE)
        rows = left.take(a[batch], axis=0), right.take(b[batch], axis=0)
        np.einsum("ij,ij->i", *rows, out=products[batch])
    return products
