"""Hierarchical navigable small-world (HNSW) graph (Malkov and Yashunin, 2018) of a bounded shard.

Insertions and searches are batched so that every step is vectorized.
"""

from typing import NamedTuple

import numpy as np

DEGREE = 16
_BUILD_BEAM_WIDTH = 48
_EXPANDED_PER_STEP = 4
_MAX_BATCH_SIZE = 512
_BATCH_CELLS = 1 << 15
_NO_NODE = -1


class HnswGraph(NamedTuple):
    """Unit vectors and per-layer adjacency lists. Each layer holds a prefix of the nodes below."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    def search(
        self, queries: np.ndarray, beam: int, entry_hints: np.ndarray
    ) -> np.ndarray:
        """Find up to ``beam`` approximate nearest neighbors per query, best first, padded with -1.

        The bottom-layer search starts from the results of the layer above and from
        ``entry_hints``, which holds one extra entry point per query, or -1 for none.
        """
        results, batch_size = [], _batch_size(queries)
        for start in range(0, len(queries), batch_size):
            batch = queries[start : start + batch_size]
            hints = entry_hints[start : start + batch_size, None]
            entry_points = np.zeros((len(batch), 1), np.int32)
            for links in self.layers[:0:-1]:
                entry_points, _ = _beam_search(
                    self.vectors, links, batch, entry_points, _EXPANDED_PER_STEP
                )
            entry_points = np.hstack([entry_points, hints])
            results.append(
                _beam_search(self.vectors, self.layers[0], batch, entry_points, beam)[0]
            )
        return np.vstack(results)


def build_graph(vectors: np.ndarray, threshold: float) -> tuple[HnswGraph, np.ndarray]:
    """Index randomly ordered unit vectors and return the graph and each vector's node.

    A vector whose cosine similarity to a node is at least ``threshold`` is assigned to that node;
    the rest become new nodes. Otherwise, a large cluster of near duplicates would saturate its own
    neighbor lists and the beam of any nearby search.
    """
    layer_sizes = [len(vectors)]
    while layer_sizes[-1] >= 2 * DEGREE:
        layer_sizes.append(layer_sizes[-1] // DEGREE)
    layers = [
        np.full((size, DEGREE * (1 + (size == layer_sizes[0]))), _NO_NODE, np.int32)
        for size in layer_sizes
    ]
    node_vectors = vectors.copy()
    node_ids = np.zeros(len(vectors), np.int32)
    n_nodes = n_processed = 1
    while n_processed < len(vectors):
        batch = vectors[
            n_processed : n_processed
            + min(max(n_processed, DEGREE), _batch_size(vectors))
        ]
        layer_results = []
        entry_points = np.zeros((len(batch), 1), np.int32)
        for links in layers[::-1]:
            beam = _BUILD_BEAM_WIDTH if n_nodes < len(links) else _EXPANDED_PER_STEP
            layer_results.insert(
                0, _beam_search(node_vectors, links, batch, entry_points, beam)
            )
            entry_points = layer_results[0][0][:, :_EXPANDED_PER_STEP]

        pairwise_scores = batch @ batch.T
        batch_node_ids, new_rows = _assign_to_nodes(
            *layer_results[0], pairwise_scores >= threshold, threshold, n_nodes
        )
        node_ids[n_processed : n_processed + len(batch)] = batch_node_ids
        node_vectors[n_nodes : n_nodes + len(new_rows)] = batch[new_rows]
        np.fill_diagonal(pairwise_scores, -np.inf)
        for links, (neighbors, scores) in zip(layers, layer_results):
            if len(rows := new_rows[: max(0, len(links) - n_nodes)]):
                batch_neighbors = np.broadcast_to(
                    batch_node_ids[rows], (len(rows), len(rows))
                )
                scores = np.hstack([scores[rows], pairwise_scores[np.ix_(rows, rows)]])
                candidates = _select_top_nodes(
                    np.hstack([neighbors[rows], batch_neighbors]),
                    scores,
                    _BUILD_BEAM_WIDTH,
                )
                _add_bidirectional_links(
                    node_vectors,
                    links,
                    batch_node_ids[rows],
                    _select_diverse_neighbors(node_vectors, *candidates, DEGREE),
                )
        n_nodes, n_processed = n_nodes + len(new_rows), n_processed + len(batch)
    return (
        HnswGraph(node_vectors[:n_nodes], [links[:n_nodes] for links in layers]),
        node_ids,
    )


def _batch_size(vectors: np.ndarray) -> int:
    return min(_MAX_BATCH_SIZE, max(1, _BATCH_CELLS // vectors.shape[1]))


def _assign_to_nodes(
    neighbors: np.ndarray,
    scores: np.ndarray,
    is_similar: np.ndarray,
    threshold: float,
    n_nodes: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the node id of each vector in a batch, and the rows that become new nodes."""
    node_ids = np.where(scores[:, 0] >= threshold, neighbors[:, 0], _NO_NODE)
    new_rows = []
    for row in np.flatnonzero(node_ids == _NO_NODE):
        if node_ids[row] == _NO_NODE:
            node_ids[is_similar[row] & (node_ids == _NO_NODE)] = node_ids[row] = (
                n_nodes + len(new_rows)
            )
            new_rows.append(row)
    return node_ids, np.array(new_rows, int)


def _beam_search(
    vectors: np.ndarray,
    links: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Search one layer best first, until every node in the beam has been expanded."""
    neighbors = np.full((len(queries), beam), _NO_NODE, np.int32)
    scores = np.full(neighbors.shape, -np.inf, np.float32)
    # 0 = unvisited, 1 = visited, 2 = expanded. Padding (-1) indexes a sentinel column fixed at 2.
    visit_state = np.zeros((len(queries), len(links) + 1), np.uint8)
    visit_state[:, _NO_NODE] = 2
    active = np.arange(len(queries))
    candidates = entry_points
    while len(active):
        candidates = np.sort(candidates, axis=1)
        is_new = visit_state[active[:, None], candidates] == 0
        is_new[:, 1:] &= candidates[:, 1:] != candidates[:, :-1]
        query_idx = active[np.nonzero(is_new)[0]]
        node = candidates[is_new]
        visit_state[query_idx, node] = 1
        candidate_scores = np.full(candidates.shape, -np.inf, np.float32)
        candidate_scores[is_new] = np.einsum(
            "nd,nd->n", vectors.take(node, 0), queries.take(query_idx, 0)
        )
        merged = np.hstack([neighbors[active], candidates]), np.hstack(
            [scores[active], candidate_scores]
        )
        neighbors[active], scores[active] = _select_top_nodes(*merged, beam)

        is_open = visit_state[active[:, None], neighbors[active]] == 1
        active = active[is_open.any(axis=1)]
        is_open = is_open[is_open.any(axis=1)]
        first_open = np.argsort(~is_open, axis=1, kind="stable")[:, :_EXPANDED_PER_STEP]
        to_expand = np.take_along_axis(
            np.where(is_open, neighbors[active], _NO_NODE), first_open, 1
        )
        visit_state[active[:, None], to_expand] = 2
        candidates = np.hstack(
            np.where(to_expand.T[:, :, None] == _NO_NODE, _NO_NODE, links[to_expand.T])
        )
    return neighbors, scores


def _select_top_nodes(
    nodes: np.ndarray, scores: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(-scores, axis=1)[:, :n]
    scores = np.take_along_axis(scores, order, 1)
    return (
        np.where(scores > -np.inf, np.take_along_axis(nodes, order, 1), _NO_NODE),
        scores,
    )


def _select_diverse_neighbors(
    vectors: np.ndarray, candidates: np.ndarray, scores: np.ndarray, degree: int
) -> np.ndarray:
    """Select neighbors best first, skipping any closer to a selected neighbor than to the query."""
    candidate_vectors = vectors[candidates]
    dominates = (
        candidate_vectors @ candidate_vectors.transpose(0, 2, 1) > scores[:, None, :]
    )
    is_selected = candidates != _NO_NODE
    for rank in range(candidates.shape[1] - 1):
        is_selected[:, rank + 1 :] &= ~(
            is_selected[:, rank, None] & dominates[:, rank, rank + 1 :]
        )
    return _select_top_nodes(
        candidates, np.where(is_selected, scores, -np.inf), degree
    )[0]


def _add_bidirectional_links(
    vectors: np.ndarray, links: np.ndarray, new_nodes: np.ndarray, neighbors: np.ndarray
) -> None:
    """Link new nodes and their neighbors both ways, pruning lists that exceed the max degree."""
    degree = links.shape[1]
    links[new_nodes, : neighbors.shape[1]] = neighbors
    source = new_nodes[np.nonzero(neighbors != _NO_NODE)[0]]
    target = neighbors[neighbors != _NO_NODE]
    is_missing = (links[target] != source[:, None]).all(axis=1)
    order = np.argsort(target[is_missing], kind="stable")
    source = source[is_missing][order]
    target = target[is_missing][order]
    round_ids, column = np.divmod(
        np.arange(len(target)) - np.searchsorted(target, target), DEGREE
    )
    for in_round in (round_ids == round_id for round_id in np.unique(round_ids)):
        target_nodes, row = np.unique(target[in_round], return_inverse=True)
        adjacency = np.hstack(
            [
                links[target_nodes],
                np.full((len(target_nodes), DEGREE), _NO_NODE, np.int32),
            ]
        )
        adjacency[row, degree + column[in_round]] = source[in_round]
        adjacency = -np.sort(-adjacency, axis=1)
        links[target_nodes] = adjacency[:, :degree]
        overflow_rows = np.flatnonzero(adjacency[:, degree] != _NO_NODE)
        for start in range(0, len(overflow_rows), _batch_size(vectors)):
            rows = overflow_rows[start : start + _batch_size(vectors)]
            scores = np.einsum(
                "nkd,nd->nk", vectors[adjacency[rows]], vectors[target_nodes[rows]]
            )
            ranked = _select_top_nodes(
                adjacency[rows],
                np.where(adjacency[rows] == _NO_NODE, -np.inf, scores),
                2 * degree,
            )
            links[target_nodes[rows]] = _select_diverse_neighbors(
                vectors, *ranked, degree
            )
