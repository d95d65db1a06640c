"""Per-shard vector index: row-based storage, similarity search and recall estimation."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from demandlab.llm.dedup.small_world import HnswGraph, build_graph
from demandlab.operators.blocks import to_matrix, to_vector

_AUDIT_QUERIES = 128
_VERIFY_BATCH_SIZE = 64


def index_shard(rows: pa.Table, threshold: float) -> pa.Table:
    """Add each vector's graph ``node``, and per-layer ``links`` on the first row of each node."""
    rows = rows.sort_by([("draw", "ascending"), ("vec_id", "ascending")])
    graph, nodes = build_graph(normalize_vectors(rows).astype(np.float32), threshold)
    links = [None] * len(rows)
    for node, row in zip(*np.unique(nodes, return_index=True)):
        links[row] = [layer[node] for layer in graph.layers if node < len(layer)]
    rows = rows.append_column("node", pa.array(nodes))
    return rows.append_column("links", pa.array(links, pa.list_(pa.list_(pa.int32()))))


def normalize_vectors(rows: pa.Table) -> np.ndarray:
    """L2-normalize vectors in double precision, rescaling first to avoid overflow and underflow."""
    vectors = to_matrix(rows["vector"]).astype(np.float64)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class ShardIndex:
    """Searches the output of :func:`index_shard` for cosine similarities >= ``threshold``."""

    def __init__(self, rows: pa.Table, threshold: float):
        rows = rows.sort_by([("draw", "ascending"), ("vec_id", "ascending")])
        self.ids = to_vector(rows["vec_id"])
        self.copies = to_vector(rows["copies"])
        self._vectors = normalize_vectors(rows)
        self._nodes = to_vector(rows["node"])
        self._threshold = threshold
        links = rows["links"].combine_chunks()
        is_node, links = to_vector(links.is_valid()), links.drop_null()
        layer_counts = to_vector(links.value_lengths())
        starts = to_vector(links.offsets)[:-1]
        layers = [
            to_matrix(links.values.take(starts[layer_counts > layer] + layer))
            for layer in range(layer_counts.max())
        ]
        self._graph = HnswGraph(self._vectors[is_node].astype(np.float32), layers)

    def links(
        self, queries: np.ndarray, beam: int, entry_hints: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row indices of matching queries and shard vectors, one query batch at a time.

        All vectors assigned to the candidate nodes are verified in double precision. A beam as wide
        as the graph falls back to brute force, so widening it eventually gives an exact result.
        """
        is_exhaustive = beam >= len(self._graph.vectors)
        if not is_exhaustive:
            neighbors = self._graph.search(
                queries.astype(np.float32), beam, entry_hints
            )
        for start in range(0, len(queries), _VERIFY_BATCH_SIZE):
            batch = slice(start, start + _VERIFY_BATCH_SIZE)
            candidates = np.arange(len(self.ids))
            if not is_exhaustive:
                candidates = candidates[
                    np.isin(
                        self._nodes, self._in_reach(queries[batch], neighbors[batch])
                    )
                ]
            query_idx, match_idx = np.nonzero(
                queries[batch] @ self._vectors[candidates].T >= self._threshold
            )
            yield start + query_idx, candidates[match_idx]

    def audited_beam(
        self, queries: np.ndarray, beam: int, min_recall: float
    ) -> tuple[int, float]:
        """Double the beam width until recall against brute force meets ``min_recall``; return both.

        Most real queries have no matches to miss, so the query sample is supplemented with probes:
        shard vectors rotated in a random direction to just within the threshold of the original.
        """
        sources = self._vectors[:: -(-len(self.ids) // _AUDIT_QUERIES)]
        orthogonal = np.random.default_rng(0).normal(size=sources.shape)
        orthogonal -= (orthogonal * sources).sum(axis=1, keepdims=True) * sources
        orthogonal /= np.maximum(
            np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-300
        )
        angle = 0.999 * np.arccos(self._threshold)
        probes = np.cos(angle) * sources + np.sin(angle) * orthogonal
        sample = np.vstack([queries[:_AUDIT_QUERIES], probes])

        def count_matches(beam_width: int) -> np.ndarray:
            matches = self.links(sample, beam_width, np.full(len(sample), -1, np.int32))
            return sum(
                np.bincount(query_idx, minlength=len(sample))
                for query_idx, _ in matches
            )

        exact_counts = count_matches(len(self.ids))
        while True:
            recalls = (
                count_matches(beam)[exact_counts > 0] / exact_counts[exact_counts > 0]
            )
            if (recall := recalls.mean() if len(recalls) else 1.0) >= min_recall:
                return beam, float(recall)
            beam *= 2

    def _in_reach(self, queries: np.ndarray, neighbors: np.ndarray) -> np.ndarray:
        """Keep the nodes within twice the threshold angle of their query.

        This bound is sufficient because every vector is within the threshold angle of its node.
        """
        min_cosine = np.cos(min(np.pi, 2 * np.arccos(self._threshold))) - 1e-3
        cosines = [
            self._graph.vectors[nodes] @ query
            for query, nodes in zip(queries, neighbors)
        ]
        return neighbors[np.array(cosines) >= min_cosine]
