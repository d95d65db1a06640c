"""Tests for near-duplicate vector clustering against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pyarrow as pa

from demandlab.llm import jobs
from demandlab.llm.dedup import near_vectors
from demandlab.llm.dedup.near_vectors import cluster_near_duplicate_vectors
from demandlab.llm.dedup.shards import ShardIndex, index_shard
from demandlab.llm.dedup.small_world import build_graph
from demandlab.operators.blocks import from_matrix
from demandlab.session import create_local_df
from tests.llm.graphs import find_connected_components
from tests.llm.texts import add_conflicting_columns
from tests.support import assert_same_rows, read_pandas

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def deduplicate_brute_force(ids, vectors, labels):
    adjacency = (unit(vectors) @ unit(vectors).T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    roots = find_connected_components(
        ids, ((ids[a], ids[b]) for a, b in np.argwhere(adjacency))
    )
    return [
        (vec_id, int(degree), roots[vec_id], roots[vec_id] == vec_id)
        for vec_id, degree in zip(ids, adjacency.sum(axis=1))
    ]


def make_near_duplicate_vectors(seed, n, dim):
    rng = np.random.default_rng(seed)
    vectors = rng.normal(size=(n, dim))
    dense_cluster = vectors[0] + rng.normal(0, 0.2, (n // 5, dim))
    noisy_copies = vectors[: n // 10] + rng.normal(0, 0.38, (n // 10, dim))
    random_walk = vectors[1] + np.cumsum(rng.normal(0, 0.25, (30, dim)), axis=0)
    return rng.permutation(
        np.vstack(
            [vectors, dense_cluster, noisy_copies, random_walk, vectors[[2, 2, 2, 0]]]
        )
    )


def test_graph_search_has_high_recall():
    vectors = unit(np.random.default_rng(0).normal(size=(3100, 24))).astype(np.float32)
    graph, _ = build_graph(vectors[100:], 0.99)
    actual = graph.search(vectors[:100], 48, np.full(100, -1))[:, :10]
    expected = np.argsort(-vectors[:100] @ graph.vectors.T, axis=1)[:, :10]
    assert (
        len(graph.layers) == 3 and np.mean(list(map(np.isin, expected, actual))) >= 0.95
    )


def test_beam_width_increases_when_recall_is_below_target():
    vectors = make_near_duplicate_vectors(1, 3000, 64)
    ids = np.arange(len(vectors))
    table = pa.table(
        {"vec_id": ids, "draw": ids, "copies": ids**0, "vector": from_matrix(vectors)}
    )
    shard = ShardIndex(index_shard(table, 0.93), 0.93)
    assert shard.audited_beam(unit(vectors), 1, 0.0)[1] < 0.99
    beam_width, recall = shard.audited_beam(unit(vectors), 1, 0.99)
    assert 1 < beam_width <= 128 and recall >= 0.99


def test_clustering_across_shards_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "SHARD_VECTORS", 400)
    vectors = make_near_duplicate_vectors(2, 1200, 32)
    ids = [7 * n - 2**40 for n in range(len(vectors))]
    labels = np.arange(len(vectors)) % 7 // 6
    df = create_local_df(spark, zip(ids, vectors.tolist(), labels.tolist()), SCHEMA)
    assert_same_rows(
        cluster_near_duplicate_vectors(df),
        deduplicate_brute_force(ids, vectors, labels),
    )


def test_invalid_vectors_form_singleton_clusters(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ] * 2
    singleton_rows = [(i, vector, 1) for i, vector in enumerate(invalid_vectors)]
    singleton_rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0], 1),
        (23, [1.0, 0.0], 2),
    ]
    similar_vectors = [[1.0, 0.0], [1e300, 1e299], [1e-310, 0.0], [1.0, -0.0]]
    cluster_rows = [(30 + i, vector, 1) for i, vector in enumerate(similar_vectors)]
    df = create_local_df(
        spark,
        [*singleton_rows, *cluster_rows, cluster_rows[0], (None, [1.0, 0.0], 1)],
        SCHEMA,
    )
    expected = [(row[0], 0, row[0], True) for row in singleton_rows]
    expected += [(row[0], 3, 30, row[0] == 30) for row in cluster_rows]
    df = add_conflicting_columns(df, "vector", "node", "kept")
    assert_same_rows(cluster_near_duplicate_vectors(df), expected)


def test_empty_input_returns_no_clusters(spark):
    assert (
        cluster_near_duplicate_vectors(create_local_df(spark, [], SCHEMA)).collect()
        == []
    )


def test_job_matches_brute_force_on_sample_data(spark, medium_dir):
    embeddings = read_pandas(medium_dir, "embeddings")
    vectors = np.vstack(embeddings.embedding).astype(float)
    expected = deduplicate_brute_force(
        embeddings.vec_id.tolist(), vectors, embeddings.label.to_numpy()
    )
    assert_same_rows(jobs.near_duplicate_embeddings(spark, medium_dir), expected)
