"""Tests for near-duplicate text clustering against brute-force pairwise alignment."""

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from demandlab.llm import jobs
from demandlab.llm.dedup import components, near_texts
from demandlab.llm.dedup.alignment import banded_edit_distance, is_within_edit_distance
from demandlab.llm.dedup.near_texts import (
    drop_near_duplicates,
    cluster_near_duplicate_texts,
)
from demandlab.llm.dedup.order_minhash import Shingler, compute_order_minhash
from demandlab.llm.scratch import ScratchSpace
from demandlab.session import create_local_df
from tests.llm.graphs import find_connected_components
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    make_documents_df,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, read_records


def edit_distance(left, right):
    right, offsets = np.array(right), np.arange(len(right) + 1)
    row = offsets
    for item in left:
        row = np.minimum(row + 1, np.append(row[0] + 1, row[:-1] + (right != item)))
        row = np.minimum.accumulate(row - offsets) + offsets
    return int(row[-1])


def deduplicate_brute_force(docs):
    shingles = {}
    for doc_id, text in docs:
        words = (text or "").lower().split()
        ngrams = [tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))]
        shingles[doc_id] = list(map(hash, ngrams))
    counts = {doc_id: Counter(hashes) for doc_id, hashes in shingles.items()}

    def is_near_duplicate(a, b):
        max_length = max(len(shingles[a]), len(shingles[b]))
        is_candidate = 5 * (counts[a] & counts[b]).total() >= 4 * max_length
        return (
            is_candidate and 5 * edit_distance(shingles[a], shingles[b]) <= max_length
        )

    edges = [
        pair for pair in itertools.combinations(shingles, 2) if is_near_duplicate(*pair)
    ]
    return [
        (node, root, node == root)
        for node, root in find_connected_components(shingles, edges).items()
    ]


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [f"new{rng.random()}"] * rng.randint(
            0, 1
        )
    return " ".join(words)


@pytest.fixture
def pairs_aligned(monkeypatch):
    pair_counts = []
    original_align = near_texts._align

    def align_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_align(pairs, *args)

    monkeypatch.setattr(near_texts, "_align", align_spy)
    return pair_counts


def test_banded_edit_distance_is_exact_at_threshold():
    rng = np.random.default_rng(0)
    for _ in range(150):
        left = rng.integers(rng.choice([2, 1000]), size=rng.integers(1, 600))
        delete_pos, insert_pos = rng.integers(len(left), size=2)
        right = np.delete(
            np.insert(left, insert_pos, rng.integers(2, size=80)),
            slice(delete_pos, delete_pos + 70),
        )
        right[rng.random(len(right)) < 0.05] = 0
        distance = edit_distance(left, right)
        assert (
            banded_edit_distance(left, right, 2)
            >= distance
            == banded_edit_distance(left, right, 600)
        )
        assert is_within_edit_distance(
            left, right, distance
        ) and not is_within_edit_distance(left, right, distance - 1)


def test_order_minhash_is_sensitive_to_order_and_repetition():
    first = generate_prose(1, 200)
    second = generate_prose(2, 200)
    texts = [
        f"{first} {second}",
        apply_random_edits(f"{first} {second}", 0, 2),
        f"{second} {first}",
    ]
    texts.append(" ".join([texts[0]] * 3))
    base, *variants = (
        compute_order_minhash(shingles, 2000, 3)
        for shingles in Shingler(5).each(pa.array(texts))
    )
    edited_sim, swapped_sim, tripled_sim = (
        (base == variant).mean() for variant in variants
    )
    assert edited_sim > 0.8 and 0.2 < swapped_sim < 0.3 and tripled_sim < 0.1


def test_connected_components_merges_chains_and_stars_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 100)
    nodes = random.Random(0).sample(range(-(2**40), 2**40), 300)
    edges = [
        *itertools.pairwise(nodes[:150]),
        *((nodes[150], node) for node in nodes[150:]),
    ]
    with ScratchSpace(spark) as scratch:
        edges_df = create_local_df(spark, edges + edges[:9], "a bigint, b bigint")
        expected = [
            pair
            for pair in find_connected_components(nodes, edges).items()
            if pair[0] != pair[1]
        ]
        assert_same_rows(components.connected_components(edges_df, scratch), expected)


def test_clusters_direct_and_transitive_duplicates_without_false_positives(spark):
    base_text = generate_prose(3, 200)
    long_text = generate_prose(4, 30_000)
    edit_chain = itertools.accumulate(
        range(8),
        lambda text, seed: apply_random_edits(text, seed, 6),
        initial=base_text,
    )
    halves = generate_prose(5, 100), generate_prose(6, 100)
    texts = [
        *EDGE_CASE_TEXTS,
        *edit_chain,
        base_text.upper(),
        " ".join(halves),
        " ".join(halves[::-1]),
        "A",
        "a b",
    ]
    expected = deduplicate_brute_force(enumerate(texts))
    long_id = len(texts)
    result = cluster_near_duplicate_texts(
        documents(spark, [*texts, long_text, apply_random_edits(long_text, 0, 400)])
    )
    assert_same_rows(
        result, [*expected, (long_id, long_id, True), (long_id + 1, long_id, False)]
    )


def test_skewed_buckets_preserve_recall_without_comparing_all_pairs(
    spark, pairs_aligned
):
    prefix = generate_prose(7, 140)
    base_text = generate_prose(8, 150)
    prefixed_texts = [
        f"{prefix} {generate_prose(seed, 45)}" for seed in range(100, 250)
    ]
    variants = [
        apply_random_edits(base_text, seed, 1 + seed % 9) for seed in range(150)
    ]
    texts = [
        *prefixed_texts,
        *(f"{text} the end" for text in prefixed_texts[::10]),
        *variants,
    ]
    result = cluster_near_duplicate_texts(documents(spark, texts))
    assert_same_rows(result, deduplicate_brute_force(enumerate(texts)))
    assert sum(pairs_aligned) < 8 * len(texts)


def test_drop_near_duplicates_preserves_all_columns(spark):
    rows = [(2, "a b"), (2, "a b"), (3, "A  b"), (None, "c"), (4, None), (5, "")]
    docs = add_conflicting_columns(
        make_documents_df(spark, rows), "kept", "class_id", "size"
    )
    extra_values = ["own"] * 3
    assert_same_rows(
        drop_near_duplicates(docs),
        [(2, "a b", *extra_values), (4, None, *extra_values)],
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicate_texts(documents(spark, [])).collect() == []


def test_job_matches_brute_force_on_sample_data(spark, small_dir):
    docs = [
        (doc["doc_id"], doc["text"]) for doc in read_records(small_dir, "documents")
    ]
    assert_same_rows(
        jobs.near_duplicate_documents(spark, small_dir), deduplicate_brute_force(docs)
    )
