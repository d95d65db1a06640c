"""Tests that sequence packing preserves tokens, respects capacity and reports valid bounds."""

import itertools
import zlib

import numpy as np
import pytest

from demandlab.llm import jobs
from demandlab.llm.jobs import BYTE_VOCABULARY
from demandlab.llm.tokens.bins import best_fit_decreasing, lower_bound
from demandlab.llm.tokens.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
)
from demandlab.session import create_local_df
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    generate_prose,
    make_documents_df,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, read_records, to_pandas


def min_bin_count(sizes, capacity, loads=()):
    if not sizes:
        return len(loads)
    size, *rest = sizes
    candidates = {
        tuple(sorted((*loads[:i], load + size, *loads[i + 1 :])))
        for i, load in enumerate((*loads, 0))
        if load + size <= capacity
    }
    return min(min_bin_count(rest, capacity, candidate) for candidate in candidates)


def expected_pieces(docs, capacity):
    for (doc_id, _), token_ids in zip(
        docs, reference_token_ids(BYTE_VOCABULARY, [text for _, text in docs])
    ):
        token_ids = np.array([*token_ids, 0], "<u4")
        boundaries = [0, *range(len(token_ids), 0, -capacity)[::-1]]
        for piece, (start, end) in enumerate(itertools.pairwise(boundaries)):
            yield doc_id, piece, start, end - start, token_ids[start:end].tobytes()


def make_pieces(spark, sizes):
    rows = [(doc_id, 0, int(size)) for doc_id, size in enumerate(sizes)]
    return create_local_df(spark, rows, "doc_id bigint, piece int, length bigint")


def assert_valid_packing(packed, capacity):
    packed = packed.sort_values(["sequence_id", "offset"])
    end_offsets = packed.groupby("sequence_id").length.cumsum()
    assert (
        packed.offset + packed.length == end_offsets
    ).all() and end_offsets.max() <= capacity
    for _, group in packed.groupby("partition"):
        assert set(group.n_sequences) == {group.sequence_id.nunique()}
        assert set(group.lower_bound) == {
            lower_bound(group.length.to_numpy(), capacity)
        }


def test_best_fit_picks_fullest_bin_that_fits():
    assert best_fit_decreasing(np.array([1, 8, 5, 4]), 10).tolist() == [1, 0, 1, 1]


def test_lower_bound_never_exceeds_optimal_bin_count():
    rng = np.random.default_rng(0)
    for capacity in rng.integers(1, 40, 400).tolist():
        sizes = rng.integers(1, capacity + 1, rng.integers(1, 8))
        optimum = min_bin_count(sizes.tolist(), capacity)
        assert sizes.sum() / capacity <= lower_bound(sizes, capacity) <= optimum
        assert optimum <= best_fit_decreasing(sizes, capacity).max() + 1


@pytest.mark.parametrize("size, n_bins", [(51, 12), (34, 6), (26, 4)])
def test_lower_bound_accounts_for_unusable_capacity(size, n_bins):
    assert lower_bound(np.full(12, size), 100) == n_bins


def test_exchanges_reduce_sequence_count_and_preserve_optimal_partitions(spark):
    sizes = np.random.default_rng(1).integers(15, 60, 900)
    pieces = make_pieces(spark, sizes)
    baseline, exchanged = (to_pandas(pack_pieces(pieces, 100, 60, n)) for n in (0, 3))
    for packed in (baseline, exchanged):
        assert_valid_packing(packed, 100)
        assert sorted(packed.doc_id) == list(range(len(sizes)))
    assert exchanged.sequence_id.nunique() < baseline.sequence_id.nunique()
    optimally_packed = baseline[baseline.n_sequences == baseline.lower_bound]
    assert len(optimally_packed.merge(exchanged)) == len(optimally_packed)


def test_tie_breaking_is_independent_of_input_partitioning(spark):
    pieces = make_pieces(spark, [3, 5, 7] * 40)
    assert_same_rows(*(pack_pieces(pieces.repartition(n), 16, 50) for n in (1, 7)))


def test_assembled_sequences_preserve_document_tokens(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_prose(seed, 9 * seed) for seed in range(30)),
        "a" + " a" * 62,
    ]
    pieces = tokenize_and_split(documents(spark, texts), BYTE_VOCABULARY, 64, 0)
    expected = list(expected_pieces(list(enumerate(texts)), 64))
    assert_same_rows(pieces, expected)
    actual = [
        (doc_id, bytes(row.ids[4 * start : 4 * end]))
        for row in assemble_sequences(pack_pieces(pieces, 64)).collect()
        for doc_id, start, end in zip(
            row.doc_ids, row.offsets, [*row.offsets[1:], row.n_tokens]
        )
    ]
    assert_same_rows(actual, [(piece[0], piece[-1]) for piece in expected])


def test_deduplicates_documents_and_drops_null_ids(spark):
    docs = make_documents_df(
        spark, [(1, "a"), (1, "a"), (2, "a"), (2, "b c"), (None, "d")]
    )
    pieces = tokenize_and_split(
        add_conflicting_columns(docs, "piece", "row", "count"), BYTE_VOCABULARY, 8, 0
    )
    packed = pack_pieces(add_conflicting_columns(pieces, "offset", "pair"), 8)
    assert_same_rows(
        packed.select("doc_id", "offset", "pair"), [(1, 0, "own"), (2, 2, "own")]
    )


def test_empty_input_returns_no_sequences(spark):
    packed = pack_pieces(
        tokenize_and_split(documents(spark, []), BYTE_VOCABULARY, 8, 0), 8
    )
    assert assemble_sequences(packed).collect() == []


def test_raises_when_piece_exceeds_capacity(spark):
    with pytest.raises(ValueError, match="does not fit"):
        pack_pieces(make_pieces(spark, [9]), 8)


def test_job_packs_sample_data_near_optimally(spark, medium_dir):
    packed = to_pandas(jobs.packed_pieces(spark, medium_dir))
    assert_valid_packing(packed, 2048)
    assert packed.sequence_id.nunique() <= 1.01 * packed.length.sum() / 2048
    docs = [
        (doc["doc_id"], doc["text"]) for doc in read_records(medium_dir, "documents")
    ]
    expected = [
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected_pieces(docs, 2048)
    ]
    assert_same_rows(packed.iloc[:, :5].values.tolist(), expected)
