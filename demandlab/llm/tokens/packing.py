"""Bin packing of documents into fixed-length training sequences to reduce padding."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    pmod,
    reduce,
    sort_array,
    struct,
    xxhash64,
)

from demandlab.llm.corpus import prepare_documents
from demandlab.llm.scratch import ScratchSpace, materialize_table, prevent_broadcast
from demandlab.llm.tasks import (
    to_binary_array,
    positions_within_groups,
    split_text_batches,
)
from demandlab.llm.tokens.bins import best_fit_decreasing, lower_bound
from demandlab.llm.tokens.encoder import broadcast_encoder
from demandlab.operators.blocks import to_vector
from demandlab.operators.ranking import with_positions

_PIECE_KEYS = ["doc_id", "piece"]
_PLACEMENT_COLUMNS = [
    "sequence_id",
    "offset",
    "partition",
    "n_sequences",
    "lower_bound",
]
_PLAN_SCHEMA = "doc_id bigint, piece int, length bigint, " + ", ".join(
    f"{name} bigint" for name in _PLACEMENT_COLUMNS
)


def tokenize_and_split(
    docs: DataFrame, vocabulary: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it only if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian unsigned 32-bit integers). Only a document's first piece can be
    shorter than ``capacity``. Null or empty text yields one piece containing just ``end_id``.
    Document ids are handled as in :func:`deduplicate_by_id`.
    """
    if capacity < 1:
        raise ValueError(f"capacity must be positive, not {capacity}")
    encoder = broadcast_encoder(docs.sparkSession, vocabulary)

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            ids = encoder().encode(batch["text"]).ended_by(end_id)
            n_pieces = -(-ids.lengths() // capacity)
            doc = np.repeat(np.arange(len(batch)), n_pieces)
            piece = positions_within_groups(n_pieces)
            end = ids.lengths()[doc] - (n_pieces[doc] - 1 - piece) * capacity
            start = np.maximum(end - capacity, 0)
            id_bytes = to_binary_array(
                ids.values.astype("<u4"), np.append(0, ids.borders[doc] + end)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc),
                    "piece": piece.astype(np.int32),
                    "start": start,
                    "length": end - start,
                    "ids": id_bytes.cast(pa.binary()),
                }
            )

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return prepare_documents(docs).mapInArrow(tokenize_batches, schema)


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    partition_pieces: int = 16_384,
    max_exchanges: int = 3,
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each piece from :func:`tokenize_and_split`.

    Pieces are hash-partitioned into groups of about ``partition_pieces``, and each partition is
    packed with best-fit decreasing. The ``partition``, ``n_sequences`` and ``lower_bound`` columns
    report packing quality: a partition is optimal if the last two are equal. Partitions with an
    optimality gap are paired up, and each pair pools and repacks its underfilled sequences. This
    repeats with new pairs until no sequence is saved, for at most ``max_exchanges`` rounds.

    Packing uses only keys and lengths; other columns are materialized once and joined at the end.
    """
    materialized = materialize_table(pieces.drop(*_PLACEMENT_COLUMNS))
    n_pieces, max_length = materialized.agg(count("*"), F.max("length")).first()
    if n_pieces and max_length > capacity:
        raise ValueError(f"A piece of {max_length} tokens does not fit into {capacity}")

    def pack_partition(group: pa.Table) -> pa.Table:
        group = _sort_pieces(group)
        bins = best_fit_decreasing(to_vector(group["length"]), capacity)
        return _build_partition_plan(
            group, bins, group["partition"][0].as_py(), capacity
        )

    partition = pmod(
        xxhash64(*_PIECE_KEYS), lit(max(1, -(-n_pieces // partition_pieces)))
    )
    partitioned = materialized.select(
        *_PIECE_KEYS, "length", partition.alias("partition")
    )
    with ScratchSpace(pieces.sparkSession) as scratch:
        plan = scratch.table(
            partitioned.groupBy("partition").applyInArrow(pack_partition, _PLAN_SCHEMA)
        )
        prev_n_sequences = None
        for attempt in range(max_exchanges):
            stats = scratch.table(plan.select(*_PLACEMENT_COLUMNS[2:]).distinct())
            has_gap = col("n_sequences") > col("lower_bound")
            totals = stats.agg(F.sum("n_sequences"), count_if(has_gap))
            n_sequences, n_gaps = totals.first()
            if n_gaps < 2 or n_sequences == prev_n_sequences:
                break
            plan = scratch.table(
                _repack_partition_pairs(plan, stats.where(has_gap), attempt, capacity)
            )
            prev_n_sequences = n_sequences
        placements = materialize_table(plan.drop("length"))
    return materialized.join(prevent_broadcast(placements), _PIECE_KEYS)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its ``n_tokens``, ``doc_ids``, ``offsets`` and ``ids``.

    The offsets mark where attention masks and position ids should reset.
    """
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), parts)
        .select(
            "sequence_id",
            "n_tokens",
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
            reduce("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
        )
    )


def _repack_partition_pairs(
    plan: DataFrame, candidates: DataFrame, attempt: int, capacity: int
) -> DataFrame:
    """Randomly pair the candidate partitions, and repack each pair if that saves a sequence."""

    def repack_pair(pair: pa.Table) -> pa.Table:
        pair = _sort_pieces(pair.drop_columns("pair"))
        sizes = to_vector(pair["length"])
        partitions = to_vector(pair["partition"]).copy()
        bins = np.unique(to_vector(pair["sequence_id"]), return_inverse=True)[1]
        is_underfilled = np.bincount(bins, sizes) < capacity
        repack_mask = is_underfilled[bins]
        new_bins = best_fit_decreasing(sizes[repack_mask], capacity)
        if new_bins.max() + 1 >= is_underfilled.sum():
            return pair
        partition_ids = np.unique(partitions)
        bins[repack_mask] = len(is_underfilled) + new_bins
        partitions[repack_mask] = partition_ids[new_bins % len(partition_ids)]
        return pa.concat_tables(
            _build_partition_plan(
                pair.filter(partitions == pid), bins[partitions == pid], pid, capacity
            )
            for pid in np.unique(partitions)
        )

    hashed = candidates.select(
        "partition", xxhash64("partition", lit(attempt)).alias("draw")
    )
    pairs = with_positions(hashed, [], ["draw", "partition"]).selectExpr(
        "partition", "position div 2 as pair"
    )
    repacked = (
        plan.join(pairs, "partition")
        .groupBy("pair")
        .applyInArrow(repack_pair, _PLAN_SCHEMA)
    )
    return repacked.unionByName(plan.join(candidates, "partition", "left_anti"))


def _sort_pieces(pieces: pa.Table) -> pa.Table:
    return pieces.sort_by([(name, "ascending") for name in _PIECE_KEYS])


def _build_partition_plan(
    pieces: pa.Table, bins: np.ndarray, partition: int, capacity: int
) -> pa.Table:
    """Map a partition's bins to sequence ids and offsets, with the bin count and its lower bound."""
    order = np.argsort(bins, kind="stable")
    pieces = pieces.take(order)
    _, bin_starts, bins = np.unique(bins[order], return_index=True, return_inverse=True)
    sizes = to_vector(pieces["length"])
    prefix_sums = np.cumsum(sizes) - sizes
    return pa.table(
        {
            **{name: pieces[name] for name in (*_PIECE_KEYS, "length")},
            "sequence_id": (partition << 32) + bins,
            "offset": prefix_sums - prefix_sums[bin_starts][bins],
            "partition": np.full(len(bins), partition),
            "n_sequences": np.full(len(bins), len(bin_starts)),
            "lower_bound": np.full(len(bins), lower_bound(sizes, capacity)),
        }
    )
