"""Utilities for blocks: bounded chunks of a table, serialized as arrays for iterative training.

Rows are converted once. Each subsequent pass reads one binary value per block instead of decoding
the rows again, and returns only aggregated sums.
"""

import io
import math
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, lit, sequence, struct, to_json
from pyspark.sql.types import StructType

from demandlab.functions.numbers import as_column

_TASKS_PER_CORE = 4
_PIECE_CELLS = 1 << 13
MAX_COLLECTED_CELLS = _PIECE_CELLS
_MERGED_CELLS_PER_TASK = 1 << 17
_PIECE_SCHEMA = "model bigint, start bigint, cells binary"

BlockMeasure = Callable[[dict], Iterable[tuple[int, np.ndarray]]]


def serialize_arrays(arrays: Iterable[np.ndarray]) -> bytes:
    """Serialize arrays sequentially in NumPy's ``.npy`` format."""
    buffer = io.BytesIO()
    for array in arrays:
        np.save(buffer, array, allow_pickle=False)
    return buffer.getvalue()


def deserialize_arrays(payload: bytes) -> list[np.ndarray]:
    """Deserialize arrays written by :func:`serialize_arrays`."""
    buffer, arrays = io.BytesIO(payload), []
    while buffer.tell() < len(payload):
        arrays.append(np.load(buffer, allow_pickle=False))
    return arrays


def to_vector(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a flat Arrow column to a NumPy array. Numeric nulls become NaN."""
    return column.to_numpy(zero_copy_only=False)


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a matrix with one row per list."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return to_vector(column.flatten()).reshape(len(column), -1)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list column."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dictionaries, converting one at a time because rows can be large."""
    for batch in batches:
        for index in range(batch.num_rows):
            yield batch.slice(index, 1).to_pylist()[0]


def encode_group_key(by: Sequence[str]) -> Column:
    """Encode grouping columns of any type as a single JSON string."""
    return to_json(struct(*by))


def group_row_indices(group_keys: pa.Array | pa.ChunkedArray) -> dict[str, np.ndarray]:
    """Map each group key to its row indices."""
    series = group_keys.to_pandas()
    return series.groupby(series).indices


def explode_block_ids(n_blocks: Column | str) -> Column:
    """Explode each row into one row per block ID."""
    return explode(sequence(lit(0), as_column(n_blocks) - 1))


def cogroup_blocks(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    n_tasks: int,
    combine_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Cogroup by ``keys`` and apply ``combine_fn`` to each block that has rows in ``left``.

    The task count is explicit because adaptive query execution sizes partitions by bytes rather
    than by compute cost.
    """

    def combine_group(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        return (
            combine_fn(left_group, right_group) if left_group.num_rows else pa.table({})
        )

    # Re-alias the columns to avoid ambiguous references when both sides share the same lineage.
    inputs = (left, right.toDF(*right.columns))
    left_grouped, right_grouped = (
        df.repartition(n_tasks, *keys).groupBy(*keys) for df in inputs
    )
    return left_grouped.cogroup(right_grouped).applyInArrow(combine_group, schema)


def sum_over_blocks(
    blocks: DataFrame, stats_fn: BlockMeasure, shapes: dict[int, tuple[int, ...]]
) -> dict[int, np.ndarray]:
    """Compute block statistics for several models in one pass and sum them per model.

    ``stats_fn`` yields ``(model, array)`` pairs for one row of ``blocks``, matching ``shapes``.
    Each task pre-aggregates its blocks, and the driver collects compressed sums. If the partial
    sums could exceed ``MAX_COLLECTED_CELLS`` in total, they are first merged chunk by chunk in a
    shuffle, so the driver receives each sum only once.
    """

    def merge_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _serialize_pieces(_sum_by_key(_deserialize_pieces(batches)).items())

    n_tasks = _TASKS_PER_CORE * _default_parallelism(blocks)
    chunks = _compute_partial_sums(blocks, stats_fn)
    if n_tasks * sum(map(math.prod, shapes.values())) > MAX_COLLECTED_CELLS:
        chunks = chunks.repartition("model", "start").mapInArrow(
            merge_partial_sums, _PIECE_SCHEMA
        )
    totals = {model: np.zeros(shape) for model, shape in shapes.items()}
    for (model, start), values in _deserialize_pieces(chunks.toArrow().to_batches()):
        totals[model].ravel()[start : start + len(values)] += values
    return totals


def sum_and_finalize_blocks(
    blocks: DataFrame,
    stats_fn: BlockMeasure,
    shapes: dict[int, tuple[int, ...]],
    finalize_fn: Callable[[int, np.ndarray], np.ndarray],
) -> dict[int, np.ndarray]:
    """Aggregate like :func:`sum_over_blocks`, but finalize the sums on the executors.

    The task that sums a model's arrays calls ``finalize_fn(model, total)``. The driver collects
    only that result, as a flat array of doubles. Models with no block statistics are omitted.
    """

    def merge_and_finalize(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = {}
        for (model, start), values in _deserialize_pieces(batches):
            if model not in totals:
                totals[model] = np.zeros(shapes[model])
            totals[model].ravel()[start : start + len(values)] += values
        return _serialize_pieces(
            ((model, 0), finalize_fn(model, total).astype(float))
            for model, total in totals.items()
        )

    n_cells = sum(map(math.prod, shapes.values()))
    n_tasks = min(math.ceil(n_cells / _MERGED_CELLS_PER_TASK), len(shapes))
    chunks = _compute_partial_sums(blocks, stats_fn).repartition(n_tasks, "model")
    results = chunks.mapInArrow(merge_and_finalize, _PIECE_SCHEMA).toArrow()
    return {
        model: values
        for (model, _), values in _deserialize_pieces(results.to_batches())
    }


def _default_parallelism(blocks: DataFrame) -> int:
    return blocks.sparkSession.sparkContext.defaultParallelism


def _compute_partial_sums(blocks: DataFrame, stats_fn: BlockMeasure) -> DataFrame:
    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = _sum_by_key(
            pair for block in records(batches) for pair in stats_fn(block)
        )
        return _serialize_pieces(
            ((model, start), total.ravel()[start : start + _PIECE_CELLS])
            for model, total in totals.items()
            for start in range(0, total.size, _PIECE_CELLS)
        )

    return blocks.coalesce(_TASKS_PER_CORE * _default_parallelism(blocks)).mapInArrow(
        sum_partition, _PIECE_SCHEMA
    )


def _sum_by_key(pairs: Iterable[tuple]) -> dict:
    totals = {}
    for key, array in pairs:
        totals[key] = totals.get(key, 0.0) + array
    return totals


def _serialize_pieces(chunks: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
    for (model, start), values in chunks:
        payload = zlib.compress(values.tobytes(), 1)
        yield pa.record_batch({"model": [model], "start": [start], "cells": [payload]})


def _deserialize_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for chunk in records(batches):
        yield (chunk["model"], chunk["start"]), np.frombuffer(
            zlib.decompress(chunk["cells"])
        )
