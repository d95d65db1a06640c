"""Per-group sums of column products, computed with batched matrix multiplication."""

import numpy as np

_PIECE_ROWS = np.array([2, 4, 8, 16, 24, 32, 48, 64, 96, 128, 192, 256, 512, 1024])
# Keep each batch small enough to fit in the CPU cache.
_BATCH_ROWS = 4096


class PaddedGroups:
    """Row indices grouped by key, split into chunks and padded to a few fixed lengths.

    ``names`` holds the sorted distinct keys. The layout can be reused across matrices.
    """

    def __init__(self, keys: np.ndarray):
        downcast_keys = keys.astype(np.min_scalar_type(keys.max(initial=0)))
        order = np.append(np.argsort(downcast_keys, kind="stable"), -1)
        counts = np.bincount(keys)
        self.names = np.flatnonzero(counts)
        sizes = counts[self.names]
        max_length = _PIECE_ROWS[-1]
        n_chunks = -(-sizes // max_length)
        ends = sizes.cumsum()
        group_ids = np.arange(len(sizes)).repeat(n_chunks)
        index_in_group = (
            np.arange(len(group_ids)) - (n_chunks.cumsum() - n_chunks)[group_ids]
        )
        starts = (ends - sizes)[group_ids] + index_in_group * max_length
        ends = ends[group_ids]
        padded_lengths = _PIECE_ROWS[
            _PIECE_ROWS.searchsorted(np.minimum(ends - starts, max_length))
        ]

        self._batches = []
        for length in np.unique(padded_lengths):
            bucket = np.flatnonzero(padded_lengths == length)
            batch_size = _BATCH_ROWS // length
            for chunk_ids in np.split(
                bucket, range(batch_size, len(bucket), batch_size)
            ):
                positions = starts[chunk_ids, None] + np.arange(length)
                row_indices = order[
                    np.where(positions < ends[chunk_ids, None], positions, -1)
                ]
                self._batches.append((group_ids[chunk_ids], row_indices))

    def products(self, matrix: np.ndarray) -> np.ndarray:
        """Compute ``X.T @ X[:, 1:]`` for each group, where ``X`` is its rows of ``matrix``.

        ``matrix`` must have one row per input key, followed by a row of zeros used for padding.
        """
        totals = np.zeros((len(self.names), matrix.shape[1], matrix.shape[1] - 1))
        for group_ids, row_indices in self._batches:
            chunks = matrix.take(row_indices, axis=0)
            products = chunks.mT @ chunks[..., 1:]
            if row_indices.shape[1] < _PIECE_ROWS[-1]:
                totals[group_ids] += products
            else:
                # Only batches of maximum-length chunks can contain duplicate group IDs.
                np.add.at(totals, group_ids, products)
        return totals
