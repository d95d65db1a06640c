"""Broadcast and join strategies for distributing shared terms to blocks, with identical results.

Each term has a ``digest`` key and a numeric ``state`` vector. Per-block callbacks receive the
states of the block's terms, in the same order as its digests.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import forall, lit, pmod

from demandlab.functions.numbers import is_finite
from demandlab.operators.blocks import (
    sum_and_finalize_blocks,
    from_matrix,
    cogroup_blocks,
    records,
    to_matrix,
    to_vector,
)
from demandlab.operators.factorization.solver import Block, unpack_block
from demandlab.operators.joins import lookup_join
from demandlab.session import materialize

MeasureFn = Callable[[Block, np.ndarray], np.ndarray]
UpdateFn = Callable[[np.ndarray, np.ndarray], np.ndarray]
DescribeFn = Callable[[Block, np.ndarray], pa.RecordBatch]
STATE_SCHEMA = "digest bigint, state array<double>"
_PAGE_TERMS = 4096


class BroadcastTerms(NamedTuple):
    """Shared terms whose count is known to be small enough to broadcast."""

    blocks: DataFrame
    digests: np.ndarray
    states: np.ndarray

    def updated(self, stats_fn: MeasureFn, n_stats: int, update_fn: UpdateFn) -> Self:
        """Sum ``n_stats`` statistics per term across blocks and return a copy with updated states.

        Executors apply ``update_fn`` page by page, and the driver collects only changed states.
        """
        broadcast = self.blocks.sparkSession.sparkContext.broadcast(
            (self.digests, self.states)
        )
        shape = len(self.digests), n_stats
        pages = [
            slice(start, start + _PAGE_TERMS)
            for start in range(0, shape[0], _PAGE_TERMS)
        ]

        def compute_block_stats(record: dict) -> list[tuple[int, np.ndarray]]:
            block, (digests, states) = unpack_block(record["examples"]), broadcast.value
            term_indices = np.searchsorted(digests, block.digests)
            totals = np.zeros(shape)
            totals[term_indices] = stats_fn(block, states[term_indices])
            return [(page_id, totals[page]) for page_id, page in enumerate(pages)]

        def update_page(page_id: int, totals: np.ndarray) -> np.ndarray:
            page, (_, states) = pages[page_id], broadcast.value
            new_states = update_fn(states[page], totals)
            (changed_indices,) = (new_states != states[page]).any(axis=1).nonzero()
            return np.column_stack(
                [page.start + changed_indices, new_states[changed_indices]]
            )

        examples = self.blocks.select("examples")
        states = self.states.copy()
        shapes = {
            page_id: (len(states[page]), n_stats) for page_id, page in enumerate(pages)
        }
        try:
            updates = sum_and_finalize_blocks(
                examples, compute_block_stats, shapes, update_page
            )
        finally:
            broadcast.destroy()
        for page_updates in updates.values():
            rows = page_updates.reshape(-1, 1 + states.shape[1])
            states[rows[:, 0].astype(np.intp)] = rows[:, 1:]
        return self._replace(states=states)

    def per_block(self, map_fn: DescribeFn, schema: str) -> DataFrame:
        """Apply ``map_fn`` to each block and its term states, and return the resulting rows."""
        broadcast = self.blocks.sparkSession.sparkContext.broadcast(
            (self.digests, self.states)
        )

        def map_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            digests, states = broadcast.value
            for block in (
                unpack_block(record["examples"]) for record in records(batches)
            ):
                yield map_fn(block, states[np.searchsorted(digests, block.digests)])

        return self.blocks.select("examples").mapInArrow(map_partition, schema)

    def are_finite(self, columns: slice) -> bool:
        """Return whether the given slice of every state vector is finite."""
        return bool(np.isfinite(self.states[:, columns]).all())

    @property
    def table(self) -> DataFrame:
        """The terms as a DataFrame with ``digest`` and ``state`` columns."""
        columns = {"digest": self.digests, "state": from_matrix(self.states)}
        return self.blocks.sparkSession.createDataFrame(pa.table(columns))


class JoinedTerms(NamedTuple):
    """Shared terms stored in a DataFrame of any size and joined to the blocks.

    Provides the same interface as :class:`BroadcastTerms`.
    """

    blocks: DataFrame
    n_blocks: int
    uses: DataFrame
    table: DataFrame
    n_terms: int

    def updated(self, stats_fn: MeasureFn, n_stats: int, update_fn: UpdateFn) -> Self:
        """Return a copy with updated states, summing each page's statistics in a streaming pass."""

        def compute_block_stats(block: Block, states: np.ndarray) -> pa.RecordBatch:
            stats = from_matrix(stats_fn(block, states))
            return pa.record_batch({"digest": block.digests, "state": stats})

        def update_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for (_, is_measure), runs in groupby(
                _split_into_runs(batches), _get_run_key
            ):
                if not is_measure:
                    page = pa.Table.from_batches(runs).sort_by("digest")
                    continue
                digests = to_vector(page["digest"])
                totals = np.zeros((len(page), n_stats))
                for run in runs:
                    term_indices = np.searchsorted(digests, to_vector(run["digest"]))
                    np.add.at(totals, term_indices, to_matrix(run["state"]))
                states = update_fn(to_matrix(page["state"]), totals)
                yield pa.record_batch({"digest": digests, "state": from_matrix(states)})

        stats_df = self.per_block(compute_block_stats, STATE_SCHEMA).withColumn(
            "is_measure", lit(True)
        )
        n_pages = -(-self.n_terms // _PAGE_TERMS)
        pages = (
            stats_df.unionByName(self.table.withColumn("is_measure", lit(False)))
            .withColumn("page", pmod("digest", lit(n_pages)))
            .repartition(n_pages, "page")
            .sortWithinPartitions("page", "is_measure")
        )
        return self._replace(
            table=materialize(pages.mapInArrow(update_pages, STATE_SCHEMA))
        )

    def per_block(self, map_fn: DescribeFn, schema: str) -> DataFrame:
        """Apply ``map_fn`` to each block, joining in only the terms that the block references."""

        def map_block(block: pa.Table, terms: pa.Table) -> pa.Table:
            states = to_matrix(terms.sort_by("digest")["state"])
            return pa.table(map_fn(unpack_block(block["examples"][0].as_py()), states))

        block_terms = lookup_join(self.uses, self.table, ["digest"])
        blocks = self.blocks.drop("digests")
        return cogroup_blocks(
            blocks, block_terms, ["block"], self.n_blocks, map_block, schema
        )

    def are_finite(self, columns: slice) -> bool:
        """Return whether the given slice of every state vector is finite."""
        state_slice = F.slice("state", columns.start + 1, columns.stop - columns.start)
        return self.table.where(~forall(state_slice, is_finite)).isEmpty()


def _split_into_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split sorted batches into runs of rows with the same ``(page, is_measure)`` key."""
    for batch in batches:
        run_keys = 2 * to_vector(batch["page"]) + to_vector(batch["is_measure"])
        _, starts, sizes = np.unique(run_keys, return_index=True, return_counts=True)
        yield from map(batch.slice, starts, sizes)


def _get_run_key(run: pa.RecordBatch) -> tuple[int, bool]:
    return run["page"][0].as_py(), run["is_measure"][0].as_py()
