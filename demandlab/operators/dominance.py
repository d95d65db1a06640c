"""Sort-based Pareto front computation that avoids pairwise comparisons (Bentley 1980)."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    element_at,
    explode,
    expr,
    getbit,
    length,
    lit,
    sequence,
    size,
    struct,
    when,
)

from demandlab.operators.blocks import group_row_indices, encode_group_key, to_matrix
from demandlab.operators.joins import lookup_join
from demandlab.operators.ranking import with_positions, with_running_min
from demandlab.session import checkpoint

_N_PIVOTS = 16


def filter_non_dominated(df: DataFrame, by: Sequence[str], costs_col: str) -> DataFrame:
    """Return the rows on each group's Pareto front.

    A row is dominated if another row in its group is no higher in any cost and lower in at least
    one. ``costs_col`` must hold arrays of at least two finite numbers, of equal length per group.

    Each task first prunes points dominated by a few of its best-ranked points, which usually
    removes nearly all of them. The rest are resolved by sorting. With two costs, points are sorted
    by the first, and a point is dominated if the running minimum of the second over earlier points
    is at most its own. Each additional cost is eliminated beforehand by bisection, which expands
    a group of n points to O(n log n) rows. The work stays distributed even if an entire group is
    non-dominated.
    """
    keys = [*by, costs_col]
    candidates = checkpoint(
        _prune_dominated(df.select(*keys), by, costs_col).distinct()
    )
    n_costs = candidates.agg(F.max(size(costs_col))).first()[0] or 2

    partition_cols = list(by)
    points = candidates.withColumns({"_attacks": lit(True), "_defends": lit(True)})
    for index_from_end in range(n_costs, 2, -1):
        has_cost = size(costs_col) >= index_from_end
        bisected = _bisect_by_cost(
            points.where(has_cost), partition_cols, costs_col, index_from_end
        )
        points = bisected.unionByName(points.where(~has_cost), allowMissingColumns=True)
        partition_cols = [*partition_cols, f"_half{index_from_end}"]

    last_cost = element_at(costs_col, -1)
    with_sort_key = points.withColumns(
        {
            "_cost": element_at(costs_col, -2),
            "_threat": when(col("_attacks"), last_cost),
        }
    )
    dominated = (
        with_running_min(with_sort_key, partition_cols, ["_cost", costs_col], "_threat")
        .where(col("_defends") & (col("_threat_before") <= last_cost))
        .select(*keys)
    )
    return lookup_join(
        df, lookup_join(candidates, dominated, keys, "left_anti"), keys, "left_semi"
    )


def _prune_dominated(points: DataFrame, by: Sequence[str], costs_col: str) -> DataFrame:
    """Drop points dominated by a pivot from the same group and batch.

    Dominance is transitive, so pruning does not change the Pareto front.
    """

    def prune_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep_mask = np.ones(batch.num_rows, dtype=bool)
            for row_indices in group_row_indices(batch["_group"]).values():
                if len(row_indices) > _N_PIVOTS:
                    costs = to_matrix(batch[costs_col].take(row_indices))
                    rank_sums = costs.argsort(axis=0).argsort(axis=0).sum(axis=1)
                    pivots = costs[rank_sums.argsort()[:_N_PIVOTS], None]
                    dominates = (pivots <= costs).all(axis=2) & (pivots < costs).any(
                        axis=2
                    )
                    keep_mask[row_indices] = ~dominates.any(axis=0)
            yield batch.filter(keep_mask).drop_columns("_group")

    return points.withColumn("_group", encode_group_key(by)).mapInArrow(
        prune_partition, points.schema
    )


def _bisect_by_cost(
    points: DataFrame,
    partition_cols: Sequence[str],
    costs_col: str,
    index_from_end: int,
) -> DataFrame:
    """Eliminate one cost dimension by splitting its sort order into lower and upper half-ranges.

    The highest bit in which two positions differ identifies the one range that separates them.
    The earlier point is in its lower half and may dominate (``_attacks``); the later point is in
    its upper half and may be dominated (``_defends``). Breaking ties on the full cost array ensures
    that a dominating point sorts first.
    """
    with_sort_key = points.withColumn("_cost", element_at(costs_col, -index_from_end))
    ranked = with_positions(with_sort_key, partition_cols, ["_cost", costs_col])
    bits = sequence(lit(0), length(F.bin(col("group_size") - 1)) - 1)
    is_lower = getbit("position", "_bit") == 0
    range_key = struct("_bit", expr("shiftright(position, _bit + 1)").alias("_range"))
    return (
        ranked.withColumn("_bit", explode(bits))
        .where(when(is_lower, col("_attacks")).otherwise(col("_defends")))
        .withColumns(
            {
                "_attacks": is_lower,
                "_defends": ~is_lower,
                f"_half{index_from_end}": range_key,
            }
        )
        .drop("_cost", "_bit", "position", "group_size")
    )
