"""Connected components of a graph stored as an edge list."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, lit

from demandlab.llm.scratch import ScratchSpace
from demandlab.operators.blocks import to_vector
from demandlab.operators.joins import lookup_join

LINKS_PER_TASK = 1_000_000


def connected_components(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` is a materialized table with two integer columns. Each task first contracts its
    partition of the edges into stars. Overlapping stars are then merged with the large-star and
    small-star steps of Kiveris et al. (2014), which need few iterations even for long chains and
    never collect a node's adjacency list.
    """
    edges = edges.toDF("node", "root")
    while True:
        n_partitions = max(1, -(-edges.count() // LINKS_PER_TASK))
        partitioned = edges.repartition(n_partitions)
        stars = scratch.table(
            partitioned.mapInArrow(
                _contract_partition_edges, "node bigint, root bigint"
            )
        )
        if _are_stars_disjoint(stars):
            return stars
        symmetric_edges = stars.union(stars.select("root", "node"))
        large_star = (
            _with_min_root(symmetric_edges)
            .where("root > node")
            .selectExpr("root", "least(node, low)")
        )
        small_star = _with_min_root(large_star.toDF("node", "root")).selectExpr(
            "if(root = low, node, root) as node", "low as root"
        )
        edges = scratch.table(small_star.distinct())


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = parent != np.arange(len(nodes))
    return nodes[is_leaf], nodes[parent[is_leaf]]


def _contract_partition_edges(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        node, root = to_star_edges(
            *map(to_vector, pa.Table.from_batches(batches).columns)
        )
        yield pa.record_batch({"node": node, "root": root})


def _with_min_root(edges: DataFrame) -> DataFrame:
    return lookup_join(
        edges, edges.groupBy("node").agg(F.min("root").alias("low")), ["node"]
    )


def _are_stars_disjoint(stars: DataFrame) -> bool:
    """Check that no leaf node appears a second time, either as a leaf or as a root."""
    endpoints = stars.select("node", lit(True).alias("is_leaf"))
    endpoints = endpoints.union(stars.select("root", lit(False)))
    is_shared = bool_or("is_leaf") & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_shared.alias("shared"))
        .where("shared")
        .isEmpty()
    )
