"""Near-duplicate clustering of embedding vectors by cosine similarity."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    exists,
    forall,
    isnotnull,
    least,
    lit,
    pmod,
    size,
    xxhash64,
)

from demandlab.functions.numbers import is_finite
from demandlab.llm.corpus import deduplicate_by_id
from demandlab.llm.dedup.components import connected_components, to_star_edges
from demandlab.llm.dedup.shards import ShardIndex, index_shard, normalize_vectors
from demandlab.llm.scratch import ScratchSpace, materialize_table
from demandlab.operators.blocks import explode_block_ids, cogroup_blocks, to_vector
from demandlab.operators.joins import lookup_join
from demandlab.reporting import LOGGER
from demandlab.session import compute_num_partitions

SHARD_VECTORS = 32_768
SHARD_COMPONENTS = 1 << 23
_VECTORS_PER_TASK = 2048
_BEAM_CELLS = 1 << 18
_GROUP_KEYS = ["label", "width"]
_SEARCH_RESULT_SCHEMA = (
    "node bigint, n_links bigint, root bigint, beam bigint, recall double"
)


def cluster_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.93,
    min_recall: float = 0.99,
    beam: int = 16,
) -> DataFrame:
    """Cluster vectors that share a ``label`` and have a cosine similarity >= ``threshold``.

    Returns, for each ``vec_id``, its match count ``n_links``, its ``component_id`` (the smallest id
    in its connected component) and ``kept``, which is true if that id is its own. A vector has no
    matches if its label is null, or if its ``embedding`` is null, zero, of a different dimension,
    or contains a null or non-finite value. Ids are handled as in :func:`deduplicate_by_id`.

    Identical vectors are deduplicated first. Each label is then partitioned into shards of bounded
    size, each shard gets an HNSW graph, and every vector queries every shard of its label. For each
    pair of shards, ``beam`` is doubled until the estimated recall reaches ``min_recall``; pairs
    below the threshold never match. Tasks emit only counts and spanning edges.
    """
    if not -1 <= threshold <= 1 or not 0 <= min_recall <= 1 or beam < 1:
        raise ValueError("threshold, min_recall or beam is out of range")
    vec_id = col("vec_id").cast("bigint")
    vector = col("embedding").alias("vector")
    rows = deduplicate_by_id(
        embeddings.select(vec_id, "label", vector), "vec_id", "vector"
    )
    is_valid = forall("vector", is_finite) & exists("vector", lambda value: value != 0)
    valid_rows = rows.where(isnotnull("label") & is_valid)
    deduplicated = valid_rows.groupBy("label", "vector").agg(
        F.min("vec_id").alias("vec_id"), count("*").alias("copies")
    )
    with ScratchSpace(embeddings.sparkSession) as scratch:
        distinct_vectors = scratch.table(
            deduplicated.withColumn("width", size("vector"))
        )
        graphs = scratch.table(_build_shard_graphs(distinct_vectors, threshold))
        matches = scratch.table(
            _query_shard_graphs(graphs, threshold, min_recall, beam)
        )
        search_stats = matches.agg(F.min("recall"), F.max("beam")).first()
        LOGGER.info("Lowest audited recall: %s; widest beam: %s", *search_stats)

        roots = connected_components(matches.select("node", "root").dropna(), scratch)
        counts = matches.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        nodes = distinct_vectors.selectExpr("label", "vector", "vec_id as node")
        matched_nodes = nodes.join(counts, "node").join(roots, "node", "left")
        members = lookup_join(valid_rows, matched_nodes, ["label", "vector"]).drop(
            "label", "vector"
        )
        result = materialize_table(
            rows.join(members, "vec_id", "left").selectExpr(
                "vec_id",
                "coalesce(n_links, 0) as n_links",
                "coalesce(root, node, vec_id) as component_id",
            )
        )
    return result.withColumn("kept", col("vec_id") == col("component_id"))


def _build_shard_graphs(vectors: DataFrame, threshold: float) -> DataFrame:
    """Hash-partition each group into shards and build an HNSW graph per shard."""

    def build_index(rows: pa.Table) -> pa.Table:
        return index_shard(rows, threshold)

    shard_size = least(lit(SHARD_VECTORS), SHARD_COMPONENTS / col("width"))
    shard_counts = vectors.groupBy(_GROUP_KEYS).agg(
        ceil(count("*") / shard_size).alias("n_shards")
    )
    hashed = lookup_join(vectors, shard_counts, _GROUP_KEYS).withColumn(
        "draw", xxhash64("vec_id")
    )
    sharded = hashed.withColumn("shard", pmod("draw", "n_shards"))
    n_partitions = compute_num_partitions(
        vectors.sparkSession, vectors.count(), _VECTORS_PER_TASK
    )
    schema = f"{sharded.schema.toDDL()}, node int, links array<array<int>>"
    shards = sharded.repartition(n_partitions, *_GROUP_KEYS, "shard").groupBy(
        *_GROUP_KEYS, "shard"
    )
    return shards.applyInArrow(build_index, schema)


def _query_shard_graphs(
    graphs: DataFrame, threshold: float, min_recall: float, initial_beam: int
) -> DataFrame:
    """Query every graph in a group with the vectors of each of the group's shards.

    Returns an ``n_links`` row for each query and shard with at least one match, plus ``root`` rows
    whose edges form the same connected components as the full set of matches.
    """

    def query_shard(query_rows: pa.Table, index_rows: pa.Table) -> pa.Table:
        query_rows = query_rows.sort_by("draw")
        shard = ShardIndex(index_rows, threshold)
        ids = to_vector(query_rows["vec_id"])
        queries = normalize_vectors(query_rows)
        is_same_shard = query_rows["source"][0] == query_rows["shard"][0]
        entry_hints = (
            to_vector(query_rows["node"])
            if is_same_shard
            else np.full(len(ids), -1, np.int32)
        )
        beam, recall = shard.audited_beam(queries, initial_beam, min_recall)

        n_links = (to_vector(query_rows["copies"]) - 1) * is_same_shard
        star_edges = (ids[:0], ids[:0])
        for batch in np.array_split(
            np.arange(len(ids)), -(-len(ids) * beam // _BEAM_CELLS)
        ):
            for query_idx, match_idx in shard.links(
                queries[batch], beam, entry_hints[batch]
            ):
                is_not_self = ids[batch[query_idx]] != shard.ids[match_idx]
                query_idx = batch[query_idx[is_not_self]]
                match_idx = match_idx[is_not_self]
                np.add.at(n_links, query_idx, shard.copies[match_idx])
                star_edges = to_star_edges(
                    *map(np.append, star_edges, (ids[query_idx], shard.ids[match_idx]))
                )
        stats = {"node": ids, "n_links": n_links, "beam": beam, "recall": recall}
        stats_table = pa.table(dict(zip(stats, np.broadcast_arrays(*stats.values()))))
        tables = [
            stats_table.filter(n_links > 0),
            pa.table(list(star_edges), ["node", "root"]),
        ]
        return pa.concat_tables(tables, promote_options="default")

    query_rows = graphs.drop("links").withColumnRenamed("shard", "source")
    query_rows = query_rows.withColumn("shard", explode_block_ids("n_shards"))
    index_rows = graphs.withColumn("source", explode_block_ids("n_shards"))
    n_queries = graphs.agg(F.sum("n_shards")).first()[0] or 0
    n_partitions = compute_num_partitions(
        graphs.sparkSession, n_queries, _VECTORS_PER_TASK
    )
    keys = [*_GROUP_KEYS, "source", "shard"]
    return cogroup_blocks(
        query_rows, index_rows, keys, n_partitions, query_shard, _SEARCH_RESULT_SCHEMA
    )
