"""Top-k retrieval over factor vectors. Tasks score in blocks and emit only the top matches."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    col,
    collect_list,
    collect_set,
    desc,
    exists,
    expr,
    flatten,
    lit,
    pmod,
    posexplode,
    sort_array,
    xxhash64,
)

from demandlab.operators.blocks import (
    explode_block_ids,
    from_matrix,
    cogroup_blocks,
    to_matrix,
    to_vector,
)
from demandlab.operators.joins import lookup_join
from demandlab.operators.ranking import top_per_group, with_positions
from demandlab.session import materialize, compute_num_partitions

SHARD_ITEMS = 8192
BLOCK_USERS = 50_000
_SCORE_CELLS = 1 << 18
_CURVE_AXES = 8
_CURVE_BITS = 20


def recommend_top_items(
    users: DataFrame,
    items: DataFrame,
    seen: DataFrame,
    k: int,
    shard_items: int = SHARD_ITEMS,
) -> DataFrame:
    """Return each user's exact top ``k`` unseen items, with ``rank`` and ``score``.

    ``users`` and ``items`` contain an integer ID, ``weight`` and ``factors``, in that order;
    ``users`` is read twice. ``seen`` contains user-item ID pairs. The score is the sum of both
    weights and the dot product of the factors; ties go to the lowest item ID.

    Items are split into shards of bounded size. Each user block is scored against each shard by
    matrix multiplication, and the per-shard results are merged.
    """
    user = users.columns[0]
    item = items.columns[0]
    items = materialize(items)
    n_shards = max(1, math.ceil(items.count() / shard_items))
    n_blocks = compute_num_partitions(users.sparkSession, users.count(), BLOCK_USERS)
    shard = pmod(F.hash(item), lit(n_shards)).alias("shard")
    block = pmod(xxhash64(user), lit(n_blocks)).cast("int")

    # Collect seen items per shard, so that the lists stay bounded even for very active users.
    seen_lists = (
        lookup_join(seen.select(user, item), items.select(item), [item], "left_semi")
        .groupBy(user, shard)
        .agg(collect_set(item).alias("seen"))
    )
    user_blocks = (
        users.withColumn("shard", explode_block_ids(lit(n_shards)))
        .join(seen_lists, [user, "shard"], "left")
        .withColumn("block", block)
    )
    item_shards = items.select(
        "*", shard, explode_block_ids(lit(n_blocks)).alias("block")
    )

    def score_shard(user_block: pa.Table, item_shard: pa.Table) -> pa.Table:
        if not item_shard.num_rows:
            return pa.table({})
        item_shard = item_shard.sort_by(item)
        item_ids = to_vector(item_shard[item])
        factors = to_matrix(item_shard["factors"])
        results = []
        for batch in user_block.to_batches(max(1, _SCORE_CELLS // len(item_ids))):
            scores = to_matrix(batch["factors"]) @ factors.T
            scores += to_vector(item_shard["weight"])
            scores += to_vector(batch["weight"])[:, None]
            seen_rows = np.arange(len(scores)).repeat(
                batch["seen"].value_lengths().fill_null(0)
            )
            scores[
                seen_rows, np.searchsorted(item_ids, to_vector(batch["seen"].flatten()))
            ] = -np.inf
            rows, ranks, columns, top_scores = _pop_top_k_columns(scores, k)
            user_ids = to_vector(batch[user])[rows]
            results.append(
                pa.table(
                    {
                        user: user_ids,
                        "rank": ranks,
                        item: item_ids[columns],
                        "score": top_scores,
                    }
                )
            )
        return pa.concat_tables(results)

    schema = f"{user} bigint, rank int, {item} bigint, score double"
    n_tasks = n_blocks * n_shards
    candidates = cogroup_blocks(
        user_blocks, item_shards, ["block", "shard"], n_tasks, score_shard, schema
    )
    if n_shards == 1:
        return candidates
    return top_per_group(candidates, [user], [desc("score"), item], k)


def nearest_neighbors(
    vectors: DataFrame,
    k: int,
    n_orders: int = 8,
    block_size: int = 1024,
    seed: int = 42,
) -> DataFrame:
    """Find ``k`` approximate nearest neighbors by cosine ``similarity`` for each nonzero vector.

    ``vectors`` contains an integer ID and ``factors``. The vectors are sorted along ``n_orders``
    randomly rotated Z-order curves, which tend to keep similar vectors close together. Each
    ordering is split into equal-sized blocks, which are searched exhaustively. Blocks are assigned
    by rank, so dense clusters and duplicate vectors cause no skew, and the cost is linear in the
    number of vectors. More orderings or larger blocks improve recall.
    """
    key = vectors.columns[0]
    vectors = vectors.select(key, "factors").where(
        exists("factors", lambda value: value != 0)
    )
    n_vectors = vectors.count()
    n_blocks = max(1, n_vectors // max(block_size, k + 1))
    n_orders = n_orders if n_blocks > 1 else 1

    def add_z_order_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            factors = to_matrix(batch["factors"])
            unit_vectors = factors / np.linalg.norm(factors, axis=1, keepdims=True)
            base_cols = {key: batch[key], "unit": from_matrix(unit_vectors)}
            for order in range(n_orders):
                z_keys = _compute_z_order_keys(unit_vectors, [seed, order])
                yield pa.record_batch(
                    base_cols
                    | {"order": np.full(len(unit_vectors), order), "place": z_keys}
                )

    def search_block(block: pa.Table) -> pa.Table:
        block = block.sort_by(key)
        ids = to_vector(block[key])
        unit_vectors = to_matrix(block["unit"])
        cosines = unit_vectors @ unit_vectors.T
        np.fill_diagonal(cosines, -np.inf)
        rows, _, columns, _ = _pop_top_k_columns(cosines, k)
        # Unlike the matrix product, this sum is bit-identical for the same pair in every block.
        similarity = (
            (unit_vectors[rows] * unit_vectors[columns]).sum(axis=1).clip(-1.0, 1.0)
        )
        neighbors, negated_similarities = (
            from_matrix(values.reshape(len(ids), -1))
            for values in (ids[columns], -similarity)
        )
        return pa.table(
            {key: ids, "neighbor_id": neighbors, "opposite": negated_similarities}
        )

    schema = f"{key} bigint, unit array<double>, order bigint, place binary"
    keyed_vectors = vectors.mapInArrow(add_z_order_keys, schema)
    block = expr(f"cast(position as decimal(20)) * {n_blocks} div group_size")
    n_tasks = compute_num_partitions(
        vectors.sparkSession, n_vectors * n_orders, 10 * BLOCK_USERS
    )
    block_neighbors = (
        with_positions(keyed_vectors, ["order"], ["place", key])
        .select(key, "unit", "order", block.alias("block"))
        .repartition(n_tasks, "order", "block")
        .groupBy("order", "block")
        .applyInArrow(
            search_block,
            f"{key} bigint, neighbor_id array<bigint>, opposite array<double>",
        )
    )
    # Each vector has one top-k list per ordering, so the merged candidate list is bounded.
    candidates = flatten(collect_list(arrays_zip("opposite", "neighbor_id")))
    top_k = F.slice(array_distinct(sort_array(candidates)), 1, k)
    return (
        block_neighbors.groupBy(key)
        .agg(top_k.alias("best"))
        .select(key, posexplode("best").alias("index", "match"))
        .select(
            key,
            (col("index") + 1).alias("rank"),
            "match.neighbor_id",
            (-col("match.opposite")).alias("similarity"),
        )
    )


def _pop_top_k_columns(scores: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Select each row's top ``k`` scores and overwrite them with ``-inf`` in place.

    Returns the row, rank, column and score of each. Ties go to the first column, and entries that
    are already ``-inf`` are never selected.
    """
    row_indices = np.arange(len(scores))
    shape = len(scores), min(k, scores.shape[1])
    columns = np.empty(shape, dtype=np.intp)
    top_scores = np.empty(shape)
    for rank in range(shape[1]):
        columns[:, rank] = scores.argmax(axis=1)
        top_scores[:, rank] = scores[row_indices, columns[:, rank]]
        scores[row_indices, columns[:, rank]] = -np.inf
    is_valid = top_scores > -np.inf
    rows, ranks = np.nonzero(is_valid)
    return rows, ranks.astype(np.int32) + 1, columns[is_valid], top_scores[is_valid]


def _compute_z_order_keys(unit_vectors: np.ndarray, seed: list[int]) -> pa.Array:
    """Randomly rotate and shift unit vectors, then interleave the bits of their coordinates.

    Each byte holds one bit from every axis, most significant bits first.
    """
    rng = np.random.default_rng(seed)
    axes = np.linalg.qr(rng.normal(size=(unit_vectors.shape[1],) * 2))[0][
        :, :_CURVE_AXES
    ]
    shifted = (
        unit_vectors @ axes + 1.25 + rng.uniform(-0.25, 0.25, axes.shape[1])
    ) / 2.5
    cells = (shifted * 2**_CURVE_BITS).astype(np.int32)
    bit_planes = [
        np.packbits(cells >> bit & 1, axis=1) for bit in reversed(range(_CURVE_BITS))
    ]
    return pa.array([z_key.tobytes() for z_key in np.hstack(bit_planes)], pa.binary())
