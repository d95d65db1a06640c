"""Near-duplicate text clustering by edit distance.

Documents with a matching Order MinHash sketch share a bucket, and a banded alignment verifies each
candidate pair. Buckets are never expanded into all pairs. Instead, members are compared with a few
pivots, the pivots are removed, and the bucket is resolved once all remaining members are in one
cluster. This is lossless, because an edge within a cluster does not change the clustering.

A large bucket that is unresolved after its first pivot usually comes from a passage shared by many
different texts. Its members are re-bucketed by their rarest shingles. Similar texts must share one
of those (the prefix filter of Chaudhuri, Ganti and Kaushik, 2006), while the rest are separated.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    struct,
)
from xxhash import xxh3_128_digest

from demandlab.llm.corpus import prepare_documents, deduplicate_by_id
from demandlab.llm.dedup.alignment import is_within_edit_distance
from demandlab.llm.dedup.components import connected_components
from demandlab.llm.dedup.order_minhash import (
    Shingler,
    label_occurrences,
    compute_order_minhash,
)
from demandlab.llm.scratch import ScratchSpace, materialize_table, prevent_broadcast
from demandlab.llm.tasks import split_text_batches
from demandlab.operators.blocks import (
    cogroup_blocks,
    serialize_arrays,
    to_vector,
    deserialize_arrays,
)
from demandlab.operators.joins import lookup_join
from demandlab.operators.ranking import top_per_group
from demandlab.session import compute_num_partitions

LARGE_BUCKET_THRESHOLD = 32
_TEXTS_PER_TASK = 10_000
_ROUNDING_TOLERANCE = 1e-6
_PAIR_COLUMNS = ["doc_id", "other_id"]
_MEMBER_COLUMNS = ["bucket", "doc_id", "size", "reach"]


class SimilarityConfig(NamedTuple):
    """Similarity threshold and sketch settings for near-duplicate detection.

    The similarity of two texts is ``1 - edit_distance / max_length`` over their shingle sequences.
    With the defaults, the probability that a pair shares no bucket is about 1 in 4,000 at the
    threshold, and 1 in 100 million at a similarity of 0.9.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_sketches: int = 24
    sketch_size: int = 3


def cluster_near_duplicate_texts(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each ``doc_id`` a ``class_id``, the smallest id in its near-duplicate cluster.

    ``kept`` is true for the document with that id. Clustering is transitive. Texts that differ only
    in case and whitespace are exact duplicates, as are all null, empty and blank texts. Ids are
    handled as in :func:`deduplicate_by_id`.
    """
    if not 0 < likeness.threshold <= 1 or min(likeness[1:]) < 1:
        raise ValueError(f"Settings are out of range: {likeness}")
    texts = prepare_documents(docs)
    with ScratchSpace(docs.sparkSession) as scratch:
        sketches = scratch.table(_compute_sketches(texts, likeness))
        representatives = sketches.groupBy("digest").agg(F.min("doc_id").alias("node"))
        members = scratch.table(
            lookup_join(sketches, representatives, ["digest"]).drop("digest")
        )
        buckets = scratch.table(_find_shared_keys(members.where("doc_id = node")))
        candidate_texts = scratch.table(
            texts.join(prevent_broadcast(buckets), "doc_id", "left_semi")
        )
        roots = _cluster_buckets(buckets, candidate_texts, likeness, scratch)
        labelled = lookup_join(
            members.select("doc_id", "node"), roots, ["node"], "left"
        )
        clusters = materialize_table(
            labelled.selectExpr("doc_id", "coalesce(root, node) as class_id")
        )
    return clusters.withColumn("kept", col("doc_id") == col("class_id"))


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the lowest-id document of each :func:`cluster_near_duplicate_texts` cluster as is."""
    docs = deduplicate_by_id(docs)
    duplicates = cluster_near_duplicate_texts(docs, likeness).where("not kept")
    return docs.join(
        prevent_broadcast(duplicates),
        docs["doc_id"] == duplicates["doc_id"],
        "left_anti",
    )


def _compute_sketches(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(likeness.shingle_words)
        for batch in split_text_batches(batches):
            doc_shingles = list(shingler.each(batch["text"]))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "digest": [xxh3_128_digest(shingles) for shingles in doc_shingles],
                    "size": [len(shingles) for shingles in doc_shingles],
                    "keys": [
                        compute_order_minhash(
                            s, likeness.n_sketches, likeness.sketch_size
                        )
                        for s in doc_shingles
                    ],
                }
            )

    schema = "doc_id bigint, digest binary, size bigint, keys array<bigint>"
    return texts.mapInArrow(sketch_batches, schema)


def _find_shared_keys(df: DataFrame) -> DataFrame:
    """Explode each row's distinct keys into ``bucket``, keeping those with total ``count`` > 1."""
    counts = df.select(explode("keys").alias("bucket")).groupBy("bucket").count()
    entries = df.select(
        "doc_id", "size", explode(array_distinct("keys")).alias("bucket")
    )
    return lookup_join(entries, counts.where("count > 1"), ["bucket"])


def _cluster_buckets(
    buckets: DataFrame,
    texts: DataFrame,
    likeness: SimilarityConfig,
    scratch: ScratchSpace,
) -> DataFrame:
    """Iterate until all buckets are resolved and return the connected components of the matches.

    ``reach`` is an upper bound on the shingles a member can share with another. Members with the
    lowest ``turn`` become pivots: first the most typical text, then those in the smallest clusters.
    """
    pivot_priority = -F.sum("count").over(Window.partitionBy("doc_id"))
    members = buckets.withColumns(
        {"reach": col("size"), "class_id": col("doc_id"), "turn": pivot_priority}
    )
    compared, n_pivots = None, 1
    while True:
        pivots = scratch.table(
            top_per_group(members, ["bucket"], ["turn", "doc_id"], n_pivots)
        )
        pairs = _generate_candidate_pairs(members, pivots, likeness.threshold)
        if is_first_round := compared is None:
            compared = new_pairs = scratch.table(_align(pairs, texts, likeness))
        else:
            new_pairs = scratch.table(
                _align(
                    pairs.join(compared, _PAIR_COLUMNS, "left_anti"), texts, likeness
                )
            )
            compared = new_pairs.unionByName(compared)
        if is_first_round or not new_pairs.where("linked").isEmpty():
            roots = connected_components(
                compared.where("linked").select(_PAIR_COLUMNS), scratch
            )

        remaining = members.join(pivots, ["bucket", "doc_id"], "left_anti")
        members = scratch.table(_filter_unresolved_buckets(remaining, roots))
        if is_first_round:
            members = _split_large_buckets(members, roots, texts, likeness, scratch)
        if members.isEmpty():
            return roots
        n_pivots = max(LARGE_BUCKET_THRESHOLD, 8 * n_pivots)


def _split_large_buckets(
    members: DataFrame,
    roots: DataFrame,
    texts: DataFrame,
    likeness: SimilarityConfig,
    scratch: ScratchSpace,
) -> DataFrame:
    """Re-bucket the members of oversized buckets by their rarest shingles."""
    is_oversized = col("count") > LARGE_BUCKET_THRESHOLD
    oversized = members.where(is_oversized)
    if not (n_docs := oversized.select("doc_id").distinct().count()):
        return members
    n_partitions = compute_num_partitions(texts.sparkSession, n_docs, _TEXTS_PER_TASK)
    texts_to_rebucket = texts.join(oversized, "doc_id", "left_semi").repartition(
        n_partitions
    )
    rebucketed = _bucket_by_rare_shingles(texts_to_rebucket, likeness, scratch)
    return scratch.table(
        _filter_unresolved_buckets(
            members.where(~is_oversized).select(_MEMBER_COLUMNS).union(rebucketed),
            roots,
        )
    )


def _generate_candidate_pairs(
    members: DataFrame, pivots: DataFrame, threshold: float
) -> DataFrame:
    """Pair members with their bucket's pivots from other clusters, pruning by the overlap bound."""
    pivot = struct("doc_id", "size", "reach", "class_id").alias("lead")
    min_overlap = _min_shared_shingles(greatest("size", "lead.size"), threshold)
    return (
        lookup_join(members, pivots.select("bucket", pivot), ["bucket"])
        .where(col("class_id") != col("lead.class_id"))
        .where(least("reach", "lead.reach") >= min_overlap)
        .select(least("doc_id", "lead.doc_id"), greatest("doc_id", "lead.doc_id"))
        .toDF(*_PAIR_COLUMNS)
        .distinct()
    )


def _align(pairs: DataFrame, texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Verify each candidate pair, setting ``linked`` if it meets the similarity threshold."""

    def is_near_duplicate(left: np.ndarray, right: np.ndarray) -> bool:
        max_length = max(len(left), len(right))
        max_edits = int((1 - likeness.threshold) * max_length + _ROUNDING_TOLERANCE)
        common = np.intersect1d(label_occurrences(left), label_occurrences(right), True)
        return len(common) >= max_length - max_edits and is_within_edit_distance(
            left, right, max_edits
        )

    def align_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(likeness.shingle_words)
        for batch in split_text_batches(batches):
            linked = map(
                is_near_duplicate,
                shingler.each(batch["text"]),
                shingler.each(batch["other"]),
            )
            yield batch.select(_PAIR_COLUMNS).append_column(
                "linked", pa.array(list(linked))
            )

    joined = lookup_join(pairs, texts.toDF("other_id", "other"), ["other_id"])
    text_pairs = lookup_join(joined, texts, ["doc_id"]).repartition(*_PAIR_COLUMNS)
    return text_pairs.mapInArrow(
        align_batches, "doc_id bigint, other_id bigint, linked boolean"
    )


def _filter_unresolved_buckets(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Update each member's cluster and keep the buckets that span more than one cluster."""
    sizes = roots.groupBy("root").agg(count("*").alias("turn"))
    clusters = lookup_join(roots, sizes, ["root"]).union(
        sizes.select("root", "root", "turn")
    )
    members = members.select(_MEMBER_COLUMNS)
    labelled = members.join(
        clusters.toDF("doc_id", "class_id", "turn"), "doc_id", "left"
    )
    labelled = labelled.withColumn("class_id", coalesce("class_id", "doc_id")).fillna(
        0, "turn"
    )
    is_mixed = (F.min("class_id") < F.max("class_id")).alias("mixed")
    buckets = labelled.groupBy("bucket").agg(count("*").alias("count"), is_mixed)
    return lookup_join(labelled, buckets.where("mixed").drop("mixed"), ["bucket"])


def _bucket_by_rare_shingles(
    texts: DataFrame, likeness: SimilarityConfig, scratch: ScratchSpace
) -> DataFrame:
    """Bucket each text by every shingle that could be the rarest one it shares with a match.

    Texts are processed in blocks keyed by their first ``doc_id``. A block emits a shingle once more
    each time its frequency doubles, so common passages produce few rows. The totals still identify
    the shared shingles and give them a global order, which is all the prefix filter needs.
    """

    def build_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(likeness.shingle_words)
        for batch in split_text_batches(batches):
            doc_shingles = [
                label_occurrences(shingles).view(np.int64)
                for shingles in shingler.each(batch["text"])
            ]
            distinct, counts = np.unique(
                np.concatenate(doc_shingles), return_counts=True
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][:1],
                    "size": [len(distinct)],
                    "keys": [np.repeat(distinct, np.frexp(counts)[1])],
                    "members": [
                        serialize_arrays([to_vector(batch["doc_id"]), *doc_shingles])
                    ],
                }
            )

    def select_rare_shingles(block: pa.Table, shared_keys: pa.Table) -> pa.Table:
        by_frequency = shared_keys.sort_by(
            [("count", "descending"), ("bucket", "ascending")]
        )
        order = pd.Index(to_vector(by_frequency["bucket"].unique()))
        (doc_ids, *doc_shingles), rows = (
            deserialize_arrays(block["members"][0].as_py()),
            [],
        )
        for doc_id, shingles in zip(doc_ids, doc_shingles):
            ranks = order.get_indexer(shingles)
            buckets = order.values[np.sort(ranks[ranks >= 0])]
            max_overlap = np.arange(1, len(buckets) + 1)
            is_rare = max_overlap >= _min_shared_shingles(
                len(shingles), likeness.threshold
            )
            rows.append(
                np.broadcast_arrays(
                    buckets[is_rare], doc_id, len(shingles), max_overlap[is_rare]
                )
            )
        return pa.table(list(np.hstack(rows)), _MEMBER_COLUMNS)

    schema = "doc_id bigint, size bigint, keys array<bigint>, members binary"
    blocks = scratch.table(texts.mapInArrow(build_blocks, schema))
    inputs = (blocks.drop("keys"), _find_shared_keys(blocks))
    n_partitions = blocks.count()
    schema = ", ".join(f"{name} bigint" for name in _MEMBER_COLUMNS)
    return scratch.table(
        cogroup_blocks(*inputs, ["doc_id"], n_partitions, select_rare_shingles, schema)
    )


def _min_shared_shingles[T: (Column, float)](size: T, threshold: float) -> T:
    return size * threshold - _ROUNDING_TOLERANCE
