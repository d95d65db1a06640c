"""Exact substring deduplication: remove long passages that occur more than once in a corpus.

The suffix array of the corpus is built in partitions. Suffixes are partitioned by the anchor of
their first ``min_bytes``, so those sharing that prefix are always co-located. Three optimizations
keep the partitions small:

- An anchor that occurs only once cannot match, so its text is never shuffled.
- Identical segments are deduplicated to the first occurrence, the previous factor of later ones.
- A skewed anchor that still has too many suffixes is repartitioned by longer anchors. The last of
  these is the whole window, at which point all its suffixes are equal and deduplicate to one.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    isnotnull,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from demandlab.llm.corpus import prepare_documents, deduplicate_by_id, text_or_empty
from demandlab.llm.dedup.anchors import find_segments
from demandlab.llm.dedup.suffixes import (
    longest_next_factors,
    longest_previous_factors,
    sort_suffixes,
)
from demandlab.llm.scratch import ScratchSpace, materialize_table, prevent_broadcast
from demandlab.llm.tasks import (
    flatten_text_bytes,
    flat_map_rows,
    positions_within_groups,
    split_text_batches,
)
from demandlab.operators.blocks import to_vector
from demandlab.operators.joins import lookup_join

SORT_BYTES = 1 << 24
_SPAN_SCHEMA = "doc_id bigint, start bigint, n_windows bigint"


def find_repeated_spans(
    docs: DataFrame, min_bytes: int = 200, keep_first: bool = True
) -> DataFrame:
    """Return the maximal byte spans covered by repeated substrings: ``doc_id``, ``start``, ``end``.

    Texts are read as UTF-8. A substring of ``min_bytes`` is repeated if it also starts earlier,
    either in a document with a smaller id or in the same document, overlaps included. If
    ``keep_first`` is false, later occurrences count as well. Matches never cross document
    boundaries, so null, empty and short texts have no spans. Ids are handled as in
    :func:`deduplicate_by_id`. Segments are considered equal if both of their 64-bit hashes match.
    """
    if min_bytes < 1:
        raise ValueError(f"min_bytes must be positive, not {min_bytes}")
    chunks = prepare_documents(docs).selectExpr(
        "doc_id", "0L as origin", "binary(text) as text"
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        match_dfs = []
        for anchor_bytes in (
            -(-4 * min_bytes // 25),
            min_bytes - min_bytes // 12,
            min_bytes,
        ):
            segments = scratch.table(_extract_segments(chunks, min_bytes, anchor_bytes))
            candidates = scratch.table(_filter_repeated_anchors(segments).drop("load"))
            first_occurrences = scratch.table(_first_occurrences(candidates))
            retained = (
                first_occurrences
                if keep_first
                else first_occurrences.where("n_copies = 1")
            )
            match_dfs.append(
                candidates.join(
                    prevent_broadcast(retained), ["doc_id", "start"], "left_anti"
                )
            )

            unresolved = scratch.table(
                _attach_segment_text(
                    _filter_repeated_anchors(first_occurrences), chunks, min_bytes
                )
            )
            is_oversized = (col("load") * min_bytes > SORT_BYTES) & lit(
                anchor_bytes < min_bytes
            )
            match_dfs.append(
                _find_repeated_windows(
                    unresolved.where(~is_oversized), min_bytes, keep_first
                )
            )
            chunks = unresolved.where(is_oversized).selectExpr(
                "doc_id", "start as origin", "text"
            )
            if chunks.isEmpty():
                break
        runs = (df.select("doc_id", "start", "n_windows") for df in match_dfs)
        return materialize_table(
            _merge_runs_into_spans(reduce(DataFrame.union, runs), min_bytes)
        )


def mark_repeated_spans(
    docs: DataFrame, min_bytes: int = 200, keep_first: bool = True
) -> DataFrame:
    """Add the :func:`find_repeated_spans` spans as ``removed`` and the other bytes as ``kept``."""
    marked = _remove_repeated_spans(docs, min_bytes, keep_first, whole_characters=False)
    return marked.withColumn("doc", col("doc").dropFields("removed", "kept")).select(
        "doc.*", "removed", "kept"
    )


def remove_repeats(
    docs: DataFrame, min_bytes: int = 200, keep_first: bool = True
) -> DataFrame:
    """Remove the :func:`find_repeated_spans` spans, along with any multi-byte character they split.

    Documents left with only whitespace are dropped. Documents without repeats are unchanged.
    """
    marked = _remove_repeated_spans(docs, min_bytes, keep_first, whole_characters=True)
    is_unchanged = size("removed") == 0
    kept_text = col("kept").cast("string")
    text = when(is_unchanged, col("doc.text")).otherwise(kept_text)
    remaining = marked.where(is_unchanged | kept_text.rlike(r"\S"))
    return remaining.select(col("doc").withField("text", text).alias("doc")).select(
        "doc.*"
    )


def _extract_segments(
    chunks: DataFrame, min_bytes: int, anchor_bytes: int
) -> DataFrame:
    """Extract segment metadata from text chunks, each starting at ``origin`` in its document."""

    def segment_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            blocks = find_segments(
                *flatten_text_bytes(batch["text"]), min_bytes, anchor_bytes
            )
            if record_batches := [pa.record_batch(block) for block in blocks]:
                segments = pa.concat_batches(record_batches)
                for name in ("doc_id", "origin"):
                    segments = segments.append_column(
                        name, batch[name].take(segments["text"])
                    )
                yield segments.drop_columns("text")

    schema = (
        "start bigint, n_windows bigint, anchor bigint, digest bigint, recurs boolean"
    )
    segments = chunks.mapInArrow(
        segment_batches, f"{schema}, doc_id bigint, origin bigint"
    )
    return segments.withColumn("start", col("origin") + col("start"))


def _filter_repeated_anchors(segments: DataFrame) -> DataFrame:
    """Keep segments whose anchor repeats, and add the anchor's total window count as ``load``."""
    is_shared = (count("*") > 1) | bool_or("recurs")
    anchors = segments.groupBy("anchor").agg(
        F.sum("n_windows").alias("load"), is_shared.alias("shared")
    )
    return lookup_join(
        segments, prevent_broadcast(anchors.where("shared").drop("shared")), ["anchor"]
    )


def _first_occurrences(segments: DataFrame) -> DataFrame:
    first = F.min(struct("doc_id", "start", "origin", "n_windows", "recurs")).alias(
        "first"
    )
    grouped = segments.groupBy("anchor", "digest").agg(
        first, count("*").alias("n_copies")
    )
    return grouped.select("anchor", "first.*", "n_copies")


def _attach_segment_text(
    segments: DataFrame, chunks: DataFrame, min_bytes: int
) -> DataFrame:
    """Add each segment's text, grouping by chunk first so the join does not duplicate the text."""

    def slice_segments(
        doc_id: int, origin: int, text: bytes, chunk_segments: list[dict]
    ) -> Iterator[tuple]:
        for start, n_windows, anchor, anchor_windows in map(
            dict.values, chunk_segments
        ):
            slice_start = start - origin
            slice_end = slice_start + n_windows + min_bytes - 1
            yield doc_id, start, n_windows, anchor, anchor_windows, text[
                slice_start:slice_end
            ]

    segment_list = collect_list(struct("start", "n_windows", "anchor", "load")).alias(
        "wanted"
    )
    segments_by_chunk = segments.groupBy("doc_id", "origin").agg(segment_list)
    joined = chunks.join(prevent_broadcast(segments_by_chunk), ["doc_id", "origin"])
    return flat_map_rows(
        joined,
        slice_segments,
        f"{_SPAN_SCHEMA}, anchor bigint, load bigint, text binary",
    )


def _find_repeated_windows(
    segments: DataFrame, min_bytes: int, keep_first: bool
) -> DataFrame:
    """Return runs of repeated windows, building a suffix array per batch of whole anchor groups."""

    def find_runs(buffer: list[tuple]) -> pa.RecordBatch:
        *columns, texts = zip(*buffer)
        _, doc_id, start, n_windows = map(np.array, columns)
        segment = np.repeat(np.arange(len(buffer)), n_windows)
        offset = positions_within_groups(n_windows)
        positions = np.arange(len(segment)) + segment * (min_bytes - 1)
        suffix_array = sort_suffixes(
            np.frombuffer(b"".join(texts), np.uint8), positions, min_bytes
        )
        is_repeated = longest_previous_factors(*suffix_array) >= min_bytes
        if not keep_first:
            is_repeated |= longest_next_factors(*suffix_array) >= min_bytes
        continues_run = is_repeated & np.roll(is_repeated, 1) & (offset > 0)
        first = np.flatnonzero(is_repeated & ~continues_run)
        last = np.flatnonzero(is_repeated & ~np.roll(continues_run, -1))
        runs = [
            doc_id[segment[first]],
            start[segment[first]] + offset[first],
            last + 1 - first,
        ]
        return pa.record_batch(runs, ["doc_id", "start", "n_windows"])

    def find_runs_in_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*map(to_vector, batch.columns)))
        buffer, buffered_windows = [], 0
        for _, anchor_segments in groupby(rows, lambda row: row[0]):
            for segment in anchor_segments:
                buffer.append(segment)
                buffered_windows += segment[3]
            if 8 * buffered_windows * min_bytes >= SORT_BYTES:
                yield find_runs(buffer)
                buffer, buffered_windows = [], 0
        if buffer:
            yield find_runs(buffer)

    columns = ["anchor", "doc_id", "start", "n_windows", "text"]
    sorted_segments = (
        segments.select(columns).repartition("anchor").sortWithinPartitions(columns[:3])
    )
    return sorted_segments.mapInArrow(find_runs_in_partition, _SPAN_SCHEMA)


def _merge_runs_into_spans(runs: DataFrame, min_bytes: int) -> DataFrame:
    """Convert runs of windows to byte spans, merging those that overlap or are adjacent."""
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        runs.withColumn("end", col("start") + col("n_windows") + (min_bytes - 1))
        .withColumn("opens", col("start") > prev_max_end)
        .withColumn("span", count_if("opens").over(doc_window))
        .groupBy("doc_id", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("span")
    )


def _remove_repeated_spans(
    docs: DataFrame, min_bytes: int, keep_first: bool, whole_characters: bool
) -> DataFrame:
    """Return each document as a ``doc`` struct, with its ``removed`` spans and ``kept`` bytes."""

    def remove_spans(content: bytes, spans: list[dict]) -> bytes:
        offsets = [
            0,
            *(offset for span in spans for offset in span.values()),
            len(content),
        ]
        parts = (content[start:end] for start, end in zip(offsets[::2], offsets[1::2]))
        if whole_characters:
            parts = (part.decode(errors="ignore").encode() for part in parts)
        return b"".join(parts)

    @arrow_udf("binary")
    def remove_spans_udf(contents: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = (
            (content.as_py(), doc_spans.as_py())
            for content, doc_spans in zip(contents, spans)
        )
        return pa.array(
            [
                doc_spans and remove_spans(content, doc_spans)
                for content, doc_spans in pairs
            ],
            pa.binary(),
        )

    docs = deduplicate_by_id(docs)
    removed = sort_array(collect_list(struct("start", "end"))).alias("removed")
    spans = (
        find_repeated_spans(docs, min_bytes, keep_first).groupBy("doc_id").agg(removed)
    )
    content = text_or_empty("doc.text").cast("binary")
    # Mark the UDF as nondeterministic so a downstream filter does not make Spark evaluate it twice.
    kept_bytes = remove_spans_udf.asNondeterministic()(
        when(isnotnull("removed"), content), "removed"
    )
    return (
        docs.select("doc_id", struct("*").alias("doc"))
        .join(prevent_broadcast(spans), "doc_id", "left")
        .select(
            "doc",
            coalesce("removed", array()).alias("removed"),
            coalesce(kept_bytes, content).alias("kept"),
        )
    )
