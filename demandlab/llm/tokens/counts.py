"""Exact token counts, with long documents encoded in parallel as overlapping chunks."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrow_udf,
    col,
    get,
    isnull,
    lead,
    map_keys,
    octet_length,
    try_element_at,
    when,
)
from tokenizers import Encoding

from demandlab.llm.corpus import overlapping_chunks, split_by_length, text_or_empty
from demandlab.llm.scratch import ScratchSpace, materialize_table
from demandlab.llm.tasks import flat_map_rows, text_batch_slices
from demandlab.llm.tokens.encoder import Encoder, broadcast_encoder

_OVERLAP_GROWTH_FACTOR = 8
_OVERLAPS_PER_CHUNK = 4
_LOOKAHEAD_CHARS = 4
_ENCODED_SCHEMA = (
    "row bigint, chunk int, n_tokens int, head map<string,int>, tail map<string,int>"
)


def count_tokens(
    docs: DataFrame, vocabulary: str, chunk_chars: int = 32_768, overlap: int = 128
) -> DataFrame:
    """Replace the ``text`` column with ``n_bytes`` (its UTF-8 length) and ``n_tokens``.

    The count matches encoding the full text with the ``tokenizers`` file ``vocabulary``, without
    adding special tokens. Null and empty texts count as 0, and each row is counted independently.

    Texts longer than ``chunk_chars`` are split into chunks that extend ``overlap`` characters into
    their neighbours, and the encodings are merged at stable boundaries. Adjacent chunks that share
    no stable boundary are re-encoded with a wider overlap. Once the overlap is too large for the
    chunk size, the document is re-split into larger chunks, so a text consisting of a single long
    word is eventually encoded as one chunk.
    """
    if min(chunk_chars, overlap) < 1:
        raise ValueError("chunk_chars and overlap must be positive")
    encoder = broadcast_encoder(docs.sparkSession, vocabulary)

    @arrow_udf("bigint")
    def count_unchunked(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in text_batch_slices(texts):
                yield pa.array(encoder().encode(texts[batch_slice]).lengths())

    docs_with_size = docs.drop("n_bytes", "n_tokens").withColumn(
        "n_bytes", octet_length(text_or_empty()).cast("bigint")
    )
    short_docs, long_docs = split_by_length(docs_with_size, chunk_chars)
    short_counts = short_docs.select(
        "others.*", count_unchunked("text").alias("n_tokens")
    ).drop("text")
    if long_docs.isEmpty():
        return short_counts
    long_counts = long_docs.join(
        _count_tokens_in_chunks(long_docs, encoder, chunk_chars, overlap), "row"
    )
    return short_counts.unionByName(
        long_counts.select("others.*", "n_tokens").drop("text")
    )


def _count_tokens_in_chunks(
    texts: DataFrame, encoder: Callable[[], Encoder], chunk_chars: int, overlap: int
) -> DataFrame:
    """Return ``n_tokens`` per ``row``, widening the overlap until all adjacent chunks align."""

    def split_into_chunks(df: DataFrame, width: int) -> DataFrame:
        return overlapping_chunks(
            df, max(chunk_chars, _OVERLAPS_PER_CHUNK * width), width
        )

    with ScratchSpace(texts.sparkSession) as scratch:
        encoded = scratch.table(
            _encode_chunks(split_into_chunks(texts, overlap), encoder)
        )
        while True:
            counts = scratch.table(_subtract_overlap_tokens(encoded))
            unaligned = counts.where(isnull("own"))
            if unaligned.isEmpty():
                return materialize_table(
                    counts.groupBy("row").agg(F.sum("own").alias("n_tokens"))
                )
            overlap *= _OVERLAP_GROWTH_FACTOR
            same_chunk_size = _OVERLAPS_PER_CHUNK * overlap <= chunk_chars
            join_keys = ["row", "chunk"] if same_chunk_size else ["row"]
            stale = unaligned.selectExpr(
                "row", "explode(array(chunk, chunk + 1)) as chunk"
            )
            retry_chunks = split_into_chunks(
                texts.join(unaligned, "row", "semi"), overlap
            ).join(stale, join_keys, "semi")
            unchanged = encoded.join(stale, join_keys, "anti")
            encoded = scratch.table(
                unchanged.unionByName(_encode_chunks(retry_chunks, encoder))
            )


def _encode_chunks(chunks: DataFrame, encoder: Callable[[], Encoder]) -> DataFrame:
    """Count each chunk's tokens and map each overlap boundary to its token distance to the edge."""

    def encode_chunk(row, chunk, n_chunks, origin, start, end, text) -> Iterator[tuple]:
        encoding = encoder().with_offsets(text)
        margin = encoder().longest_special + _LOOKAHEAD_CHARS
        overlaps = [(0, 2 * start), (2 * end - len(text), len(text))]
        head, tail = _find_stable_boundaries(encoding, origin, overlaps, margin)
        tail = {key: len(encoding) - token_index for key, token_index in tail.items()}
        yield row, chunk, len(encoding), head, tail if chunk + 1 < n_chunks else None

    return flat_map_rows(chunks, encode_chunk, _ENCODED_SCHEMA)


def _find_stable_boundaries(
    encoding: Encoding, chunk_offset: int, overlaps: list[tuple[int, int]], margin: int
) -> Iterator[dict[str, int]]:
    """For each overlap, yield a map from stable boundary key to the number of preceding tokens.

    A tokenizer splits text into words from left to right and encodes each independently. Once two
    encodings start a word at the same position they cannot diverge, which does not hold for an
    arbitrary token boundary. The words on both sides must be at least ``margin`` characters from
    the overlap's edges, where chunking may have split a special token or truncated a regex
    lookahead. Each key contains the document offset and the token ids on either side.
    """
    ids, offsets = encoding.ids, encoding.offsets
    word_starts = (np.flatnonzero(np.diff(encoding.word_ids)) + 1).tolist()
    for start, end in overlaps:
        candidates = [
            i for i in word_starts if start + margin <= offsets[i][0] <= end - margin
        ]
        yield {
            f"{chunk_offset + offsets[i][0]} {ids[i - 1]} {ids[i]}": i
            for i in candidates[1:-1]
            if offsets[i - 1][1] <= offsets[i][0]
        }


def _subtract_overlap_tokens(encoded: DataFrame) -> DataFrame:
    """Return each chunk's token count minus its overlap with the next, or null if unaligned."""
    next_head = lead("head").over(Window.partitionBy("row").orderBy("chunk"))
    boundary = get(array_intersect(map_keys("tail"), map_keys("next_head")), 0)
    overlap_tokens = try_element_at("tail", boundary) + try_element_at(
        "next_head", boundary
    )
    net_count = col("n_tokens") - when(col("tail").isNull(), 0).otherwise(
        overlap_tokens
    )
    return encoded.withColumn("next_head", next_head).select(
        "row", "chunk", net_count.alias("own")
    )
