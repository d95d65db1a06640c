"""Word vectors from random indexing (Kanerva, Kristoferson and Holst, 2000), pooled per text.

Each word has a sparse random index vector. Its context vector is the sum of its neighbours' index
vectors across the corpus, so words that occur in similar contexts get similar vectors. Words are
hashed into a fixed number of slots, which caps the model at 16 MB regardless of corpus size.
"""

import re
from collections.abc import Iterable, Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from demandlab.llm.tasks import mix_uint64, split_text_batches
from demandlab.llm.words import VISIBLE_BYTES, Sequences, WordCache, build_split_table
from demandlab.operators.blocks import serialize_arrays, records, deserialize_arrays

N_SLOTS = 1 << 16
N_DIMENSIONS = 64
# Direction-independent features generalize to words absent from labelled data, so upweight them.
FEATURE_EMPHASIS = np.repeat([1.0, 4.0], [2 * N_DIMENSIONS, 4])
N_FEATURES = len(FEATURE_EMPHASIS)
_SIGNS = (1, -1, 1, -1)
_CONTEXT_OFFSETS = (1, 2)
_N_BLOCKS = 512
_WORD_CACHE_SIZE = 300_000
_WORD_BATCH_SIZE = 1 << 18

# Preserve case and treat symbol runs and newlines as words, since they are strong quality signals.
_WORD_PATTERN = re.compile(r"\w+|[^\w\s]+|\n")


def build_word_hasher() -> WordCache:
    """Build a cached encoder that maps the words of each text to hash slots."""
    return WordCache(
        _hash_words_to_slots,
        build_split_table(VISIBLE_BYTES, b" \n"),
        pa.uint16(),
        _WORD_CACHE_SIZE,
    )


def fit_word_vectors(docs: DataFrame) -> np.ndarray:
    """Fit one unit vector per hash slot in a single pass over the corpus.

    Each task computes partial context sums, which are shuffled by block and merged. The sums are
    integers, so the result does not depend on partitioning. Log scaling stops frequent neighbours
    from dominating, and adding each word's own index vector keeps words distinguishable.
    """

    def sum_contexts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = build_word_hasher()
        index_dims = _build_index_dimensions()
        sums = np.zeros(N_SLOTS * N_DIMENSIONS, np.int64)
        for batch in split_text_batches(batches):
            _accumulate_contexts(sums, hasher.encode(batch["text"]), index_dims)
        yield _to_blocks(sums)

    def merge_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _to_blocks(_from_blocks(batches))

    schema = "block bigint, sums binary"
    partial_sums = docs.select("text").mapInArrow(sum_contexts, schema)
    merged_sums = (
        partial_sums.repartition("block").mapInArrow(merge_sums, schema).toArrow()
    )
    sums = (
        _from_blocks(merged_sums.to_batches()).reshape(N_SLOTS, -1).astype(np.float32)
    )
    vectors = _normalize_vectors(np.sign(sums) * np.log1p(np.abs(sums)))
    for sign, dims in zip(_SIGNS, _build_index_dimensions()):
        vectors[np.arange(N_SLOTS), dims] += sign / len(_SIGNS) ** 0.5
    return _normalize_vectors(vectors)


def pool_word_vectors(words: Sequences, vectors: np.ndarray) -> np.ndarray:
    """Pool each text's word vectors into a feature vector, which is all zeros if it has no words.

    The features are the per-dimension mean and standard deviation, plus four direction-independent
    statistics: total variance, log word count, distinct word ratio, and the rate at which words
    repeat within the context window.
    """
    features = np.zeros((len(words.lengths()), N_FEATURES), np.float32)
    for row, slots in zip(features, words.each()):
        if n_words := len(slots):
            unique_slots, counts = np.unique(slots, return_counts=True)
            embeddings = vectors[unique_slots]
            weights = (counts / n_words).astype(np.float32)
            mean = np.einsum("w,wd->d", weights, embeddings)
            variance = np.einsum("w,wd->d", weights, np.square(embeddings - mean))
            n_repeats = sum(
                np.count_nonzero(slots[lag:] == slots[:-lag])
                for lag in _CONTEXT_OFFSETS
            )
            stats = [
                variance.sum(),
                np.log1p(n_words),
                len(embeddings) / n_words,
                n_repeats / n_words,
            ]
            row[:] = np.concatenate([mean, np.sqrt(variance), stats])
    return features


def _hash_words_to_slots(words: list[str]) -> Iterator[list[int]]:
    for word in words:
        yield [
            xxh3_64_intdigest(part.encode()) % N_SLOTS
            for part in _WORD_PATTERN.findall(word)
        ]


def _build_index_dimensions() -> np.ndarray:
    """Return the index vector dimension for each sign and slot; each sign uses a disjoint range."""
    width = N_DIMENSIONS // len(_SIGNS)
    hashes = mix_uint64(np.arange(len(_SIGNS) * N_SLOTS, dtype=np.uint64)) >> np.uint64(
        40
    )
    dims = hashes.reshape(len(_SIGNS), -1).astype(np.int64) % width
    return (dims + width * np.arange(len(_SIGNS))[:, None]).astype(np.uint8)


def _accumulate_contexts(
    sums: np.ndarray, words: Sequences, index_dims: np.ndarray
) -> None:
    slots = words.values
    text_ids = np.repeat(
        np.arange(len(words.lengths()), dtype=np.int32), words.lengths()
    )
    for distance, start in product(
        _CONTEXT_OFFSETS, range(0, len(slots), _WORD_BATCH_SIZE)
    ):
        left = np.arange(start, min(start + _WORD_BATCH_SIZE, len(slots) - distance))
        left = left[text_ids[left] == text_ids[left + distance]]
        pair = slots[left].astype(int), slots[left + distance].astype(int)
        for word, neighbour in (pair, pair[::-1]):
            row_offset = word * N_DIMENSIONS
            for sign, dims in zip(_SIGNS, index_dims):
                np.add.at(sums, row_offset + dims[neighbour], sign)


def _to_blocks(sums: np.ndarray) -> pa.RecordBatch:
    """Serialize each non-zero block as a row, downcast to the smallest integer type that fits."""
    blocks = sums.reshape(_N_BLOCKS, -1)
    block_ids = np.flatnonzero(blocks.any(axis=1))
    downcast = (
        blocks[i].astype(np.min_scalar_type(-1 - np.abs(blocks[i]).max()))
        for i in block_ids
    )
    serialized = pa.array(
        [serialize_arrays([block]) for block in downcast], pa.binary()
    )
    return pa.record_batch({"block": block_ids, "sums": serialized})


def _from_blocks(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
    sums = np.zeros((_N_BLOCKS, N_SLOTS * N_DIMENSIONS // _N_BLOCKS), np.int64)
    for record in records(batches):
        sums[record["block"]] += deserialize_arrays(record["sums"])[0]
    return sums.ravel()


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
