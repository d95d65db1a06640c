"""Order MinHash sketches of word shingles (Marçais, DeBlasio, Pandey and Kingsford, 2019)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from demandlab.llm.tasks import batch_slices, mix_uint64
from demandlab.llm.words import VISIBLE_BYTES, WordCache, build_split_table

_WORD_CACHE_SIZE = 200_000
_HASH_BATCH_SIZE = 1 << 20


class Shingler:
    """Converts texts into hashed shingles (word n-grams), in text order.

    Texts are lowercased and split on whitespace. A text with fewer than ``n_words`` words,
    including an empty one, produces a single shingle.
    """

    def __init__(self, n_words: int):
        self._n_words = n_words
        split_table = build_split_table(VISIBLE_BYTES, b" \n")
        self._words = WordCache(_hash_words, split_table, pa.uint64(), _WORD_CACHE_SIZE)

    def each(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield an array of shingle hashes for each text."""
        words = self._words.encode(texts)
        pad_lengths = np.maximum(self._n_words - words.lengths(), 0)
        padded = np.insert(words.values, np.repeat(words.borders[1:], pad_lengths), 0)
        offsets = (words.borders + np.append(0, np.cumsum(pad_lengths))).tolist()
        hashes = padded
        for shift in range(1, self._n_words):
            hashes = mix_uint64(hashes[:-1]) + padded[shift:]
        return (
            hashes[start : end - self._n_words + 1]
            for start, end in zip(offsets, offsets[1:])
        )


def label_occurrences(shingles: np.ndarray) -> np.ndarray:
    """Hash each shingle with its occurrence index so that repeated shingles become distinct."""
    sorted_shingles = np.sort(shingles)
    occurrence = np.zeros(len(shingles), np.uint64)
    is_new = sorted_shingles[1:] != sorted_shingles[:-1]
    if not is_new.all():
        ranks = np.arange(len(shingles))
        counts = ranks - np.maximum.accumulate(ranks * np.append(True, is_new))
        occurrence[np.argsort(shingles, kind="stable")] = counts
    return mix_uint64(mix_uint64(shingles) + occurrence)


def compute_order_minhash(
    shingles: np.ndarray, n_sketches: int, sketch_size: int
) -> np.ndarray:
    """Return, for each random permutation, a hash of its lowest-ranked shingles in text order.

    Two texts match on a sketch only if they contain all those shingles in the same order, so the
    collision probability falls with edit distance, even when passages are only reordered.
    """
    labelled = label_occurrences(shingles)
    multipliers = mix_uint64(np.arange(1, n_sketches + 1, dtype=np.uint64)) | np.uint64(
        1
    )
    positions = np.empty((min(sketch_size, len(shingles)), n_sketches), np.int64)
    for batch in batch_slices(np.full(n_sketches, len(shingles)), _HASH_BATCH_SIZE):
        ranks = multipliers[batch, None] * labelled
        for min_positions in positions[:, batch]:
            min_positions[:] = ranks.argmin(axis=1)
            ranks[np.arange(len(ranks)), min_positions] = ~np.uint64(0)
    hashes = multipliers
    for selected in shingles[np.sort(positions, axis=0)]:
        hashes = mix_uint64(hashes) + selected
    return hashes.view(np.int64)


def _hash_words(words: list[str]) -> Iterator[list[int]]:
    return (
        [xxh3_64_intdigest(token.encode()) for token in word.lower().split()]
        for word in words
    )
