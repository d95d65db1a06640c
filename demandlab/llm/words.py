"""Word-level text encoding, with a cache to avoid re-encoding repeated words."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from demandlab.llm.tasks import BATCH_BYTES, to_binary_array, flatten_text_bytes

VISIBLE_BYTES = range(0x21, 0x100)
_WORDS_PER_CALL = 8192

# Lookup table of the last two UTF-8 bytes of every non-ASCII whitespace character.
_ENDS_SPACE = np.zeros((256, 256), bool)
for _space in filter(str.isspace, map(chr, range(0x80, 0x3001))):
    _ENDS_SPACE[tuple(_space.encode()[-2:])] = True


class Sequences(NamedTuple):
    """A ragged array in which sequence ``i`` is ``values[borders[i] : borders[i + 1]]``."""

    values: np.ndarray
    borders: np.ndarray

    def lengths(self) -> np.ndarray:
        """Return the length of each sequence."""
        return np.diff(self.borders)

    def each(self) -> Iterator[np.ndarray]:
        """Iterate over the sequences."""
        return (
            self.values[start:end] for start, end in pairwise(self.borders.tolist())
        )

    def ended_by(self, value: int) -> "Sequences":
        """Return a copy with ``value`` appended to every sequence."""
        values = np.insert(self.values, self.borders[1:], value)
        return Sequences(values, self.borders + np.arange(len(self.borders)))


def build_split_table(before: Iterable[int], after: Iterable[int]) -> np.ndarray:
    """Build a lookup table allowing a split between any byte in ``before`` and any in ``after``."""
    table = np.zeros((256, 256), bool)
    table[np.ix_(list(before), list(after))] = True
    return table


class WordCache:
    """Splits texts into words and concatenates their cached ``encode_words`` results.

    ``split_table`` marks the byte pairs between which a word may end. Splitting never occurs right
    after whitespace and drops no bytes. The ``max_words`` most frequently used words are cached
    across calls. Every call scans the whole cache, so pass texts in large batches.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], Iterable[Sequence[int]]],
        split_table: np.ndarray,
        value_type: pa.DataType,
        max_words: int,
    ):
        self._encode_words = encode_words
        self._cuts = split_table
        self._max_words = max_words
        self._words = pa.array([], pa.large_binary())
        self._numbers = pa.array([], pa.large_list(value_type))
        self._uses = np.zeros(0, np.int64)

    def encode(self, texts: pa.Array) -> Sequences:
        """Return one encoded sequence per text. Long texts are processed in windows."""
        data, text_offsets = flatten_text_bytes(texts)
        parts = [self._numbers[:0].flatten().to_numpy()]
        ends = np.zeros_like(text_offsets)
        last_split = n_values = 0
        for start in range(0, len(data), BATCH_BYTES):
            in_window = slice(
                *np.searchsorted(text_offsets, [start, start + BATCH_BYTES], "right")
            )
            splits = np.append(
                last_split, self._find_cuts(data, start, text_offsets[in_window])
            )
            encodings = self._look_up(to_binary_array(data, splits))
            offsets = encodings.offsets.to_numpy()
            ends[in_window] = (
                n_values + offsets[np.searchsorted(splits, text_offsets[in_window])]
            )
            parts.append(encodings.flatten().to_numpy())
            last_split = splits[-1]
            n_values = n_values + offsets[-1]
        return Sequences(np.concatenate(parts), ends)

    def _find_cuts(
        self, data: np.ndarray, start: int, text_ends: np.ndarray
    ) -> np.ndarray:
        window = data[start : start + BATCH_BYTES + 1]
        is_split = np.append(self._cuts[window[:-1], window[1:]], False)
        non_ascii = np.flatnonzero(is_split & (window >= 0x80))
        is_split[non_ascii] = ~_ENDS_SPACE[
            data[start + non_ascii - 1], window[non_ascii]
        ]
        is_split[text_ends - start - 1] = True
        return np.flatnonzero(is_split) + (start + 1)

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return each word's encoding, deduplicating in a small local hash table first for speed."""
        local = words.dictionary_encode()
        n_cached = len(self._words)
        merged = pa.concat_arrays([self._words, local.dictionary]).dictionary_encode()
        self._words, cache_indices = (
            merged.dictionary,
            merged.indices[n_cached:].to_numpy(),
        )
        encodings = [self._numbers]
        for start in range(n_cached, len(self._words), _WORDS_PER_CALL):
            uncached = self._words[start : start + _WORDS_PER_CALL].cast(
                pa.large_string()
            )
            encoded = self._encode_words(
                uncached.to_numpy(zero_copy_only=False).tolist()
            )
            encodings.append(pa.array(list(encoded), self._numbers.type))
        self._numbers = pa.concat_arrays(encodings)
        result = self._numbers.take(cache_indices).take(local.indices)

        self._uses = np.pad(self._uses, (0, len(self._words) - n_cached))
        self._uses[cache_indices] += 1
        if len(self._words) > self._max_words:
            most_used = np.sort(
                np.argsort(self._uses, kind="stable")[-self._max_words :]
            )
            self._words, self._numbers = self._words.take(
                most_used
            ), self._numbers.take(most_used)
            self._uses = self._uses[most_used]
        return result
