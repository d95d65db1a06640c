"""Suffix arrays and longest previous factor (LPF) arrays for a bounded chunk of text."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view


def sort_suffixes(
    data: np.ndarray, positions: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``positions`` by their first ``depth`` bytes.

    Each suffix must be at least ``depth`` bytes long. Returns the suffix array, as indices into
    ``positions``, and the longest common prefix (LCP) length of each entry and its predecessor.
    """
    prefixes = sliding_window_view(data, depth)[positions]
    keys = pa.Array.from_buffers(
        pa.binary(depth), len(prefixes), [None, pa.py_buffer(prefixes)]
    )
    suffix_array = pc.array_sort_indices(keys).to_numpy().astype(np.int64)
    prefixes = prefixes[suffix_array]
    mismatches = prefixes[1:] != prefixes[:-1]
    return suffix_array, np.append(
        0, np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), depth)
    )


def longest_previous_factors(suffix_array: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return the length of each suffix's longest prefix that also starts at an earlier position.

    Among all earlier positions, the best match is one of the two nearest in suffix order: the
    previous or the next smaller value in the suffix array (Crochemore and Ilie, 2008).
    """
    prev_lcp = _match_previous_smaller(suffix_array, lcp)
    next_lcp = _match_previous_smaller(suffix_array[::-1], np.append(0, lcp[:0:-1]))[
        ::-1
    ]
    factors = np.empty_like(lcp)
    factors[suffix_array] = np.maximum(prev_lcp, next_lcp)
    return factors


def longest_next_factors(suffix_array: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return the length of each suffix's longest prefix that also starts at a later position."""
    return longest_previous_factors(len(suffix_array) - 1 - suffix_array, lcp)[::-1]


def _match_previous_smaller(suffix_array: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return each entry's LCP length with the previous smaller entry of the suffix array.

    Uses pointer jumping to skip larger entries, stopping early once the match length is zero.
    """
    pointer = np.arange(-1, len(suffix_array) - 1)
    match_length = lcp.copy()
    active = np.arange(len(suffix_array))
    while len(
        active := active[
            (match_length[active] > 0)
            & (suffix_array[pointer[active]] > suffix_array[active])
        ]
    ):
        skipped = pointer[active]
        match_length[active], pointer[active] = (
            np.minimum(match_length[active], match_length[skipped]),
            pointer[skipped],
        )
    return match_length
