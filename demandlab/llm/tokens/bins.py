"""In-memory bin packing: a best-fit heuristic and a lower bound on the optimal bin count."""

from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np

_MAX_STEPS = 32
_MAX_THRESHOLDS = 256


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Assign items, largest first, to the fullest bin that fits; return each item's bin index."""
    assignments = np.empty(len(sizes), np.int64)
    n_bins = 0
    free_spaces = []
    bins_by_free_space = defaultdict(list)
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        best_fit = bisect_left(free_spaces, size)
        if best_fit == len(free_spaces):
            free_space = capacity
            bin_id = n_bins
            n_bins = n_bins + 1
        else:
            free_space = free_spaces[best_fit]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[best_fit]
        assignments[item] = bin_id
        if not bins_by_free_space[free_space - size]:
            insort(free_spaces, free_space - size)
        bins_by_free_space[free_space - size].append(bin_id)
    return assignments


def lower_bound(sizes: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins required by any packing.

    A dual-feasible function transforms sizes so that items that fit in a bin together still do,
    so the transformed total gives a bound. Returns the best bound from three families: Martello and
    Toth (1990), Fekete and Schepers (2001), and Carlier, Clautiaux and Moukrim (2007).
    """
    size, counts = np.unique(sizes, return_counts=True)

    def get_bound(mapped_sizes: np.ndarray, mapped_capacity: np.ndarray | int) -> int:
        return int(np.max(-(-(mapped_sizes @ counts) // np.ravel(mapped_capacity))))

    small_sizes = size[2 * size <= capacity]
    cutoffs = np.append(1, small_sizes[:: 1 + len(small_sizes) // _MAX_THRESHOLDS])[
        :, None
    ]
    mt_sizes = np.where(
        size > capacity - cutoffs, capacity, np.where(size < cutoffs, 0, size)
    )

    steps = np.arange(1, _MAX_STEPS + 1)[:, None]
    quotient, remainder = np.divmod(size * (steps + 1), capacity)
    fs_sizes = np.where(remainder == 0, size * steps, quotient * capacity)

    slots = capacity // cutoffs
    ccm_sizes = np.select(
        [2 * size < capacity, 2 * size > capacity],
        [2 * (size // cutoffs), 2 * (slots - (capacity - size) // cutoffs)],
        slots,
    )
    return max(
        get_bound(mt_sizes, capacity),
        get_bound(fs_sizes, steps * capacity),
        get_bound(ccm_sizes, 2 * slots),
    )
