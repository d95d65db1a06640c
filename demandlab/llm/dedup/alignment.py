"""Banded edit distance for long sequences, computed only near the diagonal."""

import numpy as np

_INITIAL_BAND_WIDTH = 32
_BLOCK_COLUMNS = 128


def is_within_edit_distance(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> bool:
    """Check whether the exact Levenshtein distance is at most ``max_distance``.

    A narrow band can only overestimate the distance, so it is enough to accept most similar pairs.
    Otherwise the band widens until it covers every alignment within ``max_distance``.
    """
    max_band = (max_distance - abs(len(left) - len(right))) // 2
    if max_band < 0:
        return False
    band = min(_INITIAL_BAND_WIDTH, max_band)
    while banded_edit_distance(left, right, band) > max_distance:
        if band == max_band:
            return False
        band = min(16 * band, max_band)
    return True


def banded_edit_distance(left: np.ndarray, right: np.ndarray, band: int) -> int:
    """Return an upper bound on the distance, exact if an optimal alignment stays within ``band``.

    Applies Myers' (1999) bit-parallel recurrence to rows ``low`` to ``high``, which slide down with
    the band. Bit ``i`` of ``vp`` or ``vn`` marks a vertical delta of +1 or -1 from row ``low + i``
    to the next, and ``top_score`` is the current column's value in row ``low``.
    """
    rows, columns = sorted((left, right), key=len, reverse=True)
    low = high = top_score = vp = vn = 0
    for start in range(0, len(columns), _BLOCK_COLUMNS):
        block = columns[start : start + _BLOCK_COLUMNS]
        new_low = max(0, start - band)
        new_high = min(len(rows), start + len(block) + len(rows) - len(columns) + band)
        vp |= _low_bit_mask(new_high - high) << (high - low)
        dropped_mask = _low_bit_mask(new_low - low)
        top_score += (
            (vp & dropped_mask).bit_count()
            - (vn & dropped_mask).bit_count()
            + len(block)
        )
        vp = vp >> (new_low - low)
        vn = vn >> (new_low - low)
        low = new_low
        high = new_high
        band_mask = _low_bit_mask(new_high - new_low)

        matches = np.packbits(
            block[:, None] == rows[low:high], axis=1, bitorder="little"
        )
        for match_bytes in matches.view(f"V{matches.shape[1]}").ravel().tolist():
            match_mask = int.from_bytes(match_bytes, "little")
            diagonal_zero = (((match_mask & vp) + vp) ^ vp) | match_mask | vn
            hp = (vn | ~(diagonal_zero | vp)) << 1 | 1
            vn = hp & diagonal_zero & band_mask
            vp = ((vp & diagonal_zero) << 1 | ~(diagonal_zero | hp)) & band_mask
    return top_score + vp.bit_count() - vn.bit_count() + len(rows) - high


def _low_bit_mask(n_bits: int) -> int:
    return (1 << n_bits) - 1
