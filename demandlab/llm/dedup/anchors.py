"""Group sliding text windows into segments by anchor, so identical windows share an anchor.

A window is a fixed-length substring at a given offset. Its anchor (minimizer) is the minimum hash
of its shorter substrings, so it depends only on the window's content. Adjacent windows usually
share an anchor, and a run of such windows is a segment.
"""

from collections.abc import Callable, Iterator

import numpy as np
from xxhash import xxh3_64_intdigest

from demandlab.llm.tasks import batch_slices, mix_uint64

_BLOCK_WINDOWS = 1 << 16
_SEGMENT_WINDOWS = 512


def find_segments(
    data: np.ndarray, offsets: np.ndarray, window_bytes: int, anchor_bytes: int
) -> Iterator[dict[str, np.ndarray]]:
    """Assign every window of the texts delimited by ``offsets`` to exactly one segment.

    Yields a dict of columns per block: the ``text`` index, the ``start`` offset of the first window
    in that text, ``n_windows``, the ``anchor``, a ``digest`` of all bytes covered, and ``recurs``,
    set when the anchor occurs at multiple positions, so the segment may contain duplicate windows.
    """
    for batch in batch_slices(np.diff(offsets), _BLOCK_WINDOWS):
        bounds = offsets[batch.start : batch.stop + 1]
        for block_start in range(
            bounds[0], bounds[-1] - window_bytes + 1, _BLOCK_WINDOWS
        ):
            block = data[
                block_start : min(
                    bounds[-1], block_start + _BLOCK_WINDOWS + window_bytes - 1
                )
            ]
            start, n_windows, anchor, recurs = _find_anchor_runs(
                block, bounds - block_start, window_bytes, anchor_bytes
            )
            text_idx = np.searchsorted(bounds, block_start + start, "right") - 1
            in_bounds = block_start + start + window_bytes <= bounds[text_idx + 1]
            text_idx = text_idx[in_bounds]
            start = start[in_bounds]
            n_windows = n_windows[in_bounds]
            buffer, end = block.data, start + n_windows + window_bytes - 1
            spans = map(slice, start.tolist(), end.tolist())
            digests = [xxh3_64_intdigest(buffer[span]) for span in spans]
            yield {
                "text": batch.start + text_idx,
                "start": block_start + start - bounds[text_idx],
                "n_windows": n_windows,
                "anchor": anchor[in_bounds].view(np.int64),
                "digest": np.array(digests, np.uint64).view(np.int64),
                "recurs": recurs[in_bounds],
            }


def _find_anchor_runs(
    block: np.ndarray, offsets: np.ndarray, window_bytes: int, anchor_bytes: int
) -> tuple[np.ndarray, ...]:
    """Find runs of windows that share an anchor, splitting where windows cross a text boundary."""
    word_size = 8 if anchor_bytes >= 8 else 1
    words = np.ndarray(
        len(block) - word_size + 1, f"<u{word_size}", block, strides=1
    ).astype(np.uint64)
    hashes = mix_uint64(
        _widen_windows(words, word_size, anchor_bytes, lambda a, b: mix_uint64(a) + b)
    )

    # Pack each position into the low bits of its hash, so the minimum also gives the argmin.
    position_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed_hashes = (hashes & ~position_mask) | np.arange(len(hashes), dtype=np.uint64)
    minimizers = _widen_windows(
        packed_hashes, 1, window_bytes - anchor_bytes + 1, np.minimum
    )

    boundaries = np.concatenate([[0], offsets, offsets - window_bytes + 1])
    is_boundary = np.zeros(len(minimizers), bool)
    is_boundary[boundaries[(boundaries >= 0) & (boundaries < len(minimizers))]] = True
    changes = np.flatnonzero(
        is_boundary | np.append(False, minimizers[1:] != minimizers[:-1])
    )
    anchors = hashes[minimizers[changes] & position_mask]

    is_run_start = is_boundary[changes] | (anchors != np.roll(anchors, 1))
    segment_idx = (
        changes - np.maximum.accumulate(changes * is_run_start)
    ) // _SEGMENT_WINDOWS
    starts = np.flatnonzero(is_run_start | (segment_idx != np.roll(segment_idx, 1)))
    n_windows = np.diff(changes[starts], append=len(minimizers))
    return (
        changes[starts],
        n_windows,
        anchors[starts],
        np.diff(starts, append=len(changes)) > 1,
    )


def _widen_windows(
    values: np.ndarray, width: int, target_width: int, combine: Callable
) -> np.ndarray:
    """Extend sliding-window aggregates from ``width`` to ``target_width`` by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values
