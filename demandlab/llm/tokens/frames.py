"""Length-delimited frames with masked CRC-32C checksums, in the TFRecord file format.

A frame is the payload's length (8 bytes), the checksum of that length (4), the payload, and the
checksum of the payload (4). All numbers are little-endian.
"""

import struct
from collections.abc import Sequence

import numpy as np

from demandlab.llm.tasks import positions_within_groups

HEADER_BYTES = 12
FOOTER_BYTES = 4

_CRC32C_POLYNOMIAL = 0x82F63B78
_CRC_MASK_DELTA = 0xA282EAD8
_LANE_BYTES = 64

_CRC_TABLE = np.arange(256, dtype=np.uint32)
for _ in range(8):
    _CRC_TABLE = (_CRC_TABLE >> 1) ^ (_CRC_TABLE & 1) * np.uint32(_CRC32C_POLYNOMIAL)


class CorruptRecordError(ValueError):
    """Raised when a record is truncated or fails an integrity check."""


def encode_frames(payloads: Sequence[bytes]) -> list[bytes]:
    """Wrap each payload in a frame with its length and checksums."""
    lengths = [len(payload).to_bytes(8, "little") for payload in payloads]
    checksums = zip(masked_crc32c(lengths).tolist(), masked_crc32c(payloads).tolist())
    return [
        struct.pack("<QI", len(payload), length_crc)
        + payload
        + struct.pack("<I", payload_crc)
        for payload, (length_crc, payload_crc) in zip(payloads, checksums)
    ]


def decode_frames(frames: Sequence[bytes], source: str) -> list[bytes]:
    """Validate each frame's length and checksums, and return the payloads."""
    payloads = [frame[HEADER_BYTES:-FOOTER_BYTES] for frame in frames]
    if encode_frames(payloads) != list(frames):
        raise CorruptRecordError(
            f"A record of {source} does not match its length or checksum"
        )
    return payloads


def masked_crc32c(messages: Sequence[bytes]) -> np.ndarray:
    """Compute CRCs, masked (rotated and offset) to stay effective on data with embedded CRCs."""
    checksums = crc32c(messages)
    return ((checksums >> 15) | (checksums << 17)) + np.uint32(_CRC_MASK_DELTA)


def crc32c(messages: Sequence[bytes]) -> np.ndarray:
    """Compute the CRC-32C (Castagnoli) checksums of a batch of messages.

    The raw CRC is linear and ignores leading zeros, which allows vectorization. Messages are
    left-padded to a whole number of lanes and all lane CRCs are computed together. Each is then
    zero-extended to the end of its message, and the results are combined with XOR.
    """
    sizes = np.array([len(message) for message in messages], np.int64)
    n_lanes = sizes // _LANE_BYTES + 1
    widths = (n_lanes * _LANE_BYTES).tolist()
    padded = b"".join(
        message.rjust(width, b"\0") for message, width in zip(messages, widths)
    )
    lane_crcs = np.zeros(n_lanes.sum(), np.uint32)
    for column in np.frombuffer(padded, np.uint8).reshape(-1, _LANE_BYTES).T.copy():
        lane_crcs = _CRC_TABLE.take(lane_crcs.astype(np.uint8) ^ column) ^ (
            lane_crcs >> 8
        )
    lanes_after = np.repeat(n_lanes - 1, n_lanes) - positions_within_groups(n_lanes)
    extended = _extend_crc_with_zeros(lane_crcs, lanes_after * _LANE_BYTES)
    initial = _extend_crc_with_zeros(np.full(len(sizes), 0xFFFFFFFF, np.uint32), sizes)
    return ~(initial ^ np.bitwise_xor.reduceat(extended, np.cumsum(n_lanes) - n_lanes))


def _extend_crc_with_zeros(crcs: np.ndarray, n_zeros: np.ndarray) -> np.ndarray:
    """Advance each CRC by its ``n_zeros`` zero bytes, by repeatedly squaring the one-byte step."""

    def apply_step(step: np.ndarray, values: np.ndarray) -> np.ndarray:
        parts = [
            table.take((values >> 8 * i).astype(np.uint8))
            for i, table in enumerate(step)
        ]
        return np.bitwise_xor.reduce(parts)

    all_bytes = np.arange(256, dtype=np.uint32)
    step, crcs = (
        np.stack([_CRC_TABLE, all_bytes, all_bytes << 8, all_bytes << 16]),
        crcs.copy(),
    )
    for bit in range(int(n_zeros.max(initial=0)).bit_length()):
        active = np.flatnonzero(n_zeros >> bit & 1)
        crcs[active] = apply_step(step, crcs[active])
        step = apply_step(step, step)
    return crcs
