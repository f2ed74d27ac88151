"""Patched frame-of-reference (PFOR) compression for unsigned 32-bit integers.

See Zukowski et al., "Super-Scalar RAM-CPU Cache Compression" (2006). Each 128-value block contains:

1. a header: the block minimum, bit width, exception count and bytes per exception;
2. the low ``width`` bits of each value's offset from the minimum, as 16-byte bit planes;
3. the positions of the exceptions (values that need more than ``width`` bits), one byte each;
4. the remaining high bits of each exception, little-endian.
"""

from __future__ import annotations

import math

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from offerlens.llm.arrays import lengths_to_offsets, row_indices, concat_ranges

BLOCK_SIZE = 128
PLANE_BYTES = BLOCK_SIZE // 8
HEADER_DTYPE = np.dtype(
    [("base", "<u4"), ("width", "u1"), ("n_exceptions", "u1"), ("high_bytes", "u1")]
)
# Exceptions save at least one bit plane, which outweighs the cost of six two-byte exceptions.
WIDTH_PERCENTILE = 95


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]


def _section_sizes(headers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each block's exception section offset, exception count and high bytes per exception."""
    width, n_exceptions, n_high_bytes = (
        headers[name].astype(np.int64) for name in HEADER_DTYPE.names[1:]
    )
    return HEADER_DTYPE.itemsize + PLANE_BYTES * width, n_exceptions, n_high_bytes


def encode_blocks(
    values: np.ndarray, percentile: float = WIDTH_PERCENTILE
) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded bytes and block sizes. The final block is padded with the last value."""
    blocks = np.pad(
        values.astype("<u4"), (0, -len(values) % BLOCK_SIZE), "edge"
    ).reshape(-1, BLOCK_SIZE)
    sorted_blocks = np.sort(blocks, axis=1)
    headers = np.zeros(len(blocks), HEADER_DTYPE)
    headers["base"] = base = sorted_blocks[:, 0]
    headers["width"] = _bit_length(
        sorted_blocks[:, math.ceil(BLOCK_SIZE * percentile / 100) - 1] - base
    )
    headers["high_bytes"] = (
        _bit_length(sorted_blocks[:, -1] - base) - headers["width"] + 7
    ) // 8

    blocks -= base[:, None]
    high_bits = blocks >> headers["width"].astype(np.uint32)[:, None]
    block_idx, position = np.divmod(np.flatnonzero(high_bits != 0), BLOCK_SIZE)
    headers["n_exceptions"] = np.bincount(block_idx, minlength=len(blocks))

    packed_bytes, n_exceptions, n_high_bytes = _section_sizes(headers)
    offsets = lengths_to_offsets(packed_bytes + n_exceptions * (1 + n_high_bytes))
    data = np.zeros(offsets[-1], np.uint8)
    starts = offsets[:-1]
    data[starts[:, None] + np.arange(HEADER_DTYPE.itemsize)] = headers[:, None].view(
        np.uint8
    )
    planes = sliding_window_view(data, min(PLANE_BYTES, len(data)), writeable=True)
    for bit in range(headers["width"].max()):
        has_plane = headers["width"] > bit
        plane = np.packbits(blocks & (1 << bit) != 0, bitorder="little").reshape(
            -1, PLANE_BYTES
        )
        planes[starts[has_plane] + HEADER_DTYPE.itemsize + PLANE_BYTES * bit] = plane[
            has_plane
        ]
    data[concat_ranges(starts + packed_bytes, n_exceptions)] = position
    high_bytes = high_bits[block_idx, position].astype("<u4")[:, None].view(np.uint8)
    byte_mask = np.arange(4) < n_high_bytes[block_idx, None]
    data[
        concat_ranges(starts + packed_bytes + n_exceptions, n_exceptions * n_high_bytes)
    ] = high_bytes[byte_mask]
    return data, np.diff(offsets)


def decode_blocks(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the blocks at byte offsets ``starts`` in ``data`` into a flat array of values."""
    headers = data[starts[:, None] + np.arange(HEADER_DTYPE.itemsize)].view(
        HEADER_DTYPE
    )[:, 0]
    blocks = np.zeros((len(starts), BLOCK_SIZE), np.uint32)
    planes = sliding_window_view(data, min(PLANE_BYTES, len(data)))
    for bit in reversed(range(headers["width"].max(initial=0))):
        has_plane = headers["width"] > bit
        plane = np.zeros((len(starts), PLANE_BYTES), np.uint8)
        plane[has_plane] = planes[
            starts[has_plane] + HEADER_DTYPE.itemsize + PLANE_BYTES * bit
        ]
        blocks <<= 1
        blocks |= np.unpackbits(plane, bitorder="little").reshape(-1, BLOCK_SIZE)

    packed_bytes, n_exceptions, n_high_bytes = _section_sizes(headers)
    block_idx = row_indices(n_exceptions)
    position = data[concat_ranges(starts + packed_bytes, n_exceptions)]
    high_bytes = np.zeros((len(block_idx), 4), np.uint8)
    byte_mask = np.arange(4) < n_high_bytes[block_idx, None]
    high_bytes[byte_mask] = data[
        concat_ranges(starts + packed_bytes + n_exceptions, n_exceptions * n_high_bytes)
    ]
    blocks[block_idx, position] |= (
        high_bytes.view("<u4")[:, 0] << headers["width"][block_idx]
    )
    blocks += headers["base"][:, None]
    return blocks.ravel()
