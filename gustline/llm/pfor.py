"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Values are encoded in blocks of 128, each of which can be decoded independently. All numbers are
little-endian. A block consists of:

- a header: the block's minimum (4 bytes), then the bit width, the number of exceptions,
  and the bytes per exception value (1 byte each);
- the low ``width`` bits of each value's offset from the minimum, least significant bit first;
- for each value that exceeds the bit width, its position in the block (1 byte) and its high bits.

The last block is padded with copies of the last value.
"""

import math

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from gustline.llm.arrays import (
    bit_lengths,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)

BLOCK_SIZE = 128
DEFAULT_PERCENTILE = 90

HEADER_DTYPE = np.dtype(
    [("base", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("high_bytes", "u1")]
)


def encode(
    values: np.ndarray, percentile: float = DEFAULT_PERCENTILE
) -> tuple[np.ndarray, np.ndarray]:
    """Encode a non-empty array and return the encoded bytes and each block's byte offset.

    Each block uses the smallest bit width that fits ``percentile`` percent of its values.
    """
    blocks = np.pad(
        values.astype("<u4"), (0, -len(values) % BLOCK_SIZE), "edge"
    ).reshape(-1, BLOCK_SIZE)
    headers = np.empty(len(blocks), HEADER_DTYPE)
    headers["base"] = blocks.min(axis=1)
    blocks -= headers["base"][:, None]
    rank = max(math.ceil(BLOCK_SIZE * percentile / 100) - 1, 0)
    headers["width"] = bit_lengths(np.sort(blocks, axis=1)[:, rank])
    high_bits = blocks >> headers["width"][:, None]
    headers["exceptions"] = np.count_nonzero(high_bits, axis=1)
    headers["high_bytes"] = (bit_lengths(high_bits.max(axis=1)) + 7) // 8

    sizes = _packed_end(headers) + headers["exceptions"] * _exception_size(headers)
    starts = lengths_to_offsets(sizes)[:-1]
    data = np.zeros(sizes.sum(), np.uint8)
    _sliding_windows(data, HEADER_DTYPE.itemsize)[starts] = headers.view(
        np.uint8
    ).reshape(len(blocks), -1)
    for width, block_ids in _group_by_width(headers):
        bits = np.unpackbits(
            blocks[block_ids].view(np.uint8), bitorder="little"
        ).reshape(-1, 32)
        packed = np.packbits(bits[:, :width], bitorder="little").reshape(
            len(block_ids), -1
        )
        _sliding_windows(data, packed.shape[1])[
            starts[block_ids] + HEADER_DTYPE.itemsize
        ] = packed

    entry_blocks, entry_offsets = _exception_entries(headers, starts)
    data[entry_offsets] = positions = np.nonzero(high_bits)[1]
    for byte in range(4):
        has_byte = headers["high_bytes"][entry_blocks] > byte
        data[entry_offsets[has_byte] + 1 + byte] = (
            high_bits[entry_blocks, positions][has_byte] >> 8 * byte
        ) & 0xFF
    return data, starts


def decode(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the blocks at the byte offsets ``starts`` into a flat array of 128 values per block."""
    headers = (
        sliding_window_view(data, HEADER_DTYPE.itemsize)[starts]
        .view(HEADER_DTYPE)
        .ravel()
    )
    blocks = np.zeros((len(starts), BLOCK_SIZE), "<u4")
    for width, block_ids in _group_by_width(headers):
        packed = sliding_window_view(data, width * BLOCK_SIZE // 8)[
            starts[block_ids] + HEADER_DTYPE.itemsize
        ]
        bits = np.zeros((len(block_ids) * BLOCK_SIZE, 32), np.uint8)
        bits[:, :width] = np.unpackbits(packed, bitorder="little").reshape(-1, width)
        blocks[block_ids] = (
            np.packbits(bits, bitorder="little").view("<u4").reshape(-1, BLOCK_SIZE)
        )

    entry_blocks, entry_offsets = _exception_entries(headers, starts)
    high_bits = np.zeros(len(entry_offsets), np.uint32)
    for byte in range(4):
        has_byte = headers["high_bytes"][entry_blocks] > byte
        high_bits[has_byte] |= (
            data[entry_offsets[has_byte] + 1 + byte].astype(np.uint32) << 8 * byte
        )
    blocks[entry_blocks, data[entry_offsets]] |= (
        high_bits << headers["width"][entry_blocks]
    )
    blocks += headers["base"][:, None]
    return blocks.ravel()


def _packed_end(headers: np.ndarray) -> np.ndarray:
    return HEADER_DTYPE.itemsize + headers["width"].astype(np.int64) * (BLOCK_SIZE // 8)


def _exception_size(headers: np.ndarray) -> np.ndarray:
    return 1 + headers["high_bytes"].astype(np.int64)


def _exception_entries(
    headers: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block index and byte offset of each exception entry."""
    block_ids = parent_indices(headers["exceptions"])
    ordinals = concat_ranges(0, headers["exceptions"])
    return (
        block_ids,
        (starts + _packed_end(headers))[block_ids]
        + ordinals * _exception_size(headers)[block_ids],
    )


def _group_by_width(headers: np.ndarray) -> list[tuple[int, np.ndarray]]:
    widths = np.unique(headers["width"]).tolist()
    return [
        (width, np.flatnonzero(headers["width"] == width)) for width in widths if width
    ]


def _sliding_windows(data: np.ndarray, length: int) -> np.ndarray:
    return sliding_window_view(data, length, writeable=True)
