"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers, in blocks of 128.

Block layout (all numbers are little-endian)::

    minimum    4 bytes   reference value, subtracted from every value to give its delta
    width      1 byte    number of low bits packed per delta
    count      1 byte    number of exceptions (deltas that exceed the width)
    size       1 byte    bytes per patch
    planes     one 16-byte bit plane of the deltas per bit of width, least significant first
    exceptions for each: a 1-byte position in the block, then its patch (the bits above the width)

The last block is padded by repeating its last value.
"""

from __future__ import annotations

import numpy as np

from wellfield.llm.kernels.arrays import lengths_to_offsets, concat_ranges

BLOCK_SIZE = 128
_BIT_PLANE_BYTES = BLOCK_SIZE // 8
_HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("count", "u1"), ("size", "u1")]
)


def encode(values: np.ndarray, percentile: float) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded bytes and the start offset of each block.

    Each block's bit width is chosen to fit ``percentile`` percent of its values.
    """
    blocks = np.pad(values, (0, -len(values) % BLOCK_SIZE), "edge").reshape(
        -1, BLOCK_SIZE
    )
    header = np.zeros(len(blocks), _HEADER_DTYPE)
    sorted_blocks = np.sort(blocks, axis=1)
    header["minimum"] = sorted_blocks[:, 0]
    blocks -= sorted_blocks[:, :1]
    percentile_idx = max(int(np.ceil(BLOCK_SIZE * percentile / 100)), 1) - 1
    header["width"] = _bit_length(
        sorted_blocks[:, percentile_idx] - sorted_blocks[:, 0]
    )
    high_bits = blocks >> header["width"][:, None]
    block_ids, positions = np.nonzero(high_bits)
    header["count"] = np.bincount(block_ids, minlength=len(blocks))
    header["size"] = (_bit_length(high_bits.max(axis=1)) + 7) // 8

    width, count, size = (
        header[name].astype(np.int64) for name in ("width", "count", "size")
    )
    offsets = lengths_to_offsets(
        _HEADER_DTYPE.itemsize + width * _BIT_PLANE_BYTES + count * (1 + size)
    )
    data = np.zeros(offsets[-1], np.uint8)
    starts = offsets[:-1]
    data[_span_indices(starts, _HEADER_DTYPE.itemsize)] = header[:, None].view(np.uint8)
    for bit in range(width.max(initial=0)):
        planes = np.packbits(blocks & (1 << bit) != 0, bitorder="little").reshape(
            -1, _BIT_PLANE_BYTES
        )
        data[_bit_plane_indices(starts[width > bit], bit)] = planes[width > bit]
    entry_offsets = _locate_exceptions(starts, header)[1]
    patches = high_bits[block_ids, positions]
    data[entry_offsets] = positions
    for byte in range(size.max(initial=0)):
        has_byte = size[block_ids] > byte
        data[entry_offsets[has_byte] + 1 + byte] = patches[has_byte] >> 8 * byte & 0xFF
    return data, starts


def decode(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the blocks at ``starts``, which may be any subset. The result includes padding."""
    header = data[_span_indices(starts, _HEADER_DTYPE.itemsize)].view(_HEADER_DTYPE)[
        :, 0
    ]
    blocks = np.zeros((len(starts), BLOCK_SIZE), np.uint32)
    for bit in reversed(range(header["width"].max(initial=0))):
        has_plane = header["width"] > bit
        planes = np.zeros((len(starts), _BIT_PLANE_BYTES), np.uint8)
        planes[has_plane] = data[_bit_plane_indices(starts[has_plane], bit)]
        blocks <<= 1
        blocks |= np.unpackbits(planes, bitorder="little").reshape(blocks.shape)
    block_ids, entry_offsets = _locate_exceptions(starts, header)
    patches = np.zeros(len(block_ids), np.uint32)
    for byte in range(header["size"].max(initial=0)):
        has_byte = header["size"][block_ids] > byte
        patches[has_byte] |= (
            data[entry_offsets[has_byte] + 1 + byte].astype(np.uint32) << 8 * byte
        )
    blocks[block_ids, data[entry_offsets]] |= patches << header["width"][block_ids]
    return (blocks + header["minimum"][:, None]).ravel()


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1]


def _span_indices(starts: np.ndarray, length: int) -> np.ndarray:
    return starts[:, None] + np.arange(length)


def _bit_plane_indices(starts: np.ndarray, bit: int) -> np.ndarray:
    return _span_indices(
        starts + _HEADER_DTYPE.itemsize + bit * _BIT_PLANE_BYTES, _BIT_PLANE_BYTES
    )


def _locate_exceptions(
    starts: np.ndarray, header: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block index and byte offset of each exception entry."""
    block_ids = np.repeat(np.arange(len(starts)), header["count"])
    entry_idx = concat_ranges(np.zeros(len(starts), np.int64), header["count"])
    section_starts = (
        starts
        + _HEADER_DTYPE.itemsize
        + header["width"].astype(np.int64) * _BIT_PLANE_BYTES
    )
    return block_ids, section_starts[block_ids] + entry_idx * (
        1 + header["size"][block_ids]
    )
