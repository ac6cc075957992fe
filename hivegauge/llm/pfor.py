"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers.

Based on Zukowski et al., "Super-scalar RAM-CPU cache compression" (2006). Each block of 128 values
has its minimum subtracted and is bit-packed at the width that fits a given percentile of them.
The few larger values are exceptions, whose high bits are stored with their positions. An index
records each block's offset in every section, so any range of blocks can be decoded independently.

A block of width ``w`` is stored as ``w`` bit planes of 16 bytes, least significant first, where bit
``i`` of each plane belongs to value ``i``. This lets NumPy pack blocks of all widths at once.
"""

from typing import NamedTuple

import numpy as np

from hivegauge.llm.arrays import lengths_to_offsets, lengths_to_parent_indices

BLOCK_SIZE = 128
PLANE_BYTES = BLOCK_SIZE // 8

# One entry per block, plus a sentinel entry with the end offset of each section.
INDEX_ENTRY = np.dtype([("minimum", "<u4"), ("plane", "<u4"), ("exception", "<u4")])


class EncodedBlocks(NamedTuple):
    """The index entries and slices of the three data sections for a contiguous range of blocks."""

    index: np.ndarray
    planes: np.ndarray
    exception_places: np.ndarray
    exception_highs: np.ndarray


def encode(values: np.ndarray, percentile: float = 95) -> EncodedBlocks:
    """Encode a non-empty array, padding the last block by repeating the last value."""
    blocks = np.pad(
        values.astype("<u4"), (0, -len(values) % BLOCK_SIZE), "edge"
    ).reshape(-1, BLOCK_SIZE)
    minimum = blocks.min(axis=1)
    blocks -= minimum[:, None]
    rank = max(int(np.ceil(BLOCK_SIZE * percentile / 100)) - 1, 0)
    widths = np.frexp(np.sort(blocks, axis=1)[:, rank])[1].astype(np.uint32)

    planes = np.empty((len(blocks), widths.max(), PLANE_BYTES), np.uint8)
    for bit in range(widths.max()):
        planes[:, bit] = np.packbits(
            blocks & (1 << bit) != 0, axis=1, bitorder="little"
        )
    high_bits = blocks >> widths[:, None]
    block_indices, positions = np.nonzero(high_bits)
    high_bits = high_bits[block_indices, positions]

    index = np.zeros(len(blocks) + 1, INDEX_ENTRY)
    index["minimum"][:-1] = minimum
    index["plane"] = lengths_to_offsets(widths)
    index["exception"] = lengths_to_offsets(
        np.bincount(block_indices, minlength=len(blocks))
    )
    return EncodedBlocks(
        index,
        planes[np.arange(widths.max()) < widths[:, None]].ravel(),
        positions.astype(np.uint8),
        high_bits.astype(
            np.min_scalar_type(high_bits.max(initial=0)).newbyteorder("<")
        ),
    )


def decode(encoded: EncodedBlocks) -> np.ndarray:
    """Decode all values in the blocks, including any padding in the last block."""
    index = encoded.index
    widths = np.diff(index["plane"])
    plane_offsets = index["plane"][:-1] - index["plane"][0]
    planes = encoded.planes.reshape(-1, PLANE_BYTES)
    blocks = np.zeros((len(widths), BLOCK_SIZE), "<u4")
    for bit in reversed(range(widths.max(initial=0))):
        plane = np.zeros((len(widths), PLANE_BYTES), np.uint8)
        plane[widths > bit] = planes[plane_offsets[widths > bit] + bit]
        blocks <<= 1
        blocks |= np.unpackbits(plane, axis=1, bitorder="little")
    block_indices = lengths_to_parent_indices(np.diff(index["exception"]))
    blocks[block_indices, encoded.exception_places] |= (
        encoded.exception_highs << widths[block_indices]
    )
    blocks += index["minimum"][:-1, None]
    return blocks.ravel()
