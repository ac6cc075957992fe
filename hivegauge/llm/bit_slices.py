"""Bit-sliced index over integer vectors with top-k inner product search.

Based on Rinfret, O'Neil and O'Neil, "Bit-sliced index arithmetic" (2001). A *slice* is a bitmap
holding one bit of one attribute for every row. Adding bitmaps with AND and XOR computes the score
slices for all rows at once, and the top rows are selected by scanning from the most significant
slice down. Bitmaps are arrays of 64-bit words; query-dependent bitmaps have one row per query.
"""

from collections import defaultdict
from typing import NamedTuple

import numpy as np

_ONES = ~np.uint64(0)


class BitSlicedIndex(NamedTuple):
    """Rows stored as offsets from each attribute's ``minimum`` in ``slices[attribute, bit, word]``."""

    n_rows: int
    minimum: np.ndarray
    slices: np.ndarray


def build_index(vectors: np.ndarray) -> BitSlicedIndex:
    """Build an index from a matrix of 64-bit integers with at least one row."""
    minimum = vectors.min(axis=0)
    offsets = np.ascontiguousarray((vectors - minimum).T)
    n_bits = max(1, int(offsets.max(initial=0)).bit_length())
    slices = [_pack_bitmaps(offsets & (1 << bit) != 0) for bit in range(n_bits)]
    return BitSlicedIndex(len(vectors), minimum, np.stack(slices, axis=1))


def find_top_k_rows(
    index: BitSlicedIndex, queries: np.ndarray, allowed_mask: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query indices, row indices and scores of the top ``k`` rows for each query.

    ``allowed_mask`` marks the eligible rows for each query. Ties are broken by lowest row index.
    """
    score_slices = _weighted_sum(index, queries)
    candidates = _pack_bitmaps(allowed_mask)
    selected = np.zeros_like(candidates)
    for score_slice in reversed(score_slices):
        higher = candidates & score_slice
        within_k = _popcount(selected | higher) <= k
        selected |= higher * within_k
        candidates = np.where(within_k, candidates & ~score_slice, higher)

    # The remaining candidates are all tied at the cutoff score.
    tied = _unpack_bitmaps(candidates, index.n_rows)
    wins_tiebreak = np.cumsum(tied, axis=1, dtype=np.int32) <= k - _popcount(selected)
    query_idx, row_idx = np.nonzero(
        _unpack_bitmaps(selected, index.n_rows) | (tied & wins_tiebreak)
    )

    # Intermediate sums may overflow, but any score that fits in 64 bits is still exact.
    max_offset = (1 << index.slices.shape[1]) - 1
    scores = (
        queries @ index.minimum + np.minimum(queries, 0).sum(axis=1) * max_offset
    )[query_idx]
    for bit, score_slice in enumerate(score_slices[:64]):
        scores += (
            score_slice.view(np.int64)[query_idx, row_idx // 64] >> (row_idx % 64) & 1
        ) << bit
    return query_idx, row_idx, scores


def _weighted_sum(index: BitSlicedIndex, queries: np.ndarray) -> list[np.ndarray]:
    """Return the score slices, lowest bit first, offset per query to keep scores non-negative.

    Weights are applied by shift-and-add. Negative weights use the complement of the slices.
    """
    total = _CarrySaveSum(np.zeros((len(queries), index.slices.shape[2]), np.uint64))
    for slices, weights in zip(index.slices, queries.T[:, :, None]):
        signed_slices = slices[:, None] ^ (weights < 0) * _ONES
        magnitudes = np.abs(weights)
        for shift in range(int(magnitudes.max()).bit_length()):
            for bit, bitmap in enumerate(
                signed_slices & (magnitudes & (1 << shift) != 0) * _ONES
            ):
                total.add(bitmap, bit + shift)
    return total.slices()


class _CarrySaveSum:
    """Carry-save accumulator. Buffers up to two bitmaps per bit, so an add costs one full adder."""

    def __init__(self, zero: np.ndarray):
        self._zero = zero
        self._waiting: dict[int, list[np.ndarray]] = defaultdict(list)

    def add(self, bitmap: np.ndarray, bit: int) -> None:
        while len(self._waiting[bit]) == 2:
            first, second = self._waiting[bit]
            partial_sum = first ^ second
            self._waiting[bit] = [partial_sum ^ bitmap]
            bitmap = (first & second) | (partial_sum & bitmap)
            bit = bit + 1
        self._waiting[bit].append(bitmap)

    def slices(self) -> list[np.ndarray]:
        result = []
        while self._waiting:
            bit = len(result)
            if len(self._waiting[bit]) == 2:
                self.add(self._zero, bit)
            result.append(next(iter(self._waiting.pop(bit)), self._zero))
        return result


def _pack_bitmaps(mask: np.ndarray) -> np.ndarray:
    padded = np.pad(mask, ((0, 0), (0, -mask.shape[1] % 64)))
    return np.packbits(padded, axis=1, bitorder="little").view("<u8")


def _unpack_bitmaps(bitmaps: np.ndarray, n_rows: int) -> np.ndarray:
    return np.unpackbits(
        bitmaps.view(np.uint8), axis=1, count=n_rows, bitorder="little"
    ).view(bool)


def _popcount(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, keepdims=True, dtype=np.int64)
