"""Word shingle sets and MinHash half-keys for tensored LSH banding.

Words are split on ASCII whitespace, with A to Z lower-cased. A text's shingle set contains its
distinct n-grams of ``shingle_size`` words, or the whole word sequence if the text is shorter.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hivegauge.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    find_equal_runs,
    flatten_bytes,
    hash_spans,
    hash_windows,
    mix64,
    lengths_to_parent_indices,
    ranges,
    find_true_runs,
)


def exact_shingles(text: bytes, shingle_size: int) -> set[tuple[bytes, ...]]:
    """Return the unhashed shingle set, which is not subject to hash collisions."""
    words = text.lower().split()
    return set(zip(*(words[shift:] for shift in range(min(shingle_size, len(words))))))


def hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's sorted, distinct 64-bit shingle hashes, and set sizes."""
    terminated = pc.binary_join_element_wise(
        pc.ascii_lower(texts.cast(pa.string())), "", "\n"
    )
    data, offsets = flatten_bytes(terminated)
    starts, ends = find_true_runs((data != 0x20) & ((data < 0x09) | (data > 0x0D)))
    n_words = np.diff(np.searchsorted(starts, offsets))

    # Zero-pad each text so that a short text still produces one full-width shingle.
    word_offsets = lengths_to_offsets(n_words + shingle_size)
    word_hashes = np.zeros(word_offsets[-1], np.uint64)
    word_hashes[ranges(word_offsets[:-1], n_words)] = hash_spans(data, starts, ends)
    n_shingles = np.maximum(n_words - shingle_size + 1, n_words > 0)
    hashes = hash_windows(word_hashes, shingle_size)[
        ranges(word_offsets[:-1], n_shingles)
    ]

    for text_hashes in np.split(hashes, lengths_to_offsets(n_shingles)[1:-1]):
        text_hashes.sort()
    text_idx = lengths_to_parent_indices(n_shingles)
    distinct_idx, _ = find_equal_runs(hashes, text_idx)
    return hashes[distinct_idx], np.bincount(
        text_idx[distinct_idx], minlength=len(texts)
    )


def half_keys(
    hashes: np.ndarray, sizes: np.ndarray, n_keys: int, rows_per_key: int
) -> np.ndarray:
    """Return a matrix of ``n_keys`` keys per set, each hashing its own ``rows_per_key`` minhashes.

    Two sets with Jaccard similarity ``s`` match on a key with probability ``s ** rows_per_key``.
    Empty sets get all-zero keys.
    """
    seeds = mix64(
        np.arange(1, n_keys * rows_per_key + 1, dtype=np.uint64) * GOLDEN_GAMMA
    )
    multipliers = seeds.astype(np.uint32) | 1
    offsets = (seeds >> 32).astype(np.uint32)
    values = hashes.astype(np.uint32)
    starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
    minhashes = [
        np.minimum.reduceat(values * a + b, starts)
        for a, b in zip(multipliers, offsets)
    ]
    mixed_hashes = mix64(np.column_stack(minhashes) ^ seeds)
    keys = np.zeros((len(sizes), n_keys), np.uint64)
    keys[sizes > 0] = mixed_hashes.reshape(-1, n_keys, rows_per_key).sum(axis=2)
    return keys.view(np.int64)
