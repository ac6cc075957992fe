"""Find candidate duplicate text windows and route them to buckets for comparison.

A window's *anchor* is its minimizer: the minimum hash of its half-length substrings. See Roberts
et al., "Reducing storage requirements for biological sequence comparison" (2004). Identical windows
have the same anchor, so a window whose anchor occurs in no other document is not a duplicate, and
partitioning by anchor co-locates all copies of a window. Each anchor's bucket is derived from the
hash of one location where it occurs (the ``home`` column). Adjacent anchors in a duplicated passage
share that location, so the passage is shuffled as one contiguous span. Hash collisions add work but
do not affect correctness.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hivegauge.llm.arrays import (
    GOLDEN_GAMMA,
    find_equal_runs,
    build_list_array,
    mix64,
    ranges,
)

ANCHOR_COUNTS_SCHEMA = "block int, shard int, anchor array<int>, home array<int>, n array<int>, shared array<boolean>"
ROUTES_SCHEMA = "block int, shard int, anchor array<int>, bucket array<int>"

# Sentinel for hot anchors, which are too frequent to route to a single bucket.
HOT_BUCKET = -1

_HOME_BYTES = 1024
_CHUNK_WINDOWS = 1 << 15


class Runs(NamedTuple):
    """Runs of consecutive windows that share the same anchor or bucket."""

    start: np.ndarray
    count: np.ndarray
    value: np.ndarray


@dataclass(frozen=True)
class Router:
    """Routes windows in three stages: per text block, per anchor shard, then per block again."""

    window: int
    n_shards: int
    n_buckets: int
    hot_count: int

    def census(self, block_id: int, data: np.ndarray, offsets: np.ndarray) -> pa.Table:
        """Pre-aggregate a block's anchors so that even hot anchors are shuffled once per block."""
        runs = self._anchor_runs(data, offsets)
        doc_indices = np.searchsorted(offsets, runs.start, "right") - 1
        segment_starts = runs.start - (runs.start - offsets[doc_indices]) % _HOME_BYTES
        location_hashes = (
            mix64(((block_id << 32) + segment_starts).view(np.uint64)) >> 33
        ).astype(np.int32)
        order = np.argsort(runs.value)
        group_starts, counts = find_equal_runs(runs.value[order])
        anchors = runs.value[order[group_starts]]
        doc_indices = doc_indices[order]
        return _group_into_lists(
            {"block": np.full(len(anchors), block_id), "shard": anchors >> 32},
            anchor=anchors.astype(np.int32),
            home=np.minimum.reduceat(location_hashes[order], group_starts),
            n=counts.astype(np.int32),
            shared=np.minimum.reduceat(doc_indices, group_starts)
            < np.maximum.reduceat(doc_indices, group_starts),
        )

    def routes(self, anchor_counts: pa.Table) -> pa.Table:
        """Assign buckets to a shard's anchors that occur in several documents, grouped by block."""
        entries = _flatten_lists(anchor_counts)
        order = np.argsort(entries["anchor"])
        group_starts, n_blocks = find_equal_runs(entries["anchor"][order])
        is_shared = (n_blocks > 1) | entries["shared"][order[group_starts]]
        buckets = (
            np.minimum.reduceat(entries["home"][order], group_starts) % self.n_buckets
        )
        buckets[
            np.add.reduceat(entries["n"][order], group_starts, dtype=np.int64)
            > self.hot_count
        ] = HOT_BUCKET
        shared_indices = order[np.repeat(is_shared, n_blocks)]
        input_order = np.argsort(shared_indices)
        return _group_into_lists(
            {
                name: entries[name][shared_indices[input_order]]
                for name in ("block", "shard")
            },
            anchor=entries["anchor"][shared_indices[input_order]],
            bucket=np.repeat(buckets[is_shared], n_blocks[is_shared])[input_order],
        )

    def stretches(
        self, data: np.ndarray, offsets: np.ndarray, routes: pa.Table
    ) -> Runs:
        """Return a block's maximal runs of same-bucket windows. ``routes`` must be non-empty."""
        flat_routes = _flatten_lists(routes)
        runs = self._anchor_runs(data, offsets)
        routed_anchors = (flat_routes["shard"].astype(np.int64) << 32) | flat_routes[
            "anchor"
        ].view(np.uint32)
        route_indices = (
            pc.index_in(runs.value, value_set=pa.array(routed_anchors))
            .fill_null(-1)
            .to_numpy()
        )
        starts = runs.start[route_indices >= 0]
        counts = runs.count[route_indices >= 0]
        buckets = flat_routes["bucket"][route_indices[route_indices >= 0]]
        windows_skipped = starts + counts - np.cumsum(counts)
        group_starts, _ = find_equal_runs(buckets, windows_skipped)
        return Runs(
            starts[group_starts],
            np.add.reduceat(counts, group_starts),
            buckets[group_starts],
        )

    def own_buckets(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Assign buckets to windows with hot anchors by hashing each window's full contents."""
        return (_hash_substrings(data, self.window, starts) % self.n_buckets).astype(
            np.int32
        )

    def _anchor_runs(self, data: np.ndarray, offsets: np.ndarray) -> Runs:
        """Return runs of windows with the same anchor, excluding windows that span documents.

        Each anchor packs its shard into the high 32 bits and a hash into the low 32 bits.
        """
        tail_lengths = np.minimum(np.diff(offsets), self.window - 1)
        is_valid_start = np.ones(len(data), bool)
        is_valid_start[ranges(offsets[1:] - tail_lengths, tail_lengths)] = False
        substring_width = (self.window - 1) // 2
        start_chunks = [np.empty(0, np.int64)]
        minimizer_chunks = [np.empty(0, np.uint64)]
        n_windows = len(data) - self.window + 1
        for chunk_offset in range(0, n_windows, _CHUNK_WINDOWS):
            chunk = data[chunk_offset : chunk_offset + _CHUNK_WINDOWS + self.window - 1]
            minimizers = _sliding_minima(
                _hash_substrings(chunk, substring_width),
                self.window - substring_width + 1,
            )
            minimizers = (minimizers | 1) * is_valid_start[
                chunk_offset : chunk_offset + len(minimizers)
            ]
            run_starts, _ = find_equal_runs(minimizers)
            start_chunks.append(chunk_offset + run_starts)
            minimizer_chunks.append(minimizers[run_starts])
        starts = np.concatenate(start_chunks)
        minimizers = np.concatenate(minimizer_chunks)
        counts = np.diff(starts, append=n_windows)
        hashes = mix64(minimizers)
        anchors = ((hashes >> 32) % self.n_shards << 32) | (hashes & 0xFFFFFFFF)
        return Runs(
            starts[minimizers > 0],
            counts[minimizers > 0],
            anchors[minimizers > 0].view(np.int64),
        )


def _hash_substrings(
    data: np.ndarray, width: int, starts: np.ndarray | None = None
) -> np.ndarray:
    """Hash ``width``-byte substrings at ``starts`` (default: all), one machine word at a time."""
    word_size = 8 if width >= 8 else 1
    words = np.ndarray(len(data) - word_size + 1, f"<u{word_size}", data, strides=1)
    positions = slice(len(data) - width + 1) if starts is None else starts
    hashes = np.uint64(width)
    for offset in [*range(0, width - word_size, word_size), width - word_size]:
        hashes = (hashes ^ words[offset:][positions]) * GOLDEN_GAMMA
        hashes ^= hashes >> 32
    return hashes


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _group_into_lists(keys: dict[str, np.ndarray], **columns: np.ndarray) -> pa.Table:
    """Group each run of equal keys into one row of list columns to reduce shuffle overhead."""
    group_starts, lengths = find_equal_runs(*keys.values())
    group_keys = {
        name: values[group_starts].astype(np.int32) for name, values in keys.items()
    }
    return pa.table(
        group_keys
        | {name: build_list_array(values, lengths) for name, values in columns.items()}
    )


def _flatten_lists(table: pa.Table) -> dict[str, np.ndarray]:
    """Flatten list columns and repeat their keys, reversing ``_group_into_lists``."""
    lengths = pc.list_value_length(table["anchor"]).to_numpy()
    return {
        name: (
            pc.list_flatten(column).to_numpy()
            if pa.types.is_list(column.type)
            else np.repeat(column.to_numpy(), lengths)
        )
        for name, column in zip(table.column_names, table.columns)
    }
