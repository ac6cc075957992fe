"""Suffix array, Burrows-Wheeler transform and longest common prefix (LCP) array of short strings.

The arrays are built column by column, following Cox, Garofalo, Rosone and Sciortino, "Lightweight
LCP construction for very large collections of strings" (2016). Each iteration extends every
string's latest suffix by one symbol and inserts it. An iteration reads the previous generation of
rows sequentially and writes the next in the same order, so only one page is processed at a time and
the rest can spill to a sequential file.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from hivegauge.llm.arrays import lengths_to_offsets
from hivegauge.llm.tasks import resolve_filesystem
from hivegauge.persistence.workspace import unique_name

MAX_STRING_LENGTH = 254

_SYMBOLS = np.arange(256, dtype=np.uint8)


class SuffixPage(NamedTuple):
    """A contiguous range of sorted suffixes. Duplicate suffixes each have their own row."""

    suffix: np.ndarray  # start offset in the concatenated strings
    symbol: np.ndarray  # preceding byte; undefined when the suffix is a whole string
    common: np.ndarray  # length of the LCP with the previous row


class SpillConfig(NamedTuple):
    """Spill settings: each generation keeps ``memory_rows`` in memory and the rest in ``folder``."""

    folder: str
    memory_rows: int = 1 << 22
    page_rows: int = 1 << 17


class _Generation:
    """A spillable page buffer that is written once and then read once, in order."""

    def __init__(self, spill_config: SpillConfig):
        self._storage = spill_config
        self._held: list[SuffixPage] = []
        self._n_rows = 0
        self._writer = None

    def write(self, rows: SuffixPage) -> None:
        n_pages = max(1, -(-len(rows.suffix) // self._storage.page_rows))
        for page in map(
            SuffixPage, *(np.array_split(column, n_pages) for column in rows)
        ):
            self._n_rows += len(page.suffix)
            if self._n_rows <= self._storage.memory_rows:
                self._held.append(page)
            else:
                self._append_to_file(pa.record_batch(page._asdict()))

    def _append_to_file(self, batch: pa.RecordBatch) -> None:
        if self._writer is None:
            self._system, spill_dir = resolve_filesystem(self._storage.folder)
            self._system.create_dir(spill_dir)
            self._path = f"{spill_dir}/{unique_name('generation')}"
            self._file = self._system.open_output_stream(self._path)
            self._writer = pa.ipc.new_stream(self._file, batch.schema)
        self._writer.write_batch(batch)

    def read(self) -> Iterator[SuffixPage]:
        while self._held:
            yield self._held.pop(0)
        if self._writer is not None:
            self._writer.close()
            self._file.close()
            with self._system.open_input_stream(self._path) as file:
                for batch in pa.ipc.open_stream(file):
                    yield SuffixPage(*(column.to_numpy() for column in batch.columns))
            self._system.delete_file(self._path)


class _GenerationDelta(NamedTuple):
    """Inserts and LCP updates between generations. Row indices ascend and refer to the new one."""

    new_rows: np.ndarray
    new_suffixes: np.ndarray
    changed_rows: np.ndarray
    changed_common: np.ndarray


class _SuffixExtender:
    """Scans a generation and computes where to insert its new suffixes once they are extended.

    The extension of a row with symbol ``c`` sorts after all suffixes that start with a smaller
    symbol, and after the extensions of earlier rows with ``c`` (LF mapping). Its LCP with the
    nearest of those extensions is one more than the minimum LCP of the rows between the two.
    """

    def __init__(self) -> None:
        self._seen = np.zeros(256, np.int64)
        self._least_since = np.full(256, -1, np.int16)
        self._found: list[tuple[np.ndarray, ...]] = []

    def watch(self, page: SuffixPage, is_new: np.ndarray) -> None:
        symbol_order = np.argsort(page.symbol, kind="stable")
        bucket_starts = np.searchsorted(page.symbol, _SYMBOLS, sorter=symbol_order)
        counts = np.diff(bucket_starts, append=len(symbol_order))
        present_symbols = np.flatnonzero(counts)

        # A new row also changes the LCP of the next row with the same symbol, even on a later page.
        is_affected = is_new.take(symbol_order)
        is_affected[1:] |= is_affected[:-1].copy()
        is_affected[bucket_starts[present_symbols]] = True
        positions = np.flatnonzero(is_affected)
        rows = symbol_order[positions]
        range_starts = symbol_order[positions - 1] + 1
        first_in_bucket = np.searchsorted(positions, bucket_starts[present_symbols])
        range_starts[first_in_bucket] = 0
        min_lcp = _range_minima(page.common, range_starts, rows).astype(np.int16)
        min_lcp[first_in_bucket] = np.minimum(
            min_lcp[first_in_bucket], self._least_since[present_symbols]
        )
        symbols = page.symbol[rows]
        ranks = (self._seen - bucket_starts).take(symbols) + positions
        self._found.append(
            (symbols, ranks, min_lcp + 1, is_new[rows], page.suffix[rows])
        )

        tail_starts = np.zeros(256, np.int64)
        tail_starts[present_symbols] = (
            symbol_order[(bucket_starts + counts - 1)[present_symbols]] + 1
        )
        self._least_since[present_symbols] = MAX_STRING_LENGTH
        self._least_since = np.minimum(
            self._least_since, _tail_minima(page.common, tail_starts)
        )
        self._seen += counts

    def changes(self, n_active: int, empty_suffixes: np.ndarray) -> _GenerationDelta:
        """Return the delta that inserts the extensions and newly active strings' empty suffixes."""
        symbols, ranks, lcp, is_new, suffixes = map(np.concatenate, zip(*self._found))
        rows = (n_active + len(empty_suffixes) + lengths_to_offsets(self._seen)).take(
            symbols
        ) + ranks
        order = np.argsort(symbols, kind="stable")
        new_indices = order[is_new[order]]
        return _GenerationDelta(
            np.concatenate(
                [n_active + np.arange(len(empty_suffixes)), rows[new_indices]]
            ),
            np.concatenate([empty_suffixes, suffixes[new_indices] - 1]),
            rows[order],
            lcp[order],
        )


def sort_suffixes(
    data: np.ndarray, offsets: np.ndarray, spill_config: SpillConfig
) -> Iterator[SuffixPage]:
    """Yield pages of sorted suffixes, empty ones first, for one or more non-empty byte strings."""
    lengths, ends = np.diff(offsets), offsets[1:]
    if lengths.max() > MAX_STRING_LENGTH or len(data) >= 1 << 32:
        raise ValueError(
            f"Strings may have {MAX_STRING_LENGTH} bytes each and under 4 GiB in all"
        )
    generation = _Generation(spill_config)
    generation.write(
        SuffixPage(np.empty(0, np.uint32), np.empty(0, np.uint8), np.empty(0, np.uint8))
    )
    longest_ends = ends[lengths == lengths.max()]
    empty = np.empty(0, np.int64)
    delta = _GenerationDelta(np.arange(len(longest_ends)), longest_ends, empty, empty)

    # Strings are left-aligned and become active when the column reaches their end. They all finish
    # in the same iteration, so the transform does not need to reserve a sentinel byte.
    for column in reversed(range(lengths.max())):
        previous = generation
        generation = _Generation(spill_config)
        extender = _SuffixExtender()
        for page, is_new in _apply_delta(delta, previous, data):
            extender.watch(page, is_new)
            generation.write(page)
        delta = extender.changes(
            np.count_nonzero(lengths > column), ends[lengths == column]
        )
    for page, _ in _apply_delta(delta, generation, data):
        yield page


def _apply_delta(
    delta: _GenerationDelta, generation: _Generation, data: np.ndarray
) -> Iterator[tuple[SuffixPage, np.ndarray]]:
    """Yield each page of the generation with the delta applied, plus a mask of inserted rows."""
    insert_positions = delta.new_rows - np.arange(len(delta.new_rows))
    n_old = n_new = 0
    for old_page in generation.read():
        first_row = n_old + n_new
        n_old = n_old + len(old_page.suffix)
        inserts = slice(n_new, np.searchsorted(insert_positions, n_old, "right"))
        n_new = inserts.stop
        rows = delta.new_rows[inserts] - first_row
        suffixes = delta.new_suffixes[inserts]
        is_old = np.ones(n_old + n_new - first_row, bool)
        is_old[rows] = False

        page = SuffixPage(*(np.zeros(len(is_old), column.dtype) for column in old_page))
        for column, old_column in zip(page, old_page):
            column[is_old] = old_column
        page.suffix[rows], page.symbol[rows] = suffixes, data[suffixes - 1]
        updates = slice(
            *np.searchsorted(delta.changed_rows, [first_row, n_old + n_new])
        )
        page.common[delta.changed_rows[updates] - first_row] = delta.changed_common[
            updates
        ]
        yield page, ~is_old


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of each inclusive range. Ranges are expected to be mostly ascending."""
    minima = values[ends]
    # Reverse the ranges, since reduceat also reduces the gaps between them when indices increase.
    long_ranges = np.flatnonzero(starts < ends)[::-1]
    bounds = np.column_stack([starts[long_ranges], ends[long_ranges]]).ravel()
    minima[long_ranges] = np.minimum(
        minima[long_ranges], np.minimum.reduceat(values, bounds)[::2]
    )
    return minima


def _tail_minima(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return the minimum of each ``values[start:]``, or ``MAX_STRING_LENGTH`` if it is empty."""
    unique_starts, inverse = np.unique(starts, return_inverse=True)
    segment_minima = np.minimum.reduceat(
        np.append(values, np.uint8(MAX_STRING_LENGTH)), unique_starts
    )
    return np.minimum.accumulate(segment_minima[::-1])[::-1][inverse]
