"""Exact substring deduplication with suffix arrays: remove passages seen in an earlier document.

A corpus-wide suffix array does not fit on one machine, and building it column-wise would take one
step per byte of the longest text. The corpus is therefore partitioned into independent collections
of short strings:

1. Texts are hash-partitioned into *blocks*, and ``anchors`` assigns a *bucket* to each run of
   windows that may occur in another document. All copies of a window get the same bucket.
2. Runs are split into overlapping *segments*. Identical segments are shuffled only for the earliest
   document, which reduces any group of copies to one segment per block. Windows with a hot anchor
   become individual segments and are distributed across all buckets.
3. ``bwt`` sorts the suffixes of each bucket's segments. Adjacent rows match if their longest common
   prefix is at least one window long, and all matches outside the earliest document are duplicates.
4. The duplicate spans are shuffled back to their blocks and removed.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hivegauge.llm.anchors import (
    ANCHOR_COUNTS_SCHEMA,
    HOT_BUCKET,
    ROUTES_SCHEMA,
    Router,
)
from hivegauge.llm.arrays import (
    build_binary_array,
    iter_bounded_slices,
    flatten_bytes,
    build_list_array,
    lengths_to_parent_indices,
    ranges,
    find_true_runs,
)
from hivegauge.llm.bwt import MAX_STRING_LENGTH, SpillConfig, sort_suffixes
from hivegauge.llm.rows import text_or_empty
from hivegauge.llm.tasks import prepare_workers
from hivegauge.persistence import files
from hivegauge.persistence.workspace import new_scratch_path

# A byte range within a block. A null segment marks a span already known to be a duplicate.
_SPANS_SCHEMA = pa.schema(
    {
        "bucket": pa.int32(),
        "block": pa.int32(),
        "start": pa.int64(),
        "end": pa.int64(),
        "doc_id": pa.int64(),
        "segment": pa.binary(),
    }
)
_RESULT_SCHEMA = "doc_id long, n_bytes long, kept binary, removed array<struct<start: long, end: long>>"
_WINDOWS_PER_BATCH = 1 << 19


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 50,
    block_bytes: int = 4 << 20,
    hot_count: int = 8192,
    memory_rows: int = 1 << 22,
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that also occurs under a smaller ``doc_id``.

    Texts are compared as UTF-8 bytes. Matches are found in the original input and never cross
    document boundaries. Returns one row per input row: ``doc_id``, ``n_bytes``, ``kept`` (binary,
    since a removal may split a character) and ``removed``, the maximal removed spans as ``start``
    and ``end`` byte offsets.

    The tuning parameters never affect the result: ``block_bytes`` is the average block size,
    ``hot_count`` the occurrence count above which an anchor is hot, and ``memory_rows`` the row
    count above which a suffix array spills to the shared directory.

    Null text is treated as empty. Rows that share a ``doc_id`` are not deduplicated against each
    other, and rows with a null ``doc_id`` are excluded from matching. A very long text is held in
    full only in its own block. Other columns are ignored, and empty input produces no rows.
    """
    if not 3 <= min_bytes <= MAX_STRING_LENGTH:
        raise ValueError(f"min_bytes must be between 3 and {MAX_STRING_LENGTH}")
    spark = docs.sparkSession
    prepare_workers(spark)
    texts = docs.select(
        F.col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )
    n_bytes = texts.agg(F.sum(F.length("text") + 8)).first()[0] or 1
    n_blocks = math.ceil(n_bytes / block_bytes)
    router = Router(min_bytes, math.ceil(n_blocks / 2), 2 * n_blocks, hot_count)
    spill_config = SpillConfig(
        files.qualify_path(spark, new_scratch_path(spark, "suffixes")), memory_rows
    )

    def count_anchors(block: pa.Table) -> pa.Table:
        return router.census(
            block["block"][0].as_py(), *_flatten_docs_with_ids(block)[1:]
        )

    def build_segments(block: pa.Table, routes: pa.Table) -> pa.Table:
        return pa.concat_tables(
            [_SPANS_SCHEMA.empty_table(), *_route_segments(block, routes, router)]
        )

    def find_duplicates(bucket: pa.Table) -> pa.Table:
        return _find_duplicate_spans(bucket, min_bytes, spill_config)

    # All three uses of the blocks share one query plan, so Spark shuffles the texts only once.
    block_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks)).cast("int")
    blocks = texts.withColumn("block", block_id)
    anchor_counts = _group_by_block(blocks).applyInArrow(
        count_anchors, ANCHOR_COUNTS_SCHEMA
    )
    routes = anchor_counts.groupBy("shard").applyInArrow(
        lambda shard: router.routes(shard), ROUTES_SCHEMA
    )
    cogrouped = _group_by_block(blocks).cogroup(_group_by_block(routes))
    segments = cogrouped.applyInArrow(build_segments, from_arrow_schema(_SPANS_SCHEMA))
    duplicates = segments.groupBy("bucket").applyInArrow(
        find_duplicates, "block int, start long, end long"
    )
    return (
        _group_by_block(blocks)
        .cogroup(_group_by_block(duplicates))
        .applyInArrow(_remove_spans, _RESULT_SCHEMA)
    )


def _group_by_block(df: DataFrame):
    # Re-alias the columns to avoid ambiguous references when both sides of a cogroup share lineage.
    return df.toDF(*df.columns).groupBy("block")


def _sort_block(block: pa.Table) -> pa.Table:
    """Sort a block so that its byte offsets are deterministic. Null ids sort last."""
    return block.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _flatten_docs_with_ids(
    block: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the ids, concatenated bytes and offsets of the rows with a non-null id."""
    rows = _sort_block(block).drop_null()
    return rows["doc_id"].to_numpy(), *flatten_bytes(rows["text"])


def _route_segments(
    block: pa.Table, routes: pa.Table, router: Router
) -> Iterator[pa.Table]:
    """Yield a block's segments with their target buckets, then its local duplicate spans."""
    if not routes.num_rows:
        return
    doc_ids, data, offsets = _flatten_docs_with_ids(block)
    block_id = block["block"][0].as_py()
    window_size = router.window
    # Longer segments overlap less but take more steps to sort; total cost is flat near this length.
    max_length = min(5 * window_size // 2, MAX_STRING_LENGTH)
    padded = sliding_window_view(np.pad(data, (0, max_length)), max_length)
    local_duplicates = []

    def deduplicate_segments(
        buckets: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> pa.Table:
        content = padded[starts, : lengths.max()][
            np.arange(lengths.max()) < lengths[:, None]
        ]
        segment_doc_ids = doc_ids[np.searchsorted(offsets, starts, "right") - 1]
        columns = [
            buckets,
            np.full(len(starts), block_id),
            starts,
            starts + lengths,
            segment_doc_ids,
        ]
        spans = pa.table(
            [*columns, build_binary_array(content, lengths)], schema=_SPANS_SCHEMA
        )
        originals, duplicates = _split_duplicate_segments(spans)
        local_duplicates.append(duplicates.select(["start", "end"]))
        return originals

    runs = router.stretches(data, offsets, routes)
    stride = max_length - window_size + 1
    n_segments = -(-runs.count // stride)
    run_idx = lengths_to_parent_indices(n_segments)
    offset_in_run = ranges(0, n_segments) * stride
    lengths = np.minimum(runs.count[run_idx] - offset_in_run, stride) + window_size - 1
    segments = deduplicate_segments(
        runs.value[run_idx], runs.start[run_idx] + offset_in_run, lengths
    )
    is_hot = segments["bucket"].to_numpy() == HOT_BUCKET
    yield segments.filter(~is_hot)

    hot_starts = segments["start"].to_numpy()[is_hot]
    n_windows = segments["end"].to_numpy()[is_hot] - hot_starts - window_size + 1
    for batch_slice in iter_bounded_slices(n_windows, _WINDOWS_PER_BATCH):
        starts = ranges(hot_starts[batch_slice], n_windows[batch_slice])
        yield deduplicate_segments(
            router.own_buckets(data, starts), starts, np.full(len(starts), window_size)
        )

    _, starts, ends = _merge_spans(pa.concat_tables(local_duplicates), offsets)
    span_columns = [
        (block_id + starts) % router.n_buckets,
        np.full(len(starts), block_id),
        starts,
        ends,
    ]
    yield pa.table(
        [*span_columns, pa.nulls(len(starts)), pa.nulls(len(starts))],
        schema=_SPANS_SCHEMA,
    )


def _split_duplicate_segments(spans: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Split segments into occurrences in their earliest document and duplicates in later ones."""
    encoded = spans["segment"].combine_chunks().dictionary_encode()
    segment_ids = encoded.indices.to_numpy()
    doc_ids = spans["doc_id"].to_numpy()
    min_doc_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, segment_ids, doc_ids)
    is_original = doc_ids == min_doc_ids[segment_ids]
    return spans.filter(is_original), spans.filter(~is_original)


def _find_duplicate_spans(
    bucket: pa.Table, window_size: int, spill_config: SpillConfig
) -> pa.Table:
    """Return the duplicate spans to remove for one bucket."""
    span_fields = ["block", "start", "end"]
    segments, duplicates = _split_duplicate_segments(bucket.drop_null())
    span_tables = [
        bucket.filter(bucket["segment"].is_null()).select(span_fields),
        duplicates.select(span_fields),
    ]
    if segments.num_rows > 1:
        data, offsets = flatten_bytes(segments["segment"])
        doc_ids = segments["doc_id"].to_numpy()
        starts, ends = find_true_runs(
            _flag_duplicate_windows(data, offsets, doc_ids, window_size, spill_config)
        )
        segment_idx = np.searchsorted(offsets, starts, "right") - 1
        shift = segments["start"].to_numpy()[segment_idx] - offsets[segment_idx]
        columns = [
            segments["block"].take(segment_idx),
            starts + shift,
            ends + shift + window_size - 1,
        ]
        span_tables.append(pa.table(columns, schema=span_tables[0].schema))
    return pa.concat_tables(span_tables)


def _flag_duplicate_windows(
    data: np.ndarray,
    offsets: np.ndarray,
    doc_ids: np.ndarray,
    window_size: int,
    spill_config: SpillConfig,
) -> np.ndarray:
    """Return a mask over the segment bytes that is true where a duplicate window starts."""
    doc_ranks = np.unique(doc_ids, return_inverse=True)[1].astype(np.int32)
    rank_by_byte = np.append(np.repeat(doc_ranks, np.diff(offsets)), np.int32(0))
    is_duplicate = np.zeros(len(rank_by_byte), bool)
    carryover = np.empty(0, np.uint32)
    for page in sort_suffixes(data, offsets, spill_config):
        # The last group of equal windows may continue on the next page, so re-evaluate it there.
        suffixes = np.concatenate([carryover, page.suffix])
        is_group_start = np.concatenate(
            [np.arange(len(carryover)) == 0, page.common < window_size]
        )
        group_starts = np.flatnonzero(is_group_start)
        ranks = rank_by_byte[suffixes]
        min_ranks = np.minimum.reduceat(ranks, group_starts)[
            np.cumsum(is_group_start) - 1
        ]
        is_duplicate[suffixes[ranks > min_ranks]] = True
        carryover = suffixes[group_starts[-1] :]
    return is_duplicate


def _merge_spans(
    spans: pa.Table, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans per text, returning text indices, starts and ends."""
    starts = np.sort(spans["start"].to_numpy())
    ends = np.sort(spans["end"].to_numpy())
    text_idx = np.searchsorted(offsets, starts, "right") - 1
    is_run_start = np.ones(len(starts), bool)
    is_run_start[1:] = (starts[1:] > ends[:-1]) | (text_idx[1:] > text_idx[:-1])
    return text_idx[is_run_start], starts[is_run_start], ends[np.roll(is_run_start, -1)]


def _remove_spans(block: pa.Table, repeats: pa.Table) -> pa.Table:
    block = _sort_block(block)
    data, offsets = flatten_bytes(block["text"])
    text_idx, starts, ends = _merge_spans(repeats, offsets)
    boundaries = np.column_stack([starts, ends]).ravel()
    run_lengths = np.diff(boundaries, prepend=0, append=len(data))
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    n_bytes = np.diff(offsets)
    n_removed = np.bincount(text_idx, ends - starts, len(n_bytes)).astype(np.int64)
    removed_spans = pa.StructArray.from_arrays(
        [starts - offsets[text_idx], ends - offsets[text_idx]], ["start", "end"]
    )
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_bytes": n_bytes,
            "kept": build_binary_array(data[keep_mask], n_bytes - n_removed),
            "removed": build_list_array(
                removed_spans, np.bincount(text_idx, minlength=len(n_bytes))
            ),
        }
    )
