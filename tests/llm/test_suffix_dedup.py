import hashlib
import os
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hivegauge.llm import queries
from hivegauge.llm.arrays import flatten_bytes
from hivegauge.llm.bwt import SpillConfig, sort_suffixes
from hivegauge.llm.suffix_dedup import remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_row_counts,
    generate_text,
    supplied,
    table,
)
from tests.support import data_dir


def deduplicate_by_brute_force(rows, width):
    """Yield the expected ``(doc_id, n_bytes, kept, removed)`` by indexing every byte window."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, text in sorted(row for row in texts if row[0] is not None):
        for offset in range(len(text) - width + 1):
            first_doc_ids.setdefault(text[offset : offset + width], doc_id)
    for doc_id, text in texts:
        mask = bytearray(len(text))
        for offset in range(len(text) - width + 1):
            if (
                doc_id is not None
                and first_doc_ids[text[offset : offset + width]] < doc_id
            ):
                mask[offset : offset + width] = b"\1" * width
        spans = [
            list(span)
            for masked, span in groupby(range(len(text)), mask.__getitem__)
            if masked
        ]
        kept = bytes(byte for byte, masked in zip(text, mask) if not masked)
        yield doc_id, len(text), kept, tuple((span[0], span[-1] + 1) for span in spans)


def assert_matches_brute_force(spark, rows, width, **options):
    actual = remove_repeated_passages(table(spark, rows), width, **options).collect()
    actual = [
        (*row[:2], bytes(row.kept), tuple(map(tuple, row.removed))) for row in actual
    ]
    assert Counter(actual) == Counter(deduplicate_by_brute_force(rows, width))


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.lists(st.sampled_from(b"ab\0\xff"), min_size=1, max_size=9).map(bytes),
        min_size=1,
    ),
    st.sampled_from([0, 20, 1000]),
    st.sampled_from([1, 4, 1000]),
)
def test_sort_suffixes_matches_naive_sort(
    tmp_path_factory, strings, memory_rows, page_rows
):
    spill_dir = tmp_path_factory.mktemp("generations")
    data, offsets = flatten_bytes(pa.array(strings))
    pages = list(
        sort_suffixes(
            data, offsets, SpillConfig(f"file:{spill_dir}", memory_rows, page_rows)
        )
    )
    suffix_array, bwt, lcp = map(np.concatenate, zip(*pages))

    nonempty_starts = suffix_array[len(strings) :]
    ends = offsets[np.searchsorted(offsets, nonempty_starts, "right")]
    suffixes = [b""] * len(strings) + [
        bytes(data[a:b]) for a, b in zip(nonempty_starts, ends)
    ]
    assert suffixes == sorted(
        text[offset:] for text in strings for offset in range(len(text) + 1)
    )
    prefixes = map(os.path.commonprefix, zip(suffixes, suffixes[1:]))
    assert lcp.tolist() == [0, *map(len, prefixes)]
    assert (bwt == data[suffix_array.astype(int) - 1]).all()
    assert not list(spill_dir.iterdir())


@pytest.mark.parametrize(
    "options",
    [{}, {"block_bytes": 3000, "hot_count": 3}, {"memory_rows": 0}],
    ids=["standard", "many_blocks_and_hot_anchors", "through_files"],
)
def test_handles_duplicates_near_duplicates_and_edge_cases(spark, options):
    passage = generate_text(1, 60)
    other = generate_text(2, 40)
    rows = [
        (
            100 - i,
            f"{generate_text(10 + i, i)} {passage[i:]} {generate_text(40 + i, 5)}",
        )
        for i in range(20)
    ]
    rows += [(200 + i, other) for i in range(10)] + [
        (200, other),
        (None, other),
        (None, other),
    ]
    rows += [
        (300, other[:49]),
        (301, other[:50]),
        (302, other[:30]),
        (303, other[30:60]),
    ]
    rows += [
        (-5, "ab" * 200),
        (400, "ba" * 300),
        (401, "é" * 40),
        (402, "x" + "é" * 30),
    ]
    rows += [
        (500, generate_text(3, 30) * 2),
        (500, generate_text(3, 30)),
        *enumerate(EDGE_CASE_TEXTS, 600),
    ]
    assert_matches_brute_force(spark, rows, 50, **options)


@pytest.mark.parametrize("width", [3, 11, 18])
def test_deduplicates_random_texts_over_two_letter_alphabet(spark, width):
    rng = random.Random(width)
    rows = [
        (i // 2, "".join(rng.choices("ab", k=rng.randint(0, 90)))) for i in range(120)
    ]
    assert_matches_brute_force(spark, rows, width, block_bytes=2000, hot_count=40)


def test_deduplicates_long_document(spark):
    text = generate_text(4, 30_000)
    assert_matches_brute_force(
        spark, [(1, text), (2, text[70_000:150_000] + "!" + text[:99])], 50
    )


def test_handles_empty_input(spark):
    assert_matches_brute_force(spark, [], 50)


def test_documents_are_shuffled_once(spark):
    result = queries.repeated_passages(spark, data_dir("sf0.001"))
    rows = [(row["doc_id"], row["text"]) for row in supplied("documents", "sf0.001")]
    assert collect_row_counts(result) == Counter(
        (doc_id, size, size - len(kept), len(spans), hashlib.sha256(kept).hexdigest())
        for doc_id, size, kept, spans in deduplicate_by_brute_force(rows, 50)
    )
    assert (
        result._jdf.queryExecution().executedPlan().toString().count("ReusedExchange")
        == 2
    )
