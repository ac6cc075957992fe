"""Tests for tokenization, sequence packing and binary token files."""

import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from hivegauge.llm import pfor, queries
from hivegauge.llm.packing import BestFitPacker, pack_documents
from hivegauge.llm.queries import EXPORT_TOKENIZER, PACKING_TOKENIZER
from hivegauge.llm.token_files import (
    ShardReader,
    read_token_files,
    serialize_shard,
    write_token_files,
)
from hivegauge.llm.tokens import PieceEncoder, get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_row_counts,
    generate_text,
    supplied,
    table,
)
from tests.support import data_dir, get_shuffle_bytes

ROWS = [(50 - i, generate_text(i, 3 * i)) for i in range(40)] + [
    *enumerate(EDGE_CASE_TEXTS, 100)
]
ROWS += [
    (7, generate_text(99, 5000)),
    (None, "no id"),
    ROWS[5],
    (ROWS[6][0], "same id, other text"),
]
FRAGMENTS = [*" \n\t\x1c\x85\xa0 　.,'!1²aZéΣİß漢😀́", "'s", "  ", "<|endoftext|>"]


@cache
def library(name):
    return Tokenizer.from_file(get_tokenizer_path(name))


@cache
def forgetful_encoder(name):
    return PieceEncoder(
        Path(get_tokenizer_path(name)).read_text(), remembered_bytes=2000
    )


def get_reference_token_ids(name, text, end_id):
    return library(name).encode(text or "", add_special_tokens=False).ids + [end_id]


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("name", [EXPORT_TOKENIZER, PACKING_TOKENIZER])
@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join))
)
def test_cached_piece_encoding_matches_reference_tokenizer(name, texts):
    ids, offsets = forgetful_encoder(name).encode(pa.array(texts, pa.string()))
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [get_reference_token_ids(name, text, 0)[:-1] for text in texts]


def test_text_is_not_split_for_incompatible_pre_tokenizer():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(EXPORT_TOKENIZER))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=True, use_regex=False
    )
    text = "One, two. Three"
    assert PieceEncoder(tokenizer.to_str()).encode(pa.array([text]))[0].tolist() == (
        tokenizer.encode(text).ids
    )


@given(st.lists(st.integers(1, 20)), st.integers(1, 4))
def test_bitset_best_fit_matches_linear_search(lengths, max_open_bins):
    bin_loads, offsets = [], []
    for length in lengths:
        load = max((load for load in bin_loads if load + length <= 20), default=0)
        offsets.append(load)
        if load:
            bin_loads.remove(load)
        if load + length < 20:
            bin_loads = [*sorted(bin_loads)[: max_open_bins - 1], load + length]
    assert [
        offset for _, offset in map(BestFitPacker(20, max_open_bins).place, lengths)
    ] == offsets


def test_packer_closes_fullest_bin_first():
    assert list(map(BestFitPacker(10, 2).place, [9, 6, 7, 1])) == [
        (0, 0),
        (1, 0),
        (2, 0),
        (2, 7),
    ]


def count_sequences(chunks, capacity):
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sum(sequences[chunk.sequence_id])
        sequences[chunk.sequence_id].append(chunk.length)
    assert all(sum(lengths) <= capacity for lengths in sequences.values())
    return len(sequences)


def expected_pieces(rows, capacity):
    for doc_id, text in rows:
        ids = get_reference_token_ids(PACKING_TOKENIZER, text, 0)
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), as_bytes(chunk)


def test_packing_edge_cases_is_lossless_and_independent_of_partitioning(spark):
    def pack(docs_df):
        return pack_documents(
            docs_df, get_tokenizer_path(PACKING_TOKENIZER), 128, 0, 3, 10
        )

    chunks = pack(table(spark, ROWS)).collect()
    assert Counter(chunk[:5] for chunk in chunks) == Counter(expected_pieces(ROWS, 128))
    count_sequences(chunks, 128)
    assert collect_row_counts(pack(table(spark, ROWS[::-1]).repartition(5))) == Counter(
        map(tuple, chunks)
    )
    assert pack(table(spark, [])).count() == 0


def test_16_bit_ids_are_shuffled_as_two_bytes(spark):
    docs_df = table(spark, [(i, generate_text(i, 500)) for i in range(20)])
    packed_df = pack_documents(docs_df, get_tokenizer_path(PACKING_TOKENIZER))
    n_tokens = sum(chunk.length for chunk in packed_df.collect())
    assert 2 * n_tokens < sum(get_shuffle_bytes(packed_df)) < 2.5 * n_tokens


@pytest.mark.parametrize(
    ("largest", "end_id"), [(2**16 - 1, 0), (2**16, 0), (2**16 - 1, 2**16)]
)
def test_packing_breaks_ties_by_token_id_bytes(spark, tmp_path, largest, end_id):
    # Synthetic tokenizer that maps each numeric word to the token ID with the same value.
    ids = [1, 127, 128, 255, 256, 2**15 - 1, 2**15, largest]
    tokenizer = Tokenizer(models.WordLevel({str(i): i for i in ids}, unk_token="1"))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.save(path := str(tmp_path / "tokenizer.json"))
    pairs = sorted(((a, b) for a in ids for b in ids), key=as_bytes)
    expected_order = [
        (doc_id, a, b) for doc_id in (None, 7) for a, b in pairs for _ in range(2)
    ]

    docs_df = table(
        spark, [(doc_id, f"{a} {b}") for doc_id, a, b in reversed(expected_order)]
    )
    assert collect_row_counts(pack_documents(docs_df, path, 9, end_id)) == Counter(
        (doc_id, 0, 0, 3, as_bytes([a, b, end_id]), position // 3, 3 * (position % 3))
        for position, (doc_id, a, b) in enumerate(expected_order)
    )


def test_sample_documents_pack_with_minimal_padding(spark):
    chunks = queries.packed_sequences(spark, data_dir("sf0.01")).collect()
    rows = [(row["doc_id"], row["text"]) for row in supplied("documents")]
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected_pieces(rows, 2048)
    ]
    assert Counter(chunk[:5] for chunk in chunks) == Counter(expected)
    assert (
        count_sequences(chunks, 2048)
        <= 1.01 * sum(chunk.length for chunk in chunks) / 2048
    )


@given(
    st.lists(st.integers(0, 9) | st.integers(0, 2**32 - 1), min_size=1, max_size=400),
    st.sampled_from([0, 50, 95, 100]),
    st.data(),
)
def test_shard_reader_reads_arbitrary_ranges(values, percentile, data):
    content = serialize_shard(
        pa.array([1]), np.array(values), np.array([len(values)]), percentile
    )
    start = data.draw(st.integers(0, len(values)))
    end = data.draw(st.integers(start, len(values)))
    assert (
        ShardReader(pa.BufferReader(content)).read(start, end).tolist()
        == values[start:end]
    )


def test_pfor_stores_outliers_as_exceptions_without_increasing_bit_width():
    values = 40_000 + np.arange(1000) % 8
    values[[5, 700]] = 2**32 - 1, 90_000
    blocks = pfor.encode(values)
    assert np.diff(blocks.index["plane"]).tolist() == [3] * 8
    assert blocks.exception_places.tolist() == [5, 700 % pfor.BLOCK_SIZE]
    reader = ShardReader(
        pa.BufferReader(serialize_shard(pa.array([1]), values, np.array([1000]), 95))
    )
    assert reader.read(650, 900).tolist() == values[650:900].tolist()
    with pytest.raises(IndexError):
        reader.read(0, 1001)


def expected_documents(rows):
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0], row[1] or ""))
    ids = [get_reference_token_ids(EXPORT_TOKENIZER, text, 2) for _, text in rows]
    starts = accumulate(map(len, ids), initial=0)
    return [
        (row[0], start, len(tokens), as_bytes(tokens))
        for row, start, tokens in zip(rows, starts, ids)
    ]


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd_rows", "empty"])
def test_token_files_round_trip(spark, any_scale, tmp_path, rows):
    output_dir = tmp_path / "token files"
    tokenizer_path = get_tokenizer_path(EXPORT_TOKENIZER)
    write_token_files(
        table(spark, rows), str(output_dir), tokenizer_path, 2, shard_tokens=150
    )
    # Simulate a partial shard left behind by a lost executor.
    (output_dir / "shards").mkdir(exist_ok=True)
    (output_dir / "shards" / "00000000-000000-lost.tok").write_bytes(b"HGTOKEN1")
    assert collect_row_counts(read_token_files(spark, str(output_dir))) == Counter(
        expected_documents(rows)
    )
    with pytest.raises(FileExistsError):
        write_token_files(table(spark, rows), str(output_dir), tokenizer_path, 2)


def test_sample_documents_round_trip(spark):
    rows = [(row["doc_id"], row["text"]) for row in supplied("documents")]
    expected = [(*row[:3], zlib.crc32(row[3])) for row in expected_documents(rows)]
    assert collect_row_counts(
        queries.exported_tokens(spark, data_dir("sf0.01"))
    ) == Counter(expected)
