"""Encode full texts as token ids, using a tokenizer file from the ``tokenizers`` library.

Most words in a corpus are repeats, but the library processes every occurrence. Texts are therefore
split into pieces at boundaries the tokenizer would use anyway: before a word's leading space and
before its trailing punctuation. Each worker caches the ids of these pieces and calls the library
only on cache misses. The result is identical to encoding the unsplit text.
"""

import os
from collections.abc import Callable
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from hivegauge.llm.arrays import (
    build_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    ranges,
    decode_strings,
)

# Large slices amortise the cost of scanning the piece cache.
ENCODE_BYTES = 2 << 20

_MAX_CACHE_BYTES = 24 << 20
_PIECES_PER_CALL = 64
_PROBE_TEXT = (
    "It's  the 12 3rd,\n of (the)  year.Is so,, . \tÉtÉ e ́ 'll 漢 字 \n\n end  "
)

# Bytes that never start a whitespace character in UTF-8.
_IS_WORD_START = np.arange(256) > 0x20
_IS_WORD_START[[0xC2, 0xE1, 0xE2, 0xE3]] = False
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])

Encode = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def get_tokenizer_path(name: str) -> str:
    """Return the path of a file in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def get_max_token_id(path: str) -> int:
    """Return the largest id in a tokenizer file's vocabulary, including added tokens."""
    return max(Tokenizer.from_file(str(path)).get_vocab().values(), default=0)


def make_document_encoder(spark: SparkSession, path: str, end_id: int) -> Encode:
    """Build an executor-side function that maps texts to flat 32-bit ids and per-text counts.

    ``end_id`` is appended to every text, including null and empty ones. The tokenizer file is read
    on the driver and broadcast, so executors need no local copy.
    """
    definition = spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, offsets = _get_worker_encoder(definition.value).encode(texts)
        return np.insert(ids, offsets[1:], end_id), np.diff(offsets) + 1

    return encode


class PieceEncoder:
    """A tokenizer with a size-bounded cache of pieces and their token ids."""

    def __init__(self, definition: str, remembered_bytes: int = _MAX_CACHE_BYTES):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._remembered_bytes = remembered_bytes
        self._cuts_words = _supports_piecewise_encoding(self._tokenizer)
        self._pieces = pa.chunked_array([], pa.binary())
        self._ids = np.empty(0, "<u4")
        self._borders = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the offsets that delimit each text."""
        if self._pieces.nbytes + self._ids.nbytes > self._remembered_bytes:
            self._forget_rare_pieces()
        pieces, text_offsets = _cut(texts, self._cuts_words)
        dict_encoded = pieces.dictionary_encode()
        cache_indices = self._entries(dict_encoded.dictionary)
        starts = self._borders[cache_indices]
        ends = self._borders[cache_indices + 1]
        dict_indices = dict_encoded.indices.to_numpy()
        counts = (ends - starts)[dict_indices]
        return (
            self._ids[ranges(starts[dict_indices], counts)],
            lengths_to_offsets(counts)[text_offsets],
        )

    def _forget_rare_pieces(self) -> None:
        """Evict the newer half of the cache, since frequent pieces tend to be cached first."""
        n_retained = len(self._pieces) // 2
        self._pieces, self._borders = (
            self._pieces[:n_retained],
            self._borders[: n_retained + 1],
        )
        self._ids = self._ids[: self._borders[-1]]

    def _entries(self, pieces: pa.Array) -> np.ndarray:
        """Return the cache indices of distinct pieces, adding any that are missing."""
        piece_indices = (
            pc.index_in(self._pieces, value_set=pieces).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(pieces), -1)
        cache_indices[piece_indices[piece_indices >= 0]] = np.flatnonzero(
            piece_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._pieces) + np.arange(len(misses))
        self._learn(pieces.take(misses))
        return cache_indices

    def _learn(self, pieces: pa.Array) -> None:
        ids = [self._ids]
        offsets = [self._borders]
        words = decode_strings(pieces)
        for start in range(0, len(words), _PIECES_PER_CALL):
            batch = words[start : start + _PIECES_PER_CALL]
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            counts = np.bincount(
                np.array(encoded.word_ids, np.int64), minlength=len(batch)
            )
            ids.append(np.array(encoded.ids, "<u4"))
            offsets.append(offsets[-1][-1] + np.cumsum(counts))
        self._pieces = pa.chunked_array([*self._pieces.chunks, pieces])
        self._ids, self._borders = np.concatenate(ids), np.concatenate(offsets)


@lru_cache(maxsize=1)
def _get_worker_encoder(definition: str) -> PieceEncoder:
    return PieceEncoder(definition)


def _cut(texts: pa.Array, at_words: bool) -> tuple[pa.Array, np.ndarray]:
    """Split texts into pieces and return them with the offsets that delimit each text."""
    data, offsets = flatten_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    if at_words:
        spaces = np.flatnonzero(data[:-1] == 0x20)
        is_boundary[spaces] = _IS_WORD_START[data[spaces + 1]]
        before_punctuation = np.flatnonzero(
            (data[1:] == ord(".")) | (data[1:] == ord(","))
        )
        is_boundary[before_punctuation + 1] = _IS_LETTER[data[before_punctuation]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return build_binary_array(data, np.diff(boundaries)), np.searchsorted(
        boundaries, offsets
    )


def _supports_piecewise_encoding(tokenizer: Tokenizer) -> bool:
    """Check that splitting preserves a probe text's pre-tokenisation. If not, texts stay whole."""
    if tokenizer.pre_tokenizer is None:
        return False
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if any(
        " " in token.content or token.lstrip or token.rstrip for token in added_tokens
    ):
        return False

    def pre_tokenize(text: str) -> list[str]:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    pieces = decode_strings(_cut(pa.array([_PROBE_TEXT]), at_words=True)[0])
    return pre_tokenize(_PROBE_TEXT) == list(
        chain.from_iterable(map(pre_tokenize, pieces))
    )
