"""Lookup tables for vectorized classification of Unicode characters."""

import sys
import unicodedata
from functools import cache

import numpy as np
import regex

OTHER, SPACE, PUNCTUATION, DIGIT, LOWER, UPPER = range(6)

# Later patterns take precedence. Uncased letters and combining marks count as lowercase, and
# PUNCTUATION covers only the marks used in ordinary prose.
_PATTERNS = {
    SPACE: r"\s+",
    PUNCTUATION: r"[.,;:'\"()\p{Pd}\p{Pi}\p{Pf}、。，]+",
    DIGIT: r"\p{N}+",
    LOWER: r"[\p{L}\p{M}]+",
    UPPER: r"[\p{Lu}\p{Lt}]+",
}


@cache
def _table() -> np.ndarray:
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "replace")
    )
    table = np.full(len(all_chars), OTHER, np.uint8)
    for char_class, pattern in _PATTERNS.items():
        for match in regex.finditer(pattern, all_chars):
            table[match.start() : match.end()] = char_class
    return table


def classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Return the class of each code point. Classes ``DIGIT`` and above are word characters."""
    return _table().take(code_points)


@cache
def _build_case_fold_table() -> np.ndarray:
    table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    uppercase = np.flatnonzero(_table() == UPPER)
    table[uppercase] = [ord(chr(code_point).lower()[0]) for code_point in uppercase]
    table[ord("ς")] = ord("σ")
    return table


def fold_case(code_points: np.ndarray) -> np.ndarray:
    """Convert to lowercase, mapping each code point to exactly one code point."""
    return _build_case_fold_table().take(code_points)


def normalize_unicode(text: str) -> str:
    """Apply NFKC normalization to unify composed accents, ligatures and full-width forms."""
    return unicodedata.normalize("NFKC", text)
