"""Tokenization for any Unicode script, with prefix stems for backoff.

A token is a lowercased sequence of letters, digits and marks. Scripts written without spaces
between words are tokenized into character bigrams instead.
"""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import col, shiftright, when

from skyripple.llm.texts import RaggedArray, splitmix64, lengths_to_offsets

# From low to high bits, a token packs a hash of its first four code points, its fifth code point
# and a hash of the whole token. Each form keeps this many low bits and stores its level above them.
_LEVEL_BITS, _LEVEL_SHIFT = (32, 40, 60), 60
WORD_LEVEL = len(_LEVEL_BITS) - 1

_BREAK, _SPACED, _UNSPACED = range(3)
# Unicode character name prefixes of the scripts that are written without spaces.
_UNSPACED_SCRIPTS = ("CJK", "HIRAGANA", "KATAKANA", "KHMER", "LAO", "MYANMAR", "THAI")
_HASH_BASE = 0x9E3779B97F4A7C15


def _character_kind(character: str) -> int:
    if unicodedata.category(character)[0] not in "LMN":
        return _BREAK
    return (
        _UNSPACED
        if unicodedata.name(character, "").startswith(_UNSPACED_SCRIPTS)
        else _SPACED
    )


def _classify_code_points(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each code point's kind and lowercase mapping, looked up once per distinct value."""
    counts = np.bincount(code_points)
    kinds = np.zeros(len(counts), np.uint8)
    lowered = np.zeros(len(counts), np.uint64)
    for code in np.flatnonzero(counts).tolist():
        kinds[code], lowered[code] = _character_kind(chr(code)), ord(
            chr(code).lower()[0]
        )
    return kinds[code_points], lowered[code_points]


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.broadcast_to(np.uint64(base), count))


class Tokens:
    """The `tokens` of a batch of texts, with `starts` and `ends` as per-text code point offsets."""

    def __init__(self, texts: pa.Array):
        padded = [f" {text or ''} " for text in texts.to_pylist()]
        kinds, code_points = _classify_code_points(
            np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        )
        spaced = kinds == _SPACED
        unspaced = kinds == _UNSPACED
        is_start = spaced[1:-1] & ~spaced[:-2] | unspaced[1:-1] & (
            unspaced[2:] | ~unspaced[:-2]
        )
        starts = np.flatnonzero(is_start) + 1
        ends = starts + 1 + unspaced[starts + 1]
        ends[spaced[starts]] = np.flatnonzero(spaced[:-1] & ~spaced[1:]) + 1

        # Prefix sums of a polynomial hash allow any substring to be hashed in constant time.
        prefix_sums = np.cumsum(code_points * _powers(_HASH_BASE, len(code_points)))
        start_sums = prefix_sums[starts - 1]
        inverse_powers = _powers(pow(_HASH_BASE, -1, 2**64), len(code_points))[starts]
        stem_ends = np.minimum(ends, starts + 4)
        stem_hash, word_hash = (
            splitmix64((prefix_sums[end - 1] - start_sums) * inverse_powers)
            for end in (stem_ends, ends)
        )
        fifth_char = (code_points[stem_ends] % 255 + 1) * (ends > stem_ends)
        packed = (
            stem_hash >> 32
            | fifth_char << _LEVEL_BITS[0]
            | word_hash >> 44 << _LEVEL_BITS[1]
        )

        text_offsets = lengths_to_offsets(np.array([len(text) for text in padded]))
        self.tokens = RaggedArray(
            packed.view(np.int64), np.searchsorted(starts, text_offsets)
        )
        text_starts = np.repeat(text_offsets[:-1] + 1, self.tokens.lengths())
        self.starts = starts - text_starts
        self.ends = ends - text_starts

    def forms(self) -> list[RaggedArray]:
        """Return the tokens at each backoff level: short stem, long stem and full word."""
        values, offsets = self.tokens
        return [
            RaggedArray(values & (2**bits - 1) | level << _LEVEL_SHIFT, offsets)
            for level, bits in enumerate(_LEVEL_BITS)
        ]


def token_form_level() -> Column:
    """Return the level of the `form` column, from 0 (short stem) to `WORD_LEVEL`."""
    return shiftright("form", _LEVEL_SHIFT)


def stem_at_level(level: int) -> Column:
    """Return the backoff stem of `form` at `level`, or null if `form` is not above that level."""
    stem = col("form").bitwiseAND(2 ** _LEVEL_BITS[level] - 1) + (level << _LEVEL_SHIFT)
    return when(token_form_level() > level, stem)
