"""Vectorized text processing for executors, using flat arrays of bytes and word hashes."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Texts are processed in slices of this size to bound task memory. A single text is never split.
SLICE_BYTES, SLICE_ROWS = 2**20, 4096
# Lookup table marking which of the 256 byte values are not whitespace.
_NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


class RaggedArray(NamedTuple):
    """One list of values per text, with text i stored at `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    def lengths(self) -> np.ndarray:
        """Return the number of values for each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each value belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths())

    def lists(self) -> Iterator[np.ndarray]:
        """Iterate over views of each text's values."""
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter the values by a boolean mask."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def sorted_sets(self) -> RaggedArray:
        """Return each text's distinct values in ascending order."""
        sorted_array = RaggedArray(self.values.copy(), self.offsets)
        for text_values in sorted_array.lists():
            text_values.sort()
        is_first = np.ones(len(self.values) + 1, np.bool_)
        is_first[1:-1] = sorted_array.values[1:] != sorted_array.values[:-1]
        is_first[self.offsets] = True
        return sorted_array.where(is_first[:-1])

    def reduce(self, ufunc: np.ufunc) -> np.ndarray:
        """Reduce each text's values with a binary ufunc, returning 0 for texts with no values."""
        non_empty = self.lengths() > 0
        result = np.zeros((len(non_empty), *self.values.shape[1:]), self.values.dtype)
        result[non_empty] = ufunc.reduceat(self.values, self.offsets[:-1][non_empty])
        return result

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)


def positions_within_lists(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its list, given the list lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return RaggedArray(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    ).to_arrow()


def slice_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split `batches` into slices that each hold about `size` bytes of `column`."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
        )
        slice_ids = (
            cumulative_bytes // size + np.arange(len(cumulative_bytes)) // SLICE_ROWS
        )
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, end in pairwise([*starts, len(cumulative_bytes)]):
            yield batch.slice(start, end - start)


def apply_text_udf(func: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    """Apply `func` to slices of the `text` column as an Arrow UDF."""

    def apply(texts: pa.Array) -> pa.Array:
        slices = slice_batches_by_bytes(pa.table({"text": texts}).to_batches())
        return pa.concat_arrays([func(batch["text"]) for batch in slices])

    # Mark as nondeterministic so the optimizer does not copy the UDF into filters on its result.
    return arrow_udf(apply, return_type).asNondeterministic()("text")


def to_lowercase_bytes(texts: pa.Array, prefix: bytes, suffix: bytes) -> RaggedArray:
    """Return each text's UTF-8 bytes with A-Z lowercased, wrapped in `prefix` and `suffix`.

    Nulls are treated as empty strings.
    """
    lowered = pc.ascii_lower(texts.fill_null("")).cast(pa.large_binary())
    prefix_scalar, suffix_scalar, separator = (
        pa.scalar(value, pa.large_binary()) for value in (prefix, suffix, b"")
    )
    wrapped = pc.binary_join_element_wise(
        prefix_scalar, lowered, suffix_scalar, separator
    )
    offsets = np.frombuffer(wrapped.buffers()[1], np.int64, len(wrapped) + 1)
    return RaggedArray(
        np.frombuffer(wrapped.buffers()[2], np.uint8, offsets[-1]), offsets
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 that starts at each byte offset."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=1)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to uint64 values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class TokenizedTexts:
    """A batch of texts split into words on whitespace, with A-Z lowercased."""

    def __init__(self, texts: pa.Array):
        self.texts = to_lowercase_bytes(texts, b" ", b" ")
        is_word_byte = np.frombuffer(
            self.texts.values.tobytes().translate(_NOT_SPACE), np.bool_
        )
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2]
        self.lengths = self.ends - self.starts
        self.offsets = np.searchsorted(self.starts, self.texts.offsets)
        self._chunks = sliding_uint64(self.texts.values)

    def beginnings(self, n_bytes: int) -> np.ndarray:
        """Return each word's prefix of `n_bytes` (at most 8) packed into an integer."""
        return (
            self._chunks[self.starts]
            & _LOW_BYTE_MASKS[np.minimum(self.lengths, n_bytes)]
        )

    def hashes(self) -> RaggedArray:
        """Return a signed 64-bit hash of each full word."""
        hashes = splitmix64(self.beginnings(8)) + self.lengths.view(np.uint64)
        long_words = np.flatnonzero(self.lengths > 8)
        n_extra_chunks = (self.lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_extra_chunks)
        byte_offsets = 8 * (positions_within_lists(n_extra_chunks) + 1)
        chunks = self._chunks[self.starts[word_indices] + byte_offsets]
        chunks &= _LOW_BYTE_MASKS[
            np.minimum(self.lengths[word_indices] - byte_offsets, 8)
        ]
        np.add.at(
            hashes,
            word_indices,
            splitmix64(splitmix64(chunks) + byte_offsets.view(np.uint64)),
        )
        return RaggedArray(splitmix64(hashes).view(np.int64), self.offsets)
