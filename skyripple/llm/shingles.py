"""Jaccard similarity of texts, based on their word shingles."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skyripple.llm.rows import salted_join
from skyripple.llm.texts import (
    RaggedArray,
    TokenizedTexts,
    splitmix64,
    slice_batches_by_bytes,
)
from skyripple.session import checkpoint

_SIDES = ["left", "right"]
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class ShingleSimilarity:
    """Matches texts whose `width`-word shingles have a Jaccard similarity of at least `percent`."""

    width: int = 5
    percent: int = 75

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive, and percent between 1 and 100")

    def shingle_sets(self, texts: pa.Array) -> RaggedArray:
        """Return each text's sorted, distinct shingle hashes.

        A text with fewer than `width` words forms a single shingle.
        """
        word_hashes = TokenizedTexts(texts).hashes()
        n_words = word_hashes.lengths()
        total_words = len(word_hashes.values)
        remaining = np.repeat(word_hashes.offsets[1:], n_words) - np.arange(total_words)
        padded = np.append(word_hashes.values, np.zeros(self.width, np.int64)).view(
            np.uint64
        )
        hashes = np.zeros(total_words, np.uint64)
        for offset in range(self.width):
            hashes *= _HASH_MULTIPLIER
            hashes += padded[offset : offset + total_words] * (remaining > offset)
        is_complete = remaining >= np.repeat(np.minimum(n_words, self.width), n_words)
        return (
            RaggedArray(splitmix64(hashes).view(np.int64), word_hashes.offsets)
            .where(is_complete)
            .sorted_sets()
        )

    def sizes_allow(
        self, left_sizes: np.ndarray, right_sizes: np.ndarray
    ) -> np.ndarray:
        """Return whether sets of these sizes could reach the similarity threshold."""
        return 100 * np.minimum(left_sizes, right_sizes) >= self.percent * np.maximum(
            left_sizes, right_sizes
        )

    def links(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether two shingle sets meet the similarity threshold."""
        n_shared = len(np.intersect1d(left, right, assume_unique=True))
        return n_shared > 0 and 100 * n_shared >= self.percent * (
            len(left) + len(right) - n_shared
        )

    def confirm(self, pairs: DataFrame, texts: DataFrame) -> DataFrame:
        """Keep the `left`/`right` ID pairs whose full texts meet the similarity threshold.

        The join is salted, so a document with many candidate pairs is spread across tasks.
        """

        def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches_by_bytes(batches, "left_text"):
                shingles = (
                    self.shingle_sets(batch[f"{side}_text"]).lists() for side in _SIDES
                )
                yield batch.select(_SIDES).filter(pa.array(map(self.links, *shingles)))

        texts_by_side = {
            s: texts.selectExpr(f"doc_id AS {s}", f"text AS {s}_text") for s in _SIDES
        }
        return salted_join(checkpoint(pairs), texts_by_side).mapInArrow(
            verify_pairs, "left long, right long"
        )
