"""Generate near-duplicate candidates with a MinHash LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree labels a document with its own sequence of MinHash digits and is represented as the
documents sorted by label. A bucket is the set of documents that share a label prefix; longer
prefixes indicate higher similarity. Each document's prefix is extended until its bucket fits in a
leaf, and the other documents in that bucket become its candidates. Dense parts of the corpus are
therefore searched at greater depth.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import posexplode

from skyripple.llm.shingles import ShingleSimilarity
from skyripple.llm.texts import RaggedArray, splitmix64

_DIGIT_BITS = 4


@dataclass(frozen=True)
class ForestConfig:
    """Parameters of an LSH forest.

    Two documents with similarity s share no bucket with probability (1 - s ** min_depth) ** trees.
    With the defaults, this false negative rate is 5e-6 at s = 0.75 and 5e-8 at s = 0.8.
    """

    trees: int = 32
    min_depth: int = 4
    max_depth: int = 8
    leaf_size: int = 8
    seed: int = 0

    def __post_init__(self):
        if (
            not 1 <= self.min_depth <= self.max_depth <= self.min_depth + 6
            or self.leaf_size < 2
        ):
            raise ValueError(
                "max_depth must be 0 to 6 beyond min_depth, and leaf_size at least 2"
            )

    def deepened(self, depth: int, similarity: ShingleSimilarity) -> list[ForestConfig]:
        """Return enough forests of the given `depth` to match this forest's recall when combined."""
        threshold = min(similarity.percent / 100, 0.99)
        n_forests = math.ceil(
            math.log1p(-(threshold**self.min_depth)) / math.log1p(-(threshold**depth))
        )
        return [
            ForestConfig(self.trees, depth, depth, seed=self.seed + 2 + i)
            for i in range(n_forests)
        ]

    def labels(self, shingle_sets: RaggedArray) -> np.ndarray:
        """Compute a label per set and tree: a hash of the first `min_depth` digits, then the rest."""
        non_empty = shingle_sets.lengths() > 0
        starts = shingle_sets.offsets[:-1][non_empty]
        values = shingle_sets.values.astype(np.uint32)
        n_hashes = self.max_depth * self.trees
        multipliers = splitmix64(
            np.arange(1, n_hashes + 1, dtype=np.uint64)
            + np.uint64(self.seed * n_hashes)
        )
        minhashes = np.zeros((n_hashes, len(non_empty)), np.uint64)
        permuted = np.empty_like(values)
        for row, multiplier in zip(minhashes, multipliers.astype(np.uint32) | 1):
            row[non_empty] = np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts
            )
        labels = np.zeros((self.trees, len(non_empty)), np.uint64)
        for depth, digits in enumerate(
            minhashes.reshape(self.max_depth, self.trees, -1)
        ):
            if depth < self.min_depth:
                labels = splitmix64(labels + digits)
            else:
                labels = labels << _DIGIT_BITS | splitmix64(digits) >> (
                    64 - _DIGIT_BITS
                )
        return labels.T.astype(np.int64)

    def neighbours(
        self, sketches: DataFrame, similarity: ShingleSimilarity
    ) -> DataFrame:
        """Find candidate pairs among rows with `doc_id`, `n_shingles` and `labels`.

        Each output row has the smaller id in `left`, the larger id in `right`, and the total length
        of their common prefixes in `closeness`. A null `right` flags `left` as an overflow document:
        it may not have been paired with every document in its top-level buckets.

        The trees are range-partitioned and sorted, so a very large bucket spans many tasks.
        """
        sort_cols = ["tree", "label", "doc_id"]

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from self._scan(batch, similarity)

        return (
            sketches.select(
                "doc_id", "n_shingles", posexplode("labels").alias("tree", "label")
            )
            .repartitionByRange(*sort_cols)
            .sortWithinPartitions(*sort_cols)
            .mapInArrow(scan_partition, "left long, right long, closeness long")
            .groupBy("left", "right")
            .agg(F.sum("closeness").alias("closeness"))
        )

    def _scan(
        self, batch: pa.RecordBatch, similarity: ShingleSimilarity
    ) -> Iterator[pa.RecordBatch]:
        ids, sizes, trees, labels = (column.to_numpy() for column in batch.columns)
        depths = range(self.min_depth, self.max_depth + 1)
        adjacent_prefix_len = np.zeros(len(ids) - 1, np.int64)
        for depth in depths:
            prefixes = labels >> _DIGIT_BITS * (self.max_depth - depth)
            adjacent_prefix_len[
                (prefixes[1:] == prefixes[:-1]) & (trees[1:] == trees[:-1])
            ] = depth

        leaf_depth = np.full(len(ids), self.max_depth + 1)
        for depth in reversed(depths):
            buckets = np.cumsum(np.append(0, adjacent_prefix_len < depth))
            leaf_depth[np.bincount(buckets)[buckets] <= self.leaf_size] = depth
        # The first and last top-level buckets may continue in another batch.
        overflow_ids = ids[
            (leaf_depth > self.min_depth) | (buckets == 0) | (buckets == buckets[-1])
        ]
        nulls = pa.nulls(len(overflow_ids), pa.int64())
        yield pa.record_batch(
            {"left": overflow_ids, "right": nulls, "closeness": nulls}
        )

        prefix_len = adjacent_prefix_len
        for step in range(1, min(self.leaf_size, len(ids))):
            # Adjacent rows only need to share a top-level bucket, even if they are in different
            # leaves or no depth makes their bucket small enough.
            indices = np.flatnonzero(
                prefix_len >= (leaf_depth[:-step] if step > 1 else self.min_depth)
            )
            sizes_compatible = similarity.sizes_allow(
                sizes[indices], sizes[indices + step]
            )
            indices = indices[sizes_compatible & (ids[indices] != ids[indices + step])]
            left, right = np.sort([ids[indices], ids[indices + step]], axis=0)
            yield pa.record_batch(
                {"left": left, "right": right, "closeness": prefix_len[indices]}
            )
            prefix_len = np.minimum(prefix_len[:-1], adjacent_prefix_len[step:])
