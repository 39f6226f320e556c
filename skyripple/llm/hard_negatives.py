"""Mine hard negatives using a secondary sort.

Each scored pair is encoded as a composite key of anchor, descending score and id. A single shuffle
partitions by anchor and sorts by the full key, so each anchor's pairs are streamed from highest to
lowest score. Each positive opens a score window, and each negative is assigned to every window that
is still open. Only the open windows and a few tied negatives are held in memory, never all of an
anchor's pairs.

Scores are computed by multiplying a batch of anchors with a shard of rows. Only pairs that can
appear in the result are encoded: the first pass finds each anchor's positives, and the second takes
each shard's local top-k negatives per window, which together include the global top-k.
"""

from __future__ import annotations

import math
import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, desc, expr, lit, lpad, unhex

from skyripple.llm.rows import top_n_per_key
from skyripple.llm.vectors import (
    ExactMatrixMultiplier,
    to_matrix,
    map_tiles,
    prepare_vectors,
)
from skyripple.session import checkpoint, get_num_partitions

_PAIR_SCHEMA = "anchor_id long, id long, score long"
_TRIPLET_SCHEMA = """anchor_id long, positive_id long, rank int, negative_id long,
    positive_score long, negative_score long"""
# A sort key is three big-endian longs. Flipping the sign bit makes the bytes sort in ascending
# numeric order; flipping all other bits instead makes them sort in descending order.
_KEY_FORMAT = ">3q"
_ASCENDING, _DESCENDING = -(2**63), 2**63 - 1


@dataclass(frozen=True)
class MiningConfig:
    """Maximum number of positives per anchor and negatives per positive.

    A negative must score between `percent`% and 100% of its positive's score.
    """

    positives: int = 5
    negatives: int = 5
    percent: int = 80

    def __post_init__(self):
        if min(self.positives, self.negatives) < 1 or not 0 <= self.percent <= 100:
            raise ValueError("counts must be positive, and percent between 0 and 100")

    def lowest(self, positive_score: int) -> int:
        """Return the minimum integer score in a positive's window."""
        return -(-self.percent * positive_score // 100)


class ScoredPair(NamedTuple):
    """An anchor paired with either one of its positives or a row with a different label."""

    anchor_id: int
    score: int
    id: int
    is_positive: bool


@dataclass
class _NegativeWindow:
    positive: ScoredPair
    lowest: int
    taken: int = 0

    def take(self, negative: ScoredPair) -> tuple[int, ...]:
        self.taken += 1
        anchor_id, score, positive_id, _ = self.positive
        return anchor_id, positive_id, self.taken, negative.id, score, negative.score


def stream_triplets(
    pairs: Iterable[ScoredPair], mining: MiningConfig
) -> Iterator[tuple[int, ...]]:
    """Yield triplet rows from pairs sorted by anchor, descending score and id."""
    for _, anchor_pairs in groupby(pairs, attrgetter("anchor_id")):
        windows: list[_NegativeWindow] = []
        for score, tied_pairs in groupby(anchor_pairs, attrgetter("score")):
            windows = [window for window in windows if score >= window.lowest]
            # A window includes its positive's score, so buffer tied negatives that sort before it.
            tied_negatives: list[ScoredPair] = []
            for pair in tied_pairs:
                if not pair.is_positive:
                    yield from (
                        w.take(pair) for w in windows if w.taken < mining.negatives
                    )
                    if len(tied_negatives) < mining.negatives:
                        tied_negatives.append(pair)
                elif score >= mining.lowest(score):
                    windows.append(_NegativeWindow(pair, mining.lowest(score)))
                    yield from map(windows[-1].take, tied_negatives)


def _encode_sort_key() -> Column:
    xor_masks = {"anchor_id": _ASCENDING, "score": _DESCENDING, "id": _ASCENDING}
    parts = (
        lpad(F.hex(col(name).bitwiseXOR(mask)), 16, "0")
        for name, mask in xor_masks.items()
    )
    return unhex(concat(*parts))


def _decode_pair(record: tuple[bytes, bool]) -> ScoredPair:
    anchor_id, score, row_id = struct.unpack(_KEY_FORMAT, record[0])
    return ScoredPair(
        anchor_id ^ _ASCENDING, score ^ _DESCENDING, row_id ^ _ASCENDING, record[1]
    )


def _anchor_hash(key: bytes) -> int:
    return zlib.crc32(key[:8])


@dataclass(frozen=True)
class _TileScorer:
    """Score a batch of anchors against a shard of rows to find positive and negative candidates."""

    mining: MiningConfig
    width: int
    part_values: int

    def _scored(
        self, anchors: pa.Table, shard: pa.Table
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each anchor's scores against all rows of the shard, with a same-label mask."""
        labels = pc.unique(anchors["label"])
        anchor_labels, shard_labels = (
            pc.index_in(table["label"], labels).fill_null(-1).to_numpy()
            for table in (anchors, shard)
        )
        vectors = to_matrix(anchors["vector"], self.width)
        multiplier = ExactMatrixMultiplier(to_matrix(shard["vector"], self.width))
        block_size = math.ceil(self.part_values / 4 / (len(shard) + 1))
        for start in range(0, len(anchors), block_size):
            block = multiplier.scores(vectors[start : start + block_size])
            yield from (
                (scores, shard_labels == label)
                for scores, label in zip(block, anchor_labels[start:])
            )

    def positives(self, anchors: pa.Table, shard: pa.Table) -> pa.Table:
        """Return each anchor's top-k same-label rows in this shard, excluding the anchor itself."""
        ids = shard["id"].to_numpy()
        k = self.mining.positives
        candidates = []
        for anchor_id, (scores, same_label) in zip(
            anchors["id"].to_numpy(), self._scored(anchors, shard)
        ):
            indices = _top_k_indices(
                np.flatnonzero(same_label & (ids != anchor_id)), scores, ids, k
            )
            candidates.append((ids[indices], scores[indices]))
        return _build_pairs_table(anchors, candidates)

    def negatives(self, anchors: pa.Table, shard: pa.Table) -> pa.Table:
        """Return this shard's top-k different-label rows for each of an anchor's score windows."""
        ids = shard["id"].to_numpy()
        k = self.mining.negatives
        candidates = []
        for positive_scores, (scores, same_label) in zip(
            anchors["tops"].to_pylist(), self._scored(anchors, shard)
        ):
            windows = [(self.mining.lowest(score), score) for score in positive_scores]
            eligible = np.flatnonzero((scores >= min(windows)[0]) & ~same_label)
            per_window = (
                eligible[(low <= scores[eligible]) & (scores[eligible] <= high)]
                for low, high in windows
            )
            indices = np.unique(
                np.concatenate(
                    [_top_k_indices(idx, scores, ids, k) for idx in per_window]
                )
            )
            candidates.append((ids[indices], scores[indices]))
        return _build_pairs_table(anchors, candidates)


def _top_k_indices(
    indices: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int
) -> np.ndarray:
    """Select the top `k` of `indices` by descending score, then id. Output order is unspecified."""
    if len(indices) <= k:
        return indices
    indices = indices[scores[indices] >= np.partition(scores[indices], -k)[-k]]
    return indices[np.lexsort((ids[indices], ~scores[indices]))[:k]]


def _build_pairs_table(
    anchors: pa.Table, candidates: list[tuple[np.ndarray, np.ndarray]]
) -> pa.Table:
    ids, scores = np.concatenate([np.empty((2, 0), np.int64), *candidates], axis=1)
    anchor_ids = np.repeat(
        anchors["id"].to_numpy(),
        [len(candidate_ids) for candidate_ids, _ in candidates],
    )
    return pa.table({"anchor_id": anchor_ids, "id": ids, "score": scores})


def mine_hard_negatives(
    df: DataFrame,
    is_anchor: Column,
    mining: MiningConfig = MiningConfig(),
    part_values: int = 2**22,
) -> DataFrame:
    """Find the hardest negatives for each (anchor, positive) pair that do not outscore the positive.

    `df` has `id`, `label` and an integer `vector`, as produced by `quantize`, and `is_anchor` is a
    predicate on those columns. Rows are ranked by descending inner product with the anchor, with
    ties broken by the smaller id. Positives are the top-ranked other rows with the anchor's label.
    Negatives are the top-ranked rows with a different label in a positive's score window, which is
    empty if the positive's score is below 0. Returns `anchor_id`, `positive_id`, `rank` (1-based),
    `negative_id`, `positive_score` and `negative_score`.

    Rows with a null id, label, vector or vector component are dropped, and duplicate ids are
    resolved by keeping the minimum row. Shorter vectors are zero-padded, other columns are ignored,
    and empty input produces empty output. A score that overflows a long raises an error. Each task
    holds about `part_values` vector components per side, regardless of how many rows share a label
    or a vector.
    """
    spark = df.sparkSession
    df, n_rows, width = prepare_vectors(df, "label")
    anchors = df.where(is_anchor)
    n_batches = max(math.ceil(anchors.count() * width / part_values), 1)
    # Every shard adds its local top-k pairs to the sort, so use no more shards than necessary.
    n_cores = spark.sparkContext.defaultParallelism
    n_shards = math.ceil(max(n_rows * width / part_values, n_cores / n_batches))
    scorer = _TileScorer(mining, width, part_values)

    positive_candidates = map_tiles(
        anchors, n_batches, df, n_shards, scorer.positives, _PAIR_SCHEMA
    )
    positives = top_n_per_key(
        positive_candidates, "anchor_id", [desc("score"), "id"], mining.positives
    )
    positives = checkpoint(positives)
    positive_scores = positives.groupBy(col("anchor_id").alias("id")).agg(
        expr("collect_set(score) tops")
    )
    anchors = anchors.join(positive_scores, "id")
    negatives = map_tiles(
        anchors, n_batches, df, n_shards, scorer.negatives, _PAIR_SCHEMA
    )

    records = positives.select(_encode_sort_key(), lit(True)).union(
        negatives.select(_encode_sort_key(), lit(False))
    )
    triplets = (
        records.rdd.map(lambda row: (bytes(row[0]), row[1]))
        .repartitionAndSortWithinPartitions(get_num_partitions(spark), _anchor_hash)
        .map(_decode_pair)
        .mapPartitions(partial(stream_triplets, mining=mining))
    )
    return spark.createDataFrame(triplets, _TRIPLET_SCHEMA, verifySchema=False)
