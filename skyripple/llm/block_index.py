"""Block-max pruning within one shard of documents (Mallia, Suel and Tonellotto, 2024).

Documents are ordered by similarity and partitioned into blocks of consecutive documents. Each
block stores the maximum and minimum weight of every term (here, a vector component) and a forward
index of its documents. The query-weighted sum of the term maxima is an upper bound on the score of
every document in the block. Each query visits blocks in descending order of that bound, scores
them using their forward indexes, and stops when the bound drops below its k-th best score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

NO_SCORE = np.iinfo(np.int64).min + 1
_NO_ID = np.iinfo(np.int64).max
# Maximum number of blocks scored per query in one search iteration.
_BLOCK_BATCH_SIZE = 64


def estimate_principal_direction(vectors: np.ndarray) -> np.ndarray:
    """Estimate the principal direction by one power iteration from the point farthest from the mean."""
    centred = vectors - vectors.mean(axis=0)
    return centred @ centred[np.square(centred).sum(axis=1).argmax()] @ centred


def _partition_into_blocks(
    vectors: np.ndarray, rows: np.ndarray, block_size: int
) -> Iterator[np.ndarray]:
    """Yield blocks of row indices by recursively bisecting along the principal direction."""
    if len(rows) <= block_size:
        yield rows
        return
    rows = rows[np.argsort(vectors[rows] @ estimate_principal_direction(vectors[rows]))]
    split = block_size * math.ceil(len(rows) / block_size / 2)
    yield from _partition_into_blocks(vectors, rows[:split], block_size)
    yield from _partition_into_blocks(vectors, rows[split:], block_size)


def _max_score_magnitude(
    queries: np.ndarray, minima: np.ndarray, maxima: np.ndarray
) -> float:
    return (
        np.abs(queries.astype(float)).sum(axis=1).max() * np.abs([minima, maxima]).max()
    )


def score_upper_bounds(
    queries: np.ndarray, minima: np.ndarray, maxima: np.ndarray
) -> np.ndarray:
    """Return a score upper bound per query and bounding box, with a margin for rounding error."""
    bounds = np.maximum(queries, 0) @ maxima.T + np.minimum(queries, 0) @ minima.T
    return bounds + 1e-9 * _max_score_magnitude(queries, minima, maxima)


class BlockIndex:
    """Block-max index of one document shard. `blocks_scored` counts (query, block) evaluations."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, block_size: int):
        blocks = list(_partition_into_blocks(vectors, np.arange(len(ids)), block_size))
        self._ids = [ids[rows] for rows in blocks]
        self._forward = [vectors[rows] for rows in blocks]
        self.highest = np.array(
            [block.max(axis=0) for block in self._forward], np.float64
        )
        self.lowest = np.array(
            [block.min(axis=0) for block in self._forward], np.float64
        )
        self.blocks_scored = 0

    def search(
        self,
        ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        min_scores: np.ndarray | int = NO_SCORE,
    ) -> pa.Table:
        """Return each query's top-k documents that score at least its `min_scores` value.

        Self-matches are excluded, and ties are broken by the smaller id.
        """
        bounds = np.maximum(
            score_upper_bounds(queries, self.lowest, self.highest), NO_SCORE
        )
        # Sum scores in the fastest exact dtype, falling back to arbitrary-precision integers.
        magnitude = _max_score_magnitude(queries, self.lowest, self.highest)
        exact_dtype = (
            np.float64
            if magnitude < 2**52
            else np.int64 if magnitude < 2**62 else object
        )
        weights = queries.astype(exact_dtype)
        order = np.argsort(-bounds, axis=1)
        bounds = np.take_along_axis(bounds, order, axis=1)
        top_scores = np.full((k, len(ids)), min_scores).T
        top_ids = np.full((len(ids), k), _NO_ID)

        start = 0
        while start < order.shape[1]:
            batch = slice(start, start + min(start + 1, _BLOCK_BATCH_SIZE))
            query_indices, offsets = np.nonzero(bounds[:, batch] >= top_scores[:, -1:])
            if not len(query_indices):
                break
            blocks = order[query_indices, start + offsets]
            hits = self._score(blocks, query_indices, ids, weights, top_scores[:, -1])
            _merge_top_k(top_scores, top_ids, *map(np.concatenate, zip(*hits)))
            start = batch.stop
        is_filled = top_ids < _NO_ID
        query_ids = np.broadcast_to(ids[:, None], is_filled.shape)
        return pa.table(
            {
                "query_id": query_ids[is_filled],
                "id": top_ids[is_filled],
                "score": top_scores[is_filled],
            }
        )

    def _score(
        self, blocks, query_indices, ids, queries, kth_scores
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield per block the (query indices, scores, doc ids) reaching each query's k-th score."""
        self.blocks_scored += len(blocks)
        order = np.argsort(blocks)
        unique_blocks, starts = np.unique(blocks[order], return_index=True)
        for block, block_queries in zip(
            unique_blocks, np.split(query_indices[order], starts[1:])
        ):
            scores = queries[block_queries] @ self._forward[block].T
            query_idx, doc_idx = np.nonzero(
                np.maximum(scores, NO_SCORE) >= kth_scores[block_queries, None]
            )
            not_self = ids[block_queries[query_idx]] != self._ids[block][doc_idx]
            query_idx = query_idx[not_self]
            doc_idx = doc_idx[not_self]
            yield block_queries[query_idx], scores[query_idx, doc_idx].astype(
                np.int64
            ), self._ids[block][doc_idx]


def _merge_top_k(top_scores, top_ids, query_indices, scores, ids) -> None:
    """Merge new hits into each query's sorted top-k scores and ids, in place."""
    k = top_scores.shape[1]
    updated = np.unique(query_indices)
    query_indices = np.append(np.repeat(updated, k), query_indices)
    scores = np.append(top_scores[updated], scores)
    ids = np.append(top_ids[updated], ids)
    order = np.lexsort((ids, -scores, query_indices))
    top_indices = order[
        np.searchsorted(query_indices[order], updated)[:, None] + np.arange(k)
    ]
    top_scores[updated], top_ids[updated] = scores[top_indices], ids[top_indices]
