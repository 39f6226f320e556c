"""Code length of texts under context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

A byte is coded as eight binary decisions. Each decision, given the bits before it, has a tree whose
nodes are the preceding 0, 1, ... `depth` bytes. A node holds the Krichevsky-Trofimov (KT) estimate
of its training bits, and its weighted probability is the mean of that and its children's product.
A bit is predicted by mixing the KT estimates along its path, weighted by how well each fits the
training data. Counts are frozen during scoring, so each text is scored independently.

The model depends only on byte n-gram counts, so the trees are never traversed per text. The code
length of each distinct n-gram is computed once, and a text's code length is the sum over its
n-grams. The subtrees below each two-byte context are processed on the executors; their results are
aggregated into the top two levels, which have a fixed size of 65,536 n-grams.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright

from skyripple.llm.rows import join_results
from skyripple.llm.texts import RaggedArray, sliding_uint64, to_lowercase_bytes
from skyripple.llm.vocabulary import count_keys, sum_key_values
from skyripple.session import checkpoint, get_num_partitions

# Sentinel bytes that never occur in UTF-8: start-of-text padding and the end-of-text marker.
START, END = b"\xfe", b"\xff"
_SUBTREE_DEPTH = 2
_BIT_COLUMNS = [f"bit{bit}" for bit in range(8)]


class _Mixture(NamedTuple):
    """Contribution of a range of tree levels to the prediction of one bit of each n-gram."""

    probability: np.ndarray
    # Remaining mixture weight, assigned to the prediction of the deeper levels.
    remainder: np.ndarray
    # Log weighted probability of the range's top node, split evenly among that node's n-grams.
    evidence: np.ndarray


def _encode_ngrams(texts: pa.Array, depth: int) -> RaggedArray:
    """Pack each byte and its context into an integer, with the oldest byte least significant."""
    data = to_lowercase_bytes(texts, START * depth, END)
    is_complete = np.ones(len(data.values), np.bool_)
    is_complete[data.offsets[1:, None] - 1 - np.arange(depth)] = False
    ngrams = (sliding_uint64(data.values) & np.uint64(256 ** (depth + 1) - 1)).view(
        np.int64
    )
    return RaggedArray(
        ngrams[is_complete], data.offsets - depth * np.arange(len(data.offsets))
    )


def _log_gamma(values: np.ndarray) -> np.ndarray:
    codes, uniques = pd.factorize(values)
    return np.array([math.lgamma(value) for value in uniques.tolist()])[codes]


def _log_kt_probability(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    log_numerator = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5)
    return log_numerator - _log_gamma(zeros + ones + 1.0) - 2 * math.lgamma(0.5)


def _compute_mixture(
    ngrams: np.ndarray,
    counts: np.ndarray,
    bit: int,
    levels: range,
    child_evidence: np.ndarray | None = None,
) -> _Mixture:
    """Compute the mixture over `levels` of one bit's trees, given any deeper levels' evidence."""
    context_bits = 8 * levels[-1]
    is_one = (ngrams >> (context_bits + 7 - bit)) & 1
    prefix_bits = ngrams >> (context_bits + 8 - bit)
    context = ngrams & (2**context_bits - 1)
    nodes, node_idx = np.unique(
        prefix_bits << context_bits | context, return_inverse=True
    )
    log_children = (
        None if child_evidence is None else np.bincount(node_idx, child_evidence)
    )
    probability = np.zeros(len(ngrams))
    remainder = np.ones(len(ngrams))
    for level in reversed(levels):
        ones = np.bincount(node_idx, counts * is_one)
        totals = np.bincount(node_idx, counts)
        log_weighted = log_kt = _log_kt_probability(totals - ones, ones)
        kt_weight = 1.0
        if log_children is not None:
            log_sum = np.logaddexp(log_kt, log_children)
            log_weighted = log_sum - math.log(2)
            kt_weight = np.exp(log_kt - log_sum)[node_idx]
        estimate = (
            np.where(is_one, ones[node_idx], (totals - ones)[node_idx]) + 0.5
        ) / (totals[node_idx] + 1)
        probability = kt_weight * estimate + (1 - kt_weight) * probability
        remainder *= 1 - kt_weight
        if level > levels[0]:
            nodes, parent_idx = np.unique(nodes >> 8, return_inverse=True)
            log_children = np.bincount(parent_idx, log_weighted)
            node_idx = parent_idx[node_idx]
    return _Mixture(
        probability, remainder, (log_weighted / np.bincount(node_idx))[node_idx]
    )


def _rebatch_by_subtree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch rows sorted by `subtree` so that no subtree is split across batches."""
    buffered = []
    for batch in batches:
        subtrees = batch["subtree"].to_numpy()
        last_start = np.searchsorted(subtrees, subtrees[-1])
        if last_start:
            yield pa.Table.from_batches([*buffered, batch.slice(0, last_start)])
            buffered = []
        buffered.append(batch.slice(last_start))
    if buffered:
        yield pa.Table.from_batches(buffered)


def _compute_top_level_mixture(subtrees: DataFrame, depth: int) -> np.ndarray:
    """Return the probability and remainder of levels 0 and 1, indexed by bit and byte bigram."""

    def aggregate_evidence(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in _rebatch_by_subtree(batches):
            ngrams = rows["key"].to_numpy()
            counts = rows["count"].to_numpy()
            pairs, pair_idx = np.unique(ngrams >> 8 * (depth - 1), return_inverse=True)
            columns = {"pair": pairs, "count": np.bincount(pair_idx, counts)}
            for bit, name in enumerate(_BIT_COLUMNS):
                subtree_mixture = _compute_mixture(
                    ngrams, counts, bit, range(_SUBTREE_DEPTH, depth + 1)
                )
                columns[name] = np.bincount(pair_idx, subtree_mixture.evidence)
            yield pa.record_batch(columns)

    sum_columns = ["count", *_BIT_COLUMNS]
    pair_stats = (
        subtrees.mapInArrow(
            aggregate_evidence,
            ", ".join(["pair long", *(f"{name} double" for name in sum_columns)]),
        )
        .groupBy("pair")
        .agg(*(F.sum(name).alias(name) for name in sum_columns))
        .toArrow()
    )
    pairs = pair_stats["pair"].to_numpy()
    counts = pair_stats["count"].to_numpy()
    top_mixture = np.zeros((8, 2, 256**2))
    for bit, name in enumerate(_BIT_COLUMNS):
        mixture = _compute_mixture(
            pairs, counts, bit, range(_SUBTREE_DEPTH), pair_stats[name].to_numpy()
        )
        top_mixture[bit][:, pairs] = mixture.probability, mixture.remainder
    return top_mixture


def compute_ngram_code_lengths(counts: DataFrame, depth: int) -> DataFrame:
    """Return each n-gram's `key` and `uses`, with the code length of its last byte in `bits`."""
    subtrees = checkpoint(
        counts.withColumn(
            "subtree", shiftright("key", 8 * (depth - _SUBTREE_DEPTH)) % 256**2
        )
        .repartitionByRange(get_num_partitions(counts.sparkSession), "subtree")
        .sortWithinPartitions("subtree")
    )
    top_mixture = counts.sparkSession.sparkContext.broadcast(
        _compute_top_level_mixture(subtrees, depth)
    )

    def score_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _rebatch_by_subtree(batches):
            ngrams = rows["key"].to_numpy()
            ngram_counts = rows["count"].to_numpy()
            bits = np.zeros(len(ngrams))
            for bit in range(8):
                subtree_mixture = _compute_mixture(
                    ngrams, ngram_counts, bit, range(_SUBTREE_DEPTH, depth + 1)
                )
                top_probability, remainder = top_mixture.value[bit][
                    :, ngrams >> 8 * (depth - 1)
                ]
                bits -= np.log2(
                    top_probability + remainder * subtree_mixture.probability
                )
            yield pa.record_batch(
                {"key": ngrams, "uses": rows["uses"].to_numpy(), "bits": bits}
            )

    return checkpoint(
        subtrees.mapInArrow(score_ngrams, "key long, uses long, bits double")
    )


def compute_code_lengths(
    docs: DataFrame, is_training: Column, depth: int = 4
) -> DataFrame:
    """Return only the result columns of `score_code_length`, with one row per `row_key`."""
    if not _SUBTREE_DEPTH <= depth <= 6:
        raise ValueError("depth must be between 2 and 6 bytes")
    extract_ngrams = partial(_encode_ngrams, depth=depth)
    vocabulary = compute_ngram_code_lengths(
        count_keys(docs, extract_ngrams, is_training), depth
    )
    return sum_key_values(docs, extract_ngrams, vocabulary, ["bits"]).select(
        "row_key",
        col("bits").alias("code_bits"),
        (col("bits") / col("n_keys")).alias("bits_per_byte"),
        (-col("bits") * math.log10(2)).alias("log10_probability"),
    )


def score_code_length(
    docs: DataFrame, is_training: Column, depth: int = 4
) -> DataFrame:
    """Score every text using context trees trained on the rows where `is_training` is true.

    Texts are encoded as UTF-8 with A-Z lowercased, followed by an end marker that counts as a byte;
    a null or empty text is just the marker. Adds `code_bits`, `bits_per_byte` and
    `log10_probability`. Duplicate rows are each counted. With no training rows, every byte costs
    eight bits. Empty input produces an empty result.

    Each task holds one subtree in memory at a time. A subtree has at most 256 ** (depth - 1)
    n-grams regardless of corpus size, and far fewer for natural text. A task also needs tens of
    bytes of memory per byte of its longest text.
    """
    return join_results(docs, compute_code_lengths(docs, is_training, depth))
