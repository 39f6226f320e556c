"""Detect toxic passages as maximal scoring segments of token log-odds.

A single linear scan finds all maximal segments of a text (Ruzzo and Tompa, 1999). In clean text of
n tokens, the expected number of segments scoring above s is about K n exp(-lambda s), so the top
score follows an extreme-value distribution (Karlin and Altschul, 1993). This expected count
determines which passages are significant regardless of text length, and their sum statistic is the
document's evidence score. K, lambda and the calibration from evidence to probability are fitted on
out-of-fold scores: each example is scored by a lexicon that was not trained on it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, exp, expr, log, pmod, transform

from skyripple.llm.lexicon import FOLDS, MIN_LOG_ODDS, Lexicon
from skyripple.llm.rows import row_key, sample_per_label
from skyripple.llm.shingles import ShingleSimilarity
from skyripple.llm.texts import (
    RaggedArray,
    matrix_to_list_array,
    splitmix64,
    apply_text_udf,
)
from skyripple.llm.tokens import Tokens
from skyripple.operators.skew import prepare_lookup
from skyripple.session import checkpoint

# Number of MinHashes per example, used to estimate how many near-duplicates it has.
_NUM_MINHASHES = 9
_PASSAGE_TYPE = pa.struct(
    {"start": pa.int64(), "end": pa.int64(), "log_odds": pa.float64()}
)
_SCAN_SCHEMA = (
    "n_tokens long, passages array<struct<start: long, end: long, log_odds: double>>"
)


class Segment(NamedTuple):
    """A span bounded by positive-scoring tokens, with the cumulative score before and after it."""

    first: int
    last: int
    low: float
    high: float
    # Index of the nearest earlier segment with a smaller `low`, or -1. These back-pointers keep
    # the scan linear.
    lower: int


def find_maximal_segments(
    lows: Sequence[float], highs: Sequence[float]
) -> list[Segment]:
    """Find all maximal segments from the cumulative scores before and after each positive token."""
    segments: list[Segment] = []
    for last, (low, high) in enumerate(zip(lows, highs)):
        first, prev_idx = last, len(segments) - 1
        while prev_idx >= 0:
            prev = segments[prev_idx]
            if prev.low < low:
                if prev.high >= high:
                    break
                first, low = prev.first, prev.low
                del segments[prev_idx:]
            prev_idx = prev.lower
        segments.append(Segment(first, last, low, high, prev_idx))
    return segments


def _scan(words: Tokens, scores: np.ndarray) -> pa.StructArray:
    """Return each text's token count and its maximal segments as code point spans."""
    cumulative = np.append(0, np.cumsum(scores))
    passages = []
    for indices in (
        RaggedArray(np.arange(len(scores)), words.tokens.offsets)
        .where(scores > 0)
        .lists()
    ):
        starts, ends = words.starts[indices].tolist(), words.ends[indices].tolist()
        segments = find_maximal_segments(
            cumulative[indices].tolist(), cumulative[indices + 1].tolist()
        )
        passages.append(
            [(starts[s.first], ends[s.last], s.high - s.low) for s in segments]
        )
    return pa.StructArray.from_arrays(
        [words.tokens.lengths(), pa.array(passages, pa.list_(_PASSAGE_TYPE))],
        ["n_tokens", "passages"],
    )


@dataclass(frozen=True)
class NullDistribution:
    """Distribution of segments in clean text: `rate` per token and exponential score `decay`."""

    rate: float
    decay: float
    # E-value threshold: a passage is significant if clean text of the same length is expected to
    # contain at most this many passages that score as high.
    significance: float = 0.1

    @classmethod
    def fit(cls, clean_scans: DataFrame) -> NullDistribution:
        """Fit by maximum likelihood, with a pseudocount of one in case there are no segments."""
        excess = (
            f"aggregate(passages, 0D, (sum, p) -> sum + p.log_odds - {MIN_LOG_ODDS})"
        )
        sums = (
            expr(f"sum(weight * {term})")
            for term in ("n_tokens", "size(passages)", excess)
        )
        tokens, segments, excess = (
            1 + (total or 0) for total in clean_scans.agg(*sums).first()
        )
        return cls(segments / tokens, segments / excess)

    def significant(self) -> Column:
        """Return the significant `passages`, each with its `surprise` (negative log E-value)."""
        log_expected = log(col("n_tokens") * self.rate)
        scored = transform(
            "passages",
            lambda passage: passage.withField(
                "surprise",
                self.decay * (passage["log_odds"] - MIN_LOG_ODDS) - log_expected,
            ),
        )
        return F.filter(
            scored, lambda passage: passage["surprise"] >= -np.log(self.significance)
        )


def _evidence_score() -> Column:
    """Return log(1 - log p), where p is the probability of r passages with total surprise T.

    Here p = exp(-T) T ** (r - 1) / (r! (r - 1)!), counting significant passages only. The highest
    single-passage surprise is used as a lower bound on -log p.
    """
    total = "aggregate(passages.surprise, 0D, (sum, surprise) -> sum + surprise)"
    log_factorials = "aggregate(sequence(2, size(passages)), 0D, (sum, r) -> sum + ln(r) + ln(r - 1))"
    statistic = f"{total} - (size(passages) - 1) * ln({total}) + {log_factorials}"
    combined = f"IF(size(passages) > 1, {statistic}, 0D)"
    return expr(f"log1p(greatest({combined}, array_max(passages.surprise)))")


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, its null distribution of segments, and a logistic calibration of the evidence."""

    lexicon: Lexicon
    chance: NullDistribution
    slope: float
    intercept: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `n_tokens`, the significant `passages` and the `toxicity` probability.

        Each passage has 0-based `start` and exclusive `end` offsets in code points. Texts without
        passages, including null and empty ones, get the model's lowest probability. Ties between
        spans are broken in favour of the shorter one. Empty input gives empty output. A task needs
        about 60 bytes per code point of its longest text.
        """
        scanned = self.lexicon.scan(docs, _scan, _SCAN_SCHEMA)
        return scanned.withColumn("passages", self.chance.significant()).withColumn(
            "toxicity", 1 / (1 + exp(-self.slope * _evidence_score() - self.intercept))
        )


def build_weighted_examples(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Return labelled rows with `label`, `fold` and `weight`. Near-duplicates share a weight of 1.

    An example gets weight 1/n if most of its MinHashes are shared by n examples, so boilerplate
    such as a common footer does not down-weight it. Duplicates are also assigned to the same fold.
    """

    def compute_minhashes(texts: pa.Array) -> pa.Array:
        values, offsets = ShingleSimilarity().shingle_sets(texts)
        permutations = (
            splitmix64(values.view(np.uint64) + n).view(np.int64)
            for n in range(_NUM_MINHASHES)
        )
        minima = [
            RaggedArray(hashes, offsets).reduce(np.minimum) for hashes in permutations
        ]
        return matrix_to_list_array(np.column_stack(minima))

    join_keys = ["row_key", "label"]
    rows = docs.select("doc_id", "text").join(prepare_lookup(labelled), "doc_id")
    signatures = rows.select(
        row_key(),
        "label",
        apply_text_udf(compute_minhashes, "array<long>").alias("hashes"),
    )
    exploded = checkpoint(signatures).selectExpr(
        *join_keys, "hashes[0] AS first", "explode(hashes) AS hash"
    )
    shared_hashes = exploded.groupBy("label", "hash").count().where("count > 1")
    weights = (
        exploded.join(prepare_lookup(shared_hashes), ["label", "hash"], "left").groupBy(
            *join_keys, pmod("first", FOLDS).alias("fold")
        )
        # Round the weights so that their sums are exact regardless of summation order.
        .agg(expr("ceil(pow(2, 24) / median(nvl(count, 1))) / pow(2, 24) AS weight"))
    )
    return (
        rows.select("*", row_key())
        .join(prepare_lookup(weights), join_keys)
        .drop("row_key")
    )


def _fit_logistic(
    evidence: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> tuple[float, float]:
    """Fit slope and intercept with a weak ridge penalty, by Newton's method with step halving."""
    design = np.column_stack([evidence, np.ones(len(evidence))])
    ridge = 0.1
    # Without training data, the prior favours the clean class.
    coefs = prior = np.array([0.0, -1.0])

    def loss(candidate: np.ndarray) -> float:
        logits = design @ candidate
        penalty = ridge / 2 * sum((candidate - prior) ** 2)
        return sample_weights @ (np.logaddexp(0, logits) - labels * logits) + penalty

    while True:
        probs = np.exp(-np.logaddexp(0, -design @ coefs))
        hessian = design.T * sample_weights * probs * (
            1 - probs
        ) @ design + ridge * np.eye(2)
        gradient = design.T * sample_weights @ (probs - labels) + ridge * (
            coefs - prior
        )
        step = np.linalg.solve(hessian, gradient)
        while loss(coefs - step) > loss(coefs):
            step /= 2
        coefs = coefs - step
        if np.abs(step).max() < 1e-7:
            return max(float(coefs[0]), 0.0), float(coefs[1])


def _sampling_bias(labelled: DataFrame, max_per_label: int) -> float:
    """Return the increase in toxicity log-odds caused by capping the examples per label."""
    label_counts = labelled.agg(
        count_if(col("label") == 0), count_if(col("label") == 1)
    ).first()
    n_clean, n_toxic = (max(count, max_per_label) for count in label_counts)
    return float(np.log(n_clean / n_toxic))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_per_label: int = 50_000
) -> ToxicityModel:
    """Fit a token-based toxicity model from `labels` (`doc_id`, `toxic`).

    Uses the full text of at most `max_per_label` documents per class. Null labels are skipped. A
    group of duplicates and near-duplicates has about the weight of one document, so a heavily
    duplicated text does not bias the scores of its ordinary words. Without toxic examples, no text
    is classified as toxic.
    """
    labelled = labels.selectExpr("doc_id", "int(boolean(toxic)) AS label").dropna()
    examples = build_weighted_examples(docs, sample_per_label(labelled, max_per_label))
    lexicon = Lexicon(examples)
    scans = checkpoint(
        lexicon.scan(examples, _scan, _SCAN_SCHEMA, edition=col("fold")).drop("text")
    )
    null_dist = NullDistribution.fit(scans.where("label = 0"))
    significant = scans.withColumn("passages", null_dist.significant())
    scored = significant.select(_evidence_score(), "label", "weight").toArrow()
    slope, intercept = _fit_logistic(*(column.to_numpy() for column in scored.columns))
    intercept -= _sampling_bias(labelled, max_per_label)
    return ToxicityModel(lexicon, null_dist, slope, intercept)
