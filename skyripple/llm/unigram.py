"""A word unigram model with add-one smoothing, used as a baseline for stronger models."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit

from skyripple.llm.rows import join_results
from skyripple.llm.texts import RaggedArray, TokenizedTexts
from skyripple.llm.vocabulary import count_keys, sum_key_values
from skyripple.session import checkpoint

_END_TOKEN = 0


def _tokenize(texts: pa.Array) -> RaggedArray:
    words = TokenizedTexts(texts).hashes()
    tokens = np.insert(words.values, words.offsets[1:], _END_TOKEN)
    return RaggedArray(tokens, words.offsets + np.arange(len(words.offsets)))


def compute_unigram_scores(docs: DataFrame, is_training: Column) -> DataFrame:
    """Return only the columns that `score_unigrams` adds, with one row per `row_key`."""
    counts = checkpoint(count_keys(docs, _tokenize, is_training))
    total_tokens, vocab_size = counts.agg(
        coalesce(F.sum("count"), lit(0)), count_if(col("count") > 0)
    ).first()
    vocabulary = counts.selectExpr(
        "key", "uses", "double(count > 0) known", "log10(count + 1) log"
    )
    return sum_key_values(docs, _tokenize, vocabulary, ["known", "log"]).select(
        "row_key",
        col("n_keys").alias("n_tokens"),
        col("known").cast("long").alias("n_known"),
        lit(total_tokens).cast("long").alias("train_tokens"),
        (col("log") - col("n_keys") * math.log10(total_tokens + vocab_size + 1)).alias(
            "base_score"
        ),
    )


def score_unigrams(docs: DataFrame, is_training: Column) -> DataFrame:
    """Score every text using the word counts of the rows where `is_training` is true.

    Texts are split on whitespace, with A-Z lowercased and one end token appended; a null or empty
    text has only the end token. Adds `n_tokens`, `n_known` (tokens seen in training),
    `train_tokens` and `base_score`, the text's log10 probability. Duplicate rows are each counted.
    Without training rows every token has probability 1. Empty input gives empty output.
    """
    return join_results(docs, compute_unigram_scores(docs, is_training))
