"""Count and look up integer keys extracted from texts, such as words, n-grams or shingles.

The vocabulary grows with the corpus and is heavily skewed: a few keys account for most occurrences.
It is therefore split in two. A bounded head of the most frequent keys is broadcast, and only
occurrences of the remaining rare keys go through a shuffle join, which then has no hot keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, explode, floor, lit, log2

from skyripple.llm.rows import ROW_KEY_SCHEMA, row_key
from skyripple.llm.texts import SLICE_BYTES, RaggedArray, slice_batches_by_bytes
from skyripple.session import MAX_BROADCAST_ROWS, checkpoint

KeyExtractor = Callable[[pa.Array], RaggedArray]


def count_keys(
    docs: DataFrame, extract_keys: KeyExtractor, is_training: Column | None = None
) -> DataFrame:
    """Count each `key` in all texts (`uses`) and in those where `is_training` is true (`count`)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches, size=4 * SLICE_BYTES):
            for in_training in pc.unique(batch["trains"]).to_pylist():
                texts = batch["text"].filter(pc.equal(batch["trains"], in_training))
                keys, counts = np.unique(extract_keys(texts).values, return_counts=True)
                yield pa.record_batch(
                    {"key": keys, "uses": counts, "count": counts * in_training}
                )

    training_flag = (
        lit(True) if is_training is None else coalesce(is_training, lit(False))
    )
    return (
        docs.select("text", training_flag.alias("trains"))
        .mapInArrow(count_partition, "key long, uses long, count long")
        .groupBy("key")
        .agg(F.sum("uses").alias("uses"), F.sum("count").alias("count"))
    )


class VocabularyHead:
    """A broadcast lookup table of a vocabulary's most frequent keys and selected value columns."""

    def __init__(self, rows: DataFrame):
        table = rows.toArrow()
        columns = {name: table[name].to_numpy() for name in rows.columns}
        self._columns = rows.sparkSession.sparkContext.broadcast(columns)

    def index(self) -> pd.Index:
        """Return a hash index that maps each key to its position, or to -1 if it is missing."""
        return pd.Index(self._columns.value["key"])

    def values(self, name: str) -> np.ndarray:
        """Return a column's values by position, with a trailing 0 for missing keys (-1)."""
        return np.append(self._columns.value[name], 0)


def most_frequent_condition(vocabulary: DataFrame, max_keys: int) -> Column:
    """Return a filter on `uses` that matches at most `max_keys` keys, using a 256-bin histogram."""
    bucket = floor(4 * log2("uses"))
    for bucket_id, size in sorted(
        vocabulary.groupBy(bucket).count().collect(), reverse=True
    ):
        max_keys -= size
        if max_keys < 0:
            return bucket > bucket_id
    return lit(True)


def split_vocabulary(
    vocabulary: DataFrame, value_cols: Sequence[str]
) -> tuple[VocabularyHead, DataFrame]:
    """Split into a head that fits the broadcast limit and a tail of keys with fewer `uses`."""
    in_head = most_frequent_condition(
        vocabulary, MAX_BROADCAST_ROWS.get(vocabulary.sparkSession)
    )
    head, tail = (
        vocabulary.where(cond).select("key", *value_cols)
        for cond in (in_head, ~in_head)
    )
    return VocabularyHead(head), tail


def sum_key_values(
    docs: DataFrame,
    extract_keys: KeyExtractor,
    vocabulary: DataFrame,
    value_cols: Sequence[str],
) -> DataFrame:
    """Per `row_key`, return `n_keys` and the vocabulary's `value_cols` summed over those keys."""
    head, tail = split_vocabulary(vocabulary, value_cols)

    def sum_head(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = head.index()
        columns = {name: head.values(name) for name in value_cols}
        for batch in slice_batches_by_bytes(batches):
            keys = extract_keys(batch["text"])
            positions = index.get_indexer(keys.values)
            sums = {
                name: RaggedArray(column[positions], keys.offsets)
                .reduce(np.add)
                .astype(float)
                for name, column in columns.items()
            }
            rare_keys = keys.where(positions < 0).to_arrow()
            yield pa.record_batch(
                {
                    "row_key": batch["row_key"],
                    "n_keys": keys.lengths(),
                    "rare": rare_keys,
                    **sums,
                }
            )

    schema = ", ".join(
        [
            ROW_KEY_SCHEMA,
            "n_keys long, rare array<long>",
            *(f"{v} double" for v in value_cols),
        ]
    )
    head_sums = checkpoint(docs.select(row_key(), "text").mapInArrow(sum_head, schema))
    tail_values = head_sums.select("row_key", explode("rare").alias("key")).join(
        tail, "key"
    )
    combined = head_sums.select(
        "row_key", lit(1).alias("repeats"), "n_keys", *value_cols
    ).unionByName(tail_values.drop("key"), allowMissingColumns=True)
    return combined.groupBy("row_key").agg(
        F.max("n_keys").alias("n_keys"),
        *((F.sum(name) / F.sum("repeats")).alias(name) for name in value_cols),
    )
