"""Integer vector utilities: embedding quantization and exact, tiled matrix multiplication."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from skyripple.llm.texts import positions_within_lists
from skyripple.session import checkpoint, repartition_for_compute


def quantize(vector: str, scale: int = 256) -> Column:
    """Quantize each component to floor(scale * x); return null if any is null, NaN or infinite.

    Finite vectors are never silently dropped: a component that overflows a long raises an error.
    """
    scaled = f"{scale} * double(x)"
    overflow_error = (
        f"raise_error('the component ' || x || ' times {scale} does not fit a long')"
    )
    quantized = f"IF({scaled} >= -pow(2, 63) AND {scaled} < pow(2, 63), floor({scaled}), {overflow_error})"
    is_finite = f"forall({vector}, x -> abs(double(x)) < double('inf'))"
    return expr(f"IF({is_finite}, transform({vector}, x -> {quantized}), NULL)")


class VectorSet(NamedTuple):
    """Checkpointed rows with unique ids, along with the row count and maximum vector length."""

    rows: DataFrame
    count: int
    width: int


def prepare_vectors(df: DataFrame, *extra_cols: str) -> VectorSet:
    """Select `id`, `vector` and `extra_cols`, drop rows with nulls, and deduplicate by id.

    Vectors with a null component are dropped too. The smallest row is kept for each id.
    """
    typed = df.select(
        col("id").cast("long"), col("vector").cast("array<long>"), *extra_cols
    )
    deduplicated = checkpoint(
        typed.dropna()
        .where("forall(vector, x -> x IS NOT NULL)")
        .groupBy("id")
        .agg(F.min(struct("vector", *extra_cols)).alias("least"))
        .select("id", "least.*")
    )
    count, width = deduplicated.agg(F.count("*"), F.max(size("vector"))).first()
    return VectorSet(deduplicated, count, width or 1)


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a vector column to a matrix with one row per vector, zero-padding shorter ones."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    if len(values) == len(lengths) * width:
        return values.reshape(-1, width)
    padded = np.zeros((len(lengths), width), np.int64)
    padded[
        np.repeat(np.arange(len(lengths)), lengths), positions_within_lists(lengths)
    ] = values
    return padded


class ExactMatrixMultiplier:
    """Computes inner products against fixed vectors, using the fastest dtype that stays exact."""

    def __init__(self, vectors: np.ndarray):
        self._integers = vectors.T
        self._doubles = vectors.T.astype(np.float64)
        self._largest = np.abs(self._doubles).max(axis=1, initial=0)

    def scores(self, queries: np.ndarray) -> np.ndarray:
        """Return one row of inner products per vector in `queries`. Raises on int64 overflow."""
        doubles = queries.astype(np.float64)
        magnitude = (np.abs(doubles) @ self._largest).max(initial=0)
        if magnitude < 2**52:
            return (doubles @ self._doubles).astype(np.int64)
        if magnitude < 2**62:
            return queries @ self._integers
        return (queries.astype(object) @ self._integers.astype(object)).astype(np.int64)


def _partition_and_replicate(
    df: DataFrame, bucket_col: str, n_buckets: int, replica_col: str, n_replicas: int
) -> DataFrame:
    """Hash rows into buckets by id, and replicate them once per bucket of the other side."""
    replicated = df.select(
        pmod(xxhash64("id"), n_buckets).cast("int").alias(bucket_col),
        explode(sequence(lit(0), lit(n_replicas - 1))).alias(replica_col),
        *(col(name).alias(name) for name in df.columns),
    )
    return repartition_for_compute(replicated, "batch", "shard")


def map_tiles(
    queries: DataFrame,
    n_batches: int,
    rows: DataFrame,
    n_shards: int,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `func` to every pair of a batch of `queries` and a shard of `rows`."""
    batches = _partition_and_replicate(
        queries, "batch", n_batches, "shard", n_shards
    ).groupBy("batch", "shard")
    shards = _partition_and_replicate(
        rows, "shard", n_shards, "batch", n_batches
    ).groupBy("batch", "shard")
    return batches.cogroup(shards).applyInArrow(
        lambda batch, shard: func(batch, shard), schema
    )
