"""Exact top-k inner-product search with block-level pruning within and across shards.

Documents are sorted so that similar vectors are close together, then range-partitioned into
shards whose `BlockIndex` is built once. Each shard exposes per-dimension bounds for a few long runs
of its blocks. A query first searches only its most promising shard to obtain a k-th best score. It
is then routed to the other shards whose upper bound reaches that score, which serves as the initial
threshold there.

Pruning effectiveness depends on the data: almost everything is pruned if the vectors are clustered,
and almost nothing if they are spread uniformly over many dimensions. Results are exact either way.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count,
    desc,
    expr,
    lit,
    nvl,
    row_number,
    spark_partition_id,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from skyripple.llm.block_index import (
    NO_SCORE,
    BlockIndex,
    estimate_principal_direction,
    score_upper_bounds,
)
from skyripple.llm.rows import top_n_per_key, uniform
from skyripple.llm.vectors import VectorSet, to_matrix, map_tiles, prepare_vectors
from skyripple.operators.skew import prepare_lookup
from skyripple.session import checkpoint, repartition_for_compute

# Number of queries a task processes at a time, and number of shards whose bounds it checks.
_QUERIES_AT_ONCE, _SHARDS_AT_ONCE = 1024, 256
_RUNS_PER_SHARD = 32
# Approximate number of tree leaves per shard, and number of vectors sampled to fit each leaf.
_LEAVES_PER_SHARD, _SAMPLES_PER_LEAF = 4, 64
_ROUTE_SCHEMA = pa.schema(
    {"id": pa.int64(), "target": pa.int32(), "promise": pa.float64()}
)
_HIT_SCHEMA = pa.schema(dict.fromkeys(["query_id", "id", "score"], pa.int64()))


def _assign_leaf_ids(
    documents: VectorSet, n_shards: int, max_sample_rows: int
) -> Column:
    """Return each vector's leaf in a median-split tree fitted on at most `max_sample_rows` rows."""
    width = documents.width
    n_leaves = n_shards * _LEAVES_PER_SHARD
    n_rows = min(n_leaves * _SAMPLES_PER_LEAF, max_sample_rows)
    sampled_df = documents.rows.where(uniform("id") * documents.count < 2 * n_rows)
    sample = to_matrix(
        sampled_df.orderBy(uniform("id")).limit(n_rows).toArrow()["vector"], width
    )
    depth = min(n_leaves, len(sample)).bit_length()
    directions = np.zeros((2**depth, width))
    thresholds = np.zeros(2**depth)
    members = {1: sample}
    for node in range(1, 2**depth):
        if len(points := members.pop(node, ())):
            directions[node] = estimate_principal_direction(points)
            thresholds[node] = np.median(points @ directions[node])
            is_right = points @ directions[node] > thresholds[node]
            members |= {2 * node: points[~is_right], 2 * node + 1: points[is_right]}

    def traverse_tree(vectors: pa.Array) -> pa.Array:
        values = to_matrix(vectors, width)
        nodes = np.ones(len(vectors), np.int64)
        for _ in range(depth):
            nodes = 2 * nodes + (
                (values * directions[nodes]).sum(axis=1) > thresholds[nodes]
            )
        return pa.array(nodes)

    return arrow_udf(traverse_tree, "long")("vector")


def _iter_query_batches(
    queries: pa.Table, width: int
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield query batches with their vectors truncated or zero-padded to the document width."""
    for start in range(0, len(queries), _QUERIES_AT_ONCE):
        batch = queries.slice(start, _QUERIES_AT_ONCE)
        yield batch, to_matrix(pc.list_slice(batch["vector"], 0, width), width)


def _route_queries(
    width: int, only_best: bool, queries: pa.Table, shards: pa.Table
) -> pa.Table:
    """Return the shards each query must search.

    `promise` ranks a shard by the query's highest score against the centre of any of its runs.
    """
    boxes = (
        pc.list_flatten(shards["boxes"])
        .to_numpy()
        .reshape(-1, 2, _RUNS_PER_SHARD, width)
    )
    mins, maxs = boxes.swapaxes(0, 1).reshape(2, -1, width)
    routes = [_ROUTE_SCHEMA.empty_table()]
    for batch, vectors in _iter_query_batches(queries, width) if len(shards) else ():
        run_scores = score_upper_bounds(vectors, mins, maxs), vectors @ (mins + maxs).T
        bound, priority = (
            x.reshape(len(batch), len(shards), -1).max(axis=2) for x in run_scores
        )
        if only_best:
            query_idx = np.arange(len(batch))
            shard_idx = priority.argmax(axis=1)
        else:
            query_idx, shard_idx = np.nonzero(
                np.maximum(bound, NO_SCORE) >= np.c_[batch["floor"]]
            )
        columns = [
            batch["id"].take(query_idx),
            shards["id"].take(shard_idx),
            priority[query_idx, shard_idx],
        ]
        routes.append(pa.table(columns, _ROUTE_SCHEMA))
    return pa.concat_tables(routes)


class ShardedIndex:
    """A sharded block index, checkpointed once to shared storage and reused across searches.

    `blocks_scored` accumulates the number of blocks scored as search results are evaluated.
    """

    def __init__(
        self, documents: DataFrame, block_size: int = 32, part_values: int = 2**22
    ):
        if block_size < 1:
            raise ValueError("block_size must be positive")
        sc = documents.sparkSession.sparkContext
        valid_docs = prepare_vectors(documents)
        self._width = width = valid_docs.width
        self._part_rows = math.ceil(
            part_values / max(width, 2 * _QUERIES_AT_ONCE / block_size)
        )
        self.n_shards = max(
            math.ceil(valid_docs.count / self._part_rows), sc.defaultParallelism
        )
        self.blocks_scored = sc.accumulator(0)

        def build_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            if buffered := list(batches):
                rows = pa.Table.from_batches(buffered)
                index = BlockIndex(
                    rows["id"].to_numpy(), to_matrix(rows["vector"], width), block_size
                )
                run_starts = (
                    np.arange(_RUNS_PER_SHARD) * len(index.lowest) // _RUNS_PER_SHARD
                )
                mins = np.minimum.reduceat(index.lowest, run_starts)
                boxes = np.append(mins, np.maximum.reduceat(index.highest, run_starts))
                yield pa.record_batch(
                    {"boxes": [boxes], "blocks": [cloudpickle.dumps(index)]}
                )

        leaf_id = _assign_leaf_ids(
            valid_docs, self.n_shards, math.ceil(part_values / width)
        )
        self._shards = checkpoint(
            valid_docs.rows.withColumn("leaf", leaf_id)
            .repartitionByRange(self.n_shards, "leaf", "id")
            .mapInArrow(build_shard, "boxes array<double>, blocks binary")
            .withColumn("target", spark_partition_id())
        )

    def routes(self, queries: DataFrame, only_best: bool = False) -> DataFrame:
        """Return one row per query and `target` shard whose upper bound reaches its `floor`.

        With `only_best`, return only the most promising shard for each query instead.
        """
        n_batches = math.ceil((queries.count() + 1) / self._part_rows)
        n_partitions = math.ceil(self.n_shards / _SHARDS_AT_ONCE)
        bounds = self._shards.selectExpr("target AS id", "boxes")
        route_fn = partial(_route_queries, self._width, only_best)
        routes = map_tiles(
            queries,
            n_batches,
            bounds,
            n_partitions,
            route_fn,
            from_arrow_schema(_ROUTE_SCHEMA),
        )
        if only_best:
            routes = top_n_per_key(routes, "id", [desc("promise"), "target"], 1)
        return checkpoint(routes.drop("promise")).join(queries, "id")

    def _visit(self, routed_queries: DataFrame, k: int) -> DataFrame:
        """Return each query's top hits per target shard. Hot shards are replicated across tasks."""
        width = self._width
        blocks_scored = self.blocks_scored

        def search_shard(queries: pa.Table, shard: pa.Table) -> pa.Table:
            index = cloudpickle.loads(shard["blocks"][0].as_py())
            hits = [_HIT_SCHEMA.empty_table()]
            for batch, vectors in _iter_query_batches(queries, width):
                hits.append(
                    index.search(
                        batch["id"].to_numpy(), vectors, k, batch["floor"].to_numpy()
                    )
                )
            blocks_scored.add(index.blocks_scored)
            return pa.concat_tables(hits)

        n_batches = ceil(count("*") / self._part_rows).alias("n")
        batch_counts = prepare_lookup(routed_queries.groupBy("target").agg(n_batches))

        def group_by_task(df: DataFrame, salt_expr: str) -> GroupedData:
            salted = df.join(batch_counts, "target").withColumn(
                "batch", expr(salt_expr)
            )
            return repartition_for_compute(salted, "target", "batch").groupBy(
                "target", "batch"
            )

        query_groups = group_by_task(routed_queries, "pmod(xxhash64(id), n)")
        shard_groups = group_by_task(
            self._shards.drop("boxes"), "explode(sequence(0, n - 1))"
        )
        return query_groups.cogroup(shard_groups).applyInArrow(
            search_shard, from_arrow_schema(_HIT_SCHEMA)
        )

    def search(self, queries: DataFrame, k: int = 5) -> DataFrame:
        """Return the k best hits for each query. See `top_k` for details."""
        if k < 1:
            raise ValueError("k must be positive")
        queries = prepare_vectors(queries).rows.withColumn("floor", lit(NO_SCORE))
        best_routes = self.routes(queries, only_best=True)
        initial_hits = checkpoint(self._visit(best_routes, k))
        kth_score = when(count("*") == k, F.min("score")).alias("kth")
        with_kth = queries.join(
            initial_hits.groupBy(col("query_id").alias("id")).agg(kth_score),
            "id",
            "left",
        )
        candidate_routes = self.routes(
            with_kth.select("id", "vector", nvl("kth", "floor").alias("floor"))
        )
        hits = initial_hits.union(
            self._visit(
                candidate_routes.join(best_routes, ["id", "target"], "left_anti"), k
            )
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "id")
        )
        return hits.select("query_id", rank.alias("rank"), "id", "score").where(
            col("rank") <= k
        )


def top_k(
    queries: DataFrame,
    documents: DataFrame,
    k: int = 5,
    block_size: int = 32,
    part_values: int = 2**22,
) -> DataFrame:
    """Return `query_id`, 1-based `rank`, `id` and `score` for each query's top k inner products.

    Both inputs need an `id` and an integer `vector` of any length, as produced by `quantize`; a hit
    whose score overflows a long raises an error. A query never matches its own id, and ties are
    broken by the smaller id. Rows with a null id, vector or component are dropped, and duplicate
    ids keep only the smallest vector. Shorter vectors are zero-padded, and the result is empty if
    either input is. Each task, and the sample used to sort the documents, holds about `part_values`
    vector components from either input.
    """
    return ShardedIndex(documents, block_size, part_values).search(queries, k)
