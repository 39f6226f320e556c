"""Cluster and deduplicate near-duplicate documents.

1. Documents with identical shingle sets are collapsed into the one with the smallest id.
2. An LSH forest generates candidate pairs. Where a bucket is too large to compare all its members,
   an exact prefix index over those members supplies the pairs that the forest omits.
3. Each document's best candidates are verified against the full shingle sets. This connects nearly
   every cluster with about one comparison per document.
4. The remaining candidates are verified only if they span different components. Where the prefix
   index would make this step quadratic, deeper forests are used instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    expr,
    min_by,
    struct,
)

from skyripple.llm.lsh_forest import ForestConfig
from skyripple.llm.prefix_filter import PrefixIndex
from skyripple.llm.rows import (
    ROW_KEY_SCHEMA,
    join_results,
    anti_join_by_row_key,
    semi_join_by_row_key,
    row_key,
    deduplicate_by_key,
)
from skyripple.llm.shingles import ShingleSimilarity
from skyripple.llm.texts import matrix_to_list_array, slice_batches_by_bytes
from skyripple.operators.components import connected_components, with_component
from skyripple.operators.skew import prepare_lookup, broadcast_if_small
from skyripple.session import checkpoint

_SET_SIGNATURE_COLUMNS = ["n_shingles", "set_sum", "set_xor"]
# Deeper forests are only tried above this many join rows per document in an overflowing bucket.
_CHEAP_COMPARISON_LIMIT = 1000


def _sketch_documents(
    docs: DataFrame, similarity: ShingleSimilarity, forest: ForestConfig
) -> DataFrame:
    """Compute `row_key`, `doc_id`, forest `labels` and `original` (smallest id with the same set)."""

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches):
            shingle_sets = similarity.shingle_sets(batch["text"])
            yield pa.record_batch(
                {
                    "row_key": batch["row_key"],
                    "n_shingles": shingle_sets.lengths(),
                    "set_sum": shingle_sets.reduce(np.add),
                    "set_xor": shingle_sets.reduce(np.bitwise_xor),
                    "labels": matrix_to_list_array(forest.labels(shingle_sets)),
                }
            )

    schema = f"{ROW_KEY_SCHEMA}, n_shingles long, set_sum long, set_xor long, labels array<long>"
    sketches = checkpoint(
        docs.select(row_key(), "text").mapInArrow(sketch_partition, schema)
    )
    sketches = sketches.withColumn("doc_id", col("row_key.id"))
    duplicate_sets = (
        sketches.where("n_shingles > 0")
        .groupBy(_SET_SIGNATURE_COLUMNS)
        .agg(F.min("doc_id").alias("original"), F.max("doc_id").alias("last"))
        .where("original < last")
    )
    return sketches.join(
        prepare_lookup(duplicate_sets.drop("last")), _SET_SIGNATURE_COLUMNS, "left"
    ).withColumn("original", expr("IF(original < doc_id, original, doc_id)"))


def _get_texts_by_id(ids: DataFrame, docs: DataFrame) -> DataFrame:
    texts = docs.select(col("doc_id").cast("long"), "text")
    return texts.join(
        prepare_lookup(ids.toDF("doc_id").distinct()), "doc_id", "left_semi"
    )


def _compute_components(edges: DataFrame) -> DataFrame:
    components = connected_components(edges)
    return broadcast_if_small(components, components.count())


def choose_cheapest_index(
    index: PrefixIndex,
    texts: DataFrame,
    components: DataFrame,
    similarity: ShingleSimilarity,
    forest: ForestConfig,
) -> PrefixIndex:
    """Return `index`, or an index of `texts` built from deeper forests if that is cheaper.

    Increasing the depth shrinks the buckets but requires more trees to maintain recall. The search
    stops when the extra postings outweigh the comparisons saved.
    """
    n_texts = texts.count()
    best_cost = index.meetings(components)
    for depth in (
        count(forest.min_depth + 2, 2)
        if best_cost > _CHEAP_COMPARISON_LIMIT * n_texts
        else ()
    ):
        forests = forest.deepened(depth, similarity)
        if (n_postings := n_texts * forest.trees * len(forests)) >= best_cost:
            break
        deeper_index = PrefixIndex(texts, similarity, forests)
        if (deeper_cost := n_postings + deeper_index.meetings(components)) >= best_cost:
            break
        index, best_cost = deeper_index, deeper_cost
    return index


def _cluster_originals(
    originals: DataFrame,
    docs: DataFrame,
    similarity: ShingleSimilarity,
    forest: ForestConfig,
) -> DataFrame:
    candidates = checkpoint(forest.neighbours(originals, similarity))
    pairs = candidates.where("right IS NOT NULL")
    overflow = candidates.where("right IS NULL")
    candidate_ids = candidates.select(explode(array_compact(array("left", "right"))))
    texts = checkpoint(
        deduplicate_by_key(_get_texts_by_id(candidate_ids, docs), row_key())
    )
    overflow = _get_texts_by_id(overflow.select("left"), texts)
    index = PrefixIndex(overflow, similarity)

    closest_pairs = pairs.groupBy("right").agg(
        min_by("left", struct(-col("closeness"), "left")).alias("left")
    )
    initial_pairs = index.pivot_pairs().unionByName(closest_pairs).distinct()
    components = _compute_components(similarity.confirm(initial_pairs, texts))

    cross_component_pairs = (
        with_component(with_component(pairs, components, "left"), components, "right")
        .where("left_component != right_component")
        .select("left", "right")
        .unionByName(
            choose_cheapest_index(
                index, overflow, components, similarity, forest
            ).stray_pairs(components)
        )
        .distinct()
    )
    known_edges = components.selectExpr("component AS left", "node AS right")
    return _compute_components(
        known_edges.unionByName(similarity.confirm(cross_component_pairs, texts))
    )


def _assign_duplicate_groups(
    docs: DataFrame, similarity: ShingleSimilarity, forest: ForestConfig
) -> DataFrame:
    """Return the cluster assignment and row `count` for each `row_key`."""
    sketches = _sketch_documents(docs, similarity, forest)
    originals = sketches.where("doc_id = original AND n_shingles > 0")
    components = _cluster_originals(originals, docs, similarity, forest)
    results = with_component(sketches, components, "original").selectExpr(
        "row_key",
        "n_shingles",
        "original_component AS component_id",
        "original_component <=> doc_id AS kept",
    )
    return results.groupBy(*results.columns).count()


def find_near_duplicates(
    docs: DataFrame,
    similarity: ShingleSimilarity = ShingleSimilarity(),
    forest: ForestConfig = ForestConfig(),
) -> DataFrame:
    """Cluster documents into the connected components of their near-duplicate pairs.

    Words are split on ASCII whitespace, with A-Z lowercased. Adds `n_shingles`, `component_id` (the
    smallest id in the cluster) and `kept` (whether that is the row's own id). There are no false
    positives. The false negative rate per pair is at most twice the rate documented in
    `ForestConfig`, regardless of cluster size.

    Null texts and texts without words match nothing. Rows with a null id also match nothing; they
    have no component and are kept. Rows that share an id are treated as one document with the
    matches of all their texts. Empty input produces empty output.
    """
    return join_results(
        docs, _assign_duplicate_groups(docs, similarity, forest).drop("count")
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: ShingleSimilarity = ShingleSimilarity(),
    forest: ForestConfig = ForestConfig(),
) -> DataFrame:
    """Return the rows that `find_near_duplicates` keeps, unchanged, with repeated rows deduplicated."""
    assignments = _assign_duplicate_groups(docs, similarity, forest)
    affected = checkpoint(assignments.where("NOT kept OR count > 1"))
    unaffected = anti_join_by_row_key(docs, affected)
    repeated = affected.where("kept")
    if repeated.isEmpty():
        return unaffected
    return unaffected.union(
        deduplicate_by_key(semi_join_by_row_key(docs, repeated), row_key())
    )
