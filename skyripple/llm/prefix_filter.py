"""Exact similarity join with prefix filtering, avoiding all-pairs comparison in dense buckets.

Shingles are sorted by ascending frequency. Two sets can only meet the similarity threshold if their
first shared shingle is in both prefixes (Xiao, Wang, Lin and Yu, 2008), so only prefix shingles are
indexed. A document that only shares a common passage has a prefix of unique shingles and produces
no postings.

Near duplicates produce long posting lists. Each document is first compared with the list's pivot,
the document most likely to match. Only unmatched documents ("strays"), which remain outside the
pivot's connected component, then need to be compared with the rest of the list.

Pages generated from one template have no rare shingles, and nearly all of them remain unmatched.
For these, the regions of deep LSH forests can be indexed instead of shingles and searched the same
way.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
)

from skyripple.llm.lsh_forest import ForestConfig
from skyripple.llm.shingles import ShingleSimilarity
from skyripple.llm.texts import (
    RaggedArray,
    matrix_to_list_array,
    positions_within_lists,
    slice_batches_by_bytes,
)
from skyripple.llm.vocabulary import count_keys, split_vocabulary
from skyripple.operators.components import with_component
from skyripple.operators.skew import prepare_lookup
from skyripple.session import checkpoint

_PARITY_WORDS = 8
_POSTINGS_PER_TASK = 4096


def _parity_bitmaps(shingle_sets: RaggedArray) -> np.ndarray:
    """Build bitmaps whose Hamming distance is a lower bound on the symmetric difference size."""
    n_bits = 64 * _PARITY_WORDS
    n_sets = len(shingle_sets.offsets) - 1
    parity = (
        np.bincount(
            shingle_sets.owners() * n_bits + shingle_sets.values % n_bits,
            minlength=n_sets * n_bits,
        )
        % 2
    )
    return (
        np.packbits(parity.astype(np.uint8))
        .view(np.int64)
        .reshape(n_sets, _PARITY_WORDS)
    )


def _postings(texts: DataFrame, similarity: ShingleSimilarity) -> DataFrame:
    """Return a posting for each prefix shingle of a text that also occurs in another text.

    `reach` is the size of the largest set the text could match, assuming this is their first
    shared shingle.
    """
    threshold_pct = similarity.percent
    frequencies = checkpoint(
        count_keys(texts, similarity.shingle_sets).where("uses > 1")
    )
    head_vocab, tail_vocab = split_vocabulary(frequencies, ["uses"])

    def sort_frequent_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vocab_index = head_vocab.index()
        counts = head_vocab.values("uses")
        for batch in slice_batches_by_bytes(batches):
            shingle_sets = similarity.shingle_sets(batch["text"])
            indices = vocab_index.get_indexer(shingle_sets.values)
            frequent = shingle_sets.where(indices >= 0)
            row_ids = frequent.owners()
            order = np.lexsort(
                (frequent.values, counts[indices[indices >= 0]], row_ids)
            )
            in_prefix = (
                100 * positions_within_lists(frequent.lengths())
                <= (100 - threshold_pct) * shingle_sets.lengths()[row_ids]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "size": shingle_sets.lengths(),
                    "parity": matrix_to_list_array(_parity_bitmaps(shingle_sets)),
                    "n_frequent": frequent.lengths(),
                    "frequent": RaggedArray(frequent.values[order], frequent.offsets)
                    .where(in_prefix)
                    .to_arrow(),
                    "rare": shingle_sets.where(indices < 0).to_arrow(),
                }
            )

    schema = """doc_id long, size long, parity array<long>, n_frequent long, frequent array<long>,
        rare array<long>"""
    doc_shingles = checkpoint(
        texts.mapInArrow(sort_frequent_shingles, schema).withColumn(
            "set", monotonically_increasing_id()
        )
    )
    rare_shingles = (
        doc_shingles.select("set", explode("rare").alias("key"))
        .join(tail_vocab, "key")
        .groupBy("set")
        .agg(sort_array(collect_list(struct("uses", "key")))["key"].alias("rare"))
    )
    return (
        doc_shingles.drop("rare")
        .join(rare_shingles, "set", "left")
        .withColumn("rare", coalesce("rare", array()))
        .withColumn("n_shared", size("rare") + col("n_frequent"))
        .withColumn(
            "n_early",
            expr(f"int(n_shared - (size * {threshold_pct} + 99) DIV 100 + 1)"),
        )
        .where("n_early > 0")
        .withColumn("early", expr("slice(concat(rare, frequent), 1, n_early)"))
        .select("*", posexplode("early").alias("place", "shingle"))
        .selectExpr(
            "shingle",
            "doc_id",
            "size",
            "parity",
            f"(n_shared - place) * {100 + threshold_pct} DIV {threshold_pct} - size AS reach",
        )
    )


def _region_postings(
    texts: DataFrame, similarity: ShingleSimilarity, forests: Sequence[ForestConfig]
) -> DataFrame:
    """Return postings like `_postings`, keyed by each text's region in every LSH tree."""

    def assign_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches):
            shingle_sets = similarity.shingle_sets(batch["text"])
            doc_columns = {"doc_id": batch["doc_id"], "size": shingle_sets.lengths()}
            doc_columns["parity"] = matrix_to_list_array(_parity_bitmaps(shingle_sets))
            for forest in forests:
                yield pa.record_batch(
                    doc_columns
                    | {"regions": matrix_to_list_array(forest.labels(shingle_sets))}
                )

    schema = "doc_id long, size long, parity array<long>, regions array<long>"
    return texts.mapInArrow(assign_regions, schema).selectExpr(
        "explode(regions) AS shingle",
        "doc_id",
        "size",
        "parity",
        f"size * 100 DIV {similarity.percent} AS reach",
    )


class PrefixIndex:
    """Inverted index over texts (`doc_id`, `text`) for generating candidate pairs.

    By default it indexes prefix shingles, which guarantees that no match is missed. If `forests`
    is given, it indexes LSH regions instead and the search is approximate.
    """

    def __init__(
        self,
        texts: DataFrame,
        similarity: ShingleSimilarity,
        forests: Sequence[ForestConfig] = (),
    ):
        self._percent = similarity.percent
        build_postings = (
            partial(_region_postings, forests=forests) if forests else _postings
        )
        postings = checkpoint(build_postings(texts, similarity))
        shingle_stats = postings.groupBy("shingle").agg(
            F.max(struct("reach", "doc_id", "size")).alias("pivot"),
            F.min("size").alias("smallest"),
            count("*").alias("holders"),
        )
        self._postings = postings.join(
            prepare_lookup(shingle_stats.where("holders > 1")), "shingle"
        ).where("size <= pivot.reach AND smallest <= reach")

    def pivot_pairs(self) -> DataFrame:
        """Pair each shingle's pivot (`left`) with the other documents in its postings (`right`)."""
        candidates = self._postings.where(
            "doc_id != pivot.doc_id AND pivot.size <= reach"
        )
        return candidates.selectExpr("pivot.doc_id AS left", "doc_id AS right")

    def _holders_and_strays(self, components: DataFrame) -> tuple[DataFrame, DataFrame]:
        postings = self._postings.withColumns(
            {
                "pivot": col("pivot.doc_id"),
                "salts": ceil(col("holders") / _POSTINGS_PER_TASK),
            }
        )
        all_postings = with_component(postings, components, "doc_id")
        unmatched_postings = with_component(all_postings, components, "pivot").where(
            "doc_id_component != pivot_component"
        )
        return all_postings, unmatched_postings

    def meetings(self, components: DataFrame) -> int:
        """Estimate the number of rows the join in `stray_pairs` would have to evaluate."""
        return (
            self._holders_and_strays(components)[1].agg(F.sum("holders")).first()[0]
            or 0
        )

    def stray_pairs(self, components: DataFrame) -> DataFrame:
        """Return all candidate pairs that could still merge two of the current `components`."""
        all_postings, unmatched_postings = self._holders_and_strays(components)
        doc_struct = struct("doc_id", "doc_id_component", "size", "reach", "parity")
        left_df = unmatched_postings.select(
            "shingle",
            doc_struct.alias("a"),
            explode(expr("sequence(0, salts - 1)")).alias("salt"),
        )
        right_df = all_postings.select(
            "shingle",
            doc_struct.alias("b"),
            expr("pmod(xxhash64(doc_id), salts)").alias("salt"),
        )
        hamming_distance_sql = " + ".join(
            f"bit_count(a.parity[{word}] ^ b.parity[{word}])"
            for word in range(_PARITY_WORDS)
        )
        candidates = left_df.join(right_df, ["shingle", "salt"]).where(
            f"""a.doc_id_component != b.doc_id_component AND a.size <= b.reach AND b.size <= a.reach
            AND ({hamming_distance_sql}) * {100 + self._percent}
                <= (a.size + b.size) * {100 - self._percent}"""
        )
        return candidates.selectExpr(
            "least(a.doc_id, b.doc_id) AS left", "greatest(a.doc_id, b.doc_id) AS right"
        )
