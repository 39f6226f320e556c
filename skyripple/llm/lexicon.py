"""Token log-odds of toxic versus clean text, smoothed with hierarchical Dirichlet priors.

A word's prior is centred on its five-code-point stem, that stem's prior on the four-code-point
stem, and that one's on the corpus base rate, so rare or unseen inflections back off to their stem.
Tokens without a strong and statistically significant association with toxicity are pooled into a
single neutral token with a negative score.

All forms (words and stems) are counted and scored on the executors. The lexicon stores only forms
that are significant or have a significant stem. The most frequent entries are broadcast, up to the
row limit, and the rest are joined to the documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    lit,
    struct,
)

from skyripple.llm.rows import (
    join_results,
    row_key,
    unique_column_name,
    with_struct_fields,
)
from skyripple.llm.texts import (
    SLICE_BYTES,
    RaggedArray,
    matrix_to_list_array,
    apply_text_udf,
    slice_batches_by_bytes,
)
from skyripple.llm.tokens import WORD_LEVEL, Tokens, token_form_level, stem_at_level
from skyripple.llm.vocabulary import most_frequent_condition
from skyripple.operators.skew import prepare_lookup
from skyripple.session import MAX_BROADCAST_ROWS, checkpoint, new_work_folder

# One edition of the lexicon is trained per held-out fold, plus a final edition on all examples.
FOLDS = WHOLE_EDITION = 5
# Prior strength in documents, and the minimum log-odds for a token to count as toxic.
PRIOR_WEIGHT, MIN_LOG_ODDS = 2.0, 1.5
# Critical value of the likelihood-ratio statistic at p = 0.001.
SIGNIFICANCE_THRESHOLD = 10.83
# Minimum penalty per neutral token; without one, a toxic span would never end.
MIN_COST = 0.005


def _logit(probability: np.ndarray) -> np.ndarray:
    return np.log(probability) - np.log1p(-probability)


def _round_for_exact_sum(scores: np.ndarray) -> np.ndarray:
    """Round scores so that their sums are exact, regardless of how texts are batched."""
    return np.round(scores * 2**16) / 2**16


def _count_word_forms(examples: DataFrame) -> DataFrame:
    """Compute each `form`'s document frequency (`uses`) and total weight per fold and label."""

    def extract_forms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches, size=2 * SLICE_BYTES):
            cell_ids = 2 * batch["fold"].to_numpy() + batch["label"].to_numpy()
            for form_sets in map(
                RaggedArray.sorted_sets, Tokens(batch["text"]).forms()
            ):
                columns = {
                    "cell": cell_ids[form_sets.owners()],
                    "weight": batch["weight"].take(form_sets.owners()),
                }
                yield pa.record_batch({"form": form_sets.values, **columns})

    cell_sums = (
        expr(f"sum(IF(cell = {cell}, weight, 0))") for cell in range(2 * FOLDS)
    )
    counts = (
        examples.mapInArrow(extract_forms, "form long, cell long, weight double")
        .groupBy("form")
        .agg(F.count("*").alias("uses"), array(*cell_sums).alias("cells"))
    )
    # Most cells are zero, so they compress very well in Parquet.
    output_path = new_work_folder(examples.sparkSession, "forms")
    counts.write.parquet(output_path, compression="zstd")
    return examples.sparkSession.read.schema(counts.schema).parquet(output_path)


def _weights_by_edition(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the toxic and total example weights per form and edition."""
    by_fold = np.reshape(cells, (-1, FOLDS, 2))
    all_folds = by_fold.sum(axis=1, keepdims=True)
    by_edition = np.concatenate([all_folds - by_fold, all_folds], axis=1)
    return by_edition[..., 1], by_edition.sum(axis=2)


def _is_significant(
    toxic: np.ndarray, total: np.ndarray, base_rate: np.ndarray
) -> np.ndarray:
    statistic = 2 * sum(
        count
        * np.log(
            np.divide(count, total * rate, out=np.ones_like(count), where=count > 0)
        )
        for count, rate in ((toxic, base_rate), (total - toxic, 1 - base_rate))
    )
    return (statistic >= SIGNIFICANCE_THRESHOLD) & (toxic > base_rate * total)


def _find_candidate_families(counts: DataFrame, base_rate: np.ndarray) -> DataFrame:
    """Return forms that share their shortest stem with a significant form, with their stems' cells."""

    def has_significant_edition(cells: pa.Array) -> pa.Array:
        return pa.array(
            _is_significant(*_weights_by_edition(cells.flatten()), base_rate).any(
                axis=1
            )
        )

    with_family = counts.withColumn("family", coalesce(stem_at_level(0), "form"))
    families = (
        with_family.where(arrow_udf(has_significant_edition, "boolean")("cells"))
        .select("family")
        .distinct()
    )
    forms = checkpoint(
        with_family.join(prepare_lookup(families), "family").drop("family")
    )
    stems = prepare_lookup(forms.where(token_form_level() < WORD_LEVEL))
    for level in range(WORD_LEVEL):
        stem_counts = stems.selectExpr("form AS stem", f"cells AS cells_{level}")
        forms = forms.withColumn("stem", stem_at_level(level)).join(
            stem_counts, "stem", "left"
        )
    stem_cells = (coalesce(f"cells_{level}", "cells") for level in range(WORD_LEVEL))
    return forms.select(
        "form", "uses", token_form_level().alias("level"), *stem_cells, "cells"
    )


def _score_stem_levels(
    cells_by_level: Sequence[pa.Array], base_rate: np.ndarray
) -> np.ndarray:
    """Return the log-odds per level, form and edition, or 0 where too weak or not significant."""
    rate, is_toxic, scores = base_rate, False, []
    for cells in cells_by_level:
        toxic, total = _weights_by_edition(cells.flatten())
        rate = np.clip(
            (toxic + PRIOR_WEIGHT * rate) / (total + PRIOR_WEIGHT), 1e-6, 1 - 1e-6
        )
        log_odds = _logit(rate) - _logit(base_rate)
        is_toxic = (log_odds >= MIN_LOG_ODDS) & (
            _is_significant(toxic, total, base_rate) | is_toxic
        )
        scores.append(_round_for_exact_sum(log_odds) * is_toxic)
    return np.array(scores)


def _select_significant_forms(families: DataFrame, base_rate: np.ndarray) -> DataFrame:
    """Return the forms that score as toxic or have a stem that does, with `scores` per edition.

    For words that score as toxic, `taken` holds the toxic example weights followed by the totals.
    """

    def score_forms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            levels = batch["level"].to_numpy()
            level_scores = _score_stem_levels(batch.columns[3:], base_rate)
            scores = level_scores[levels, np.arange(len(batch))]
            is_toxic_word = (scores > 0) & (levels[:, None] == WORD_LEVEL)
            word_weights = np.hstack(
                [
                    w * is_toxic_word
                    for w in _weights_by_edition(batch["cells"].flatten())
                ]
            )
            columns = [
                batch["form"],
                batch["uses"],
                matrix_to_list_array(scores),
                matrix_to_list_array(word_weights),
            ]
            scored = pa.record_batch(columns, ["form", "uses", "scores", "taken"])
            yield scored.filter(level_scores.any(axis=(0, 2)))

    schema = "form long, uses long, scores array<double>, taken array<double>"
    return checkpoint(families.mapInArrow(score_forms, schema))


def _sum_arrays(df: DataFrame, array_col: Column, length: int) -> np.ndarray:
    totals = df.agg(*(F.sum(array_col[i]) for i in range(length))).first()
    return np.array([total or 0.0 for total in totals])


def _build_score_index(
    forms: pa.Array, scores: pa.Array
) -> tuple[pd.Index, np.ndarray]:
    unique_forms, first_indices = np.unique(forms.to_numpy(), return_index=True)
    return (
        pd.Index(unique_forms),
        pc.list_flatten(scores).to_numpy().reshape(-1, FOLDS + 1)[first_indices],
    )


class Lexicon:
    """Token toxicity scores trained on documents with a `label` (0 or 1), `fold` and `weight`."""

    def __init__(self, examples: DataFrame):
        spark = examples.sparkSession
        counts = _count_word_forms(examples)
        words = counts.where(token_form_level() == WORD_LEVEL)
        (toxic,), (total,) = _weights_by_edition(
            _sum_arrays(words, col("cells"), 2 * FOLDS)
        )
        base_rate = (toxic + 0.5) / (total + 1)
        entries = _select_significant_forms(
            _find_candidate_families(counts, base_rate), base_rate
        )

        toxic_word_weights = _sum_arrays(
            entries, col("taken"), 2 * len(base_rate)
        ).reshape(2, -1)
        neutral_rate = (toxic - toxic_word_weights[0] + base_rate) / (
            total - toxic_word_weights[1] + 1
        )
        self._neutral = _round_for_exact_sum(
            np.minimum(_logit(neutral_rate) - _logit(base_rate), -MIN_COST)
        )
        is_common = most_frequent_condition(entries, MAX_BROADCAST_ROWS.get(spark))
        common = entries.where(is_common)
        rare = entries.where(~is_common)
        self._common = spark.sparkContext.broadcast(
            common.select("form", "scores").toArrow()
        )
        self._rare = None if rare.isEmpty() else rare

    def _with_rare_entries(self, docs: DataFrame, output_col: str) -> DataFrame:
        """Add a column with the non-broadcast lexicon entries that match each text."""
        if self._rare is None:
            return docs.withColumn(
                output_col, expr("filter(array(struct(0L, array(0D))), _ -> false)")
            )

        def distinct_forms(texts: pa.Array) -> pa.Array:
            levels = Tokens(texts).forms()
            interleaved = np.column_stack([forms.values for forms in levels]).ravel()
            return (
                RaggedArray(interleaved, len(levels) * levels[0].offsets)
                .sorted_sets()
                .to_arrow()
            )

        forms = apply_text_udf(distinct_forms, "array<long>")
        doc_forms = docs.select(row_key(), forms.alias("form")).withColumn(
            "form", explode("form")
        )
        entries = collect_set(struct("form", "scores")).alias(output_col)
        return join_results(
            docs, doc_forms.join(self._rare, "form").groupBy("row_key").agg(entries)
        )

    def scan(
        self,
        docs: DataFrame,
        extract_fields: Callable[[Tokens, np.ndarray], pa.StructArray],
        fields: str,
        edition: Column | None = None,
    ) -> DataFrame:
        """Score tokens with each row's `edition` and add the `fields` returned by `extract_fields`.

        Each token gets the score of its longest form in the lexicon.
        """
        common_broadcast = self._common
        neutral_scores = self._neutral

        def scan_slice(
            batch: pa.RecordBatch, common_lookup: tuple[pd.Index, np.ndarray]
        ) -> pa.Array:
            tokens = Tokens(batch["text"])
            editions = batch["edition"].to_numpy()[tokens.tokens.owners()]
            scores = np.zeros(len(editions))
            rare_lookup = _build_score_index(*batch["rare"].flatten().flatten())
            for forms in tokens.forms():
                for index, table in filter(
                    lambda lookup: len(lookup[0]), (common_lookup, rare_lookup)
                ):
                    positions = index.get_indexer(forms.values)
                    matched = np.flatnonzero(positions >= 0)
                    scores[matched] = table[positions[matched], editions[matched]]
            return extract_fields(
                tokens, np.where(scores > 0, scores, neutral_scores[editions])
            )

        def scan_batch(
            texts: pa.Array, editions: pa.Array, rare_entries: pa.Array
        ) -> pa.Array:
            batches = pa.table(
                {"text": texts, "edition": editions, "rare": rare_entries}
            ).to_batches()
            common_lookup = _build_score_index(*common_broadcast.value.columns)
            return pa.concat_arrays(
                [
                    scan_slice(batch, common_lookup)
                    for batch in slice_batches_by_bytes(batches)
                ]
            )

        rare_col = unique_column_name(docs, "_rare")
        scan_udf = arrow_udf(scan_batch, fields).asNondeterministic()
        results = scan_udf(
            "text", lit(WHOLE_EDITION) if edition is None else edition, rare_col
        )
        return with_struct_fields(
            self._with_rare_entries(docs, rare_col), results
        ).drop(rare_col)
