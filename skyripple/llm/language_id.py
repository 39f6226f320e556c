"""Language identification by sparse multinomial logistic regression on character n-grams.

Each text is represented as a TF-IDF vector of hashed 1- to 3-grams. Weights are trained with
follow-the-regularised-leader (FTRL) using L1 and L2 penalties (McMahan et al., 2013), which leaves
most of them exactly zero. Shards train in parallel and their state is averaged after every epoch.
Probabilities are then calibrated by temperature scaling on held-out examples.

The optimiser state is a table with one row, or cell, per (feature, label) pair observed in the
examples. Each shard receives only the cells for its features, and updates are merged by
aggregation. The table is broadcast if it fits within the broadcast limit and shuffle-joined
otherwise. Likewise, non-zero weights are broadcast for the most frequent features and joined for
the rest.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    arrow_udf,
    coalesce,
    col,
    element_at,
    exp,
    explode,
    expr,
    inline,
    lit,
    log,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from skyripple.llm.rows import (
    join_results,
    row_key,
    sample_per_label,
    uniform,
    unique_column_name,
    with_struct_fields,
    deduplicate_by_key,
)
from skyripple.llm.texts import (
    RaggedArray,
    matrix_to_list_array,
    lengths_to_offsets,
    apply_text_udf,
    slice_batches_by_bytes,
)
from skyripple.llm.vocabulary import count_keys
from skyripple.operators.skew import prepare_lookup, broadcast_if_small
from skyripple.session import (
    MAX_BROADCAST_ROWS,
    checkpoint,
    with_setting,
    get_num_partitions,
)

UNDETERMINED = "und"
_LONGEST_GRAM, _FEATURE_BITS = 3, 18
_NUM_FEATURES = 2**_FEATURE_BITS
_CALIBRATION_FRACTION = 0.1
# Search grid for temperature calibration.
_TEMPERATURES = 2.0 ** np.linspace(-5, 3, 65)
_CELL = ["feature", "label"]
_STATE = ["sums", "squares"]


def _count_ngrams(texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
    """Return each text's distinct hashed n-gram features and their counts."""
    padded = [f" {text} " for text in pc.utf8_lower(texts.fill_null("")).to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    lengths = np.array([len(text) for text in padded])
    # Pack the text index above the feature bits so that one sort counts the features of all texts.
    text_prefixes = np.arange(len(padded) + 1, dtype=np.uint32) << _FEATURE_BITS
    char_prefixes = np.repeat(text_prefixes[:-1], lengths)
    ends = lengths_to_offsets(lengths)[1:]
    keys = np.empty((_LONGEST_GRAM, len(code_points)), np.uint32)
    hashes = np.ones(len(code_points), np.uint32)
    for shift, row in enumerate(keys):
        hashes = ((hashes ^ hashes >> 15) + np.roll(code_points, -shift)) * np.uint32(
            0x9E3779B1
        )
        row[:] = char_prefixes | hashes >> (32 - _FEATURE_BITS)
        row[ends[:, None] - 1 - np.arange(shift)] = text_prefixes[-1]
    unique_keys, counts = np.unique(keys, return_counts=True)
    offsets = np.searchsorted(unique_keys, text_prefixes)
    features = unique_keys[: offsets[-1]].astype(np.int64) & (_NUM_FEATURES - 1)
    return RaggedArray(features, offsets), counts[: offsets[-1]]


def _tfidf_vectors(
    texts: pa.Array, idf: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's features and their L2-normalised TF-IDF values."""
    features, counts = _count_ngrams(texts)
    sublinear_tf = 1 + np.log(counts.astype(np.float32))
    values = RaggedArray(sublinear_tf * idf[features.values], features.offsets)
    for feature_ids, weights in zip(features.lists(), values.lists()):
        yield feature_ids, weights / np.sqrt(weights @ weights)


def _has_letter() -> Column:
    return coalesce(col("text").rlike(r"\p{L}"), lit(False))


class ActiveCells(NamedTuple):
    """Indices (`places`), labels and feature values of the cells that are active for one text."""

    places: np.ndarray
    labels: np.ndarray
    values: np.ndarray

    def logits(self, weights: np.ndarray, n_labels: int) -> np.ndarray:
        """Compute each label's logit from the weights of these cells."""
        return np.bincount(self.labels, self.values * weights, n_labels)


class _CellIndex(NamedTuple):
    """CSR-style index of cell `columns` sorted by feature, with each feature's start in `offsets`."""

    features: np.ndarray
    labels: np.ndarray
    columns: np.ndarray
    offsets: np.ndarray

    def touched(self, features: np.ndarray, values: np.ndarray) -> ActiveCells:
        """Look up the active cells for a text's features."""
        ends = self.offsets[1:][features]
        sizes = ends - self.offsets[features]
        indices = np.repeat(ends - np.cumsum(sizes), sizes)
        indices += np.arange(len(indices))
        return ActiveCells(indices, self.labels[indices], np.repeat(values, sizes))


def _index(cells: pa.Table, column_names: list[str]) -> _CellIndex:
    cells = cells.sort_by([(name, "ascending") for name in _CELL])
    features, labels, *columns = (
        cells[name].to_numpy() for name in [*_CELL, *column_names]
    )
    offsets = lengths_to_offsets(np.bincount(features, minlength=_NUM_FEATURES))
    return _CellIndex(features, labels, np.array(columns, np.float32), offsets)


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL optimiser whose per-cell state is the sums of adjusted and of squared gradients."""

    alpha: float = 1.0
    beta: float = 0.05
    l1: float = 0.02
    l2: float = 0.01
    epochs: int = 4
    shard_examples: int = 2000

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Compute the weights that minimise the regularised loss accumulated so far."""
        sums, squares = state
        soft_thresholded = sums - np.clip(sums, -self.l1, self.l1)
        return -soft_thresholded / (
            (self.beta + np.sqrt(squares)) / self.alpha + self.l2
        )

    def learn(
        self, state: np.ndarray, cells: ActiveCells, label: int, n_labels: int
    ) -> None:
        """Update `state` in place with one training example."""
        sums, squares = active_state = state.take(cells.places, axis=1)
        weights = self.weights(active_state)
        logits = cells.logits(weights, n_labels)
        exp_logits = np.exp(logits - logits.max())
        errors = (exp_logits / exp_logits.sum()).astype(state.dtype)
        errors[label] -= 1
        gradient = cells.values * errors[cells.labels]
        new_squares = squares + gradient**2
        sums += (
            gradient - (np.sqrt(new_squares) - np.sqrt(squares)) / self.alpha * weights
        )
        state[0, cells.places], state[1, cells.places] = sums, new_squares


def _split_weights(
    weights: DataFrame, idf: np.ndarray
) -> tuple[_CellIndex, np.ndarray]:
    """Index the most frequent features' weights up to the broadcast limit.

    Also returns a mask of the remaining features, whose weights must be joined.
    """
    counts = weights.groupBy("feature").count().toArrow()
    sizes = np.zeros(_NUM_FEATURES, np.int64)
    exceeds_limit = np.zeros(_NUM_FEATURES, np.bool_)
    sizes[counts["feature"].to_numpy()] = counts["count"].to_numpy()
    by_frequency = np.argsort(idf, kind="stable")
    exceeds_limit[by_frequency] = np.cumsum(
        sizes[by_frequency]
    ) > MAX_BROADCAST_ROWS.get(weights.sparkSession)

    def filter_broadcastable(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            batch.filter(~exceeds_limit[batch["feature"].to_numpy()])
            for batch in batches
        )

    broadcastable_weights = weights.mapInArrow(
        filter_broadcastable, weights.schema
    ).toArrow()
    return _index(broadcastable_weights, ["weight"]), exceeds_limit & (sizes > 0)


def _compute_logits_by_join(
    docs: DataFrame, weights: DataFrame, idf: np.ndarray, is_joined: np.ndarray
) -> DataFrame:
    """Return a label-to-logit map per `row_key`, using only the features flagged in `is_joined`."""
    broadcast_arrays = docs.sparkSession.sparkContext.broadcast((idf, is_joined))

    def vectorize(texts: pa.Array) -> pa.ListArray:
        idf_values, join_mask = broadcast_arrays.value
        vectors = [
            (ids[mask := join_mask[ids]], values[mask])
            for ids, values in _tfidf_vectors(texts, idf_values)
        ]
        columns = [np.concatenate(parts) for parts in zip(*vectors)]
        offsets = lengths_to_offsets([len(ids) for ids, _ in vectors]).astype(np.int32)
        pairs = pa.StructArray.from_arrays(columns, ["feature", "value"])
        return pa.ListArray.from_arrays(offsets, pairs)

    vector = apply_text_udf(
        vectorize, "array<struct<feature: long, value: float>>"
    ).alias("vector")
    return (
        deduplicate_by_key(
            docs.select(row_key(), vector).where("size(vector) > 0"), "row_key"
        )
        .select("row_key", inline("vector"))
        .join(weights, "feature")
        .groupBy("row_key", "label")
        .agg(expr("sum(value * weight) AS logit"))
        .groupBy("row_key")
        .agg(expr("map_from_entries(collect_list(struct(label, logit))) AS logits"))
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _softmax_denominator(
    logits: Column, max_logit: Column, temperature: Column | float
) -> Column:
    """Compute the temperature-scaled softmax denominator, with logits shifted by `max_logit`."""
    return _array_sum(
        transform(logits, lambda logit: exp((logit - max_logit) / temperature))
    )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier. `weights` holds the non-zero (`feature`, `label`, `weight`) rows."""

    languages: list[str]
    idf: np.ndarray
    weights: DataFrame
    temperature: float = 1.0

    def with_logits(self, docs: DataFrame, output_col: str) -> DataFrame:
        """Add `output_col` with each text's logits, in the order of `languages`."""
        weight_index, is_joined = _split_weights(self.weights, self.idf)
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            (self.idf, *weight_index)
        )
        n_labels = len(self.languages)

        def compute_logits(texts: pa.Array) -> pa.ListArray:
            idf = broadcast_model.value[0]
            index = _CellIndex(*broadcast_model.value[1:])
            active_cells = (
                index.touched(*vector) for vector in _tfidf_vectors(texts, idf)
            )
            logits = [
                cells.logits(index.columns[0, cells.places], n_labels)
                for cells in active_cells
            ]
            return matrix_to_list_array(np.array(logits, np.float64))

        scored = docs.withColumn(
            output_col, apply_text_udf(compute_logits, "array<double>")
        )
        if not is_joined.any():
            return scored
        partial_col = unique_column_name(scored, "_rest")
        partial_logits = _compute_logits_by_join(
            docs, self.weights, self.idf, is_joined
        ).toDF("row_key", partial_col)
        total_logits = transform(
            output_col, lambda logit, label: logit + zeroifnull(col(partial_col)[label])
        )
        return (
            join_results(scored, partial_logits)
            .withColumn(output_col, total_logits)
            .drop(partial_col)
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add `lang_pred` and its probability `lang_score`, based only on each row's full text.

        Text that is null or has no letters gets `und` with score 0, as does all text if the model
        had no training examples. Ties are broken by language name, and empty input produces empty
        output. Each task needs about 50 bytes per code point of its longest text.
        """
        undetermined = struct(
            lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("lang_score")
        )
        if not self.languages:
            return with_struct_fields(docs, undetermined)
        logits_col = unique_column_name(docs, "_logits")
        max_col = unique_column_name(docs, "_top")
        scored = self.with_logits(docs, logits_col).withColumn(
            max_col, array_max(logits_col)
        )
        argmax = array_position(logits_col, col(max_col)).cast("int")
        prediction = struct(
            element_at(lit(self.languages), argmax).alias("lang_pred"),
            (
                1
                / _softmax_denominator(col(logits_col), col(max_col), self.temperature)
            ).alias("lang_score"),
        )
        return with_struct_fields(
            scored, when(_has_letter(), prediction).otherwise(undetermined)
        ).drop(logits_col, max_col)


def _compute_idf(docs: DataFrame) -> np.ndarray:
    feature_counts = count_keys(docs, lambda texts: _count_ngrams(texts)[0]).toArrow()
    doc_frequencies = np.zeros(_NUM_FEATURES)
    doc_frequencies[feature_counts["key"].to_numpy()] = feature_counts[
        "uses"
    ].to_numpy()
    return (1 + np.log((1 + docs.count()) / (1 + doc_frequencies))).astype(np.float32)


def _get_observed_cells(examples: DataFrame) -> DataFrame:
    """Return the distinct `features` per `shard` and `label`, with one row for each batch slice."""

    def collect_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches):
            features = _count_ngrams(batch["text"])[0]
            group_keys = pa.table(batch.select(["shard", "label"])).take(
                features.owners()
            )
            cells = group_keys.append_column(
                "feature", pa.array(features.values, pa.int32())
            )
            grouped = cells.group_by(["shard", "label"], use_threads=False)
            grouped = grouped.aggregate([("feature", "distinct")])
            yield from grouped.rename_columns(
                {"feature_distinct": "features"}
            ).to_batches()

    return examples.mapInArrow(
        collect_features, "shard long, label int, features array<int>"
    )


def _make_shard_trainer(
    examples: DataFrame, idf: np.ndarray, n_labels: int, ftrl: FtrlOptimizer
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build a function that trains one shard and returns its state delta, weighted by shard size."""
    broadcast_idf = examples.sparkSession.sparkContext.broadcast(idf)
    n_examples = examples.count()

    def train_shard(shard: pa.Table, shard_cells: pa.Table) -> pa.Table:
        index = _index(shard_cells, _STATE)
        state = index.columns.copy()
        for batch in slice_batches_by_bytes(shard.sort_by("turn").to_batches()):
            for vector, label in zip(
                _tfidf_vectors(batch["text"], broadcast_idf.value),
                batch["label"].tolist(),
            ):
                ftrl.learn(state, index.touched(*vector), label, n_labels)
        delta = (state - index.columns) * np.float32(len(shard) / n_examples)
        return pa.table([index.features, index.labels, *delta], [*_CELL, *_STATE])

    return train_shard


def _checkpoint_by_shard(df: DataFrame, n_partitions: int) -> DataFrame:
    """Partition, sort and checkpoint by `shard` so later grouping needs no shuffle or sort."""
    # Disable AQE because an adaptive plan would not propagate its partitioning to the checkpoint.
    with with_setting(df.sparkSession, "spark.sql.adaptive.enabled", "false"):
        return checkpoint(
            df.repartition(n_partitions, "shard").sortWithinPartitions("shard")
        )


def _train(
    examples: DataFrame,
    n_partitions: int,
    idf: np.ndarray,
    n_labels: int,
    ftrl: FtrlOptimizer,
    unseen_cells: bool,
) -> DataFrame:
    """Train all shards for `ftrl.epochs` epochs and return the non-zero weights."""
    observed = checkpoint(_get_observed_cells(examples)).withColumn(
        "feature", explode("features")
    )
    shard_features = _checkpoint_by_shard(
        observed.select("shard", "feature").distinct(), n_partitions
    )
    cells = observed.select(_CELL).distinct()
    if unseen_cells:
        labels = explode(sequence(lit(0), lit(n_labels - 1)))
        cells = shard_features.select("feature").distinct().withColumn("label", labels)
    state = checkpoint(cells.withColumns(dict.fromkeys(_STATE, expr("float(0)"))))
    n_cells = state.count()
    train_shard = _make_shard_trainer(examples, idf, n_labels, ftrl)
    for _ in range(ftrl.epochs):
        shard_state = shard_features.join(broadcast_if_small(state, n_cells), "feature")
        shards = examples.groupBy("shard").cogroup(shard_state.groupBy("shard"))
        deltas = shards.applyInArrow(
            train_shard, "feature int, label int, sums float, squares float"
        )
        aggregations = (F.sum(name).cast("float").alias(name) for name in _STATE)
        state = checkpoint(state.unionByName(deltas).groupBy(_CELL).agg(*aggregations))

    def compute_weights(sums: pa.Array, squares: pa.Array) -> pa.Array:
        return pa.array(ftrl.weights(np.array([sums.to_numpy(), squares.to_numpy()])))

    weight = arrow_udf(compute_weights, "float")(*_STATE).alias("weight")
    return checkpoint(state.where(F.abs("sums") > ftrl.l1).select(*_CELL, weight))


def _calibrate_temperature(examples: DataFrame, model: LanguageModel) -> float:
    """Return the temperature that minimises log loss.

    Labels are smoothed as if one additional example were misclassified.
    """
    smoothing = 1 / (examples.count() + 2)
    logits = col("logits")
    temperature = col("temperature")
    target = (1 - smoothing) * logits[col("label")] + smoothing * _array_sum(
        logits
    ) / size(logits)
    loss = (
        log(_softmax_denominator(logits, col("top"), temperature))
        + expr("top - target") / temperature
    )
    best = (
        model.with_logits(examples, "logits")
        .select("logits", array_max(logits).alias("top"), target.alias("target"))
        .withColumn("temperature", explode(lit(_TEMPERATURES)))
        .groupBy("temperature")
        .agg(F.sum(loss).alias("loss"))
        .orderBy("loss", "temperature")
        .first()
    )
    return 1.0 if best is None else best.temperature


def fit_language_model(
    docs: DataFrame,
    max_per_language: int = 10_000,
    ftrl: FtrlOptimizer = FtrlOptimizer(),
    unseen_cells: bool = False,
) -> LanguageModel:
    """Fit a language classifier on the documents with a non-null `lang`.

    Document frequencies use all labelled documents, while weights are trained on at most
    `max_per_language` per language. Rows with a null id or no letters are excluded from the
    examples, which are deduplicated by id. Each task holds one shard of examples and the cells for
    their features.

    By default, a language has weights only for the n-grams in its own examples. With
    `unseen_cells`, n-grams seen only in other languages can also count against it, at the cost of
    one cell per (feature, language) pair.
    """
    docs = docs.where(col("lang").isNotNull())
    idf = _compute_idf(docs)
    labelled = docs.selectExpr("doc_id", "string(lang) AS label").dropna()
    sampled = prepare_lookup(sample_per_label(labelled, max_per_language))
    label_counts = dict(sampled.groupBy("label").count().collect())
    languages = sorted(label_counts)
    if not languages:
        empty_weights = docs.sparkSession.createDataFrame(
            [], "feature int, label int, weight float"
        )
        return LanguageModel(languages, idf, empty_weights)

    texts = docs.where(_has_letter()).selectExpr(
        "doc_id", "string(lang) AS label", "text"
    )
    # Skip the calibration holdout for languages with few examples; they need them all for training.
    holdout_languages = [
        lang for lang in languages if label_counts[lang] * _CALIBRATION_FRACTION >= 1
    ]
    is_holdout = (uniform("doc_id", seed=1) < _CALIBRATION_FRACTION) & col(
        "label"
    ).isin(holdout_languages)
    n_shards = math.ceil(sum(label_counts.values()) / ftrl.shard_examples)
    n_partitions = max(get_num_partitions(docs.sparkSession), n_shards)
    examples = _checkpoint_by_shard(
        deduplicate_by_key(
            texts.join(sampled, ["doc_id", "label"], "left_semi"), "doc_id"
        )
        .withColumn("shard", pmod(xxhash64("doc_id"), n_shards))
        .select(
            "shard",
            "doc_id",
            "text",
            uniform("doc_id", seed=2).alias("turn"),
            is_holdout.alias("calibrates"),
            (array_position(lit(languages), col("label")) - 1)
            .cast("int")
            .alias("label"),
        ),
        n_partitions,
    )
    training_examples = examples.where("NOT calibrates")
    weights = _train(
        training_examples, n_partitions, idf, len(languages), ftrl, unseen_cells
    )
    model = LanguageModel(languages, idf, weights)
    return replace(
        model, temperature=_calibrate_temperature(examples.where("calibrates"), model)
    )
