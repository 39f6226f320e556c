"""Resampling with per-column aggregation methods, including user-defined aggregates.

A method is either a name in `resample.METHODS` or any function of a group's values, which runs as a
grouped-aggregate Arrow UDF. A stuck receiver clock can put any number of samples into one minute,
and a plain function needs them all in one task. Define the method as a `MergeableAggregate` or a
`PairwiseAggregate` so that such skewed groups can still be distributed across tasks.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, when

from skyripple.operators.observations import MINUTE_KEY
from skyripple.operators.resample import MEASUREMENTS, METHODS
from skyripple.operators.series import Series, previous_non_null, transform_series
from skyripple.operators.skew import max_group_size, prepare_medians
from skyripple.session import MAX_GROUP_ROWS, repartition_for_compute

log = logging.getLogger(__name__)

# Receives a group's non-null values (at least one) as doubles in record order. A result of None or
# NaN becomes null.
AggregateFunction = Callable[[np.ndarray], float | None]


@dataclass(frozen=True)
class MergeableAggregate:
    """A three-step aggregate that never needs a whole group in one task.

    `summarize` reduces consecutive values to a small partial aggregate, `merge` combines an earlier
    partial aggregate with a later one, and `finish` computes the result from the fully merged one.
    """

    summarize: Callable[[np.ndarray], Sequence[float]]
    finish: AggregateFunction
    merge: Callable[[np.ndarray, np.ndarray], np.ndarray] = np.add

    def __call__(self, values: np.ndarray) -> float | None:
        return self.finish(np.asarray(self.summarize(values), float))


@dataclass(frozen=True)
class PairwiseAggregate:
    """Apply `combine(previous, current)` to consecutive values, then aggregate with `then`."""

    combine: Callable[[Column, Column], Column]
    then: AggregationMethod


AggregationMethod = str | AggregateFunction | PairwiseAggregate


def _direction_from_sums(sums: np.ndarray) -> float | None:
    east, north, count = sums
    if not count or np.hypot(east, north) / count < 1e-6:
        return None
    return round(np.degrees(np.arctan2(east, north)), 6) % 360


def _unit_vector_sums(degrees: np.ndarray) -> tuple[float, float, int]:
    angles = np.radians(degrees[(degrees >= 0) & (degrees <= 360)])
    return np.sin(angles).sum(), np.cos(angles).sum(), len(angles)


# Mean of decibel values, computed on the linear power scale.
MEAN_POWER = MergeableAggregate(
    summarize=lambda decibels: ((10 ** (decibels / 10)).sum(), len(decibels)),
    finish=lambda sums: 10 * np.log10(sums[0] / sums[1]),
)
# Circular mean of angles in [0, 360] degrees; null if there are none or their unit vectors cancel.
MEAN_DIRECTION = MergeableAggregate(_unit_vector_sums, _direction_from_sums)
# Median difference between consecutive samples, which is robust to cycle slips.
MEDIAN_STEP = PairwiseAggregate(
    lambda previous, current: current - previous, then="median"
)


def _ordered_non_null_values(values: pa.Array, sort_keys: pa.Array) -> pa.Array:
    return values.take(np.argsort(sort_keys.to_numpy(), kind="stable")).drop_null()


def _finite_or_none(result: float | None) -> float | None:
    return float(result) if result is not None and np.isfinite(result) else None


def _single_stage_aggregate(name: str, function: AggregateFunction) -> Column:
    def aggregate(values: pa.Array, sort_keys: pa.Array) -> float:
        non_null = np.array(_ordered_non_null_values(values, sort_keys))
        return _finite_or_none(function(non_null)) if len(non_null) else None

    return arrow_udf(aggregate, "double")(name, "rec_no").alias(name)


def _two_stage_aggregate(name: str, method: AggregateFunction) -> tuple[Column, Column]:
    """Return the partial aggregate for each `part` of a group and the final one merging them."""
    if not isinstance(method, MergeableAggregate):
        log.warning(
            "one task will hold a very large group of %s; use a Mergeable instead", name
        )
        method = MergeableAggregate(np.asarray, method, np.append)

    def summarize(values: pa.Array, sort_keys: pa.Array) -> list:
        non_null = np.array(_ordered_non_null_values(values, sort_keys))
        return np.asarray(method.summarize(non_null), float) if len(non_null) else None

    def finish(summaries: pa.Array, sort_keys: pa.Array) -> float:
        partials = [
            np.array(summary.values)
            for summary in _ordered_non_null_values(summaries, sort_keys)
        ]
        return (
            _finite_or_none(method.finish(reduce(method.merge, partials)))
            if partials
            else None
        )

    return (
        arrow_udf(summarize, "array<double>")(name, "rec_no").alias(name),
        arrow_udf(finish, "double")(name, "part").alias(name),
    )


def _aggregate_with_udfs(
    rows: DataFrame,
    key: list[str],
    functions: Mapping[str, AggregateFunction],
    max_size: int,
) -> DataFrame:
    row_limit = MAX_GROUP_ROWS.get(rows.sparkSession)
    if max_size <= row_limit:
        aggregates = (_single_stage_aggregate(*entry) for entry in functions.items())
        return repartition_for_compute(rows, *key).groupBy(*key).agg(*aggregates)
    partial_aggs, final_aggs = zip(
        *(_two_stage_aggregate(*entry) for entry in functions.items())
    )
    chunked_df = repartition_for_compute(
        rows.withColumn("part", expr(f"rec_no DIV {row_limit}")), *key, "part"
    )
    return (
        chunked_df.groupBy(*key, "part")
        .agg(*partial_aggs)
        .groupBy(*key)
        .agg(*final_aggs)
    )


def _aggregate_with_builtins(
    rows: DataFrame, key: list[str], names: Mapping[str, str], max_size: int
) -> DataFrame:
    median_columns = [column for column, method in names.items() if method == "median"]
    rows, median_exprs = (
        prepare_medians(rows, key, median_columns, max_size)
        if median_columns
        else (rows, {})
    )
    agg_exprs = (
        METHODS[method].format(c, median=median_exprs.get(c))
        for c, method in names.items()
    )
    return rows.groupBy(*key).agg(
        *(expr(f"double({sql}) AS {c}") for sql, c in zip(agg_exprs, names))
    )


def _with_pairwise_values(
    rows: DataFrame,
    key: list[str],
    methods: Mapping[str, PairwiseAggregate],
    max_size: int,
) -> DataFrame:
    def combine_with_previous(df: DataFrame, series: Series) -> DataFrame:
        lag_columns = {f"_before_{name}": previous_non_null(name) for name in methods}
        combined_columns = {}
        for name, method in methods.items():
            previous = col(f"_before_{name}")
            current = col(name)
            both_non_null = previous.isNotNull() & current.isNotNull()
            combined_columns[name] = when(
                both_non_null, method.combine(previous, current).cast("double")
            )
        return (
            series.scan(df, **lag_columns)
            .withColumns(combined_columns)
            .drop(*lag_columns)
        )

    return transform_series(
        rows, Series(tuple(key), ("rec_no",)), combine_with_previous, longest=max_size
    )


def _is_valid_method(method: object) -> bool:
    if isinstance(method, PairwiseAggregate):
        return _is_valid_method(method.then)
    return method in METHODS if isinstance(method, str) else callable(method)


def resample_columns(
    samples: DataFrame,
    methods: AggregationMethod | Mapping[str, AggregationMethod] = "first",
    columns: Sequence[str] = MEASUREMENTS,
    key: Sequence[str] = MINUTE_KEY,
) -> DataFrame:
    """Aggregate to one row per non-null `key` (by default file, satellite and minute).

    `methods` is a single method for all `columns` or a mapping of column to method; unmapped
    columns take their first value. Each column is aggregated independently over its non-null values
    and returned as a double. Unknown methods or columns raise `ValueError` before any job runs.
    """
    column_methods = (
        dict(methods)
        if isinstance(methods, Mapping)
        else dict.fromkeys(columns, methods)
    )
    column_methods, key = dict.fromkeys(columns, "first") | column_methods, list(key)
    if unknown := [
        c for c in column_methods if c not in columns or c not in samples.columns
    ]:
        raise ValueError(f"cannot resample the columns {', '.join(unknown)}")
    if unknown := [
        method for method in column_methods.values() if not _is_valid_method(method)
    ]:
        raise ValueError(
            f"a method is a function or one of {', '.join(METHODS)}; got {unknown}"
        )

    rows = samples.select(
        *key, "rec_no", *(col(name).cast("double") for name in columns)
    )
    max_size = max_group_size(rows, key)
    while pairwise := {
        c: method
        for c, method in column_methods.items()
        if isinstance(method, PairwiseAggregate)
    }:
        rows = _with_pairwise_values(rows, key, pairwise, max_size)
        column_methods |= {name: method.then for name, method in pairwise.items()}
    # Spark cannot mix built-in aggregates with Python UDFs, so compute them separately and join.
    builtin_methods = {
        c: method for c, method in column_methods.items() if isinstance(method, str)
    }
    udf_methods = {
        c: method for c, method in column_methods.items() if c not in builtin_methods
    }
    aggregators = (
        (_aggregate_with_builtins, builtin_methods),
        (_aggregate_with_udfs, udf_methods),
    )
    result_dfs = (
        aggregate(rows, key, subset, max_size)
        for aggregate, subset in aggregators
        if subset
    )
    return reduce(lambda left, right: left.join(right, key), result_dfs).select(
        *key, *columns
    )
