"""Ordered operations on series of any length.

An algorithm is written once, as a function `transform(rows, series)` built from three primitives:

* `series.scan`: values from earlier or later rows, running sums and series-wide totals;
* `series.spread`: aggregates of a series (or a subgroup of one), attached to each of its rows;
* `series.apply`: a numpy kernel whose result at a row depends on nearby rows only.

`transform_series` measures the series first. Those that fit in a task use plain window functions,
which all share one shuffle. Longer ones are split into blocks; the same primitives then run per
block and exchange one summary row per block, so no task ever holds an oversized series. Kernels
that depend on rows at any distance should use the `blocks` module instead.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_set,
    count,
    explode,
    expr,
    spark_partition_id,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyripple.operators.skew import broadcast_if_small, max_group_size
from skyripple.session import (
    MAX_GROUP_ROWS,
    checkpoint,
    repartition_for_compute,
    get_num_partitions,
)

# A kernel takes a reader that returns any column of the sorted rows as an array (NaN for null,
# microseconds for timestamps) and returns its output columns by name.
ColumnReader = Callable[[str], np.ndarray]
Kernel = Callable[[ColumnReader], Mapping[str, np.ndarray]]

BLOCK_COLUMN = "_block"
_BLOCKS_PER_LIMIT = 8


@dataclass(frozen=True)
class Scan:
    """A window function, with the SQL templates that carry its state across blocks."""

    value: str
    window: str
    block_summary: str
    carry_window: str
    merge: str = "coalesce({own}, {carried})"


def previous_non_null(value: str) -> Scan:
    """Build a scan for the nearest non-null value in an earlier row."""
    window = "lag({value}) IGNORE NULLS OVER ({over})"
    return Scan(
        value,
        window,
        "max_by({value}, {order}) FILTER (WHERE isnotnull({value}))",
        window,
    )


def next_non_null(value: str) -> Scan:
    """Build a scan for the nearest non-null value in a later row."""
    window = "lead({value}) IGNORE NULLS OVER ({over})"
    return Scan(
        value,
        window,
        "min_by({value}, {order}) FILTER (WHERE isnotnull({value}))",
        window,
    )


def running_sum(value: str) -> Scan:
    """Build a scan for the sum of the non-null values up to and including the current row."""
    return Scan(
        value,
        window="sum({value}) OVER ({over} ROWS UNBOUNDED PRECEDING)",
        block_summary="sum({value})",
        carry_window="sum({value}) OVER ({over} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
        merge="coalesce({own} + {carried}, {own}, {carried})",
    )


def series_aggregate(function: str, value: str) -> Scan:
    """Build a scan for the `sum`, `min` or `max` of `value` over the whole series."""
    aggregate = function + "({value})"
    frame = " OVER ({over} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    return Scan(
        value, aggregate + frame, aggregate, aggregate + frame, merge="{carried}"
    )


@dataclass(frozen=True)
class KernelRadius:
    """Declares that a kernel's result at a row depends on at most `rows` rows on either side."""

    rows: str


def _window_spec_sql(keys: Sequence[str], order: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)}"


@dataclass(frozen=True)
class Series:
    """Series that each fit in a task. `keys` are never null; `order` is unique within a series."""

    keys: tuple[str, ...]
    order: tuple[str, ...]

    def scan(self, rows: DataFrame, **scans: Scan) -> DataFrame:
        """Add one column per scan."""
        window_spec = _window_spec_sql(self.keys, self.order)
        columns = (
            f"{scan.window.format(value=scan.value, over=window_spec)} AS {name}"
            for name, scan in scans.items()
        )
        return rows.selectExpr("*", *columns)

    def spread(
        self, rows: DataFrame, by: Sequence[str] = (), **aggregates: str
    ) -> DataFrame:
        """Add window aggregates partitioned by the series keys and any non-null `by` columns."""
        window_spec = f"PARTITION BY {', '.join([*self.keys, *by])}"
        return rows.selectExpr(
            "*",
            *(
                f"{sql} OVER ({window_spec}) AS {name}"
                for name, sql in aggregates.items()
            ),
        )

    def apply(
        self,
        rows: DataFrame,
        kernel: Kernel,
        added_schema: str,
        drop_columns: Sequence[str] = (),
        reach: KernelRadius | None = None,
    ) -> DataFrame:
        """Add the kernel's output columns, declared in `added_schema`, and drop `drop_columns`.

        Only a kernel with a bounded `reach` can run on split series.
        """
        return _apply_to_groups(
            rows, self.keys, self.order, kernel, added_schema, drop_columns
        )

    def mark_first(self, rows: DataFrame, name: str) -> DataFrame:
        """Add a flag that is true for the first row of each value of the leading order column."""
        leading_column = self.order[0]
        with_previous = self.scan(rows, **{name: previous_non_null(leading_column)})
        return with_previous.withColumn(
            name, expr(f"NOT ({name} <=> {leading_column})")
        )

    def drop_repeats(self, rows: DataFrame) -> DataFrame:
        """Deduplicate each series on the leading order column, keeping the first row."""
        return self.mark_first(rows, "_first").where("_first").drop("_first")


@dataclass(frozen=True)
class SplitSeries(Series):
    """Series split into at most `n_blocks` blocks of about `block_rows` rows, numbered in order."""

    block_rows: int
    n_blocks: int

    def scan(self, rows: DataFrame, **scans: Scan) -> DataFrame:
        rows = checkpoint(rows)
        block_keys = (*self.keys, BLOCK_COLUMN)
        sort_key = f"struct({', '.join(self.order)})"
        summary_exprs = []
        carry_exprs = []
        merge_exprs = []
        for name, scan in scans.items():
            summary = scan.block_summary.format(value=scan.value, order=sort_key)
            carry = scan.carry_window.format(
                value=name, over=_window_spec_sql(self.keys, [BLOCK_COLUMN])
            )
            summary_exprs.append(expr(f"{summary} AS {name}"))
            carry_exprs.append(f"{carry} AS _carried_{name}")
            merge_exprs.append(
                f"{scan.merge.format(own=name, carried=f'_carried_{name}')} AS {name}"
            )
        carries = (
            rows.groupBy(*block_keys)
            .agg(*summary_exprs)
            .selectExpr(*block_keys, *carry_exprs)
        )
        partitioned = rows.repartitionById(
            get_num_partitions(rows.sparkSession), BLOCK_COLUMN
        )
        return (
            Series(block_keys, self.order)
            .scan(partitioned, **scans)
            .join(broadcast_if_small(carries, self.n_blocks), list(block_keys), "left")
            .selectExpr(*rows.columns, *merge_exprs)
        )

    def spread(
        self, rows: DataFrame, by: Sequence[str] = (), **aggregates: str
    ) -> DataFrame:
        rows = checkpoint(rows)
        group_keys = [*self.keys, *by]
        aggregated = rows.groupBy(*group_keys).agg(
            collect_set(BLOCK_COLUMN).alias(BLOCK_COLUMN),
            *(expr(f"{sql} AS {name}") for name, sql in aggregates.items()),
        )
        per_block = aggregated.withColumn(BLOCK_COLUMN, explode(BLOCK_COLUMN))
        return rows.join(per_block, [*group_keys, BLOCK_COLUMN], "left").select(
            *rows.columns, *aggregates
        )

    def apply(
        self,
        rows: DataFrame,
        kernel: Kernel,
        added_schema: str,
        drop_columns: Sequence[str] = (),
        reach: KernelRadius | None = None,
    ) -> DataFrame:
        if reach is None:
            raise ValueError("a kernel needs a bounded reach to run on split series")
        numbered = self.scan(rows, _place=running_sum("1"))
        # Assign each row to a tile and replicate it to neighbouring tiles within the kernel radius.
        tile_size = f"greatest({self.block_rows}, {reach.rows})"
        first_tile, last_tile = (
            f"(_place {sign} ({reach.rows})) DIV {tile_size}" for sign in "-+"
        )
        tile_ids = f"sequence({first_tile}, {last_tile})"
        n_partitions = get_num_partitions(rows.sparkSession)
        partition_id = (
            f"int(pmod(hash({', '.join(self.keys)}) + _tile, {n_partitions}))"
        )
        tiled = (
            numbered.withColumn("_tile", explode(expr(tile_ids)))
            .selectExpr(
                "*",
                f"_tile = _place DIV {tile_size} AS _own",
                f"{partition_id} AS _task",
            )
            .repartitionById(n_partitions, "_task")
        )
        tile_keys = (*self.keys, "_tile", "_task")
        temp_columns = ("_place", "_tile", "_task")
        result = _apply_to_groups(
            tiled,
            tile_keys,
            self.order,
            kernel,
            added_schema,
            (*drop_columns, *temp_columns),
        )
        return result.where("_own").drop("_own")


def make_column_reader(sorted_table: pa.Table) -> ColumnReader:
    """Return a cached reader that exposes the table's columns to a kernel as numpy arrays."""

    @cache
    def read_column(name: str) -> np.ndarray:
        values = sorted_table[name].to_numpy()
        return values.view(np.int64) if values.dtype.kind == "M" else values

    return read_column


class KernelOutput:
    """A kernel's output schema: the input columns minus `drop_columns`, then `added_schema`."""

    def __init__(self, rows: DataFrame, added_schema: str, drop_columns: Sequence[str]):
        added_fields = StructType.fromDDL(added_schema)
        passthrough_fields = [
            f
            for f in rows.schema.toNullable()
            if f.name not in (*drop_columns, *added_fields.names)
        ]
        self.schema = StructType([*passthrough_fields, *added_fields])
        self._kept = [field.name for field in passthrough_fields]
        self._added = added_fields.names
        self._arrow_schema = to_arrow_schema(self.schema)

    def table(
        self, sorted_table: pa.Table, results: Mapping[str, np.ndarray]
    ) -> pa.Table:
        """Combine the input rows with the kernel's results, converting NaN results to null."""
        arrays = [sorted_table[name] for name in self._kept]
        arrays += [pa.array(results[name], from_pandas=True) for name in self._added]
        return pa.Table.from_arrays(arrays, schema=self._arrow_schema)


def _apply_to_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    kernel: Kernel,
    added_schema: str,
    drop_columns: Sequence[str],
) -> DataFrame:
    output = KernelOutput(rows, added_schema, drop_columns)

    def apply_kernel(group: pa.Table) -> pa.Table:
        group = group.sort_by([(name, "ascending") for name in order])
        return output.table(group, kernel(make_column_reader(group)))

    return rows.groupBy(*keys).applyInArrow(apply_kernel, output.schema)


class OversizedSeries(NamedTuple):
    """The rows of the series that do not fit in a task."""

    rows: DataFrame
    n_series: int
    n_rows: int


def separate_oversized_series(
    rows: DataFrame, keys: Sequence[str], longest: int | None = None
) -> tuple[DataFrame, OversizedSeries | None]:
    """Return the rows of the series that fit in a task, and the oversized series if any."""
    limit, keys = MAX_GROUP_ROWS.get(rows.sparkSession), list(keys)
    if (max_group_size(rows, keys) if longest is None else longest) <= limit:
        return rows, None
    oversized_counts = checkpoint(rows.groupBy(*keys).count().where(f"count > {limit}"))
    n_series, n_rows = oversized_counts.agg(count("*"), F.sum("count")).first()
    if not n_series:
        return rows, None
    oversized_keys = broadcast_if_small(oversized_counts.select(*keys), n_series)
    regular_rows, oversized_rows = (
        rows.join(oversized_keys, keys, how) for how in ("left_anti", "left_semi")
    )
    return regular_rows, OversizedSeries(oversized_rows, n_series, n_rows)


SeriesTransform = Callable[[DataFrame, Series], DataFrame]


def transform_series(
    rows: DataFrame,
    series: Series,
    transform: SeriesTransform,
    split_transform: SeriesTransform | None = None,
    longest: int | None = None,
) -> DataFrame:
    """Apply `transform` to every series in `rows`, splitting those too long for one task.

    `transform` must preserve unknown columns until its last series operation. If given,
    `split_transform` replaces it for split series. Pass a known upper bound on the series length
    as `longest` to avoid computing it.
    """
    regular_rows, oversized = separate_oversized_series(rows, series.keys, longest)
    result = transform(repartition_for_compute(regular_rows, *series.keys), series)
    if oversized is None:
        return result
    block_rows = math.ceil(MAX_GROUP_ROWS.get(rows.sparkSession) / _BLOCKS_PER_LIMIT)
    n_ranges = math.ceil(oversized.n_rows / block_rows)
    split_series = SplitSeries(
        series.keys, series.order, block_rows, n_blocks=n_ranges + oversized.n_series
    )
    # The first series operation checkpoints these rows, which keeps their block IDs stable.
    partitioned = oversized.rows.repartitionByRange(
        n_ranges, *series.keys, *series.order
    )
    blocks = partitioned.withColumn(BLOCK_COLUMN, spark_partition_id())
    return result.unionByName(
        (split_transform or transform)(blocks, split_series).select(*result.columns)
    )


def linear_fill(
    columns: Sequence[str], axis: str
) -> tuple[dict[str, Scan], dict[str, Column]]:
    """Build the scans and expressions that linearly interpolate nulls along the column `axis`.

    Leading and trailing nulls take the nearest non-null value.
    """
    scans, fill_exprs = {}, {}
    for name in columns:
        point = f"IF({name} IS NULL, NULL, struct({axis} AS x, {name} AS y))"
        left, right = f"_left_{name}", f"_right_{name}"
        scans |= {left: previous_non_null(point), right: next_non_null(point)}
        interpolated = f"({right}.y - {left}.y) / ({right}.x - {left}.x) * ({axis} - {left}.x) + {left}.y"
        fill_exprs[name] = expr(
            f"coalesce({name}, {interpolated}, {left}.y, {right}.y)"
        )
    return scans, fill_exprs


def interpolate(
    rows: DataFrame, series: Series, columns: Sequence[str], axis: str
) -> DataFrame:
    """Linearly interpolate nulls in `columns` using `linear_fill`."""
    scans, fill_exprs = linear_fill(columns, axis)
    return series.scan(rows, **scans).withColumns(fill_exprs).drop(*scans)


def backfill(rows: DataFrame, series: Series, columns: Sequence[str]) -> DataFrame:
    """Fill nulls with the next non-null value in the series, falling back to the previous one."""
    scans, fill_exprs = {}, {}
    for name in columns:
        scans |= {
            f"_next_{name}": next_non_null(name),
            f"_previous_{name}": previous_non_null(name),
        }
        fill_exprs[name] = coalesce(name, f"_next_{name}", f"_previous_{name}")
    return series.scan(rows, **scans).withColumns(fill_exprs).drop(*scans)
