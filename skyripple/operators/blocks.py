"""Parallel prefix scans for recurrences and other NumPy kernels on series too long for one task.

A long series is split into blocks, and every block runs the same generator. When the generator
needs state from the rest of the series, it yields a small summary of its own rows and receives the
prefix sum of all earlier summaries and the suffix sum of all later ones. Adding summaries is
associative, so propagating a filter's state, or finding the nearest value across a gap of any
length, takes one such *exchange*.

The rows are shuffled once and serialized to one Arrow buffer per block. An exchange then moves only
the summaries, and blocks never overlap.
"""

from __future__ import annotations

from collections.abc import Callable, Generator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, islice
from typing import Any, NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from skyripple.operators.series import (
    BLOCK_COLUMN,
    ColumnReader,
    KernelOutput,
    Series,
    make_column_reader,
    separate_oversized_series,
)
from skyripple.session import (
    MAX_GROUP_ROWS,
    checkpoint,
    repartition_by_size,
    repartition_for_compute,
)

Result = TypeVar("Result")
# Yields (summary, identity element) pairs and receives a (prefix sum, suffix sum) pair for each.
ExchangeGenerator = Generator[list[tuple[Any, Any]], list[tuple[Any, Any]], Result]


class BlockKernel(NamedTuple):
    """A generator-based kernel and the maximum number of sequential exchanges it performs.

    All blocks of a series must perform the same exchanges.
    """

    work: Callable[[ColumnReader], ExchangeGenerator[Mapping[str, np.ndarray]]]
    n_exchanges: int


def exchange_summaries(
    summary: Result, identity: Result
) -> ExchangeGenerator[tuple[Result, Result]]:
    """Return the sums of the earlier and of the later blocks' summaries, or `identity` if none."""
    (sums,) = yield [(summary, identity)]
    return sums


def gather(*generators: ExchangeGenerator) -> ExchangeGenerator[list]:
    """Run independent generators in lockstep, batching their exchanges, and return the results."""
    results = [None] * len(generators)
    responses = dict.fromkeys(range(len(generators)))
    while True:
        requests = {}
        for index, response in responses.items():
            try:
                requests[index] = generators[index].send(response)
            except StopIteration as stop:
                results[index] = stop.value
        if not requests:
            return results
        received = iter(
            (yield [request for batch in requests.values() for request in batch])
        )
        responses = {
            index: list(islice(received, len(batch)))
            for index, batch in requests.items()
        }


@dataclass
class _BoundaryValues:
    """The first and last `keep` values of a row range that has `count` non-NaN values."""

    length: int
    count: int
    places: np.ndarray
    values: np.ndarray
    keep: int

    def __post_init__(self):
        interior = slice(self.keep, -self.keep)
        self.places, self.values = np.delete(self.places, interior), np.delete(
            self.values, interior
        )

    def __add__(self, later: _BoundaryValues) -> _BoundaryValues:
        length = self.length + later.length
        count = self.count + later.count
        positions = np.append(self.places, self.length + later.places)
        return _BoundaryValues(
            length, count, positions, np.append(self.values, later.values), self.keep
        )


class KnownValues(NamedTuple):
    """A block's non-NaN values, the nearest ones outside it, and the series' first and last.

    `places` holds their positions relative to the block's first row. The series spans `start` to
    `end` (exclusive) and has `n_known` non-NaN values in total.
    """

    places: np.ndarray
    values: np.ndarray
    start: int
    end: int
    n_known: int

    def interpolated(self, positions: np.ndarray) -> np.ndarray:
        """Interpolate linearly at `positions`, using the nearest value at the series' edges."""
        if not self.n_known:
            return np.full(len(positions), np.nan)
        return np.interp(positions, self.places, self.values)

    def backfilled(self, positions: np.ndarray) -> np.ndarray:
        """Return the first non-NaN value at or after each position, or the last one if none."""
        last_value = self.values[-1] if self.n_known else np.nan
        return np.append(self.values, last_value)[
            np.searchsorted(self.places, positions)
        ]


def exchange_halo(
    values: np.ndarray, halo_size: int = 1
) -> ExchangeGenerator[KnownValues]:
    """Return the block's non-NaN values and the nearest `halo_size` per side, at any distance."""
    positions = np.flatnonzero(~np.isnan(values))
    boundary = _BoundaryValues(
        len(values), len(positions), positions, values[positions], halo_size
    )
    prefix, suffix = yield from exchange_summaries(
        boundary, _BoundaryValues(0, 0, positions[:0], values[:0], halo_size)
    )
    return KnownValues(
        np.concatenate(
            [prefix.places - prefix.length, positions, suffix.places + len(values)]
        ),
        np.concatenate([prefix.values, values[positions], suffix.values]),
        start=-prefix.length,
        end=len(values) + suffix.length,
        n_known=prefix.count + len(positions) + suffix.count,
    )


def cumulative_sum(increments: np.ndarray) -> ExchangeGenerator[np.ndarray]:
    """Return the cumulative sum from the start of the series."""
    prefix, _ = yield from exchange_summaries(increments.sum(), 0.0)
    return prefix + np.cumsum(increments)


def _prefix_suffix_sums(requests: Sequence[tuple[Any, Any]]) -> list[tuple[Any, Any]]:
    """Return the exclusive prefix and suffix sums of the summaries, in block order."""
    summaries = [summary for summary, _ in requests]
    identity = requests[0][1]
    prefixes = accumulate(summaries[:-1], initial=identity)
    suffixes = accumulate(
        summaries[:0:-1], lambda acc, summary: summary + acc, initial=identity
    )
    return list(zip(prefixes, reversed(list(suffixes))))


def apply_in_blocks(
    df: DataFrame,
    series: Series,
    kernel: BlockKernel,
    added_schema: str,
    drop_columns: Sequence[str] = (),
) -> DataFrame:
    """Run the block-wise equivalent of `Series.apply` on rows that have a block number.

    Generators cannot be serialized, so each pass restarts the kernel and replays earlier responses.
    """
    output = KernelOutput(df, added_schema, drop_columns)
    block_key = [*series.keys, BLOCK_COLUMN]
    key_fields = list(df.select(*block_key).schema.toNullable())
    state_schema, packed_schema = (
        StructType([*key_fields, *StructType.fromDDL(ddl)])
        for ddl in ("notes binary", "notes binary, content binary")
    )

    def replay_kernel(
        block: pa.Table, history: list
    ) -> tuple[list, Mapping[str, np.ndarray] | None]:
        generator = kernel.work(make_column_reader(block))
        try:
            return [generator.send(responses) for responses in (None, *history)][
                -1
            ], None
        except StopIteration as stop:
            return [], stop.value

    def build_state_table(blocks: pa.Table, states: list) -> pa.Table:
        return blocks.select(block_key).append_column(
            "notes", pa.array(map(cloudpickle.dumps, states))
        )

    def pack_block(block: pa.Table) -> pa.Table:
        block = block.sort_by([(name, "ascending") for name in series.order])
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="lz4")
        with pa.ipc.new_stream(sink, block.schema, options=options) as writer:
            writer.write_table(block)
        initial_state = build_state_table(
            block[:1], [([], replay_kernel(block, [])[0])]
        )
        return initial_state.append_column(
            "content", pa.array([sink.getvalue().to_pybytes()])
        )

    def resolve_exchange(blocks: pa.Table) -> pa.Table:
        blocks = blocks.sort_by(BLOCK_COLUMN)
        histories, requests = zip(*map(cloudpickle.loads, blocks["notes"].to_pylist()))
        scans = [_prefix_suffix_sums(summaries) for summaries in zip(*requests)]
        responses = ([scan[index] for scan in scans] for index in range(len(blocks)))
        return build_state_table(
            blocks,
            [[*history, response] for history, response in zip(histories, responses)],
        )

    def unpack_block(block: pa.Table, state: pa.Table) -> tuple[pa.Table, list]:
        content = pa.ipc.open_stream(block["content"][0].as_buffer()).read_all()
        return content, cloudpickle.loads(state["notes"][0].as_py())

    def emit_summaries(block: pa.Table, state: pa.Table) -> pa.Table:
        content, history = unpack_block(block, state)
        return build_state_table(state, [(history, replay_kernel(content, history)[0])])

    def emit_output(block: pa.Table, state: pa.Table) -> pa.Table:
        content, history = unpack_block(block, state)
        return output.table(content, replay_kernel(content, history)[1])

    def group_by_block(input_df: DataFrame):
        # Re-alias the columns so that both sides of a cogroup are unambiguous despite shared lineage.
        aliased_df = input_df.select(
            *(col(name).alias(name) for name in input_df.columns)
        )
        return repartition_for_compute(aliased_df, *block_key).groupBy(*block_key)

    state_df = packed_df = checkpoint(
        group_by_block(df).applyInArrow(pack_block, packed_schema)
    )
    blocks = group_by_block(packed_df.drop("notes"))
    for step, schema in [
        *[(emit_summaries, state_schema)] * (kernel.n_exchanges - 1),
        (emit_output, output.schema),
    ]:
        by_series = repartition_for_compute(
            state_df.drop("content"), *series.keys
        ).groupBy(*series.keys)
        resolved_states = group_by_block(
            by_series.applyInArrow(resolve_exchange, state_schema)
        )
        state_df = blocks.cogroup(resolved_states).applyInArrow(step, schema)
    return state_df


def apply_per_series(
    df: DataFrame,
    series: Series,
    kernel: Callable[[ColumnReader], Mapping[str, np.ndarray]],
    block_kernel: BlockKernel,
    added_schema: str,
    drop_columns: Sequence[str] = (),
    longest: int | None = None,
    n_rows: int | None = None,
) -> DataFrame:
    """Run `kernel` on series that fit in one task, and the equivalent `block_kernel` on the rest.

    The series must be ordered by a single integer column, whose ranges define the blocks. If given,
    `n_rows` determines the partition count instead of the session's shuffle partitions setting.
    """
    short_df, oversized = separate_oversized_series(df, series.keys, longest)
    if n_rows is None:
        partitioned_df = repartition_for_compute(short_df, *series.keys)
    else:
        partitioned_df = repartition_by_size(short_df, n_rows, *series.keys)
    result_df = series.apply(partitioned_df, kernel, added_schema, drop_columns)
    if oversized is None:
        return result_df
    (order_column,), block_size = series.order, MAX_GROUP_ROWS.get(df.sparkSession)
    blocks = oversized.rows.withColumn(
        BLOCK_COLUMN, expr(f"{order_column} DIV {block_size}")
    )
    return result_df.unionByName(
        apply_in_blocks(
            blocks, series, block_kernel, added_schema, [*drop_columns, BLOCK_COLUMN]
        )
    )
