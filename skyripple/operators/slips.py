"""Detection and repair of cycle slips.

A slip is a carrier phase step that deviates from the trend, the centred ten-second median step.
The array functions let a series that fits in a task go through the whole phase chain in one pass.
`repair_phase_block` and `repair_values_block` give the same results on the blocks of a longer one.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from skyripple.operators.blocks import (
    ExchangeGenerator,
    KnownValues,
    cumulative_sum,
    exchange_halo,
)
from skyripple.operators.series import ColumnReader, KernelRadius, Series

TREND_SECONDS = 10
# A series is left unrepaired if both its length and its fraction of slips exceed these limits.
UNREPAIRABLE_LENGTH = 10
UNREPAIRABLE_FRACTION = 0.2


def flag_slips(
    df: DataFrame, series: Series, thresholds: Mapping[str, str]
) -> DataFrame:
    """Add `<column>_slip` and `<column>_step` (null at slips) for each column in `thresholds`.

    `df` must have the sampling rate in `fs`, and the columns must have no gaps. A row is a slip
    unless its step is within the threshold of the trend, so the first row of a series is always
    flagged.
    """

    def compute_steps_and_trends(read_column: ColumnReader) -> dict[str, np.ndarray]:
        steps = {
            name: np.diff(read_column(name), prepend=np.nan) for name in thresholds
        }
        trends = {
            f"{name}_trend": rolling_step_median(steps[name], read_column("fs")[0])
            for name in steps
        }
        return trends | {f"{name}_step": steps[name] for name in steps}

    added_schema = ", ".join(
        f"{name}_step double, {name}_trend double" for name in thresholds
    )
    df = series.apply(
        df,
        compute_steps_and_trends,
        added_schema,
        reach=KernelRadius(f"fs * {TREND_SECONDS // 2} + 1"),
    )
    slip_columns = {}
    for name, threshold in thresholds.items():
        is_valid = f"(abs({name}_step - {name}_trend) <= {threshold})"
        slip_columns[f"{name}_slip"] = expr(f"{is_valid} IS NOT TRUE")
        slip_columns[f"{name}_step"] = expr(f"IF({is_valid}, {name}_step, NULL)")
    return df.withColumns(slip_columns).drop(*(f"{name}_trend" for name in thresholds))


def interpolate_gaps(values: np.ndarray) -> np.ndarray:
    """Linearly interpolate NaNs by index. This is the array equivalent of `interpolate`."""
    is_known = ~np.isnan(values)
    if is_known.all() or not is_known.any():
        return values
    filled = values.copy()
    filled[~is_known] = np.interp(
        np.flatnonzero(~is_known), np.flatnonzero(is_known), values[is_known]
    )
    return filled


def rolling_step_median(steps: np.ndarray, fs: int) -> np.ndarray:
    """Return the centred ten-second median step, or NaN where under a second of data is known."""
    window = pd.Series(steps).rolling(
        TREND_SECONDS * fs, center=True, min_periods=max(3, fs)
    )
    return window.median().to_numpy()


def _prescreen_steps(
    steps: np.ndarray, fs: int, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of definitely valid steps and definite slips, at 1/20 of the trend's cost.

    The rolling windows for two seconds of samples overlap almost entirely, so two order
    statistics of their union bound all of their medians.
    """
    window, stride = TREND_SECONDS * fs, 2 * fs
    padded = np.pad(steps, (window // 2, window // 2 + stride), constant_values=np.nan)
    sorted_unions = np.sort(
        sliding_window_view(padded, window + stride)[: len(steps) : stride]
    )
    n_known = np.count_nonzero(~np.isnan(sorted_unions), axis=1)
    rank = np.maximum(n_known - stride, 0) // 2 - 1
    bounds = np.take_along_axis(
        sorted_unions, np.stack([rank, n_known - 1 - rank], axis=1), axis=1
    )
    bounds[n_known - stride < max(3, fs)] = np.nan
    low, high = np.repeat(bounds, stride, axis=0)[: len(steps)].T
    is_valid = (steps - low <= threshold) & (high - steps <= threshold)
    return is_valid, np.isnan(steps) | (steps - high > threshold) | (
        low - steps > threshold
    )


def detect_slips(values: np.ndarray, fs: int, threshold: float) -> np.ndarray:
    """Return a slip mask. This is the array equivalent of `flag_slips`.

    Where gaps leave the trend undefined, it is back-filled, then forward-filled.
    """
    steps = np.diff(values, prepend=np.nan)
    is_valid, slips = _prescreen_steps(steps, fs, threshold)
    if (is_valid | slips).all():
        return slips
    trend = pd.Series(rolling_step_median(steps, fs)).bfill().ffill().to_numpy()
    return ~(np.abs(steps - trend) <= threshold)


def _exceeds_slip_limit(n_slips: int, length: int) -> bool:
    return bool(
        length > UNREPAIRABLE_LENGTH and n_slips / length > UNREPAIRABLE_FRACTION
    )


def is_unrepairable(slips: np.ndarray) -> bool:
    """Return whether a series has too many slips to be repaired."""
    return _exceeds_slip_limit(np.count_nonzero(slips), len(slips))


def remove_slips(values: np.ndarray, slips: np.ndarray) -> np.ndarray:
    """Rebuild the series from its first value by summing its steps, interpolating over slips."""
    is_missing = np.isnan(values)
    start = is_missing.argmin()
    if is_unrepairable(slips[start:]):
        return values
    steps = interpolate_gaps(np.where(slips, np.nan, np.diff(values, prepend=np.nan)))
    steps[:start] = 0
    return np.where(is_missing, np.nan, values[start] + np.cumsum(steps))


def repair_slips(values: np.ndarray, fs: int, threshold: float) -> np.ndarray:
    """Detect and remove slips, returning early if prescreening shows the series is unrepairable."""
    start = np.isnan(values).argmin()
    if is_unrepairable(
        _prescreen_steps(np.diff(values[start:], prepend=np.nan), fs, threshold)[1]
    ):
        return values
    return remove_slips(values, detect_slips(values, fs, threshold))


class BlockRepairResult(NamedTuple):
    """One block's `values`, `slips` and repaired `steps`, with the repair status of its series."""

    values: np.ndarray
    slips: np.ndarray
    n_slips: int
    given_up: bool
    steps: np.ndarray
    # The index of the series' first value relative to this block's first row, and that value.
    first: int
    origin: float

    def repaired(self) -> ExchangeGenerator[np.ndarray]:
        """Return this block's part of the `remove_slips` result, using one exchange."""
        reconstructed = self.origin + (yield from cumulative_sum(self.steps))
        return np.where(
            self.given_up | np.isnan(self.values), self.values, reconstructed
        )

    def steps_from_rest(self) -> np.ndarray:
        """Return the repaired steps as filter input, treating the series as zero before it starts."""
        return self.steps + self.origin * (np.arange(len(self.steps)) == self.first)


def _exchange_margins(
    values: np.ndarray, fs: int
) -> ExchangeGenerator[tuple[KnownValues, np.ndarray, slice]]:
    """Return known values around a block, the indices its trends need, and its slice of those."""
    radius = fs * TREND_SECONDS // 2 + 1
    known = yield from exchange_halo(values, radius)
    indices = np.arange(max(known.start, -radius), min(known.end, len(values) + radius))
    return known, indices, slice(-indices[0], len(values) - indices[0])


def _repair_block_steps(
    values: np.ndarray,
    steps: np.ndarray,
    slips: np.ndarray,
    first_index: int,
    first_value: float,
) -> ExchangeGenerator[BlockRepairResult]:
    valid_steps, indices = (
        yield from exchange_halo(np.where(slips, np.nan, steps))
    ), np.arange(len(steps))
    n_slips = valid_steps.end - first_index - valid_steps.n_known
    unrepairable = _exceeds_slip_limit(n_slips, valid_steps.end - first_index)
    repaired_steps = (
        np.nan_to_num(steps) if unrepairable else valid_steps.interpolated(indices)
    )
    return BlockRepairResult(
        values,
        slips,
        n_slips,
        unrepairable,
        repaired_steps * (indices >= first_index),
        first_index,
        first_value,
    )


def repair_phase_block(
    cycles: np.ndarray, fs: int, threshold: float
) -> ExchangeGenerator[BlockRepairResult]:
    """Interpolate gaps and repair slips in one block of carrier phase, using two exchanges.

    The phase is converted from cycles to radians before slips are detected.
    """
    known, indices, block_slice = yield from _exchange_margins(cycles, fs)
    phase, (first_value,) = (
        math.tau * known.interpolated(idx) for idx in (indices, [known.start])
    )
    steps = np.diff(phase, prepend=np.nan)
    slips = detect_slips(phase, fs, threshold)
    return (
        yield from _repair_block_steps(
            phase[block_slice],
            steps[block_slice],
            slips[block_slice],
            known.start,
            first_value,
        )
    )


def repair_values_block(
    values: np.ndarray, fs: int, threshold: float
) -> ExchangeGenerator[BlockRepairResult]:
    """Repair slips in one block, preserving gaps. Back-filling the trend takes a third exchange."""
    known, indices, block_slice = yield from _exchange_margins(values, fs)
    padded = np.where(
        np.isin(indices, known.places), known.interpolated(indices), np.nan
    )
    steps = np.diff(padded, prepend=np.nan)
    trends = yield from exchange_halo(rolling_step_median(steps, fs)[block_slice])
    slips = ~(
        np.abs(steps[block_slice] - trends.backfilled(np.arange(len(values))))
        <= threshold
    )
    first_index, first_value = (
        (known.places[0], known.values[0]) if known.n_known else (known.start, np.nan)
    )
    return (
        yield from _repair_block_steps(
            values, steps[block_slice], slips, first_index, first_value
        )
    )
