"""Causal Butterworth high-pass filters applied to each series of a DataFrame."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from skyripple.operators.blocks import (
    BlockKernel,
    ExchangeGenerator,
    exchange_summaries,
    apply_in_blocks,
    exchange_halo,
    gather,
)
from skyripple.operators.series import ColumnReader, Series, SplitSeries

# Phase is detrended by the standard sixth-order filter with a cut-off of 0.1 Hz.
DETREND_ORDER = 6
DETREND_CUTOFF_HZ = 0.1
# After this many time constants, an input's contribution (3e-20) is far below double precision.
_DECAY_HORIZON = 45


@dataclass(frozen=True)
class _StateTransition:
    """Affine update of the filter state over an input segment: `state * decay + response`."""

    decay: np.ndarray | float
    response: np.ndarray

    def __add__(self, later: _StateTransition) -> _StateTransition:
        return _StateTransition(
            self.decay * later.decay, self.response * later.decay + later.response
        )


class HighPassFilter:
    """A Butterworth high-pass filter, discretised with the bilinear transform.

    It is evaluated as a sum of first-order modes on the *first differences* (steps) of its input.
    A phase near 1e9 therefore enters only once, as the first step, and each mode's recursion is a
    scaled cumulative sum.
    """

    def __init__(self, order: int, warped_cutoff: float):
        """`warped_cutoff` is the analogue cut-off in rad/s divided by twice the sampling rate."""
        analogue_poles = warped_cutoff * np.exp(
            0.5j * np.pi * (1 + (2 * np.arange(order) + 1) / order)
        )
        poles = (1 + analogue_poles) / (1 - analogue_poles)
        pole_diffs = poles[:, None] - poles + np.eye(order)
        residues = (
            (poles - 1) ** (order - 1)
            / pole_diffs.prod(axis=1)
            / (1 - analogue_poles).prod()
        )
        # Keep one mode per conjugate pair and double its residue.
        self.n_modes = (order + 1) // 2
        residues[: order // 2] *= 2
        self._residues = residues[: self.n_modes]
        self._log_poles = log_poles = np.log(poles[: self.n_modes])
        self.memory = math.ceil(_DECAY_HORIZON / -log_poles.real.max())
        self._stride = max(1, min(1024, int(200 / -log_poles.real.min())))
        self._decay = np.exp(np.outer(log_poles, np.arange(1, self._stride + 1)))
        self._growth = 1 / self._decay

    def resume(
        self, steps: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Filter the input steps starting from `state`; return the output and the final state."""
        output = np.empty(len(steps))
        for start in range(0, len(steps), self._stride):
            chunk = steps[start : start + self._stride]
            scaled_sums = np.cumsum(chunk * self._growth[:, : len(chunk)], axis=1)
            chunk_states = self._decay[:, : len(chunk)] * (state[:, None] + scaled_sums)
            output[start : start + len(chunk)] = (self._residues @ chunk_states).real
            state = chunk_states[:, -1]
        return output, state

    def run(self, values: np.ndarray, resting_at: float = 0.0) -> np.ndarray:
        """Filter `values`, skipping NaNs and assuming a constant prior input of `resting_at`."""
        output = np.full(len(values), np.nan)
        is_valid = ~np.isnan(values)
        steps = np.diff(values[is_valid], prepend=resting_at)
        output[is_valid] = self.resume(steps, np.zeros(self.n_modes, complex))[0]
        return output

    def follow_steps(self, steps: np.ndarray) -> ExchangeGenerator[np.ndarray]:
        """Filter one block's input steps, starting from the state after all preceding blocks."""
        zero_state = np.zeros(self.n_modes, complex)
        response = self.resume(steps[-self.memory :], zero_state)[1]
        block_transition = _StateTransition(
            np.exp(self._log_poles * len(steps)), response
        )
        prefix, _ = yield from exchange_summaries(
            block_transition, _StateTransition(1.0, zero_state)
        )
        return self.resume(steps, prefix.response)[0]

    def run_in_blocks(self, values: np.ndarray) -> ExchangeGenerator[np.ndarray]:
        """Compute `run` for one block of a series, using two exchanges."""
        is_valid = ~np.isnan(values)
        output = np.full(len(values), np.nan)
        halo = yield from exchange_halo(values)
        previous = np.append(0.0, halo.values[halo.places < 0])[-1]
        output[is_valid] = yield from self.follow_steps(
            np.diff(values[is_valid], prepend=previous)
        )
        return output


def detrending_filter(
    fs: float, cutoff_hz: float = DETREND_CUTOFF_HZ
) -> HighPassFilter:
    """Build the filter that removes orbital and slow ionospheric trends from phase at `fs` Hz."""
    return HighPassFilter(DETREND_ORDER, math.pi * cutoff_hz / fs)


def apply_high_pass(
    rows: DataFrame,
    series: Series,
    columns: Sequence[str],
    fs: int,
    cutoff_hz: float = DETREND_CUTOFF_HZ,
) -> DataFrame:
    """Replace each column with its detrended values, starting from zero state and skipping nulls.

    Each block of a split series applies an affine map to the filter state, so a prefix scan over
    those maps gives every block its initial state.
    """
    high_pass = detrending_filter(fs, cutoff_hz)
    output_schema = ", ".join(f"{c} double" for c in columns)
    if not isinstance(series, SplitSeries):
        return series.apply(
            rows,
            lambda read: {c: high_pass.run(read(c)) for c in columns},
            output_schema,
        )

    def filter_block(read: ColumnReader) -> ExchangeGenerator[dict[str, np.ndarray]]:
        outputs = yield from gather(
            *(high_pass.run_in_blocks(read(name)) for name in columns)
        )
        return dict(zip(columns, outputs))

    return apply_in_blocks(
        rows, series, BlockKernel(filter_block, n_exchanges=2), output_schema
    )
