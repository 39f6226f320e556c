"""Flag samples near the start, end or a break of tracking, where filtered phase is unreliable."""

from __future__ import annotations

import numpy as np

from skyripple.functions.times import SECOND_US
from skyripple.operators.blocks import ExchangeGenerator, exchange_halo


def flag_near_breaks(
    times_us: np.ndarray,
    missing: np.ndarray,
    fs: int,
    gap_seconds: float,
    pad_seconds: float,
) -> np.ndarray:
    """Return a mask of the samples within `fs * pad_seconds` samples of a tracking break.

    Breaks are the first and last samples, samples after a gap of more than `gap_seconds`, and
    `missing` samples.
    """
    is_break = missing | (
        np.diff(times_us, prepend=times_us[0]) > round(gap_seconds * SECOND_US)
    )
    is_break[[0, -1]] = True
    pad = round(fs * pad_seconds)
    cumulative_breaks = np.cumsum(np.pad(is_break, (pad + 1, pad)))
    return cumulative_breaks[2 * pad + 1 :] > cumulative_breaks[: len(is_break)]


def flag_near_breaks_in_blocks(
    times_us: np.ndarray,
    missing: np.ndarray,
    fs: int,
    gap_seconds: float,
    pad_seconds: float,
) -> ExchangeGenerator[np.ndarray]:
    """Compute `flag_near_breaks` for one block of a series, using two halo exchanges."""
    indices = np.arange(len(missing))
    pad = round(fs * pad_seconds)
    time_halo = yield from exchange_halo(times_us)
    gaps_us = np.diff(time_halo.values, prepend=time_halo.values[0])[
        np.isin(time_halo.places, indices)
    ]
    is_break = missing | (gaps_us > round(gap_seconds * SECOND_US))
    is_break |= (indices == time_halo.start) | (indices == time_halo.end - 1)
    break_indices = (yield from exchange_halo(np.where(is_break, 1.0, np.nan))).places
    return np.searchsorted(break_indices, indices + pad, "right") > np.searchsorted(
        break_indices, indices - pad
    )
