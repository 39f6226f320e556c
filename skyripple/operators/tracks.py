"""Per-signal processing of the commercial receivers' 20 Hz logs.

A *track* is the time series for one log, satellite and signal, deduplicated by keeping the first
line for each timestamp.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, expr, unix_micros

from skyripple.functions.gnss import signal_frequency, signal_slot
from skyripple.functions.times import SECOND_US
from skyripple.functions.values import present
from skyripple.operators.filters import HighPassFilter
from skyripple.operators.jumps import remove_jumps, remove_jumps_along_slope
from skyripple.operators.older import detrend_by_bin_medians
from skyripple.operators.resample import expand_ticks
from skyripple.operators.series import (
    ColumnReader,
    KernelRadius,
    Series,
    SeriesTransform,
    next_non_null,
    previous_non_null,
    transform_series,
    running_sum,
)
from skyripple.session import MAX_GROUP_ROWS

TRACK = Series(keys=("log_id", "svid", "sig"), order=("datetime", "line_no"))
LOG_RATE_HZ = 20
# A phase step that deviates from the trend by this many radians is a cycle slip.
SLIP_THRESHOLD = 10
# A pseudorange change of more than this many metres is a receiver clock step.
CLOCK_STEP_METRES = 50_000

# The equalizer adds EQUALIZER_GAIN times the signal component above the cutoff frequency. That
# component can only be isolated in segments longer than EQUALIZER_MIN_ROWS.
EQUALIZER_GAIN = 11
EQUALIZER_CUTOFF_HZ = 3
EQUALIZER_MIN_ROWS = 600

_ROW_KEY = [*TRACK.keys, "datetime"]


def apply_per_track(
    signal_obs: DataFrame, columns: Sequence[str], transform: SeriesTransform
) -> DataFrame:
    """Apply `transform` to each track, with missing values in `columns` converted to null."""
    df = signal_obs.where("svid IS NOT NULL AND sig IS NOT NULL").select(
        *TRACK.keys, *TRACK.order, *(present(name).alias(name) for name in columns)
    )
    return transform_series(
        df,
        TRACK,
        lambda subset_df, series: transform(series.drop_repeats(subset_df), series),
    )


def signal_coverage(signal_obs: DataFrame) -> DataFrame:
    """Return each signal's frequency, slot, and counts of rows, phase values and satellites."""
    return (
        signal_obs.where("sig IS NOT NULL")
        .groupBy("sig")
        .agg(
            signal_frequency("sig").alias("freq_mhz"),
            signal_slot("sig").alias("slot"),
            count("*").alias("n_rows"),
            count(present("phase")).alias("n_phase"),
            count_distinct("svid").alias("n_satellites"),
        )
    )


def detrend_tracks(
    signal_obs: DataFrame, threshold: float = SLIP_THRESHOLD, keep: Sequence[str] = ()
) -> DataFrame:
    """Return each track's slip-repaired, high-pass filtered carrier phase as `dphi`, in radians."""

    def detrend(df: DataFrame, series: Series) -> DataFrame:
        df = df.where("phase IS NOT NULL").withColumn(
            "radians", expr("2 * pi() * phase")
        )
        df = detrend_by_bin_medians(df.drop("phase"), series, threshold, LOG_RATE_HZ)
        return df.select(*_ROW_KEY, "slip", "dphi", *keep)

    return apply_per_track(signal_obs, ["phase", *keep], detrend)


def remove_clock_steps(
    signal_obs: DataFrame,
    threshold: float = CLOCK_STEP_METRES,
    keep_slope: bool = False,
) -> DataFrame:
    """Remove receiver clock steps from each track's pseudorange.

    If `keep_slope` is set, the preceding slope is extrapolated across each step.
    """
    remove_jumps_fn = remove_jumps_along_slope if keep_slope else remove_jumps

    def correct_pseudorange(df: DataFrame, series: Series) -> DataFrame:
        df = remove_jumps_fn(df.where("pr IS NOT NULL"), series, ["pr"], threshold)
        return df.selectExpr(*_ROW_KEY, "pr_jump AS jump", "pr AS pr_continuous")

    return apply_per_track(signal_obs, ["pr"], correct_pseudorange)


def regular_grid(
    signal_obs: DataFrame,
    columns: Sequence[str] = ("phase", "snr"),
    step_us: int = SECOND_US // LOG_RATE_HZ,
) -> DataFrame:
    """Resample each track to a regular grid that starts at its first timestamp.

    Missing values are linearly interpolated, and the last value is forward-filled to the end of
    the track. Each on-grid row generates the ticks up to the next one, which avoids joining the
    grid with the data.
    """

    def build_anchors(df: DataFrame, series: Series) -> DataFrame:
        df = df.withColumn("at_us", unix_micros("datetime"))
        df = series.spread(df, start_us="min(at_us)", end_us="max(at_us)")
        points = {
            c: f"IF({c} IS NULL, NULL, struct(at_us AS x, {c} AS y))" for c in columns
        }
        df = series.scan(
            df.where(f"(at_us - start_us) % {step_us} = 0"),
            next_us=next_non_null("at_us"),
            **{
                f"left_{name}": previous_non_null(point)
                for name, point in points.items()
            },
            **{f"right_{name}": next_non_null(point) for name, point in points.items()},
        )
        return df.selectExpr(
            *series.keys,
            "at_us",
            "coalesce(next_us - 1, end_us) AS until_us",
            *(
                f"coalesce({point}, left_{name}) AS left_{name}"
                for name, point in points.items()
            ),
            *(f"right_{name}" for name in columns),
        )

    def interpolate(name: str) -> str:
        left, right = f"left_{name}", f"right_{name}"
        slope = f"coalesce(({right}.y - {left}.y) / ({right}.x - {left}.x), 0)"
        return f"{slope} * (tick_us - {left}.x) + {left}.y AS {name}"

    tick_counts = signal_obs.groupBy(*TRACK.keys).agg(
        expr(
            f"(max(unix_micros(datetime)) - min(unix_micros(datetime))) / {step_us} AS n_ticks"
        )
    )
    has_long_track = not tick_counts.where(
        f"n_ticks > {MAX_GROUP_ROWS.get(tick_counts.sparkSession)}"
    ).isEmpty()
    anchors = apply_per_track(signal_obs, columns, build_anchors)
    ticks = expand_ticks(anchors, "at_us", "until_us", step_us, spread=has_long_track)
    return ticks.selectExpr(
        *TRACK.keys,
        "timestamp_micros(tick_us) AS datetime",
        "tick_us = at_us AS observed",
        *map(interpolate, columns),
    )


def equalize_snr(signal_obs: DataFrame) -> DataFrame:
    """Amplify high-frequency SNR fluctuations to compensate for the receiver's smoothing.

    Each contiguous segment is high-pass filtered forward and backward, giving zero phase shift.
    """
    high_pass = HighPassFilter(1, math.tan(math.pi * EQUALIZER_CUTOFF_HZ / LOG_RATE_HZ))

    def kernel(read: ColumnReader) -> dict[str, np.ndarray]:
        segments = np.split(read("snr"), np.flatnonzero(np.diff(read("segment"))) + 1)
        forward = (high_pass.run(snr, resting_at=snr[0]) for snr in segments)
        backward = [
            high_pass.run(filtered[::-1], resting_at=filtered[-1])[::-1]
            for filtered in forward
        ]
        return {"fast": np.concatenate(backward)}

    def equalize(df: DataFrame, series: Series) -> DataFrame:
        df = series.scan(df, n_missing=running_sum("int(snr IS NULL)"))
        df = df.withColumn("segment", expr("IF(snr IS NULL, -1, n_missing)"))
        df = series.spread(df, ["segment"], length="count(snr)")
        df = series.apply(
            df, kernel, "fast double", reach=KernelRadius(str(2 * high_pass.memory))
        )
        return df.selectExpr(
            *_ROW_KEY,
            "nullif(length, 0) AS segment_length",
            f"snr + {EQUALIZER_GAIN} * IF(length > {EQUALIZER_MIN_ROWS}, fast, snr) AS equalized",
        )

    return apply_per_track(signal_obs, ["snr"], equalize)
