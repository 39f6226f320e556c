"""Stateful streaming high-pass filter for carrier phase."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from skyripple.functions.values import present
from skyripple.operators.filters import detrending_filter
from skyripple.operators.tracks import LOG_RATE_HZ, TRACK
from skyripple.streaming.feeds import (
    AVAILABLE_NOW,
    Trigger,
    read_appended_rows,
    start_append_stream,
)

_LINE_SCHEMA = "log_id bigint, line_no bigint, svid string, sig string"
_ROWS_PER_OUTPUT = 10_000
_STATE_SCHEMA = (
    "last_us bigint, n_samples bigint, last_radians double, modes array<double>"
)


def start_highpass(
    root: str,
    signal_obs: DataFrame,
    fs: int = LOG_RATE_HZ,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append the filtered phase `dphi`, skipping duplicate or out-of-order timestamps per signal.

    Each log must arrive in line order. State is a fixed nine numbers per log and signal. A task
    holds one micro-batch of a signal's samples in memory, and `read_feed` limits the batch size.
    """
    highpass_filter = detrending_filter(fs)
    initial_state = (
        np.iinfo(np.int64).min,
        0,
        0.0,
        [0.0] * 2 * highpass_filter.n_modes,
    )

    def filter_track(
        key: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        last_us, n_samples, last_radians, modes = (
            state.get if state.exists else initial_state
        )
        samples = pd.concat(pdf[["line_no", "at_us", "phase"]] for pdf in pdf_iter)
        samples = samples.sort_values("line_no", ignore_index=True)
        running_max_us = np.maximum.accumulate(np.append(last_us, samples["at_us"]))
        samples = samples[samples["at_us"].to_numpy() > running_max_us[:-1]]
        if samples.empty:
            return
        radians = math.tau * samples["phase"].to_numpy()
        phase_deltas = np.diff(radians, prepend=last_radians)
        dphi, modes = highpass_filter.resume(
            phase_deltas, np.array(modes).view(complex)
        )
        total_samples = n_samples + len(samples)
        modes = modes.copy().view(float).tolist()
        state.update(
            (int(running_max_us[-1]), total_samples, float(radians[-1]), modes)
        )

        samples = samples.drop(columns="phase").assign(
            sample_no=np.arange(n_samples, total_samples), dphi=dphi
        )
        for start in range(0, len(samples), _ROWS_PER_OUTPUT):
            yield samples.iloc[start : start + _ROWS_PER_OUTPUT].assign(
                **dict(zip(TRACK.keys, key))
            )

    filtered = (
        signal_obs.select(
            "log_id",
            "line_no",
            "svid",
            "sig",
            unix_micros("datetime").alias("at_us"),
            present("phase").alias("phase"),
        )
        .dropna()
        .groupBy(*TRACK.keys)
        .applyInPandasWithState(
            filter_track,
            outputStructType=f"{_LINE_SCHEMA}, at_us bigint, sample_no bigint, dphi double",
            stateStructType=_STATE_SCHEMA,
            outputMode="append",
            timeoutConf=GroupStateTimeout.NoTimeout,
        )
        .withColumn("at_us", timestamp_micros("at_us"))
        .withColumnRenamed("at_us", "datetime")
    )
    return start_append_stream(root, filtered, trigger)


def read_highpass_output(spark: SparkSession, root: str) -> DataFrame:
    """Read the rows written by `start_highpass`."""
    return read_appended_rows(
        spark,
        root,
        f"{_LINE_SCHEMA}, datetime timestamp, sample_no bigint, dphi double",
    )
