"""Decorrelation time: the lag at which the autocorrelation of signal power falls below 1/e."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, pandas_udf, posexplode
from pyspark.sql.types import ArrayType, DoubleType, LongType

from skyripple.functions.indices import linear_power
from skyripple.operators.observations import (
    MINUTE_KEY,
    longest_series,
    select_named_samples,
)
from skyripple.operators.series import (
    Series,
    SplitSeries,
    transform_series,
    running_sum,
)
from skyripple.session import checkpoint

MIN_SAMPLES = 10
DECORRELATION_THRESHOLD = 1 / math.e


def _cross_correlate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the sums of a[i] * b[i + k] for each lag k from 1 - len(a) to len(b) - 1."""
    output_length = len(a) + len(b) - 1
    fft_size = 1 << output_length.bit_length()
    return np.fft.irfft(
        np.fft.rfft(a[::-1], fft_size) * np.fft.rfft(b, fft_size), fft_size
    )[:output_length]


def _find_decorrelation_lag(snr: np.ndarray) -> int | None:
    if len(snr) < MIN_SAMPLES:
        return None
    if snr.min() == snr.max():
        return len(snr) - 1
    power = 10.0 ** (snr / 10)
    centred_power = power - power.mean()
    covariance = _cross_correlate(centred_power, centred_power)[len(snr) - 1 :]
    # A centred series' autocovariances at positive lags have a negative sum, so at least one lag
    # is below the threshold.
    return int(np.argmax(covariance < DECORRELATION_THRESHOLD * covariance[0]))


@pandas_udf(LongType())
def _find_decorrelation_lags(snr: pd.Series) -> pd.Series:
    return snr.map(_find_decorrelation_lag).astype("Int64")


@pandas_udf(ArrayType(DoubleType()))
def _cross_correlate_tiles(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([_cross_correlate(*tile_pair) for tile_pair in zip(a, b)])


def _collect_ordered(value_col: str, order_col: str) -> Column:
    entry_sql = (
        f"IF({value_col} IS NULL, NULL, struct({order_col}, {value_col} AS value))"
    )
    return expr(f"sort_array(collect_list({entry_sql})).value")


def decorrelation_lag(snr: str, order_col: str) -> Column:
    """Return an aggregate for the decorrelation lag in samples, or the last lag if snr is constant.

    Each group is collected into an array, so use this only on groups of bounded size.
    """
    return _find_decorrelation_lags(_collect_ordered(snr, order_col))


def decorrelation_time(
    lag_col: str, count_col: str, time_per_lag: float | None = None
) -> Column:
    """Multiply the lag by `time_per_lag`. The default matches the legacy receivers' minute files:
    20 per lag for minutes with more than 700 samples, otherwise 10."""
    return expr(
        f"double({lag_col}) * {time_per_lag or f'IF({count_col} > 700, 20, 10)'}"
    )


def _compute_unsplit_lags(rows: DataFrame, series: Series) -> DataFrame:
    return rows.groupBy(*series.keys).agg(
        count("snr1").alias("n"),
        decorrelation_lag("snr1", "rec_no").alias("lag_samples"),
    )


def _compute_split_lags(rows: DataFrame, series: SplitSeries) -> DataFrame:
    """Compute lags for oversized minutes caused by a stuck clock, one tile of lags at a time."""
    keys = list(series.keys)
    tile_size = series.block_rows
    rows = series.scan(rows, position=running_sum("int(snr1 IS NOT NULL)"))
    rows = series.spread(
        rows.withColumn("power", linear_power("snr1")), mean="avg(power)"
    )
    rows = checkpoint(rows.withColumn("swing", expr("power - mean")))
    tiles = checkpoint(
        rows.where("swing IS NOT NULL")
        .groupBy(*keys, expr(f"(position - 1) DIV {tile_size} AS tile"))
        .agg(_collect_ordered("swing", "position").alias("swings"))
    )
    is_constant = f"count(snr1) >= {MIN_SAMPLES} AND min(snr1) = max(snr1)"
    minutes = rows.groupBy(*keys).agg(
        count("snr1").alias("n"),
        expr("sum(swing * swing) AS energy"),
        expr(f"IF({is_constant}, count(snr1) - 1, NULL) AS lag_samples"),
    )
    is_unresolved = f"n >= {MIN_SAMPLES} AND lag_samples IS NULL"
    tile_offset = 0
    while not (
        pending := minutes.where(f"{is_unresolved} AND n > {tile_offset * tile_size}")
    ).isEmpty():
        offset_tiles = tiles.selectExpr(
            "*", f"explode(array({tile_offset}, {tile_offset + 1})) AS apart"
        )
        resolved_lags = (
            tiles.join(pending.select(*keys, "energy"), keys)
            .join(
                offset_tiles.selectExpr(
                    *keys, "tile - apart AS tile", "apart", "swings AS later"
                ),
                [*keys, "tile"],
            )
            .withColumn("least_lag", expr(f"apart * {tile_size}L + 1 - size(swings)"))
            .select(
                *keys,
                "energy",
                "least_lag",
                posexplode(_cross_correlate_tiles("swings", "later")),
            )
            .groupBy(*keys, expr("least_lag + pos AS lag"))
            .agg(expr("sum(col / energy) AS correlation"))
            .where(
                f"lag >= 0 AND lag DIV {tile_size} = {tile_offset} AND correlation < {DECORRELATION_THRESHOLD}D"
            )
            .groupBy(*keys)
            .agg(F.min("lag").alias("lag"))
        )
        minutes = checkpoint(
            minutes.join(resolved_lags, keys, "left").selectExpr(
                *keys, "n", "energy", "coalesce(lag_samples, lag) AS lag_samples"
            )
        )
        tile_offset += 1
    return minutes


def snr_decorrelation(
    observations: DataFrame, time_per_lag: float | None = None
) -> DataFrame:
    """Compute the band-1 power's decorrelation lag, decorrelation time `tau` and sample count `n`
    per file, satellite and minute."""
    samples = select_named_samples(observations).select(*MINUTE_KEY, "rec_no", "snr1")
    minute_series = Series(tuple(MINUTE_KEY), ("rec_no",))
    max_series_rows = longest_series(observations)
    lags = transform_series(
        samples,
        minute_series,
        _compute_unsplit_lags,
        _compute_split_lags,
        max_series_rows,
    )
    return lags.withColumn("tau", decorrelation_time("lag_samples", "n", time_per_lag))
