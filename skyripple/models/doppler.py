"""Fit a cubic trend to each satellite's phase steps, robust to cycle slips (Huber regression).

The fit uses iteratively reweighted least squares. A series that fits in one task is solved there;
longer series use one distributed aggregation per iteration.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    expr,
    floor,
    pandas_udf,
    percentile_approx,
)
from pyspark.sql.types import ArrayType, DoubleType

from skyripple.operators.observations import (
    SERIES_BY_RECORD,
    longest_series,
    select_named_samples,
)
from skyripple.operators.series import (
    Series,
    SplitSeries,
    previous_non_null,
    transform_series,
)
from skyripple.operators.skew import prepare_lookup, broadcast_if_small
from skyripple.session import checkpoint

MIN_DISTINCT_TIMES = 100
N_TERMS = 4

_COEFFICIENTS = [f"c{power}" for power in range(N_TERMS)]
_FIT_SCHEMA = "file_id bigint, prn string, n_steps bigint, c array<double>, loss double"
# Iteration stops only when the relative decrease in loss falls below this tolerance. Every
# iteration lowers the loss, so termination is guaranteed.
_TOLERANCE = 1e-9
# Number of segments whose medians initialise the fit of a long series.
_NUM_SEGMENTS = 256


def _compute_phase_steps(rows: DataFrame, series: Series) -> DataFrame:
    """Compute each phase `step` in radians and its time `u`, normalised to [-1, 1]."""
    rows = series.scan(rows, previous=previous_non_null("struct(cph1)"))
    rows = rows.withColumn("step", expr("2 * pi() * (cph1 - previous.cph1)"))
    rows = rows.where("step IS NOT NULL").drop("cph1", "previous")
    rows = series.spread(rows, first_us="min(at_us)", last_us="max(at_us)")
    scaled_time_sql = "2 * try_divide(at_us - first_us, last_us - first_us) - 1"
    return rows.selectExpr(*series.keys, "rec_no", "step", f"{scaled_time_sql} AS u")


def _huber_loss(residuals: np.ndarray) -> float:
    abs_error = np.abs(residuals)
    return float(
        np.where(abs_error <= 1, abs_error * abs_error / 2, abs_error - 0.5).sum()
    )


def _huber_fit(steps: pd.DataFrame) -> pd.DataFrame:
    y = steps["step"].to_numpy()
    design = np.vander(steps["u"], N_TERMS, increasing=True)
    q, r = np.linalg.qr(design)
    trend = np.full(len(y), np.median(y))
    loss = _huber_loss(y - trend)
    previous_loss = np.inf
    while previous_loss - loss > _TOLERANCE * loss:
        weighted_qt = q.T / np.maximum(1, np.abs(y - trend))
        trend += q @ np.linalg.solve(weighted_qt @ q, weighted_qt @ (y - trend))
        loss, previous_loss = _huber_loss(y - trend), loss
    coefficients = np.linalg.lstsq(r, q.T @ trend)[0]
    series_key = steps[["file_id", "prn"]].head(1)
    return series_key.assign(
        n_steps=len(y), c=[coefficients], loss=_huber_loss(y - design @ coefficients)
    )


def _fit_if_long_enough(steps: pd.DataFrame) -> pd.DataFrame:
    return (
        _huber_fit(steps)
        if steps["u"].nunique() >= MIN_DISTINCT_TIMES
        else pd.DataFrame()
    )


def _fit_unsplit_series(rows: DataFrame, series: Series) -> DataFrame:
    steps_df = _compute_phase_steps(rows, series).drop("rec_no")
    return steps_df.groupBy(*series.keys).applyInPandas(
        _fit_if_long_enough, _FIT_SCHEMA
    )


@pandas_udf(ArrayType(DoubleType()))
def _update_coefficients(
    coefficients: pd.Series, moments: pd.Series, residual_moments: pd.Series
) -> pd.Series:
    moment_index = np.add.outer(range(N_TERMS), range(N_TERMS))
    systems = zip(coefficients, moments, residual_moments)
    return pd.Series(
        [
            c + np.linalg.lstsq(moment[moment_index], rhs)[0]
            for c, moment, rhs in systems
        ]
    )


def _estimate_initial_coefficients(
    steps_df: DataFrame, series: SplitSeries
) -> DataFrame:
    """Estimate initial coefficients from the median steps of short segments covering the series."""
    keys = list(series.keys)
    time_counts_df = steps_df.groupBy(*keys).agg(count_distinct("u").alias("n_times"))
    return (
        steps_df.groupBy(*keys, floor(col("u") * _NUM_SEGMENTS / 2).alias("stretch"))
        .agg(avg("u").alias("u"), percentile_approx("step", 0.5).alias("step"))
        .join(
            prepare_lookup(time_counts_df.where(f"n_times >= {MIN_DISTINCT_TIMES}")),
            keys,
        )
        .groupBy(*keys)
        .applyInPandas(_huber_fit, _FIT_SCHEMA)
    )


def _fit_split_series(rows: DataFrame, series: SplitSeries) -> DataFrame:
    keys = list(series.keys)
    steps_df = checkpoint(_compute_phase_steps(rows, series))
    initial_df = _estimate_initial_coefficients(steps_df, series)
    fits_df = checkpoint(
        initial_df.selectExpr(*keys, "c AS next_c", "double('inf') AS loss")
    )
    n_series = fits_df.count()
    moments_sql = ", ".join(
        f"sum(weight * pow(u, {power}))" for power in range(2 * N_TERMS - 1)
    )
    rhs_sql = ", ".join(
        f"sum(weight * pow(u, {power}) * r)" for power in range(N_TERMS)
    )
    next_coefficients = _update_coefficients(
        "c", expr(f"array({moments_sql})"), expr(f"array({rhs_sql})")
    )
    while True:
        coefficients_df = fits_df.selectExpr(*keys, "next_c AS c", "loss AS last_loss")
        fits_df = checkpoint(
            steps_df.join(broadcast_if_small(coefficients_df, n_series), keys)
            .withColumn("r", expr("step - (c[0] + u * (c[1] + u * (c[2] + u * c[3])))"))
            .withColumn("weight", expr("1 / greatest(1, abs(r))"))
            .groupBy(*coefficients_df.columns)
            .agg(
                count("*").alias("n_steps"),
                expr("sum(IF(abs(r) <= 1, r * r / 2, abs(r) - 0.5)) AS loss"),
                next_coefficients.alias("next_c"),
            )
        )
        if fits_df.where(f"nanvl(last_loss - loss, 0) > {_TOLERANCE} * loss").isEmpty():
            return fits_df


def fit_doppler(observations: DataFrame) -> DataFrame:
    """Return coefficients `c0` to `c3` and `loss` per series with enough band-1 phase steps."""
    samples_df = select_named_samples(observations).selectExpr(
        "file_id", "prn", "rec_no", "unix_micros(datetime) AS at_us", "cph1"
    )
    max_length = longest_series(observations)
    return transform_series(
        samples_df, SERIES_BY_RECORD, _fit_unsplit_series, _fit_split_series, max_length
    ).selectExpr(
        "file_id",
        "prn",
        "n_steps",
        *(f"c[{power}] AS {name}" for power, name in enumerate(_COEFFICIENTS)),
        "loss",
    )
