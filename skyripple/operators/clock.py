"""Estimate and remove receiver clock noise: the detrended phase common to all satellites.

A file with a detected sample rate has at most about 3,000 samples per satellite and minute, which
bounds the size of its epochs. If the clock may be stuck (`may_be_stuck`), epoch size is unbounded,
so the clock term is aggregated separately and joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, median

from skyripple.functions.gnss import band_column_names
from skyripple.operators.skew import prepare_lookup, sorted_median_sql, prepare_medians
from skyripple.session import checkpoint, repartition_by_size

_EPOCH_KEY = ["datetime", "file_id"]
# Size of a numeric or boolean field in a row being sorted.
_FIELD_BYTES = 8


def inputs(bands: tuple[int, ...]) -> list[str]:
    """Return the columns required to estimate or remove the clock term for these bands."""
    return [
        "file_id",
        "datetime",
        "elev",
        *band_column_names("detrended_cph", "freq_", bands=bands),
    ]


def _clock_estimates_sql(bands: tuple[int, ...], min_elevation: float) -> list[str]:
    """Return SQL for each band's phase per MHz, which is null outside the usable elevation range.

    `elev < 90` also excludes satellites below the horizon, whose stored elevation wraps around.
    """
    is_usable = f"elev > {min_elevation} AND elev < 90"
    return [
        f"IF({is_usable}, detrended_cph{band} / freq_{band}, NULL)" for band in bands
    ]


def _with_clock_estimates(
    detrended: DataFrame, bands: tuple[int, ...], min_elevation: float
) -> DataFrame:
    """Explode to one row per sample and band, with the clock estimate in `_vote`."""
    estimates_sql = ", ".join(_clock_estimates_sql(bands, min_elevation))
    return detrended.selectExpr(
        "*", f"posexplode(array({estimates_sql})) AS (_vote_no, _vote)"
    )


def clock_by_epoch(
    detrended: DataFrame,
    n_rows: int,
    bands: tuple[int, ...],
    min_elevation: float,
    may_be_stuck: bool = False,
) -> DataFrame:
    """Compute `clock_term` per file and epoch: the median of `n_values` phases, in radians/MHz."""
    if may_be_stuck:
        estimates = checkpoint(
            _with_clock_estimates(detrended, bands, min_elevation).select(
                *_EPOCH_KEY, "_vote"
            )
        )
        estimates, median_exprs = prepare_medians(estimates, _EPOCH_KEY, ["_vote"])
        count_sql = "count(_vote)"
        median_sql = median_exprs["_vote"]
    else:
        # An epoch's satellites are in different partitions, so partial aggregation would not help.
        estimate_columns = {
            f"_vote_{i}": expr(sql)
            for i, sql in enumerate(_clock_estimates_sql(bands, min_elevation))
        }
        estimates = repartition_by_size(
            detrended.withColumns(estimate_columns), n_rows, *_EPOCH_KEY
        )
        count_sql = " + ".join(f"count({name})" for name in estimate_columns)
        median_sql = sorted_median_sql(*estimate_columns)
    return (
        estimates.groupBy(*_EPOCH_KEY)
        .agg(expr(count_sql).alias("n_values"), expr(median_sql).alias("clock_term"))
        .select("file_id", "datetime", "n_values", "clock_term")
    )


def with_clock(
    detrended: DataFrame,
    n_rows: int,
    bands: tuple[int, ...],
    min_elevation: float,
    may_be_stuck: bool = False,
) -> DataFrame:
    """Add the epoch's `clock_term` to every sample.

    Rows are repartitioned by file and minute, so a later grouping by satellite and minute (or
    second) needs no shuffle. Each sample is sorted with all its columns once per clock estimate,
    so the partition count grows with the row width and the number of bands.
    """
    if may_be_stuck:
        detrended = checkpoint(detrended)
        clock_terms = clock_by_epoch(
            detrended, n_rows, bands, min_elevation, may_be_stuck
        ).drop("n_values")
        return detrended.join(prepare_lookup(clock_terms), _EPOCH_KEY)
    epoch_window = Window.partitionBy("datetime", "file_id", "minbin")
    row_bytes = len(bands) * len(detrended.columns) * _FIELD_BYTES
    by_minute = repartition_by_size(
        detrended, n_rows, "file_id", "minbin", row_bytes=row_bytes
    )
    return (
        _with_clock_estimates(by_minute, bands, min_elevation)
        .where("_vote_no = 0 OR _vote IS NOT NULL")
        .withColumn("clock_term", median("_vote").over(epoch_window))
        .where("_vote_no = 0")
        .drop("_vote_no", "_vote")
    )


def remove_clock(df: DataFrame, bands: tuple[int, ...]) -> DataFrame:
    """Add `detrended_noclk_cph<band>`: detrended phase minus the clock term scaled to that band."""
    return df.selectExpr(
        "*",
        *(
            f"detrended_cph{b} - clock_term * freq_{b} AS detrended_noclk_cph{b}"
            for b in bands
        ),
    )
