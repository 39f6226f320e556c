"""The legacy processing pipeline, kept so that new products can be compared with historical ones.

It needs no sampling rate: samples are ordered by time and deduplicated by timestamp, cycle slips
are detected against ten-second medians, and the filter always assumes 10 Hz.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    lit,
    median,
    unix_micros,
    var_pop,
    when,
)

from skyripple.functions.gnss import band_column_names
from skyripple.functions.indices import linear_power, pooled_moments
from skyripple.functions.times import MINUTE_US, SECOND_US, floor_time
from skyripple.operators.decorrelation import decorrelation_lag, decorrelation_time
from skyripple.operators.filters import apply_high_pass
from skyripple.operators.observations import (
    SERIES_BY_TIME,
    MINUTE_KEY,
    has_satellite_name,
    is_unidentified,
    label,
    longest_series,
    select_named_samples,
)
from skyripple.operators.resample import expand_ticks
from skyripple.operators.series import (
    Series,
    SeriesTransform,
    next_non_null,
    backfill,
    previous_non_null,
    series_aggregate,
    transform_series,
    running_sum,
)
from skyripple.operators.slips import flag_slips
from skyripple.session import checkpoint

FILTER_RATE_HZ = 10
SLIP_THRESHOLD = 1
KNOT_SECONDS = 10
# The median phase is null for this many epochs while the filter settles.
SETTLING_EPOCHS = 1000

_RECORD_COLUMNS = ["file_id", "rec_no", "prn", "datetime"]


def _with_knot_trend(rows: DataFrame, series: Series) -> DataFrame:
    """Add `_trend`: the line through the median `_step` of the row's bin and of a neighbouring
    bin, preferring the one on the row's side. It is null if only one bin in the series has steps.
    """
    step_time = "IF(_step IS NULL, NULL, datetime)"
    rows = series.spread(
        rows.withColumn("_bin", floor_time("datetime", KNOT_SECONDS)),
        by=["_bin"],
        _median="median(_step)",
        _opens=f"min({step_time})",
        _closes=f"max({step_time})",
    )
    knot = "struct(unix_micros(_bin) AS at, _median AS value)"
    rows = series.scan(
        rows,
        _left=previous_non_null(f"IF({step_time} = _closes, {knot}, NULL)"),
        _right=next_non_null(f"IF({step_time} = _opens, {knot}, NULL)"),
    )
    centre_offset_us = f"(unix_micros({step_time}) - unix_micros(_bin) - {KNOT_SECONDS * SECOND_US // 2})"
    neighbour = (
        f"IF({centre_offset_us} < 0, coalesce(_left, _right), coalesce(_right, _left))"
    )
    slope = (
        f"try_divide({neighbour}.value - _median, {neighbour}.at - unix_micros(_bin))"
    )
    rows = rows.withColumn("_trend", expr(f"_median + {slope} * {centre_offset_us}"))
    return rows.drop("_bin", "_median", "_opens", "_closes", "_left", "_right")


def repair_by_bin_medians(
    rows: DataFrame, series: Series, threshold: float
) -> DataFrame:
    """Replace `radians` with `slip` and `repaired`, skipping rows where it is null.

    A slip is backfilled with the next valid step, and `repaired` is the running sum of the steps,
    without the initial phase. Series that do not span two ten-second bins keep their phase.
    """
    rows = series.scan(rows, _previous=previous_non_null("radians"))
    rows = rows.withColumn("_step", expr("radians - _previous")).drop("_previous")
    rows = _with_knot_trend(rows, series)
    rows = rows.withColumn(
        "_step", expr(f"IF(abs(_step - _trend) <= {threshold}, _step, NULL)")
    )
    rows = series.scan(
        rows, _next_step=next_non_null("_step"), _next_trend=next_non_null("_trend")
    )
    has_trend = "coalesce(_trend, _next_trend) IS NOT NULL"
    rows = rows.withColumns(
        {
            "_judged": expr(has_trend),
            "slip": expr(f"{has_trend} AND _step IS NULL"),
            "_step": expr("IF(radians IS NULL, NULL, coalesce(_step, _next_step))"),
        }
    ).drop("_trend", "_next_trend", "_next_step")
    repaired_sql = (
        "CASE WHEN NOT _judged THEN radians WHEN _step IS NOT NULL THEN _sum END"
    )
    return (
        series.scan(rows, _sum=running_sum("_step"))
        .withColumn("repaired", expr(repaired_sql))
        .drop("radians", "_judged", "_step", "_sum")
    )


def detrend_by_bin_medians(
    rows: DataFrame, series: Series, threshold: float, fs: int
) -> DataFrame:
    """Replace `radians` with `slip` and `dphi`, the repaired phase after high-pass filtering."""
    rows = repair_by_bin_medians(rows, series, threshold).withColumnRenamed(
        "repaired", "dphi"
    )
    return apply_high_pass(rows, series, ["dphi"], fs)


def _usable_radians(band: int) -> Column:
    return expr(f"IF(snr1 IS NULL, NULL, 2 * pi() * cph{band})")


def _apply_per_band_series(
    observations: DataFrame, transform: SeriesTransform, keep: Sequence[str] = ()
) -> DataFrame:
    rows = select_named_samples(observations).select(
        *_RECORD_COLUMNS, *keep, _usable_radians(1).alias("radians")
    )
    return transform_series(
        rows, SERIES_BY_TIME, transform, longest=longest_series(observations)
    )


def _filter_usable_epochs(rows: DataFrame, series: Series) -> DataFrame:
    return series.drop_repeats(rows).where("radians IS NOT NULL")


def compute_repaired_phase(observations: DataFrame) -> DataFrame:
    """Return band-1 `slip` and `repaired` for each satellite and epoch with both phase and SNR."""

    def repair(rows: DataFrame, series: Series) -> DataFrame:
        rows = repair_by_bin_medians(
            _filter_usable_epochs(rows, series), series, SLIP_THRESHOLD
        )
        return rows.select("file_id", "prn", "datetime", "rec_no", "slip", "repaired")

    return _apply_per_band_series(observations, repair)


def compute_detrended_phase(
    observations: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the `compute_repaired_phase` rows with high-passed phase `dphi` and `keep` columns."""

    def detrend(rows: DataFrame, series: Series) -> DataFrame:
        epochs = _filter_usable_epochs(rows, series)
        return detrend_by_bin_medians(epochs, series, SLIP_THRESHOLD, FILTER_RATE_HZ)

    return _apply_per_band_series(observations, detrend, keep)


def compute_backfilled_phase(
    observations: DataFrame, fs: int = 20, threshold: float = SLIP_THRESHOLD
) -> DataFrame:
    """Repair band-1 phase against the rolling median, assuming `fs` Hz. No series is skipped,
    and slips are backfilled with the next valid step instead of being interpolated."""

    def repair(rows: DataFrame, series: Series) -> DataFrame:
        rows = _filter_usable_epochs(rows, series).withColumn("fs", lit(fs))
        rows = flag_slips(rows, series, {"radians": str(threshold)})
        rows = series.scan(
            backfill(rows, series, ["radians_step"]),
            origin=series_aggregate("min", "struct(datetime, radians)"),
            travelled=running_sum("radians_step"),
        )
        repaired_sql = "origin.radians + travelled AS repaired"
        return rows.selectExpr(*_RECORD_COLUMNS, "radians_slip AS slip", repaired_sql)

    return _apply_per_band_series(observations, repair)


def with_detrended_phases(
    observations: DataFrame, bands: tuple[int, ...] = (1, 2)
) -> DataFrame:
    """Return every record with `detrended_cph<band>`; duplicates get their epoch's first value.

    Duplicates of a satellite and epoch stay in the series with a null phase, which avoids having
    to join them back.
    """

    def detrend(rows: DataFrame, series: Series) -> DataFrame:
        rows = series.mark_first(rows, "leads")
        for band in bands:
            rows = rows.withColumn("radians", when(col("leads"), _usable_radians(band)))
            rows = repair_by_bin_medians(
                rows.drop(f"cph{band}"), series, SLIP_THRESHOLD
            )
            rows = rows.drop("slip").withColumnRenamed(
                "repaired", f"detrended_cph{band}"
            )
        phase_cols = band_column_names("detrended_cph", bands=bands)
        rows = apply_high_pass(rows.drop("snr1"), series, phase_cols, FILTER_RATE_HZ)
        rows = series.scan(
            rows,
            leader=previous_non_null(
                f"IF(leads, struct({', '.join(phase_cols)}), NULL)"
            ),
        )
        return rows.selectExpr(
            *_RECORD_COLUMNS,
            *(f"IF(leads, {c}, leader.{c}) AS {c}" for c in phase_cols),
        )

    samples = select_named_samples(observations).select(
        *_RECORD_COLUMNS, "snr1", *band_column_names("cph", bands=bands)
    )
    unnamed_records = observations.where(
        ~has_satellite_name(observations) | is_unidentified(observations)
    )
    detrended = transform_series(
        samples, SERIES_BY_TIME, detrend, longest=longest_series(observations)
    )
    return detrended.unionByName(
        label(unnamed_records).select(*_RECORD_COLUMNS), allowMissingColumns=True
    )


def compute_median_phase(detrended: DataFrame) -> DataFrame:
    """Compute the legacy clock estimate `ref_phase`: the median `dphi` per file and epoch. It
    excludes geostationary augmentation (SBAS) satellites and is null until the filter settles.
    """

    def number_epochs(epochs: DataFrame, series: Series) -> DataFrame:
        return series.scan(epochs, ordinal=running_sum("1")).selectExpr(
            "file_id",
            "datetime",
            "ordinal - 1 AS epoch_no",
            "n_values",
            f"IF(ordinal > {SETTLING_EPOCHS}, median, NULL) AS ref_phase",
        )

    epochs = (
        detrended.where("NOT startswith(prn, 'S')")
        .groupBy("datetime", "file_id")
        .agg(count("dphi").alias("n_values"), median("dphi").alias("median"))
    )
    return transform_series(
        checkpoint(epochs), Series(("file_id",), ("datetime",)), number_epochs
    )


def summarize_minutes(observations: DataFrame) -> DataFrame:
    """Build the legacy per-minute product, including rows for empty minutes within a series."""
    detrended = checkpoint(
        compute_detrended_phase(observations, keep=["snr1", "elev", "azim"])
    )
    minutes = (
        detrended.join(compute_median_phase(detrended), ["file_id", "datetime"], "left")
        .withColumns(
            {"minbin": floor_time("datetime", 60), "power": linear_power("snr1")}
        )
        .groupBy(*MINUTE_KEY)
        .agg(
            expr("stddev_samp(dphi - ref_phase) AS sig_phi_l1"),
            expr("count(dphi - ref_phase) AS n_samples"),
            count_if("slip").alias("cycleslips"),
            expr("try_divide(stddev_samp(power), avg(power)) AS s4"),
            decorrelation_lag("snr1", "datetime").alias("tau"),
            median("elev").alias("elev"),
            median("azim").alias("azim"),
            count("*").alias("n_rows"),
        )
        .withColumn("tau", decorrelation_time("tau", "n_rows"))
        .drop("n_rows")
    )
    minute_us = unix_micros(floor_time("datetime", 60))
    time_ranges = detrended.groupBy("file_id", "prn").agg(
        F.min(minute_us).alias("first_us"), F.max(minute_us).alias("last_us")
    )
    return (
        expand_ticks(time_ranges, "first_us", "last_us", MINUTE_US)
        .selectExpr("file_id", "prn", "timestamp_micros(tick_us) AS minbin")
        .join(minutes, MINUTE_KEY, "left")
        .fillna(0, ["n_samples", "cycleslips"])
    )


def sigma_phi_about_median(observations: DataFrame) -> DataFrame:
    """Compute `sigphi_1`, the standard deviation of `dphi` minus its epoch's median, per file,
    satellite and minute.

    Duplicate records are collapsed into one weighted row, so they still count without increasing
    the number of rows per epoch.
    """

    def detrend(rows: DataFrame, series: Series) -> DataFrame:
        rows = series.spread(
            series.mark_first(rows, "leads"), ["datetime"], weight="count(*)"
        )
        rows = rows.where("leads AND radians IS NOT NULL").drop("leads")
        return detrend_by_bin_medians(rows, series, SLIP_THRESHOLD, FILTER_RATE_HZ)

    weighted_median = (
        "percentile(dphi, 0.5, weight) OVER (PARTITION BY datetime, file_id)"
    )
    return (
        _apply_per_band_series(observations, detrend)
        .where("dphi IS NOT NULL")
        .withColumns(
            {
                "residual": expr(f"dphi - {weighted_median}"),
                "minbin": floor_time("datetime", 60),
            }
        )
        .groupBy(*MINUTE_KEY, "weight")
        .agg(
            F.sum("weight").alias("n"),
            avg("residual").alias("mean"),
            var_pop("residual").alias("variance"),
        )
        .groupBy(*MINUTE_KEY)
        .agg(pooled_moments("n", "mean", "variance").alias("minute"))
        .selectExpr(
            *MINUTE_KEY, "minute.n AS n_samples", "sqrt(minute.variance) AS sigphi_1"
        )
    )
