"""Data quality reports for level-0 recordings: invalid records, timing, coverage and noise."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    unix_seconds,
    xxhash64,
)

from skyripple.functions.gnss import system_letter
from skyripple.functions.times import SECOND_US, floor_time, micros_between, utc_date
from skyripple.functions.values import measured
from skyripple.operators import clock
from skyripple.operators.observations import (
    GAP_SECONDS,
    SERIES_BY_RECORD,
    SERIES_BY_TIME,
    label,
    longest_series,
    select_named_samples,
)
from skyripple.operators.phase import PhaseChain
from skyripple.operators.series import Series, previous_non_null, transform_series

_GAP_US = GAP_SECONDS * SECOND_US
# A theta sketch with 2**14 entries is exact up to that cardinality and within about 1% above it.
_SKETCH_LOG_SIZE = 14
# Nominal band 1 and 2 frequencies in MHz, used to scale the clock term in the GLONASS diagnostic.
_NOMINAL_MHZ = {1: 1574, 2: 1227}


def _with_intervals(df: DataFrame, series: Series) -> DataFrame:
    df = series.scan(df, last_time=previous_non_null("datetime"))
    return df.withColumn("interval_us", micros_between("last_time", "datetime"))


def audit_recordings(observations: DataFrame) -> DataFrame:
    """Count, per file, the records that processing drops and the quality issues in the rest."""
    records = label(observations).select(
        "file_id",
        "rec_no",
        "datetime",
        "elev",
        expr("coalesce(prn, '') AS prn"),
        measured("cph1").isNull().alias("no_cph1"),
        measured("snr1").isNull().alias("no_snr1"),
    )
    quality_metrics = {
        "n_wrapped": "count_if(elev > 90)",
        "n_missing_cph1": "count_if(no_cph1)",
        "n_missing_snr1": "count_if(no_snr1)",
        "n_repeated_epochs": "count(*) - count(DISTINCT datetime)",
        "n_backward": "count_if(interval_us < 0)",
        "n_gaps": f"count_if(interval_us > {_GAP_US})",
    }

    def audit_series(df: DataFrame, series: Series) -> DataFrame:
        return (
            _with_intervals(df, series)
            .groupBy(*series.keys)
            .agg(
                count("*").alias("n"),
                F.min("datetime").alias("first_time"),
                F.max("datetime").alias("last_time"),
                *(
                    expr(f"{count_sql} AS {name}")
                    for name, count_sql in quality_metrics.items()
                ),
            )
        )

    has_valid_prn = "prn NOT IN ('', 'R255')"
    return (
        transform_series(records, SERIES_BY_RECORD, audit_series)
        .groupBy("file_id")
        .agg(
            F.sum("n").alias("n_rows"),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            expr("sum(IF(prn = '', n, 0)) AS n_no_prn"),
            expr("sum(IF(prn = 'R255', n, 0)) AS n_r255"),
            expr(f"sum(IF({has_valid_prn}, n, 0)) AS n_samples"),
            expr(f"count_if({has_valid_prn}) AS n_satellites"),
            *(
                expr(f"sum(IF({has_valid_prn}, {name}, 0)) AS {name}")
                for name in quality_metrics
            ),
        )
    )


def sample_intervals(observations: DataFrame) -> DataFrame:
    """Summarize each series' time-ordered sample intervals in seconds: jitter, duplicates and gaps.

    The intervals sum to the series' duration, so their cardinality is low and the median is cheap.
    """

    def summarize_intervals(df: DataFrame, series: Series) -> DataFrame:
        return (
            _with_intervals(df, series)
            .groupBy(*series.keys)
            .agg(
                count("interval_us").alias("n_intervals"),
                expr(f"min(interval_us) / {SECOND_US} AS min_dt"),
                expr(f"median(interval_us) / {SECOND_US} AS median_dt"),
                expr(f"max(interval_us) / {SECOND_US} AS max_dt"),
                expr("count_if(interval_us = 0) AS n_zero"),
                expr(f"count_if(interval_us > {_GAP_US}) AS n_gaps"),
            )
        )

    samples = select_named_samples(observations).select(
        "file_id", "prn", "datetime", "rec_no"
    )
    return transform_series(
        samples,
        SERIES_BY_TIME,
        summarize_intervals,
        longest=longest_series(observations),
    )


def monthly_coverage(observations: DataFrame) -> DataFrame:
    """Estimate distinct satellite-seconds per constellation, by month and overall (`all`)."""
    satellite_second_hash = xxhash64("prn", unix_seconds("datetime"))
    monthly_sketches = (
        select_named_samples(observations)
        .where("snr1 IS NOT NULL")
        .groupBy(
            system_letter("prn").alias("constellation"),
            trunc(utc_date("datetime"), "month").alias("month"),
        )
        .agg(
            count("*").alias("n_samples"),
            theta_sketch_agg(satellite_second_hash, _SKETCH_LOG_SIZE).alias("seen"),
        )
    )
    merged_sketch = theta_union_agg("seen", _SKETCH_LOG_SIZE)
    return (
        monthly_sketches.withColumn(
            "period", expr("explode(array(left(string(month), 7), 'all'))")
        )
        .groupBy("constellation", "period")
        .agg(
            F.sum("n_samples").alias("n_samples"),
            theta_sketch_estimate(merged_sketch).alias("satellite_seconds"),
        )
    )


def glonass_clock_slices(chain: PhaseChain, slice_seconds: int = 10) -> DataFrame:
    """Compute the phase standard deviation per GLONASS satellite and time slice.

    The clock term is subtracted first, scaled by each band's nominal frequency.
    """
    bands = tuple(_NOMINAL_MHZ)
    return (
        chain.with_unrated(chain.select("prn", "clock_term", *clock.inputs(bands)))
        .where("startswith(prn, 'R') AND elev > 0")
        .groupBy(
            "file_id", "prn", floor_time("datetime", slice_seconds).alias("slice_start")
        )
        .agg(
            count("*").alias("n_samples"),
            *(
                expr(
                    f"stddev_pop(detrended_cph{band} - {mhz} * clock_term) AS sigma_phi_{band}"
                )
                for band, mhz in _NOMINAL_MHZ.items()
            ),
            *(expr(f"median(freq_{band}) AS freq_{band}") for band in bands),
        )
    )
