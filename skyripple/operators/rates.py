"""Profile each recording for phase processing: sampling rate and cycle slip thresholds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from skyripple.functions.gnss import BANDS, L1_MHZ, band_column_names
from skyripple.functions.times import floor_time
from skyripple.operators.observations import is_unidentified, label

# Sampling rates in Hz supported by the receivers.
SAMPLING_RATES = (10, 20, 40, 50)
# A minute is complete if its sample count differs from 60 * rate by less than this tolerance.
FULL_MINUTE_SLACK = 10


def _infer_sampling_rate(samples_per_minute: str) -> Column:
    when_clauses = " ".join(
        f"WHEN abs({samples_per_minute} - {60 * rate}) < {FULL_MINUTE_SLACK} THEN {rate}"
        for rate in SAMPLING_RATES
    )
    return expr(f"CASE {when_clauses} END")


def profile_files(observations: DataFrame, weight: str = "1") -> DataFrame:
    """Return one profile row per recording, from a single pass over time and satellite columns.

    * `fs`: the sampling rate in Hz inferred from the largest satellite-minute sample count
      (`max_per_minute`), or null if no supported rate matches;
    * `threshold_<band>`: the phase step, in radians, beyond which a sample is a cycle slip:
      one radian at L1, scaled by the median frequency of the file's samples;
    * `n_no_prn`: the number of records that are unusable because their constellation is unknown;
    * `longest_series`, `total_samples`: the maximum and sum of the per-satellite sample counts.

    For pre-aggregated input, `weight` is a SQL expression for the number of records that each row
    represents within its satellite and minute.
    """
    satellite_key = ["file_id", "cons", "svid"]
    signal_aggs = [
        F.min(name).alias(name)
        for name in band_column_names("sig_")
        if name in observations.columns
    ]
    satellite_stats = (
        observations.groupBy(*satellite_key, floor_time("datetime", 60))
        .agg(expr(f"sum({weight}) AS n"), *signal_aggs)
        .groupBy(*satellite_key)
        .agg(F.sum("n").alias("n"), F.max("n").alias("fullest"), *signal_aggs)
    )
    labelled = label(
        satellite_stats.withColumn("unidentified", is_unidentified(observations))
    )
    valid_filter = "FILTER (WHERE prn IS NOT NULL AND NOT unidentified)"
    return (
        labelled.groupBy("file_id")
        .agg(
            expr(f"max(fullest) {valid_filter} AS max_per_minute"),
            *(
                expr(
                    f"percentile(freq_{band}, 0.5, n) {valid_filter} / {L1_MHZ}D AS threshold_{band}"
                )
                for band in BANDS
            ),
            expr("sum(IF(prn IS NULL, n, 0)) AS n_no_prn"),
            expr(f"max(n) {valid_filter} AS longest_series"),
            expr(f"sum(n) {valid_filter} AS total_samples"),
        )
        .withColumn("fs", _infer_sampling_rate("max_per_minute"))
    )
