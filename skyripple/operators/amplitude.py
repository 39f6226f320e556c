"""Amplitude scintillation: S4 index computation and sample extraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import count, expr, lit, row_number, xxhash64

from skyripple.functions.gnss import BANDS, band_column_names
from skyripple.functions.indices import linear_power, s4, s4_corrected
from skyripple.operators.observations import MINUTE_KEY, select_named_samples
from skyripple.operators.skew import prepare_lookup

# Aggregate condition: the satellite stayed high enough to avoid ground multipath for the whole group.
HIGH_ELEVATION_MINUTE_CONDITION = "min(elev) > 20 AND max(elev) <= 90"
# A minute at the lowest sampling rate is nearly complete if it has more samples than this.
WELL_SAMPLED_THRESHOLD = 590


def with_power(samples: DataFrame) -> DataFrame:
    """Add `power<band>`, each band's signal strength on a linear scale."""
    return samples.withColumns(
        {f"power{band}": linear_power(f"snr{band}") for band in BANDS}
    )


def power_moments(over_clause: str = "") -> list[Column]:
    """Return the count, mean and variance of each band's power, as aggregates or over a window."""
    return [
        expr(f"{function}(power{band}) {over_clause} AS {name}_{band}")
        for function, name in (
            ("count", "n_snr"),
            ("avg", "power_mean"),
            ("var_pop", "power_var"),
        )
        for band in BANDS
    ]


def s4_columns() -> dict[str, Column]:
    """Return each band's uncorrected and noise-corrected S4, computed from `power_moments`."""
    return {
        f"{name}_{band}": index_fn(f"power_mean_{band}", f"power_var_{band}")
        for name, index_fn in (("s4", s4), ("s4_corrected", s4_corrected))
        for band in BANDS
    }


def with_s4(moments: DataFrame) -> DataFrame:
    """Replace the mean and variance columns from `power_moments` with `s4_columns`."""
    return moments.withColumns(s4_columns()).drop(
        *band_column_names("power_mean_", "power_var_")
    )


def aggregate_s4(samples: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute S4 and any `extra_aggs` per file, satellite and minute."""
    return with_s4(
        with_power(samples).groupBy(*MINUTE_KEY).agg(*power_moments(), *extra_aggs)
    )


def s4_by_minute(observations: DataFrame) -> DataFrame:
    """Compute each band's `n_snr`, `s4` and `s4_corrected` per file, satellite and minute."""
    return aggregate_s4(select_named_samples(observations))


def select_peak_windows(observations: DataFrame, seconds: int = 40) -> DataFrame:
    """Return the samples in the first `seconds` of each file's minute with the highest band-1 S4.

    Only well-sampled, high-elevation minutes are considered; ties go to the earliest minute.
    """
    samples_df = select_named_samples(observations)
    peaks_df = (
        aggregate_s4(samples_df, expr(f"{HIGH_ELEVATION_MINUTE_CONDITION} AS high"))
        .where(f"high AND n_snr_1 > {WELL_SAMPLED_THRESHOLD}")
        .groupBy("file_id")
        .agg(
            expr("min(struct(-round(s4_1, 6) AS weakness, minbin, prn, s4_1)) AS peak")
        )
        .selectExpr(
            "file_id", "peak.prn", "peak.minbin AS peak_minbin", "peak.s4_1 AS peak_s4"
        )
    )
    return (
        samples_df.join(prepare_lookup(peaks_df), ["file_id", "prn"])
        .where(
            f"datetime >= peak_minbin AND datetime < peak_minbin + INTERVAL {seconds} SECONDS"
        )
        .select(
            "file_id",
            "rec_no",
            "prn",
            "peak_minbin",
            "peak_s4",
            "datetime",
            "snr1",
            "cph1",
        )
    )


def sample_satellites(
    observations: DataFrame, size: int = 3, seed: int = 3, min_elevation: float = 20
) -> DataFrame:
    """Uniformly sample up to `size` satellite IDs per file and minute for inspection.

    Candidates are ranked by a seeded hash of their key, so the sample is independent of row order.
    """
    minute_window = Window.partitionBy("file_id", "minbin")
    sample_hash = xxhash64(lit(seed), "file_id", "minbin", "svid")
    return (
        select_named_samples(observations)
        .where(f"elev > {min_elevation}")
        .groupBy("file_id", "minbin", "svid")
        .agg(count("*").alias("n_samples"))
        .select(
            "file_id",
            "minbin",
            row_number().over(minute_window.orderBy(sample_hash, "svid")).alias("draw"),
            count("*").over(minute_window).alias("n_candidates"),
            "svid",
            "n_samples",
        )
        .where(f"draw <= {size}")
    )
