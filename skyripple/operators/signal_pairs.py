"""Dual-frequency processing of the commercial receivers' 20 Hz logs.

Signals are pivoted into columns with conditional aggregates per epoch, avoiding a self-join.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, when

from skyripple.functions.gnss import signal_slot
from skyripple.functions.indices import identity_r2, linear_power
from skyripple.functions.times import floor_time
from skyripple.functions.values import lookup, present
from skyripple.operators.jumps import remove_jumps, remove_jumps_along_slope
from skyripple.operators.series import Series, SeriesTransform, transform_series
from skyripple.operators.skew import prepare_lookup, max_group_size
from skyripple.operators.tracks import CLOCK_STEP_METRES, detrend_tracks
from skyripple.session import checkpoint

# Dual-frequency signal pairs, in order of preference.
PREFERRED_PAIRS = (
    ("GPS_L1CA", "GPS_L2C"),
    ("GPS_L1CA", "GPS_L2PY"),
    ("BDS_B1I", "BDS_B2I"),
    ("BDS_B1I", "BDS_B3I"),
    ("GLO_L1CA", "GLO_L2CA"),
    ("GAL_L1BC", "GAL_E5"),
    ("GAL_L1BC", "GAL_E5a"),
    ("GAL_L1BC", "GAL_E5b"),
)


class TecPair(NamedTuple):
    """Two signals, their wavelengths in metres, and TEC units per metre of path difference."""

    sig_1: str
    sig_2: str
    wavelength_1: float
    wavelength_2: float
    tecu_per_metre: float


# Signal pairs used by the network's historical TEC series, keyed by constellation letter.
TEC_PAIRS = {
    "G": TecPair("GPS_L1CA", "GPS_L2C", 0.19029367, 0.24421021, 9.529101453519065),
    "S": TecPair("GEO_L1", "GEO_L5", 0.19029367, 0.2548231345, 7.7713726),
    "E": TecPair("GAL_L1BC", "GAL_E5", 0.19029367, 0.24834937, 8.766203502852782),
    "C": TecPair("BDS_B1I", "BDS_B3I", 0.19203949, 0.24834937, 9.002159172072213),
    "R": TecPair("GLO_L1CA", "GLO_L2CA", 0.18713637, 0.2406039, 9.76106837),
}
# The equivalent pair for any signals whose names contain L1 and L5.
L1_L5 = TecPair("L1", "L5", 0.19029, 0.2548231345, 7.7713726)
# A phase TEC change above this many TEC units (per sample or second) is treated as a cycle slip.
TEC_JUMP_THRESHOLD = 0.3

_EPOCH_KEY = ["log_id", "svid", "datetime"]
_SATELLITE_SERIES = Series(keys=("log_id", "svid"), order=("datetime",))


def select_preferred_pairs(df: DataFrame, column: str) -> DataFrame:
    """Select each epoch's most preferred pair with two non-null values, as `f1` and `f2`.

    `df` must have at most one row per epoch and signal.
    """
    signals = sorted({sig for pair in PREFERRED_PAIRS for sig in pair})
    when_clauses = " ".join(
        f"""WHEN {a} IS NOT NULL AND {b} IS NOT NULL THEN
            struct({pair_no} AS pair_no, '{a}' AS sig_1, '{b}' AS sig_2, {a} AS f1, {b} AS f2)"""
        for pair_no, (a, b) in enumerate(PREFERRED_PAIRS, start=1)
    )
    return (
        df.where(f"{column} IS NOT NULL")
        .groupBy(*_EPOCH_KEY)
        .agg(
            count("*").alias("n_signals"),
            *(
                expr(f"max({column}) FILTER (WHERE sig = '{sig}') AS {sig}")
                for sig in signals
            ),
        )
        .withColumn("pair", expr(f"CASE {when_clauses} END"))
        .select(*_EPOCH_KEY, "n_signals", "pair.*")
    )


def select_phase_pairs(signal_obs: DataFrame) -> DataFrame:
    """Apply `select_preferred_pairs` to the logged carrier phases, averaging duplicate records."""
    phases = (
        signal_obs.where("svid IS NOT NULL AND sig IS NOT NULL")
        .groupBy(*_EPOCH_KEY, "sig")
        .agg(avg(present("phase")).alias("phase"))
    )
    return select_preferred_pairs(phases, "phase")


def pair_agreement(signal_obs: DataFrame, min_epochs: int = 0) -> DataFrame:
    """Compute `r2` between the detrended phases of the paired signals, per satellite and minute.

    `r2` is null unless every epoch has a pair and there are at least `min_epochs` epochs.
    """
    return _compute_minute_agreement(
        select_preferred_pairs(detrend_tracks(signal_obs), "dphi"), min_epochs
    )


def _compute_minute_agreement(pairs: DataFrame, min_epochs: int = 0) -> DataFrame:
    is_complete = expr(f"count(f1) = count(*) AND count(*) >= {min_epochs}")
    return pairs.groupBy(
        "log_id", "svid", floor_time("datetime", 60).alias("minbin")
    ).agg(
        count("*").alias("n_epochs"),
        count("f1").alias("n_paired"),
        when(is_complete, identity_r2("f1", "f2")).alias("r2"),
    )


def best_agreeing_satellite(agreement: DataFrame) -> DataFrame:
    """Select the satellite with the highest `r2` per log and minute.

    Its phase is dominated by the receiver clock.
    """
    return (
        agreement.where("r2 IS NOT NULL")
        .groupBy("log_id", "minbin")
        .agg(
            count("*").alias("n_candidates"),
            expr("min_by(svid, struct(-r2, svid)) AS svid"),
            F.max("r2").alias("r2"),
        )
    )


def minute_indices(signal_obs: DataFrame) -> DataFrame:
    """Compute clock-corrected sigma-phi and S4 per minute for each signal in slot 1.

    The receiver clock is estimated from the phase of `ref_svid`, the satellite with the highest
    `r2` in that minute. Scores are rounded to three decimals so that floating-point error does
    not break ties.
    """
    tracks = checkpoint(detrend_tracks(signal_obs, keep=["snr"]))
    minute = floor_time("datetime", 60)
    pairs = checkpoint(
        select_preferred_pairs(tracks, "dphi").select(*_EPOCH_KEY, "f1", "f2")
    )
    ref_satellites = best_agreeing_satellite(
        _compute_minute_agreement(pairs).withColumn("r2", F.round("r2", 3))
    )
    ref_satellites = prepare_lookup(ref_satellites.select("log_id", "minbin", "svid"))
    clock = pairs.withColumn("minbin", minute).join(
        ref_satellites, ref_satellites.columns, "left_semi"
    )
    return (
        tracks.where(signal_slot("sig") == 1)
        .join(
            clock.selectExpr("log_id", "datetime", "f1 AS clock"),
            ["log_id", "datetime"],
            "left",
        )
        .withColumns({"minbin": minute, "power": linear_power("snr")})
        .groupBy("log_id", "svid", "sig", "minbin")
        .agg(
            count("*").alias("n_rows"),
            expr("count(dphi - clock) AS n_samples"),
            expr("stddev_samp(dphi - clock) AS sig_phi_l1"),
            count_if("slip").alias("cycleslips"),
            expr("try_divide(stddev_samp(power), avg(power)) AS s4"),
        )
        .join(
            ref_satellites.withColumnRenamed("svid", "ref_svid"),
            ["log_id", "minbin"],
            "left",
        )
        .select(
            "log_id",
            "svid",
            "sig",
            "minbin",
            "ref_svid",
            "n_rows",
            "n_samples",
            "sig_phi_l1",
            "cycleslips",
            "s4",
        )
    )


def _apply_per_satellite(
    signal_obs: DataFrame, epochs: DataFrame, transform: SeriesTransform
) -> DataFrame:
    # A satellite's log line count bounds its epoch count and can be computed without a wide shuffle.
    return transform_series(
        epochs,
        _SATELLITE_SERIES,
        transform,
        longest=max_group_size(signal_obs, _SATELLITE_SERIES.keys),
    )


def _tec_pair_field(field: str) -> Column:
    return lookup(
        "left(svid, 1)", {key: getattr(pair, field) for key, pair in TEC_PAIRS.items()}
    )


def satellite_tec(signal_obs: DataFrame) -> DataFrame:
    """Compute jump-corrected phase TEC `ptec` and code TEC `ctec` per satellite and epoch, in TECU."""
    sig = col("sig")
    signal_index = when(sig == _tec_pair_field("sig_1"), 1).when(
        sig == _tec_pair_field("sig_2"), 2
    )
    epochs = (
        signal_obs.withColumns(
            {"side": signal_index, "pr": present("pr"), "phase": present("phase")}
        )
        .where("side IS NOT NULL")
        .groupBy(*_EPOCH_KEY)
        .agg(
            *(
                expr(f"min_by({name}, line_no) FILTER (WHERE side = {n}) AS {name}_{n}")
                for name in ("phase", "pr")
                for n in (1, 2)
            )
        )
        .select(
            *_EPOCH_KEY,
            (col("phase_1") * _tec_pair_field("wavelength_1")).alias("path_1"),
            (col("phase_2") * _tec_pair_field("wavelength_2")).alias("path_2"),
            (_tec_pair_field("tecu_per_metre") * expr("pr_1 - pr_2")).alias("ctec"),
        )
    )

    def compute_phase_tec(df: DataFrame, series: Series) -> DataFrame:
        df = remove_jumps_along_slope(
            df, series, ["path_1", "path_2"], CLOCK_STEP_METRES
        )
        df = df.withColumn(
            "ptec", _tec_pair_field("tecu_per_metre") * expr("path_2 - path_1")
        )
        df = remove_jumps_along_slope(df, series, ["ptec"], TEC_JUMP_THRESHOLD)
        return df.select(*_EPOCH_KEY, "ptec", "ctec")

    return _apply_per_satellite(signal_obs, epochs, compute_phase_tec)


def l1_l5_tec(signal_obs: DataFrame) -> DataFrame:
    """Compute jump-corrected relative TEC, in TECU, for epochs with both an L1 and an L5 phase."""
    signal_wavelengths = (
        (L1_L5.sig_1, L1_L5.wavelength_1),
        (L1_L5.sig_2, L1_L5.wavelength_2),
    )
    epochs = (
        signal_obs.where(present("phase").isNotNull())
        .where(
            f"svid IS NOT NULL AND sig LIKE ANY ('%{L1_L5.sig_1}%', '%{L1_L5.sig_2}%')"
        )
        .groupBy(*_EPOCH_KEY)
        .agg(
            *(
                expr(
                    f"min_by(phase, line_no) FILTER (WHERE contains(sig, '{sig}')) * {wavelength}D"
                ).alias(sig)
                for sig, wavelength in signal_wavelengths
            )
        )
        .where("L1 IS NOT NULL AND L5 IS NOT NULL")
    )

    def compute_relative_tec(df: DataFrame, series: Series) -> DataFrame:
        df = remove_jumps(df, series, ["L1", "L5"], CLOCK_STEP_METRES)
        df = df.withColumn("tec", expr(f"{L1_L5.tecu_per_metre}D * (L1 - L5)"))
        return remove_jumps(df, series, ["tec"], TEC_JUMP_THRESHOLD).select(
            *_EPOCH_KEY, "tec"
        )

    return _apply_per_satellite(signal_obs, epochs, compute_relative_tec)
