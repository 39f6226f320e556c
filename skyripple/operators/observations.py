"""Convert level-0 records to labelled samples.

A *sample* is a record of an identified satellite of a known constellation. The samples of one
file and satellite form a *series*.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr
from pyspark.sql.types import NumericType

from skyripple.functions import gnss
from skyripple.functions.gnss import BANDS, band_column_names
from skyripple.functions.times import floor_time
from skyripple.functions.values import measured, present
from skyripple.operators.series import Series
from skyripple.operators.skew import max_group_size
from skyripple.session import repartition_by_size

# Late in a GPS week several samples share a timestamp, so only rec_no gives their true order.
SERIES_BY_RECORD = Series(keys=("file_id", "prn"), order=("rec_no",))
SERIES_BY_TIME = Series(keys=("file_id", "prn"), order=("datetime", "rec_no"))
MINUTE_KEY = ["file_id", "prn", "minbin"]
# A gap longer than this between consecutive samples counts as a tracking break.
GAP_SECONDS = 2

_BAND_TYPES = {"snr": "int", "cph": "double", "rng": "double"}


def has_constellation_codes(observations: DataFrame) -> bool:
    """Return whether `cons` holds numeric constellation codes rather than names."""
    return isinstance(observations.schema["cons"].dataType, NumericType)


def has_satellite_name(observations: DataFrame) -> Column:
    """Return a predicate for records of a known constellation, in a form that allows pushdown."""
    constellations = (
        gnss.CONSTELLATION_NAMES
        if has_constellation_codes(observations)
        else gnss.CONSTELLATION_LETTERS
    )
    return expr(f"cons IS NOT NULL AND cons IN {tuple(constellations)}")


def is_unidentified(observations: DataFrame) -> Column:
    """Return a predicate for GLONASS records logged before the satellite's slot was known."""
    glonass = 6 if has_constellation_codes(observations) else "'GLO'"
    return expr(f"cons <=> {glonass} AND svid <=> {gnss.UNKNOWN_SVID}")


def label(observations: DataFrame) -> DataFrame:
    """Add each row's constellation, satellite and signal names, and the signal frequencies.

    `cons` may hold codes or names. Existing signal columns are preserved.
    """
    has_codes = has_constellation_codes(observations)
    columns = {"prn": gnss.satellite_name("cons", "svid", has_codes)}
    if has_codes:
        columns["cons"] = gnss.constellation_name("cons")
    for band in BANDS:
        if f"sig_{band}" in observations.columns:
            columns[f"freq_{band}"] = gnss.signal_frequency(f"sig_{band}")
        else:
            columns[f"sig_{band}"] = gnss.band_signal("cons", band, has_codes)
            columns[f"freq_{band}"] = gnss.band_frequency("cons", band, has_codes)
    return observations.withColumns(columns)


def normalize(observations: DataFrame) -> DataFrame:
    """Label records, add their minute bin and convert missing measurements to null.

    Bands absent from the input become null columns. Unidentified GLONASS records are dropped;
    records of unknown constellations are kept, without a satellite name.
    """
    columns = {"minbin": floor_time("datetime", 60)}
    for prefix, sql_type in _BAND_TYPES.items():
        clean = present if prefix == "rng" else measured
        for name in band_column_names(prefix):
            has_column = name in observations.columns
            columns[name] = (
                clean(name) if has_column else expr(f"CAST(NULL AS {sql_type})")
            )
    return label(observations.where(~is_unidentified(observations))).withColumns(
        columns
    )


def select_named_samples(observations: DataFrame) -> DataFrame:
    """Return the normalised records that have a satellite name."""
    return normalize(observations.where(has_satellite_name(observations)))


def longest_series(observations: DataFrame) -> int:
    """Return the maximum record count per file and satellite, without labelling the records."""
    return max_group_size(observations, ["file_id", "cons", "svid"])


def stack_bands(rows: DataFrame, keep: list[str], **prefixes: str) -> DataFrame:
    """Unpivot to one row per input row and band; `snr="snr"` stacks snr1, snr2 and snr3 as snr."""
    stack_args = ", ".join(
        ", ".join([str(band), *(f"{prefix}{band}" for prefix in prefixes.values())])
        for band in BANDS
    )
    return rows.selectExpr(
        *keep, f"stack({len(BANDS)}, {stack_args}) AS (band, {', '.join(prefixes)})"
    )


def to_long(observations: DataFrame) -> DataFrame:
    """Return one row per sample and tracked band, in the commercial receivers' signal log format."""
    band_rows = stack_bands(
        select_named_samples(observations),
        ["file_id", "rec_no", "datetime", "prn"],
        sig="sig_",
        freq_mhz="freq_",
        pr="rng",
        phase="cph",
        snr="snr",
    )
    return band_rows.where("snr IS NOT NULL OR phase IS NOT NULL").selectExpr(
        "file_id",
        "rec_no",
        "band",
        "datetime",
        "prn AS svid",
        "sig",
        "freq_mhz",
        "pr",
        "phase",
        "double(snr) AS snr",
    )


def deduplicate_epochs(observations: DataFrame) -> DataFrame:
    """Keep the first sample per file, satellite and timestamp, and summarise its duplicates.

    `n_records` counts the samples of that epoch; `differing` flags duplicates with conflicting
    signal strength or phase values.
    """
    epoch_key = ["file_id", "prn", "datetime"]
    value_cols = ", ".join(band_column_names("snr", "cph"))
    # Nearly every epoch has one sample, so map-side aggregation would buffer them all without
    # reducing the shuffle. Struct aggregates are sort-based and buffer one epoch at a time.
    return (
        repartition_by_size(
            select_named_samples(observations), observations.count(), *epoch_key
        )
        .groupBy("datetime", "file_id", "prn")
        .agg(
            expr(f"min_by(struct(rec_no, elev, azim, {value_cols}), rec_no) AS kept"),
            count("*").alias("n_records"),
            expr(
                f"NOT (min(struct({value_cols})) <=> max(struct({value_cols}))) AS differing"
            ),
        )
        .select(*epoch_key, "kept.*", "n_records", "differing")
    )
