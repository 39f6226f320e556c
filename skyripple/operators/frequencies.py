"""Frequency plans: override nominal frequencies with those actually transmitted at a given time.

Each GLONASS satellite uses its own channel, which changes occasionally. TEC is a small difference
between two large ranges, so even a slight frequency error makes it drift without bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, percentile_approx

from skyripple.functions.gnss import BANDS, band_column_names
from skyripple.operators.skew import prepare_lookup, max_group_size
from skyripple.session import checkpoint

PLAN_SCHEMA = (
    "prn string, band int, valid_from timestamp, valid_to timestamp, freq_mhz double"
)
# GLONASS bands 1 and 2: the frequency of channel 0 and the channel spacing, in MHz.
GLONASS_CHANNELS = {1: (1602, 0.5625), 2: (1246, 0.4375)}

_UNBOUNDED_US = 2**62


def build_glonass_entries(channels: DataFrame) -> DataFrame:
    """Build plan entries from rows of `prn`, `channel` (-7 to 6), `valid_from` and `valid_to`."""
    band_exprs = (
        f"{b}, {base_mhz}D + {spacing}D * channel"
        for b, (base_mhz, spacing) in GLONASS_CHANNELS.items()
    )
    stack_sql = (
        f"stack({len(GLONASS_CHANNELS)}, {', '.join(band_exprs)}) AS (band, freq_mhz)"
    )
    return channels.selectExpr("prn", "valid_from", "valid_to", stack_sql)


def _validate_entries(entries: DataFrame) -> DataFrame:
    """Drop zero-length entries, validate the rest and add `since` and `until` in microseconds."""
    intervals = checkpoint(
        entries.selectExpr(
            "prn",
            "band",
            "valid_from",
            "valid_to",
            "double(freq_mhz) AS freq_mhz",
            f"nvl(unix_micros(valid_from), {-_UNBOUNDED_US}) AS since",
            f"nvl(unix_micros(valid_to), {_UNBOUNDED_US}) AS until",
        ).where("since != until")
    )
    is_valid = f"prn IS NOT NULL AND band IN {BANDS} AND freq_mhz > 0 AND freq_mhz < double('inf')"
    error_sql = f"""CASE
        WHEN ({is_valid}) IS NOT TRUE THEN 'needs a satellite, a band and a positive frequency'
        WHEN until < since THEN 'ends before it starts'
        WHEN since < lag(until) OVER (PARTITION BY prn, band ORDER BY since) THEN 'overlaps another'
        END"""
    if (
        invalid_row := intervals.withColumn("fault", expr(error_sql))
        .where("fault IS NOT NULL")
        .first()
    ):
        entry_label = (
            f"{invalid_row.prn}, band {invalid_row.band}, from {invalid_row.valid_from}"
        )
        raise ValueError(
            f"the frequency plan's entry for {entry_label} {invalid_row.fault}"
        )
    return intervals


def _spells(entries: DataFrame) -> DataFrame:
    """Return each satellite's disjoint intervals in which all planned frequencies are constant."""
    # An entry's end sets the frequency to 0, so max() prefers an entry starting at the same time.
    changes = (
        entries.selectExpr(
            "prn", "band", "stack(2, since, freq_mhz, until, 0D) AS (_since, mhz)"
        )
        .groupBy("prn", "_since")
        .agg(*(expr(f"max(mhz) FILTER (WHERE band = {b}) AS set_{b}") for b in BANDS))
    )
    window_sql = "OVER (PARTITION BY prn ORDER BY _since)"
    active_freqs = (
        f"nullif(last(set_{b}, true) {window_sql}, 0) AS _planned_{b}" for b in BANDS
    )
    intervals = changes.selectExpr(
        "prn _prn", "_since", f"lead(_since) {window_sql} _until", *active_freqs
    )
    return intervals.dropna("all", subset=band_column_names("_planned_"))


class FrequencyPlan:
    """A validated `PLAN_SCHEMA` table. `valid_to` is exclusive, and a null bound is open-ended.

    Overlapping entries for the same satellite and band are rejected. Samples are matched to their
    interval by an equi-join on satellite and time bin, with about as many bins as a satellite has
    intervals.
    """

    def __init__(self, entries: DataFrame):
        intervals = checkpoint(_spells(_validate_entries(entries)))
        with_start = intervals.where(f"_since > {-_UNBOUNDED_US}")
        # The outermost bins are open-ended so that an outlier date cannot widen all the others.
        (bounds,) = with_start.agg(percentile_approx("_since", [0.01, 0.99])).first()
        self._low, self._high = bounds or (0, 0)
        self._width = (self._high - self._low) // max(
            max_group_size(intervals, ["_prn"]), 1
        ) + 1
        bins = expr(
            f"explode(sequence({self._bin('_since')}, {self._bin('_until - 1')}))"
        )
        self._spells = prepare_lookup(intervals.withColumn("_bin", bins))

    def _bin(self, time_us: str) -> str:
        clamped = f"least(greatest({time_us}, {self._low}L), {self._high}L)"
        return f"({clamped} - {self._low}L) DIV {self._width}L"

    def apply(self, samples: DataFrame) -> DataFrame:
        """Override each `freq_<band>` with an entry at the row's time; `planned` flags a match."""
        time_us = "unix_micros(datetime)"
        join_condition = f"prn = _prn AND {self._bin(time_us)} = _bin AND {time_us} >= _since AND {time_us} < _until"
        frequencies = {
            f"freq_{b}": coalesce(f"_planned_{b}", f"freq_{b}") for b in BANDS
        }
        return (
            samples.join(self._spells, expr(join_condition), "left")
            .withColumns(frequencies | {"planned": col("_prn").isNotNull()})
            .drop(*self._spells.columns)
        )
