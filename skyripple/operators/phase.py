"""The phase chain: fill gaps, repair cycle slips, high-pass filter, and remove the receiver clock.

Each recording is processed independently. Full-rate rows are shuffled twice: by series for the
order-dependent steps, and by file and minute for clock estimation. Both shuffles scale their
partition count with the number of samples.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from skyripple.functions.gnss import (
    BANDS,
    detect_bands,
    band_column_names,
    satellite_frequency,
)
from skyripple.functions.tec import slant_tec_columns
from skyripple.functions.times import floor_time
from skyripple.operators import clock
from skyripple.operators.filters import DETREND_CUTOFF_HZ
from skyripple.operators.frequencies import FrequencyPlan
from skyripple.operators.observations import (
    GAP_SECONDS,
    SERIES_BY_RECORD,
    select_named_samples,
    stack_bands,
)
from skyripple.operators.phase_steps import PhasePipeline
from skyripple.operators.rates import SAMPLING_RATES, profile_files
from skyripple.operators.skew import broadcast_if_small
from skyripple.session import checkpoint

SAMPLE_KEY = ["file_id", "rec_no", "prn"]


@dataclass(frozen=True)
class PhaseSettings:
    """Parameters of the phase chain; the defaults define the network's standard products."""

    # Sampling rate in Hz for all files; detected per file if None.
    fs: int | None = None
    # A phase step that deviates from its trend by more than this many radians is a cycle slip.
    # If None, the threshold is one radian at L1, scaled to each file's and band's frequency.
    slip_threshold: float | None = None
    # Slip threshold for carrier TEC, in electrons per square metre.
    tec_slip_threshold: float = 1
    cutoff_hz: float = DETREND_CUTOFF_HZ
    # Samples within `pad_seconds` of a data gap longer than `gap_seconds` are masked.
    gap_seconds: float = GAP_SECONDS
    pad_seconds: float = 180
    # Bands and minimum elevation, in degrees, of the samples used for clock estimation.
    clock_bands: tuple[int, ...] = (1, 2)
    clock_min_elevation: float = 0
    # Overrides the nominal frequencies for TEC and the clock; slip thresholds are unaffected.
    frequency_plan: FrequencyPlan | None = None

    def tuned(self, samples: DataFrame) -> DataFrame:
        """Apply the frequency plan to the samples, if one is configured."""
        return self.frequency_plan.apply(samples) if self.frequency_plan else samples


DEFAULT_PHASE_SETTINGS = PhaseSettings()


class PhaseChain:
    """Phase processing over one set of level-0 records.

    The constructor profiles the files once, unless a `profile` is supplied. Only samples from
    files with a known sampling rate (`rated`) are processed. The rest (`unrated`) skip both
    shuffles and can be appended with `with_unrated`.

    A detected rate bounds the number of samples per satellite-minute, but an overridden rate does
    not. If a file then exceeds `minute_limit`, `has_stuck_clock` is set and the chain avoids
    buffering a whole minute in a single task.
    """

    def __init__(
        self,
        observations: DataFrame,
        settings: PhaseSettings = DEFAULT_PHASE_SETTINGS,
        profile: DataFrame | None = None,
    ):
        self.observations = observations
        self.settings = settings
        overrides = dict.fromkeys(
            band_column_names("threshold_"), settings.slip_threshold
        )
        overrides["fs"] = settings.fs or None
        self.files = checkpoint(
            (profile_files(observations) if profile is None else profile).withColumns(
                {
                    name: lit(value)
                    for name, value in overrides.items()
                    if value is not None
                }
            )
        )
        stats = self.files.selectExpr(
            "count(*)",
            "coalesce(sum(n_no_prn), 0)",
            "coalesce(sum(total_samples) FILTER (WHERE fs IS NOT NULL), 0)",
            "coalesce(max(longest_series) FILTER (WHERE fs IS NOT NULL), 0)",
            "coalesce(max(max_per_minute) FILTER (WHERE fs IS NOT NULL), 0)",
        ).first()
        (
            self.n_files,
            self.n_without_prn,
            self.n_rated,
            self.longest_series,
            max_per_minute,
        ) = stats
        self.minute_limit = 2 * 60 * max(settings.fs or 0, *SAMPLING_RATES)
        self.has_stuck_clock = max_per_minute > self.minute_limit
        self.samples = settings.tuned(select_named_samples(observations))
        rates = self.files.select("file_id", "fs", *band_column_names("threshold_"))
        with_rates = self.samples.join(
            broadcast_if_small(rates, self.n_files), "file_id"
        )
        self.rated = with_rates.where("fs IS NOT NULL")
        self.unrated = with_rates.where("fs IS NULL")

    def select(self, *columns: str) -> DataFrame:
        """Select columns for samples with a known rate, running only the required steps.

        In addition to the columns from `normalize`, the following are available per band:

        * `detrended_cph<band>`: the repaired, high-pass filtered phase, in radians;
        * `detrended_noclk_cph<band>`: the detrended phase minus the epoch's `clock_term`, scaled
          to the band's frequency;
        * `cycleslips_cph<band>`: whether the measured phase slipped at this sample;
        * `edgegap_mask_cph<band>`: whether the sample is near a series edge or a tracking gap;
        * `tec_cph1<band>`, `tec_rng1<band>`: slip-repaired carrier TEC and code TEC with band 1.
        """
        corrected_bands = detect_bands(columns, "detrended_noclk_cph")
        if not corrected_bands and "clock_term" not in columns:
            return self._in_series_order(columns)

        clock_bands = self.settings.clock_bands
        min_elevation = self.settings.clock_min_elevation
        clock_outputs = ["clock_term", *band_column_names("detrended_noclk_cph")]
        required_columns = [name for name in columns if name not in clock_outputs]
        required_columns += ["minbin", *clock.inputs(clock_bands + corrected_bands)]
        detrended = self._in_series_order(required_columns)
        with_clock_term = clock.with_clock(
            detrended, self.n_rated, clock_bands, min_elevation, self.has_stuck_clock
        )
        return clock.remove_clock(with_clock_term, corrected_bands).select(*columns)

    def with_unrated(self, rated: DataFrame) -> DataFrame:
        """Append samples with an unknown rate, filling missing values with null, flags with false."""
        unrated = self.unrated.select(
            *(c for c in rated.columns if c in self.unrated.columns)
        )
        return rated.unionByName(unrated, allowMissingColumns=True).fillna(False)

    def repair_steps(self, *steps: str) -> DataFrame:
        """Return the requested slip repair outputs per known-rate sample and tracked `band`.

        `phase` is in radians, with interpolated gaps flagged by `filled`. `repaired` is that phase
        with each `slip` removed. If a series has too many slips (`n_slips`), it is flagged as
        `given_up` and left unchanged.
        """
        prefixes = {step: f"{step}_" for step in ("has_phase", *steps)}
        wide_df = self.select(*SAMPLE_KEY, *band_column_names(*prefixes.values()))
        long_df = stack_bands(wide_df, SAMPLE_KEY, **prefixes)
        return long_df.where("has_phase").select(
            "file_id", "rec_no", "band", "prn", *steps
        )

    def clock(self) -> DataFrame:
        """Estimate the clock for every epoch with a sample; null for files with an unknown rate."""
        clock_bands = self.settings.clock_bands
        min_elevation = self.settings.clock_min_elevation
        detrended = self.select(*clock.inputs(clock_bands))
        known_rate_df = clock.clock_by_epoch(
            detrended, self.n_rated, clock_bands, min_elevation, self.has_stuck_clock
        )
        unknown_rate_df = self.unrated.selectExpr(
            "file_id", "datetime", "0L AS n_values"
        ).distinct()
        return known_rate_df.unionByName(unknown_rate_df, allowMissingColumns=True)

    def _implied_columns(self) -> dict[str, tuple[str, Column]]:
        """Map each column derivable from a single other column to its (source, expression)."""
        derived = {"minbin": ("datetime", floor_time("datetime", 60))}
        for band in BANDS:
            if (
                f"sig_{band}" not in self.observations.columns
                and not self.settings.frequency_plan
            ):
                derived[f"freq_{band}"] = ("prn", satellite_frequency("prn", band))
        return derived

    def _in_series_order(self, columns: Sequence[str]) -> DataFrame:
        # Spark cannot prune columns through a Python UDF, so pass it only the required ones.
        derived = {
            name: spec
            for name, spec in self._implied_columns().items()
            if name in columns
        }
        output_columns = [
            derived[name][0] if name in derived else name for name in columns
        ]
        settings = self.settings
        pipeline = PhasePipeline(
            output_columns,
            settings.cutoff_hz,
            settings.gap_seconds,
            settings.pad_seconds,
            settings.tec_slip_threshold,
        )
        samples = self.rated.withColumns(slant_tec_columns()).select(*pipeline.inputs)
        result = pipeline.run(
            samples, SERIES_BY_RECORD, self.longest_series, self.n_rated
        )
        result = result.withColumns({name: expr for name, (_, expr) in derived.items()})
        return result.select(*dict.fromkeys(columns))
