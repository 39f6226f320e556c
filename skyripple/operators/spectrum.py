"""Power-law fits to the spectrum of clock-corrected phase, as commercial receivers report them."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, pandas_udf

from skyripple.functions.gnss import BANDS, band_column_names
from skyripple.operators.observations import MINUTE_KEY, stack_bands
from skyripple.operators.phase import PhaseChain
from skyripple.operators.skew import prepare_lookup

# Length of the Welch segments, which overlap by 50%.
SEGMENT_SECONDS = 15
MIN_SEGMENTS = 3
# The fit band starts above the detrending filter's roll-off and ends before noise dominates.
FIT_BAND_HZ = (0.2, 3.0)

_FIT_COLUMNS = ["n_segments", "slope", "strength", "fit_r2"]


def _fit_power_law(phase: np.ndarray, fs: int, band_hz: tuple[float, float]) -> tuple:
    segment_length = SEGMENT_SECONDS * fs
    starts = np.arange(0, len(phase) - segment_length + 1, segment_length // 2)
    segments = phase[starts[:, None] + np.arange(segment_length)]
    segments = segments[~np.isnan(segments).any(axis=1)]
    if len(segments) < MIN_SEGMENTS:
        return len(segments), None, None, None

    taper = np.hanning(segment_length)
    spectra = np.fft.rfft((segments - segments.mean(axis=1, keepdims=True)) * taper)
    psd = 2 * np.mean(np.abs(spectra) ** 2, axis=0) / (fs * np.sum(taper**2))
    frequencies = np.fft.rfftfreq(segment_length, 1 / fs)
    in_band = (frequencies >= band_hz[0]) & (frequencies <= band_hz[1])
    if segments.std() < 1e-5 or not psd[in_band].all():
        return len(segments), None, None, None

    x = np.log10(frequencies[in_band])
    y = np.log10(psd[in_band])
    gradient, intercept = np.polyfit(x, y, 1)
    return len(segments), -gradient, 10**intercept, np.corrcoef(x, y)[0, 1] ** 2


def fit_phase_spectra(
    chain: PhaseChain, band_hz: tuple[float, float] = FIT_BAND_HZ
) -> DataFrame:
    """Fit S(f) = T * f^-p per file, satellite, minute and band with clock-corrected phase.

    `slope` is p, `strength` is T (the power spectral density at 1 Hz, in rad^2/Hz) and `fit_r2`
    is the goodness of fit. They are null if the minute has too few gap-free segments, or so many
    samples that the receiver clock must have been stuck. As with sigma-phi, `quality` is 1 near
    an edge or a gap.
    """

    @pandas_udf("n_segments int, slope double, strength double, fit_r2 double")
    def fit_power_law_udf(phases: pd.Series, sample_rates: pd.Series) -> pd.DataFrame:
        fits = [
            _fit_power_law(phase, fs, band_hz)
            for phase, fs in zip(phases, sample_rates)
        ]
        return pd.DataFrame(fits, columns=_FIT_COLUMNS)

    phase_columns_sql = ", ".join(band_column_names("detrended_noclk_cph"))
    input_columns = band_column_names("detrended_noclk_cph", "edgegap_mask_cph")
    samples = chain.select(*MINUTE_KEY, "fs", "rec_no", *input_columns)
    sample_expr = f"struct(rec_no, {phase_columns_sql})"
    if chain.has_stuck_clock:
        stuck_minutes = (
            chain.rated.groupBy(*MINUTE_KEY)
            .count()
            .where(f"count > {chain.minute_limit}")
        )
        samples = samples.join(prepare_lookup(stuck_minutes), MINUTE_KEY, "left")
        sample_expr = f"IF(count IS NULL, {sample_expr}, NULL)"
    minutes = samples.groupBy(*MINUTE_KEY, "fs").agg(
        expr(f"sort_array(collect_list({sample_expr})) AS samples"),
        *(expr(f"count(detrended_noclk_cph{band}) AS n_{band}") for band in BANDS),
        *(
            expr(f"max(int(edgegap_mask_cph{band})) AS quality_{band}")
            for band in BANDS
        ),
    )
    column_prefixes = {
        "n": "n_",
        "quality": "quality_",
        "phase": "samples.detrended_noclk_cph",
    }
    return (
        stack_bands(minutes, [*MINUTE_KEY, "fs"], **column_prefixes)
        .where("n > 0")
        .withColumn("fit", fit_power_law_udf("phase", "fs"))
        .select(*MINUTE_KEY, "band", "n", "quality", "fit.*")
    )
