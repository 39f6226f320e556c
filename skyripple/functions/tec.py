"""Dual-frequency total electron content (TEC), in electrons per square metre."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

SPEED_OF_LIGHT = 299_792_458
# Electrons per square metre in one TEC unit.
TEC_UNIT = 1e16
# The low-cost receivers measure TEC by pairing band 1 with each of these bands.
TEC_BANDS = (2, 3)


def _mhz_to_hz(mhz: str) -> str:
    return f"({mhz} * 1e6)"


def _tec_conversion_factor(mhz_1: str, mhz_2: str) -> str:
    f1_squared, f2_squared = (
        f"({_mhz_to_hz(mhz)} * {_mhz_to_hz(mhz)})" for mhz in (mhz_1, mhz_2)
    )
    return f"try_divide({f1_squared} * {f2_squared}, 40.3D * ({f1_squared} - {f2_squared}))"


def carrier_tec(cycles_1: str, cycles_2: str, mhz_1: str, mhz_2: str) -> Column:
    """Compute TEC from two carrier phases in cycles (precise, with an unknown constant offset)."""
    delay = f"({cycles_1}) / {_mhz_to_hz(mhz_1)} - ({cycles_2}) / {_mhz_to_hz(mhz_2)}"
    return expr(
        f"{_tec_conversion_factor(mhz_1, mhz_2)} * {SPEED_OF_LIGHT} * ({delay})"
    )


def phase_tec(radians_1: str, radians_2: str, mhz_1: str, mhz_2: str) -> Column:
    """Compute `carrier_tec` from phases in radians."""
    return carrier_tec(
        f"({radians_1}) / (2 * pi())", f"({radians_2}) / (2 * pi())", mhz_1, mhz_2
    )


def code_tec(metres_1: str, metres_2: str, mhz_1: str, mhz_2: str) -> Column:
    """Compute TEC from two pseudoranges (absolute up to hardware biases, but noisy)."""
    return expr(
        f"{_tec_conversion_factor(mhz_1, mhz_2)} * (({metres_2}) - ({metres_1}))"
    )


def code_tec_columns() -> dict[str, Column]:
    """Return the per-sample code TEC columns `tec_rng12` and `tec_rng13`."""
    return {
        f"tec_rng1{b}": code_tec("rng1", f"rng{b}", "freq_1", f"freq_{b}")
        for b in TEC_BANDS
    }


def slant_tec_columns() -> dict[str, Column]:
    """Return per-sample `tec_cph12` and `tec_cph13`, before cycle slip repair, plus code TEC."""
    return {
        f"tec_cph1{b}": carrier_tec("cph1", f"cph{b}", "freq_1", f"freq_{b}")
        for b in TEC_BANDS
    } | code_tec_columns()


def fluctuation_tec_columns() -> dict[str, Column]:
    """Return `tec12` and `tec13`: TEC from detrended phases, where the receiver clock cancels."""
    return {
        f"tec1{b}": phase_tec(
            "detrended_cph1", f"detrended_cph{b}", "freq_1", f"freq_{b}"
        )
        for b in TEC_BANDS
    }
