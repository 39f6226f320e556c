"""Lookups for constellation, satellite and signal names, and for signal frequencies."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, substring

from skyripple.functions.values import lookup

BANDS = (1, 2, 3)
L1_MHZ = 1575.42
# Sentinel SVID that a receiver logs before it has identified the satellite.
UNKNOWN_SVID = 255

# Constellation codes of the low-cost receivers.
CONSTELLATION_NAMES = {0: "GPS", 1: "SBS", 2: "GAL", 3: "BDS", 6: "GLO"}

# RINEX system letters by constellation name.
CONSTELLATION_LETTERS = {
    "GPS": "G",
    "SBS": "S",
    "SBAS": "S",
    "GAL": "E",
    "BDS": "C",
    "GLO": "R",
    "QZSS": "J",
    "IRNSS": "I",
}

# The signals that the low-cost receivers track on bands 1, 2 and 3.
BAND_SIGNALS = {
    "GPS": ("GPS_L1CA", "GPS_L2C", "GPS_L5"),
    "GAL": ("GAL_L1BC", "GAL_E5a", "GAL_E5b"),
    "BDS": ("BDS_B1I", "BDS_B2I", "BDS_B3I"),
    "GLO": ("GLO_L1CA", "GLO_L2C", "GLO_L3"),
    "QZSS": ("QZS_L1CA", "QZS_L2C", "QZS_L5"),
}

# Centre frequency in MHz and receiver slot of each signal. GLONASS uses its channel-0 frequency.
SIGNALS = {
    "GPS_L1CA": (1575.42, 1),
    "GPS_L1P": (1575.42, 4),
    "GPS_L2C": (1227.60, 2),
    "GPS_L2PY": (1227.60, 4),
    "GPS_L5": (1176.45, 3),
    "GEO_L1": (1575.42, 1),
    "GEO_L5": (1176.45, 2),
    "SBAS_L5": (1176.45, 2),
    "GAL_L1BC": (1575.42, 1),
    "GAL_E1": (1575.42, 1),
    "GAL_E5": (1191.795, 4),
    "GAL_E5a": (1176.45, 2),
    "GAL_E5b": (1207.14, 3),
    "GAL_E6BC": (1278.75, 4),
    "BDS_B1I": (1561.098, 1),
    "BDS_B2I": (1207.14, 2),
    "BDS_B3I": (1268.52, 3),
    "GLO_L1CA": (1602.0, 1),
    "GLO_L1P": (1602.0, 4),
    "GLO_L2C": (1246.60, 2),
    "GLO_L2CA": (1246.60, 2),
    "GLO_L2P": (1246.60, 4),
    "GLO_L3": (1202.025, 4),
    "QZS_L1CA": (1575.42, 1),
    "QZS_L2C": (1227.60, 2),
    "QZS_L5": (1176.45, 3),
    "IRNSS_L5": (1176.45, 1),
}

# SVID ranges in the commercial receivers' minute logs, as (first, last, letter, offset).
LOG_SVID_RANGES = (
    (1, 37, "G", 0),
    (38, 61, "R", 37),
    (63, 68, "R", 38),
    (71, 106, "E", 70),
    (120, 140, "S", 100),
    (141, 180, "C", 140),
    (181, 187, "J", 180),
    (198, 215, "J", 157),
    (223, 245, "J", 180),
)


def constellation_name(code: str) -> Column:
    """Map a constellation code to its name; null for unknown codes."""
    return lookup(code, CONSTELLATION_NAMES)


def _lookup_by_constellation(
    constellation: str, by_name: Mapping, is_code: bool
) -> Column:
    by_code = {code: by_name.get(name) for code, name in CONSTELLATION_NAMES.items()}
    return lookup(constellation, by_code if is_code else by_name)


def satellite_name(constellation: str, svid: str, is_code: bool = False) -> Column:
    """Build a satellite name from the system letter and zero-padded SVID, such as G05 or S133.

    Here and below, `constellation` holds a name, or a numeric code if `is_code` is set.
    """
    letter = _lookup_by_constellation(constellation, CONSTELLATION_LETTERS, is_code)
    number = expr(f"concat(IF({svid} >= 0 AND {svid} < 10, '0', ''), int({svid}))")
    return concat(letter, number)


def logged_satellite_name(svid: str) -> Column:
    """Map a commercial receiver's SVID to a satellite name; null if it is unassigned."""
    names = {
        number: f"{letter}{number - offset:02}"
        for first, last, letter, offset in LOG_SVID_RANGES
        for number in range(first, last + 1)
    }
    return lookup(svid, names)


def system_letter(prn: str) -> Column:
    """Extract the constellation letter from a satellite name."""
    return substring(prn, 1, 1)


def band_signal(constellation: str, band: int, is_code: bool = False) -> Column:
    """Look up the signal that a low-cost receiver tracks for a constellation and band."""
    signals = {name: sigs[band - 1] for name, sigs in BAND_SIGNALS.items()}
    return _lookup_by_constellation(constellation, signals, is_code)


def band_frequency(constellation: str, band: int, is_code: bool = False) -> Column:
    """Look up the frequency of `band_signal` in MHz."""
    frequencies = {
        name: SIGNALS[sigs[band - 1]][0] for name, sigs in BAND_SIGNALS.items()
    }
    return _lookup_by_constellation(constellation, frequencies, is_code)


def satellite_frequency(prn: str, band: int) -> Column:
    """Look up `band_frequency` by satellite name."""
    by_letter = {
        ord(CONSTELLATION_LETTERS[name]): SIGNALS[sigs[band - 1]][0]
        for name, sigs in BAND_SIGNALS.items()
    }
    return lookup(f"ascii({prn})", by_letter)


def signal_frequency(signal: str) -> Column:
    """Look up a signal's frequency in MHz; null for unknown signal names."""
    return lookup(signal, {name: mhz for name, (mhz, _) in SIGNALS.items()})


def signal_slot(signal: str) -> Column:
    """Look up a signal's receiver slot (1 to 4); null for unknown signal names."""
    return lookup(signal, {name: slot for name, (_, slot) in SIGNALS.items()})


def band_column_names(*prefixes: str, bands: tuple[int, ...] = BANDS) -> list[str]:
    """Return a column name for each prefix and band, e.g. snr1, snr2, snr3 for "snr"."""
    return [f"{prefix}{band}" for prefix in prefixes for band in bands]


def detect_bands(columns: Collection[str], *prefixes: str) -> tuple[int, ...]:
    """Return the bands that appear in `columns` with any of the given prefixes."""
    return tuple(
        band
        for band in BANDS
        if any(f"{prefix}{band}" in columns for prefix in prefixes)
    )
