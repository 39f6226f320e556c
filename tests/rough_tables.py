"""Copies of the sample tables with synthetic dirty data, far more than a real network produces."""

from __future__ import annotations

import random
from datetime import timedelta

import pyarrow.parquet as pq

from tests.builders import INF, NAN, write_parquet

_MISSING_VALUES = [None, NAN, INF, -INF]
_EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "nan",
    "Infinity",
    "1d",
    "0x1p3",
    "1e999",
    "-0.0",
    "+.5",
    "5.",
    " 1e-1 ",
]
# For each table, the columns to corrupt and the values to inject into them.
_DIRTY_VALUES = {
    "observations": {
        "cons": [None, -1, 1, 5, 6, 2**31 - 1],
        "svid": [0, 255, 1000],
        "elev": [0, 20, 90, 91, 255],
        **dict.fromkeys(["snr1", "snr2", "snr3"], [None, 0, 1, 255, -3]),
        **dict.fromkeys(["cph1", "cph2", "cph3"], [*_MISSING_VALUES, 0.0, -0.0, -5.0]),
        **dict.fromkeys(
            ["rng1", "rng2", "rng3", "lat", "lon"], [*_MISSING_VALUES, 0.0]
        ),
    },
    "legacy_minutes": {
        **dict.fromkeys(
            ["s4", "sig_phi_l1", "tau"], [*_MISSING_VALUES, 0.0, 0.2, -1.0, 1e12]
        ),
        "elev": [*_MISSING_VALUES, 0.0, 20.0, 30.0, 90.0, 90.5, -91.0],
        "azim": [*_MISSING_VALUES, 0.0, 360.0, -1.0, 65535.0],
        **dict.fromkeys(["n_samples", "cycleslips"], [None, 0, 10, 590, 1190]),
    },
    "ref_minutes": {
        "prn": [None, "", "g01", "C38 "],
        **dict.fromkeys(["phi60_1", "phi60_2"], _EDGE_CASE_STRINGS),
        **dict.fromkeys(
            ["elevation", "azimuth", "s4l1", "total_s4_1"], [*_MISSING_VALUES, 30.0]
        ),
    },
    "signal_obs": {
        "svid": [None, "", "g01", "G01"],
        "sig": [None, "", "gps_l1ca", "GPS_L1CA", "L1L5", "GPS_L2C "],
        **dict.fromkeys(["pr", "phase", "snr"], [*_MISSING_VALUES, 0.0]),
    },
    "archive_listing": {
        "path": [
            "",
            "raw/.bin",
            "raw//_v325.bin.zip",
            "out/_lvl0.pq",
            "out/é_lvl0/a_LVL0.PQ",
        ],
        "size_bytes": [None, 0, -1],
    },
    "ismr_lines": {
        "line": ["", ",,,", "2348,60,5", "2348.0,6e1,+5,,1d,,,1,2", '2348,60,5,",1,2']
    },
    "stations": {"code": [None, ""], "inclination": [*_MISSING_VALUES, 90.0, 0.0]},
    "recordings": {},
}


def write_dirty_tables(
    data_dir: str, output_dir, dirty_fraction: float = 0.02, seed: int = 0
) -> str:
    """Write shuffled tables with `dirty_fraction` of values corrupted and some rows duplicated."""
    rng = random.Random(seed)
    for table, dirty_values in _DIRTY_VALUES.items():
        rows = pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
        if table == "legacy_minutes":
            rows = list(
                {(r["file_id"], r["minbin"], r["prn"]): r for r in rows}.values()
            )
        for row in rows:
            row |= {
                c: rng.choice(values)
                for c, values in dirty_values.items()
                if rng.random() < dirty_fraction
            }
            if "datetime" in row and rng.random() < dirty_fraction / 10:
                row["datetime"] += timedelta(
                    seconds=rng.choice([-200, -0.1, 1e-6, 2, 200])
                )
        if table in ("legacy_minutes", "ref_minutes", "archive_listing"):
            rows += rng.choices(rows, k=len(rows) // 10) + rows[:1] * (len(rows) // 2)
        rng.shuffle(rows)
        write_parquet(f"{output_dir}/{table}.parquet", table, rows)
    return str(output_dir)
