"""Record layouts of the receivers' three raw formats."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass

import numpy as np

# Spark has no unsigned types, so single-byte integers are widened to 16 bits.
_WIDENED_TYPES = {"u1": "i2", "i1": "i2"}
_SQL_TYPES = {"i2": "smallint", "i4": "int", "f4": "float", "f8": "double"}


@dataclass(frozen=True)
class BinaryLayout:
    """A fixed-size little-endian record layout; `fields` maps name to (dtype, byte offset)."""

    record_bytes: int
    fields: Mapping[str, tuple[str, int]]
    header_bytes: int = 0
    # Header offset of the 32-bit GPS week, for formats whose records do not include it.
    week_offset: int | None = None

    @property
    def min_bytes(self) -> int:
        """Minimum file size required for decoding."""
        return 0 if self.week_offset is None else self.week_offset + 4

    @property
    def columns(self) -> dict[str, str]:
        """SQL type of each field returned by `decode`."""
        dtypes = {"week": "i4"} | {
            name: dtype for name, (dtype, _) in self.fields.items()
        }
        return {
            name: _SQL_TYPES[_WIDENED_TYPES.get(dtype, dtype)]
            for name, dtype in dtypes.items()
        }

    def decode(
        self,
        header: bytes,
        data: bytes,
        offset: int,
        field_names: Collection[str] | None = None,
    ) -> dict[str, np.ndarray]:
        """Decode `rec_no` and `field_names` for complete records in `data`, read at `offset`."""
        record_dtype = np.dtype(
            {
                "names": list(self.fields),
                "formats": [f"<{dtype}" for dtype, _ in self.fields.values()],
                "offsets": [field_offset for _, field_offset in self.fields.values()],
                "itemsize": self.record_bytes,
            }
        )
        body = memoryview(data)[max(0, self.header_bytes - offset) :]
        records = np.frombuffer(
            body, record_dtype, count=len(body) // self.record_bytes
        )
        first_rec_no = max(0, offset - self.header_bytes) // self.record_bytes
        columns = {"rec_no": first_rec_no + np.arange(len(records))}
        if self.week_offset is not None:
            columns["week"] = np.frombuffer(header, "<i4", 1, self.week_offset).repeat(
                len(records)
            )
        for name, (dtype, _) in self.fields.items():
            if field_names is None or name in field_names:
                columns[name] = records[name].astype(_WIDENED_TYPES.get(dtype, dtype))
        return columns


BINARY_LAYOUTS = {
    "v325": BinaryLayout(
        record_bytes=96,
        fields={
            "week": ("i4", 0),
            "towe": ("f4", 4),
            "leap": ("u1", 8),
            "cons": ("u1", 9),
            "sats": ("u1", 10),
            "svid": ("u1", 11),
            "elev": ("i1", 12),
            "azim": ("i4", 16),
            "snr1": ("u1", 20),
            "snr2": ("u1", 21),
            "snr3": ("u1", 22),
            "pst1": ("u1", 23),
            "pst2": ("u1", 24),
            "pst3": ("u1", 25),
            "rst1": ("u1", 26),
            "rst2": ("u1", 27),
            "rst3": ("u1", 28),
            "cph1": ("f8", 32),
            "cph2": ("f8", 40),
            "cph3": ("f8", 48),
            "rng1": ("f8", 56),
            "rng2": ("f8", 64),
            "rng3": ("f8", 72),
            "lon": ("f4", 80),
            "lat": ("f4", 84),
            "hei": ("f4", 88),
        },
    ),
    "v326": BinaryLayout(
        record_bytes=64,
        header_bytes=128,
        week_offset=56,
        fields={
            "towe": ("f4", 0),
            "cons": ("u1", 4),
            "sats": ("u1", 5),
            "svid": ("u1", 6),
            "elev": ("i1", 7),
            "azim": ("i4", 8),
            "snr1": ("u1", 12),
            "snr2": ("u1", 13),
            "pst1": ("u1", 14),
            "pst2": ("u1", 15),
            "rst1": ("u1", 16),
            "rst2": ("u1", 17),
            "cph1": ("f8", 24),
            "cph2": ("f8", 32),
            "rng1": ("f8", 40),
            "rng2": ("f8", 48),
            "lck1": ("i4", 56),
            "lck2": ("i4", 60),
        },
    ),
}

TEXT_VERSION = "v324"
# Token position and SQL type of each field read from the text format.
TEXT_FIELDS = {
    "week": (0, "int"),
    "towe": (1, "double"),
    "cons": (3, "int"),
    "svid": (4, "int"),
    "elev": (5, "int"),
    "azim": (6, "int"),
    "snr1": (7, "int"),
    "snr2": (8, "int"),
    "cph1": (9, "double"),
    "cph2": (11, "double"),
    "rng1": (13, "double"),
    "rng2": (15, "double"),
}
# All other fields may be `nan` or missing from a short line.
REQUIRED_TEXT_FIELDS = ("week", "towe", "svid", "elev", "azim")

VERSIONS = (TEXT_VERSION, *BINARY_LAYOUTS)
