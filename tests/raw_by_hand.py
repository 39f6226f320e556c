"""Slow, pure-Python reference reader for raw recordings, used to verify the distributed reader."""

from __future__ import annotations

import io
import math
import re
import struct
import zipfile
import zlib
from datetime import datetime, timedelta, timezone
from fractions import Fraction

V325_FIELDS = """week towe leap cons sats svid elev azim snr1 snr2 snr3 pst1 pst2 pst3 rst1 rst2 rst3
    cph1 cph2 cph3 rng1 rng2 rng3 lon lat hei""".split()
V326_FIELDS = """towe cons sats svid elev azim snr1 snr2 pst1 pst2 rst1 rst2
    cph1 cph2 rng1 rng2 lck1 lck2""".split()
V324_FIELDS = (
    "week towe - cons svid elev azim snr1 snr2 cph1 - cph2 - rng1 - rng2".split()
)
LEVEL0_FIELDS = (
    """cons svid elev azim snr1 snr2 snr3 cph1 cph2 cph3 rng1 rng2 rng3 leap pst3 rst3
    lon lat hei""".split()
)


def _parse_text_field(name, token):
    if token == "nan" and name not in ("week", "towe", "svid", "elev", "azim"):
        return None
    if not re.fullmatch(r"[-+.eE0-9]+", token):
        raise ValueError(token)
    if name[:3] in ("tow", "cph", "rng"):
        return float(token)
    if not -(2**31) <= int(token) < 2**31:
        raise ValueError(f"{token} is no 32-bit integer")
    return int(token)


def _parse_text_records(data):
    lines = [
        line.split() for line in data.decode("latin-1").split("\n") if line.strip()
    ]
    if not lines:
        raise ValueError("no lines")
    fields = (zip(V324_FIELDS, line + ["nan"] * len(V324_FIELDS)) for line in lines)
    return [
        {name: _parse_text_field(name, token) for name, token in line if name != "-"}
        for line in fields
    ]


def _parse_binary_records(data, struct_format, field_names, **constant_fields):
    tail_bytes = len(data) % struct.calcsize(struct_format)
    records = struct.iter_unpack(struct_format, data[: len(data) - tail_bytes])
    cleaned = (
        [value if math.isfinite(value) else None for value in record]
        for record in records
    )
    return [
        constant_fields | dict(zip(field_names, record)) for record in cleaned
    ], tail_bytes


def _decode(path, version, data):
    if version is None:
        return "no_version", None, None
    if not path.endswith((".bin", ".bin.zip")):
        return "bad_suffix", None, None
    if path.endswith(".zip"):
        try:
            archive = zipfile.ZipFile(io.BytesIO(data))
            members = {name: archive.read(name) for name in archive.namelist()}
        except (zipfile.BadZipFile, zlib.error):
            return "bad_archive", None, None
        data = members.get(path.split("/")[-1][:-4])
        if data is None:
            return "no_member", None, None
    try:
        if version == "v324":
            return "ok", _parse_text_records(data), 0
        if version == "v325":
            return "ok", *_parse_binary_records(
                data, "<if4Bb3xi9B3x6d3f4x", V325_FIELDS
            )
        if version == "v326":
            (week,) = struct.unpack_from("<i", data, 56)
            return "ok", *_parse_binary_records(
                data[128:], "<f3Bbi6B6x4d2i", V326_FIELDS, week=week
            )
    except (ValueError, struct.error):
        return "bad_content", None, None
    return "bad_version", None, None


def read_upload(file_id, path, content):
    """Decode a file and return its status dict and its records."""
    version_match = re.search("_(v[0-9]+)", path)
    version = version_match and version_match[1]
    status, records, tail_bytes = _decode(path, version, content)
    file_status = {
        "file_id": file_id,
        "path": path,
        "version": version,
        "status": status,
    }
    file_status |= {
        "n_records": None if records is None else len(records),
        "tail_bytes": tail_bytes,
    }
    return file_status, [
        {"file_id": file_id, "rec_no": n} | r for n, r in enumerate(records or [])
    ]


def level0_rows(file_status, records, wrap=True):
    """Convert one file's records to level-0 rows."""
    rows = []
    for record in (record for record in records if record["svid"] != 255):
        timestamp = None
        if record["towe"] is not None:
            micros = math.floor(Fraction(record["towe"]) * 10**6 + Fraction(1, 2))
            since_gps_epoch = timedelta(weeks=record["week"], microseconds=micros)
            timestamp = datetime(1980, 1, 6, tzinfo=timezone.utc) + since_gps_epoch
        row = {name: record[name] for name in ("file_id", "rec_no")}
        row |= {"version": file_status["version"], "datetime": timestamp}
        row |= {name: record.get(name) for name in LEVEL0_FIELDS}
        rows.append(
            row | {"elev": row["elev"] % 256, "azim": row["azim"] % 65536}
            if wrap
            else row
        )
    return rows


def level0_table(uploads):
    """Return level-0 rows for all (file status, records) pairs, skipping zips of valid files."""
    valid_paths = {
        file_status["path"]
        for file_status, _ in uploads
        if file_status["status"] == "ok"
    }
    duplicate_zip_paths = {f"{path}.zip" for path in valid_paths}
    deduplicated = (
        upload for upload in uploads if upload[0]["path"] not in duplicate_zip_paths
    )
    return [row for upload in deduplicated for row in level0_rows(*upload)]
