"""Builders for small test tables and raw files. All data is synthetic."""

from __future__ import annotations

import io
import struct
import zipfile
from datetime import datetime, timedelta, timezone
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyripple.sources.tables import SCHEMAS
from skyripple.streaming.feeds import read_feed

NAN, INF = float("nan"), float("inf")
# The start of GPS week 2356.
WEEK = 2356
T0 = datetime(2025, 3, 2, tzinfo=timezone.utc)


def time_at(seconds=0.0, minutes=0):
    return T0 + timedelta(minutes=minutes, seconds=seconds)


def _to_arrow_table(schema, rows):
    spark_schema = StructType.fromDDL(SCHEMAS.get(schema, schema))
    return pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema))


def make_df(spark, schema, rows):
    """Create a DataFrame from dicts. `schema` is a table name or DDL; missing keys become null."""
    return spark.createDataFrame(_to_arrow_table(schema, rows))


def write_parquet(path, schema, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(schema, rows), path)


def collect_dicts(df, *order_by):
    """Collect a DataFrame as dicts with UTC timestamps, sorted by the given columns."""
    table = df.toArrow()
    return (
        table.sort_by([(name, "ascending") for name in order_by]) if order_by else table
    ).to_pylist()


def collect_column(df, name, *order_by):
    return [row[name] for row in collect_dicts(df, *order_by)]


def make_series(phases, svid=5, cons=0, fs=10, start=0.0, **fields):
    """Build one satellite's records from phases. Each field is a constant or a function of the index."""
    fields = {"elev": 45, "azim": 100, "snr1": 40} | fields
    return [
        {"datetime": time_at(start + n / fs), "cons": cons, "svid": svid, "cph1": phase}
        | {
            name: value(n) if callable(value) else value
            for name, value in fields.items()
        }
        for n, phase in enumerate(phases)
    ]


def make_noisy_phase(seed):
    """Generate up to 400 phases in cycles, with random noise, slips, dropouts and long gaps."""
    rng = np.random.default_rng(seed)
    n = rng.choice([rng.integers(1, 15), rng.integers(15, 400), 400])
    slips = rng.normal(0, 5, n) * (rng.random(n) < rng.choice([0, 0.05, 0.3]))
    steps = (
        50 + 0.004 * np.arange(n) + rng.normal(0, rng.choice([0.01, 0.1]), n) + slips
    )
    cycles = np.where(
        rng.random(n) < rng.choice([0, 0.02, 0.7]), NAN, 1e8 + np.cumsum(steps)
    )
    for start in rng.integers(-50, n, rng.integers(3)):
        cycles[max(start, 0) : max(start + rng.integers(150), 0)] = NAN
    return cycles


def make_recording(*satellites, file_id=1):
    """Build one file's observations, assigning `rec_no` in input order."""
    records = (record for satellite in satellites for record in satellite)
    return [
        record | {"file_id": file_id, "rec_no": n} for n, record in enumerate(records)
    ]


def make_track(values, name, sig="GPS_L1CA", seconds=None):
    """Build 20 Hz log lines for one signal, with `values` in the column `name`."""
    seconds = seconds or [n / 20 for n in range(len(values))]
    return [
        {
            "log_id": 1,
            "line_no": n,
            "datetime": time_at(second),
            "svid": "G01",
            "sig": sig,
            name: value,
        }
        for n, (second, value) in enumerate(zip(seconds, values))
    ]


def minute(file_id=1, n=0, prn="G01", **fields):
    """Build a minute-file row that defaults to a complete, low-scintillation minute at the zenith."""
    quiet_defaults = {
        "sig_phi_l1": 0.05,
        "n_samples": 1200,
        "cycleslips": 0,
        "s4": 0.05,
        "tau": 40.0,
    }
    key = {"file_id": file_id, "minbin": time_at(minutes=n), "prn": prn}
    return key | quiet_defaults | {"elev": 90.0, "azim": 0.0} | fields


def make_station(station_id, lat, lon, code="ABC", inclination=20.0):
    location = {"lat0": lat, "lon0": lon, "inclination": inclination}
    return {
        "station_id": station_id,
        "region": f"Site {station_id}",
        "code": code,
    } | location


def delivery(file_id, lat=10.0, lon=20.0, receiver="rx1", name=None, arrived=0):
    position = f"{abs(lon):.4f}{'W' if lon < 0 else 'E'}_{abs(lat):.4f}{'S' if lat < 0 else 'N'}"
    path = f"out/{receiver}/{name or f'log{file_id}'}_{position}_v325_lvl0.pq"
    return {"file_id": file_id, "path": path, "arrived_at": time_at(minutes=arrived)}


def v325_record(towe, svid=5, cons=0, elev=45, azim=100, cph1=1e8, week=WEEK):
    return struct.pack(
        "<if4Bb3xi9B3x6d3f4x",
        *(week, towe, 18, cons, 9, svid, elev, azim, 41, 42, 243, 1, 2, 3, 4, 5, 6),
        *(cph1, 8e7, 7e7, 2.1e7, 2.2e7, 0.0, -41.5, -8.25, 300.0),
    )


def v326_file(*records, week=WEEK):
    return bytes(56) + struct.pack("<i", week) + b"\xff" * 68 + b"".join(records)


def v326_record(towe, svid=5, cons=0, elev=45, azim=100, cph1=1e8):
    return struct.pack(
        "<f3Bbi6B6x4d2i",
        *(towe, cons, 9, svid, elev, azim, 41, 242, 1, 2, 3, 4),
        *(cph1, 8e7, 2.1e7, 2.2e7, 7, -8),
    )


def v324_line(towe, svid=5, cons=0, elev=45, azim=100, cph1="100000000.25"):
    measurements = f"41 42 {cph1} 1 8e7 1 21000000.5 4 22000000.5 4"
    return f"{WEEK} {towe} 18 {cons} {svid} {elev} {azim} {measurements}"


def make_zip(members):
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as writer:
        for name, content in members.items():
            writer.writestr(name, content)
    return archive.getvalue()


def corrupt_files(folder, pattern):
    """Deliberately corrupt stored files, so that a job which still reads them fails."""
    paths = list(Path(folder).glob(pattern))
    assert paths
    for path in paths:
        path.write_bytes(b"not Parquet any more")


def write_files(folder, files):
    for name, content in files.items():
        path = Path(folder, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    return str(folder)


class Inbox:
    """A streaming source directory named after its table, so SQL can query all rows written to it."""

    def __init__(self, spark, root, table):
        self.table = table
        self.folder = root / f"{table}.parquet"
        self.folder.mkdir()
        self.stream = read_feed(spark, str(self.folder), table)

    def receive(self, rows):
        write_parquet(
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
            self.table,
            rows,
        )
