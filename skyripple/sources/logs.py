"""Readers for the commercial receivers' CSV logs: minute logs (ISMR) and 20 Hz signal logs.

Every field is read as a string and cast afterwards, so that a malformed field nulls one value
rather than the whole line, and so that `nan` or `1d` are never parsed as numbers.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr, from_csv, when
from pyspark.sql.types import StructType

from skyripple.functions.gnss import logged_satellite_name
from skyripple.functions.indices import s4_from_total
from skyripple.functions.times import gps_time
from skyripple.functions.values import to_number, to_bigint
from skyripple.operators.skew import prepare_lookup
from skyripple.session import checkpoint
from skyripple.sources.pieces import read_text_chunks

_CSV_OPTIONS = {"quote": "", "mode": "PERMISSIVE", "maxColumns": "1000000"}

# The 62 fields of the ISMR format, in order, for signals 1 to 3.
_MINUTE_FIELDS = """
    wn tow svid rx_state azimuth elevation
    cn0_1 total_s4_1 s4_correction_1 phi01_1 phi03_1 phi10_1 phi30_1 phi60_1 ccd_mean_1 ccd_sigma_1
    tec_45s dtec_45s tec_30s dtec_30s tec_15s dtec_15s tec_0s dtec_0s
    lock_time_1 converter_version tec_lock_time tec_cn0 si_1 si_numerator_1 slope_1
    cn0_2 total_s4_2 s4_correction_2 phi01_2 phi03_2 phi10_2 phi30_2 phi60_2 ccd_mean_2 ccd_sigma_2
    lock_time_2 si_2 si_numerator_2 slope_2
    cn0_3 total_s4_3 s4_correction_3 phi01_3 phi03_3 phi10_3 phi30_3 phi60_3 ccd_mean_3 ccd_sigma_3
    lock_time_3 si_3 si_numerator_3 slope_3
    strength_1 strength_2 strength_3"""
_SIGNAL_FIELDS = "tow wn svid sig antenna pr phase doppler snr lock_time"


@dataclass(frozen=True)
class LogFormat:
    """Parsing configuration for one log type."""

    kind: str
    # File name suffix for this log type.
    ending: str
    header_lines: int
    fields: tuple[str, ...]
    # Converts string fields to the columns of `schema`, plus a rejection `reason` for bad lines.
    convert: Callable[[DataFrame], DataFrame]
    schema: str

    @property
    def field_schema(self) -> str:
        """The CSV schema in DDL format, with every field typed as a string."""
        return ", ".join(f"{name} string" for name in self.fields)


def _first_missing_field(*names: str) -> Column:
    cases = " ".join(f"WHEN {name} IS NULL THEN 'bad_{name}'" for name in names)
    return expr(f"CASE {cases} END")


def _convert_minutes(fields: DataFrame) -> DataFrame:
    signals = (1, 2, 3)
    numeric_cols = ["tow", "elevation", "azimuth", "phi60_1", "phi60_2"]
    numeric_cols += [
        f"{prefix}_{n}" for prefix in ("total_s4", "s4_correction") for n in signals
    ]
    parsed = {name: to_number(name) for name in numeric_cols}
    parsed |= {name: to_bigint(name) for name in ("wn", "svid")}
    derived = {
        f"s4l{n}": s4_from_total(f"total_s4_{n}", f"s4_correction_{n}") for n in signals
    }
    derived |= {
        # The receiver timestamps each minute by its end time; the network uses the start time.
        "datetime": gps_time("wn", "tow - 60"),
        "prn": logged_satellite_name("svid"),
        "reason": _first_missing_field("wn", "tow", "svid"),
    }
    return fields.withColumns(parsed).withColumns(derived)


def _convert_signals(fields: DataFrame) -> DataFrame:
    parsed = {name: to_number(name) for name in ("tow", "pr", "phase", "snr")}
    reason = _first_missing_field("tow", "wn")
    return fields.withColumns(parsed | {"wn": to_bigint("wn")}).withColumns(
        {
            "datetime": gps_time("wn", "tow"),
            "wn": expr("try_cast(wn AS INT)"),
            "reason": reason,
        }
    )


MINUTE_LOG = LogFormat(
    kind="ismr",
    ending=".ismr",
    header_lines=0,
    fields=tuple(_MINUTE_FIELDS.split()),
    convert=_convert_minutes,
    schema="""
        log_id bigint, line_no bigint, station_id bigint, datetime timestamp, prn string,
        elevation double, azimuth double, phi60_1 double, phi60_2 double, total_s4_1 double,
        s4l1 double, s4l2 double, s4l3 double""",
)
SIGNAL_LOG = LogFormat(
    kind="signal",
    ending=".csv",
    header_lines=2,
    fields=tuple(_SIGNAL_FIELDS.split()),
    convert=_convert_signals,
    schema="""
        log_id bigint, line_no bigint, datetime timestamp, wn int, tow double, svid string,
        sig string, pr double, phase double, snr double""",
)
LOG_FORMATS = (MINUTE_LOG, SIGNAL_LOG)


def split_lines(lines_df: DataFrame, log_format: LogFormat) -> DataFrame:
    """Replace the `line` column with the format's CSV fields. Missing fields are null."""
    fields = from_csv("line", log_format.field_schema, _CSV_OPTIONS)
    # Wrap the parse in `explode` so it runs once per line, however many filters use its fields.
    return (
        lines_df.withColumn("line", explode(array(fields)))
        .select("*", "line.*")
        .drop("line")
    )


def read_logs(files_df: DataFrame, log_format: LogFormat) -> DataFrame:
    """Parse every log line into the format's schema, with a rejection `reason` for bad lines.

    `files_df` is the output of `find_files` plus `log_id` and `station_id`. Each line is read and
    parsed once. Large logs are read in parallel chunks, so lines are numbered within their chunk
    and then offset by the line count of the preceding chunks.
    """
    lines_expr = r"split(regexp_replace(string(data), r'\r?\n\z', ''), r'\r?\n')"
    lines_df = read_text_chunks(files_df).selectExpr(
        "log_id", "station_id", "offset", f"posexplode({lines_expr}) AS (line_no, line)"
    )
    columns = StructType.fromDDL(log_format.schema).names
    parsed_df = log_format.convert(split_lines(lines_df, log_format))
    parsed_df = checkpoint(parsed_df.select(*columns, "offset", "reason"))
    lines_before = expr("sum(count) OVER (PARTITION BY log_id ORDER BY offset) - count")
    offsets_df = (
        parsed_df.groupBy("log_id", "offset")
        .count()
        .withColumn("lines_before", lines_before)
    )
    is_header = col("line_no") < log_format.header_lines
    return (
        parsed_df.join(prepare_lookup(offsets_df), ["log_id", "offset"])
        .withColumn("line_no", expr("lines_before + line_no"))
        .select(
            *columns, when(is_header, "header").otherwise(col("reason")).alias("reason")
        )
    )
