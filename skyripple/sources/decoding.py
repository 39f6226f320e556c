"""Decode chunks of raw recordings into level-0 Arrow columns, for reading the archive in place.

Binary records are decoded only for the fields that the requested columns need. Text lines are
always validated in full, because a single malformed field invalidates the whole file.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyripple.functions.gnss import (
    CONSTELLATION_LETTERS,
    CONSTELLATION_NAMES,
    UNKNOWN_SVID,
)
from skyripple.functions.times import gps_micros
from skyripple.sources.layouts import BINARY_LAYOUTS, REQUIRED_TEXT_FIELDS, TEXT_FIELDS

_NUMBER_PATTERNS = {
    "int": r"[+-]?\d+",
    "double": r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?",
}
_SOURCE_FIELDS = {"datetime": ("week", "towe"), "prn": ("cons", "svid")}
_WRAP_MODULUS = {"elev": 256, "azim": 65536}


class BadContentError(Exception):
    """Raised when a recording is too short, blank or malformed."""


def _parse_text_fields(data: bytes) -> dict[str, pa.Array]:
    lines = pc.split_pattern_regex(
        pa.array([data.decode("latin-1") + "\n"]), r"\r?\n"
    ).flatten()
    lines = pc.utf8_ltrim(
        lines.filter(pc.match_substring_regex(lines, r"[^ \t-\r]")), " \t"
    )
    padding = " nan" * max(position for position, _ in TEXT_FIELDS.values())
    tokens = pc.split_pattern_regex(
        pc.binary_join_element_wise(lines, padding, ""), r"[ \t]+"
    )
    fields = {}
    for name, (position, sql_type) in TEXT_FIELDS.items():
        text = pc.list_element(tokens, position)
        pattern = _NUMBER_PATTERNS[sql_type] + (
            "" if name in REQUIRED_TEXT_FIELDS else "|nan"
        )
        if pc.match_substring_regex(text, f"^({pattern})$").false_count:
            raise BadContentError(name)
        digits = pc.if_else(pc.equal(text, "nan"), None, pc.utf8_ltrim(text, "+"))
        try:
            fields[name] = digits.cast(
                pa.int32() if sql_type == "int" else pa.float64()
            )
        except pa.ArrowInvalid as overflow_error:
            raise BadContentError(name) from overflow_error
    return fields


def _nullify_non_finite(values: pa.Array) -> pa.Array:
    return pc.if_else(pc.is_finite(values), values, None)


def decode_raw_fields(
    chunks: Iterable[dict], version: str, columns: Iterable[str]
) -> Iterator[pa.Table]:
    """Yield one table per chunk with `rec_no` and the raw fields that `columns` require.

    For a text file, `chunks` must cover the whole file.
    """
    required = {"svid"}.union(*(_SOURCE_FIELDS.get(name, [name]) for name in columns))
    layout, n_lines = BINARY_LAYOUTS.get(version), 0
    for chunk in chunks:
        if layout is None:
            fields = _parse_text_fields(chunk["data"])
            yield pa.table(
                fields | {"rec_no": n_lines + np.arange(len(fields["svid"]))}
            )
            n_lines += len(fields["svid"])
        elif len(chunk["header"]) < layout.min_bytes:
            raise BadContentError("header")
        else:
            yield pa.table(
                layout.decode(chunk["header"], chunk["data"], chunk["offset"], required)
            )
    if layout is None and not n_lines:
        raise BadContentError("blank")


def _format_satellite_names(cons: pa.Array, svid: pa.Array) -> pa.Array:
    letters = pa.array(
        CONSTELLATION_LETTERS[name] for name in CONSTELLATION_NAMES.values()
    )
    prefix = letters.take(
        pc.index_in(cons, pa.array(list(CONSTELLATION_NAMES), cons.type))
    )
    return pc.binary_join_element_wise(
        prefix, pc.ascii_lpad(svid.cast(pa.string()), 2, "0"), ""
    )


def to_level0(
    fields: pa.Table, file_metadata: Mapping[str, object], schema: pa.Schema
) -> pa.Table:
    """Drop unknown satellites and convert to `schema`, which may include file-level columns."""
    fields = fields.filter(pc.not_equal(fields["svid"], UNKNOWN_SVID))

    def build_column(name: str, dtype: pa.DataType) -> pa.Array:
        if name in file_metadata or name not in (*fields.column_names, *_SOURCE_FIELDS):
            return pa.repeat(pa.scalar(file_metadata.get(name), dtype), len(fields))
        if name == "datetime":
            return pa.array(
                gps_micros(fields["week"].to_numpy(), fields["towe"].to_numpy())
            )
        if name == "prn":
            return _format_satellite_names(fields["cons"], fields["svid"])
        if name in _WRAP_MODULUS:
            return pc.bit_wise_and(fields[name], _WRAP_MODULUS[name] - 1)
        return (
            _nullify_non_finite(fields[name])
            if pa.types.is_floating(dtype)
            else fields[name]
        )

    return pa.table(
        [build_column(f.name, f.type).cast(f.type) for f in schema], schema=schema
    )
