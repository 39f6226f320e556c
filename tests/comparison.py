"""Helpers for comparing query results with their reference SQL."""

from __future__ import annotations

import re
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

# Rounding differs between two correct implementations wherever phases near 1e9 are summed or
# filtered. These are the absolute tolerances for such columns, on top of a relative 1e-6.
FILTERED_COLUMNS = {
    r"detrended.*|dphi|ref_phase|raw|repaired|.*sigma_phi_\d|sigma_new|sigphi_1|sig_phi_l1": 1e-3,
    r"median_abs_phase": 1e-3,
    r"clock_term|r2|tec|vtec|roti|max_abs_rate|max_value|rmse.*|slope|intercept": 1e-6,
    r"s4|(mean_|max_)?s4_\d|s4_corrected_\d": 1e-7,
    r"tec1\d": 2e13,
    r"tec_(cph|rng)1\d": 1e11,
    r"ptec": 0.05,
}


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return pa.table(connection.sql(statement))


def _get_tolerance(column: str, stddev_pattern: str) -> dict[str, float]:
    if re.fullmatch(stddev_pattern, column):
        return {"rtol": 1e-10, "atol": 1e-7}
    for pattern, atol in FILTERED_COLUMNS.items():
        if re.fullmatch(pattern, column):
            return {"rtol": 1e-6, "atol": atol}
    return {"rtol": 1e-10, "atol": 1e-9}


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _type_family(data_type: pa.DataType) -> str:
    """Return a type's family, ignoring width and time zone. DuckDB sums integers as zero-scale decimals."""
    if pa.types.is_decimal(data_type):
        return "floating" if data_type.scale else "integer"
    if pa.types.is_integer(data_type):
        return "integer"
    return (
        "floating"
        if pa.types.is_floating(data_type)
        else str(data_type).partition("[")[0]
    )


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, stddev_pattern: str = ""
) -> None:
    """Assert equal columns, type families and rows, ignoring row order and floating-point rounding.

    Columns matching `stddev_pattern` hold standard deviations of ranges, which have a precision of 4e-9 m.
    """
    left, right = (
        [(f.name, _type_family(f.type)) for f in table.schema]
        for table in (actual, expected)
    )
    assert left == right, f"columns differ: {set(left) ^ set(right)}"
    assert len(expected), "two empty tables prove nothing"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    actual, expected = _sort_table(actual), _sort_table(expected)
    for field in actual.schema:
        left = actual[field.name]
        right = expected[field.name].cast(field.type)
        assert left.is_null().equals(right.is_null()), f"nulls of {field.name} differ"
        if pa.types.is_floating(field.type):
            tolerance = _get_tolerance(field.name, stddev_pattern)
            np.testing.assert_allclose(
                left.to_numpy(), right.to_numpy(), err_msg=field.name, **tolerance
            )
        else:
            assert left.equals(right), f"{field.name} differs"
