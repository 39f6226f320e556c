"""Tests for column functions on hand-picked values."""

import pytest

from skyripple.functions import geo, gnss, paths, times, values
from tests.builders import INF, NAN, WEEK, time_at, collect_column, make_df


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates an expression over column `x` for each input value."""

    def evaluate_expression(expression, sql_type, inputs):
        rows = [{"n": n, "x": x} for n, x in enumerate(inputs)]
        df = make_df(spark, f"n int, x {sql_type}", rows)
        return collect_column(df.withColumn("y", expression), "y", "n")

    return evaluate_expression


@pytest.fixture
def check(evaluate):
    def assert_cases(expression, sql_type, cases):
        assert dict(zip(cases, evaluate(expression, sql_type, cases))) == cases

    return assert_cases


def test_missing_values(check):
    check(
        values.present("x"),
        "double",
        {0.0: 0.0, -2.0: -2.0, NAN: None, -INF: None, None: None},
    )
    check(values.measured("x"), "double", {0.0: None, -2.0: -2.0, NAN: None, INF: None})


def test_parses_only_decimal_strings_as_numbers(check):
    valid_cases = {" 1.5 ": 1.5, "+.5": 0.5, "5.": 5.0, "-1E-2": -0.01}
    invalid_cases = dict.fromkeys(
        ["", "nan", "inf", "--", "1d", "0x10", "1\n", "\t1", "١", "1e999", None]
    )
    check(values.to_number("x"), "string", valid_cases | invalid_cases)
    integer_cases = {"7": 7, " 7.0": 7, "7.5": None, "1e12": 10**12, "1e30": None}
    check(values.to_bigint("x"), "string", integer_cases)


def test_satellite_names(check):
    check(gnss.satellite_name("'SBS'", "x"), "int", {5: "S05", 36: "S36", 133: "S133"})
    check(
        gnss.satellite_name("x", "3"),
        "string",
        {"QZSS": "J03", "IRNSS": "I03", "gps": None},
    )
    logged_names = {
        37: "G37",
        38: "R01",
        62: None,
        63: "R25",
        133: "S33",
        198: "J41",
        246: None,
    }
    check(gnss.logged_satellite_name("x"), "int", logged_names)


def test_gps_time_rounds_half_up_and_returns_null_for_invalid_input(check):
    cases = {
        1 / 128: time_at(0.007813),
        604800.0: time_at(604800),
        NAN: None,
        1e38: None,
        None: None,
    }
    check(times.gps_time(str(WEEK), "x"), "float", cases)
    check(times.gps_time("x", "0"), "int", {2**31 - 1: None, -(2**31): None})


def test_file_kinds_versions_and_output_paths(check):
    kinds = {
        "a.BIN.zip": "binzip",
        "a.bin": "bin",
        "a_LVL2.Parquet": "lvl2",
        "a_lvl4.pq": "pq",
    }
    check(paths.file_kind("x"), "string", kinds | {"a.bin ": None, "a.bin\n": None})
    check(
        paths.format_version("x"), "string", {"a_vx_v02/b_v325": "v02", "a_V325": None}
    )
    output_paths = {
        "raw/raw/a.bin.zip": "out/raw/a_lvl0.pq",
        "b/a.bin": "b/a_lvl0.pq",
        "a.BIN": None,
    }
    check(paths.level0_path("x"), "string", output_paths)


def test_parses_coordinates_from_file_names(evaluate):
    names = [
        "a_756582.5000W_414055.0N_v325",
        "a_180E_90S_1E_1N",
        "a_1.5e_2N",
        "a_1.E_2N",
    ]
    assert evaluate(paths.path_longitude("x"), "string", names) == [
        -75.65825,
        180,
        None,
        None,
    ]
    assert evaluate(paths.path_latitude("x"), "string", names) == [
        41.4055,
        -90,
        None,
        None,
    ]


def test_geometry(check, evaluate):
    check(
        geo.wrap_longitude("x"),
        "double",
        {180.0: -180.0, -180.0: -180.0, -181.0: 179.0},
    )
    check(geo.floor_degree("x"), "double", {-0.5: -1, 9.9999999: 10, 9.99999: 9})
    distances = evaluate(
        geo.distance_km("0", "179.5", "0", "x"), "double", [-179.5, -0.5, None]
    )
    assert distances == pytest.approx([111.19508, 20015.114, None])
    dip_latitudes = evaluate(geo.dip_latitude("x"), "double", [45.0, NAN, INF])
    assert dip_latitudes == pytest.approx([26.565051, None, None])
