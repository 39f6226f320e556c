"""Tests for jump removal and grid resampling on synthetic tracks."""

import pytest

from skyripple.operators.jumps import remove_jumps
from skyripple.operators.tracks import TRACK, remove_clock_steps, regular_grid
from tests.builders import NAN, collect_column, collect_dicts, make_df, make_track


@pytest.mark.parametrize(
    ("take_next_step", "expected"), [(False, [0, 1, 1, 3, 3]), (True, [0, 1, 3, 5, 5])]
)
def test_jump_is_replaced_by_zero_or_next_step(spark, take_next_step, expected):
    df = make_df(spark, "signal_obs", make_track([0.0, 1.0, 101.0, 103.0, 0.0], "pr"))
    smoothed_df = remove_jumps(df, TRACK, ["pr"], 50, take_next_step)
    assert collect_column(smoothed_df, "pr", "datetime") == expected


@pytest.mark.parametrize(
    ("seconds", "ranges", "expected"),
    [
        # The slope of 2 is extrapolated for only 5 of the 10 seconds, so the next jump uses slope 1.
        ([0, 1, 11, 12, 13], [0.0, 2.0, 9000.0, 100.0, 103.0], [0, 2, 12, 13, 16]),
        # With no previous step, the slope falls back to that of the whole track.
        ([0, 1, 2, 3, 4], [0.0, 999.0, NAN, 1000.0, 1000.0], [0, 250, 251, 251]),
        ([0], [7.0], [7]),
    ],
)
def test_jump_is_replaced_by_extrapolating_previous_slope(
    spark, seconds, ranges, expected
):
    df = make_df(spark, "signal_obs", make_track(ranges, "pr", seconds=seconds))
    smoothed_df = remove_clock_steps(df, threshold=50, keep_slope=True)
    assert collect_column(smoothed_df, "pr_continuous", "datetime") == pytest.approx(
        expected
    )


def test_off_grid_rows_extend_grid_but_are_excluded_from_interpolation(spark):
    seconds = [0, 0.05, 0.05, 0.12, 0.2, 0.26]
    rows = make_track([NAN, 1.0, 9.0, 99.0, 4.0, 99.0], "phase", seconds=seconds)
    grid = collect_dicts(regular_grid(make_df(spark, "signal_obs", rows)), "datetime")
    assert [row["phase"] for row in grid] == pytest.approx([None, 1, 2, 3, 4, 4])
    assert [row["observed"] for row in grid] == [True, True, False, False, True, False]


def test_long_gap_is_fully_interpolated(spark):
    df = make_df(
        spark, "signal_obs", make_track([0.0, 250_000.0], "phase", seconds=[0, 12_500])
    )
    totals_df = regular_grid(df).selectExpr(
        "count(*)", "count(DISTINCT datetime)", "avg(phase)"
    )
    assert tuple(totals_df.first()) == pytest.approx((250_001, 250_001, 125_000))
