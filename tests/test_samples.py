"""Tests for level-0 sample operators whose behaviour is not fully specified by reference SQL."""

import math
from collections import Counter

import numpy as np
import pytest

from skyripple.operators.amplitude import sample_satellites
from skyripple.operators.audit import monthly_coverage
from skyripple.operators.decorrelation import snr_decorrelation
from skyripple.operators.observations import select_named_samples
from skyripple.operators.older import summarize_minutes
from skyripple.operators.resample import resample
from skyripple.plans import sql
from skyripple.sources.tables import read_table
from tests.builders import (
    collect_column,
    collect_dicts,
    make_df,
    make_recording,
    make_series,
)
from tests.comparison import assert_same_rows, run_sql


def lag_by_hand(snr):
    x = 10 ** (np.array(snr) / 10)
    x -= x.mean()
    return next(k for k in range(1, len(x)) if x[:-k] @ x[k:] / (x @ x) < 1 / math.e)


@pytest.mark.parametrize("limit", [10_000, 100])
def test_decorrelation_matches_direct_autocorrelation(spark, oversized, limit):
    oversized(limit)
    fading = [
        [round(40 + 5 * math.sin(n / period)) for n in range(750)] for period in (4, 50)
    ]
    snr_series = [*fading, [0, 40] * 100, [40, 41, None] * 4]
    stuck_clock_series = (
        make_series([1.0] * len(snr), svid, fs=1e9, snr1=snr.__getitem__)
        for svid, snr in enumerate(snr_series)
    )
    rows = collect_dicts(
        snr_decorrelation(
            make_df(spark, "observations", make_recording(*stuck_clock_series))
        ),
        "prn",
    )
    expected = [(750, lag, 20 * lag) for lag in map(lag_by_hand, fading)]
    expected += [(100, 99, 990), (8, None, None)]
    assert [(row["n"], row["lag_samples"], row["tau"]) for row in rows] == expected


def test_satellite_sampling_is_uniform_and_deterministic(spark):
    n_minutes = 600
    candidates = [
        make_series([1.0] * n_minutes * svid, svid, fs=svid / 60)
        for svid in range(1, 7)
    ]
    rows = make_recording(
        *candidates,
        make_series([1.0], svid=9, elev=20),
        make_series([1.0], svid=1, cons=2),
    )
    rows += make_recording(make_series([1.0] * 2), file_id=2)
    draws, reversed_input_draws = (
        collect_dicts(
            sample_satellites(make_df(spark, "observations", input_rows)),
            "file_id",
            "minbin",
            "draw",
        )
        for input_rows in (rows, rows[::-1])
    )
    assert draws == reversed_input_draws
    draw_ranks = [(row["draw"], row["n_candidates"]) for row in draws]
    assert draw_ranks == [(1, 6), (2, 6), (3, 6)] * n_minutes + [(1, 1)]
    counts = Counter(row["svid"] for row in draws[:-1])
    assert counts == pytest.approx(dict.fromkeys(range(1, 7), n_minutes / 2), abs=45)


def test_coverage_is_exact_within_sketch_capacity(spark, data_dir):
    coverage = monthly_coverage(read_table(spark, data_dir, "observations"))
    assert_same_rows(
        coverage.toArrow(), run_sql(sql.render_statement("monthly_coverage"), data_dir)
    )


def test_coverage_above_sketch_capacity_is_approximate_and_ignores_duplicates(spark):
    seconds_df = spark.range(200_000).selectExpr(
        "timestamp_seconds(id) AS datetime", "0 AS cons", "1 AS svid", "40 AS snr1"
    )
    without_duplicates, with_duplicates = (
        collect_column(monthly_coverage(df), "satellite_seconds", "period")
        for df in (seconds_df.coalesce(1), seconds_df.union(seconds_df))
    )
    assert (
        without_duplicates == with_duplicates == pytest.approx([200_000] * 2, rel=0.03)
    )


def test_resample_accepts_only_supported_methods(spark):
    samples = select_named_samples(
        make_df(spark, "observations", make_recording(make_series([0.0, 1.0, 3.0])))
    )
    resampled = resample(samples, ["count", "first", "sum", "var"], ["cph1"])
    assert collect_column(resampled, "cph1", "method") == [2, 1, 4, 2]
    with pytest.raises(ValueError, match="methods must be among"):
        resample(samples, "mode")


def test_legacy_summary_includes_empty_minutes(spark):
    rows = make_recording(make_series([1.0, 2.0]), make_series([3.0], start=185))
    summary = collect_dicts(
        summarize_minutes(make_df(spark, "observations", rows)), "minbin"
    )
    assert [(r["n_samples"], r["s4"], r["elev"]) for r in summary] == [
        (0, 0, 45),
        (0, None, None),
        (0, None, None),
        (0, None, 45),
    ]
