"""Tests that blockwise processing of a series matches whole-series processing."""

import math
from functools import reduce
from operator import add

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyripple.operators import slips
from skyripple.operators.blocks import (
    BlockKernel,
    apply_per_series,
    cumulative_sum,
    exchange_halo,
    gather,
)
from skyripple.operators.edges import flag_near_breaks, flag_near_breaks_in_blocks
from skyripple.operators.filters import detrending_filter
from skyripple.operators.series import Series
from tests.builders import collect_dicts, make_df, make_noisy_phase

FS = 4
GIVEN_RANDOM_SPLITS = given(
    st.integers(0, 10**6), st.sets(st.integers(1, 399), max_size=12)
)
HYPOTHESIS_SETTINGS = settings(max_examples=150, deadline=None, database=None)


def run_in_blocks(kernel, split_points, *columns):
    """Return each block's result, running in lockstep and exchanging prefix and suffix sums."""
    split_points = sorted(point for point in split_points if point < len(columns[0]))
    combined = gather(
        *map(kernel, *(np.split(values, split_points) for values in columns))
    )
    responses = None
    while True:
        try:
            requests = combined.send(responses)
        except StopIteration as stop:
            return stop.value
        stride, summaries = len(requests) // (len(split_points) + 1), [
            summary for summary, _ in requests
        ]
        responses = [
            tuple(
                reduce(add, others, identity)
                for others in (
                    summaries[n % stride : n : stride],
                    summaries[n + stride :: stride],
                )
            )
            for n, (_, identity) in enumerate(requests)
        ]


@HYPOTHESIS_SETTINGS
@GIVEN_RANDOM_SPLITS
def test_phase_chain_is_independent_of_split_points(seed, split_points):
    cycles = make_noisy_phase(seed)
    detrend = detrending_filter(FS)
    phase = math.tau * slips.interpolate_gaps(cycles)
    slip_mask = slips.detect_slips(phase, FS, 1.0)
    repaired = slips.remove_slips(phase, slip_mask)

    def kernel(block):
        repair = yield from slips.repair_phase_block(block, FS, 1.0)
        assert (repair.n_slips, repair.given_up) == (
            slip_mask.sum(),
            slips.is_unrepairable(slip_mask),
        )
        combined = gather(
            repair.repaired(), detrend.follow_steps(repair.steps_from_rest())
        )
        return repair.slips, *(yield from combined)

    actual = np.hstack(run_in_blocks(kernel, split_points, cycles))
    np.testing.assert_allclose(
        actual, [slip_mask, repaired, detrend.run(repaired)], 1e-12, 1e-5
    )


@HYPOTHESIS_SETTINGS
@GIVEN_RANDOM_SPLITS
def test_repair_without_interpolation_is_independent_of_split_points(
    seed, split_points
):
    def kernel(block):
        repair = yield from slips.repair_values_block(block, FS, 0.2)
        return repair.slips, (yield from repair.repaired())

    values = make_noisy_phase(seed)
    expected = [
        slips.detect_slips(values, FS, 0.2),
        slips.repair_slips(values, FS, 0.2),
    ]
    np.testing.assert_allclose(
        np.hstack(run_in_blocks(kernel, split_points, values)), expected, 1e-13
    )


@HYPOTHESIS_SETTINGS
@GIVEN_RANDOM_SPLITS
def test_edge_mask_is_independent_of_split_points(seed, split_points):
    rng = np.random.default_rng(seed)
    times = np.cumsum(
        rng.choice([250_000, 2_000_000, 2_000_001], 400, p=[0.98, 0.01, 0.01])
    )
    missing = rng.random(400) < 0.005
    actual = run_in_blocks(
        lambda *block: flag_near_breaks_in_blocks(*block, FS, 2, 5),
        split_points,
        times,
        missing,
    )
    assert (np.hstack(actual) == flag_near_breaks(times, missing, FS, 2, 5)).all()


@pytest.mark.parametrize("cuts", [[1, 2, 3], [6000, 6100, 6200], range(7, 20_000, 997)])
def test_prefix_scan_filter_matches_single_task_filter(cuts):
    values = (
        7e8 + 900 * np.arange(20_000) + np.random.default_rng(0).normal(size=20_000)
    )
    values[[0, *range(5900, 6300)]] = np.nan
    detrend = detrending_filter(10)
    actual = np.hstack(run_in_blocks(detrend.run_in_blocks, cuts, values))
    np.testing.assert_allclose(actual, detrend.run(values), rtol=1e-10, atol=1e-8)


def test_splits_long_series_and_interpolates_gaps_across_blocks(spark, oversized):
    oversized(40)
    rows = [
        {"key": "long", "n": 3 * n, "x": None if 20 < n < 90 else 2.0 * n}
        for n in range(150)
    ]
    rows += [{"key": "short", "n": 99 * n, "x": 2.0 * n} for n in range(30)]

    def process_series(read_column):
        totals = np.cumsum(slips.interpolate_gaps(read_column("x")))
        return {"total": totals, "held": np.full(len(totals), len(totals))}

    def process_block(read_column):
        halo = yield from exchange_halo(read_column("x"))
        totals = yield from cumulative_sum(
            halo.interpolated(np.arange(len(read_column("x"))))
        )
        return {"total": totals, "held": np.full(len(totals), len(totals))}

    df = make_df(spark, "key string, n long, x double", rows)
    series = Series(("key",), ("n",))
    kernels = process_series, BlockKernel(process_block, n_exchanges=2)
    actual = collect_dicts(
        apply_per_series(df, series, *kernels, "total double, held int"), "key", "n"
    )
    assert [row["total"] for row in actual] == [
        n * (n + 1) for n in (*range(150), *range(30))
    ]
    assert max(row["held"] for row in actual) == 30
