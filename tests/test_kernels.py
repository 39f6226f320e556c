"""Tests for the vectorized phase kernels against loop-based reference implementations."""

import math
import statistics

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyripple.operators import slips
from skyripple.operators.edges import flag_near_breaks
from skyripple.operators.filters import HighPassFilter, detrending_filter

DAMPINGS = (math.sqrt(2 + math.sqrt(3)), math.sqrt(2), math.sqrt(2 - math.sqrt(3)))


def reference_cascade(values, fs):
    """Apply three second-order sections as difference equations, in extended precision."""
    k = np.longdouble(2 * fs)
    w = np.longdouble(0.2 * math.pi)
    x = [np.longdouble(value) for value in (0, 0, *values)]
    for a in DAMPINGS:
        y = x[:2]
        for n in range(2, len(x)):
            feedback = (2 * w * w - 2 * k * k) * y[-1] + (
                k * k - a * w * k + w * w
            ) * y[-2]
            feedforward = k * k * (x[n] - 2 * x[n - 1] + x[n - 2])
            y.append((feedforward - feedback) / (k * k + a * w * k + w * w))
        x = y
    return np.array(x[2:], float)


def reference_slips(values, fs, threshold):
    steps = [math.nan, *np.diff(values)]
    medians = {}
    for n in range(len(steps)):
        window = [
            step
            for step in steps[max(0, n - 5 * fs) : n + 5 * fs]
            if not math.isnan(step)
        ]
        if len(window) >= fs:
            medians[n] = statistics.median(window)
    last_median = medians[max(medians)] if medians else math.nan
    trends = [
        next((medians[m] for m in medians if m >= n), last_median)
        for n in range(len(steps))
    ]
    return [not abs(step - trend) <= threshold for step, trend in zip(steps, trends)]


def make_orbit_phase(n, seed=0):
    indices = np.arange(n)
    return (
        7e8
        + 900 * indices
        + 1e-3 * indices**2
        + np.random.default_rng(seed).normal(0, 0.1, n)
    )


@pytest.mark.parametrize("fs", [10, 50])
def test_filter_matches_reference_cascade(fs):
    phase = make_orbit_phase(4000)
    filtered = detrending_filter(fs).run(phase)
    np.testing.assert_allclose(
        filtered, reference_cascade(phase, fs), rtol=1e-9, atol=1e-4
    )


def test_filter_output_is_independent_of_samples_beyond_memory_length():
    phase = make_orbit_phase(8000)
    detrend = detrending_filter(10)
    memory = detrend.memory
    settled_output = detrend.run(phase[3000:])[memory:]
    np.testing.assert_allclose(
        settled_output, detrend.run(phase)[3000 + memory :], atol=1e-8
    )


def test_steady_state_filter_returns_zero_for_constant_input():
    assert not HighPassFilter(1, 0.5).run(np.full(2000, 45.0), resting_at=45.0).any()


@settings(max_examples=300, deadline=None, database=None)
@given(
    seed=st.integers(0, 10**6),
    n=st.integers(1, 150),
    noise=st.sampled_from([0, 0.1, 0.4, 5]),
    missing=st.sampled_from([0, 0.02, 0.5]),
    drift=st.sampled_from([0, 0.02, 0.2]),
)
def test_optimized_slip_detection_matches_reference(seed, n, noise, missing, drift):
    rng = np.random.default_rng(seed)
    steps = (
        drift * np.arange(n) + rng.normal(0, noise, n) + 1.3 * (rng.random(n) < 0.03)
    )
    values = np.where(rng.random(n) < missing, np.nan, np.cumsum(steps))
    expected = np.array(reference_slips(values, 4, 1))
    np.testing.assert_array_equal(slips.detect_slips(values, 4, 1), expected)
    np.testing.assert_array_equal(
        slips.repair_slips(values, 4, 1), slips.remove_slips(values, expected)
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.sampled_from([1] * 12 + [-5, 2, 3]), st.integers(0, 15)),
        min_size=1,
    )
)
def test_edge_mask_covers_padding_around_every_break(samples):
    seconds = np.cumsum([step for step, _ in samples])
    missing = [random_int == 9 for _, random_int in samples]
    last_index = len(samples) - 1
    breaks = [
        n
        for n in range(last_index + 1)
        if n in (0, last_index) or missing[n] or samples[n][0] > 2
    ]
    expected = [any(abs(n - b) <= 2 for b in breaks) for n in range(last_index + 1)]
    assert (
        flag_near_breaks(seconds * 10**6, np.array(missing), 1, 2, 2).tolist()
        == expected
    )
