"""Tests for frequency plans against hand-computed values. The channels are synthetic."""

import random

import pytest

from skyripple.operators.frequencies import (
    PLAN_SCHEMA,
    FrequencyPlan,
    build_glonass_entries,
)
from skyripple.operators.observations import select_named_samples
from skyripple.operators.phase import PhaseChain, PhaseSettings
from skyripple.operators.products import minute_products
from skyripple.operators.tec import slant_tec
from tests.builders import (
    NAN,
    time_at,
    collect_dicts,
    make_df,
    make_recording,
    make_series,
)

FIELDS = ("prn", "band", "valid_from", "valid_to", "freq_mhz")


def make_frequency_plan(spark, *entries):
    return FrequencyPlan(
        make_df(spark, PLAN_SCHEMA, (dict(zip(FIELDS, entry)) for entry in entries))
    )


def test_joins_samples_to_entries_by_validity_period_without_duplicates(
    spark, oversized
):
    oversized(1000)
    rng = random.Random(0)
    entries = [("R06", 3, None, time_at(7), 3.0), ("R06", 3, time_at(90), None, 4.0)]
    for band in (1, 2):
        boundaries = sorted(rng.sample(range(-20, 120), 30))
        periods = (
            period for period in zip(boundaries, boundaries[1:]) if rng.random() < 0.7
        )
        entries += [
            ("R05", band, time_at(start), time_at(end), 2000.0 + start)
            for start, end in periods
        ]
    entries.append(("R05", 1, time_at(50), time_at(50), 1.0))
    rows = make_recording(
        *(make_series([1.0] * 100, svid, cons=6, fs=1) for svid in (5, 6, 7))
    )
    samples_df = select_named_samples(make_df(spark, "observations", rows))

    expected = collect_dicts(samples_df, "rec_no")
    for row in expected:
        time, row["planned"] = row["datetime"], False
        for prn, band, valid_from, valid_to, freq_mhz in entries:
            if prn == row["prn"] and (valid_from or time) <= time < (
                valid_to or time_at(999)
            ):
                row |= {f"freq_{band}": freq_mhz, "planned": True}
    assert (
        collect_dicts(make_frequency_plan(spark, *entries).apply(samples_df), "rec_no")
        == expected
    )


def test_channel_plan_corrects_tec_and_empty_plan_is_noop(spark):
    # A satellite on channel -7 at a range of 20,000 km, with a slant TEC fluctuating near 10 TECU.
    f1, f2, c = 1598.0625e6, 1242.9375e6, 299_792_458
    tec = [1e17 + 1e14 * (n * n % 7) for n in range(600)]
    measurements = {
        "cph2": lambda n: (2e7 - 40.3 * tec[n] / f2**2) * f2 / c,
        "rng1": lambda n: 2e7 + 40.3 * tec[n] / f1**2,
        "rng2": lambda n: 2e7 + 40.3 * tec[n] / f2**2,
    }
    rows = make_recording(
        make_series(
            [(2e7 - 40.3 * t / f1**2) * f1 / c for t in tec], cons=6, **measurements
        )
    )
    observations_df = make_df(spark, "observations", rows)
    channels_df = make_df(
        spark, f"{PLAN_SCHEMA}, channel int", [{"prn": "R05", "channel": -7}]
    )
    plan_settings = PhaseSettings(
        frequency_plan=FrequencyPlan(build_glonass_entries(channels_df))
    )

    def compute_tec(settings):
        return collect_dicts(slant_tec(PhaseChain(observations_df, settings)), "rec_no")

    actual = compute_tec(plan_settings)
    nominal = compute_tec(PhaseSettings())
    for name in ("tec_cph12", "tec_rng12"):
        assert [row[name] for row in actual] == pytest.approx(tec, rel=1e-6)
    assert abs(nominal[0]["tec_cph12"]) > 1000 * tec[0]
    assert (
        compute_tec(PhaseSettings(frequency_plan=make_frequency_plan(spark))) == nominal
    )

    (minute_row,) = collect_dicts(minute_products(observations_df, plan_settings).rows)
    first_values = [
        minute_row[name] for name in ("freq_1", "freq_3", "tec_cph12", "tec_rng12")
    ]
    assert first_values == pytest.approx([1598.0625, 1202.025, 1e17, 1e17], rel=1e-6)


@pytest.mark.parametrize(
    ("entry", "fault"),
    [
        (("R05", 1, time_at(9.999999), None, 1603.0), "overlaps"),
        (("R05", 2, time_at(2), time_at(1), 1603.0), "ends before"),
        (("R05", 4, time_at(), time_at(1), 1603.0), "needs"),
        (("R05", 2, time_at(), time_at(1), NAN), "needs"),
    ],
)
def test_rejects_invalid_plan(spark, entry, fault):
    with pytest.raises(ValueError, match=f"R05.*{fault}"):
        make_frequency_plan(spark, ("R05", 1, time_at(), time_at(10), 1602.0), entry)
