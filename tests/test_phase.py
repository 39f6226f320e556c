"""Tests for the phase processing chain, using synthetic series with known results."""

import math

import numpy as np
import pytest

from skyripple.operators.observations import normalize
from skyripple.operators.phase import PhaseChain, PhaseSettings
from skyripple.operators.products import full_rate_products, sigma_phi_by_minute
from skyripple.operators.rates import profile_files
from skyripple.operators.spectrum import fit_phase_spectra
from skyripple.operators.tec import repair_tec, slant_tec
from tests.builders import (
    NAN,
    time_at,
    collect_column,
    collect_dicts,
    make_df,
    make_recording,
    make_series,
)

SETTINGS_10_HZ = PhaseSettings(fs=10)


def build_phase_chain(spark, *satellites, settings=SETTINGS_10_HZ):
    return PhaseChain(
        make_df(spark, "observations", make_recording(*satellites)), settings
    )


def make_phase_ramp(n):
    return [1e8 + 2.0 * i for i in range(n)]


def group_by_satellite(rows, column):
    values_by_prn = {}
    for row in rows:
        values_by_prn.setdefault(row["prn"], []).append(row[column])
    return values_by_prn


def test_sample_rate_is_inferred_only_from_a_nearly_full_minute(spark):
    rate_by_count = {590: None, 591: 10, 609: 10, 610: None, 1195: 20}
    rows = [
        row
        for n in rate_by_count
        for row in make_recording(make_series([1.0] * n, fs=100), file_id=n)
    ]
    invalid_rows = make_series([1.0] * 600, cons=6, svid=255) + make_series(
        [1.0] * 600, cons=None
    )
    rows += make_recording(invalid_rows, file_id=2000)
    files = collect_dicts(
        profile_files(make_df(spark, "observations", rows)), "file_id"
    )
    assert [file["fs"] for file in files] == [*rate_by_count.values(), None]
    assert files[0]["threshold_1"] == 1
    assert (files[-1]["max_per_minute"], files[-1]["n_no_prn"]) == (None, 600)


def test_normalize_accepts_constellation_names_and_explicit_signals(spark):
    schema = "datetime timestamp, cons string, svid int, sig_2 string, cph1 double"
    rows = make_series([0.0], cons="QZSS", sig_2="QZS_L5") + make_series(
        [1.0], cons="GLO", svid=255
    )
    (row,) = collect_dicts(normalize(make_df(spark, schema, rows)))
    assert (row["prn"], row["sig_1"]) == ("J05", "QZS_L1CA")
    assert (row["freq_2"], row["cph1"]) == (1176.45, None)


@pytest.mark.parametrize("limit", [10_000, 9])
def test_slip_repair_handles_edge_cases(spark, oversized, limit):
    oversized(limit)
    with_slip = [phase + 25 * (n >= 12) for n, phase in enumerate(make_phase_ramp(20))]
    with_gaps = [None, *make_phase_ramp(20)[1:8], 0.0, NAN, *make_phase_ramp(20)[10:]]
    unrepairable = [1e8 + n**3 for n in range(11)]
    phases = (
        with_slip,
        with_gaps,
        unrepairable,
        make_phase_ramp(10),
        make_phase_ramp(1),
        [None] * 12,
    )
    chain = build_phase_chain(
        spark,
        *(make_series(values, svid) for svid, values in enumerate(phases, start=1)),
    )
    rows = collect_dicts(
        chain.repair_steps("filled", "phase", "slip", "repaired", "given_up"), "rec_no"
    )
    slip, phase, repaired = (
        group_by_satellite(rows, name) for name in ("slip", "phase", "repaired")
    )

    assert np.flatnonzero(slip["G01"]).tolist() == [0, 12]
    assert repaired["G01"] == pytest.approx(
        [math.tau * (x + 2) for x in make_phase_ramp(20)], abs=1e-5
    )
    assert np.flatnonzero(group_by_satellite(rows, "filled")["G02"]).tolist() == [
        0,
        8,
        9,
    ]
    assert phase["G02"] == [
        math.tau * x for x in [make_phase_ramp(2)[1], *make_phase_ramp(20)[1:]]
    ]
    assert (
        all(group_by_satellite(rows, "given_up")["G03"])
        and repaired["G03"] == phase["G03"]
    )
    assert repaired["G04"] == [None] * 10 and repaired["G05"] == [None]
    assert "G06" not in repaired


@pytest.mark.parametrize("limit", [10_000, 20])
def test_carrier_tec_repair_starts_at_first_non_null_value(spark, oversized, limit):
    oversized(limit)
    steady_phase = [None] * 20 + [1e8] * 15 + [None] + [1e8 + 1] * 15
    short_phase = [None] * 15 + make_phase_ramp(10)
    chain = build_phase_chain(
        spark,
        make_series(steady_phase, 1, cph2=7e7),
        make_series(short_phase, 2, cph2=7e7),
    )
    tec = group_by_satellite(collect_dicts(slant_tec(chain), "rec_no"), "tec_cph12")
    assert (
        tec["G01"] == [value and tec["G01"][20] for value in steady_phase]
        and tec["G01"][20] > 0
    )
    assert tec["G02"] == [None] * 25


@pytest.mark.parametrize(("threshold", "slips"), [(None, [0, 12]), (4.0, [0])])
def test_slip_threshold_is_configurable(spark, threshold, slips):
    phases = [phase + 0.5 * (n >= 12) for n, phase in enumerate(make_phase_ramp(20))]
    chain = build_phase_chain(
        spark, make_series(phases), settings=PhaseSettings(10, slip_threshold=threshold)
    )
    assert (
        collect_column(chain.repair_steps("slip").where("slip"), "rec_no", "rec_no")
        == slips
    )


@pytest.mark.parametrize(("tecu", "n_slips", "rise"), [(1, 4, 0), (2, 3, 1.8115)])
def test_tec_slip_threshold_is_in_tec_units(spark, tecu, n_slips, rise):
    # One L1 cycle is 1.81 TEC units, and the missing sample makes two steps count as slips.
    phases = [None] * 5 + [1e4] * 15 + [0.0] + [1e4] * 9 + [1e4 + 1] * 10
    rows = collect_dicts(
        repair_tec(build_phase_chain(spark, make_series(phases, cph2=7e3)), tecu),
        "rec_no",
    )
    assert [row["rec_no"] for row in rows] == [
        n for n, phase in enumerate(phases) if phase
    ]
    assert {(r["pair"], r["n_slips"], r["given_up"]) for r in rows} == {
        (12, n_slips, False)
    }
    assert rows[-1]["repaired"] - rows[0]["raw"] == pytest.approx(rise, abs=1e-3)


def test_stuck_clock_with_forced_rate_avoids_window_functions_and_keeps_all_rows(
    spark, capsys
):
    noisy = (
        make_phase_ramp(6100) + np.random.default_rng(0).normal(0, 0.01, 6100)
    ).tolist()
    chain = build_phase_chain(
        spark, make_series(noisy, datetime=time_at()), make_series(noisy[:700], svid=6)
    )
    assert chain.has_stuck_clock
    full_rate_products(chain).explain()
    assert "Window" not in capsys.readouterr().out
    spectra = collect_dicts(fit_phase_spectra(chain), "prn", "minbin")
    assert [(fit["n"], fit["n_segments"]) for fit in spectra] == [
        (6100, 0),
        (600, 7),
        (100, 0),
    ]

    joined = [
        collect_dicts(full_rate_products(chain), "rec_no"),
        collect_dicts(chain.clock(), "datetime"),
    ]
    chain.has_stuck_clock = False
    windowed = [
        collect_dicts(full_rate_products(chain), "rec_no"),
        collect_dicts(chain.clock(), "datetime"),
    ]
    assert joined[1] == windowed[1]
    for name in ("detrended_noclk_cph1", "sigma_phi_1", "n_1"):
        assert [row[name] for row in joined[0]] == pytest.approx(
            [row[name] for row in windowed[0]]
        )


def test_edge_gap_masks_use_gap_and_padding_settings(spark):
    records = make_series(make_phase_ramp(10)) + make_series(
        make_phase_ramp(10), start=1.5
    )
    settings = PhaseSettings(fs=10, gap_seconds=0.5, pad_seconds=0.1)
    chain = build_phase_chain(spark, records, settings=settings)
    rows = collect_dicts(
        chain.select("rec_no", "edgegap_mask_cph1", "edgegap_mask_cph2"), "rec_no"
    )
    assert [row["rec_no"] for row in rows if row["edgegap_mask_cph1"]] == [
        0,
        1,
        9,
        10,
        11,
        18,
        19,
    ]
    assert not any(row["edgegap_mask_cph2"] for row in rows)


def test_clock_correction_removes_clock_noise_and_preserves_scintillation(spark):
    seconds = np.arange(4900) / 10
    clock_noise = np.random.default_rng(0).normal(0, 0.015, len(seconds))
    scintillation = 0.3 * np.sin(math.tau * seconds) / math.tau
    phases = [
        1e8 + svid * 100 * seconds + clock_noise + scintillation * (svid == 3)
        for svid in (1, 2, 3)
    ]
    chain = build_phase_chain(
        spark,
        *(make_series(phase.tolist(), svid) for svid, phase in enumerate(phases, 1)),
    )
    valid_df = sigma_phi_by_minute(chain).where("quality_1 = 0")
    expected = [0, 0, 0.3 / math.sqrt(2)]
    assert collect_column(valid_df, "sigma_phi_1", "prn") == pytest.approx(
        expected, rel=1e-3
    )


def test_power_law_spectrum_is_recovered(spark):
    n, slope, strength = 12_000, 2.5, 1e-3
    freqs = np.maximum(np.fft.rfftfreq(n, 0.1), 0.05)
    white_spectrum = np.fft.rfft(np.random.default_rng(1).normal(size=n))
    noise_radians = np.fft.irfft(white_spectrum * np.sqrt(strength * freqs**-slope * 5))
    disturbed = (make_phase_ramp(n) + noise_radians / math.tau).tolist()
    disturbed[-600::100] = [None] * 6
    chain = build_phase_chain(
        spark, make_series(make_phase_ramp(n), 1), make_series(disturbed, 2, elev=0)
    )
    fits = collect_dicts(fit_phase_spectra(chain).where("prn = 'G02'"), "minbin")
    valid_fits = [fit for fit in fits if fit["quality"] == 0]
    assert np.mean([fit["slope"] for fit in valid_fits]) == pytest.approx(
        slope, abs=0.1
    )
    assert np.mean([fit["strength"] for fit in valid_fits]) == pytest.approx(
        strength, rel=0.15
    )
    assert (fits[-1]["n"], fits[-1]["n_segments"], fits[-1]["slope"]) == (594, 0, None)
