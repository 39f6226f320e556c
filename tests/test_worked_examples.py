"""Query tests on small synthetic inputs, with hand-derived results, boundary cases and schemas."""

import math

import numpy as np
import pytest
from pyspark.sql.types import StructType

from skyripple.operators import compare, older
from skyripple.operators.signal_pairs import best_agreeing_satellite
from tests.builders import (
    NAN,
    time_at,
    collect_column,
    collect_dicts,
    make_df,
    minute,
    make_recording,
    make_series,
    make_track,
)

L1_HZ, L2_HZ = 1575.42e6, 1227.6e6
METRES_PER_TECU = 40.3e16 * (1 / L2_HZ**2 - 1 / L1_HZ**2)
LINK_SCHEMA = "station_id bigint, file_id bigint, minbin timestamp, prn string"
LEVEL3_SCHEMA = f"""{LINK_SCHEMA}, elev int, fs int, n_1 long, quality_1 int, n_cycleslip_1 long,
    sigma_phi_1 double"""


def assert_schema_and_rows(df, schema, *expected):
    """Assert that `df` has exactly this schema and these rows, listed in order of all columns."""
    assert df.schema.toNullable() == StructType.fromDDL(schema)
    actual = [tuple(row.values()) for row in collect_dicts(df, *df.columns)]
    assert actual == [
        tuple(pytest.approx(v, abs=1e-5) if isinstance(v, float) else v for v in row)
        for row in expected
    ]


def make_link_row(n, prn="G01", **fields):
    return {
        "station_id": 101,
        "file_id": 1,
        "minbin": time_at(minutes=n),
        "prn": prn,
    } | fields


def make_valid_level3_row(n, x, **fields):
    """Build a level-3 row for minute `n` with sigma-phi `x` that just passes every quality mask."""
    boundary_values = {
        "elev": 31,
        "fs": 10,
        "n_1": 591,
        "quality_1": 0,
        "n_cycleslip_1": 9,
    }
    return make_link_row(n, sigma_phi_1=x, **boundary_values | fields)


def make_log_lines(*tracks):
    return [line | {"line_no": n} for n, line in enumerate(sum(tracks, []))]


def make_tec_series(carrier_tec, code_tec=0.0, **fields):
    """Build a 1 Hz series with the given carrier and code TEC values, in TEC units."""
    cycles = [
        1e4 * L1_HZ / L2_HZ + tec * METRES_PER_TECU * L1_HZ / 299_792_458
        for tec in carrier_tec
    ]
    return make_series(
        cycles,
        fs=1,
        cph2=1e4,
        rng1=1e3,
        rng2=1e3 + code_tec * METRES_PER_TECU,
        **fields,
    )


def test_scores_sigma_phi_against_reference_receiver(spark):
    masked_cases = [{"elev": 30}, {"n_1": 590}, {"quality_1": 1}, {"n_cycleslip_1": 10}]
    level3_rows = [
        make_valid_level3_row(0, 0.1),
        make_valid_level3_row(1, 0.6, elev=255),
        make_valid_level3_row(2, None),
        make_valid_level3_row(3, 0.9),
    ]
    level3_rows += [
        make_valid_level3_row(n, 7.0, **overrides)
        for n, overrides in enumerate(masked_cases, 4)
    ] + [make_valid_level3_row(8, 7.0)]
    ref_values = [
        (0, "0.2"),
        (0, "2e-1"),
        (1, " 0.5"),
        (2, "9"),
        (3, "nan"),
        *zip(range(4, 8), "1111"),
    ]
    ref_rows = [make_link_row(n, phi60_1=phi_text) for n, phi_text in ref_values]
    # A second station with large values checks that the variance does not lose precision.
    level3_rows += [
        make_valid_level3_row(n, 1e9 + x, station_id=102)
        for n, x in enumerate([0, 1, 3])
    ]
    ref_rows += [
        make_link_row(n, phi60_1=str(1e9 + n), station_id=102) for n in range(3)
    ]
    level3_df = make_df(spark, LEVEL3_SCHEMA, level3_rows)
    ref_df = make_df(spark, "ref_minutes", ref_rows)
    assert_schema_and_rows(
        compare.score_sigma_phi(level3_df, ref_df),
        "station_id long, n_pairs long, n_kept long, n long, r2 double, max_value double",
        (101, 9, 5, 3, 1 - 0.03 / 0.06, 0.6),
        (102, 3, 3, 3, 1 - 1 / 2, 1e9 + 3),
    )
    pairs = collect_dicts(
        compare.sigma_phi_pairs(level3_df, ref_df).where("station_id = 101"), "minbin"
    )
    actual = [
        (pair["sigma_phi_1"], pair["ref_phi"], pair["n_exports"]) for pair in pairs
    ]
    assert actual == [(0.1, 0.2, 2), (0.6, 0.5, 1)]


def test_scores_s4_against_reference_receiver(spark):
    minute_rows = [
        make_link_row(n, n_snr_1=591 - (n == 2), s4_corrected_1=0.3) for n in range(3)
    ]
    minute_rows.append(make_link_row(0, "E01", n_snr_1=600, s4_corrected_1=0.3))
    ref_values = [(0, 90, 0.1), (0, 31, 0.1), (1, 45, 0.4)]
    ref_values += [(1, 30, 9), (1, 91, 9), (1, 45, NAN), (2, 45, 9)]
    ref_rows = [
        make_link_row(n, elevation=elevation, s4l1=s4)
        for n, elevation, s4 in ref_values
    ]
    ref_rows.append(make_link_row(0, "E01", elevation=45, s4l1=0.2))
    minutes_df = make_df(
        spark, f"{LINK_SCHEMA}, n_snr_1 long, s4_corrected_1 double", minute_rows
    )
    assert_schema_and_rows(
        compare.score_s4(minutes_df, make_df(spark, "ref_minutes", ref_rows)),
        "station_id long, constellation string, n long, bias double, rmse double, r2 double",
        (101, "E", 1, 0.1, 0.1, None),
        (101, "G", 3, 0.1, math.sqrt(0.09 / 3), 1 - 0.09 / 0.06),
    )


def test_joins_minutes_to_satellite_means(spark):
    minute_rows = [
        make_link_row(n, n_samples=590 - (n == 6), sigphi_1=0.5) for n in range(13)
    ]
    # G02 is below the elevation mask. G03 has a negative mean, so it does not extend the file's time range.
    minute_rows += [
        make_link_row(n, prn, n_samples=600, sigphi_1=0.5)
        for n, prn in ((6, "G02"), (30, "G03"))
    ]
    ref_values = [
        ("G01", "0.1", 20),
        ("G01", "0.3", 40),
        ("G01", "--", 0),
        ("G01", "9", None),
    ]
    ref_values += [("G02", "0.1", 29.9), ("G03", "-1", 50)]
    ref_rows = [
        make_link_row(999, prn, phi60_1=phi_text, elevation=elevation)
        for prn, phi_text, elevation in ref_values
    ]
    minutes_df = make_df(
        spark, f"{LINK_SCHEMA}, n_samples long, sigphi_1 double", minute_rows
    )
    assert_schema_and_rows(
        compare.join_satellite_means(
            minutes_df, make_df(spark, "ref_minutes", ref_rows)
        ),
        """file_id long, prn string, minbin timestamp, station_id long, n_samples long,
        sigphi_1 double, ref_phi double, ref_elevation double""",
        *((1, "G01", time_at(minutes=n), 101, 590, 0.5, 0.2, 30.0) for n in (5, 7)),
    )


def test_compares_current_and_legacy_sigma_phi(spark):
    level3_rows = [
        make_valid_level3_row(0, 0.1, elev=21),
        make_valid_level3_row(0, 0.3, fs=20, n_1=1191),
        make_valid_level3_row(1, 0.5),
    ]
    masked_cases = [{"elev": 20}, {"fs": 20, "n_1": 1190}, {"quality_1": 1}]
    level3_rows += [
        make_valid_level3_row(2, 9.0, **overrides) for overrides in masked_cases
    ]
    legacy_values = [
        (0, 1191, 21, 0.4),
        (0, 1200, 50, 0.6),
        (1, 1190, 50, 9),
        (1, 1200, 20, 9),
    ]
    legacy = [
        make_link_row(n, n_samples=count, elev=elev, sig_phi_l1=phi)
        for n, count, elev, phi in legacy_values
    ]
    legacy = make_df(
        spark, f"{LINK_SCHEMA}, n_samples int, elev double, sig_phi_l1 double", legacy
    )
    assert_schema_and_rows(
        compare.compare_legacy_sigma_phi(
            make_df(spark, LEVEL3_SCHEMA, level3_rows), legacy
        ),
        """station_id long, prn string, minbin timestamp, n_new long, n_old long,
        sigma_new double, sigma_old double""",
        (101, "G01", time_at(), 2, 2, 0.2, 0.5),
        (101, "G01", time_at(60), 1, 0, 0.5, None),
    )


def test_selects_quiet_satellite(run):
    # G03 is missing a minute, G04 has a duplicate minute, and G05 has one below the elevation mask.
    phi_by_prn = {
        "G02": ["0.08", "0.01"],
        "G01": ["0.02", "8e-2"],
        "G03": ["0", "nan"],
        "G04": "00",
    }
    ref_values = [
        (n, prn, phi_text, 31)
        for prn in phi_by_prn
        for n, phi_text in enumerate(phi_by_prn[prn], 59)
    ]
    ref_values += [
        (60, "G04", "0", 31),
        (59, "G05", "0", 31),
        (60, "G05", "0", 30),
        (61, "G01", "9", 31),
    ]
    rows = make_recording(make_series([1.0] * 2, fs=1 / 60, start=59 * 60))
    rows += [
        row
        for file_id in (2, 3)
        for row in make_recording(make_series([1.0]), file_id=file_id)
    ]
    ref_rows = [
        make_link_row(n, prn, phi60_1=phi_text, elevation=elevation)
        for n, prn, phi_text, elevation in ref_values
    ]
    assert_schema_and_rows(
        run("quiet_satellite", observations=rows, ref_minutes=ref_rows),
        """file_id long, station_id long, n_epochs long, n_candidates long, prn string,
        max_phi double, is_quiet boolean""",
        (1, 101, 2, 2, "G01", 0.08, True),
        (2, 101, 0, 0, None, None, None),
    )


def test_duplicate_records_far_from_median_have_zero_sigma_phi(run):
    def make_epoch_rows(n):
        outlier = make_series([1.26e8 + 1234.567 * n], svid=3)
        return make_recording(
            make_series([1.0], svid=1),
            make_series([2.0], svid=2),
            outlier * 3,
            file_id=n,
        )

    sigma_phi_df = run(
        "sigma_phi_about_median", observations=sum(map(make_epoch_rows, range(40)), [])
    )
    actual = {
        (row["n_samples"], row["sigphi_1"])
        for row in collect_dicts(sigma_phi_df.where("prn = 'G03'"))
    }
    assert actual == {(3, 0)}


def test_selects_signal_pair_per_epoch(run):
    lines = make_log_lines(
        make_track([1.0, 1.0, 1.0, NAN], "phase"),
        make_track([3.0], "phase"),
        make_track([5.0, None], "phase", "GPS_L2C"),
        make_track([7.0, 8.0], "phase", "GPS_L2PY"),
        make_track([None, None, 9.0], "phase", "gps_l2c"),
    )
    assert_schema_and_rows(
        run("signal_pair_choice", signal_obs=lines),
        """log_id long, svid string, datetime timestamp, n_signals long, pair_no int,
        sig_1 string, sig_2 string, f1 double, f2 double""",
        (1, "G01", time_at(), 3, 1, "GPS_L1CA", "GPS_L2C", 2.0, 5.0),
        (1, "G01", time_at(0.05), 2, 2, "GPS_L1CA", "GPS_L2PY", 1.0, 8.0),
        (1, "G01", time_at(0.1), 2, None, None, None, None, None),
    )


def test_pair_agreement_is_one_for_equal_signals_and_null_with_unpaired_epoch(run):
    phases = [10.0, 12.0, 11.0]
    paired_rows = make_track(phases, "phase") + make_track(phases, "phase", "GPS_L2C")
    assert_schema_and_rows(
        run(
            "pair_agreement",
            signal_obs=make_log_lines(
                paired_rows, [r | {"svid": "G02"} for r in paired_rows[:-1]]
            ),
        ),
        "log_id long, svid string, minbin timestamp, n_epochs long, n_paired long, r2 double",
        (1, "G01", time_at(), 3, 3, 1.0),
        (1, "G02", time_at(), 3, 2, None),
    )


def test_selects_best_agreeing_satellite(spark):
    scores = [
        (0, "G03", -2),
        (0, "G02", -2),
        (0, "G01", None),
        (0, "E01", -3),
        (1, "G01", None),
    ]
    rows = [
        {"log_id": 1, "minbin": time_at(minutes=n), "svid": svid, "r2": r2}
        for n, svid, r2 in scores
    ]
    agreement_df = make_df(
        spark, "log_id long, minbin timestamp, svid string, r2 double", rows
    )
    assert_schema_and_rows(
        best_agreeing_satellite(agreement_df),
        "log_id long, minbin timestamp, n_candidates long, svid string, r2 double",
        (1, time_at(), 3, "G02", -2.0),
    )


def test_equalizer_filters_only_segments_longer_than_600_samples(run):
    snr_values = [40.0] * 600 + [NAN] + [40.0] * 300 + [41.0] + [40.0] * 300
    rows = collect_dicts(
        run("signal_equalizer", signal_obs=make_track(snr_values, "snr")), "datetime"
    )
    assert [row["segment_length"] for row in rows] == [600] * 600 + [None] + [601] * 601
    # Forward-backward filtering scales an impulse's peak by the filter's energy, 1 / (1 + k).
    expected_peak = 41 + 11 / (1 + math.tan(0.15 * math.pi))
    actual = [rows[n]["equalized"] for n in (0, 600, 601, 901)]
    assert actual == [480, None, pytest.approx(40), pytest.approx(expected_peak)]


def test_computes_tec_from_reference_receiver_logs(run):
    l1_rows = [
        line | {"pr": 12.0} for line in make_track([100.0, 100.0, 100.0], "phase")
    ]
    l2_rows = [
        line | {"pr": 10.0} for line in make_track([100.0, 100.0], "phase", "GPS_L2C")
    ]
    qzss_rows = [line | {"svid": "J01"} for line in l1_rows]
    tecu_per_metre = 9.529101453519065
    expected_tec = (tecu_per_metre * (24.421021 - 19.029367), 2 * tecu_per_metre)
    assert_schema_and_rows(
        run(
            "tec_all_satellites",
            signal_obs=make_log_lines(
                l1_rows, l2_rows, qzss_rows, make_track([5.0], "phase")
            ),
        ),
        "log_id long, svid string, datetime timestamp, ptec double, ctec double",
        (1, "G01", time_at(), *expected_tec),
        (1, "G01", time_at(0.05), *expected_tec),
        (1, "G01", time_at(0.1), None, None),
    )


def test_l1_l5_tec_removes_only_steps_above_threshold(run):
    # One L1 cycle is 1.479 TEC units, so a 0.2-cycle step is kept and a 0.21-cycle step is removed.
    l1_rows = make_track([1.0, 1.2, 1.41, 3e5 + 1.41, 3e5 + 1.51, 7.0], "phase")
    tecu_per_cycle = 7.7713726 * 0.19029
    assert_schema_and_rows(
        run(
            "tec_l1_l5",
            signal_obs=make_log_lines(
                l1_rows, make_track([0.0] * 5, "phase", "GPS_L5")
            ),
        ),
        "log_id long, svid string, datetime timestamp, tec double",
        *(
            (1, "G01", time_at(n / 20), tecu_per_cycle * x)
            for n, x in enumerate([1, 1.2, 1.2, 1.2, 1.3])
        ),
    )


def test_tec_rates_skip_cycle_slips_and_are_windowed_by_end_time(run):
    rows = make_recording(make_tec_series([0, 0.1, 0.4, 5.4, 5.2], start=297))
    assert_schema_and_rows(
        run("tec_rate_index", observations=rows),
        """file_id long, prn string, window_start timestamp, n_rates long, roti double,
        max_abs_rate double""",
        (1, "G05", time_at(), 2, 6.0, 18.0),
        (1, "G05", time_at(300), 1, 0.0, 12.0),
    )


def test_tec_map_uses_median_of_leveled_high_elevation_links(run):
    zenith_rows = make_tec_series([0, 0.4, 0.8], 30, elev=90) + make_tec_series(
        [0], -5, svid=6, elev=90
    )
    assert_schema_and_rows(
        run(
            "vertical_tec_map",
            observations=make_recording(
                zenith_rows, make_tec_series([0], svid=7, elev=20)
            ),
        ),
        """hour_start timestamp, lat_cell int, lon_cell int, n_samples long, n_links long,
        vtec double""",
        (time_at(), 10, 20, 4, 2, (29.6 + 30) / 2),
    )


def test_calibration_uses_disjoint_train_and_test_minutes(run):
    legacy_values = [(1, 0.1), (2, 0.3), (2, 0.3), (3, 1.1), (5, 0.2)]
    legacy_rows = [minute(n=n, sig_phi_l1=x) for n, x in legacy_values]
    ref_values = [
        (1, "0.2"),
        (1, "0.2"),
        (1, "0.4"),
        (1, "1.5"),
        (2, "0.7"),
        (3, "0.1"),
        (5, "0.6"),
    ]
    ref_rows = [make_link_row(n, phi60_1=phi_text) for n, phi_text in ref_values]
    assert_schema_and_rows(
        run("sigma_phi_calibration", legacy_minutes=legacy_rows, ref_minutes=ref_rows),
        """station_id long, n_train long, n_test long, slope double, intercept double,
        rmse_before double, rmse_after double""",
        (101, 2, 1, 2.0, 0.1, 0.4, 0.1),
    )


def test_fits_snr_elevation_model(run):
    points = [(30, 39), (30, 41), (90, 50), (90, 50), (90, 0), (0, 9), (255, 9)]
    narrow_elev_rows = make_series([1.0] * 2, cons=2, elev=lambda n: 40 + n)
    rows = make_recording(
        *(make_series([1.0], elev=elev, snr1=snr) for elev, snr in points),
        narrow_elev_rows,
    )
    assert_schema_and_rows(
        run("snr_elevation_model", observations=rows),
        """station_id long, constellation string, band int, n long, intercept double, slope double,
        rmse double, min_elev int, max_elev int""",
        (101, "G", 1, 4, 30.0, 20.0, math.sqrt(0.5), 30, 90),
    )


def test_events_span_files_and_days_and_end_at_low_s4_or_missing_minute(run):
    s4_values = [
        (1, -1, 0.3),
        (2, 0, 0.6),
        (1, 0, 0.1),
        (2, 1, 0.6),
        (1, 2, 0.2),
        (1, 3, 0.4),
    ]
    s4_values += [(3, 4, 0.9), (1, 5, 0.21)]
    assert_schema_and_rows(
        run(
            "scintillation_events",
            legacy_minutes=[minute(file_id, n, s4=s4) for file_id, n, s4 in s4_values],
        ),
        """station_id long, prn string, first_minute timestamp, last_minute timestamp,
        n_minutes long, s4_peak double, s4_mean double, peak_minute timestamp""",
        (101, "G01", time_at(-60), time_at(60), 3, 0.6, 0.5, time_at()),
        (101, "G01", time_at(180), time_at(180), 1, 0.4, 0.4, time_at(180)),
        (101, "G01", time_at(300), time_at(300), 1, 0.21, 0.21, time_at(300)),
    )


def test_cycle_slip_is_backfilled_with_next_valid_step(run):
    steps = [1.0] * 15 + [50.0] + [1.1] * 8 + [50.0]
    phases = (100 + np.cumsum([0, *steps])).tolist()
    rows = make_recording(make_series(phases), make_series(phases[:20], svid=6))
    actual = collect_dicts(run("slip_repair_backfill", observations=rows), "rec_no")
    assert [row["rec_no"] for row in actual if row["slip"]] == [
        0,
        16,
        25,
        *range(26, 46),
    ]
    expected_phases = math.tau * (100 + np.cumsum([1.0] * 16 + [1.1] * 10))
    assert [row["repaired"] for row in actual] == [
        *map(pytest.approx, expected_phases),
        *[None] * 20,
    ]


def test_median_phase_starts_at_epoch_1000_and_excludes_sbas_satellites(spark):
    phase_by_prn = {"G01": 1.0, "E01": 4.0, "R01": None, "S133": 99.0}
    rows = [
        {"file_id": 1, "prn": prn, "datetime": time_at(n), "dphi": dphi}
        for n in range(1001)
        for prn, dphi in phase_by_prn.items()
    ]
    detrended_df = make_df(
        spark, "file_id long, prn string, datetime timestamp, dphi double", rows
    )
    assert_schema_and_rows(
        older.compute_median_phase(detrended_df).where("epoch_no >= 999"),
        "file_id long, datetime timestamp, epoch_no long, n_values long, ref_phase double",
        (1, time_at(999), 999, 2, None),
        (1, time_at(1000), 1000, 2, 2.5),
    )


def test_glonass_slices_remove_clock_term_at_nominal_frequency(run):
    # The clock is estimated from this satellite alone, so 1 - 1574 / 1602 of its 0.3-radian oscillation remains.
    phases = (1e3 + 0.3 * np.sin(math.tau * np.arange(2000) / 10) / math.tau).tolist()
    rows = make_recording(
        make_series(phases, cons=6), make_series(phases, svid=6, cons=6, elev=0)
    )
    slices = collect_dicts(
        run("glonass_clock_slices", observations=rows), "slice_start"
    )
    assert [row["n_samples"] for row in slices] == [100] * 20
    expected_residual = pytest.approx(0.3 / math.sqrt(2) * 28 / 1602, rel=1e-3)
    assert tuple(slices[-1].values()) == (
        1,
        "R05",
        time_at(190),
        100,
        expected_residual,
        None,
        1602,
        1246.6,
    )


def test_unprocessed_inputs_are_sorted_by_path(run):
    pending_paths = [
        f"raw/{receiver}/a_v325.bin.zip" for receiver in ("é", "b", "B", "a b")
    ]
    other_paths = [
        "raw/c/a_v325.bin",
        "raw/c/d/a_v325.bin.zip",
        "raw/c_v2/a_v325.bin.zip",
    ]
    other_paths += [
        "raw/c/a_v326.bin.zip",
        "out/c/a_v326_lvl0.pq",
        "out/b/a_v325_lvl0.parquet",
    ]
    listing = [{"path": path} for path in pending_paths * 2 + other_paths]
    unprocessed_df = run("missing_inputs", archive_listing=listing)
    assert unprocessed_df.dtypes == [
        (name, "string") for name in ("path", "version", "output_path")
    ]
    assert collect_column(unprocessed_df, "path") == sorted(pending_paths)
    assert collect_column(unprocessed_df, "output_path")[0] == "out/B/a_v325_lvl0.pq"
