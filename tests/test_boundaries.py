"""Boundary-case tests for audits, station enrichment, maps and legacy detrend on synthetic rows."""

import math

import numpy as np
import pytest

from skyripple.operators.filters import detrending_filter
from tests.builders import (
    INF,
    NAN,
    time_at,
    collect_column,
    delivery,
    collect_dicts,
    minute,
    make_recording,
    make_series,
    make_station,
)

L1_HZ, L2_HZ = 1575.42e6, 1227.6e6


def assert_rows_equal(df, *expected):
    """Assert that `df`, sorted by all columns, equals `expected` within a float tolerance."""
    assert [tuple(row.values()) for row in collect_dicts(df, *df.columns)] == [
        tuple(pytest.approx(v, abs=1e-5) if isinstance(v, float) else v for v in row)
        for row in expected
    ]


def make_series_at_times(*seconds, **fields):
    return make_series(
        [1.0] * len(seconds), datetime=lambda n: time_at(seconds[n]), **fields
    )


def test_legacy_repair_uses_ten_second_medians_and_maps_back_to_records(run):
    # The phase rises by 2 cycles per second, with slips at second 5 and at the last sample.
    cycles = [100.0 + 2 * n + 9 * (n >= 5) + 9 * (n == 19) for n in range(20)]
    rows = make_recording(
        make_series(cycles, fs=1),
        make_series([7.0], start=3),
        make_series([5.0, 6.0], svid=6),
    )
    rows += make_recording(
        make_series([1.0], snr1=0), make_series([1.0], cons=5), file_id=2
    )
    expected_repairs = [(n in (0, 5), 2 * math.tau * (n + 1)) for n in range(19)] + [
        (True, None)
    ]
    assert_rows_equal(
        run("bin_median_slip_repair", observations=rows).select(
            "rec_no", "slip", "repaired"
        ),
        *((n, *row) for n, row in enumerate(expected_repairs)),
        (21, False, 5 * math.tau),
        (22, False, 6 * math.tau),
    )
    filtered = detrending_filter(10).run(2 * math.tau * np.arange(1, 20)).tolist()
    filtered_short = detrending_filter(10).run(math.tau * np.array([5, 6])).tolist()
    mapped_df = run("detrend_map_back", observations=rows)
    actual = collect_column(mapped_df, "detrended_cph1", "file_id", "rec_no")
    assert actual == pytest.approx(
        [*filtered, None, filtered[3], *filtered_short, None, None]
    )


def test_range_change_common_to_both_bands_gives_zero_detrended_tec(run):
    ranges = [2e7 + 3 * n + 0.01 * math.sin(n) for n in range(600)]
    l1_phase, l2_phase = (
        [range_m * freq_hz / 299_792_458 for range_m in ranges]
        for freq_hz in (L1_HZ, L2_HZ)
    )
    rows = make_recording(
        *(
            make_series(l1_phase, cons=cons, cph2=l2_phase.__getitem__)
            for cons in (0, 1)
        )
    )
    actual = collect_column(run("tec_detrended", observations=rows), "tec12", "rec_no")
    assert (
        actual[:600] == pytest.approx([0] * 600, abs=1e11)
        and actual[600:] == [None] * 600
    )


def test_station_enrichment_uses_file_position_and_drops_incomplete_rows(run):
    # 0.008 degrees of latitude is 890 m, and 0.01 degrees is 1,112 m.
    recordings = [
        delivery(1, 10.008),
        delivery(2, 10.01),
        delivery(3, 30.0),
        delivery(4, 40.0),
    ]
    stations = [
        make_station(1, 10.0, 20.0, inclination=-63.43494882),
        make_station(3, 30.0, 20.0, code=None),
    ]
    stations.append(make_station(4, 40.0, 20.0, inclination=None))
    rows = [
        *map(minute, (1, 1, 2, 3, 4, 5)),
        minute(n=1, tau=INF),
        minute(n=2, cycleslips=None),
    ]
    enriched_df = run(
        "station_enriched_minutes",
        legacy_minutes=rows,
        recordings=recordings,
        stations=stations,
    )
    result_df = enriched_df.select(
        "file_id", "station_id", "code", "lat0", "lon0", "dip0"
    )
    assert_rows_equal(result_df, *[(1, 1, "ABC", 10.008, 20.0, -45.0)] * 2)


def test_logged_minute_replaces_entire_export_row(run):
    def make_export(prn, phi, s4):
        return {
            "station_id": 1,
            "minbin": time_at(),
            "prn": prn,
            "phi60_1": phi,
            "s4l1": s4,
        }

    exports = [
        make_export("G01", "0.5", 0.1),
        make_export("G02", "10", 0.2),
        make_export("G02", "9", 0.3),
    ]
    exports += [make_export("G02", "nan", 0.4), make_export(None, "1", 0.5)]
    lines = [
        {
            "log_id": log_id,
            "line_no": line_no,
            "station_id": 1,
            "line": f"2356,60,1{',' * 11}{phi}",
        }
        for log_id, line_no, phi in ((1, 9, 0.6), (2, 0, 0.7), (2, 1, 0.8))
    ]
    merged_df = run("ismr_merge_minutes", ref_minutes=exports, ismr_lines=lines)
    result_df = merged_df.select("prn", "phi60_1", "s4l1", "source")
    assert_rows_equal(
        result_df, ("G01", 0.8, None, "log"), ("G02", 10.0, 0.2, "export")
    )


def test_builds_inventory_and_backlog_from_listing(run):
    sizes = [
        ("raw/a/x_v325.bin", 5),
        ("raw/a/x_v325.bin", 9),
        ("raw/a/x_v325.bin.zip", None),
    ]
    sizes += [
        ("raw/a/y.bin", 1),
        ("out/a/y_lvl0.pq", 1),
        ("out/b/z_lvl3.pq", 1),
        ("raw/c.BIN", 1),
    ]
    listing = [{"path": path, "size_bytes": size} for path, size in sizes]
    output_paths = "out/a/x_v325_lvl0.pq", "out/a/x_v325_lvl3.pq"
    assert_rows_equal(
        run("file_inventory", archive_listing=listing),
        ("out/a/y_lvl0.pq", "lvl0", True, None, None, "out/a/y_lvl3.pq"),
        ("out/b/z_lvl3.pq", "lvl3", False, None, None, None),
        ("raw/a/x_v325.bin", "bin", True, "v325", *output_paths),
        ("raw/a/x_v325.bin.zip", "binzip", True, "v325", *output_paths),
        ("raw/a/y.bin", "bin", True, None, "out/a/y_lvl0.pq", "out/a/y_lvl3.pq"),
        ("raw/c.BIN", "bin", True, None, None, None),
    )
    backlog_df = run("archive_backlog", archive_listing=listing)
    assert_rows_equal(
        backlog_df, ("a", 2, 1, 0, 0, 1, 9, 0), ("b", 0, 0, 0, 0, 0, 0, 1)
    )


def test_counts_gaps_over_two_seconds_in_record_or_time_order(run):
    rows = make_recording(
        make_series_at_times(
            0, 2, 4.000001, 1, 1, elev=lambda n: 89 + n % 3, snr1=lambda n: n
        ),
        make_series_at_times(9, svid=6, cph1=NAN),
        make_series_at_times(10, cons=5),
        make_series_at_times(-1, cons=6, svid=255),
    )
    audit_df = run("recording_audit", observations=rows)
    assert_rows_equal(
        audit_df, (1, 8, time_at(-1), time_at(10), 1, 1, 6, 2, 1, 1, 1, 1, 1, 1)
    )
    assert_rows_equal(
        run("sample_intervals", observations=rows),
        (1, "G05", 4, 0.0, 1.0, 2.000001, 1, 1),
        (1, "G06", 0, None, None, None, 0, 0),
    )


def test_dedupe_keeps_first_record_per_epoch_and_treats_missing_values_as_equal(run):
    rows = make_recording(
        make_series_at_times(
            0, 0, 1, 1, cph1=[0.0, NAN, None, 5.0].__getitem__, elev=lambda n: n
        )
    )
    result_df = run("dedupe_epochs", observations=rows).select(
        "elev", "cph1", "n_records", "differing"
    )
    assert_rows_equal(result_df, (0, None, 2, False), (2, None, 2, True))


def test_unpivots_only_bands_with_snr_or_phase(run):
    rows = make_recording(
        make_series([0.0], rng1=0.0, cph2=7.0, rng3=9.0),
        make_series([1.0], cons=1, svid=133),
    )
    assert_rows_equal(
        run("observations_to_long", observations=rows).drop("file_id", "datetime"),
        (0, 1, "G05", "GPS_L1CA", 1575.42, 0.0, None, 40.0),
        (0, 2, "G05", "GPS_L2C", 1227.6, None, 7.0, None),
        (1, 1, "S133", None, None, None, 1.0, 40.0),
    )


def test_peak_and_tracking_loss_use_only_high_elevation_minutes(run):
    # An SNR that alternates by 10 dB gives an S4 of 9 / 11.
    def make_scintillating_series(svid, n_samples=600, swing_db=10, **fields):
        phases = [0.0 if i == 100 else 1e8 + i for i in range(n_samples)]
        return make_series(
            phases, svid, snr1=lambda i: 30 + swing_db * (i % 2), **fields
        )

    low_elevation = make_scintillating_series(
        1, swing_db=20, elev=lambda i: 20 + bool(i)
    )
    rows = make_recording(
        low_elevation,
        make_scintillating_series(2, n_samples=590, swing_db=20),
        make_scintillating_series(4),
        make_scintillating_series(3),
    )
    peak_df = run("peak_window_extract", observations=rows).select(
        "prn", "datetime", "peak_s4"
    )
    assert_rows_equal(peak_df, *(("G03", time_at(n / 10), 9 / 11) for n in range(400)))
    losses_df = run("tracking_loss_by_s4", observations=rows)
    assert_rows_equal(
        losses_df, ("G", 1, 8, 2, 1200, 2, 2, 1.0), ("G", 1, 9, 1, 590, 1, 1, 1.0)
    )


def test_footprint_is_closed_ring_that_can_cross_antimeridian(run):
    ring = collect_dicts(
        run("station_footprints", stations=[make_station(1, 0.0, 179.0)]), "point_no"
    )
    radius_deg = 60 - math.degrees(math.asin(6371 / 6721 * math.sqrt(3) / 2))
    endpoints = [ring[n][name] for n in (0, -1) for name in ("lat", "lon")]
    assert len(ring) == 360 and endpoints == pytest.approx([radius_deg, 179] * 2)
    assert max(point["lon"] for point in ring) == pytest.approx(
        179 + radius_deg, abs=1e-3
    )


def test_map_cells_round_down_and_hours_use_local_solar_time(run):
    rows = [
        minute(n=0, s4=0.2),
        minute(n=0, s4=0.2),
        minute(n=14, s4=0.4, sig_phi_l1=0.15),
    ]
    rows += [minute(n=15, s4=0.9), minute(n=1, elev=20.0), minute(n=2, s4=NAN)]
    tables = {
        "legacy_minutes": rows,
        "recordings": [delivery(1, -0.5, -3.75)],
        "stations": [make_station(1, -0.5, -3.75, inclination=-6.0)],
    }
    assert_rows_equal(
        run("scintillation_map", **tables),
        (time_at(), -1, -4, 2, 1, 1, 0.3, 0.4, 0.1),
        (time_at(minutes=15), -1, -4, 1, 1, 1, 0.9, 0.9, 0.05),
    )
    # Local midnight is at 00:15.
    hourly_df = run("occurrence_by_dip_and_hour", **tables)
    assert_rows_equal(
        hourly_df,
        (-10, 3, 0, 1, 1, 1, 1.0, 0.9, 0.05),
        (-10, 3, 23, 2, 1, 1, 0.5, 0.3, 0.1),
    )


def test_sky_profile_wraps_azimuth_360_and_clamps_zenith(run):
    rows = [
        minute(n=0, azim=360.0, s4=0.1),
        minute(n=1440, elev=80.0, azim=29.9, s4=0.2),
    ]
    rows += [
        minute(n=1, elev=0.0, azim=30.0, s4=0.8),
        minute(n=2, elev=-0.1),
        minute(3),
    ]
    profile_df = run("station_sky_profile", legacy_minutes=rows)
    assert_rows_equal(
        profile_df,
        (101, 0, 80, 2, 2, 0.15, 0.2, 0.75),
        (101, 30, 0, 1, 1, 0.8, 0.2, 4.0),
    )


def test_position_check_flags_receiver_using_median_fix(run):
    lats = [0.0, 10.5, 10.515625, 80.0, NAN]
    lons = [0.0, 20.5, 20.5, 0.0, 1.0]
    rows = make_recording(
        make_series_at_times(
            *range(5), cons=5, lat=lats.__getitem__, lon=lons.__getitem__
        )
    )
    assert_rows_equal(
        run(
            "receiver_position_check",
            observations=rows + make_recording(make_series_at_times(0), file_id=9),
        ),
        (1, 3, 10.515625, 20.5, 10.5, 20.5, math.radians(0.015625) * 6371.0088, True),
        (9, 0, *[None] * 6),
    )
