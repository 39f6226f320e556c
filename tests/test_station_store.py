"""Tests for the level-3 store partitioned by station and day. Some files are corrupted on purpose."""

from datetime import date

import pytest

from skyripple.cli import main
from skyripple.jobs.station_store import UNMATCHED, StationStore, summarize_station_days
from tests.builders import (
    time_at,
    collect_column,
    delivery,
    collect_dicts,
    make_df,
    make_recording,
    make_series,
    corrupt_files,
    make_station,
    write_parquet,
)


def test_merge_replaces_whole_recordings_and_read_prunes_partitions(
    spark, tmp_path, monkeypatch
):
    series_by_file = {
        1: make_series([1.0], svid=1) + make_series([1.0], svid=2, start=86400 * 2),
        2: make_series([1.0], svid=3) + make_series([1.0], svid=4, start=86400),
        3: make_series([1.0], svid=5),
        4: make_series([1.0], svid=6),
        5: make_series([1.0], svid=7),
        6: make_series([1.0], cons=5),
    }
    rows = [
        row
        for n, series in series_by_file.items()
        for row in make_recording(series, file_id=n)
    ]
    observations = make_df(spark, "observations", rows)
    stations = make_df(
        spark,
        "stations",
        [make_station(101, 10.0, 20.0), make_station(102, 30.0, 20.0)],
    )
    first_batch = [delivery(1, name="a"), delivery(3, lat=30.0), delivery(5, name="b")]
    second_batch = [delivery(2, name="a"), delivery(4, lat=50.0), delivery(6, name="b")]
    store = StationStore(spark, tmp_path)

    def merge(deliveries):
        return store.merge(
            make_df(spark, "recordings", deliveries), observations, stations
        )

    def fail_before_appending_deliveries(name, *args):
        assert name == "rows", "stopped on purpose"
        StationStore._append(store, name, *args)

    assert store.read().isEmpty() and merge(first_batch) == 3
    with monkeypatch.context() as patch, pytest.raises(
        AssertionError, match="on purpose"
    ):
        patch.setattr(store, "_append", fail_before_appending_deliveries)
        merge(second_batch)
    assert collect_column(store.read(), "prn", "prn") == ["G01", "G02", "G05", "G07"]
    assert (merge(second_batch), merge(first_batch + second_batch)) == (3, 0)
    summary = collect_dicts(
        summarize_station_days(store.read()), "station", "day_start"
    )
    assert [tuple(row.values()) for row in summary] == [
        (station, time_at(86400 * day), 1, 1, 1, 1, 0, 0, None)
        for station, day in (("101", 0), ("101", 1), ("102", 0), (UNMATCHED, 0))
    ]

    corrupt_files(tmp_path, "rows/station=*[2d]/*/*/*.parquet")
    assert collect_column(store.read(stations=[101, 999]), "prn", "prn") == [
        "G03",
        "G04",
    ]
    corrupt_files(tmp_path, "rows/*/day=2025-03-0[24]/*/*.parquet")
    assert collect_column(store.read(days=[date(2025, 3, 3), "2025-03-04"]), "prn") == [
        "G04"
    ]
    assert store.read([102], ["2025-03-03"]).isEmpty()


def test_relocate_reassigns_stations_and_copy_keeps_only_current_rows(spark, tmp_path):
    series_by_file = {
        n: make_series([1.0], svid=n) + make_series([1.0], svid=n, start=86400)
        for n in (1, 2, 3)
    }
    rows = [
        row
        for n, series in series_by_file.items()
        for row in make_recording(series, file_id=n)
    ]
    observations = make_df(spark, "observations", rows)
    store = StationStore(spark, tmp_path / "old")
    all_deliveries = [
        delivery(1),
        delivery(2, lat=30.0, name="b"),
        delivery(3, lat=30.0, name="b"),
    ]
    one_station = [make_station(101, 10.0, 20.0)]
    two_stations = [make_station(101, 10.0, 20.0), make_station(102, 30.0, 20.0)]

    def merge(deliveries, stations):
        stations = make_df(spark, "stations", stations)
        return store.merge(
            make_df(spark, "recordings", deliveries), observations, stations
        )

    def collect_station_prns(df):
        return [(row["station"], row["prn"]) for row in collect_dicts(df, "prn")]

    merge(all_deliveries[:2], one_station)
    original_rows = collect_dicts(store.read().drop("station"), "prn", "minbin")
    write_parquet(tmp_path / "stations.parquet", "stations", two_stations)
    main(["relocate", store.root, "--stations", f"{tmp_path}/stations.parquet"])
    assert collect_station_prns(store.read([102, UNMATCHED])) == [("102", "G02")] * 2
    assert [
        store.relocate(make_df(spark, "stations", stations))
        for stations in (two_stations, one_station)
    ] == [0, 1]
    assert collect_dicts(store.read().drop("station"), "prn", "minbin") == original_rows

    # A newer delivery replaces a recording no matter how many times it was relocated.
    assert merge(all_deliveries, two_stations) == 1
    copied_store = store.copy_to(tmp_path / "new")
    raw_df = spark.read.parquet(f"{copied_store.root}/rows")
    assert collect_station_prns(raw_df) == [(101, "G01")] * 2 + [(102, "G03")] * 2
    corrupt_files(tmp_path, "old/rows/*/*/*/*.parquet")
    main(
        [
            "station",
            copied_store.root,
            "102",
            "--days",
            "2025-03-03",
            "--output",
            f"{tmp_path}/read",
        ]
    )
    assert collect_station_prns(spark.read.parquet(f"{tmp_path}/read")) == [
        ("102", "G03")
    ]
    with pytest.raises(ValueError, match="already holds"):
        copied_store.copy_to(store.root)
