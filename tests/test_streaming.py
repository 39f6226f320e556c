"""Tests for the streaming jobs, each stopped and restarted between batches."""

import numpy as np
import pytest

from skyripple.jobs.convert import convert, level0_table, build_upload_report
from skyripple.jobs.deliveries import delivery_table
from skyripple.operators.stations import with_stations
from skyripple.plans import sql
from skyripple.sources.tables import read_tables
from skyripple.streaming import highpass, minutes, samples, uploads
from tests.builders import (
    NAN,
    Inbox,
    time_at,
    collect_column,
    delivery,
    collect_dicts,
    make_df,
    minute,
    make_recording,
    make_series,
    corrupt_files,
    make_station,
    make_track,
    v325_record,
    write_files,
    write_parquet,
    make_zip,
)
from tests.comparison import assert_same_rows, run_sql


@pytest.fixture
def minute_feed(spark, tmp_path):
    inbox = Inbox(spark, tmp_path, "legacy_minutes")
    recordings = [delivery(1), delivery(2), delivery(3, lat=50.0)]
    write_parquet(tmp_path / "recordings.parquet", "recordings", recordings)
    write_parquet(
        tmp_path / "stations.parquet", "stations", [make_station(101, 10.0, 20.0)]
    )
    static_dfs = read_tables(spark, str(tmp_path), "recordings", "stations")
    return inbox, with_stations(inbox.stream, *static_dfs)


def test_s4_includes_late_samples(spark, tmp_path):
    inbox = Inbox(spark, tmp_path, "observations")
    table = samples.s4_table(spark, f"{tmp_path}/out")
    rows = make_recording(
        make_series([1.0] * 150, fs=1, snr1=lambda n: n % 9 * 5),
        make_series([1.0], cons=None),
    )
    for batch in (rows[100:] + rows[:100:2], rows[1:100:2]):
        inbox.receive(batch)
        samples.start_s4(table, inbox.stream).awaitTermination()
        actual = table.rows().select(*samples.S4_COLUMNS).toArrow()
        assert_same_rows(
            actual, run_sql(sql.render_statement("s4_by_minute"), tmp_path)
        )


@pytest.mark.parametrize(
    ("open_table", "start", "count"),
    [
        (samples.s4_table, samples.start_s4, "n_snr_1"),
        (samples.arcs_table, samples.start_arcs, "n_samples"),
    ],
)
def test_batch_is_stateless_and_reads_only_affected_day_partitions(
    spark, tmp_path, open_table, start, count
):
    inbox = Inbox(spark, tmp_path, "observations")
    table = open_table(spark, f"{tmp_path}/out")
    inbox.receive(
        make_recording(*(make_series([1.0], start=86400 * day) for day in (0, 1, 100)))
    )
    start(table, inbox.stream).awaitTermination()
    corrupt_files(tmp_path, "out/*/*/day=2025-*[30]/*.parquet")
    inbox.receive(make_recording(make_series([1.0])))
    query = start(table, inbox.stream)
    query.awaitTermination()
    assert not query.lastProgress.stateOperators
    assert collect_column(table.rows(["day=2025-03-02"]), count) == [2]


def test_late_sample_merges_arcs_and_batch_replay_is_idempotent(spark, tmp_path):
    inbox = Inbox(spark, tmp_path, "observations")
    table = samples.arcs_table(spark, f"{tmp_path}/out")
    seconds = [-3, -3, -1, 3, 5.000001, 1]
    rows = make_recording(
        make_series([1.0], svid=9),
        *(make_series([1.0], start=second) for second in seconds),
    )
    for batch, expected_counts in ((rows[:-1], [3, 1, 1, 1]), (rows[-1:], [5, 1, 1])):
        inbox.receive(batch)
        samples.start_arcs(table, inbox.stream).awaitTermination()
        assert (
            collect_column(
                samples.read_merged_arcs(table), "n_samples", "prn", "arc_start"
            )
            == expected_counts
        )

    # Simulate a crash after the last batch was written but before it reached the commit log.
    for commit_file in ("1", ".1.crc"):
        (tmp_path / "out/progress/commits" / commit_file).unlink()
    samples.start_arcs(table, inbox.stream).awaitTermination()
    actual = samples.read_merged_arcs(table).toArrow()
    assert_same_rows(actual, run_sql(sql.render_statement("tracking_arcs"), tmp_path))


def test_highpass_filter_state_survives_restarts(spark, tmp_path):
    inbox = Inbox(spark, tmp_path, "signal_obs")
    root = f"{tmp_path}/out"
    rows = make_track(
        (1e8 + np.arange(300) * 40 + np.sin(np.arange(300))).tolist(), "phase"
    )
    rows[5]["phase"], rows[6]["sig"] = NAN, None
    rows[100]["datetime"], rows[200]["datetime"] = rows[99]["datetime"], time_at(1)
    for batch in (rows[:100][::-1], rows[100:101], rows[101:]):
        inbox.receive(batch)
        highpass.start_highpass(root, inbox.stream).awaitTermination()
    actual = highpass.read_highpass_output(spark, root).toArrow()
    assert len(actual) == 296
    assert_same_rows(actual, run_sql(sql.render_statement("live_highpass"), tmp_path))


def test_matching_drops_duplicates_but_keeps_revisions(spark, tmp_path, minute_feed):
    (minute_inbox, stream), ref_inbox = minute_feed, Inbox(
        spark, tmp_path, "ref_minutes"
    )
    table = minutes.match_table(spark, f"{tmp_path}/out")

    def make_ref_row(n, phi_text):
        return {
            "station_id": 101,
            "minbin": time_at(minutes=n),
            "prn": "G01",
            "phi60_1": phi_text,
        }

    batches = [
        (
            [
                minute(n=0),
                minute(n=0),
                minute(n=2, cycleslips=10),
                minute(n=1440 * 100),
            ],
            [make_ref_row(1, "0.20"), make_ref_row(2, "0.3")],
        ),
        (
            [minute(n=1), minute(n=0), minute(n=3)],
            [
                make_ref_row(0, "0.1"),
                make_ref_row(0, "nan"),
                make_ref_row(1, " 2e-1"),
                make_ref_row(1, "0.25"),
            ],
        ),
        ([minute(n=1)], [make_ref_row(1, "0.25")]),
    ]
    for minute_rows, ref_rows in batches:
        minute_inbox.receive(minute_rows)
        ref_inbox.receive(ref_rows)
        query = minutes.start_matching(table, stream, ref_inbox.stream)
        query.awaitTermination()
        assert not query.lastProgress.stateOperators
        corrupt_files(tmp_path, "out/seen/*/day=2025-06-10/*.parquet")
    matches_df = table.rows().drop("day")
    assert collect_column(matches_df, "ref_phi", "ref_phi") == [0.1, 0.2, 0.25]
    assert_same_rows(
        matches_df.toArrow(), run_sql(sql.render_statement("minute_matches"), tmp_path)
    )


def test_station_status_is_not_overwritten_by_older_minutes(
    spark, tmp_path, minute_feed
):
    (inbox, stream), table = minute_feed, minutes.status_table(spark, f"{tmp_path}/out")
    batches = [
        [minute(n=5, prn="G02", s4=0.3), minute(n=6, s4=NAN), minute(3, n=9)],
        [
            minute(n=4, prn="E01", s4=0.9),
            minute(2, n=5, s4=0.3),
            minute(2, n=5, prn="G02"),
        ],
    ]
    for batch in batches:
        inbox.receive(batch)
        minutes.start_status(table, stream).awaitTermination()
    (status,) = collect_dicts(table.rows())
    assert tuple(status.values()) == (
        101,
        "ABC",
        time_at(minutes=5),
        2,
        0.3,
        "G01",
        True,
    )
    assert_same_rows(
        table.rows().toArrow(),
        run_sql(sql.render_statement("station_status"), tmp_path),
    )


def test_uploads_are_converted_once_on_arrival(spark, tmp_path):
    table = level0_table(spark, f"{tmp_path}/out", key="path")
    upload_dir = tmp_path / "up loads"
    content = v325_record(1) + v325_record(2, svid=6) + v325_record(3, svid=255)
    # The corrupt and empty files are synthetic test cases.
    batches = [
        {"rx é/a_v325.bin": content, "rx é/b_v326.bin": b"?"},
        {
            "rx é/a_v325.bin.zip": make_zip({"a_v325.bin": content}),
            "rx é/c_v325.bin": b"",
        },
    ]
    for batch in batches:
        uploads.watch_uploads(table, write_files(upload_dir, batch))
    assert [
        tuple(row.values())[2:]
        for row in collect_dicts(build_upload_report(table), "path")
    ] == [
        ("ok", 2, 2, time_at(1), time_at(2)),
        ("ok", 2, 2, time_at(1), time_at(2)),
        ("bad_content", 0, 0, None, None),
        ("ok", 0, 0, None, None),
    ]


def test_late_event_for_older_delivery_is_ignored(spark, tmp_path):
    inbox = Inbox(spark, tmp_path, "recordings")
    table = delivery_table(spark, f"{tmp_path}/out")
    rows = [
        row
        for n in (1, 2)
        for row in make_recording(make_series([1.0], svid=n), file_id=n)
    ]
    observations = make_df(spark, "observations", rows)
    old_delivery, new_delivery, empty_delivery = (
        delivery(n, name="a", arrived=n) for n in (1, 2, 3)
    )
    for batch in ([new_delivery], [old_delivery, empty_delivery]):
        inbox.receive(batch)
        uploads.start_level3(
            table, inbox.stream, lambda: observations
        ).awaitTermination()
    assert collect_column(table.rows(), "prn") == ["G02"]


def test_delivery_event_reads_only_its_own_records(spark, tmp_path):
    files = {f"{day}_v325.bin": v325_record(86400 * day, svid=day) for day in (1, 2, 3)}
    converted_df = convert(
        spark, write_files(tmp_path / "in", files), str(tmp_path), "*"
    )
    delivery_events = [
        row | {"arrived_at": time_at()}
        for row in collect_dicts(converted_df, "path")[::2]
    ]
    corrupt_files(tmp_path, "lvl0/rows/*/day=2025-03-04/*.parquet")
    inbox = Inbox(spark, tmp_path, "recordings")
    table = delivery_table(spark, f"{tmp_path}/out")
    inbox.receive(delivery_events)
    level0 = level0_table(spark, str(tmp_path))
    uploads.start_level3(table, inbox.stream, lambda: level0).awaitTermination()
    assert collect_column(table.rows(), "prn", "prn") == ["G01", "G03"]
