"""Tests for loading CSV logs from commercial receivers."""

from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from skyripple.cli import main
from skyripple.jobs.logs import (
    load_logs,
    build_log_report,
    log_table,
    read_conflicting_logs,
)
from skyripple.plans import sql
from skyripple.session import CHUNK_BYTES
from skyripple.sources.logs import MINUTE_LOG, SIGNAL_LOG
from tests.builders import time_at, collect_column, collect_dicts, write_files
from tests.comparison import assert_same_rows, run_sql

# A synthetic signal log with deliberately malformed lines.
SIGNAL_LINES = [
    "1.0,2356,G01,GPS_L1CA,Main,1,2,3,4,5",
    "-----",
    " 1.05 , 2356.0 , G01 ,GPS_L1CA,Main,0,nan,3, 4.5e1 ,5,extra",
    "TOW [s],WN [w],SVID",
    "",
    '1.1,2356,"G02,,Main,1d,Infinity',
    "1.2,2356.5,G01",
]


def test_minute_log_declares_all_fields():
    assert len(set(MINUTE_LOG.fields)) == 62


@pytest.mark.parametrize(
    ("table", "log_format", "statement"),
    [
        ("ismr_lines", MINUTE_LOG, "ismr_ingest"),
        ("signal_lines", SIGNAL_LOG, "signal_log_ingest"),
    ],
)
def test_parsed_lines_match_reference_sql(
    spark, data_dir, tmp_path, table, log_format, statement
):
    lines = pq.read_table(f"{data_dir}/{table}.parquet").sort_by("line_no")
    logs = defaultdict(bytes)
    for row in lines.to_pylist():
        name = f"station_id={row.get('station_id')}/log_id={row['log_id']}{log_format.ending}"
        logs[name] += f"{row['line']}\n".encode()
    assert load_logs(spark, write_files(tmp_path / "in", logs), str(tmp_path)) == len(
        logs
    )
    stored = log_table(spark, str(tmp_path), log_format)
    assert_same_rows(
        stored.rows().toArrow(), run_sql(sql.render_statement(statement), data_dir)
    )
    assert stored.rows().count() + stored.quarantine().count() == len(lines)


def test_invalid_fields_become_null_and_invalid_times_quarantine_the_line(
    spark, tmp_path
):
    logs = {
        "log_id=7.csv": "\n".join(SIGNAL_LINES).encode(),
        "log_id=7.ismr": b"",
        "a.txt": b"?",
    }
    main(["load-logs", write_files(tmp_path / "in", logs), str(tmp_path)])
    table = log_table(spark, str(tmp_path), SIGNAL_LOG)
    assert [
        tuple(row.values())[1:] for row in collect_dicts(table.rows(), "line_no")
    ] == [
        (2, time_at(1.05), 2356, 1.05, " G01 ", "GPS_L1CA", 0.0, None, 45.0),
        (5, time_at(1.1), 2356, 1.1, '"G02', None, None, None, None),
    ]
    reasons = collect_column(
        table.quarantine().where("path = 'log_id=7.csv'"), "reason", "line_no"
    )
    assert reasons == ["header", "header", "bad_tow", "bad_tow", "bad_wn"]
    assert [
        tuple(row.values())
        for row in collect_dicts(build_log_report(spark, str(tmp_path)), "kind")
    ] == [
        ("ismr", 7, 0, 0, 0, 0, 0, None, None),
        ("signal", 7, 7, 2, 3, 0, 2, time_at(1.05), time_at(1.1)),
    ]


def test_loaded_log_is_skipped_unless_redo_is_set(spark, tmp_path):
    def load(pseudorange, redo=False):
        input_dir = write_files(
            tmp_path / "in", {"rx é/a.csv": b"\n\n1,2356,,,,%d\n" % pseudorange}
        )
        n_loaded = load_logs(spark, input_dir, str(tmp_path), redo=redo)
        return n_loaded, collect_column(
            log_table(spark, str(tmp_path), SIGNAL_LOG).rows(), "pr"
        )

    assert [load(1), load(2), load(3, redo=True)] == [(1, [1]), (0, [1]), (1, [3])]


def test_log_with_duplicate_id_is_reported_until_loaded(spark, tmp_path):
    paths = [f"station_id={n}/log_id=7.ismr" for n in (101, 102)]
    input_dir = write_files(tmp_path / "in", dict.fromkeys(paths, b"2356,60,1"))
    for inputs, redo, expected in (("", False, paths), (paths[0], True, paths[::-1])):
        assert load_logs(spark, input_dir, str(tmp_path), inputs, redo) == 1
        load_logs(spark, input_dir, str(tmp_path))
        (row,) = collect_dicts(read_conflicting_logs(spark, str(tmp_path)))
        assert [row["path"], row["loaded_path"], row["reason"]] == [
            *expected,
            "duplicate_log_id",
        ]


def test_line_numbers_are_continuous_across_chunks(spark, tmp_path, set_limit):
    set_limit(CHUNK_BYTES, 192)
    # Every seventh line is blank, and some lines span several chunks.
    lines = [
        f"2356,{' ' * 600 * (n % 50 == 1)}{60 + n},1" if n % 7 else ""
        for n in range(498)
    ]
    content = "".join(f"{line}\r\n" for line in lines).encode()
    input_dir = write_files(
        tmp_path / "in", {f"station_id={n}/a.ismr": content for n in (101, 102)}
    )
    load_logs(spark, input_dir, str(tmp_path))
    rows = collect_dicts(
        log_table(spark, str(tmp_path), MINUTE_LOG).rows(), "station_id", "line_no"
    )
    assert [(row["station_id"], row["line_no"], row["datetime"]) for row in rows] == [
        (station_id, n, time_at(n))
        for station_id in (101, 102)
        for n in range(498)
        if n % 7
    ]
    assert collect_column(build_log_report(spark, str(tmp_path)), "n_lines") == [
        498,
        498,
    ]
