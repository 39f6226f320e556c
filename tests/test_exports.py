"""Tests for per-recording level-0 and level-1 exports. Uploads are synthetic; some are corrupt."""

import pyarrow.parquet as pq
import pytest

from skyripple.cli import main
from skyripple.jobs.level1 import describe_level1_files, export_level1
from tests.builders import (
    time_at,
    collect_column,
    collect_dicts,
    v325_record,
    write_files,
    make_zip,
)


def test_level1_export_uses_legacy_names_and_reports_every_input(spark, tmp_path):
    unordered_records = (
        v325_record(2, 9) + v325_record(1, 9, elev=-3) + v325_record(3, 2)
    )
    uploads = {
        "rx1/a_v325.bin.zip": make_zip({"a_v325.bin": v325_record(5)}),
        "rx2/a_v325.bin.zip": make_zip({"a_v325.bin": unordered_records}),
        "rx2/b_v325.bin": unordered_records,
        "rx2/c_v325.bin.zip": make_zip({"c_v325.bin": b""}),
        "rx3/a_v325.bin.zip": b"?",
    }
    input_dir = write_files(tmp_path / "in", uploads)
    output_dir = tmp_path / "out"
    main(["export-lvl1", input_dir, str(output_dir), "rx1"])
    report_df = export_level1(spark, input_dir, str(output_dir))
    assert collect_column(report_df, "reason", "path") == [
        "name_clash",
        None,
        "skipped",
        None,
        "bad_archive",
    ]
    file_names = sorted(path.name for path in output_dir.iterdir())
    assert file_names == ["a_v325lvl1_alt.pq", "c_v325lvl1_alt.pq"]
    exported = pq.read_table(output_dir / file_names[0]).to_pydict()
    assert list(exported) == "Datetime PRN Sig_Phi_L1 cycleslips SNR az el".split()
    assert (exported["PRN"], exported["Datetime"]) == (
        ["G02", "G09", "G09"],
        [time_at(3), time_at(1), time_at(2)],
    )
    summaries = collect_dicts(
        describe_level1_files(report_df, str(output_dir)), "output_name"
    )
    assert [tuple(row.values())[2:-1] for row in summaries] == [
        (3, 2, 0, time_at(3), time_at(2), pytest.approx(10**4.1), -3),
        (0, 0, 0, None, None, None, None),
    ]
