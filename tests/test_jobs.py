"""Tests for batch job outputs, resumability and idempotency."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from skyripple.cli import main
from skyripple.jobs.convert import convert, level0_table
from skyripple.jobs.deliveries import delivery_table, merge_deliveries
from skyripple.jobs.level1 import write_level1
from tests.builders import (
    time_at,
    collect_column,
    delivery,
    collect_dicts,
    make_df,
    make_recording,
    make_series,
    corrupt_files,
    v325_record,
    write_files,
    make_zip,
)


def records(n, start=0, **fields):
    return b"".join(
        v325_record(start + i / 10, cph1=1e8 + 50 * i, **fields) for i in range(n)
    )


def outcomes_by_path(report_df):
    return {
        row["path"]: (row["status"], row["n_rows"]) for row in collect_dicts(report_df)
    }


def test_convert_resumes_and_retries_without_duplicates(spark, tmp_path):
    # The first archive is synthetic and deliberately corrupt.
    uploads = {
        "raw/a_v325.bin.zip": b"not an archive",
        "raw/b_v325.bin": records(3),
        "raw/b_v325.bin.zip": make_zip({"b_v325.bin": records(9)}),
        "raw/c_v325.bin": b"",
    }
    input_dir = write_files(tmp_path / "in", uploads)
    output_dir = str(tmp_path / "out")
    table = level0_table(spark, output_dir)
    assert outcomes_by_path(convert(spark, input_dir, output_dir, "raw/*")) == {
        "raw/a_v325.bin.zip": ("failed", None),
        "raw/b_v325.bin": ("converted", 3),
        "raw/b_v325.bin.zip": ("skipped", 3),
        "raw/c_v325.bin": ("converted", 0),
    }
    assert collect_column(table.quarantine(), "reason") == ["bad_archive"]
    original_files = {
        path: path.read_bytes() for path in tmp_path.glob("out/**/*.parquet")
    }

    write_files(input_dir, {"raw/a_v325.bin.zip": make_zip({"a_v325.bin": records(2)})})
    retry_report_df = convert(spark, input_dir, output_dir, missing_only=True)
    assert outcomes_by_path(retry_report_df) == {"raw/a_v325.bin.zip": ("converted", 2)}
    assert table.quarantine().isEmpty()
    assert set(
        collect_column(convert(spark, input_dir, output_dir, "raw"), "status")
    ) == {"skipped"}
    assert table.rows().count() == 5

    write_files(input_dir, {"raw/b_v325.bin": records(1)})
    convert(spark, input_dir, output_dir, ["raw/b_v325.bin"], overwrite=True)
    assert table.rows().count() == 3
    assert all(path.read_bytes() == content for path, content in original_files.items())


def test_convert_requires_inputs(spark, tmp_path):
    with pytest.raises(ValueError, match="name the inputs"):
        convert(spark, str(tmp_path), str(tmp_path))


def test_sparse_file_ids_prune_partitions_of_external_table(spark, tmp_path):
    file_ids = [-(2**62), 5, 2**62]
    rows = [
        row
        for file_id in file_ids
        for row in make_recording(make_series([1.0]), file_id=file_id)
    ]
    make_df(spark, "observations", rows).write.partitionBy("file_id").parquet(
        f"{tmp_path}/records"
    )
    observations_df = spark.read.parquet(f"{tmp_path}/records")
    corrupt_files(tmp_path, "records/file_id=5/*.parquet")
    table = delivery_table(spark, f"{tmp_path}/out")
    merge_deliveries(
        table,
        make_df(spark, "recordings", map(delivery, file_ids[::2])),
        observations_df,
    )
    assert collect_column(table.rows(), "file_id", "file_id") == file_ids[::2]


def test_level1_job_preserves_signed_angles_and_quarantines_excluded_files(
    spark, tmp_path
):
    # The corrupt archive is synthetic.
    uploads = {
        "a_v325.bin.zip": make_zip({"a_v325.bin": records(150, elev=-3, azim=-1)}),
        "b_v325.bin": records(5),
        "c_v326.bin.zip": b"?",
    }
    input_dir = write_files(tmp_path / "in", uploads)
    write_level1(spark, input_dir, str(tmp_path / "out"))
    table = write_level1(spark, input_dir, str(tmp_path / "out"))
    rows = collect_dicts(table.rows(), "datetime")
    assert [row["cycleslips"] for row in rows] == [1] + [0] * 149
    assert (rows[0]["elev"], rows[0]["azim"], rows[0]["snr"]) == (
        -3,
        -1,
        pytest.approx(10**4.1),
    )
    assert collect_column(table.quarantine(), "reason", "path") == [
        "skipped",
        "bad_archive",
    ]


def test_merge_replaces_recording_only_with_newer_delivery(spark, tmp_path):
    observations_df = make_df(
        spark,
        "observations",
        make_recording(
            make_series([1.0], svid=1), make_series([1.0], svid=2), file_id=1
        )
        + make_recording(make_series([1.0], svid=3), file_id=2)
        + make_recording(make_series([1.0], svid=4), file_id=3)
        + make_recording(make_series([1.0], cons=5), file_id=4),
    )
    versions = [
        delivery(n, name=name, arrived=n) for n, name in enumerate("aabb", start=1)
    ]
    older_df, newer_df = (
        make_df(spark, "recordings", versions[offset::2]) for offset in (0, 1)
    )
    table = delivery_table(spark, str(tmp_path))

    assert merge_deliveries(table, older_df, observations_df) == 2
    assert collect_column(table.rows(), "prn", "prn") == ["G01", "G02", "G04"]
    assert merge_deliveries(table, newer_df, observations_df) == 2
    assert merge_deliveries(table, newer_df.union(older_df), observations_df) == 0
    assert collect_column(table.rows(), "prn") == ["G03"]


def test_cli_lists_and_runs_queries(spark, data_dir, tmp_path, capsys):
    main(["list"])
    assert "s4_by_minute" in capsys.readouterr().out
    main(["query", "signal_coverage", data_dir, "--output", str(tmp_path / "result")])
    assert "GPS_L1CA" in collect_column(
        spark.read.parquet(str(tmp_path / "result")), "sig"
    )
