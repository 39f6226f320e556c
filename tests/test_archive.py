"""Tests for reading the raw archive in place. Uploads are synthetic; many are corrupt by design."""

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, expr, spark_partition_id

from skyripple.cli import main
from skyripple.session import CHUNK_BYTES
from skyripple.sources.archive import index_archive, register, select_records
from skyripple.sources.layouts import BINARY_LAYOUTS
from tests import raw_by_hand
from tests.builders import (
    time_at,
    collect_column,
    collect_dicts,
    make_df,
    v324_line,
    write_files,
    make_zip,
)
from tests.test_recordings import UPLOADS, V324_BYTES, V325_BYTES, V326_BYTES

FILES = {path: content for path, (content, _) in UPLOADS.items()} | {
    "twins/a_v326.bin": V326_BYTES,
    "twins/a_v326.bin.zip": make_zip({"a_v326.bin": V326_BYTES}),
    "twins/b_v326.bin": V326_BYTES[:9],
    "twins/b_v326.bin.zip": make_zip({"b_v326.bin": V326_BYTES}),
    "twins/c_v324.bin": V324_BYTES,
    "twins/c_v324.bin.zip": make_zip({"c_v324.bin": V324_BYTES}),
    "twins/d_v324.bin": V324_BYTES + b"\n?",
    "twins/d_v324.bin.zip": make_zip({"d_v324.bin": V324_BYTES}),
    "short_v326.bin.zip": make_zip({"short_v326.bin": V326_BYTES[:59]}),
}
EXPECTED_LEVEL0 = raw_by_hand.level0_table(
    [
        raw_by_hand.read_upload(file_id, *file)
        for file_id, file in enumerate(FILES.items())
    ]
)


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    catalog_rows = [
        {"file_id": file_id, "path": path} for file_id, path in enumerate(FILES)
    ]
    archive_dir = write_files(tmp_path_factory.mktemp("archive_v7"), FILES)
    return archive_dir, make_df(spark, "file_id bigint, path string", catalog_rows)


@pytest.mark.parametrize(("piece_bytes", "task_bytes"), [(2**23, 2**27), (960, 100)])
def test_archive_matches_level0_for_any_chunk_size(
    spark, archive, tmp_path, set_limit, piece_bytes, task_bytes
):
    set_limit(CHUNK_BYTES, piece_bytes)
    register(spark)
    index = index_archive(spark, archive[0], f"{tmp_path}/index", catalog=archive[1])
    archive_df = (
        spark.read.format("raw_archive").option("taskBytes", task_bytes).load(index)
    )
    records_df = archive_df.drop("path", "lat0", "lon0", "prn").withColumn(
        "task", spark_partition_id()
    )
    actual = collect_dicts(records_df, "file_id", "rec_no")
    partition_ids = [row.pop("task") for row in actual]
    assert actual == EXPECTED_LEVEL0
    assert len(set(partition_ids[:30])) == -(-len(V325_BYTES) // piece_bytes)
    assert not list(tmp_path.glob("index/." + "?" * 32))


@pytest.mark.parametrize(
    ("selection", "by_hand"),
    [
        (
            "prn NOT IN ('G05', 'G210') AND cph3 IS NULL AND path LIKE '%.zip'",
            lambda r: r["svid"] not in (5, 210)
            and list(FILES)[r["file_id"]].endswith(".zip"),
        ),
        (
            f"datetime >= TIMESTAMP '{time_at(2)}' AND lat = -8.25F AND rng1 < double('nan')",
            lambda r: r["datetime"]
            and r["datetime"] >= time_at(2)
            and r["version"] == "v325",
        ),
        (
            "version = 'v324' AND rec_no % 7 = 1 OR ELEV BETWEEN 91 AND 255",
            lambda r: r["version"] == "v324" and r["rec_no"] % 7 == 1 or r["elev"] > 90,
        ),
    ],
)
def test_select_records_matches_filtering_after_conversion(
    spark, archive, selection, by_hand
):
    columns = ["file_id", "rec_no", "snr1"]
    result_df = select_records(
        spark, archive[0], expr(selection), columns, catalog=archive[1]
    )
    expected = [
        {name: row[name] for name in columns} for row in EXPECTED_LEVEL0 if by_hand(row)
    ]
    assert expected and collect_dicts(result_df, "file_id", "rec_no") == expected


def test_filter_pushdown_never_opens_pruned_files(spark, tmp_path):
    files = {
        "a_20.0E_105000.0S_v325.bin": V325_BYTES,
        "b_20.0W_45.0N_v326.bin": V326_BYTES,
        "c_v324.bin": V324_BYTES,
    }
    index = index_archive(
        spark, write_files(tmp_path / "raw", files), f"{tmp_path}/index"
    )
    # Replace the files with directories so that opening one raises an unhandled error.
    for name in list(files)[1:]:
        (tmp_path / "raw" / name).unlink()
        (tmp_path / "raw" / name).mkdir()
    register(spark)

    def collect_positions(condition):
        archive_df = (
            spark.read.format("raw_archive").option("pushFilters", True).load(index)
        )
        return [
            tuple(row)
            for row in archive_df.where(condition).select("lat0", "lon0").collect()
        ]

    for condition in (
        "lat0 BETWEEN -30 AND 30",
        "version IN ('v325', 'v9')",
        "path LIKE 'a%'",
    ):
        assert collect_positions(condition) == [(-10.5, 20)] * 30
    assert collect_positions("lon0 > 170") == []
    with pytest.raises(PythonException, match="directory"):
        collect_positions("elev > 0")


def test_arbitrary_file_level_predicate_prunes_files(spark, tmp_path):
    files = {
        "a_20.0E_10.0S_v325.bin": V325_BYTES,
        "b_20.0W_45.0N_v326.bin": V326_BYTES,
        "c_v324.bin": V324_BYTES,
    }
    predicates = ["abs(lat0) <= 30 OR lat0 IS NULL", col("rec_no") < 2]
    selected_df = select_records(
        spark, write_files(tmp_path, files), predicates, ["version"]
    )
    (tmp_path / "b_20.0W_45.0N_v326.bin").unlink()
    (tmp_path / "b_20.0W_45.0N_v326.bin").mkdir()
    assert collect_column(selected_df, "version", "version") == [
        "v324",
        "v324",
        "v325",
        "v325",
    ]


def test_selected_records_can_be_filtered_and_reused(spark, archive):
    records_df = select_records(spark, archive[0], columns=["version", "svid"])
    subsets = (
        records_df.where(predicate)
        for predicate in ("version = 'v324'", "version != 'v324'")
    )
    assert (
        next(subsets).union(next(subsets)).count()
        == records_df.count()
        == len(EXPECTED_LEVEL0)
    )


def test_decodes_only_requested_fields():
    assert set(BINARY_LAYOUTS["v325"].decode(b"", V325_BYTES, 0, {"snr1"})) == {
        "rec_no",
        "snr1",
    }


def test_rejects_unknown_columns_before_reading(spark):
    with pytest.raises(ValueError, match="no column towe"):
        select_records(spark, "nowhere", columns=["towe"])


def test_cli_select_converts_overflowing_values_to_null(spark, tmp_path):
    lines = [v324_line("1e300", svid=133, cons=1, cph1="1e999"), v324_line(1, cons=4)]
    raw_dir = write_files(tmp_path / "raw", {"a_v324.bin": "\n".join(lines).encode()})
    main(
        [
            "select",
            raw_dir,
            "datetime IS NULL AND cph1 IS NULL",
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert collect_column(spark.read.parquet(f"{tmp_path}/out"), "prn") == ["S133"]
