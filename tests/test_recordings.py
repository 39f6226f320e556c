"""Tests for discovering, validating and decoding raw recordings."""

import pytest

from skyripple.jobs.convert import read_quarantine, validate_uploads
from skyripple.session import checkpoint
from skyripple.sources.files import find_files
from tests import raw_by_hand
from tests.builders import (
    INF,
    NAN,
    time_at,
    collect_column,
    collect_dicts,
    make_df,
    v324_line,
    v325_record,
    v326_file,
    v326_record,
    write_files,
    make_zip,
)

V325_BYTES = b"".join(v325_record(600000 + n / 20, cph1=1e8 + n) for n in range(30))
V326_BYTES = v326_file(*(v326_record(n / 10, svid=200 + n) for n in range(30)))
V324_BYTES = "\n".join(v324_line(n / 10) for n in range(30)).encode()

# Synthetic uploads, many deliberately corrupted, each with its expected status.
UPLOADS = {
    "rx1/plain_v325.bin": (V325_BYTES + b"cut", "ok"),
    "rx1/odd_v325.bin": (
        v325_record(NAN)
        + v325_record(1, svid=255)
        + v325_record(2, elev=-1, azim=-1, cph1=INF),
        "ok",
    ),
    "rx1/empty_v325.bin": (b"", "ok"),
    "rx1/_hidden_v326.bin": (V326_BYTES + b"cut", "ok"),
    "rx1/header_only_v326.bin": (V326_BYTES[:60], "ok"),
    "rx1/short_v326.bin": (V326_BYTES[:59], "bad_content"),
    "rx 2/mástil/a_v325.bin.zip": (
        make_zip({"notes.txt": "x", "a_v325.bin": V325_BYTES}),
        "ok",
    ),
    "rx 2/b_v326.bin.zip": (make_zip({"b_v326.bin": V326_BYTES}), "ok"),
    "rx 2/c_v324.bin.zip": (make_zip({"c_v324.bin": V324_BYTES}), "ok"),
    "rx 2/empty_member_v325.bin.zip": (make_zip({"empty_member_v325.bin": b""}), "ok"),
    "rx 2/nested_v325.bin.zip": (
        make_zip({"x/nested_v325.bin": V325_BYTES}),
        "no_member",
    ),
    "rx 2/cut_v325.bin.zip": (
        make_zip({"cut_v325.bin": V325_BYTES})[:-30],
        "bad_archive",
    ),
    "rx 2/empty_v325.bin.zip": (b"", "bad_archive"),
    "rx 2/crc_v324.bin.zip": (
        make_zip({"crc_v324.bin": V324_BYTES}).replace(b" 2.9 ", b" 2.8 "),
        "bad_archive",
    ),
    "rx 2/extra_crc_v325.bin.zip": (
        make_zip({"extra_crc_v325.bin": V325_BYTES, "notes.txt": "sound"}).replace(
            b"sound", b"wrong"
        ),
        "bad_archive",
    ),
    "rx 2/cut_v999.bin.zip": (b"PK", "bad_archive"),
    "rx3/text_v324.bin": (V324_BYTES, "ok"),
    "rx3/spaced_v324.bin": (
        f"\r\n\t {v324_line(1)} é extra \r\n \t\n{v324_line(2, cons='nan', cph1='nan')}\n".encode()
        + b"2356 3.5 ? 0 5 -91 -1 4 \n2356 4e0 ? 0 +5 1 2",
        "ok",
    ),
    "rx3/ten_digits_v324.bin": (
        v324_line(1, elev=-(2**31), azim=2**31 - 1).encode(),
        "ok",
    ),
    "rx3/overflow_v324.bin": (v324_line(1, azim=2**31).encode(), "bad_content"),
    "rx3/blank_v324.bin": (b" \n\r\n", "bad_content"),
    "rx3/late_garble_v324.bin": (
        V324_BYTES + b"\n" + v324_line(9, cph1="1d").encode(),
        "bad_content",
    ),
    "rx3/fraction_v324.bin": (v324_line(1, svid=5.5).encode(), "bad_content"),
    "rx3/no_azimuth_v324.bin": (b"2356 1.0 18 0 5 45", "bad_content"),
    "rx3/nan_time_v324.bin": (v324_line("nan").encode(), "bad_content"),
    "rx3/binary_v324.bin": (V325_BYTES, "bad_content"),
    "rx4_v2/folder_v325.bin": (V325_BYTES, "bad_version"),
    "rx5/upper_v325.BIN": (V325_BYTES, "bad_suffix"),
    "rx5/unversioned.bin": (V325_BYTES, "no_version"),
}
REFERENCE_RESULTS = [
    raw_by_hand.read_upload(n, path, UPLOADS[path][0]) for n, path in enumerate(UPLOADS)
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    files = {path: content for path, (content, _) in UPLOADS.items()}
    return write_files(tmp_path_factory.mktemp("uploads_v7"), files)


@pytest.fixture
def catalog(spark):
    return make_df(
        spark,
        "file_id bigint, path string",
        (result for result, _ in REFERENCE_RESULTS),
    )


def test_uploads_get_expected_status_and_rejects_are_quarantined(
    spark, folder, catalog, tmp_path
):
    results = collect_dicts(
        validate_uploads(spark, folder, str(tmp_path), catalog=catalog), "file_id"
    )
    assert [row["status"] for row in results] == [
        status for _, status in UPLOADS.values()
    ]
    assert results == [result for result, _ in REFERENCE_RESULTS]
    quarantined = {
        row["path"]: row["reason"]
        for row in collect_dicts(read_quarantine(spark, str(tmp_path)))
    }
    assert quarantined == {
        path: status for path, (_, status) in UPLOADS.items() if status != "ok"
    }


def test_repaired_upload_is_removed_from_quarantine(spark, tmp_path):
    for content, reasons in (
        (b"cut", ["bad_archive"]),
        (make_zip({"a_v325.bin": V325_BYTES}), []),
    ):
        validate_uploads(
            spark,
            write_files(tmp_path / "in", {"a_v325.bin.zip": content}),
            str(tmp_path),
        )
        assert (
            collect_column(read_quarantine(spark, str(tmp_path)), "reason") == reasons
        )


@pytest.mark.parametrize(
    ("inputs", "found"),
    [
        ("rx5", ["rx5/unversioned.bin", "rx5/upper_v325.BIN"]),
        ("*/[ab]_v32?.bin.zip", ["rx 2/b_v326.bin.zip"]),
        ("**/a_*", ["rx 2/mástil/a_v325.bin.zip"]),
        (
            ["rx5/*.BIN", "{root}/rx5/upper_v325.BIN", "gone.bin"],
            ["gone.bin", "rx5/upper_v325.BIN"],
        ),
        ("nowhere/*.bin", []),
        ([], []),
    ],
)
def test_inputs_can_be_directories_globs_or_files(spark, folder, inputs, found):
    if isinstance(inputs, list):
        inputs = [entry.format(root=folder) for entry in inputs]
    assert collect_column(find_files(spark, folder, inputs), "path", "path") == found


def test_missing_file_is_reported_as_unreadable(spark, folder, tmp_path):
    results = validate_uploads(
        spark, folder, str(tmp_path), ["gone_v325.bin", "gone_v324.bin.zip"]
    )
    assert collect_column(results, "status") == ["unreadable", "unreadable"]


def test_inputs_outside_the_root_are_rejected(spark, folder):
    with pytest.raises(ValueError, match="not under the input root"):
        find_files(spark, folder, f"{folder}-other/a_v325.bin")
