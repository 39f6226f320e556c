"""Tests for breadth-first directory listing and streaming file discovery on synthetic files."""

import os
from datetime import datetime, timezone

import pytest

from skyripple.session import LISTING_ENTRIES
from skyripple.sources.files import find_files, list_folders
from skyripple.streaming.discovery import catalog_table, discover_files
from tests.builders import (
    collect_column,
    collect_dicts,
    make_df,
    corrupt_files,
    write_files,
)

FILE_TREE = {f"{a}/{b}/{c}.bin": b"x" for a in "abc" for b in "def" for c in "gh"} | {
    "top.txt": b""
}


def test_listing_task_defers_subfolders_beyond_entry_limit(spark, tmp_path, set_limit):
    set_limit(LISTING_ENTRIES, 5)
    root = write_files(tmp_path, FILE_TREE)
    roots_df = make_df(spark, "root string, path string", [{"root": root, "path": ""}])
    entries = collect_dicts(list_folders(roots_df))
    assert [row["path"] for row in entries if not row["is_folder"]] == ["top.txt"]
    assert sorted(len(row["path"]) for row in entries if row["is_folder"]) == [
        1,
        1,
        3,
        3,
        3,
    ]
    assert collect_column(find_files(spark, root), "path", "path") == sorted(FILE_TREE)


def test_catalogs_each_file_once_regardless_of_name_size_or_age(spark, tmp_path):
    table = catalog_table(spark, f"{tmp_path}/catalog")
    roots = {name: f"{tmp_path}/{name}" for name in ("raw", "stored")}
    write_files(roots["raw"], {"rx é/a_v325.bin": b"123", "rx é/.hidden": b""})
    discover_files(table, roots)
    write_files(
        roots["raw"], {"rx é/_old.BIN.zip": b"1", "rx é/file_id=7/b_lvl3.pq": b""}
    )
    write_files(roots["stored"], {"rx é/a_v325.bin": b"12"})
    os.utime(tmp_path / "raw/rx é/_old.BIN.zip", (0, 86_400))
    discover_files(table, roots)

    rows = collect_dicts(table.rows(), "source", "path")
    columns = ("source", "path", "size_bytes", "kind", "accepted", "version")
    assert [tuple(map(row.get, columns)) for row in rows] == [
        ("raw", "rx é/.hidden", 0, None, False, None),
        ("raw", "rx é/_old.BIN.zip", 1, "binzip", True, None),
        ("raw", "rx é/a_v325.bin", 3, "bin", True, "v325"),
        ("raw", "rx é/b_lvl3.pq", 0, "lvl3", False, None),
        ("stored", "rx é/a_v325.bin", 2, "bin", True, "v325"),
    ]
    assert rows[1]["modified_at"] == datetime(1970, 1, 2, tzinfo=timezone.utc)
    assert rows[3]["file_id"] == 7

    # Discovery must not read the catalog for unchanged or new folders.
    corrupt_files(tmp_path, "catalog/rows/**/*.parquet")
    discovered_paths = []
    write_files(roots["raw"], {"rx2/c": b""})
    discover_files(
        table,
        roots,
        lambda new_files_df: discovered_paths.extend(
            collect_column(new_files_df, "path")
        ),
    )
    assert discovered_paths == ["rx2/c"]


def test_failed_discovery_resumes_without_loss_or_duplicates(
    spark, tmp_path, set_limit
):
    set_limit(LISTING_ENTRIES, 1)
    table = catalog_table(spark, f"{tmp_path}/catalog")
    roots = {"raw": write_files(tmp_path / "raw", FILE_TREE)}

    def fail_on_nested_files(new_files_df):
        assert collect_column(new_files_df, "path") == ["top.txt"], "stopped on purpose"

    with pytest.raises(Exception, match="stopped on purpose"):
        discover_files(table, roots, fail_on_nested_files)
    assert collect_column(table.rows(), "path") == ["top.txt"]
    discover_files(table, roots)
    assert collect_column(table.rows(), "path", "path") == sorted(FILE_TREE)
