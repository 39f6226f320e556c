"""Tests for stored tables: upserts, unit replacement, failed runs and compaction."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from skyripple.sources.store import KeyedTable, UnitTable
from tests.builders import collect_column, collect_dicts, make_df

SCHEMA = "id int, value string"


def rows_of(spark, *pairs):
    return make_df(spark, SCHEMA, [{"id": key, "value": value} for key, value in pairs])


def collect_id_value_pairs(table):
    return [tuple(row.values()) for row in collect_dicts(table.rows(), "id", "value")]


@pytest.fixture
def units(spark, tmp_path):
    return UnitTable(
        spark, str(tmp_path), SCHEMA, "id int", ["id"], quarantine_schema=SCHEMA
    )


def test_upsert_replaces_whole_rows_and_compaction_preserves_them(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"])
    assert collect_id_value_pairs(table) == []
    table.upsert(rows_of(spark, (1, "a"), (2, "b")))
    table.upsert(rows_of(spark, (2, None), (3, "c")))
    assert collect_id_value_pairs(table) == [(1, "a"), (2, None), (3, "c")]
    table.compact()
    assert collect_id_value_pairs(table) == [(1, "a"), (2, None), (3, "c")]
    assert len({path.rpartition("/")[0] for path in table.rows().inputFiles()}) == 1


def test_merge_recent_does_not_rewrite_older_runs(spark, units):
    def get_run_folders():
        return {path.rpartition("/")[0] for path in units.units().inputFiles()}

    run_counts = []
    for n in range(6):
        previous_folders = get_run_folders()
        df = rows_of(spark, (n % 3, str(n)))
        units.replace(df, df.where("value != '5'"), label=f"batch{n}")
        units.merge_recent(fan_in=2)
        assert units.last_label() == f"batch{n}"
        run_counts.append(len(get_run_folders()))
    assert run_counts == [1, 1, 2, 1, 2, 2]
    assert min(previous_folders) in get_run_folders()
    assert collect_id_value_pairs(units) == [(0, "3"), (1, "4")]


def test_empty_unit_supersedes_its_previous_rows(spark, units):
    units.replace(
        rows_of(spark, (1, ""), (2, "")), rows_of(spark, (1, "a"), (1, "b"), (2, "c"))
    )
    units.replace(
        rows_of(spark, (1, "")), rows_of(spark), rejected=rows_of(spark, (3, "broken"))
    )
    for _ in range(2):
        assert collect_id_value_pairs(units) == [(2, "c")]
        assert collect_column(units.units(), "n_rows", "id") == [0, 1]
        assert collect_column(units.quarantine(), "id") == [3]
        units.compact()


def test_uncommitted_rows_from_failed_run_are_not_visible(spark, units, tmp_path):
    units.replace(rows_of(spark, (1, "")), rows_of(spark, (1, "old")), label="first")
    new_df = rows_of(spark, (1, "new"))
    with pytest.raises(PySparkException, match="stopped"):
        units.replace(
            new_df,
            new_df,
            new_df.withColumn("value", raise_error(lit("stopped"))),
            "second",
        )
    assert len(list(tmp_path.glob("rows/run=*"))) == 2
    assert collect_id_value_pairs(units) == [(1, "old")]
    assert units.last_label() == "first"
    units.replace(new_df, new_df)
    assert collect_id_value_pairs(units) == [(1, "new")]
