"""Tests that the catalog queries match their reference SQL on the sample tables."""

from functools import cache

import pytest

from skyripple.plans import sql
from skyripple.plans.catalog import all_queries
from tests.comparison import assert_same_rows, run_sql
from tests.rough_tables import write_dirty_tables

QUERIES = all_queries()
# Queries with a separate code path for oversized groups. Each limit is chosen so that only
# some of the groups in the sample tables exceed it.
GROUP_LIMITS = {
    "lvl3_minute_products": 4000,
    "cycle_slip_repair": 4000,
    "detrend_map_back": 4000,
    "median_reference_phase": 4000,
    "slip_repair_backfill": 4000,
    "tec_rate_index": 4000,
    "tec_slip_repair_tecu": 4000,
    "vertical_tec_map": 4000,
    "recording_audit": 4000,
    "sample_intervals": 4000,
    "receiver_position_check": 4000,
    "resample_minute_custom": 1000,
    "regular_grid": 1000,
    "signal_equalizer": 1000,
    "tec_all_satellites": 1000,
    "tec_l1_l5": 1000,
    "station_sky_profile": 30,
    "scintillation_events": 8,
}

# Together, these queries read every column that `write_dirty_tables` corrupts.
DIRTY_DATA_QUERIES = [
    "full_rate_products",
    "tec_by_sample",
    "dedupe_epochs",
    "bin_median_slip_repair",
    "receiver_position_check",
    "tec_all_satellites",
    "signal_equalizer",
    "scintillation_map",
    "station_enriched_minutes",
    "ismr_merge_minutes",
    "file_inventory",
    "archive_backlog",
]


@cache
def expected(name, data_dir):
    return run_sql(sql.render_statement(name), data_dir)


def assert_query_matches_expected(spark, name, data_dir):
    spread_column_pattern = r"rng\d" if name == "resample_minute_custom" else ""
    assert_same_rows(
        QUERIES[name](spark, data_dir).toArrow(),
        expected(name, data_dir),
        spread_column_pattern,
    )


@pytest.mark.parametrize("name", [name for name in QUERIES if name in sql.names()])
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_query_matches_expected(spark, name, data_dir)


@pytest.mark.parametrize("name", GROUP_LIMITS)
def test_splitting_oversized_groups_preserves_results(spark, data_dir, oversized, name):
    oversized(GROUP_LIMITS[name])
    assert_query_matches_expected(spark, name, data_dir)


@pytest.fixture(scope="module")
def rough_dir(spark, data_dir, tmp_path_factory):
    return write_dirty_tables(data_dir, tmp_path_factory.mktemp("rough"))


@pytest.mark.parametrize("name", DIRTY_DATA_QUERIES)
def test_query_matches_reference_sql_on_dirty_data(spark, rough_dir, name):
    assert_query_matches_expected(spark, name, rough_dir)
