"""Tests for the physical plans, which determine how the queries scale to a large archive."""

import re

import pytest

from skyripple.operators.products import minute_products
from skyripple.plans.catalog import all_queries
from skyripple.sources.tables import read_table

QUERIES = all_queries()


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_operators(plan, name):
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


def test_s4_prunes_columns_and_pushes_down_filters(spark, data_dir, plan_of):
    plan = plan_of(QUERIES["s4_by_minute"](spark, data_dir))
    (columns,) = re.findall("ReadSchema: struct<(.*)>", plan)
    assert (
        re.findall(r"(\w+):", columns)
        == "file_id datetime cons svid snr1 snr2 snr3".split()
    )
    assert "In(cons, [0,1,2,3,6])" in plan


def test_level3_uses_one_python_udf_and_no_sort_aggregate(spark, data_dir, plan_of):
    plan = plan_of(minute_products(read_table(spark, data_dir, "observations")).rows)
    assert (
        count_operators(plan, "Scan parquet")
        == count_operators(plan, "FlatMapGroupsInArrow")
        == 1
    )
    assert count_operators(plan, "SortAggregate") == 0
    assert plan.count("REPARTITION_BY") == 2


@pytest.mark.parametrize(
    "name",
    [
        "s4_by_minute",
        "phase_detrend",
        "bin_median_slip_repair",
        "tec_leveled_arcs",
        "tec_slip_repair_tecu",
        "jump_removal",
        "regular_grid",
    ],
)
def test_all_steps_share_one_shuffle(spark, data_dir, plan_of, name):
    assert count_operators(plan_of(QUERIES[name](spark, data_dir)), "Exchange") == 1


@pytest.mark.parametrize(
    "name", ["recording_station_match", "pierce_point_conjunctions", "quiet_satellite"]
)
def test_distance_and_time_searches_use_equi_joins(spark, data_dir, plan_of, name):
    plan = plan_of(QUERIES[name](spark, data_dir))
    assert not re.search("Cartesian|NestedLoop|SinglePartition", plan)


def test_top_n_limit_is_applied_before_the_shuffle(spark, data_dir, plan_of):
    assert "10, Partial" in plan_of(QUERIES["strongest_minutes"](spark, data_dir))
