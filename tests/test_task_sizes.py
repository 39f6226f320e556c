"""Tests that full-rate shuffle partition counts scale with input size without changing results."""

import re

import pytest

from skyripple.operators.observations import deduplicate_epochs
from skyripple.operators.phase import PhaseChain
from skyripple.operators.products import full_rate_products, sigma_phi_for_known_rates
from skyripple.session import TASK_BYTES, TASK_ROWS
from tests.builders import collect_dicts, make_df, make_recording, make_series
from tests.comparison import assert_same_rows


@pytest.fixture
def overfill(spark, set_limit):
    """Return a function that lowers TASK_ROWS below `n_rows` per core and returns the expected task count."""

    def lower_task_row_limit(n_rows):
        cores = spark.sparkContext.defaultParallelism
        set_limit(TASK_ROWS, (n_rows - 1) // cores)
        return 2 * cores

    return lower_task_row_limit


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_partition_counts(df):
    return [
        int(n)
        for n in re.findall(r"(\d+)\), REPARTITION_BY_NUM", get_executed_plan(df))
    ]


def test_deduplicate_epochs_sizes_shuffle_by_row_count_and_avoids_hash_aggregate(
    spark, overfill
):
    duplicates = make_series([1.0, 2.0, 0.0], elev=7)
    observations = make_df(
        spark, "observations", make_recording(make_series([1.0] * 600), duplicates)
    )
    n_tasks = overfill(603)
    epochs_df = deduplicate_epochs(observations)
    assert get_shuffle_partition_counts(epochs_df) == [
        n_tasks
    ] and "HashAggregate" not in get_executed_plan(epochs_df)
    actual = [
        (r["elev"], r["n_records"], r["differing"])
        for r in collect_dicts(epochs_df, "rec_no")
    ]
    assert (
        actual
        == [(45, 2, False), (45, 2, True), (45, 2, True)] + [(45, 1, False)] * 597
    )


@pytest.fixture(scope="module")
def chain(spark):
    """Return a PhaseChain over one minute of 10 Hz data from three satellites."""
    phases_by_svid = {
        svid: [1e8 + 2.0 * n + n % svid / 100 for n in range(600)] for svid in (2, 3, 5)
    }
    rows = make_recording(
        *(make_series(phases, svid) for svid, phases in phases_by_svid.items())
    )
    return PhaseChain(make_df(spark, "observations", rows))


def test_phase_chain_sizes_shuffles_by_sample_count(chain, overfill):
    expected = sigma_phi_for_known_rates(chain, "elev", bands=(1,)).toArrow()
    n_tasks = overfill(1800)
    minutes_df = sigma_phi_for_known_rates(chain, "elev", bands=(1,))
    assert (
        get_shuffle_partition_counts(minutes_df)
        == get_shuffle_partition_counts(chain.clock())
        == [n_tasks] * 2
    )
    assert_same_rows(minutes_df.toArrow(), expected)


def test_full_rate_windows_reuse_existing_partitioning(chain, overfill):
    expected = full_rate_products(chain).toArrow()
    n_tasks = overfill(1800)
    products_df = full_rate_products(chain)
    assert get_shuffle_partition_counts(products_df) == [n_tasks] * 2
    assert get_executed_plan(products_df).count("Exchange hashpartitioning") == 2
    assert_same_rows(products_df.toArrow(), expected)


def test_wide_rows_get_more_partitions_for_per_minute_sorts(spark, chain, set_limit):
    expected = full_rate_products(chain).toArrow()
    cores = spark.sparkContext.defaultParallelism
    # With one task per core, this limit allows 200 bytes per sample.
    set_limit(TASK_BYTES, 1800 * 200 // cores)
    products_df = full_rate_products(chain)
    assert get_shuffle_partition_counts(products_df) == [2 * cores, cores]
    assert get_shuffle_partition_counts(chain.select("clock_term")) == [cores, cores]
    assert_same_rows(products_df.toArrow(), expected)
