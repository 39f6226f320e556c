"""Tests that both product levels share the full-rate computation without changing their output."""

from unittest.mock import patch

from skyripple.jobs.deliveries import delivery_table, merge_deliveries
from skyripple.operators import products
from skyripple.operators.products import (
    minute_products,
    second_products,
    materialize_second_bins,
)
from tests.builders import (
    collect_column,
    delivery,
    make_df,
    make_recording,
    make_series,
)
from tests.comparison import assert_same_rows


def test_shared_second_bins_match_standalone_products(spark):
    def make_varying_series(svid):
        phases = [1e8 + 2.0 * n + n % svid / 100 + 9 * (n > 300) for n in range(600)]
        second_band = {"cph2": lambda n: 0.8 * phases[n] if n > 25 else None}
        return make_series(
            phases, svid, snr1=lambda n: 35 + n % 7 + n // 200, **second_band
        )

    # Out-of-order records, with values that each first appear in a different second.
    unordered_rows = make_series([1.0], 7, start=30, elev=10) + make_series(
        [2.0], 7, start=5, snr2=31
    )
    unordered_rows += make_series([3.0], 7, start=30.5, snr2=32, snr3=33) + make_series(
        [4.0], 7, start=5.5, snr3=34
    )
    constant_rows = make_series([5.0] * 37, 9, snr1=43, start=59.3)
    rows = make_recording(
        make_varying_series(2),
        make_varying_series(3),
        unordered_rows,
        constant_rows,
        make_series([1.0], cons=5),
    )
    observations = make_df(
        spark, "observations", rows + make_recording(constant_rows, file_id=2)
    )
    second_bins = materialize_second_bins(observations)
    for build_products in (second_products, minute_products):
        standalone = build_products(observations).rows.toArrow()
        shared = build_products(observations, seconds=second_bins).rows.toArrow()
        assert sorted(shared.column_names) == sorted(standalone.column_names)
        assert_same_rows(shared.select(standalone.column_names), standalone)
    assert {row["s4_1"] for row in shared.to_pylist() if row["prn"] == "G09"} == {0}


def test_tables_share_one_phase_chain_and_merge_only_new_deliveries(spark, tmp_path):
    rows = [
        row
        for n in (1, 2)
        for row in make_recording(make_series([1.0] * 20), file_id=n)
    ]
    observations = make_df(spark, "observations", rows)
    deliveries_df = make_df(spark, "recordings", [delivery(1), delivery(2)])
    tables = [
        delivery_table(spark, f"{tmp_path}/{level}", level)
        for level in ("lvl2", "lvl3")
    ]
    tables[1].replace(deliveries_df.where("file_id = 1"), tables[1].rows())
    with patch.object(
        products, "PhaseChain", wraps=products.PhaseChain
    ) as phase_chain_spy:
        assert merge_deliveries(tables, deliveries_df, observations) == 2
        assert merge_deliveries(tables, deliveries_df, observations) == 0
    assert phase_chain_spy.call_count == 1
    assert [collect_column(table.rows(), "file_id", "file_id") for table in tables] == [
        [1, 1, 2, 2],
        [2],
    ]
