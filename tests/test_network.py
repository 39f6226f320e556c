"""Tests for neighbour searches and region labelling at grid boundaries and in dense cells."""

import numpy as np
import pytest

from skyripple.operators.climatology import index_quantiles
from skyripple.operators.regions import with_regions
from skyripple.operators.stations import build_match_report
from skyripple.plans import network, sql
from tests.builders import (
    NAN,
    time_at,
    collect_column,
    delivery,
    collect_dicts,
    make_df,
    minute,
    make_station,
    write_parquet,
)
from tests.comparison import assert_same_rows, run_sql


def assert_matches_reference_sql(spark, table_dir, query, **tables):
    for name, rows in tables.items():
        write_parquet(table_dir / f"{name}.parquet", name, rows)
    result = query(spark, str(table_dir)).toArrow()
    assert_same_rows(result, run_sql(sql.render_statement(query.__name__), table_dir))
    return result


def test_nearest_station_is_found_at_any_distance(spark, tmp_path):
    rng = np.random.default_rng(0)
    positions = [
        (0.0, 179.999),
        (89.999, 10.0),
        (-30.0, 0.0),
        (-30.0, 0.004),
        (-30.0, 0.004),
    ]
    stations = [make_station(n, *position) for n, position in enumerate(positions)]
    stations[2]["code"] = None
    recordings = [delivery(-1) | {"path": "out/rx1/nowhere_v325_lvl0.pq"}]
    for n in range(400):
        lat, lon = positions[n % 4] + rng.normal(size=2) * 10 ** rng.uniform(-3, 2)
        recordings.append(delivery(n, np.clip(lat, -90, 90), (lon + 180) % 360 - 180))
    report = assert_matches_reference_sql(
        spark,
        tmp_path,
        network.recording_station_match,
        recordings=recordings,
        stations=stations,
    )
    assert set(report["status"].to_pylist()) == {
        "matched",
        "no_code",
        "too_far",
        "no_position",
    }


def test_status_is_too_far_when_stations_table_is_empty(spark):
    report = build_match_report(
        make_df(spark, "recordings", [delivery(1)]), make_df(spark, "stations", [])
    )
    assert [(row["status"], row["distance_km"]) for row in collect_dicts(report)] == [
        ("too_far", None)
    ]


def test_all_conjunctions_are_found_in_dense_cells_across_the_antimeridian(
    spark, tmp_path
):
    rng = np.random.default_rng(1)
    positions = [(-16.0, 179.7), (-16.0, -179.8), (-16.6, 179.9)]
    minutes = [
        minute(n % 3, 0, f"G{n}", s4=n % 7 / 10)
        | {"elev": rng.uniform(82, 90), "azim": rng.uniform(0, 360)}
        for n in range(2400)
    ]
    minutes += [minute(n % 3, 1, f"G{n}") for n in range(30)] * 2 + [
        minute(0, 1, "E01", s4=NAN)
    ]
    pairs = assert_matches_reference_sql(
        spark,
        tmp_path,
        network.pierce_point_conjunctions,
        legacy_minutes=minutes,
        recordings=[delivery(n, *position) for n, position in enumerate(positions)],
        stations=[make_station(n, *position) for n, position in enumerate(positions)],
    )
    assert len(pairs) == 3


@pytest.mark.parametrize(("bridge", "n_regions"), [([], 4), ([(4000, 1, -180)], 3)])
def test_regions_stay_connected_across_days_and_the_antimeridian(
    spark, bridge, n_regions
):
    chain_nodes = [(n, lat, (179, -180)[n % 2]) for n in range(4000) for lat in (0, 2)]
    nodes = [*chain_nodes, *bridge, (0, 90, 0), (1, -90, 0)]
    rows = [
        {"minbin": time_at(minutes=n), "lat_cell": lat, "lon_cell": lon}
        for n, lat, lon in nodes
    ]
    labelled = with_regions(
        make_df(spark, "minbin timestamp, lat_cell int, lon_cell int", rows)
    )
    regions = collect_column(labelled, "region")
    assert (len(regions), len(set(regions))) == (len(nodes), n_regions)


def test_approximate_quantiles_are_within_rank_tolerance(spark):
    n = 30_000
    rows = [minute(n=rank, s4=float(rank), sig_phi_l1=NAN) for rank in range(1, n + 1)]
    tables = {
        "legacy_minutes": rows + rows[:999],
        "recordings": [delivery(1)],
        "stations": [make_station(1, 10.0, 20.0)],
    }
    (row,) = collect_dicts(
        index_quantiles(*(make_df(spark, *table) for table in tables.items()))
    )
    assert (row["index_name"], row["n"]) == ("s4", n)
    ranks = [row["p50"], row["p90"], row["p99"]]
    assert ranks == pytest.approx([0.5 * n, 0.9 * n, 0.99 * n], abs=6)
