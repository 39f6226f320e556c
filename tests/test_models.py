"""Tests for the fitted models, using synthetic data with known ground truth."""

from itertools import product

import numpy as np
import pandas as pd
import pytest

from skyripple.models import conditions, doppler, nowcast, tec_bias
from skyripple.operators.stations import with_stations
from skyripple.operators.tec import level_tec_arcs
from skyripple.plans.models import tec_bias_fit
from skyripple.sources.tables import read_tables
from tests.builders import (
    INF,
    NAN,
    time_at,
    collect_column,
    delivery,
    collect_dicts,
    make_df,
    minute,
    make_recording,
    make_series,
    make_station,
)


def huber_loss(residuals):
    abs_residuals = np.abs(residuals)
    return np.where(abs_residuals <= 1, abs_residuals**2 / 2, abs_residuals - 0.5).sum()


def minimize_huber_loss(design, steps):
    """Minimize the Huber loss by gradient descent (slow, but independent of the fit under test)."""
    basis = np.linalg.qr(design)[0]
    trend = np.full(len(steps), np.median(steps))
    for _ in range(20_000):
        trend += basis @ (basis.T @ np.clip(steps - trend, -1, 1))
    return huber_loss(steps - trend)


@pytest.mark.parametrize(("limit", "noise"), [(10_000, 0.1), (10_000, 30), (300, 0.1)])
def test_doppler_fit_minimizes_huber_loss(spark, oversized, limit, noise):
    oversized(limit)
    design = np.vander(np.linspace(-1, 1, 400), 4, increasing=True)
    steps = design @ [900, 40, -6, 3] + np.random.default_rng(1).normal(0, noise, 400)
    steps[50::70] += 5000
    phases = (1e8 + np.cumsum([0, *steps]) / (2 * np.pi)).tolist()
    rows = make_recording(
        make_series([*phases, 0.0, 5.0, NAN]), make_series(phases[:100], svid=6)
    )
    (fit,) = collect_dicts(doppler.fit_doppler(make_df(spark, "observations", rows)))
    assert (fit["prn"], fit["n_steps"]) == ("G05", 400)
    trend = design @ [fit[f"c{n}"] for n in range(4)]
    assert fit["loss"] == pytest.approx(huber_loss(steps - trend))
    assert fit["loss"] == pytest.approx(minimize_huber_loss(design, steps), rel=1e-6)


def test_hardware_biases_are_recovered(spark):
    receivers = {1: 12.0, 2: -7.0}
    satellites = {1: 3.0, 2: -5.0, 3: 4.0, 4: -2.0}
    f1, f2 = 1575.42e6, 1227.6e6
    metres_per_tecu = 40.3e16 * (1 / f2**2 - 1 / f1**2)
    rng = np.random.default_rng(2)
    rows = []
    expected_stec = []
    expected_vtec = []
    for receiver, receiver_bias in receivers.items():
        passes = []
        for window in range(10):
            vertical_tec = rng.uniform(10, 60)
            expected_vtec.append(vertical_tec)
            for svid, satellite_bias in satellites.items():
                elev = int(rng.integers(21, 90))
                slant_tec = vertical_tec / np.sqrt(
                    1 - (6371 * np.cos(np.radians(elev)) / 6721) ** 2
                )
                delay = (slant_tec + receiver_bias + satellite_bias) * metres_per_tecu
                ranges = {"cph2": 1e8 * f2 / f1, "rng1": 2e7, "rng2": 2e7 + delay}
                passes.append(
                    make_series(
                        [1e8] * 600, svid, start=900 * window, elev=elev, **ranges
                    )
                )
                expected_stec += [slant_tec] * 600
        rows += make_recording(*passes, make_series([1.0], cons=1), file_id=receiver)
    observations = make_df(spark, "observations", rows)
    recordings = make_df(
        spark, "recordings", [delivery(n, n, receiver=f"rx{n}") for n in receivers]
    )
    stations = make_df(spark, "stations", [make_station(n, n, 20.0) for n in receivers])

    links = tec_bias.compute_link_means(observations, recordings, stations)
    biases = tec_bias.fit_biases(links)
    fitted = collect_column(biases, "bias_tecu", "kind", "name")
    assert fitted == pytest.approx(
        [*receivers.values(), *satellites.values()], abs=0.01
    )
    absolute_tec_df = tec_bias.absolute_tec(
        level_tec_arcs(observations), recordings, biases
    )
    stec = collect_column(absolute_tec_df, "absolute_tec", "file_id", "rec_no")
    np.testing.assert_allclose(stec, expected_stec, atol=0.01)
    vtec_df = tec_bias.station_vertical_tec(links, biases)
    vtec = collect_column(vtec_df, "vtec", "station_id", "window_start")
    assert vtec == pytest.approx(expected_vtec, abs=0.01)


def test_more_than_ten_thousand_biases_are_recovered(spark):
    rng = np.random.default_rng(4)
    constellations = "GECRJ"
    satellite_biases = [4.0, -1.0, -3.0]
    expected, rows = {}, []
    for station_id in range(100):
        vtec = rng.uniform(10, 60, 2).tolist()
        # Every tenth station shares a receiver with the next station.
        for receiver in range(
            21 * station_id, 21 * station_id + 21 + (station_id % 10 == 0)
        ):
            for constellation, window, svid in product(
                constellations, range(2), range(3)
            ):
                bias = expected.setdefault(
                    (constellation, f"rx{receiver}"), rng.normal(0, 10)
                )
                expected[constellation, f"{constellation}0{svid}"] = satellite_biases[
                    svid
                ]
                slant_factor = rng.uniform(1, 2.2)
                tec = vtec[window] * slant_factor + bias + satellite_biases[svid]
                link = (
                    station_id,
                    f"rx{receiver}",
                    f"{constellation}0{svid}",
                    time_at(900 * window),
                )
                rows.append((*link, tec, slant_factor))
    schema = """station_id long, receiver string, prn string, window_start timestamp, tec double,
        slant double"""
    links = spark.createDataFrame(rows, schema).selectExpr("*", "600 AS n_samples")
    fitted = collect_dicts(tec_bias.fit_biases(links))
    assert len(fitted) == 10_515
    actual = {(row["constellation"], row["name"]): row["bias_tecu"] for row in fitted}
    assert actual == pytest.approx(expected, abs=0.01)
    # With six unit-variance links, a receiver's standard error is at least 1 / sqrt(6); the other
    # unknowns increase it slightly.
    assert all(0.408 < row["sigma_tecu"] < 0.5 for row in fitted if row["n_links"] == 6)


def make_disturbed_links(n_links, first_minute):
    """Yield minute rows for links that switch between calm and disturbed about every half hour."""
    rng = np.random.default_rng(first_minute)
    for file_id in range(n_links):
        disturbed = np.cumsum(rng.random(100) < 0.03) % 2
        for n, level in enumerate(
            np.where(disturbed, 0.4, 0.06) * rng.lognormal(0, 0.3, 100)
        ):
            yield minute(
                file_id, first_minute + n, s4=level, sig_phi_l1=INF if n == 9 else level
            )


def test_nowcast_beats_constant_baseline_on_held_out_minutes(spark, tmp_path):
    rows = [
        *make_disturbed_links(20, first_minute=0),
        *make_disturbed_links(20, first_minute=3000),
    ]
    examples = nowcast.build_link_features(
        make_df(spark, "legacy_minutes", rows + rows[:50])
    ).dropna()
    forecast, scores = nowcast.backtest(examples, "2025-03-03", f"{tmp_path}/model")
    assert scores.n_examples == 20 * 95
    assert nowcast.load_brier_scores(spark, f"{tmp_path}/model") == scores
    assert scores.model_error < 0.7 * scores.constant_error
    assert all(
        0 <= probability <= 1 for probability in collect_column(forecast, "probability")
    )


def test_features_look_back_and_labels_look_ahead_across_midnight(spark):
    def build_features(levels, start):
        rows = [minute(n=start + n, s4=level) for n, level in enumerate(levels)]
        return collect_dicts(
            nowcast.build_link_features(make_df(spark, "legacy_minutes", rows)),
            "minbin",
        )

    levels = [0.9, 0.1, 0.1, NAN, 0.1, 0.5, 0.1, 0.1]
    at_midnight = build_features(levels, 1438)
    at_noon = build_features(levels[:5] + [0.1] * 3, 720)
    assert [row["label"] for row in at_midnight] == [1, 0, 0, None, None, None, None]
    midnight_features = [list(row.values())[4:] for row in at_midnight[:4]]
    assert midnight_features == [list(row.values())[4:] for row in at_noon[:4]]


@pytest.mark.parametrize(
    ("split", "probability"), [("2025-03-02", 0.5), ("2025-03-03", 0.0)]
)
def test_nowcast_handles_empty_or_single_class_training_data(
    spark, tmp_path, split, probability
):
    rows = [minute(n=start + n) for start in (0, 3000) for n in range(8)]
    examples = nowcast.build_link_features(
        make_df(spark, "legacy_minutes", rows)
    ).dropna()
    forecast, _ = nowcast.backtest(examples, split, f"{tmp_path}/model")
    assert set(collect_column(forecast, "probability")) == {probability}


def test_clustering_is_deterministic_and_reaches_a_k_means_optimum(spark, tmp_path):
    features = np.random.default_rng(3).random((400, 4)) * [1, 2, 0, 90]
    rows = [
        minute(n=n) | dict(zip(conditions.FEATURES, point))
        for n, point in enumerate(features)
    ]
    rows += [
        rows[0],
        minute(n=-1, s4=NAN),
        minute(n=-2, tau=None),
        minute(n=-3, elev=-91.0),
    ]

    def run_clustering(minutes, model_name):
        df = make_df(spark, "legacy_minutes", minutes)
        return collect_dicts(
            conditions.cluster_conditions(df, f"{tmp_path}/{model_name}"), "minbin"
        )

    first_run = run_clustering(rows, "first")
    second_run = run_clustering(rows[::-1], "again")
    labels = np.array([row["cluster"] for row in first_run])
    assert labels.tolist() == [row["cluster"] for row in second_run]

    scaled = (features - features.mean(0)) / np.where(
        features.std(0), features.std(0), 1
    )
    centroids = np.array([scaled[labels == label].mean(0) for label in range(4)])
    distances = np.linalg.norm(scaled[:, None] - centroids, axis=2)
    assert (np.diff(centroids[:, 0]) > 0).all()
    assert (distances.argmin(1) == labels).mean() >= 0.99
    np.testing.assert_allclose(
        [row["distance"] for row in first_run], distances[range(400), labels]
    )


def test_clusters_are_refined_until_convergence(spark):
    zeros = (f"0D AS z_{name}" for name in conditions.FEATURES[1:])
    scaled = spark.range(100).selectExpr("double(id) AS z_s4", *zeros)
    _, clusters = conditions.refine_clusters(scaled, [[1, 0, 0, 0], [0, 0, 0, 0]])
    assert [cluster.mean[0] for cluster in clusters] == [24.5, 74.5]


@pytest.mark.parametrize("levels", [[], [0.3] * 3, [0.1] * 50 + [0.1001, 0.1002, 1.9]])
def test_at_most_k_distinct_points_each_get_their_own_cluster(spark, tmp_path, levels):
    df = make_df(
        spark,
        "legacy_minutes",
        [minute(n=n, s4=level) for n, level in enumerate(levels)],
    )
    clusters = collect_column(
        conditions.cluster_conditions(df, f"{tmp_path}/model"), "cluster", "minbin"
    )
    assert clusters == [sorted(set(levels)).index(level) for level in levels]


def test_anchored_biases_match_ridge_solution_of_full_system(spark, data_dir):
    point_frames = []
    for samples_table, files_table in (
        ("pass_obs", "pass_files"),
        ("observations", "recordings"),
    ):
        samples, paths, stations = read_tables(
            spark, data_dir, samples_table, files_table, "stations"
        )
        arcs = with_stations(level_tec_arcs(samples, ["elev"]), paths, stations)
        arcs_pdf = (
            arcs.join(paths, "file_id").toArrow().to_pandas().query("20 < elev <= 90")
        )
        arcs_pdf["m"] = (
            1 - (6371 * np.cos(np.radians(arcs_pdf["elev"])) / 6721) ** 2
        ) ** -0.5
        group_keys = [
            "file_id",
            "path",
            "station_id",
            "prn",
            arcs_pdf["datetime"].dt.floor("min"),
        ]
        points = arcs_pdf.groupby(group_keys)[["tec", "m"]].mean().reset_index()
        vtec_key_columns = (
            ["station_id", "datetime"]
            if samples_table == "pass_obs"
            else ["file_id", "prn"]
        )
        vtec_key = points[vtec_key_columns].astype(str).agg(" ".join, axis=1)
        point_frames.append(
            points.assign(sky=vtec_key, of_pass=samples_table == "pass_obs")
        )
    points = pd.concat(point_frames, ignore_index=True)
    names = {
        "receiver": points["path"].str.split("/").str[1],
        "satellite": points["prn"],
    }
    biases = pd.get_dummies(
        pd.DataFrame(names).add(points["prn"].str[0], axis=0), dtype=float
    )
    design = np.hstack([biases, pd.get_dummies(points["sky"]).mul(points["m"], axis=0)])
    penalty = 0.1 * np.eye(biases.shape[1], design.shape[1])
    measured = np.append(points["tec"], np.zeros(len(penalty)))
    solution = np.linalg.lstsq(np.vstack([design, penalty]), measured)[0]
    columns = biases.sum(), biases[points["of_pass"]].sum(), solution
    expected = {
        name: pytest.approx(row, abs=1e-5) for name, row in zip(biases, zip(*columns))
    }

    actual = map(tuple, tec_bias_fit(spark, data_dir).collect())
    assert {"{}_{}{}".format(*row[:3]): row[3:] for row in actual} == expected
