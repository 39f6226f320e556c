"""Jointly estimate receiver and satellite hardware biases to convert leveled TEC to absolute TEC.

The model is  slant TEC = vertical TEC / vertical_factor + receiver bias + satellite bias,  with one
vertical TEC per station and 15-minute window. Unknowns are eliminated locally: vertical TEC within
each station-day, and receiver biases within each group of stations that have shared a receiver. The
reduced system has one row per satellite, regardless of network size. Its solution is
back-substituted into each station group to recover the receiver biases.

`fit_anchored_biases` uses the same solver on full passes and short recordings together.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    count_if,
    expr,
    lit,
    unix_seconds,
)
from pyspark.sql.types import StructType

from skyripple.functions.geo import vertical_factor
from skyripple.functions.gnss import system_letter
from skyripple.functions.paths import receiver_name
from skyripple.functions.times import floor_time, utc_date
from skyripple.operators.components import connected_components, with_component
from skyripple.operators.minutes import HIGH_ELEVATION_CONDITION
from skyripple.operators.skew import prepare_lookup
from skyripple.operators.stations import with_stations
from skyripple.operators.tec import level_tec_arcs
from skyripple.session import checkpoint, repartition_for_compute
from skyripple.sources.tables import empty_dataframe

WINDOW_SECONDS = 900
# Standard deviations in TEC units: the error of a link mean with at least FULL_WEIGHT_SAMPLES
# samples, and the bias priors. The priors shrink poorly constrained biases towards zero.
LINK_ERROR_TECU = 1.0
FULL_WEIGHT_SAMPLES = 600
PRIOR_TECU = {"receiver": 100.0, "satellite": 30.0}
# L2 penalty on the biases, used by the anchored fit instead of the priors above.
RIDGE = 0.01

_WEIGHT_SQL = f"least(n_samples / {FULL_WEIGHT_SAMPLES}, 1) / {LINK_ERROR_TECU**2}D"
_BIAS_SCHEMA = """
    kind string, constellation string, name string, n_links bigint, bias_tecu double,
    sigma_tecu double"""
_EQUATION_SCHEMA = "bias string, term string, value double"
# Non-bias columns of the normal equations: the right-hand side and a link count.
_TEC, _COUNT = "tec", "count"


def _join_receivers(df: DataFrame, recordings: DataFrame) -> DataFrame:
    receivers_df = recordings.select("file_id", receiver_name("path").alias("receiver"))
    return df.join(receivers_df, "file_id")


def compute_link_means(
    observations: DataFrame, recordings: DataFrame, stations: DataFrame
) -> DataFrame:
    """Average leveled `tec` and `slant` factor per station, receiver, satellite and 15 minutes."""
    arcs_df = level_tec_arcs(observations, keep=["elev"]).where(
        HIGH_ELEVATION_CONDITION
    )
    window_start = floor_time("datetime", WINDOW_SECONDS).alias("window_start")
    file_sums_df = arcs_df.groupBy("file_id", "prn", window_start).agg(
        count("*").alias("n"),
        F.sum("tec").alias("tec"),
        F.sum(1 / vertical_factor("elev")).alias("slant"),
    )
    return (
        _join_receivers(with_stations(file_sums_df, recordings, stations), recordings)
        .groupBy("station_id", "receiver", "prn", "window_start")
        .agg(
            F.sum("n").alias("n_samples"),
            *(expr(f"sum({name}) / sum(n) AS {name}") for name in ("tec", "slant")),
        )
    )


def _with_station_groups(links: DataFrame) -> DataFrame:
    """Add `group`, the connected component of stations that have shared a receiver."""
    deployments_df = checkpoint(
        links.selectExpr("receiver", "station_id AS right").distinct()
    )
    edges_df = deployments_df.join(
        deployments_df.groupBy("receiver").agg(F.min("right").alias("left")), "receiver"
    )
    grouped_df = with_component(links, connected_components(edges_df), "station_id")
    return grouped_df.withColumnRenamed("station_id_component", "group")


def _matrix_to_entries(matrix: pd.DataFrame) -> pd.DataFrame:
    return matrix.stack().rename_axis(["bias", "term"]).reset_index(name="value")


def _entries_to_matrix(entries: pd.DataFrame) -> pd.DataFrame:
    return entries.pivot(index="bias", columns="term", values="value").fillna(0)


def _build_normal_equations(links: pd.DataFrame) -> pd.DataFrame:
    """Build the normal equations for one `part`, projecting out the vertical TEC of each `sky`."""
    design = pd.get_dummies(
        links[["receiver", "satellite"]], prefix="", prefix_sep="", dtype=float
    )
    sqrt_weight = np.sqrt(links["weight"])
    system = design.assign(**{_TEC: links["tec"]}).mul(sqrt_weight, axis=0)
    slant = links["slant"] * sqrt_weight
    dot_products = system.mul(slant, axis=0).groupby(links["sky"]).transform("sum")
    system -= dot_products.mul(
        slant / (slant**2).groupby(links["sky"]).transform("sum"), axis=0
    )
    normal_matrix = (system[design.columns].T @ system).assign(**{_COUNT: design.sum()})
    return _matrix_to_entries(normal_matrix).assign(group=links["group"].iloc[0])


class _StationGroupEquations:
    """The normal equations of one station group, solved for its receiver biases."""

    def __init__(self, equations: pd.DataFrame, prior_tecu: Mapping[str, float]):
        self.table = _entries_to_matrix(equations)
        is_receiver = self.table.index.str.startswith("receiver")
        self.receivers = self.table.index[is_receiver]
        self.satellites = self.table.index[~is_receiver]
        prior_precision = np.eye(len(self.receivers)) / prior_tecu["receiver"] ** 2
        self.covariance = np.linalg.inv(
            self.table.loc[self.receivers, self.receivers] + prior_precision
        )
        # Decrease in each receiver bias per unit increase in a satellite bias.
        self.coupling = (
            self.covariance @ self.table.loc[self.receivers, self.satellites].to_numpy()
        )

    def satellite_equations(self) -> pd.DataFrame:
        terms = [*self.satellites, _TEC]
        reduced_system = self.table.loc[self.satellites, [*terms, _COUNT]]
        reduced_system[terms] -= (
            self.coupling.T @ self.table.loc[self.receivers, terms].to_numpy()
        )
        return _matrix_to_entries(reduced_system)

    def receiver_biases(
        self, satellite_biases: pd.Series, covariance: pd.DataFrame
    ) -> pd.DataFrame:
        receiver_equations = self.table.loc[self.receivers]
        uncoupled_biases = self.covariance @ receiver_equations[_TEC].to_numpy()
        coupled_covariance = (
            self.coupling @ covariance.loc[self.satellites, self.satellites].to_numpy()
        )
        return _build_bias_table(
            receiver_equations,
            uncoupled_biases
            - self.coupling @ satellite_biases[self.satellites].to_numpy(),
            np.diag(self.covariance) + (coupled_covariance * self.coupling).sum(axis=1),
        )


def _build_bias_table(
    equations: pd.DataFrame, biases: np.ndarray, variances: np.ndarray
) -> pd.DataFrame:
    key_parts = equations.index.to_series().str.split(":", n=2, expand=True)
    return key_parts.set_axis(["kind", "constellation", "name"], axis=1).assign(
        n_links=equations[_COUNT].round().astype("int64"),
        bias_tecu=biases,
        sigma_tecu=np.sqrt(variances),
    )


def _satellite_covariance(
    equations: pd.DataFrame, prior_tecu: Mapping[str, float], zero_sum: bool
) -> pd.DataFrame:
    normal_matrix = (
        equations[equations.index].to_numpy()
        + np.eye(len(equations)) / prior_tecu["satellite"] ** 2
    )
    if zero_sum:
        constellations = pd.get_dummies(
            equations.index.str.split(":").str[1], dtype=float
        ).to_numpy()
        normal_matrix += 1e4 * constellations @ constellations.T
    return pd.DataFrame(np.linalg.inv(normal_matrix), equations.index, equations.index)


def _solve_biases(
    links: DataFrame, prior_tecu: Mapping[str, float], zero_sum: bool
) -> DataFrame:
    """Solve for the biases by weighted least squares, using each link's `weight`.

    Links with the same station, `part` and `sky` share one vertical TEC. Only the sum of a
    receiver bias and a satellite bias is observable. With `zero_sum`, each constellation's
    satellite biases sum to zero; otherwise the priors alone determine how the sums are split.
    """
    spark = links.sparkSession
    terms_df = _with_station_groups(links).select(
        "group",
        "station_id",
        "part",
        "sky",
        "tec",
        "slant",
        "weight",
        expr("concat_ws(':', 'receiver', left(prn, 1), receiver) AS receiver"),
        expr("concat_ws(':', 'satellite', left(prn, 1), prn) AS satellite"),
    )
    equations_df = checkpoint(
        repartition_for_compute(terms_df, "station_id", "part")
        .groupBy("station_id", "part")
        .applyInPandas(_build_normal_equations, f"{_EQUATION_SCHEMA}, group bigint")
        .groupBy("group", "bias", "term")
        .agg(F.sum("value").alias("value"))
    )
    station_groups = repartition_for_compute(equations_df, "group").groupBy("group")
    reduced_df = station_groups.applyInPandas(
        lambda pdf: _StationGroupEquations(pdf, prior_tecu).satellite_equations(),
        _EQUATION_SCHEMA,
    )
    entries = (
        reduced_df.groupBy("bias", "term").agg(F.sum("value").alias("value")).toPandas()
    )
    if entries.empty:
        return empty_dataframe(spark, StructType.fromDDL(_BIAS_SCHEMA))
    reduced_system = _entries_to_matrix(entries)
    covariance = _satellite_covariance(reduced_system, prior_tecu, zero_sum)
    biases = covariance @ reduced_system[_TEC]
    satellites_df = spark.createDataFrame(
        _build_bias_table(reduced_system, biases, np.diag(covariance)), _BIAS_SCHEMA
    )
    receivers_df = station_groups.applyInPandas(
        lambda pdf: _StationGroupEquations(pdf, prior_tecu).receiver_biases(
            biases, covariance
        ),
        _BIAS_SCHEMA,
    )
    return receivers_df.unionByName(satellites_df)


def fit_biases(links: DataFrame) -> DataFrame:
    """Fit one bias per satellite and one per receiver and constellation.

    `links` is the output of `compute_link_means`. `kind` distinguishes receivers from satellites,
    `bias_tecu` is the hardware contribution to slant TEC, and `sigma_tecu` is its standard error,
    which stays large unless the `n_links` links span a range of elevations.
    """
    grouping_columns = {"part": utc_date("window_start"), "sky": col("window_start")}
    weighted_df = checkpoint(links).withColumns(
        grouping_columns | {"weight": expr(_WEIGHT_SQL)}
    )
    return _solve_biases(weighted_df, PRIOR_TECU, zero_sum=True)


def compute_minute_means(
    observations: DataFrame, recordings: DataFrame, stations: DataFrame
) -> DataFrame:
    """Average high-elevation leveled `tec` and `slant` factor per series and minute at a station.

    `receiver` is the second component of the recording's path; files without one are dropped.
    """
    receivers_df = recordings.selectExpr(
        "file_id", "get(split(path, '/'), 1) AS receiver"
    ).dropna()
    means_df = (
        level_tec_arcs(observations, keep=["elev"])
        .where(HIGH_ELEVATION_CONDITION)
        .groupBy("file_id", "prn", floor_time("datetime", 60).alias("minbin"))
        .agg(avg("tec").alias("tec"), avg(1 / vertical_factor("elev")).alias("slant"))
    )
    return with_stations(means_df, recordings, stations).join(receivers_df, "file_id")


def fit_anchored_biases(
    pass_means: DataFrame, short_means: DataFrame, ridge: float = RIDGE
) -> DataFrame:
    """Fit biases jointly to `compute_minute_means` output for full passes and short recordings.

    In passes, a station's satellites share one vertical TEC per minute, which constrains the
    biases. Each short series has its own vertical TEC and adds little information, so a bias is
    only weakly determined if none of its `n_points` come from passes (`n_pass_points` is 0).
    """
    sources = (
        (
            pass_means,
            True,
            concat(lit("day "), utc_date("minbin")),
            unix_seconds("minbin"),
        ),
        (short_means, False, concat(lit("file "), "file_id"), col("prn")),
    )
    keyed_dfs = (
        df.withColumns(
            {
                "of_pass": lit(is_pass),
                "part": partition_key,
                "sky": vtec_key.cast("string"),
            }
        )
        for df, is_pass, partition_key, vtec_key in sources
    )
    points_df = checkpoint(
        reduce(DataFrame.unionByName, keyed_dfs).withColumn("weight", lit(1.0))
    )
    biases_df = _solve_biases(
        points_df, dict.fromkeys(PRIOR_TECU, ridge**-0.5), zero_sum=False
    )
    key = ["kind", "name", "constellation"]
    return (
        points_df.withColumn("constellation", system_letter("prn"))
        .selectExpr(
            "*", "stack(2, 'receiver', receiver, 'satellite', prn) AS (kind, name)"
        )
        .groupBy(*key)
        .agg(count("*").alias("n_points"), count_if("of_pass").alias("n_pass_points"))
        .join(biases_df.selectExpr(*key, "bias_tecu AS bias"), key)
    )


def _subtract_biases(df: DataFrame, biases: DataFrame) -> DataFrame:
    df = df.withColumn("constellation", system_letter("prn"))
    for kind, join_key in (("receiver", "receiver"), ("satellite", "prn")):
        lookup_df = biases.where(f"kind = '{kind}'").selectExpr(
            "constellation", f"name AS {join_key}", f"bias_tecu AS {kind}_bias"
        )
        df = df.join(prepare_lookup(lookup_df), ["constellation", join_key], "left")
    return df.withColumn("absolute_tec", expr("tec - receiver_bias - satellite_bias"))


def absolute_tec(
    arcs: DataFrame, recordings: DataFrame, biases: DataFrame
) -> DataFrame:
    """Add `absolute_tec` to the output of `level_tec_arcs`; null where a bias was not fitted."""
    corrected_df = _subtract_biases(_join_receivers(arcs, recordings), biases)
    return corrected_df.select(*arcs.columns, "absolute_tec")


def station_vertical_tec(links: DataFrame, biases: DataFrame) -> DataFrame:
    """Estimate absolute vertical TEC per station and 15-minute window.

    `links` is the output of `compute_link_means`. `vtec_spread` is the standard deviation across
    the station's links, caused by TEC gradients or poorly constrained biases.
    """
    return (
        _subtract_biases(links, biases)
        .withColumn("weight", expr(_WEIGHT_SQL))
        .groupBy("station_id", "window_start")
        .agg(
            count("*").alias("n_links"),
            expr(
                "sum(weight * slant * absolute_tec) / sum(weight * slant * slant) AS vtec"
            ),
            expr("stddev_pop(absolute_tec / slant) AS vtec_spread"),
        )
    )
