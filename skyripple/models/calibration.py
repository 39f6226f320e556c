"""Per-station linear regressions: phase-index calibration and the signal-strength baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    count,
    expr,
    inline,
    radians,
    regr_intercept,
    regr_slope,
    sin,
)

from skyripple.functions.gnss import BANDS, system_letter
from skyripple.operators.compare import LINK_MINUTE_KEY, clean_exports
from skyripple.operators.minutes import COMPARABLE_CONDITION, deduplicate_minutes
from skyripple.operators.observations import select_named_samples
from skyripple.operators.stations import with_stations
from skyripple.session import checkpoint
from skyripple.sources.store import KeyedTable

# Every fifth minute is held out from the calibration as a test set.
_HOLDOUT_CONDITION = "pmod(unix_seconds(minbin), 300) < 60"
# Minimum elevation range, in degrees, needed to estimate a slope.
MIN_ELEVATION_SPAN = 2


def calibration_table(spark: SparkSession, root: str) -> KeyedTable:
    """Return the table of calibration coefficients, keyed by station."""
    schema = "station_id bigint, n_train bigint, slope double, intercept double"
    return KeyedTable(spark, root, schema, ["station_id"])


def build_calibration_pairs(
    minutes: DataFrame, exports: DataFrame, recordings: DataFrame, stations: DataFrame
) -> DataFrame:
    """Pair each valid minute's in-range phase index `x` with the commercial receiver's `y`."""
    measured = deduplicate_minutes(
        minutes, f"{COMPARABLE_CONDITION} AND sig_phi_l1 BETWEEN 0 AND 1", "sig_phi_l1"
    )
    reference = (
        clean_exports(exports)
        .where("phi60_1 BETWEEN 0 AND 1")
        .groupBy(*LINK_MINUTE_KEY)
        .agg(expr("avg(DISTINCT phi60_1) AS y"))
    )
    pairs = with_stations(measured, recordings, stations).join(
        reference, LINK_MINUTE_KEY
    )
    return pairs.selectExpr("station_id", "minbin", "sig_phi_l1 AS x", "y")


def calibrate(pairs: DataFrame, table: KeyedTable) -> DataFrame:
    """Fit and upsert each station's least-squares coefficients; report RMSE on held-out minutes."""
    pairs = checkpoint(pairs)
    table.upsert(
        pairs.where(f"NOT {_HOLDOUT_CONDITION}")
        .groupBy("station_id")
        .agg(
            count("*").alias("n_train"),
            regr_slope("y", "x").alias("slope"),
            regr_intercept("y", "x").alias("intercept"),
            expr("min(x) < max(x) AS varies"),
        )
        .where("varies")
    )
    coefficients = table.rows()
    errors = (
        pairs.where(_HOLDOUT_CONDITION)
        .join(coefficients, "station_id")
        .groupBy("station_id")
        .agg(
            count("*").alias("n_test"),
            expr("sqrt(avg(pow(y - x, 2))) AS rmse_before"),
            expr("sqrt(avg(pow(y - intercept - slope * x, 2))) AS rmse_after"),
        )
    )
    return coefficients.join(errors, "station_id", "left").selectExpr(
        "station_id",
        "n_train",
        "coalesce(n_test, 0) AS n_test",
        "slope",
        "intercept",
        "rmse_before",
        "rmse_after",
    )


def fit_snr_by_elevation(
    observations: DataFrame, recordings: DataFrame, stations: DataFrame
) -> DataFrame:
    """Fit snr = intercept + slope * sin(elevation) per station, constellation and band.

    A degrading antenna or cable shows up as a drop from this baseline.
    """

    def build_fit_expr(band: int) -> str:
        regr_args = f"snr{band}, sine"
        elev = f"IF(snr{band} IS NULL, NULL, elev)"
        residual_ss = (
            f"regr_syy({regr_args}) - regr_slope({regr_args}) * regr_sxy({regr_args})"
        )
        return f"""struct({band} AS band, count(snr{band}) AS n,
            regr_intercept({regr_args}) AS intercept, regr_slope({regr_args}) AS slope,
            sqrt(try_divide(greatest({residual_ss}, 0), count(snr{band}))) AS rmse,
            min({elev}) AS min_elev, max({elev}) AS max_elev)"""

    visible = select_named_samples(observations).where("elev > 0 AND elev <= 90")
    return (
        with_stations(visible, recordings, stations)
        .withColumn("sine", sin(radians("elev")))
        .groupBy("station_id", system_letter("prn").alias("constellation"))
        .agg(expr(f"array({', '.join(map(build_fit_expr, BANDS))}) AS fits"))
        .select("station_id", "constellation", inline("fits"))
        .where(f"max_elev - min_elev >= {MIN_ELEVATION_SPAN}")
    )
