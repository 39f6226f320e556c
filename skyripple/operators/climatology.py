"""Long-term statistics of the network's minute files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    count_distinct,
    desc,
    expr,
    month,
    percentile_approx,
    row_number,
    trunc,
    try_divide,
)

from skyripple.functions.indices import DISTURBED_S4_THRESHOLD
from skyripple.functions.times import solar_time, utc_date, utc_hour
from skyripple.operators.minutes import (
    FULLY_SAMPLED_CONDITION,
    HIGH_ELEVATION_CONDITION,
    clean_minutes,
    deduplicate_minutes,
    enrich_minutes,
)
from skyripple.operators.series import (
    Series,
    previous_non_null,
    transform_series,
    running_sum,
)
from skyripple.operators.skew import prepare_medians
from skyripple.operators.stations import with_stations
from skyripple.session import checkpoint

# At this accuracy, the quantile sketch has a relative rank error of at most 1 in 10,000.
_SKETCH_ACCURACY = 10_000


def occurrence_by_dip_and_hour(
    minutes: DataFrame, recordings: DataFrame, stations: DataFrame
) -> DataFrame:
    """Compute scintillation occurrence by 10-degree dip latitude band, local month and hour."""
    group_keys = ["dip_band", "local_month", "local_hour"]
    links = (
        enrich_minutes(minutes.distinct(), recordings, stations)
        .where(HIGH_ELEVATION_CONDITION)
        .withColumn("local_time", solar_time("minbin", "lon0"))
        .select(
            expr("int(floor(dip0 / 10) * 10) AS dip_band"),
            month(utc_date("local_time")).alias("local_month"),
            utc_hour("local_time").alias("local_hour"),
            "station_id",
            "s4",
            "sig_phi_l1",
        )
    )
    links, median_sql = prepare_medians(
        checkpoint(links), group_keys, ["s4", "sig_phi_l1"]
    )
    return links.groupBy(*group_keys).agg(
        count("*").alias("n_minutes"),
        count_distinct("station_id").alias("n_stations"),
        expr(f"count_if(s4 > {DISTURBED_S4_THRESHOLD}) AS n_disturbed"),
        expr(f"count_if(s4 > {DISTURBED_S4_THRESHOLD}) / count(*) AS occurrence"),
        expr(median_sql["s4"]).alias("s4_median"),
        expr(median_sql["sig_phi_l1"]).alias("sig_phi_median"),
    )


def scintillation_events(
    minutes: DataFrame, recordings: DataFrame, stations: DataFrame
) -> DataFrame:
    """Find runs of consecutive disturbed minutes per station and satellite, across files and days."""

    def sessionize_events(df: DataFrame, series: Series) -> DataFrame:
        df = series.scan(df, previous=previous_non_null("minbin"))
        is_event_start = (
            "int(NOT (unix_seconds(minbin) - unix_seconds(previous) <=> 60))"
        )
        return (
            series.scan(df, event_no=running_sum(is_event_start))
            .groupBy(*series.keys, "event_no")
            .agg(
                F.min("minbin").alias("first_minute"),
                F.max("minbin").alias("last_minute"),
                count("*").alias("n_minutes"),
                F.max("level").alias("s4_peak"),
                avg("level").alias("s4_mean"),
                expr("min_by(minbin, struct(-level, minbin)) AS peak_minute"),
            )
            .drop("event_no")
        )

    disturbed_minutes = clean_minutes(minutes).where(
        f"{HIGH_ELEVATION_CONDITION} AND s4 > {DISTURBED_S4_THRESHOLD}"
    )
    max_s4_df = (
        with_stations(disturbed_minutes, recordings, stations)
        .groupBy("station_id", "prn", "minbin")
        .agg(F.max("s4").alias("level"))
    )
    return transform_series(
        checkpoint(max_s4_df),
        Series(("station_id", "prn"), ("minbin",)),
        sessionize_events,
    )


def strongest_minutes(
    minutes: DataFrame, recordings: DataFrame, stations: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` fully sampled minutes with the highest S4 per station and month.

    Spark also applies the limit on `place` before the shuffle, so busy stations cause no skew.
    """
    is_eligible = (
        f"s4 IS NOT NULL AND {FULLY_SAMPLED_CONDITION} AND {HIGH_ELEVATION_CONDITION}"
    )
    links = deduplicate_minutes(minutes, is_eligible, "s4", "sig_phi_l1", "elev")
    rank_window = Window.partitionBy("station_id", "month_start").orderBy(
        desc("s4"), "minbin", "prn", "file_id"
    )
    return (
        with_stations(links, recordings, stations)
        .withColumn("month_start", trunc(utc_date("minbin"), "month"))
        .withColumn("place", row_number().over(rank_window))
        .select("station_id", "month_start", "place", *links.columns)
        .where(f"place <= {top_n}")
    )


def sky_profile(
    minutes: DataFrame, recordings: DataFrame, stations: DataFrame
) -> DataFrame:
    """Compare the median S4 of each 30 by 10 degree azimuth/elevation cell with its station's.

    A direction whose `excess` stays high for many days indicates multipath, not the ionosphere.
    """
    cell_key = ["station_id", "azim_cell", "elev_cell"]
    is_valid = "s4 IS NOT NULL AND elev BETWEEN 0 AND 90 AND azim BETWEEN 0 AND 360"
    links = deduplicate_minutes(minutes, is_valid, "s4", "elev", "azim")
    links = checkpoint(
        with_stations(links, recordings, stations).select(
            "station_id",
            expr("int(floor(azim / 30) * 30 % 360) AS azim_cell"),
            expr("int(least(floor(elev / 10) * 10, 80)) AS elev_cell"),
            utc_date("minbin").alias("day"),
            "s4",
        )
    )
    by_station, median_sql = prepare_medians(links, ["station_id"], ["s4"])
    baseline = by_station.groupBy("station_id").agg(
        expr(median_sql["s4"]).alias("station_median")
    )
    by_cell, median_sql = prepare_medians(links, cell_key, ["s4"])
    return (
        by_cell.groupBy(*cell_key)
        .agg(
            count("*").alias("n_minutes"),
            count_distinct("day").alias("n_days"),
            expr(median_sql["s4"]).alias("s4_median"),
        )
        .join(baseline, "station_id")
        .withColumn("excess", try_divide("s4_median", "station_median"))
    )


def index_quantiles(
    minutes: DataFrame, recordings: DataFrame, stations: DataFrame
) -> DataFrame:
    """Compute the approximate p50, p90 and p99 of S4 and sigma-phi over each station's archive."""
    links = deduplicate_minutes(minutes, HIGH_ELEVATION_CONDITION, "s4", "sig_phi_l1")
    return (
        with_stations(links, recordings, stations)
        .unpivot("station_id", ["s4", "sig_phi_l1"], "index_name", "value")
        .where("value IS NOT NULL")
        .groupBy("station_id", "index_name")
        .agg(
            count("*").alias("n"),
            percentile_approx("value", [0.5, 0.9, 0.99], _SKETCH_ACCURACY).alias("at"),
        )
        .selectExpr(
            "station_id",
            "index_name",
            "n",
            "at[0] AS p50",
            "at[1] AS p90",
            "at[2] AS p99",
        )
    )
