"""Validate the low-cost receivers against the commercial receiver at the same site.

Commercial minutes are aggregated to one row per key before any join, so duplicate exports never
cause join fan-out. The duplicate counts are applied as weights instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    row_number,
    unix_micros,
    var_pop,
)

from skyripple.functions.gnss import system_letter
from skyripple.functions.indices import pooled_moments
from skyripple.functions.times import HOUR_US, floor_time
from skyripple.functions.values import present, to_number
from skyripple.operators.amplitude import WELL_SAMPLED_THRESHOLD
from skyripple.operators.minutes import FULLY_SAMPLED_CONDITION
from skyripple.operators.rates import FULL_MINUTE_SLACK
from skyripple.operators.resample import expand_ticks
from skyripple.operators.skew import prepare_lookup
from skyripple.session import checkpoint

LINK_MINUTE_KEY = ["station_id", "minbin", "prn"]
# Selects level-3 minutes with a reliable phase index. Add `AND elev <= 90` to also exclude
# satellites below the horizon, whose stored elevation wraps around.
TRUSTED_PHASE_CONDITION = f"elev > 30 AND n_1 > {WELL_SAMPLED_THRESHOLD} AND quality_1 = 0 AND n_cycleslip_1 < 10"
# A satellite whose phase index never exceeds this value (radians) can serve as a clock reference.
QUIET_PHI_THRESHOLD = 0.08


def clean_exports(exports: DataFrame) -> DataFrame:
    """Cast the commercial minute exports' phase indices to numbers and set missing values to null."""
    phase_columns = {name: to_number(name) for name in ("phi60_1", "phi60_2")}
    value_columns = {
        name: present(name) for name in ("elevation", "azimuth", "s4l1", "total_s4_1")
    }
    return exports.withColumns(phase_columns | value_columns)


def _summarize_exports(exports: DataFrame, column: str) -> DataFrame:
    return exports.groupBy(*LINK_MINUTE_KEY).agg(
        count("*").alias("n_exports"),
        count(column).alias("n_y"),
        avg(column).alias("y_mean"),
        var_pop(column).alias("y_var"),
        F.min(column).alias("y_min"),
        F.max(column).alias("y_max"),
    )


def _compute_agreement_metrics(
    pairs: DataFrame, group_keys: list[str], *count_columns: str
) -> DataFrame:
    """Compute per-group agreement between `x` and the summarized exports, and sum `count_columns`.

    Pairs of equal weight are aggregated first, so the variance of y comes from central moments.
    """
    sum_exprs = {
        "error": "n_y * (x - y_mean)",
        "squared_error": "n_y * (y_var + pow(y_mean - x, 2))",
    }
    sum_exprs |= {name: name for name in count_columns}
    min_max_aggs = [
        F.min("y_min").alias("y_min"),
        F.max("y_max").alias("y_max"),
        F.max("x").alias("x"),
    ]
    by_weight = pairs.groupBy(*group_keys, "n_y").agg(
        F.sum("n_y").alias("n"),
        avg("y_mean").alias("mean"),
        expr("var_pop(y_mean) + avg(y_var) AS variance"),
        *(expr(f"sum({sql}) AS {name}") for name, sql in sum_exprs.items()),
        *min_max_aggs,
    )
    return (
        by_weight.groupBy(*group_keys)
        .agg(
            pooled_moments("n", "mean", "variance").alias("y"),
            *(F.sum(name).alias(name) for name in sum_exprs),
            *min_max_aggs,
        )
        .selectExpr(
            *group_keys,
            *count_columns,
            "y.n",
            "try_divide(error, y.n) AS bias",
            "sqrt(try_divide(squared_error, y.n)) AS rmse",
            "IF(y_min < y_max, 1 - try_divide(squared_error, y.n * y.variance), NULL) AS r2",
            "greatest(x, y_max) AS max_value",
        )
    )


def score_sigma_phi(
    level3: DataFrame, exports: DataFrame, quality_filter: str = TRUSTED_PHASE_CONDITION
) -> DataFrame:
    """Score band-1 sigma-phi against the commercial receiver's, per station.

    `level3` must have a `station_id`. Of `n_pairs` matched minutes, `n_kept` pass `quality_filter`,
    and `n` of those have both values. `r2` measures their fit to the identity line.
    """
    is_scorable = f"({quality_filter}) AND sigma_phi_1 IS NOT NULL AND n_y > 0"
    pairs = (
        level3.join(
            _summarize_exports(clean_exports(exports), "phi60_1"), LINK_MINUTE_KEY
        )
        .selectExpr(
            "station_id",
            "n_exports AS n_pairs",
            f"IF({quality_filter}, n_exports, 0) AS n_kept",
            f"""IF({is_scorable},
                struct(sigma_phi_1 AS x, n_y, y_mean, y_var, y_min, y_max), NULL) AS pair""",
        )
        .select("station_id", "n_pairs", "n_kept", "pair.*")
    )
    return _compute_agreement_metrics(pairs, ["station_id"], "n_pairs", "n_kept").drop(
        "bias", "rmse"
    )


def sigma_phi_pairs(
    level3: DataFrame, exports: DataFrame, quality_filter: str = TRUSTED_PHASE_CONDITION
) -> DataFrame:
    """Return the pairs scored by `score_sigma_phi`; `n_exports` counts copies of each `ref_phi`."""
    reference_df = (
        clean_exports(exports)
        .groupBy(*LINK_MINUTE_KEY, col("phi60_1").alias("ref_phi"))
        .agg(count("*").alias("n_exports"))
    )
    measured_df = level3.where(quality_filter).select(
        *LINK_MINUTE_KEY, "file_id", "elev", "sigma_phi_1"
    )
    return measured_df.join(reference_df, LINK_MINUTE_KEY).dropna()


def score_s4(s4_minutes: DataFrame, exports: DataFrame) -> DataFrame:
    """Compute the bias, RMSE and `r2` of noise-corrected band-1 S4 per station and constellation."""
    high_elevation_exports = clean_exports(exports).where(
        "elevation > 30 AND elevation <= 90 AND s4l1 IS NOT NULL"
    )
    pairs = (
        s4_minutes.where(f"n_snr_1 > {WELL_SAMPLED_THRESHOLD}")
        .withColumns(
            {"x": col("s4_corrected_1"), "constellation": system_letter("prn")}
        )
        .join(_summarize_exports(high_elevation_exports, "s4l1"), LINK_MINUTE_KEY)
    )
    return _compute_agreement_metrics(pairs, ["station_id", "constellation"]).drop(
        "max_value"
    )


def join_satellite_means(
    minutes: DataFrame, exports: DataFrame, edge_minutes: int = 5
) -> DataFrame:
    """Join legacy minute indices to their satellite's all-time mean at the commercial receiver.

    Minutes near the start or end of a file are excluded because of filter ringing.
    """
    reference_means = (
        clean_exports(exports)
        .where("phi60_1 IS NOT NULL AND elevation IS NOT NULL")
        .groupBy("station_id", "prn")
        .agg(avg("phi60_1").alias("ref_phi"), avg("elevation").alias("ref_elevation"))
        .where("ref_phi >= 0")
    )
    joined = checkpoint(
        minutes.join(prepare_lookup(reference_means), ["station_id", "prn"])
    )
    edge_interval = f"INTERVAL {edge_minutes} MINUTES"
    trimmed_ranges = joined.groupBy("file_id").agg(
        expr(f"min(minbin) + {edge_interval} AS core_start"),
        expr(f"max(minbin) - {edge_interval} AS core_end"),
    )
    return (
        joined.join(prepare_lookup(trimmed_ranges), "file_id")
        .where("minbin BETWEEN core_start AND core_end")
        .where(f"ref_elevation >= 30 AND n_samples >= {WELL_SAMPLED_THRESHOLD}")
        .select(
            "file_id",
            "prn",
            "minbin",
            "station_id",
            "n_samples",
            "sigphi_1",
            "ref_phi",
            "ref_elevation",
        )
    )


def compare_legacy_sigma_phi(
    level3: DataFrame, enriched_minutes: DataFrame
) -> DataFrame:
    """Compare current and legacy mean sigma-phi of good-quality minutes, per link and minute.

    `level3` must include each file's `station_id` and sample rate `fs`.
    """
    join_key = ["station_id", "prn", "minbin"]
    current_df = (
        level3.where(
            f"quality_1 = 0 AND elev > 20 AND n_1 > 60 * fs - {FULL_MINUTE_SLACK}"
        )
        .groupBy(*join_key)
        .agg(count("*").alias("n_new"), avg("sigma_phi_1").alias("sigma_new"))
    )
    legacy_df = (
        enriched_minutes.where(f"{FULLY_SAMPLED_CONDITION} AND elev > 20")
        .groupBy(*join_key)
        .agg(count("*").alias("n_old"), avg("sig_phi_l1").alias("sigma_old"))
    )
    return current_df.join(legacy_df, join_key, "left").selectExpr(
        *join_key, "n_new", "coalesce(n_old, 0) AS n_old", "sigma_new", "sigma_old"
    )


def recording_spans(observations: DataFrame) -> DataFrame:
    """Return each file's first and last timestamp, in Unix microseconds."""
    return observations.groupBy("file_id").agg(
        unix_micros(F.min("datetime")).alias("first_us"),
        unix_micros(F.max("datetime")).alias("last_us"),
    )


def select_quiet_satellites(spans: DataFrame, exports: DataFrame) -> DataFrame:
    """Select the high-elevation satellite with the lowest peak phase index for each recording.

    Only satellites that the commercial receiver tracked throughout the recording are candidates.
    `spans` is the output of `recording_spans` with a `station_id`. The range join is implemented
    as an equi-join on the hourly buckets that each recording overlaps.
    """
    minute_window = Window.partitionBy("station_id", "minbin").orderBy("prn")
    links = (
        clean_exports(exports)
        .where("elevation > 30")
        .groupBy(*LINK_MINUTE_KEY)
        .agg(count("phi60_1").alias("n_values"), F.max("phi60_1").alias("phi"))
        .withColumn("opens_minute", row_number().over(minute_window) == 1)
        .withColumn("tick_us", unix_micros(floor_time("minbin", 3600)))
    )
    satellite_stats = (
        expand_ticks(spans, f"first_us - pmod(first_us, {HOUR_US})", "last_us", HOUR_US)
        .join(links, ["station_id", "tick_us"])
        .where("unix_micros(minbin) BETWEEN first_us AND last_us")
        .groupBy("file_id", "prn")
        .agg(
            F.sum("n_values").alias("n_values"),
            F.max("phi").alias("max_phi"),
            count_if("opens_minute").alias("n_opened"),
        )
        .withColumn("n_epochs", F.sum("n_opened").over(Window.partitionBy("file_id")))
    )
    is_candidate = "prn IS NOT NULL AND n_values = n_epochs"
    best_candidates = satellite_stats.groupBy("file_id", "n_epochs").agg(
        expr(f"count_if({is_candidate}) AS n_candidates"),
        expr(f"min(struct(max_phi, prn)) FILTER (WHERE {is_candidate}) AS calmest"),
    )
    return (
        spans.join(best_candidates, "file_id", "left")
        .fillna(0, ["n_epochs", "n_candidates"])
        .selectExpr(
            "file_id",
            "station_id",
            "n_epochs",
            "n_candidates",
            "calmest.prn",
            "calmest.max_phi",
            f"calmest.max_phi <= {QUIET_PHI_THRESHOLD} AS is_quiet",
        )
    )
