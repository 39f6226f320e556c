"""Infer each GLONASS satellite's channel from the recordings to build a frequency plan.

As a satellite moves, its pseudorange changes by one wavelength per cycle of carrier phase.
Adjacent channels differ by 3.5 m over 10 km of range, well above the noise of a linear fit. Each
satellite-minute with that much motion therefore gives a channel estimate, and the daily channel is
a majority vote across the network. This avoids maintaining a channel assignment table by hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from skyripple.functions.tec import SPEED_OF_LIGHT
from skyripple.functions.times import floor_time
from skyripple.operators.frequencies import GLONASS_CHANNELS, build_glonass_entries
from skyripple.operators.observations import MINUTE_KEY, select_named_samples

LOWEST_CHANNEL, HIGHEST_CHANNEL = -7, 6
# Minimum samples per minute, and maximum distance of an estimate from an integer channel.
_MIN_SAMPLES, _TOLERANCE = 10, 0.25


def estimate_minute_channels(
    observations: DataFrame, min_motion_m: float = 10_000
) -> DataFrame:
    """Estimate the `channel` of each GLONASS satellite-minute from its band-1 measurements.

    A minute is dropped if its range changes by less than `min_motion_m`, or if noise, a large cycle
    slip or a clock step puts its estimate between channels or out of range. The fit supports
    partial aggregation, so no samples are shuffled and a minute may have any number of them.
    """
    centre_mhz, spacing_mhz = GLONASS_CHANNELS[1]
    frequency_mhz_sql = (
        f"try_divide({SPEED_OF_LIGHT} / 1e6, abs(regr_slope(rng1, cph1)))"
    )
    return (
        select_named_samples(observations)
        .where("startswith(prn, 'R') AND cph1 IS NOT NULL AND rng1 > 0")
        .groupBy(*MINUTE_KEY)
        .agg(
            expr(f"({frequency_mhz_sql} - {centre_mhz}) / {spacing_mhz}D AS estimate"),
            expr("max(rng1) - min(rng1) AS motion_m"),
            count("*").alias("n"),
        )
        .withColumn("channel", F.round("estimate").try_cast("int"))
        .where(f"n >= {_MIN_SAMPLES} AND motion_m >= {min_motion_m}")
        .where(f"channel BETWEEN {LOWEST_CHANNEL} AND {HIGHEST_CHANNEL}")
        .where(f"abs(estimate - channel) <= {_TOLERANCE}")
        .select(*MINUTE_KEY, "channel")
    )


def vote_daily_channels(minute_channels: DataFrame) -> DataFrame:
    """Return the strict majority of `estimate_minute_channels` per satellite and `day_start`."""
    return (
        minute_channels.groupBy(
            "prn", floor_time("minbin", 86_400).alias("day_start"), "channel"
        )
        .agg(count("*").alias("n_for"))
        .selectExpr(
            "*", "sum(n_for) OVER (PARTITION BY prn, day_start) - n_for AS n_against"
        )
        .where("n_for > n_against")
    )


def build_channel_periods(
    observations: DataFrame, min_motion_m: float = 10_000
) -> DataFrame:
    """Return each satellite's `channel` over [`valid_from`, `valid_to`); null means unbounded.

    A change takes effect at the start of the first day on which the new channel has a majority.
    Days without a majority are ignored. `n_days` counts a period's days with a majority, and
    `n_for` and `n_against` count their agreeing and disagreeing minutes. Satellites whose channel
    is never determined are omitted.
    """
    window_sql = "OVER (PARTITION BY prn ORDER BY day_start)"
    return (
        vote_daily_channels(estimate_minute_channels(observations, min_motion_m))
        .selectExpr("*", f"channel != lag(channel) {window_sql} AS changed")
        .selectExpr("*", f"count_if(changed) {window_sql} AS period")
        .groupBy("prn", "period", "channel")
        .agg(
            F.min("day_start").alias("day_start"),
            count("*").alias("n_days"),
            *(F.sum(name).alias(name) for name in ("n_for", "n_against")),
        )
        .selectExpr(
            "prn",
            "channel",
            "IF(period > 0, day_start, NULL) AS valid_from",
            f"lead(day_start) {window_sql} AS valid_to",
            "n_days",
            "n_for",
            "n_against",
        )
    )


def infer_plan_entries(observations: DataFrame) -> DataFrame:
    """Build `FrequencyPlan` entries from the channels inferred from the observations."""
    return build_glonass_entries(build_channel_periods(observations))
