"""Scintillation indices and other aggregate expressions used to build products."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

# A link with S4 above this threshold is classified as scintillating.
DISTURBED_S4_THRESHOLD = 0.2
# Phase standard deviations below this value, in radians, are rounding noise.
SIGMA_PHI_FLOOR = 1e-5


def linear_power(snr: str) -> Column:
    """Convert signal strength from dB-Hz to linear power."""
    return expr(f"pow(10, {snr} / 10)")


def s4(mean: str, variance: str) -> Column:
    """Compute the S4 amplitude index: the standard deviation of signal power over its mean."""
    return expr(f"try_divide(sqrt({variance}), {mean})")


def _sqrt_or_zero(value: str) -> Column:
    return expr(f"IF({value} < 0, 0D, sqrt({value}))")


def s4_corrected(mean: str, variance: str) -> Column:
    """Compute S4 corrected for ambient noise at the given mean power (Van Dierendonck, 1993)."""
    power = f"nullif({mean}, 0)"
    noise = f"100 / {power} * (1 + 500 / (19 * {power}))"
    return _sqrt_or_zero(f"pow(sqrt({variance}) / {power}, 2) - {noise}")


def s4_from_total(total: str, correction: str) -> Column:
    """Compute noise-corrected S4 from the total and correction logged by a commercial receiver."""
    return _sqrt_or_zero(f"{total} * {total} - {correction} * {correction}")


def sigma_phi(variance: str) -> Column:
    """Compute the phase index in radians from the variance of the clock-corrected phase."""
    return expr(f"IF(sqrt({variance}) < {SIGMA_PHI_FLOOR}, 0D, sqrt({variance}))")


def first_present(column: str, order: str = "rec_no") -> Column:
    """Aggregate: return the first non-null value by `order`, aliased to the input column name."""
    return expr(
        f"min_by({column}, {order}) FILTER (WHERE {column} IS NOT NULL) AS {column}"
    )


def identity_r2(actual: str, predicted: str) -> Column:
    """Aggregate: compute R-squared against the identity line; null if `actual` is constant."""
    return expr(
        f"""IF(min({actual}) < max({actual}),
            1 - try_divide(avg(pow({actual} - {predicted}, 2)), var_pop({actual})), NULL)"""
    )


def pooled_moments(count: str, mean: str, variance: str) -> Column:
    """Aggregate: merge a few partial aggregates into a struct of `n`, `mean` and `variance`.

    Only differences of means are squared, which avoids losing precision when the mean is large.
    """
    partial_stats = (
        f"struct(bigint({count}) AS n, {mean} AS mean, {variance} AS variance)"
    )
    weight = "(part.n / (whole.n + part.n))"
    delta = "(part.mean - whole.mean)"
    return expr(f"""aggregate(
            collect_list(IF({count} > 0, {partial_stats}, NULL)),
            struct(0L AS n, 0D AS mean, 0D AS variance),
            (whole, part) -> struct(
                whole.n + part.n AS n,
                whole.mean + {weight} * {delta} AS mean,
                (1 - {weight}) * (whole.variance + {weight} * pow({delta}, 2))
                    + {weight} * part.variance AS variance))""")
