"""Remove jumps, such as a receiver's millisecond clock steps, from the values of a series.

Both methods detect jumps in the original values and skip rows where the value is null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from skyripple.functions.times import SECOND_US
from skyripple.operators.series import (
    Series,
    next_non_null,
    previous_non_null,
    series_aggregate,
    running_sum,
)

# A slope is extrapolated across a gap for at most this many seconds.
MAX_SPAN_SECONDS = 5


def remove_jumps(
    rows: DataFrame,
    series: Series,
    columns: Sequence[str],
    threshold: float,
    take_next_step: bool = False,
) -> DataFrame:
    """Subtract each step larger than the threshold from all later values; add `<column>_jump`.

    With `take_next_step`, a jump is replaced by the following step instead of by zero.
    """
    previous_values = {f"_{name}_previous": previous_non_null(name) for name in columns}
    steps = {name: f"({name} - _{name}_previous)" for name in columns}
    flags = {
        f"{name}_jump": expr(f"(abs({step}) > {threshold}) IS TRUE")
        for name, step in steps.items()
    }
    rows = series.scan(rows, **previous_values).withColumns(flags)

    next_steps = {}
    if take_next_step:
        next_steps = {f"_{name}_next": next_non_null(steps[name]) for name in columns}
        rows = series.scan(rows, **next_steps)
        steps = {
            name: f"{step} - coalesce(_{name}_next, 0)" for name, step in steps.items()
        }

    shifts = {
        f"_{name}_shift": running_sum(f"IF({name}_jump, {step}, 0)")
        for name, step in steps.items()
    }
    return (
        series.scan(rows, **shifts)
        .withColumns({name: expr(f"{name} - _{name}_shift") for name in columns})
        .drop(*previous_values, *next_steps, *shifts)
    )


def _seconds_between_sql(start: str, end: str) -> str:
    return f"((unix_micros({end}) - unix_micros({start})) / {SECOND_US})"


def remove_jumps_along_slope(
    rows: DataFrame, series: Series, columns: Sequence[str], threshold: float
) -> DataFrame:
    """Extrapolate the previous slope where a value changes faster than the threshold per second.

    Adds `<column>_jump`. A jump uses the preceding corrected slope, damped by span / dt over a
    long gap. Its slope is therefore that of the last valid step times a product of damping
    factors, computed without recursion as a running sum of logarithms. Before the first valid
    step, the overall slope of the series is used. Timestamps must be distinct.
    """
    endpoints = {}
    previous = {}
    flags = {}
    damping = {}
    anchors = {}
    shifts = {}
    for name in columns:
        sample_time = f"IF({name} IS NULL, NULL, datetime)"
        point = f"IF({name} IS NULL, NULL, struct(datetime AS time, {name} AS value))"
        first, last = f"_{name}_first", f"_{name}_last"
        endpoints |= {
            first: series_aggregate("min", point),
            last: series_aggregate("max", point),
        }
        previous |= {
            f"_{name}_time": previous_non_null(sample_time),
            f"_{name}_value": previous_non_null(name),
        }
        step = f"({name} - _{name}_value)"
        dt = _seconds_between_sql(f"_{name}_time", "datetime")
        span = f"least({dt}, {MAX_SPAN_SECONDS})"
        flags[f"{name}_jump"] = expr(f"(abs({step}) / {span} > {threshold}) IS TRUE")
        damping[f"_{name}_damping"] = running_sum(
            f"IF({name}_jump, ln({span} / {dt}), 0)"
        )

        duration = _seconds_between_sql(f"{first}.time", f"{last}.time")
        slope = f"coalesce({step} / {dt}, try_divide({last}.value - {first}.value, {duration}))"
        anchor = f"struct({slope} AS slope, _{name}_damping AS damping)"
        anchors[f"_{name}_anchor"] = previous_non_null(
            f"IF({name} IS NULL OR {name}_jump, NULL, {anchor})"
        )
        expected_step = f"_{name}_anchor.slope * exp(_{name}_damping - _{name}_anchor.damping) * {dt}"
        shifts[f"_{name}_shift"] = running_sum(
            f"IF({name}_jump, {step} - {expected_step}, 0)"
        )

    rows = series.scan(rows, **previous, **endpoints).withColumns(flags)
    for scans in (damping, anchors, shifts):
        rows = series.scan(rows, **scans)
    corrected = {name: expr(f"{name} - _{name}_shift") for name in columns}
    return rows.withColumns(corrected).drop(
        *endpoints, *previous, *damping, *anchors, *shifts
    )
