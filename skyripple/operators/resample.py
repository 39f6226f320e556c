"""Resampling: downsample to coarser bins and generate regular time grids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, inline

from skyripple.functions.gnss import band_column_names
from skyripple.operators.observations import MINUTE_KEY
from skyripple.operators.skew import prepare_medians
from skyripple.session import repartition_for_compute

MEASUREMENTS = ("elev", "azim", *band_column_names("snr", "cph", "rng"))

# SQL template for each aggregation method, applied to a column's non-null values.
METHODS = {
    "first": "min_by({0}, rec_no) FILTER (WHERE {0} IS NOT NULL)",
    "last": "max_by({0}, rec_no) FILTER (WHERE {0} IS NOT NULL)",
    "mean": "avg({0})",
    "median": "{median}",
    "min": "min({0})",
    "max": "max({0})",
    "sum": "sum({0})",
    "count": "count({0})",
    "std": "stddev_samp({0})",
    "var": "var_samp({0})",
}

_TICKS_PER_CHUNK = 100_000


def resample(
    samples: DataFrame,
    methods: str | Sequence[str] = "first",
    columns: Sequence[str] = MEASUREMENTS,
    key: Sequence[str] = MINUTE_KEY,
) -> DataFrame:
    """Aggregate samples to one row per `key` and method in a single pass.

    The default key is file, satellite and minute. Each numeric column is aggregated independently
    and returned as a double.
    """
    methods = [methods] if isinstance(methods, str) else list(methods)
    if not methods or not set(methods) <= set(METHODS):
        raise ValueError(f"methods must be among {', '.join(METHODS)}; got {methods}")
    median_exprs = {}
    if "median" in methods:
        samples, median_exprs = prepare_medians(samples, key, columns)

    def build_struct_sql(method: str) -> str:
        agg_exprs = (
            METHODS[method].format(name, median=median_exprs.get(name))
            for name in columns
        )
        fields = ", ".join(
            f"double({expr}) AS {name}" for expr, name in zip(agg_exprs, columns)
        )
        return f"struct('{method}' AS method, {fields})"

    results = F.expr(f"array({', '.join(map(build_struct_sql, methods))}) AS results")
    return samples.groupBy(*key).agg(results).select(*key, inline("results"))


def expand_ticks(
    df: DataFrame, first_us: str, last_us: str, step_us: int, spread: bool = True
) -> DataFrame:
    """Explode each row into one row per `tick_us`, from `first_us` to `last_us` inclusive.

    Ranges are split into chunks and repartitioned across the cluster. Pass `spread=False` to skip
    the shuffle when all ranges are short.
    """
    chunk_us = step_us * _TICKS_PER_CHUNK
    chunk_starts = F.expr(f"sequence({first_us}, {last_us}, {chunk_us}L)")
    chunks = df.withColumn("_start", explode(chunk_starts))
    ticks_sql = (
        f"sequence(_start, least({last_us}, _start + {chunk_us - 1}), {step_us}L)"
    )
    chunks = repartition_for_compute(chunks, "_start") if spread else chunks
    return chunks.selectExpr(*df.columns, f"explode({ticks_sql}) AS tick_us")
