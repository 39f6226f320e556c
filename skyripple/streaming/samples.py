"""Streaming jobs over level-0 records: per-minute S4 and tracking arcs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from skyripple.functions.gnss import BANDS, band_column_names
from skyripple.functions.indices import pooled_moments
from skyripple.functions.times import floor_time, utc_date
from skyripple.operators.amplitude import power_moments, s4_columns, with_power
from skyripple.operators.observations import (
    GAP_SECONDS,
    MINUTE_KEY,
    select_named_samples,
)
from skyripple.operators.skew import prepare_lookup
from skyripple.session import checkpoint
from skyripple.sources.store import (
    DAY,
    KeyedTable,
    UnitTable,
    partition_by_day,
    collect_days,
)
from skyripple.streaming.feeds import AVAILABLE_NOW, Trigger, start_merge_stream

# Output columns of `s4_by_minute`.
S4_COLUMNS = [*MINUTE_KEY, *band_column_names("n_snr_", "s4_", "s4_corrected_")]

_SERIES_KEY = ["file_id", "prn"]
_SERIES_DAY_SCHEMA = f"file_id bigint, prn string, {DAY} date"
_POWER_MOMENTS = {"n": "n_snr_", "mean": "power_mean_", "variance": "power_var_"}


def s4_table(spark: SparkSession, root: str) -> KeyedTable:
    """Return the sink table of `S4_COLUMNS`, plus the power moments needed to merge later samples."""
    double_columns = band_column_names(
        "s4_", "s4_corrected_", "power_mean_", "power_var_"
    )
    columns = [_SERIES_DAY_SCHEMA, "minbin timestamp"]
    columns += [f"{name} bigint" for name in band_column_names("n_snr_")]
    columns += [f"{name} double" for name in double_columns]
    return KeyedTable(spark, root, ", ".join(columns), MINUTE_KEY)


def _merge_minute_moments(moments_df: DataFrame) -> DataFrame:
    pooled = (
        pooled_moments(
            *band_column_names(*_POWER_MOMENTS.values(), bands=(band,))
        ).alias(f"band{band}")
        for band in BANDS
    )
    fields = (
        f"band{b}.{key} AS {prefix}{b}"
        for key, prefix in _POWER_MOMENTS.items()
        for b in BANDS
    )
    return moments_df.groupBy(*MINUTE_KEY).agg(*pooled).selectExpr(*MINUTE_KEY, *fields)


def start_s4(
    table: KeyedTable, observations: DataFrame, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a stream that upserts the minutes affected by each micro-batch. All state is in the table."""

    def merge_batch(batch_df: DataFrame, label: str) -> None:
        new_df = (
            with_power(select_named_samples(batch_df))
            .groupBy(*MINUTE_KEY)
            .agg(*power_moments())
        )
        new_df = checkpoint(new_df.withColumn(DAY, utc_date("minbin")))
        existing_df = (
            table.rows(collect_days(new_df))
            .join(new_df, MINUTE_KEY, "left_semi")
            .select(new_df.columns)
        )
        merged_df = _merge_minute_moments(new_df.union(existing_df)).withColumns(
            s4_columns()
        )
        table.upsert(partition_by_day(merged_df, "minbin", *MINUTE_KEY), label)

    return start_merge_stream(table, observations, merge_batch, trigger)


def arcs_table(spark: SparkSession, root: str) -> UnitTable:
    """Return the sink table of continuous band-1 phase tracking arcs, split at midnight."""
    arc_schema = (
        "arc_start timestamp, arc_end timestamp, n_samples bigint, min_snr1 int"
    )
    schema = f"{_SERIES_DAY_SCHEMA}, {arc_schema}"
    return UnitTable(
        spark, root, schema, _SERIES_DAY_SCHEMA, unit_id=[*_SERIES_KEY, DAY]
    )


def _merge_arcs(arcs: DataFrame, *group_columns: str) -> DataFrame:
    merged_df = arcs.groupBy(*_SERIES_KEY, *group_columns).agg(
        F.min("arc_start").alias("arc_start"),
        F.max("arc_end").alias("arc_end"),
        F.sum("n_samples").alias("n_samples"),
        F.min("min_snr1").alias("min_snr1"),
    )
    return merged_df.drop(*group_columns)


def _merge_adjacent_arcs(arcs: DataFrame, *partition_columns: str) -> DataFrame:
    window = Window.partitionBy(*_SERIES_KEY, *partition_columns).orderBy("arc_start")
    max_previous_end = F.max("arc_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_count = expr(f"count_if(arc_start > reached + INTERVAL {GAP_SECONDS} SECONDS)")
    numbered_df = arcs.withColumn("reached", max_previous_end).withColumn(
        "arc_no", gap_count.over(window)
    )
    return _merge_arcs(numbered_df, *partition_columns, "arc_no")


def _build_hourly_arcs(observations: DataFrame) -> DataFrame:
    """Build arcs split at hour boundaries.

    Samples within one second always share an arc, so they are pre-aggregated before the shuffle.
    """
    samples = select_named_samples(observations).where("cph1 IS NOT NULL")
    sample_arcs = samples.selectExpr(
        *_SERIES_KEY,
        "datetime AS arc_start",
        "datetime AS arc_end",
        "1L AS n_samples",
        "snr1 AS min_snr1",
    )
    per_second_arcs = _merge_arcs(
        sample_arcs.withColumn("second", floor_time("arc_start", 1)), "second"
    )
    return _merge_adjacent_arcs(
        per_second_arcs.withColumn("hour", floor_time("arc_start", 3600)), "hour"
    )


def start_arcs(
    table: UnitTable, observations: DataFrame, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a stream that merges each micro-batch's arcs with stored arcs of the same series and day.

    All state is in the table, so a sample that arrives months late can still connect two arcs.
    """

    def merge_batch(batch_df: DataFrame, label: str) -> None:
        new_df = checkpoint(
            _build_hourly_arcs(batch_df).withColumn(DAY, utc_date("arc_start"))
        )
        affected_keys = new_df.select(*table.unit_id).distinct()
        existing_df = table.rows(collect_days(new_df)).join(
            prepare_lookup(affected_keys), table.unit_id, "left_semi"
        )
        merged_df = _merge_adjacent_arcs(new_df.unionByName(existing_df), DAY)
        table.replace(
            affected_keys,
            partition_by_day(merged_df, "arc_start", *_SERIES_KEY),
            label=label,
        )

    return start_merge_stream(table, observations, merge_batch, trigger)


def read_merged_arcs(table: UnitTable) -> DataFrame:
    """Read the arcs of an `arcs_table`, merging those that span midnight."""
    return _merge_adjacent_arcs(table.rows())
