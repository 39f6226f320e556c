"""Joins and exact medians that keep task sizes bounded under heavy key skew."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from skyripple.session import MAX_BROADCAST_ROWS, MAX_GROUP_ROWS, checkpoint


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint to `df` if its known row count is within the broadcast limit."""
    return broadcast(df) if n_rows <= MAX_BROADCAST_ROWS.get(df.sparkSession) else df


def prepare_lookup(df: DataFrame) -> DataFrame:
    """Checkpoint and count a lookup table, and mark it for broadcast if it is small enough.

    A larger table falls back to a shuffle join. Because it is checkpointed, it enters that join
    as a plain shuffle stage, which lets adaptive query execution split the other side's hot keys.
    """
    df = checkpoint(df)
    return broadcast_if_small(df, df.count())


def skew_aware_left_join(
    df: DataFrame, lookup_df: DataFrame, key: str, key_frequency: Column
) -> DataFrame:
    """Left-join `df` to a checkpointed lookup table with one row per `key`.

    `key_frequency` is an expression on `lookup_df` giving each key's row count in `df`. If the
    table is too large to broadcast, hot keys whose rows would not fit in a task are excluded from
    the shuffle join. They are necessarily few, so they are broadcast separately.
    """
    spark = df.sparkSession
    if lookup_df.count() <= MAX_BROADCAST_ROWS.get(spark):
        return df.join(broadcast(lookup_df), key, "left")
    hot_lookup = prepare_lookup(
        lookup_df.where(key_frequency > MAX_GROUP_ROWS.get(spark))
    )
    non_skewed = df.join(hot_lookup, key, "left_anti").join(lookup_df, key, "left")
    return non_skewed.unionByName(df.join(hot_lookup, key))


def max_group_size(df: DataFrame, keys: Sequence[str]) -> int:
    """Return the row count of the largest group, reading only the key columns."""
    return df.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0


def sorted_median_sql(*columns: str) -> str:
    """Build SQL for the median of the columns' pooled values. Each group must fit in a task."""
    collect_exprs = ", ".join(f"collect_list(double({name}))" for name in columns)
    total_count = " + ".join(f"count({name})" for name in columns)
    values = f"sort_array(concat({collect_exprs}))"
    n = f"int({total_count})"
    return f"((get({values}, ({n} - 1) DIV 2) + get({values}, {n} DIV 2)) / 2)"


def prepare_medians(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    max_size: int | None = None,
) -> tuple[DataFrame, dict[str, str]]:
    """Return a DataFrame to group by the non-null `keys`, and SQL for each column's exact median.

    If every group fits in a task, its values are simply sorted. Otherwise a quantile sketch
    bounds the median of each large group, and values are clamped to those bounds. Clamping does
    not change the median, but Spark's `median`, which buffers every distinct value of a group,
    then holds only about sqrt(n) of the n values. Pass a known upper bound on the group size as
    `max_size` to avoid computing it.
    """
    limit = MAX_GROUP_ROWS.get(df.sparkSession)
    max_size = max_group_size(df, keys) if max_size is None else max_size
    if max_size <= limit:
        return df, {name: sorted_median_sql(name) for name in columns}

    accuracy = max(10_000, math.isqrt(max_size))
    # The margin covers the sketch's error and both middle values, in groups above the limit.
    margin = min(0.5, 3 / accuracy + 2 / limit)
    bound_exprs = (expr(f"""IF(count({name}) > {limit},
                percentile_approx({name}, array({0.5 - margin}D, {0.5 + margin}D), {accuracy}),
                NULL) AS _{name}""") for name in columns)
    oversized_keys = df.groupBy(*keys).count().where(f"count > {limit}").drop("count")
    bounds = (
        df.join(prepare_lookup(oversized_keys), list(keys))
        .groupBy(*keys)
        .agg(*bound_exprs)
    )
    median_sql = {
        name: f"""median(CASE WHEN {name} < _{name}[0] THEN _{name}[0]
            WHEN {name} > _{name}[1] THEN _{name}[1] ELSE {name} END)"""
        for name in columns
    }
    return df.join(prepare_lookup(bounds), list(keys), "left"), median_sql
