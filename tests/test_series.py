"""Tests for the long-series and skewed-group operators, using pandas as the reference."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from skyripple.operators.series import (
    KernelRadius,
    Series,
    next_non_null,
    previous_non_null,
    interpolate,
    series_aggregate,
    transform_series,
    running_sum,
)
from skyripple.operators.skew import prepare_lookup, prepare_medians
from skyripple.session import MAX_BROADCAST_ROWS
from tests.builders import collect_column, make_df


def test_series_operators_match_pandas_on_split_series(spark, oversized):
    oversized(40)
    rng = np.random.default_rng(0)
    # One long, unevenly spaced series with a gap spanning several blocks, plus two short series.
    keys = ["long"] * 150 + ["short"] * 20 + ["void"]
    pdf = pd.DataFrame({"key": keys, "at": np.arange(171) ** 3})
    pdf["x"] = np.where(rng.random(171) < 0.3, np.nan, rng.normal(size=171))
    pdf.loc[[*range(15), *range(60, 95), 170], "x"] = np.nan
    shuffled_pdf = pdf.sample(frac=1, random_state=0).replace({np.nan: None})
    df = make_df(
        spark, "key string, at bigint, x double", shuffled_pdf.to_dict("records")
    )

    def rolling_max_kernel(read_column):
        peak = pd.Series(read_column("x")).rolling(7, center=True, min_periods=1).max()
        return {"peak": peak.to_numpy(), "held": np.full(len(peak), len(peak))}

    def apply_operators(series_df, series):
        series_df = series.scan(
            series_df, earlier=previous_non_null("x"), later=next_non_null("x")
        )
        series_df = series.scan(
            series_df, total=running_sum("x"), lowest=series_aggregate("min", "x")
        )
        series_df = series.spread(series_df, mean="avg(x)")
        series_df = series.apply(
            series_df,
            rolling_max_kernel,
            "peak double, held int",
            reach=KernelRadius("3"),
        )
        return interpolate(series_df, series, ["x"], axis="at")

    result = (
        transform_series(df, Series(("key",), ("at",)), apply_operators)
        .toPandas()
        .sort_values("at")
    )
    assert result["held"].max() <= 40
    for key, group in pdf.groupby("key"):
        x = group.set_index("at")["x"]
        expected = {
            "earlier": x.ffill().shift(),
            "later": x.bfill().shift(-1),
            "total": x.cumsum().ffill(),
            "lowest": x.min(),
            "mean": x.mean(),
            "peak": x.rolling(7, center=True, min_periods=1).max(),
            "x": x.interpolate("index", limit_direction="both"),
        }
        for column, values in expected.items():
            np.testing.assert_allclose(
                result.loc[result["key"] == key, column], values, err_msg=column
            )


@pytest.mark.parametrize("limit", [50, 10**6])
def test_medians_are_exact_for_groups_of_any_size(spark, oversized, limit):
    oversized(limit)
    rng = np.random.default_rng(1)
    groups = [
        rng.lognormal(0, 8, 60_001).tolist(),
        rng.normal(size=30_000).tolist(),
        [0.0] * 500 + [10.0] * 500,
        [None] * 900 + [1.0, 2.0, 4.0, 8.0],
        [None] * 100,
        [3.0],
    ]
    rows = [{"n": n, "x": x} for n, xs in enumerate(groups) for x in xs]
    df = make_df(spark, "n int, x double", rows)
    df, median_exprs = prepare_medians(df, ["n"], ["x"])
    expected = [pd.Series(xs, dtype=float).dropna().median() for xs in groups]
    medians = collect_column(
        df.groupBy("n").agg(expr(median_exprs["x"]).alias("median")), "median", "n"
    )
    np.testing.assert_array_equal(np.array(medians, float), expected)


def test_lookup_is_broadcast_only_within_row_limit(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(MAX_BROADCAST_ROWS.setting, "10")
    for n_rows, expect_broadcast in ((10, True), (11, False)):
        joined_df = session.range(100).join(prepare_lookup(session.range(n_rows)), "id")
        joined_df.createOrReplaceTempView("joined")
        assert (
            "Broadcast" in session.sql("EXPLAIN TABLE joined").first().plan
        ) == expect_broadcast
