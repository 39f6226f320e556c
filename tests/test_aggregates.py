"""Tests for resampling with user-defined aggregations, checked against pandas."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, greatest, raise_error

from skyripple.operators.aggregates import (
    MEAN_DIRECTION,
    MEAN_POWER,
    MEDIAN_STEP,
    MergeableAggregate,
    PairwiseAggregate,
    resample_columns,
)
from skyripple.operators.observations import select_named_samples
from tests.builders import collect_dicts, make_df, make_recording, make_series

# Each aggregation method, paired with an equivalent function of a null-free pandas Series.
METHODS = {
    "named": ("std", pd.Series.std),
    "plain": (lambda values: values[len(values) // 3], lambda s: s.iloc[len(s) // 3]),
    "merged": (MEAN_POWER, lambda s: 10 * np.log10((10 ** (s / 10)).mean())),
    "ordered": (
        MergeableAggregate(
            lambda v: v[[0, -1]],
            lambda state: state[1] - state[0],
            lambda a, b: [a[0], b[1]],
        ),
        lambda s: s.iloc[-1] - s.iloc[0],
    ),
    "stepped": (MEDIAN_STEP, lambda s: s.diff().dropna().median()),
    "nested": (
        PairwiseAggregate(greatest, PairwiseAggregate(lambda a, b: b - a, np.max)),
        lambda s: s.rolling(2).max().diff().max(),
    ),
}


@pytest.mark.parametrize("limit", [100, 10**6])
def test_all_aggregation_types_match_pandas_for_any_group_size(spark, oversized, limit):
    oversized(limit)
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame({"key": ["hot"] * 700 + ["short"] * 30 + ["single", "void"]})
    pdf["x"] = np.where(rng.random(732) < 0.3, np.nan, rng.normal(40, 5, 732))
    pdf.loc[[0, *range(190, 420), 731], "x"], pdf.loc[730, "x"] = np.nan, 1.0
    shuffled_pdf = (
        pdf.reset_index(names="rec_no").sample(frac=1).replace({np.nan: None})
    )
    df = make_df(
        spark, "key string, rec_no long, x double", shuffled_pdf.to_dict("records")
    )

    columns = [*METHODS, "default", "held"]
    methods = {name: method for name, (method, _) in METHODS.items()}
    methods["held"] = MergeableAggregate(lambda values: [len(values)], max, np.maximum)
    wide_df = df.withColumns(dict.fromkeys(columns, col("x")))
    actual = (
        resample_columns(wide_df, methods, columns, ["key"]).toPandas().set_index("key")
    )

    groups = pdf.dropna().groupby("key")["x"]
    expected = groups.agg(
        **{name: pandas_fn for name, (_, pandas_fn) in METHODS.items()}, default="first"
    )
    pd.testing.assert_frame_equal(
        actual.drop(columns="held"), expected.reindex(actual.index)
    )
    assert len(actual) == 4 and actual["held"].max() <= limit


@pytest.mark.parametrize(
    ("degrees", "mean"),
    [
        ([350, 10], 0),
        ([360], 0),
        ([270, 0, 65535], 315),
        ([0, 180], None),
        ([65535], None),
    ],
)
def test_mean_direction_handles_wraparound_at_north(degrees, mean):
    assert MEAN_DIRECTION(np.array(degrees, float)) == mean


def test_single_method_applies_to_all_columns_and_zero_is_missing_for_phase_but_not_range(
    spark,
):
    samples_df = select_named_samples(
        make_df(
            spark, "observations", make_recording(make_series([0.0, 3.0], rng1=0.0))
        )
    )
    (row,) = collect_dicts(resample_columns(samples_df, len))
    assert (row["cph1"], row["rng1"], row["cph2"]) == (1, 2, None)


@pytest.mark.parametrize(
    "methods", ["mode", {"towe": "max"}, {"elev": 3}, PairwiseAggregate(max, "mode")]
)
def test_rejects_unknown_methods_and_columns_before_execution(spark, methods):
    samples_df = select_named_samples(
        make_df(spark, "observations", make_recording(make_series([1.0])))
    )
    with pytest.raises(ValueError):
        resample_columns(
            samples_df.where(raise_error("work was done").isNull()), methods
        )
