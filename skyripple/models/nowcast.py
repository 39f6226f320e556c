"""Predict whether a link will be scintillating a few minutes ahead."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, explode, expr, lit, unix_micros

from skyripple.functions.indices import DISTURBED_S4_THRESHOLD
from skyripple.functions.times import DAY_US, MINUTE_US
from skyripple.operators.minutes import HIGH_ELEVATION_CONDITION, deduplicate_minutes

HORIZON_MINUTES = 5
HISTORY_MINUTES = 10

_LOG_SCALE_SQL = "ln(least(greatest({}, 0.01D), 2D))"
_TRAILING_WINDOW_TEMPLATE = (
    "OVER (PARTITION BY file_id, prn, day ORDER BY at_us RANGE {} PRECEDING)"
)
_HISTORY_WINDOW = _TRAILING_WINDOW_TEMPLATE.format(HISTORY_MINUTES * MINUTE_US)
# To avoid leakage, features use only data available by the end of the example's own minute.
_FEATURES = {
    "level": _LOG_SCALE_SQL.format("s4"),
    "disturbed": f"double(s4 > {DISTURBED_S4_THRESHOLD})",
    "phase_level": _LOG_SCALE_SQL.format("coalesce(sig_phi_l1, s4)"),
    "recent_level": f"avg({_LOG_SCALE_SQL.format('s4')}) {_TRAILING_WINDOW_TEMPLATE.format(2 * MINUTE_US)}",
    "history_level": f"avg({_LOG_SCALE_SQL.format('s4')}) {_HISTORY_WINDOW}",
    "history_peak": f"max({_LOG_SCALE_SQL.format('s4')}) {_HISTORY_WINDOW}",
    "history_disturbed": f"avg(double(s4 > {DISTURBED_S4_THRESHOLD})) {_HISTORY_WINDOW}",
    "height": "sin(radians(elev))",
}


class BrierScores(NamedTuple):
    """Brier scores (mean squared errors) of the model and of a constant base-rate baseline."""

    n_examples: int
    model_error: float | None
    constant_error: float | None


def build_link_features(minutes: DataFrame) -> DataFrame:
    """Build per-minute features for high-elevation links, with a `label` if the outcome is known.

    Windows are partitioned by link and day. Rows near midnight are replicated into the adjacent
    day's partition so that windows can span the boundary.
    """
    horizon_us = HORIZON_MINUTES * MINUTE_US
    history_us = HISTORY_MINUTES * MINUTE_US
    days_sql = f"sequence((at_us - {horizon_us}) DIV {DAY_US}, (at_us + {history_us}) DIV {DAY_US})"
    future_s4_sql = f"""max(s4) OVER (PARTITION BY file_id, prn, day ORDER BY at_us
        RANGE BETWEEN {horizon_us} FOLLOWING AND {horizon_us} FOLLOWING)"""
    return (
        deduplicate_minutes(minutes, "s4 IS NOT NULL", "s4", "sig_phi_l1", "elev")
        .withColumn("at_us", unix_micros("minbin"))
        .withColumn("day", explode(expr(days_sql)))
        .withColumns(
            {"label": expr(f"int({future_s4_sql} > {DISTURBED_S4_THRESHOLD})")}
            | {name: expr(sql) for name, sql in _FEATURES.items()}
        )
        .where(f"day = at_us DIV {DAY_US} AND {HIGH_ELEVATION_CONDITION}")
        .select("file_id", "prn", "minbin", "label", *_FEATURES)
    )


def train(examples: DataFrame, model_path: str) -> None:
    """Fit a logistic regression to labelled examples and save it at a new path."""
    features_df = examples.withColumn("features", array_to_vector(array(*_FEATURES)))
    LogisticRegression(regParam=1e-3, tol=1e-5, family="binomial").fit(
        features_df
    ).save(model_path)


def predict(examples: DataFrame, model_path: str) -> DataFrame:
    """Add the saved model's predicted `probability` of scintillation at the forecast horizon."""
    model = LogisticRegressionModel.load(model_path)
    # The weights' trailing digits depend on the order in which task results were summed. Round
    # them so that retraining on the same data gives identical forecasts.
    terms = (
        f"{weight:.4f}D * {name}" for weight, name in zip(model.coefficients, _FEATURES)
    )
    log_odds_sql = f"double('{model.intercept:.4f}') + {' + '.join(terms)}"
    return examples.withColumn("probability", expr(f"1 / (1 + exp(-({log_odds_sql})))"))


def load_brier_scores(spark: SparkSession, model_path: str) -> BrierScores:
    """Load the model's holdout scores saved by `backtest`."""
    return BrierScores(*spark.read.parquet(f"{model_path}/skill").first())


def backtest(
    examples: DataFrame, split_date: str, model_path: str
) -> tuple[DataFrame, BrierScores]:
    """Train on outcomes known before `split_date` (UTC); predict and score minutes from then on.

    Scores are saved with the model for `load_brier_scores`. If there is no training data, every
    probability is 0.5.
    """
    cutoff_sql = f"TIMESTAMP '{split_date} 00:00:00Z'"
    train_df = examples.where(
        f"minbin + INTERVAL {HORIZON_MINUTES} MINUTES < {cutoff_sql}"
    )
    test_df = examples.where(f"minbin >= {cutoff_sql}")
    base_rate = train_df.agg(avg("label")).first()[0]
    if base_rate is None:
        base_rate = 0.5
        forecast_df = test_df.withColumn("probability", lit(base_rate))
    else:
        train(train_df, model_path)
        forecast_df = predict(test_df, model_path)
    error_exprs = (
        f"avg(pow({prediction} - label, 2))"
        for prediction in ("probability", f"{base_rate}D")
    )
    scores_df = forecast_df.selectExpr("count(*)", *error_exprs).toDF(
        *BrierScores._fields
    )
    scores_df.write.parquet(f"{model_path}/skill")
    scores = load_brier_scores(examples.sparkSession, model_path)
    return (
        forecast_df.select("file_id", "prn", "minbin", "label", "probability"),
        scores,
    )
