"""Next-day forecasts. Models are trained on bars before a cutoff, and features use only past data to avoid leakage."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    exp,
    lag,
    lit,
    log,
    tanh,
)

from closingbell.marts.prices import plausible_returns, stock_date_window
from closingbell.runtime import checkpoint
from closingbell.sources.tables import BAR_KEY

_RIDGE_PENALTY = 1e-4
# Added to a stock's mean absolute return to avoid division by zero for halted stocks.
_QUIET_MOVE = 0.002


def volume_forecast(bars: DataFrame, cutoff: dt.date) -> DataFrame:
    """Forecast log volume for each traded bar from `cutoff` on, with the previous value as a naive `baseline`.

    Volume is mean-reverting, so a ridge regression predicts the change from the previous bar using its distance from
    the stock's short, medium and long-term averages. Without training data, the forecast equals the baseline.
    """
    window = stock_date_window()
    actual = col("actual")
    baseline = lag(actual).over(window)
    window_starts = {"gap_3": -3, "gap_10": -10, "gap_all": Window.unboundedPreceding}
    features = {
        name: avg(actual).over(window.rowsBetween(start, -1)) - baseline
        for name, start in window_starts.items()
    }
    traded_bars = bars.filter(col("volume") > 0).select(
        *BAR_KEY, log("volume").alias("actual")
    )
    examples = checkpoint(
        traded_bars.withColumns({"baseline": baseline, **features}).dropna(
            subset="baseline"
        )
    )

    training_data = _before(examples, cutoff, list(features), actual - col("baseline"))
    predicted_change = lit(0.0)
    if num_examples := training_data.count():
        # The penalty has the weight of one example, so it regularises small training sets and vanishes for large ones.
        model = LinearRegression(
            regParam=1 / num_examples, standardization=False, solver="normal"
        ).fit(training_data)
        predicted_change = _linear_score(model, list(features))
    predicted = (col("baseline") + predicted_change).alias("predicted")
    return examples.filter(col("trade_date") >= cutoff).select(
        *BAR_KEY, "actual", "baseline", predicted
    )


def next_day_direction(fact: DataFrame, cutoff: dt.date) -> DataFrame:
    """Predict the probability that each return from `cutoff` on is positive, using logistic regression.

    The features are the previous two returns, scaled by the stock's mean absolute return, and zero-return flags, which
    indicate a halt. If the training data lacks either class, the Laplace-smoothed positive rate is used instead.
    """
    window = stock_date_window()
    daily_return = col("change_rate").cast("double")
    return_scale = (
        avg(F.abs(daily_return)).over(window.rowsBetween(Window.unboundedPreceding, -1))
        + _QUIET_MOVE
    )
    lag_1 = lag(daily_return).over(window)
    lag_2 = lag(daily_return, 2).over(window)
    features = {
        "last_move": tanh(lag_1 / return_scale / 3),
        "move_before": tanh(lag_2 / return_scale / 3),
        "flat": (lag_1 == 0).cast("double"),
        "flat_twice": ((lag_1 == 0) & (lag_2 == 0)).cast("double"),
    }
    returns = plausible_returns(fact).select(
        *BAR_KEY, "change_rate", (daily_return > 0).alias("went_up")
    )
    examples = checkpoint(returns.withColumns(features).dropna(subset="move_before"))

    training_data = _before(
        examples, cutoff, list(features), col("went_up").cast("double")
    )
    num_examples, num_positive = training_data.agg(
        count("label"), count_if(col("label") > 0)
    ).first()
    if num_positive in (0, num_examples):
        probability = lit((num_positive + 1) / (num_examples + 2))
    else:
        model = LogisticRegression(regParam=_RIDGE_PENALTY, maxIter=20, tol=1e-4).fit(
            training_data
        )
        probability = 1 / (1 + exp(-_linear_score(model, list(features))))
    return examples.filter(col("trade_date") >= cutoff).select(
        *BAR_KEY, "went_up", probability.alias("probability")
    )


def _before(
    examples: DataFrame, cutoff: dt.date, feature_columns: Sequence[str], label: Column
) -> DataFrame:
    training_data = examples.filter(col("trade_date") < cutoff)
    return training_data.select(
        array_to_vector(array(*feature_columns)).alias("features"), label.alias("label")
    )


def _linear_score(
    model: LinearRegressionModel | LogisticRegressionModel,
    feature_columns: Sequence[str],
) -> Column:
    """Return a fitted model's linear score as a column expression, which avoids assembling feature vectors."""
    terms = (
        col(name) * float(weight)
        for name, weight in zip(feature_columns, model.coefficients, strict=True)
    )
    return sum(terms, lit(float(model.intercept)))
