"""Forecast the next absolute daily return, as a plausibility band for incoming prices."""

import logging
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    lag,
    lit,
    try_divide,
)

from pricelake.analytics.daily import MIN_RETURNS, daily_window, plausible_returns
from pricelake.sources.scratch import materialize

logger = logging.getLogger(__name__)

_HORIZONS = {"last_move": 1, "week_move": 5, "month_move": 20}
_FEATURES = [*_HORIZONS, "usual_move"]
# Weight, in training rows, of the prior that shrinks forecasts towards the historical mean.
_PRIOR_ROWS = 10


def forecast_price_moves(
    prices: DataFrame, cutoff: date
) -> tuple[DataFrame, dict[str, float]]:
    """Predict absolute returns from ``cutoff`` onwards, using a model fitted on earlier days.

    One linear model is pooled across all securities. Its features are a security's mean absolute
    return over the previous day, week, month and full history (based on Corsi's HAR model, 2009).
    Returns the forecasts and the held-out mean squared errors of the model and two naive baselines.
    """
    features = materialize(_build_features(prices))
    is_train = col("value_day") < cutoff
    has_min_history = col("earlier") >= MIN_RETURNS
    overall_mean = features.filter(is_train).agg(avg("actual_move")).first()[0]
    prediction = greatest(
        _fit_ridge_regression(features.filter(is_train & has_min_history)), lit(0.0)
    )
    held_out = features.filter(~is_train & has_min_history).withColumn(
        "predicted_move", prediction
    )

    def mean_squared_error(forecast: Column) -> Column:
        return avg((forecast - col("actual_move")) ** 2)

    metrics = held_out.agg(
        mean_squared_error(col("predicted_move")).alias("model"),
        mean_squared_error(col("last_move")).alias("previous_move"),
        mean_squared_error(lit(overall_mean).cast("double")).alias("overall_mean"),
    ).first()
    logger.info("held-out mean squared error: %s", metrics.asDict())
    forecasts = held_out.select(
        "security_id", "value_day", "actual_move", "predicted_move"
    )
    return forecasts, metrics.asDict()


def _fit_ridge_regression(training_set: DataFrame) -> Column:
    """Fit a ridge regression in one aggregation pass and return the prediction expression.

    The regression target is the absolute return's deviation from its historical mean.
    """
    inputs = [lit(1.0), *map(col, _FEATURES)]
    target = col("actual_move") - col("usual_move")
    products = (F.sum(left * right) for left in inputs for right in (*inputs, target))
    sums = np.nan_to_num(np.array(training_set.agg(*products).first(), float)).reshape(
        len(inputs), -1
    )
    gram, num_rows = sums[:, :-1], max(sums[0, 0], 1)
    penalty = np.diag(np.diag(gram)) * _PRIOR_ROWS / num_rows
    weights = np.linalg.lstsq(gram + penalty, sums[:, -1], rcond=None)[0]
    return sum(
        (x * weight for x, weight in zip(inputs, weights.tolist())), col("usual_move")
    )


def _build_features(prices: DataFrame) -> DataFrame:
    """Compute each absolute return and trailing means of prior ones, using one cumulative sum."""
    preceding_window = daily_window().rowsBetween(Window.unboundedPreceding, -1)
    total = col("total")
    trailing_means = {
        name: (total - lag(total, horizon).over(daily_window())) / horizon
        for name, horizon in _HORIZONS.items()
    }
    return (
        plausible_returns(prices)
        .select("security_id", "value_day", F.abs("daily_return").alias("actual_move"))
        .withColumn(
            "total", coalesce(F.sum("actual_move").over(preceding_window), lit(0.0))
        )
        .withColumn("earlier", count("*").over(preceding_window))
        .withColumns(
            {**trailing_means, "usual_move": try_divide(total, col("earlier"))}
        )
        .drop("total")
    )
