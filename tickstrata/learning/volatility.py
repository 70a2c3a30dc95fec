"""Forecast each ticker's volatility as a weighted sum of weekly, monthly and full-history means.

This is the heterogeneous autoregressive (HAR) model of Corsi (2009) on absolute returns, with one
set of weights fitted across all tickers.
"""

import logging
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, greatest, lag, lead, lit, when

from tickstrata.learning.features import clip_symmetric
from tickstrata.learning.profiles import MIN_RETURNS
from tickstrata.plans import history

log = logging.getLogger(__name__)

HORIZON = 20
# Clip outliers, since stock splits and bad ticks have no predictive value.
MAX_ABS_RETURN = 0.15


def fit_weights(returns: DataFrame) -> list[float]:
    """Fit least-squares weights for the three trailing means. Pass training data only."""
    daily_window = history.daily_window()
    training_df = returns.select(
        array(
            *_trailing_means(),
            avg(_clipped_abs_return()).over(daily_window.rowsBetween(1, HORIZON))
        ).alias("terms"),
        lag("day", HORIZON - 1).over(daily_window).alias("first_day"),
        lead("day", HORIZON).over(daily_window).alias("last_day"),
    ).dropna()
    n_features = len(_trailing_means())
    terms = [col("terms")[i] for i in range(n_features + 1)]
    product_sums = training_df.agg(
        *(F.sum(x * y) for x in terms[:n_features] for y in terms)
    ).first()
    if not any(product_sums):
        log.warning(
            "No history is long and lively enough to learn from; the means weigh equally."
        )
        return [1 / n_features] * n_features
    normal_equations = np.reshape(product_sums, (n_features, n_features + 1))
    return np.linalg.lstsq(
        normal_equations[:, :n_features], normal_equations[:, n_features]
    )[0].tolist()


def forecast(
    returns: DataFrame,
    weights: list[float],
    holdout_start: date,
    min_returns: int = MIN_RETURNS,
) -> DataFrame:
    """Return ``forecast``, ``realised`` and ``baseline`` volatility for the holdout period."""
    daily_window = history.daily_window()
    ticker_window = Window.partitionBy("ticker")
    is_training = col("day") < lit(holdout_start)
    training_abs_return = when(is_training, F.abs("daily_return"))
    realised_volatility = avg(F.abs("daily_return")).over(
        daily_window.rowsBetween(1, HORIZON)
    )
    prediction = sum(
        weight * mean for weight, mean in zip(weights, _trailing_means(), strict=True)
    )
    forecast_df = returns.select(
        "ticker",
        "day",
        count(training_abs_return).over(ticker_window).alias("n_early"),
        avg(training_abs_return).over(ticker_window).alias("baseline"),
        when(
            lead("day", HORIZON).over(daily_window).isNotNull(), realised_volatility
        ).alias("realised"),
        greatest(prediction, lit(0.0)).alias("forecast"),
    )
    return forecast_df.filter(~is_training & (col("n_early") >= min_returns)).drop(
        "n_early"
    )


def _clipped_abs_return() -> Column:
    return F.abs(clip_symmetric("daily_return", MAX_ABS_RETURN))


def _trailing_means() -> list[Column]:
    starts = (-4, -19, Window.unboundedPreceding)
    return [
        avg(_clipped_abs_return()).over(history.daily_window().rowsBetween(start, 0))
        for start in starts
    ]
