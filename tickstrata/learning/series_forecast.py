"""Forecast each macro series by regressing its next change on its current level."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    greatest,
    lag,
    least,
    lit,
    percentile,
    try_divide,
    var_pop,
    when,
)

from tickstrata.functions.numbers import finite
from tickstrata.plans import history

# Number of training observations at which the fit and the naive forecast are weighted equally.
PRIOR_MOVES = 5
# Changes above this multiple of a series' 90th percentile are excluded from training as errors.
OUTLIER_MULTIPLE = 6


def forecast_readings(
    readings: DataFrame, holdout_start: date, min_readings: int = 12
) -> DataFrame:
    """Return the ``actual``, ``previous`` and ``forecast`` values for each holdout reading.

    Each series has its own model, fitted with window aggregates over its pre-holdout readings, so
    all models share one shuffle. A series falls back to the naive last-value forecast if its
    model does no better in-sample, as with a rate that changes in infrequent steps.
    """
    window = Window.partitionBy("series")
    is_training = col("day") < lit(holdout_start)
    previous = col("previous")
    change = col("value") - previous
    p90_abs_change = percentile(when(is_training, F.abs(change)), 0.9).over(window)
    is_training_inlier = is_training & (
        F.abs(change) <= OUTLIER_MULTIPLE * col("usual_move")
    )

    x = when(is_training_inlier, previous)
    y = when(is_training_inlier, change)
    slope = try_divide(covar_pop(x, y).over(window), var_pop(x).over(window))
    # Clip between -1 (immediate mean reversion) and 0 (random walk) to prevent divergence.
    clipped_slope = when(slope.isNotNull(), greatest(least(slope, lit(0.0)), lit(-1.0)))
    weight = count(y).over(window) / (count(y).over(window) + PRIOR_MOVES)
    predicted_change = weight * (
        avg(y).over(window) + clipped_slope * (previous - avg(x).over(window))
    )

    beats_baseline = F.sum(F.abs(y - col("step")) - F.abs(y)).over(window) < 0
    forecast = coalesce(when(beats_baseline, finite(previous + col("step"))), previous)
    return (
        readings.withColumn(
            "previous", lag("value").over(history.daily_window("series"))
        )
        .withColumns(
            {
                "usual_move": p90_abs_change,
                "n_early": count_if(is_training).over(window),
            }
        )
        .withColumn("step", predicted_change)
        .withColumn("forecast", forecast)
        .filter(~is_training & (col("n_early") >= min_readings))
        .select("series", "day", col("value").alias("actual"), "previous", "forecast")
    )


def compute_error_ratios(forecasts: DataFrame) -> DataFrame:
    """Compute each series' absolute error relative to the naive forecast, or null if undefined."""
    actual = col("actual")
    errors = [F.sum(F.abs(actual - col(name))) for name in ("forecast", "previous")]
    return forecasts.groupBy("series").agg(
        count("*").alias("n_forecasts"), try_divide(*errors).alias("ratio")
    )
