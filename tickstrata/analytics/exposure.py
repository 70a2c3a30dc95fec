"""Correlations and factor regressions of returns against macro series.

``returns`` has one row per ticker (or basket) and day. ``fx_changes`` has one row per day with
``exchange_change`` and ``interest_rate`` columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    explode,
    get,
    lead,
    lit,
    try_divide,
    var_pop,
    when,
)

from tickstrata.functions.statistics import pearson, varies
from tickstrata.operators.joins import join_calendar
from tickstrata.operators.ranges import with_trailing_correlation
from tickstrata.plans import gold, history

# Treat regressors as collinear if their squared correlation is this close to 1, allowing for
# floating-point error.
COLLINEARITY_TOLERANCE = 1e-12


def compute_macro_correlations(
    returns: DataFrame,
    fx_changes: DataFrame,
    value_column: str,
    *group_columns: Column | str,
) -> DataFrame:
    """Correlate ``value_column`` with the interest rate and exchange rate changes per group.

    Groups with no day that has both a value and a change are kept, with ``n_observations`` of 0.
    """
    paired_value = when(col("exchange_change").isNotNull(), col(value_column))
    return (
        join_calendar(returns, fx_changes, "day", "left")
        .groupBy(*group_columns)
        .agg(
            count(paired_value).alias("n_observations"),
            pearson(value_column, "interest_rate").alias("corr_selic"),
            pearson(value_column, "exchange_change").alias("corr_usd_brl"),
        )
    )


def compute_rolling_correlation(
    returns: DataFrame, fx_changes: DataFrame, length: int = 60
) -> DataFrame:
    """Compute each ticker's rolling correlation between returns and exchange rate changes.

    ``corr_<length>`` covers the last ``length`` days present in both inputs.
    """
    joined = join_calendar(returns, fx_changes, "day")
    correlations = with_trailing_correlation(
        joined, "ticker", "day", "daily_return", "exchange_change", length
    )
    correlation = col("correlation").alias(f"corr_{length}")
    return correlations.select("ticker", "day", "window_start", correlation)


def compute_lagged_correlations(
    returns: DataFrame, readings: DataFrame, max_lag: int = 5, min_pairs: int = 20
) -> DataFrame:
    """Correlate each series' changes with the basket return 0 to ``max_lag`` sessions later."""
    lags = range(max_lag + 1)
    lead_returns = [
        lead("basket_return", lag).over(history.calendar_window()) for lag in lags
    ]
    sessions = gold.basket_returns(returns, "day").select(
        "day", array(*lead_returns).alias("ahead")
    )
    change = col("value") - F.lag("value").over(history.daily_window("series"))
    n_pairs = count(col("move") + col("basket"))
    return (
        join_calendar(readings.withColumn("move", change), sessions, "day", "left")
        .withColumn("lag_sessions", explode(lit(list(lags))))
        .withColumn("basket", get("ahead", "lag_sessions"))
        .groupBy("series", "lag_sessions")
        .agg(
            n_pairs.alias("n_pairs"),
            when(n_pairs >= min_pairs, pearson("move", "basket")).alias("correlation"),
        )
    )


def fit_factor_regressions(
    returns: DataFrame, fx_changes: DataFrame, min_days: int = 30
) -> DataFrame:
    """Fit an OLS regression of each ticker's returns on basket returns and exchange rate changes.

    With two regressors, the normal equations have a closed-form solution in terms of means and
    covariances, so a single aggregation fits every ticker.
    """
    factors = gold.basket_returns(returns, "day").join(fx_changes, "day")
    y = "daily_return"
    b = "basket_return"
    x = "exchange_change"
    moments = (
        join_calendar(returns, factors, "day")
        .groupBy("ticker")
        .agg(
            count("*").alias("n_days"),
            *(avg(name).alias(name) for name in (y, b, x)),
            when(varies(y), var_pop(y)).alias("yy"),
            when(varies(b), var_pop(b)).alias("bb"),
            when(varies(x), var_pop(x)).alias("xx"),
            covar_pop(b, x).alias("bx"),
            covar_pop(b, y).alias("by"),
            covar_pop(x, y).alias("xy"),
        )
    )
    yy, bb, xx, bx, by, xy = map(col, ("yy", "bb", "xx", "bx", "by", "xy"))
    determinant = when(
        bx * bx < (1 - COLLINEARITY_TOLERANCE) * bb * xx, bb * xx - bx * bx
    )
    beta_basket = (by * xx - xy * bx) / determinant
    beta_fx = (xy * bb - by * bx) / determinant
    return moments.filter(col("n_days") >= min_days).select(
        "ticker",
        "n_days",
        (col(y) - beta_basket * col(b) - beta_fx * col(x)).alias("alpha"),
        beta_basket.alias("beta_basket"),
        beta_fx.alias("beta_usd_brl"),
        try_divide(beta_basket * by + beta_fx * xy, yy).alias("r_squared"),
    )
