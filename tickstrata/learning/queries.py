"""Named queries that fit models to historical data.

Models and their scores are written to ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tickstrata.functions.dates import is_on_or_after
from tickstrata.learning import (
    clusters,
    direction,
    factor,
    regimes,
    repair,
    series_forecast,
    similarity,
    volatility,
)
from tickstrata.learning.profiles import return_profiles
from tickstrata.plans import history
from tickstrata.settings import HOLDOUT_START
from tickstrata.sinks.scratch import materialize
from tickstrata.sinks.warehouse import MODELS, Warehouse
from tickstrata.sources.tables import read_table, read_tables


def approx_similar_tickers(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Find ticker pairs with highly similar returns, such as share classes of one company."""
    returns = history.daily_returns(read_table(spark, data_dir, "market_prices"))
    return similarity.find_similar_pairs(return_profiles(returns), threshold)


def market_factor_loadings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the daily market factor and return each ticker's loading on it."""
    returns = history.daily_returns(read_table(spark, data_dir, "market_prices"))
    profiles = materialize(return_profiles(returns))
    model = factor.fit_market_factor(profiles)
    saved_factor = Warehouse(spark, output_dir).replace_table(
        MODELS, "market_factor", model.values
    )
    explained_share = lit(model.explained_share)
    return factor.compute_loadings(profiles, saved_factor).withColumn(
        "explained_share", explained_share
    )


def ticker_risk_clusters(
    spark: SparkSession, data_dir: str, count: int = 4
) -> DataFrame:
    """Cluster tickers by risk, as an alternative to the manually maintained sectors."""
    returns = history.daily_returns(read_table(spark, data_dir, "market_prices"))
    return clusters.with_clusters(clusters.build_risk_features(returns), count)


def next_return_direction(
    spark: SparkSession,
    data_dir: str,
    holdout_start: date = HOLDOUT_START,
    output_dir: str | None = None,
) -> DataFrame:
    """Train and save a next-return direction classifier, then score and evaluate the holdout."""
    prices, macro = read_tables(spark, data_dir, "market_prices", "macro_indicators")
    examples = direction.build_labelled_examples(
        history.daily_returns(prices), history.exchange_rate_changes(macro)
    )
    warehouse = Warehouse(spark, output_dir)
    model_path = (warehouse.root / MODELS / "direction_model").path
    direction.fit(examples, holdout_start).write().overwrite().save(model_path)

    holdout = examples.filter(col("day") >= lit(holdout_start))
    scores = direction.score(LogisticRegressionModel.load(model_path), holdout)
    saved_scores = warehouse.replace_table(MODELS, "direction_scores", scores)
    warehouse.replace_table(
        MODELS, "direction_quality", direction.evaluate(saved_scores)
    )
    return saved_scores


def volatility_forecast(
    spark: SparkSession, data_dir: str, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Forecast each ticker's daily volatility over its next 20 sessions."""
    prices = read_table(spark, data_dir, "market_prices")
    training_returns = history.daily_returns(
        prices.filter(~is_on_or_after("date", holdout_start))
    )
    weights = volatility.fit_weights(training_returns)
    return volatility.forecast(history.daily_returns(prices), weights, holdout_start)


def macro_series_forecast(
    spark: SparkSession,
    data_dir: str,
    holdout_start: date = HOLDOUT_START,
    output_dir: str | None = None,
) -> DataFrame:
    """Save one-step forecasts per macro series, and their error relative to a naive forecast."""
    readings = history.daily_readings(read_table(spark, data_dir, "macro_indicators"))
    warehouse = Warehouse(spark, output_dir)
    forecasts = series_forecast.forecast_readings(readings, holdout_start)
    saved_forecasts = warehouse.replace_table(MODELS, "series_forecasts", forecasts)
    warehouse.replace_table(
        MODELS,
        "series_forecast_ratios",
        series_forecast.compute_error_ratios(saved_forecasts),
    )
    return saved_forecasts


def market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each session 'calm' or 'stressed' based on equity and exchange rate volatility."""
    prices, macro = read_tables(spark, data_dir, "market_prices", "macro_indicators")
    returns = history.daily_returns(prices)
    fx_changes = history.exchange_rate_changes(macro)
    return regimes.with_regimes(regimes.build_session_features(returns, fx_changes))


def repair_suspect_closes(
    spark: SparkSession,
    data_dir: str,
    suspect_multiple: float = repair.SUSPECT_MULTIPLE,
) -> DataFrame:
    """Classify each daily close (bad tick, split, real jump, ordinary) and apply corrections."""
    prices, metadata = read_tables(spark, data_dir, "market_prices", "ticker_metadata")
    bars = history.with_sector(history.daily_bars(prices), metadata)
    closes = materialize(repair.with_neighbour_context(bars, suspect_multiple))
    suspects = materialize(repair.find_suspects(closes))
    return repair.correct_closes(
        closes, repair.classify_suspects(suspects, repair.fit_cause_model(suspects))
    )
