"""Predict next-return direction with a single logistic regression across all tickers."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lag,
    lead,
    lit,
    signum,
    try_divide,
    when,
)

from tickstrata.learning.features import clip_symmetric, to_ml_vector
from tickstrata.operators.joins import join_calendar
from tickstrata.plans import history
from tickstrata.sinks.scratch import materialize

FEATURES = ("push", "last_push", "flat_share", "jump", "market", "currency")
MAX_ABS_RETURN = 0.1
MAX_SCALED_RETURN = 3.0
# An absolute return above this is likely a bad tick that reverts at the next close.
JUMP_THRESHOLD = 0.3
LOOKBACK_DAYS = 20


def build_labelled_examples(returns: DataFrame, fx_changes: DataFrame) -> DataFrame:
    """Build ``features``, ``next_day`` and the ``went_up`` label for each ticker and day.

    Features use only data available at that day's close. ``push`` is the clipped return
    scaled by the ticker's rolling mean absolute clipped return.
    """
    ticker_window = history.daily_window()
    lookback_window = ticker_window.rowsBetween(1 - LOOKBACK_DAYS, 0)
    daily_return = col("daily_return")
    clipped_return = col("tamed")
    scaled_return = try_divide(
        clipped_return, avg(F.abs(clipped_return)).over(lookback_window)
    )
    ticker_features = materialize(
        returns.withColumn("tamed", clip_symmetric(daily_return, MAX_ABS_RETURN))
        .select(
            "ticker",
            "day",
            clipped_return,
            clip_symmetric(scaled_return, MAX_SCALED_RETURN).alias("push"),
            avg((daily_return == 0).cast("double"))
            .over(lookback_window)
            .alias("flat_share"),
            when(F.abs(daily_return) > JUMP_THRESHOLD, signum(daily_return))
            .otherwise(0.0)
            .alias("jump"),
            lead("day").over(ticker_window).alias("next_day"),
            (lead(daily_return).over(ticker_window) >= 0).alias("went_up"),
        )
        .withColumn("last_push", lag("push", default=0.0).over(ticker_window))
    )
    market_features = (
        ticker_features.groupBy("day")
        .agg(avg(clipped_return).alias("market"))
        .join(fx_changes, "day", "left")
        .select(
            "day",
            "market",
            clip_symmetric("exchange_change", MAX_ABS_RETURN).alias("currency"),
        )
    )
    return join_calendar(ticker_features, market_features, "day").select(
        "ticker", "day", to_ml_vector(FEATURES).alias("features"), "next_day", "went_up"
    )


def fit(examples: DataFrame, holdout_start: date) -> LogisticRegressionModel:
    """Fit the model on examples whose label was known before ``holdout_start``.

    One all-zero example per class acts as a prior, so the model predicts 0.5 without data.
    """
    labelled = examples.filter(col("next_day") < lit(holdout_start))
    prior = examples.sparkSession.range(0, 2, numPartitions=1).select(
        to_ml_vector(lit(0) for _ in FEATURES), col("id").cast("double")
    )
    training = labelled.select(
        "features", col("went_up").cast("double").alias("label")
    ).union(prior)
    return LogisticRegression(family="binomial", regParam=1e-3, tol=1e-5).fit(training)


def score(model: LogisticRegressionModel, examples: DataFrame) -> DataFrame:
    """Return the predicted probability ``p_up`` and the actual outcome for each example."""
    p_up = vector_to_array("probability")[1].alias("p_up")
    return model.transform(examples).select("ticker", "day", "went_up", p_up)


def evaluate(scores: DataFrame) -> DataFrame:
    """Return one row with the count, AUC, accuracy and Brier score of the labelled scores."""
    labelled = scores.filter(col("went_up").isNotNull()).withColumn(
        "label", col("went_up").cast("double")
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_up").evaluate(labelled)
    return labelled.agg(
        count("*").alias("n_outcomes"),
        when(F.min("label") < F.max("label"), auc).alias("auc"),
        avg(((col("p_up") >= 0.5) == col("went_up")).cast("double")).alias("accuracy"),
        avg((col("p_up") - col("label")) ** 2).alias("brier_score"),
    )
