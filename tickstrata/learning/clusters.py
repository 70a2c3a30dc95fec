"""K-means clustering of tickers by risk."""

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, get, lit, median

from tickstrata.learning.features import standardise_columns, to_ml_vector
from tickstrata.learning.profiles import MIN_RETURNS
from tickstrata.sinks.scratch import materialize

log = logging.getLogger(__name__)

FEATURES = ("mean_move", "median_move", "up_share")
# Retry with a new seed if a fit leaves more than this fraction of the variance unexplained.
POOR_FIT_THRESHOLD = 0.5
MAX_INITIALISATIONS = 8


def build_risk_features(
    returns: DataFrame, min_returns: int = MIN_RETURNS
) -> DataFrame:
    """Compute each ticker's mean and median absolute return and fraction of positive returns."""
    abs_return = F.abs("daily_return")
    ticker_stats = returns.groupBy("ticker").agg(
        F.count("*").alias("n_returns"),
        avg(abs_return).alias("mean_move"),
        median(abs_return).alias("median_move"),
        avg((col("daily_return") > 0).cast("double")).alias("up_share"),
    )
    return ticker_stats.filter(col("n_returns") >= min_returns).select(
        "ticker", *FEATURES
    )


def with_clusters(tickers: DataFrame, count: int) -> DataFrame:
    """Add a k-means ``cluster`` from the standardised features; 0 is the least volatile."""
    tickers = materialize(tickers)
    scaled_columns = standardise_columns(tickers, FEATURES)
    if not scaled_columns:
        return tickers.withColumn("cluster", lit(0))
    features_df = tickers.withColumn("features", to_ml_vector(scaled_columns.values()))
    model = _fit_best_kmeans(features_df, count, len(scaled_columns))
    centres = [tuple(centre) for centre in model.clusterCenters()]
    ranks = lit([sorted(centres).index(centre) for centre in centres])
    cluster = get(ranks, "prediction").alias("cluster")
    return model.transform(features_df).select(*tickers.columns, cluster)


def _fit_best_kmeans(
    features_df: DataFrame, count: int, n_features: int
) -> KMeansModel:
    """Try several seeds to avoid poor local optima; return the first good fit, else the best."""
    candidates = []
    for seed in range(MAX_INITIALISATIONS):
        model = KMeans(k=count, seed=seed, maxIter=200, tol=1e-3).fit(features_df)
        cluster_sizes = model.summary.clusterSizes
        n_empty = count - sum(size > 0 for size in cluster_sizes)
        unexplained_ratio = model.summary.trainingCost / (
            sum(cluster_sizes) * n_features
        )
        if not n_empty and unexplained_ratio <= POOR_FIT_THRESHOLD:
            return model
        candidates.append((n_empty, unexplained_ratio, seed, model))
    n_empty, unexplained_ratio, _, model = min(candidates)
    log.warning(
        "The tickers form no %d clear groups: the best of %d starts leaves %d of them empty and"
        " %.0f%% of the variance unexplained.",
        count,
        MAX_INITIALISATIONS,
        n_empty,
        100 * unexplained_ratio,
    )
    return model
