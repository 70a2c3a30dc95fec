"""Detect calm and stressed market regimes with a two-component Gaussian mixture over sessions."""

from pyspark.ml.clustering import GaussianMixture
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    first,
    greatest,
    lag,
    last,
    least,
    lit,
    when,
    zeroifnull,
)

from tickstrata.learning.features import (
    clip_symmetric,
    standardise_columns,
    to_ml_vector,
)
from tickstrata.plans import history
from tickstrata.sinks.scratch import materialize

FEATURES = ("ticker_move", "basket_move", "exchange_move")
N_REGIMES = 2
# Regimes span multiple days, so features are averaged over this many sessions.
SMOOTHING_WINDOW = 10
# Clip returns so that a single split or bad tick is not mistaken for market stress.
MAX_ABS_RETURN = 0.15
# Hysteresis: switch only when the other regime's probability exceeds this, to avoid flapping.
CONFIDENCE_THRESHOLD = 0.9


def build_session_features(returns: DataFrame, fx_changes: DataFrame) -> DataFrame:
    """Compute each session's basket return and rolling ticker, basket and currency volatility."""
    clipped_return = clip_symmetric("daily_return", MAX_ABS_RETURN)
    sessions = returns.groupBy("day").agg(
        avg("daily_return").alias("basket_return"),
        avg(F.abs(clipped_return)).alias("ticker_move"),
        F.abs(avg(clipped_return)).alias("basket_move"),
    )
    fx_features = fx_changes.select(
        "day",
        F.abs(clip_symmetric("exchange_change", MAX_ABS_RETURN)).alias("exchange_move"),
    )
    rolling_window = history.calendar_window().rowsBetween(1 - SMOOTHING_WINDOW, 0)
    return sessions.join(fx_features, "day", "left").withColumns(
        {name: avg(name).over(rolling_window) for name in FEATURES}
    )


def with_regimes(sessions: DataFrame) -> DataFrame:
    """Add ``p_stressed``, the ``regime`` label and its start date, ``regime_since``.

    The mixture is fitted on a single score, the mean of the standardised features, to keep it
    stable on short histories. Each regime needs two distinct scores for a non-zero variance;
    with too few distinct scores, all three columns are null.
    """
    sessions = materialize(sessions)
    scaled_columns = standardise_columns(sessions, FEATURES).values()
    stress_score = sum(map(zeroifnull, scaled_columns), lit(0.0)) / len(FEATURES)
    if sessions.select(stress_score).distinct().count() >= 2 * N_REGIMES:
        scored = _with_stress_probability(sessions, stress_score)
    else:
        scored = sessions.withColumn("p_stressed", lit(None).cast("double"))

    window = history.calendar_window()
    p_stressed = col("p_stressed")
    confident_label = when(p_stressed > CONFIDENCE_THRESHOLD, "stressed").when(
        p_stressed < 1 - CONFIDENCE_THRESHOLD, "calm"
    )
    likely_label = when(p_stressed > 0.5, "stressed").when(p_stressed <= 0.5, "calm")
    regime = coalesce(
        last(confident_label, ignorenulls=True).over(window),
        first(likely_label).over(window),
    )
    return (
        scored.withColumn("regime", regime)
        .withColumn("turned", ~col("regime").eqNullSafe(lag("regime").over(window)))
        .withColumn("regime_since", F.max(when(col("turned"), col("day"))).over(window))
        .select(*sessions.columns, "p_stressed", "regime", "regime_since")
    )


def _with_stress_probability(sessions: DataFrame, stress_score: Column) -> DataFrame:
    mixture = GaussianMixture(k=N_REGIMES, seed=0, maxIter=100, tol=0.001)
    model = mixture.fit(sessions.withColumn("features", to_ml_vector([stress_score])))
    means = [float(component.mean[0]) for component in model.gaussians]
    # Clip to the means, or the higher-variance component would dominate even on the calmest days.
    clipped_score = greatest(least(stress_score, lit(max(means))), lit(min(means)))
    scored = model.transform(
        sessions.withColumn("features", to_ml_vector([clipped_score]))
    )
    return scored.withColumn(
        "p_stressed", vector_to_array("probability")[means.index(max(means))]
    )
