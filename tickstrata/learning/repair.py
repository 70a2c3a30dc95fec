"""Distinguish bad ticks and unadjusted splits from real jumps, and correct closing prices.

These events are unlabelled, so a latent class model is used: every large move has a hidden
cause, and each cause produces each of several binary signals with some probability.
Expectation-maximisation estimates those probabilities from signal co-occurrence, starting from
the priors below. Spark aggregates by signal combination, so the fit uses at most a few thousand
counts regardless of the length of the history.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    date_diff,
    desc,
    exp,
    greatest,
    lag,
    lead,
    least,
    lit,
    log,
    percentile_approx,
    product,
    rint,
    signum,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from tickstrata.operators.joins import join_calendar
from tickstrata.plans import history

BAD_TICK, SPLIT, REAL_JUMP = CAUSES = ("bad_tick", "split", "real_jump")
ORDINARY = "ordinary"

# Prior probability of each signal given each cause, in the order of CAUSES.
SIGNAL_PRIORS = {
    "is_taken_back": (0.98, 0.005, 0.05),
    "is_outside_its_bar": (0.7, 0.02, 0.02),
    "opened_there": (0.3, 0.95, 0.2),
    "fits_a_ratio": (0.8, 0.98, 0.3),
    "volume_followed": (0.1, 0.8, 0.2),
    "is_out_of_character": (0.9, 0.95, 0.1),
    "has_money_behind_it": (0.2, 0.1, 0.5),
    "follows_a_pause": (0.02, 0.02, 0.3),
}
# Strength of the priors, as a pseudo-count of observations per cause.
PRIOR_WEIGHT = 20
FIT_ITERATIONS = 50

# Candidate splits are N-for-1, or up to nine new shares for two, three or four old ones; reverse
# splits are their inverses. Among large ratios, multiples of ROUND_STEPS are more likely.
MOST_OLD_SHARES, MOST_NEW_SHARES = 4, 9
ROUND_STEPS = (1, 5, 10, 50, 100)
# Moves and noise are measured as log returns.
SUSPECT_MULTIPLE = 8.0
MIN_NOISE = 0.01
MAX_SPLIT_RATIO_ERROR = 0.1
MAX_DECIMAL_SHIFT_ERROR = 0.2
NEIGHBOURS = 3
VOLUME_DAYS = 10
# Peer count at which a group's median and the wider market's return are weighted equally.
PEERS_FOR_HALF_WEIGHT = 2
TRADING_GAP_DAYS = 5


@dataclass(frozen=True)
class CauseModel:
    """Latent class parameters: ``shares`` is P(cause) and ``chances`` is P(signal | cause)."""

    shares: np.ndarray
    chances: np.ndarray


def with_neighbour_context(
    bars: DataFrame, suspect_multiple: float = SUSPECT_MULTIPLE
) -> DataFrame:
    """Return daily closes with their log return (``move``) and, for outliers, ``surroundings``.

    ``rise`` and ``fall`` are the log ratios of a close to the preceding and following closes. An
    outlier's absolute ``rise`` exceeds ``suspect_multiple`` times the ticker's median absolute move.
    """
    ticker_window = history.daily_window()
    log_close = log("close")
    turnover = col("open") * col("volume")
    preceding = ticker_window.rowsBetween(-VOLUME_DAYS, -1)
    following = ticker_window.rowsBetween(1, VOLUME_DAYS)
    elapsed_days = date_diff("day", lag("day").over(ticker_window))
    elapsed_sessions = greatest(elapsed_days * 5 / 7 - 1, lit(1))
    median_abs_return = F.median(F.abs("move")).over(Window.partitionBy("ticker"))
    daily_noise = greatest(median_abs_return, lit(MIN_NOISE))
    mean_log_volume = avg(log("volume"))
    metrics = {
        "rise": log_close
        - _neighbour_median(
            [lag(log_close, n + 1).over(ticker_window) for n in range(NEIGHBOURS)]
        ),
        "fall": log_close
        - _neighbour_median(
            [lead(log_close, n + 1).over(ticker_window) for n in range(NEIGHBOURS)]
        ),
        "noise": daily_noise * sqrt(elapsed_sessions),
        "suspect_move": suspect_multiple * daily_noise,
        "money_multiple": try_divide(turnover, avg(turnover).over(preceding)),
        "volume_shift": mean_log_volume.over(following)
        - mean_log_volume.over(preceding),
        "days_passed": elapsed_days,
    }
    is_outlier = F.abs("rise") > col("suspect_move")
    context = when(is_outlier, struct("open", "high", "low", *metrics))
    return (
        bars.withColumn("move", log_close - lag(log_close).over(ticker_window))
        .withColumns(metrics)
        .select(
            "ticker", "day", "sector", "close", "move", context.alias("surroundings")
        )
    )


def compute_peer_moves(closes: DataFrame) -> DataFrame:
    """Compute each sector's daily median log return, shrinking small sectors toward the market.

    The median of one or two tickers may be the suspect move itself, so it gets zero weight.
    """
    median = percentile_approx("move", 0.5, 1000)
    n_peers = greatest(count("*") - 2, lit(0))
    weight = n_peers / (n_peers + PEERS_FOR_HALF_WEIGHT)
    returns = closes.filter(col("move").isNotNull())
    market = returns.groupBy("day").agg((weight * median).alias("market"))
    sectors = returns.groupBy("sector", "day").agg(
        median.alias("own"), weight.alias("weight")
    )
    peer_move = col("market") + col("weight") * (col("own") - col("market"))
    return join_calendar(sectors, market, "day").select(
        "sector", "day", peer_move.alias("peer_move")
    )


def find_suspects(closes: DataFrame) -> DataFrame:
    """Return closes that jumped relative to peers, with their signals and correction factors."""
    rise, fall, noise, volume_shift = map(
        col, ("rise", "fall", "noise", "volume_shift")
    )
    excess_return = col("move") - col("peer_move")
    split_factor = col("nearest_split")
    log_ratio = log(split_factor)
    tolerance = least(6 * noise, F.abs(log_ratio) / 5, lit(MAX_SPLIT_RATIO_ERROR))
    signals = {
        "is_taken_back": F.abs(rise - fall) < F.abs(rise) / 3,
        "is_outside_its_bar": ~col("close").between(
            col("low") * 0.95, col("high") * 1.05
        ),
        "opened_there": F.abs(log("close") - log("open")) < F.abs(rise) / 4,
        "fits_a_ratio": F.abs(excess_return - log_ratio) < tolerance,
        "volume_followed": F.abs(volume_shift + excess_return) < F.abs(volume_shift),
        "is_out_of_character": greatest(F.abs(excess_return), F.abs(fall)) > 15 * noise,
        "has_money_behind_it": col("money_multiple") > 2,
        "follows_a_pause": col("days_passed") > TRADING_GAP_DAYS,
    }
    # Almost any move is close to some fractional ratio, so those require volume confirmation.
    split_ratio = exp(F.abs(log_ratio))
    is_plausible = (F.abs(split_ratio - rint(split_ratio)) < 1e-6) | signals[
        "volume_followed"
    ]
    # Require a reversal, since gradual drift also leaves a close far from the preceding ones.
    spike = when(signals["is_taken_back"], F.abs(rise - col("peer_move")))
    return (
        closes.filter(col("surroundings").isNotNull())
        .select("*", "surroundings.*")
        .join(compute_peer_moves(closes), ["sector", "day"])
        .filter(greatest(F.abs(excess_return), spike) > col("suspect_move"))
        .withColumn("nearest_split", _estimate_split_factor(excess_return, noise))
        .select(
            "ticker",
            "day",
            array(*(signals[name] for name in SIGNAL_PRIORS)).alias("signs"),
            when(signals["fits_a_ratio"] & is_plausible, split_factor).alias(
                "split_factor"
            ),
            _estimate_bad_tick_factor((rise + coalesce(fall, rise)) / 2).alias(
                "tick_factor"
            ),
        )
    )


def fit_cause_model(suspects: DataFrame) -> CauseModel:
    """Fit the model to the suspect closes by expectation-maximisation, ignoring null signals."""
    patterns = suspects.groupBy("signs").count().collect()
    signals = np.array([row["signs"] for row in patterns], dtype=float).reshape(
        -1, len(SIGNAL_PRIORS)
    )
    counts = np.array([row["count"] for row in patterns], dtype=float)[:, None]
    present, absent = signals == 1, signals == 0

    priors = np.array(list(SIGNAL_PRIORS.values()))
    cause_probs = np.full(len(CAUSES), 1 / len(CAUSES))
    signal_probs = priors
    for _ in range(FIT_ITERATIONS):
        joint_probs = cause_probs * np.exp(
            present @ np.log(signal_probs) + absent @ np.log1p(-signal_probs)
        )
        expected_counts = counts * joint_probs / joint_probs.sum(axis=1, keepdims=True)
        cause_probs = (expected_counts.sum(axis=0) + PRIOR_WEIGHT) / (
            expected_counts.sum() + PRIOR_WEIGHT * len(CAUSES)
        )
        non_null_counts = (present | absent).T @ expected_counts
        signal_probs = (present.T @ expected_counts + PRIOR_WEIGHT * priors) / (
            non_null_counts + PRIOR_WEIGHT
        )
    return CauseModel(cause_probs, signal_probs)


def classify_suspects(suspects: DataFrame, model: CauseModel) -> DataFrame:
    """Add the most likely cause as ``verdict`` and its posterior probability as ``confidence``.

    A split back-adjusts the whole history, so a move must match a simple split ratio to qualify.
    """
    joint_probs = {
        cause: _compute_cause_odds(model, index) for index, cause in enumerate(CAUSES)
    }
    joint_probs[SPLIT] = when(
        col("split_factor").isNotNull(), joint_probs[SPLIT]
    ).otherwise(0.0)
    best = greatest(
        *(
            struct(prob.alias("odds"), lit(cause).alias("cause"))
            for cause, prob in joint_probs.items()
        )
    )
    confidence = best["odds"] / sum(joint_probs.values())
    return suspects.withColumns({"verdict": best["cause"], "confidence": confidence})


def correct_closes(closes: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return every close with its ``verdict``, nullable ``confidence`` and ``corrected_close``.

    Bad ticks are rescaled to match neighbouring closes. Splits back-adjust all earlier
    closes. Real jumps are not corrected.
    """
    verdict = col("verdict")
    following = (
        history.daily_window()
        .orderBy(desc("day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    split_adjustment = product(when(verdict == SPLIT, col("split_factor"))).over(
        following
    )
    tick_factor = when(verdict == BAD_TICK, col("tick_factor")).otherwise(1.0)
    corrected = col("close") / tick_factor * coalesce(split_adjustment, lit(1.0))
    classified = closes.join(verdicts, ["ticker", "day"], "left").fillna(
        {"verdict": ORDINARY}
    )
    return classified.select(
        "ticker",
        "day",
        "close",
        "verdict",
        "confidence",
        corrected.alias("corrected_close"),
    )


def _compute_cause_odds(model: CauseModel, cause_index: int) -> Column:
    joint_prob = lit(float(model.shares[cause_index]))
    for signal_index, prob in enumerate(model.chances[:, cause_index].tolist()):
        signal = col("signs")[signal_index]
        joint_prob = joint_prob * when(signal, prob).when(~signal, 1 - prob).otherwise(
            1.0
        )
    return joint_prob


def _neighbour_median(neighbours: list[Column]) -> Column:
    """Return the median of ``neighbours`` (nearest first), or the farthest one at series edges."""
    median = sort_array(array(*neighbours))[len(neighbours) // 2]
    return when(neighbours[-1].isNotNull(), median).otherwise(
        coalesce(*neighbours[::-1])
    )


def _estimate_split_factor(log_return: Column, noise: Column) -> Column:
    """Return the split price factor that best explains a log return, favouring simple ratios."""
    price_ratio = exp(F.abs(log_return))

    def score_ratio(new_shares: Column, old_shares: int, round_step: int) -> Column:
        residual = (F.abs(log_return) - log(new_shares / old_shares)) / (2 * noise)
        penalty = 2 * log(old_shares * new_shares) - 1.2 * math.log(round_step)
        return struct(
            residual * residual / 2 + penalty, (new_shares / old_shares).alias("ratio")
        )

    integer_candidates = [
        score_ratio(n * greatest(rint(price_ratio / n), lit(1)), 1, n)
        for n in ROUND_STEPS
    ]
    fractional_candidates = [
        score_ratio(
            least(rint(price_ratio * old_shares), lit(MOST_NEW_SHARES)), old_shares, 1
        )
        for old_shares in range(2, MOST_OLD_SHARES + 1)
    ]
    return F.pow(
        least(*integer_candidates, *fractional_candidates)["ratio"], signum(log_return)
    )


def _estimate_bad_tick_factor(log_error: Column) -> Column:
    """Return a close's multiplicative error, rounded to a power of ten if a decimal shift fits."""
    exponent = rint(log_error / math.log(10))
    is_decimal_shift = (exponent != 0) & (
        F.abs(log_error - exponent * math.log(10)) < MAX_DECIMAL_SHIFT_ERROR
    )
    return when(is_decimal_shift, F.pow(10.0, exponent)).otherwise(exp(log_error))
