"""Tests for ML models against holdout data, synthetic ground truth or reference computations."""

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.support import (
    LOADED_AT,
    NAN,
    assert_rows,
    bar,
    run_sql_definition,
    write_input_tables,
    reading,
    to_tuples,
)
from tickstrata.learning import clusters, factor, queries
from tickstrata.learning.profiles import return_profiles
from tickstrata.literals import create_local_dataframe
from tickstrata.plans import history
from tickstrata.settings import HOLDOUT_START
from tickstrata.sinks.scratch import materialize
from tickstrata.sinks.warehouse import MODELS, Warehouse
from tickstrata.sources.tables import read_table

DAYS = [datetime(2020, 1, 1) + timedelta(days=day) for day in range(240)]
INVALID_READINGS = [
    reading(None, "flat", 1),
    reading(DAYS[3], None, 1),
    reading(DAYS[3], "flat", NAN),
]


@pytest.fixture(scope="module")
def returns(data_dir):
    returns_pdf = run_sql_definition(data_dir, "daily_returns").to_pandas()
    return returns_pdf.sort_values(["ticker", "day"], ignore_index=True)


@pytest.fixture(scope="module")
def shorter_dir(data_dir, tmp_path_factory):
    """Copy the price and macro tables with a cutoff two months into the holdout period."""
    output_dir = tmp_path_factory.mktemp("shorter")
    for name in ("market_prices.parquet", "macro_indicators.parquet"):
        filtered = pq.read_table(f"{data_dir}/{name}").filter(
            pc.field("date") < datetime(2020, 9, 1)
        )
        pq.write_table(filtered, output_dir / name)
    return str(output_dir)


def make_bars(closes):
    """Build bars for one ticker per row of `closes`, plus duplicate and invalid rows to ignore."""
    bars = [
        bar(day, f"T{n}", close)
        for n, row in enumerate(closes)
        for day, close in zip(DAYS, row)
    ]
    invalid_bars = [bar(None, "T0", 1), bar(DAYS[3], None, 1)]
    invalid_bars += [bar(DAYS[3], "T1", NAN), bar(DAYS[9], "T1", 0)]
    return bars + bars[::50] + invalid_bars


def to_sorted_pandas(df, *sort_cols):
    return df.toArrow().to_pandas().sort_values(list(sort_cols), ignore_index=True)


def assert_no_lookahead(full_pdf, truncated_pdf, column):
    before_cutoff = full_pdf[full_pdf["day"] < date(2020, 9, 1)]
    assert len(truncated_pdf) and np.allclose(
        before_cutoff[column], truncated_pdf[column], rtol=1e-6, atol=0
    )


def test_factor_loadings_match_svd(spark, data_dir, tmp_path):
    weights = run_sql_definition(data_dir, "return_profiles").to_pandas()
    matrix = weights.pivot(index="ticker", columns="day", values="weight")
    singular_vector = np.linalg.svd(matrix.fillna(0)).Vh[0]
    singular_vector *= np.sign((matrix.fillna(0) @ singular_vector).sum())
    loadings = matrix.fillna(0) @ singular_vector
    explained_share = (loadings**2).mean()

    counts = matrix.count(axis=1).to_dict()
    expected = [
        (ticker, counts[ticker], loading, explained_share)
        for ticker, loading in loadings.items()
    ]
    assert_rows(
        queries.market_factor_loadings(spark, data_dir, str(tmp_path)), expected
    )
    factor_df = Warehouse(spark, str(tmp_path)).table(MODELS, "market_factor")
    assert np.allclose(to_sorted_pandas(factor_df, "day")["factor"], singular_vector)


def test_iterative_factor_fit_matches_exact_fit_on_long_history(spark, tmp_path):
    rng = np.random.default_rng(0)
    pct_returns = rng.normal(size=len(DAYS)) + rng.normal(size=(40, len(DAYS))) / 9
    closes = np.cumprod(1 + pct_returns / 100, axis=1)
    prices_df = read_table(
        spark,
        write_input_tables(tmp_path, market_prices=make_bars(closes)),
        "market_prices",
    )
    profiles_df = materialize(return_profiles(history.daily_returns(prices_df)))
    exact = factor.fit_market_factor(profiles_df)
    iterative = factor.fit_market_factor(profiles_df, 1)
    assert iterative.explained_share == pytest.approx(exact.explained_share)
    assert np.allclose(
        *(to_sorted_pandas(fit.values, "day")["factor"] for fit in (exact, iterative))
    )


def test_factor_fit_handles_nearly_equal_eigenvalues(spark, monkeypatch, caplog):
    monkeypatch.setattr(factor, "MOST_PASSES", 2)
    rows = [([day], [1 + day / 1e9]) for day in range(40)]
    profiles_df = create_local_dataframe(
        spark, rows, "days ARRAY<INT>, weights ARRAY<DOUBLE>"
    )
    assert factor.fit_market_factor(profiles_df, 1).explained_share == pytest.approx(
        1 / 40
    )
    assert "nearly tie" in caplog.text


def test_risk_clusters_are_compact_and_converged(spark, data_dir, returns):
    result_pdf = to_sorted_pandas(
        queries.ticker_risk_clusters(spark, data_dir), "ticker"
    )
    features = result_pdf[list(clusters.FEATURES)]
    expected = [
        (
            ticker_returns.abs().mean(),
            ticker_returns.abs().median(),
            (ticker_returns > 0).mean(),
        )
        for _, ticker_returns in returns.groupby("ticker")["daily_return"]
        if len(ticker_returns) >= 60
    ]
    assert np.allclose(features, expected)

    standardized = (features - features.mean()) / features.std(ddof=0)
    centroids = standardized.groupby(result_pdf["cluster"]).mean()
    squared_distances = (
        (standardized.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (
        list(centroids.index) == [0, 1, 2, 3]
        and centroids["mean_move"].is_monotonic_increasing
    )
    assert (squared_distances.argmin(axis=1) == result_pdf["cluster"]).mean() >= 0.98
    assert squared_distances.min(axis=1).sum() <= (standardized**2).to_numpy().sum() / 2


@pytest.mark.parametrize(
    ("levels", "used"), [([1] * 200 + [2, 3, 4], 4), ([1, 1, 2], 2), ([1], 1)]
)
def test_cluster_count_is_min_of_k_and_distinct_points(spark, levels, used):
    rows = [(f"T{i}", float(level), 0.1, 0.5) for i, level in enumerate(levels)]
    schema = "ticker STRING, mean_move DOUBLE, median_move DOUBLE, up_share DOUBLE"
    clustered_df = clusters.with_clusters(
        create_local_dataframe(spark, rows, schema), 4
    )
    assert_rows(clustered_df.select("cluster").distinct(), [(i,) for i in range(used)])


def test_direction_model_beats_chance_on_holdout(
    spark, data_dir, shorter_dir, returns, tmp_path
):
    result_df = queries.next_return_direction(spark, data_dir, output_dir=str(tmp_path))
    with_next_return = returns.assign(
        next=returns.groupby("ticker")["daily_return"].shift(-1)
    )
    assert_rows(
        result_df.drop("p_up"),
        [
            (row.ticker, row.day, None if np.isnan(row.next) else row.next >= 0)
            for row in with_next_return[
                with_next_return["day"] >= HOLDOUT_START
            ].itertuples()
        ],
    )

    scores = to_sorted_pandas(result_df, "ticker", "day")
    labeled = scores.dropna(subset="went_up")
    positive_ranks = labeled["p_up"].rank()[labeled["went_up"].astype(bool)]
    auc = (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
        len(labeled) - len(positive_ranks)
    )
    assert scores["p_up"].between(0, 1).all() and auc >= 0.55
    metrics = Warehouse(spark, str(tmp_path)).table(MODELS, "direction_quality").first()
    assert metrics.n_outcomes == len(labeled) and metrics.auc == pytest.approx(
        auc, abs=1e-3
    )

    truncated_pdf = to_sorted_pandas(
        queries.next_return_direction(spark, shorter_dir), "ticker", "day"
    )
    assert_no_lookahead(scores, truncated_pdf, "p_up")


def test_volatility_forecast_beats_historical_mean(
    spark, data_dir, shorter_dir, returns
):
    abs_returns = returns["daily_return"].abs()
    train_groups = abs_returns.where(returns["day"] < HOLDOUT_START).groupby(
        returns["ticker"]
    )
    forward_mean = abs_returns.groupby(returns["ticker"]).transform(
        lambda s: s.rolling(20).mean().shift(-20)
    )
    expected = pd.DataFrame(
        {"baseline": train_groups.transform("mean"), "realised": forward_mean}
    )
    expected = expected[
        (returns["day"] >= HOLDOUT_START) & (train_groups.transform("count") >= 60)
    ]

    result_pdf = to_sorted_pandas(
        queries.volatility_forecast(spark, data_dir), "ticker", "day"
    )
    assert np.allclose(result_pdf[["baseline", "realised"]], expected, equal_nan=True)
    mae = (
        result_pdf[["forecast", "baseline"]]
        .sub(result_pdf["realised"], axis=0)
        .abs()
        .mean()
    )
    assert (result_pdf["forecast"] >= 0).all() and mae["forecast"] <= 0.9 * mae[
        "baseline"
    ]

    truncated_pdf = to_sorted_pandas(
        queries.volatility_forecast(spark, shorter_dir), "ticker", "day"
    )
    assert_no_lookahead(result_pdf, truncated_pdf, "forecast")


def test_series_forecast_beats_last_value_baseline(
    spark, data_dir, shorter_dir, tmp_path
):
    readings = (
        run_sql_definition(data_dir, "daily_readings")
        .to_pandas()
        .sort_values(["series", "day"])
    )
    readings["previous"] = readings.groupby("series")["value"].shift()
    is_train = readings["day"] < HOLDOUT_START
    expected = readings[
        ~is_train & (is_train.groupby(readings["series"]).transform("sum") >= 12)
    ]

    result_df = queries.macro_series_forecast(spark, data_dir, output_dir=str(tmp_path))
    assert_rows(result_df.drop("forecast"), expected.itertuples(index=False, name=None))
    forecasts = to_sorted_pandas(result_df, "series", "day")
    abs_errors = (
        forecasts[["forecast", "previous"]].sub(forecasts["actual"], axis=0).abs()
    )
    total_errors = abs_errors.groupby(forecasts["series"]).sum().query("previous > 0")
    error_ratios = total_errors["forecast"] / total_errors["previous"]
    assert np.isfinite(forecasts["forecast"]).all() and error_ratios.median() <= 0.95
    metrics_df = Warehouse(spark, str(tmp_path)).table(MODELS, "series_forecast_ratios")
    assert_rows(metrics_df.select("series", "ratio").dropna(), error_ratios.items())

    truncated_pdf = to_sorted_pandas(
        queries.macro_series_forecast(spark, shorter_dir), "series", "day"
    )
    assert_no_lookahead(forecasts, truncated_pdf, "forecast")


def test_direction_model_learns_synthetic_momentum_without_macro_data(spark, tmp_path):
    rng = np.random.default_rng(0)
    trend_signs = np.repeat(rng.choice([-1, 1], size=(10, len(DAYS) // 8)), 8, axis=1)
    closes = np.cumprod(
        1 + trend_signs * rng.uniform(0.005, 0.02, trend_signs.shape), axis=1
    )
    data_dir = write_input_tables(
        tmp_path, market_prices=make_bars(closes), macro_indicators=INVALID_READINGS
    )
    scores = to_sorted_pandas(
        queries.next_return_direction(spark, data_dir), "day"
    ).dropna()
    assert ((scores["p_up"] > 0.5) == scores["went_up"]).mean() >= 0.9


def test_volatility_forecast_tracks_synthetic_regimes_and_ignores_stock_split(
    spark, tmp_path
):
    rng = np.random.default_rng(0)
    volatilities = np.repeat(
        rng.choice([0.005, 0.04], size=(30, 3)), len(DAYS) // 3, axis=1
    )
    closes = np.cumprod(1 + volatilities * rng.normal(size=volatilities.shape), axis=1)
    closes[0, 180:] /= 10
    data_dir = write_input_tables(tmp_path, market_prices=make_bars(closes))
    result_pdf = to_sorted_pandas(queries.volatility_forecast(spark, data_dir), "day")
    mae = (
        result_pdf[["forecast", "baseline"]]
        .sub(result_pdf["realised"], axis=0)
        .abs()
        .mean()
    )
    assert (
        mae["forecast"] <= 0.6 * mae["baseline"] and result_pdf["forecast"].max() < 0.06
    )


def test_series_forecast_learns_mean_reversion_and_carries_flat_series_forward(
    spark, tmp_path
):
    noise = 5 + np.random.default_rng(0).normal(size=len(DAYS)) / 100
    noise[50] = 0
    values = {
        "noise": noise,
        "flat": [0.1] * len(DAYS),
        "steps": np.arange(len(DAYS)) // 45 * 0.25,
    }
    rows = [
        reading(day, name, value)
        for name in values
        for day, value in zip(DAYS, values[name])
    ]
    rows += [reading(day, "young", 1.0) for day in DAYS[175:]]
    data_dir = write_input_tables(
        tmp_path, macro_indicators=rows + rows[:9] + INVALID_READINGS
    )
    result_pdf = to_sorted_pandas(
        queries.macro_series_forecast(spark, data_dir), "day"
    ).set_index("series")
    assert set(result_pdf.index) == set(values)
    assert np.allclose(result_pdf.loc["noise", "forecast"], 5, atol=0.004)
    assert result_pdf.drop("noise").eval("forecast == previous").all()


def test_regime_model_detects_synthetic_crisis_and_ignores_bad_tick(spark, tmp_path):
    rng = np.random.default_rng(0)
    in_crisis = np.isin(np.arange(len(DAYS)), range(100, 160))
    daily_returns = rng.normal(size=(21, len(DAYS))) * np.where(in_crisis, 0.04, 0.01)
    prices = np.cumprod(1 + daily_returns, axis=1)
    prices[3, 40] *= 10
    rates = [reading(day, "usd_brl", rate) for day, rate in zip(DAYS, prices[20])]
    data_dir = write_input_tables(
        tmp_path, market_prices=make_bars(prices[:20]), macro_indicators=rates[30:]
    )
    result_pdf = to_sorted_pandas(queries.market_regimes(spark, data_dir), "day")
    is_stressed = result_pdf["regime"] == "stressed"
    assert len(result_pdf) == len(DAYS) - 1
    assert (is_stressed == in_crisis[1:]).mean() >= 0.93 and not is_stressed[:95].any()
    assert result_pdf["regime_since"].nunique() == 3


@pytest.mark.parametrize(("n_days", "found"), [(20, True), (4, False)])
def test_regime_model_detects_crisis_or_returns_nulls_on_short_history(
    spark, tmp_path, n_days, found
):
    in_crisis = np.arange(n_days) >= n_days // 2
    daily_returns = np.random.default_rng(0).normal(size=(20, n_days)) * np.where(
        in_crisis, 0.06, 0.005
    )
    data_dir = write_input_tables(
        tmp_path,
        market_prices=make_bars(np.cumprod(1 + daily_returns, 1)),
        macro_indicators=[],
    )
    result_pdf = to_sorted_pandas(queries.market_regimes(spark, data_dir), "day")
    if found:
        assert ((result_pdf["regime"] == "stressed") == in_crisis[1:]).mean() >= 0.85
    else:
        assert (
            result_pdf[["p_stressed", "regime", "regime_since"]].isna().all(axis=None)
        )


def test_repair_does_not_flag_small_sector_in_market_wide_crash(spark, tmp_path):
    closes = np.cumprod(
        1 + np.random.default_rng(0).normal(size=(30, 60)) / 100, axis=1
    )
    closes[:, 30:] *= 2 / 3
    companies = [(f"T{n}", None, "Mining" if n < 2 else "Banks") for n in range(30)]
    data_dir = write_input_tables(
        tmp_path, market_prices=make_bars(closes), ticker_metadata=companies
    )
    result_df = queries.repair_suspect_closes(spark, data_dir)
    assert result_df.where(
        "verdict != 'ordinary' OR corrected_close != close"
    ).isEmpty()


def test_repair_corrects_bad_ticks_and_splits_and_preserves_real_jumps(spark, tmp_path):
    rng = np.random.default_rng(0)
    anomalies = [
        ("bad_tick", 10),
        ("bad_tick", 0.01),
        ("bad_tick", 1.7),
        ("split", 0.5),
    ]
    anomalies += [
        ("split", 0.1),
        ("split", 4),
        ("real_jump", 0.59),
        ("real_jump", 1.33),
    ]
    anomalies += [
        ("split", multiplier)
        for multiplier in (1 / 7, 1 / 12, 1 / 30, 1 / 40, 3 / 4, 3 / 2)
    ]
    bars, expected_verdicts, expected_closes = (
        [bar(None, "T0", 1), bar(DAYS[3], "T1", NAN)],
        [],
        [],
    )
    for i, (anomaly_type, multiplier) in enumerate(anomalies * 4):
        ticker, event_idx = f"T{i}", int(rng.integers(20, 220))
        true_closes = 50 * np.cumprod(1 + rng.normal(size=len(DAYS)) / 100)
        volumes = rng.integers(900, 1100, len(DAYS))
        if anomaly_type == "real_jump":
            true_closes[event_idx:] *= multiplier
            volumes[event_idx] *= 6
        closes = true_closes.copy()
        opens = np.append(true_closes[0], true_closes[:-1])
        if anomaly_type == "split":
            closes[:event_idx] /= multiplier
            opens[:event_idx] /= multiplier
            volumes[:event_idx] = volumes[:event_idx] * multiplier
        highs = np.maximum(opens, closes)
        lows = np.minimum(opens, closes)
        if anomaly_type == "bad_tick":
            closes[event_idx] *= multiplier
        for day, *ohlcv in zip(DAYS, opens, highs, lows, closes, volumes):
            bars.append((day, ticker, *ohlcv, LOADED_AT))
        expected_verdicts.append((ticker, DAYS[event_idx].date(), anomaly_type))
        expected_closes += [
            (ticker, day.date(), close) for day, close in zip(DAYS, true_closes)
        ]

    data_dir = write_input_tables(
        tmp_path, market_prices=bars, ticker_metadata=[("T0", None, "Mining")]
    )
    result_df = queries.repair_suspect_closes(spark, data_dir)
    assert_rows(
        result_df.where("verdict != 'ordinary'").select("ticker", "day", "verdict"),
        expected_verdicts,
    )
    corrected = sorted(to_tuples(result_df.select("ticker", "day", "corrected_close")))
    assert np.allclose(
        [row[2] for row in corrected],
        [row[2] for row in sorted(expected_closes)],
        rtol=0.03,
    )
