"""Test that approximate query results stay within their stated error bounds."""

import math
from bisect import bisect_left, bisect_right
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from tests.support import (
    assert_rows,
    assert_same_table,
    bar,
    run_sql_definition,
    write_input_tables,
    to_tuples,
)
from tickstrata.analytics import queries, trading
from tickstrata.learning import similarity
from tickstrata.learning.profiles import return_profiles
from tickstrata.learning.queries import approx_similar_tickers
from tickstrata.literals import create_local_dataframe
from tickstrata.plans import history
from tickstrata.sources.tables import read_table


@pytest.fixture(params=["data_dir", "awkward_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_observed_returns_within_rank_error(spark, tables):
    groups = (
        run_sql_definition(tables, "daily_returns")
        .to_pandas()
        .groupby(["sector", "month"])
    )
    estimates = to_tuples(queries.approx_return_quantiles(spark, tables))
    assert len(estimates) == len(groups)
    for sector, month, count, *quantiles in estimates:
        returns = sorted(groups.get_group((sector, month))["daily_return"])
        assert count == len(returns) and quantiles == sorted(quantiles)
        for probability, value in zip(
            (0.01, 0.05, 0.5, 0.95, 0.99), quantiles, strict=True
        ):
            ranks = range(
                bisect_left(returns, value) + 1, bisect_right(returns, value) + 1
            )
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 0.002 * count + 1
            )


def test_approx_ticker_count_is_exact_at_low_cardinality(spark, tables):
    estimates_df = queries.approx_active_tickers(spark, tables)
    assert_same_table(estimates_df, run_sql_definition(tables, "exact_active_tickers"))


def test_approx_ticker_count_is_accurate_at_high_cardinality_and_ignores_duplicates(
    spark,
):
    prices_df = spark.range(300_000).select(
        expr("timestampadd(DAY, id % 3 * 20, TIMESTAMP_NTZ'2020-01-01')").alias("date"),
        (col("id") % 200_000).cast("string").alias("ticker"),
        lit(1.0).alias("close"),
        lit(1).alias("volume"),
    )
    baseline = to_tuples(
        trading.active_tickers(trading.daily_ticker_sketches(prices_df))
    )
    [overall] = [estimate for level, _, _, estimate in baseline if level == "all"]
    assert math.isclose(overall, 200_000, rel_tol=0.03)
    duplicated_df = prices_df.union(prices_df).repartition(5)
    assert_rows(
        trading.active_tickers(trading.daily_ticker_sketches(duplicated_df)), baseline
    )


def assert_high_recall_no_false_positives(approx_pairs, exact_pairs):
    keys = {row[:2] for row in to_tuples(approx_pairs)}
    assert_rows(
        approx_pairs, [row for row in to_tuples(exact_pairs) if row[:2] in keys]
    )
    assert len(keys) >= 0.98 * len(exact_pairs) > 0


def test_similar_ticker_recall_on_sample_data(spark, data_dir):
    approx_pairs = approx_similar_tickers(spark, data_dir).toArrow()
    assert_high_recall_no_false_positives(
        approx_pairs, run_sql_definition(data_dir, "exact_similar_tickers")
    )


def test_similar_ticker_recall_with_duplicates_dense_clusters_and_borderline_pairs(
    spark, tmp_path
):
    rng = np.random.default_rng(0)
    common_factor, duplicate_returns = rng.normal(size=(2, 90))
    returns_by_ticker = {
        f"NEAR{n}": common_factor + rng.normal(size=90) / 2 for n in range(50)
    }
    returns_by_ticker |= {f"COPY{n}": duplicate_returns for n in range(20)} | {
        "TWIN": returns_by_ticker["NEAR0"]
    }
    returns_by_ticker |= {f"LONE{n}": rng.normal(size=90) for n in range(30)}
    returns_by_ticker |= {
        "FLAT": np.zeros(90),
        "SHORT": duplicate_returns[:50],
        "MIRROR": -duplicate_returns,
    }
    bars = [
        bar(datetime(2020, 1, 1) + timedelta(days=day), ticker, close)
        for ticker, returns in returns_by_ticker.items()
        for day, close in enumerate(np.cumprod(1 + returns / 100))
    ]
    data_dir = write_input_tables(tmp_path, market_prices=bars, ticker_metadata=[])
    profiles_df = return_profiles(
        history.daily_returns(read_table(spark, data_dir, "market_prices"))
    )
    approx_pairs = similarity.find_similar_pairs(
        profiles_df, 0.8, tile_members=4, tile_pairs=50
    ).toArrow()
    assert_high_recall_no_false_positives(
        approx_pairs, run_sql_definition(data_dir, "exact_similar_tickers")
    )


def test_similar_ticker_recall_over_multiple_rounds_with_strong_market_factor(spark):
    rng = np.random.default_rng(0)
    idiosyncratic = rng.normal(size=(4200, 120))
    idiosyncratic[-300:] = 0.68 * idiosyncratic[:300] + 0.73 * idiosyncratic[-300:]
    returns = idiosyncratic + 0.8 * rng.normal(size=120)
    returns /= np.linalg.norm(returns, axis=1, keepdims=True)
    rows = [
        (f"{n:04}", 120, list(range(120)), weights)
        for n, weights in enumerate(returns.tolist())
    ]
    schema = "ticker STRING, n_returns BIGINT, days ARRAY<INT>, weights ARRAY<DOUBLE>"
    pairs_df = similarity.find_similar_pairs(
        create_local_dataframe(spark, rows, schema), 0.8
    )
    approx_pairs = {(int(left), int(right)) for left, right, *_ in to_tuples(pairs_df)}
    exact_pairs = set(
        zip(*np.nonzero(np.triu(returns @ returns.T >= 0.8, 1)), strict=True)
    )
    assert similarity.Bands.sized_for(len(rows), 0.8).count > similarity.BANDS_PER_ROUND
    assert (
        len(exact_pairs) > 100
        and approx_pairs <= exact_pairs
        and len(approx_pairs) >= 0.97 * len(exact_pairs)
    )
