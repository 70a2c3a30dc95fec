-- uses: daily_returns
SELECT
    ticker,
    day,
    daily_return,
    CASE WHEN count(*) OVER recent = 30
        THEN stddev_samp(daily_return) OVER recent * sqrt(252) END AS volatility_30
FROM daily_returns
WINDOW recent AS (PARTITION BY ticker ORDER BY day ROWS 29 PRECEDING)
