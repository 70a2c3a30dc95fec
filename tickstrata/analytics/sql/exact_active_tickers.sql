-- The true numbers that the daily sketches estimate.
-- uses: valid_bars
SELECT level, period_start, count(DISTINCT day) AS n_days, count(DISTINCT ticker) AS active_tickers
FROM (
    SELECT
        ticker,
        day,
        unnest(['day', 'month', 'year', 'all']) AS level,
        unnest([day, month, CAST(date_trunc('year', day) AS DATE), NULL]) AS period_start
    FROM valid_bars
    WHERE volume > 0
)
GROUP BY level, period_start
