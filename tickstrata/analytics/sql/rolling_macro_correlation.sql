-- uses: daily_returns, exchange_moves
SELECT
    ticker,
    day,
    min(day) OVER recent AS window_start,
    nullif(corr(daily_return, exchange_change) OVER recent, 'NaN') AS corr_60
FROM daily_returns
JOIN exchange_moves USING (day)
WINDOW recent AS (PARTITION BY ticker ORDER BY day ROWS 59 PRECEDING)
QUALIFY count(*) OVER recent = 60
