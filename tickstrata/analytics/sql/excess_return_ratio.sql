-- uses: daily_returns, daily_readings
SELECT
    ticker,
    CAST(year(day) AS INTEGER) AS year,
    count(*) AS n_days,
    avg(excess) AS mean_excess,
    CASE WHEN n_days >= 20 AND min(excess) < max(excess)
        THEN mean_excess / stddev_samp(excess) * sqrt(252) END AS sharpe
FROM (
    SELECT ticker, returns.day, daily_return - value / 100 AS excess
    FROM daily_returns AS returns
    ASOF JOIN (SELECT * FROM daily_readings WHERE series = 'selic_daily') AS rates
        ON returns.day >= rates.day
)
GROUP BY ticker, year
