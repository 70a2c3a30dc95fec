-- uses: daily_closes
SELECT
    ticker,
    lag(day) OVER history AS last_seen,
    day AS next_seen,
    session - lag(session) OVER history - 1 AS n_missing
FROM (SELECT ticker, day, dense_rank() OVER (ORDER BY day) AS session FROM daily_closes)
WINDOW history AS (PARTITION BY ticker ORDER BY day)
QUALIFY n_missing > 0
