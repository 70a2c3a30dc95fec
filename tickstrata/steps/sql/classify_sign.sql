-- uses: return_by_key
SELECT
    ticker, CASE WHEN daily_return >= 0 THEN 'up' ELSE 'down' END AS direction, count(*) AS n_bars
FROM return_by_key
GROUP BY ticker, direction
