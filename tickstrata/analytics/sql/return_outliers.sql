-- uses: daily_returns
WITH usual AS (
    SELECT ticker, median(daily_return) AS median_return, mad(daily_return) AS mad
    FROM daily_returns
    GROUP BY ticker
    HAVING count(*) >= 30
)
SELECT ticker, day, daily_return, median_return, mad, (daily_return - median_return) / mad AS score
FROM daily_returns
JOIN usual USING (ticker)
WHERE mad > 0 AND abs(score) > 10
