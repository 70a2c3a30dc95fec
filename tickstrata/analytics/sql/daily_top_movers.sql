-- uses: daily_returns
SELECT day, side, CAST(position AS INTEGER) AS position, ticker, close, daily_return
FROM (
    SELECT
        *, 'best' AS side,
        row_number() OVER (PARTITION BY day ORDER BY daily_return DESC, ticker) AS position
    FROM daily_returns
    UNION ALL
    SELECT *, 'worst', row_number() OVER (PARTITION BY day ORDER BY daily_return, ticker)
    FROM daily_returns
)
WHERE position <= 10
