-- uses: daily_closes
SELECT
    ticker,
    month,
    count(*) AS n_days,
    first(open ORDER BY day) FILTER (open IS NOT NULL) AS open,
    max(high) AS high,
    min(low) AS low,
    last(close ORDER BY day) AS close,
    CAST(sum(volume) AS BIGINT) AS volume
FROM daily_closes
GROUP BY ticker, month
