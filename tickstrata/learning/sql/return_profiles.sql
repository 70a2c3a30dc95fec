-- Each ticker's centred returns, scaled to unit length.
-- uses: daily_returns
SELECT ticker, day, centred / sqrt(sum(centred * centred) OVER (PARTITION BY ticker)) AS weight
FROM (
    SELECT ticker, day, daily_return - avg(daily_return) OVER whole AS centred
    FROM daily_returns
    WINDOW whole AS (PARTITION BY ticker)
    QUALIFY count(*) OVER whole >= 60
        AND min(daily_return) OVER whole < max(daily_return) OVER whole
)
