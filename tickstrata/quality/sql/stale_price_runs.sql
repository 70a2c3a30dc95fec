-- uses: daily_closes
SELECT
    ticker, min(day) AS first_day, max(day) AS last_day, close,
    count(*) AS n_days, bool_or(day = final_day) AS ongoing
FROM (
    SELECT
        *,
        max(day) OVER (PARTITION BY ticker) AS final_day,
        row_number() OVER (PARTITION BY ticker ORDER BY day)
            - row_number() OVER (PARTITION BY ticker, close ORDER BY day) AS island
    FROM daily_closes
)
GROUP BY ticker, close, island
HAVING n_days >= 5
