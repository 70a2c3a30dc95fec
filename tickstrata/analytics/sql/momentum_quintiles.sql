-- uses: monthly_returns
WITH ranked AS (
    SELECT
        *,
        1 + 5 * (row_number() OVER (PARTITION BY month ORDER BY monthly_return, ticker) - 1)
            // count(*) OVER (PARTITION BY month) AS fifth
    FROM monthly_returns
    WHERE monthly_return IS NOT NULL
)
SELECT
    ranked.month,
    CAST(fifth AS INTEGER) AS quintile,
    count(*) AS n_tickers,
    avg(ranked.monthly_return) AS mean_return,
    count(later.monthly_return) AS n_followed,
    avg(later.monthly_return) AS mean_next_return
FROM ranked
LEFT JOIN monthly_returns AS later
    ON later.ticker = ranked.ticker AND later.month = ranked.month + INTERVAL 1 MONTH
GROUP BY ranked.month, quintile
