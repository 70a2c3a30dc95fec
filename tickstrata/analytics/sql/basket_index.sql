-- uses: daily_closes
SELECT
    *,
    100 * product(1 + coalesce(basket_return, 0)) OVER (PARTITION BY sector ORDER BY day)
        AS index_level
FROM (
    SELECT sector, day, count(daily_return) AS n_returns, avg(daily_return) AS basket_return
    FROM (SELECT unnest([sector, NULL]) AS sector, day, daily_return FROM daily_closes)
    GROUP BY sector, day
)
