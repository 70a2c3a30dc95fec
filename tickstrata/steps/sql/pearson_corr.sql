-- uses: filter_complete_pairs
SELECT
    CAST(date_trunc('month', date) AS DATE) AS month,
    count(*) AS n_observations,
    nullif(corr(basket_return, usd_brl_change), 'NaN') AS correlation
FROM filter_complete_pairs
GROUP BY month
