-- uses: filter_complete_pairs
SELECT
    nullif(corr(basket_return, selic_daily), 'NaN') AS corr_basket_selic,
    nullif(corr(basket_return, usd_brl_change), 'NaN') AS corr_basket_usd_brl,
    count(*) AS n_observations
FROM filter_complete_pairs
