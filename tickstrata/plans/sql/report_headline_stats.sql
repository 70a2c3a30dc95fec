-- uses: gold_macro_market_correlation
SELECT
    unnest(['corr_basket_selic', 'corr_basket_usd_brl', 'n_observations']) AS metric,
    unnest([
        printf('%.2f', corr_basket_selic),
        printf('%.2f', corr_basket_usd_brl),
        printf('%,d', n_observations)
    ]) AS value
FROM gold_macro_market_correlation
