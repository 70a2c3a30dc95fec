-- uses: gold_macro_wide
SELECT date, 'selic_daily' AS series, selic_daily AS value FROM gold_macro_wide
UNION ALL
SELECT date, 'usd_brl', usd_brl FROM gold_macro_wide
