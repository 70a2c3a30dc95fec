-- uses: stg_macro_indicators, stg_market_prices
SELECT check_name, name, count(*) AS n_rows
FROM (
    SELECT 'series_not_configured' AS check_name, series AS name
    FROM stg_macro_indicators ANTI JOIN series_catalog USING (series)
    UNION ALL
    SELECT 'ticker_not_configured', ticker
    FROM stg_market_prices ANTI JOIN ticker_universe USING (ticker)
    UNION ALL
    SELECT 'ticker_without_metadata', ticker
    FROM stg_market_prices ANTI JOIN ticker_metadata USING (ticker)
)
WHERE name IS NOT NULL
GROUP BY check_name, name
