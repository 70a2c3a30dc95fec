-- uses: stg_market_prices, stg_macro_indicators
SELECT 'market_prices' AS relation, count(*) AS n_rows FROM market_prices
UNION ALL
SELECT 'macro_indicators', count(*) FROM macro_indicators
UNION ALL
SELECT 'stg_market_prices', count(*) FROM stg_market_prices
UNION ALL
SELECT 'stg_macro_indicators', count(*) FROM stg_macro_indicators
