-- uses: extract_macro_series, extract_market_prices
SELECT feed, name, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows
FROM (
    SELECT 'macro' AS feed, series AS name, date FROM extract_macro_series
    UNION ALL
    SELECT 'prices', ticker, date FROM extract_market_prices
)
GROUP BY feed, name
