-- uses: extract_macro_series, extract_market_prices
WITH sizes AS (
    SELECT
        'macro_indicators' AS table_name,
        count(*) AS n_rows,
        count(DISTINCT series) AS n_keys,
        count(*) - count(value) AS n_missing
    FROM extract_macro_series
    UNION ALL
    SELECT 'market_prices', count(*), count(DISTINCT ticker), count(*) - count(close)
    FROM extract_market_prices
),
judged AS (
    SELECT *, min(n_rows) OVER () > 0 AND NOT EXISTS (
        SELECT series FROM series_catalog EXCEPT SELECT series FROM extract_macro_series
    ) AS accepted
    FROM sizes
)
SELECT
    table_name,
    CASE WHEN accepted THEN 'replaced' ELSE 'refused' END AS status,
    CASE WHEN accepted THEN n_rows END AS n_rows,
    CASE WHEN accepted THEN n_keys END AS n_keys,
    CASE WHEN accepted THEN n_missing END AS n_missing
FROM judged
