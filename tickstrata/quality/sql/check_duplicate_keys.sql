-- uses: finite_prices
SELECT *
FROM (
    SELECT
        'market_prices' AS relation, date, ticker AS name, count(*) AS n_rows,
        count(DISTINCT (open, high, low, close, volume)) AS n_versions
    FROM finite_prices
    GROUP BY date, ticker
    UNION ALL
    SELECT
        'macro_indicators', date, series, count(*),
        count(DISTINCT [CASE WHEN isfinite(value) THEN value END])
    FROM macro_indicators
    GROUP BY date, series
    UNION ALL
    SELECT 'ticker_metadata', NULL, ticker, count(*), count(DISTINCT (company_name, sector))
    FROM ticker_metadata
    WHERE ticker IS NOT NULL
    GROUP BY ticker
)
WHERE n_rows > 1
